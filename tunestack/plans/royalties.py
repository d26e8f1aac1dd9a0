"""What artists are paid: each paying user's monthly fee, split among the artists that this user played."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.operators.loads import write_parquet
from tunestack.session import materialize


def paid_plays(fact: DataFrame) -> DataFrame:
    """month (``yyyy-MM``), user_id and artist_id of plays by known users at level ``paid``."""
    paid = fact.where(F.col("user_id").isNotNull() & (F.col("level") == "paid"))
    return paid.select(F.date_format("start_time", "yyyy-MM").alias("month"), "user_id", "artist_id")


def royalties(plays: DataFrame, fee: int = 999) -> DataFrame:
    """Payers, plays and cents of each artist and month, from :func:`paid_plays`.

    Each user's ``fee`` (cents) is split by number of plays and rounded down.
    The cents left over go, one each, to the largest fractions cut off, then
    to the lowest artist_id. Plays without an artist count as one more
    artist, whose id is null. Plays are counted first, so a month of one user
    is no more rows than there are artists.
    """
    counts = plays.groupBy("month", "user_id", "artist_id").agg(F.count("*").alias("plays"))
    user = Window.partitionBy("month", "user_id")
    due = counts.withColumn("total", F.sum("plays").over(user)).withColumn("due", F.lit(fee).cast("long") * F.col("plays"))
    shares = due.withColumn("cents", F.expr("due div total")).withColumn("cut", F.col("due") % F.col("total"))
    place = F.row_number().over(user.orderBy(F.desc("cut"), F.asc_nulls_last("artist_id")))
    left = F.lit(fee) - F.sum("cents").over(user)
    paid = shares.select("month", "artist_id", "plays", (F.col("cents") + (place <= left).cast("long")).alias("cents"))
    return paid.groupBy("month", "artist_id").agg(F.count("*").alias("payers"), F.sum("plays").alias("plays"), F.sum("cents").alias("cents"))


def check_months(statement: DataFrame, plays: DataFrame, fee: int) -> None:
    """Raise unless each month's cents add up to ``fee`` for each of its paying users."""
    due = plays.groupBy("month").agg((F.count_distinct("user_id") * fee).alias("due"))
    paid = statement.groupBy("month").agg(F.sum("cents").alias("cents"))
    wrong = due.join(paid, "month", "full").where(~F.col("due").eqNullSafe(F.col("cents"))).orderBy("month").collect()
    if wrong:
        raise ValueError("cents paid differ from fees: " + ", ".join(f"{r['month']} {r['cents']} for {r['due']}" for r in wrong))


def write_statement(fact: DataFrame, path: str, fee: int = 999) -> str:
    """Write the statement to ``path`` if every month adds up."""
    plays = materialize(paid_plays(fact))
    statement = materialize(royalties(plays, fee))
    check_months(statement, plays, fee)
    return write_parquet(statement, path)
