"""Stored per-day figures that stay right when a day is loaded again.

Both kinds replace the folders of the loaded days and read no others:
distinct-listener sketches per day and artist, which merge over any range of
dates, and daily totals that follow corrected log files.

A day that comes back empty must lose its old rows too. Every replaced folder
therefore gets one row without a key, which readers leave out: Spark replaces
only folders that the new data has rows for.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.columns import epoch_date, file_date, is_play
from tunestack.operators.loads import write_partitioned
from tunestack.plans.events import PLAY_KEY_RAW
from tunestack.session import read_stored

#: Sketches of 2^14 registers are off by less than 1 % in two of three cases.
REGISTERS = 14


def _days(column: str, days: Iterable[date]) -> Column:
    return F.col(column).isin(list(days))


def store_listeners(fact: DataFrame, path: str, days: Iterable[date] | None = None) -> None:
    """Store a sketch of each artist's listeners for each day of start_time.

    ``days`` are the days that the fact's rows stand for; their summaries are
    replaced, also where an artist or all of them have no rows any more. By
    default these are the days that have rows.
    """
    rows = fact.select(F.to_date("start_time").alias("play_date"), "artist_id", "user_id").where("play_date IS NOT NULL")
    empty = rows.select("play_date").distinct()
    if days is not None:
        days = list(days)
        rows = rows.where(_days("play_date", days))
        empty = fact.sparkSession.createDataFrame([(d,) for d in days], "play_date date")
    sketches = rows.where("artist_id IS NOT NULL").groupBy("play_date", "artist_id").agg(F.hll_sketch_agg("user_id", REGISTERS).alias("listeners"))
    write_partitioned(sketches.unionByName(empty, allowMissingColumns=True), path, ["play_date"], replace="touched")


def listeners_between(spark: SparkSession, path: str, from_date: str, to_date: str) -> DataFrame:
    """artist_id and the estimated number of distinct listeners within [from_date, to_date], from the stored sketches alone."""
    stored = spark.read.parquet(path).where(F.col("artist_id").isNotNull() & F.col("play_date").between(F.lit(from_date).cast("date"), F.lit(to_date).cast("date")))
    return stored.groupBy("artist_id").agg(F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double").alias("listeners_estimate"))


def load_totals(log: DataFrame, out_dir: str, days: Iterable[date] | None = None) -> list[date]:
    """Load the log files of some days (default: all) and bring the daily totals up to date; returns the days whose totals were counted anew.

    What an earlier load of the same days gave is replaced. Below
    ``out_dir/plays`` each load keeps its plays by day of play, so that the
    totals of the touched days can be counted without the log.
    """
    spark, plays_path = log.sparkSession, f"{out_dir}/plays"
    rows = log.withColumn("load_date", file_date("log_file")).where("load_date IS NOT NULL AND ts IS NOT NULL")
    # Lists of days: one entry a day, however many rows.
    days = [r[0] for r in rows.select("load_date").distinct().collect()] if days is None else list(days)
    plays = (rows.where(_days("load_date", days) & is_play()).groupBy(*PLAY_KEY_RAW, "load_date").agg(F.max("length").alias("length"))
             .withColumn("play_date", epoch_date("ts")))
    stored = read_stored(spark, plays_path)
    old = [] if stored is None else [tuple(r) for r in stored.where(_days("load_date", days)).select("play_date", "load_date").distinct().collect()]
    emptied = spark.createDataFrame(old, "play_date date, load_date date")
    write_partitioned(plays.unionByName(emptied, allowMissingColumns=True), plays_path, ["play_date", "load_date"], replace="touched")
    stored = spark.read.parquet(plays_path)
    touched = {d for d, _ in old} | {r[0] for r in stored.where(_days("load_date", days)).select("play_date").distinct().collect()}
    write_partitioned(_totals(stored.where(_days("play_date", touched)), spark.createDataFrame([(d,) for d in touched], "play_date date")),
                      f"{out_dir}/totals", ["play_date"], replace="touched")
    return sorted(touched)


def _totals(plays: DataFrame, days: DataFrame) -> DataFrame:
    """plays, listeners and seconds of each of ``days``; a play that several loads hold counts once, with its greatest length."""
    once = plays.where("ts IS NOT NULL").groupBy("play_date", *PLAY_KEY_RAW).agg(F.max("length").alias("length"))
    user = F.trim("userId")
    counted = once.groupBy("play_date").agg(F.count("*").alias("plays"), F.count_distinct(F.when(user != "", user)).alias("listeners"),
                                            F.coalesce(F.sum("length"), F.lit(0.0)).alias("seconds"))
    return days.join(counted, "play_date", "left")


def read_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """play_date, plays, listeners and seconds of each day that has plays."""
    return spark.read.parquet(f"{out_dir}/totals").where("plays > 0").select("play_date", "plays", "listeners", "seconds")
