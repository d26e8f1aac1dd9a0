"""Who plays what, for people who may not know who the listeners are.

Listeners get pseudonyms made with a secret key, and gender and location are
shown only as far as enough other listeners share them.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.columns import null_last
from tunestack.operators.dedup import first_per_key
from tunestack.operators.loads import write_parquet
from tunestack.session import is_complete, materialize, work_root


def kept_secret(spark: SparkSession) -> str:
    """The key for pseudonyms kept in the cluster's shared folder; made at the first call."""
    path = f"{work_root(spark)}/tunestack/pseudonym-key"
    if not is_complete(spark, path):
        spark.createDataFrame([(secrets.token_hex(32),)], "value string").write.mode("append").parquet(path)
    # A run that broke off, or two first runs at once, may have left more than one.
    return spark.read.schema("value string").parquet(path).agg(F.min("value")).first()[0]


def pseudonym(secret: str):
    """A function of a user id column: the same text for the same user, which nobody can compute without ``secret``."""
    key = secret.encode()

    # In Python, since a key given to a built-in function could be read in query plans and event logs.
    @F.pandas_udf("string")
    def name(ids: pd.Series) -> pd.Series:
        return ids.map(lambda i: hmac.new(key, str(i).encode(), hashlib.sha256).hexdigest()[:32])

    return name


def listeners(fact: DataFrame, users: DataFrame) -> DataFrame:
    """user_id, gender and the location of the latest play of each known user in the fact."""
    # Of plays at the same time, the one with the lowest id.
    latest = first_per_key(fact.where(F.col("user_id").isNotNull()), ["user_id"],
                           [-F.unix_millis("start_time"), *null_last("songplay_id")], ["location"])
    return latest.join(users.select("user_id", "gender"), "user_id", "left").select("user_id", "gender", "location")


def hide_among_others(people: DataFrame, k: int = 5) -> DataFrame:
    """The people with ``location`` made so coarse that ``k`` or more share it and their gender; those who stay too few are left out.

    First the whole location is tried, then only what follows its last comma,
    then none. Each step counts only people who are still left. Null is a
    value like others. People are counted by place first, so the steps work on places.
    """
    places = materialize(people.groupBy("gender", "location").agg(F.count("*").alias("people")))
    whole = F.col("location")
    region = F.when(whole.contains(","), F.trim(F.substring_index(whole, ",", -1))).otherwise(whole)
    left, kept = places, []
    for shown in (whole, region, F.lit(None).cast("string")):
        left = left.withColumn("shown", shown)
        sizes = left.groupBy(F.col("gender").alias("g"), F.col("shown").alias("s")).agg(F.sum("people").alias("together"))
        sized = materialize(left.join(sizes, F.col("gender").eqNullSafe(F.col("g")) & F.col("shown").eqNullSafe(F.col("s"))))
        kept.append(sized.where(F.col("together") >= k).select(F.col("gender").alias("g"), F.col("location").alias("l"), "shown"))
        left = sized.where(F.col("together") < k).select("gender", "location", "people")
    found = kept[0].unionByName(kept[1]).unionByName(kept[2])
    return (people.join(found, F.col("gender").eqNullSafe(F.col("g")) & F.col("location").eqNullSafe(F.col("l")))
            .select("user_id", "gender", F.col("shown").alias("location")))


def check_groups(people: DataFrame, k: int) -> None:
    """Raise if fewer than ``k`` people share a pair of gender and location."""
    small = people.groupBy("gender", "location").count().where(F.col("count") < k).count()
    if small:
        raise ValueError(f"{small} groups have fewer than {k} listeners")


def export_plays(fact: DataFrame, users: DataFrame, path: str, secret: str, k: int = 5) -> str:
    """Write listener, gender, location, song_id and plays to ``path``; plays without a catalog song have a null song_id."""
    people = materialize(hide_among_others(materialize(listeners(fact, users)), k))
    check_groups(people, k)
    named = people.withColumn("listener", pseudonym(secret)("user_id"))
    plays = fact.groupBy("user_id", "song_id").agg(F.count("*").alias("plays")).join(named, "user_id")
    # Laid out by pseudonym, so that neither files nor the order of rows tell anything about user ids.
    plays = plays.select("listener", "gender", "location", "song_id", "plays").repartition("listener").sortWithinPartitions("listener", "song_id")
    return write_parquet(plays, path)
