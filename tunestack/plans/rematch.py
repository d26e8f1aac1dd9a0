"""Catalog songs of plays that exact matching missed.

Titles and names are compared in lower case, without extra spaces and guest
credits, and lengths may differ a little.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions.columns import DURATION_TYPE, as_col, null_last, play_key_hash, round_half_up
from tunestack.operators.matching import match_plays, stored_catalog_match
from tunestack.plans.star import PLAY_KEY, deduplicated_plays
from tunestack.session import materialize


def plain_text(c) -> Column:
    """Lower case, runs of spaces as one, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(as_col(c)), " +", " "))


def plain_artist(c) -> Column:
    """:func:`plain_text` of an artist name, without guest credits."""
    return F.regexp_replace(plain_text(c), r"(?s) (feat\.|featuring) .*", "")


def rematch_plays(log: DataFrame, catalog: DataFrame, max_gap: float = 1) -> DataFrame:
    """The nearest catalog song of each play that has no artist by exact matching.

    Records whose plain title and artist equal the play's and whose duration
    differs by ``max_gap`` seconds or less are candidates. The smallest
    difference (``length_gap``) wins, then the lowest song_id, then artist_id.
    """
    missed = match_plays(deduplicated_plays(log), stored_catalog_match(catalog)).where(F.col("artist_id").isNull())
    missed = missed.select(play_key_hash(*PLAY_KEY).alias("songplay_id"), plain_text("song").alias("title"),
                           plain_artist("artist").alias("name"), round_half_up("length").alias("length")).dropna()
    keys = catalog.where(F.col("song_id").isNotNull()).select(
        plain_text("title").alias("title"), plain_artist("artist_name").alias("name"),
        round_half_up("duration").alias("duration"), F.struct("song_id", *[x.alias(n) for n, x in zip(("none", "artist_id"), null_last("artist_id"))]).alias("song"))
    # One record for each length of a song; stored, so that Spark can split the join where a song is hot.
    records = materialize(keys.where(F.col("duration").isNotNull()).groupBy("title", "name", "duration").agg(F.min("song").alias("song")))
    gap = F.abs(F.col("length") - F.col("duration")).cast(DURATION_TYPE)
    near = missed.join(records, ["title", "name"]).withColumn("gap", gap).where(F.col("gap") <= F.lit(max_gap))
    best = near.groupBy("songplay_id").agg(F.min(F.struct("gap", "song")).alias("best"))
    return best.select("songplay_id", "best.song.song_id", "best.song.artist_id", F.col("best.gap").alias("length_gap"))
