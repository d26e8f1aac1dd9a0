"""Matching plays to catalog records on title, artist name and duration.

Plays whose match keys hold a null can never match. Instead of a null key
(all nulls hash into one shuffle partition), such a play joins with a
``matchable = false`` flag and its own hash as the title, which spreads it
over all partitions and can never equal a catalog key (catalog keys carry
``matchable = true``). Hot keys (one song can carry a
large share of all plays) are left to adaptive execution, which splits a
skewed partition of plays over several tasks. It can do so only where both
sides reach the join straight from their exchange, so a catalog side that is
an aggregate has to be stored first (:func:`stored_catalog_match`); one that
proves small at runtime is broadcast instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tunestack.functions.columns import round_half_up
from tunestack.session import materialize


def catalog_keys(catalog: DataFrame, scale: int = 5, extra: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Catalog records as match keys: ``m_title``, ``m_artist``, ``m_duration`` plus ``extra``."""
    return catalog.select(
        F.col("title").alias("m_title"),
        F.col("artist_name").alias("m_artist"),
        round_half_up("duration", scale).alias("m_duration"),
        *extra,
    ).where(F.col("m_title").isNotNull() & F.col("m_artist").isNotNull() & F.col("m_duration").isNotNull())


def best_catalog_match(catalog: DataFrame, scale: int = 5) -> DataFrame:
    """One record per match key: lowest song_id (nulls last), then lowest artist_id.

    Reduced with an aggregate, so repeated catalog records collapse map-side.
    """
    keys = catalog_keys(catalog, scale)
    best = F.min(F.struct(
        F.col("song_id").isNull(), F.col("song_id"),
        F.col("artist_id").isNull(), F.col("artist_id"),
    )).alias("_b")
    return (keys.groupBy("m_title", "m_artist", "m_duration").agg(best)
            .select("m_title", "m_artist", "m_duration",
                    F.col("_b.song_id").alias("song_id"), F.col("_b.artist_id").alias("artist_id")))


def stored_catalog_match(catalog: DataFrame, scale: int = 5) -> DataFrame:
    """:func:`best_catalog_match`, written to the checkpoint folder once."""
    return materialize(best_catalog_match(catalog, scale))


def match_plays(plays: DataFrame, candidates: DataFrame, how: str = "left", scale: int = 5,
                song: str = "song", artist: str = "artist", length: str = "length",
                carry: Sequence[str] = ("song_id", "artist_id")) -> DataFrame:
    """Join plays to match-key candidates (from :func:`catalog_keys` or :func:`best_catalog_match`).

    ``how='left'`` keeps unmatched plays with null ``carry`` columns;
    ``how='inner'`` drops them. Each matching candidate gives one row.
    """
    p = plays.withColumn("_len", round_half_up(length, scale))
    ok = F.col(song).isNotNull() & F.col(artist).isNotNull() & F.col("_len").isNotNull()
    if how == "inner":
        p = p.where(ok)
        c = candidates
        cond = (p[song] == c["m_title"]) & (p[artist] == c["m_artist"]) & (p["_len"] == c["m_duration"])
        return p.join(c, cond, "inner").drop("m_title", "m_artist", "m_duration", "_len")
    spread = F.xxhash64(*[F.col(c) for c in plays.columns]).cast("string")
    p = (p.withColumn("_ok", ok)
         .withColumn("_k_title", F.when(F.col("_ok"), F.col(song)).otherwise(spread))
         .withColumn("_k_artist", F.when(F.col("_ok"), F.col(artist)).otherwise(F.lit("")))
         .withColumn("_k_len", F.when(F.col("_ok"), F.col("_len")).otherwise(F.lit(0).cast(DecimalType(18, scale)))))
    c = candidates.withColumn("_c_ok", F.lit(True))
    cond = ((p["_ok"] == c["_c_ok"]) & (p["_k_title"] == c["m_title"]) & (p["_k_artist"] == c["m_artist"])
            & (p["_k_len"] == c["m_duration"]))
    return (p.join(c, cond, how)
            .drop("m_title", "m_artist", "m_duration", "_c_ok", "_ok", "_k_title", "_k_artist", "_k_len", "_len")
            .select(*plays.columns, *carry))

