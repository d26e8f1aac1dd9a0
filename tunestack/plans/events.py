"""Normalized views of the raw event log.

``listen_log`` rows keep the app's camelCase field names; these helpers add
the parsed ``user_id`` and snake-case names the star uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.functions.columns import PLAY_PAGE, parse_user_id

# Raw columns that identify one play: repeats of these count once.
PLAY_KEY_RAW = ("userId", "sessionId", "itemInSession", "ts")


def normalized_events(log: DataFrame, extra=()) -> DataFrame:
    """Event rows with ``user_id`` parsed and snake-case names, all pages (plus ``extra`` columns)."""
    return log.select(*extra,
        parse_user_id("userId").alias("user_id"),
        F.col("sessionId").alias("session_id"),
        F.col("itemInSession").alias("item_in_session"),
        "ts", "page", "level", "location",
        F.col("userAgent").alias("user_agent"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        "gender", "song", "artist", "length", "log_file",
    )


def plays(log: DataFrame) -> DataFrame:
    """Song plays of the raw log, every row kept."""
    return log.where(F.col("page") == PLAY_PAGE)


def distinct_plays(log: DataFrame, payload=("level", "artist", "length", "song")) -> DataFrame:
    """One row per distinct play key (raw userId, sessionId, itemInSession, ts).

    Repeated records of a play carry the same values; when they differ, the
    survivor is the smallest by the payload columns in order, nulls last,
    which makes reruns repeatable.
    """
    p = plays(log)
    best = F.min(F.struct(*[x for c in payload for x in (F.col(c).isNull(), F.col(c))])).alias("_p")
    return (p.groupBy(*PLAY_KEY_RAW).agg(best)
            .select(*PLAY_KEY_RAW, *[F.col("_p")[c].alias(c) for c in payload]))
