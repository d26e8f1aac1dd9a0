"""Songs that many listeners play one after another within a session.

Sequences grow by one song at a time. For each one and each session that
plays it, only the earliest place where it is complete is kept; a longer
sequence is looked for behind that place. Sequences are tried only if both
their beginning and their end are frequent. Plays stay rows, so that a very
long session is never held in one piece.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.session import materialize

SESSION = ["user_id", "session_id"]
FOUND = "songs array<string>, sessions long"


def frequent_sequences(fact: DataFrame, min_sessions: int = 10, per_thousand: float = 2) -> DataFrame:
    """Sequences of two or more songs played in at least ``min_sessions`` sessions and ``per_thousand`` thousandths of all.

    Other songs may be played between. ``songs`` joins the ids by commas,
    ``song_count`` is their number and ``sessions`` how many sessions play
    them in this order. Plays without a user or a catalog song don't count.
    """
    # Plays of one moment are in the order of song_id; the play id only tells repeats apart.
    plays = materialize(fact.dropna(subset=[*SESSION, "song_id"]).select(
        *SESSION, F.col("song_id").alias("song"), F.struct("start_time", "song_id", "songplay_id").alias("at")))
    least = max(min_sessions, math.ceil(per_thousand * plays.select(*SESSION).distinct().count() / 1000), 1)
    songs = plays.groupBy(*SESSION, "song").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    usual = songs.groupBy("song").agg(F.count("*").alias("n")).where(F.col("n") >= least).select("song")
    songs = materialize(songs.join(usual, "song"))

    # A session plays a before b if its first a comes before its last b.
    later = songs.select(*SESSION, F.col("song").alias("next"), F.col("last").alias("until"))
    pairs = songs.join(later, SESSION).where(F.col("first") < F.col("until")).groupBy("song", "next").agg(F.count("*").alias("n"))
    wanted = pairs.where(F.col("n") >= least).select(F.array("song").alias("songs"), F.col("next").alias("song"))
    reached = songs.select(*SESSION, F.array("song").alias("songs"), F.col("first").alias("end"))
    found = fact.sparkSession.createDataFrame([], FOUND)
    while True:
        longer = reached.join(wanted, "songs").join(plays, [*SESSION, "song"]).where(F.col("at") > F.col("end"))
        reached = materialize(longer.groupBy(*SESSION, "songs", "song").agg(F.min("at").alias("end"))
                              .select(*SESSION, F.concat("songs", F.array("song")).alias("songs"), "end"))
        counts = materialize(reached.groupBy("songs").agg(F.count("*").alias("sessions")).where(F.col("sessions") >= least))
        if counts.isEmpty():
            break
        found = found.unionByName(counts)
        tails = counts.select("songs", F.slice("songs", F.lit(2), F.size("songs") - 1).alias("shared"))
        heads = counts.select(F.slice("songs", F.lit(1), F.size("songs") - 1).alias("shared"), F.element_at("songs", -1).alias("song"))
        wanted = tails.join(heads, "shared").select("songs", "song")
    return found.select(F.concat_ws(",", "songs").alias("songs"), F.size("songs").alias("song_count"), "sessions")
