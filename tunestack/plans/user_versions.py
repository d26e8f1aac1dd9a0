"""Users' names, gender and levels over time, with validity periods.

What the log says of a user at each moment is kept in a table of states.
Versions are derived from all states, so files can arrive late and in any
order and the versions come out the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.functions.columns import PLAY_PAGE, parse_int_text, parse_user_id
from tunestack.operators.dedup import last_per_key
from tunestack.operators.loads import append_missing, write_parquet
from tunestack.operators.ordered import latest_at, with_previous
from tunestack.session import read_stored

VALUES = ("first_name", "last_name", "gender", "level")
HOUR = 3_600_000_000  # microseconds
STATES = ["user_id", "at", "session_id", "item", "digest"]


def user_states(log: DataFrame) -> DataFrame:
    """One row for each user and moment (``at``, microseconds): the values of the last row by session, then item."""
    rows = log.select(parse_user_id("userId").cast("long").alias("user_id"), (F.col("ts") * 1000).alias("at"),
                      F.coalesce("sessionId", F.lit(-1)).alias("session_id"), F.coalesce("itemInSession", F.lit(-1)).alias("item"),
                      F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"), "gender", "level")
    return last_state(rows.where(F.col("user_id").isNotNull() & F.col("at").isNotNull()))


def last_state(rows: DataFrame) -> DataFrame:
    payload = ("session_id", "item", *VALUES)
    last = last_per_key(rows, ["user_id", "at"], [F.col(c) for c in payload], payload)
    return last.withColumn("digest", F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in VALUES]))


def add_states(log: DataFrame, path: str) -> None:
    """Add the states of log files to the stored ones. Adding a file again adds nothing."""
    if read_stored(log.sparkSession, path) is None:
        write_parquet(user_states(log), path)
    else:
        append_missing(log.sparkSession, path, user_states(log), STATES)


def user_versions(states: DataFrame, roster: DataFrame) -> DataFrame:
    """One row for each stretch of time in which a user's values stay the same.

    The roster gives a user's state at ``updated_at``; states up to then are
    ignored. ``valid_to`` is null for the current version.
    """
    at = F.unix_micros(F.col("updated_at").cast("timestamp"))
    known = last_per_key(roster.where(F.col("user_id").isNotNull()).withColumn("at", at), ["user_id"], [F.col("at")], ("at", *VALUES))
    known = known.withColumn("user_id", F.col("user_id").cast("long"))
    # Files loaded apart can each hold a row of the same moment. Joined by day, so that a busy user is many keys.
    later = last_state(states).withColumn("day", F.floor(F.col("at") / (24 * HOUR)))
    days = later.select("user_id", "day").distinct().join(known.select("user_id", F.col("at").alias("from")), "user_id")
    later = later.join(days, ["user_id", "day"], "left").where(F.col("from").isNull() | (F.col("at") > F.col("from")))
    rows = known.select("user_id", "at", *VALUES).union(later.select("user_id", "at", *VALUES))
    rows = with_previous(rows.select("user_id", "at", F.struct(*VALUES).alias("values")), ["user_id"], ["at"], "values", "at", HOUR)
    starts = rows.where(~F.col("_has_prev") | ~F.col("values").eqNullSafe(F.col("_prev"))).select("user_id", "at", "values", (-F.col("at")).alias("back"))
    # Backwards in time, the row before is the next version.
    return with_previous(starts, ["user_id"], ["back"], "at", "back", 24 * HOUR).select(
        "user_id", "values.*", F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("_prev").alias("valid_to"))


def merge_user_versions(log: DataFrame, roster: DataFrame, out_dir: str) -> str:
    """Add log files to the states below ``out_dir`` and replace the versions table there; returns its path."""
    add_states(log, f"{out_dir}/states")
    return write_parquet(user_versions(log.sparkSession.read.parquet(f"{out_dir}/states"), roster), f"{out_dir}/user_versions")


def profile_at_play(lines: DataFrame, versions: DataFrame) -> DataFrame:
    """Plays of the CSV export with the name, gender and level that the user's versions hold for that moment.

    Lines that are no play, or whose user or time is no whole number, are left
    out; plays before a user's first version stay, with nulls.
    """
    at = parse_int_text("ts", "bigint")
    plays = (lines.where(F.col("page") == PLAY_PAGE)
             .select("csv_file", "line_no", parse_int_text("userId", "bigint").alias("user_id"), (at * 1000).alias("at"))
             .where(F.col("user_id").isNotNull() & F.col("at").isNotNull()))
    states = versions.select("user_id", F.unix_micros("valid_from").alias("at"), *VALUES, "valid_from")
    found = latest_at(plays, states, ["user_id"], "at", "version", 24 * HOUR)
    return found.select("csv_file", "line_no", "user_id", F.timestamp_micros("at").alias("played_at"),
                        *[F.col("version")[c].alias(c) for c in (*VALUES, "valid_from")])
