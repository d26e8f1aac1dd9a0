"""Keyed lookup tables fed from the CSV event export, and the questions they answer.

Each table holds one row per key; when lines repeat a key the last one wins,
in order of file name, then line number. That "last line" is a ``max`` over
(csv_file, line_no, payload), which is order-independent: the same tables
come out of one batch, many micro-batches, or a replay after a failure.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.functions.columns import is_int_text, parse_int_text, parse_number_text
from tunestack.operators.dedup import last_per_key

SESSION_KEY = ("session_id", "item_in_session")
USER_KEY = ("user_id", "session_id", "item_in_session")
SONG_KEY = ("song_title", "user_id")


def history_lines(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Kept export lines with parsed ids, and the quarantine of unreadable ones.

    Lines whose artist is the empty string are not history; of the rest, a
    line whose user, session or item number cannot be read is quarantined.
    """
    kept = rows.where(F.col("artist") != "")
    ok = F.coalesce(is_int_text("userId") & is_int_text("sessionId") & is_int_text("itemInSession"),
                    F.lit(False))
    flagged = kept.withColumn("_ok", ok)
    good = flagged.where(F.col("_ok")).select(
        "csv_file", "line_no",
        parse_int_text("userId").alias("user_id"),
        parse_int_text("sessionId").alias("session_id"),
        parse_int_text("itemInSession").alias("item_in_session"),
        "artist", F.col("song").alias("song_title"),
        F.col("firstName").alias("first_name"), F.col("lastName").alias("last_name"),
        F.col("length").alias("length_text"))
    bad = flagged.where(~F.col("_ok")).select("csv_file", "line_no",
                                               F.lit("unreadable number").alias("reason"))
    return good, bad


def _last_line(lines: DataFrame, keys, payload) -> DataFrame:
    order = [F.col("csv_file"), F.col("line_no")]
    return last_per_key(lines, list(keys), order, payload)


def session_history(lines: DataFrame) -> DataFrame:
    """Artist, title and length per (session_id, item_in_session)."""
    t = _last_line(lines, SESSION_KEY, ("artist", "song_title", "length_text"))
    return t.select(*SESSION_KEY, "artist", "song_title",
                    parse_number_text("length_text").alias("song_length"))


def user_history(lines: DataFrame) -> DataFrame:
    """Artist, title and the user's name per (user_id, session_id, item_in_session)."""
    return _last_line(lines, USER_KEY, ("artist", "song_title", "first_name", "last_name")).select(
        *USER_KEY, "artist", "song_title", "first_name", "last_name")


def song_history(lines: DataFrame) -> DataFrame:
    """The listener's name per (song_title, user_id); repeat plays collapse."""
    return _last_line(lines, SONG_KEY, ("first_name", "last_name")).select(
        *SONG_KEY, "first_name", "last_name")


def history_tables(rows: DataFrame) -> dict[str, DataFrame]:
    lines, quarantine = history_lines(rows)
    return {"session_history": session_history(lines), "user_history": user_history(lines),
            "song_history": song_history(lines), "quarantine": quarantine}


def _first(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def _smallest(rows: DataFrame, **asked: int | None):
    """The smallest key, compared in the order given, among rows that have the values asked for."""
    for name, value in asked.items():
        rows = rows if value is None else rows.where(F.col(name) == F.lit(value))
    return _first(rows.agg(F.min(F.struct(*asked))))


def session_item(session_hist: DataFrame, session_id: int | None = None,
                 item_in_session: int | None = None) -> DataFrame:
    """What was played at one session item (what is not given: the smallest key that fits)."""
    if session_id is None or item_in_session is None:
        pick = _smallest(session_hist, session_id=session_id, item_in_session=item_in_session)
        if pick is not None:
            session_id, item_in_session = pick[0], pick[1]
    return (session_hist.where((F.col("session_id") == F.lit(session_id))
                               & (F.col("item_in_session") == F.lit(item_in_session)))
            .select("artist", "song_title", "song_length"))


def user_session_items(user_hist: DataFrame, user_id: int | None = None,
                       session_id: int | None = None) -> DataFrame:
    """A user's items in one session, in item order (what is not given: smallest session, then user, that fits)."""
    if user_id is None or session_id is None:
        pick = _smallest(user_hist, session_id=session_id, user_id=user_id)
        if pick is not None:
            session_id, user_id = pick[0], pick[1]
    return (user_hist.where((F.col("user_id") == F.lit(user_id)) & (F.col("session_id") == F.lit(session_id)))
            .select("item_in_session", "artist", "song_title", "first_name", "last_name")
            .orderBy("item_in_session"))


def song_listeners(song_hist: DataFrame, song_title: str | None = None) -> DataFrame:
    """Users who listened to a title, one row per user, by user id (default: most listened title)."""
    if song_title is None:
        counts = song_hist.groupBy("song_title").agg(F.count(F.lit(1)).alias("n"))
        song_title = _first(counts.orderBy(F.col("n").desc(), F.col("song_title").asc()).select("song_title"))
    return (song_hist.where(F.col("song_title") == F.lit(song_title))
            .select("user_id", "first_name", "last_name").orderBy("user_id"))
