"""Explicit schemas of raw inputs, staging tables and the eight output tables.

Raw files are always read with these schemas, never inferred, so that a
stray value cannot change a column's type between runs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType,
)

from tunestack.functions.columns import DURATION_TYPE, WHOLE_TYPE


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One JSON record of a daily event log file, as the app writes it.
RAW_EVENT = _struct(
    ("artist", StringType()), ("auth", StringType()), ("firstName", StringType()),
    ("gender", StringType()), ("itemInSession", IntegerType()), ("lastName", StringType()),
    ("length", DoubleType()), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", DoubleType()),
    ("sessionId", IntegerType()), ("song", StringType()), ("status", IntegerType()),
    ("ts", LongType()), ("userAgent", StringType()), ("userId", StringType()),
)

# The same record with every field read as text: numbers and strings both
# arrive as their JSON text and are cast afterwards, so a quoted number or a
# number in a text field is never silently lost.
RAW_EVENT_TEXT = _struct(*[(f.name, StringType()) for f in RAW_EVENT.fields])

# One JSON record of a song catalog file.
RAW_SONG = _struct(
    ("num_songs", IntegerType()), ("artist_id", StringType()), ("artist_latitude", DoubleType()),
    ("artist_longitude", DoubleType()), ("artist_location", StringType()),
    ("artist_name", StringType()), ("song_id", StringType()), ("title", StringType()),
    ("duration", DoubleType()), ("year", IntegerType()),
)

# The 17 text columns of the CSV event export, in file order.
CSV_EVENT_COLUMNS = (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts", "userId",
)
RAW_CSV_EVENT = _struct(*[(c, StringType()) for c in CSV_EVENT_COLUMNS])

# The eleven columns the history loader keeps from the CSV export.
CSV_KEPT_COLUMNS = (
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
)

# Typed staging table of events, the warehouse's bulk-load target.
STAGING_EVENTS = _struct(
    ("artist", StringType()), ("auth", StringType()), ("firstname", StringType()),
    ("gender", StringType()), ("iteminsession", IntegerType()), ("lastname", StringType()),
    ("length", DURATION_TYPE), ("level", StringType()), ("location", StringType()),
    ("method", StringType()), ("page", StringType()), ("registration", WHOLE_TYPE),
    ("sessionid", IntegerType()), ("song", StringType()), ("status", IntegerType()),
    ("ts", LongType()), ("useragent", StringType()), ("userid", IntegerType()),
)

# Typed staging table of catalog records.
STAGING_SONGS = _struct(
    ("num_songs", IntegerType()), ("artist_id", StringType()), ("artist_name", StringType()),
    ("artist_location", StringType()), ("artist_latitude", DURATION_TYPE),
    ("artist_longitude", DURATION_TYPE), ("song_id", StringType()), ("title", StringType()),
    ("duration", DURATION_TYPE), ("year", IntegerType()),
)

# The eight output tables and their declared column types.
SONGPLAYS = _struct(
    ("songplay_id", StringType()), ("start_time", TimestampType()), ("user_id", IntegerType()),
    ("level", StringType()), ("song_id", StringType()), ("artist_id", StringType()),
    ("session_id", IntegerType()), ("location", StringType()), ("user_agent", StringType()),
)
USERS = _struct(
    ("user_id", IntegerType()), ("first_name", StringType()), ("last_name", StringType()),
    ("gender", StringType()), ("level", StringType()),
)
SONGS = _struct(
    ("song_id", StringType()), ("title", StringType()), ("artist_id", StringType()),
    ("year", IntegerType()), ("duration", DURATION_TYPE),
)
ARTISTS = _struct(
    ("artist_id", StringType()), ("name", StringType()), ("location", StringType()),
    ("latitude", DURATION_TYPE), ("longitude", DURATION_TYPE),
)
TIME = _struct(
    ("start_time", TimestampType()), ("hour", IntegerType()), ("day", IntegerType()),
    ("week", IntegerType()), ("month", IntegerType()), ("year", IntegerType()),
    ("weekday", StringType()),
)
SESSION_HISTORY = _struct(
    ("session_id", IntegerType()), ("item_in_session", IntegerType()), ("artist", StringType()),
    ("song_title", StringType()), ("song_length", DoubleType()),
)
USER_HISTORY = _struct(
    ("user_id", IntegerType()), ("session_id", IntegerType()), ("item_in_session", IntegerType()),
    ("artist", StringType()), ("song_title", StringType()), ("first_name", StringType()),
    ("last_name", StringType()),
)
SONG_HISTORY = _struct(
    ("song_title", StringType()), ("user_id", IntegerType()), ("first_name", StringType()),
    ("last_name", StringType()),
)

OUTPUT_TABLES: dict[str, StructType] = {
    "songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME,
    "session_history": SESSION_HISTORY, "user_history": USER_HISTORY, "song_history": SONG_HISTORY,
}

# Key columns of each output table.
TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "songplays": ("songplay_id",), "users": ("user_id",), "songs": ("song_id",),
    "artists": ("artist_id",), "time": ("start_time",),
    "session_history": ("session_id", "item_in_session"),
    "user_history": ("user_id", "session_id", "item_in_session"),
    "song_history": ("song_title", "user_id"),
}
