"""Built-in column expressions used by every builder.

All of these stay inside Spark's code generation: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

__all__ = [
    "DURATION_TYPE", "WHOLE_TYPE", "as_col", "blank_to_null", "parse_user_id",
    "parse_int_text", "is_int_text", "parse_number_text", "is_number_text",
    "round_half_up", "epoch_to_millis", "epoch_to_seconds", "epoch_date",
    "epoch_hour_start", "calendar_parts", "weekday_name", "weekday_name_padded",
    "weekday_from_one", "weekday_from_zero", "session_time_key", "play_key_hash",
    "truncate_utf8", "file_date", "is_play", "PLAY_PAGE", "null_last",
]

# Five decimal places: the finest scale any catalog or event column declares.
DURATION_TYPE = DecimalType(18, 5)
# Whole numbers too long for int, such as epoch milliseconds.
WHOLE_TYPE = DecimalType(18, 0)
# The page value that marks a song play.
PLAY_PAGE = "NextSong"

_INT_TEXT = r"^[+-]?[0-9]+$"
_WHOLE_FLOAT_TEXT = r"^([+-]?[0-9]+)(\.0*)?$"
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Empty text becomes null; anything else is kept as stored."""
    c = as_col(c)
    return F.when(c != "", c)


def parse_user_id(c) -> Column:
    """Decimal user id text, spaces trimmed, as int; blank or unreadable is null."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(_INT_TEXT), t.try_cast("int"))


def row_digest(columns) -> tuple[Column, Column]:
    """Two hashes, ``_digest_1`` and ``_digest_2``, that are equal for identical rows only: together 128 bits.

    The hash passes over nulls, so whether a value is null is hashed as well.
    """
    values, nulls = [F.col(c) for c in columns], [F.col(c).isNull() for c in columns]
    return F.xxhash64(*values, *nulls).alias("_digest_1"), F.xxhash64(*nulls, *values).alias("_digest_2")


def is_int_text(c, allow_blank: bool = False) -> Column:
    """True when trimmed text is an integer, a whole float such as ``1033.0`` included."""
    t = F.trim(as_col(c))
    ok = t.rlike(_WHOLE_FLOAT_TEXT) & F.regexp_extract(t, _WHOLE_FLOAT_TEXT, 1).try_cast("int").isNotNull()
    return (ok | (t == "")) if allow_blank else ok


def parse_int_text(c, dtype: str = "int") -> Column:
    """Trimmed integer text (``12``, `` 12``, ``1033.0``) as ``dtype``; anything else is null."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(_WHOLE_FLOAT_TEXT), F.regexp_extract(t, _WHOLE_FLOAT_TEXT, 1).try_cast(dtype))


def is_number_text(c, allow_blank: bool = False) -> Column:
    """True when trimmed text is a plain decimal number (no NaN, no words)."""
    t = F.trim(as_col(c))
    ok = t.rlike(_NUMBER_TEXT)
    return (ok | (t == "")) if allow_blank else ok


def parse_number_text(c) -> Column:
    """Trimmed decimal number text as double; empty or non-numeric text is null."""
    t = F.trim(as_col(c))
    return F.when(t.rlike(_NUMBER_TEXT), t.try_cast("double"))


def round_half_up(c, scale: int = 5) -> Column:
    """Round half-up to ``scale`` places as a decimal, the type used for matching."""
    return as_col(c).try_cast(DecimalType(18, scale))


def epoch_to_millis(ts) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(as_col(ts))


def epoch_to_seconds(ts) -> Column:
    """Epoch milliseconds cut down to whole seconds (integer division) as a timestamp."""
    return F.timestamp_seconds(F.floor(as_col(ts) / 1000))


def epoch_date(ts) -> Column:
    """UTC calendar date of epoch milliseconds, independent of the session zone."""
    return F.date_from_unix_date(F.floor(as_col(ts) / 86_400_000).cast("int"))


def epoch_hour_start(ts) -> Column:
    """Epoch milliseconds cut down to the hour, as a timestamp."""
    return F.timestamp_seconds(F.floor(as_col(ts) / 3_600_000) * 3600)


def weekday_name(d) -> Column:
    """English day name with a capital first letter, such as ``Sunday``."""
    return F.date_format(as_col(d), "EEEE")


def weekday_name_padded(d) -> Column:
    """Lower-case day name right-padded with spaces to 9 characters."""
    return F.rpad(F.lower(weekday_name(d)), 9, " ")


def weekday_from_one(d) -> Column:
    """Sunday 1 to Saturday 7."""
    return F.dayofweek(as_col(d))


def weekday_from_zero(d) -> Column:
    """Sunday 0 to Saturday 6."""
    return F.dayofweek(as_col(d)) - 1


def calendar_parts(start_time) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday name of a UTC timestamp."""
    t = as_col(start_time)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        weekday_name(t).alias("weekday"),
    ]


def session_time_key(session_id, ts) -> Column:
    """MD5 of session id followed directly by the second-grain UTC time text.

    Collides for two plays of one session within a second; null for a null
    session, as the hashed concatenation is null then.
    """
    text = F.date_format(epoch_to_seconds(ts), "yyyy-MM-dd HH:mm:ss")
    return F.md5(F.concat(as_col(session_id).cast("string"), text))


def play_key_hash(*cols) -> Column:
    """Lower-case hex MD5 of the values joined by ``|``, nulls as empty text."""
    parts = [F.coalesce(as_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("|", *parts))


def truncate_utf8(c, max_bytes: int = 256) -> Column:
    """Cut text to its longest prefix of whole characters within ``max_bytes`` UTF-8 bytes.

    A byte prefix that ends inside a character is not valid UTF-8; stepping
    back at most three bytes reaches a character boundary.
    """
    c = as_col(c)
    raw = F.encode(c, "UTF-8")
    prefixes = [
        F.try_validate_utf8(F.substring(raw, 1, max_bytes - k).cast("string"))
        for k in range(4)
    ]
    return F.when(F.octet_length(c) <= max_bytes, c).otherwise(F.coalesce(*prefixes))


def file_date(path) -> Column:
    """The ``yyyy-MM-dd`` date written in a daily file's name."""
    return F.to_date(F.regexp_extract(as_col(path), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def is_play(page="page") -> Column:
    return as_col(page) == PLAY_PAGE


def null_last(c) -> list[Column]:
    """Sort-key pair that orders nulls after every value inside a struct."""
    c = as_col(c)
    return [c.isNull(), c]
