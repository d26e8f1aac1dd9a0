"""The CSV event export: typed staging with a quarantine, and CSV files.

Export rows keep every field as text. Staging reads ``itemInSession``,
``sessionId`` and ``userId`` as integers (``1033.0`` reads as 1033) and
``length`` as a number; a line whose numeric text cannot be read goes to
quarantine with its file and line number instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.columns import (
    blank_to_null, is_int_text, is_number_text, parse_int_text, parse_number_text,
)
from tunestack.schemas import CSV_KEPT_COLUMNS, RAW_CSV_EVENT

_INT_FIELDS = ("itemInSession", "sessionId", "userId")
_RENAMES = {"firstName": "first_name", "lastName": "last_name", "itemInSession": "item_in_session",
            "sessionId": "session_id", "userId": "user_id"}
STAGED_CSV_COLUMNS = ("csv_file", "line_no", "artist", "first_name", "gender", "item_in_session",
                      "last_name", "length", "level", "location", "session_id", "song", "user_id")


def readable_numbers(allow_blank: bool = True):
    """True when the line's integer fields and length all read cleanly (blank allowed)."""
    ok = is_number_text("length", allow_blank=allow_blank)
    for c in _INT_FIELDS:
        ok = ok & is_int_text(c, allow_blank=allow_blank)
    return F.coalesce(ok, F.lit(False))


def stage_csv_events(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed eleven-column staging rows and the quarantined (csv_file, line_no, reason) lines."""
    ok = readable_numbers(allow_blank=True)
    flagged = rows.withColumn("_ok", ok)
    good = flagged.where(F.col("_ok"))
    typed = []
    for c in CSV_KEPT_COLUMNS:
        name = _RENAMES.get(c, c)
        if c in _INT_FIELDS:
            typed.append(parse_int_text(c).alias(name))
        elif c == "length":
            typed.append(parse_number_text(c).alias(name))
        else:
            typed.append(blank_to_null(c).alias(name))
    staged = good.select("csv_file", "line_no", *typed).select(*STAGED_CSV_COLUMNS)
    quarantine = flagged.where(~F.col("_ok")).select(
        "csv_file", "line_no", F.lit("unreadable number").alias("reason"))
    return staged, quarantine


def read_csv_events(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV export files below ``path`` with every field as text.

    Headers are checked against the declared column names; quoted fields may
    hold commas, doubled quotes and line breaks. ``csv_file`` is the file name.
    """
    return (spark.read.schema(RAW_CSV_EVENT)
            .option("header", True).option("enforceSchema", False)
            .option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.csv")
            .csv(path)
            .withColumn("csv_file", F.col("_metadata.file_name")))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a headed CSV folder with every field quoted and inner quotes doubled.

    Spaces and empty text are written exactly; nothing is trimmed.
    """
    (df.write.mode(mode)
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", "").option("encoding", "UTF-8")
     .csv(path))


def read_text_csv(spark: SparkSession, path: str, columns) -> DataFrame:
    """Read a headed CSV folder back as text columns, empty text kept as empty text."""
    schema = ", ".join(f"`{c}` string" for c in columns)
    return (spark.read.schema(schema)
            .option("header", True).option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "").option("nullValue", None)
            .csv(path))
