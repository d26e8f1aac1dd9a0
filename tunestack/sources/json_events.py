"""JSON event logs and catalog files: explicit-schema staging, quarantine and file scans.

Raw lines are parsed with ``from_json`` against a declared schema in which
every field is text; numbers and strings both arrive as their JSON text and
are cast afterwards, so a quoted number is read, not silently nulled. A line
that is not one JSON object is quarantined with its file and line number.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType

from tunestack.functions.columns import (
    DURATION_TYPE, WHOLE_TYPE, file_date, round_half_up, truncate_utf8,
)
from tunestack.schemas import RAW_EVENT, RAW_SONG, STAGING_EVENTS

_ANY_OBJECT = "map<string,string>"
_SNAKE = {"firstName": "first_name", "itemInSession": "item_in_session", "lastName": "last_name",
          "sessionId": "session_id", "userAgent": "user_agent", "userId": "user_id"}
#: Where an event line has the value of each staging column, in column order.
EVENT_PATHS = ("$.artist", "$.auth", "$.firstName", "$.gender", "$.itemInSession", "$.lastName", "$.length", "$.level", "$.location",
               "$.method", "$.page", "$.registration", "$.sessionId", "$.song", "$.status", "$.ts", "$.userAgent", "$.userId")


def whole_number(text: Column, dtype) -> Column:
    """Number text with a whole value (``12``, `` 12``, ``12.0``) as ``dtype``; anything else is null."""
    number = F.trim(text).try_cast(DecimalType(38, 10))
    return F.when(number == F.floor(number), number.try_cast(dtype))


def _typed_field(name: str, text: Column, dtype) -> Column:
    if name in ("userId", "sessionId", "userid", "sessionid"):
        return whole_number(text, IntegerType())
    if name.lower() == "length":
        return text.try_cast(DURATION_TYPE)
    if name.lower() == "registration":
        return text.try_cast(WHOLE_TYPE)
    if isinstance(dtype, (IntegerType, LongType)):
        return whole_number(text, dtype)
    return text


def json_object(line: Column) -> Column:
    """The fields of a line that is exactly one JSON object, as text by name; null for any other line.

    The line is parsed as the content of an array, so text behind the object
    or a second object shows.
    """
    parsed = F.from_json(F.concat(F.lit("["), line, F.lit("]")), f"array<{_ANY_OBJECT}>", {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when(F.size(parsed) == 1, F.get(parsed, 0))


def stage_log_lines(lines: DataFrame, line: str = "line") -> tuple[DataFrame, DataFrame]:
    """Typed staging rows (snake-case names) and the quarantine of lines that are not records.

    Each line is parsed once, into a text map: a null map marks a line that
    is not one JSON object; fields bind by exact name (unknown ones are
    ignored, missing ones null). ``userId`` and ``sessionId`` may be JSON
    numbers or text.
    """
    parsed = lines.withColumn("_m", json_object(F.col(line))).withColumn("_ok", F.col("_m").isNotNull())
    typed = [_typed_field(f.name, F.col("_m")[f.name], f.dataType).alias(_SNAKE.get(f.name, f.name))
             for f in RAW_EVENT.fields]
    good = parsed.where(F.col("_ok")).select("log_file", "line_no", *typed)
    bad = parsed.where(~F.col("_ok")).select(
        "log_file", "line_no",
        F.when(F.trim(F.col(line)) == "", "empty line").otherwise("not a JSON object").alias("reason"))
    return good, bad


def stage_json_auto(lines: DataFrame, line: str = "line", width: int = 256) -> tuple[DataFrame, DataFrame]:
    """Bulk-load JSON lines into the staging columns, binding keys to column names ignoring case.

    Returns the staging rows and a one-row count of skipped lines. Text is
    cut to ``width`` UTF-8 bytes at a character boundary.
    """
    parsed = lines.select(F.map_entries(json_object(F.col(line))).alias("_kv")).where(F.col("_kv").isNotNull())

    def field(name: str) -> Column:
        hits = F.filter(F.col("_kv"), lambda e: F.lower(e["key"]) == name)
        return F.get(hits, 0)["value"]

    cols = []
    for f in STAGING_EVENTS.fields:
        text = field(f.name)
        if isinstance(f.dataType, StringType):
            cols.append(truncate_utf8(text, width).alias(f.name))
        else:
            cols.append(_typed_field(f.name, text, f.dataType).cast(f.dataType).alias(f.name))
    staged = parsed.select(*cols)
    skipped = lines.agg(F.count_if(json_object(F.col(line)).isNull()).alias("skipped_lines"))
    return staged, skipped


def stage_json_paths(lines: DataFrame, paths: Sequence[str] = EVENT_PATHS, line: str = "line",
                     width: int = 256) -> tuple[DataFrame, DataFrame]:
    """Bulk-load JSON lines into the staging columns through one JSON path per column.

    Paths are case-sensitive and may lead into nested values (``$.a.b[0]``);
    one that finds nothing gives null. Returns the staging rows and a one-row
    count of skipped lines. Text is cut to ``width`` UTF-8 bytes at a
    character boundary.
    """
    names = [_SNAKE.get(path[2:], path[2:]) for path in EVENT_PATHS]
    if len(paths) != len(names):
        raise ValueError(f"{len(names)} paths are needed, one for each of {', '.join(names)}; {len(paths)} were given")
    parsed = lines.select(F.col(line).alias("_line"), json_object(F.col(line)).alias("_fields")).where(F.col("_fields").isNotNull())

    def found(path: str) -> Column:
        # Plain names come from the one parse of the line; only deeper paths read it again.
        top = re.fullmatch(r"\$\.(\w+)", path)
        return F.col("_fields")[top[1]] if top else F.get_json_object("_line", path)

    cols = []
    for name, path, field in zip(names, paths, STAGING_EVENTS.fields):
        text = found(path)
        typed = truncate_utf8(text, width) if isinstance(field.dataType, StringType) else _typed_field(name, text, field.dataType)
        cols.append(typed.alias(name))
    skipped = lines.agg(F.count_if(json_object(F.col(line)).isNull()).alias("skipped_lines"))
    return parsed.select(*cols), skipped


def stage_catalog(catalog: DataFrame, width: int = 256) -> DataFrame:
    """Typed catalog staging: coordinates and durations as decimal(18,5), text cut to ``width`` bytes."""
    cols = []
    for name in ("num_songs", "artist_id", "artist_name", "artist_location", "artist_latitude",
                 "artist_longitude", "song_id", "title", "duration", "year"):
        dtype = dict(catalog.dtypes)[name]
        if dtype == "string":
            cols.append(truncate_utf8(name, width).alias(name))
        elif dtype == "double":
            cols.append(round_half_up(name).alias(name))
        else:
            cols.append(F.col(name))
    return catalog.select(*cols)


def stage_events_typed(log: DataFrame) -> DataFrame:
    """The event log as the typed staging table (lower-case names, decimal length and registration)."""
    t = F.trim(F.col("userId"))
    return log.select(
        "artist", "auth", F.col("firstName").alias("firstname"), "gender",
        F.col("itemInSession").alias("iteminsession"), F.col("lastName").alias("lastname"),
        round_half_up("length").alias("length"), "level", "location", "method", "page",
        F.col("registration").try_cast(WHOLE_TYPE).alias("registration"),
        F.col("sessionId").alias("sessionid"), "song", "status", "ts",
        F.col("userAgent").alias("useragent"),
        F.when(t.rlike(r"^[+-]?[0-9]+$"), t.try_cast("int")).alias("userid"),
        "log_file")


def scan_first_record(catalog: DataFrame) -> DataFrame:
    """The first record (rec_no 1) of each catalog file; identical repeats give one row."""
    cols = [c for c in catalog.columns if c != "rec_no"]
    return catalog.where(F.col("rec_no") == 1).select(*cols).distinct()


def scan_json_tree_rows(catalog: DataFrame, root: str = "song_data/A/", path: str = "song_file") -> DataFrame:
    """Records whose source file lies below ``root`` (at any depth) and ends with ``.json``."""
    p = F.col(path)
    return catalog.where(p.startswith(root) & p.endswith(".json"))


def read_json_tree(spark: SparkSession, root: str, schema=RAW_SONG) -> DataFrame:
    """Read every ``*.json`` file anywhere below ``root`` with a declared schema.

    Adds ``source_file``; a malformed line becomes a ``_corrupt_record`` row
    rather than a silently null record.
    """
    schema = schema.add("_corrupt_record", StringType(), True)
    return (spark.read.schema(schema)
            .option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
            .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt_record")
            .json(root)
            .withColumn("source_file", F.col("_metadata.file_path")))


def read_first_records(spark: SparkSession, root: str, schema=RAW_SONG) -> DataFrame:
    """Only the first JSON record of each file below ``root``, as a row-at-a-time loader reads them."""
    whole = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
             .text(root, wholetext=True))
    first = F.substring_index(F.col("value"), "\n", 1)
    return whole.select(F.col("_metadata.file_path").alias("source_file"),
                        F.from_json(first, schema).alias("r")).select("source_file", "r.*")


def infer_json(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON lines with a schema inferred from the data rather than declared."""
    return spark.read.option("mode", "PERMISSIVE").json(path)


def date_slice_paths(root: str, from_date: str, to_date: str, pattern: str = "{y}/{m}/{d}-events*.json") -> list[str]:
    """Globs for the daily log files of a date range (month folders are not zero-padded)."""
    import datetime as dt
    d0, d1 = dt.date.fromisoformat(from_date), dt.date.fromisoformat(to_date)
    out = []
    while d0 <= d1:
        out.append(f"{root.rstrip('/')}/" + pattern.format(y=d0.year, m=d0.month, d=d0.isoformat()))
        d0 += dt.timedelta(days=1)
    return out


def read_date_slice(spark: SparkSession, root: str, from_date: str, to_date: str) -> DataFrame:
    """Read the daily event log files of a date range with the declared schema, adding ``load_date``."""
    days = [p[len(root.rstrip("/")) + 1:] for p in date_slice_paths(root, from_date, to_date)]
    # One glob with alternatives: days without a file are skipped instead of failing the read.
    glob = f"{root.rstrip('/')}/{{{','.join(days)}}}"
    return (spark.read.schema(RAW_EVENT).json(glob)
            .withColumn("log_file", F.col("_metadata.file_path"))
            .withColumn("load_date", file_date(F.col("_metadata.file_name"))))


def stage_date_range(log: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """Event rows of the log files dated within [from_date, to_date], with ``load_date``."""
    d = file_date("log_file")
    return (log.withColumn("load_date", d)
            .where((F.col("load_date") >= F.to_date(F.lit(from_date)))
                   & (F.col("load_date") <= F.to_date(F.lit(to_date)))))
