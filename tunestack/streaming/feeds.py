"""One songplays fact from two feeds of arriving files: JSON event logs and CSV exports.

Both feeds are read as lines of text, so that a line that is no event can be
told by file and line number. Each micro-batch splits its lines into events
and quarantine, reduces plays to one row each and matches them to the catalog.

Repeats of a play can arrive in any order and in either feed, so the first to
come must not win. The fact keeps the columns that decide between repeats. A
batch writes a play if it is new or beats the stored row, and a reader takes
the best row of each play: the outcome is that of all lines loaded at once.
Rows lie in ``play_date=<d>/batch_id=<n>`` folders. A batch reads only its own
dates and, run again after a failure, replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType

from tunestack.functions.columns import blank_to_null, epoch_to_millis, is_number_text, null_last, parse_number_text, play_key_hash
from tunestack.operators.dedup import first_per_key
from tunestack.operators.matching import best_catalog_match, match_plays
from tunestack.plans.star import PLAY_KEY, SONGPLAY_COLUMNS
from tunestack.schemas import CSV_EVENT_COLUMNS
from tunestack.session import materialize, read_stored
from tunestack.sources.json_events import json_object, whole_number

#: Where repeats of a play differ, the smallest of these values wins, nulls last.
DECIDING = ("level", "location", "user_agent", "song", "artist", "length")
WHOLE = {"userId": IntegerType(), "sessionId": IntegerType(), "itemInSession": IntegerType(), "ts": LongType()}
EVENT_FIELDS = {"level": "level", "location": "location", "userAgent": "user_agent", "song": "song", "artist": "artist", "page": "page"}
_CUT = "_cut"


def read_lines(spark: SparkSession, folder: str, pattern: str, max_files_per_trigger: int) -> DataFrame:
    """Lines of arriving files, with the file and the start of the block they were read from."""
    return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).option("latestFirst", False)
            .option("recursiveFileLookup", True).option("pathGlobFilter", pattern).text(folder)
            .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block")))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to lines with their ``place`` as ``monotonically_increasing_id`` gives it when they are read.

    A block of a file is read in order by one task, so a line's number is its
    place in the block plus the lines of the blocks before. Only one row a
    block is gathered for that.
    """
    blocks = lines.groupBy("file", "block").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("file", "block", (F.coalesce(before, F.lit(0)) - F.col("first") + 1).alias("offset"))
    return lines.join(blocks, ["file", "block"]).withColumn("line_no", F.col("place") + F.col("offset")).drop("place", "offset", "block")


def _csv_fields(line: Column) -> Column:
    schema = ", ".join(f"{c} string" for c in (*CSV_EVENT_COLUMNS, _CUT))
    return F.from_csv(line, schema, {"escape": '"', "columnNameOfCorruptRecord": _CUT})


def export_rows(lines: DataFrame) -> DataFrame:
    """csv_file, line_no and the text fields of numbered lines of CSV exports, headers left out; a missing field is empty text."""
    fields = lines.where("line_no > 1").select(F.col("file").alias("csv_file"), "line_no", _csv_fields(F.col("value")).alias("csv"))
    return fields.select("csv_file", "line_no", *[F.coalesce(F.col("csv")[c], F.lit("")).alias(c) for c in CSV_EVENT_COLUMNS])


def parse_lines(lines: DataFrame) -> DataFrame:
    """file, line_no and the event's fields of numbered lines; ``reason`` says why a line is no event, and is null for events.

    Files named ``*.csv`` are exports with a header; all others hold one JSON
    object a line. Numbers may be text, with spaces around, and whole floats
    count as whole numbers. A line with any other value there is no event.
    """
    is_csv, header = F.col("file").endswith(".csv"), F.lit(",".join(CSV_EVENT_COLUMNS))
    first = F.col("line_no") == 1
    heads = lines.where(is_csv & first).select("file", (F.replace("value", F.lit('"'), F.lit("")) == header).alias("known"))
    parsed = F.struct(F.when(is_csv, _csv_fields(F.col("value"))).alias("csv"), F.when(~is_csv, json_object(F.col("value"))).alias("json"))
    # Inlined from an array: a filter on plain columns would parse the line again for every field that it looks at.
    rows = lines.where(~(is_csv & first)).join(heads, "file", "left").select("file", "line_no", "known", F.inline(F.array(parsed)))

    def text(name: str) -> Column:
        other = F.col("json")[name]
        return F.when(is_csv, blank_to_null(F.col("csv")[name])).otherwise(other) if name in CSV_EVENT_COLUMNS else other

    numbers = {name: whole_number(text(name), kind) for name, kind in WHOLE.items()}
    readable = F.coalesce(is_number_text(text("length"), allow_blank=True), F.lit(True))
    for name, number in numbers.items():
        readable &= text(name).isNull() | (F.trim(text(name)) == "") | number.isNotNull()
    reason = (F.when(is_csv & ~F.coalesce("known", F.lit(False)), "unknown header")
              .when(is_csv & F.col("csv")[_CUT].isNotNull(), "not a record of the header's fields")
              .when(~is_csv & F.col("json").isNull(), "not a JSON object").when(~readable, "unreadable number"))
    rows = rows.withColumn("reason", reason)
    snake = {"userId": "user_id", "sessionId": "session_id", "itemInSession": "item_in_session", "ts": "ts"}
    return rows.select("file", "line_no", "reason", *[n.alias(snake[c]) for c, n in numbers.items()], parse_number_text(text("length")).alias("length"),
                       *[text(c).alias(name) for c, name in EVENT_FIELDS.items()])


def _rank() -> list[Column]:
    return [part for c in DECIDING for part in null_last(c)]


def plays_of(events: DataFrame, best: DataFrame, scale: int = 5) -> DataFrame:
    """One fact row for each play among ``events``, with the columns that decide between repeats and its date."""
    plays = first_per_key(events.where(F.col("page") == "NextSong"), list(PLAY_KEY), _rank(), DECIDING)
    start = epoch_to_millis("ts")
    return match_plays(plays, best, how="left", scale=scale).select(
        play_key_hash(*PLAY_KEY).alias("songplay_id"), start.alias("start_time"), "user_id", "session_id", *DECIDING, "song_id", "artist_id",
        F.to_date(start).alias("play_date"))


def best_rows(rows: DataFrame) -> DataFrame:
    """One row of each play: the one that wins among its repeats."""
    rest = [c for c in rows.columns if c not in ("songplay_id", *DECIDING)]
    return first_per_key(rows, ["songplay_id"], _rank(), [*DECIDING, *rest]).select(*rows.columns)


def feed_batch_writer(best: DataFrame, out_dir: str, scale: int = 5):
    """A ``foreachBatch`` function that adds a batch's plays to the fact and its bad lines to the quarantine."""
    path = f"{out_dir}/songplays"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        placed = batch.withColumn("place", F.monotonically_increasing_id()).persist()
        parsed = parse_lines(number_lines(placed)).persist()
        events, bad = parsed.where("reason IS NULL"), parsed.where("reason IS NOT NULL").select("file", "line_no", "reason")
        bad.hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        new = plays_of(events, best, scale).persist()
        stored = read_stored(spark, path)
        rows = new
        if stored is not None:
            # The dates of one batch: they say which folders hold the stored rows of its plays.
            dates = [r[0] for r in new.select("play_date").distinct().collect()]
            # A play without a time has no date.
            own = F.col("play_date").isin([d for d in dates if d]) | (F.col("play_date").isNull() if None in dates else F.lit(False))
            old = stored.where(own & (F.col("batch_id") < batch_id)).select(*new.columns)
            known = best_rows(old.join(new.select("songplay_id"), "songplay_id", "left_semi"))
            better = F.struct(*_rank())
            held = known.select("songplay_id", better.alias("held"))
            rows = (new.withColumn("own", better).join(held, "songplay_id", "left")
                    .where(F.col("held").isNull() | (F.col("own") < F.col("held"))).select(*new.columns))
        (rows.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "play_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("play_date", "batch_id").parquet(path))
        new.unpersist()
        parsed.unpersist()
        placed.unpersist()

    return write


def start_feeds(spark: SparkSession, json_dir: str, csv_dir: str, catalog: DataFrame, out_dir: str, checkpoint_dir: str,
                max_files_per_trigger: int = 200, scale: int = 5, available_now: bool = True, json_files: str = "*.json") -> StreamingQuery:
    """Consume event files that arrive in both folders, at any depth: ``json_files`` in one, ``*.csv`` in the other."""
    best = materialize(best_catalog_match(catalog, scale))
    lines = read_lines(spark, json_dir, json_files, max_files_per_trigger).unionByName(read_lines(spark, csv_dir, "*.csv", max_files_per_trigger))
    writer = lines.writeStream.foreachBatch(feed_batch_writer(best, out_dir, scale)).option("checkpointLocation", checkpoint_dir)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_feeds_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current fact."""
    return best_rows(spark.read.parquet(f"{out_dir}/songplays").drop("play_date", "batch_id")).select(*SONGPLAY_COLUMNS)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """file, line_no and reason of every line that is no event."""
    return spark.read.parquet(f"{out_dir}/quarantine").drop("batch_id")
