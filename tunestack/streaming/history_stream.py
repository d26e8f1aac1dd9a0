"""Keep the three history lookup tables current from arriving export rows.

Each micro-batch reduces its lines to the last line per key and writes that
as a delta; readers take, per key, the line latest by (csv_file, line_no)
over all deltas. Because "latest line" is a maximum, replays, restarts and
any split of the input into batches give the same final tables. No state
store is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunestack.functions.columns import parse_number_text
from tunestack.operators.dedup import last_per_key
from tunestack.plans import history
from tunestack.streaming.deltas import DeltaTable, latest_by
from tunestack.streaming.feeds import export_rows, number_lines, read_lines

_TABLES = {
    "session_history": (history.SESSION_KEY, ("artist", "song_title", "length_text")),
    "user_history": (history.USER_KEY, ("artist", "song_title", "first_name", "last_name")),
    "song_history": (history.SONG_KEY, ("first_name", "last_name")),
}
_ORDER = ("csv_file", "line_no")


def _latest_lines(lines: DataFrame, keys, payload) -> DataFrame:
    return last_per_key(lines, list(keys), [F.col(c) for c in _ORDER], [*_ORDER, *payload])


def delta_table(out_dir: str, name: str, snapshot_every: int = 50) -> DeltaTable:
    keys, payload = _TABLES[name]
    return DeltaTable(f"{out_dir}/{name}", latest_by(keys, [F.col(c) for c in _ORDER], [*_ORDER, *payload]),
                      snapshot_every)


def history_batch_writer(out_dir: str, snapshot_every: int = 50, text_lines: bool = False):
    """A ``foreachBatch`` function writing each table's per-batch latest lines and the quarantine.

    With ``text_lines`` a batch holds lines of CSV files, not their fields.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if text_lines:
            batch = batch.withColumn("place", F.monotonically_increasing_id()).persist()
        lines, quarantine = history.history_lines(export_rows(number_lines(batch)) if text_lines else batch)
        lines = lines.persist()
        for name, (keys, payload) in _TABLES.items():
            delta_table(out_dir, name, snapshot_every).write(_latest_lines(lines, keys, payload), batch_id)
        quarantine.hint("rebalance").write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")
        lines.unpersist()
        batch.unpersist()
    return write


def start_history_stream(spark: SparkSession, source_dir: str, schema: StructType | None, out_dir: str,
                         checkpoint_dir: str, max_files_per_trigger: int = 8, available_now: bool = True,
                         snapshot_every: int = 50, file_format: str = "parquet") -> StreamingQuery:
    """Consume export files arriving in ``source_dir``, oldest first.

    ``file_format="csv"`` reads the exports themselves, headed ``*.csv`` files
    in folders of any depth, and needs no schema; ``"parquet"`` reads rows that
    were staged with file and line number.
    """
    if file_format == "csv":
        rows = read_lines(spark, source_dir, "*.csv", max_files_per_trigger)
    else:
        rows = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
                .option("latestFirst", False).parquet(source_dir))
    writer = (rows.writeStream.foreachBatch(history_batch_writer(out_dir, snapshot_every, file_format == "csv"))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The current table: the latest line per key over all written batches."""
    keys, payload = _TABLES[name]
    t = delta_table(out_dir, name).read(spark)
    if name == "session_history":
        return t.select(*keys, "artist", "song_title", parse_number_text("length_text").alias("song_length"))
    return t.select(*keys, *payload)
