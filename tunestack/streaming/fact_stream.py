"""Append new plays from arriving log files to the songplays fact.

The log is read as a stream and the catalog as a static table, reduced once
(and checkpointed) to the best record per match key. Each micro-batch:

1. reduces its plays to one row per play with the same survivor rule as the
   batch builder, and matches them to the catalog;
2. drops plays whose id the fact already holds, reading only the fact's
   folders for the play dates present in the batch (a late play lands in its
   own date, so no watermark is needed and no late row is ever dropped);
3. writes its rows to ``play_date=<d>/batch_id=<n>`` folders, replacing only
   those, so a batch replayed after a failure rewrites its own output.

The checkpoint records which files were consumed, so a restart resumes
without loss, and a rerun without new files adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunestack.functions.columns import epoch_to_millis, play_key_hash
from tunestack.operators.matching import best_catalog_match, match_plays
from tunestack.plans.star import PLAY_KEY, SONGPLAY_COLUMNS, deduplicated_plays
from tunestack.session import materialize, read_stored


def fact_rows(plays: DataFrame, best: DataFrame, scale: int = 5) -> DataFrame:
    """Deduplicated plays matched to the reduced catalog, shaped as fact rows plus ``play_date``."""
    m = match_plays(plays, best, how="left", scale=scale)
    return m.select(play_key_hash(*PLAY_KEY).alias("songplay_id"), epoch_to_millis("ts").alias("start_time"),
                    "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
                    F.to_date(epoch_to_millis("ts")).alias("play_date"))


def _existing_ids(spark: SparkSession, out_path: str, dates: list, batch_id: int) -> DataFrame | None:
    fact = read_stored(spark, out_path)
    if fact is None:
        return None
    return fact.where(F.col("play_date").isin(dates) & (F.col("batch_id") < batch_id)).select("songplay_id")


def fact_batch_writer(best: DataFrame, out_path: str, scale: int = 5):
    """A ``foreachBatch`` function appending the batch's unseen plays to the fact."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = fact_rows(deduplicated_plays(batch), best, scale).persist()
        # The dates of one batch: a handful of values, used to prune the fact's folders.
        dates = [r[0] for r in rows.select("play_date").distinct().collect()]
        seen = _existing_ids(spark, out_path, dates, batch_id) if dates else None
        new = rows if seen is None else rows.join(seen, "songplay_id", "left_anti")
        # Rebalanced by date: a small batch becomes a few files, a large one is split by size.
        (new.withColumn("batch_id", F.lit(batch_id)).hint("rebalance", "play_date").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("play_date", "batch_id").parquet(out_path))
        rows.unpersist()
    return write


def start_fact_stream(spark: SparkSession, source_dir: str, schema: StructType, catalog: DataFrame,
                      out_path: str, checkpoint_dir: str, max_files_per_trigger: int = 1000, scale: int = 5,
                      available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Consume event files arriving in ``source_dir``, oldest first.

    Each batch reads the stored ids of its dates, so many files in one batch
    cost less than many batches.

    With ``file_format="json"`` these are the log files themselves, in folders
    of any depth; pass :data:`tunestack.schemas.RAW_EVENT` as ``schema``. Lines
    that cannot be read are no plays and add nothing.
    """
    best = materialize(best_catalog_match(catalog, scale))
    reader = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", False).format(file_format))
    if file_format == "json":
        reader = reader.option("recursiveFileLookup", True).option("pathGlobFilter", "*.json")
    events = reader.load(source_dir)
    if "log_file" not in schema.names:
        events = events.withColumn("log_file", F.col("_metadata.file_path"))
    writer = (events.writeStream.foreachBatch(fact_batch_writer(best, out_path, scale))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 hour")
    return writer.start()


def read_fact(spark: SparkSession, out_path: str) -> DataFrame:
    """The streamed fact with its declared columns."""
    return spark.read.parquet(out_path).select(*SONGPLAY_COLUMNS)
