"""Plays and listeners per hour of event time, from the event log read as a stream.

Each micro-batch reduces its plays to distinct play keys, drops keys already
counted (reading only the stored keys of the days present in the batch, so
a play counts in its own hour however late it arrives), stores the new keys
under ``day_id=<d>/batch_id=<n>`` and writes the new plays per hour and the
new (hour, user) pairs as deltas. Readers sum the plays and count distinct
users per hour. A replayed batch rewrites exactly its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tunestack.functions.columns import PLAY_PAGE, epoch_hour_start
from tunestack.plans.events import PLAY_KEY_RAW
from tunestack.streaming.deltas import DeltaTable
from tunestack.session import read_stored


def plays_table(out_dir: str, snapshot_every: int = 50) -> DeltaTable:
    return DeltaTable(f"{out_dir}/plays",
                      lambda rows: rows.groupBy("hour_start").agg(F.sum("plays").alias("plays")), snapshot_every)


def listeners_table(out_dir: str, snapshot_every: int = 50) -> DeltaTable:
    return DeltaTable(f"{out_dir}/listeners", lambda rows: rows.distinct(), snapshot_every)


def _seen_keys(spark: SparkSession, keys_path: str, days: list, batch_id: int) -> DataFrame | None:
    stored = read_stored(spark, keys_path)
    if stored is None:
        return None
    return stored.where(F.col("day_id").isin(days) & (F.col("batch_id") < batch_id)).select(*PLAY_KEY_RAW)


def hourly_batch_writer(out_dir: str, snapshot_every: int = 50):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = F.trim(F.col("userId"))
        plays = (batch.where(F.col("page") == PLAY_PAGE).select(*PLAY_KEY_RAW).distinct()
                 .withColumn("u", F.when(t != "", t))
                 .withColumn("day_id", F.floor(F.col("ts") / 86_400_000))).persist()
        # The days of one batch: a bounded handful, used to prune the stored keys.
        days = [r[0] for r in plays.select("day_id").distinct().collect()]
        seen = _seen_keys(spark, f"{out_dir}/keys", days, batch_id) if days else None
        if seen is not None:
            cond = [plays[k].eqNullSafe(seen[k]) for k in PLAY_KEY_RAW]
            new = plays.join(seen, cond, "left_anti")
        else:
            new = plays
        new = new.persist()
        (new.select(*PLAY_KEY_RAW, "day_id").withColumn("batch_id", F.lit(batch_id))
         .hint("rebalance", "day_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("day_id", "batch_id").parquet(f"{out_dir}/keys"))
        hourly = new.select(epoch_hour_start("ts").alias("hour_start"), "u")
        plays_table(out_dir, snapshot_every).write(
            hourly.groupBy("hour_start").agg(F.count(F.lit(1)).alias("plays")), batch_id)
        listeners_table(out_dir, snapshot_every).write(hourly.where(F.col("u").isNotNull()).distinct(), batch_id)
        new.unpersist()
        plays.unpersist()
    return write


def start_hourly_stream(spark: SparkSession, source_dir: str, schema: StructType, out_dir: str,
                        checkpoint_dir: str, max_files_per_trigger: int = 1000,
                        available_now: bool = True, snapshot_every: int = 50) -> StreamingQuery:
    events = (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
              .option("latestFirst", False).parquet(source_dir))
    writer = (events.writeStream.foreachBatch(hourly_batch_writer(out_dir, snapshot_every))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def current_hourly(spark: SparkSession, out_dir: str) -> DataFrame:
    plays = plays_table(out_dir).read(spark)
    users = listeners_table(out_dir).read(spark).groupBy("hour_start").agg(F.count_distinct("u").alias("listeners"))
    return (plays.join(users, "hour_start", "left")
            .select("hour_start", "plays", F.coalesce("listeners", F.lit(0).cast("long")).alias("listeners")))
