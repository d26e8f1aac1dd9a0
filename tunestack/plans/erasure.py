"""Erasing users who must be forgotten from stored tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.operators.dedup import last_per_key
from tunestack.operators.loads import write_parquet
from tunestack.plans import history
from tunestack.session import is_complete, materialize, remove_own

REPORT = "table_name string, rows_before bigint, rows_erased bigint, rows_after bigint"


def erase_rows(spark: SparkSession, path: str, gone: DataFrame) -> tuple[int, int]:
    """Replace the stored table by its rows that have no key in ``gone``; the numbers of rows before and after.

    Rows with a null key stay. What stays is written to ``<path>.kept`` first,
    since a folder cannot be read while it is replaced. If a run breaks off in
    between, that copy is whole, and the next run puts it in place before
    anything else. A table without such rows is not touched.
    """
    kept_path = f"{path}.kept"
    if is_complete(spark, kept_path):
        write_parquet(spark.read.parquet(kept_path), path)
    stored = spark.read.parquet(path)
    before, gone = stored.count(), gone.distinct()
    erased = stored.join(gone, gone.columns, "left_semi").count()
    if erased or is_complete(spark, kept_path):
        write_parquet(stored.join(gone, gone.columns, "left_anti").select(*stored.columns), kept_path)
        write_parquet(spark.read.parquet(kept_path), path)
        remove_own(spark, kept_path)
    return before, before - erased


def erase_users(spark: SparkSession, paths: Mapping[str, str], user_ids: DataFrame, lines: DataFrame) -> DataFrame:
    """Erase users (column user_id) from the stored star and lookup tables; rows before, erased and after of each table.

    session_history holds no user ids: its rows go where the export line they
    came from, the last one of its key in ``lines``, is of an erased user.
    """
    gone = materialize(user_ids.select(F.col("user_id").cast("int").alias("user_id")).distinct())
    owners = last_per_key(lines, list(history.SESSION_KEY), [F.col("csv_file"), F.col("line_no")], ("user_id",))
    report = []
    for name, path in paths.items():
        keys = owners.join(gone, "user_id").select(*history.SESSION_KEY) if name == "session_history" else gone
        before, after = erase_rows(spark, path, keys)
        report.append((name, before, before - after, after))
    return spark.createDataFrame(report, REPORT)
