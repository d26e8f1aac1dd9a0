"""Loading the raw input tables from a folder of Parquet files.

Each input table is one Parquet dataset named ``<folder>/<table>.parquet``.
Only the columns a plan uses are read: Spark prunes the rest at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunestack.session import configure

INPUT_TABLES = ("listen_log", "song_catalog", "event_csv", "log_lines", "user_roster")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(folder, name))


def listen_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "listen_log")


def song_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "song_catalog")


def event_csv(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "event_csv")


def log_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "log_lines")


def user_roster(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_roster")
