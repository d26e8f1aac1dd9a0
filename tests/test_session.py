"""A task reads a bounded part of a file, however large the file is."""

from pyspark.sql import functions as F

from tests.test_jobs import fresh
from tunestack.session import RECOMMENDED_CONF


def test_large_files_are_read_in_small_parts(spark):
    path = f"{fresh()}/rows"
    # One file of about 40 MB that does not compress.
    spark.range(0, 5_000_000, 1, 1).select(F.rand(1).alias("x")).write.option("parquet.block.size", 4 << 20).parquet(path)
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert spark.read.parquet(path).rdd.getNumPartitions() >= 3
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")


def test_shuffled_rows_are_joined_into_small_parts():
    assert int(RECOMMENDED_CONF["spark.sql.adaptive.advisoryPartitionSizeInBytes"].removesuffix("MB")) <= 32


def test_distinct_rows_spread_wider_than_the_session_shuffles(spark):
    sizes = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "64KB", "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16KB"}
    before = {name: spark.conf.get(name) for name in sizes}
    few = int(spark.conf.get("spark.sql.shuffle.partitions"))
    try:
        for name, size in sizes.items():
            spark.conf.set(name, size)
        rows = spark.range(100_000).select(F.md5(F.col("id").cast("string")).alias("x")).distinct()
        assert rows.rdd.getNumPartitions() > 2 * few
    finally:
        for name, size in before.items():
            spark.conf.set(name, size)
