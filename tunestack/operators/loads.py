"""Loading tables: append, replace, upsert, insert-missing, partitioned and clustered writes.

Parquet folders cannot be overwritten while they are read, so merges are
pure functions that return the merged table; the caller writes it to a new
location. Writes that lay out files by a column ask adaptive execution to
rebalance rows first, so one hot value is split into several files rather
than written by one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunestack.operators.small_folders import write_small_folders
from tunestack.session import local_folder


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Replace (or append to) a Parquet folder."""
    df.write.mode(mode).parquet(path)
    return path


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite",
                      replace: str = "all", sort_by: Sequence[str] = (), tasks: int | None = None) -> str:
    """Write Parquet in folders by ``cols``.

    ``replace='all'`` swaps the whole output; ``replace='touched'`` replaces
    only the partitions present in ``df`` (safe reruns of one date range).

    By default rows are rebalanced by ``cols``: adaptive execution splits a
    folder value that holds very many rows (one month of a fact) into several
    files and tasks, without an extra pass over the input. For layouts with
    many small folders (songs by artist) pass ``tasks``: rows are hashed on
    ``cols`` into that many write tasks, so the per-file cost is spread
    instead of one coalesced task writing every folder. On a local or mounted
    file system a whole table of this kind is written without Hadoop's cost a file.
    """
    if tasks and (mode, replace) == ("overwrite", "all") and (folder := local_folder(df.sparkSession, path)):
        write_small_folders(df, path, folder, cols, sort_by, tasks)
        return path
    out = df.repartition(tasks, *cols) if tasks else df.hint("rebalance", *cols)
    if sort_by:
        out = out.sortWithinPartitions(*cols, *sort_by)
    (out.write.mode(mode)
     .option("partitionOverwriteMode", "dynamic" if replace == "touched" else "static")
     .partitionBy(*cols).parquet(path))
    return path


def write_tasks(spark: SparkSession, per_core: int = 4) -> int:
    """A write parallelism for many-folder layouts: several tasks per core of the cluster."""
    return max(spark.sparkContext.defaultParallelism * per_core,
               int(spark.conf.get("spark.sql.shuffle.partitions")))


def write_clustered(df: DataFrame, path: str, keys: Sequence[str], partitions: int | None = None) -> str:
    """Store rows co-located by ``keys[0]`` and sorted by all ``keys``.

    Rows are range-partitioned on the full key, so one key's rows sit in
    consecutive files in key order, and a key with very many rows is split
    at a range boundary instead of landing in one file.
    """
    n = partitions or write_tasks(df.sparkSession, per_core=1)
    (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
     .write.mode("overwrite").parquet(path))
    return path


def write_bucketed_table(df: DataFrame, table: str, key: str, sort_by: Sequence[str], buckets: int) -> str:
    """Save a catalog table bucketed by ``key`` and sorted within buckets, for shuffle-free joins."""
    (df.write.mode("overwrite").format("parquet")
     .bucketBy(buckets, key).sortBy(key, *sort_by).saveAsTable(table))
    return table


def load_append(target_path: str, new: DataFrame) -> str:
    """Append a query result to a table."""
    new.write.mode("append").parquet(target_path)
    return target_path


def load_replace(target_path: str, new: DataFrame) -> str:
    """Empty a table, then insert the query result."""
    new.write.mode("overwrite").parquet(target_path)
    return target_path


def load_upsert(target: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Insert new keys and replace every non-key column of existing ones, nulls included.

    ``new`` must hold one row per key (reduce it first with a top-1 builder).
    """
    keep = target.join(new.select(*keys), list(keys), "left_anti")
    return keep.unionByName(new.select(*target.columns))


def load_insert_missing(target: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add only rows whose key the target lacks; existing rows stay untouched."""
    fresh = new.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def append_missing(spark: SparkSession, target_path: str, new: DataFrame, keys: Sequence[str]) -> int:
    """Append to a stored table only the rows whose key it lacks; stored files are never rewritten.

    The missing rows are checkpointed before the append, so the folder is not
    read and written by the same plan. Returns the number of rows added.
    """
    from tunestack.session import materialize
    target = spark.read.parquet(target_path)
    fresh = materialize(new.dropDuplicates(list(keys)).join(target.select(*keys), list(keys), "left_anti")
                        .select(*target.columns))
    n = fresh.count()
    if n:
        fresh.write.mode("append").parquet(target_path)
    return n


def reset_tables(spark: SparkSession, database: str, schemas: dict[str, StructType],
                 location: str | None = None) -> list[str]:
    """Create the namespace, then drop and recreate each table empty with its declared types."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    made = []
    for name, schema in schemas.items():
        full = f"`{database}`.`{name}`"
        spark.sql(f"DROP TABLE IF EXISTS {full}")
        kwargs = {"path": f"{location.rstrip('/')}/{name}"} if location else {}
        spark.catalog.createTable(f"{database}.{name}", source="parquet", schema=schema, **kwargs)
        made.append(f"{database}.{name}")
    return made


def write_for_two_keys(df: DataFrame, path: str, first: str, second: str, order: str, files: int = 64) -> str:
    """Store rows once so that looking up a value of either column reads few files.

    Rows are cut into bands by ``first``, about as many as the square root of
    ``files``, and each band is cut by ``second``. Parquet keeps the least and
    greatest value of each file, so a lookup by ``first`` opens the files of
    one band and a lookup by ``second`` one or two files of each. Files have
    about equally many rows, however unevenly the values are spread; ``order``
    tells rows of one pair of values apart.
    """
    bands = max(1, round(files ** 0.5))
    shares = [n / bands for n in range(1, bands)]
    bounds = df.agg(F.percentile_approx(first, F.array(*map(F.lit, shares)), 10_000)).first()[0] if shares else None
    band = sum(((F.col(first) > F.lit(b)).cast("int") for b in bounds or ()), F.lit(0))
    parts = max(1, min(files, df.count()))
    (df.withColumn("_band", F.coalesce(band, F.lit(0))).repartitionByRange(parts, "_band", second, order).drop("_band")
     .write.mode("overwrite").parquet(path))
    return path


def file_ranges(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """file_no, row_count and the least and greatest value of each column, for each file of a stored table."""
    limits = [f(c).alias(f"{name}_{c}") for c in columns for name, f in (("min", F.min), ("max", F.max))]
    files = spark.read.parquet(path).groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("row_count"), *limits)
    # One row a file: few enough to number in one task.
    return files.withColumn("file_no", F.row_number().over(Window.orderBy("file"))).select("file_no", "row_count", *files.columns[2:])
