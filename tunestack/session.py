"""Session settings and shared storage locations.

The library never picks a machine-local folder on its own: jobs that write
intermediate or output tables put them below the shared folder the cluster
names in ``spark.checkpoint.dir``. Only when that setting is absent (a laptop
or a test) does :func:`work_root` fall back to the session's warehouse folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Settings every tunestack job relies on: UTC calendar parts, adaptive
# execution for runtime-checked broadcasts and skewed-partition splitting. Event
# logs shrink to a tenth or less in Parquet and in shuffles, so the parts that
# one task reads are kept small: distinct rows and sorts hold them unpacked.
# Shuffles start with many partitions, which are joined up to the advisory size:
# those of an aggregate cannot be split later. With more than 200, Spark sorts
# rows in memory to write them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64MB",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32MB",
    "spark.sql.files.maxPartitionBytes": "16MB",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the builders assume (times are UTC)."""
    for key, value in RECOMMENDED_CONF.items():
        if key == "spark.sql.session.timeZone" or spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "tunestack",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return configure(builder.getOrCreate())


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``; when unset, a folder below the
    session's warehouse location is registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_tunestack_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    elif spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused folder below :func:`work_root` for one run of a job."""
    return f"{work_root(spark)}/tunestack/{name}-{uuid.uuid4().hex[:12]}"


#: The folder of the innermost :func:`removed_after_use`, if any.
_SCRATCH: ContextVar[str | None] = ContextVar("scratch", default=None)


def materialize(df):
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where a result feeds several later steps, so that a lost executor
    recomputes from the checkpoint instead of from the raw inputs. Within
    :func:`removed_after_use` it is a table that goes when the job is over.
    """
    work_root(df.sparkSession)
    if (scratch := _SCRATCH.get()) is None:
        return df.checkpoint(eager=True)
    path = f"{scratch}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(spark: SparkSession, path: str):
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()), target


def local_folder(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder on a local or mounted file system; None for any other store."""
    files, target = _file_system(spark, path)
    return files.makeQualified(target).toUri().getPath() if files.getUri().getScheme() == "file" else None


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to the folder has come to its end."""
    files, target = _file_system(spark, f"{path}/_SUCCESS")
    return files.exists(target)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job has made itself."""
    files, target = _file_system(spark, path)
    files.delete(target, True)


@contextmanager
def removed_after_use(spark: SparkSession) -> Iterator[None]:
    """Remove at the end what :func:`materialize` stores in between.

    For jobs whose results are written or collected inside the block: a
    DataFrame that still reads a removed table cannot be used afterwards.
    """
    folder = new_run_dir(spark, "scratch")
    token = _SCRATCH.set(folder)
    try:
        yield
    finally:
        _SCRATCH.reset(token)
        remove_own(spark, folder)


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None where nothing has been written yet. Any other error is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
