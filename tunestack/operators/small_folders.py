"""Parquet tables in very many small folders on a local or mounted file system.

Spark's own writer asks Hadoop for each folder and file, and on such a file
system Hadoop starts several processes for each, to set permissions. With one
folder for every artist that takes far longer than the rows themselves. Here
Spark deals and sorts the rows as usual, and each task writes its files
with Arrow, in the layout that Spark's writer gives.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters that stand as %XX in folder names, and the name for null and empty text; Spark reads both back.
ESCAPED = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def folder_name(column: str, value: str | None) -> str:
    """The folder of one value, such as ``year=2025``."""
    column, value = (ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", text) for text in (column, value or NO_VALUE))
    return f"{column}={value}"


def _write_folders(root: str, cols: Sequence[str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write rows that come sorted by folder, one file a folder; only one file is open at a time."""
    task = TaskContext.get()
    name, values, writer, unfinished, folders = f"part-{task.partitionId():05d}.snappy.parquet", None, None, "", 0

    def finish() -> None:
        if writer:
            writer.close()
            os.replace(unfinished, os.path.join(os.path.dirname(unfinished), name))

    for batch in batches:
        start, rows = 0, batch.select([c for c in batch.schema.names if not c.startswith("_folder_")])
        for found, same in groupby(zip(*(batch.column(f"_folder_{n}").to_pylist() for n in range(len(cols))), strict=True)):
            if found != values:
                finish()
                folder = os.path.join(root, *map(folder_name, cols, found))
                os.makedirs(folder, exist_ok=True)
                # A task that runs twice at once writes two files; the last to end stays.
                values, unfinished, folders = found, f"{folder}/.{name}.{task.taskAttemptId()}", folders + 1
                writer = pq.ParquetWriter(unfinished, rows.schema, use_dictionary=False, store_schema=False, write_page_checksum=True)
            count = sum(1 for _ in same)
            writer.write_batch(rows.slice(start, count))
            start += count
    finish()
    yield pa.RecordBatch.from_pydict({"folders": pa.array([folders], pa.int64())})


def write_small_folders(df: DataFrame, path: str, folder: str, cols: Sequence[str], sort_by: Sequence[str], tasks: int) -> None:
    """Replace the table at ``path``, which is ``folder`` on every machine, with ``df`` in folders by ``cols``.

    Files appear in ``path`` when all are written, and ``_SUCCESS`` after them.
    """
    # An empty write removes earlier output.
    (df.limit(0).write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
     .partitionBy(*cols).parquet(path))
    unfinished = f"{folder}/_unfinished-{uuid.uuid4().hex}"
    os.makedirs(unfinished)
    names = [f"_folder_{n}" for n in range(len(cols))]
    dealt = df.repartition(tasks, *cols).select("*", *[F.col(c).cast("string").alias(name) for c, name in zip(cols, names, strict=True)])
    (dealt.sortWithinPartitions(*names, *sort_by).drop(*cols)
     .mapInArrow(partial(_write_folders, unfinished, list(cols)), "folders long").agg(F.sum("folders")).collect())
    for name in os.listdir(unfinished):
        os.rename(f"{unfinished}/{name}", f"{folder}/{name}")
    os.rmdir(unfinished)
    with open(f"{folder}/_SUCCESS", "w"):
        pass
