"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a null id, so that ids can be joined and sorted; below all others.
NO_ID = -(1 << 63)
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``text`` alone, so that no other column can clash; a null text is empty."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"),
                       F.coalesce(docs[text_col], F.lit("")).alias("text"))


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``text_key``, ``text`` and the whole input row in ``row``.

    ``doc_id`` (:data:`NO_ID` where null) and ``text_key`` (a hash of the
    text) name a document even where ids are null or repeated: rows equal in
    both hold the same text.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    return docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("doc_id"), F.xxhash64(text).alias("text_key"),
                       text.alias("text"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))


def real_id(id_col: str = "doc_id") -> Column:
    """The id as the input had it."""
    return F.nullif(F.col(id_col), F.lit(NO_ID)).alias(id_col)


def id_bucket(id_col: Column, buckets: int) -> Column:
    """crc32 of the id as text, modulo ``buckets``: a split of documents that any tool can repeat."""
    return F.crc32(F.coalesce(id_col.cast("string"), F.lit("")).cast("binary")) % buckets


def bounded_share(docs: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` documents picked by a hash of their id, or all when there are fewer.

    Counting reads no text. The pick depends on ids alone, so it is the same
    whatever the partitioning.
    """
    total = docs.count()
    if total <= rows:
        return docs
    return docs.where(F.pmod(F.xxhash64(F.lit("share"), F.col("doc_id")), F.lit(1 << 30)) < int((1 << 30) * rows / total))


@lru_cache(maxsize=1)
def in_worker(make: Callable[..., Any], *arguments: Any) -> Any:
    """What ``make`` returns, kept by a Python worker from task to task.

    A worker keeps one thing at a time, so the tables and word lists of
    operators that run one after another do not add up.
    """
    return make(*arguments)
