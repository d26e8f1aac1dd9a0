"""Distinct rows and one-row-per-key reductions.

Top-1 per key is written as a ``min``/``max`` over a struct of sort keys and
payload. That is an aggregate, so Spark reduces every key inside each map
task before the shuffle: a key holding a third of all rows still sends at
most one row per task across the network, unlike a plain window over the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunestack.functions.columns import as_col


def _best_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str], pick) -> DataFrame:
    order_fields = [as_col(o).alias(f"_o{i}") for i, o in enumerate(order)]
    best = pick(F.struct(*order_fields, *[F.col(p) for p in payload])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[p].alias(p) for p in payload])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                  payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row that sorts first by ``order``.

    ``order`` is a list of column expressions compared left to right; wrap a
    nullable column with :func:`tunestack.functions.null_last` to put nulls last.
    """
    return _best_per_key(df, keys, order, payload, F.min)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 payload: Sequence[str]) -> DataFrame:
    """One row per key: the payload of the row that sorts last by ``order``."""
    return _best_per_key(df, keys, order, payload, F.max)


def dedup_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One arbitrary row per key, as a plain drop of duplicate keys gives.

    Written as an aggregate keeping any one whole record per key (all of its
    columns from the same row), reduced map-side like the other top-1 forms.
    """
    rest = [c for c in df.columns if c not in keys]
    one = F.first(F.struct(*rest)).alias("_r")
    return df.groupBy(*keys).agg(one).select(*keys, *[F.col("_r")[c].alias(c) for c in rest]).select(*df.columns)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct tuples; nulls compare equal to nulls."""
    return (df.select(*cols) if cols else df).distinct()


def latest_overall(df: DataFrame, ts: str, payload: Sequence[str]) -> DataFrame:
    """The single newest row of the whole table, as a global top-1.

    Planned as a distributed top-k (each task keeps its best row), never as
    a window over one partition.
    """
    order = [F.col(ts).desc(), *[F.col(p).asc_nulls_last() for p in payload]]
    return df.orderBy(*order).limit(1).select(*payload)
