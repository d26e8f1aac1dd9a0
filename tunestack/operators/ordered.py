"""Ordered per-key scans that survive a hot key.

A plain ``lag`` over ``Window.partitionBy(user)`` sorts every row of a user
inside one task; a user with a third of all rows would stall the job. These
helpers split each key's rows into time buckets, scan each (key, bucket)
apart, and stitch bucket edges together through a small per-bucket summary
whose size is bounded by the number of buckets, not by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def with_previous(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                  ts: str = "ts", bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Add ``_has_prev`` and ``_prev`` (the previous row's ``value``) per key in ``order``.

    ``order`` must start with ``ts``; rows are bucketed on ``ts``. The
    previous row may lie in an earlier bucket, found through a per-bucket
    summary of each bucket's last row.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", F.floor(F.col(ts) / bucket_ms))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    b = b.withColumn("_prev_in", F.lag(F.struct(F.col(value).alias("v"))).over(w_in))
    last = (b.groupBy(*keys, "_bucket")
            .agg(F.max(F.struct(*[F.col(o) for o in order], F.col(value).alias("v"))).alias("_last")))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    edge = last.select(*keys, "_bucket", F.lag(F.struct(F.col("_last.v").alias("v"))).over(w_b).alias("_prev_b"))
    out = b.join(edge, [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_b"))
    return (out.withColumn("_has_prev", prev.isNotNull())
            .withColumn("_prev", prev["v"])
            .drop("_prev_in", "_prev_b", "_bucket"))


def latest_at(rows: DataFrame, states: DataFrame, keys: Sequence[str], ts: str, out: str, bucket: int) -> DataFrame:
    """Add to each row, as struct ``out``, the state of its key that is newest at the row's ``ts``; null if there is none yet.

    Both tables have ``keys`` and ``ts``; a state with the very ``ts`` of a row
    counts. Of states with equal key and ``ts``, the greatest is taken. A
    null key has no states. Each row comes out once. Rows and states meet in time buckets of size
    ``bucket``, and one row a bucket carries the last state on to later ones.
    """
    keys, values = list(keys), [c for c in states.columns if c not in keys]
    state = F.struct(*[F.col(c) for c in [ts, *[v for v in values if v != ts]]])
    states = states.dropna(subset=keys)
    known = states.select(*keys, F.col(ts).alias("_at"), state.alias("_state"), F.lit(None).cast(rows.schema).alias("_row"))
    asked = rows.select(*keys, F.col(ts).alias("_at"), F.lit(None).cast(known.schema["_state"].dataType).alias("_state"),
                        F.struct(*rows.columns).alias("_row"))
    both = known.unionByName(asked).withColumn("_bucket", F.floor(F.col("_at") / bucket))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_at", F.col("_row").isNotNull(), "_state")
    both = both.withColumn("_inside", F.last("_state", ignorenulls=True).over(inside.rowsBetween(Window.unboundedPreceding, 0)))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (both.groupBy(*keys, "_bucket").agg(F.max("_state").alias("_last"))
               .select(*keys, "_bucket", F.last("_last", ignorenulls=True).over(earlier).alias("_carried")))
    return (both.where(F.col("_row").isNotNull()).join(carried, [*keys, "_bucket"], "left")
            .select("_row.*", F.coalesce("_inside", "_carried").alias(out)))


def with_running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], sums: dict[str, Column], ts: str, bucket: int) -> DataFrame:
    """Add columns with the sum of each of ``sums`` over the key's rows up to and including this one, in ``order``.

    ``order`` must start with ``ts``. Rows with a null key are dropped. Sums
    run inside time buckets of size ``bucket`` and start from the totals of
    earlier ones.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", F.floor(F.col(ts) / bucket))
    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (b.groupBy(*keys, "_bucket").agg(*[F.sum(value).alias(name) for name, value in sums.items()])
              .select(*keys, "_bucket", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_{name}") for name in sums]))
    return (b.select("*", *[F.sum(value).over(inside).alias(name) for name, value in sums.items()]).join(before, [*keys, "_bucket"])
            .select(*df.columns, *[(F.col(name) + F.col(f"_{name}")).alias(name) for name in sums]))


def gap_sessions(df: DataFrame, keys: Sequence[str], ts: str, gap_ms: int,
                 bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Number the rows' sessions per key: a new session starts after a gap above ``gap_ms``.

    Adds ``session_no`` (1, 2, ... in time order per key). Session numbers are
    prefix sums of session starts, taken per bucket and then across buckets.
    """
    keys = list(keys)
    b = df.withColumn("_bucket", F.floor(F.col(ts) / bucket_ms))
    w_in = Window.partitionBy(*keys, "_bucket").orderBy(ts)
    b = b.withColumn("_prev_ts_in", F.lag(ts).over(w_in))
    # One pass per (key, bucket): its time range and the session starts inside it.
    gap_inside = F.col("_prev_ts_in").isNotNull() & ((F.col(ts) - F.col("_prev_ts_in")) > gap_ms)
    summary = b.groupBy(*keys, "_bucket").agg(F.max(ts).alias("_max_ts"), F.min(ts).alias("_min_ts"),
                                               F.count_if(gap_inside).alias("_starts_in"))
    w_b = Window.partitionBy(*keys).orderBy("_bucket")
    summary = (summary.withColumn("_prev_ts_b", F.lag("_max_ts").over(w_b))
               .withColumn("_first_starts", F.col("_prev_ts_b").isNull()
                           | ((F.col("_min_ts") - F.col("_prev_ts_b")) > gap_ms))
               .withColumn("_starts", F.col("_starts_in") + F.col("_first_starts").cast("long")))
    w_cum = w_b.rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_offset", F.coalesce(F.sum("_starts").over(w_cum), F.lit(0)))
    out = b.join(summary.select(*keys, "_bucket", "_offset", "_first_starts", "_prev_ts_b"),
                 [*keys, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev_ts_in"), F.col("_prev_ts_b"))
    is_start = prev.isNull() | ((F.col(ts) - prev) > gap_ms)
    # A range frame gives rows with equal ts the same count: they share a session.
    w_run = Window.partitionBy(*keys, "_bucket").orderBy(ts).rangeBetween(Window.unboundedPreceding, 0)
    return (out.withColumn("_is_start", is_start.cast("long"))
            .withColumn("session_no", (F.col("_offset") + F.sum("_is_start").over(w_run)).cast("int"))
            .drop("_bucket", "_prev_ts_in", "_offset", "_first_starts", "_prev_ts_b", "_is_start"))
