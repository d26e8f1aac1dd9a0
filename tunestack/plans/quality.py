"""Data-quality checks on the star tables, reported together.

Each check yields rows (table_name, check_name, observed, passed). All
counts of one table come from a single aggregate; the gate collects only the
failed rows (at most one per check) and raises once, naming every failure.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# The key column of each star table.
STAR_KEYS = {"songplays": "songplay_id", "users": "user_id", "songs": "song_id",
             "artists": "artist_id", "time": "start_time"}
# Columns the star declares not null.
STAR_NOT_NULL = [("songplays", "songplay_id"), ("songplays", "start_time"), ("songplays", "user_id"),
                 ("users", "user_id"), ("songs", "song_id"), ("artists", "artist_id"),
                 ("time", "start_time")]


# Named checks of a load: a query giving one number for a table, and the condition on it.
LOAD_CHECKS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "rows": ("SELECT count(*) FROM {table}", lambda n: n > 22),
    "null_keys": ("SELECT count_if({key} IS NULL) FROM {table}", lambda n: n == 0),
}


class DataQualityError(Exception):
    """Raised once after all checks ran, listing every failed check."""


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: row_count and whether it is above zero."""
    return check_threshold(tables, 0)


def check_threshold(tables: Mapping[str, DataFrame], threshold: int = 22,
                    condition: Callable[[Column], Column] | None = None) -> DataFrame:
    """One row per table: row_count and whether it passes ``condition`` (default: above ``threshold``)."""
    cond = condition or (lambda n: n > F.lit(threshold))
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count", cond(F.col("row_count")).alias("passed"))
             for name, df in tables.items()]
    return _union(parts)


def check_null_count(tables: Mapping[str, DataFrame],
                     columns: Sequence[tuple[str, str]] = tuple(STAR_NOT_NULL)) -> DataFrame:
    """Nulls in each (table, column); a column passes when it has none."""
    parts = []
    for name in dict.fromkeys(t for t, _ in columns):
        cols = [c for t, c in columns if t == name]
        counts = tables[name].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], cols, "column_name", "null_count")
        parts.append(long.select(F.lit(name).alias("table_name"), "column_name", "null_count",
                                 (F.col("null_count") == 0).alias("passed")))
    return _union(parts)


def check_custom_sql(tables: Mapping[str, DataFrame], check_name: str, sql: str,
                     condition: Callable[[Column], Column], keys: Mapping[str, str] = STAR_KEYS) -> DataFrame:
    """Run a one-value SQL check against each table; ``{table}`` in ``sql`` names the table, ``{key}`` its key column.

    A null value fails the check.

    Example: ``"SELECT count_if(user_id IS NULL) FROM {table}"`` with
    ``lambda n: n == 0``. Each table is exposed as a temporary view.
    """
    parts = []
    for name, df in tables.items():
        view = f"_tunestack_check_{name}"
        df.createOrReplaceTempView(view)
        value = df.sparkSession.sql(sql.format(table=view, key=keys.get(name, "")))
        parts.append(value.select(F.lit(name).alias("table_name"), F.lit(check_name).alias("check_name"),
                                  F.col(value.columns[0]).cast("long").alias("observed"))
                     .withColumn("passed", F.coalesce(condition(F.col("observed")), F.lit(False))))
    return _union(parts)


def quality_report(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = STAR_KEYS,
                   threshold: int = 22) -> DataFrame:
    """not_empty, above_threshold, key_nulls and key_repeats for every table, in one result."""
    parts = []
    for name, df in tables.items():
        k = F.col(keys[name])
        agg = df.agg(F.count(F.lit(1)).alias("n"), F.count_if(k.isNull()).alias("nulls"),
                     F.count_distinct(k).alias("distinct_keys"))
        repeats = F.col("n") - F.col("nulls") - F.col("distinct_keys")

        def check(label: str, observed: Column, passed: Column) -> Column:
            return F.struct(F.lit(label).alias("check_name"), observed.alias("observed"), passed.alias("passed"))

        rows = agg.select(
            F.lit(name).alias("table_name"),
            F.array(
                check("not_empty", F.col("n"), F.col("n") > 0),
                check("above_threshold", F.col("n"), F.col("n") > threshold),
                check("key_nulls", F.col("nulls"), F.col("nulls") == 0),
                check("key_repeats", repeats, repeats == 0),
            ).alias("checks"))
        parts.append(rows.select("table_name", F.inline("checks")))
    return _union(parts)


def enforce(report: DataFrame) -> DataFrame:
    """Raise one :class:`DataQualityError` naming every failed check; return the report otherwise."""
    failed = [r.asDict() for r in report.where(~F.coalesce("passed", F.lit(False))).collect()]
    if failed:
        names = [f"{r['table_name']}.{r.get('check_name') or r.get('column_name') or 'row_count'}"
                 f" (observed {r.get('observed', r.get('row_count', r.get('null_count')))})" for r in failed]
        raise DataQualityError(f"{len(failed)} quality checks failed: " + ", ".join(names))
    return report


def check_constraints(star: Mapping[str, DataFrame]) -> DataFrame:
    """Breaches of the star's declared keys, not-null columns and references, per row."""
    sp, users, songs, artists, time = (star[t] for t in ("songplays", "users", "songs", "artists", "time"))

    def orphans(df: DataFrame, col: str, parent: DataFrame, pcol: str) -> DataFrame:
        # Counted per id before the join, so an id with many rows is one row there.
        refs = df.select(F.col(col).alias("_k")).where(F.col("_k").isNotNull()).groupBy("_k").agg(F.count(F.lit(1)).alias("n"))
        return refs.join(parent.select(F.col(pcol).alias("_k")), "_k", "left_anti").agg(F.coalesce(F.sum("n"), F.lit(0)))

    pk = sp.agg(F.count(F.lit(1)) - F.count_distinct("songplay_id"))
    parts = [
        ("songplays_pk", pk),
        ("songplays_user_not_null", sp.agg(F.count_if(F.col("user_id").isNull()))),
        ("songplays_song_fk", orphans(sp, "song_id", songs, "song_id")),
        ("songplays_artist_fk", orphans(sp, "artist_id", artists, "artist_id")),
        ("songplays_user_fk", orphans(sp, "user_id", users, "user_id")),
        ("songplays_time_fk", orphans(sp, "start_time", time, "start_time")),
        ("songs_artist_fk", orphans(songs, "artist_id", artists, "artist_id")),
    ]
    return _union([df.select(F.lit(name).alias("constraint_name"), F.col(df.columns[0]).cast("long").alias("breaches"))
                   for name, df in parts])
