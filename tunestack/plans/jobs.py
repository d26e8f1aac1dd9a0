"""End-to-end jobs: stage, build, load, check.

Each job writes below an output folder given by the caller and returns the
paths it wrote; nothing is overwritten while it is being read. Phases are
plain functions, so each runs alone as well as inside its job.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack.functions.columns import epoch_to_millis, epoch_to_seconds
from tunestack.operators.loads import (
    load_insert_missing, load_upsert, write_clustered, write_parquet, write_partitioned, write_tasks,
)
from tunestack.operators.matching import catalog_keys, match_plays
from tunestack.plans import history, quality, star
from tunestack.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS
from tunestack.session import materialize, read_stored
from tunestack.sources.json_events import stage_catalog, stage_date_range, stage_events_typed


def _paths(out_dir: str, *names: str) -> dict[str, str]:
    return {n: f"{out_dir.rstrip('/')}/{n}" for n in names}


# ---------------------------------------------------------------- upsert star

def merge_star(existing: Mapping[str, DataFrame], log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Merge new events and catalog records into an existing star.

    songplays gains only play ids it lacks; users, songs and artists replace
    rows by key (new values win whole, nulls included); time gains only
    start times it lacks. Merging the same input twice changes nothing.
    """
    new = star.build_star(log, catalog)
    users_new = new["users"].withColumn("user_id", F.col("user_id").cast(existing["users"].schema["user_id"].dataType))
    return {
        "songplays": load_insert_missing(existing["songplays"], new["songplays"], ["songplay_id"]),
        "users": load_upsert(existing["users"], users_new, ["user_id"]),
        "songs": load_upsert(existing["songs"], new["songs"], ["song_id"]),
        "artists": load_upsert(existing["artists"], new["artists"], ["artist_id"]),
        "time": load_insert_missing(existing["time"], new["time"], ["start_time"]),
    }


def empty_star(spark: SparkSession, users: DataFrame | None = None) -> dict[str, DataFrame]:
    """An empty star, optionally starting from a stored users table."""
    e = {name: spark.createDataFrame([], schema) for name, schema in
         (("songplays", SONGPLAYS), ("songs", SONGS), ("artists", ARTISTS), ("time", TIME))}
    e["users"] = users if users is not None else spark.createDataFrame([], USERS)
    return e


def _latest_version(spark: SparkSession, path: str) -> tuple[DataFrame, int] | None:
    versions = read_stored(spark, path)
    if versions is None:
        return None
    latest = versions.agg(F.max("v")).first()[0]
    return versions.where(F.col("v") == latest).drop("v"), latest


def _append_unseen(spark: SparkSession, path: str, new: DataFrame, key: str, date_col: str) -> int:
    """Append rows whose key the stored table lacks, reading only the new rows' date folders."""
    new = materialize(new)
    dates = [r[0] for r in new.select(date_col).distinct().collect()]
    stored = read_stored(spark, path)
    fresh = new if stored is None else materialize(new.join(stored.where(F.col(date_col).isin(dates)).select(key), key, "left_anti"))
    n = fresh.count()
    if n:
        fresh.hint("rebalance", date_col).write.mode("append").partitionBy(date_col).parquet(path)
    return n


def upsert_star_job(spark: SparkSession, star_dir: str, log: DataFrame, catalog: DataFrame,
                    users_seed: DataFrame | None = None) -> dict[str, str]:
    """Merge the log and catalog into the star stored under ``star_dir``.

    songplays and time are append-only and partitioned by date: only plays
    and times they lack are appended, and only the new rows' date folders are
    read to find them, so a load costs what it adds, not the size of the
    fact. users, songs and artists are upserted by key and written as the
    next version folder (``v=<n>``). ``users_seed`` is the users table to
    start from when the star holds none yet. Rerunning the same input
    changes no table.
    """
    new = star.build_star(log, catalog)
    paths = _paths(star_dir, "songplays", "users", "songs", "artists", "time")
    _append_unseen(spark, paths["songplays"], new["songplays"].withColumn("play_date", F.to_date("start_time")),
                   "songplay_id", "play_date")
    _append_unseen(spark, paths["time"], new["time"].withColumn("play_date", F.to_date("start_time")),
                   "start_time", "play_date")
    seeds = {"users": users_seed, "songs": None, "artists": None}
    schemas = {"users": USERS, "songs": SONGS, "artists": ARTISTS}
    keys = {"users": "user_id", "songs": "song_id", "artists": "artist_id"}
    for name in ("users", "songs", "artists"):
        found = _latest_version(spark, paths[name])
        if found is None:
            current = seeds[name] if seeds[name] is not None else spark.createDataFrame([], schemas[name])
            version = 0
        else:
            current, version = found
        # Stored once: the merge reads the new rows twice.
        fresh = materialize(new[name]).withColumn(keys[name], F.col(keys[name]).cast(current.schema[keys[name]].dataType))
        merged = load_upsert(current, fresh, [keys[name]])
        write_parquet(merged, f"{paths[name]}/v={version + 1}")
    return paths


def read_star(spark: SparkSession, star_dir: str) -> dict[str, DataFrame]:
    """The current star under ``star_dir``: append-only fact and time, latest dimension versions."""
    paths = _paths(star_dir, "songplays", "users", "songs", "artists", "time")
    out = {t: spark.read.parquet(paths[t]).drop("play_date") for t in ("songplays", "time")}
    for t in ("users", "songs", "artists"):
        out[t] = _latest_version(spark, paths[t])[0]
    return out


# ---------------------------------------------------------------- staged star

def staged_as_log(staged_events: DataFrame) -> DataFrame:
    """The typed staging table under the raw event field names the builders read."""
    return staged_events.select(
        "artist", "auth", F.col("firstname").alias("firstName"), "gender",
        F.col("iteminsession").alias("itemInSession"), F.col("lastname").alias("lastName"),
        "length", "level", "location", "method", "page", "registration",
        F.col("sessionid").alias("sessionId"), "song", "status", "ts",
        F.col("useragent").alias("userAgent"), F.col("userid").cast("string").alias("userId"), "log_file")


def staged_star_tables(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Dimensions plus an inner-matched fact at second grain, every (play, record) pair kept.

    ``catalog`` is matched at full text width: staging cuts long titles, and a
    cut title would no longer equal the title a play carries.
    """
    plays = log.where(F.col("page") == "NextSong")
    matched = match_plays(plays, catalog_keys(catalog), "inner")
    fact = matched.select(
        F.monotonically_increasing_id().alias("songplay_id"),
        epoch_to_seconds("ts").alias("start_time"),
        F.when(F.trim("userId").rlike(r"^[+-]?[0-9]+$"), F.trim("userId").try_cast("int")).alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"))
    return {
        "songplays": fact,
        "users": star.dim_users(log),
        "songs": star.dim_songs(catalog),
        "artists": star.dim_artists(catalog),
        "time": star.dim_time_seconds(log),
    }


def staged_star_job(spark: SparkSession, log: DataFrame, catalog: DataFrame, out_dir: str) -> dict[str, str]:
    """Write typed staging tables, then the five star tables built from the staged data."""
    paths = _paths(out_dir, "staging_events", "staging_songs", "users", "songs", "artists", "time", "songplays")
    write_parquet(stage_events_typed(log), paths["staging_events"])
    write_parquet(stage_catalog(catalog), paths["staging_songs"])
    staged_log = staged_as_log(spark.read.parquet(paths["staging_events"]))
    tables = staged_star_tables(staged_log, catalog)
    for name in ("users", "songs", "artists", "time", "songplays"):
        write_parquet(tables[name], paths[name])
    return paths


# ---------------------------------------------------------------- lake star

def lake_fact(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every (play row, matching record) pair with ms start time, year and month."""
    plays = log.where(F.col("page") == "NextSong")
    m = match_plays(plays, catalog_keys(catalog), "inner")
    t = epoch_to_millis("ts")
    return m.select(
        t.alias("start_time"),
        F.when(F.trim("userId").rlike(r"^[+-]?[0-9]+$"), F.trim("userId").try_cast("int")).alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), F.year(t).alias("year"), F.month(t).alias("month"))


def lake_star_job(spark: SparkSession, log: DataFrame, catalog: DataFrame, out_dir: str) -> dict[str, str]:
    """Rebuild five Parquet tables, replacing earlier output entirely.

    songs by (year, artist_id); time and songplays by (year, month); users
    (from plays only) and artists unpartitioned.
    """
    paths = _paths(out_dir, "songs", "artists", "users", "time", "songplays")
    write_partitioned(star.dim_songs(catalog), paths["songs"], ["year", "artist_id"], tasks=write_tasks(spark))
    write_parquet(star.dim_artists(catalog), paths["artists"])
    write_parquet(star.dim_users(log, plays_only=True), paths["users"])
    write_partitioned(star.dim_time(log), paths["time"], ["year", "month"])
    write_partitioned(lake_fact(log, catalog), paths["songplays"], ["year", "month"], sort_by=["start_time"])
    return paths


# ---------------------------------------------------------------- date range

def write_range(rows: DataFrame, dates: DataFrame, from_date: str, to_date: str, path: str) -> None:
    """Replace the load dates from ``from_date`` to ``to_date`` of the table at ``path`` with ``rows``.

    ``dates`` holds the load dates that ``rows`` can have. A stored date of
    the range that is not among them is overwritten with an empty folder:
    dynamic overwrite leaves dates without new rows as they were.
    """
    spark, before = rows.sparkSession, read_stored(rows.sparkSession, path)
    stale: set = set()
    if before is not None:
        old = before.where(F.col("load_date").between(F.to_date(F.lit(from_date)), F.to_date(F.lit(to_date))))
        stale = {r[0] for r in old.select("load_date").distinct().collect()} - {r[0] for r in dates.select("load_date").distinct().collect()}
    write_partitioned(rows, path, ["load_date"], replace="touched")
    nothing = spark.createDataFrame([], rows.drop("load_date").schema)
    for date in sorted(stale):
        write_parquet(nothing, f"{path}/load_date={date}")


def stage_range(log: DataFrame, from_date: str, to_date: str, staging_path: str) -> DataFrame:
    """Stage the log files of a date range, replacing that range's load dates and no others."""
    rows = stage_date_range(log, from_date, to_date)
    write_range(rows, rows, from_date, to_date, staging_path)
    return log.sparkSession.read.schema(rows.schema).parquet(staging_path)


def fact_per_file_date(staged: DataFrame, catalog: DataFrame) -> DataFrame:
    """The songplays rules applied to each load date's plays separately, plus ``load_date``."""
    return star.fact_songplays(staged, catalog, extra_keys=("load_date",))


def load_fact_range(staged: DataFrame, catalog: DataFrame, from_date: str, to_date: str, fact_path: str) -> str:
    """Load the fact rows of a date range, replacing only that range's load dates."""
    rng = staged.where((F.col("load_date") >= F.to_date(F.lit(from_date)))
                       & (F.col("load_date") <= F.to_date(F.lit(to_date))))
    write_range(fact_per_file_date(rng, catalog), rng.where(F.col("page") == "NextSong"), from_date, to_date, fact_path)
    return fact_path


def load_dimensions(staged: DataFrame, catalog: DataFrame, paths: Mapping[str, str]) -> None:
    """Replace the four dimensions from all staged rows."""
    log = staged.drop("load_date")
    write_parquet(star.dim_users(log), paths["users"])
    write_parquet(star.dim_songs(catalog), paths["songs"])
    write_parquet(star.dim_artists(catalog), paths["artists"])
    write_parquet(star.dim_time(log), paths["time"])


def stored_star(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """The tables of a load, but for staging. The star's schemas are declared, so a table without any file counts as empty."""
    schemas = {"songplays": SONGPLAYS, "users": USERS, "songs": SONGS, "artists": ARTISTS, "time": TIME}
    return {name: (spark.read.schema(schemas[name]) if name in schemas else spark.read).parquet(path)
            for name, path in paths.items() if name != "staging_events"}


def quality_gate(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Every table must have rows; fail once with a report of all failing tables."""
    return quality.enforce(quality.check_not_empty(stored_star(spark, paths)))


def load_range(spark: SparkSession, log: DataFrame, catalog: DataFrame, out_dir: str, from_date: str, to_date: str) -> dict[str, str]:
    """Stage a date range, load its fact rows and reload the dimensions. Reruns are safe."""
    paths = _paths(out_dir, "staging_events", "songplays", "users", "songs", "artists", "time")
    staged = stage_range(log, from_date, to_date, paths["staging_events"])
    load_fact_range(staged, catalog, from_date, to_date, paths["songplays"])
    load_dimensions(staged, catalog, paths)
    return paths


def date_range_load_job(spark: SparkSession, log: DataFrame, catalog: DataFrame, out_dir: str,
                        from_date: str = "2025-12-30", to_date: str = "2026-01-02") -> dict[str, str]:
    """Load a date range, then fail if any star table is empty."""
    paths = load_range(spark, log, catalog, out_dir, from_date, to_date)
    quality_gate(spark, paths)
    return paths


def custom_checks_job(spark: SparkSession, log: DataFrame, catalog: DataFrame, out_dir: str,
                      from_date: str = "2025-12-30", to_date: str = "2026-01-02",
                      checks: Mapping[str, tuple[str, Callable[[Column], Column]]] = quality.LOAD_CHECKS) -> DataFrame:
    """Load a date range and run every named check on every star table, whatever failed before.

    Returns table_name, check_name, observed and passed. Pass the result to
    :func:`quality.enforce` to fail the load once, naming all failed checks.
    """
    star_tables = stored_star(spark, load_range(spark, log, catalog, out_dir, from_date, to_date))
    reports = [quality.check_custom_sql(star_tables, name, sql, condition) for name, (sql, condition) in checks.items()]
    return materialize(reduce(DataFrame.unionByName, reports))


# ---------------------------------------------------------------- history tables

def history_tables_job(spark: SparkSession, rows: DataFrame, out_dir: str) -> dict[str, str]:
    """Write the three keyed lookup tables, each stored in key order, and the quarantine.

    The parsed lines feed three tables (and each table's range sampling), so
    they are checkpointed once instead of re-parsed per table.
    """
    lines, quarantine = history.history_lines(rows)
    lines = materialize(lines)
    t = {"session_history": history.session_history(lines), "user_history": history.user_history(lines),
         "song_history": history.song_history(lines), "quarantine": quarantine}
    paths = _paths(out_dir, "session_history", "user_history", "song_history", "quarantine")
    write_clustered(t["session_history"], paths["session_history"], list(history.SESSION_KEY))
    write_clustered(t["user_history"], paths["user_history"], list(history.USER_KEY))
    write_clustered(t["song_history"], paths["song_history"], list(history.SONG_KEY))
    write_parquet(t["quarantine"], paths["quarantine"])
    return paths


def write_partitioned_fact(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact by year and month of start_time, replacing earlier output; rows per partition."""
    with_parts = fact.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    write_partitioned(with_parts, path, ["year", "month"], sort_by=["start_time"])
    back = fact.sparkSession.read.parquet(path)
    return back.groupBy("year", "month").agg(F.count(F.lit(1)).alias("row_count"))
