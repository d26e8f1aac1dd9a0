"""Jobs, loads and file round trips, written to fresh temporary folders."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, data_sets
from tests.rows import catalog_df, csv_df, csv_row, event, log_df, song
from tunestack import queries, tables
from tunestack.operators import loads
from tunestack.plans import jobs, quality, star
from tunestack.schemas import OUTPUT_TABLES
from tunestack.sources import csv_events
from tunestack.sqlref import reference_sql


def fresh():
    return tempfile.mkdtemp(prefix="tunestack-job-")


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_upsert_star_rerun_changes_nothing(spark):
    folder = data_dir("sf0.001")
    log, cat = tables.listen_log(spark, folder), tables.song_catalog(spark, folder)
    roster = tables.user_roster(spark, folder).select("user_id", "first_name", "last_name", "gender", "level")
    star_dir = fresh()
    jobs.upsert_star_job(spark, star_dir, log, cat, roster)
    first = {k: v.collect() for k, v in jobs.read_star(spark, star_dir).items()}
    jobs.upsert_star_job(spark, star_dir, log, cat, roster)
    second = {k: v.collect() for k, v in jobs.read_star(spark, star_dir).items()}
    for name in first:
        assert sorted(map(tuple, first[name]), key=str) == sorted(map(tuple, second[name]), key=str), name
    built = star.build_star(log, cat)
    current = jobs.read_star(spark, star_dir)
    assert same(current["songplays"], built["songplays"]) and same(current["time"], built["time"])
    assert same(current["songs"], built["songs"]) and same(current["artists"], built["artists"])
    assert current["users"].count() == current["users"].select("user_id").distinct().count()


def test_upsert_star_loads_only_new_days(spark):
    folder = data_dir("sf0.001")
    log, cat = tables.listen_log(spark, folder), tables.song_catalog(spark, folder)
    from tunestack.functions.columns import file_date
    early = log.where(file_date("log_file") <= F.to_date(F.lit("2025-12-31")))
    star_dir = fresh()
    jobs.upsert_star_job(spark, star_dir, early, cat)
    jobs.upsert_star_job(spark, star_dir, log, cat)
    current = jobs.read_star(spark, star_dir)
    built = star.build_star(log, cat)
    assert same(current["songplays"], built["songplays"]) and same(current["time"], built["time"])
    assert same(current["users"], built["users"])


def test_date_range_reruns_are_safe(spark):
    folder = data_dir("sf0.001")
    log, cat = tables.listen_log(spark, folder), tables.song_catalog(spark, folder)
    out_a, out_b = fresh(), fresh()
    for d in ("2025-12-10", "2025-12-11", "2025-12-10"):
        jobs.date_range_load_job(spark, log, cat, out_a, d, d)
    for d in ("2025-12-10", "2025-12-11"):
        jobs.date_range_load_job(spark, log, cat, out_b, d, d)
    a = spark.read.parquet(f"{out_a}/songplays")
    b = spark.read.parquet(f"{out_b}/songplays")
    assert a.count() > 0 and same(a, b)


def test_quality_gate_names_every_empty_table(spark):
    out = fresh()
    empty = spark.createDataFrame([], "x int")
    paths = {}
    for name in ("a", "b"):
        paths[name] = loads.write_parquet(empty, f"{out}/{name}")
    paths["c"] = loads.write_parquet(spark.range(3), f"{out}/c")
    try:
        jobs.quality_gate(spark, paths)
        raise AssertionError("gate passed")
    except Exception as err:
        assert "a.row_count" in str(err) and "b.row_count" in str(err) and "c." not in str(err)


def test_lake_job_writes_partitioned_tables(spark):
    out = fresh()
    paths = jobs.lake_star_job(spark, tables.listen_log(spark, data_dir("sf0.001")),
                               tables.song_catalog(spark, data_dir("sf0.001")), out)
    assert any(p.startswith("year=") for p in os.listdir(paths["songs"]))
    first_year = [p for p in os.listdir(paths["songs"]) if p.startswith("year=")][0]
    assert all(p.startswith("artist_id=") for p in os.listdir(f"{paths['songs']}/{first_year}") if not p.startswith("."))
    assert sorted(p for p in os.listdir(paths["songplays"]) if p.startswith("year=")) == ["year=2025", "year=2026"]


def test_lake_job_writes_what_the_builders_give(spark):
    log, catalog = tables.listen_log(spark, data_dir("sf0.001")), tables.song_catalog(spark, data_dir("sf0.001"))
    paths = jobs.lake_star_job(spark, log, catalog, fresh())
    want = {"songs": star.dim_songs(catalog), "artists": star.dim_artists(catalog),
            "users": star.dim_users(log, plays_only=True), "time": star.dim_time(log)}
    for name, table in want.items():
        got = spark.read.parquet(paths[name]).select(*[F.col(c).cast(kind) for c, kind in table.dtypes])
        assert got.count() > 0 and got.exceptAll(table).count() == 0 and table.exceptAll(got).count() == 0, name


def test_write_partitioned_replaces_earlier_output(spark):
    out = fresh()
    stale = spark.createDataFrame([(1999, 1, "stale")], "year int, month int, v string")
    stale.write.partitionBy("year", "month").mode("overwrite").parquet(out)
    report = queries.write_partitioned(spark, data_dir("sf0.001"), out_dir=out)
    assert 1999 not in {r.year for r in report.collect()}
    fact = queries.fact_songplays(spark, data_dir("sf0.001"))
    back = spark.read.parquet(out).drop("year", "month")
    assert same(back, fact)


def test_many_small_folders_are_written_without_a_process_for_each_file(spark):
    out = fresh()
    spark.createDataFrame([(1999, "stale", "x")], "year int, artist string, v string").write.mode("overwrite").partitionBy("year", "artist").parquet(out)
    names = ["plain", "a/b=c", 'q"%\'{x}^', "Ünï ♪", " spaced ", "", None]
    rows = spark.createDataFrame([(2000 + n % 2, name, f"{name}-{n}", dt.datetime(2025, 12, 1, n)) for n in range(14) for name in names],
                                 "year int, artist string, v string, at timestamp")
    loads.write_partitioned(rows, out, ["year", "artist"], tasks=3)
    by_spark = fresh()
    rows.write.mode("overwrite").partitionBy("year", "artist").parquet(by_spark)
    folders = [sorted(os.path.relpath(at, root) for at, _, files in os.walk(root) if any(f.endswith(".parquet") for f in files))
               for root in (out, by_spark)]
    assert folders[0] == folders[1]
    assert same(spark.read.parquet(out), spark.read.parquet(by_spark)) and os.path.exists(f"{out}/_SUCCESS")
    # Hadoop's local file system leaves a checksum file beside each file it writes, and starts processes for both.
    assert not [f for _, _, files in os.walk(f"{out}/year=2000") for f in files if f.endswith(".crc")]


def test_export_csv_round_trip_keeps_text_exactly(spark):
    f = "event_data/2025-12-01-events-n00.csv"
    rows = csv_df(spark, [
        csv_row(f, 2, artist='x "y", z', location="Town, ST", song="Ünïcödé ♪"),
        csv_row(f, 3, artist="  spaced  ", first="", song=""),
        csv_row(f, 4, artist=""),
    ])
    out = fresh()
    kept = rows.where(F.col("artist") != "").select(
        "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location",
        "sessionId", "song", "userId")
    csv_events.write_csv(kept, out)
    back = csv_events.read_text_csv(spark, out, kept.columns)
    assert same(back, kept)
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in os.listdir(out) if p.endswith(".csv"))
    assert '"x ""y"", z"' in text and '""' in text


def test_reset_tables_creates_empty_typed_tables(spark):
    made = loads.reset_tables(spark, "tunestack_test", OUTPUT_TABLES, location=fresh())
    assert len(made) == 8
    for name, schema in OUTPUT_TABLES.items():
        t = spark.table(f"tunestack_test.{name}")
        assert t.count() == 0
        assert [(f.name, f.dataType) for f in t.schema] == [(f.name, f.dataType) for f in schema]
    loads.reset_tables(spark, "tunestack_test", OUTPUT_TABLES, location=fresh())


def test_insert_missing_law(spark):
    got = queries.load_insert_missing(spark, data_dir("sf0.001"), out_dir=fresh())
    assert same(got, star.dim_time(tables.listen_log(spark, data_dir("sf0.001"))))


def test_clustered_write_keeps_users_together_and_sorted(spark):
    out = fresh()
    got = queries.write_clustered(spark, data_dir("sf0.01"), out_dir=out)
    files = sorted(p for p in os.listdir(out) if p.endswith(".parquet"))
    seen_users = []
    for p in files:
        rows = [(r.user_id, r.session_id, r.item_in_session) for r in spark.read.parquet(f"{out}/{p}").collect()]
        assert rows == sorted(rows)
        seen_users.append(sorted({r[0] for r in rows}))
    flat = [u for us in seen_users for u in us]
    assert flat == sorted(flat)
    assert same(got, queries.user_history(spark, data_dir("sf0.01")))


def test_history_job_quarantines_unreadable_lines(spark):
    f = "event_data/2025-12-01-events-n00.csv"
    rows = csv_df(spark, [csv_row(f, 2), csv_row(f, 3, session="NaN", item="1")])
    out = fresh()
    paths = jobs.history_tables_job(spark, rows, out)
    assert spark.read.parquet(paths["quarantine"]).select("line_no").collect()[0][0] == 3
    assert spark.read.parquet(paths["session_history"]).count() == 1


def test_in_memory_merge_matches_the_stored_job(spark):
    folder = data_dir("sf0.001")
    log, cat = tables.listen_log(spark, folder), tables.song_catalog(spark, folder)
    roster = tables.user_roster(spark, folder).select("user_id", "first_name", "last_name", "gender", "level")
    merged = jobs.merge_star(jobs.empty_star(spark, roster), log, cat)
    assert same(merged["users"], queries.upsert_star_job(spark, folder, out_dir=fresh()))


def test_bucketed_table_and_plain_loads(spark):
    out = fresh()
    df = spark.createDataFrame([(i % 7, i, f"v{i}") for i in range(50)], "user_id int, item int, v string")
    loads.write_bucketed_table(df, "tunestack_bucketed_test", "user_id", ["item"], 4)
    t = spark.table("tunestack_bucketed_test")
    assert same(t, df)
    plan = t.join(t.withColumnRenamed("v", "w"), ["user_id", "item"])._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan
    loads.load_replace(f"{out}/t", df.limit(5))
    loads.load_append(f"{out}/t", df.limit(3))
    assert spark.read.parquet(f"{out}/t").count() == 8
    loads.load_replace(f"{out}/t", df.limit(2))
    assert spark.read.parquet(f"{out}/t").count() == 2


def test_command_line_runs_a_query_and_writes_it(spark):
    from tunestack.__main__ import available, main
    assert "fact_songplays" in available() and "check_constraints" in available()
    out = fresh()
    assert main(["weekday_forms", data_dir("sf0.001"), f"{out}/w"]) == 0
    assert same(spark.read.parquet(f"{out}/w"), queries.weekday_forms(spark, data_dir("sf0.001")))


def test_csv_staging_writes_its_quarantine(spark):
    out = fresh()
    staged = queries.stage_csv_events(spark, data_dir("odd"), out_dir=out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    rows = spark.read.parquet(f"{data_dir('odd')}/event_csv.parquet")
    assert staged.count() + quarantine.count() == rows.count()
    assert quarantine.join(staged, ["csv_file", "line_no"], "left_semi").count() == 0


def _day(day, user, page="NextSong"):
    ts = int(dt.datetime(2025, 12, day, 12, tzinfo=dt.timezone.utc).timestamp() * 1000)
    return event(ts, user=str(user), page=page, day=f"2025-12-{day:02d}")


def test_reloading_a_range_clears_dates_whose_files_are_gone(spark):
    catalog, out = catalog_df(spark, [song("S1", "T", "AR1", "A", 1.0)]), fresh()
    days = lambda name: sorted(str(r[0]) for r in spark.read.parquet(f"{out}/{name}").select("load_date").distinct().collect())
    jobs.date_range_load_job(spark, log_df(spark, [_day(9, 1), _day(10, 1), _day(11, 2)]), catalog, out, "2025-12-09", "2025-12-11")
    jobs.date_range_load_job(spark, log_df(spark, [_day(11, 2)]), catalog, out, "2025-12-10", "2025-12-11")
    assert days("songplays") == days("staging_events") == ["2025-12-09", "2025-12-11"]


def test_an_empty_range_fails_with_one_report(spark):
    catalog = catalog_df(spark, [song("S1", "T", "AR1", "A", 1.0)])
    for rows, empty in (([_day(9, 1)], ("songplays", "users", "time")), ([_day(20, 1, page="Home")], ("songplays", "time"))):
        with pytest.raises(quality.DataQualityError) as error:
            jobs.date_range_load_job(spark, log_df(spark, rows), catalog, fresh(), "2025-12-20", "2025-12-21")
        assert all(name in str(error.value) for name in empty) and "songs." not in str(error.value)


def test_a_schema_clash_is_raised_and_nothing_is_appended(spark):
    out = fresh()
    spark.createDataFrame([(1,)], "other int").write.parquet(f"{out}/songplays")
    with pytest.raises(AnalysisException):
        jobs.upsert_star_job(spark, out, log_df(spark, [_day(9, 1)]), catalog_df(spark, [song("S1", "T", "AR1", "A", 1.0)]))
    assert spark.read.parquet(f"{out}/songplays").columns == ["other"]


STAGED_EVENTS = """
SELECT artist, auth, firstName, gender, itemInSession, lastName, TRY_CAST(CAST(length AS VARCHAR) AS DECIMAL(18,5)), level, location, method, page,
       TRY_CAST(registration AS DECIMAL(18,0)), sessionId, song, status, ts, userAgent,
       CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+') THEN TRY_CAST(trim(userId) AS INTEGER) END, log_file
FROM listen_log
"""
SECONDS = """
SELECT t, hour(t), day(t), week(t), month(t), year(t), dayname(t) FROM (SELECT DISTINCT make_timestamp((ts // 1000) * 1000000) AS t FROM listen_log)
WHERE t IS NOT NULL
"""


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_staged_job_writes_seven_tables_as_sql_states_them(spark, data):
    folder, out = data_dir(data), fresh()
    fact = queries.staged_star_job(spark, folder, out)
    ids = [r[0] for r in fact.select("songplay_id").collect()]
    assert fact.dtypes[0] == ("songplay_id", "bigint") and len(set(ids)) == len(ids) and min(ids, default=0) >= 0
    wanted = {"songplays": reference_sql("_staged_songplays"), "staging_events": STAGED_EVENTS, "staging_songs": reference_sql("stage_catalog"),
              "time": SECONDS, **{name: reference_sql(f"dim_{name}") for name in ("users", "songs", "artists")}}
    con = duck(folder)
    for name, sql in wanted.items():
        found = spark.read.parquet(f"{out}/{name}")
        assert_same_rows(rows_of_spark(found.drop("songplay_id")), rows_of_duck(con, sql))


@pytest.mark.parametrize("data", data_sets())
def test_lookups_by_user_and_by_song_read_few_files(spark, data):
    folder, out = data_dir(data), fresh()
    files = [r.asDict() for r in queries.lookup_layout_job(spark, folder, out).collect()]
    stored = spark.read.parquet(out)
    assert same(stored, queries.fact_songplays(spark, folder))
    assert len(files) >= 16 and min(f["row_count"] for f in files) > 0 and sum(f["row_count"] for f in files) == stored.count()
    for column in ("user_id", "song_id"):
        values = [r[0] for r in stored.where(F.col(column).isNotNull()).select(column).distinct().collect()]
        ranges = [(f[f"min_{column}"], f[f"max_{column}"]) for f in files if f[f"min_{column}"] is not None]
        read = sum(low <= v <= high for v in values for low, high in ranges) / len(values)
        assert read <= 0.4 * len(files), (column, read)


def test_layout_for_few_rows_gives_each_a_file(spark):
    rows = spark.createDataFrame([(i % 2, "s", str(i)) for i in range(5)] + [(None, None, "x")], "user_id int, song_id string, songplay_id string")
    out = loads.write_for_two_keys(rows, fresh(), "user_id", "song_id", "songplay_id")
    assert [r["row_count"] for r in loads.file_ranges(spark, out, ("user_id",)).collect()] == [1] * 6
    out = loads.write_for_two_keys(rows.where("false"), fresh(), "user_id", "song_id", "songplay_id")
    assert loads.file_ranges(spark, out, ("user_id",)).count() == 0
