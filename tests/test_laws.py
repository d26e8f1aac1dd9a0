"""Queries whose answer is open or approximate, checked against exact answers and their laws."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tests.conftest import data_dir, data_sets
from tunestack import queries
from tunestack.operators.ordered import latest_at


@pytest.mark.parametrize("data", data_sets())
def test_dedup_by_key_keeps_one_real_record_per_song_id(spark, data):
    folder = data_dir(data)
    got = queries.dedup_by_key(spark, folder)
    cat = spark.read.parquet(f"{folder}/song_catalog.parquet")
    assert got.count() == cat.select("song_id").distinct().count()
    assert got.select("song_id").distinct().count() == got.count()
    records = cat.select("song_id", "title", "artist_id", "year", "duration")
    assert got.exceptAll(records).count() == 0


@pytest.mark.parametrize("data", data_sets())
def test_approx_daily_listeners_within_five_percent(spark, data):
    folder = data_dir(data)
    exact = dict(duck(folder).execute(
        "SELECT CAST(make_timestamp(ts * 1000) AS DATE), count(DISTINCT nullif(trim(userId), '')) "
        "FROM listen_log WHERE page = 'NextSong' GROUP BY 1").fetchall())
    got = {r.play_date: r.listeners_estimate for r in queries.approx_daily_listeners(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= 0.05 * n


@pytest.mark.parametrize("data", data_sets())
def test_approx_listeners_per_artist_within_five_percent(spark, data):
    folder = data_dir(data)
    fact = queries.fact_songplays(spark, folder)
    exact = {r.artist_id: r.n for r in fact.where(F.col("artist_id").isNotNull()).groupBy("artist_id")
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    got = {r.artist_id: r.listeners_estimate for r in queries.approx_listeners_per_artist(spark, folder).collect()}
    assert set(got) == set(exact)
    for a, n in exact.items():
        assert abs(got[a] - n) <= 0.05 * n


@pytest.mark.parametrize("data", data_sets())
def test_approx_length_quantiles_within_one_percent(spark, data):
    folder = data_dir(data)
    con = duck(folder)
    rows = con.execute("""
        SELECT level, list(length) FROM (
          SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession, ts
                                       ORDER BY level NULLS LAST, length NULLS LAST) AS rn
          FROM listen_log WHERE page = 'NextSong') WHERE rn = 1 AND length IS NOT NULL GROUP BY level""").fetchall()
    got = {r.level: (r.p50, r.p90, r.p99) for r in queries.approx_length_quantiles(spark, folder).collect()}
    assert set(got) == {r[0] for r in rows}
    for level, values in rows:
        values = sorted(values)
        for q, est in zip((0.5, 0.9, 0.99), got[level]):
            exact = values[max(math.ceil(q * len(values)), 1) - 1]
            assert abs(est - exact) <= 0.01 * abs(exact)


@pytest.mark.parametrize("data", data_sets())
def test_heavy_artists_bounds(spark, data):
    folder = data_dir(data)
    rows = duck(folder).execute("""
        WITH p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY userId, sessionId, itemInSession, ts
                                                               ORDER BY artist NULLS LAST) AS rn
                                  FROM listen_log WHERE page = 'NextSong') WHERE rn = 1)
        SELECT artist, count(*) / (SELECT count(*) FROM p) FROM p WHERE artist IS NOT NULL GROUP BY artist""").fetchall()
    exact = dict(rows)
    got = {r.artist: r.share_estimate for r in queries.approx_heavy_artists(spark, folder).collect()}
    for a, share in exact.items():
        if share >= 0.01:
            assert a in got
        if share < 0.009:
            assert a not in got
    for a, est in got.items():
        assert abs(est - exact[a]) <= 0.001


@pytest.mark.parametrize("data", data_sets())
def test_session_length_distribution_against_exact_quantiles(spark, data):
    folder = data_dir(data)
    con = duck(folder)
    rows = con.execute("""
        WITH d AS (SELECT CASE WHEN regexp_full_match(trim(userId), '[+-]?[0-9]+')
                               THEN TRY_CAST(trim(userId) AS INTEGER) END AS user_id, ts, page, level
                   FROM (SELECT DISTINCT * FROM listen_log)),
        l AS (SELECT *, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS prev FROM d WHERE user_id IS NOT NULL),
        s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts - prev > 1800000 THEN 1 ELSE 0 END)
                OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sn FROM l),
        g AS (SELECT user_id, sn, (max(ts) - min(ts)) / 60000.0 AS minutes,
                     count(*) FILTER (WHERE page = 'NextSong') AS plays,
                     arg_min(level, [ts::VARCHAR, CASE WHEN level IS NULL THEN '1' ELSE '0' END, level]) AS level
              FROM s GROUP BY user_id, sn)
        SELECT level, list(minutes), list(plays) FROM g GROUP BY level""").fetchall()
    got = {r.level: r for r in queries.session_length_distribution(spark, folder).collect()}
    assert set(got) == {r[0] for r in rows}

    def exact(values, q):
        values = sorted(values)
        return values[max(math.ceil(q * len(values)), 1) - 1]

    for level, minutes, plays in rows:
        r = got[level]
        assert r.sessions == len(minutes)
        for q, est in ((0.5, r.minutes_p50), (0.9, r.minutes_p90)):
            assert abs(est - exact(minutes, q)) <= 0.01 * abs(exact(minutes, q)) + 1e-9
        for q, est in ((0.5, r.plays_p50), (0.9, r.plays_p90)):
            assert abs(est - exact(plays, q)) <= 0.01 * abs(exact(plays, q)) + 1e-9


def test_latest_state_equals_looking_at_every_state(spark):
    """Made-up states and rows, many at the same moment or at the border of a bucket."""
    pick = random.Random(9)
    states = [(k, pick.randrange(0, 60, 5), f"{n % 7}") for k in (1, 2, None) for n in range(12)]
    rows = [(k, pick.randrange(-5, 65), n) for k in (1, 1, 1, 2, 3, None) for n in range(40)]
    found = latest_at(spark.createDataFrame(rows + rows[:3], "k int, at long, n int"), spark.createDataFrame(states, "k int, at long, v string"),
                      ["k"], "at", "state", 10)
    want = []
    for k, at, n in rows + rows[:3]:
        before = [(t, v) for key, t, v in states if key == k is not None and t <= at]
        want.append((k, at, n, max(before, default=None)))
    assert sorted(((r["k"], r["at"], r["n"], r["state"] and tuple(r["state"])) for r in found.collect()), key=str) == sorted(want, key=str)
