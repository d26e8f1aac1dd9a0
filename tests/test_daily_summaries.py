"""Stored daily figures equal a full count after any series of loads; all events are made up."""

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, data_sets
from tests.rows import event, log_df
from tests.test_jobs import fresh
from tunestack import queries
from tunestack.plans import daily_summaries as daily

DAY, T0 = 86_400_000, 1_764_547_200_000


def files(pick):
    """Rows of three daily files; some are late, some repeat in another file with another length."""
    return {d: [event(T0 + DAY * max(0, d - pick.randrange(3)) + pick.randrange(4), user=str(pick.randrange(4)) if pick.random() < 0.9 else " ",
                      item=pick.randrange(3), length=pick.choice([None, 100.0, 200.5]), page=pick.choice(["NextSong", "NextSong", "Home"]),
                      day=f"2025-12-0{d + 1}") for _ in range(pick.randrange(12))] for d in range(3)}


def full_count(rows):
    plays = {}
    for r in rows:
        if r[11] == "NextSong":
            key = (r[18], r[13], r[5], r[16])
            plays[key] = max(plays.get(key) or 0, r[7] or 0)
    out = {}
    for (user, _, _, ts), seconds in plays.items():
        n, users, total = out.get((ts - T0) // DAY, (0, set(), 0))
        out[(ts - T0) // DAY] = (n + 1, users | {user.strip()} - {""}, total + seconds)
    return sorted((date(2025, 12, d + 1), n, len(users), total) for d, (n, users, total) in out.items())


def test_totals_follow_every_series_of_loads(spark):
    pick, out, current = random.Random(5), fresh(), {}
    for days in ([0, 1, 2], [1], [1], [2, 0], [1]):
        new = files(pick)
        if days == [1] and len(current) == 3 and pick.random() < 0.5:
            new[1] = []  # the day comes back without rows
        current |= {d: new[d] for d in days}
        rows = [r for d in days for r in new[d]]
        daily.load_totals(log_df(spark, rows), out, [date(2025, 12, d + 1) for d in days])
        assert sorted(map(tuple, daily.read_totals(spark, out).collect())) == full_count([r for rows in current.values() for r in rows])


def test_a_reload_counts_only_the_days_it_touches(spark):
    out, rows = fresh(), [event(T0 + DAY * d, day=f"2025-12-0{d + 1}", item=d) for d in range(5)]
    assert len(daily.load_totals(log_df(spark, rows), out)) == 5
    assert daily.load_totals(log_df(spark, rows[2:3]), out, [date(2025, 12, 3)]) == [date(2025, 12, 3)]
    assert daily.load_totals(log_df(spark, []), out, [date(2025, 12, 3)]) == [date(2025, 12, 3)]
    assert daily.read_totals(spark, out).count() == 4


@pytest.mark.parametrize("data", data_sets())
def test_range_listeners_are_close_to_the_exact_count(spark, data):
    folder = data_dir(data)
    fact = queries.fact_songplays(spark, folder).where("artist_id IS NOT NULL AND to_date(start_time) BETWEEN '2025-12-15' AND '2026-01-14'")
    exact = {r["artist_id"]: r["n"] for r in fact.groupBy("artist_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    found = {r["artist_id"]: r["listeners_estimate"] for r in queries.range_listeners_job(spark, folder).collect()}
    assert set(found) == set(exact) and all(abs(found[a] - n) <= 0.05 * n for a, n in exact.items())


def test_listeners_of_a_day_loaded_again_are_replaced(spark):
    out, first = fresh(), date(2025, 12, 1)

    def fact(*rows):
        return spark.createDataFrame([(f"2025-12-0{d} 10:00:00", a, u) for d, a, u in rows], "t string, artist_id string, user_id int").selectExpr(
            "CAST(t AS timestamp) AS start_time", "artist_id", "user_id")

    def listeners():
        return {tuple(r) for r in daily.listeners_between(spark, out, "2025-12-01", "2025-12-02").collect()}

    daily.store_listeners(fact((2, "A", 1), (2, "A", 3)), out)
    daily.store_listeners(fact((1, "A", 1), (1, "A", 2), (1, "B", 2), (1, "C", None), (3, "A", 9)), out)
    assert listeners() == {("A", 3.0), ("B", 1.0), ("C", 0.0)}
    daily.store_listeners(fact((1, "B", 5)), out, [first])
    assert listeners() == {("A", 2.0), ("B", 1.0)}
    daily.store_listeners(fact(), out, [first])
    assert listeners() == {("A", 2.0)}
