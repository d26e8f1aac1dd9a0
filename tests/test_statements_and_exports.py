"""Royalty statements, anonymous exports and shared accounts on made-up plays and on the test tables."""

from collections import Counter, defaultdict
from datetime import datetime

import pytest

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir
from tests.rows import event, log_df
from tests.test_jobs import fresh
from tunestack import queries, tables
from tunestack.plans import anonymous_export, reports, royalties
from tunestack.sqlref import reference_sql

PLAYS = "month string, user_id int, artist_id string"


def test_left_over_cents_go_to_the_largest_fraction_then_the_lowest_id(spark):
    # User 1: three equal shares of 100 cents. User 2: 2 of 3 plays are b's, so 66.67 and 33.33. User 3 plays one unknown artist.
    rows = [("m", 1, a) for a in ("a", "b", None)] + [("m", 2, a) for a in ("b", "b", "a")] + [("m", 3, None)]
    found = royalties.royalties(spark.createDataFrame(rows, PLAYS), 100).collect()
    assert {r["artist_id"]: tuple(r)[2:] for r in found} == {"a": (2, 2, 34 + 33), "b": (2, 3, 33 + 67), None: (2, 2, 33 + 100)}


def test_more_artists_than_cents(spark):
    plays = spark.createDataFrame([("m", 1, f"{i:02}") for i in range(12)], PLAYS)
    cents = {r["artist_id"]: r["cents"] for r in royalties.royalties(plays, 5).collect()}
    assert cents == {f"{i:02}": int(i < 5) for i in range(12)}


def test_a_month_that_does_not_add_up_is_not_written(spark):
    plays = spark.createDataFrame([("m", 1, "a"), ("n", 1, "a")], PLAYS)
    statement = royalties.royalties(plays, 5)
    royalties.check_months(statement, plays, 5)
    with pytest.raises(ValueError, match="n None for 5"):
        royalties.check_months(statement.where("month = 'm'"), plays, 5)


def hidden(people, k):
    """The rule, person by person: whole location, then what follows the last comma, then none."""
    left, out = list(people), {}
    for cut in (lambda p: p, lambda p: p.rsplit(",", 1)[1].strip() if p and "," in p else p, lambda p: None):
        sizes = Counter((g, cut(p)) for _, g, p in left)
        out |= {u: (g, cut(p)) for u, g, p in left if sizes[g, cut(p)] >= k}
        left = [x for x in left if x[0] not in out]
    return out


@pytest.mark.parametrize("k", [1, 2, 3, 5])
def test_listeners_hide_among_others(spark, k):
    places = ["Lyon, FR", "Lyon, FR", "Nice,  FR ", "Bern, CH", "a, b, CH", "CH", " CH", None, None, "", "x,"]
    people = [(i, "FM"[i % 2] if i % 9 else None, places[i * i % 11]) for i in range(60)]
    found = anonymous_export.hide_among_others(spark.createDataFrame(people, "user_id int, gender string, location string"), k).collect()
    assert len(found) == len({r["user_id"] for r in found}) and {r["user_id"]: (r["gender"], r["location"]) for r in found} == hidden(people, k)


def test_small_groups_are_refused(spark):
    people = spark.createDataFrame([(1, "F", "x"), (2, "F", "x"), (3, "F", None)], "user_id int, gender string, location string")
    with pytest.raises(ValueError, match="1 groups"):
        anonymous_export.check_groups(people, 2)


def test_export_keeps_plays_and_hides_listeners(spark):
    folder, out = data_dir("sf0.001"), fresh()
    first = queries.anonymous_export_job(spark, folder, out_dir=out).collect()
    assert sorted(map(str, first)) == sorted(map(str, queries.anonymous_export_job(spark, folder).collect()))
    other = {r["listener"] for r in queries.anonymous_export_job(spark, folder, secret="made up for this test").collect()}
    names, shown = {r["listener"] for r in first}, defaultdict(set)
    assert len(other) == len(names) and not other & names
    for r in first:
        shown[r["gender"], r["location"]].add(r["listener"])
    assert min(map(len, shown.values())) >= 5 and sum(map(len, shown.values())) == len(names)
    # Each listener's songs and plays are those of one user.
    songs = lambda rows, key: Counter(frozenset(p.items()) for p in _by(rows, key).values())
    fact = queries.fact_songplays(spark, folder).where("user_id IS NOT NULL").groupBy("user_id", "song_id").count().withColumnRenamed("count", "plays")
    assert not songs(first, "listener") - songs(fact.collect(), "user_id")


def _by(rows, key):
    found = defaultdict(dict)
    for r in rows:
        found[r[key]][r["song_id"]] = r["plays"]
    return found


def test_accounts_shared_at_touching_and_nested_plays(spark):
    """Plays made up to touch, to lie within each other and to repeat."""
    rows = [event(0, "1", 1, 0, length=10.0), event(10_000, "1", 2, 0, length=10.0),  # only touch
            event(0, "2", 1, 0, length=100.0), event(20_000, "2", 2, 0, length=10.0), event(25_000, "2", 3, 0, length=10.0), event(200_000, "2", 4, 0, length=9.0),
            event(0, "3", 1, 0, length=10.0), event(5_000, "3", 1, 1, length=10.0),  # one session
            event(0, "", 1, 0, length=10.0), event(5_000, "", 2, 0, length=10.0),
            event(0, "4", 1, 0, length=10.0), event(10_000, "4", 1, 1, length=10.0), event(8_000, " 4", 2, 0, length=4.5)]
    for seconds in (3600, 3):
        found = {r["user_id"]: tuple(r)[1:] for r in reports.shared_accounts(log_df(spark, rows * 2), seconds).collect()}
        assert found == {2: (datetime(1970, 1, 1, 0, 0, 20), 15.0, 3), 4: (datetime(1970, 1, 1, 0, 0, 8), 4.5, 2)}


def test_shared_accounts_in_short_buckets(spark):
    folder = data_dir("sf0.01")
    found = reports.shared_accounts(tables.listen_log(spark, folder), bucket_seconds=60)
    assert_same_rows(rows_of_spark(found), rows_of_duck(duck(folder), reference_sql("shared_accounts")))
