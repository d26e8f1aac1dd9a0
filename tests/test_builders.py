"""Builders on small hand-written tables (all names and values made up)."""

import random

import pytest

from tests.rows import catalog_df, csv_df, csv_row, event, log_df, song
from tunestack.operators.loads import load_insert_missing, load_upsert
from tunestack.plans import analytics, history, quality, reports, star
from tunestack.schemas import ARTISTS


def test_latest_level_wins_and_distinct_users_keep_each_level(spark):
    log = log_df(spark, [event(1, level="free"), event(2, level="paid", item=1), event(3, level="free", item=2),
                         event(1, user="11", level="paid")])
    users = {r.user_id: r.level for r in star.dim_users(log).collect()}
    assert users == {10: "free", 11: "paid"}
    assert analytics.distinct_users(log).count() == 3


def test_shortest_name_wins_and_featured_filter(spark):
    cat = catalog_df(spark, [song("S1", "T", "AR1", "A feat. B", 1.0), song("S2", "T2", "AR1", "A", 1.0),
                             song("S3", "T3", "AR2", "C feat. D", 1.0)])
    names = {r.artist_id: r.name for r in star.dim_artists(cat).collect()}
    assert names == {"AR1": "A", "AR2": "C feat. D"}
    strict = {r.artist_id for r in star.dim_artists(cat, strict=True).collect()}
    assert strict == {"AR1"}


def test_one_play_two_matches(spark):
    log = log_df(spark, [event(1, song="T", artist="A", length=200.0)])
    cat = catalog_df(spark, [song("S2", "T", "AR1", "A", 200.0), song("S1", "T", "AR1", "A", 200.0)])
    assert analytics.match_left(log, cat).count() == 2
    assert analytics.match_inner(log, cat).count() == 2
    fact = star.fact_songplays(log, cat).collect()
    assert len(fact) == 1 and fact[0].song_id == "S1"


def test_null_title_never_matches(spark):
    log = log_df(spark, [event(1, song=None, artist="A", length=200.0)])
    cat = catalog_df(spark, [song("S1", None, "AR1", "A", 200.0)])
    assert [r.song_id for r in analytics.match_left(log, cat).collect()] == [None]


def test_whole_second_matching_only_at_scale_zero(spark):
    log = log_df(spark, [event(1, song="T", artist="A", length=200.2)])
    cat = catalog_df(spark, [song("S1", "T", "AR1", "A", 200.4)])
    assert [r.song_id for r in analytics.match_left(log, cat).collect()] == [None]
    assert [r.song_id for r in analytics.match_left(log, cat, scale=0).collect()] == ["S1"]


def test_upsert_replaces_nulls_too(spark):
    target = spark.createDataFrame([("AR1", "A", "Town", None, None)], ARTISTS)
    new = spark.createDataFrame([("AR1", "A", None, None, None), ("AR2", "B", "X", None, None)], target.schema)
    merged = {r.artist_id: r.location for r in load_upsert(target, new, ["artist_id"]).collect()}
    assert merged == {"AR1": None, "AR2": "X"}
    again = load_upsert(load_upsert(target, new, ["artist_id"]), new, ["artist_id"])
    assert again.count() == 2


def test_insert_missing_leaves_existing_rows(spark):
    target = spark.createDataFrame([(1, "old")], "k int, v string")
    new = spark.createDataFrame([(1, "new"), (2, "two"), (2, "two")], "k int, v string")
    out = sorted(tuple(r) for r in load_insert_missing(target, new, ["k"]).collect())
    assert out == [(1, "old"), (2, "two")]


def test_song_listeners_collapse_repeat_plays_but_listens_do_not(spark):
    rows = csv_df(spark, [csv_row("event_data/2025-12-01-events-n00.csv", 2, song="T", item="0"),
                          csv_row("event_data/2025-12-01-events-n00.csv", 3, song="T", item="1")])
    t = history.history_tables(rows)
    assert history.song_listeners(t["song_history"], "T").count() == 1
    log = log_df(spark, [event(1, song="T", item=0), event(2, song="T", item=1)])
    cat = catalog_df(spark, [song("S1", "T", "AR1", "A", 200.0)])
    s = star.build_star(log, cat)
    assert analytics.song_listens(s["songplays"], s["songs"], s["users"], "T").count() == 2


def test_history_last_line_wins_and_quarantine(spark):
    f1, f2 = "event_data/2025-12-01-events-n00.csv", "event_data/2025-12-02-events-n00.csv"
    rows = csv_df(spark, [
        csv_row(f2, 2, song="late file"), csv_row(f1, 9, song="early file"),
        csv_row(f1, 3, session="5.0", item="1", song="float ids"),
        csv_row(f1, 4, user="n/a", item="2"), csv_row(f1, 5, artist="", item="3"),
        csv_row(f1, 6, artist=" spaced ", item="4", length="NaN"),
    ])
    t = history.history_tables(rows)
    sh = {(r.session_id, r.item_in_session): (r.song_title, r.artist, r.song_length)
          for r in t["session_history"].collect()}
    assert sh[(5, 0)][0] == "late file"
    assert sh[(5, 1)][0] == "float ids"
    assert sh[(5, 4)] == ("S", " spaced ", None)
    assert (5, 2) not in sh and (5, 3) not in sh
    assert [(r.csv_file, r.line_no) for r in t["quarantine"].collect()] == [(f1, 4)]


def test_threshold_checks_report_every_failure_once(spark):
    tables = {name: spark.range(n) for name, n in (("zero", 0), ("t22", 22), ("t23", 23))}
    report = quality.check_threshold(tables, 22)
    assert {r.table_name: r.passed for r in report.collect()} == {"zero": False, "t22": False, "t23": True}
    with pytest.raises(quality.DataQualityError) as err:
        quality.enforce(report)
    assert "zero" in str(err.value) and "t22" in str(err.value) and "t23" not in str(err.value)


def _brute_sessions(rows, gap):
    out = {}
    for user in {u for u, _ in rows}:
        ts = sorted(t for u, t in rows if u == user)
        n, prev, sessions = 0, None, []
        for t in ts:
            if prev is None or t - prev > gap:
                n += 1
                sessions.append([t, t, 0])
            sessions[-1][1] = t
            sessions[-1][2] += 1
            prev = t
        for i, (a, b, c) in enumerate(sessions, 1):
            out[(user, i)] = (a, b, c)
    return out


def test_gap_sessions_match_brute_force_across_buckets(spark):
    rnd = random.Random(7)
    rows = []
    t = 1_764_547_200_000
    for _ in range(600):  # one hot user spanning many hour buckets, with ties and long gaps
        t += rnd.choice([0, 1000, 60_000, 29 * 60_000, 31 * 60_000, 3 * 3_600_000])
        rows.append(("10", t))
    rows += [("11", 1_764_547_200_000 + i * 3_600_000) for i in range(5)]
    log = log_df(spark, [event(ts, user=u, item=i, page="Home") for i, (u, ts) in enumerate(rows)])
    got = {(r.user_id, r.session_no): (r.start_ts, r.end_ts, r.events)
           for r in reports.sessionize_by_gap(log, 30).collect()}
    want = {(int(u), n): v for (u, n), v in _brute_sessions(rows, 30 * 60_000).items()}
    assert got == want


def test_level_transitions_match_brute_force_across_buckets(spark):
    rnd = random.Random(11)
    rows, t = [], 1_764_547_200_000
    for i in range(400):
        t += rnd.choice([1000, 3_600_000, 5 * 3_600_000])
        rows.append(event(t, item=i, level=rnd.choice(["free", "paid", None])))
    log = log_df(spark, rows)
    got = sorted((r.changed_at, r.from_level, r.to_level) for r in reports.level_transitions(log).collect())
    seq = [(r[16], r[8]) for r in sorted(rows, key=lambda r: r[16])]
    want = sorted((b[0], a[1], b[1]) for a, b in zip(seq, seq[1:]) if a[1] != b[1])
    assert got == want


def test_a_hot_song_is_split_over_tasks(spark):
    """One made-up song has most plays; its partition is read by several tasks."""
    log = log_df(spark, [event(i, item=i, song="Hot" if i % 10 else f"T{i}", artist="A", length=200.0) for i in range(4000)]).repartition(8)
    cat = catalog_df(spark, [song("S0", "Hot", "AR1", "A", 200.0)] + [song(f"S{i}", f"T{i}", "AR1", "A", 200.0) for i in range(10, 4000, 10)])
    conf = {"autoBroadcastJoinThreshold": "-1", "adaptive.autoBroadcastJoinThreshold": "-1", "adaptive.coalescePartitions.enabled": "false",
            "adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "adaptive.advisoryPartitionSizeInBytes": "2k"}
    before = {k: spark.conf.get(f"spark.sql.{k}", None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(f"spark.sql.{k}", v)
        fact = star.fact_songplays(log, cat)
        assert sum(r.song_id == "S0" for r in fact.collect()) == 3600
        assert "skew=true" in fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(f"spark.sql.{k}") if v is None else spark.conf.set(f"spark.sql.{k}", v)


def test_each_parameter_counts_on_its_own(spark):
    rows = spark.createDataFrame([(1, 5, 10), (1, 6, 11), (2, 3, 10), (2, 4, 12)], "session_id int, item_in_session int, user_id int").selectExpr(
        "*", "concat('a', session_id, '-', item_in_session) artist", "'t' song_title", "1.0 song_length", "'f' first_name", "'l' last_name")
    item = lambda **asked: [r.artist for r in history.session_item(rows, **asked).collect()]
    assert (item(), item(session_id=2), item(item_in_session=4), item(session_id=1, item_in_session=4)) == (["a1-5"], ["a2-3"], ["a2-4"], [])
    items = lambda **asked: [r.artist for r in history.user_session_items(rows, **asked).collect()]
    assert (items(), items(session_id=2), items(user_id=12)) == (["a1-5"], ["a2-3"], ["a2-4"])
    fact = rows.selectExpr("artist songplay_id", "item_in_session start_time", "user_id", "session_id", "'S' song_id", "'A' artist_id")
    songs, artists = (spark.createDataFrame([x], s) for x, s in ((("S", "t"), "song_id string, title string"), (("A", "n"), "artist_id string, name string")))
    played = lambda **asked: [r.songplay_id for r in analytics.user_session_playlist(
        fact, songs, artists, rows.select("user_id", "first_name", "last_name").distinct(), **asked).collect()]
    assert (played(), played(session_id=2), played(user_id=12)) == (["a1-5"], ["a2-3"], ["a2-4"])


def test_peak_of_plays_around_midnight(spark):
    """Plays made up to touch: one ends as the next starts, two run past midnight, one never runs."""
    from tunestack.plans.reports import peak_concurrent_plays

    day = 86_400_000
    plays = [(day - 20_000, 10.0), (day - 10_000, 5.0), (day - 4_000, 30.0), (day - 3_000, 4.5), (day + 50_000, 1.0), (3 * day, 0.0), (3 * day, None)]
    log = spark.createDataFrame([("1", 1, i, ts, length, "NextSong") for i, (ts, length) in enumerate(plays)],
                                "userId string, sessionId int, itemInSession int, ts long, length double, page string")
    found = peak_concurrent_plays(log).selectExpr("string(play_date)", "peak_plays", "unix_millis(peak_at)").collect()
    assert sorted(map(tuple, found)) == [("1970-01-01", 2, day - 3_000), ("1970-01-02", 2, day)]
