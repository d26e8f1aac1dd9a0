"""Frequent song sequences equal a search through all subsequences, and Spark's own sequence miner on real tables."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import pytest
from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunestack import queries
from tunestack.plans.song_sequences import frequent_sequences

FACT = "songplay_id string, start_time timestamp, user_id int, session_id int, song_id string"


def made_up_plays(seed: int):
    """Sessions of up to nine songs out of five, some at the same moment; plays without user or song lie between."""
    pick, rows = random.Random(seed), []
    for session in range(40):
        for i in range(pick.randint(0, 9)):
            at = datetime(2026, 1, 1) + timedelta(seconds=pick.choice([i, i, i // 2]))
            rows.append((f"{session}-{i}", at, pick.choice([session % 7] * 9 + [None]), session, pick.choice("aabcde") if pick.random() < 0.9 else None))
    return rows


def all_sequences(rows, least):
    sessions = {}
    for _, at, user, session, song in rows:
        if user is not None and song:
            sessions.setdefault((user, session), []).append((at, song))
    count = Counter()
    for plays in sessions.values():
        songs = [s for _, s in sorted(plays)]
        count.update({c for n in range(2, len(songs) + 1) for c in combinations(songs, n)})
    return {(",".join(c), len(c), n) for c, n in count.items() if n >= least(len(sessions))}


@pytest.mark.parametrize("seed, min_sessions, per_thousand", [(1, 4, 0), (2, 1, 150), (3, 2, 50)])
def test_equals_all_subsequences(spark, seed, min_sessions, per_thousand):
    rows = made_up_plays(seed)
    found = frequent_sequences(spark.createDataFrame(rows, FACT), min_sessions, per_thousand).collect()
    want = all_sequences(rows, lambda n: max(min_sessions, n * per_thousand / 1000))
    assert len(found) == len(want) and {tuple(r) for r in found} == want and max(w[1] for w in want) > 2


def test_no_plays_and_no_frequent_songs(spark):
    rows = spark.createDataFrame(made_up_plays(4), FACT)
    assert frequent_sequences(rows.where("false")).count() == 0
    assert frequent_sequences(rows, min_sessions=1000).count() == 0


def test_equals_prefix_span_on_the_log(spark):
    folder = data_dir("sf0.01")
    plays = queries.fact_songplays(spark, folder).where("user_id IS NOT NULL AND song_id IS NOT NULL")
    ordered = F.array_sort(F.collect_list(F.struct("start_time", "song_id")))
    sessions = plays.groupBy("user_id", "session_id").agg(F.transform(ordered, lambda p: F.array(p["song_id"])).alias("sequence")).cache()
    n = sessions.count()
    least = max(10, -(-2 * n // 1000))
    mined = PrefixSpan(minSupport=(least - 0.5) / n, maxPatternLength=50).findFrequentSequentialPatterns(sessions)
    want = {(",".join(s[0] for s in r["sequence"]), len(r["sequence"]), r["freq"]) for r in mined.collect() if len(r["sequence"]) > 1}
    assert {tuple(r) for r in queries.frequent_song_sequences(spark, folder).collect()} == want and want
