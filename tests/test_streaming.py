"""Streams fed by small test-built files equal the batch builders after a stop and restart."""

import os
import random
import tempfile
from pathlib import Path

import pytest

from tests.rows import catalog_df, csv_df, csv_row, event, log_df, song
from tunestack.plans import history, star
from tunestack.schemas import RAW_EVENT
from tunestack.streaming import fact_stream, history_stream, hourly_plays


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def land(df, folder, i):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i:03d}")


def sample_log(spark):
    # Made-up events over three daily files; day 3 carries a late row of day 1 and a repeat.
    day = 86_400_000
    t0 = 1_764_547_200_000
    d1 = [event(t0 + 1000, level="free", song="T", item=0), event(t0 + 2000, user="11", level="paid", item=1)]
    d2 = [event(t0 + day + 5, level="paid", item=2, day="2025-12-02", song="T"),
          event(t0 + day + 5, level="paid", item=2, day="2025-12-02", song="T")]
    d3 = [event(t0 + 500, level="late", item=3, day="2025-12-03"), event(t0 + 2 * day, user="", page="Home",
                                                                           item=4, day="2025-12-03")]
    return [log_df(spark, d) for d in (d1, d2, d3)]


def test_fact_stream_equals_batch_and_rerun_adds_nothing(spark):
    parts = sample_log(spark)
    cat = catalog_df(spark, [song("S1", "T", "AR1", "A", 200.0)])
    run = tempfile.mkdtemp(prefix="tunestack-stream-")
    for i, p in enumerate(parts):
        land(p, f"{run}/in", i)
        fact_stream.start_fact_stream(spark, f"{run}/in", p.schema, cat, f"{run}/fact", f"{run}/ckpt",
                                      max_files_per_trigger=1).awaitTermination()
    fact_stream.start_fact_stream(spark, f"{run}/in", parts[0].schema, cat, f"{run}/fact", f"{run}/ckpt"
                                  ).awaitTermination()
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert same(fact_stream.read_fact(spark, f"{run}/fact"), star.fact_songplays(whole, cat))


def test_fact_stream_reads_json_log_files(spark):
    parts = sample_log(spark)
    cat = catalog_df(spark, [song("S1", "T", "AR1", "A", 200.0)])
    run = tempfile.mkdtemp(prefix="tunestack-stream-")
    for i, p in enumerate(parts):
        p.drop("log_file").coalesce(1).write.json(f"{run}/in/2025/{i}")
        Path(f"{run}/in/2025/{i}/cut-off.json").write_text('{"page": "NextSong", "ts": 17')  # made up: a write that broke off
        fact_stream.start_fact_stream(spark, f"{run}/in", RAW_EVENT, cat, f"{run}/fact", f"{run}/ckpt",
                                      file_format="json").awaitTermination()
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2])
    assert same(fact_stream.read_fact(spark, f"{run}/fact"), star.fact_songplays(whole, cat))


def test_hourly_stream_counts_late_rows_in_their_hour(spark):
    parts = sample_log(spark)
    run = tempfile.mkdtemp(prefix="tunestack-stream-")
    for i, p in enumerate(parts):
        land(p, f"{run}/in", i)
        hourly_plays.start_hourly_stream(spark, f"{run}/in", p.schema, f"{run}/out", f"{run}/ckpt",
                                         max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    got = {(r.hour_start.isoformat(), r.plays, r.listeners) for r in hourly_plays.current_hourly(spark, f"{run}/out").collect()}
    assert got == {("2025-12-01T00:00:00", 3, 2), ("2025-12-02T00:00:00", 1, 1)}


def test_history_stream_equals_batch_in_any_batching(spark):
    f1, f2 = "event_data/2025-12-01-events-n00.csv", "event_data/2025-12-02-events-n00.csv"
    batches = [csv_df(spark, [csv_row(f2, 2, song="newer")]),
               csv_df(spark, [csv_row(f1, 2, song="older"), csv_row(f1, 3, item="1", user="x")]),
               csv_df(spark, [csv_row(f1, 4, item="2", session="7.0")])]
    run = tempfile.mkdtemp(prefix="tunestack-stream-")
    for i, b in enumerate(batches):
        land(b, f"{run}/in", i)
        history_stream.start_history_stream(spark, f"{run}/in", b.schema, f"{run}/out", f"{run}/ckpt",
                                            max_files_per_trigger=1, snapshot_every=2).awaitTermination()
    whole = batches[0].unionByName(batches[1]).unionByName(batches[2])
    batch = history.history_tables(whole)
    for name in ("session_history", "user_history", "song_history"):
        assert same(history_stream.current_table(spark, f"{run}/out", name), batch[name]), name
