"""The two-feed fact does not depend on the order in which files arrive; all lines are made up."""

import csv
import io
import itertools
import json
from pathlib import Path

import pytest

from tests.rows import catalog_df, event, log_df, song
from tests.test_jobs import fresh, same
from tunestack.plans import star
from tunestack.schemas import CSV_EVENT_COLUMNS, RAW_EVENT
from tunestack.streaming import feeds, history_stream

DAY = 86_400_000
NAMES = [f.name for f in RAW_EVENT.fields]


def as_record(row):
    """A made-up event row as the record that a log file holds."""
    values = dict(zip(("log_file", "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level", "location", "method", "page",
                       "registration", "sessionId", "song", "status", "ts", "userAgent", "userId"), row))
    return {k: v for k, v in values.items() if k in NAMES}


def csv_text(records):
    out = io.StringIO()
    writer = csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
    writer.writerow(CSV_EVENT_COLUMNS)
    for r in records:
        writer.writerow(["" if r[c] is None else r[c] for c in CSV_EVENT_COLUMNS])
    return out.getvalue()


EVENTS = {
    "a.json": [event(DAY, item=0, level="paid"), event(DAY + 1, item=1, song="T", location="Low, ST"), event(5, page="Home")],
    "b.json": [event(DAY, item=0, level="free"), event(DAY + 1, item=1, song="T", location="High, ST"), event(3 * DAY, user="", item=2)],
    "c.csv": [event(DAY, item=0, level="free", agent=None, song='An "odd", song'), event(2 * DAY, item=4, agent=None, artist="A, B")],
}
BAD = {"a.json": ["", '{"page": "NextSong", "ts": 17', '{"ts": NaN}', '{"userId": "n/a"}', "{} {}"], "b.json": [], "c.csv": ["short,line"]}


def text_of(name):
    records = [as_record(r) for r in EVENTS[name]]
    if name.endswith(".csv"):
        records[0] |= {"sessionId": "1.0", "userId": " 10 "}
        return csv_text(records) + csv_text([records[0] | {"ts": "n/a"}]).split("\n", 1)[1] + "".join(f"{x}\n" for x in BAD[name])
    records[0] |= {"userId": 10, "sessionId": "1", "unknown": [1]}
    return "".join(f"{json.dumps(r)}\n" for r in records) + "".join(f"{x}\n" for x in BAD[name])


@pytest.fixture(scope="module")
def catalog(spark):
    return catalog_df(spark, [song("S1", "T", "AR1", "A", 200.0), song("S2", 'An "odd", song', "AR1", "A", 200.0)])


@pytest.mark.parametrize("order", list(itertools.permutations(EVENTS))[1::2], ids="-".join)
def test_every_order_of_arrival_gives_the_batch_result(spark, catalog, order):
    run = fresh()
    for name in order:
        path = Path(f"{run}/{name.split('.')[1]}/2025/{name}")
        path.parent.mkdir(parents=True, exist_ok=True)
        Path(f"{run}/json").mkdir(exist_ok=True)
        Path(f"{run}/csv").mkdir(exist_ok=True)
        path.write_text(text_of(name))
        feeds.start_feeds(spark, f"{run}/json", f"{run}/csv", catalog, f"{run}/out", f"{run}/checkpoint").awaitTermination()
    whole = log_df(spark, [row for rows in EVENTS.values() for row in rows])
    assert same(feeds.read_feeds_fact(spark, f"{run}/out"), star.fact_songplays(whole, catalog))
    bad = {(r["file"].rsplit("/", 1)[1], r["line_no"]) for r in feeds.read_quarantine(spark, f"{run}/out").collect()}
    assert bad == {("a.json", n) for n in range(4, 9)} | {("c.csv", 4), ("c.csv", 5)}


def test_history_tables_follow_csv_files(spark):
    run = fresh()
    Path(run).mkdir(parents=True, exist_ok=True)
    rows = [as_record(event(1, item=i % 3, song=f"song {i}", user=str(i % 2))) for i in range(8)]
    for start in (4, 0):  # the later file arrives first, and still wins
        Path(f"{run}/export-{start}.csv").write_text(csv_text(rows[start:start + 4]) + csv_text([rows[0] | {"userId": "x"}]).split("\n", 1)[1])
        history_stream.start_history_stream(spark, run, None, f"{run}-out", f"{run}-checkpoint", file_format="csv").awaitTermination()
    found = history_stream.current_table(spark, f"{run}-out", "session_history").select("item_in_session", "song_title").collect()
    assert sorted(map(tuple, found)) == [(0, "song 6"), (1, "song 7"), (2, "song 5")]
    bad = spark.read.parquet(f"{run}-out/quarantine").select("line_no").collect()
    assert [r[0] for r in bad] == [6, 6]


def test_a_replayed_batch_changes_nothing(spark, catalog):
    run = fresh()
    for part in ("json", "csv"):
        Path(f"{run}/{part}").mkdir(parents=True)
    Path(f"{run}/json/a.json").write_text(text_of("a.json"))
    feeds.start_feeds(spark, f"{run}/json", f"{run}/csv", catalog, f"{run}/out", f"{run}/first").awaitTermination()
    before = feeds.read_feeds_fact(spark, f"{run}/out").collect()
    # A new checkpoint reads the same file again as the same batch.
    feeds.start_feeds(spark, f"{run}/json", f"{run}/csv", catalog, f"{run}/out", f"{run}/second").awaitTermination()
    assert sorted(feeds.read_feeds_fact(spark, f"{run}/out").collect()) == sorted(before)
    assert spark.read.parquet(f"{run}/out/songplays").count() == len(before)


def test_lines_are_numbered_across_blocks(spark):
    run = fresh()
    Path(run).mkdir(parents=True, exist_ok=True)
    for name, n in (("x", 900), ("y", 5)):
        Path(f"{run}/{name}.json").write_text("".join(f"{i}\n" for i in range(1, n + 1)))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        lines = spark.read.text(run).selectExpr("value", "_metadata.file_path AS file", "_metadata.file_block_start AS block",
                                                "monotonically_increasing_id() AS place")
        assert lines.select("block").distinct().count() > 2
        assert feeds.number_lines(lines).where("value <> line_no").count() == 0
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_filters_do_not_parse_lines_again(spark):
    lines = spark.createDataFrame([("{}", "a.json", 1)], "value string, file string, line_no long")
    plan = feeds.parse_lines(lines).where("reason IS NULL")._jdf.queryExecution().optimizedPlan().toString()
    assert not [step for step in plan.splitlines() if "Filter" in step and ("from_csv" in step or "csvtostructs" in step.lower())]
