"""File readers and stagers on small files the tests write (all content made up)."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tunestack.operators import filters
from tunestack.plans import quality
from tunestack.schemas import CSV_EVENT_COLUMNS, CSV_KEPT_COLUMNS
from tunestack.sources import csv_events, json_events


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def song_line(song_id, title):
    return json.dumps({"num_songs": 1, "artist_id": "AR1", "artist_latitude": None, "artist_longitude": None,
                       "artist_location": "", "artist_name": "A", "song_id": song_id, "title": title,
                       "duration": 200.5, "year": 0})


def test_json_tree_reads_every_depth_and_flags_bad_lines(spark):
    root = tempfile.mkdtemp(prefix="tunestack-tree-")
    write(f"{root}/A/B/C/TR1.json", song_line("S1", "One") + "\n")
    write(f"{root}/A/TR2.json", song_line("S2", "Two") + "\n" + song_line("S3", "Three") + "\n")
    write(f"{root}/A/B/notes.txt", "not a catalog file\n")
    write(f"{root}/Z/TR4.json", '{"song_id": "S4", "title": \n')
    df = json_events.read_json_tree(spark, root)
    got = {(r.song_id, r._corrupt_record is None) for r in df.collect()}
    assert ("S1", True) in got and ("S2", True) in got and ("S3", True) in got
    assert any(not ok for _, ok in got)
    first = {r.song_id for r in json_events.read_first_records(spark, root).collect()}
    assert {"S1", "S2"} <= first and "S3" not in first


def test_csv_reader_keeps_quotes_commas_and_spaces(spark):
    root = tempfile.mkdtemp(prefix="tunestack-csv-")
    header = ",".join(f'"{c}"' for c in ("artist", "auth", "firstName", "gender", "itemInSession", "lastName",
                                          "length", "level", "location", "method", "page", "registration",
                                          "sessionId", "song", "status", "ts", "userId"))
    line = ('"x ""y"", z","Logged In","Ann","F","0","Lee","200.5","free","Town, ST","PUT","NextSong",'
            '"1.0","1033.0"," S ","200","1","10"')
    write(f"{root}/2025-12-01-events.csv", header + "\n" + line + "\n")
    r = csv_events.read_csv_events(spark, root).collect()[0]
    assert r.artist == 'x "y", z' and r.location == "Town, ST" and r.song == " S " and r.sessionId == "1033.0"
    assert r.csv_file == "2025-12-01-events.csv"


def test_date_slice_paths_do_not_pad_months(spark):
    paths = json_events.date_slice_paths("s3a://bucket/log_data", "2018-11-30", "2018-12-01")
    assert paths == ["s3a://bucket/log_data/2018/11/2018-11-30-events*.json",
                     "s3a://bucket/log_data/2018/12/2018-12-01-events*.json"]
    root = tempfile.mkdtemp(prefix="tunestack-logs-")
    write(f"{root}/2018/11/2018-11-30-events.json", json.dumps({"userId": "7", "ts": 1, "page": "Home"}) + "\n")
    df = json_events.read_date_slice(spark, root, "2018-11-29", "2018-11-30")
    r = df.collect()[0]
    assert r.userId == "7" and str(r.load_date) == "2018-11-30"


def test_json_paths_and_case_insensitive_keys(spark):
    lines = spark.createDataFrame([('{"UserId": " 12 ", "ts": 5, "Extra": 1}',), ("",), ('{"userid": 7',)],
                                  "line string")
    staged, skipped = json_events.stage_json_paths(lines, [*json_events.EVENT_PATHS[:-1], "$.UserId"])
    assert [(r.user_id, r.ts) for r in staged.collect()] == [(12, 5)] and skipped.first().skipped_lines == 2
    assert json_events.stage_json_paths(lines)[0].first().user_id is None  # names are case-sensitive
    auto, skipped = json_events.stage_json_auto(lines.withColumn("log_file", F.lit("f")))
    assert [r.userid for r in auto.collect()] == [12]
    assert skipped.first().skipped_lines == 2


def test_log_lines_quarantine_keeps_file_and_line(spark):
    # Made-up raw lines: a good one, a cut-off one, an empty one and an array.
    lines = spark.createDataFrame(
        [("f1", 1, '{"userId": 12, "sessionId": " 3 ", "length": 1.234565, "artist": "\\u00e9"}'),
         ("f1", 2, '{"userId": "12", "ses'), ("f1", 3, ""), ("f2", 1, "[1, 2]")],
        "log_file string, line_no int, line string")
    good, bad = json_events.stage_log_lines(lines)
    g = good.collect()[0]
    assert (g.user_id, g.session_id, str(g.length), g.artist) == (12, 3, "1.23457", "é")
    assert sorted((r.log_file, r.line_no) for r in bad.collect()) == [("f1", 2), ("f1", 3), ("f2", 1)]


def test_custom_sql_check(spark):
    tables = {"t": spark.createDataFrame([(1,), (None,)], "user_id int")}
    r = quality.check_custom_sql(tables, "user_nulls", "SELECT count_if(user_id IS NULL) FROM {table}",
                                 lambda n: n == 0).collect()[0]
    assert (r.table_name, r.observed, r.passed) == ("t", 1, False)


def test_only_single_json_objects_are_staged(spark):
    """Lines made up to be almost, but not quite, one JSON object."""
    from tunestack.sources.json_events import stage_json_auto, stage_log_lines

    good = ['{"userId": "12", "ts": 5}', '\t{"userId": 12.0} ', '{"userId": "12.7"}']
    bad = ['{"userId": 1} trailing', '{"userId": 1}{"userId": 2}', '{"userId": 1}, {"userId": 2}', "{'userId': 1}", "[]", "null", "", "1", '{"userId": 1', None]
    lines = spark.createDataFrame([("f", i, x) for i, x in enumerate(good + bad)], "log_file string, line_no int, line string")
    rows, quarantine = stage_log_lines(lines)
    assert [r.user_id for r in rows.orderBy("line_no").collect()] == [12, 12, None]
    assert sorted(r.line_no for r in quarantine.collect()) == list(range(len(good), len(good + bad)))
    staged, skipped = stage_json_auto(lines)
    assert sorted(str(r.userid) for r in staged.collect()) == ["12", "12", "None"] and skipped.first()[0] == len(bad)


def test_json_paths_lead_into_nested_values(spark):
    lines = spark.createDataFrame([('{"a": {"b": ["x", "y"]}, "length": "1.234565", "userId": null}',)], "line string")
    row = json_events.stage_json_paths(lines, ["$.a.b[1]", *json_events.EVENT_PATHS[1:]])[0].first()
    assert (row.artist, str(row.length), row.user_id, row.song) == ("y", "1.23457", None, None)
    with pytest.raises(ValueError, match="18 paths"):
        json_events.stage_json_paths(lines, ["$.a"])


def test_lines_with_numbers_that_json_lacks_are_no_objects(spark):
    lines = [("f", 1, '{"length": NaN}'), ("f", 2, '{"length": Infinity}'), ("f", 3, '{"length": -Infinity}'), ("f", 4, '{"length": 1.5}')]
    table = spark.createDataFrame(lines, "log_file string, line_no int, line string")
    staged, bad = json_events.stage_log_lines(table)
    assert [r["line_no"] for r in staged.collect()] == [4] and sorted(r["line_no"] for r in bad.collect()) == [1, 2, 3]
    for stage in (json_events.stage_json_auto, json_events.stage_json_paths):
        rows, skipped = stage(table)
        assert rows.count() == 1 and skipped.first()[0] == 3


def test_positions_pick_the_kept_fields_of_an_export(spark):
    rows = spark.createDataFrame([tuple(f"value {i}" for i in range(len(CSV_EVENT_COLUMNS)))], list(CSV_EVENT_COLUMNS))
    kept = filters.project_positions(rows, (0, 2, 3, 4, 5, 6, 7, 8, 12, 13, 16))
    assert tuple(kept.columns) == CSV_KEPT_COLUMNS and kept.first()["userId"] == "value 16"
