"""Jobs about users: versions, erasure, churn, and the load with the caller's own checks."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tests.rows import catalog_df, csv_df, csv_row, event, log_df, song
from tests.test_jobs import fresh, same
from tunestack import queries, tables
from tunestack.operators import loads
from tunestack.plans import churn, erasure, history, quality, rematch, user_versions

ROSTER = "user_id long, first_name string, last_name string, gender string, level string, updated_at timestamp"


def test_versions_do_not_depend_on_the_order_of_files(spark):
    log = tables.listen_log(spark, data_dir("sf0.001"))
    roster = tables.user_roster(spark, data_dir("sf0.001"))
    whole = user_versions.user_versions(user_versions.user_states(log), roster)
    out, parts = fresh(), [log.where(F.pmod(F.xxhash64("log_file"), F.lit(3)) == n) for n in (2, 0, 1)]
    for part in parts:
        user_versions.merge_user_versions(part, roster, out)
    assert same(spark.read.parquet(f"{out}/user_versions"), whole)
    states = spark.read.parquet(f"{out}/states").count()
    user_versions.merge_user_versions(parts[0], roster, out)
    assert spark.read.parquet(f"{out}/states").count() == states
    assert same(spark.read.parquet(f"{out}/user_versions"), whole)


def test_a_late_row_splits_a_version(spark):
    out, nobody = fresh(), spark.createDataFrame([], ROSTER)
    for rows in ([event(1000, level="free"), event(5000, level="free")], [event(3000, level="paid")]):
        path = user_versions.merge_user_versions(log_df(spark, rows), nobody, out)
    found = spark.read.parquet(path).select("level", F.unix_millis("valid_from"), F.unix_millis("valid_to"))
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == [("free", 1000, 3000), ("paid", 3000, 5000), ("free", 5000, None)]


def test_erasing_again_erases_nothing(spark):
    folder, out = data_dir("sf0.001"), fresh()
    users = [r[0] for r in queries.dim_users(spark, folder).select("user_id").limit(3).collect()]
    first = {r["table_name"]: r for r in queries.erase_users_job(spark, folder, [*users, users[0], -5], out_dir=out).collect()}
    assert first["users"]["rows_erased"] == 3 and all(r["rows_before"] == r["rows_erased"] + r["rows_after"] for r in first.values())
    songplays = spark.read.parquet(f"{out}/songplays")
    assert same(songplays, queries.fact_songplays(spark, folder).where(F.col("user_id").isNull() | ~F.col("user_id").isin(users)))
    lines = history.history_lines(tables.event_csv(spark, folder))[0]
    gone = spark.createDataFrame([(u,) for u in users], "user_id long")
    again = erasure.erase_users(spark, {name: f"{out}/{name}" for name in first}, gone, lines).collect()
    assert all(r["rows_erased"] == 0 and r["rows_after"] == first[r["table_name"]]["rows_after"] for r in again)


def files_with(word, *folders):
    return [path for folder in folders for path in Path(folder.removeprefix("file:")).rglob("*") if path.is_file() and word in path.read_bytes()]


def test_no_file_of_the_job_names_an_erased_user(spark):
    """Made-up users; the erased one has a last name that no other file holds."""
    name, folder, out = "Qzwyxovitch", fresh(), fresh()
    log = [event(1, user="7", last=name), event(2, user="8", last="Stays"), event(3, user="7", last=name, page="Cancellation Confirmation")]
    log_df(spark, log).write.parquet(f"{folder}/listen_log.parquet")
    csv_df(spark, [csv_row("a.csv", 2, user="7", last=name), csv_row("a.csv", 3, user="8", last="Stays", item="1")]).write.parquet(f"{folder}/event_csv.parquet")
    catalog_df(spark, [song("S1", "S", "A1", "A", 200.0)]).write.parquet(f"{folder}/song_catalog.parquet")
    report = {r["table_name"]: r["rows_erased"] for r in queries.erase_users_job(spark, folder, out_dir=out).collect()}
    assert report == dict.fromkeys(("songplays", "users", "session_history", "user_history", "song_history"), 1)
    shared = spark.conf.get("spark.checkpoint.dir")
    assert files_with(name.encode(), folder) and files_with(b"Stays", out)
    assert not files_with(name.encode(), shared, out)


def test_erasing_goes_on_after_a_run_that_broke_off(spark, monkeypatch):
    path = f"{fresh()}/users"
    spark.createDataFrame([(i, f"made up {i}") for i in range(6)], "user_id int, last_name string").write.parquet(path)
    gone, write = spark.createDataFrame([(2,)], "user_id int"), loads.write_parquet

    def breaks_off(table, to):
        if to == path:
            spark.createDataFrame([], table.schema).write.mode("overwrite").parquet(path)
            raise OSError("made-up failure while the folder is replaced")
        return write(table, to)

    monkeypatch.setattr(erasure, "write_parquet", breaks_off)
    with pytest.raises(OSError):
        erasure.erase_rows(spark, path, gone)
    monkeypatch.setattr(erasure, "write_parquet", write)
    assert erasure.erase_rows(spark, path, gone) == (5, 5)
    assert sorted(r["user_id"] for r in spark.read.parquet(path).collect()) == [0, 1, 3, 4, 5]
    assert not Path(f"{path}.kept").exists()


def test_own_outcome_does_not_change_the_risk(spark):
    """Made-up users: those who see many adverts cancel in January."""
    cutoff, rows = 1_767_225_600_000, []
    for user in range(80):
        rows += [event(cutoff - 1000 * i - 1, user=str(user), item=i, page="Roll Advert" if user % 4 == 0 else "NextSong") for i in range(1 + user % 7)]
        rows += [event(cutoff + 5, user=str(user), page="Cancellation Confirmation")] * (user % 4 == 0)
    rows += [event(1, user="900", page="Cancellation Confirmation"), event(cutoff, user="901"), event(1, user="")]

    def risks(log):
        path = loads.write_parquet(churn.user_features(log_df(spark, log), "2026-01-01 00:00:00"), fresh())
        return {r["user_id"]: r for r in churn.churn_risk(spark.read.parquet(path)).collect()}

    found = risks(rows + rows[:50])
    assert set(found) == set(range(80)) and all(r["cancelled"] == (u % 4 == 0) for u, r in found.items())
    assert churn.ranking_quality(spark.createDataFrame(list(found.values()))).first()["auc"] > 0.9
    changed = risks([r for r in rows if not (r[-1] == "8" and r[16] >= cutoff)])
    assert not changed[8]["cancelled"] and changed[8]["risk"] == pytest.approx(found[8]["risk"])
    alone = risks([r for r in rows if r[-1] == "8" or r[11] != "Cancellation Confirmation"])
    assert alone[8]["cancelled"] and alone[8]["risk"] == 0
    assert not risks([])


def test_own_checks_all_run_and_fail_once(spark):
    checks = {"many": ("SELECT count(*) FROM {table}", lambda n: n > 10**9), "none": ("SELECT max(CAST(NULL AS INT)) FROM {table}", lambda n: n == 0),
              "keys": ("SELECT count({key}) FROM {table}", lambda n: n > 0)}
    report = queries.custom_checks_job(spark, data_dir("sf0.001"), checks=checks)
    assert {(r["check_name"], r["passed"]) for r in report.collect()} == {("many", False), ("none", False), ("keys", True)} and report.count() == 15
    with pytest.raises(quality.DataQualityError) as error:
        quality.enforce(report)
    assert all(f"{t}.{c}" in str(error.value) for t in quality.STAR_KEYS for c in ("many", "none"))


def test_rematching_forgives_spelling(spark):
    catalog = catalog_df(spark, [song("S2", "Blue  Sky", "A1", "Mira feat. Jo", 200.5), song("S1", "blue sky", "A1", "MIRA", 199.5),
                                 song("S3", "Blue Sky", "A1", "Mira", 202.0), song(None, "Blue Sky", "A1", "Mira", 200.1)])
    plays = [event(1, song=" BLUE SKY ", artist="mira featuring Al feat. Bo"), event(2, song="Blue Sky", artist="Mira", length=202.0),
             event(3, song="Blue Sky", artist=None), event(4, song="Blue Sky", artist="Mira", length=210.0)]
    found = rematch.rematch_plays(log_df(spark, plays), catalog).collect()
    assert [(r["song_id"], r["artist_id"], float(r["length_gap"])) for r in found] == [("S1", "A1", 0.5)]
