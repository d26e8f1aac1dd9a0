"""Plan shapes: no Python per row, no cartesian products, filters reach the scan."""

import pytest

from tests.conftest import data_dir
from tunestack import queries

PLAIN = ["fact_songplays", "dim_users", "dim_songs", "dim_artists", "dim_time", "star_join", "session_history",
         "user_history", "song_history", "daily_activity", "session_summary", "sessionize_by_gap",
         "level_transitions", "top_artists_daily", "match_rate_by_file", "match_left", "match_first",
         "duplicate_events", "late_arrivals", "cancellations", "monthly_listening_time", "roster_drift",
         "check_constraints", "approx_heavy_artists", "approx_length_quantiles", "hash_key", "sequence_key",
         "stage_csv_events", "catalog_conflicts", "distinct_users", "user_retention", "artist_daily_trend",
         "session_length_distribution"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("name", PLAIN)
def test_no_python_rows_and_no_cartesian_product(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_session_filter_reaches_the_event_scan(spark):
    df = queries.user_session_playlist(spark, data_dir("sf0.001"), user_id=1002, session_id=94)
    plan = formatted_plan(df)
    assert "EqualTo(sessionId,94)" in plan


def test_event_scan_reads_only_needed_columns(spark):
    plan = formatted_plan(queries.late_arrivals(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<log_file:string,ts:bigint>" in plan


def _window_groups(line: str) -> int:
    """Top-level bracket groups after ``Window``: three when the window has a partition key."""
    depth, groups = 0, 0
    for ch in line[line.index("Window [") + len("Window "):]:
        if ch == "[":
            if depth == 0:
                groups += 1
            depth += 1
        elif ch == "]":
            depth -= 1
    return groups


# Windows over one partition are allowed only over inputs of bounded size: bucket totals
# (one row per minute) when numbering rows densely.
BOUNDED_GLOBAL_WINDOWS = {"sequence_key"}


@pytest.mark.parametrize("name", [n for n in PLAIN if n not in BOUNDED_GLOBAL_WINDOWS])
def test_no_window_without_partition_key(spark, name):
    plan = plan_text(getattr(queries, name)(spark, data_dir("sf0.001")))
    windows = [ln for ln in plan.splitlines() if "Window [" in ln]
    assert all(_window_groups(ln) == 3 for ln in windows), f"{name}: {windows}"
