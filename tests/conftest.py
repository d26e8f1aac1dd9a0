"""Shared fixtures: one local Spark session and DuckDB views over the same tables.

The folder holding the ``sf0.001``, ``sf0.01`` (and optionally ``odd``) table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

from tunestack.session import build_session

INPUTS = ("listen_log", "song_catalog", "event_csv", "log_lines", "user_roster")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def data_sets() -> list[str]:
    sets = ["sf0.001", "sf0.01"]
    if os.path.isdir(data_dir("odd")):
        sets.append("odd")
    return sets


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tunestack-test-")
    s = build_session(
        "local[4]", "tunestack-tests", shuffle_partitions=8,
        extra={"spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
               "spark.driver.memory": "4g"},
    )
    if not s.conf.get("spark.checkpoint.dir", None):
        s.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="tunestack-out-")
