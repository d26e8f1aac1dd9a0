"""Every query with reference SQL returns the same rows as the SQL, on every data set."""

import pytest

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, data_sets
from tunestack import queries
from tunestack.plans.quality import DataQualityError
from tunestack.sqlref import available, reference_sql

# Queries whose row order is part of the answer.
ORDERED = {"session_playlist", "user_session_playlist", "top_songs", "user_session_items", "song_listeners"}
NAMES = [n for n in available() if hasattr(queries, n)]


@pytest.mark.parametrize("data", data_sets())
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_reference_sql(spark, name, data):
    folder = data_dir(data)
    want = rows_of_duck(duck(folder), reference_sql(name))
    if name == "quality_report" and any(not r[3] for r in want):
        # The gate runs every check, then fails once naming each failed check.
        with pytest.raises(DataQualityError) as err:
            queries.quality_report(spark, folder)
        for r in want:
            if not r[3]:
                assert f"{r[0]}.{r[1]}" in str(err.value)
        return
    got = rows_of_spark(getattr(queries, name)(spark, folder))
    assert_same_rows(got, want, ordered=name in ORDERED)
