"""Properties of the star tables beyond their reference SQL."""

from pyspark.sql import functions as F

from tests.conftest import data_dir
from tunestack import queries


def test_fact_keeps_one_row_per_play(spark):
    fact = queries.fact_songplays(spark, data_dir("sf0.01"))
    assert fact.count() == fact.select("songplay_id").distinct().count()


def test_fact_ignores_input_partitioning(spark):
    folder = data_dir("sf0.01")
    from tunestack import tables
    from tunestack.plans import star
    log = tables.listen_log(spark, folder)
    cat = tables.song_catalog(spark, folder)
    a = star.fact_songplays(log, cat)
    b = star.fact_songplays(log.repartition(13, "ts"), cat.repartition(3))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dimensions_have_unique_keys(spark):
    folder = data_dir("odd")
    for name, key in [("dim_users", "user_id"), ("dim_songs", "song_id"), ("dim_artists", "artist_id"),
                      ("dim_time", "start_time")]:
        df = getattr(queries, name)(spark, folder)
        assert df.groupBy(key).count().where(F.col("count") > 1).count() == 0, name
