"""Column functions on hand-written values."""

import datetime as dt

from pyspark.sql import functions as F

from tunestack.functions import columns as C


def one(spark, expr, value, dtype):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


def test_user_id_parsing(spark):
    df = spark.createDataFrame([("39",), (" 39 ",), ("",), ("abc",), ("1033.0",)], "u string")
    got = [r[0] for r in df.select(C.parse_user_id("u")).collect()]
    assert got == [39, 39, None, None, None]


def test_integer_text_accepts_whole_floats(spark):
    df = spark.createDataFrame([("1033.0",), (" 12",), ("n/a",), ("NaN",), ("",), ("12.5",), ("null",)], "t string")
    got = [tuple(r) for r in df.select(C.parse_int_text("t"), C.is_int_text("t")).collect()]
    assert got == [(1033, True), (12, True), (None, False), (None, False), (None, False), (None, False),
                   (None, False)]


def test_number_text(spark):
    df = spark.createDataFrame([("200.5",), ("NaN",), ("",), (" 3",), ("1e3",)], "t string")
    assert [r[0] for r in df.select(C.parse_number_text("t")).collect()] == [200.5, None, None, 3.0, 1000.0]


def test_epoch_conversions(spark):
    ts = 1541105830796
    assert one(spark, C.epoch_to_millis, ts, "bigint") == dt.datetime(2018, 11, 1, 20, 57, 10, 796000)
    assert one(spark, C.epoch_to_seconds, ts, "bigint") == dt.datetime(2018, 11, 1, 20, 57, 10)
    assert one(spark, C.epoch_date, ts, "bigint") == dt.date(2018, 11, 1)


def test_session_time_key(spark):
    df = spark.createDataFrame([(139, 1541105830796)], "s int, ts bigint")
    assert df.select(C.session_time_key("s", "ts")).first()[0] == "7c122907c0ab33d1ffb8ba9511af6bd1"


def test_iso_week_with_calendar_year(spark):
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 12),), (dt.datetime(2021, 1, 1, 12),)], "t timestamp")
    got = [(r["week"], r["year"]) for r in df.select(*C.calendar_parts("t")).collect()]
    assert got == [(1, 2018), (53, 2021)]


def test_weekday_forms(spark):
    df = spark.createDataFrame([(dt.date(2018, 11, 4),)], "d date")
    r = df.select(C.weekday_name("d"), C.weekday_name_padded("d"), C.weekday_from_one("d"),
                  C.weekday_from_zero("d")).first()
    assert tuple(r) == ("Sunday", "sunday   ", 1, 0)


def test_truncate_utf8_keeps_whole_characters(spark):
    euros = "€" * 100
    got = one(spark, lambda c: C.truncate_utf8(c, 256), euros, "string")
    assert len(got) == 85 and len(got.encode("utf-8")) == 255
    assert one(spark, lambda c: C.truncate_utf8(c, 256), "short", "string") == "short"
    assert one(spark, lambda c: C.truncate_utf8(c, 256), "", "string") == ""


def test_round_half_up(spark):
    assert str(one(spark, C.round_half_up, 0.123455, "double")) == "0.12346"
    assert str(one(spark, lambda c: C.round_half_up(c, 0), 200.5, "double")) == "201"


def test_play_key_hash_marks_nulls_as_empty(spark):
    df = spark.createDataFrame([(None, 1, 2, 3)], "u int, s int, i int, t bigint")
    import hashlib
    assert df.select(C.play_key_hash("u", "s", "i", "t")).first()[0] == hashlib.md5(b"|1|2|3").hexdigest()
