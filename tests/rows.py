"""Builders of small raw-input tables for tests; every value in them is made up."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tunestack.schemas import RAW_CSV_EVENT

LOG_SCHEMA = (
    "log_file string, artist string, auth string, firstName string, gender string, itemInSession int, "
    "lastName string, length double, level string, location string, method string, page string, "
    "registration double, sessionId int, song string, status int, ts bigint, userAgent string, userId string"
)
CATALOG_SCHEMA = (
    "song_file string, rec_no int, num_songs int, artist_id string, artist_latitude double, "
    "artist_longitude double, artist_location string, artist_name string, song_id string, title string, "
    "duration double, year int"
)


def event(ts, user="10", session=1, item=0, page="NextSong", level="free", song="S", artist="A",
          length=200.0, first="Ann", last="Lee", gender="F", day="2025-12-01", location="Town, ST", agent="ua"):
    y, m, _ = day.split("-")
    return (f"log_data/{y}/{int(m)}/{day}-events-n00.json", artist, "Logged In", first, gender, item, last,
            length, level, location, "PUT", page, 1.0e12, session, song, 200, ts, agent, user)


def log_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, LOG_SCHEMA)


def song(song_id, title, artist_id, name, duration, year=2000, location=None, lat=None, lon=None,
         file="song_data/A/B/C/TRX.json", rec=1):
    return (file, rec, 1, artist_id, lat, lon, location, name, song_id, title, duration, year)


def catalog_df(spark: SparkSession, rows):
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


def csv_row(csv_file, line_no, artist="A", first="Ann", gender="F", item="0", last="Lee", length="200.5",
            level="free", location="Town, ST", session="5", song="S", user="10", ts="1"):
    values = {"artist": artist, "auth": "Logged In", "firstName": first, "gender": gender, "itemInSession": item,
              "lastName": last, "length": length, "level": level, "location": location, "method": "PUT",
              "page": "NextSong", "registration": "1.0", "sessionId": session, "song": song, "status": "200",
              "ts": ts, "userId": user}
    return (csv_file, line_no, *[values[f.name] for f in RAW_CSV_EVENT.fields])


def csv_df(spark: SparkSession, rows):
    cols = "csv_file string, line_no int, " + ", ".join(f"{f.name} string" for f in RAW_CSV_EVENT.fields)
    return spark.createDataFrame(rows, cols)
