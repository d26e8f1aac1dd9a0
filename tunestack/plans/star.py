"""The star schema: songplays fact and users, songs, artists, time dimensions.

Defaults: unmatched plays are kept with null song and artist ids; a play
that matches several catalog records takes the lowest song_id; durations
compare after rounding half-up to five places; ``start_time`` keeps
milliseconds; the play id is an MD5 of user, session, item and time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunestack.functions.columns import (
    calendar_parts, epoch_to_millis, epoch_to_seconds, null_last, play_key_hash,
    round_half_up,
)
from tunestack.operators.dedup import first_per_key, last_per_key
from tunestack.operators.filters import featured_name_kept
from tunestack.operators.matching import match_plays, stored_catalog_match
from tunestack.plans.events import normalized_events

SONGPLAY_COLUMNS = ("songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent")
PLAY_KEY = ("user_id", "session_id", "item_in_session", "ts")
_PLAY_PAYLOAD = ("level", "location", "user_agent", "song", "artist", "length")


def deduplicated_plays(log: DataFrame, extra_keys=()) -> DataFrame:
    """Plays with parsed ids, one row per (user_id, session_id, item_in_session, ts).

    When repeats of a play differ, the survivor is the smallest by level,
    location, user agent, song, artist and length (nulls last), so the
    choice is repeatable. ``extra_keys`` (such as a load date) are kept and
    deduplicate separately.
    """
    ev = normalized_events(log, extra_keys).where(F.col("page") == "NextSong")
    order = [part for c in _PLAY_PAYLOAD for part in null_last(c)]
    return first_per_key(ev, [*PLAY_KEY, *extra_keys], order, _PLAY_PAYLOAD)


def fact_songplays(log: DataFrame, catalog: DataFrame, scale: int = 5, extra_keys=()) -> DataFrame:
    """One row per distinct play, matched to at most one catalog record."""
    p = deduplicated_plays(log, extra_keys)
    matched = match_plays(p, stored_catalog_match(catalog, scale), how="left", scale=scale)
    return matched.select(
        play_key_hash(*PLAY_KEY).alias("songplay_id"),
        epoch_to_millis("ts").alias("start_time"),
        "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
        *extra_keys,
    )


def play_ids(log: DataFrame) -> DataFrame:
    """songplay_id and start_time of each fact row. The catalog does not change which rows there are, so it is not read."""
    keys = normalized_events(log).where(F.col("page") == "NextSong").select(*PLAY_KEY).distinct()
    return keys.select(play_key_hash(*PLAY_KEY).alias("songplay_id"), epoch_to_millis("ts").alias("start_time"))


def dim_users(log: DataFrame, plays_only: bool = False) -> DataFrame:
    """Each user's name, gender and level from their newest event (all pages by default)."""
    ev = normalized_events(log).where(F.col("user_id").isNotNull())
    if plays_only:
        ev = ev.where(F.col("page") == "NextSong")
    payload = ("first_name", "last_name", "gender", "level")
    order = [F.col("ts"), *[part for c in payload for part in null_last(c)]]
    # Newest ts wins; equal times fall back to the values, largest first.
    return last_per_key(ev, ["user_id"], order, payload).select("user_id", *payload)


def dim_songs(catalog: DataFrame) -> DataFrame:
    """One row per song id: the record first by duration, title, artist_id, year (nulls last)."""
    c = catalog.where(F.col("song_id").isNotNull()).withColumn("duration", round_half_up("duration"))
    order = [*null_last("duration"), *null_last("title"), *null_last("artist_id"), *null_last("year")]
    return first_per_key(c, ["song_id"], order, ("title", "artist_id", "year", "duration"))


def dim_artists(catalog: DataFrame, strict: bool = False) -> DataFrame:
    """One row per artist id: shortest name, then known location and coordinates.

    Names failing the featured-credit filter are dropped first (literal form
    by default, see :func:`tunestack.operators.filters.featured_name_kept`).
    """
    c = catalog.where(featured_name_kept(F.col("artist_name"), strict) & F.col("artist_id").isNotNull())
    order = [F.length("artist_name"), *null_last("artist_location"), *null_last("artist_latitude"),
             *null_last("artist_longitude"), F.col("artist_name")]
    best = first_per_key(c, ["artist_id"], order,
                         ("artist_name", "artist_location", "artist_latitude", "artist_longitude"))
    return best.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        round_half_up("artist_latitude").alias("latitude"),
        round_half_up("artist_longitude").alias("longitude"),
    )


def time_rows(start_times: DataFrame, col: str = "start_time") -> DataFrame:
    """Calendar parts of each distinct start time."""
    t = start_times.select(F.col(col).alias("start_time")).where(F.col("start_time").isNotNull()).distinct()
    return t.select("start_time", *calendar_parts("start_time"))


def dim_time(log: DataFrame) -> DataFrame:
    """Calendar parts of every distinct play start time (milliseconds kept)."""
    p = log.where(F.col("page") == "NextSong").select(epoch_to_millis("ts").alias("start_time"))
    return time_rows(p)


def dim_time_seconds(log: DataFrame) -> DataFrame:
    """Calendar parts of every distinct second-grain event time, over all pages."""
    return time_rows(log.select(epoch_to_seconds("ts").alias("start_time")))


def build_star(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The five star tables under their table names."""
    return {
        "songplays": fact_songplays(log, catalog),
        "users": dim_users(log),
        "songs": dim_songs(catalog),
        "artists": dim_artists(catalog),
        "time": dim_time(log),
    }
