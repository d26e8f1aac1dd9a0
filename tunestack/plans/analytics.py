"""Questions answered from the star schema and the raw catalog.

Query parameters left as ``None`` are resolved from the data first (for
example the smallest session with a matched song); that lookup returns one
value, after which the main query filters on a literal, so Spark can push
the filter down to the scan of the event log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions.columns import (
    epoch_date, epoch_to_seconds, parse_user_id, round_half_up, session_time_key,
    weekday_from_one, weekday_from_zero, weekday_name, weekday_name_padded,
)
from tunestack.operators.dedup import dedup_by_key, latest_overall
from tunestack.operators.filters import filter_featured
from tunestack.operators.matching import catalog_keys, match_plays
from tunestack.operators.ordered import DEFAULT_BUCKET_MS, latest_at
from tunestack.operators.sequence import dense_sequence
from tunestack.plans.events import normalized_events
from tunestack.session import materialize


def _scalar(df: DataFrame):
    row = df.first()
    return None if row is None else row[0]


def session_playlist(fact: DataFrame, songs: DataFrame, artists: DataFrame,
                     session_id: int | None = None) -> DataFrame:
    """Matched songs of one session with artist, title, duration and start time, in time order."""
    if session_id is None:
        session_id = _scalar(fact.where(F.col("song_id").isNotNull()).agg(F.min("session_id")))
    f = fact.where(F.col("session_id") == F.lit(session_id))
    return (f.join(songs.select("song_id", "title", "duration"), "song_id")
            .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
            .select("songplay_id", "start_time", "artist_name", "title", "duration")
            .orderBy("start_time", "songplay_id"))


def user_session_playlist(fact: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame,
                          user_id: int | None = None, session_id: int | None = None) -> DataFrame:
    """What one user played in one session, with the user's name, in time order."""
    if session_id is None or user_id is None:
        asked = fact.where(F.col("song_id").isNotNull())
        for name, value in (("session_id", session_id), ("user_id", user_id)):
            asked = asked if value is None else asked.where(F.col(name) == F.lit(value))
        pick = _scalar(asked.agg(F.min(F.struct("session_id", F.col("user_id").isNull(), "user_id"))))
        if pick is not None:
            session_id, user_id = pick[0], pick[2]
    f = fact.where((F.col("session_id") == F.lit(session_id)) & (F.col("user_id") == F.lit(user_id)))
    return (f.join(songs.select("song_id", "title"), "song_id")
            .join(artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
            .join(users.select("user_id", "first_name", "last_name"), "user_id")
            .select("songplay_id", "start_time", "artist_name", "title", "first_name", "last_name")
            .orderBy("start_time", "songplay_id"))


def song_listens(fact: DataFrame, songs: DataFrame, users: DataFrame, title: str | None = None) -> DataFrame:
    """Listeners of a title, one row per matched play (a user who played it twice appears twice).

    Without a title, plays are counted per song id before any join, and the
    most played title is taken. The matched plays are stored for that, since
    they are needed again to list the title's listeners.
    """
    named = songs.select("song_id", "title")
    if title is None:
        fact = materialize(fact.where(F.col("song_id").isNotNull()).select("songplay_id", "song_id", "user_id"))
        plays = fact.groupBy("song_id").agg(F.count(F.lit(1)).alias("n"))
        counts = plays.join(named, "song_id").groupBy("title").agg(F.sum("n").alias("n"))
        title = _scalar(counts.orderBy(F.col("n").desc(), F.col("title").asc()).select("title"))
    return (fact.join(named.where(F.col("title") == F.lit(title)), "song_id")
            .join(users.select("user_id", "first_name", "last_name"), "user_id")
            .select("songplay_id", "user_id", "first_name", "last_name"))


def star_join(fact: DataFrame, songs: DataFrame, artists: DataFrame, users: DataFrame) -> DataFrame:
    """Readable play rows: fact rows whose song, artist and user all resolve.

    The dimensions are stored first, so that adaptive execution can split a
    user, song or artist with a large share of plays.
    """
    j = (fact.join(materialize(users.select("user_id", "first_name", "last_name")), "user_id")
         .join(materialize(songs.select("song_id", "title", "duration")), "song_id")
         .join(materialize(artists.select("artist_id", F.col("name").alias("artist_name"))), "artist_id"))
    return (j
            .select("songplay_id", "start_time", "user_id", "first_name", "last_name", "title",
                    "duration", "artist_name"))


def top_songs(fact: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """The k most played songs (ties to the smaller song_id), with title and artist name."""
    counts = (fact.where(F.col("song_id").isNotNull()).groupBy("song_id")
              .agg(F.count(F.lit(1)).alias("plays")))
    top = counts.orderBy(F.col("plays").desc(), F.col("song_id").asc()).limit(k)
    named = (top.join(songs.select("song_id", "title", F.col("artist_id").alias("_aid")), "song_id", "left")
             .join(artists.select(F.col("artist_id").alias("_aid"), F.col("name").alias("artist_name")),
                   "_aid", "left"))
    # At most k rows: ranking them in one partition is bounded by k.
    w = Window.orderBy(F.col("plays").desc(), F.col("song_id").asc())
    return named.select(F.row_number().over(w).cast("int").alias("rank"), "song_id", "title",
                        "artist_name", "plays")


def preview_table(tables: dict[str, DataFrame], keys: dict[str, str], n: int = 5) -> DataFrame:
    """The n rows with the smallest keys of each table, as (table_name, key_value, position)."""
    parts = []
    for name, df in tables.items():
        key = keys[name]
        dtype = dict(df.dtypes)[key]
        text = (F.date_format(F.col(key), "yyyy-MM-dd HH:mm:ss.SSS") if dtype.startswith("timestamp")
                else F.col(key).cast("string"))
        top = df.select(key).orderBy(F.col(key).asc_nulls_last()).limit(n)
        # Each part holds at most n rows, so numbering them in one partition is bounded.
        w = Window.orderBy(F.col(key).asc_nulls_last())
        parts.append(top.select(F.lit(name).alias("table_name"), text.alias("key_value"),
                                F.row_number().over(w).cast("int").alias("position")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sequence_key(fact: DataFrame, start: int = 1) -> DataFrame:
    """Dense play numbers from ``start`` in order of start_time, then songplay_id."""
    return dense_sequence(fact.select("songplay_id", "start_time"), "start_time",
                          ["start_time", "songplay_id"], out="play_seq", start=start
                          ).select("songplay_id", "play_seq")


def approx_listeners_per_artist(fact: DataFrame, rsd: float | None = None) -> DataFrame:
    """Distinct listeners per catalog artist, within any relative error bound.

    Many artists have few listeners, so by default the count is exact: (artist,
    user) pairs are reduced map-side, then counted per artist. A sketch per
    group would cost a fixed-size buffer for each of millions of artists.
    Pass ``rsd`` to use HyperLogLog++ sketches instead.
    """
    f = fact.where(F.col("artist_id").isNotNull())
    if rsd is not None:
        return f.groupBy("artist_id").agg(F.approx_count_distinct("user_id", rsd).cast("double")
                                          .alias("listeners_estimate"))
    pairs = f.select("artist_id", "user_id").distinct()
    # A null user is no listener, but its artist has a row.
    return pairs.groupBy("artist_id").agg(F.count("user_id").cast("double").alias("listeners_estimate"))


_MATCH_COLUMNS = ("log_file", "session_id", "item_in_session", "ts", "user_id", "song", "artist",
                  "length", "song_id", "artist_id")


def _play_rows(log: DataFrame) -> DataFrame:
    return (log.where(F.col("page") == "NextSong")
            .select("log_file", F.col("sessionId").alias("session_id"),
                    F.col("itemInSession").alias("item_in_session"), "ts",
                    parse_user_id("userId").alias("user_id"), "song", "artist", "length"))


def match_left(log: DataFrame, catalog: DataFrame, scale: int = 5) -> DataFrame:
    """Every play row joined to every matching catalog record; unmatched plays kept with nulls."""
    return match_plays(_play_rows(log), catalog_keys(catalog, scale), "left", scale).select(*_MATCH_COLUMNS)


def match_inner(log: DataFrame, catalog: DataFrame, scale: int = 5) -> DataFrame:
    """Every (play row, matching record) pair; unmatched plays dropped."""
    return match_plays(_play_rows(log), catalog_keys(catalog, scale), "inner", scale).select(*_MATCH_COLUMNS)


def match_first(log: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Each play row resolved through the songs and artists dimensions to at most one song."""
    cands = (songs.join(artists.select("artist_id", "name"), "artist_id")
             .select(F.col("title").alias("m_title"), F.col("name").alias("m_artist"),
                     F.col("duration").alias("m_duration"), "song_id", "artist_id"))
    # Stored, so that adaptive execution can split a song with very many plays.
    best = materialize(cands.groupBy("m_title", "m_artist", "m_duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_b"))
            .select("m_title", "m_artist", "m_duration", "_b.song_id", "_b.artist_id"))
    return match_plays(_play_rows(log), best, "left", 5).select(*_MATCH_COLUMNS)


def featured_records(catalog: DataFrame, strict: bool = False) -> DataFrame:
    return filter_featured(catalog, strict)


def distinct_users(log: DataFrame) -> DataFrame:
    """Distinct (user_id, first_name, last_name, gender, level) among plays."""
    ev = normalized_events(log).where(F.col("page") == "NextSong")
    return ev.select("user_id", "first_name", "last_name", "gender", "level").distinct()


def distinct_songs(catalog: DataFrame) -> DataFrame:
    """Distinct song tuples with rounded durations; null ids and conflicts stay."""
    return catalog.select("song_id", "title", "artist_id", "year",
                          round_half_up("duration").alias("duration")).distinct()


def distinct_artists(catalog: DataFrame) -> DataFrame:
    """Distinct artist tuples with rounded coordinates."""
    return catalog.select("artist_id", F.col("artist_name").alias("name"),
                          F.col("artist_location").alias("location"),
                          round_half_up("artist_latitude").alias("latitude"),
                          round_half_up("artist_longitude").alias("longitude")).distinct()


def distinct_times(log: DataFrame) -> DataFrame:
    """Distinct second-grain event times over all pages."""
    return log.select(epoch_to_seconds("ts").alias("start_time")).distinct()


def catalog_dedup_by_key(catalog: DataFrame) -> DataFrame:
    """One arbitrary record per song id (null counting as one value)."""
    return dedup_by_key(catalog, ["song_id"]).select("song_id", "title", "artist_id", "year", "duration")


def latest_user_overall(log: DataFrame) -> DataFrame:
    """The user of the single newest play with a user id."""
    ev = normalized_events(log).where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
    return latest_overall(ev, "ts", ["user_id", "first_name", "last_name", "gender", "level"])


def hash_key(log: DataFrame) -> DataFrame:
    """The session-and-second play id per distinct (session_id, ts) among plays, with collisions."""
    pairs = log.where(F.col("page") == "NextSong").select(
        F.col("sessionId").alias("session_id"), "ts").distinct()
    # Plays of one session within one second share an id: a window holds a few rows.
    same = Window.partitionBy("playid").orderBy("ts").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return pairs.select(
        "session_id", "ts",
        F.date_format(epoch_to_seconds("ts"), "yyyy-MM-dd HH:mm:ss").alias("start_time_s"),
        session_time_key("session_id", "ts").alias("playid")).withColumn("plays_with_same_id", F.count(F.lit(1)).over(same))


def weekday_forms(log: DataFrame) -> DataFrame:
    """Each play date's weekday as a name, a padded lower-case name and two numbers."""
    d = log.where(F.col("page") == "NextSong").select(epoch_date("ts").alias("play_date")).distinct()
    return d.select("play_date", weekday_name("play_date").alias("day_name"),
                    weekday_name_padded("play_date").alias("day_name_padded"),
                    weekday_from_one("play_date").alias("day_from_one"),
                    weekday_from_zero("play_date").alias("day_from_zero"))


def catalog_conflicts(catalog: DataFrame) -> DataFrame:
    """Song ids whose records disagree on (rounded) duration."""
    c = catalog.where(F.col("song_id").isNotNull()).withColumn("d", round_half_up("duration"))
    return (c.groupBy("song_id").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("d").alias("durations"),
        F.min("d").alias("min_duration"), F.max("d").alias("max_duration"))
        .where(F.col("durations") > 1))


def artist_daily_trend(fact: DataFrame) -> DataFrame:
    """Distinct listeners per catalog artist and UTC day, with the change from the day before.

    ``change`` compares with the previous calendar day (0 listeners when the
    artist had no plays that day). Listener counts are exact: (artist, day,
    user) triples are reduced map-side, and the per-artist window sees at
    most one row per day.
    """
    triples = (fact.where(F.col("artist_id").isNotNull() & F.col("user_id").isNotNull())
               .select("artist_id", F.to_date("start_time").alias("play_date"), "user_id").distinct())
    daily = triples.groupBy("artist_id", "play_date").agg(F.count(F.lit(1)).alias("listeners"))
    w = Window.partitionBy("artist_id").orderBy("play_date")
    prev_date, prev_n = F.lag("play_date").over(w), F.lag("listeners").over(w)
    before = F.when(F.datediff(F.col("play_date"), prev_date) == 1, prev_n).otherwise(F.lit(0))
    return daily.select("artist_id", "play_date", "listeners", (F.col("listeners") - before).alias("change"))


REACTIONS = {"thumbs_up": "Thumbs Up", "thumbs_down": "Thumbs Down", "playlist_adds": "Add to Playlist"}


def song_reactions(log: DataFrame, fact: DataFrame) -> DataFrame:
    """Plays, thumbs up, thumbs down and playlist adds of each catalog song that was played.

    The log does not say which song a reaction is for: it is the one that
    the user started last in that session. If the catalog lacks that song,
    the reaction counts for none. ``fact`` is read twice.
    """
    keys = ["user_id", "session_id"]
    # The time just before a reaction, so that a play of the same millisecond is too late.
    reactions = (log.where(F.col("page").isin(*REACTIONS.values())).distinct()
                 .select(parse_user_id("userId").alias("user_id"), F.col("sessionId").alias("session_id"), (F.col("ts") - 1).alias("ts"), "page")
                 .where(F.col("user_id").isNotNull()))
    played = (fact.groupBy(*keys, F.unix_millis("start_time").alias("ts")).agg(F.min(F.struct("songplay_id", "song_id")).alias("play"))
              .select(*keys, "ts", "play.song_id"))
    found = latest_at(reactions, played, keys, "ts", "play", DEFAULT_BUCKET_MS).select("play.song_id", "page")
    rows = fact.select("song_id", F.lit(None).cast("string").alias("page")).unionByName(found).where(F.col("song_id").isNotNull())
    return rows.groupBy("song_id").agg(F.count_if(F.col("page").isNull()).alias("plays"),
                                       *[F.count_if(F.col("page") == page).alias(name) for name, page in REACTIONS.items()])
