"""Listening and load-health reports over the raw event log and catalog.

Counting is done with aggregates that combine map-side, so a hot user, day,
artist or file never funnels its rows through one task; ordered per-user
scans go through :mod:`tunestack.operators.ordered`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunestack.functions.columns import (
    PLAY_PAGE, epoch_date, file_date, null_last, parse_user_id, round_half_up, weekday_name,
)
from tunestack.operators.matching import stored_catalog_match, match_plays
from tunestack.operators.ordered import gap_sessions, with_previous, with_running_sums
from tunestack.plans.events import PLAY_KEY_RAW, distinct_plays
from tunestack.session import materialize


def _trimmed_user(col: str = "userId"):
    """Non-blank user id text, trimmed; blank is null."""
    t = F.trim(F.col(col))
    return F.when(t != "", t)


def daily_activity(log: DataFrame) -> DataFrame:
    """Per UTC date: distinct events, distinct plays, listeners, paid and free plays."""
    events = (log.distinct().groupBy(epoch_date("ts").alias("activity_date"))
              .agg(F.count(F.lit(1)).alias("events")))
    p = distinct_plays(log, payload=("level",)).select(
        epoch_date("ts").alias("activity_date"), _trimmed_user().alias("u"), "level")
    plays = p.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("u").alias("listeners"),
        F.count_if(F.col("level") == "paid").alias("paid_plays"),
        F.count_if(F.col("level") == "free").alias("free_plays"))
    zero = F.lit(0).cast("long")
    return (events.join(plays, "activity_date", "left")
            .select("activity_date", "events",
                    F.coalesce("plays", zero).alias("plays"), F.coalesce("listeners", zero).alias("listeners"),
                    F.coalesce("paid_plays", zero).alias("paid_plays"),
                    F.coalesce("free_plays", zero).alias("free_plays")))


def session_summary(log: DataFrame) -> DataFrame:
    """Per (user, session): first and last time, events, plays and distinct songs."""
    d = log.distinct().select(parse_user_id("userId").alias("user_id"),
                              F.col("sessionId").alias("session_id"), "ts", "page", "song", "artist"
                              ).where(F.col("user_id").isNotNull())
    is_play = F.col("page") == PLAY_PAGE
    song = F.when(is_play & F.col("song").isNotNull() & F.col("artist").isNotNull(),
                  F.struct("song", "artist"))
    return d.groupBy("user_id", "session_id").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("events"), F.count_if(is_play).alias("plays"),
        F.count_distinct(song).alias("distinct_songs"))


def sessionize_by_gap(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions derived from event times alone: a gap above ``gap_minutes`` starts a new one."""
    d = (log.distinct().select(parse_user_id("userId").alias("user_id"), "ts")
         .where(F.col("user_id").isNotNull()))
    s = gap_sessions(d, ["user_id"], "ts", gap_minutes * 60_000)
    return s.groupBy("user_id", "session_no").agg(
        F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("events"))


def level_transitions(log: DataFrame) -> DataFrame:
    """Every change of a user's level, in order of ts, sessionId, itemInSession."""
    d = log.select(parse_user_id("userId").alias("user_id"), "ts",
                   F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item"),
                   "level").where(F.col("user_id").isNotNull())
    p = with_previous(d, ["user_id"], ["ts", "session_id", "item"], "level")
    changed = F.col("_has_prev") & ~F.col("level").eqNullSafe(F.col("_prev"))
    return p.where(changed).select("user_id", F.col("ts").alias("changed_at"),
                                   F.col("_prev").alias("from_level"), F.col("level").alias("to_level"))


def cancellations(log: DataFrame) -> DataFrame:
    """Users who confirmed a cancellation, when first, and their distinct plays before then."""
    conf = (log.where(F.col("page") == "Cancellation Confirmation")
            .select(parse_user_id("userId").alias("user_id"), "ts", "level")
            .where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.min(F.struct("ts", F.col("level").isNull(), "level")).alias("_c"))
            .select("user_id", F.col("_c.ts").alias("cancelled_at"), F.col("_c.level").alias("level")))
    # Few users cancel: only their plays are kept before repeats are removed.
    plays = log.where(F.col("page") == PLAY_PAGE).select(*PLAY_KEY_RAW, parse_user_id("userId").alias("user_id"))
    before = (plays.join(materialize(conf.select("user_id", "cancelled_at")), "user_id").where(F.col("ts") < F.col("cancelled_at"))
              .select(*PLAY_KEY_RAW, "user_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("plays_before")))
    return (conf.join(before, "user_id", "left")
            .select("user_id", "cancelled_at",
                    F.coalesce("plays_before", F.lit(0).cast("long")).alias("plays_before"), "level"))


def monthly_listening_time(log: DataFrame) -> DataFrame:
    """Distinct plays and summed seconds per user and UTC month."""
    p = distinct_plays(log, payload=("length",)).select(
        parse_user_id("userId").alias("user_id"),
        F.date_format(epoch_date("ts"), "yyyy-MM").alias("month"), "length"
    ).where(F.col("user_id").isNotNull())
    # Summed as exact decimals so the total does not depend on row order.
    secs = F.coalesce(F.sum(F.col("length").try_cast("decimal(30,10)")), F.lit(0)).cast("double")
    return p.groupBy("user_id", "month").agg(F.count(F.lit(1)).alias("plays"), secs.alias("seconds"))


def top_artists_daily(log: DataFrame, k: int = 3) -> DataFrame:
    """Per UTC date, the k artists (event text) with the most distinct plays."""
    p = distinct_plays(log, payload=("artist",)).where(F.col("artist").isNotNull())
    counts = p.groupBy(epoch_date("ts").alias("play_date"), "artist").agg(F.count(F.lit(1)).alias("plays"))
    w = Window.partitionBy("play_date").orderBy(F.col("plays").desc(), F.col("artist").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("play_date", "rank", "artist", "plays"))


def late_arrivals(log: DataFrame) -> DataFrame:
    """Per log file: rows, rows dated before the file's own day, and the largest delay in days."""
    d = log.select("log_file", file_date("log_file").alias("file_date"), epoch_date("ts").alias("d"))
    late = F.datediff(F.col("file_date"), F.col("d"))
    return d.groupBy("log_file", "file_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("d") < F.col("file_date")).alias("late_rows"),
        F.greatest(F.coalesce(F.max(late), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late"))


def duplicate_events(log: DataFrame) -> DataFrame:
    """Per log file: rows, distinct rows and exact repeats."""
    groups = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
    return (groups.groupBy("log_file").agg(F.sum("_n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("repeated_rows", F.col("rows") - F.col("distinct_rows")))


def match_rate_by_file(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per log file with plays: distinct plays, how many found a catalog match, and the rate."""
    p = (log.where(F.col("page") == PLAY_PAGE)
         .groupBy("log_file", *PLAY_KEY_RAW)
         .agg(F.min(F.struct(*[x for c in ("song", "artist", "length") for x in null_last(c)])).alias("_p"))
         .select("log_file", "_p.song", "_p.artist", "_p.length"))
    # A match exists for a play when any record shares its key; one row per key suffices.
    keys = stored_catalog_match(catalog).select("m_title", "m_artist", "m_duration",
                                              F.lit(True).alias("_hit"))
    m = match_plays(p, keys, "left", carry=("_hit",))
    return (m.groupBy("log_file").agg(F.count(F.lit(1)).alias("plays"),
                                      F.count_if(F.col("_hit").isNotNull()).alias("matched"))
            .withColumn("match_rate", F.col("matched") / F.col("plays")))


def roster_drift(roster: DataFrame, users: DataFrame) -> DataFrame:
    """Compare the stored users table with fresh values: new, absent, changed or same."""
    cols = ("first_name", "last_name", "gender", "level")
    old = roster.select(F.col("user_id").cast("long").alias("user_id"),
                        F.struct(*cols).alias("_old"), F.lit(None).alias("_new"))
    new = users.select(F.col("user_id").cast("long").alias("user_id"), F.lit(None).alias("_old"),
                       F.struct(*cols).alias("_new"))
    both = (old.unionByName(new, allowMissingColumns=False)
            .groupBy("user_id").agg(F.first("_old", ignorenulls=True).alias("o"),
                                    F.first("_new", ignorenulls=True).alias("n")))
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    status = (F.when(F.col("o").isNull(), "new").when(F.col("n").isNull(), "absent")
              .when(same, "same").otherwise("changed"))
    return both.select("user_id", status.alias("status"), F.col("o.level").alias("level_before"),
                       F.col("n.level").alias("level_after"))


def approx_daily_listeners(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct listeners per UTC date (HyperLogLog++, relative standard error ``rsd``).

    Few groups with large counts: one fixed-size sketch per date is far
    smaller than shuffling every (date, user) pair.
    """
    p = log.where(F.col("page") == PLAY_PAGE).select(epoch_date("ts").alias("play_date"),
                                                      _trimmed_user().alias("u"))
    return p.groupBy("play_date").agg(F.approx_count_distinct("u", rsd).cast("double").alias("listeners_estimate"))


def approx_length_quantiles(log: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Estimated median, p90 and p99 of played length per level (Greenwald-Khanna sketches)."""
    p = distinct_plays(log, payload=("level", "length")).where(F.col("length").isNotNull())
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], accuracy)
    return (p.groupBy("level").agg(q.alias("_q"))
            .select("level", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def heavy_artists(log: DataFrame, min_share: float = 0.0095) -> DataFrame:
    """Artists whose share of distinct plays reaches ``min_share``.

    Counts are exact and combined map-side, so the reported share has no
    error; the default cut sits between the must-report (1%) and
    must-not-report (0.9%) bounds.
    """
    p = distinct_plays(log, payload=("artist",))
    # One row per artist: small, and checkpointed so the play dedup runs once.
    counts = materialize(p.groupBy("artist").agg(F.count(F.lit(1)).alias("n")))
    total = counts.agg(F.sum("n")).first()[0] or 0
    return (counts.where(F.col("artist").isNotNull())
            .select("artist", (F.col("n") / F.lit(max(total, 1))).alias("share_estimate"))
            .where(F.col("share_estimate") >= min_share))


def count_rows(named: dict[str, DataFrame]) -> DataFrame:
    """Rows of each named table, repeats and empty rows included."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in named.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_retention(log: DataFrame) -> DataFrame:
    """Monthly cohorts: for users whose first play fell in a month, how many play in each later month.

    One row per (cohort_month, activity_month) with active users; the cohort's
    own month counts all of its users. Built from distinct (user, month)
    pairs, so a heavy user adds one pair per month however many plays.
    """
    pairs = (log.where(F.col("page") == PLAY_PAGE)
             .select(parse_user_id("userId").alias("user_id"),
                     F.date_format(epoch_date("ts"), "yyyy-MM").alias("activity_month"))
             .where(F.col("user_id").isNotNull()).distinct())
    cohorts = pairs.groupBy("user_id").agg(F.min("activity_month").alias("cohort_month"))
    return (pairs.join(cohorts, "user_id")
            .groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("users")))


def session_length_distribution(log: DataFrame, gap_minutes: int = 30, accuracy: int = 100_000) -> DataFrame:
    """Sessions derived by a gap of inactivity, summarised per level of their first event.

    One row per level: sessions, and the estimated median and 90th percentile
    of session length in minutes and of plays per session (Greenwald-Khanna
    sketches, combined map-side). Identical repeated rows count once.
    """
    d = (log.distinct().select(parse_user_id("userId").alias("user_id"), "ts", "page", "level")
         .where(F.col("user_id").isNotNull()))
    s = gap_sessions(d, ["user_id"], "ts", gap_minutes * 60_000)
    per_session = s.groupBy("user_id", "session_no").agg(
        ((F.max("ts") - F.min("ts")) / 60_000).alias("minutes"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        F.min(F.struct("ts", F.col("level").isNull(), "level")).alias("_first"))
    q = [0.5, 0.9]
    return (per_session.groupBy(F.col("_first.level").alias("level")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.percentile_approx("minutes", q, accuracy).alias("_m"),
        F.percentile_approx(F.col("plays").cast("double"), q, accuracy).alias("_p"))
        .select("level", "sessions", F.col("_m")[0].alias("minutes_p50"), F.col("_m")[1].alias("minutes_p90"),
                F.col("_p")[0].alias("plays_p50"), F.col("_p")[1].alias("plays_p90")))


CUBE_DIMENSIONS = ("month", "weekday", "level", "gender")


def listening_cube(log: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct plays and listeners for every subset of month, weekday, level and gender.

    ``dims`` names the subset; columns outside it are null. Plays are counted
    per listener, month, weekday and level first, so the sixteen subsets
    multiply those counts and not the plays.
    """
    day = epoch_date("ts")
    plays = distinct_plays(log, payload=("level",)).select(
        F.date_format(day, "yyyy-MM").alias("month"), weekday_name(day).alias("weekday"), "level",
        _trimmed_user().alias("listener"), parse_user_id("userId").alias("user_id"))
    counts = plays.groupBy(*plays.columns).agg(F.count(F.lit(1)).alias("n"))
    known = counts.join(users.select("user_id", "gender"), "user_id", "left")
    dims = F.concat_ws(",", *[F.when(F.grouping(d) == 0, F.lit(d)) for d in CUBE_DIMENSIONS])
    return known.cube(*CUBE_DIMENSIONS).agg(
        dims.alias("dims"), F.sum("n").alias("plays"), F.count_distinct("listener").alias("listeners"),
    ).select("dims", *CUBE_DIMENSIONS, "plays", "listeners")


#: Song lengths have five decimal places, so moments are counted in hundred-thousandths of a second.
SECOND = 100_000
DAY = 86_400 * SECOND


def play_times(log: DataFrame) -> DataFrame:
    """userId, sessionId, and when each play starts and stops, in hundred-thousandths of a second; plays without a length never run."""
    return (log.where(F.col("page") == PLAY_PAGE).groupBy(*PLAY_KEY_RAW).agg(F.max(round_half_up("length")).alias("length"))
            .where(F.col("length") > 0)
            .select("userId", "sessionId", (F.col("ts") * (SECOND // 1000)).alias("start"), (F.col("length") * SECOND).cast("long").alias("lasts"))
            .select("userId", "sessionId", "start", (F.col("start") + F.col("lasts")).alias("stop")))


def peak_concurrent_plays(log: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per UTC date on which a song plays: the most at one moment, and the earliest such moment.

    A play adds one when it starts and takes one away when it ends; the
    running total of these steps is the number playing. Totals run within
    short time buckets and start from the sum of the buckets before, so no
    task sorts a whole day. A midnight that a play crosses is a moment too.
    """
    runs = play_times(log)
    first, last = F.floor(F.col("start") / DAY), F.floor((F.col("stop") - 1) / DAY)

    def step(at, change: int):
        return F.struct(at.cast("long").alias("at"), F.lit(change).alias("change"))

    midnights = F.when(last > first, F.transform(F.sequence(first + 1, F.greatest(last, first + 1)), lambda d: step(d * DAY, 0)))
    ends = F.array(step(F.col("start"), 1), step(F.col("stop"), -1))
    steps = (runs.select(F.inline(F.concat(ends, F.coalesce(midnights, F.array().cast("array<struct<at:bigint,change:int>>")))))
             .groupBy("at").agg(F.sum("change").alias("change"))
             .withColumn("bucket", F.floor(F.col("at") / (bucket_seconds * SECOND))))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)  # one row a bucket
    before = steps.groupBy("bucket").agg(F.sum("change").alias("sum")).select("bucket", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("before"))
    playing = steps.join(before, "bucket").select(
        "at", (F.col("before") + F.sum("change").over(Window.partitionBy("bucket").orderBy("at"))).alias("n"))
    peaks = playing.where(F.col("n") > 0).groupBy(F.floor(F.col("at") / DAY).alias("day")).agg(F.max(F.struct("n", -F.col("at"))).alias("peak"))
    return peaks.select(F.date_from_unix_date(F.col("day").cast("int")).alias("play_date"), F.col("peak.n").alias("peak_plays"),
                        F.timestamp_micros(-F.col("peak.col2") * (1_000_000 // SECOND)).alias("peak_at"))


def shared_accounts(log: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Users with plays of two or more sessions at the same moment: since when, for how long in all, and how many of their sessions.

    Running totals of starts and stops tell how many sessions are playing.
    They run in time buckets, so one account with very many plays is spread
    over many tasks.
    """
    size, change = bucket_seconds * SECOND, F.col("change")
    runs = play_times(log).select(parse_user_id("userId").alias("user_id"), "sessionId", "start", "stop").where(F.col("user_id").isNotNull())
    steps = materialize(runs.select("user_id", "sessionId", F.inline(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("stop").alias("at"), F.lit(-1).alias("change"))))))
    # A session plays from its first running song until none runs. At equal times, stops come first.
    plays = with_running_sums(steps, ["user_id", "sessionId"], ["at", "change"], {"songs": change}, "at", size)
    turns = materialize(plays.where(F.col("songs") == F.greatest(change, F.lit(0))).drop("songs"))
    turns = with_running_sums(turns, ["user_id"], ["at", "change"],
                              {"starts": (change > 0).cast("long"), "stops": (change < 0).cast("long")}, "at", size)
    playing = F.col("starts") - F.col("stops")
    begins, ends = (change > 0) & (playing == 2), (change < 0) & (playing == 1)
    # Sums of times and of counts can pass the range of a long before they cancel out.
    at, starts, stops = (F.col(c).cast("decimal(20,0)") for c in ("at", "starts", "stops"))
    # Starts before a session's end, less stops before its start, are the sessions it meets, itself included.
    sessions = turns.groupBy("user_id", "sessionId").agg(
        F.min(F.when(begins, F.col("at"))).alias("first"), F.sum(F.when(ends, at).when(begins, -at)).alias("lasts"),
        F.sum(F.when(change < 0, starts).otherwise(-stops - 1)).alias("others"))
    users = sessions.groupBy("user_id").agg(F.min("first").alias("first"), F.sum("lasts").alias("lasts"), F.count_if(F.col("others") > 0).alias("sessions"))
    return users.where(F.col("first").isNotNull()).select(
        "user_id", F.timestamp_micros(F.col("first") * (1_000_000 // SECOND)).alias("first_shared_at"),
        (F.col("lasts").cast("double") / SECOND).alias("shared_seconds"), "sessions")


def upgrade_funnel(log: DataFrame) -> DataFrame:
    """Free users who saw the upgrade page, then submitted an upgrade, then played a song as paying users.

    Each user counts in the UTC month of the first view, whenever the later
    steps happen. A paid play follows the submission exactly if the user's
    last one does, so all plays reduce to one row a user in each task.
    """
    ev = log.select(parse_user_id("userId").alias("user_id"), "ts", "page", "level").where(F.col("user_id").isNotNull())
    viewed = (F.col("page") == "Upgrade") & (F.col("level") == "free")
    paid = (F.col("page") == PLAY_PAGE) & (F.col("level") == "paid")
    users = (ev.where(viewed | paid).groupBy("user_id")
             .agg(F.min(F.when(viewed, F.col("ts"))).alias("viewed_at"), F.max(F.when(paid, F.col("ts"))).alias("last_paid"))
             .where(F.col("viewed_at").isNotNull()))
    submitted = (ev.where(F.col("page") == "Submit Upgrade").join(users.select("user_id", "viewed_at"), "user_id")
                 .where(F.col("ts") > F.col("viewed_at")).groupBy("user_id").agg(F.min("ts").alias("submitted_at")))
    return (users.join(submitted, "user_id", "left").groupBy(F.date_format(epoch_date("viewed_at"), "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("viewed"), F.count("submitted_at").alias("submitted"),
                 F.count_if(F.col("last_paid") > F.col("submitted_at")).alias("paid")))
