"""Ready-to-run queries over a folder of input tables.

Each function takes a session and the folder holding ``listen_log``,
``song_catalog``, ``event_csv``, ``log_lines`` and ``user_roster`` (one
Parquet dataset each) and returns the result as a DataFrame. Parameters
have documented defaults; pass others to ask a different question.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunestack import tables
from tunestack.operators import filters, loads
from tunestack.plans import (
    analytics, anonymous_export, churn, daily_summaries, erasure, history, jobs, quality, rematch, reports, royalties,
    song_sequences, star, user_versions,
)
from tunestack.session import materialize, new_run_dir, removed_after_use
from tunestack.sources import csv_events, json_events


def fact_songplays(spark: SparkSession, folder: str) -> DataFrame:
    """The songplays fact: one row per distinct play, matched to at most one song."""
    return star.fact_songplays(tables.listen_log(spark, folder), tables.song_catalog(spark, folder))


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's latest name, gender and level over all events."""
    return star.dim_users(tables.listen_log(spark, folder))


def dim_songs(spark: SparkSession, folder: str) -> DataFrame:
    """One row per song id with a repeatable choice among conflicting records."""
    return star.dim_songs(tables.song_catalog(spark, folder))


def dim_artists(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """One cleaned row per artist id."""
    return star.dim_artists(tables.song_catalog(spark, folder), strict)


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar parts of every distinct play start time."""
    return star.dim_time(tables.listen_log(spark, folder))


def _star(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return star.build_star(tables.listen_log(spark, folder), tables.song_catalog(spark, folder))


def session_playlist(spark: SparkSession, folder: str, session_id: int | None = None) -> DataFrame:
    """Matched songs of one session, in time order (default: smallest session with a match)."""
    s = _star(spark, folder)
    return analytics.session_playlist(s["songplays"], s["songs"], s["artists"], session_id)


def user_session_playlist(spark: SparkSession, folder: str, user_id: int | None = None,
                          session_id: int | None = None) -> DataFrame:
    """What one user played in one session, in time order."""
    s = _star(spark, folder)
    return analytics.user_session_playlist(s["songplays"], s["songs"], s["artists"], s["users"],
                                           user_id, session_id)


def song_listens(spark: SparkSession, folder: str, title: str | None = None) -> DataFrame:
    """Listeners of a title, one row per matched play (default: the most played title)."""
    s = _star(spark, folder)
    return analytics.song_listens(s["songplays"], s["songs"], s["users"], title)


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows joined to their user, song and artist."""
    s = _star(spark, folder)
    return analytics.star_join(s["songplays"], s["songs"], s["artists"], s["users"])


def filter_matched_plays(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows whose song and artist both resolved."""
    return filters.filter_matched_plays(fact_songplays(spark, folder))


def top_songs(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The most played catalog songs with title and artist name."""
    s = _star(spark, folder)
    return analytics.top_songs(s["songplays"], s["songs"], s["artists"], k)


def preview_table(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first rows by key of each star table."""
    from tunestack.schemas import TABLE_KEYS
    s = _star(spark, folder)
    return analytics.preview_table(s, {t: TABLE_KEYS[t][0] for t in s}, n)


def sequence_key(spark: SparkSession, folder: str, start: int = 1) -> DataFrame:
    """Dense play numbers in time order."""
    return analytics.sequence_key(star.play_ids(tables.listen_log(spark, folder)), start)


def approx_listeners_per_artist(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per catalog artist."""
    return analytics.approx_listeners_per_artist(fact_songplays(spark, folder))


def match_left(spark: SparkSession, folder: str, scale: int = 5) -> DataFrame:
    """Every play matched to every catalog record at a decimal scale, unmatched kept."""
    return analytics.match_left(tables.listen_log(spark, folder), tables.song_catalog(spark, folder), scale)


def match_first(spark: SparkSession, folder: str) -> DataFrame:
    """Every play resolved to at most one song through the dimensions."""
    cat = tables.song_catalog(spark, folder)
    return analytics.match_first(tables.listen_log(spark, folder), star.dim_songs(cat), star.dim_artists(cat))


def filter_featured(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Catalog records passing the featured-artist filter."""
    return analytics.featured_records(tables.song_catalog(spark, folder), strict)


def distinct_users(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (user, name, gender, level) tuples among plays; a level change gives a second row."""
    return analytics.distinct_users(tables.listen_log(spark, folder))


def distinct_songs(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct song tuples of the catalog with rounded durations; null ids and conflicts stay."""
    return analytics.distinct_songs(tables.song_catalog(spark, folder))


def distinct_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct artist tuples of the catalog with rounded coordinates."""
    return analytics.distinct_artists(tables.song_catalog(spark, folder))


def distinct_times(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct second-grain event times over all pages."""
    return analytics.distinct_times(tables.listen_log(spark, folder))


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One arbitrary catalog record per song id."""
    return analytics.catalog_dedup_by_key(tables.song_catalog(spark, folder))


def latest_overall(spark: SparkSession, folder: str) -> DataFrame:
    """The user of the single newest play."""
    return analytics.latest_user_overall(tables.listen_log(spark, folder))


def hash_key(spark: SparkSession, folder: str) -> DataFrame:
    """The session-and-second play id per (session, ts) among plays, with its collision count."""
    return analytics.hash_key(tables.listen_log(spark, folder))


def weekday_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each play date's weekday as a name, a padded lower-case name and two numbers."""
    return analytics.weekday_forms(tables.listen_log(spark, folder))


def catalog_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Song ids whose catalog records disagree on duration."""
    return analytics.catalog_conflicts(tables.song_catalog(spark, folder))


def daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Per day: distinct events, distinct plays, listeners, paid and free plays."""
    return reports.daily_activity(tables.listen_log(spark, folder))


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per (user, session): first and last time, events, plays and distinct songs."""
    return reports.session_summary(tables.listen_log(spark, folder))


def sessionize_by_gap(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Sessions derived from event times alone, split by a gap of inactivity."""
    return reports.sessionize_by_gap(tables.listen_log(spark, folder), gap_minutes)


def level_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a user's subscription level, with when it was first seen."""
    return reports.level_transitions(tables.listen_log(spark, folder))


def cancellations(spark: SparkSession, folder: str) -> DataFrame:
    """Users who confirmed a cancellation, when first, and their plays before then."""
    return reports.cancellations(tables.listen_log(spark, folder))


def monthly_listening_time(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct plays and listening seconds per user and month."""
    return reports.monthly_listening_time(tables.listen_log(spark, folder))


def top_artists_daily(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The three most played artists of each day, by the artist text events carry."""
    return reports.top_artists_daily(tables.listen_log(spark, folder), k)


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: rows, rows dated before the file's day, and the largest delay."""
    return reports.late_arrivals(tables.listen_log(spark, folder))


def duplicate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: rows, distinct rows and exact repeats."""
    return reports.duplicate_events(tables.listen_log(spark, folder))


def match_rate_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per log file: distinct plays, how many matched the catalog, and the rate."""
    return reports.match_rate_by_file(tables.listen_log(spark, folder), tables.song_catalog(spark, folder))


def roster_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The stored users table compared with fresh values: new, absent, changed or same."""
    return reports.roster_drift(tables.user_roster(spark, folder), dim_users(spark, folder))


def approx_daily_listeners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct listeners per day."""
    return reports.approx_daily_listeners(tables.listen_log(spark, folder))


def approx_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, p90 and p99 of played length per level."""
    return reports.approx_length_quantiles(tables.listen_log(spark, folder))


def approx_heavy_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Artists each taking at least about 1% of all distinct plays, with their share."""
    return reports.heavy_artists(tables.listen_log(spark, folder))


def count_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of every input table."""
    return reports.count_rows({t: tables.read_table(spark, folder, t) for t in tables.INPUT_TABLES})


# ------------------------------------------------------------ CSV export and history tables

def _history(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return history.history_tables(tables.event_csv(spark, folder))


def session_history(spark: SparkSession, folder: str) -> DataFrame:
    """What was played at each (session, item), last export line winning."""
    return _history(spark, folder)["session_history"]


def user_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's session items with artist, title and name."""
    return _history(spark, folder)["user_history"]


def song_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who listened to each title, one row per (title, user)."""
    return _history(spark, folder)["song_history"]


def session_item(spark: SparkSession, folder: str, session_id: int | None = None,
                 item_in_session: int | None = None) -> DataFrame:
    """What was played at one session item (default: the smallest key)."""
    return history.session_item(session_history(spark, folder), session_id, item_in_session)


def user_session_items(spark: SparkSession, folder: str, user_id: int | None = None,
                       session_id: int | None = None) -> DataFrame:
    """A user's items in one session, in item order."""
    return history.user_session_items(user_history(spark, folder), user_id, session_id)


def song_listeners(spark: SparkSession, folder: str, song_title: str | None = None) -> DataFrame:
    """Users who listened to a title, one row per user (default: the most listened title)."""
    return history.song_listeners(song_history(spark, folder), song_title)


def stage_csv_events(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed eleven-column staging rows of the CSV export; unreadable lines are written to a quarantine."""
    out = out_dir or new_run_dir(spark, "stage_csv_events")
    staged, quarantine = csv_events.stage_csv_events(tables.event_csv(spark, folder))
    loads.write_parquet(staged, f"{out}/staging_csv_events")
    loads.write_parquet(quarantine, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/staging_csv_events")


def history_tables_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the three lookup tables and the quarantine; return user_history as stored."""
    out = out_dir or new_run_dir(spark, "history_tables")
    paths = jobs.history_tables_job(spark, tables.event_csv(spark, folder), out)
    return spark.read.parquet(paths["user_history"])


def write_clustered(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store user_history co-located by user and sorted by session and item; read it back."""
    out = out_dir or new_run_dir(spark, "user_history_clustered")
    loads.write_clustered(user_history(spark, folder), out, ["user_id", "session_id", "item_in_session"])
    return spark.read.parquet(out)


_EXPORT_COLUMNS = ("artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
                   "location", "sessionId", "song", "userId")


def export_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write kept export lines as a headed, fully quoted CSV folder and read it back as text."""
    out = out_dir or new_run_dir(spark, "event_export")
    kept = filters.filter_blank_artist(tables.event_csv(spark, folder)).select(*_EXPORT_COLUMNS)
    csv_events.write_csv(kept, out)
    return csv_events.read_text_csv(spark, out, _EXPORT_COLUMNS)


# ------------------------------------------------------------ JSON staging and scans

def stage_log_lines(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw JSON lines into typed staging rows; write staging and quarantine."""
    out = out_dir or new_run_dir(spark, "stage_log_lines")
    good, bad = json_events.stage_log_lines(tables.log_lines(spark, folder))
    loads.write_parquet(good, f"{out}/staging_events")
    loads.write_parquet(bad, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/staging_events")


def stage_json_auto(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Bulk-load JSON lines binding keys to columns ignoring case; write staging and the skip count."""
    out = out_dir or new_run_dir(spark, "stage_json_auto")
    staged, skipped = json_events.stage_json_auto(tables.log_lines(spark, folder))
    loads.write_parquet(staged, f"{out}/staging_events")
    loads.write_parquet(skipped, f"{out}/skipped")
    return spark.read.parquet(f"{out}/staging_events")


def stage_json_paths(spark: SparkSession, folder: str, paths: Sequence[str] = json_events.EVENT_PATHS,
                     out_dir: str | None = None) -> DataFrame:
    """Bulk-load JSON lines through one JSON path per column; write staging and the skip count."""
    out = out_dir or new_run_dir(spark, "stage_json_paths")
    staged, skipped = json_events.stage_json_paths(tables.log_lines(spark, folder), paths)
    loads.write_parquet(staged, f"{out}/staging_events")
    loads.write_parquet(skipped, f"{out}/skipped")
    return spark.read.parquet(f"{out}/staging_events")


def stage_catalog(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed catalog staging with text cut to 256 UTF-8 bytes; written, then read back."""
    out = out_dir or new_run_dir(spark, "staging_songs")
    loads.write_parquet(json_events.stage_catalog(tables.song_catalog(spark, folder)), out)
    return spark.read.parquet(out)


def scan_first_record(spark: SparkSession, folder: str) -> DataFrame:
    """The first record of each catalog file."""
    return json_events.scan_first_record(tables.song_catalog(spark, folder))


def scan_json_tree(spark: SparkSession, folder: str, root: str = "song_data/A/") -> DataFrame:
    """Catalog records from every JSON file below ``root``."""
    return json_events.scan_json_tree_rows(tables.song_catalog(spark, folder), root)


# ------------------------------------------------------------ loads

def write_partitioned(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Write the fact by year and month, replacing earlier output; rows per written partition."""
    out = out_dir or new_run_dir(spark, "songplays_by_month")
    return jobs.write_partitioned_fact(fact_songplays(spark, folder), out)


def load_insert_missing(spark: SparkSession, folder: str, out_dir: str | None = None,
                        split_date: str = "2025-12-31") -> DataFrame:
    """Time table of early files, then only the start times later files add; never rewriting rows."""
    from tunestack.functions.columns import file_date
    out = out_dir or new_run_dir(spark, "time")
    log = tables.listen_log(spark, folder)
    early = log.where(file_date("log_file") <= F.to_date(F.lit(split_date)))
    late = log.where(file_date("log_file") > F.to_date(F.lit(split_date)))
    loads.write_parquet(star.dim_time(early), out)
    loads.append_missing(spark, out, star.dim_time(late), ["start_time"])
    return spark.read.parquet(out)


# ------------------------------------------------------------ quality

def check_not_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each star table and whether it has rows."""
    return quality.check_not_empty(_star(spark, folder))


def check_threshold(spark: SparkSession, folder: str, threshold: int = 22) -> DataFrame:
    """Row count of each star table against a threshold."""
    return quality.check_threshold(_star(spark, folder), threshold)


def check_null_count(spark: SparkSession, folder: str) -> DataFrame:
    """Nulls in the star's not-null columns."""
    return quality.check_null_count(_star(spark, folder))


def quality_report(spark: SparkSession, folder: str, threshold: int = 22) -> DataFrame:
    """All checks on all star tables; raises once, listing every failure, if any fails."""
    report = quality.quality_report(_star(spark, folder), threshold=threshold)
    report = materialize(report)
    quality.enforce(report)
    return report


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """Breaches of declared keys, not-nulls and references; the star is checkpointed once
    because each table feeds several checks."""
    return quality.check_constraints({k: materialize(v) for k, v in _star(spark, folder).items()})


# ------------------------------------------------------------ jobs

def upsert_star_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merge the log and catalog into a star whose users start from the stored roster."""
    out = out_dir or new_run_dir(spark, "upsert_star")
    roster = tables.user_roster(spark, folder).select("user_id", "first_name", "last_name", "gender", "level")
    jobs.upsert_star_job(spark, out, tables.listen_log(spark, folder), tables.song_catalog(spark, folder), roster)
    return jobs.read_star(spark, out)["users"]


def staged_star_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Stage log and catalog, build the star with an inner-matched fact; return songplays."""
    out = out_dir or new_run_dir(spark, "staged_star")
    paths = jobs.staged_star_job(spark, tables.listen_log(spark, folder), tables.song_catalog(spark, folder), out)
    return spark.read.parquet(paths["songplays"])


def lake_star_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the five lake tables from raw records; return songplays as written."""
    out = out_dir or new_run_dir(spark, "lake_star")
    paths = jobs.lake_star_job(spark, tables.listen_log(spark, folder), tables.song_catalog(spark, folder), out)
    return spark.read.parquet(paths["songplays"]).select(
        "start_time", "user_id", "level", "song_id", "artist_id", "session_id", "location", "user_agent",
        "year", "month")


def date_range_load_job(spark: SparkSession, folder: str, from_date: str = "2025-12-30",
                        to_date: str = "2026-01-02", out_dir: str | None = None) -> DataFrame:
    """Stage and load one date range with a quality gate; return that range's fact rows."""
    out = out_dir or new_run_dir(spark, "date_range_load")
    paths = jobs.date_range_load_job(spark, tables.listen_log(spark, folder), tables.song_catalog(spark, folder),
                                     out, from_date, to_date)
    fact = spark.read.parquet(paths["songplays"])
    return fact.where((F.col("load_date") >= F.to_date(F.lit(from_date)))
                      & (F.col("load_date") <= F.to_date(F.lit(to_date)))).select(
        "songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id",
        "location", "user_agent", "load_date")


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Users of each first-play month who play again in each later month."""
    return reports.user_retention(tables.listen_log(spark, folder))


def artist_daily_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct listeners per catalog artist and the change from the day before."""
    return analytics.artist_daily_trend(fact_songplays(spark, folder))


def session_length_distribution(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Derived-session counts and length/plays quantiles per level."""
    return reports.session_length_distribution(tables.listen_log(spark, folder), gap_minutes)


def listening_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Plays and listeners by month, weekday, level and gender, with every subtotal."""
    return reports.listening_cube(tables.listen_log(spark, folder), dim_users(spark, folder))


def peak_concurrent_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The most songs playing at one moment of each day, and when."""
    return reports.peak_concurrent_plays(tables.listen_log(spark, folder))


def upgrade_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Free users by month of their first upgrade page, and how many submitted an upgrade and played as paying users."""
    return reports.upgrade_funnel(tables.listen_log(spark, folder))


def rematch_plays(spark: SparkSession, folder: str, max_gap: float = 1) -> DataFrame:
    """Catalog songs of plays that exact matching missed, forgiving case, spacing, guests and small length differences."""
    return rematch.rematch_plays(tables.listen_log(spark, folder), tables.song_catalog(spark, folder), max_gap)


def custom_checks_job(spark: SparkSession, folder: str, from_date: str = "2025-12-30", to_date: str = "2026-01-02",
                      checks=quality.LOAD_CHECKS, gate: bool = False, out_dir: str | None = None) -> DataFrame:
    """Load a date range and report the caller's checks on every star table; ``gate`` raises once if any fails."""
    out = out_dir or new_run_dir(spark, "custom_checks")
    report = jobs.custom_checks_job(spark, tables.listen_log(spark, folder), tables.song_catalog(spark, folder), out, from_date, to_date, checks)
    return quality.enforce(report) if gate else report


def user_versions_job(spark: SparkSession, folder: str, out_dir: str | None = None, split_date: str = "2025-12-31") -> DataFrame:
    """Users' values over time: the log's early files are loaded first, then the later ones are merged in."""
    from tunestack.functions.columns import file_date
    out, log = out_dir or new_run_dir(spark, "user_versions"), tables.listen_log(spark, folder)
    early = F.coalesce(file_date("log_file") <= F.to_date(F.lit(split_date)), F.lit(True))
    user_versions.add_states(log.where(early), f"{out}/states")
    return spark.read.parquet(user_versions.merge_user_versions(log.where(~early), tables.user_roster(spark, folder), out))


def profile_at_play(spark: SparkSession, folder: str) -> DataFrame:
    """Plays of the CSV export with what the stored user versions hold for that moment."""
    return user_versions.profile_at_play(tables.event_csv(spark, folder), user_versions_job(spark, folder))


def erase_users_job(spark: SparkSession, folder: str, user_ids: Sequence[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """Store the fact, the users and the lookup tables, then erase users from them (default: all who cancelled)."""
    with removed_after_use(spark):
        out, log = out_dir or new_run_dir(spark, "erase_users"), tables.listen_log(spark, folder)
        lines = materialize(history.history_lines(tables.event_csv(spark, folder))[0])
        stored = {"songplays": fact_songplays(spark, folder), "users": star.dim_users(log), "session_history": history.session_history(lines),
                  "user_history": history.user_history(lines), "song_history": history.song_history(lines)}
        paths = {name: loads.write_parquet(table, f"{out}/{name}") for name, table in stored.items()}
        gone = (reports.cancellations(log).select("user_id") if user_ids is None
                else spark.createDataFrame([(i,) for i in user_ids], "user_id long"))
        return erasure.erase_users(spark, paths, gone, lines)


def churn_risk_job(spark: SparkSession, folder: str, cutoff: str = "2026-01-01 00:00:00", out_dir: str | None = None) -> DataFrame:
    """Chance of each current user to cancel after ``cutoff``; writes the users' features, risks and the ranking's quality."""
    out = out_dir or new_run_dir(spark, "churn_risk")
    loads.write_parquet(churn.user_features(tables.listen_log(spark, folder), cutoff), f"{out}/features")
    loads.write_parquet(churn.churn_risk(spark.read.parquet(f"{out}/features")), f"{out}/risk")
    scored = spark.read.parquet(f"{out}/risk")
    loads.write_parquet(churn.ranking_quality(scored), f"{out}/quality")
    return scored


def range_listeners_job(spark: SparkSession, folder: str, from_date: str = "2025-12-15", to_date: str = "2026-01-14", out_dir: str | None = None) -> DataFrame:
    """Store each artist's daily listeners as sketches, then estimate from them the distinct listeners of a range of dates."""
    out = out_dir or new_run_dir(spark, "range_listeners")
    with removed_after_use(spark):
        daily_summaries.store_listeners(fact_songplays(spark, folder), out)
    return daily_summaries.listeners_between(spark, out, from_date, to_date)


def daily_totals_job(spark: SparkSession, folder: str, again: str = "2025-12-31", out_dir: str | None = None) -> DataFrame:
    """Load all days of the log, then one of them again, and return the stored daily totals."""
    out, log = out_dir or new_run_dir(spark, "daily_totals"), tables.listen_log(spark, folder)
    daily_summaries.load_totals(log, out)
    daily_summaries.load_totals(log, out, [date.fromisoformat(again)])
    return daily_summaries.read_totals(spark, out)


def lookup_layout_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Store the fact for lookups by user and by song, and return what each of its files may hold."""
    out = out_dir or new_run_dir(spark, "lookup_layout")
    with removed_after_use(spark):
        loads.write_for_two_keys(materialize(fact_songplays(spark, folder)), out, "user_id", "song_id", "songplay_id")
    return loads.file_ranges(spark, out, ("user_id", "song_id"))


def shared_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Users who play songs in two sessions at the same moment."""
    return reports.shared_accounts(tables.listen_log(spark, folder))


def song_reactions(spark: SparkSession, folder: str) -> DataFrame:
    """Plays, thumbs and playlist adds of each catalog song that was played."""
    fact = materialize(fact_songplays(spark, folder).select("songplay_id", "start_time", "user_id", "session_id", "song_id"))
    return analytics.song_reactions(tables.listen_log(spark, folder), fact)


def frequent_song_sequences(spark: SparkSession, folder: str, min_sessions: int = 10, per_thousand: float = 2) -> DataFrame:
    """Songs that many sessions play one after another, in order."""
    return song_sequences.frequent_sequences(fact_songplays(spark, folder), min_sessions, per_thousand)


def royalty_job(spark: SparkSession, folder: str, fee: int = 999, out_dir: str | None = None) -> DataFrame:
    """Split each paying user's monthly fee (cents) among the artists they played; writes the statement once every month adds up."""
    out = out_dir or new_run_dir(spark, "royalties")
    with removed_after_use(spark):
        royalties.write_statement(fact_songplays(spark, folder), out, fee)
    return spark.read.parquet(out)


def anonymous_export_job(spark: SparkSession, folder: str, k: int = 5, secret: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Export plays under pseudonyms, each listener hidden among ``k``; without a ``secret``, the key kept in the shared folder is used."""
    out = out_dir or new_run_dir(spark, "anonymous_export")
    with removed_after_use(spark):
        fact = materialize(fact_songplays(spark, folder).select("songplay_id", "start_time", "user_id", "song_id", "location"))
        anonymous_export.export_plays(fact, dim_users(spark, folder), out, secret or anonymous_export.kept_secret(spark), k)
    return spark.read.parquet(out)
