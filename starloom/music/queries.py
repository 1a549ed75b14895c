"""Entry points that build the music tables and reports from the datasets in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import WeekdayNumbering, date_to_epoch_ms
from starloom.music import (
    audits,
    charts,
    identity,
    listeners,
    propensity,
    recommendations,
    sessions,
    sketches,
    star,
)
from starloom.music.matching import join_lowest_song_id
from starloom.music.plays import filter_plays
from starloom.operators.rows import filter_not_null
from starloom.sources.datasets import read_dataset
from starloom.tables.warehouse import Warehouse


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "activity_log")


def _read_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "song_catalog")


def _plays(spark: SparkSession, data_dir: str, *required: str) -> DataFrame:
    return filter_plays(_events(spark, data_dir), *required)


def fact_songplays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data lake fact table: one row per play and catalog match, plus unmatched plays."""
    return star.monthly_songplays(
        _plays(spark, data_dir), _read_catalog(spark, data_dir)
    )


def fact_songplays_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse job's fact rows: matched plays only, with times truncated to seconds."""
    plays = _plays(spark, data_dir, "ts", "user_id")
    return star.matched_songplays(plays, _read_catalog(spark, data_dir))


def fact_songplays_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scheduled job's fact rows, matched on whole-second duration and keyed by a hash."""
    plays = _plays(spark, data_dir, "ts", "user_id", "session_id")
    return star.hashed_songplays(plays, _read_catalog(spark, data_dir))


def fact_songplays_single(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build exactly one fact row per play, using the lowest matching song ID to avoid fan-out."""
    matched = join_lowest_song_id(
        _plays(spark, data_dir), _read_catalog(spark, data_dir)
    )
    return star.with_start_time(matched).select("record_no", *star.PLAY_COLUMNS)


def dim_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct song records with a non-null ID."""
    return star.distinct_songs(
        filter_not_null(_read_catalog(spark, data_dir), "song_id")
    )


def dim_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct artist records with a non-null ID."""
    return star.distinct_artists(
        filter_not_null(_read_catalog(spark, data_dir), "artist_id")
    )


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user records found in song plays."""
    return star.distinct_users(_plays(spark, data_dir, "user_id"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for star schemas with one-second grain. Sunday is weekday 0."""
    plays = star.with_start_time(_plays(spark, data_dir), whole_seconds=True)
    return star.time_dimension(plays, WeekdayNumbering.SUNDAY_0)


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most-played catalog songs."""
    return charts.top_songs(_events(spark, data_dir), _read_catalog(spark, data_dir))


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top 40 songs by listener count, with their previous week's position."""
    return charts.build_weekly_chart(_events(spark, data_dir))


def top_artists_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most-played artists per location, with their relative local popularity."""
    return charts.rank_artists_by_location(_events(spark, data_dir))


def listening_time_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate listening activity by subscription level, weekday and hour, with all subtotals."""
    return charts.build_time_cube(_events(spark, data_dir))


def user_listening_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each listener's activity."""
    return listeners.summarize_listeners(_events(spark, data_dir))


def user_level_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's free and paid periods, which the users dimension does not track."""
    return listeners.build_level_history(_events(spark, data_dir))


def active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active listeners."""
    return listeners.count_active_listeners(_events(spark, data_dir))


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each weekly cohort's retention rate in subsequent weeks."""
    return listeners.compute_cohort_retention(_events(spark, data_dir))


def upgrade_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversion funnel for free listeners, from upgrade page view to paid play."""
    return listeners.build_upgrade_funnel(_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each app session, including the number of items missing from the log."""
    return sessions.session_summary(_events(spark, data_dir))


def next_song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three songs that most often follow each song."""
    return sessions.next_songs(_events(spark, data_dir))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's PageRank in the song transition graph."""
    return sessions.song_page_rank(_events(spark, data_dir))


def artists_heard_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the artist pairs that co-occur in at least three sessions."""
    return sessions.artists_heard_together(_events(spark, data_dir))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, late and undated events in each daily log file."""
    return audits.audit_log_delivery(_events(spark, data_dir))


def play_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, unmatched and duplicated plays per month for exact and rounded matching."""
    return audits.audit_play_matches(
        _events(spark, data_dir), _read_catalog(spark, data_dir)
    )


def missing_catalog_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the played songs that have no catalog match, with the reason for each."""
    return audits.find_missing_songs(
        _events(spark, data_dir), _read_catalog(spark, data_dir)
    )


def fuzzy_song_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link unmatched plays to catalog songs, tolerating differences in spelling and duration."""
    return identity.fuzzy_match_plays(
        _events(spark, data_dir), _read_catalog(spark, data_dir)
    )


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist IDs by shared names to identify duplicate artists."""
    return identity.group_artist_ids(_read_catalog(spark, data_dir))


def approx_artist_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each artist's monthly and overall listener counts from stored monthly sketches."""
    summaries = Warehouse.scratch(spark, "sketches").table(sketches.ARTIST_MONTHS)
    summaries.replace(sketches.artist_month_summaries(_events(spark, data_dir)))
    return sketches.artist_listeners(summaries.read())


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the songs with at least 0.2% of all plays, using bounded memory."""
    return sketches.heavy_hitter_songs(_events(spark, data_dir))


def song_recommendations(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2019, 1, 15)
) -> DataFrame:
    """Recommend ten unplayed songs to each listener, based on plays before ``as_of``."""
    past_events = _events(spark, data_dir).filter(F.col("ts") < date_to_epoch_ms(as_of))
    return recommendations.recommend(past_events)


def upgrade_propensity(
    spark: SparkSession, data_dir: str, *, as_of: date = date(2019, 1, 1)
) -> DataFrame:
    """Predict each free user's probability of submitting an upgrade in the month from ``as_of``."""
    return propensity.predict_upgrade_probabilities(
        _events(spark, data_dir), date_to_epoch_ms(as_of)
    )
