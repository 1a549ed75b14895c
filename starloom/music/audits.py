"""Data quality audits for log delivery and catalogue coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import trim_and_lower
from starloom.functions.times import utc_date
from starloom.music.matching import (
    RECORDING_KEY,
    ROUNDED_RECORDING_KEY,
    rename_catalog_columns,
    with_rounded_seconds,
)
from starloom.music.plays import SONG_KEY, filter_plays
from starloom.operators.joins import lookup
from starloom.sources import schemas


def audit_log_delivery(events: DataFrame) -> DataFrame:
    """Count the redelivered, late-arriving and null-timestamp rows in each daily file."""
    delay_days = F.datediff("file_date", utc_date("ts"))
    file_stats = events.groupBy("file_date").agg(
        F.count("*").alias("row_count"),
        F.count_if(delay_days > 0).alias("late"),
        F.max(delay_days).alias("max_delay_days"),
        F.count_if(F.isnull("ts")).alias("undated"),
    )
    # Count each event as new once, in its earliest file. All other occurrences are redeliveries.
    new_events = (
        events.groupBy(*schemas.EVENT)
        .agg(F.min("file_date").alias("file_date"))
        .groupBy("file_date")
        .agg(F.count("*").alias("new_events"))
    )
    return file_stats.join(new_events, "file_date", "left").selectExpr(
        "file_date",
        "row_count",
        "row_count - coalesce(new_events, 0) AS redelivered",
        "late",
        "max_delay_days",
        "undated",
    )


def audit_play_matches(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Report matched plays and join fan-out per file month, for exact and rounded matching.

    Both sides are pre-aggregated by recording, so the join never materializes individual pairs.
    """
    play_counts = (
        filter_plays(events)
        .groupBy(F.trunc("file_date", "month").alias("file_month"), *RECORDING_KEY)
        .agg(F.count("*").alias("plays"))
    )
    songs = with_rounded_seconds(rename_catalog_columns(catalog))
    exact_counts = songs.groupBy(*RECORDING_KEY).agg(
        F.count("*").alias("exact"), F.expr("min(song_id) != max(song_id) AS ambiguous")
    )
    rounded_counts = songs.groupBy(*ROUNDED_RECORDING_KEY).agg(
        F.count("*").alias("rounded")
    )
    matched = lookup(
        with_rounded_seconds(lookup(play_counts, exact_counts, RECORDING_KEY)),
        rounded_counts,
        ROUNDED_RECORDING_KEY,
    )
    return (
        matched.fillna({"exact": 0, "rounded": 0})
        .groupBy("file_month")
        .agg(
            F.sum("plays").alias("plays"),
            F.expr("sum(IF(exact > 0, plays, 0)) AS exact_plays"),
            F.expr("sum(plays * exact) AS exact_pairs"),
            F.expr("sum(IF(rounded > 0, plays, 0)) AS rounded_plays"),
            F.expr("sum(plays * rounded) AS rounded_pairs"),
            F.expr("sum(IF(ambiguous, plays, 0)) AS ambiguous_plays"),
        )
    )


def find_missing_songs(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the played songs that have no exact catalogue match, with the ``cause``.

    The cause is ``length`` if the artist and title match exactly, ``spelling`` if they match only
    after trimming and lowercasing, and ``absent`` otherwise.
    """
    songs = rename_catalog_columns(catalog)
    play_counts = filter_plays(events, *SONG_KEY).groupBy(*RECORDING_KEY).count()
    unmatched = (
        lookup(
            play_counts, songs.select(*RECORDING_KEY).distinct(), RECORDING_KEY, "anti"
        )
        .groupBy(*SONG_KEY)
        .agg(F.sum("count").alias("unmatched_plays"))
    )

    normalized_columns = {f"loose_{name}": trim_and_lower(name) for name in SONG_KEY}
    unmatched = unmatched.withColumns(normalized_columns)
    songs = songs.withColumns(normalized_columns)
    for cause, join_key in (
        ("length", SONG_KEY),
        ("spelling", tuple(normalized_columns)),
    ):
        candidate = F.struct(
            F.lit(cause).alias("cause"), F.min("song_id").alias("song_id")
        )
        unmatched = lookup(
            unmatched,
            songs.groupBy(*join_key).agg(candidate.alias(f"by_{cause}")),
            join_key,
        )
    return unmatched.withColumn(
        "finding", F.coalesce("by_length", "by_spelling")
    ).selectExpr(
        *SONG_KEY,
        "unmatched_plays",
        "coalesce(finding.cause, 'absent') AS cause",
        "finding.song_id AS candidate_song_id",
    )
