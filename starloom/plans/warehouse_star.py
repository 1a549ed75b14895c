"""Warehouse job: stage raw JSON lines in typed tables, then append to the star schema.

Only plays that match the catalog become facts, timestamps are truncated to the second, and Sunday
is weekday 0. Loads are not idempotent: loading the same input twice duplicates its plays.
Dimensions are deduplicated on all columns, so an ID appears once per version of its attributes.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.times import WeekdayNumbering
from starloom.music import star
from starloom.music.plays import find_incomplete_plays, filter_plays
from starloom.operators.rows import filter_not_null
from starloom.plans import staging
from starloom.sources.staging import EVENT_PATHS
from starloom.tables.loads import append_new_rows, append_with_identity
from starloom.tables.warehouse import Warehouse
from starloom.workspace import run_concurrently

STAGING = (staging.STAGING_EVENTS, staging.STAGING_SONGS)
STAR = (star.SONGPLAYS, star.USERS, star.SONGS, star.ARTISTS, star.TIME)
QUARANTINE = (
    staging.REJECTED_LOG_LINES,
    staging.REJECTED_SONG_LINES,
    staging.REJECTED_PLAYS,
)


def reset(warehouse: Warehouse) -> None:
    """Drop and recreate the staging, star schema and quarantine tables."""
    warehouse.reset(*STAGING, *STAR, *QUARANTINE)


def load(
    warehouse: Warehouse,
    log_lines: DataFrame,
    song_lines: DataFrame,
    json_paths: Sequence[str] = EVENT_PATHS,
) -> None:
    """Stage the log and song data, then append to the fact table followed by the dimensions.

    A failed step raises and leaves its target table unchanged.
    """
    spark = warehouse.spark
    get_table = warehouse.table
    events, catalog = run_concurrently(
        spark,
        partial(staging.stage_logs, warehouse, log_lines, json_paths),
        partial(staging.stage_songs, warehouse, song_lines),
    )

    plays = star.with_start_time(filter_plays(events))
    required_columns = star.SONGPLAYS.required
    matched_plays = star.matched_songplays(
        filter_not_null(plays, *required_columns), catalog
    )
    _, facts = run_concurrently(
        spark,
        partial(
            get_table(staging.REJECTED_PLAYS).append,
            find_incomplete_plays(plays, *required_columns),
        ),
        partial(append_with_identity, get_table(star.SONGPLAYS), matched_plays),
    )

    dimensions = (
        (star.USERS, star.distinct_users(filter_not_null(plays, "user_id"))),
        (star.SONGS, star.distinct_songs(filter_not_null(catalog, "song_id"))),
        (star.ARTISTS, star.distinct_artists(filter_not_null(catalog, "artist_id"))),
        (star.TIME, star.time_dimension(facts, WeekdayNumbering.SUNDAY_0)),
    )
    run_concurrently(
        spark,
        *(partial(append_new_rows, get_table(spec), df) for spec, df in dimensions)
    )
