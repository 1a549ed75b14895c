"""Scheduled job: load one month of logs, rebuild the dimensions, and run data quality checks.

Unmatched plays are retained, song durations are matched to the second, the fact key is a hash of
the session and the timestamp in seconds, and Sunday is weekday 0.

Facts are partitioned by load month rather than event month, so a rerun overwrites only its own
partition and late-arriving plays never overwrite another month's rows.
"""

import logging
from datetime import date
from functools import partial

from starloom.functions.times import WeekdayNumbering
from starloom.music import star
from starloom.music.plays import find_incomplete_plays, filter_plays, cast_user_id
from starloom.operators.rows import filter_not_null
from starloom.plans import staging
from starloom.plans.staging import by_load_month, replace_month
from starloom.quality.checks import require_rows
from starloom.sources import schemas
from starloom.sources.filesystem import Folder
from starloom.sources.json_files import JSON_GLOB, read_events, read_lines, read_songs
from starloom.sources.staging import parse_song_lines
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import (
    counting_from_footers,
    run_concurrently,
    tidy_scratch,
    concurrent_output_writers,
)

logger = logging.getLogger(__name__)

REQUIRED = ("ts", "user_id", "session_id")

STAGING_EVENTS = by_load_month(staging.STAGING_EVENTS)
STAGING_SONGS = TableSpec("staging_songs", schemas.SONG)
REJECTED_PLAYS = by_load_month(staging.REJECTED_PLAYS)
SONGPLAYS = by_load_month(star.SONGPLAYS.with_columns(songplay_id="string"))

STAR = (SONGPLAYS, star.USERS, star.SONGS, star.ARTISTS, star.TIME)
TABLES = (STAGING_EVENTS, STAGING_SONGS, REJECTED_PLAYS, *STAR)


@tidy_scratch()
def run(
    warehouse: Warehouse,
    *,
    run_date: date,
    song_path: str,
    log_root: str,
    month_folder: str = "%Y/%m",
    log_names: str = JSON_GLOB,
    strict: bool = True,
    paths_file: str | None = None,
) -> None:
    """Load the logs for the month of ``run_date`` into the star schema. The load is idempotent.

    ``month_folder`` is the ``strftime`` pattern for monthly directories under ``log_root``. In
    ``strict`` mode, a corrupt record or quoted number fails the run. Otherwise, or if
    ``paths_file`` maps the log fields, quoted numbers are cast and invalid lines are quarantined.
    Raises ``QualityError`` if any of the five star schema tables is empty after the load.

    ``log_names`` is a glob pattern for the log files, such as ``*.json.gz`` for compressed logs.
    """
    spark, table = warehouse.spark, warehouse.table
    warehouse.create(*TABLES)
    month = run_date.replace(day=1)
    folder = month.strftime(month_folder)
    use_strict_readers = strict and not paths_file

    def stage_songs() -> None:
        if use_strict_readers:
            table(STAGING_SONGS).replace(read_songs(spark, song_path))
            return
        parsed = staging.materialize_parsed_lines(
            parse_song_lines(read_lines(spark, song_path))
        )
        table(staging.REJECTED_SONG_LINES).replace(filter_not_null(parsed, "reason"))
        table(STAGING_SONGS).replace(parsed.filter("reason IS NULL"))

    def stage_logs() -> None:
        if not use_strict_readers:
            source_options = {
                "log_root": log_root,
                "month_folder": month_folder,
                "paths_file": paths_file,
            }
            staging.stage_month(
                warehouse, run_date=run_date, file_names=log_names, **source_options
            )
        elif Folder(spark, log_root).exists(folder):
            events = cast_user_id(
                read_events(spark, f"{log_root}/{folder}", names=log_names)
            )
            replace_month(table(STAGING_EVENTS), month, events)
        else:
            logger.warning("There are no logs for %s.", folder)

    run_concurrently(spark, stage_songs, stage_logs)
    events_table = table(STAGING_EVENTS)
    catalog = table(STAGING_SONGS).read()
    plays = filter_plays(events_table.read([events_table.partition(month)]))

    def load_facts_and_time() -> None:
        facts = star.hashed_songplays(filter_not_null(plays, *REQUIRED), catalog)
        replace_month(table(SONGPLAYS), month, facts)
        all_songplays = table(SONGPLAYS).read()
        time_dim = star.sorted_time_dimension(
            all_songplays, WeekdayNumbering.SUNDAY_0, whole_seconds=True
        )
        with concurrent_output_writers(spark, star.MAX_OPEN_MONTH_FILES):
            table(star.TIME).replace(time_dim)

    run_concurrently(
        spark,
        load_facts_and_time,
        partial(
            replace_month,
            table(REJECTED_PLAYS),
            month,
            find_incomplete_plays(plays, *REQUIRED),
        ),
        partial(
            table(star.USERS).replace,
            star.distinct_users(filter_plays(events_table.read(), *REQUIRED)),
        ),
        partial(
            table(star.SONGS).replace,
            star.distinct_songs(filter_not_null(catalog, "song_id")),
        ),
        partial(
            table(star.ARTISTS).replace,
            star.distinct_artists(filter_not_null(catalog, "artist_id")),
        ),
    )
    with counting_from_footers(spark):
        require_rows(spark, {spec.name: table(spec).read() for spec in STAR})
