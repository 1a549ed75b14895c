"""Data lake ETL job: load song and activity JSON into five star schema tables in Parquet.

All plays are retained, timestamps have millisecond precision, each user reflects their latest
play, and Sunday is weekday 1. The job runs a full load and fails if a table directory exists.
"""

from collections.abc import Collection
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.text import null_if_empty
from starloom.functions.times import WeekdayNumbering
from starloom.music import star
from starloom.music.plays import PLAY_PAGE, cast_user_id
from starloom.operators.rows import filter_not_null
from starloom.plans.staging import (
    REJECTED_LOG_LINES,
    REJECTED_SONG_LINES,
    quarantine_corrupt_records,
)
from starloom.quality.checks import QualityError
from starloom.sources.filesystem import require_absent
from starloom.sources.json_files import CORRUPTION, JSON_GLOB, read_events, read_songs
from starloom.tables.spec import TableSpec
from starloom.workspace import run_concurrently, tidy_scratch, concurrent_output_writers

# Partitioning by artist would create millions of small files. Sorting by artist within each year
# partition gives readers equivalent data skipping.
SONGS = replace(star.SONGS, partition_by=("year",), sort_by=("artist_id", "song_id"))
SONGS_BY_ARTIST = replace(star.SONGS, partition_by=("year", "artist_id"))

STAGES = {
    "songs": (SONGS, star.ARTISTS),
    "logs": (star.USERS, star.TIME, star.MONTHLY_SONGPLAYS),
}

_PLAY_COLUMNS = tuple(dict.fromkeys([*star.FACT_INPUTS, *star.USERS.columns]))


def song_tables(catalog: DataFrame) -> dict[str, DataFrame]:
    """Build songs and artists from distinct rows, dropping null IDs and empty artist IDs."""
    catalog = catalog.withColumn("artist_id", null_if_empty("artist_id"))
    return {
        "songs": star.distinct_songs(filter_not_null(catalog, "song_id")),
        "artists": star.distinct_artists(filter_not_null(catalog, "artist_id")),
    }


def log_tables(plays: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Build the users and time dimensions and the songplays fact table."""
    return {
        "users": star.latest_users(plays),
        "time": star.sorted_time_dimension(
            star.with_start_time(plays), WeekdayNumbering.SUNDAY_1
        ),
        "songplays": star.monthly_songplays(plays, catalog),
    }


@tidy_scratch()
def build_lake(
    spark: SparkSession,
    *,
    song_path: str,
    output: str,
    log_path: str | None = None,
    log_names: str = JSON_GLOB,
    stages: Collection[str] = tuple(STAGES),
    folder_per_artist: bool = False,
    gather_months: bool = False,
    strict: bool = False,
) -> dict[str, DataFrame]:
    """Run the song stage, the log stage or both, and return the written tables.

    Each input is parsed once and reused by all tables derived from it.

    Args:
        log_names: Glob pattern for the log files, such as ``*.json.gz`` for compressed logs.
        folder_per_artist: Partition songs as ``year=<year>/artist_id=<id>``.
        gather_months: Repartition the facts by month before writing. This costs a full shuffle
            but avoids small files when the logs span years.
        strict: Fail on corrupt records instead of logging their count and quarantining them in
            ``rejected_song_lines`` or ``rejected_log_lines``.
    """
    if "logs" in stages and not log_path:
        raise ValueError("The log stage needs a log path.")
    spec_overrides = {
        "songs": SONGS_BY_ARTIST if folder_per_artist else SONGS,
        "songplays": replace(star.MONTHLY_SONGPLAYS, gather=gather_months),
    }
    specs = [
        spec_overrides.get(spec.name, spec)
        for stage in stages
        for spec in STAGES[stage]
    ]
    require_absent(spark, output, [spec.name for spec in specs])

    def get_valid_records(df: DataFrame, rejected_spec: TableSpec) -> DataFrame:
        def quarantine(corrupt_df: DataFrame) -> None:
            if strict:
                raise QualityError(
                    f"{corrupt_df.first().file_path} holds a damaged line."
                )
            corrupt_df.write.mode("append").parquet(f"{output}/{rejected_spec.name}")

        return quarantine_corrupt_records(df, quarantine)

    def read_plays() -> DataFrame | None:
        if "logs" not in stages:
            return None
        events = read_events(spark, log_path, strict=False, names=log_names)
        plays = cast_user_id(
            events.filter(f"page = '{PLAY_PAGE}' OR {CORRUPTION} IS NOT NULL")
        )
        return get_valid_records(
            plays.select(*_PLAY_COLUMNS, CORRUPTION), REJECTED_LOG_LINES
        )

    songs = read_songs(spark, song_path, strict=False)
    catalog, plays = run_concurrently(
        spark, partial(get_valid_records, songs, REJECTED_SONG_LINES), read_plays
    )
    tables = song_tables(catalog) | (
        {} if plays is None else log_tables(plays, catalog)
    )

    paths = {spec.name: f"{output}/{spec.name}" for spec in specs}
    write_tasks = (
        partial(spec.write_parquet, tables[spec.name], paths[spec.name])
        for spec in specs
    )
    with concurrent_output_writers(spark, star.MAX_OPEN_MONTH_FILES):
        run_concurrently(spark, *write_tasks)
    return {spec.name: spec.read_parquet(spark, paths[spec.name]) for spec in specs}
