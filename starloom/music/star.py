"""The five tables of the songplay star schema. Jobs in ``starloom.plans`` adapt and load them."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import (
    SECOND_MS,
    WeekdayNumbering,
    calendar_parts,
    timestamp_to_epoch_ms,
    utc_time,
)
from starloom.music.matching import RECORDING_KEY, join_all_matching_songs
from starloom.operators.ranking import latest_with_ties
from starloom.operators.rows import filter_not_null, sorted_distinct
from starloom.tables.spec import TableSpec

SONGS = TableSpec(
    "songs",
    {
        "song_id": "string",
        "title": "string",
        "artist_id": "string",
        "year": "int",
        "duration": "double",
    },
    key=("song_id",),
)

ARTISTS = TableSpec(
    "artists",
    {
        "artist_id": "string",
        "name": "string",
        "location": "string",
        "latitude": "double",
        "longitude": "double",
    },
    key=("artist_id",),
)

USERS = TableSpec(
    "users",
    {
        "user_id": "bigint",
        "first_name": "string",
        "last_name": "string",
        "gender": "string",
        "level": "string",
    },
    key=("user_id",),
)

TIME = TableSpec(
    "time",
    {
        "start_time": "timestamp_ntz",
        "hour": "int",
        "day": "int",
        "week": "int",
        "month": "int",
        "year": "int",
        "weekday": "int",
    },
    key=("start_time",),
    partition_by=("year", "month"),
    gather=False,
)

# For full-history builds: sorting yields fewer, evenly sized files across the monthly partitions.
SORTED_TIME = replace(TIME, sort_by=("start_time",))

# Maximum monthly partitions a task writes concurrently. Sorting by month instead would spill.
MAX_OPEN_MONTH_FILES = 24

# Play columns needed to build the fact rows.
FACT_INPUTS = (
    *RECORDING_KEY,
    "ts",
    "user_id",
    "level",
    "session_id",
    "location",
    "user_agent",
)

# Columns shared by all variants of the fact table.
PLAY_COLUMNS = {
    "start_time": "timestamp_ntz",
    "user_id": "bigint",
    "level": "string",
    "song_id": "string",
    "artist_id": "string",
    "session_id": "bigint",
    "location": "string",
    "user_agent": "string",
}

SONGPLAYS = TableSpec(
    "songplays",
    {"songplay_id": "bigint", **PLAY_COLUMNS},
    key=("songplay_id",),
    required=("start_time", "user_id"),
    foreign_keys={
        "start_time": "time",
        "user_id": "users",
        "song_id": "songs",
        "artist_id": "artists",
    },
)

MONTHLY_SONGPLAYS = replace(
    SONGPLAYS,
    columns={**PLAY_COLUMNS, "year": "int", "month": "int"},
    key=(),
    required=(),
    partition_by=("year", "month"),
    gather=False,
)


def artist_records(catalog: DataFrame) -> DataFrame:
    """Rename the catalog's artist columns to match the artists dimension."""
    attributes = ("name", "location", "latitude", "longitude")
    return catalog.withColumnsRenamed({f"artist_{name}": name for name in attributes})


def distinct_songs(catalog: DataFrame) -> DataFrame:
    """Return distinct song records. An ID with differing attributes has multiple rows."""
    return catalog.select(*SONGS.columns).distinct()


def distinct_artists(catalog: DataFrame) -> DataFrame:
    """Return distinct artist records. An ID with differing attributes has multiple rows."""
    return artist_records(catalog).select(*ARTISTS.columns).distinct()


def distinct_users(plays: DataFrame) -> DataFrame:
    """Return distinct user records. A user who changed subscription level has multiple rows."""
    return plays.select(*USERS.columns).distinct()


def latest_users(plays: DataFrame) -> DataFrame:
    """Return each user's attributes from their latest play, keeping all ties."""
    return latest_with_ties(plays.select(*USERS.columns, "ts"), USERS.key, "ts").drop(
        "ts"
    )


def with_start_time(plays: DataFrame, *, whole_seconds: bool = False) -> DataFrame:
    """Add ``start_time`` by converting ``ts`` to a UTC timestamp."""
    return plays.withColumn(
        "start_time", utc_time("ts", SECOND_MS if whole_seconds else 1)
    )


def time_dimension(df: DataFrame, numbering: WeekdayNumbering) -> DataFrame:
    """Build one calendar row per distinct ``start_time``, which may be a timestamp or epoch ms."""
    return _with_calendar(
        filter_not_null(df, "start_time").select("start_time").distinct(), numbering
    )


def sorted_time_dimension(
    df: DataFrame, numbering: WeekdayNumbering, *, whole_seconds: bool = False
) -> DataFrame:
    """Build the :func:`time_dimension` from :func:`with_start_time` output, in ascending order.

    Only packed timestamps are shuffled; calendar columns are added afterwards. Write the result
    inside ``concurrent_output_writers``, or Spark re-sorts it by the partition columns alone.
    """
    tick_ms = SECOND_MS if whole_seconds else 1
    ticks = df.select(
        F.floor(timestamp_to_epoch_ms("start_time") / tick_ms).alias("tick")
    )
    start_time = utc_time(F.col("tick") * tick_ms).alias("start_time")
    return _with_calendar(sorted_distinct(ticks, "tick").select(start_time), numbering)


def monthly_songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build the fact table with year and month partition columns, keeping unmatched plays."""
    matched = with_start_time(join_all_matching_songs(plays, catalog))
    songplays = matched.withColumns(
        {"year": F.year("start_time"), "month": F.month("start_time")}
    )
    return songplays.select(*MONTHLY_SONGPLAYS.columns)


def matched_songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build fact rows for plays that match the catalog, with whole-second times and no key."""
    matched = join_all_matching_songs(plays, catalog, "inner")
    return with_start_time(matched, whole_seconds=True).select(*PLAY_COLUMNS)


def hashed_songplays(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Build fact rows matched on whole-second duration, keyed by a hash of session and time."""
    matched = join_all_matching_songs(plays, catalog, whole_seconds=True)
    return with_start_time(matched, whole_seconds=True).selectExpr(
        "md5(string(session_id) || string(start_time)) AS songplay_id", *PLAY_COLUMNS
    )


def _with_calendar(df: DataFrame, numbering: WeekdayNumbering) -> DataFrame:
    is_epoch = dict(df.dtypes)["start_time"] == "bigint"
    start_time = utc_time("start_time") if is_epoch else F.col("start_time")
    return df.withColumns(
        {"hour": F.hour(start_time), **calendar_parts(start_time, numbering)}
    )
