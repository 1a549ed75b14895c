"""Streaming upserts that keep the latest row per key. A late row never overwrites a newer one."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.times import utc_time
from starloom.music import star
from starloom.music.plays import filter_plays
from starloom.plans.keyed_tables import (
    USERS_BY_SONG,
    extract_listens,
    prepare_table_rows,
)
from starloom.sources.delivery import record_number
from starloom.streaming.runner import (
    MicroBatch,
    Schedule,
    for_each_batch,
    for_each_log_batch,
)
from starloom.tables.warehouse import Warehouse

CURRENT_USERS = replace(
    star.USERS.with_columns(last_play="timestamp_ntz", record_no="bigint"),
    name="current_users",
    latest_by=("last_play", "record_no"),
)


def keep_users_current(
    events: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Upsert each user's attributes from their latest play by event time."""
    table = warehouse.table(CURRENT_USERS)

    def prepare_plays(events: DataFrame) -> DataFrame:
        plays = filter_plays(events, "user_id", "ts").withColumn(
            "last_play", utc_time("ts")
        )
        return plays.select(*CURRENT_USERS.columns)

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows)

    return for_each_log_batch(events, prepare_plays, warehouse, schedule, process_batch)


def keep_song_listeners_current(
    export: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Upsert each song's listeners as daily event files arrive."""
    table = warehouse.table(USERS_BY_SONG)

    def process_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows.withColumn("record_no", record_number()))

    return for_each_batch(
        prepare_table_rows(USERS_BY_SONG, extract_listens(export)),
        schedule,
        process_batch,
    )
