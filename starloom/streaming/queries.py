"""Streaming queries that run directly against a data directory.

Each streams all available data from a dataset into new tables in the shared scratch directory,
and returns the resulting rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.sources.datasets import read_dataset, stream_dataset
from starloom.streaming import activity, ingest, prices, upserts
from starloom.streaming.runner import Schedule
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse

StreamJob = Callable[[DataFrame, Warehouse, Schedule], StreamingQuery]


def stream_raw_log_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage or quarantine raw log lines and return the load report for each file."""
    lines = stream_dataset(spark, data_dir, "log_lines")
    return _run_and_read_table(ingest.stage_raw_logs, lines, ingest.LOAD_REPORT)


def stream_play_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated plays."""
    events = stream_dataset(spark, data_dir, "activity_log")
    return _run_and_read_table(
        ingest.store_unique_plays, events, ingest.UNIQUE_PLAYS
    ).drop("week")


def stream_current_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's attributes as of their latest play."""
    events = stream_dataset(spark, data_dir, "activity_log")
    return _run_and_read_table(
        upserts.keep_users_current, events, upserts.CURRENT_USERS
    ).drop("record_no")


def stream_hourly_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return play counts, listener counts and listening time per hour and subscription level."""
    events = stream_dataset(spark, data_dir, "activity_log")
    return _run_and_read_table(
        activity.count_hourly_plays, events, activity.HOURLY_PLAYS
    ).drop("week")


def stream_listening_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's listening sessions, split on gaps of more than 30 minutes."""
    events = stream_dataset(spark, data_dir, "activity_log")
    return _run_and_read_table(activity.track_spells, events, activity.SPELLS).drop(
        "end_week"
    )


def stream_price_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly price totals per district after all additions, corrections and deletions."""
    warehouse = Warehouse.scratch(spark, "dashboard")
    prices.bootstrap_from_snapshot(
        warehouse, read_dataset(spark, data_dir, "price_paid")
    )
    changes = stream_dataset(spark, data_dir, "price_paid_monthly")
    _run_to_completion(prices.keep_totals_current, changes, warehouse)
    return prices.dashboard(warehouse)


def _run_and_read_table(
    job: StreamJob, stream: DataFrame, spec: TableSpec
) -> DataFrame:
    warehouse = Warehouse.scratch(stream.sparkSession, spec.name)
    _run_to_completion(job, stream, warehouse)
    return warehouse.table(spec).read()


def _run_to_completion(job: StreamJob, stream: DataFrame, warehouse: Warehouse) -> None:
    job(
        stream, warehouse, Schedule(f"{warehouse.location}/progress")
    ).awaitTermination()
