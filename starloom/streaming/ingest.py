"""Streaming jobs that append facts, staged raw lines and deduplicated plays."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.text import concat_reasons
from starloom.functions.times import utc_week
from starloom.music import star
from starloom.music.matching import (
    CATALOG_ID_COLUMNS,
    RECORDING_KEY,
    rename_catalog_columns,
)
from starloom.music.plays import PLAY_PAGE, filter_plays
from starloom.operators.joins import prefilter_by_batch_keys
from starloom.plans.staging import REJECTED_LOG_LINES
from starloom.sources.staging import STAGED_EVENT, is_malformed, parse_log_lines
from starloom.streaming.runner import (
    MicroBatch,
    Schedule,
    for_each_batch,
    for_each_log_batch,
)
from starloom.tables.loads import add_to_totals, append_new_rows
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import cached, materialize

LINE_KINDS = ("malformed", "other_events", "invalid_plays", "valid_plays")

STAGING_PLAYS = TableSpec("staging_plays", {"file_path": "string", **STAGED_EVENT})
LOAD_REPORT = TableSpec(
    "load_report",
    {
        "file_path": "string",
        "line_count": "bigint",
        **dict.fromkeys(LINE_KINDS, "bigint"),
    },
    key=("file_path",),
)

UNIQUE_PLAYS = TableSpec(
    "unique_plays",
    {
        "start_time": "timestamp_ntz",
        "user_id": "bigint",
        "session_id": "bigint",
        "item_in_session": "int",
        "artist": "string",
        "song": "string",
        "level": "string",
        "week": "date",
    },
    partition_by=("week",),
)


def ingest_songplays(
    events: DataFrame, catalog: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Append incoming plays to songplays, partitioned by year and month, loading each file once.

    The join runs on each micro-batch rather than on the stream, so that skewed song keys can be
    salted, and so that a small batch shuffles only the matching rows of a large catalog.
    """
    table = warehouse.table(star.MONTHLY_SONGPLAYS)
    recordings = rename_catalog_columns(catalog).select(
        *RECORDING_KEY, *CATALOG_ID_COLUMNS
    )

    def prepare_plays(events: DataFrame) -> DataFrame:
        return filter_plays(events).select(*star.FACT_INPUTS)

    def process_batch(batch: MicroBatch) -> None:
        batch_recordings = prefilter_by_batch_keys(
            recordings, batch.rows, RECORDING_KEY
        )
        batch.append_once(table, star.monthly_songplays(batch.rows, batch_recordings))

    return for_each_log_batch(events, prepare_plays, warehouse, schedule, process_batch)


def stage_raw_logs(
    lines: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Stage valid plays from incoming raw lines, quarantine bad lines, and report counts per file.

    A play is valid if it has a timestamp and a user ID. Other values that fail to cast become null.
    """

    def process_batch(batch: MicroBatch) -> None:
        classified = materialize(batch.rows, "classified")
        get_table = warehouse.table
        batch.append_once(
            get_table(STAGING_PLAYS), classified.filter("kind = 'valid_plays'")
        )
        batch.append_once(
            get_table(REJECTED_LOG_LINES), classified.filter("line IS NOT NULL")
        )
        counts = classified.groupBy("file_path").agg(
            F.count("*").alias("line_count"),
            *(F.expr(f"count_if(kind = '{name}') AS {name}") for name in LINE_KINDS),
        )
        if batch.is_new_to(get_table(LOAD_REPORT)):
            add_to_totals(get_table(LOAD_REPORT), counts, marks=batch.marks)

    return for_each_batch(_classify_lines(lines), schedule, process_batch)


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines and classify them by ``kind``. Only rejected rows keep their raw ``line``."""
    validation_errors = concat_reasons(
        {f"no_{name}": F.isnull(name) for name in ("ts", "user_id")}
    )
    kind = (
        F.when(is_malformed(), "malformed")
        .when(~F.col("page").eqNullSafe(PLAY_PAGE), "other_events")
        .when(validation_errors.isNotNull(), "invalid_plays")
        .otherwise("valid_plays")
    )
    return (
        parse_log_lines(lines)
        .withColumn("kind", kind)
        .withColumn(
            "reason",
            F.when(is_malformed(), F.col("reason")).otherwise(validation_errors),
        )
        .withColumn(
            "line", F.expr("IF(kind IN ('malformed', 'invalid_plays'), line, NULL)")
        )
    )


def store_unique_plays(
    events: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate and store plays, however late a duplicate arrives.

    Duplicates share a timestamp, so a batch is compared only with the week partitions it touches.
    """
    table = warehouse.table(UNIQUE_PLAYS)

    def prepare_plays(events: DataFrame) -> DataFrame:
        plays = star.with_start_time(filter_plays(events, "ts"))
        return plays.withColumn("week", utc_week("ts")).select(*UNIQUE_PLAYS.columns)

    def process_batch(batch: MicroBatch) -> None:
        # Appending only new rows is idempotent, so no commit markers are needed.
        with cached(batch.rows.distinct()) as distinct_plays:
            append_new_rows(table, distinct_plays)
        table.compact_if_scattered()

    return for_each_log_batch(events, prepare_plays, warehouse, schedule, process_batch)
