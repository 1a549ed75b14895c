"""Run streaming queries so that each micro-batch is written to each table exactly once."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starloom.music.plays import PLAY_PAGE
from starloom.plans.staging import REJECTED_LOG_LINES, quarantine_corrupt_records
from starloom.sources.json_files import CORRUPTION
from starloom.tables.table import Markers, Table
from starloom.tables.warehouse import Warehouse
from starloom.workspace import tidy_scratch

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger of a streaming query.

    ``every`` is a trigger interval such as ``1 minute``. Without it, the query processes all
    available data and stops.
    """

    checkpoint: str
    every: str | None = None

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured with this checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        return stream.writeStream.option("checkpointLocation", self.checkpoint).trigger(
            **trigger
        )


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch.

    After a restart, Spark replays the last micro-batch with the same batch ID. For idempotence, a
    job commits the batch's ``marks`` with each write, and skips tables that already have them.
    """

    rows: DataFrame
    stream_id: str
    number: int

    @property
    def marks(self) -> Markers:
        """The commit markers to write with the rows of this batch."""
        return {f"stream:{self.stream_id}": self.number}

    def is_new_to(self, table: Table) -> bool:
        """Return True if this batch has not yet been committed to the table."""
        return all(
            table.mark(name, -1) < batch_id for name, batch_id in self.marks.items()
        )

    def append_once(self, table: Table, df: DataFrame) -> None:
        """Append rows unless this batch is already committed, then compact the table if needed."""
        if self.is_new_to(table):
            table.append(df, marks=self.marks)
        table.compact_if_scattered()


def for_each_batch(
    stream: DataFrame, schedule: Schedule, process_batch: Callable[[MicroBatch], None]
) -> StreamingQuery:
    """Start a streaming query that calls ``process_batch`` on each micro-batch."""

    @tidy_scratch()
    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        process_batch(MicroBatch(batch_df, stream_id or schedule.checkpoint, batch_id))

    return schedule.writer(stream).foreachBatch(run_batch).start()


def for_each_log_batch(
    events: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    schedule: Schedule,
    process_batch: Callable[[MicroBatch], None],
) -> StreamingQuery:
    """Run :func:`for_each_batch` on a log's plays, transformed by ``prepare``.

    If the log is read from JSON, corrupt records go to the warehouse's quarantine table first.
    """
    if CORRUPTION not in events.columns:
        return for_each_batch(prepare(events), schedule, process_batch)

    def quarantine_and_process(batch: MicroBatch) -> None:
        quarantine = partial(batch.append_once, warehouse.table(REJECTED_LOG_LINES))
        process_batch(
            replace(
                batch, rows=prepare(quarantine_corrupt_records(batch.rows, quarantine))
            )
        )

    plays_or_corrupt = events.filter(
        f"page = '{PLAY_PAGE}' OR {CORRUPTION} IS NOT NULL"
    )
    return for_each_batch(plays_or_corrupt, schedule, quarantine_and_process)
