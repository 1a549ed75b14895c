"""Bulk load raw JSON lines, Parquet files and CSV files into typed staging tables."""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import union_all, union_labelled
from starloom.sources import schemas
from starloom.sources.csv_files import read_csv
from starloom.sources.filesystem import Folder
from starloom.sources.json_files import read_lines, split_corrupt_records
from starloom.sources.staging import (
    EVENT_PATHS,
    STAGED_EVENT,
    parse_lines,
    parse_log_lines,
    parse_song_lines,
    read_paths_file,
)
from starloom.tables.loads import cast_columns
from starloom.tables.spec import COMPRESSION, TableSpec
from starloom.tables.table import Table
from starloom.tables.warehouse import Warehouse
from starloom.workspace import materialize, run_concurrently, tidy_scratch

logger = logging.getLogger(__name__)

STAGING_EVENTS = TableSpec("staging_events", STAGED_EVENT)
STAGING_SONGS = TableSpec("staging_songs", {"file_path": "string", **schemas.SONG})
REJECTED_LOG_LINES = TableSpec(
    "rejected_log_lines", {**schemas.RAW_LINE, "reason": "string"}
)
REJECTED_SONG_LINES = replace(REJECTED_LOG_LINES, name="rejected_song_lines")
REJECTED_PLAYS = TableSpec("rejected_plays", {**STAGED_EVENT, "reason": "string"})


def stage_logs(
    warehouse: Warehouse, lines: DataFrame, paths: Sequence[str] = EVENT_PATHS
) -> DataFrame:
    """Stage a batch of log lines, using one JSON path per column, and return the staged rows."""
    return _stage(
        warehouse, parse_log_lines(lines, paths), STAGING_EVENTS, REJECTED_LOG_LINES
    )


def stage_songs(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Stage a batch of song lines, mapping fields by name, and return the staged rows."""
    return _stage(
        warehouse, parse_song_lines(lines), STAGING_SONGS, REJECTED_SONG_LINES
    )


@tidy_scratch()
def stage_month(
    warehouse: Warehouse,
    *,
    run_date: date,
    log_root: str,
    month_folder: str = "%Y/%m",
    file_names: str = "*.json",
    paths_file: str | None = None,
    table: str = STAGING_EVENTS.name,
    columns: schemas.Columns = STAGED_EVENT,
) -> None:
    """Stage the raw logs for the month of ``run_date``, overwriting that month's partition.

    ``month_folder`` is the ``strftime`` pattern for monthly directories under ``log_root``. JSON
    paths in ``paths_file`` map to columns by position; if omitted, the default paths are used.
    Invalid lines are quarantined in ``<table>_rejected``.
    """
    spark = warehouse.spark
    month = run_date.replace(day=1)
    paths = read_paths_file(spark, paths_file) if paths_file else EVENT_PATHS
    folder = month.strftime(month_folder)
    has_logs = Folder(spark, log_root).exists(folder)
    if has_logs:
        lines = read_lines(spark, log_root, folder=folder, names=file_names)
    else:
        logger.warning("There are no logs for %s.", folder)
        lines = schemas.empty_dataframe(spark, schemas.RAW_LINE)
    parsed = parse_lines(lines, columns, paths)

    staging_spec = by_load_month(TableSpec(table, columns))
    rejected_spec = by_load_month(replace(REJECTED_LOG_LINES, name=f"{table}_rejected"))
    warehouse.create(staging_spec, rejected_spec)
    if has_logs:
        parsed = materialize_parsed_lines(parsed)
        replace_month(
            warehouse.table(rejected_spec), month, parsed.filter("reason IS NOT NULL")
        )
        replace_month(
            warehouse.table(staging_spec), month, parsed.filter("reason IS NULL")
        )


def by_load_month(spec: TableSpec) -> TableSpec:
    """Return a copy of ``spec`` partitioned by ``load_month``, the source directory's month."""
    return replace(
        spec.with_columns(load_month="date"), partition_by=("load_month",), gather=False
    )


def replace_month(table: Table, month: date, rows: DataFrame) -> None:
    """Overwrite one month's partition of a table defined with :func:`by_load_month`."""
    table.replace(
        rows.withColumn("load_month", F.lit(month)), partitions=[table.partition(month)]
    )


def materialize_parsed_lines(parsed: DataFrame) -> DataFrame:
    """Materialize parsed lines for reuse, keeping the raw text only for rejected lines."""
    return materialize(
        parsed.withColumn("line", F.expr("IF(reason IS NULL, NULL, line)")), "parsed"
    )


def quarantine_corrupt_records(
    rows: DataFrame, quarantine: Callable[[DataFrame], object]
) -> DataFrame:
    """Materialize a permissive JSON read, quarantine corrupt records, and return the valid rows."""
    valid_df, corrupt_df = split_corrupt_records(
        materialize(rows, "parsed", compression=COMPRESSION)
    )
    if not corrupt_df.isEmpty():
        logger.warning("%d damaged lines go to the quarantine.", corrupt_df.count())
        quarantine(corrupt_df)
    return valid_df


@tidy_scratch()
def _stage(
    warehouse: Warehouse, parsed: DataFrame, staging: TableSpec, quarantine: TableSpec
) -> DataFrame:
    """Overwrite the staging table with valid rows and append rejected lines to quarantine."""
    table = warehouse.table(staging)
    lines = materialize_parsed_lines(parsed)
    run_concurrently(
        warehouse.spark,
        partial(table.replace, lines.filter("reason IS NULL")),
        partial(warehouse.table(quarantine).append, lines.filter("reason IS NOT NULL")),
    )
    return table.read()


@dataclass(frozen=True)
class BulkTarget:
    """A bulk load target table and the columns used to reconcile it with its source."""

    spec: TableSpec
    control_column: str | None = None
    date_column: str | None = None


BULK_TARGETS = {
    "staging_sale": BulkTarget(
        TableSpec(
            "staging_sale",
            {**schemas.PRICE_PAID, "price": "int", "date_of_transfer": "date"},
        ),
        control_column="price",
        date_column="date_of_transfer",
    ),
    "staging_postcode": BulkTarget(
        TableSpec(
            "staging_postcode",
            {**schemas.POSTCODE_GRID, "eastings": "int", "northings": "int"},
        ),
        control_column="eastings",
    ),
}


def bulk_load(
    warehouse: Warehouse,
    sources: Iterable[tuple[str, str]],
    file_format: str = "parquet",
    *,
    strict: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Append each ``(table, location)`` source to its table, and return control totals per table.

    Tables in ``BULK_TARGETS`` are created if missing; any other table must already exist.
    Columns are matched by name for Parquet and by position for headerless CSV. A value that cannot
    be cast becomes null and its row counts as incomplete. If ``strict``, the load fails instead.
    """
    locations_by_table = defaultdict(list)
    for name, location in sources:
        locations_by_table[name].append(location)
    targets = [
        BULK_TARGETS.get(name) or BulkTarget(warehouse.open(name).spec)
        for name in locations_by_table
    ]
    warehouse.create(*(target.spec for target in targets))

    def load_table(target: BulkTarget) -> DataFrame:
        table = warehouse.table(target.spec)
        columns = target.spec.columns
        batches = (
            _read_location(warehouse.spark, location, file_format, columns, line_breaks)
            for location in locations_by_table[target.spec.name]
        )
        table.append(
            union_all(
                [cast_columns(batch, columns, strict=strict) for batch in batches]
            )
        )
        return _control_totals(table.read(), target)

    totals = run_concurrently(
        warehouse.spark, *(partial(load_table, target) for target in targets)
    )
    return union_labelled(
        "table_name", dict(zip(locations_by_table, totals, strict=True))
    )


def _read_location(
    spark: SparkSession,
    location: str,
    file_format: str,
    columns: schemas.Columns,
    line_breaks: bool,
) -> DataFrame:
    if file_format == "csv":
        return read_csv(spark, location, list(columns), line_breaks=line_breaks)
    return spark.read.load(location, format=file_format)


def _control_totals(df: DataFrame, target: BulkTarget) -> DataFrame:
    non_string_columns = [
        name for name, dtype in target.spec.columns.items() if dtype != "string"
    ]
    date_expr = target.date_column or "CAST(NULL AS date)"
    return df.selectExpr(
        "count(*) AS row_count",
        f"count(*) - count({', '.join(non_string_columns) or '*'}) AS incomplete_rows",
        f"coalesce(sum({target.control_column or 0}), 0) AS control_sum",
        f"min({date_expr}) AS first_date",
        f"max({date_expr}) AS last_date",
    )
