"""CLI command definitions.

Each command takes a session or a warehouse, followed by keyword arguments that become CLI options.
Jobs with this signature are registered directly; the rest have wrappers that read their inputs.
"""

from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from starloom.plans import (
    archive,
    backfill,
    database_star,
    extract,
    keyed_tables,
    lake,
    periodic_star,
    property_files,
    property_warehouse,
    refresh,
    sales_loads,
    staging,
    upkeep,
    upsert_star,
    warehouse_star,
)
from starloom.sources import csv_files, jdbc, json_files
from starloom.sources.csv_files import read_postcode_grid, read_price_paid
from starloom.sources.staging import EVENT_PATHS, STAGED_EVENT, read_paths_file
from starloom.streaming import activity, ingest, prices, upserts
from starloom.streaming.runner import Schedule
from starloom.tables import loads
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import materialize


def warehouse_load(
    warehouse: Warehouse,
    *,
    song_path: str,
    log_path: str,
    paths_file: str | None = None,
) -> None:
    """Stage raw log and song files, and append matched plays to the warehouse star schema."""
    spark = warehouse.spark
    json_paths = read_paths_file(spark, paths_file) if paths_file else EVENT_PATHS
    log_lines, song_lines = (
        json_files.read_lines(spark, path) for path in (log_path, song_path)
    )
    warehouse_star.load(warehouse, log_lines, song_lines, json_paths)


def stage_month(
    warehouse: Warehouse,
    *,
    run_date: date,
    log_root: str,
    paths_file: str,
    table: str,
    month_folder: str = "%Y/%m",
    more_columns: Sequence[str] = (),
) -> None:
    """Stage a month of raw logs using a JSONPaths file.

    The schema consists of the event columns followed by any extra NAME=TYPE columns.
    """
    staging.stage_month(
        warehouse,
        run_date=run_date,
        log_root=log_root,
        month_folder=month_folder,
        paths_file=paths_file,
        table=table,
        columns={**STAGED_EVENT, **dict(_parse_assignments(more_columns))},
    )


def database_load(warehouse: Warehouse, *, song_path: str, log_path: str) -> None:
    """Merge raw song and log files into the star schema in the session's configured database.

    Lines are ordered by file name. Rejected lines are written to the warehouse.
    """
    spark = warehouse.spark
    database = jdbc.configured_database(spark)
    for load, path in (
        (database_star.load_songs, song_path),
        (database_star.load_logs, log_path),
    ):
        load(database, warehouse, json_files.read_ordered_lines(spark, path))


def store_plays(warehouse: Warehouse, *, song_path: str, log_path: str) -> None:
    """Store plays with song ids looked up in the current catalog."""
    spark = warehouse.spark
    table = warehouse.table(backfill.PLAY_MATCHES)
    events = json_files.read_events(spark, log_path)
    backfill.store_plays(table, events, json_files.read_songs(spark, song_path))


def backfill_plays(warehouse: Warehouse, *, song_path: str) -> None:
    """Backfill stored unmatched plays from late-arriving song files."""
    table = warehouse.table(backfill.PLAY_MATCHES)
    backfill.backfill(table, json_files.read_lines(warehouse.spark, song_path))


def sales_init(
    warehouse: Warehouse,
    *,
    sales_path: str,
    headers_path: str,
    line_breaks: bool = False,
) -> None:
    """Initialize the stored sales from a full snapshot."""
    records = read_price_paid(
        warehouse.spark, sales_path, headers_path, line_breaks=line_breaks
    )
    refresh.load_full_snapshot(warehouse, records)


def sales_refresh(
    warehouse: Warehouse,
    *,
    releases_path: str,
    release_date: date,
    fold: bool = True,
    line_breaks: bool = False,
) -> None:
    """Apply monthly releases up to a date. Each file name must contain its release date."""
    changes = csv_files.read_releases(
        warehouse.spark, releases_path, line_breaks=line_breaks
    )
    refresh.apply_releases(warehouse, changes, release_date, fold=fold)


def sales_quarantine(
    warehouse: Warehouse,
    *,
    sales_path: str,
    headers_path: str,
    postcodes_path: str,
    line_breaks: bool = False,
) -> None:
    """Split the sales file into accepted sales and quarantined records."""
    records = read_price_paid(
        warehouse.spark, sales_path, headers_path, line_breaks=line_breaks
    )
    postcode_grid = read_postcode_grid(
        warehouse.spark, postcodes_path, line_breaks=line_breaks
    )
    sales_loads.quarantine_sales(warehouse, records, postcode_grid)


def postcode_refresh(
    warehouse: Warehouse, *, postcodes_path: str, line_breaks: bool = False
) -> DataFrame:
    """Replace the stored postcodes with a new edition, and count postcodes by change outcome."""
    postcode_grid = read_postcode_grid(
        warehouse.spark, postcodes_path, line_breaks=line_breaks
    )
    return (
        refresh.replace_postcodes(warehouse, postcode_grid).groupBy("outcome").count()
    )


def bulk_load(
    warehouse: Warehouse,
    *,
    sources: Sequence[str],
    file_format: str = "parquet",
    strict: bool = False,
    line_breaks: bool = False,
) -> DataFrame:
    """Append each TABLE=LOCATION source to its table, and show the control totals."""
    options = {"strict": strict, "line_breaks": line_breaks}
    return staging.bulk_load(
        warehouse, _parse_assignments(sources), file_format, **options
    )


def sql_load(
    warehouse: Warehouse,
    *,
    table: str,
    sql_file: str,
    inputs: Sequence[str],
    append_only: bool = False,
) -> None:
    """Load a table by running a SQL file against Parquet inputs, each given as NAME=LOCATION."""
    spark = warehouse.spark
    input_dfs = {
        name: spark.read.parquet(location)
        for name, location in _parse_assignments(inputs)
    }
    result_df = loads.run_sql(spark, Path(sql_file).read_text("utf-8"), input_dfs)
    spec = TableSpec(table, dict(result_df.dtypes))
    loads.load(warehouse.table(spec), result_df, append_only=append_only)


def stream_songplays(
    warehouse: Warehouse,
    *,
    path: str,
    song_path: str,
    checkpoint: str,
    every: str | None = None,
    log_names: str = json_files.JSON_GLOB,
) -> None:
    """Stream plays from new log files into songplays. The song catalog is read once at startup."""
    events = json_files.stream_events(warehouse.spark, path, names=log_names)
    catalog = materialize(json_files.read_songs(warehouse.spark, song_path), "songs")
    schedule = Schedule(checkpoint, every)
    ingest.ingest_songplays(events, catalog, warehouse, schedule).awaitTermination()


def dashboard_init(
    warehouse: Warehouse,
    *,
    sales_path: str,
    headers_path: str,
    line_breaks: bool = False,
) -> None:
    """Initialize the streaming district totals from a full snapshot."""
    records = read_price_paid(
        warehouse.spark, sales_path, headers_path, line_breaks=line_breaks
    )
    prices.bootstrap_from_snapshot(warehouse, records)


def _make_stream_command(
    job: Callable, reader: Callable[..., DataFrame], **read_options
) -> Callable:
    """Create a command that runs a streaming job on files arriving under a path."""

    def command(
        warehouse: Warehouse, *, path: str, checkpoint: str, every: str | None = None
    ) -> None:
        stream = reader(warehouse.spark, path, **read_options)
        job(stream, warehouse, Schedule(checkpoint, every)).awaitTermination()

    command.__doc__ = job.__doc__
    return command


def _make_csv_stream_command(
    job: Callable, reader: Callable[..., DataFrame]
) -> Callable:
    """Like :func:`_make_stream_command`, with an extra option for multiline CSV values."""

    def command(
        warehouse: Warehouse,
        *,
        path: str,
        checkpoint: str,
        every: str | None = None,
        line_breaks: bool = False,
    ) -> None:
        stream_command = _make_stream_command(
            job, reader, streaming=True, line_breaks=line_breaks
        )
        stream_command(warehouse, path=path, checkpoint=checkpoint, every=every)

    command.__doc__ = job.__doc__
    return command


def _parse_assignments(assignments: Sequence[str]) -> list[tuple[str, str]]:
    if not all("=" in assignment for assignment in assignments):
        raise ValueError(f"Expected NAME=VALUE, got {assignments}.")
    return [
        (name, value)
        for name, _, value in (item.partition("=") for item in assignments)
    ]


COMMANDS: dict[str, Callable] = {
    "archive": archive.archive_source,
    "lake": lake.build_lake,
    "warehouse-reset": warehouse_star.reset,
    "warehouse-load": warehouse_load,
    "stage-month": stage_month,
    "periodic": periodic_star.run,
    "upsert-reset": upsert_star.reset,
    "upsert-load": upsert_star.load,
    "database-create": database_star.create,
    "database-load": database_load,
    "store-plays": store_plays,
    "backfill-plays": backfill_plays,
    "keyed-load": keyed_tables.run,
    "extract-load": extract.load_extract,
    "keyed-drop": keyed_tables.drop,
    "song-at": keyed_tables.song_at,
    "session-playlist": keyed_tables.session_playlist,
    "listeners-of": keyed_tables.listeners_of,
    "clean-sales": property_files.clean_price_paid,
    "clean-postcodes": property_files.clean_postcodes,
    "property-warehouse": property_warehouse.run,
    "sales-init": sales_init,
    "sales-refresh": sales_refresh,
    "sales-quarantine": sales_quarantine,
    "postcode-refresh": postcode_refresh,
    "bulk-load": bulk_load,
    "sql-load": sql_load,
    "preview": upkeep.preview,
    "count-rows": upkeep.count_rows,
    "check-keys": upkeep.check_keys,
    "compact": upkeep.compact,
    "unused-folders": upkeep.unused_folders,
    "deliver": upkeep.deliver,
    "stream-songplays": stream_songplays,
    "stream-staging": _make_stream_command(
        ingest.stage_raw_logs, json_files.read_lines, streaming=True
    ),
    "stream-dedupe": _make_stream_command(
        ingest.store_unique_plays, json_files.stream_events
    ),
    "stream-users": _make_stream_command(
        upserts.keep_users_current, json_files.stream_events
    ),
    "stream-hours": _make_stream_command(
        activity.count_hourly_plays, json_files.stream_events
    ),
    "stream-spells": _make_stream_command(
        activity.track_spells, json_files.stream_events
    ),
    "stream-listeners": _make_csv_stream_command(
        upserts.keep_song_listeners_current, csv_files.read_event_export
    ),
    "dashboard-init": dashboard_init,
    "stream-dashboard": _make_csv_stream_command(
        prices.keep_totals_current, csv_files.read_releases
    ),
}
