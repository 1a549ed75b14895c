"""Load daily event CSVs into three keyed tables, each designed for one query pattern.

Each table is globally sorted by its key, so lookups skip most files. The latest listen per key is
kept, by arrival order, so reloading a file or loading an older one never overwrites newer data.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import from_text, null_if_empty, concat_reasons
from starloom.music.plays import ARRIVAL_ORDER
from starloom.operators.ordered import ordered_groups
from starloom.operators.rows import filter_not_null
from starloom.plans.extract import EXTRACT, LISTEN, write_extract
from starloom.sources import schemas
from starloom.sources.csv_files import read_event_export
from starloom.tables.loads import append_new_rows, cast_columns
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import materialize, run_concurrently, tidy_scratch


def _keyed(name: str, key: tuple[str, ...], value_cols: tuple[str, ...]) -> TableSpec:
    return TableSpec(
        name,
        {
            **{column: LISTEN[column] for column in (*key, *value_cols)},
            **schemas.ARRIVAL,
        },
        key=key,
        required=tuple(column for column in value_cols if LISTEN[column] != "string"),
        latest_by=ARRIVAL_ORDER,
        sort_by=key,
    )


SONG_BY_SESSION_ITEM = _keyed(
    "song_by_session_item",
    ("session_id", "item_in_session"),
    ("artist", "song", "length"),
)
SONG_BY_USER_SESSION = _keyed(
    "song_by_user_session",
    ("user_id", "session_id", "item_in_session"),
    ("artist", "song", "first_name", "last_name"),
)
USERS_BY_SONG = _keyed(
    "users_by_song", ("song", "user_id"), ("first_name", "last_name")
)
TABLES = (SONG_BY_SESSION_ITEM, SONG_BY_USER_SESSION, USERS_BY_SONG)

REJECTED_LISTENS = TableSpec(
    "rejected_listens",
    {"table_name": "string", "reason": "string", "file_date": "date", **EXTRACT},
)


def extract_listens(export_df: DataFrame) -> DataFrame:
    """Select the extract and arrival columns of events that have an artist, regardless of page."""
    return export_df.filter("artist != ''").select(
        *(null_if_empty(name).alias(name) for name in EXTRACT), *ARRIVAL_ORDER
    )


def prepare_table_rows(spec: TableSpec, listens: DataFrame) -> DataFrame:
    """Cast listens to a table's schema and drop rows with a null key or required column."""
    return filter_not_null(
        cast_columns(listens, spec.columns), *spec.key, *spec.required
    )


def upsert(
    warehouse: Warehouse, listens: DataFrame, specs: Sequence[TableSpec] = TABLES
) -> None:
    """Upsert listens into the keyed tables concurrently."""
    upserts = (
        partial(warehouse.table(spec).upsert, prepare_table_rows(spec, listens))
        for spec in specs
    )
    run_concurrently(warehouse.spark, *upserts)


@tidy_scratch()
def run(
    warehouse: Warehouse,
    *,
    export_path: str,
    extract_path: str,
    line_breaks: bool = False,
) -> None:
    """Consolidate the daily files into the extract, and upsert its listens into the three tables.

    Safe to rerun, even after an interruption: the extract is replaced and the loads are idempotent.
    """
    spark = warehouse.spark
    warehouse.create(*TABLES, REJECTED_LISTENS)
    export_df = read_event_export(spark, export_path, line_breaks=line_breaks)
    listens = materialize(extract_listens(export_df), "listens")
    run_concurrently(
        spark,
        partial(write_extract, listens, extract_path),
        partial(upsert, warehouse, listens),
        partial(
            append_new_rows,
            warehouse.table(REJECTED_LISTENS),
            _rejected_listens(listens),
        ),
    )


def drop(warehouse: Warehouse) -> None:
    """Drop the three keyed tables and their quarantine table."""
    warehouse.drop(*TABLES, REJECTED_LISTENS)


def song_at(warehouse: Warehouse, session_id: int, item_in_session: int) -> DataFrame:
    """Return the artist, song and length for the given session item."""
    key = {"session_id": session_id, "item_in_session": item_in_session}
    return _lookup_by_key(warehouse, SONG_BY_SESSION_ITEM, **key).select(
        "artist", "song", "length"
    )


def session_playlist(warehouse: Warehouse, user_id: int, session_id: int) -> DataFrame:
    """Return the songs a user played in a session, in order and numbered from 1."""
    items_df = _lookup_by_key(
        warehouse, SONG_BY_USER_SESSION, user_id=user_id, session_id=session_id
    )
    numbered_df = (
        ordered_groups(items_df, [], ["item_in_session"])
        .with_row_number("list_position")
        .rows()
    )
    return numbered_df.selectExpr(
        "item_in_session",
        "int(list_position) AS list_position",
        "artist",
        "song",
        "first_name",
        "last_name",
    ).orderBy("item_in_session")


def listeners_of(warehouse: Warehouse, title: str) -> DataFrame:
    """Return the distinct users who listened to the given song title."""
    return _lookup_by_key(warehouse, USERS_BY_SONG, song=title).select(
        "user_id", "first_name", "last_name"
    )


def _lookup_by_key(
    warehouse: Warehouse, spec: TableSpec, **key: int | str
) -> DataFrame:
    df = warehouse.open(spec.name).read()
    for name, value in key.items():
        df = df.filter(F.col(name) == value)
    return df


def _rejected_listens(listens: DataFrame) -> DataFrame:
    """Return the distinct listens rejected by each table, with their raw values and reasons."""
    required_by_table = {spec.name: (*spec.key, *spec.required) for spec in TABLES}
    is_invalid = {
        name: from_text(name, LISTEN[name]).isNull()
        for name in set().union(*required_by_table.values())
    }
    reason_cols = (
        concat_reasons(
            {f"bad_{name}": is_invalid[name] for name in required_cols}
        ).alias(table)
        for table, required_cols in required_by_table.items()
    )
    listen_cols = ["file_date", *EXTRACT]
    validation_df = listens.select(*listen_cols, *reason_cols).unpivot(
        listen_cols, list(required_by_table), "table_name", "reason"
    )
    return filter_not_null(validation_df, "reason").distinct()
