"""Strategies for loading a batch into a stored table. A failed load raises an exception."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import from_text, from_text_or_fail
from starloom.operators.joins import (
    MAX_BROADCAST_HASHES,
    lookup,
    prefilter_by_batch_keys,
)
from starloom.operators.ordered import ordered_groups
from starloom.operators.ranking import first_per_key
from starloom.operators.rows import union_all
from starloom.sources.schemas import Columns
from starloom.tables.table import Markers, Table
from starloom.workspace import materialize, tidy_scratch

_MAX_KEY_MARKER = "highest_key"


def load(table: Table, rows: DataFrame, *, append_only: bool = False) -> None:
    """Overwrite the table with ``rows``, or append them if ``append_only`` is set."""
    if append_only:
        table.append(rows)
    else:
        table.replace(rows)


def load_from_sql(
    table: Table,
    query: str,
    inputs: Mapping[str, DataFrame],
    *,
    append_only: bool = False,
) -> None:
    """Run a SQL query over named inputs and load the result into the table."""
    load(table, run_sql(table.spark, query, inputs), append_only=append_only)


def run_sql(
    spark: SparkSession, query: str, inputs: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query with its named inputs bound as CTEs, so no session view is replaced."""
    query = query.strip().removesuffix(";")
    if not inputs:
        return spark.sql(query)
    input_dfs = {f"t{i}": df for i, df in enumerate(inputs.values())}
    ctes = ", ".join(
        f"`{name}` AS (SELECT * FROM {{t{i}}})" for i, name in enumerate(inputs)
    )
    escaped = query.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped}\n)", **input_dfs)


def cast_columns(
    rows: DataFrame, columns: Columns, *, strict: bool = False
) -> DataFrame:
    """Select ``columns`` by name and cast string columns to their declared types.

    Blank strings become null. Other invalid values become null too, or fail the load if ``strict``.
    """
    string_columns = {name for name, data_type in rows.dtypes if data_type == "string"}
    convert = from_text_or_fail if strict else from_text
    converted = {
        name: convert(name, data_type)
        for name, data_type in columns.items()
        if name in string_columns and data_type != "string"
    }
    return rows.select(*columns).withColumns(converted)


def unseen(table: Table, rows: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """Return the rows whose key is not in the table, using a null-safe anti join.

    ``key`` defaults to the primary key. Only the partitions present in the batch are read, so the
    key must determine the partition. Partitions that receive only a few late-arriving rows are
    prefiltered by those rows' keys to avoid shuffling them in full.
    """
    key = key or table.spec.key
    partition_cols = table.spec.partition_by
    if not (partition_cols and table.partitions()):
        existing_keys = prefilter_by_batch_keys(table.read().select(*key), rows, key)
        return lookup(rows, existing_keys, key, "anti", nulls_match=True)

    sparse_partitions = []
    dense_partitions = []
    late_rows = rows
    late_row_count = 0
    for *values, count in sorted(
        rows.groupBy(*partition_cols).count().collect(), key=itemgetter(-1)
    ):
        if late_row_count + count <= MAX_BROADCAST_HASHES:
            late_row_count += count
            sparse_partitions.append(table.partition(*values))
        else:
            dense_partitions.append(table.partition(*values))
            predicates = (
                F.equal_null(name, F.lit(v))
                for name, v in zip(partition_cols, values, strict=True)
            )
            late_rows = late_rows.filter(~reduce(and_, predicates))
    prefiltered_keys = prefilter_by_batch_keys(
        table.read(sparse_partitions).select(*key),
        late_rows,
        key,
        batch_rows=late_row_count,
    )
    existing_keys = prefiltered_keys.unionByName(
        table.read(dense_partitions).select(*key)
    )
    return lookup(rows, existing_keys, key, "anti", nulls_match=True)


def insert_new_keys(
    table: Table, rows: DataFrame, order_by: Sequence[str] | None = None
) -> None:
    """Insert the first row, by ``order_by``, for each new key without rewriting existing files.

    If ``order_by`` is omitted, ``rows`` must already be deduplicated by key.
    """
    table.append(
        unseen(
            table, first_per_key(rows, table.spec.key, order_by) if order_by else rows
        )
    )


def append_new_rows(table: Table, rows: DataFrame) -> None:
    """Append rows not already in the table, comparing all columns. ``rows`` must be distinct."""
    table.append(unseen(table, rows, tuple(table.spec.columns)))


def upsert_columns(
    table: Table, rows: DataFrame, order_by: Sequence[str], update: Sequence[str]
) -> None:
    """Insert each new key's first row, and set the ``update`` columns from each key's last row.

    This is equivalent to applying the rows one by one in ``order_by`` order, so nulls also
    overwrite existing values.
    """
    key = table.spec.key
    insert_only_cols = [
        name for name in table.spec.columns if name not in (*key, *update)
    ]
    existing_df = table.read().withColumn("_incoming", F.lit(False))
    incoming_df = rows.withColumn("_incoming", F.lit(True))
    sort_key = F.struct("_incoming", *order_by)
    merged_df = (
        union_all([existing_df, incoming_df])
        .groupBy(*key)
        .agg(
            F.min_by(F.struct(*insert_only_cols), sort_key).alias("_first"),
            F.max_by(F.struct(*update), sort_key).alias("_last"),
        )
    )
    table.replace(merged_df.select(*key, "_first.*", "_last.*"))


def with_changes(
    rows: DataFrame, changes: DataFrame, key: Sequence[str], deletes: Column
) -> DataFrame:
    """Merge one change per key into ``rows``: delete where ``deletes`` is true, else upsert."""
    unchanged_df = lookup(rows, changes.select(*key), key, "anti")
    return unchanged_df.unionByName(changes.filter(~deletes).select(*rows.columns))


@tidy_scratch()
def apply_changes(table: Table, changes: DataFrame, deletes: Column) -> None:
    """Apply :func:`with_changes` to the table, rewriting only partitions that lose or gain rows."""
    key = table.spec.key
    changes = materialize(changes, "changes")
    matched_df = lookup(
        prefilter_by_batch_keys(table.read(), changes, key),
        changes.select(*key),
        key,
        "semi",
    )
    affected_partitions = table.touched_by(
        union_all([matched_df, changes.filter(~deletes)])
    )
    table.replace(
        with_changes(table.read(affected_partitions), changes, key, deletes),
        partitions=affected_partitions,
    )


def add_to_totals(
    table: Table, deltas: DataFrame, *, marks: Markers | None = None
) -> None:
    """Add ``deltas`` to each key's stored totals, deleting keys whose totals are all zero.

    Only the partitions present in ``deltas`` are rewritten.
    """
    spec = table.spec
    group_cols = (*spec.key, *spec.partition_by)
    measure_cols = [name for name in spec.columns if name not in group_cols]
    affected_partitions = table.touched_by(deltas)
    totals_df = (
        table.read(affected_partitions)
        .unionByName(spec.conform(deltas))
        .groupBy(*group_cols)
        .agg(
            *(
                F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
                for name in measure_cols
            )
        )
        .filter(" OR ".join(f"`{name}` != 0" for name in measure_cols))
    )
    table.replace(totals_df, partitions=affected_partitions, marks=marks)


def with_serial_keys(
    table: Table, rows: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Assign consecutive surrogate keys in ``order_by`` order, after the table's maximum key.

    Keys start at 1 for an empty table. ``rows`` is evaluated more than once.
    """
    (key,) = table.spec.key
    numbered_df = ordered_groups(rows, [], order_by).with_row_number(key).rows()
    return numbered_df.withColumn(key, F.col(key) + _max_stored_key(table, 0))


def append_with_identity(table: Table, rows: DataFrame) -> DataFrame:
    """Append rows with unique generated keys above the stored maximum, and return them as written.

    Keys start from 0 and may have gaps, which avoids the shuffle in :func:`with_serial_keys`.
    """
    spec = table.spec
    if spec.sort_by or (spec.partition_by and spec.gather):
        raise ValueError(
            f"{spec.name} shuffles on write, so a retried task could repeat a key."
        )
    (key,) = spec.key
    start_key = _max_stored_key(table, -1) + 1
    return append_with_surrogate_keys(
        table, rows.withColumn(key, F.monotonically_increasing_id() + start_key)
    )


def append_with_surrogate_keys(
    table: Table, rows: DataFrame, *, marks: Markers | None = None
) -> DataFrame:
    """Append rows whose keys exceed the stored ones, and record the new maximum in a marker.

    The marker saves the next load a scan. It is tied to a table version, so any other kind of
    load invalidates it.
    """
    next_version = table.version().number + 1

    def build_markers(written_df: DataFrame) -> Markers:
        return {
            **(marks or {}),
            _MAX_KEY_MARKER: [next_version, _max_key_in_rows(written_df, table)],
        }

    return table.append(rows, marks=build_markers)


def _max_stored_key(table: Table, default: int) -> int:
    current = table.version()
    marker_version, max_key = current.marks.get(_MAX_KEY_MARKER, (None, None))
    if marker_version != current.number or max_key is None:
        max_key = _max_key_in_rows(table.read(), table) if current.folders else None
    return default if max_key is None else max_key


def _max_key_in_rows(rows: DataFrame, table: Table) -> int | None:
    return rows.agg(F.max(*table.spec.key)).first()[0]
