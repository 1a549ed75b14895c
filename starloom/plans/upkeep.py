"""Warehouse maintenance, independent of the load jobs. An empty ``tables`` selects all tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starloom.quality import checks
from starloom.quality.constraints import audit_keys
from starloom.sources import jdbc
from starloom.tables.table import Table
from starloom.tables.warehouse import MissingTableError, Warehouse


def preview(warehouse: Warehouse, *, table: str, rows: int = 5) -> DataFrame:
    """Return up to ``rows`` arbitrary rows from a stored table."""
    return warehouse.open(table).read().limit(rows)


def count_rows(
    warehouse: Warehouse, *, tables: Sequence[str] = (), gate: bool = False
) -> DataFrame:
    """Count the rows of stored tables. If ``gate`` is set, raise when a table is empty."""
    table_dfs = {
        table.spec.name: table.read() for table in _open_tables(warehouse, tables)
    }
    return checks.row_counts(warehouse.spark, table_dfs, gate=gate)


def check_keys(
    warehouse: Warehouse, *, tables: Sequence[str] = (), gate: bool = False
) -> DataFrame:
    """Check the primary keys of stored tables, and the foreign keys between them."""
    return checks.enforce_if_gate(audit_keys(_open_tables(warehouse, tables)), gate)


def compact(
    warehouse: Warehouse, *, table: str, partitions: Sequence[str] = ()
) -> None:
    """Merge the small files of a table, or of partitions such as year=2018/month=11."""
    warehouse.open(table).compact(partitions or None)


def unused_folders(warehouse: Warehouse, *, tables: Sequence[str] = ()) -> list[str]:
    """List folders that tables no longer reference. Delete them only when no job is running."""
    return [
        folder
        for table in _open_tables(warehouse, tables)
        for folder in table.unused_folders()
    ]


def deliver(
    warehouse: Warehouse,
    *,
    tables: Sequence[str] = (),
    append: bool = False,
    database: jdbc.Database | None = None,
) -> None:
    """Export stored tables to a relational database, by default the one in the session config.

    The target tables are overwritten or appended to in a single transaction.
    """
    mode = "append" if append else "replace"
    loads = [
        jdbc.Load(table.spec.name, table.read(), mode)
        for table in _open_tables(warehouse, tables)
    ]
    jdbc.deliver(database or jdbc.configured_database(warehouse.spark), *loads)


def _open_tables(warehouse: Warehouse, names: Sequence[str]) -> list[Table]:
    tables = [warehouse.open(name) for name in names] or warehouse.tables()
    if not tables:
        raise MissingTableError(f"There are no tables in {warehouse.location}.")
    return tables
