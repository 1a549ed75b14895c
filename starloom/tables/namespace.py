"""Registration of stored tables in a Spark catalog namespace, for access from SQL.

Each table gets two catalog entries. ``<name>_files`` is a typed external table over its folders,
so dropping it deletes no files. ``<name>`` is a view of the published rows, which is switched to
the next version in a single statement.
"""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starloom.sources.filesystem import Folder
from starloom.sources.schemas import ddl
from starloom.tables.table import NULL_PARTITION, WRITE_ID, Table


@dataclass(frozen=True)
class Namespace:
    """A namespace in the session catalog, created when its first table is registered."""

    spark: SparkSession
    name: str
    location: str

    def __post_init__(self) -> None:
        if not re.fullmatch(r"\w+", self.name):
            raise ValueError(f"Not a valid namespace: {self.name!r}")

    def show(self, table: Table) -> None:
        """Sync a table's catalog entries with its current version, or drop them if it is absent."""
        sql, version = self.spark.sql, table.version()
        view, files_table = (
            f"`{self.name}`.`{table.spec.name}{suffix}`" for suffix in ("", "_files")
        )
        sql(
            f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION {_literal(self.location)}"
        )
        if version.spec is None:
            sql(f"DROP VIEW IF EXISTS {view}")
            sql(f"DROP TABLE IF EXISTS {files_table}")
            return

        self._create_files_table(table, files_table)
        partitions = [_partition_literals(folder) for folder in version.folders]
        if partitions:
            partition_specs = (
                ", ".join(f"{k} = {v}" for k, v in partition.items())
                for partition in partitions
            )
            clauses = " ".join(f"PARTITION ({values})" for values in partition_specs)
            sql(f"ALTER TABLE {files_table} ADD IF NOT EXISTS {clauses}")
        command = "ALTER" if self.spark.catalog.tableExists(view) else "CREATE"
        sql(
            f"{command} VIEW {view} AS {_published_rows_sql(table, files_table, partitions)}"
        )

    def _create_files_table(self, table: Table, name: str) -> None:
        """Create or recreate the external table, unless its comment matches the path and schema."""
        spec, catalog = table.spec, self.spark.catalog
        signature = f"{table.data_location} ({ddl(spec.columns)})"
        if (
            catalog.tableExists(name)
            and catalog.getTable(name).description == signature
        ):
            return
        Folder(self.spark, table.data_location).create()
        self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({ddl(spec.columns)}, {WRITE_ID} string) USING parquet "
            f"PARTITIONED BY ({', '.join([WRITE_ID, *spec.partition_by])}) "
            f"LOCATION {_literal(table.data_location)} COMMENT {_literal(signature)}"
        )


def _published_rows_sql(
    table: Table, files_table: str, partitions: list[dict[str, str]]
) -> str:
    spec = table.spec
    predicates = (
        " AND ".join(f"{k} <=> {v}" for k, v in partition.items())
        for partition in partitions
    )
    source = f"FROM {files_table} WHERE {' OR '.join(predicates) or 'false'}"
    if not spec.latest_by:
        return f"SELECT {', '.join(f'`{name}`' for name in spec.columns)} {source}"
    sort_key = f"struct({', '.join(spec.latest_by)})"
    select_exprs = (
        name if name in spec.key else f"max_by({name}, {sort_key}) AS {name}"
        for name in spec.columns
    )
    return f"SELECT {', '.join(select_exprs)} {source} GROUP BY {', '.join(spec.key)}"


def _partition_literals(folder: str) -> dict[str, str]:
    """Parse a folder path into a mapping of partition columns to SQL literals."""
    segments = (segment.split("=", 1) for segment in folder.split("/"))
    return {
        name: "NULL" if value == NULL_PARTITION else _literal(value)
        for name, value in segments
    }


def _literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"
