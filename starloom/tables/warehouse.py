"""A warehouse of tables stored under one root folder."""

from pyspark.sql import SparkSession

from starloom.sources.filesystem import Folder
from starloom.tables.namespace import Namespace
from starloom.tables.spec import TableSpec
from starloom.tables.table import KeyedTable, Table, Version
from starloom.workspace import run_folder


class MissingTableError(LookupError):
    """Raised when a table that should have been loaded does not exist."""


class Warehouse:
    """The tables under one location. With a ``namespace``, every load is also visible to SQL."""

    def __init__(
        self, spark: SparkSession, location: str, namespace: str | None = None
    ):
        self.spark = spark
        self.location = Folder(spark, location).location
        self._namespace = (
            Namespace(spark, namespace, self.location) if namespace else None
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """Create an empty warehouse in the shared scratch folder."""
        return cls(spark, run_folder(spark, label))

    def table(self, spec: TableSpec) -> Table:
        """Return a handle to the table defined by ``spec``, whether or not it exists yet."""
        table_cls = KeyedTable if spec.latest_by else Table
        return table_cls(
            self.spark, f"{self.location}/{spec.name}", spec, on_publish=self._show
        )

    def open(self, name: str) -> Table:
        """Open an existing table using the spec stored by its last load."""
        spec = self._stored_spec(name)
        if not spec:
            raise MissingTableError(f"There is no table {name} in {self.location}.")
        return self.table(spec)

    def tables(self) -> list[Table]:
        """List all existing tables."""
        folders = Folder(self.spark, self.location).matches("*/versions")
        specs = (self._stored_spec(folder.partition("/")[0]) for folder in folders)
        return [self.table(spec) for spec in specs if spec]

    def create(self, *specs: TableSpec) -> None:
        """Create the namespace and the tables if they do not exist."""
        for table in map(self.table, specs):
            if table.exists():
                self._show(table)
            else:
                table.clear()

    def drop(self, *specs: TableSpec) -> None:
        """Drop the tables in the given order, skipping any that do not exist."""
        for spec in specs:
            self.table(spec).drop()

    def reset(self, *specs: TableSpec) -> None:
        """Drop the tables and recreate them empty."""
        self.drop(*specs)
        self.create(*specs)

    def _stored_spec(self, name: str) -> TableSpec | None:
        return Version.latest_in(Folder(self.spark, f"{self.location}/{name}")).spec

    def _show(self, table: Table) -> None:
        if self._namespace:
            self._namespace.show(table)
