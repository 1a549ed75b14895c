"""Table specifications: schema, constraints and file layout."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from starloom.sources.schemas import Columns, ddl

# In large tables, IDs and titles overflow Parquet's dictionaries, and Snappy compresses them poorly.
COMPRESSION = "zstd"


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, constraints and file layout.

    Parquet does not enforce constraints. Loads merge on ``key``, and ``starloom.quality``
    validates rows against all constraints.

    Attributes:
        key: The primary key.
        nullable_key: Whether null is a valid key value, as in an aggregate table.
        required: Non-key columns that must not be null.
        max_lengths: The maximum length, in characters, of each constrained string column.
        foreign_keys: The table referenced by each foreign key column.
        latest_by: For a keyed table, the ordering columns that determine each key's latest row.
        partition_by: Partition columns. They must have low cardinality and path-safe values.
        sort_by: The sort order within files, which lets filters on these columns skip most files.
        gather: Whether to shuffle by the partition columns before writing. This produces fewer,
            larger files, but is unnecessary when a load affects only one or two partitions.
    """

    name: str
    columns: Columns
    key: tuple[str, ...] = ()
    nullable_key: bool = False
    required: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    foreign_keys: Mapping[str, str] = field(default_factory=dict)
    latest_by: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    gather: bool = True

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "TableSpec":
        """Build a spec from parsed JSON, converting lists back to tuples."""
        return cls(
            **{k: tuple(v) if isinstance(v, list) else v for k, v in data.items()}
        )

    def has_files_like(self, other: "TableSpec") -> bool:
        """Return whether both specs have the same schema and partitioning, ignoring constraints."""
        return (self.columns, self.partition_by) == (other.columns, other.partition_by)

    def with_columns(self, **types: str) -> "TableSpec":
        """Return a copy of the spec with columns added or their types changed."""
        return replace(self, columns={**self.columns, **types})

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the table's columns by name, in schema order, and cast to the declared types."""
        casts = (
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self.columns.items()
        )
        return rows.selectExpr(*casts)

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Conform rows to the schema, then repartition and sort as the file layout requires."""
        rows = self.conform(rows)
        if self.sort_by:
            sort_cols = [*self.partition_by, *self.sort_by]
            return rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        if self.partition_by and self.gather:
            # Unlike repartition, a rebalance splits a skewed partition across multiple tasks.
            return rows.hint("rebalance", *self.partition_by)
        return rows

    def write_parquet(self, rows: DataFrame, path: str) -> None:
        """Write rows as Parquet in the table's layout. ``path`` must not already exist."""
        writer = self.arrange(rows).write.option("compression", COMPRESSION)
        writer.partitionBy(*self.partition_by).parquet(path)

    def read_parquet(
        self, spark: SparkSession, *paths: str, **options: str
    ) -> DataFrame:
        """Read Parquet folders with the table's declared schema."""
        reader = spark.read.schema(ddl(self.columns)).options(**options)
        return reader.parquet(*paths).select(*self.columns)
