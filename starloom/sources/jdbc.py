"""Load tables into a relational database over JDBC.

Executors write the rows to staging tables, and the database then moves them into the target tables
in one transaction. Loads are therefore atomic for readers, and each target keeps its own columns,
keys, indexes and grants.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path
from secrets import token_hex
from typing import Literal, NamedTuple
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from starloom.sources.filesystem import Folder
from starloom.tables.spec import TableSpec
from starloom.workspace import (
    materialize,
    run_folder,
    run_concurrently,
    is_local_mode,
    tidy_scratch,
)

logger = logging.getLogger(__name__)

URL_SETTING = "spark.starloom.jdbc.url"

_MAX_ATTEMPTS = 3
_STRING_KEY_TYPE = "VARCHAR(4000)"
_SQL_TYPES = {
    "float": "REAL",
    "double": "DOUBLE PRECISION",
    "timestamp_ntz": "TIMESTAMP",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. The URL and properties may hold secrets, so repr omits them."""

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8


@dataclass(frozen=True)
class Load:
    """Rows for a database table, aligned by column name. Its other columns take their defaults.

    A ``merge`` needs each ``key`` once in the rows. It inserts the unseen keys, and changes only
    the columns ``update`` of the others.
    """

    table: str
    rows: DataFrame
    mode: Literal["replace", "append", "merge"] = "replace"
    key: Sequence[str] = ()
    update: Sequence[str] = ()


class _Target(NamedTuple):
    """A table's quoted name, and its quoted column names keyed by lowercase name."""

    name: str
    columns: dict[str, str]


def configured_database(spark: SparkSession) -> Database:
    """Return the configured database, falling back to a new embedded one in local mode."""
    url = spark.conf.get(URL_SETTING, None)
    if url:
        return Database(url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {URL_SETTING} to a database that all executors can reach."
        )
    location = urlsplit(Folder(spark, run_folder(spark, "database")).location)
    folder = Path(location.path)
    if location.scheme != "file":
        return Database(f"jdbc:derby:memory:{folder.name};create=true", connections=4)
    folder.mkdir(parents=True)
    system = spark._jvm.java.lang.System
    system.getProperties().putIfAbsent(
        "derby.stream.error.file", str(folder / "derby.log")
    )
    return Database(f"jdbc:derby:{folder / 'data'};create=true", connections=4)


def create_tables(
    spark: SparkSession,
    database: Database,
    specs: Sequence[TableSpec],
    generated: Sequence[str] = (),
) -> None:
    """Create any missing tables in order, with their key and NOT NULL constraints.

    Columns named in ``generated`` become identity columns.
    """
    with _transaction(spark, database) as session:
        for spec in specs:
            if not session.find(spec.name):
                session.run(session.definition(spec, generated))


@tidy_scratch()
def deliver(database: Database, *loads: Load) -> None:
    """Apply the loads atomically and in order, creating missing tables from the rows' schemas."""
    spark = loads[0].rows.sparkSession
    staged_loads = [(load, f"{load.table}_{token_hex(4)}") for load in loads]
    try:
        counts = run_concurrently(
            spark,
            *(
                partial(_stage, load.rows, database, staging)
                for load, staging in staged_loads
            ),
        )
        with _transaction(spark, database) as session:
            for load, staging in staged_loads:
                session.publish(load, staging)
    finally:
        with _transaction(spark, database) as session:
            for staging in filter(
                None, [session.find(staging) for _, staging in staged_loads]
            ):
                session.run(f"DROP TABLE {staging.name}")
    for load, count in zip(loads, counts, strict=True):
        logger.info("Delivered %d rows to %s.", count, load.table)


def read_table(
    spark: SparkSession, database: Database, table: str, split_by: str | None = None
) -> DataFrame:
    """Read a full database table and lowercase its column names.

    If given, ``split_by`` is a numeric or date column that partitions the read into equal ranges.
    """
    reader = spark.read.format("jdbc").options(url=database.url, fetchsize=10_000)
    with _transaction(spark, database) as session:
        if not (target := session.find(table)):
            raise LookupError(f"The database has no table {table}.")
        if split_by:
            column = target.columns[split_by.lower()]
            low, high = session.first_row(
                f"SELECT MIN({column}), MAX({column}) FROM {target.name}"
            )
            if low is not None:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=_as_bound(low),
                    upperBound=_as_bound(high),
                    numPartitions=database.connections,
                )
    df = reader.options(**database.properties).load(dbtable=target.name)
    return df.toDF(*map(str.lower, df.columns))


def _as_bound(value: str) -> str:
    """Format a partition bound. Spark accepts dates as is, but numbers only as 64-bit integers."""
    with suppress(ValueError):
        return str(int(max(min(float(value), 1e18), -1e18)))
    return value


def _stage(rows: DataFrame, database: Database, staging: str) -> int:
    """Write the rows to a staging table and return the verified row count.

    The count is checked because a task lost after its commit is retried and writes duplicates.
    """
    spark = rows.sparkSession
    rows = materialize(rows, "delivery")
    expected_count = rows.count()
    writer = rows.write.options(numPartitions=database.connections, batchsize=10_000)
    name = _quoted(spark, database, staging)
    for _ in range(_MAX_ATTEMPTS):
        writer.jdbc(database.url, name, "overwrite", dict(database.properties))
        if _count(spark, database, name) == expected_count:
            return expected_count
        logger.warning(
            "%s does not hold the expected %d rows.", staging, expected_count
        )
    raise RuntimeError(f"Could not fill {staging} in {_MAX_ATTEMPTS} attempts.")


def _count(spark: SparkSession, database: Database, table: str) -> int:
    with _transaction(spark, database) as session:
        return int(session.first_row(f"SELECT COUNT(*) FROM {table}")[0])


def _dialect(spark: SparkSession, database: Database):
    return getattr(spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects").get(
        database.url
    )


def _quoted(spark: SparkSession, database: Database, name: str) -> str:
    """Quote an identifier as Spark quotes columns, since names like ``time`` are reserved words."""
    return ".".join(map(_dialect(spark, database).quoteIdentifier, name.split(".")))


@contextmanager
def _transaction(spark: SparkSession, database: Database) -> Iterator["_Session"]:
    properties = spark._jvm.java.util.Properties()
    for name, value in database.properties.items():
        properties.setProperty(name, value)
    connect = spark._jvm.java.sql.DriverManager.getConnection
    with closing(connect(database.url, properties)) as connection:
        connection.setAutoCommit(False)
        try:
            yield _Session(spark, database, connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise


class _Session:
    """Builds and runs the SQL statements for a load on a single JDBC connection."""

    def __init__(self, spark: SparkSession, database: Database, connection):
        self._spark = spark
        self._database = database
        self._connection = connection
        self._quoted = partial(_quoted, spark, database)

    def run(self, sql: str) -> None:
        with closing(self._connection.createStatement()) as statement:
            statement.executeUpdate(sql)

    def first_row(self, sql: str) -> list[str | None]:
        with closing(self._connection.createStatement()) as statement:
            result = statement.executeQuery(sql)
            result.next()
            return [
                result.getString(i + 1)
                for i in range(result.getMetaData().getColumnCount())
            ]

    def find(self, table: str) -> _Target | None:
        """Look up a table, also trying its uppercase name in case it was created unquoted."""
        for name in map(self._quoted, (table, table.upper())):
            query = f"SELECT * FROM {name} WHERE 1 = 0"
            savepoint = self._connection.setSavepoint()
            try:
                with closing(self._connection.createStatement()) as statement:
                    meta = statement.executeQuery(query).getMetaData()
                    columns = [
                        meta.getColumnName(i + 1) for i in range(meta.getColumnCount())
                    ]
                return _Target(
                    name, {column.lower(): self._quoted(column) for column in columns}
                )
            except Py4JJavaError:
                self._connection.rollback(savepoint)
        return None

    def definition(self, spec: TableSpec, generated: Sequence[str] = ()) -> str:
        string_type = getattr(
            self._spark._jvm, "org.apache.spark.sql.types.DataTypes"
        ).StringType
        jdbc_type = _dialect(self._spark, self._database).getJDBCType(string_type)
        text_type = (
            jdbc_type.get().databaseTypeDefinition()
            if jdbc_type.isDefined()
            else "TEXT"
        )

        def build_column_ddl(name: str, data_type: str) -> Iterator[str]:
            yield self._quoted(name)
            if data_type == "string":
                yield (
                    _STRING_KEY_TYPE
                    if name in (*spec.key, *spec.foreign_keys)
                    else text_type
                )
            else:
                yield _SQL_TYPES.get(data_type, data_type.upper())
            if name in (*spec.key, *spec.required):
                yield "NOT NULL"
            if name in generated:
                yield "GENERATED ALWAYS AS IDENTITY"
            if name in spec.foreign_keys:
                yield f"REFERENCES {self._quoted(spec.foreign_keys[name])}"

        parts = [
            " ".join(build_column_ddl(name, data_type))
            for name, data_type in spec.columns.items()
        ]
        if spec.key:
            parts.append(f"PRIMARY KEY ({', '.join(map(self._quoted, spec.key))})")
        return f"CREATE TABLE {self._quoted(spec.name)} ({', '.join(parts)})"

    def publish(self, load: Load, staging: str) -> None:
        types = dict(load.rows.dtypes)
        if not (target := self.find(load.table)):
            self.run(self.definition(TableSpec(load.table, types, key=tuple(load.key))))
            target = self.find(load.table)
        if missing_cols := [
            name for name in types if name.lower() not in target.columns
        ]:
            raise ValueError(
                f"The table {load.table} has no column {', '.join(missing_cols)}."
            )

        target_cols = {name: target.columns[name.lower()] for name in types}
        source_cols = {name: f"s.{self._quoted(name)}" for name in types}
        # Cast string keys, as some databases cannot compare a staging table's unbounded text type.
        source_cols |= {
            k: f"CAST({source_cols[k]} AS {_STRING_KEY_TYPE})"
            for k in load.key
            if types[k] == "string"
        }
        columns = ", ".join(target_cols.values())
        values = ", ".join(source_cols.values())
        source = f"{self._quoted(staging)} s"
        if load.mode == "merge":
            join_condition = " AND ".join(
                f"t.{target_cols[name]} = {source_cols[name]}" for name in load.key
            )
            assignments = ", ".join(
                f"{target_cols[name]} = {source_cols[name]}" for name in load.update
            )
            if assignments:
                self.run(
                    f"MERGE INTO {target.name} t USING {source} ON {join_condition} "
                    f"WHEN MATCHED THEN UPDATE SET {assignments}"
                )
            source += f" WHERE NOT EXISTS (SELECT 1 FROM {target.name} t WHERE {join_condition})"
        elif load.mode == "replace":
            self.run(f"DELETE FROM {target.name}")
        self.run(f"INSERT INTO {target.name} ({columns}) SELECT {values} FROM {source}")
