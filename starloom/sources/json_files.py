"""Readers for JSON Lines files under a directory tree or a glob pattern.

These readers use Spark's JSON source. A malformed line or a type mismatch fails a ``strict``
reader. Otherwise the row has a non-null ``CORRUPTION`` column, which :func:`split_corrupt_records`
uses to separate it from valid rows. ``starloom.sources.staging`` also converts quoted numbers.

``names`` is a glob pattern for the files to read. With ``*.json.gz``, logs can stay compressed.
"""

import re
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom.sources import schemas
from starloom.sources.delivery import file_stream_reader, file_date
from starloom.sources.filesystem import Folder

# Struct column holding the file path and raw text of a corrupt record.
CORRUPTION = "damage"

JSON_GLOB = "*.json"

_RAW = "_raw_line"

# Source files may number their records in an extra field. Without it, record_no is null.
_SONG_FIELDS = {**schemas.SONG, "record_no": "bigint"}
_EVENT_FIELDS = {
    **{
        schemas.camel_case(name): data_type for name, data_type in schemas.EVENT.items()
    },
    "record_no": "bigint",
}


def read_json(
    spark: SparkSession,
    paths: str | list[str],
    columns: schemas.Columns | None = None,
    *,
    names: str = JSON_GLOB,
) -> DataFrame:
    """Read JSON files recursively in FAILFAST mode.

    Without ``columns``, the schema is inferred in an extra pass.
    """
    reader = spark.read.options(**_recursive_read_options(names), mode="FAILFAST")
    return reader.json(paths, schema=schemas.ddl(columns) if columns else None)


def json_files(spark: SparkSession, path: str, *, names: str = JSON_GLOB) -> DataFrame:
    """List the ``file_path`` and ``file_date`` of each file that :func:`read_json` would read."""
    files = spark.read.options(**_recursive_read_options(names)).load(
        path, format="binaryFile"
    )
    return files.select(
        F.col("path").alias("file_path"), file_date().alias("file_date")
    )


def read_songs(
    spark: SparkSession, paths: str | list[str], *, strict: bool = True
) -> DataFrame:
    """Read song metadata files."""
    if strict:
        return read_json(spark, paths, _SONG_FIELDS)
    return _read_permissive(spark.read, paths, _SONG_FIELDS, JSON_GLOB)


def read_events(
    spark: SparkSession,
    paths: str | list[str],
    *,
    strict: bool = True,
    names: str = JSON_GLOB,
) -> DataFrame:
    """Read activity logs, with each event's ``file_date`` and ``record_no``."""
    if strict:
        return _normalize_event_columns(
            read_json(spark, paths, _EVENT_FIELDS, names=names)
        )
    return _normalize_event_columns(
        _read_permissive(spark.read, paths, _EVENT_FIELDS, names)
    )


def stream_events(
    spark: SparkSession, path: str, *, names: str = JSON_GLOB
) -> DataFrame:
    """Stream activity logs in PERMISSIVE mode, so that a corrupt record cannot stop the query."""
    return _normalize_event_columns(
        _read_permissive(file_stream_reader(spark), path, _EVENT_FIELDS, names)
    )


def split_corrupt_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the valid rows, and the ``file_path``, ``line`` and ``reason`` of the corrupt ones.

    Materialize ``df`` first: Spark detects corruption only in the fields that a query reads.
    """
    corrupt_df = df.filter(F.isnotnull(CORRUPTION)).selectExpr(
        f"{CORRUPTION}.*", "'damaged' AS reason"
    )
    return df.filter(F.isnull(CORRUPTION)).drop(CORRUPTION), corrupt_df


def read_lines(
    spark: SparkSession,
    root: str,
    *,
    folder: str = "",
    names: str = "*.json",
    streaming: bool = False,
) -> DataFrame:
    """Read raw lines and their relative file paths from ``root``, or from a ``folder`` under it."""
    reader = file_stream_reader(spark) if streaming else spark.read
    root_path = urlsplit(Folder(spark, root).location).path
    # The metadata path is a URI, so escape plus signs to avoid decoding them as spaces.
    full_path = F.url_decode(F.regexp_replace("_metadata.file_path", r"\+", "%2B"))
    return (
        reader.options(recursiveFileLookup=True, pathGlobFilter=names)
        .text(f"{root}/{folder}")
        .select(
            F.regexp_replace(full_path, f"^.*?{re.escape(root_path)}/", "").alias(
                "file_path"
            ),
            F.col("value").alias("line"),
        )
    )


def read_ordered_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read lines with :func:`read_lines`, adding a ``record_no`` ordered by file and position."""
    position = F.struct(
        "file_path", "_metadata.file_block_start", F.monotonically_increasing_id()
    )
    return read_lines(spark, root).withColumn("record_no", position)


def _recursive_read_options(names: str) -> dict[str, str]:
    return {"recursiveFileLookup": "true", "pathGlobFilter": names}


def _read_permissive(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    columns: schemas.Columns,
    names: str,
) -> DataFrame:
    reader = reader.options(
        **_recursive_read_options(names), columnNameOfCorruptRecord=_RAW
    )
    df = reader.json(paths, schema=schemas.ddl({**columns, _RAW: "string"}))
    corrupt_record = F.struct(F.col("_metadata.file_path"), F.col(_RAW).alias("line"))
    return df.withColumn(CORRUPTION, F.when(F.isnotnull(_RAW), corrupt_record)).drop(
        _RAW
    )


def _normalize_event_columns(raw_df: DataFrame) -> DataFrame:
    column_mapping = {schemas.camel_case(name): name for name in schemas.EVENT}
    return raw_df.withColumn("file_date", file_date()).withColumnsRenamed(
        column_mapping
    )
