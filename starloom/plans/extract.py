"""The listens extract, which a producer publishes and a downstream consumer loads into tables.

An extract is a fully quoted CSV with the source's header. Sorting by file name and then position
in the file gives the listens' arrival order. Each write goes to a new directory and is committed
by a small version file, so a rerun replaces the extract and an interrupted write cannot corrupt
it::

    <location>/<edition>/part-*.csv
    <location>/editions/0000000002.txt
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import from_text, concat_reasons
from starloom.music.plays import ARRIVAL_ORDER
from starloom.operators.rows import filter_not_null
from starloom.sources import csv_files, schemas
from starloom.sources.csv_files import CORRUPT_RECORD
from starloom.sources.filesystem import Folder
from starloom.tables.loads import append_new_rows, cast_columns
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import materialize, tidy_scratch

# Extract columns in file order, mapped to their types in the target tables.
LISTEN = {
    "artist": "string",
    "first_name": "string",
    "gender": "string",
    "item_in_session": "int",
    "last_name": "string",
    "length": "float",
    "level": "string",
    "location": "string",
    "session_id": "bigint",
    "song": "string",
    "user_id": "bigint",
}
EXTRACT = schemas.text_columns(LISTEN)

REJECTED_RECORDS = TableSpec(
    "rejected_extract_records",
    {"table_name": "string", "reason": "string", **EXTRACT, CORRUPT_RECORD: "string"},
)

_HEADER = [schemas.camel_case(name) for name in EXTRACT]
_VERSION_FILE = "editions/{:010d}.txt"
_ORDER = {"load_no": "bigint", "file_path": "string", "record_no": "bigint"}


def write_extract(listens: DataFrame, location: str) -> DataFrame:
    """Publish listens as the extract in ``location``, and return them as written."""
    folder = Folder(listens.sparkSession, location)
    version_dir = f"edition-{uuid.uuid4().hex}"
    path = f"{folder.location}/{version_dir}"
    sorted_df = listens.orderBy(*ARRIVAL_ORDER).select(*EXTRACT).toDF(*_HEADER)
    csv_files.write_csv(sorted_df, path, header=True, quote_all=True)
    folder.create_text(
        _VERSION_FILE.format(folder.last_number(_VERSION_FILE) + 1), version_dir
    )
    columns = schemas.text_columns(_HEADER)
    written_df = csv_files.read_written_csv(
        listens.sparkSession, path, columns, header=True
    )
    return written_df.toDF(*EXTRACT)


def read_extract(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest extract, or an external CSV file or directory, and add ordering columns."""
    folder = Folder(spark, location)
    if latest_version := folder.last_number(_VERSION_FILE):
        location = (
            f"{location}/{folder.read_text(_VERSION_FILE.format(latest_version))}"
        )
    df = csv_files.read_records(spark, location, _HEADER, header=True, line_breaks=True)
    # Each file is read by a single task, so the IDs increase monotonically within a file.
    order_cols = {
        "file_path": F.col("_metadata.file_path"),
        "record_no": F.monotonically_increasing_id(),
    }
    return df.withColumns(order_cols).withColumnsRenamed(
        dict(zip(_HEADER, EXTRACT, strict=True))
    )


@tidy_scratch()
def load_extract(
    warehouse: Warehouse,
    *,
    extract_path: str,
    table: str,
    columns: Sequence[str],
    key: Sequence[str],
) -> DataFrame:
    """Upsert selected extract columns into a keyed table, creating it if it does not exist.

    The last record per key is kept, and later loads take precedence. Records with a missing or
    invalid key or numeric value, or the wrong field count, go to ``rejected_extract_records``.
    """
    if not key or not set(key) <= set(columns) <= set(LISTEN):
        raise ValueError(
            f"Choose columns from {', '.join(LISTEN)}, and a key from those."
        )
    schema = {name: LISTEN[name] for name in columns} | _ORDER
    spec = TableSpec(
        table, schema, key=tuple(key), latest_by=tuple(_ORDER), sort_by=tuple(key)
    )
    warehouse.create(spec, REJECTED_RECORDS)
    target = warehouse.table(spec)

    required_cols = [
        name for name in columns if name in key or LISTEN[name] != "string"
    ]
    reasons = concat_reasons(
        {
            f"bad_{name}": from_text(name, LISTEN[name]).isNull()
            for name in required_cols
        }
    )
    audit_cols = {
        "table_name": F.lit(table),
        "load_no": F.lit(target.version().number),
        "reason": F.when(F.isnull(CORRUPT_RECORD), reasons).otherwise(
            "wrong_number_of_fields"
        ),
    }
    extract_df = materialize(
        read_extract(warehouse.spark, extract_path).withColumns(audit_cols), "extract"
    )
    target.upsert(cast_columns(extract_df.filter("reason IS NULL"), schema))
    rejected_df = REJECTED_RECORDS.conform(
        filter_not_null(extract_df, "reason")
    ).distinct()
    append_new_rows(warehouse.table(REJECTED_RECORDS), rejected_df)
    return target.read().select(*columns)
