"""Read and write UTF-8 CSV files, preserving values exactly. Quotes are escaped by doubling.

LF and CRLF line endings may be mixed. Blank lines are skipped, and empty fields are read as null.

By default each line is a record, so Spark can split a file of any size across tasks. Set
``line_breaks`` if quoted values may span lines; each file is then read by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.text import column_name, null_if_empty, to_integer
from starloom.sources import schemas
from starloom.sources.delivery import file_stream_reader, file_date, record_number

# Header of the data dictionary column that holds the field names.
DICTIONARY_HEADING = "Data item"
MAX_DICTIONARY_ROWS = 10_000

# Column holding the raw text of a record that has too few or too many fields.
CORRUPT_RECORD = "damaged_record"

RECURSIVE_CSV_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}

_RAW = "_raw_record"
_QUOTED_FIELD = r'(?<![^,])"(?:[^"]++|"")*+"'


def read_records(
    spark: SparkSession,
    paths: str | list[str],
    names: Sequence[str],
    *,
    optional: Sequence[str] = (),
    header: bool = False,
    line_breaks: bool = False,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read fields as strings, named by position, with a ``CORRUPT_RECORD`` column for quarantine.

    ``optional`` fields may follow the required ones. ``header`` skips the header row of each file.
    """
    fields = [*names, *optional]
    # Spark only exposes a record's raw text on a schema mismatch. A dummy column forces one for
    # every record, as multiline reads need the raw text to distinguish line endings from data.
    dummy_columns = ["_spare"] if line_breaks else []
    reader = (file_stream_reader(spark) if streaming else spark.read).options(
        escape='"',
        header=header,
        columnPruning=False,
        columnNameOfCorruptRecord=_RAW,
        **options,
    )
    if line_breaks:
        reader = reader.options(multiLine=True, lineSep="\n")
    df = reader.csv(
        paths, schema=schemas.ddl(schemas.text_columns([*fields, *dummy_columns, _RAW]))
    )

    raw = F.col(_RAW)
    field_count = F.size(F.split(F.regexp_replace(raw, _QUOTED_FIELD, ""), ","))
    corrupt_record = F.when(~field_count.between(len(names), len(fields)), raw)
    if line_breaks:
        corrupt_record = F.when(
            raw.isNull(), F.to_csv(F.struct(*fields, *dummy_columns))
        ).otherwise(corrupt_record)
        df = df.filter(raw.isNull() | raw.rlike(r"[^\x00-\x20]")).withColumns(
            {name: _strip_trailing_cr(name) for name in fields[len(names) - 1 :]}
        )
    return df.withColumn(CORRUPT_RECORD, corrupt_record).drop(*dummy_columns, _RAW)


def read_csv(
    spark: SparkSession,
    paths: str | list[str],
    names: Sequence[str],
    *,
    line_breaks: bool = False,
) -> DataFrame:
    """Read headerless files as strings. A record with the wrong number of fields fails the job."""
    return _fail_on_corrupt_records(
        read_records(spark, paths, list(names), line_breaks=line_breaks)
    )


def write_csv(
    df: DataFrame,
    path: str,
    *,
    partition_by: Sequence[str] = (),
    header: bool = False,
    quote_all: bool = False,
) -> None:
    """Write CSV part files into a folder that must not exist yet."""
    df.write.partitionBy(*partition_by).csv(
        path,
        header=header,
        quoteAll=quote_all,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(
    spark: SparkSession, path: str, columns: schemas.Columns, *, header: bool = False
) -> DataFrame:
    """Read all partitions written by :func:`write_csv`, using the given schema."""
    reader = spark.read.options(escape='"', header=header, multiLine=True, lineSep="\n")
    return reader.csv(path, schema=schemas.ddl(columns), mode="FAILFAST").select(
        *columns
    )


def read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Read a single tab-separated data dictionary as ``(column_no, data_item)`` rows."""
    reader = spark.read.options(
        escape='"', multiLine=True, lineSep="\n", nullValue="\r"
    )
    entries = reader.csv(path, sep="\t", header=True).dropna("all")
    label_columns = [
        name for name in entries.columns if name.strip() == DICTIONARY_HEADING
    ]
    if not label_columns:
        raise ValueError(f"{path} has no column headed {DICTIONARY_HEADING!r}.")
    # A single task reads the file, so the generated IDs are consecutive and in file order.
    column_no = F.monotonically_increasing_id() + 1
    label = F.regexp_replace(entries[label_columns[0]], r"\r\z", "")
    return entries.select(column_no.alias("column_no"), label.alias("data_item"))


def read_price_paid(
    spark: SparkSession, path: str, dictionary_path: str, *, line_breaks: bool = False
) -> DataFrame:
    """Read headerless sales files as strings, with column names from their data dictionary."""
    labels = read_dictionary(spark, dictionary_path).select(column_name("data_item"))
    names = [name for (name,) in labels.take(MAX_DICTIONARY_ROWS + 1)]
    if len(names) > MAX_DICTIONARY_ROWS:
        raise ValueError(f"{dictionary_path} is too long for a data dictionary.")
    return read_csv(spark, path, names, line_breaks=line_breaks)


def read_postcode_grid(
    spark: SparkSession, path: str, *, line_breaks: bool = False
) -> DataFrame:
    """Read the headerless postcode list as strings."""
    return read_csv(spark, path, list(schemas.POSTCODE_GRID), line_breaks=line_breaks)


def read_region_names(spark: SparkSession, path: str) -> DataFrame:
    """Read a single small ``name,code`` file and add a monotonically increasing ``line_no``."""
    regions = read_csv(spark, path, list(schemas.REGION_NAME), line_breaks=True)
    return regions.withColumn("line_no", F.monotonically_increasing_id())


def read_event_export(
    spark: SparkSession,
    path: str,
    *,
    line_breaks: bool = False,
    streaming: bool = False,
) -> DataFrame:
    """Read daily event files with headers as strings, adding ``file_date`` and ``record_no``."""
    column_mapping = {schemas.camel_case(name): name for name in schemas.EXPORTED_EVENT}
    events = _read_dated(
        spark,
        path,
        list(column_mapping),
        streaming,
        header=True,
        line_breaks=line_breaks,
    )
    return events.withColumnsRenamed(column_mapping)


def read_releases(
    spark: SparkSession,
    path: str,
    *,
    line_breaks: bool = False,
    streaming: bool = False,
) -> DataFrame:
    """Read monthly sales change files as strings, adding ``release_date`` and ``record_no``."""
    changes = _read_dated(
        spark, path, list(schemas.PRICE_PAID), streaming, line_breaks=line_breaks
    )
    return changes.withColumnRenamed("file_date", "release_date")


def _read_dated(
    spark: SparkSession, path: str, names: list[str], streaming: bool, **options: bool
) -> DataFrame:
    """Read dated CSV files, which may supply ``record_no`` as an optional trailing field."""
    records = read_records(
        spark,
        path,
        names,
        optional=["record_no"],
        streaming=streaming,
        **options,
        **RECURSIVE_CSV_OPTIONS,
    )
    metadata_columns = {"file_date": file_date(), "record_no": to_integer("record_no")}
    df = _fail_on_corrupt_records(records.withColumns(metadata_columns))
    return df if streaming else df.withColumn("record_no", record_number())


def _strip_trailing_cr(name: str) -> Column:
    """Strip the CR left on an unquoted last field when CRLF records are split on LF."""
    has_line_ending_cr = F.col(name).endswith("\r") & ~F.col(_RAW).rlike(
        r'\r"(,[^,"]*)?\s*\z'
    )
    stripped = null_if_empty(F.left(name, F.length(name) - 1))
    return F.when(has_line_ending_cr, stripped).otherwise(F.col(name))


def _fail_on_corrupt_records(df: DataFrame) -> DataFrame:
    """Fail the job when a corrupt record is read.

    Filters are not pushed down past the generator, so they cannot drop a corrupt record before it
    is detected.
    """
    error_message = (
        "Wrong number of CSV fields (if values hold line breaks, set line_breaks): "
    )
    error_expr = F.raise_error(F.concat(F.lit(error_message), CORRUPT_RECORD))
    fields = F.array(F.struct(*(name for name in df.columns if name != CORRUPT_RECORD)))
    return df.select(
        F.inline(F.when(F.isnull(CORRUPT_RECORD), fields).otherwise(error_expr))
    )
