"""Shared helpers for corpus operators: document keys, word splitting and scratch tables.

Unless an operator documents otherwise:

- Null text is treated as empty. Texts are processed in full, regardless of length.
- A null ``doc_id`` sorts last. Rows with the same id but different text are distinct documents,
  ordered by a hash of the text. A null source or site forms its own group.
- Each input row produces one output row, and empty input produces empty output.
- Extra columns may have any name and never affect the result. An operator that passes them through
  overwrites any whose name matches one of its output columns.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.workspace import scratch_folder, tidy_scratch

# Composite key that identifies and orders documents. Neither column is ever null.
DOC_KEY = ["place", "row_hash"]
DOC_KEY_DDL = "place bigint, row_hash bigint"

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_SORT_KEY = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def with_doc_key(docs: DataFrame, **column_map: str) -> DataFrame:
    """Add the ``DOC_KEY`` columns and rename the input columns to known internal names.

    ``doc_id`` and ``text`` keep their names, and each keyword maps an alias to another input column
    the operator reads. Columns also pass through under positional aliases for :func:`with_results`.
    """
    column_names = [name.lower() for name in docs.columns]

    def resolve_col(name: str) -> Column:
        if name.lower() not in column_names:
            raise ValueError(f"The documents have no column {name!r}.")
        return F.col(_positional_alias(column_names.index(name.lower())))

    doc_id = resolve_col("doc_id").cast("bigint")
    value_cols = {
        alias: resolve_col(name).cast("string")
        for alias, name in {"text": "text", **column_map}.items()
    }
    key_cols = {
        "place": F.coalesce(doc_id, F.lit(_MAX_SORT_KEY)),
        "row_hash": F.xxhash64(
            doc_id.isNull(), value_cols["text"].isNull(), *value_cols.values()
        ),
    }
    aliased_df = docs.toDF(*map(_positional_alias, range(len(column_names))))
    return aliased_df.withColumns({**key_cols, "doc_id": doc_id, **value_cols}).drop(
        resolve_col("text")
    )


def with_results(rows: DataFrame, docs: DataFrame, /, **results: Column) -> DataFrame:
    """Restore the original columns of ``docs`` and append the ``results`` columns.

    ``rows`` is derived from :func:`with_doc_key`. A result column replaces an input column of the
    same name in its original position.
    """
    pending_cols = {"text": F.col("text"), **results}
    replaced_names, columns = set(pending_cols), []
    for position, name in enumerate(docs.columns):
        if name.lower() not in replaced_names:
            columns.append(F.col(_positional_alias(position)).alias(name))
        elif name.lower() in pending_cols:
            columns.append(pending_cols.pop(name.lower()).alias(name.lower()))
    return rows.select(
        *columns, *(value.alias(name) for name, value in pending_cols.items())
    )


def deduplicate_by_doc_key(rows: DataFrame) -> DataFrame:
    """Keep one row per ``DOC_KEY``. Each task deduplicates locally before the shuffle."""
    tiebreaker = F.struct(*(name for name in rows.columns if name != "text")).cast(
        "string"
    )
    row_number = F.row_number().over(Window.partitionBy(*DOC_KEY).orderBy(tiebreaker))
    return rows.withColumn("_number", row_number).filter("_number = 1").drop("_number")


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.size(split_words(text)).cast("bigint")


def normalize_whitespace(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, rf"{WHITESPACE_PATTERN}+", " "))


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    The optimizer would otherwise inline the column into array lambdas and evaluate it per element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in shared scratch storage so that no executor has to hold the data."""
    return _materialize(rows, scratch_folder(rows.sparkSession, label))


@contextmanager
def storing_only(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function to materialize the block's result. Delete its other scratch tables on exit."""
    path = scratch_folder(spark, label)
    with tidy_scratch():
        yield lambda rows: _materialize(rows, path)


def _materialize(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` to Parquet and read them back.

    The write's shuffle files are never reused, so they are deleted immediately to free disk space.
    """
    spark = rows.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def _positional_alias(position: int) -> str:
    return f"_given_{position}"
