"""Filter, repeat and union rows."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMBERS_PER_ARRAY = 10_000


def repeat_rows(df: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times (at least once), numbered from 1 in ``index_col``.

    Indices are exploded in two stages to keep array sizes bounded for large counts.
    """
    step = _NUMBERS_PER_ARRAY
    range_end = f"least(_from + {step - 1}, {count_col})"
    return (
        df.selectExpr("*", f"explode(sequence(1L, {count_col}, {step}L)) AS _from")
        .selectExpr("*", f"explode(sequence(_from, {range_end})) AS {index_col}")
        .drop("_from")
    )


def sorted_distinct(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of an integer column, globally sorted ascending.

    Nearby values are packed into one row as two-byte offsets for the shuffle. Each packed row
    covers a fixed range, so it stays small regardless of the number of duplicates.
    """
    offset = F.pmod(column, _NUMBERS_PER_ARRAY)
    ranges = filter_not_null(df, column).groupBy(
        (F.col(column) - offset).alias("_from")
    )
    packed_df = ranges.agg(
        F.sort_array(F.collect_set(offset.cast("smallint"))).alias("_offsets")
    )
    unpacked_df = packed_df.orderBy("_from").select(
        "_from", F.explode("_offsets").alias("_offset")
    )
    return unpacked_df.select((F.col("_from") + F.col("_offset")).alias(column))


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, allows predicate pushdown."""
    return df.filter(
        " AND ".join(f"`{name}` IS NOT NULL" for name in columns) or "true"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column ``label_col`` with each row's source name."""
    return union_all(
        [df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()]
    )
