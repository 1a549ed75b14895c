"""Exact quantiles computed without loading a whole group into memory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup
from starloom.operators.ordered import ordered_groups
from starloom.workspace import materialize


def exact_quantiles(
    df: DataFrame, key: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each key's ``row_count`` of non-null values and one column per named quantile.

    For n sorted values, quantile p is linearly interpolated at zero-based position p * (n - 1).
    Null keys form their own group. Spark's ``percentile`` gives the same results, but builds each
    group's histogram in a single task; here the histogram stays distributed.
    """
    counts_df = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*key, value_col)
        .agg(F.count("*").alias("_ties"))
    )
    histogram_df = materialize(counts_df, "histogram")
    group_sizes_df = histogram_df.groupBy(*key).agg(F.sum("_ties").alias("row_count"))
    cumulative = ordered_groups(histogram_df, key, [value_col]).with_running_total(
        "_through", F.col("_ties")
    )
    return (
        lookup(cumulative.rows(), group_sizes_df, key, "inner", nulls_match=True)
        .groupBy(*key, "row_count")
        .agg(
            *(
                _quantile(value_col, fraction).alias(name)
                for name, fraction in quantiles.items()
            )
        )
    )


def _quantile(value_col: str, fraction: float) -> Column:
    position = f"({fraction}D * (row_count - 1))"
    lower = f"double(min(`{value_col}`) FILTER (WHERE _through > floor({position})))"
    upper = f"double(min(`{value_col}`) FILTER (WHERE _through > ceil({position})))"
    return F.expr(f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))")
