"""Distributed prefix sums over groups of any size. Rows must already be evenly bucketed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the sum of ``value`` over a group's preceding rows, ordered by ``bucket``, ``order_by``.

    Rows are sorted only within each bucket; only per-bucket totals are shared across buckets.
    """
    bucket_keys = [*group_by, "bucket"]
    bucket_totals = df.groupBy(*bucket_keys).agg(F.sum(value).alias("total"))
    bucket_offset = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("bucket")
    ) - F.col("total")
    running_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Force a sort-merge join: Spark estimates the size of exploded rows from their input row count
    # and would otherwise broadcast them.
    joined = df.hint("merge").join(
        bucket_totals.select(*bucket_keys, bucket_offset.alias("base")), bucket_keys
    )
    return joined.withColumn(
        output_col, F.col("base") + F.sum(value).over(running_window) - value
    ).drop("base")
