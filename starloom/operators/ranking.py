"""Select the first, last or top-k rows per key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.text import ColumnOrName
from starloom.operators.rows import filter_not_null

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
_SALTS = 1024


def nulls_last(*names: str) -> list[ColumnOrName]:
    """Build a sort order for :func:`first_per_key` that puts nulls last."""
    return [expr for name in names for expr in (F.isnull(name), name)]


def first_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, sorted ascending by ``order`` with nulls first."""
    return _one_per_key(df, key, order, F.min_by)


def last_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key, sorted ascending by ``order`` with nulls first."""
    return _one_per_key(df, key, order, F.max_by)


def latest_with_ties(df: DataFrame, key: Sequence[str], time_col: str) -> DataFrame:
    """Return the latest rows per key, including ties. Rows with a null key or time are dropped.

    The input is read once, and Spark keeps only each task's latest rows before the shuffle.
    """
    rank = F.rank().over(Window.partitionBy(*key).orderBy(F.desc(time_col)))
    return (
        filter_not_null(df, *key, time_col)
        .withColumn("_rank", rank)
        .filter("_rank = 1")
        .drop("_rank")
    )


def top_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows per key, numbered from 1 in ``rank_col``.

    For small ``k``, Spark limits each task to ``k`` rows per key before the shuffle. Above its
    window group limit threshold, a preliminary ranking over salted keys serves the same purpose.
    """

    def take_top_k(candidates_df: DataFrame, *salt_cols: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*key, *salt_cols).orderBy(*order))
        return candidates_df.withColumn(rank_col, rank).filter(F.col(rank_col) <= k)

    if k > int(df.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        df = take_top_k(df, F.pmod(F.xxhash64(*df.columns), _SALTS))
    return take_top_k(df)


def _one_per_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[ColumnOrName],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Deduplicate by key with an aggregate, which unlike a window reduces rows map-side."""
    value_cols = [name for name in df.columns if name not in key]
    if not value_cols:
        return df.distinct()
    deduped_df = df.groupBy(*key).agg(
        agg_func(F.struct(*value_cols), F.struct(*order)).alias("_row")
    )
    return deduped_df.select(
        *(name if name in key else f"_row.{name}" for name in df.columns)
    )
