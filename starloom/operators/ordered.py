"""Lag values, running totals and row numbers over groups of any size.

A window function sends a whole group to one task. To avoid that skew, sampled boundary rows
range-partition the table into chunks of similar size, so a large group spans many chunks. Windows
run within a chunk, and only one row or total per boundary is carried over to the next.

Sampling is hash-based, so chunks are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.operators.joins import lookup

CHUNK_ROWS = 20_000

# Boundaries are sent to every task, so their count is capped. Past the cap, chunks grow instead.
_SEARCH_STEPS = 16
_MAX_BOUNDARIES = 2**_SEARCH_STEPS - 1


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``. Create with :func:`ordered_groups`."""

    pieces: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    def with_previous(self, **columns: str) -> OrderedGroups:
        """Add lag columns from the group's previous row, given as ``output_name=source_column``."""
        lag_cols = {
            name: F.lag(source).over(self._window()) for name, source in columns.items()
        }
        return replace(self, pieces=self.pieces.withColumns(lag_cols))

    def with_running_total(self, name: str, value: Column) -> OrderedGroups:
        """Add each group's cumulative sum of the non-null ``value``, including the current row."""
        chunks_df = self.pieces.withColumn(
            "_value", F.when(~F.col("_guest"), value).otherwise(0)
        )
        carry_window = Window.partitionBy(*self.key).orderBy("_piece")
        # One row per boundary, which limits the size of the window and the broadcast.
        carry_df = (
            chunks_df.filter("_crosses")
            .groupBy(*self.key, "_piece")
            .agg(F.sum("_value").alias("_total"))
            .withColumn("_carried", F.sum("_total").over(carry_window))
            .select(*self.key, (F.col("_piece") + 1).alias("_piece"), "_carried")
        )
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        totals_df = lookup(
            chunks_df.withColumn(name, F.sum("_value").over(running_window)),
            F.broadcast(carry_df),
            [*self.key, "_piece"],
            nulls_match=True,
        ).withColumn(name, F.col(name) + F.coalesce("_carried", F.lit(0)))
        return replace(self, pieces=totals_df.drop("_value", "_carried"))

    def with_row_number(self, name: str) -> OrderedGroups:
        """Number each group's rows from 1, without gaps."""
        return self.with_running_total(name, F.lit(1))

    def rows(self) -> DataFrame:
        """Return the input rows with the added columns."""
        return self.pieces.filter("NOT _guest").drop("_piece", "_guest", "_crosses")

    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self.key, "_piece").orderBy(*self.order)


def ordered_groups(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
) -> OrderedGroups:
    """Split ``df`` into chunks for window operations. An empty ``key`` treats it as one group.

    The sort is ascending with nulls first. ``order`` should be unique within each group.
    """
    keyed_df = df.withColumn("_place", F.struct(*key, *order))
    boundaries_df = (
        keyed_df.select("_place", F.xxhash64("_place").alias("_draw"))
        .filter(F.pmod("_draw", chunk_rows) == 0)
        .distinct()
        .orderBy("_draw", "_place")
        .limit(_MAX_BOUNDARIES)
        .agg(F.sort_array(F.collect_list("_place")))
    )

    # Count the boundaries before each row by binary search, unrolled so it stays in codegen.
    keyed_df = keyed_df.withColumns(
        {"_cuts": boundaries_df.scalar(), "_before": F.lit(0)}
    )
    for power in reversed(range(_SEARCH_STEPS)):
        past_boundary = f"get(_cuts, _before + {2**power - 1}) < _place"
        keyed_df = keyed_df.withColumn(
            "_before", F.expr(f"_before + IF({past_boundary}, {2**power}, 0)")
        )

    # A boundary row ends its chunk and is copied to the start of the next as an overlap row
    # (_guest). Only rows in the boundary row's group count towards the carried-over total.
    carries_over = " AND ".join(
        ["true", *(f"_cut.`{name}` <=> `{name}`" for name in key)]
    )
    primary = (
        f"named_struct('_piece', _before, '_guest', false, '_crosses', {carries_over})"
    )
    overlap = "named_struct('_piece', _before + 1, '_guest', true, '_crosses', false)"
    chunks_df = keyed_df.withColumn("_cut", F.expr("get(_cuts, _before)")).select(
        *df.columns,
        F.expr(
            f"inline(IF(_cut = _place, array({primary}, {overlap}), array({primary})))"
        ),
    )
    return OrderedGroups(chunks_df, key, order)
