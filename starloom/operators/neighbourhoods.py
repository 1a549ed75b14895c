"""Exact sums over each point's neighbours within a spatial radius and a lookback window.

Space and time are partitioned into tiles. Each point is a *query* in its own tile and a *candidate*
neighbour in up to eight tiles within its range. Sparse tiles produce few pairs and use a plain
join. In dense tiles the pair count would grow quadratically, so whole regions are summed at once.
"""

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import BLOCK_PAIR, find_hot_keys, salt_block_pairs, lookup
from starloom.workspace import materialize

POINT_KEY = ("kind", "x", "y", "day")

MAX_SPARSE_POINTS = 1000
BLOCK_POINTS = 250_000

_TILE = ("kind", "tile_x", "tile_y", "period")
_LEAF_PAIRS = 30_000
_SUMS_SCHEMA = (
    "kind string, x bigint, y bigint, day bigint, items bigint, amount double"
)


def neighbourhood_sums(
    points_df: DataFrame,
    radius: int,
    days: int,
    max_sparse_points: int = MAX_SPARSE_POINTS,
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Sum each point's neighbours of the same kind within ``radius``, 1 to ``days`` days earlier.

    ``points_df`` has one row per ``POINT_KEY`` (a string and three integers), with the measures
    ``items`` and ``amount``. Points with no neighbours are omitted from the result.
    """
    points_df = points_df.selectExpr(
        "kind", *(f"bigint({n}) AS {n}" for n in POINT_KEY[1:]), "items", "amount"
    )
    queries_df, candidates_df = _assign_tiles(
        materialize(points_df, "spots"), radius, days
    )
    dense_tiles_df = find_hot_keys(
        candidates_df, _TILE, max_sparse_points, block_points
    )

    left, right = (
        lookup(df, dense_tiles_df, _TILE, "anti") for df in (queries_df, candidates_df)
    )
    sparse_sums_df = _sum_by_point(
        left.join(
            right.withColumnsRenamed({"x": "x0", "y": "y0", "day": "day0"}), list(_TILE)
        )
        .where(f"day - day0 BETWEEN 1 AND {days}")
        .where(f"(x - x0) * (x - x0) + (y - y0) * (y - y0) <= {radius**2}")
    )
    if dense_tiles_df.isEmpty():
        return sparse_sums_df

    # Re-alias the columns to avoid ambiguous references, as both sides share the same lineage.
    left, right = (
        df.toDF(*df.columns).groupBy(*_TILE, *BLOCK_PAIR)
        for df in salt_block_pairs(
            queries_df, candidates_df, dense_tiles_df, _TILE, "inner"
        )
    )
    partial_sums_df = left.cogroup(right).applyInPandas(
        _make_tile_aggregator(radius, days), _SUMS_SCHEMA
    )
    return sparse_sums_df.unionByName(_sum_by_point(partial_sums_df.where("items > 0")))


def _assign_tiles(
    points_df: DataFrame, radius: int, days: int
) -> tuple[DataFrame, DataFrame]:
    axes = {
        "tile_x": ("x", 2 * radius, -radius, radius),
        "tile_y": ("y", 2 * radius, -radius, radius),
        "period": ("day", days, 0, days),
    }
    query_exprs = (
        f"floor({name} / {size}) AS {tile}" for tile, (name, size, _, _) in axes.items()
    )
    candidate_exprs = (
        f"explode(sequence(floor(({name} + {low}) / {size}), floor(({name} + {high}) / {size})))"
        f" AS {tile}"
        for tile, (name, size, low, high) in axes.items()
    )
    return points_df.selectExpr(*POINT_KEY, *query_exprs), points_df.selectExpr(
        "*", *candidate_exprs
    )


def _sum_by_point(df: DataFrame) -> DataFrame:
    return df.groupBy(*POINT_KEY).agg(
        F.sum("items").alias("items"), F.sum("amount").alias("amount")
    )


def _make_tile_aggregator(
    radius: int, days: int
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """Build the dense-tile aggregator as a closure, so that executors do not need this package.

    Query points are split recursively, as in a k-d tree. Candidates within range of a node's whole
    bounding box are added to its daily sums, and those entirely out of range are pruned. Only the
    boundary candidates are passed down, and are compared pairwise once few enough pairs remain.
    """

    def aggregate_tile(
        queries_pdf: pd.DataFrame, candidates_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        pdfs = (queries_pdf, candidates_pdf)
        query_xy, candidate_xy = (pdf[["x", "y"]].to_numpy(float).T for pdf in pdfs)
        # Days are offsets from the start of the period preceding the tile's period.
        query_day, candidate_day = (
            (pdf["day"] - (pdf["period"] - 1) * days).to_numpy(int) for pdf in pdfs
        )
        values = candidates_pdf[["items", "amount"]].to_numpy(float).T
        sums = np.zeros((2, len(queries_pdf)))

        def visit_node(
            query_idx: np.ndarray, candidate_idx: np.ndarray, daily_sums: np.ndarray
        ) -> None:
            node_xy = query_xy[:, query_idx]
            nearby_xy = candidate_xy[:, candidate_idx]
            lower_gap = node_xy.min(1, keepdims=True) - nearby_xy
            upper_gap = nearby_xy - node_xy.max(1, keepdims=True)
            covers_box = (np.minimum(lower_gap, upper_gap) ** 2).sum(0) <= radius**2
            intersects_box = (np.maximum(lower_gap, upper_gap).clip(0) ** 2).sum(
                0
            ) <= radius**2
            covering_idx = candidate_idx[covers_box]
            candidate_idx = candidate_idx[intersects_box & ~covers_box]
            daily_sums = daily_sums + [
                np.bincount(candidate_day[covering_idx], v[covering_idx], 2 * days)
                for v in values
            ]

            if len(query_idx) * len(candidate_idx) > _LEAF_PAIRS:
                for child_idx in np.array_split(
                    query_idx[node_xy[np.ptp(node_xy, axis=1).argmax()].argsort()], 2
                ):
                    visit_node(child_idx, candidate_idx, daily_sums)
                return
            dx, dy = node_xy[:, None, :] - candidate_xy[:, candidate_idx, None]
            day_diff = query_day[query_idx] - candidate_day[candidate_idx, None]
            in_range = (
                (dx * dx + dy * dy <= radius**2) & (day_diff >= 1) & (day_diff <= days)
            )
            prefix_sums = daily_sums.cumsum(1) - daily_sums
            window_sums = (
                prefix_sums[:, query_day[query_idx]]
                - prefix_sums[:, query_day[query_idx] - days]
            )
            sums[:, query_idx] = window_sums + values[:, candidate_idx] @ in_range

        if len(queries_pdf):
            visit_node(
                np.arange(len(queries_pdf)),
                np.arange(len(candidates_pdf)),
                np.zeros((2, 2 * days)),
            )
        return queries_pdf[list(POINT_KEY)].assign(
            items=sums[0].astype("int64"), amount=sums[1]
        )

    return aggregate_tile
