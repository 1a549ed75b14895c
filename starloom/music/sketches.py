"""Approximate aggregations using compact sketches that can be stored and merged."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import utc_date
from starloom.music.plays import SONG_KEY, filter_plays
from starloom.tables.spec import TableSpec

# A HyperLogLog sketch of 2^14 registers takes 16 KiB at most and has a standard error of 0.8%.
_LOG_REGISTERS = 14

# The error of a frequent-items sketch tracking n items is below _ERROR_FACTOR * input rows / n.
_ERROR_FACTOR = 3.5
_SKETCH_GROUPS = 64

ARTIST_MONTHS = TableSpec(
    "artist_month_listeners",
    {"artist": "string", "month_start": "date", "plays": "bigint", "sketch": "binary"},
    key=("artist", "month_start"),
    partition_by=("month_start",),
)


def artist_month_summaries(events: DataFrame) -> DataFrame:
    """Compute the play count and a HyperLogLog sketch of listeners per artist and month."""
    return (
        filter_plays(events, "user_id", "ts", "artist")
        .groupBy("artist", F.trunc(utc_date("ts"), "month").alias("month_start"))
        .agg(
            F.count("*").alias("plays"),
            F.hll_sketch_agg("user_id", _LOG_REGISTERS).alias("sketch"),
        )
    )


def artist_listeners(summaries: DataFrame) -> DataFrame:
    """Estimate distinct listeners per artist and month. A null month marks the all-time total."""
    overall = summaries.groupBy("artist").agg(
        F.sum("plays").alias("plays"), F.hll_union_agg("sketch").alias("sketch")
    )
    return summaries.unionByName(overall, allowMissingColumns=True).selectExpr(
        "artist",
        "month_start",
        "plays",
        "least(hll_sketch_estimate(sketch), plays) AS listeners",
    )


def heavy_hitter_songs(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every song with at least ``min_share`` of all plays, and none below half that share.

    Builds a frequent-items sketch per task in a single pass, so only sketches are shuffled. The
    error of each estimate is less than ``min_share / 4`` times the total play count.
    """
    max_items_tracked = math.ceil(4 * _ERROR_FACTOR / min_share)
    sketches = (
        filter_plays(events, *SONG_KEY)
        .select(
            F.to_json(F.array(*SONG_KEY)).alias("names"),
            F.pmod(F.spark_partition_id(), _SKETCH_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(names, {max_items_tracked}) AS sketch"),
            F.count("*").alias("plays"),
        )
        # Without a grouping key, empty tasks would emit empty sketches that Spark cannot serialize.
        .groupBy(F.lit(True))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("plays").alias("total_plays"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})"
    return (
        sketches.selectExpr(f"inline({top_k_expr})", "total_plays")
        .filter(f"count >= {0.75 * min_share}D * total_plays")
        .withColumn("names", F.from_json("item", "array<string>"))
        .selectExpr(
            "names[0] AS artist",
            "names[1] AS song",
            "count AS estimated_plays",
            "total_plays",
        )
    )
