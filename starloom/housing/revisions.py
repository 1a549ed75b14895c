"""Revisions that each monthly release makes to previously published figures."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.housing.sales import (
    DELETED,
    has_known_status,
    is_additional_category,
    get_standard_sales,
    with_price_and_date,
)
from starloom.sources.schemas import SALE_ID

_CHANGE_TYPES = ("entered", "withdrawn", "repriced")


def compute_price_revisions(price_paid: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute each sale month's count and mean price before and after each release.

    Avoids building table snapshots by comparing consecutive versions of each sale (at most one
    per release) and summing the deltas by month. Only release dates are collected to the driver.
    """
    release_dates = sorted(
        day for (day,) in changes.select("release_date").distinct().collect() if day
    )
    sale = F.struct(F.trunc("date", "month").alias("month"), "price")
    is_eligible = (F.col("record_status") != DELETED) & ~is_additional_category()
    version = F.when(is_eligible & F.expr("price > 0 AND date IS NOT NULL"), sale)
    release_versions = (
        with_price_and_date(changes.filter(has_known_status()))
        .groupBy(SALE_ID, "release_date")
        .agg(F.max_by(version, "record_no").alias("new"))
    )
    baseline = get_standard_sales(price_paid).select(SALE_ID, sale.alias("new"))
    history = release_versions.unionByName(
        baseline, allowMissingColumns=True
    ).withColumn(
        "old", F.lag("new").over(Window.partitionBy(SALE_ID).orderBy("release_date"))
    )
    signed_changes = history.selectExpr(
        "release_date",
        "new.month <=> old.month AS stays",
        "new.price != old.price AS differs",
        "stack(2, new, 1, old, -1) AS (sale, sign)",
    ).filter("sale IS NOT NULL")
    deltas = signed_changes.groupBy(
        F.col("sale.month").alias("sale_month"), "release_date"
    ).agg(
        F.expr("sum(sign) AS sales"),
        F.expr("sum(sign * sale.price) AS value"),
        F.expr("count_if(sign > 0 AND NOT stays) AS entered"),
        F.expr("count_if(sign < 0 AND NOT stays) AS withdrawn"),
        F.expr("count_if(sign > 0 AND stays AND differs) AS repriced"),
    )

    def sum_deltas(name: str, comparison: str) -> str:
        """Build SQL to sum a delta field. The baseline has no release date and sorts first."""
        predicate = (
            f"coalesce(gain.release_date, DATE'0001-01-01') {comparison} release_date"
        )
        return f"aggregate(gains, 0L, (sum, gain) -> sum + IF({predicate}, gain.{name}, 0))"

    deltas_by_month = deltas.groupBy("sale_month").agg(
        F.collect_list(F.struct(*deltas.columns)).alias("gains")
    )
    return (
        deltas_by_month.withColumn(
            "release_date", F.explode(F.lit(release_dates).cast("array<date>"))
        )
        .selectExpr(
            "release_date",
            "sale_month",
            f"{sum_deltas('sales', '<')} AS previous_count",
            f"{sum_deltas('sales', '<=')} AS sale_count",
            *(f"{sum_deltas(name, '=')} AS {name}" for name in _CHANGE_TYPES),
            f"try_divide({sum_deltas('value', '<')}, previous_count) AS previous_avg_price",
            f"try_divide({sum_deltas('value', '<=')}, sale_count) AS avg_price",
        )
        .filter("previous_count > 0 OR sale_count > 0")
    )
