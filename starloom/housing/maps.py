"""Aggregates and samples for the house price map."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.geo import NATIONAL_GRID, with_lat_lon
from starloom.housing.postcodes import (
    COORDINATE_COLUMNS,
    build_district_lookup,
    get_located_entries,
    get_postcode_positions,
)
from starloom.housing.sales import join_sales_by_postcode, get_standard_sales
from starloom.operators.joins import lookup
from starloom.operators.ranking import first_per_key, top_per_key
from starloom.operators.rows import filter_not_null
from starloom.sources.schemas import SALE_ID


def price_change_by_district(
    price_paid: DataFrame, postcode_grid: DataFrame, region_names: DataFrame
) -> DataFrame:
    """Compute the mean price, year-over-year change and sales centroid per district and year."""
    location_columns = ("admin_district_code", *COORDINATE_COLUMNS)
    entries = filter_not_null(
        get_located_entries(postcode_grid), *location_columns
    ).select("postcode", *location_columns)
    postcode_locations = with_lat_lon(
        first_per_key(entries, ["postcode"], location_columns), NATIONAL_GRID
    )
    yearly_stats = (
        join_sales_by_postcode(price_paid, postcode_locations)
        .groupBy("admin_district_code", "year")
        .agg(
            F.count("*").alias("sale_count"),
            F.avg("price").alias("avg_price"),
            F.avg("latitude").alias("latitude"),
            F.avg("longitude").alias("longitude"),
        )
    )
    prior_year_window = (
        Window.partitionBy("admin_district_code").orderBy("year").rangeBetween(-1, -1)
    )
    with_prior_price = yearly_stats.withColumn(
        "earlier_price", F.max("avg_price").over(prior_year_window)
    )
    return lookup(
        with_prior_price, build_district_lookup(region_names), ["admin_district_code"]
    ).selectExpr(
        "admin_district_code AS district_code",
        "year",
        "district",
        "sale_count",
        "avg_price",
        "latitude",
        "longitude",
        "100 * (avg_price - earlier_price) / earlier_price AS change_pct",
    )


def aggregate_prices_by_cell(
    price_paid: DataFrame,
    postcode_grid: DataFrame,
    cell_sizes: Sequence[int] = (1000, 10_000, 100_000),
) -> DataFrame:
    """Compute yearly mean prices per grid cell. Cell sizes must be multiples of the smallest."""
    min_size = min(cell_sizes)
    if any(size % min_size for size in cell_sizes):
        raise ValueError(f"Cell sizes must be multiples of the smallest: {cell_sizes}")
    smallest_cells = (
        join_sales_by_postcode(price_paid, get_postcode_positions(postcode_grid))
        .groupBy(
            "year",
            *(
                F.expr(f"{name} - {name} % {min_size} AS {name}")
                for name in COORDINATE_COLUMNS
            ),
        )
        .agg(F.count("*").alias("sales"), F.sum("price").alias("total"))
    )
    return (
        smallest_cells.withColumn("cell_metres", F.explode(F.lit(list(cell_sizes))))
        .groupBy(
            "cell_metres",
            F.expr("eastings - eastings % cell_metres AS cell_east"),
            F.expr("northings - northings % cell_metres AS cell_north"),
            "year",
        )
        .agg(
            F.sum("sales").alias("sale_count"),
            F.expr("sum(total) / sum(sales) AS avg_price"),
        )
    )


def sample_sales_by_district(
    price_paid: DataFrame, per_district: int = 100, seed: int = 0
) -> DataFrame:
    """Sample sales uniformly per district. ``weight`` is the number of sales a row represents.

    Sampling uses a hash of the seed and sale id, so row order and task retries do not affect it.
    """
    renamed_df = price_paid.withColumnRenamed("postcode", "written_postcode")
    sales = get_standard_sales(renamed_df, "district", "written_postcode")
    sample_order = [F.xxhash64(F.lit(seed), SALE_ID), SALE_ID]
    sampled_sales = top_per_key(
        sales, ["district"], sample_order, per_district, "draw_no"
    )
    district_counts = sales.groupBy("district").count()
    return lookup(
        sampled_sales, district_counts, ["district"], nulls_match=True
    ).selectExpr(
        SALE_ID,
        "district",
        "written_postcode AS postcode",
        "date",
        "price",
        f"count / least(count, {per_district}) AS weight",
    )
