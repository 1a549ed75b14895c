"""Entry points that build the housing tables and reports from the datasets in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.functions.geo import NATIONAL_GRID, Grid
from starloom.housing import (
    comparables,
    maps,
    postcodes,
    repeat_sales,
    reports,
    revisions,
    segments,
    star,
    valuation,
)
from starloom.housing.sales import get_standard_sales
from starloom.sources.datasets import read_dataset


def _read_price_paid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "price_paid")


def _read_postcode_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "postcode_grid")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from added records that have an identifier and a postcode."""
    return star.build_sale_facts(star.clean_sales(_read_price_paid(spark, data_dir)))


def filter_standard_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated market-value sales with a valid price and date, as used in reports."""
    return get_standard_sales(
        _read_price_paid(spark, data_dir), "postcode", "property_type", "district"
    )


def dim_postcode(
    spark: SparkSession, data_dir: str, *, grid: Grid = NATIONAL_GRID
) -> DataFrame:
    """Build the postcode dimension. The default grid gives accurate coordinates for mapping."""
    region_names = read_dataset(spark, data_dir, "region_names")
    return postcodes.build_postcode_dimension(
        _read_postcode_grid(spark, data_dir), region_names, grid
    )


def dim_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the property dimension: one row per address with type, new-build flag and tenure."""
    return star.build_property_dimension(
        star.clean_sales(_read_price_paid(spark, data_dir))
    )


def dim_sale_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sale date dimension."""
    return star.build_date_dimension(
        star.clean_sales(_read_price_paid(spark, data_dir))
    )


def geocode_national_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latitude and longitude of each entry in the postcode grid."""
    return postcodes.geocode(_read_postcode_grid(spark, data_dir))


def price_change_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each district's annual mean price, year-over-year change and map coordinates."""
    region_names = read_dataset(spark, data_dir, "region_names")
    return maps.price_change_by_district(
        _read_price_paid(spark, data_dir),
        _read_postcode_grid(spark, data_dir),
        region_names,
    )


def price_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices by year and grid cell at 1, 10 and 100 km resolution."""
    return maps.aggregate_prices_by_cell(
        _read_price_paid(spark, data_dir), _read_postcode_grid(spark, data_dir)
    )


def map_sale_sample(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Randomly sample 100 sales per district for plotting, with sampling weights."""
    return maps.sample_sales_by_district(_read_price_paid(spark, data_dir), seed=seed)


def annual_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual sales by country, district and property type, with subtotals."""
    return reports.build_annual_report(
        _read_price_paid(spark, data_dir), _read_postcode_grid(spark, data_dir)
    )


def district_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact median and quartile prices per district and year."""
    return reports.compute_district_quartiles(_read_price_paid(spark, data_dir))


def approx_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price percentiles per year and property type."""
    return reports.estimate_price_percentiles(_read_price_paid(spark, data_dir))


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gap-filled monthly prices per county, with a 12-month rolling average."""
    return reports.compute_monthly_trend(_read_price_paid(spark, data_dir))


def new_build_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare new-build and established prices by property type, county and year."""
    return reports.compute_new_build_premium(_read_price_paid(spark, data_dir))


def dearest_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most expensive sales per district and year."""
    return reports.get_top_sales_by_price(_read_price_paid(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices far enough from their local median to be likely data entry errors."""
    return reports.find_price_outliers(_read_price_paid(spark, data_dir))


def nearby_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sale with sales of the same type within 500 metres in the preceding year."""
    return comparables.compute_comparable_prices(
        _read_price_paid(spark, data_dir), _read_postcode_grid(spark, data_dir)
    )


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each resale with the property's previous sale, adding holding period and growth."""
    return repeat_sales.build_sale_pairs(_read_price_paid(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each county's annual repeat-sales index, which controls for property mix."""
    return repeat_sales.compute_price_index(_read_price_paid(spark, data_dir))


def sale_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict prices for holdout sales using a model trained on the remaining sales."""
    return valuation.predict_holdout_prices(_read_price_paid(spark, data_dir))


def district_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster districts into five market segments for colouring the map."""
    return segments.cluster_districts(_read_price_paid(spark, data_dir))


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how each monthly release revises each month's sale count and mean price."""
    changes = read_dataset(spark, data_dir, "price_paid_monthly")
    return revisions.compute_price_revisions(_read_price_paid(spark, data_dir), changes)
