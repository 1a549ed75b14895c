"""Comparable prices based on recent sales of similar nearby properties."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.housing.postcodes import get_postcode_positions
from starloom.housing.sales import join_sales_by_postcode
from starloom.operators.joins import salted_lookup
from starloom.operators.neighbourhoods import POINT_KEY, neighbourhood_sums
from starloom.operators.rows import filter_not_null
from starloom.sources.schemas import SALE_ID
from starloom.workspace import materialize


def compute_comparable_prices(
    price_paid: DataFrame,
    postcode_grid: DataFrame,
    radius_metres: int = 500,
    lookback_days: int = 365,
) -> DataFrame:
    """Compute the count and mean price of comparables for each geocoded sale.

    Comparables are sales of the same property type within ``radius_metres``, from 1 to
    ``lookback_days`` days earlier.
    """
    geocoded_sales = join_sales_by_postcode(
        price_paid, get_postcode_positions(postcode_grid), "property_type"
    ).selectExpr(
        SALE_ID,
        "price",
        "property_type AS kind",
        "eastings AS x",
        "northings AS y",
        "unix_date(date) AS day",
    )
    geocoded_sales = materialize(geocoded_sales, "placed-sales")

    # Pre-aggregate: sales with the same type, position and date share the same comparables.
    point_totals = (
        filter_not_null(geocoded_sales, "kind")
        .groupBy(*POINT_KEY)
        .agg(F.count("*").alias("items"), F.sum("price").alias("amount"))
    )
    return salted_lookup(
        geocoded_sales,
        neighbourhood_sums(point_totals, radius_metres, lookback_days),
        POINT_KEY,
    ).selectExpr(
        SALE_ID,
        "price",
        "coalesce(items, 0) AS comparables",
        "amount / items AS comparable_avg_price",
    )
