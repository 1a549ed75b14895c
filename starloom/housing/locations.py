"""Geocode sales, with fallbacks for withdrawn, unlisted or missing postcodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import NATIONAL_GRID, with_lat_lon
from starloom.functions.property import postcode_key
from starloom.functions.text import null_if_empty
from starloom.housing.postcodes import COORDINATE_COLUMNS, get_located_entries
from starloom.housing.sales import filter_added_records
from starloom.operators.joins import salted_lookup
from starloom.operators.rows import filter_not_null, union_labelled
from starloom.sources.schemas import SALE_ID
from starloom.tables.spec import TableSpec
from starloom.workspace import materialize

# Grouping keys for the fallback centroids used when a postcode has no position, in priority order.
AREA_KEYS = {
    "street": ("street", "town_city", "district"),
    "town": ("town_city", "district"),
}

SALE_LOCATIONS = TableSpec(
    "sale_locations",
    {
        SALE_ID: "string",
        "basis": "string",
        **dict.fromkeys([*COORDINATE_COLUMNS, "latitude", "longitude"], "double"),
    },
    key=(SALE_ID,),
)


def geocode_sales(
    price_paid: DataFrame, former_postcodes: DataFrame, current_postcodes: DataFrame
) -> DataFrame:
    """Return one row per added sale, with its coordinates and their source in ``basis``.

    In priority order, ``basis`` is the ``current`` postcode edition, the ``former`` edition, the
    centroid of the geocoded postcodes in the same ``street`` or ``town``, or else ``unplaced``.
    """
    editions = {
        "current": get_located_entries(current_postcodes),
        "former": get_located_entries(former_postcodes),
    }
    entries = union_labelled("basis", editions).filter("postcode != ''")
    position = F.struct(
        "basis",
        *(F.col(name).cast("double").alias(name) for name in COORDINATE_COLUMNS),
    )
    positions = entries.groupBy("postcode").agg(F.min(position).alias("position"))

    address_columns = (null_if_empty(name).alias(name) for name in AREA_KEYS["street"])
    sales = filter_added_records(price_paid).select(
        SALE_ID, postcode_key("postcode").alias("postcode"), *address_columns
    )
    sales = materialize(
        salted_lookup(sales.distinct(), positions, ["postcode"], keys_like=sales),
        "sales",
    )
    matched_sales = filter_not_null(sales, "position")
    unmatched_sales = sales.filter("position IS NULL")

    imputed_sales = unmatched_sales
    for basis, area_keys in AREA_KEYS.items():
        mean_coordinates = (
            F.avg(f"position.{name}").alias(name) for name in COORDINATE_COLUMNS
        )
        postcodes = matched_sales.select(*area_keys, "postcode", "position").distinct()
        centroids = postcodes.groupBy(*area_keys).agg(
            F.struct(F.lit(basis).alias("basis"), *mean_coordinates).alias("centre")
        )
        imputed_sales = salted_lookup(
            imputed_sales, centroids, area_keys, keys_like=unmatched_sales
        )
        imputed_sales = imputed_sales.withColumn(
            "position", F.coalesce("position", "centre")
        ).drop("centre")

    sale_locations = matched_sales.unionByName(imputed_sales).select(
        SALE_ID, "position.*"
    )
    return with_lat_lon(sale_locations.fillna({"basis": "unplaced"}), NATIONAL_GRID)
