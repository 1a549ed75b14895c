"""Fact and dimension tables of the sales star schema, except the postcode dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.property import (
    format_address,
    is_new_build,
    property_type_name,
    stored_postcode,
    strip_braces,
    tenure_name,
)
from starloom.functions.text import null_if_empty
from starloom.functions.times import WeekdayNumbering, calendar_parts
from starloom.housing.sales import filter_added_records, with_price_and_date
from starloom.operators.ranking import last_per_key
from starloom.operators.rows import filter_not_null
from starloom.sources.schemas import SALE_ID

PROPERTY_PROFILE_COLUMNS = ("type", "is_new", "duration")


def clean_sales(price_paid: DataFrame, *, null_text: str = "None") -> DataFrame:
    """Cast and decode added records to produce the input for the star schema tables.

    ``type`` is null if ``type_code`` is unknown. ``postcode`` is null if missing from the
    record, and empty if it contains only whitespace.
    """
    return with_price_and_date(filter_added_records(price_paid)).select(
        SALE_ID,
        null_if_empty(strip_braces(SALE_ID)).alias("id"),
        "price",
        "date",
        "year",
        F.month("date").alias("month"),
        stored_postcode(null_if_empty("postcode")).alias("postcode"),
        format_address("street", "paon", "saon", null_text).alias("property_address"),
        F.col("property_type").alias("type_code"),
        property_type_name("property_type").alias("type"),
        is_new_build("old_new").alias("is_new"),
        tenure_name("duration").alias("duration"),
    )


def build_sale_facts(sales: DataFrame) -> DataFrame:
    """Build the fact table from sales with an identifier and a postcode, keeping duplicates."""
    return sales.filter(f"{SALE_ID} != '' AND postcode IS NOT NULL").select(
        "id",
        "price",
        "date",
        null_if_empty("postcode").alias("postcode"),
        "property_address",
        "year",
        "month",
    )


def build_property_dimension(
    sales: DataFrame, *, by_postcode: bool = False
) -> DataFrame:
    """Build one row per address from its latest sale with a known property type.

    Addresses do not include the town, so identical addresses in different locations are merged
    unless ``by_postcode`` adds the postcode to the key.
    """
    key_cols = ["property_address", "postcode"] if by_postcode else ["property_address"]
    known_type_sales = filter_not_null(sales, "type").select(
        *key_cols, *PROPERTY_PROFILE_COLUMNS, "date", SALE_ID
    )
    latest = last_per_key(known_type_sales, key_cols, ["date", SALE_ID])
    return latest.selectExpr(*key_cols, "type AS property_type", "is_new", "duration")


def build_date_dimension(sales: DataFrame) -> DataFrame:
    """Build the date dimension with one row per distinct sale date. Sunday is weekday 1."""
    dates = filter_not_null(sales, "date").select("date").distinct()
    calendar = dates.withColumns(calendar_parts("date", WeekdayNumbering.SUNDAY_1))
    return calendar.select("date", "year", "month", "day", "week", "weekday")


def build_property_profiles(sales: DataFrame) -> DataFrame:
    """Assign a zero-based ``property_id`` to each distinct (type, new-build flag, tenure).

    The result has at most 20 rows: five types, two flag values and two tenures.
    """
    surrogate_key = (
        F.row_number().over(Window.orderBy(*PROPERTY_PROFILE_COLUMNS)).cast("bigint")
        - 1
    )
    return (
        filter_not_null(sales, "type")
        .select(*PROPERTY_PROFILE_COLUMNS)
        .distinct()
        .withColumn("property_id", surrogate_key)
    )


def with_property_id(sales: DataFrame, profiles: DataFrame) -> DataFrame:
    """Broadcast join ``profiles`` (at most 20 rows) to add ``property_id``, null for unknown types."""
    return sales.join(F.broadcast(profiles), list(PROPERTY_PROFILE_COLUMNS), "left")
