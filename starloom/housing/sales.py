"""Filtering, deduplication and validation of price-paid records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.property import PROPERTY_TYPES, postcode_key
from starloom.functions.text import (
    leading_date,
    null_if_empty,
    concat_reasons,
    to_integer,
)
from starloom.operators.joins import salted_lookup
from starloom.sources.schemas import SALE_ID

ADDED, CHANGED, DELETED = "A", "C", "D"
RELEASE_ORDER = ("release_date", "record_no")

# The category of repossessions, buy-to-lets and other sales that may not be at market value.
ADDITIONAL_CATEGORY = "B"


def filter_added_records(price_paid: DataFrame) -> DataFrame:
    """Keep records that add a sale, excluding updates and deletes."""
    return price_paid.filter(F.col("record_status") == ADDED)


def has_known_status() -> Column:
    """Check whether a monthly release record is marked as added, changed or deleted."""
    return F.col("record_status").isin(ADDED, CHANGED, DELETED).eqNullSafe(True)


def is_additional_category() -> Column:
    """Check whether a record is in the additional category. False if the category is null."""
    return F.col("ppd_category_type").eqNullSafe(ADDITIONAL_CATEGORY)


def with_price_and_date(records: DataFrame) -> DataFrame:
    """Cast ``price`` to an integer and add the transfer ``date`` and ``year``."""
    typed_cols = {
        "price": to_integer("price", "int"),
        "date": leading_date("date_of_transfer"),
    }
    return records.withColumns(typed_cols).withColumn("year", F.year("date"))


def filter_market_value_records(typed_records: DataFrame) -> DataFrame:
    """Keep the records used in statistics: standard category, with a date and a positive price."""
    return typed_records.filter(~is_additional_category()).filter(
        "price > 0 AND date IS NOT NULL"
    )


def get_standard_records(price_paid: DataFrame) -> DataFrame:
    """Return typed records that add a market-value sale, including duplicates."""
    return filter_market_value_records(
        with_price_and_date(filter_added_records(price_paid))
    )


def get_standard_sales(price_paid: DataFrame, *columns: str) -> DataFrame:
    """Return distinct added market-value sales: identifier, price, date, year and ``columns``.

    If requested, ``postcode`` is normalised to its join key. Records with the same identifier
    are duplicates, so deduplication only needs to shuffle the selected columns.
    """
    sales = get_standard_records(price_paid)
    if "postcode" in columns:
        sales = sales.withColumn("postcode", postcode_key("postcode"))
    return sales.select(SALE_ID, "price", "date", "year", *columns).distinct()


def join_sales_by_postcode(
    price_paid: DataFrame, postcode_lookup: DataFrame, *columns: str, how: str = "inner"
) -> DataFrame:
    """Join standard sales to ``postcode_lookup``, which must be keyed by normalised postcode."""
    sales = get_standard_sales(price_paid, "postcode", *columns)
    postcode_keys = price_paid.select(postcode_key("postcode").alias("postcode"))
    return salted_lookup(
        sales, postcode_lookup, ["postcode"], how, keys_like=postcode_keys
    )


def validate_records(price_paid: DataFrame, postcode_grid: DataFrame) -> DataFrame:
    """Return each distinct record with its row count (``copies``) and any rejection ``reasons``."""
    join_key = null_if_empty(postcode_key("postcode"))
    known_postcodes = postcode_grid.select(join_key.alias("_postcode")).distinct()
    records = (
        price_paid.groupBy(*price_paid.columns)
        .agg(F.count("*").alias("copies"))
        .withColumn("_postcode", join_key)
    )
    rejection_rules = {
        "not_added": ~F.col("record_status").eqNullSafe(ADDED),
        "additional": is_additional_category(),
        "bad_price": ~(to_integer("price", "int") > 0).eqNullSafe(True),
        "bad_date": leading_date("date_of_transfer").isNull(),
        "bad_type": ~F.col("property_type").isin(*PROPERTY_TYPES).eqNullSafe(True),
        "no_postcode": F.isnull("_postcode"),
        "unknown_postcode": F.isnotnull("_postcode") & F.isnull("_listed"),
    }
    joined = salted_lookup(
        records,
        known_postcodes.withColumn("_listed", F.lit(True)),
        ["_postcode"],
        keys_like=price_paid.withColumn("_postcode", join_key),
    )
    return joined.withColumn("reasons", concat_reasons(rejection_rules)).drop(
        "_postcode", "_listed"
    )
