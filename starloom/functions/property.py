"""Column expressions for the codes, identifiers and addresses in the Price Paid data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import (
    ColumnOrName,
    as_column,
    decode,
    null_if_empty,
    trimmed,
    remove_whitespace,
)

# Property type codes used in the Price Paid data.
PROPERTY_TYPES = {
    "D": "detached",
    "S": "semi-detached",
    "T": "terraced",
    "F": "flat",
    "O": "other",
}

# Countries by the first letter of their statistical area code.
COUNTRIES = {"E": "England", "W": "Wales", "S": "Scotland", "N": "Northern Ireland"}


def property_type_name(code: ColumnOrName) -> Column:
    """Return the property type name, or null for an unknown code."""
    return decode(code, PROPERTY_TYPES)


def is_new_build(old_new: ColumnOrName) -> Column:
    """Return true for ``Y`` and false for anything else, including null."""
    return as_column(old_new).eqNullSafe("Y")


def tenure_name(code: ColumnOrName) -> Column:
    """Return freehold for ``F`` and leasehold for anything else, including null."""
    return F.when(as_column(code) == "F", "freehold").otherwise("leasehold")


def country_name(area_code: ColumnOrName) -> Column:
    """Return the country for an area code, or null for an unknown code."""
    return decode(F.substring(area_code, 1, 1), COUNTRIES)


def strip_braces(identifier: ColumnOrName) -> Column:
    """Strip ``}`` and then ``{`` from both ends of an identifier."""
    return F.btrim(F.btrim(identifier, F.lit("}")), F.lit("{"))


def stored_postcode(postcode: ColumnOrName) -> Column:
    """Format a postcode for storage in the star schema: trim, remove spaces and uppercase."""
    return F.upper(F.replace(trimmed(postcode), F.lit(" ")))


def postcode_key(postcode: ColumnOrName) -> Column:
    """Build the postcode join key used by reports: remove all whitespace and uppercase."""
    return F.upper(remove_whitespace(postcode))


def format_address(
    street: ColumnOrName,
    building: ColumnOrName,
    unit: ColumnOrName,
    null_text: str = "None",
) -> Column:
    """Format an address as ``street; building``, followed by ``; unit`` if present.

    A missing street or building is replaced with ``null_text`` to preserve field positions.
    """
    placeholder = F.lit(null_text)
    return F.concat_ws(
        "; ",
        F.coalesce(null_if_empty(street), placeholder),
        F.coalesce(null_if_empty(building), placeholder),
        null_if_empty(unit),
    )
