"""String cleaning and type conversion for source data.

Conversions return null for invalid input, regardless of the session's ANSI mode. They are
stricter than Spark's casts, which also accept ``1d``, ``NaN`` or ``2020-1``.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITESPACE_CHARS = " \t\n\r\f"

_WHITESPACE_PATTERN = r"[ \t\n\r\f]"
_INTEGER_PATTERN = rf"^{_WHITESPACE_PATTERN}*[+-]?[0-9]+{_WHITESPACE_PATTERN}*\z"
_NUMBER_PATTERN = rf"^{_WHITESPACE_PATTERN}*[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?{_WHITESPACE_PATTERN}*\z"
_LEADING_DATE_PATTERN = (
    rf"^{_WHITESPACE_PATTERN}*(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
)


def as_column(value: ColumnOrName) -> Column:
    """Return a Column, treating a string as a column name."""
    return F.col(value) if isinstance(value, str) else value


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace. Spark's ``trim`` would leave tabs and line breaks."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def remove_whitespace(text: ColumnOrName) -> Column:
    """Remove all whitespace from the text."""
    return F.regexp_replace(text, _WHITESPACE_PATTERN, "")


def trim_and_lower(text: ColumnOrName) -> Column:
    """Trim and lowercase the text so that inconsistently formatted names can be compared."""
    return F.lower(trimmed(text))


def null_if_empty(text: ColumnOrName) -> Column:
    """Convert empty strings to null. Whitespace-only strings are preserved."""
    text = as_column(text)
    return F.when(text != "", text)


def to_integer(text: ColumnOrName, data_type: str = "bigint") -> Column:
    """Parse trimmed ASCII digits with an optional sign, if the value fits ``data_type``."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def to_number(text: ColumnOrName, data_type: str = "double") -> Column:
    """Parse trimmed decimal or scientific notation, if the value is finite as ``data_type``."""
    text = as_column(text)
    number = text.try_cast(data_type)
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def leading_date(text: ColumnOrName) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date from the start of the trimmed text."""
    text = as_column(text)
    return F.when(
        text.rlike(_LEADING_DATE_PATTERN),
        F.substring(trimmed(text), 1, 10).try_cast("date"),
    )


def from_text(text: ColumnOrName, data_type: str) -> Column:
    """Convert text to a declared column type."""
    if data_type in ("int", "bigint"):
        return to_integer(text, data_type)
    if data_type in ("float", "double"):
        return to_number(text, data_type)
    if data_type == "date":
        return leading_date(text)
    return as_column(text).try_cast(data_type)


def from_text_or_fail(text: ColumnOrName, data_type: str) -> Column:
    """Like :func:`from_text`, but fail the query if non-blank text cannot be converted."""
    conversion_error = F.raise_error(
        F.format_string(f"Not a valid {data_type}: %s", text)
    )
    return F.coalesce(
        from_text(text, data_type), F.when(trimmed(text) != "", conversion_error)
    )


def decode(code: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Look up a code in ``mapping``, returning null for an unknown code."""
    return F.try_element_at(
        F.create_map(*(F.lit(text) for entry in mapping.items() for text in entry)),
        code,
    )


def column_name(label: ColumnOrName) -> Column:
    """Convert a data dictionary label, such as ``Town/City``, to a column name."""
    return F.translate(trim_and_lower(label), " /", "__")


def concat_reasons(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or null if none is true."""
    names = (F.when(condition, name) for name, condition in conditions.items())
    return F.nullif(F.concat_ws(",", *names), F.lit(""))
