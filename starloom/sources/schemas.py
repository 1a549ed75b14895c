"""Source schemas, as ordered mappings of column name to Spark SQL type."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

Columns = Mapping[str, str]


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


def text_columns(names: Iterable[str]) -> dict[str, str]:
    """Build a schema in which every named column is a string."""
    return dict.fromkeys(names, "string")


def camel_case(name: str) -> str:
    """Convert a column name to the app's camelCase: ``item_in_session`` to ``itemInSession``."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def empty_dataframe(spark: SparkSession, columns: Columns) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    nulls = (
        f"CAST(NULL AS {data_type}) AS `{name}`" for name, data_type in columns.items()
    )
    return spark.sql(f"SELECT {', '.join(nulls)} LIMIT 0")


# The columns that define arrival order: file date, then record sequence number.
ARRIVAL = {"file_date": "date", "record_no": "bigint"}

# The fields of an app event. The user ID is a string, and is empty for logged-out users.
EVENT = {
    "artist": "string",
    "auth": "string",
    "first_name": "string",
    "gender": "string",
    "item_in_session": "int",
    "last_name": "string",
    "length": "double",
    "level": "string",
    "location": "string",
    "method": "string",
    "page": "string",
    "registration": "double",
    "session_id": "bigint",
    "song": "string",
    "status": "int",
    "ts": "bigint",
    "user_agent": "string",
    "user_id": "string",
}

# The CSV export has the same fields in the same order, apart from the user agent.
EXPORTED_EVENT = text_columns(name for name in EVENT if name != "user_agent")

# The fields of a song metadata record.
SONG = {
    "num_songs": "int",
    "artist_id": "string",
    "artist_latitude": "double",
    "artist_longitude": "double",
    "artist_location": "string",
    "artist_name": "string",
    "song_id": "string",
    "title": "string",
    "duration": "double",
    "year": "int",
}

RAW_LINE = text_columns(["file_path", "line"])

SALE_ID = "transaction_unique_identifier"

# The fields of the published price-paid files, in source column order.
PRICE_PAID = text_columns(
    [
        SALE_ID,
        "price",
        "date_of_transfer",
        "postcode",
        "property_type",
        "old_new",
        "duration",
        "paon",
        "saon",
        "street",
        "locality",
        "town_city",
        "district",
        "county",
        "ppd_category_type",
        "record_status",
    ]
)

# The fields of the published postcode list, in source column order.
POSTCODE_GRID = text_columns(
    [
        "postcode",
        "positional_quality_indicator",
        "eastings",
        "northings",
        "country_code",
        "nhs_regional_ha_code",
        "nhs_ha_code",
        "admin_county_code",
        "admin_district_code",
        "admin_ward_code",
    ]
)

REGION_NAME = text_columns(["region_name", "region_code"])
