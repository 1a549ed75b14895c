"""Postcode reference data: the coordinates, district and country of each postcode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.geo import NATIONAL_GRID, Grid, with_lat_lon
from starloom.functions.property import country_name, postcode_key, stored_postcode
from starloom.functions.text import null_if_empty, to_integer
from starloom.operators.joins import lookup
from starloom.operators.ranking import first_per_key, last_per_key, nulls_last

COORDINATE_COLUMNS = ("eastings", "northings")


def cast_coordinates(postcode_grid: DataFrame) -> DataFrame:
    """Cast ``eastings`` and ``northings`` to integers."""
    return postcode_grid.withColumns(
        {name: to_integer(name, "int") for name in COORDINATE_COLUMNS}
    )


def normalize_postcode_entries(postcode_grid: DataFrame) -> DataFrame:
    """Cast coordinates to integers and normalize each postcode to its join key."""
    return cast_coordinates(postcode_grid).withColumn(
        "postcode", postcode_key("postcode")
    )


def get_located_entries(postcode_grid: DataFrame) -> DataFrame:
    """Return normalized entries with valid National Grid coordinates."""
    return normalize_postcode_entries(postcode_grid).filter(NATIONAL_GRID.covers())


def geocode(postcode_grid: DataFrame) -> DataFrame:
    """Compute latitude and longitude on the OSGB36 datum for entries with valid coordinates."""
    return with_lat_lon(
        get_located_entries(postcode_grid).select("postcode", *COORDINATE_COLUMNS),
        NATIONAL_GRID,
    )


def get_postcode_positions(postcode_grid: DataFrame) -> DataFrame:
    """Return one position per postcode, preferring the westernmost and then the southernmost."""
    positions = get_located_entries(postcode_grid).select(
        "postcode", *COORDINATE_COLUMNS
    )
    return first_per_key(positions, ["postcode"], COORDINATE_COLUMNS)


def build_district_lookup(region_names: DataFrame) -> DataFrame:
    """Map each ``admin_district_code`` to its ``district``, using the last line for each code."""
    latest_names = last_per_key(region_names, ["region_code"], ["line_no"])
    return latest_names.selectExpr(
        "region_code AS admin_district_code", "region_name AS district"
    )


def build_postcode_dimension(
    postcode_grid: DataFrame, region_names: DataFrame, grid: Grid
) -> DataFrame:
    """Return complete entries with district, country and coordinates. Duplicates are kept.

    ``grid`` defines the projection and the bounds that determine which coordinates are valid.
    """
    geocoded_entries = with_lat_lon(
        cast_coordinates(postcode_grid).filter(grid.covers()), grid
    )
    districts = build_district_lookup(region_names).filter(
        "admin_district_code != '' AND district != ''"
    )
    return (
        lookup(geocoded_entries, districts, ["admin_district_code"], "inner")
        .select(
            null_if_empty(stored_postcode("postcode")).alias("postcode"),
            "district",
            country_name("country_code").alias("country"),
            F.col("longitude").cast("float"),
            F.col("latitude").cast("float"),
        )
        .dropna(subset=["postcode", "country"])
    )


def get_nonblank_entries(postcode_grid: DataFrame) -> DataFrame:
    """Return normalized entries with a non-blank postcode."""
    return normalize_postcode_entries(postcode_grid).filter("postcode != ''")


def deduplicate_postcodes(postcode_grid: DataFrame) -> DataFrame:
    """Keep the first entry per postcode, ordered by coordinates and then district, nulls last."""
    sort_columns = (*COORDINATE_COLUMNS, "admin_district_code")
    entries = get_nonblank_entries(postcode_grid)
    # The remaining columns break ties, so that the stored entry does not depend on row order.
    tiebreakers = [
        name for name in entries.columns if name not in ("postcode", *sort_columns)
    ]
    return first_per_key(
        entries, ["postcode"], [*nulls_last(*sort_columns), *tiebreakers]
    )


def compare_editions(old_postcodes: DataFrame, new_postcodes: DataFrame) -> DataFrame:
    """Classify each postcode's ``outcome`` as added, removed, reassigned, moved or unchanged."""

    def select_with_prefix(entries: DataFrame, prefix: str) -> DataFrame:
        return entries.selectExpr(
            "postcode",
            f"admin_district_code AS {prefix}_district_code",
            f"struct(eastings, northings) AS {prefix}_position",
        )

    outcome_sql = """
        CASE WHEN old_position IS NULL THEN 'added'
             WHEN new_position IS NULL THEN 'removed'
             WHEN NOT old_district_code <=> new_district_code THEN 'reassigned'
             WHEN NOT old_position <=> new_position THEN 'moved'
             ELSE 'unchanged' END AS outcome
    """
    joined_df = select_with_prefix(old_postcodes, "old").join(
        select_with_prefix(new_postcodes, "new"), "postcode", "full"
    )
    return joined_df.selectExpr(
        "postcode", outcome_sql, "old_district_code", "new_district_code"
    )
