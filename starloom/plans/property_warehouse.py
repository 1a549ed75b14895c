"""Property warehouse job: clean sales and postcodes and load a star schema, enforcing constraints.

Every run is a full refresh, so rerunning after an interruption produces the same tables.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starloom.functions.geo import Grid
from starloom.housing import star
from starloom.operators.joins import salted_lookup
from starloom.operators.ranking import first_per_key
from starloom.operators.rows import union_all
from starloom.plans import property_files
from starloom.quality.checks import require_rows
from starloom.quality.constraints import REJECTED_ROWS, split_by_constraints
from starloom.sources.csv_files import read_price_paid
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import (
    materialize,
    run_concurrently,
    scratch_folder,
    tidy_scratch,
)

TIME = property_files.TIME
PROPERTY = TableSpec(
    "property",
    {
        "property_id": "bigint",
        "type": "string",
        "is_new": "boolean",
        "duration": "string",
    },
    key=("property_id",),
    required=("type",),
)
POSTCODE = replace(
    property_files.POSTCODE,
    key=("postcode",),
    required=("district", "country", "latitude", "longitude"),
)
SALE = TableSpec(
    "sale",
    {
        "id": "string",
        "price": "int",
        "date": "date",
        "property_id": "bigint",
        "postcode": "string",
        "address": "string",
        "year": "int",
        "month": "int",
    },
    key=("id",),
    required=("price", "date", "property_id", "postcode"),
    max_lengths={"id": 36},
    foreign_keys={"date": "time", "property_id": "property", "postcode": "postcode"},
    partition_by=("year",),
)

DIMENSIONS = (TIME, PROPERTY, POSTCODE)
TABLES = (SALE, *DIMENSIONS)

_SALE_FILES = replace(SALE, partition_by=("year", "month"))


@tidy_scratch()
def run(
    warehouse: Warehouse,
    *,
    sales_path: str,
    headers_path: str,
    postcodes_path: str,
    region_names_path: str,
    grid: Grid,
    cleaned_path: str | None = None,
    line_breaks: bool = False,
) -> None:
    """Write cleaned files, recreate and load the four tables, and run data quality checks.

    Files are written to ``cleaned_path``, which must not exist yet, or to temporary storage if it
    is omitted. Rows that violate a constraint go to ``rejected_rows``. Raises ``QualityError`` if
    any table is empty.
    """
    spark = warehouse.spark
    sale_tables, postcode_tables = run_concurrently(
        spark,
        lambda: _sale_tables(
            read_price_paid(spark, sales_path, headers_path, line_breaks=line_breaks)
        ),
        lambda: property_files.clean_postcodes(
            spark,
            input_path=postcodes_path,
            region_names_path=region_names_path,
            grid=grid,
            line_breaks=line_breaks,
        ),
    )
    unique_postcodes = first_per_key(
        postcode_tables["postcode"], POSTCODE.key, POSTCODE.required
    )
    cleaned_tables = property_files.write_files(
        spark,
        {**sale_tables, "postcode": unique_postcodes},
        (_SALE_FILES, *DIMENSIONS),
        cleaned_path or scratch_folder(spark, "cleaned"),
    )

    def load_table(spec: TableSpec) -> DataFrame:
        dimensions = [warehouse.table(dimension) for dimension in DIMENSIONS]
        valid_df, rejected_df = split_by_constraints(
            cleaned_tables[spec.name], spec, dimensions
        )
        warehouse.table(spec).append(valid_df)
        return rejected_df

    warehouse.reset(*TABLES, REJECTED_ROWS)
    rejected_dfs = run_concurrently(
        spark, *(partial(load_table, spec) for spec in DIMENSIONS)
    )
    rejected_dfs.append(load_table(SALE))
    warehouse.table(REJECTED_ROWS).append(union_all(rejected_dfs))
    require_rows(spark, {spec.name: warehouse.table(spec).read() for spec in TABLES})


def sales_with_dimensions(warehouse: Warehouse) -> DataFrame:
    """Join sales to their dimensions to add property profile, district, country and weekday."""
    joined = sales = warehouse.table(SALE).read()
    for spec, columns in (
        (PROPERTY, star.PROPERTY_PROFILE_COLUMNS),
        (POSTCODE, ("district", "country")),
        (TIME, ("weekday",)),
    ):
        dimension = warehouse.table(spec).read().select(*spec.key, *columns)
        joined = salted_lookup(joined, dimension, spec.key, keys_like=sales)
    return joined


def _sale_tables(price_paid: DataFrame) -> dict[str, DataFrame]:
    sales = star.clean_sales(price_paid).withColumnRenamed(
        "property_address", "address"
    )
    sales = materialize(sales.distinct(), "sales")
    property_profiles = star.build_property_profiles(sales)
    return {
        "sale": star.with_property_id(sales, property_profiles),
        "time": star.build_date_dimension(sales),
        "property": property_profiles,
    }
