"""Sales and postcode cleaning jobs that read headerless CSV and write headerless CSV or Parquet."""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.geo import Grid
from starloom.functions.property import country_name
from starloom.housing import star
from starloom.housing.postcodes import build_postcode_dimension
from starloom.housing.sales import is_additional_category
from starloom.quality.checks import QualityError
from starloom.sources import csv_files
from starloom.sources.filesystem import require_absent
from starloom.tables.spec import TableSpec
from starloom.workspace import materialize, run_concurrently, tidy_scratch

logger = logging.getLogger(__name__)

PROPERTY = TableSpec(
    "property",
    {
        "property_address": "string",
        "property_type": "string",
        "is_new": "boolean",
        "duration": "string",
    },
)
TIME = TableSpec(
    "time",
    {
        "date": "date",
        "year": "int",
        "month": "int",
        "day": "int",
        "week": "int",
        "weekday": "int",
    },
    key=("date",),
)
SALE = TableSpec(
    "sale",
    {
        "id": "string",
        "price": "int",
        "date": "date",
        "postcode": "string",
        "property_address": "string",
        "year": "int",
        "month": "int",
    },
    partition_by=("year", "month"),
)
POSTCODE = TableSpec(
    "postcode",
    {
        "postcode": "string",
        "district": "string",
        "country": "string",
        "longitude": "float",
        "latitude": "float",
    },
)

_CODES_IN_MESSAGE = 10


@tidy_scratch()
def clean_price_paid(
    spark: SparkSession,
    *,
    input_path: str,
    headers_path: str,
    output: str | None = None,
    parquet: bool = False,
    strict: bool = False,
    standard_only: bool = False,
    by_postcode: bool = False,
    null_text: str = "None",
    line_breaks: bool = False,
) -> dict[str, DataFrame]:
    """Build the ``property``, ``time`` and ``sale`` tables, and an ``unknown_codes`` report.

    Args:
        headers_path: Path to the tab-separated data dictionary with the input column names.
        output: Output directory. If set, the tables are written there and read back. Otherwise
            nothing is written.
        parquet: Write Parquet instead of headerless CSV.
        strict: Fail on an unknown property type, instead of only reporting it.
        standard_only: Exclude sales in the additional price paid category.
        by_postcode: Include the postcode when deduplicating addresses in ``property``.
        null_text: Placeholder for a missing street or building in an address.
        line_breaks: Allow line breaks in quoted values. Each file is then read by a single task.
    """
    specs = (
        PROPERTY.with_columns(postcode="string") if by_postcode else PROPERTY,
        TIME,
        SALE,
    )
    records = csv_files.read_price_paid(
        spark, input_path, headers_path, line_breaks=line_breaks
    )
    if standard_only:
        records = records.filter(~is_additional_category())
    sales = date_source = star.clean_sales(records, null_text=null_text)
    unknown_type_df = sales.filter("type IS NULL")
    if output:
        require_absent(spark, output, [spec.name for spec in specs])
        sales = materialize(sales, "sales")
        date_source = materialize(_daily_counts(sales), "daily-counts")
        report_unknown(
            date_source.filter("is_unknown"), "type_code", strict=strict, weight="count"
        )
        # Scratch tables are deleted when the job ends, so build the returned report from the input.
        unknown_codes = _rows_by_code(unknown_type_df, "type_code")
    else:
        unknown_codes = report_unknown(unknown_type_df, "type_code", strict=strict)

    tables = {
        "property": star.build_property_dimension(sales, by_postcode=by_postcode),
        "time": star.build_date_dimension(date_source),
        "sale": star.build_sale_facts(sales),
    }
    if output:
        tables = write_files(spark, tables, specs, output, parquet=parquet)
    return {**tables, "unknown_codes": unknown_codes}


def clean_postcodes(
    spark: SparkSession,
    *,
    input_path: str,
    region_names_path: str,
    grid: Grid,
    output: str | None = None,
    parquet: bool = False,
    strict: bool = False,
    line_breaks: bool = False,
) -> dict[str, DataFrame]:
    """Build the ``postcode`` table and an ``unknown_codes`` report for country codes.

    ``grid`` is required because the same eastings and northings map to very different latitudes
    and longitudes on each grid. See :func:`clean_price_paid` for the other options.
    """
    postcodes = csv_files.read_postcode_grid(spark, input_path, line_breaks=line_breaks)
    region_names = csv_files.read_region_names(spark, region_names_path)
    unknown_country_df = postcodes.filter(country_name("country_code").isNull())
    unknown_codes = report_unknown(unknown_country_df, "country_code", strict=strict)
    tables = {"postcode": build_postcode_dimension(postcodes, region_names, grid)}
    if output:
        tables = write_files(spark, tables, [POSTCODE], output, parquet=parquet)
    return {**tables, "unknown_codes": unknown_codes}


def write_files(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    specs: Sequence[TableSpec],
    output: str,
    *,
    parquet: bool = False,
) -> dict[str, DataFrame]:
    """Write each table to ``<output>/<name>`` as headerless CSV or Parquet, and read it back."""

    def write_table(spec: TableSpec) -> DataFrame:
        path = f"{output}/{spec.name}"
        if parquet:
            spec.write_parquet(tables[spec.name], path)
            return spec.read_parquet(spark, path)
        csv_files.write_csv(
            spec.arrange(tables[spec.name]), path, partition_by=spec.partition_by
        )
        return csv_files.read_written_csv(spark, path, spec.columns)

    written_dfs = run_concurrently(
        spark, *(partial(write_table, spec) for spec in specs)
    )
    return {spec.name: df for spec, df in zip(specs, written_dfs, strict=True)}


def report_unknown(
    df: DataFrame, column: str, *, strict: bool, weight: str | None = None
) -> DataFrame:
    """Count rows per unknown ``code`` and log the most frequent, or raise if ``strict``.

    For pre-aggregated input, ``weight`` names the column that holds the row counts.
    """
    report = _rows_by_code(df, column, weight)
    top_codes = report.orderBy(F.desc("row_count"), "code").take(_CODES_IN_MESSAGE)
    if top_codes:
        message = f"Unknown values of {column}, with their rows: {dict(top_codes)}"
        if strict:
            raise QualityError(message)
        logger.warning(message)
    return report


def _rows_by_code(df: DataFrame, column: str, weight: str | None = None) -> DataFrame:
    row_count = F.sum(weight) if weight else F.count("*")
    return df.groupBy(F.col(column).alias("code")).agg(row_count.alias("row_count"))


def _daily_counts(sales: DataFrame) -> DataFrame:
    """Count sales by date and unknown type code, so the date dimension and report share a scan."""
    is_unknown = F.isnull("type")
    code = F.when(is_unknown, F.col("type_code"))
    return sales.groupBy(
        "date", is_unknown.alias("is_unknown"), code.alias("type_code")
    ).count()
