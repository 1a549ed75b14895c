"""Data quality reports for the datasets in a data folder. With ``gate``, a failed check raises."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.property import postcode_key
from starloom.functions.text import leading_date, to_integer, remove_whitespace
from starloom.housing.sales import CHANGED, DELETED, filter_added_records
from starloom.music import star
from starloom.music.matching import join_all_matching_songs
from starloom.music.plays import PLAY_PAGE, filter_plays
from starloom.operators.rows import filter_not_null, union_labelled
from starloom.quality import checks, profiles
from starloom.sources.datasets import read_dataset
from starloom.sources.schemas import SALE_ID

STAR_TABLES = ("staging_events", "songplays", "users", "songs", "artists", "time")

# Maximum lengths of the warehouse's string columns.
ID_LENGTH = 36
POSTCODE_LENGTH = 7
TEXT_LENGTH = 256


def check_not_empty(
    spark: SparkSession,
    data_dir: str,
    *,
    tables: Sequence[str] = STAR_TABLES,
    run_date: date = date(2018, 10, 1),
    gate: bool = False,
) -> DataFrame:
    """Report row counts for the songplay star schema and the events staged for the run month."""
    events = read_dataset(spark, data_dir, "activity_log")
    catalog = read_dataset(spark, data_dir, "song_catalog")
    plays = filter_plays(events)
    in_run_month = F.col("file_date").between(
        run_date.replace(day=1), F.last_day(F.lit(run_date))
    )
    table_dfs = {
        "staging_events": events.filter(in_run_month),
        "songplays": join_all_matching_songs(plays, catalog),
        "users": star.distinct_users(plays),
        "songs": star.distinct_songs(catalog),
        "artists": star.distinct_artists(catalog),
        "time": filter_not_null(plays, "ts").select("ts").distinct(),
    }
    return checks.row_counts(
        spark, {name: table_dfs[name] for name in tables}, gate=gate
    )


def check_not_null(
    spark: SparkSession, data_dir: str, *, gate: bool = False
) -> DataFrame:
    """Report missing values in the source columns that populate required star schema columns."""
    read = partial(read_dataset, spark, data_dir)
    reports = {
        "activity_log": checks.missing_values(
            read("activity_log").filter(F.col("page") == PLAY_PAGE),
            ["ts", "user_id", "session_id"],
        ),
        "song_catalog": checks.missing_values(
            read("song_catalog"), ["song_id", "artist_id"]
        ),
        "price_paid": checks.missing_values(
            filter_added_records(read("price_paid")),
            [SALE_ID, "price", "date_of_transfer", "postcode", "property_type"],
        ),
        "postcode_grid": checks.missing_values(
            read("postcode_grid"),
            ["eastings", "northings", "country_code", "admin_district_code"],
        ),
    }
    return checks.enforce_if_gate(union_labelled("table_name", reports), gate)


def check_primary_keys(
    spark: SparkSession, data_dir: str, *, gate: bool = False
) -> DataFrame:
    """Report nulls and duplicates that would violate the star schemas' primary keys."""
    read = partial(read_dataset, spark, data_dir)
    plays = filter_plays(read("activity_log"))
    catalog = read("song_catalog")
    key_dfs = {
        "songplays": plays.selectExpr("session_id", "ts DIV 1000 AS second"),
        "users": star.distinct_users(plays).select("user_id"),
        "songs": star.distinct_songs(catalog).select("song_id"),
        "artists": star.distinct_artists(catalog).select("artist_id"),
        "sale": filter_added_records(read("price_paid")).select(SALE_ID),
        "postcode": _postcode_keys(read("postcode_grid")),
    }
    reports = {
        name: checks.key_violations(df, df.columns) for name, df in key_dfs.items()
    }
    return checks.enforce_if_gate(union_labelled("table_name", reports), gate)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, *, gate: bool = False
) -> DataFrame:
    """Report foreign keys that have no matching dimension row.

    ``songplay_user`` shows what would be lost if users were rebuilt from the latest month alone.
    """
    read = partial(read_dataset, spark, data_dir)
    sales = filter_added_records(read("price_paid"))
    changes = read("price_paid_monthly")
    grid = read("postcode_grid")
    events = read("activity_log")
    plays = filter_plays(events)
    latest_month = events.agg(F.trunc(F.max("file_date"), "month")).scalar()
    reports = {
        "sale_postcode": checks.orphan_keys(
            _postcode_keys(sales), _postcode_keys(grid)
        ),
        "postcode_district": checks.orphan_keys(
            grid.select("admin_district_code"),
            read("region_names").select("region_code"),
        ),
        "change_sale": checks.orphan_keys(
            changes.filter(F.col("record_status").isin(CHANGED, DELETED)).select(
                SALE_ID
            ),
            sales.select(SALE_ID).union(filter_added_records(changes).select(SALE_ID)),
        ),
        "songplay_user": checks.orphan_keys(
            plays.select("user_id"),
            plays.filter(F.col("file_date") >= latest_month).select("user_id"),
        ),
    }
    return checks.enforce_if_gate(union_labelled("check_name", reports), gate)


def check_types_and_lengths(
    spark: SparkSession, data_dir: str, *, gate: bool = False
) -> DataFrame:
    """Report source values that violate the type or length limit of their warehouse column."""
    rules_by_dataset = {
        "price_paid": {
            SALE_ID: F.length(F.translate(SALE_ID, "{}", "")) <= ID_LENGTH,
            "postcode": F.length(remove_whitespace("postcode")) <= POSTCODE_LENGTH,
            "price": to_integer("price", "int").isNotNull(),
            "date_of_transfer": leading_date("date_of_transfer").isNotNull(),
        },
        "postcode_grid": {
            "eastings": to_integer("eastings", "int").isNotNull(),
            "northings": to_integer("northings", "int").isNotNull(),
        },
        "activity_log": {
            "user_id": to_integer("user_id").isNotNull(),
            "song": F.length("song") <= TEXT_LENGTH,
            "user_agent": F.length("user_agent") <= TEXT_LENGTH,
        },
        "song_catalog": {
            "title": F.length("title") <= TEXT_LENGTH,
            "artist_name": F.length("artist_name") <= TEXT_LENGTH,
        },
    }
    reports = {
        name: checks.invalid_values(read_dataset(spark, data_dir, name), rules)
        for name, rules in rules_by_dataset.items()
    }
    return checks.enforce_if_gate(union_labelled("table_name", reports), gate)


def sidecar_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each price-paid column, using the column names from the data dictionary."""
    read = partial(read_dataset, spark, data_dir)
    return profiles.column_profile(read("price_paid"), read("price_paid_headers"))


def log_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types in the raw logs, and the first and last file containing each."""
    return profiles.json_fields(
        read_dataset(spark, data_dir, "log_lines"), "log_data/*/*/*.json"
    )


def table_preview(
    spark: SparkSession, data_dir: str, *, dataset: str = "postcode_grid", rows: int = 5
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows from a dataset. Spark stops scanning at the limit."""
    return read_dataset(spark, data_dir, dataset).limit(rows)


def _postcode_keys(rows: DataFrame) -> DataFrame:
    return rows.select(postcode_key("postcode").alias("postcode"))
