"""Load jobs that run directly against a data directory.

Each job loads new tables in the shared scratch directory and returns the resulting data.
"""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.times import WeekdayNumbering, weekday
from starloom.housing import locations
from starloom.housing import star as sale_star
from starloom.music import star
from starloom.music.plays import filter_plays
from starloom.operators.rows import filter_not_null, union_labelled
from starloom.plans import (
    backfill,
    dimensions,
    extract,
    keyed_tables,
    property_warehouse,
    refresh,
    staging,
    warehouse_star,
)
from starloom.quality.constraints import audit_keys
from starloom.sources import jdbc
from starloom.sources.datasets import dataset_path, read_dataset
from starloom.sources.schemas import SALE_ID
from starloom.tables import loads
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import (
    materialize,
    run_concurrently,
    scratch_folder,
    tidy_scratch,
)

PLAYS_BY_RELEASE_YEAR = TableSpec(
    "plays_by_release_year",
    {
        "release_year": "int",
        "level": "string",
        "plays": "bigint",
        "matched_plays": "bigint",
    },
)
PLAYS_BY_RELEASE_YEAR_QUERY = """
    WITH releases AS (
        SELECT title, artist_name, duration, min(year) FILTER (WHERE year > 0) AS release_year
        FROM songs
        GROUP BY title, artist_name, duration
    ),
    played AS (
        SELECT song, artist, length, level, count(*) AS plays
        FROM logs
        WHERE page = 'NextSong'
        GROUP BY song, artist, length, level
    )
    SELECT release_year, level, sum(plays) AS plays,
           sum(IF(title IS NULL, 0, plays)) AS matched_plays
    FROM played
    LEFT JOIN releases ON song = title AND artist = artist_name AND length = duration
    GROUP BY release_year, level
"""


def stage_song_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage raw song lines, mapping fields by name, and return the staged rows."""
    lines = read_dataset(spark, data_dir, "song_files")
    return staging.stage_songs(Warehouse.scratch(spark, "staging"), lines)


def rejected_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines quarantined during staging, with source file and rejection reason."""
    warehouse = Warehouse.scratch(spark, "staging")
    staging.stage_logs(warehouse, read_dataset(spark, data_dir, "log_lines"))
    return warehouse.table(staging.REJECTED_LOG_LINES).read()


def parquet_bulk_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk load sales, monthly releases and postcodes into staging, and return control totals."""
    sources = [
        ("staging_sale", dataset_path(data_dir, "price_paid")),
        ("staging_sale", dataset_path(data_dir, "price_paid_monthly")),
        ("staging_postcode", dataset_path(data_dir, "postcode_grid")),
    ]
    return staging.bulk_load(Warehouse.scratch(spark, "staging"), sources)


def sql_defined_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return play counts by song release year, using a SQL query."""
    table = Warehouse.scratch(spark, "sql-load").table(PLAYS_BY_RELEASE_YEAR)
    inputs = {
        "logs": read_dataset(spark, data_dir, "activity_log"),
        "songs": read_dataset(spark, data_dir, "song_catalog"),
    }
    loads.load_from_sql(table, PLAYS_BY_RELEASE_YEAR_QUERY, inputs)
    return table.read()


def warehouse_star_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reset the warehouse star schema, load it from raw lines, and return the songplays table."""
    return _warehouse_star(spark, data_dir).table(star.SONGPLAYS).read()


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse star schema and audit its primary and foreign key constraints."""
    warehouse = _warehouse_star(spark, data_dir)
    return audit_keys([warehouse.table(spec) for spec in warehouse_star.STAR])


def dim_users_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension from each user's latest play, which gives their current level."""
    return _write_and_read(star.USERS, star.latest_users(_plays(spark, data_dir)))


def dim_users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the users dimension by upserting monthly batches, updating only ``level`` on match."""
    users = Warehouse.scratch(spark, "users").table(star.USERS)
    for batch in _monthly_batches(_plays(spark, data_dir)):
        dimensions.merge_users(users, batch)
    return users.read()


def dim_users_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly user batches in replace and append modes, and return both results."""
    replace_table, append_table = (
        Warehouse.scratch(spark, "users").table(star.USERS) for _ in range(2)
    )
    monthly_users = filter_not_null(_plays(spark, data_dir), "user_id").select(
        *star.USERS.columns, F.trunc("file_date", "month").alias("file_date")
    )
    for batch in _monthly_batches(
        materialize(monthly_users.distinct(), "monthly-users")
    ):
        run_concurrently(
            spark,
            partial(loads.load, replace_table, batch),
            partial(loads.load, append_table, batch, append_only=True),
        )
    return union_labelled(
        "load_mode", {"replace": replace_table.read(), "append": append_table.read()}
    )


def dim_artists_first_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artists dimension from the catalog in two batches, inserting only new artists."""
    catalog = read_dataset(spark, data_dir, "song_catalog")
    artists = Warehouse.scratch(spark, "artists").table(star.ARTISTS)
    midpoint = catalog.selectExpr(
        "min(record_no) DIV 2 + max(record_no) DIV 2"
    ).first()[0]
    dimensions.add_artists(artists, catalog.filter(F.col("record_no") <= midpoint))
    dimensions.add_artists(artists, catalog.filter(F.col("record_no") > midpoint))
    return artists.read()


def dim_play_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension for plays, with all three weekday numbering conventions."""
    extra_weekdays = {
        "weekday_sun0": WeekdayNumbering.SUNDAY_0,
        "weekday_mon0": WeekdayNumbering.MONDAY_0,
    }
    time_dim = star.time_dimension(
        star.with_start_time(_plays(spark, data_dir)), WeekdayNumbering.SUNDAY_1
    )
    return _write_and_read(
        star.SORTED_TIME.with_columns(**dict.fromkeys(extra_weekdays, "int")),
        time_dim.withColumns(
            {
                name: weekday("start_time", numbering)
                for name, numbering in extra_weekdays.items()
            }
        ),
    )


def songplays_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's song and artist IDs after backfilling from late-arriving songs."""
    read = partial(read_dataset, spark, data_dir)
    table = Warehouse.scratch(spark, "backfill").table(backfill.PLAY_MATCHES)
    backfill.store_plays(table, read("activity_log"), read("song_catalog"))
    backfill.backfill(table, read("song_files"))
    return table.read().select("record_no", "song_id", "artist_id", "origin")


def lookup_session_item(
    spark: SparkSession,
    data_dir: str,
    *,
    session_id: int = 338,
    item_in_session: int = 4
) -> DataFrame:
    """Return the artist, song and length for the given session item."""
    warehouse = _keyed_warehouse(spark, data_dir, keyed_tables.SONG_BY_SESSION_ITEM)
    return keyed_tables.song_at(warehouse, session_id, item_in_session)


def lookup_user_session(
    spark: SparkSession, data_dir: str, *, user_id: int = 10, session_id: int = 182
) -> DataFrame:
    """Return the songs a user played in the given session, in play order."""
    warehouse = _keyed_warehouse(spark, data_dir, keyed_tables.SONG_BY_USER_SESSION)
    return keyed_tables.session_playlist(warehouse, user_id, session_id)


def lookup_song_listeners(
    spark: SparkSession, data_dir: str, *, title: str = "Ombrel Quoy"
) -> DataFrame:
    """Return all users who listened to the given song title."""
    warehouse = _keyed_warehouse(spark, data_dir, keyed_tables.USERS_BY_SONG)
    return keyed_tables.listeners_of(warehouse, title)


@tidy_scratch()
def extract_handoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the listens extract, then load ``songs_by_user`` using only that extract."""
    extract_path = scratch_folder(spark, "extract")
    key_columns = ["user_id", "artist", "song"]
    listens = keyed_tables.extract_listens(
        read_dataset(spark, data_dir, "event_export")
    )
    extract.write_extract(listens, extract_path)
    user_columns = ["first_name", "last_name", "gender", "level", "location"]
    return extract.load_extract(
        Warehouse.scratch(spark, "handed-over"),
        extract_path=extract_path,
        table="songs_by_user",
        columns=[
            *key_columns,
            *user_columns,
            "session_id",
            "item_in_session",
            "length",
        ],
        key=key_columns,
    )


def dim_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with the property dimension's surrogate key for its type, age and tenure."""
    sales = filter_not_null(
        sale_star.clean_sales(read_dataset(spark, data_dir, "price_paid")), "type"
    )
    property_profiles = _write_and_read(
        property_warehouse.PROPERTY, sale_star.build_property_profiles(sales)
    )
    enriched_sales = sale_star.with_property_id(
        sales.select(SALE_ID, *sale_star.PROPERTY_PROFILE_COLUMNS).distinct(),
        property_profiles,
    )
    return enriched_sales.select(
        SALE_ID, "property_id", *sale_star.PROPERTY_PROFILE_COLUMNS
    )


def monthly_sales_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current sales after applying all monthly inserts, updates and deletes."""
    warehouse = Warehouse.scratch(spark, "sales")
    refresh.load_full_snapshot(warehouse, read_dataset(spark, data_dir, "price_paid"))
    refresh.apply_releases(
        warehouse, read_dataset(spark, data_dir, "price_paid_monthly")
    )
    columns = (
        "price",
        "date",
        "postcode",
        "property_type",
        "ppd_category_type",
        "release_date",
    )
    return refresh.current_sales(warehouse).select(SALE_ID, *columns)


def yearly_postcode_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the next postcode edition and return each postcode's change status and sale count."""
    read = partial(read_dataset, spark, data_dir)
    warehouse = Warehouse.scratch(spark, "postcodes")
    refresh.replace_postcodes(warehouse, read("postcode_grid"))
    postcode_diff = refresh.replace_postcodes(warehouse, read("postcode_grid_next"))
    return refresh.with_sale_counts(postcode_diff, read("price_paid"))


@tidy_scratch()
def sale_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode sales by postcode, falling back to street or town, and store them for mapping."""
    sources = ("price_paid", "postcode_grid", "postcode_grid_next")
    geocoded_sales = locations.geocode_sales(
        *(read_dataset(spark, data_dir, name) for name in sources)
    )
    return _write_and_read(locations.SALE_LOCATIONS, geocoded_sales).drop(
        "latitude", "longitude"
    )


def _plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_plays(read_dataset(spark, data_dir, "activity_log"))


def _write_and_read(spec: TableSpec, rows: DataFrame) -> DataFrame:
    table = Warehouse.scratch(rows.sparkSession, spec.name).table(spec)
    table.replace(rows)
    return table.read()


def _monthly_batches(rows: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per calendar month of ``file_date``, in ascending order."""
    months = rows.select(
        F.trunc("file_date", "month"), F.last_day("file_date")
    ).distinct()
    for first_day, last_day in sorted(months.collect()):
        yield rows.filter(F.col("file_date").between(first_day, last_day))


def _warehouse_star(spark: SparkSession, data_dir: str) -> Warehouse:
    read = partial(read_dataset, spark, data_dir)
    warehouse = Warehouse.scratch(spark, "warehouse-star")
    warehouse_star.reset(warehouse)
    warehouse_star.load(warehouse, read("log_lines"), read("song_files"))
    return warehouse


def _keyed_warehouse(spark: SparkSession, data_dir: str, spec: TableSpec) -> Warehouse:
    warehouse = Warehouse.scratch(spark, "keyed")
    listens = keyed_tables.extract_listens(
        read_dataset(spark, data_dir, "event_export")
    )
    keyed_tables.upsert(warehouse, listens, [spec])
    return warehouse
