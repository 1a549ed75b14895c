"""Merge batches into the dimension tables of the song-play star schema."""

from pyspark.sql import DataFrame

from starloom.music import star
from starloom.music.plays import ARRIVAL_ORDER
from starloom.operators.rows import filter_not_null
from starloom.tables.loads import insert_new_keys, upsert_columns
from starloom.tables.table import Table

# Event columns act as tie-breakers for batches without record numbers.
PLAY_ORDER = (*ARRIVAL_ORDER, "ts", "session_id", "item_in_session")


def merge_users(users: Table, plays_df: DataFrame) -> None:
    """Upsert users: insert new ones from their first play; update only ``level`` for the rest."""
    upsert_columns(
        users, filter_not_null(plays_df, "user_id", "ts"), PLAY_ORDER, update=["level"]
    )


def add_songs(songs: Table, catalog_df: DataFrame) -> None:
    """Insert the first record for each new song ID."""
    _insert_first_records(songs, catalog_df)


def add_artists(artists: Table, catalog_df: DataFrame) -> None:
    """Insert the first record for each new artist ID."""
    _insert_first_records(artists, star.artist_records(catalog_df))


def _insert_first_records(table: Table, df: DataFrame) -> None:
    order = ("record_no", *table.spec.columns)
    insert_new_keys(table, filter_not_null(df, *table.spec.key).select(*order), order)
