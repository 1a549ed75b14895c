"""Backfill the song and artist IDs of stored plays from late-arriving song data.

Plays are partitioned by the origin of their IDs, so a backfill reads and overwrites only the
unmatched partition and cannot change previously matched IDs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.music.matching import CATALOG_ID_COLUMNS, join_lowest_song_id
from starloom.music.plays import filter_plays
from starloom.operators.joins import lookup, prefilter_by_batch_keys
from starloom.sources.staging import is_malformed, parse_song_lines
from starloom.tables.spec import TableSpec
from starloom.tables.table import Table

CATALOG = "catalog"
BACKFILL = "backfill"
UNMATCHED = "unmatched"

PLAY_MATCHES = TableSpec(
    "play_matches",
    {
        "record_no": "bigint",
        "ts": "bigint",
        "session_id": "bigint",
        "item_in_session": "int",
        "song": "string",
        "artist": "string",
        "length": "double",
        "song_id": "string",
        "artist_id": "string",
        "origin": "string",
    },
    key=("record_no",),
    partition_by=("origin",),
    gather=False,
)


def store_plays(table: Table, events_df: DataFrame, catalog_df: DataFrame) -> None:
    """Match new plays against the current catalogue and append them, skipping existing plays.

    Not every batch has record numbers, so plays are compared on all stored source columns.
    """
    keys = [
        name
        for name in table.spec.columns
        if name not in (*CATALOG_ID_COLUMNS, "origin")
    ]
    plays_df = filter_plays(events_df).select(*keys)
    existing_df = prefilter_by_batch_keys(table.read().select(*keys), plays_df, keys)
    table.append(
        _match_plays(
            lookup(plays_df, existing_df, keys, "anti", nulls_match=True),
            catalog_df,
            CATALOG,
        )
    )


def backfill(table: Table, song_lines_df: DataFrame) -> None:
    """Match the stored unmatched plays against raw song lines. This is idempotent.

    Songs are not excluded for invalid values in fields that matching does not use, such as year.
    """
    songs_df = parse_song_lines(song_lines_df).filter(~is_malformed())
    unmatched_partitions = [table.partition(UNMATCHED)]
    plays_df = table.read(unmatched_partitions).drop(*CATALOG_ID_COLUMNS)
    table.replace(
        _match_plays(plays_df, songs_df, BACKFILL), partitions=unmatched_partitions
    )


def _match_plays(plays_df: DataFrame, catalog_df: DataFrame, origin: str) -> DataFrame:
    match_origin = F.when(F.isnotnull("song_id"), origin).otherwise(UNMATCHED)
    return join_lowest_song_id(plays_df, catalog_df).withColumn("origin", match_origin)
