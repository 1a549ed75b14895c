"""Match plays to catalogue songs.

The log has no song id, so plays are joined to the catalogue on title, artist and length. Null join
keys never match.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_every_match, lookup, salted_lookup
from starloom.operators.ranking import first_per_key, nulls_last
from starloom.operators.rows import filter_not_null

RECORDING_KEY = ("song", "artist", "length")
ROUNDED_RECORDING_KEY = ("song", "artist", "seconds")
CATALOG_ID_COLUMNS = ("song_id", "artist_id")

# Long string columns whose values repeat across a listener's plays.
_LISTENER_TEXT_COLUMNS = ("location", "user_agent")


def rename_catalog_columns(catalog: DataFrame) -> DataFrame:
    """Rename catalogue columns to match the play schema."""
    return catalog.withColumnsRenamed(
        {"title": "song", "artist_name": "artist", "duration": "length"}
    )


def with_rounded_seconds(df: DataFrame) -> DataFrame:
    """Add ``seconds``: the length rounded to a whole number, with halves rounded away from zero."""
    return df.withColumn("seconds", F.round("length"))


def build_catalog_from_dimensions(songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Build a catalogue for matching by joining the song and artist dimension tables."""
    artist_names = artists.selectExpr("artist_id", "name AS artist_name")
    return lookup(songs, artist_names, ["artist_id"], "inner")


def join_all_matching_songs(
    plays: DataFrame,
    catalog: DataFrame,
    how: str = "left",
    *,
    whole_seconds: bool = False,
) -> DataFrame:
    """Return one row per play and matching catalogue row, with that row's song and artist ids.

    A left join keeps unmatched plays, with null ids; an inner join drops them.
    """
    catalog = rename_catalog_columns(catalog)
    join_key = RECORDING_KEY
    if whole_seconds:
        plays, catalog, join_key = (
            with_rounded_seconds(plays),
            with_rounded_seconds(catalog),
            ROUNDED_RECORDING_KEY,
        )
    songs = catalog.select(*join_key, *CATALOG_ID_COLUMNS)
    repetitive_columns = [
        name for name in _LISTENER_TEXT_COLUMNS if (name, "string") in plays.dtypes
    ]
    return join_every_match(
        plays, songs, join_key, how, repetitive=repetitive_columns
    ).drop("seconds")


def deduplicate_catalog(catalog: DataFrame) -> DataFrame:
    """Keep the row with the lowest song id per recording, breaking ties by lowest artist id."""
    songs = filter_not_null(
        rename_catalog_columns(catalog), "song_id", *RECORDING_KEY
    ).select(*RECORDING_KEY, *CATALOG_ID_COLUMNS)
    return first_per_key(songs, RECORDING_KEY, ["song_id", *nulls_last("artist_id")])


def join_lowest_song_id(
    plays: DataFrame,
    catalog: DataFrame,
    *,
    is_deduplicated: bool = False,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Return each play once, with the lowest matching song id and its artist id, or nulls.

    Set ``is_deduplicated`` if the catalogue comes from :func:`deduplicate_catalog`, so that batches
    can share that step. Pass ``keys_like`` to sample hot keys from a source that is cheaper to read.
    """
    recordings = catalog if is_deduplicated else deduplicate_catalog(catalog)
    return salted_lookup(plays, recordings, RECORDING_KEY, keys_like=keys_like)
