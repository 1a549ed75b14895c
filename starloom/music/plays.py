"""Filter and validate song play events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import concat_reasons, to_integer
from starloom.operators.rows import filter_not_null
from starloom.sources import schemas

PLAY_PAGE = "NextSong"
ARRIVAL_ORDER = tuple(schemas.ARRIVAL)

# Natural key that identifies a song outside the catalogue.
SONG_KEY = ("artist", "song")


def cast_user_id(events: DataFrame) -> DataFrame:
    """Cast a string ``user_id`` to an integer. It is null for guests and logged-out visitors."""
    if dict(events.dtypes)["user_id"] != "string":
        return events
    return events.withColumn("user_id", to_integer("user_id"))


def filter_plays(events: DataFrame, *required_columns: str) -> DataFrame:
    """Return play events with no nulls in ``required_columns``, casting ``user_id`` to a number."""
    return filter_not_null(
        cast_user_id(events.filter(F.col("page") == PLAY_PAGE)), *required_columns
    )


def find_incomplete_plays(plays: DataFrame, *required_columns: str) -> DataFrame:
    """Return plays missing a required value, with a ``reason`` such as ``no_ts,no_user_id``."""
    reason = concat_reasons({f"no_{name}": F.isnull(name) for name in required_columns})
    incomplete = plays.filter(
        " OR ".join(f"{name} IS NULL" for name in required_columns)
    )
    return incomplete.withColumn("reason", reason)
