"""Entity resolution for artists with multiple ids and songs with multiple spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.names import (
    strip_non_alphanumeric,
    normalize_name,
    strip_edition_suffix,
    strip_featured_artists,
)
from starloom.functions.text import trim_and_lower
from starloom.music.matching import (
    RECORDING_KEY,
    rename_catalog_columns,
    deduplicate_catalog,
    with_rounded_seconds,
)
from starloom.music.plays import SONG_KEY, filter_plays
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup, salted_lookup
from starloom.operators.ranking import first_per_key, nulls_last
from starloom.operators.rows import filter_not_null

# Name matching rules, from highest to lowest confidence.
MATCH_RULES = ("same_names", "spelling", "guest_credit", "edition")

_BLOCKING_KEY = ("rule", "artist_key", "title_key", "seconds")


def group_artist_ids(catalog: DataFrame) -> DataFrame:
    """Group artist ids transitively linked by shared names, using the lowest id as the group id."""
    artists = filter_not_null(catalog, "artist_id")
    artist_names = artists.select(
        "artist_id", trim_and_lower("artist_name").alias("name")
    )
    distinct_names = artist_names.filter("name != ''").distinct()
    # Link each id to the lowest id with the same name to avoid generating all pairs.
    min_ids = distinct_names.groupBy("name").agg(F.min("artist_id").alias("b"))
    edges = salted_lookup(
        distinct_names, min_ids, ["name"], "inner", keys_like=artist_names
    )
    edges = edges.selectExpr("artist_id AS a", "b")

    components = connected_components(edges).withColumnRenamed("node", "artist_id")
    members = lookup(
        artists.select("artist_id").distinct(), components, ["artist_id"]
    ).selectExpr("artist_id", "coalesce(component, artist_id) AS group_id")
    group_ids = components.selectExpr("component AS group_id")
    group_sizes = group_ids.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    members_with_size = salted_lookup(
        members, group_sizes, ["group_id"], keys_like=group_ids, salt_by=["artist_id"]
    )
    return members_with_size.fillna({"group_size": 1})


def fuzzy_match_plays(
    events: DataFrame, catalog: DataFrame, tolerance_seconds: int = 2
) -> DataFrame:
    """Find the best fuzzy match, if any, for each play without an exact catalogue match.

    Names must match under one of ``MATCH_RULES``: exactly; ignoring encoding, case, accents and
    punctuation; also ignoring featured artists; or also ignoring edition suffixes. Lengths, rounded
    to seconds, must be within the tolerance unless the play's length is null. Candidates are ranked
    by strictest rule, then smallest rounded length difference, then lowest song id.

    Each song is indexed under every blocking key it can match, and only the best song per block is
    kept. Each play therefore needs a fixed number of lookups, regardless of how many songs share
    a block.
    """
    plays = filter_plays(events, *SONG_KEY).select("record_no", *RECORDING_KEY)
    catalog_keys = rename_catalog_columns(catalog).select(*RECORDING_KEY).distinct()
    unmatched = lookup(
        plays.select(*RECORDING_KEY).distinct(), catalog_keys, RECORDING_KEY, "anti"
    )

    best_per_block = _select_best_song_per_block(catalog, tolerance_seconds)
    candidates = lookup(
        _blocks(unmatched), best_per_block, _BLOCKING_KEY, "inner", nulls_match=True
    )
    best_matches = first_per_key(
        candidates.select(*RECORDING_KEY, "rule", "match"), RECORDING_KEY, ["rule"]
    )
    return salted_lookup(
        plays, best_matches, RECORDING_KEY, "inner", nulls_match=True
    ).select(
        "record_no",
        "artist",
        "song",
        "length",
        "match.*",
        F.lit(list(MATCH_RULES))[F.col("rule")].alias("match_rule"),
        F.expr("length - match.duration AS length_gap"),
    )


def _blocks(recordings: DataFrame) -> DataFrame:
    """Return one row per recording and match rule, with that rule's blocking key."""
    normalized = recordings.withColumns(
        {f"plain_{name}": normalize_name(name) for name in SONG_KEY}
    )
    keyed = normalized.withColumns(
        {
            "credited": strip_non_alphanumeric("plain_artist"),
            "lead": strip_non_alphanumeric(strip_featured_artists("plain_artist")),
            "edition": strip_non_alphanumeric("plain_song"),
            "work": strip_non_alphanumeric(
                strip_edition_suffix(strip_featured_artists("plain_song"))
            ),
        }
    )
    blocks = with_rounded_seconds(keyed).selectExpr(
        *recordings.columns,
        "seconds",
        "stack(4, 0, artist, song, 1, credited, edition, 2, lead, edition, 3, lead, work)"
        " AS (rule, artist_key, title_key)",
    )
    return filter_not_null(blocks, "artist_key", "title_key")


def _select_best_song_per_block(
    catalog: DataFrame, tolerance_seconds: int
) -> DataFrame:
    """Return the best song per block. Blocks with null ``seconds`` match plays without a length."""
    offsets_expr = (
        f"array_append(sequence(-{tolerance_seconds}, {tolerance_seconds}), NULL)"
    )
    candidates = (
        _blocks(deduplicate_catalog(catalog))
        .selectExpr("*", f"explode({offsets_expr}) AS drift")
        .withColumn("seconds", F.expr("seconds + drift"))
        .selectExpr(
            *_BLOCKING_KEY,
            "abs(drift) AS distance",
            "struct(song_id, artist_id, artist AS artist_name, song AS title, length AS duration)"
            " AS match",
        )
    )
    return first_per_key(
        candidates, _BLOCKING_KEY, [*nulls_last("distance"), "match"]
    ).drop("distance")
