"""Reports on app sessions, song transitions and artist co-occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.times import utc_time
from starloom.music.plays import PLAY_PAGE, SONG_KEY, filter_plays, cast_user_id
from starloom.operators.cooccurrence import frequent_pairs
from starloom.operators.graphs import page_rank
from starloom.operators.joins import compact_lookup
from starloom.operators.ordered import ordered_groups
from starloom.operators.ranking import first_per_key, top_per_key
from starloom.operators.rows import filter_not_null
from starloom.workspace import materialize

_SESSION_ITEM_KEY = ("session_id", "item_in_session")


def session_summary(events: DataFrame) -> DataFrame:
    """Return one summary row per session, including the number of items missing from the log."""
    items = _deduplicate_session_items(cast_user_id(events), "user_id", "page", "ts")
    expected_count = "greatest(bigint(max(item_in_session)) + 1, 0)"
    return items.groupBy("session_id").agg(
        F.expr(
            "min_by(user_id, item_in_session) FILTER (WHERE user_id IS NOT NULL) AS user_id"
        ),
        F.count("*").alias("item_count"),
        F.count_if(F.col("page") == PLAY_PAGE).alias("plays"),
        utc_time(F.min("ts")).alias("started"),
        utc_time(F.max("ts")).alias("ended"),
        F.min_by("page", "item_in_session").alias("first_page"),
        F.max_by("page", "item_in_session").alias("last_page"),
        F.expr(f"{expected_count} - count_if(item_in_session >= 0) AS missing_items"),
    )


def next_songs(events: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the songs that most often follow each song in a session, with counts and shares."""
    transitions = filter_not_null(
        _count_transitions(filter_plays(events, *SONG_KEY), *SONG_KEY), "song"
    )
    totals = transitions.groupBy(*SONG_KEY).agg(F.sum("transitions").alias("total"))
    order_by = [F.desc("transitions"), "next_artist", "next_song"]
    top_transitions = top_per_key(transitions, SONG_KEY, order_by, top_n, "choice_no")
    return top_transitions.join(totals, list(SONG_KEY)).selectExpr(
        *SONG_KEY,
        "choice_no",
        "next_artist",
        "next_song",
        "transitions",
        "transitions / total AS share",
    )


def song_page_rank(events: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute each song's PageRank in the graph of transitions between consecutive plays."""
    plays = filter_plays(events, *_SESSION_ITEM_KEY, *SONG_KEY).select(
        *_SESSION_ITEM_KEY, "record_no", *SONG_KEY
    )
    # Shuffle numeric IDs instead of names. Materialize the IDs so they are stable across reads.
    songs = plays.select(*SONG_KEY).distinct()
    songs = materialize(
        songs.withColumn("node", F.monotonically_increasing_id()), "song-numbers"
    )
    plays_with_ids = compact_lookup(
        plays, songs, SONG_KEY, "inner", salt_by=["record_no"]
    )
    edges = _count_transitions(plays_with_ids, "node").selectExpr(
        "node AS source", "next_node AS target", "transitions AS weight"
    )
    # Songs that appear only in redelivered items have an ID but are excluded from the graph.
    nodes = materialize(edges.selectExpr("target AS node").distinct(), "song-nodes")
    ranks = page_rank(nodes, filter_not_null(edges, "source"), damping)
    return songs.join(ranks, "node").select(*SONG_KEY, "score")


def artists_heard_together(events: DataFrame, min_sessions: int = 3) -> DataFrame:
    """Return co-occurring artist pairs, with the Jaccard similarity of their session sets."""
    basket_items = filter_plays(events).selectExpr(
        "session_id AS basket", "artist AS item"
    )
    return frequent_pairs(basket_items, min_sessions).selectExpr(
        "item_a AS artist_a",
        "item_b AS artist_b",
        "shared AS shared_sessions",
        "shared / (baskets_a + baskets_b - shared) AS similarity",
    )


def _deduplicate_session_items(events: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate session items, keeping the first record received for each."""
    items = filter_not_null(events, *_SESSION_ITEM_KEY).select(
        *_SESSION_ITEM_KEY, "record_no", *columns
    )
    return first_per_key(items, _SESSION_ITEM_KEY, ["record_no"]).drop("record_no")


def _count_transitions(plays: DataFrame, *key_cols: str) -> DataFrame:
    """Count song-to-song transitions. The source song is null for a session's first play.

    ``key_cols`` are the columns that identify a song.
    """
    next_cols = {name: f"next_{name}" for name in key_cols}
    items = _deduplicate_session_items(plays, *key_cols).withColumnsRenamed(next_cols)
    transitions = ordered_groups(
        items, ["session_id"], ["item_in_session"]
    ).with_previous(**next_cols)
    counts = transitions.rows().groupBy(*key_cols, *next_cols.values()).count()
    return materialize(counts.withColumnRenamed("count", "transitions"), "transitions")
