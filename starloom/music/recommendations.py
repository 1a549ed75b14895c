"""Song recommendations based on each listener's artist affinity.

The model assumes a listener picks an artist, then picks one of that artist's songs by popularity.
The probability of picking an artist is the artist's share of the listener's distinct songs,
smoothed toward its global share, so listeners with little history fall back to popular songs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.music.plays import SONG_KEY, filter_plays
from starloom.operators.joins import find_hot_keys, lookup, salted_lookup
from starloom.operators.ordered import ordered_groups
from starloom.operators.ranking import top_per_key
from starloom.operators.rows import repeat_rows, union_all
from starloom.workspace import materialize

# Weight of the global prior, as an equivalent number of songs in a listener's history.
PRIOR_SONGS = 60

# Approximate maximum number of candidates per task, regardless of the number of listeners.
TASK_CANDIDATES = 1_000_000

_SONGS_PER_PAGE = 16


def recommend(
    events: DataFrame, choices: int = 10, prior_songs: int = PRIOR_SONGS
) -> DataFrame:
    """Return the highest-scoring unplayed songs for each listener.

    The result is equivalent to scoring every listener-song pair, but avoids the cross join. Scores
    follow popularity within an artist, and across all artists the listener has not played. Each of
    those rankings therefore only needs its top ``choices`` songs, plus one per song already played.
    """
    history = (
        filter_plays(events, "user_id", "ts", *SONG_KEY)
        .select("user_id", *SONG_KEY)
        .distinct()
    )
    history = materialize(history, "heard")
    songs = materialize(_rank_songs(history), "ranked-songs")
    song_count = F.count("*").alias("heard")
    user_artist_counts = materialize(
        history.groupBy("user_id", "artist").agg(song_count), "tastes"
    )
    user_counts = materialize(history.groupBy("user_id").agg(song_count), "listeners")

    global_candidates = _join_top_songs(
        user_counts, songs, ["overall_place"], choices
    ).selectExpr("user_id", *SONG_KEY, f"{prior_songs} * overall_share AS weight")
    artist_candidates = _join_top_songs(
        user_artist_counts, songs, ["artist", "artist_place"], choices
    ).selectExpr(
        "user_id",
        *SONG_KEY,
        f"heard * artist_share + {prior_songs} * overall_share AS weight",
    )
    # Played songs are unioned in with a null weight, so they are excluded in the same shuffle.
    unplayed = (
        _repartition_candidates(
            union_all([artist_candidates, global_candidates, history]), history, choices
        )
        .groupBy("user_id", "part", *SONG_KEY)
        .agg(F.max("weight").alias("weight"), F.expr("any(weight IS NULL) AS is_heard"))
        .filter("NOT is_heard")
    )
    top_songs = top_per_key(
        unplayed, ["user_id"], [F.desc("weight"), *SONG_KEY], choices, "choice_no"
    )
    return top_songs.join(user_counts, "user_id").selectExpr(
        "user_id", "choice_no", *SONG_KEY, f"weight / (heard + {prior_songs}) AS score"
    )


def _join_top_songs(
    history_counts: DataFrame, songs: DataFrame, key: list[str], choices: int
) -> DataFrame:
    """Join each row of ``history_counts`` to its top ``choices + heard`` songs.

    Songs are packed into pages for the join, so rows fan out only after the join's sort.
    Each page is keyed by the rank of its first song, stored in the last column of ``key``.
    """
    *group_cols, rank_col = key
    page_start = F.expr(
        f"{rank_col} - ({rank_col} - 1) % {_SONGS_PER_PAGE} AS {rank_col}"
    )
    value_cols = (
        name
        for name in (*SONG_KEY, "artist_share", "overall_share")
        if name not in group_cols
    )
    song_struct = F.struct(F.col(rank_col).alias("place"), *value_cols)
    pages = songs.groupBy(*group_cols, page_start).agg(
        F.collect_list(song_struct).alias("songs")
    )
    user_pages = repeat_rows(
        history_counts, f"ceil((heard + {choices}) / {_SONGS_PER_PAGE})", "page"
    )
    user_pages = user_pages.selectExpr(
        *history_counts.columns, f"(page - 1) * {_SONGS_PER_PAGE} + 1 AS {rank_col}"
    )
    # Every listener needs the top ranks, so salt those hot keys by user. Use a left join because
    # Spark underestimates the number of generated rows and would broadcast them in an inner join.
    return (
        salted_lookup(user_pages, pages, key, "left", salt_by=["user_id"])
        .select(*history_counts.columns, F.inline_outer("songs"))
        .filter(f"place <= heard + {choices}")
    )


def _repartition_candidates(
    candidates: DataFrame, history: DataFrame, choices: int
) -> DataFrame:
    """Repartition candidates by user and ``part``, scaling the partition count to their volume.

    Only users with too many candidates for one task are split into multiple parts, which keeps
    each task's output small.
    """
    # Each played song adds its own row, one candidate in each of the two rankings, and at most
    # ``choices`` candidates for an additional artist.
    songs_per_task = max(TASK_CANDIDATES // (choices + 3), 1)
    shuffle_partitions = int(
        history.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hot_keys = find_hot_keys(history, ["user_id"], songs_per_task, songs_per_task)
    return (
        lookup(candidates, hot_keys, ["user_id"])
        .select(
            *candidates.columns, F.pmod(F.xxhash64(*SONG_KEY), "_blocks").alias("part")
        )
        .repartition(
            max(shuffle_partitions, history.count() // songs_per_task + 1),
            "user_id",
            "part",
        )
    )


def _rank_songs(history: DataFrame) -> DataFrame:
    """Compute each song's listener share and rank, both overall and within its artist."""
    songs = materialize(
        history.groupBy(*SONG_KEY).agg(F.count("*").alias("listeners")),
        "song-listeners",
    )
    artists = songs.groupBy("artist").agg(F.sum("listeners").alias("artist_listeners"))
    with_sort_key = songs.withColumn("rarity", F.negative("listeners"))
    overall_ranks = (
        ordered_groups(with_sort_key, [], ["rarity", *SONG_KEY])
        .with_row_number("overall_place")
        .rows()
    )
    artist_ranks = (
        ordered_groups(with_sort_key, ["artist"], ["rarity", "song"])
        .with_row_number("artist_place")
        .rows()
    )
    ranked = overall_ranks.join(
        artist_ranks.select(*SONG_KEY, "artist_place"), list(SONG_KEY)
    )
    return salted_lookup(ranked, artists, ["artist"], "inner", keys_like=songs).select(
        *SONG_KEY,
        "overall_place",
        "artist_place",
        (F.col("listeners") / songs.agg(F.sum("listeners")).scalar()).alias(
            "overall_share"
        ),
        F.expr("listeners / artist_listeners AS artist_share"),
    )
