"""Tests for music queries with no SQL equivalent, using brute-force results or holdout data."""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.music import (
    identity,
    propensity,
    queries,
    recommendations,
    sessions,
    sketches,
)
from starloom.operators.joins import salted_lookup
from starloom.operators.ranking import top_per_key
from starloom.sources.datasets import read_dataset
from tests.builders import make_dataset, event, executed_plan, epoch_ms, song
from tests.comparison import assert_rows_equal, fetch_sql_rows

VALID_PLAYS_SQL = """
    FROM plays
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL AND song IS NOT NULL
"""


def test_song_page_rank_matches_closed_form_solution(spark, awkward_dir):
    transitions = fetch_sql_rows(awkward_dir, "FROM session_steps")
    song_index = {
        song_key: i for i, song_key in enumerate({edge[:2] for edge in transitions})
    }
    counts = np.zeros((len(song_index), len(song_index)))
    for edge in transitions:
        if edge[2] is not None:
            counts[song_index[edge[:2]], song_index[edge[2:]]] += 1
    transition_matrix = 0.85 * counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    visits = np.linalg.solve(
        np.eye(len(song_index)) - transition_matrix.T, np.ones(len(song_index))
    )

    actual = {
        row[:2]: row.score
        for row in queries.song_flow_rank(spark, awkward_dir).collect()
    }
    assert actual == pytest.approx(
        dict(zip(song_index, visits / visits.sum(), strict=True)), rel=1e-6
    )


def test_song_page_rank_excludes_songs_only_in_redelivered_events(spark):
    plays = [event(), event(song="Redelivered"), event(item_in_session=1, song="Next")]
    ranks_df = sessions.song_page_rank(make_dataset(spark, "activity_log", plays))
    scores = dict(ranks_df.select("song", "score").collect())
    assert scores == pytest.approx({"Tune": 1 / 2.85, "Next": 1.85 / 2.85})


def test_listener_estimates_are_within_tolerance_and_play_counts_are_exact(
    spark, large_dir
):
    expected = fetch_sql_rows(
        large_dir,
        """SELECT artist, date_trunc('month', start_time)::DATE AS month,
                  count(*), count(DISTINCT user_id)
           FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL AND artist IS NOT NULL
           GROUP BY artist, ROLLUP (month)""",
    )
    estimates_df = queries.approx_artist_listeners(spark, large_dir)
    assert_rows_equal(estimates_df.drop("listeners"), [row[:3] for row in expected])
    actual = {row[:2]: row.listeners for row in estimates_df.collect()}
    assert actual == pytest.approx({row[:2]: row[3] for row in expected}, rel=0.05)


def test_sketches_are_exact_on_small_edge_case_input(spark):
    special_title = 'a "b", \\ 🎵'
    plays = [
        event(),
        event(),
        event(user_id=" 1 "),
        event(user_id="0", ts=epoch_ms("2018-12-01")),
    ]
    plays += [
        event(user_id="guest", song=special_title),
        event(ts=None, song=special_title),
    ]
    plays += [event(artist=None), event(page="Home"), event(artist="", song=None)]
    events_df = make_dataset(spark, "activity_log", plays)

    november = date(2018, 11, 1)
    december = date(2018, 12, 1)
    band_rows = [
        ("Band", november, 3, 1),
        ("Band", december, 1, 1),
        ("Band", None, 4, 2),
    ]
    assert_rows_equal(
        sketches.artist_listeners(sketches.artist_month_summaries(events_df)),
        [*band_rows, ("", november, 1, 1), ("", None, 1, 1)],
    )
    assert_rows_equal(
        sketches.heavy_hitter_songs(events_df),
        [("Band", "Tune", 4, 6), ("Band", special_title, 2, 6)],
    )


@pytest.mark.parametrize("share", [0.002, 0.02])
def test_finds_heavy_hitters_with_fewer_counters_than_songs(
    spark, settings, large_dir, share
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    play_counts = Counter(
        fetch_sql_rows(
            large_dir, "SELECT artist, song FROM plays WHERE artist || song NOTNULL"
        )
    )
    events_df = read_dataset(spark, large_dir, "activity_log").repartition(3)
    actual = sketches.heavy_hitter_songs(events_df, share).collect()

    heavy_hitters = {
        song_key
        for song_key, count in play_counts.items()
        if count >= share * play_counts.total()
    }
    assert heavy_hitters and heavy_hitters <= {row[:2] for row in actual}
    for row in actual:
        assert row.total_plays == play_counts.total()
        assert play_counts[row[:2]] >= share / 2 * play_counts.total()
        assert (
            abs(row.estimated_plays - play_counts[row[:2]])
            <= share / 4 * play_counts.total()
        )


def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    catalog = [(f"artist {n % 5}", f"song {n}") for n in range(40)]
    history = {user: set(rng.sample(catalog, rng.randint(1, 12))) for user in range(25)}
    history |= {25: set(catalog), 26: set(catalog[2:])}
    plays = [
        event(user_id=str(user), artist=a, song=s)
        for user in history
        for a, s in history[user]
    ]
    plays += [*plays[:5], event(user_id="guest"), event(song=None), event(ts=None)]

    listener_counts = Counter(
        song_key for played in history.values() for song_key in played
    )
    artist_totals = Counter(artist for artist, _ in listener_counts.elements())

    def compute_score(user: int, song_key: tuple[str, str]) -> float:
        affinity = (
            sum(artist == song_key[0] for artist, _ in history[user])
            / artist_totals[song_key[0]]
        )
        return (
            listener_counts[song_key]
            * (affinity + 4 / listener_counts.total())
            / (len(history[user]) + 4)
        )

    actual_df = recommendations.recommend(
        make_dataset(spark, "activity_log", plays), 3, prior_songs=4
    )
    scores_by_user = defaultdict(list)
    for row in sorted(actual_df.collect()):
        assert row[2:4] not in history[row.user_id]
        assert row.score == pytest.approx(compute_score(row.user_id, row[2:4]))
        scores_by_user[row.user_id].append(row.score)
    for user, played in history.items():
        top_scores = sorted(
            (compute_score(user, song_key) for song_key in set(catalog) - played),
            reverse=True,
        )[:3]
        assert scores_by_user[user] == pytest.approx(top_scores)


def test_recommendation_rank_joins_spread_hot_keys_across_partitions(
    spark, settings, monkeypatch
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    joins = {}

    def spy_salted_lookup(facts, dimension, keys, *args, **kwargs):
        joins[keys[-1]] = salted_lookup(facts, dimension, keys, *args, **kwargs)
        return joins[keys[-1]]

    monkeypatch.setattr(recommendations, "salted_lookup", spy_salted_lookup)
    plays_df = spark.range(8000).selectExpr(
        "id AS user_id",
        "'NextSong' AS page",
        "0L AS ts",
        "'Band' AS artist",
        "'Tune' AS song",
    )
    recommendations.recommend(plays_df, choices=1)
    for rank_column in ("overall_place", "artist_place"):
        partition_counts_df = joins[rank_column].groupBy(F.spark_partition_id()).count()
        assert partition_counts_df.agg(F.max("count")).first()[0] <= 8000 / 5


def test_recommendation_rank_joins_never_broadcast_user_side(spark):
    plays_df = spark.range(3000).selectExpr(
        "id % 3 AS user_id",
        "'NextSong' AS page",
        "0L AS ts",
        "string(id % 7) AS artist",
        "string(id) AS song",
    )
    plan = executed_plan(recommendations.recommend(plays_df)).splitlines()
    joins = [line for line in plan if "Join" in line and "_place" in line]
    assert joins
    assert not any("BuildLeft" in line for line in joins)


def test_candidates_per_partition_stay_within_limit(spark, monkeypatch):
    plays_df = spark.range(6000).selectExpr(
        "IF(id < 3000, 0, id % 300 + 1) AS user_id",
        "'NextSong' AS page",
        "0L AS ts",
        "string(pmod(hash(id), 300)) AS artist",
        "string(id) AS song",
    )
    expected = sorted(recommendations.recommend(plays_df).collect())
    ranking_inputs = []

    def spy_top_per_key(df, *args):
        ranking_inputs.append(df)
        return top_per_key(df, *args)

    monkeypatch.setattr(recommendations, "top_per_key", spy_top_per_key)
    monkeypatch.setattr(recommendations, "TASK_CANDIDATES", 2000, raising=False)
    assert sorted(recommendations.recommend(plays_df).collect()) == expected
    partition_counts_df = ranking_inputs[0].groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] <= 2000


def test_recommendations_beat_popularity_baseline_on_holdout(spark, large_dir):
    history, holdout = defaultdict(set), set()
    sql = f"SELECT DISTINCT user_id, artist, song, start_time < '2019-01-15' {VALID_PLAYS_SQL}"
    for user, artist, title, is_before_cutoff in fetch_sql_rows(large_dir, sql):
        if is_before_cutoff:
            history[user].add((artist, title))
        else:
            holdout.add((user, artist, title))
    listener_counts = Counter(
        song_key for played in history.values() for song_key in played
    )
    popular = sorted(
        listener_counts, key=lambda song_key: (-listener_counts[song_key], song_key)
    )
    baseline = {
        (user, *song_key)
        for user, played in history.items()
        for song_key in [
            candidate
            for candidate in popular[: len(played) + 10]
            if candidate not in played
        ][:10]
    }

    actual = queries.song_recommendations(spark, large_dir).select(
        "user_id", "artist", "song"
    )
    actual = set(actual.collect())
    assert len(actual) == len(baseline)
    assert len(actual & holdout) >= 1.2 * len(baseline & holdout)


def test_upgrade_probabilities_meet_auc_and_calibration_bounds(spark, large_dir):
    outcomes = dict(
        fetch_sql_rows(
            large_dir,
            """SELECT user_id, count(*) FILTER (
                   page = 'Submit Upgrade' AND date_trunc('month', start_time) = '2019-01-01') > 0
               FROM log_events WHERE user_id IS NOT NULL
               GROUP BY user_id
               HAVING last(level = 'free' AND page IS DISTINCT FROM 'Submit Upgrade'
                           ORDER BY ts, record_no) FILTER (start_time < '2019-01-01')""",
        )
    )
    probabilities = dict(queries.upgrade_propensity(spark, large_dir).collect())
    assert probabilities.keys() == outcomes.keys()

    upgraded = np.array([outcomes[user] for user in probabilities])
    scores = np.array(list(probabilities.values()))
    assert np.greater.outer(scores[upgraded], scores[~upgraded]).mean() >= 0.6
    assert 0.5 <= scores.mean() / upgraded.mean() <= 2


def test_future_events_do_not_leak_into_upgrade_model(spark, awkward_dir):
    events_df = read_dataset(spark, awkward_dir, "activity_log")
    cutoff_ms = epoch_ms("2019-01-01")
    with_future, without_future = (
        dict(propensity.predict_upgrade_probabilities(df, cutoff_ms).collect())
        for df in (events_df, events_df.filter(f"ts < {cutoff_ms}"))
    )
    assert with_future == pytest.approx(without_future)
    assert all(0 < probability < 1 for probability in with_future.values())


def test_upgrade_model_learns_from_upgrade_page_views(spark):
    def make_page_view(user: int, day: str, page: str | None, **overrides) -> dict:
        return event(user_id=str(user), ts=epoch_ms(day), page=page, **overrides)

    history = [
        make_page_view(user, "2018-11-20", "Upgrade" if user < 5 else None)
        for user in range(20)
    ]
    history += [
        make_page_view(user, "2018-12-10", "Submit Upgrade") for user in range(4)
    ]
    history += [
        make_page_view(20, "2018-12-20", "Upgrade"),
        make_page_view(21, "2018-12-20", "Home"),
    ]
    history += [
        make_page_view(22, "2018-12-20", "Home", level=None),
        event(user_id=""),
        event(ts=None),
    ]
    events_df = make_dataset(spark, "activity_log", history)
    probabilities = dict(
        propensity.predict_upgrade_probabilities(
            events_df, epoch_ms("2019-01-01")
        ).collect()
    )
    assert probabilities.keys() == set(range(4, 22))
    assert probabilities[20] > 0.5 > probabilities[21]


def test_upgrade_model_falls_back_to_base_rate_without_training_data(spark):
    events_df = make_dataset(
        spark, "activity_log", [event(), event(user_id="2", level="paid")]
    )
    assert_rows_equal(
        propensity.predict_upgrade_probabilities(events_df, epoch_ms("2019-01-01")),
        [(1, 1 / 3)],
    )


def test_fuzzy_matching_prefers_strictest_rule_and_closest_duration(spark):
    catalog = [
        song(song_id="studio", artist_name="Zoë & Co"),
        song(song_id="longer", artist_name="Zoë & Co", duration=202.0),
        song(song_id="live", artist_name="Zoë & Co", title="Tune (Live)"),
        song(song_id="symbol", title="🎵"),
        song(song_id=None, title="No id"),
    ]
    # The corrupted names are synthetic.
    cases = [
        (event(artist="Zoë & Co"), None),
        (event(artist="Zoë & Co", length=201.7), ("longer", "same_names")),
        (event(artist="ZOÃ« & CO ", song="tune"), ("studio", "spelling")),
        (
            event(artist="Zoe & Co", song="Tune (live)", length=None),
            ("live", "spelling"),
        ),
        (
            event(artist="Zoë & Co feat. Guest", song="Tune (Live)"),
            ("live", "guest_credit"),
        ),
        (
            event(artist="Zoë & Co", song="Tune - 2009 Remaster", length=203.0),
            ("longer", "edition"),
        ),
        (event(artist="Zoë & Co", song="Tune, No. 2"), None),
        (event(artist="Zoë & Co", length=205.0), None),
        (event(artist="Zoë"), None),
        (event(song=" 🎵"), ("symbol", "spelling")),
        (event(song="🎶"), None),
        (event(song="no id"), None),
    ]
    actual_df = identity.fuzzy_match_plays(
        make_dataset(spark, "activity_log", [play for play, _ in cases]),
        make_dataset(spark, "song_catalog", catalog),
    )
    expected = [(i, *match) for i, (_, match) in enumerate(cases) if match]
    assert_rows_equal(actual_df.select("record_no", "song_id", "match_rule"), expected)


def test_fuzzy_matching_recovers_songs_from_corrupted_plays(spark, sample_dir):
    songs = fetch_sql_rows(
        sample_dir,
        """SELECT DISTINCT artist_name, title, duration FROM song_catalog
           WHERE song_id || artist_name || title || duration IS NOT NULL ORDER BY ALL""",
    )
    # The corruptions are synthetic.
    plays = [
        event(
            artist=artist.encode().decode("latin-1") + " feat. Somebody" * (i % 2),
            song=title.upper() + " [Radio Edit]" * (i % 3 == 0),
            length=duration + (i % 5 - 2) * 0.6,
        )
        for i, (artist, title, duration) in enumerate(songs)
    ]
    catalog_df = read_dataset(spark, sample_dir, "song_catalog")
    matches = identity.fuzzy_match_plays(
        make_dataset(spark, "activity_log", plays), catalog_df
    ).collect()
    correct_count = sum(
        match.duration == songs[match.record_no][2] for match in matches
    )
    assert correct_count >= 0.99 * len(matches) and correct_count >= 0.98 * len(songs)
