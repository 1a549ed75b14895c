"""Tests for shuffle size and correctness when joining dimensions too large to broadcast."""

import pytest

from starloom.music import star
from starloom.operators.joins import join_every_match
from tests.builders import make_dataset, make_dataframe, sum_shuffle_metric, song
from tests.comparison import assert_rows_equal


@pytest.fixture(autouse=True)
def large_dimensions(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )


@pytest.mark.parametrize("build", [star.hashed_songplays, star.monthly_songplays])
def test_song_join_does_not_shuffle_long_strings(spark, build):
    plays_df = spark.range(5000).selectExpr(
        "repeat('Tune', 50) AS song",
        "'Band' AS artist",
        "200.25D AS length",
        *(f"id AS {name}" for name in ("ts", "user_id", "session_id")),
        "'free' AS level",
        "repeat('Town', 50) AS location",
        "repeat('Browser', 50) || string(id % 3) AS user_agent",
    )
    fact_df = build(
        plays_df, make_dataset(spark, "song_catalog", [song(title="Tune" * 50)])
    )
    assert sum_shuffle_metric(fact_df, "dataSize") < 5000 * 150
    assert (
        fact_df.filter(
            "song_id = 'S1' AND length(location || user_agent) = 551"
        ).count()
        == 5000
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("number", ["double", "float"])
def test_hashed_keys_and_dictionary_encoding_match_plain_join(
    spark, monkeypatch, how, number
):
    monkeypatch.setattr("starloom.operators.joins.MAX_CODED_TEXTS", 2)
    dim_keys = [
        ("ab", "c", 0.0),
        ("", "", 1.5),
        ("1:a", "🎵", 2.0),
        (None, "c", 0.0),
        ("a", "", None),
    ]
    similar_keys = [
        ("ab", "c", -0.0),
        ("a", "bc", 0.0),
        ("AB", "c", 0.0),
        ("ab ", "c", 0.0),
    ]
    notes = [None, "", "0", "often", "é", "long" * 200]
    rows = [(*key, note) for key in dim_keys + similar_keys for note in notes] * 40
    fact_df = make_dataframe(spark, "a string, b string, n double, note string", rows)
    dim_df = make_dataframe(
        spark,
        f"a string, b string, n {number}, v int",
        [(*key, 1) for key in dim_keys] * 2,
    )

    actual_df = join_every_match(
        fact_df, dim_df, ["a", "b", "n"], how, repetitive=["note"]
    )
    expected_df = fact_df.join(dim_df, ["a", "b", "n"], how)
    assert actual_df.dtypes == expected_df.dtypes
    assert_rows_equal(actual_df, expected_df.collect())
