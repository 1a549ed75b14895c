"""Tests for source mixing against a sequential implementation of Sainte-Laguë apportionment."""

from collections import Counter

import pytest

from starloom.llm.mixing import assign_cyclic_weights, mix_sources
from starloom.operators.ordered import CHUNK_ROWS
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
)

WEIGHTS = {"a": 1, "b": 2, "c": 3, None: 1}
# Source c is capped at 3 x 20 words of the 1000-word budget. The others split the rest 1:2:1.
TARGETS = {None: 235, "a": 235, "b": 470, "c": 60}


@pytest.fixture
def docs(spark):
    sizes_by_source = {
        "a": [10, 90] * 6,
        "b": [40] * 5,
        "c": [20],
        None: [50] * 2,
        "unweighted": [80],
    }
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_dataframe(
        spark, DOCUMENT_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )


def test_shard_quotas_match_sainte_lague_allocation(docs, no_broadcasts):
    block_counts = Counter()
    expected_quotas = Counter()
    for block_index in range(143):
        selected_source = max(
            TARGETS, key=lambda source: TARGETS[source] / (2 * block_counts[source] + 1)
        )
        block_counts[selected_source] += 1
        expected_quotas[block_index // 10, selected_source] += 1

    mix = mix_sources(docs, WEIGHTS, block_words=7, blocks_per_shard=10)
    assert_rows_equal(
        mix.quotas(), [(*key, blocks) for key, blocks in expected_quotas.items()]
    )
    usage_rows = mix.usage().collect()
    words_by_source = Counter()
    for row in usage_rows:
        words_by_source[row.source] += row.taken
        assert (
            row.target == pytest.approx(TARGETS.get(row.source, 0))
            and row.taken <= 3 * row.size
        )
    assert +words_by_source == {
        source: 7 * count for source, count in block_counts.items()
    } | {"c": 60}
    words_by_shard = dict(mix.pieces().groupBy("shard").sum("words").collect())
    assert words_by_shard[0] == words_by_shard[7] == 70


def test_sampling_depends_on_seed_not_partitioning(docs):
    def collect_usage(df, seed: int) -> list:
        return sorted(
            mix_sources(df, WEIGHTS, seed=seed)
            .usage()
            .select("doc_id", "taken")
            .collect()
        )

    assert (
        collect_usage(docs.repartition(5), 1)
        == collect_usage(docs, 1)
        != collect_usage(docs, 2)
    )


def test_weights_and_targets_are_correct_when_sources_span_multiple_tasks(spark):
    sizes = [1 if i % 5 else 40 for i in range(3 * CHUNK_ROWS)]
    docs_df = spark.range(len(sizes)).selectExpr(
        "id AS doc_id",
        "repeat('w ', IF(id % 5 = 0, 40, 1)) AS text",
        "lpad(id, 6, '0') AS source",
    )
    usage_df = mix_sources(
        docs_df, assign_cyclic_weights(docs_df), block_words=10
    ).usage()

    # Single-word sources are sampled three times. The others split the remaining budget by weight.
    weights = [i % 3 + 1 if size > 1 else 0 for i, size in enumerate(sizes)]
    words_per_weight = (sum(sizes) - 3 * sizes.count(1)) / sum(weights)
    targets = [
        row.target for row in sorted(usage_df.select("doc_id", "target").collect())
    ]
    assert targets == pytest.approx(
        [words_per_weight * weight or 3 for weight in weights]
    )


def test_mix_is_empty_when_no_input_source_has_positive_weight(docs):
    mix = mix_sources(docs, {"a": 0, "absent": 2})
    assert {(row.target, row.taken) for row in mix.usage().collect()} == {(0, 0)}
    assert mix.documents().isEmpty()


def test_mixing_handles_edge_case_rows(odd):
    weights_df = assign_cyclic_weights(odd)
    assert_rows_equal(weights_df, [("a", 1.0), ("b", 2.0), (None, 3.0)])
    mix = mix_sources(odd, weights_df)
    usage_rows = mix.usage().collect()
    assert len(usage_rows) == len(EDGE_CASE_ROWS)
    assert [row.taken for row in usage_rows if row.size == 60] == [180] * 3
    rows = mix.documents().collect()
    copy_counts = Counter(row.doc_id for row in rows)
    assert (copy_counts[1], copy_counts[None], copy_counts[5], copy_counts[2]) == (
        6,
        3,
        1,
        0,
    )
    assert_extra_columns_preserved(rows)
