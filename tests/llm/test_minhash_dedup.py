"""Tests for MinHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from starloom.llm import minhash_dedup
from starloom.llm.minhash_dedup import (
    NearDedupConfig,
    find_near_duplicate_groups,
    remove_near_duplicates,
)
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    LONG_TEXT,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = str(rng.random())
    return " ".join(words)


@pytest.mark.parametrize("block_nodes", [256, 6])
def test_groups_match_brute_force(spark, block_nodes):
    rng, texts = random.Random(1), [generate_text(seed, 100) for seed in range(4)]
    for _ in range(150):
        texts.append(
            apply_random_edits(
                rng.choice([texts[0], *texts[-3:]]), rng, rng.randint(0, 4)
            )
        )
    # The last two pairs have Jaccard similarities of exactly 80% and just under 80%.
    texts += ["A b", "a\tB", "É", "é", LONG_TEXT, f"{LONG_TEXT} more"]
    texts += [
        generate_text(7, 11),
        generate_text(7, 13),
        generate_text(8, 82),
        generate_text(8, 102),
    ]

    config = NearDedupConfig(shingle_words=4, block_nodes=block_nodes)
    components = brute_force.find_near_duplicate_components(texts, 4)
    shingle_counts = [len(brute_force.shingles(text, 4)) for text in texts]
    assert_rows_equal(
        find_near_duplicate_groups(create_documents_df(spark, texts), config),
        [
            (doc_id, shingle_counts[doc_id], component_id, component_id == doc_id)
            for doc_id, component_id in enumerate(components)
        ],
    )


@pytest.mark.parametrize("longer_first", [False, True])
def test_links_pairs_that_differ_by_a_frequent_passage(
    spark, monkeypatch, longer_first
):
    original_spanning_links = minhash_dedup._spanning_links

    def sort_and_link(nodes, config):
        order = "descending" if longer_first else "ascending"
        return original_spanning_links(nodes.sort_by([("text", order)]), config)

    # Fix the row order within each cell, which would otherwise depend on the shuffle.
    monkeypatch.setattr(minhash_dedup, "_spanning_links", sort_and_link)
    # Each pair shares 100 of its 121 to 125 shingles, a Jaccard similarity of 80% to 83%.
    texts = []
    for i in range(150):
        texts += [
            generate_text(i, 104),
            f"{generate_text(i, 104)} {generate_text(1000 + i % 3, 21 + i % 5)}",
        ]

    components = brute_force.find_near_duplicate_components(texts, 5)
    assert len(set(components)) == 150
    groups_df = find_near_duplicate_groups(create_documents_df(spark, texts))
    assert_rows_equal(
        groups_df.select("doc_id", "component_id"), list(enumerate(components))
    )


def test_large_group_is_connected_without_generating_block_pairs(
    spark, no_broadcasts, monkeypatch
):
    row_counts = []
    original_block_pairs = minhash_dedup._block_pairs

    def spy_block_pairs(members_df):
        row_counts.append((cells_df := original_block_pairs(members_df)).count())
        return cells_df

    monkeypatch.setattr(minhash_dedup, "_block_pairs", spy_block_pairs)
    texts = [f"{generate_text(1, 80)} {i}" for i in range(400)]
    groups_df = find_near_duplicate_groups(
        create_documents_df(spark, texts), NearDedupConfig(block_nodes=20)
    )
    assert_rows_equal(groups_df.select("component_id"), [(0,)] * 400)
    assert row_counts == [0]


def test_edge_case_rows_deduplicate_to_one_row_per_group(odd):
    groups_df = find_near_duplicate_groups(odd).select("doc_id", "component_id", "kept")
    expected_kept = [
        (doc_id, doc_id, True) for doc_id in (1, 1, 2, 3, 4, 5, 6, 6, None)
    ]
    assert_rows_equal(groups_df, [(None, 1, False), *expected_kept])
    rows = remove_near_duplicates(odd).collect()
    assert Counter(row.doc_id for row in rows) == Counter([1, 2, 3, 4, 5, 6, 6, None])
    assert_extra_columns_preserved(rows)
