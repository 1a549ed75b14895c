"""Tests for word-level and byte-level substring deduplication against brute-force references."""

import os

import numpy as np
import pytest

from starloom.llm import suffix_dedup
from starloom.llm.corpus import stored
from starloom.llm.induced_sorting import CARRIED, POSITION, build_suffix_array
from starloom.llm.spilling import SpillContext, SpillableBuffer
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)


@pytest.mark.parametrize(
    ("window", "anchor_words", "group_seeds"), [(20, 8, 1000), (12, 2, 5), (6, 6, 3)]
)
def test_seed_and_extend_matches_brute_force(spark, window, anchor_words, group_seeds):
    texts = generate_overlapping_texts(window, 150)
    options = {
        "window": window,
        "anchor_words": anchor_words,
        "group_seeds": group_seeds,
    }
    rows = sorted(
        remove_repeated_passages(create_documents_df(spark, texts), **options).collect()
    )
    expected = brute_force.remove_duplicate_windows(texts, window)
    assert [row.text.split() for row in rows] == expected
    assert [row.n_words - row.n_removed for row in rows] == [
        len(words) for words in expected
    ]


def test_keeps_only_first_occurrence_of_passage(spark, no_broadcasts):
    texts = [
        f"own{i}\n{PASSAGE.replace(' ', ' ' * (1 + i % 2))}  end{i}\t."
        for i in range(90)
    ]
    rows = sorted(
        remove_repeated_passages(
            create_documents_df(spark, texts), group_seeds=10
        ).collect()
    )
    assert [row.text for row in rows] == [
        texts[0],
        *(f"own{i}\nend{i}\t." for i in range(1, 90)),
    ]
    assert [row.removed for row in rows] == [[]] + [[(1, 61)]] * 89


def test_edge_case_passages_are_deduplicated_only_against_earlier_documents(odd):
    rows = remove_repeated_passages(odd).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and None not in [row.text for row in rows]
    assert [(row.doc_id, row.n_removed) for row in rows if row.n_removed] == [
        (None, 60)
    ]
    assert_extra_columns_preserved(rows)


@pytest.mark.parametrize("memory_bytes", [600, 2000, 1 << 20])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 40])
def test_induced_sorting_matches_naive_suffix_sort(tmp_path, memory_bytes, alphabet):
    rng = np.random.default_rng(alphabet)
    segment = rng.integers(1, alphabet + 1, 90, np.int16)
    symbols = np.concatenate(
        [
            segment,
            np.repeat(segment[:20], 9),
            np.tile(segment[:3], 30),
            segment,
            segment[5:],
        ]
    )
    with SpillContext(str(tmp_path), memory_bytes) as spill:
        rows = np.concatenate(
            list(build_suffix_array(SpillableBuffer(spill, [symbols]), 50, spill))
        )
        assert bool(spill.files_made) == (memory_bytes < 1 << 20)
    assert not list(tmp_path.iterdir())

    suffixes = sorted(
        (symbols[start:].tolist() for start in range(len(symbols))), reverse=True
    )
    lcp_lengths = [
        len(os.path.commonprefix(pair))
        for pair in zip([[], *suffixes], suffixes, strict=False)
    ]
    assert rows[:, POSITION].tolist() == [
        len(symbols) - len(suffix) for suffix in suffixes
    ]
    assert rows[:, CARRIED].tolist() == np.minimum(lcp_lengths, 50).tolist()


@pytest.mark.parametrize(
    "options",
    [
        {"length": 200},
        {"length": 40, "max_home_bytes": 300},
        {"length": 9, "memory_bytes": 1 << 16},
    ],
    ids=["plain", "split_homes", "on_disk"],
)
def test_suffix_array_dedup_matches_brute_force(spark, options):
    texts = generate_overlapping_texts(5, 120, ["alpha", "béta", "字字", "x"]) + [
        "z" * 201,
        "y" * 200,
    ]
    rows = sorted(
        remove_repeated_bytes(create_documents_df(spark, texts), **options).collect()
    )
    expected = brute_force.without_repeated_bytes(texts, options["length"])
    assert [(row.kept_bytes, len(row.removed)) for row in rows] == expected
    assert [row.text for row in rows] == [
        kept_bytes.decode(errors="replace") for kept_bytes, _ in expected
    ]


def test_frequent_line_does_not_inflate_intermediate_row_counts(spark, monkeypatch):
    row_counts = {}

    def store_and_count(df, label):
        stored_df = stored(df, label)
        row_counts[label] = stored_df.count()
        return stored_df

    monkeypatch.setattr(suffix_dedup, "stored", store_and_count)
    rng = np.random.default_rng(0)
    shared_line = rng.bytes(80).hex()
    texts = [
        rng.bytes(150).hex() + shared_line + rng.bytes(150).hex() for _ in range(60)
    ]
    texts += [f"<{text[280:480]}>" for text in texts[:5]]
    rows = sorted(
        remove_repeated_bytes(
            create_documents_df(spark, texts), max_home_bytes=1000
        ).collect()
    )
    expected = brute_force.without_repeated_bytes(texts, 200)
    assert [(row.kept_bytes, len(row.removed)) for row in rows] == expected
    assert row_counts["findings"] <= 3 * len(texts)
    assert row_counts["pieces"] <= 5 * len(texts)


def test_repeats_spanning_multiple_chunks_are_fully_removed(spark, no_broadcasts):
    long_text = generate_text(9, 25_000)
    docs_df = create_documents_df(
        spark, [f"<{long_text}>", f"({long_text})", "-" * 10**5]
    )
    rows = sorted(remove_repeated_bytes(docs_df).collect())
    assert [(row.text, len(row.removed)) for row in rows] == [
        ("<>", 1),
        ("()", 1),
        ("", 1),
    ]


def test_edge_case_bytes_are_deduplicated_only_against_other_documents(odd):
    rows = remove_repeated_bytes(odd.union(odd.filter("doc_id = 5"))).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    assert sorted(str(row.doc_id) for row in rows if row.n_removed) == [
        "1",
        "1",
        "None",
    ]
    assert all(row.n_bytes - row.n_removed == len(row.kept_bytes) for row in rows)
    assert_extra_columns_preserved(rows)
