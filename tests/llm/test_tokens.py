"""Tests for BPE and token files, using the ``tokenizers`` library as the reference."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from starloom.llm import text_runs
from starloom.llm.bpe import BpeCodec, Vocabulary
from starloom.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_text

TEXT_FRAGMENTS = [
    "the",
    "aaa",
    "'s",
    "'ll",
    "'",
    "00",
    "=",
    "<|endoftext|>",
    "<|end",
    "😀",
    "字",
    "՘",
]
TEXT_FRAGMENTS += [" ", " ", "\n", "\t", " ", " ", "　", "\x85", "\x1c", "\x00", "é"]
TEXT_STRATEGY = strategies.lists(
    strategies.sampled_from(TEXT_FRAGMENTS) | strategies.text(max_size=3)
).map("".join)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary(json.loads(text_runs.read_tokenizer(None)))


def encode_text(tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None, derandomize=True)
@given(texts=strategies.lists(TEXT_STRATEGY, min_size=1, max_size=5))
def test_encoding_matches_reference_tokenizer_and_round_trips(
    vocabulary, tokenizer, texts
):
    encoded = vocabulary.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == [encode_text(tokenizer, text) for text in texts]
    assert vocabulary.decode(encoded).to_pylist() == texts


def test_encoding_handles_long_words_and_full_cache(vocabulary, tokenizer, monkeypatch):
    monkeypatch.setattr(text_runs, "_CACHE_BYTES", 2000)
    for text in (
        "a" * 100_001,
        generate_text(1, 9000).replace(" ", ""),
        " " * 5000,
        *[generate_text(2, 500)] * 2,
    ):
        assert vocabulary.encode(pa.array([text])).to_pylist() == [
            encode_text(tokenizer, text)
        ]


def test_falls_back_to_exact_merge_only_when_fast_path_fails(vocabulary, monkeypatch):
    merged_words = []
    original_merge = vocabulary.merge_exactly
    monkeypatch.setattr(
        vocabulary,
        "merge_exactly",
        lambda word: merged_words.append(word) or original_merge(word),
    )
    vocabulary.encode(pa.array([" tokenization of unbelievably thtionwhing words"]))
    assert merged_words == [b" thtionwhing"]


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference_tokenizer(
    vocabulary, tokenizer
):
    sequences = np.random.default_rng(0).integers(90, 260, (200, 5)).tolist() + [
        [50256, 60000],
        [],
    ]
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in sequences]
    assert vocabulary.decode(pa.array([*sequences, None])).to_pylist() == [
        *expected,
        "",
    ]


def test_rejects_unsupported_tokenizer():
    tokenizer_config = json.loads(text_runs.read_tokenizer(None)) | {
        "normalizer": {"type": "Lowercase"}
    }
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(tokenizer_config)


def test_codec_round_trips_edge_case_rows(spark, odd, tokenizer):
    codec = BpeCodec(spark)
    rows = odd.select(
        "text", codec.encode("text"), codec.decode(codec.encode("text"))
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(
        (ids, decoded) == (encode_text(tokenizer, text), text or "")
        for text, ids, decoded in rows
    )


def test_token_files_store_flat_ids_in_document_order(spark, tmp_path, tokenizer):
    texts = [generate_text(i, i) + "".join(TEXT_FRAGMENTS[i % 20 :]) for i in range(60)]
    expected = [[*encode_text(tokenizer, text), 7] for text in texts]
    output_dir = str(tmp_path / "my tokens")
    write_token_files(
        create_documents_df(spark, texts).repartition(3), output_dir, end_id=7, shards=4
    )
    # Simulate an orphan file left by a task attempt on a lost executor.
    Path(output_dir, "shard-000001-lost.bin").write_bytes(b"\1\2")

    shards = sorted(read_manifest(spark, output_dir).collect())
    flat_ids = np.concatenate(
        [np.memmap(f"{output_dir}/{shard.name}.bin", "<u2", "r") for shard in shards]
    )
    offsets_by_shard = [
        shard.base + np.memmap(f"{output_dir}/{shard.name}.idx", "<u8", "r")[:-1]
        for shard in shards
    ]
    assert len(shards) == 4 and flat_ids.tolist() == [
        token_id for ids in expected for token_id in ids
    ]
    expected_offsets = np.cumsum([0, *map(len, expected)])[:-1].tolist()
    assert np.concatenate(offsets_by_shard).tolist() == expected_offsets
    rows = sorted(read_token_files(spark, output_dir).collect())
    assert rows == [
        (doc_id, expected_offsets[doc_id], len(ids), ids)
        for doc_id, ids in enumerate(expected)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(create_documents_df(spark, texts), output_dir)


def test_writes_all_edge_case_rows_with_null_doc_ids_last(
    spark, tmp_path, odd, tokenizer
):
    write_token_files(odd, str(tmp_path), end_id=70_000)
    rows = (
        read_token_files(spark, str(tmp_path), packed=True).orderBy("start").collect()
    )
    assert [row.doc_id for row in rows] == [1, 1, 2, 3, 4, 5, 6, 6, None, None]
    written_token_ids = sorted(
        np.frombuffer(row.token_ids, "<u4").tolist() for row in rows
    )
    assert written_token_ids == sorted(
        [*encode_text(tokenizer, text), 70_000] for _, text, _ in EDGE_CASE_ROWS
    )
