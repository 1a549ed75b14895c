"""Tests for the corpus queries and the five-stage corpus pipeline."""

import hashlib
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from starloom.crosscheck import load_expected_sql
from starloom.llm import queries
from starloom.registry import collect_queries
from starloom.sources.datasets import dataset_path
from tests.builders import executed_plan, make_dataframe
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    generate_text,
)

QUERIES = {**collect_queries(queries), "pipeline": corpus_pipeline.run}
QUERIES_WITHOUT_PYTHON_UDFS = [
    "exact_duplicates",
    "source_mix",
    "boilerplate_lines",
    "quality_verdicts",
]


@pytest.fixture(scope="module")
def small_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(small_dir) -> dict[int, str]:
    table = pq.read_table(dataset_path(small_dir, "documents")).sort_by("doc_id")
    return {row["doc_id"]: row["text"] or "" for row in table.to_pylist()}


def sha256(content) -> str:
    return hashlib.sha256(content).hexdigest()


@pytest.mark.parametrize("name", [*QUERIES_WITHOUT_PYTHON_UDFS, "repeated_passages"])
def test_query_matches_reference_sql_and_uses_scalable_plans(
    spark, sample_dir, written_plans, name
):
    result_df = QUERIES[name](spark, sample_dir)
    if sql := load_expected_sql(QUERIES[name]):
        assert_matches_sql(result_df, sql, sample_dir)
    plans = "".join([*written_plans, executed_plan(result_df)])
    forbidden_operators = [
        "Cartesian",
        "NestedLoop",
        *(["Python", "Arrow"] if name in QUERIES_WITHOUT_PYTHON_UDFS else []),
    ]
    assert not [operator for operator in forbidden_operators if operator in plans]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, small_dir, tmp_path, name):
    for table_name in ("documents", "labels"):
        empty_table = pq.read_table(dataset_path(small_dir, table_name)).slice(0, 0)
        pq.write_table(empty_table, dataset_path(str(tmp_path), table_name))
    assert QUERIES[name](spark, str(tmp_path)).collect() == []


def test_token_digests_match_reference_tokenizer(spark, small_dir, texts, tokenizer):
    tokens_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    assert_rows_equal(
        queries.bpe_round_trip(spark, small_dir),
        [
            (
                doc_id,
                len(token_ids),
                sha256(np.array(token_ids, "<u4")),
                sha256(texts[doc_id].encode()),
            )
            for doc_id, token_ids in tokens_by_doc.items()
        ],
    )
    tokens_with_eos = [
        np.array([*token_ids, 0], "<u4") for token_ids in tokens_by_doc.values()
    ]
    offsets = np.cumsum([0, *map(len, tokens_with_eos)])[:-1].tolist()
    expected = zip(
        tokens_by_doc,
        offsets,
        map(len, tokens_with_eos),
        map(zlib.crc32, tokens_with_eos),
        strict=True,
    )
    assert_rows_equal(queries.token_file_index(spark, small_dir), expected)


def test_repeated_bytes_and_near_duplicates_match_brute_force(spark, small_dir, texts):
    doc_ids = list(texts)
    doc_texts = list(texts.values())
    deduplicated = brute_force.without_repeated_bytes(doc_texts, 200)
    assert_rows_equal(
        queries.repeated_bytes(spark, small_dir).select(
            "doc_id", "n_spans", "kept_sha256"
        ),
        [
            (doc_id, span_count, sha256(kept_bytes))
            for doc_id, (kept_bytes, span_count) in zip(
                doc_ids, deduplicated, strict=True
            )
        ],
    )
    component_ids = (
        doc_ids[min_index]
        for min_index in brute_force.find_near_duplicate_components(doc_texts, 4)
    )
    groups_df = queries.near_duplicates(spark, small_dir).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(groups_df, zip(doc_ids, component_ids, strict=True))


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    clean_texts = {doc_id: generate_text(doc_id, 60) for doc_id in range(12)}
    rows = [
        (doc_id, text, "a" if doc_id < 8 else "b")
        for doc_id, text in clean_texts.items()
    ]
    rows += [(20, "too short", "b"), (21, "again " * 50, "b")]
    rows += [(22, clean_texts[9], "b"), (23, f"{clean_texts[10]} edited", "b")]
    make_dataframe(spark, DOCUMENT_SCHEMA, rows).write.parquet(
        dataset_path(str(tmp_path), "documents")
    )

    encoded_rows = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(row.source for row in encoded_rows) == {"a": 4, "b": 8}
    assert all(
        tokenizer.decode(row.token_ids) == clean_texts[row.doc_id]
        for row in encoded_rows
    )


@pytest.mark.parametrize(
    ("stage", "counts"),
    [
        (corpus_pipeline.filter_quality, [6]),
        (corpus_pipeline.drop_exact_copies, [5]),
        (corpus_pipeline.drop_near_copies, [8]),
        (corpus_pipeline.mix, [10, 11, 12]),
        (corpus_pipeline.encode, [10]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, odd, stage, counts):
    result_df = stage(spark, odd, "unused")
    rows = result_df.collect()
    assert len(rows) in counts
    assert result_df.dtypes == odd.dtypes or stage is corpus_pipeline.encode
    assert_extra_columns_preserved(rows)
