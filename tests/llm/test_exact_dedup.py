"""Tests for incremental exact deduplication across batches using the digest index."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.exact_dedup import DigestIndex, text_digest
from tests.builders import executed_plan, make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    assert_extra_columns_preserved,
    create_documents_df,
)


@pytest.fixture
def index(spark, tmp_path) -> DigestIndex:
    return DigestIndex(spark, str(tmp_path / "the team's index"), buckets=4)


def test_earlier_batches_take_precedence_and_reruns_are_idempotent(
    spark, tmp_path, index
):
    first_result_df = index.add(
        create_documents_df(spark, ["a b", "a\x0b\nb", " ab ", "a b"]), "monday"
    )
    expected = [(0, 1, 3, False), (1, 1, 3, True), (2, 1, 3, False), (3, 3, 1, True)]
    assert_rows_equal(first_result_df.drop("text_sha256"), expected)

    reopened_index = DigestIndex(spark, str(tmp_path / "the team's index"))
    second_batch_df = make_dataframe(
        spark, DOCUMENT_SCHEMA, [(1, "a     b", "s"), (8, "new", "s"), (9, "new", "s")]
    )
    for _ in range(2):
        second_result_df = reopened_index.add(second_batch_df, "tuesday").select(
            "doc_id", "keep_id", "kept"
        )
        assert_rows_equal(
            second_result_df, [(1, 1, False), (8, 8, True), (9, 8, False)]
        )
    assert index.entries().count() == 3
    assert_rows_equal(
        index.compacted(str(tmp_path / "copy"), 2).entries(), index.entries().collect()
    )
    with pytest.raises(ValueError, match="4 buckets"):
        DigestIndex(spark, str(tmp_path / "the team's index"), buckets=8)


def test_anti_join_shuffles_only_incoming_batch(spark, index, settings):
    index.add(create_documents_df(spark, "abc"), "first")
    settings({"spark.sql.adaptive.enabled": "false"})
    digests_df = create_documents_df(spark, "cd").select(
        text_digest(F.col("text")).alias("digest"), "text"
    )
    unseen_df = index.unseen(digests_df)
    plan = executed_plan(unseen_df)
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert_rows_equal(unseen_df.select("text"), [("d",)])


def test_edge_case_rows_deduplicate_to_one_row_per_text(odd, index, no_broadcasts):
    result_df = index.add(odd, "odd")
    assert result_df.count() == odd.count()
    deduplicated_df = result_df.filter("kept").select("doc_id", "group_size")
    assert_rows_equal(deduplicated_df, [(1, 3), (4, 4), (5, 1), (6, 1), (6, 1)])
    rows = index.new_documents(odd, "odd").collect()
    assert sorted(row.doc_id for row in rows) == [1, 4, 5, 6, 6]
    assert_extra_columns_preserved(rows)
