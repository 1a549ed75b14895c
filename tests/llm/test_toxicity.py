"""Tests for the toxicity model on held-out documents. The toxic terms are made-up words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.llm import queries, toxicity
from starloom.sources.datasets import dataset_path
from tests.builders import make_dataframe
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_text,
)


@pytest.fixture(scope="module")
def examples(spark) -> tuple:
    toxic_phrases = (
        f"Grumb{i}, {generate_text(-i, 3)} grumb" if i % 4 == 0 else ""
        for i in range(200)
    )
    docs_df = create_documents_df(
        spark,
        [f"{generate_text(i, 50)} {phrase}" for i, phrase in enumerate(toxic_phrases)],
    )
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)] + [
        (None, 1),
        (1, None),
        (0, 0),
    ]
    return docs_df, make_dataframe(spark, "doc_id bigint, toxic int", labels)


@pytest.fixture(scope="module")
def model(examples) -> toxicity.ToxicityModel:
    return toxicity.train(*examples)


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    scores_df = queries.toxicity_scores(spark, large_dir).filter("held_out")
    labeled_df = scores_df.join(
        spark.read.parquet(dataset_path(large_dir, "labels")), "doc_id"
    )
    assert labeled_df.filter("predicted = 1").agg(F.avg("toxic")).first()[0] >= 0.98
    # Low-quality documents can be labeled toxic without containing any toxic term.
    recall_df = labeled_df.filter("toxic = 1").selectExpr(
        "avg(predicted)", "avg(predicted) FILTER (WHERE quality = 1)"
    )
    overall_recall, high_quality_recall = recall_df.first()
    assert overall_recall >= 0.88 and high_quality_recall >= 0.95


def test_detects_unseen_toxic_term_variant_regardless_of_document_length(spark, model):
    text = f"{generate_text(900, 25)} (GRUMBLISH!) "
    rows = sorted(
        model.score(
            create_documents_df(spark, [text, text * 400, generate_text(901, 25)])
        ).collect()
    )
    assert [row.predicted for row in rows] == [1, 1, 0]
    assert rows[0].evidence == pytest.approx(rows[1].evidence, rel=0.1)


def test_language_model_probabilities_sum_to_one_for_every_context(model):
    tokens = np.arange(len(model.stems) + 2)
    for language_model in (model.toxic, model.ordinary):
        totals = [
            language_model.probability(context << 32 | tokens).sum()
            for context in tokens
        ]
        assert totals == pytest.approx(np.ones(len(tokens)))


def test_training_sample_respects_max_class_bytes(examples):
    sample_df = toxicity._sample_training_docs(*examples, max_class_bytes=3000)
    bytes_by_label = dict(
        sample_df.groupBy("toxic").agg(F.sum(F.octet_length("text"))).collect()
    )
    assert all(2500 < bytes_by_label[label] <= 3000 for label in (True, False))


def test_scoring_and_training_handle_edge_case_rows(spark, odd, model):
    rows = model.score(odd.withColumn("score", F.lit("old"))).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) and all(
        0 <= row.score < 0.1 for row in rows
    )
    assert {row.score for row in rows if row.evidence is None} == {0}
    assert_extra_columns_preserved(rows)

    labels_df = make_dataframe(
        spark, "doc_id bigint, toxic int", [(1, 0), (2, 1), (3, 1), (6, 0)]
    )
    scores_df = toxicity.train(odd, labels_df).score(odd).filter("evidence IS NOT NULL")
    assert len({row.score for row in scores_df.collect()}) == 1
