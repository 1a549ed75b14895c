"""Tests for cross-site boilerplate removal and per-host quality rules."""

import pytest
from pyspark.sql import functions as F

from starloom.llm.line_dedup import remove_boilerplate, find_cross_site_lines
from starloom.llm.quality_rules import QualityRules, assess_quality
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import brute_force
from tests.llm.texts import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    PASSAGE,
    assert_extra_columns_preserved,
    create_documents_df,
    generate_overlapping_texts,
    generate_text,
)


def test_boilerplate_threshold_counts_sites_not_documents(spark):
    rows = [(doc_id, "home\nLocal news", "a") for doc_id in range(5)]
    rows += [
        (5, "own\n\n HOME\r\nhome", "b"),
        (6, "Home", None),
        (7, "\nLocal news", None),
    ]
    cleaned_df = remove_boilerplate(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), min_sites=3
    ).filter("doc_id >= 4")
    assert_rows_equal(
        cleaned_df.select("text", "n_lines", "removed_lines"),
        [
            ("Local news", 2, [0]),
            ("own\n", 4, [2, 3]),
            ("", 1, [0]),
            ("\nLocal news", 2, []),
        ],
    )


@pytest.mark.parametrize("sketch_bits", [4, 10])
def test_site_counts_are_exact_near_threshold(spark, sketch_bits):
    lines_df = spark.range(1, 600).selectExpr(
        "id AS line_hash", "explode(sequence(1000 * id + 1, 1001 * id)) AS site_hash"
    )
    assert_rows_equal(
        find_cross_site_lines(lines_df, 200, sketch_bits), zip(range(200, 600))
    )


def test_boilerplate_removal_preserves_edge_case_rows(odd, no_broadcasts):
    rows = remove_boilerplate(
        odd.withColumn("n_lines", F.lit("old")), min_sites=2
    ).collect()
    expected = [
        (doc_id, "" if text == PASSAGE else text) for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(map(repr, expected)) == sorted(
        repr((row.doc_id, row.text)) for row in rows
    )
    assert {row.n_lines for row in rows} == {1, 2}
    assert_extra_columns_preserved(rows)


def test_quality_metrics_match_brute_force(spark):
    texts = [
        *generate_overlapping_texts(1, 40, "abcdefgh"),
        None,
        "a\n \na\n \nA\na",
        "#é<😀> &\x0b|",
        "a " * 6,
    ]
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    metrics_df = assess_quality(create_documents_df(spark, texts)).select(
        "doc_id", *columns
    )
    assert_rows_equal(
        metrics_df,
        [
            (doc_id, *brute_force.compute_text_metrics(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_removes_templates_per_host_and_rejects_thin_pages(spark, no_broadcasts):
    template = generate_text(0, 50)
    bodies = [generate_text(1, 9), generate_text(2, 12), generate_text(3, 13)]
    rows = [(doc_id, f"{template}\n{body}", "a") for doc_id, body in enumerate(bodies)]
    rows += [(doc_id, f"{template}\ncopied", "b") for doc_id in range(3, 7)]
    quality_df = assess_quality(
        make_dataframe(spark, DOCUMENT_SCHEMA, rows), QualityRules(max_line_documents=2)
    )
    assert_rows_equal(
        quality_df.select("text", "n_template_words", "base_failed", "kept"),
        [(body, 50, False, body == bodies[2]) for body in bodies]
        + [(f"{template}\ncopied", 0, False, True)] * 4,
    )


def test_assesses_quality_of_every_edge_case_row(odd):
    rows = assess_quality(odd.withColumn("KEPT", F.lit("old"))).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(row.kept == bool(brute_force.words(row.text)) for row in rows)
    assert_extra_columns_preserved(rows)
