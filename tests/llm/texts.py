"""Synthetic test documents covering typical inputs and edge cases."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_dataframe

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = [
    "place",
    "row_hash",
    "_given_1",
    "size",
    "count",
    "spans",
    "host",
    "cut",
    "a.b",
    "x y",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate a deterministic sequence of random words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefgé", k=rng.randint(3, 7))) for _ in range(num_words)
    )


def generate_overlapping_texts(
    seed: int, num_documents: int, vocabulary: str = "abc"
) -> list[str]:
    """Generate small-vocabulary texts with overlapping repeats by reusing slices of earlier text."""
    rng, word_lists = random.Random(seed), [[]]
    for _ in range(num_documents):
        words = []
        for _ in range(rng.randint(0, 5)):
            source_words = rng.choice([*word_lists, words])
            start = rng.randint(0, 20)
            words += source_words[start : start + rng.randint(0, 40)]
            words += rng.choices(vocabulary, k=rng.randint(1, 4)) * rng.choice(
                [1, 1, 2, 7]
            )
        word_lists.append(words)
    return [" ".join(words) for words in word_lists]


def create_documents_df(
    spark: SparkSession, texts: Iterable[str | None], source: str = "s"
) -> DataFrame:
    """Create a documents DataFrame with sequential IDs from 0, coalesced to three partitions."""
    return make_dataframe(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, text, source) for doc_id, text in enumerate(texts)],
    ).coalesce(3)


PASSAGE = generate_text(1, 60)
LONG_TEXT = generate_text(2, 60_000)

EDGE_CASE_ROWS = [
    (1, PASSAGE, "a"),
    (1, PASSAGE, "a"),
    (None, PASSAGE, None),
    (2, None, "a"),
    (3, "", None),
    (4, " \n\t", "b"),
    (5, LONG_TEXT, "b"),
    (6, generate_text(3, 30), "b"),
    (6, generate_text(4, 30), "b"),
    (None, None, None),
]


def create_edge_case_df(spark: SparkSession) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with extra columns, each set to its own name."""
    return (
        make_dataframe(spark, DOCUMENT_SCHEMA, EDGE_CASE_ROWS)
        .coalesce(2)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_extra_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
