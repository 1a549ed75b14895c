"""Shared fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from starloom.llm.text_runs import read_tokenizer
from tests.llm.texts import create_edge_case_df


@pytest.fixture(autouse=True)
def few_partitions(settings) -> None:
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def no_broadcasts(settings) -> None:
    """Disable automatic broadcasts to force the salted joins used on a large corpus."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})


@pytest.fixture
def odd(spark) -> DataFrame:
    return create_edge_case_df(spark)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(None))
