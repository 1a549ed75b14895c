"""CLI commands that run the corpus operators on documents stored in Parquet."""

from pyspark.sql import DataFrame, SparkSession

from starloom import cli
from starloom.llm import quality_rules, queries, toxicity
from starloom.llm.bpe import BpeCodec
from starloom.llm.exact_dedup import DigestIndex
from starloom.llm.line_dedup import remove_boilerplate
from starloom.llm.minhash_dedup import NearDedupConfig, remove_near_duplicates
from starloom.llm.mixing import mix_sources
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.suffix_dedup import remove_repeated_bytes
from starloom.llm.token_files import write_token_files
from starloom.registry import collect_queries


def quality(spark: SparkSession, *, docs: str, host: str = "source") -> DataFrame:
    """Remove each host's template lines, and keep the documents that pass the quality rules."""
    return quality_rules.filter_by_quality(spark.read.parquet(docs), host=host)


def line_dedup(
    spark: SparkSession, *, docs: str, site: str = "source", min_sites: int = 10
) -> DataFrame:
    """Remove boilerplate lines that appear on many sites."""
    return remove_boilerplate(spark.read.parquet(docs), site=site, min_sites=min_sites)


def exact_dedup(
    spark: SparkSession, *, docs: str, index: str, delivery: str
) -> DataFrame:
    """Deduplicate a named delivery against a digest index, and index its new texts."""
    return DigestIndex(spark, index).new_documents(spark.read.parquet(docs), delivery)


def near_dedup(
    spark: SparkSession, *, docs: str, shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep one document from each cluster of near-duplicates."""
    return remove_near_duplicates(
        spark.read.parquet(docs), NearDedupConfig(shingle_words, min_percent)
    )


def substring_dedup(spark: SparkSession, *, docs: str, window: int = 20) -> DataFrame:
    """Deduplicate passages at least one word window long, keeping the first occurrence."""
    return remove_repeated_passages(spark.read.parquet(docs), window=window)


def suffix_dedup(spark: SparkSession, *, docs: str, length: int = 200) -> DataFrame:
    """Remove all occurrences of repeated substrings that meet a minimum length in bytes."""
    return remove_repeated_bytes(spark.read.parquet(docs), length=length).drop(
        "kept_bytes"
    )


def score_toxicity(spark: SparkSession, *, docs: str, labels: str) -> DataFrame:
    """Train a toxicity model on the labelled documents, then score all documents."""
    docs_df = spark.read.parquet(docs)
    return toxicity.train(docs_df, spark.read.parquet(labels)).score(docs_df)


def mix(
    spark: SparkSession, *, docs: str, weights: str, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """Downsample or upsample documents to match the weights in a source,weight CSV file."""
    weights_df = spark.read.csv(
        weights, "source string, weight double", mode="FAILFAST"
    )
    docs_df = spark.read.parquet(docs)
    return mix_sources(
        docs_df, weights_df, max_repeats=max_repeats, seed=seed
    ).documents()


def encode(
    spark: SparkSession, *, docs: str, tokenizer: str | None = None
) -> DataFrame:
    """Add a column with each document's BPE token ids."""
    token_ids = BpeCodec(spark, tokenizer).encode("text")
    return spark.read.parquet(docs).withColumn("token_ids", token_ids)


def token_files(
    spark: SparkSession,
    *,
    docs: str,
    output: str,
    tokenizer: str | None = None,
    end_id: int = 0
) -> None:
    """Write the documents as flat files of token ids with their offsets."""
    write_token_files(
        spark.read.parquet(docs), output, tokenizer_path=tokenizer, end_id=end_id
    )


COMMANDS = {
    "quality": quality,
    "line-dedup": line_dedup,
    "exact-dedup": exact_dedup,
    "near-dedup": near_dedup,
    "substring-dedup": substring_dedup,
    "suffix-dedup": suffix_dedup,
    "toxicity": score_toxicity,
    "mix": mix,
    "encode": encode,
    "token-files": token_files,
}


def main(argv: list[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    description = "Training data for language models on Spark."
    cli.main(
        argv,
        cli.build_parser(
            "starloom.llm", description, COMMANDS, collect_queries(queries)
        ),
    )
