"""Corpus preprocessing: quality filtering, exact and near deduplication, mixing and tokenization.

Each stage consumes the previous stage's output. All stages except the last preserve their input
columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import quality_rules
from starloom.llm.bpe import BpeCodec
from starloom.llm.corpus import with_doc_key, storing_only, with_results
from starloom.llm.exact_dedup import DigestIndex
from starloom.llm.minhash_dedup import remove_near_duplicates
from starloom.llm.mixing import assign_cyclic_weights, mix_sources
from starloom.sources.datasets import dataset_path
from starloom.workspace import scratch_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop short, repetitive and boilerplate-heavy documents.

    Null and empty texts are dropped. Null ids, null sources and duplicate rows are kept.
    ``n_chars`` is recomputed from the cleaned text.
    """
    filtered_docs = quality_rules.filter_by_quality(docs)
    if "n_chars" not in docs.columns:
        return filtered_docs
    return filtered_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest. Null is treated as empty."""
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    return index.new_documents(docs, delivery=sf_dir)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that share 80% of their shingles, keeping the lowest id (nulls last).

    Texts without words never match another text and are always kept.
    """
    return remove_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match source weights 1, 2, 3, 1, ... assigned in name order.

    The null source sorts last, every row counts regardless of id, and texts without words are
    dropped.
    """
    return mix_sources(docs, assign_cyclic_weights(docs)).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded_docs = with_doc_key(docs).withColumn("ids", BpeCodec(spark).encode("text"))
    token_count = F.size("ids").cast("bigint")
    return with_results(
        encoded_docs, docs, token_ids=F.col("ids"), n_tokens=token_count
    ).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("minhash_near_dedup", drop_near_copies),
    ("source_mixing", mix),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` dataset, writing intermediate results to Parquet."""
    docs = spark.read.parquet(dataset_path(sf_dir, "documents"))
    *intermediate_stages, (_, final_stage) = STAGES
    for name, stage in intermediate_stages:
        with storing_only(spark, name) as materialize_output:
            docs = materialize_output(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
