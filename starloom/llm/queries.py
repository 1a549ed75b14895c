"""Queries that run each corpus operator on the ``documents`` dataset, one row per document."""

import hashlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import quality_rules, toxicity
from starloom.llm.batches import make_arrow_udf, flatten_lists
from starloom.llm.bpe import BpeCodec
from starloom.llm.corpus import normalize_whitespace
from starloom.llm.exact_dedup import DigestIndex
from starloom.llm.line_dedup import remove_boilerplate
from starloom.llm.minhash_dedup import NearDedupConfig, find_near_duplicate_groups
from starloom.llm.mixing import assign_cyclic_weights, mix_sources
from starloom.llm.substring_dedup import remove_repeated_passages
from starloom.llm.suffix_dedup import remove_repeated_bytes
from starloom.llm.token_files import read_token_files, write_token_files
from starloom.sources.datasets import dataset_path
from starloom.workspace import scratch_folder

_DECODE_BATCH_SIZE = 256


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify which document to keep among duplicates that differ only in whitespace."""
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    return index.add(_read_documents(spark, data_dir), delivery=data_dir)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    codec = BpeCodec(spark)
    vocabulary = codec.vocabulary

    def compute_digests(token_lists: pa.Array) -> pa.Array:
        token_ids, offsets = flatten_lists(token_lists)
        token_ids = token_ids.astype("<i4", copy=False)
        decoded_texts = (
            text
            for start in range(0, len(token_lists), _DECODE_BATCH_SIZE)
            for text in vocabulary.value.decode(
                token_lists.slice(start, _DECODE_BATCH_SIZE)
            ).to_pylist()
        )
        rows = [
            {
                "n_tokens": stop - start,
                "ids_sha256": hashlib.sha256(token_ids[start:stop]).hexdigest(),
                "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
            }
            for (start, stop), text in zip(
                pairwise(offsets.tolist()), decoded_texts, strict=True
            )
        ]
        return pa.array(rows)

    # Chained UDFs run in one Python worker, so the token ids avoid a round trip through the JVM.
    return_type = "struct<n_tokens: bigint, ids_sha256: string, decoded_sha256: string>"
    summary = make_arrow_udf(spark, compute_digests, return_type)(codec.encode("text"))
    docs = _read_documents(spark, data_dir)
    return docs.select("doc_id", summary.alias("summary")).select("doc_id", "summary.*")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in previously seen 20-word windows and hash the rest."""
    cleaned = remove_repeated_passages(_read_documents(spark, data_dir), window=20)
    digest = F.sha2(normalize_whitespace(F.col("text")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on four-word shingles."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), NearDedupConfig(shingle_words=4)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicated 200-byte substrings and hash the rest."""
    return remove_repeated_bytes(_read_documents(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document, weighting sources 1, 2, 3, 1, ... in name order."""
    docs = _read_documents(spark, data_dir)
    return mix_sources(docs, assign_cyclic_weights(docs)).usage()


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files and return each document's offset, token count and token id checksum."""
    output_dir = scratch_folder(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), output_dir, end_id=0)
    tokens_df = read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels from training."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = _read_documents(spark, data_dir)
    labels = spark.read.parquet(dataset_path(data_dir, "labels"))
    scored = toxicity.train(docs, labels.filter(~is_held_out)).score(
        docs, threshold=0.7
    )
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    cleaned = remove_boilerplate(_read_documents(spark, data_dir))
    num_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", num_removed, "text")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes after template line removal."""
    return quality_rules.assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_template_lines",
        "n_template_words",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, "documents"))
