"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic text.

A text's ``evidence`` is its mean per-word log-likelihood ratio between the toxic and non-toxic
models. Platt scaling maps it to a score between 0 and 1.

Most words in toxic text are non-toxic, so with an open vocabulary, sampling noise would outweigh
the few discriminative words. The vocabulary is therefore limited to the words and prefixes (stems)
whose continuation counts differ significantly between the classes. A rare word maps to its longest
matching stem, and all other words share one out-of-vocabulary token, so neither model distinguishes
between them. Each model backs off from bigrams to its own continuation counts, then to shared ones.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    make_arrow_udf,
    to_binary_array,
    flatten_bytes,
    map_batches,
    split_ranges_by_bytes,
    slice_text_batches,
)
from starloom.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    deduplicate_by_doc_key,
    stored,
    with_results,
)
from starloom.llm.hashing import find_word_boundaries
from starloom.llm.prefix_sums import with_exclusive_prefix_sum
from starloom.operators.joins import lookup
from starloom.workspace import tidy_scratch

DISCOUNT = 0.75

_STRIP_CHARS = string.whitespace + string.punctuation + "¡¿«»‘’“”„…"
_WORD_END = " "
_STEM_SIZES = range(3, 13)
_OTHER, _START, _FIRST_STEM = range(3)
_MIN_DOCUMENT_BYTES = 256
_SAMPLE_BUCKETS = 256
_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class ToxicityModel:
    """The vocabulary, both language models and Platt scaling parameters. Built by :func:`train`."""

    stems: pa.Array
    toxic: KneserNey
    ordinary: KneserNey
    slope: float = 0.0
    intercept: float = 0.0

    def score(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """Add ``evidence``, ``score`` and ``predicted`` (1 if ``score >= threshold``) to every row.

        Scores depend only on the full text, not on ids, duplicate rows or other columns. Null or
        blank text gets null evidence and a score of 0. Existing result columns are overwritten.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def compute_evidence(texts: pa.Array) -> pa.Array:
            chunks = [
                broadcast_model.value.evidence(texts[row_range])
                for row_range in split_ranges_by_bytes(texts, _SLICE_BYTES)
            ]
            return pa.array(np.concatenate(chunks), from_pandas=True)

        evidence_udf = make_arrow_udf(docs.sparkSession, compute_evidence, "double")
        odds_against = F.exp(-(self.slope * F.col("evidence") + self.intercept))
        score = F.coalesce(1 / (1 + odds_against), F.lit(0.0))
        return with_results(
            with_doc_key(docs).withColumn("evidence", evidence_udf("text")),
            docs,
            evidence=F.col("evidence"),
            score=score,
            predicted=(score >= threshold).cast("int"),
        )

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean per-word log-likelihood ratio, or NaN if it has no words."""
        bigrams, offsets = _encode_bigrams(texts, self.stems)
        codes, unique_bigrams = pd.factorize(bigrams)
        log_ratios = np.log(
            self.toxic.probability(unique_bigrams)
            / self.ordinary.probability(unique_bigrams)
        )
        word_counts = np.diff(offsets)
        totals = np.bincount(
            np.repeat(np.arange(len(texts)), word_counts), log_ratios[codes], len(texts)
        )
        return totals / np.where(word_counts > 0, word_counts, np.nan)


class KneserNey:
    """An interpolated Kneser-Ney model over bigrams encoded as ``context << 32 | token``."""

    def __init__(self, counts: pd.Series, shared_probs: np.ndarray):
        self._counts = counts
        contexts, tokens = np.divmod(counts.index.to_numpy(), 1 << 32)
        self._totals = np.bincount(contexts, counts.to_numpy(), len(shared_probs))
        self._kinds = np.bincount(contexts, minlength=len(shared_probs))
        self._lower = self.continuations(tokens, shared_probs)

    @staticmethod
    def continuations(tokens: np.ndarray, backoff_probs: np.ndarray) -> np.ndarray:
        """Compute continuation probabilities from the final ``tokens`` of distinct bigrams."""
        counts = np.bincount(tokens, minlength=len(backoff_probs))
        return _interpolate_probabilities(
            counts, counts.sum(), np.count_nonzero(counts), backoff_probs
        )

    def probability(self, bigrams: np.ndarray) -> np.ndarray:
        """Return P(token | context) for each bigram."""
        contexts, tokens = np.divmod(bigrams, 1 << 32)
        counts = self._counts.reindex(bigrams, fill_value=0).to_numpy()
        totals = self._totals[contexts]
        num_types = self._kinds[contexts]
        return _interpolate_probabilities(
            counts, totals, num_types, self._lower[tokens]
        )


@tidy_scratch()
def train(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_class_bytes: int = 16 << 20,
    min_significance: float = 24,
    min_ratio: float = 8,
) -> ToxicityModel:
    """Train a model on ``docs`` joined by ``doc_id`` to ``labels``, where ``toxic`` is 1 or 0.

    Whole texts are sampled by hash, up to ``max_class_bytes`` per class. This bounds the size of
    the model and of all collected or broadcast data. A stem enters the vocabulary if its rate is
    at least ``min_ratio`` times higher in toxic text and its G statistic is at least
    ``min_significance``.

    Null ids and labels are ignored. Duplicate rows and texts count once, as toxic if any duplicate
    is toxic. If either class has no examples, all texts get the same score.
    """
    sample = stored(_sample_training_docs(docs, labels, max_class_bytes), "training")
    stems = _select_discriminative_stems(sample, min_significance, min_ratio)
    counts = map_batches(
        sample, _count_bigrams, "toxic boolean, bigram bigint, n bigint", stems=stems
    )
    counts = (
        counts.groupBy("toxic", "bigram")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )

    is_token = np.arange(_FIRST_STEM + len(stems)) != _START
    shared_probs = KneserNey.continuations(
        counts.bigram.unique() % (1 << 32), is_token / is_token.sum()
    )
    toxic_lm, non_toxic_lm = (
        KneserNey(counts[counts.toxic == label].set_index("bigram").n, shared_probs)
        for label in (True, False)
    )
    model = ToxicityModel(stems, toxic_lm, non_toxic_lm)
    calibration_data = (
        model.score(sample).select("evidence", "toxic").toArrow().to_pandas().dropna()
    )
    slope, intercept = _fit_platt_scaling(
        calibration_data.sort_values(["evidence", "toxic"])
    )
    return replace(model, slope=slope, intercept=intercept)


def _sample_training_docs(
    docs: DataFrame, labels: DataFrame, max_class_bytes: int
) -> DataFrame:
    """Sample labelled documents by hash and size, so that only the selected texts are shuffled."""
    keyed_docs = with_doc_key(docs).select(*DOC_KEY, "doc_id", "text")
    byte_cost = F.greatest(F.octet_length("text"), F.lit(_MIN_DOCUMENT_BYTES)).alias(
        "cost"
    )
    doc_sizes = keyed_docs.select(
        *DOC_KEY, "doc_id", F.xxhash64("text").alias("draw"), byte_cost
    )
    doc_labels = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("toxic").cast("int") == 1).alias("toxic")
    )
    candidates = (
        lookup(doc_sizes, doc_labels.where("toxic IS NOT NULL"), ["doc_id"], "inner")
        .where(F.col("cost") <= max_class_bytes)
        .groupBy("draw", "cost")
        .agg(F.max("toxic").alias("toxic"), F.min(F.struct(*DOC_KEY)).alias("key"))
        .withColumn("bucket", F.pmod("draw", _SAMPLE_BUCKETS))
    )
    cumulative_costs = with_exclusive_prefix_sum(
        stored(candidates, "labelled"), "spent", F.col("cost"), ["toxic"], ["draw"]
    )
    sampled_keys = cumulative_costs.where(
        F.col("spent") + F.col("cost") <= max_class_bytes
    ).select("key.*", "toxic")
    return deduplicate_by_doc_key(keyed_docs.join(F.broadcast(sampled_keys), DOC_KEY))


def _select_discriminative_stems(
    sample: DataFrame, min_significance: float, min_ratio: float
) -> pa.Array:
    """Return the stems that are significantly overrepresented in toxic text.

    Uses continuation counts (distinct preceding words) to avoid double-counting repeated passages.
    """
    pairs = map_batches(
        sample, _extract_word_pairs, "toxic boolean, before string, word string"
    )
    word_counts = (
        pairs.select("toxic", F.xxhash64("before"), "word")
        .distinct()
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("toxic"),
            F.count_if(~F.col("toxic")).alias("ordinary"),
        )
    )
    word_counts = stored(word_counts, "words")
    toxic_total, non_toxic_total = word_counts.agg(
        F.sum("toxic"), F.sum("ordinary")
    ).first()
    if not toxic_total or not non_toxic_total:
        return pa.array([], pa.string())

    prefixes = F.array_distinct(
        F.array(*(F.substring("word", 1, size) for size in _STEM_SIZES))
    )
    stem_counts = (
        word_counts.withColumn("stem", F.explode(prefixes))
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary"))
    )
    toxic_count = F.col("toxic")
    non_toxic_count = F.col("ordinary")

    def g_test_term(count: Column, total: int) -> Column:
        expected = (toxic_count + non_toxic_count) * (
            total / (toxic_total + non_toxic_total)
        )
        return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0)

    is_significant = (
        g_test_term(toxic_count, toxic_total)
        + g_test_term(non_toxic_count, non_toxic_total)
        >= min_significance
    )
    meets_min_ratio = (
        toxic_count / toxic_total
        >= min_ratio * (non_toxic_count + 0.5) / non_toxic_total
    )
    selected_rows = (
        stem_counts.where(is_significant & meets_min_ratio).select("stem").collect()
    )
    return pa.array(sorted(row.stem for row in selected_rows), pa.string())


def _tokenize_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a dictionary of terms, each word's index into it, and each text's word offsets.

    Terms are lowercased, stripped of surrounding punctuation, suffixed with ``_WORD_END`` and
    truncated to the maximum stem length.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = find_word_boundaries(data, offsets)
    encoded = to_binary_array(
        data, np.append(boundaries.starts, len(data))
    ).dictionary_encode()
    normalized = pc.utf8_lower(
        pc.utf8_trim(encoded.dictionary.view(pa.string()), _STRIP_CHARS)
    )
    terminated = pc.binary_join_element_wise(normalized, _WORD_END, "")
    terms = pc.utf8_slice_codeunits(terminated, 0, _STEM_SIZES[-1])
    return terms, encoded.indices.to_numpy(), boundaries.offsets


def _encode_bigrams(texts: pa.Array, stems: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bigram ending at each word, and each text's word offsets."""
    terms, term_indices, offsets = _tokenize_words(texts)
    tokens = np.full(len(terms), _OTHER)
    candidates = np.arange(len(terms))
    for size in _STEM_SIZES:
        prefixes = pc.utf8_slice_codeunits(terms.take(candidates), 0, size)
        stem_indices = pc.index_in(prefixes, stems).fill_null(-1).to_numpy()
        tokens[candidates[stem_indices >= 0]] = (
            stem_indices[stem_indices >= 0] + _FIRST_STEM
        )
        is_stem_prefix = pc.is_in(prefixes, pc.utf8_slice_codeunits(stems, 0, size))
        candidates = candidates[is_stem_prefix.to_numpy(zero_copy_only=False)]
    tokens = tokens[term_indices]
    contexts = np.concatenate([[_START], tokens])
    contexts[offsets] = _START
    return contexts[:-1] << 32 | tokens, offsets


def _extract_word_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches):
        terms, term_indices, offsets = _tokenize_words(batch["text"])
        is_first_word = np.zeros(len(term_indices) + 1, bool)
        is_first_word[offsets] = True
        yield pa.record_batch(
            {
                "toxic": np.repeat(
                    batch["toxic"].to_numpy(zero_copy_only=False), np.diff(offsets)
                ),
                "before": terms.take(
                    pa.array(np.roll(term_indices, 1), mask=is_first_word[:-1])
                ),
                "word": terms.take(term_indices),
            }
        )


def _count_bigrams(
    batches: Iterable[pa.RecordBatch], stems: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in slice_text_batches(batches, _SLICE_BYTES):
        for label in (True, False):
            texts = batch["text"].filter(pc.equal(batch["toxic"], label))
            bigrams, counts = np.unique(
                _encode_bigrams(texts, stems)[0], return_counts=True
            )
            yield pa.record_batch(
                {"toxic": np.full(len(counts), label), "bigram": bigrams, "n": counts}
            )


def _interpolate_probabilities(
    counts: np.ndarray, totals, num_types, backoff_probs: np.ndarray
) -> np.ndarray:
    """Apply absolute discounting and redistribute the freed mass according to ``backoff_probs``."""
    smoothed = np.maximum(counts - DISCOUNT, 0) + DISCOUNT * num_types * backoff_probs
    return np.where(totals > 0, smoothed / np.maximum(totals, 1), backoff_probs)


def _fit_platt_scaling(calibration_data: pd.DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept with Newton's method, using labels smoothed by class size."""
    num_toxic = calibration_data.toxic.sum()
    num_non_toxic = (~calibration_data.toxic).sum()
    targets = np.where(
        calibration_data.toxic,
        (num_toxic + 1) / (num_toxic + 2),
        1 / (num_non_toxic + 2),
    )
    inputs = np.column_stack(
        [calibration_data.evidence, np.ones(len(calibration_data))]
    )

    def log_loss(weights: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, inputs @ weights) - targets * (inputs @ weights))

    weights = np.zeros(2)
    for _ in range(30):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        hessian = inputs.T * (probs * (1 - probs)) @ inputs + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probs))
        weights = min(
            (weights + step * step_size for step_size in (1, 0.5, 0.1, 0)), key=log_loss
        )
    return float(weights[0]), float(weights[1])
