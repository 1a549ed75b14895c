"""Deduplicate passages with seed-and-extend matching, keeping the first occurrence in the corpus.

1. Winnowing selects about one anchor per seven words, such that identical windows share an anchor.
2. Documents are joined on their anchors. Each occurrence of a shared anchor is a seed.
3. Each seed is extended left and right, word by word, against the anchor's earliest occurrence.
   Matches at least one window long are kept and merged into maximal repeats.

Comparing only against the earliest occurrence keeps the work linear in the group size. A window
that differs from it can still match another seed's window, so a second pass compares those few.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.batches import (
    make_arrow_udf,
    flatten_bytes,
    map_batches,
    split_ranges_by_bytes,
    slice_text_batches,
)
from starloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    with_doc_key,
    stored,
    storing_only,
    evaluate_once,
    with_results,
    split_words,
)
from starloom.llm.hashing import (
    find_word_boundaries,
    hash_byte_ranges,
    hash_windows,
    winnow,
)
from starloom.llm.spans import SPANS_DDL, merge_spans, remove_spans
from starloom.operators.joins import lookup, salted_lookup

_ANCHOR_SCHEMA = f"{DOC_KEY_DDL}, anchor bigint, position int, room_before smallint, room_after smallint"
_RESULT_TYPES = {
    "text": "string",
    "n_words": "bigint",
    "n_removed": "bigint",
    "removed": SPANS_DDL,
}


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 20, anchor_words: int = 8, group_seeds: int = 1000
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower position in the same document.
    Windows are matched against the original input. The seeds of a frequent anchor are extended in
    salted groups of about ``group_seeds``. Neither that nor ``anchor_words`` affects the result.

    All input rows are returned. Removed words and their trailing whitespace are dropped from
    ``text``, and null text becomes empty. ``n_words``, ``n_removed`` and ``removed`` (the maximal
    ranges of word indices) are added or replaced. Duplicate rows count as one document, so they are
    not deduplicated against each other. Null ids sort last, and a hash of the text breaks ties
    between documents that share an id.
    """
    if not 1 <= anchor_words <= window:
        raise ValueError(f"An anchor needs 1 to {window} words, not {anchor_words}.")
    keyed_docs = with_doc_key(docs)
    texts = keyed_docs.select(*DOC_KEY, "text")
    with storing_only(docs.sparkSession, "passages") as store_result:
        seeds = _find_seeds(texts, window, anchor_words, group_seeds)
        seeds_with_context = _with_context_words(
            lookup(texts, seeds, DOC_KEY, "inner"), anchor_words
        )
        extended_seeds = stored(
            _extend_seeds(seeds_with_context, window, anchor_words), "extended"
        )
        matches = extended_seeds.filter("span IS NOT NULL").select(*DOC_KEY, "span")
        spans = matches.unionByName(_find_remaining_matches(extended_seeds, window))
        spans_by_doc = store_result(
            spans.groupBy(*DOC_KEY).agg(F.collect_set("span").alias("spans"))
        )

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    remove_spans_udf = make_arrow_udf(
        docs.sparkSession, _remove_word_spans, f"struct<{fields}>"
    )
    cleaned = lookup(keyed_docs, spans_by_doc, DOC_KEY).withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    return with_results(
        cleaned, docs, **{name: F.col("cut")[name] for name in _RESULT_TYPES}
    )


def _find_seeds(
    texts: DataFrame, window: int, anchor_words: int, group_seeds: int
) -> DataFrame:
    """Collect each document's occurrences of anchors that appear more than once in the corpus."""
    with storing_only(texts.sparkSession, "seeds") as store_result:
        anchors = map_batches(
            texts,
            _extract_anchors,
            _ANCHOR_SCHEMA,
            window=window,
            anchor_words=anchor_words,
        )
        anchors = stored(anchors, "anchors")
        n_groups = F.ceil(F.col("count") / group_seeds).cast("int").alias("groups")
        shared_anchors = (
            anchors.groupBy("anchor")
            .count()
            .filter("count > 1")
            .select("anchor", n_groups)
        )
        seeds = salted_lookup(
            anchors, stored(shared_anchors, "shared"), ["anchor"], "inner"
        )
        seed = F.struct("position", "room_before", "room_after", "groups")
        return store_result(
            seeds.groupBy(*DOC_KEY).agg(F.collect_set(seed).alias("seeds"))
        )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchors, each with the number of words its windows cover before and after it."""
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        words = find_word_boundaries(data, offsets)
        hashes = hash_windows(
            hash_byte_ranges(data, words.starts, words.stops), anchor_words
        )
        anchors = winnow(hashes, words.offsets, window, window - anchor_words + 1)
        anchor_ends = anchors.position + anchor_words
        yield pa.record_batch(
            {
                **{name: batch[name].take(anchors.text) for name in DOC_KEY},
                "anchor": hashes[anchors.position].view(np.int64),
                "position": (anchors.position - words.offsets[anchors.text]).astype(
                    np.int32
                ),
                "room_before": (anchors.position - anchors.first).astype(np.int16),
                "room_after": (anchors.last + window - anchor_ends).astype(np.int16),
            }
        )


def _with_context_words(texts_with_seeds: DataFrame, anchor_words: int) -> DataFrame:
    """Return one row per seed with the words ``before`` and ``after`` its anchor, nearest first."""

    def add_context(words: Column, seed: Column) -> Column:
        anchor_start = seed.position + 1
        before = F.reverse(
            F.slice(words, anchor_start - seed.room_before, seed.room_before)
        )
        after = F.slice(words, anchor_start + anchor_words, seed.room_after)
        return (
            seed.withField(
                "anchor", F.xxhash64(F.slice(words, anchor_start, anchor_words))
            )
            .withField("before", F.array_join(before, " "))
            .withField("after", F.array_join(after, " "))
        )

    seeds_with_context = evaluate_once(
        split_words(F.col("text")),
        lambda words: F.transform("seeds", lambda seed: add_context(words, seed)),
    )
    return texts_with_seeds.select(*DOC_KEY, F.inline(seeds_with_context))


def _extend_seeds(seeds: DataFrame, window: int, anchor_words: int) -> DataFrame:
    """Find the ``span`` each seed shares with its group's earliest seed, and its unmatched windows.

    The earliest seed in a group has nothing to match and is dropped, unless its anchor has multiple
    groups.
    """
    salt = F.pmod(F.xxhash64(*DOC_KEY, "position"), "groups")
    group_spec = Window.partitionBy("anchor", salt).orderBy(*DOC_KEY, "position")
    running_spec = group_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    candidates = seeds.withColumns(
        {
            "later": F.rank().over(group_spec) > 1,
            "earliest_before": F.first("before").over(running_spec),
            "earliest_after": F.first("after").over(running_spec),
        }
    ).filter("later OR groups > 1")
    match_lengths = {
        f"reach_{side}": _common_prefix_length(side) for side in ("before", "after")
    }

    n_context = window - anchor_words
    position = F.col("position")
    is_later = F.col("later")
    matched_before = F.col("reach_before")
    matched_after = F.col("reach_after")
    span = F.struct(
        (position - matched_before).alias("start"),
        (position + anchor_words + matched_after).alias("stop"),
    )

    def fingerprint_window(offset: Column) -> Column:
        before = F.call_function("substring_index", F.col("before"), F.lit(" "), offset)
        after = F.call_function(
            "substring_index", F.col("after"), F.lit(" "), n_context - offset
        )
        return F.struct(
            (position - offset).alias("start"),
            F.xxhash64(before, after).alias("flanks"),
        )

    # Identify each of a seed's windows by its anchor offset: the number of words before the anchor.
    anchor_offsets = F.sequence(
        n_context - F.col("room_after"), F.col("room_before").cast("int")
    )
    unmatched = F.filter(
        anchor_offsets,
        lambda i: ~is_later | (i > matched_before) | (n_context - i > matched_after),
    )
    return candidates.withColumns(match_lengths).select(
        *DOC_KEY,
        "anchor",
        F.when(is_later & (matched_before + matched_after >= n_context), span).alias(
            "span"
        ),
        F.transform(unmatched, fingerprint_window).alias("unmatched"),
    )


def _common_prefix_length(side: str) -> Column:
    """Count the leading context words on ``side`` that a seed shares with the earliest seed."""
    current = F.col(side)
    earliest = F.col(f"earliest_{side}")
    word_matches = F.zip_with(
        F.split(current, " "), F.split(earliest, " "), lambda a, b: a.eqNullSafe(b)
    )
    match_length = F.when(current == earliest, F.col(f"room_{side}"))
    return match_length.otherwise(F.array_position(word_matches, False) - 1).cast("int")


def _find_remaining_matches(extended_seeds: DataFrame, window: int) -> DataFrame:
    windows = extended_seeds.select(*DOC_KEY, "anchor", F.inline("unmatched"))
    corpus_position = F.struct(*DOC_KEY, "start")
    window_counts = windows.groupBy("anchor", "flanks").agg(
        F.min(corpus_position).alias("earliest"), F.count("*").alias("count")
    )
    duplicate_keys = stored(window_counts.filter("count > 1"), "repeated")
    duplicates = salted_lookup(windows, duplicate_keys, ["anchor", "flanks"], "inner")
    span = F.struct("start", (F.col("start") + window).alias("stop"))
    return duplicates.filter(corpus_position > F.col("earliest")).select(
        *DOC_KEY, span.alias("span")
    )


def _remove_word_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[rows], found[rows])
            for rows in split_ranges_by_bytes(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, found: pa.ListArray) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    words = find_word_boundaries(data, offsets)
    spans = merge_spans(found)
    word_starts = np.append(words.starts, len(data))

    def to_byte_offset(word_index: np.ndarray) -> np.ndarray:
        start = word_starts[words.offsets[spans.text] + word_index]
        return np.minimum(start, offsets[spans.text + 1]) - offsets[spans.text]

    byte_spans = spans._replace(
        start=to_byte_offset(spans.start), stop=to_byte_offset(spans.stop)
    )
    cleaned_texts = remove_spans(data, offsets, byte_spans).view(pa.string())
    results = [cleaned_texts, np.diff(words.offsets), spans.sizes(), spans.to_arrow()]
    return pa.StructArray.from_arrays(results, list(_RESULT_TYPES))
