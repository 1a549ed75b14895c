"""Remove every substring of a given byte length that occurs more than once, using suffix arrays.

Spark partitions the corpus by content, so that identical substrings are colocated in one shard:

1. Winnowing gives identical substrings the same anchor. One with a unique anchor cannot repeat.
2. The partition key of a shared anchor, ``home``, is the smallest hash of a document containing it.
   Anchors along a passage mostly share this key, so their substrings are shuffled as one segment.
3. Each task externally sorts the suffixes of its segments. Adjacent suffix array entries with a
   long enough common prefix are duplicates.

A skewed partition key is salted across several shards, each of which also emits its distinct
substrings as runs of consecutive positions. Most of these share only a frequent anchor, so a much
longer anchor filters them out. Only the few remaining candidates are compared individually across
shards.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    make_arrow_udf,
    flatten_bytes,
    map_batches,
    sizes_to_offsets,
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
)
from starloom.llm.hashing import sliding_uint64_view, hash_byte_ranges, winnow
from starloom.llm.induced_sorting import CARRIED, POSITION, build_suffix_array
from starloom.llm.spans import SPANS_DDL, merge_spans, remove_spans
from starloom.llm.spilling import SpillContext, SpillableBuffer, external_sort
from starloom.operators.joins import lookup, salted_lookup
from starloom.sources.filesystem import Folder
from starloom.workspace import scratch_folder

_ANCHOR_SCHEMA = f"{DOC_KEY_DDL}, anchor bigint, occurrences int, start int, stop int"
_MATCH_SCHEMA = f"{DOC_KEY_DDL}, start int, stop int, text binary"
_FRAGMENT_SCHEMA = f"{_MATCH_SCHEMA}, anchor_start int, digest binary"
_RESULT_TYPES = {
    "kept_bytes": "binary",
    "n_bytes": "bigint",
    "n_removed": "bigint",
    "removed": SPANS_DDL,
}

_MAX_SUBSTRINGS_PER_SEGMENT = 1 << 16
_SEPARATOR, _FIRST_BYTE = 1, 2
_REPEATED, _TO_REPORT = 1, 2


def remove_repeated_bytes(
    docs: DataFrame,
    *,
    length: int = 200,
    max_home_bytes: int = 4 << 20,
    memory_bytes: int = 24 << 20,
) -> DataFrame:
    """Remove every substring of ``length`` bytes that also starts elsewhere in the corpus.

    All occurrences are removed, including overlapping ones, and no match crosses a document
    boundary. Skewed partition keys are salted into groups of about ``max_home_bytes``, and each
    sort queue holds up to ``memory_bytes`` before spilling to shared storage. Neither setting
    affects the result.

    All input rows are returned, with ``kept_bytes``, ``n_bytes``, ``n_removed`` and ``removed``
    (the maximal byte ranges) added or replaced. ``text`` becomes the remaining bytes, with U+FFFD
    for a partially removed character, and null text becomes empty. Duplicate rows count as one
    document, so they are not deduplicated against each other. Rows with a null or shared id but
    different texts are separate documents.
    """
    if length < 8:
        raise ValueError(f"Strings need at least 8 bytes, not {length}.")
    spark = docs.sparkSession
    keyed_docs = with_doc_key(docs)
    texts = keyed_docs.select(*DOC_KEY, F.col("text").cast("binary"))
    with storing_only(spark, "repeated-bytes") as store_result:
        segments = _extract_segments(texts, _stretches(texts, length, max_home_bytes))
        n_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
        shard_results = map_batches(
            segments.repartition(n_shards, "home", "part"),
            _search_shard,
            _MATCH_SCHEMA,
            length=length,
            location=Folder(spark, scratch_folder(spark, "queues")).location,
            memory_bytes=memory_bytes,
        )
        shard_results = stored(shard_results, "findings")
        cross_shard_spans = _find_cross_shard_duplicates(
            shard_results.filter("text IS NOT NULL"), length
        )
        spans = shard_results.filter("text IS NULL").unionByName(cross_shard_spans)
        spans_by_doc = store_result(
            spans.groupBy(*DOC_KEY).agg(
                F.collect_set(F.struct("start", "stop")).alias("spans")
            )
        )

    fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in _RESULT_TYPES.items()
    )
    remove_spans_udf = make_arrow_udf(spark, _remove_byte_spans, f"struct<{fields}>")
    cleaned = lookup(keyed_docs, spans_by_doc, DOC_KEY).withColumn(
        "cut", remove_spans_udf("text", "spans")
    )
    results = {name: F.col("cut")[name] for name in _RESULT_TYPES}
    text = F.make_valid_utf8(results["kept_bytes"].cast("string"))
    return with_results(cleaned, docs, text=text, **results)


def _stretches(texts: DataFrame, length: int, max_home_bytes: int) -> DataFrame:
    """Find each document's candidate segments, with partition key ``home`` and salt ``part``."""
    with storing_only(texts.sparkSession, "stretches") as store_result:
        anchors = stored(
            map_batches(texts, _extract_anchors, _ANCHOR_SCHEMA, length=length),
            "anchors",
        )
        anchor_stats = anchors.groupBy("anchor").agg(
            F.min(F.xxhash64(*DOC_KEY)).alias("home"),
            F.sum("occurrences").alias("total"),
        )
        shared_anchors = stored(
            anchor_stats.filter("total > 1").drop("total"), "shared"
        )
        ranges = F.sort_array(F.collect_set(F.struct("start", "stop"))).alias("ranges")
        starts = F.sequence(
            "first", F.col("last") - length, F.lit(_MAX_SUBSTRINGS_PER_SEGMENT)
        )
        segments = (
            salted_lookup(anchors, shared_anchors, ["anchor"], "inner")
            .groupBy(*DOC_KEY, "home")
            .agg(ranges)
            .select(*DOC_KEY, "home", F.inline(_merge_ranges(F.col("ranges"))))
            .withColumn("start", F.explode(starts))
            .withColumn(
                "stop",
                F.least(
                    "last", F.col("start") + _MAX_SUBSTRINGS_PER_SEGMENT + length - 1
                ),
            )
        )
        segments = stored(segments.drop("first", "last"), "united")

        n_salts = F.ceil(F.sum(F.col("stop") - F.col("start")) / max_home_bytes).alias(
            "parts"
        )
        skewed_keys = stored(
            segments.groupBy("home").agg(n_salts).filter("parts > 1"), "crowded"
        )
        salt = F.pmod(F.xxhash64(*DOC_KEY, "start"), "parts").alias("part")
        segment = F.struct("home", salt, "start", "stop")
        with_salt_counts = salted_lookup(segments, skewed_keys, ["home"])
        return store_result(
            with_salt_counts.groupBy(*DOC_KEY).agg(
                F.collect_list(segment).alias("stretches")
            )
        )


def _extract_anchors(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield anchors with the byte ranges their substrings cover, merging consecutive duplicates."""
    anchor_bytes = max(length // 24, 1) * 8
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        anchors = winnow(
            sliding_uint64_view(data), offsets, length, length - anchor_bytes + 1
        )
        hashes = hash_byte_ranges(
            data, anchors.position, anchors.position + anchor_bytes
        )
        is_run_start = np.ones(len(hashes), bool)
        is_run_start[1:] = (hashes[1:] != hashes[:-1]) | (
            anchors.text[1:] != anchors.text[:-1]
        )
        first = np.flatnonzero(is_run_start)
        last = np.flatnonzero(np.roll(is_run_start, -1))
        text_indices = anchors.text[first]
        yield pa.record_batch(
            {
                **{name: batch[name].take(text_indices) for name in DOC_KEY},
                "anchor": hashes[first].view(np.int64),
                "occurrences": (last - first + 1).astype(np.int32),
                "start": (anchors.first[first] - offsets[text_indices]).astype(
                    np.int32
                ),
                "stop": (anchors.last[last] + length - offsets[text_indices]).astype(
                    np.int32
                ),
            }
        )


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping ranges into ``first`` and ``last`` bounds. The input must be sorted."""
    first_ranges = F.filter(
        ranges, lambda span, i: (i == 0) | (span.start > F.get(ranges, i - 1).stop)
    )
    last_ranges = F.filter(
        ranges,
        lambda span, i: F.coalesce(F.get(ranges, i + 1).start > span.stop, F.lit(True)),
    )
    return F.zip_with(
        first_ranges,
        last_ranges,
        lambda a, b: F.struct(a.start.alias("first"), b.stop.alias("last")),
    )


def _extract_segments(texts: DataFrame, segments: DataFrame) -> DataFrame:
    """Return one row per segment with its bytes and ``origin``, a global id for its first byte."""

    def add_text(text: Column, segment: Column) -> Column:
        content = F.substring(text, segment.start + 1, segment.stop - segment.start)
        return segment.withField("text", content)

    segments_with_text = evaluate_once(
        F.col("text"),
        lambda text: F.transform("stretches", lambda segment: add_text(text, segment)),
    )
    exploded = lookup(texts, segments, DOC_KEY, "inner").select(
        *DOC_KEY, F.inline(segments_with_text)
    )
    return exploded.withColumn(
        "origin", F.shiftright(F.xxhash64(*DOC_KEY), 1) + F.col("start")
    )


def _search_shard(
    batches: Iterable[pa.RecordBatch], length: int, location: str, memory_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's duplicate ranges and the distinct substrings of its salted partition keys.

    Only the latter have a non-null ``text``, which is used for cross-shard comparison.
    """
    with SpillContext(location, memory_bytes) as spill:
        metadata_batches = []

        def iter_symbols() -> Iterator[np.ndarray]:
            for batch in slice_text_batches(batches):
                data, offsets = flatten_bytes(batch["text"])
                metadata_batches.append(
                    batch.drop_columns("text").take(np.arange(len(batch)))
                )
                yield np.insert(
                    data.astype(np.int16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
                )

        text = SpillableBuffer(spill, iter_symbols())
        if metadata_batches:
            shard = _Shard(pa.concat_batches(metadata_batches), text, length)
            for marks in external_sort(shard.marks(spill), len(text), spill):
                yield from shard.findings(marks)


class _Shard:
    """Segments concatenated into one text, with a separator after each."""

    def __init__(self, segments: pa.RecordBatch, text: SpillableBuffer, length: int):
        self._stretches = segments
        self._text = text
        self._length = length
        starts, stops = (segments[name].to_numpy() for name in ("start", "stop"))
        self._offsets = sizes_to_offsets(stops - starts + 1)
        self._to_document = starts - self._offsets[:-1]
        self._to_origin = segments["origin"].to_numpy() - self._offsets[:-1]
        self._is_split = segments["part"].is_valid().to_numpy(zero_copy_only=False)
        sample_positions = np.arange(0, len(text), length)
        self._stretch_near = (
            np.searchsorted(self._offsets, sample_positions, "right") - 1
        )

    def marks(self, spill: SpillContext) -> Iterator[np.ndarray]:
        """Scan the suffix array and yield positions marked ``_REPEATED`` or ``_TO_REPORT``.

        Segments with different partition keys can overlap, so equal substrings only count as
        duplicates if their origins differ.
        """
        positions = np.zeros(1, np.int64)
        already_marked = np.zeros(1, bool)
        for rows in build_suffix_array(self._text, self._length, spill):
            positions = np.concatenate([positions[-1:], rows[:, POSITION]])
            segment_indices = self._stretch_at(positions)
            in_bounds = positions + self._length < self._offsets[segment_indices + 1]
            matches_prev = rows[:, CARRIED] >= self._length
            is_duplicate = (
                matches_prev
                & in_bounds[1:]
                & (np.diff(self._to_origin[segment_indices] + positions) != 0)
            )
            newly_marked = np.append(is_duplicate, False) | np.insert(
                is_duplicate, 0, False
            )
            newly_marked[0] &= ~already_marked[-1]
            already_marked = newly_marked
            is_salted = self._is_split[segment_indices]
            should_report = (
                in_bounds[1:] & is_salted[1:] & ~(matches_prev & is_salted[:-1])
            )
            positions_by_mark = {
                _REPEATED: positions[newly_marked],
                _TO_REPORT: positions[1:][should_report],
            }
            for mark, selected in positions_by_mark.items():
                if len(selected):
                    yield np.column_stack(
                        [selected, np.full(len(selected), mark)]
                    ).astype(rows.dtype)

    def findings(self, marks: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Yield one row per run of marked positions. ``marks`` must be sorted by position."""
        first, last = _runs(marks[marks[:, 1] == _REPEATED, 0])
        yield self._rows(first, last, [None] * len(first))

        first, last = _runs(marks[marks[:, 1] == _TO_REPORT, 0])
        if len(first):
            symbols = self._text.read(int(first[0]), int(last[-1]) + self._length)
            ranges = zip(first - first[0], last - first[0] + self._length, strict=True)
            texts = [
                (symbols[a:b] - _FIRST_BYTE).astype(np.uint8).tobytes()
                for a, b in ranges
            ]
            yield self._rows(first, last, texts)

    def _rows(self, first: np.ndarray, last: np.ndarray, texts: list) -> pa.RecordBatch:
        segment_indices = self._stretch_at(first)
        return pa.record_batch(
            {
                **{
                    name: self._stretches[name].take(segment_indices)
                    for name in DOC_KEY
                },
                "start": (first + self._to_document[segment_indices]).astype(np.int32),
                "stop": (
                    last + self._to_document[segment_indices] + self._length
                ).astype(np.int32),
                "text": pa.array(texts, pa.binary()),
            }
        )

    def _stretch_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the segment containing each position.

        Segments are at least ``length`` bytes long, so at most one starts within that distance.
        """
        base_indices = self._stretch_near[positions // self._length]
        return base_indices + (positions >= self._offsets[base_indices + 1])


def _runs(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of each run of consecutive positions."""
    is_run_start = np.diff(positions, prepend=-2) > 1
    return positions[is_run_start], positions[np.roll(is_run_start, -1)]


def _find_cross_shard_duplicates(candidates: DataFrame, length: int) -> DataFrame:
    """Find substrings in the candidate runs that were reported at more than one corpus position.

    Each pass keeps the fragments with a shared anchor. The last pass uses the whole substring as
    the anchor.
    """
    if candidates.isEmpty():
        return candidates
    origin = F.xxhash64(*DOC_KEY, "anchor_start")
    for anchor_bytes in sorted({length - length // 12, length}):
        fragments = map_batches(
            candidates,
            _pieces,
            _FRAGMENT_SCHEMA,
            length=length,
            anchor_bytes=anchor_bytes,
        )
        fragments = stored(fragments, "pieces")
        digests = fragments.groupBy("digest").agg(
            (F.min(origin) < F.max(origin)).alias("several")
        )
        shared_digests = stored(digests.filter("several"), "several")
        candidates = salted_lookup(fragments, shared_digests, ["digest"], "semi").drop(
            "anchor_start", "digest"
        )
    return candidates


def _pieces(
    batches: Iterable[pa.RecordBatch], length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split runs where the anchor changes. Fragments that can be split again keep their text."""
    for batch in slice_text_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        anchors = winnow(
            sliding_uint64_view(data), offsets, length, length - anchor_bytes + 1
        )
        starts, stops = anchors.first, anchors.last + length
        doc_shift = (batch["start"].to_numpy() - offsets[:-1])[anchors.text]
        digests = [
            xxhash.xxh3_128_digest(data[i : i + anchor_bytes]) for i in anchors.position
        ]
        texts = [None] * len(starts)
        if anchor_bytes < length:
            texts = [data[a:b].tobytes() for a, b in zip(starts, stops, strict=True)]
        yield pa.record_batch(
            {
                **{name: batch[name].take(anchors.text) for name in DOC_KEY},
                "start": (starts + doc_shift).astype(np.int32),
                "stop": (stops + doc_shift).astype(np.int32),
                "text": pa.array(texts, pa.binary()),
                "anchor_start": (anchors.position + doc_shift).astype(np.int32),
                "digest": pa.array(digests, pa.binary()),
            }
        )


def _remove_byte_spans(texts: pa.Array, found: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans_from_slice(texts[rows], found[rows])
            for rows in split_ranges_by_bytes(texts)
        ]
    )


def _remove_spans_from_slice(texts: pa.Array, found: pa.ListArray) -> pa.StructArray:
    data, offsets = flatten_bytes(texts)
    spans = merge_spans(found)
    results = [
        remove_spans(data, offsets, spans),
        np.diff(offsets),
        spans.sizes(),
        spans.to_arrow(),
    ]
    return pa.StructArray.from_arrays(results, list(_RESULT_TYPES))
