"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Documents with identical shingle sets collapse into one *node*, so exact duplicates are never
   paired.
2. Each node is indexed by every (coordinate, value) term of its signature. Similar nodes share most
   of these posting lists, so they also share one of each node's shortest few lists: its *prefix*.
3. Posting lists are bucketed by their minimum node id (the ``home`` column). The lists of a
   near-duplicate group fall into few buckets, and each bucket's nodes are compared in one *cell*.
4. Each cell merges a node's prefix lists to find candidates not yet connected to it, then counts
   collisions across the full signatures. Pairs with enough collisions are verified against their
   full shingle sets. A cell emits a spanning forest, never all pairs.

An oversized bucket is first hash-partitioned into bounded cells twice, which connects a
near-duplicate group of any size in linear time. Only nodes outside the bucket's largest component
are then compared with all other nodes, block by block.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.batches import (
    flatten_bytes,
    to_list_array,
    map_batches,
    sizes_to_offsets,
    slice_text_batches,
)
from starloom.llm.corpus import (
    DOC_KEY,
    DOC_KEY_DDL,
    with_doc_key,
    deduplicate_by_doc_key,
    stored,
    storing_only,
    with_results,
)
from starloom.llm.hashing import find_word_boundaries, hash_byte_ranges, hash_windows
from starloom.operators.graphs import connected_components
from starloom.operators.joins import lookup, salted_lookup

_SKETCH_SCHEMA = f"{DOC_KEY_DDL}, doc_id bigint, n_shingles bigint, set_key binary, signature array<bigint>"
_SHINGLE_BATCH_SIZE = 1024
_SHINGLES_PER_WEIGHT = 2048


@dataclass(frozen=True)
class NearDedupConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles (ASCII-lowercased) have a
    Jaccard similarity of at least ``min_percent``. ``miss_chance`` bounds the false negative
    probability for a pair exactly at the threshold; more similar pairs are missed far less often.
    A block holds about ``block_nodes`` nodes, or fewer for long documents. Block size does not
    affect the result.
    """

    shingle_words: int = 5
    min_percent: int = 80
    coordinates: int = 96
    miss_chance: float = 1e-7
    block_nodes: int = 256

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching signature coordinates for a candidate pair."""
        n, p = self.coordinates, self.min_percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return max(
            sum(probability <= self.miss_chance for probability in binomial_cdf), 1
        )


def find_near_duplicate_groups(
    docs: DataFrame, rule: NearDedupConfig | None = None
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and near-duplicate group ``component_id``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks rows with
    that id. Text shorter than the shingle size forms a single shingle. Null or blank text has no
    shingles and matches nothing. Null ids sort last, and duplicate rows get the same result.
    Other columns are not read.
    """
    grouped = _with_group_representative(with_doc_key(docs), rule or NearDedupConfig())
    component_id = F.col("first.doc_id")
    is_representative = F.col("doc_id").eqNullSafe(component_id).alias("kept")
    return grouped.select(
        "doc_id", "n_shingles", component_id.alias("component_id"), is_representative
    )


def remove_near_duplicates(
    docs: DataFrame, rule: NearDedupConfig | None = None
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`find_near_duplicate_groups` group."""
    keyed_docs = with_doc_key(docs)
    grouped = _with_group_representative(keyed_docs, rule or NearDedupConfig())
    representatives = (
        grouped.filter(_doc_identity_struct() == F.col("first"))
        .select(*DOC_KEY)
        .distinct()
    )
    return with_results(
        deduplicate_by_doc_key(keyed_docs).join(representatives, DOC_KEY, "semi"), docs
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    data, offsets = flatten_bytes(pc.ascii_lower(texts))
    words = find_word_boundaries(data, offsets)
    word_hashes = hash_byte_ranges(data, words.starts, words.stops)
    shingles = hash_windows(word_hashes, shingle_size)
    shingle_sets = []
    for start, stop in pairwise(words.offsets.tolist()):
        if stop - start >= shingle_size:
            ordered = np.sort(shingles[start : stop - shingle_size + 1])
            shingle_sets.append(
                ordered[np.concatenate([[True], ordered[1:] != ordered[:-1]])]
            )
        else:
            shingle_sets.append(
                hash_windows(word_hashes[start:stop], max(stop - start, 1))
            )
    return shingle_sets


def _doc_identity_struct() -> Column:
    return F.struct(*DOC_KEY, "doc_id")


def _with_group_representative(rows: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Return each row's key, id, ``n_shingles`` and group representative (``first``)."""
    texts = rows.select(*DOC_KEY, "doc_id", "text")
    with storing_only(rows.sparkSession, "near-copies") as store_result:
        sketches = stored(
            map_batches(texts, _compute_minhash_sketches, _SKETCH_SCHEMA, rule=rule),
            "sketches",
        )
        nodes = (
            sketches.filter("n_shingles > 0")
            .groupBy("set_key", "n_shingles")
            .agg(
                F.min(_doc_identity_struct()).alias("first"),
                F.first("signature").alias("signature"),
            )
        )
        nodes = stored(
            nodes.withColumn("node", F.monotonically_increasing_id()), "nodes"
        )

        components = _find_components(_build_bucket_members(nodes, texts, rule), rule)
        labeled_nodes = _with_component(
            nodes.select("set_key", "node", "first"), components
        )
        labeled_nodes = stored(labeled_nodes, "placed")
        representatives = labeled_nodes.groupBy("component").agg(
            F.min("first").alias("first")
        )
        set_representatives = salted_lookup(
            labeled_nodes.drop("first"), representatives, ["component"], "inner"
        )
        grouped = salted_lookup(sketches, set_representatives, ["set_key"])
        representative = F.coalesce("first", _doc_identity_struct()).alias("first")
        return store_result(
            grouped.select(*DOC_KEY, "doc_id", "n_shingles", representative)
        )


def _compute_minhash_sketches(
    batches: Iterable[pa.RecordBatch], rule: NearDedupConfig
) -> Iterator[pa.RecordBatch]:
    """Compute a MinHash sketch for each document.

    Each coordinate stores the full hash of its minimizing shingle, XORed with a per-coordinate salt.
    """
    rng = np.random.default_rng(0)
    multipliers, increments = rng.integers(
        0, 2**32, (2, rule.coordinates, 1), np.uint32
    )
    salts = rng.integers(0, 2**64, rule.coordinates, np.uint64)

    def select_min_shingles(shingles: np.ndarray) -> np.ndarray:
        while len(shingles) > (
            chunk_size := max(_SHINGLE_BATCH_SIZE, 4 * rule.coordinates)
        ):
            chunk_starts = range(0, len(shingles), chunk_size)
            shingles = np.unique(
                np.concatenate(
                    [
                        select_min_shingles(shingles[i : i + chunk_size])
                        for i in chunk_starts
                    ]
                )
            )
        return shingles[
            ((multipliers | 1) * shingles.astype(np.uint32) + increments).argmin(1)
        ]

    for batch in slice_text_batches(batches):
        shingle_sets = compute_shingle_sets(batch["text"], rule.shingle_words)
        signatures = [
            select_min_shingles(hashes) ^ salts if len(hashes) else hashes
            for hashes in shingle_sets
        ]
        offsets = sizes_to_offsets(
            np.array([len(signature) for signature in signatures])
        )
        yield pa.record_batch(
            {
                **{name: batch[name] for name in (*DOC_KEY, "doc_id")},
                "n_shingles": [len(hashes) for hashes in shingle_sets],
                "set_key": [xxhash.xxh3_128_digest(hashes) for hashes in shingle_sets],
                "signature": to_list_array(
                    np.concatenate(signatures).view(np.int64), offsets
                ),
            }
        )


def _build_bucket_members(
    nodes: DataFrame, texts: DataFrame, rule: NearDedupConfig
) -> DataFrame:
    """Return one row per node and prefix bucket, with its text and its ``terms`` in that bucket."""
    postings = nodes.select("node", F.explode("signature").alias("term"))
    term_stats = postings.groupBy("term").agg(
        F.count("*").alias("size"), F.min("node").alias("home")
    )
    shared_postings = salted_lookup(
        postings, stored(term_stats.filter("size > 1"), "lists"), ["term"], "inner"
    )

    # Singleton posting lists, dropped above, are the shortest and count toward the prefix length.
    sorted_terms = F.sort_array(F.collect_list(F.struct("size", "term", "home"))).alias(
        "lists"
    )
    prefix = F.slice("lists", 1, F.size("lists") - rule.min_collisions + 1).alias(
        "prefix"
    )
    prefixes = (
        shared_postings.groupBy("node")
        .agg(sorted_terms)
        .filter(F.size("lists") >= rule.min_collisions)
    )

    def collect_bucket_terms(bucket: Column) -> Column:
        terms = F.filter("prefix", lambda entry: entry.home == bucket).term
        return F.struct(bucket.alias("home"), terms.alias("terms"))

    weight = F.greatest(F.col("n_shingles") / _SHINGLES_PER_WEIGHT, F.lit(1))
    members = (
        prefixes.select("node", prefix)
        .join(nodes, "node")
        .select(
            *(f"first.{name}" for name in DOC_KEY),
            "node",
            "signature",
            F.least(weight / rule.block_nodes, F.lit(1)).alias("block_share"),
            F.inline(
                F.transform(F.array_distinct("prefix.home"), collect_bucket_terms)
            ),
        )
    )
    members = stored(members, "prefixes")
    num_blocks = F.ceil(F.sum("block_share")).alias("blocks")
    buckets = (
        members.groupBy("home")
        .agg(num_blocks, F.count("*").alias("nodes"))
        .filter("nodes > 1")
    )
    members = salted_lookup(members, stored(buckets, "homes"), ["home"], "inner")
    return stored(
        members.join(deduplicate_by_doc_key(texts), DOC_KEY).drop(
            *DOC_KEY, "doc_id", "nodes"
        ),
        "members",
    )


def _find_components(members: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Map each connected ``node`` to its ``component`` root (minimum node id), omitting roots."""
    replicated = members.withColumn(
        "deal", F.expr("explode(IF(blocks > 1, array(0, 1), array(0)))")
    )
    cell_key = F.struct("deal", F.pmod(F.xxhash64("node", "home", "deal"), "blocks"))
    cells = replicated.withColumns(
        {"cell": cell_key, "side": F.col("node"), "component": F.col("node")}
    )
    components = connected_components(_find_component_edges(cells, rule))

    oversized = members.filter("blocks > 1")
    if oversized.isEmpty():
        return components
    extra_edges = stored(
        _find_component_edges(
            _block_pairs(_with_component(oversized, components)), rule
        ),
        "links",
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(extra_edges.union(components))
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build cells pairing each node outside its bucket's largest component with all other nodes."""
    members = stored(members, "crowded")
    component_sizes = members.groupBy("home", "component").agg(
        F.sum("block_share").alias("block_share")
    )
    layouts = component_sizes.groupBy("home").agg(
        F.max(F.struct("block_share", "component")).component.alias("largest"),
        F.ceil(F.max("block_share")).alias("settled"),
        F.ceil(F.sum("block_share") - F.max("block_share")).alias("open"),
    )
    members_with_layout = salted_lookup(
        members, stored(layouts.filter("open > 0"), "layouts"), ["home"], "inner"
    )

    outside_largest = F.col("component") != F.col("largest")
    node_hash = F.xxhash64("node")
    own_block = F.when(outside_largest, F.pmod(node_hash, "open")).otherwise(
        F.col("open") + F.pmod(node_hash, "settled")
    )
    other_blocks = F.sequence(
        F.lit(0),
        F.col("open") + F.when(outside_largest, F.col("settled")).otherwise(0) - 1,
    )
    paired = members_with_layout.withColumn("own", own_block).withColumn(
        "other", F.explode(other_blocks)
    )
    return paired.withColumns(
        {
            "cell": F.struct(F.least("own", "other"), F.greatest("own", "other")),
            "side": F.expr("IF(own = other, node, own)"),
        }
    )


def _find_component_edges(cells: DataFrame, rule: NearDedupConfig) -> DataFrame:
    """Find edges ``(a, b)`` between components by comparing nodes on different sides of a cell."""

    def find_cell_edges(nodes: pa.Table) -> pa.Table:
        edges = np.array(list(_spanning_links(nodes, rule)), np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    num_partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    projected = cells.select(
        "home", "cell", "side", "component", "terms", "signature", "text"
    )
    repartitioned = projected.repartition(num_partitions, "home", "cell")
    return repartitioned.groupBy("home", "cell").applyInArrow(
        find_cell_edges, "a bigint, b bigint"
    )


def _spanning_links(
    nodes: pa.Table, rule: NearDedupConfig
) -> Iterator[tuple[int, int]]:
    """Yield spanning forest edges by probing an inverted index with each node, then indexing it."""
    sides = nodes["side"].to_numpy()
    components = nodes["component"].to_numpy().copy()
    signatures = pc.list_flatten(nodes["signature"]).to_numpy().reshape(len(nodes), -1)
    bitsets = _ShingleBitsets(nodes["text"], rule)
    posting_lists = defaultdict(list)
    for node, prefix in enumerate(nodes["terms"].to_pylist()):
        postings = [other for term in prefix for other in posting_lists[term]]
        for term in prefix:
            posting_lists[term].append(node)
        if not postings:
            continue
        shares_term = np.bincount(postings, minlength=len(nodes)) > 0
        other_nodes = np.flatnonzero(
            shares_term & (components != components[node]) & (sides != sides[node])
        )
        # Posting lists would undercount: a term in this prefix may be outside the other node's.
        collisions = (signatures[other_nodes] == signatures[node]).sum(1)
        candidates = other_nodes[collisions >= rule.min_collisions]
        if len(candidates):
            for component in np.unique(
                components[candidates[bitsets.similar(node, candidates)]]
            ):
                yield components[node], component
                components[components == components[node]] = component


class _ShingleBitsets:
    """Shingle sets of a cell's nodes, encoded with one bit per shingle shared by multiple nodes."""

    def __init__(self, texts: pa.ChunkedArray, rule: NearDedupConfig):
        self._texts, self._rule = texts, rule

    def similar(self, node: int, candidates: np.ndarray) -> np.ndarray:
        sizes, bitsets = self._sizes_and_bits
        overlap = np.bitwise_count(bitsets[candidates] & bitsets[node]).sum(1, np.int64)
        return 100 * overlap >= self._rule.min_percent * (
            sizes[candidates] + sizes[node] - overlap
        )

    @cached_property
    def _sizes_and_bits(self) -> tuple[np.ndarray, np.ndarray]:
        shingle_sets = compute_shingle_sets(
            self._texts.combine_chunks(), self._rule.shingle_words
        )
        sizes = np.array([len(hashes) for hashes in shingle_sets])
        _, shingle_ids, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        # Shingles unique to one node map to bit 0, which is dropped.
        bit_positions = np.cumsum(counts > 1) * (counts > 1)
        bitsets, num_bits = [], bit_positions.max() + 1
        for start, stop in pairwise(sizes_to_offsets(sizes)):
            bits = np.zeros(num_bits, bool)
            bits[bit_positions[shingle_ids[start:stop]]] = True
            bitsets.append(np.packbits(bits[1:]))
        return sizes, np.array(bitsets)


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(nodes, components, ["node"])
    return joined.withColumn("component", F.coalesce("component", "node"))
