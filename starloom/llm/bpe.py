"""Byte-level BPE encoding and decoding using speculative tokenization.

Greedy longest-match tokenization is correct for most words. A token sequence is the true BPE
encoding if and only if every adjacent pair, encoded in isolation, yields the same two tokens
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). This check is vectorized over
all pairs in a batch, and only words with an invalid pair fall back to the standard merge loop.
"""

import heapq
import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from starloom.llm.batches import (
    make_arrow_udf,
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    sizes_to_offsets,
)
from starloom.llm.pretokenizer import PreTokenizer
from starloom.llm.text_runs import RunCache, read_tokenizer, require_byte_level

_NO_MERGE_RANK = np.iinfo(np.int32).max
_NO_TOKEN = -1


class BpeCodec:
    """Column functions that encode and decode text using a ``tokenizers`` JSON file.

    Output matches that library without added special tokens, truncation or padding. Rows are
    processed independently, so ids, duplicate rows and other columns have no effect, and no shuffle
    is needed. Only the vocabulary is broadcast.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        self._spark = spark
        self.vocabulary = spark.sparkContext.broadcast(
            Vocabulary(json.loads(read_tokenizer(path)))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids. Null or empty text yields an empty array."""
        vocabulary = self.vocabulary

        def encode(texts: pa.Array) -> pa.Array:
            return vocabulary.value.encode(texts)

        return make_arrow_udf(self._spark, encode, "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null yields an empty string; invalid UTF-8 becomes U+FFFD."""
        vocabulary = self.vocabulary

        def decode(id_lists: pa.Array) -> pa.Array:
            return vocabulary.value.decode(id_lists)

        return make_arrow_udf(self._spark, decode, "string")(ids)


class Vocabulary:
    """Tokenizer lookup tables and the batch encoding and decoding logic run by each task."""

    def __init__(self, definition: dict):
        require_byte_level(definition)
        ids = definition["model"]["vocab"]
        self._special = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        token_bytes = [b""] * (max([*ids.values(), *self._special.values()]) + 1)
        byte_decoder = _build_byte_decoder()
        for token, token_id in {**ids, **self._special}.items():
            token_bytes[token_id] = token.translate(byte_decoder).encode("latin-1")
        self._spellings = pa.array(token_bytes, pa.binary())
        self._sizes = np.array([len(token) for token in token_bytes])
        self._byte_tokens = [
            ids[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)
        ]

        raw_merges = definition["model"]["merges"]
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair for pair in raw_merges
        ]
        merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int64
        ).reshape(-1, 3)
        left, right, self._merged = merges.T
        self._merge_keys = pd.Index(left * len(token_bytes) + right)
        # Merge rank and left and right children of each token. Single-byte tokens have rank -1.
        self._rank, self._left, self._right = np.full((3, len(token_bytes)), -1)
        self._rank[self._merged] = np.arange(len(merges))
        self._left[self._merged], self._right[self._merged] = left, right
        is_ordered = np.maximum(self._rank[left], self._rank[right]) < np.arange(
            len(merges)
        )
        if len(set(self._merged.tolist())) < len(merges) or not is_ordered.all():
            raise ValueError(
                "Each token must come from one merge, of tokens that exist by then."
            )
        reachable = [*self._byte_tokens, *self._merged.tolist()]
        self._edges, self._node_tokens = _build_trie(
            {token_bytes[token]: token for token in reachable}
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._cache.encode(texts)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping out-of-vocabulary ids."""
        ids, offsets = flatten_lists(id_lists)
        is_unknown = (ids < 0) | (ids >= len(self._spellings))
        data, starts = flatten_bytes(
            self._spellings.take(pa.array(ids, mask=is_unknown))
        )
        byte_strings = to_binary_array(data, starts[offsets]).to_pylist()
        return pa.array(
            [text.decode(errors="replace") for text in byte_strings], pa.string()
        )

    def propose(self, data: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
        """Tokenize words by greedy longest match. Return the token starting at each byte, if any."""
        word_ends = np.repeat(word_offsets[1:], np.diff(word_offsets))
        longest_match = np.empty(len(data), np.int64)
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        depth = 0
        while len(starts):
            nodes = self._edges.get_indexer(nodes << 8 | data[starts + depth]) + 1
            tokens = self._node_tokens[nodes]
            longest_match[starts[tokens != _NO_TOKEN]] = tokens[tokens != _NO_TOKEN]
            depth += 1
            active = np.flatnonzero((nodes > 0) & (starts + depth < word_ends[starts]))
            starts, nodes = starts[active], nodes[active]

        # Pointer doubling finds all token starts in a few iterations, even for very long words.
        next_starts = np.arange(len(data)) + self._sizes[longest_match]
        jumps = np.append(
            np.where(next_starts < word_ends, next_starts, len(data)), len(data)
        )
        token_starts = word_offsets[:-1]
        while len(new_starts := jumps[token_starts][jumps[token_starts] < len(data)]):
            token_starts = np.concatenate([token_starts, new_starts])
            jumps = jumps[jumps]
        proposal = np.full(len(data), _NO_TOKEN)
        proposal[token_starts] = longest_match[token_starts]
        return proposal

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether each token pair is the BPE encoding of its concatenated bytes.

        Undoes the merges that built the tokens, latest first. A pair is invalid if, at any step,
        the two subtokens at the boundary would have merged before the merge that was just undone.
        """
        is_valid = np.ones(len(left), bool)
        pairs = np.arange(len(left))
        rank_limit = np.full(len(left), _NO_MERGE_RANK)
        while len(pairs):
            boundary_rank = self._merge_keys.get_indexer(
                left * len(self._sizes) + right
            )
            failed = (boundary_rank >= 0) & (boundary_rank < rank_limit)
            is_valid[pairs[failed]] = False
            left_rank = self._rank[left]
            right_rank = self._rank[right]
            undo_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so a tie only preempts the right token's merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
            active = np.flatnonzero(~failed & (np.maximum(left_rank, right_rank) >= 0))
            pairs = pairs[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_valid

    def merge_exactly(self, word: bytes) -> list[int]:
        """Apply BPE merges in rank order. Return the token starting at each byte, if any."""
        ranks, merged, sizes = self._merge_tables
        size, vocab_size = len(word), len(sizes)
        tokens = [self._byte_tokens[byte] for byte in word]
        prev_starts = list(range(-1, size))
        pair_ranks = [ranks.get(a * vocab_size + b) for a, b in pairwise(tokens)] + [
            None
        ]
        queue = [
            (rank, start) for start, rank in enumerate(pair_ranks) if rank is not None
        ]
        heapq.heapify(queue)
        while queue:
            rank, start = heapq.heappop(queue)
            if pair_ranks[start] != rank:
                continue
            right_start = start + sizes[tokens[start]]
            token = merged[rank]
            tokens[start], tokens[right_start], pair_ranks[right_start] = (
                token,
                _NO_TOKEN,
                None,
            )
            prev_start = prev_starts[start]
            end = start + sizes[token]
            prev_starts[end] = start
            pair_ranks[start] = (
                ranks.get(token * vocab_size + tokens[end]) if end < size else None
            )
            if pair_ranks[start] is not None:
                heapq.heappush(queue, (pair_ranks[start], start))
            if prev_start >= 0:
                pair_ranks[prev_start] = ranks.get(
                    tokens[prev_start] * vocab_size + token
                )
                if pair_ranks[prev_start] is not None:
                    heapq.heappush(queue, (pair_ranks[prev_start], prev_start))
        return tokens

    def _encode_runs(self, runs: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(runs)
        word_offsets, special_tokens = self._pre_tokenizer.split(data, offsets)
        tokens = self.propose(data, word_offsets)

        starts = np.flatnonzero(tokens != _NO_TOKEN)
        word_idx = np.searchsorted(word_offsets, starts, "right") - 1
        pair_idx = np.flatnonzero(word_idx[1:] == word_idx[:-1])
        is_valid = self.compatible(
            tokens[starts[pair_idx]], tokens[starts[pair_idx + 1]]
        )
        needs_fallback = np.zeros(len(word_offsets) - 1, bool)
        needs_fallback[word_idx[pair_idx[~is_valid]]] = True

        words = to_binary_array(data, word_offsets).filter(needs_fallback).to_pylist()
        corrected_tokens = [
            token for word in words for token in self.merge_exactly(word)
        ]
        tokens[np.repeat(needs_fallback, np.diff(word_offsets))] = corrected_tokens
        for start, content in special_tokens:
            tokens[start : start + len(content)] = _NO_TOKEN
            tokens[start] = self._special[content]
        has_token = tokens != _NO_TOKEN
        return to_list_array(
            tokens[has_token].astype(np.int32), sizes_to_offsets(has_token)[offsets]
        )

    @cached_property
    def _cache(self) -> RunCache:
        return RunCache(self._encode_runs)

    @cached_property
    def _pre_tokenizer(self) -> PreTokenizer:
        return PreTokenizer(list(self._special))

    @cached_property
    def _merge_tables(self) -> tuple[dict[int, int], list[int], list[int]]:
        ranks = {key: rank for rank, key in enumerate(self._merge_keys.tolist())}
        return ranks, self._merged.tolist(), self._sizes.tolist()


def _build_byte_decoder() -> dict[int, int]:
    """Map vocabulary code points to raw bytes. Non-printable bytes are encoded from U+0100 up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 256))


def _build_trie(tokens: dict[bytes, int]) -> tuple[pd.Index, np.ndarray]:
    """Return the trie edges (``parent << 8 | byte``) and node tokens. Edge n leads to node n + 1."""
    prefixes = sorted(
        {token[:size] for token in tokens for size in range(len(token) + 1)}
    )
    nodes = {prefix: node for node, prefix in enumerate(prefixes)}
    edges = pd.Index([nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]])
    return edges, np.array([tokens.get(prefix, _NO_TOKEN) for prefix in prefixes])
