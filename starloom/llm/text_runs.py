"""Cache tokenization results to avoid re-encoding repeated runs of text.

A byte-level BPE pre-token never spans a non-whitespace character and a following space. Texts can
therefore be split at those boundaries into runs that are encoded independently. Most runs repeat.
"""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    split_ranges_by_bytes,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_SLICE_BYTES = 6 << 20
_CACHE_BYTES = 24 << 20
_NEW_RUN_BYTES = 1 << 21


def read_tokenizer(path: str | None) -> str:
    """Read a tokenizer's JSON text, defaulting to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def require_byte_level(config: dict) -> None:
    """Raise ValueError unless the tokenizer is a plain byte-level BPE that leaves text unchanged."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    checks = [
        model["type"] == "BPE" and not any(map(model.get, unsupported_options)),
        config["normalizer"] is None,
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True),
        not pre_tokenizer.get("add_prefix_space"),
        *(
            not (token["lstrip"] or token["rstrip"] or token["single_word"])
            and token["content"].isascii()
            and " " not in token["content"]
            for token in config["added_tokens"]
        ),
    ]
    if not all(checks):
        raise ValueError("Only plain byte-level BPE tokenizers are supported.")


def find_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces that follow a visible character, plus an entry for the end."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20)
    # In UTF-8, non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return is_boundary


class RunCache:
    """Encodes texts with ``encode_runs`` and keeps the results in a size-bounded cache."""

    def __init__(self, encode_runs: Callable[[pa.Array], pa.ListArray]):
        self._encode_runs = encode_runs
        self._runs = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null text."""
        slices = split_ranges_by_bytes(texts, _SLICE_BYTES)
        return pa.concat_arrays([self._encode_slice(texts[rows]) for rows in slices])

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = flatten_bytes(texts)
        if not len(data):
            return to_list_array(np.empty(0, np.int32), offsets)
        is_boundary = find_split_points(data)
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)

        # Dictionary-encode cached runs first, so they keep their indices and new runs are appended.
        dict_encoded = pc.dictionary_encode(
            pa.chunked_array([self._runs, to_binary_array(data, run_offsets)])
        )
        runs = dict_encoded.chunks[-1].dictionary
        run_indices = dict_encoded.chunks[-1].indices
        new_runs = runs[len(self._runs) :]
        slices = (
            split_ranges_by_bytes(new_runs, _NEW_RUN_BYTES) if len(new_runs) else []
        )
        ids = pa.concat_arrays(
            [self._ids, *(self._encode_runs(new_runs[rows]) for rows in slices)]
        )

        # Frequent runs tend to be seen first, so evict the newest entries.
        n_cached = (
            len(runs) * _CACHE_BYTES // max(runs.nbytes + ids.nbytes, _CACHE_BYTES)
        )
        self._runs, self._ids = runs[:n_cached], ids[:n_cached]
        encoded = ids.take(run_indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(run_offsets, offsets)],
        )
