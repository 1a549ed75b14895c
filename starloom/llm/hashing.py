"""Vectorized word splitting, 64-bit hashing and winnowing for batches of texts."""

from typing import NamedTuple

import numpy as np
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)
_BYTE_PREFIX_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_MAX_VECTORISED_BYTES = 128
_CACHED_POSITIONS = 1 << 15


class WordBoundaries(NamedTuple):
    """Start and stop byte positions of each word, and each text's offset into those arrays."""

    starts: np.ndarray
    stops: np.ndarray
    offsets: np.ndarray


class Anchors(NamedTuple):
    """Each anchor's text index, position, and the starts of the first and last windows selecting it."""

    text: np.ndarray
    position: np.ndarray
    first: np.ndarray
    last: np.ndarray


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> WordBoundaries:
    """Locate words delimited by ASCII whitespace in a buffer of concatenated texts."""
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    return WordBoundaries(
        starts,
        np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to each 64-bit value."""
    for shift in (32, 29):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(shift)
    return values


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return an overlapping view that reads the eight bytes at each position as a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Hash each byte range. All ranges must be non-empty."""
    uint64_view = sliding_uint64_view(data)
    sizes = stops - starts
    hashes = mix_bits(
        uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(sizes, 8)]
    ) + sizes.view(np.uint64)
    active = np.flatnonzero(sizes > 8)
    for offset in range(8, _MAX_VECTORISED_BYTES, 8):
        if not len(active):
            break
        remaining = sizes[active] - offset
        chunk = (
            uint64_view[starts[active] + offset]
            & _BYTE_PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = mix_bits(hashes[active] ^ chunk)
        active = active[remaining > 8]
    for index in active:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : stops[index]])
    return hashes


def hash_windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash each sliding window of ``size`` consecutive hashes."""
    num_windows = max(len(hashes) - size + 1, 0)
    combined = np.full(num_windows, size, np.uint64)
    for offset in range(size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + num_windows]
    return mix_bits(combined)


def winnow(
    values: np.ndarray, offsets: np.ndarray, window: int, num_candidates: int
) -> Anchors:
    """Select each window's anchor: the minimum hash among its first ``num_candidates`` positions.

    A window spans ``window`` consecutive positions of one text; ties go to the leftmost position.
    Selection depends only on content, so identical windows select the same anchor at the same offset
    (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Positions index the concatenated texts.
    """
    num_windows = offsets[-1] - window + 1
    if num_windows <= 0:
        return Anchors(*np.empty((4, 0), np.int64))
    run_starts, positions = [], []
    for start in range(0, num_windows, _CACHED_POSITIONS):
        stop = min(start + _CACHED_POSITIONS, num_windows) + num_candidates - 1
        sort_keys = values[
            start:stop
        ] * _HASH_MULTIPLIER & ~_LOW_32_BITS_MASK | np.arange(
            start, stop, dtype=np.uint64
        )
        min_keys = _sliding_minimum(sort_keys, num_candidates)
        change_idx = np.flatnonzero(
            np.concatenate([[True], min_keys[1:] != min_keys[:-1]])
        )
        run_starts.append(change_idx + start)
        positions.append((min_keys[change_idx] & _LOW_32_BITS_MASK).view(np.int64))
    run_starts = np.concatenate(run_starts)
    positions = np.concatenate(positions)
    is_new_anchor = np.diff(positions, prepend=-1) != 0
    run_starts = run_starts[is_new_anchor]
    positions = positions[is_new_anchor]

    # Exclude windows that cross a text boundary.
    limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([run_starts, offsets, limits]))
    text_idx = np.searchsorted(offsets[:-1], bounds[:-1], "right") - 1
    is_valid = (bounds[:-1] < bounds[1:]) & (bounds[:-1] < limits[text_idx])
    first = bounds[:-1][is_valid]
    last = bounds[1:][is_valid] - 1
    return Anchors(
        text_idx[is_valid],
        positions[np.searchsorted(run_starts, first, "right") - 1],
        first,
        last,
    )


def _sliding_minimum(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span < size:
        step = min(span, size - span)
        values = np.minimum(values[:-step], values[step:])
        span += step
    return values
