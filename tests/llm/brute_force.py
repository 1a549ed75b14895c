"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter
from itertools import combinations, groupby

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def remove_duplicate_windows(
    texts: list[str | None], window_size: int
) -> list[list[str]]:
    """Return each text's words, excluding those covered by a repeat of an earlier window."""
    seen, results = set(), []
    for tokens in map(words, texts):
        duplicate_positions = set()
        for start in range(len(tokens) - window_size + 1):
            if (window := tuple(tokens[start : start + window_size])) in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(window)
        results.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in duplicate_positions
            ]
        )
    return results


def without_repeated_bytes(
    texts: list[str | None], min_length: int
) -> list[tuple[bytes, int]]:
    """Remove all repeated substrings and return (remaining bytes, removed span count) per text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + min_length]
        for data in encoded
        for start in range(len(data) - min_length + 1)
    )
    results = []
    for data in encoded:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if counts[data[start : start + min_length]] > 1:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append(
            (
                kept_bytes,
                sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask)),
            )
        )
    return results


def shingles(text: str | None, size: int) -> set[tuple[str, ...]]:
    tokens = words((text or "").translate(_ASCII_LOWER))
    starts = range(max(len(tokens) - size + 1, 1)) if tokens else []
    return {tuple(tokens[start : start + size]) for start in starts}


def find_near_duplicate_components(
    texts: list[str | None], shingle_size: int, threshold_percent: int = 80
) -> list[int]:
    """Link texts by Jaccard similarity and label each with the lowest index in its component."""
    shingle_sets, components = [shingles(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        overlap = len(a & b)
        if overlap and 100 * overlap >= threshold_percent * (len(a) + len(b) - overlap):
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return components


def compute_text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
