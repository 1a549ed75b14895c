"""Pre-tokenization for byte-level BPE: split text into the words within which merges apply."""

import re
from collections.abc import Iterator, Sequence

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from starloom.llm.batches import sizes_to_offsets

# Byte-level pre-tokenizer regex, applied to one ASCII placeholder per character. 0xFF ends a text.
_WORD_PATTERN = re.compile(
    rb"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\sA-Za-z0-9\xff]+|\s+(?![^\s\xff])|\s+|\xff"
)
_TEXT_END = 0xFF
_UNCLASSIFIED = 0xFE


class PreTokenizer:
    """Finds word boundaries and special tokens in a batch of texts."""

    def __init__(self, special_tokens: Sequence[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )
        self._stand_ins = np.full(0x110000, _UNCLASSIFIED, np.uint8)
        self._stand_ins[:128] = np.arange(128)

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, list[tuple[int, str]]]:
        """Return word offsets in the UTF-8 texts and ``(start, token)`` for each special token."""
        content = data.tobytes()
        special_tokens = list(self._find_special(content, offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        for start, token in special_tokens:
            is_boundary[[start, start + len(token)]] = True

        code_points = np.frombuffer(content.decode().encode("utf-32-le"), "<u4")
        byte_starts = np.flatnonzero(data & 0xC0 != 0x80)
        text_starts = np.flatnonzero(is_boundary[byte_starts])
        placeholders = np.insert(
            self._shape(code_points), text_starts, _TEXT_END
        ).tobytes()
        word_starts = sizes_to_offsets(
            np.fromiter(map(len, _WORD_PATTERN.findall(placeholders)), np.int64)
        )[:-1]
        is_boundary[np.insert(byte_starts, text_starts, 0)[word_starts]] = True
        return np.flatnonzero(is_boundary), special_tokens

    def _find_special(
        self, content: bytes, offsets: np.ndarray
    ) -> Iterator[tuple[int, str]]:
        start = 0
        while candidate := self._special.search(content, start):
            text_end = offsets[np.searchsorted(offsets, candidate.start(), "right")]
            token_match = self._special.match(content, candidate.start(), text_end)
            if token_match:
                yield token_match.start(), token_match[0].decode()
            start = token_match.end() if token_match else candidate.start() + 1

    def _shape(self, code_points: np.ndarray) -> np.ndarray:
        for code_point in np.unique(
            code_points[self._stand_ins[code_points] == _UNCLASSIFIED]
        ):
            self._stand_ins[code_point] = ord(_get_ascii_placeholder(chr(code_point)))
        return self._stand_ins[code_points]


def _get_ascii_placeholder(character: str) -> str:
    """Return an ASCII character of the same class: letter, digit, symbol or whitespace.

    Character classes vary by Unicode version, so defer to ``tokenizers``, which defines the format.
    """
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    return next(
        (
            candidate
            for candidate in "x0#"
            if len(pre_tokenize(candidate + character)) == 1
        ),
        "\t",
    )
