"""Comparison keys for artist names and song titles that were typed or encoded carelessly."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import (
    ColumnOrName,
    as_column,
    trim_and_lower,
    null_if_empty,
)

# The characters that Windows-1252 shows for the bytes 0x80 to 0x9F, with their Latin-1 forms.
_CP1252_TO_LATIN1 = {
    shown: chr(byte)
    for byte in range(0x80, 0xA0)
    if (shown := bytes([byte]).decode("cp1252", errors="ignore"))
}
# Accented Latin letters with their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}

# The bytes of one UTF-8 character, each shown as a character of its own.
_CONTINUATION_BYTE_PATTERN = rf"[\x80-\xBF{''.join(_CP1252_TO_LATIN1)}]"
_MOJIBAKE_PATTERN = rf"[\xC2-\xDF]{_CONTINUATION_BYTE_PATTERN}|[\xE0-\xEF]{_CONTINUATION_BYTE_PATTERN}{{2}}|[\xF0-\xF4]{_CONTINUATION_BYTE_PATTERN}{{3}}"

_FEATURED_ARTIST_PATTERN = r"(?s)[\s(\[](?:feat|ft|featuring)\b.*"
_EDITION_KEYWORD_PATTERN = (
    r"\b(?:live|remix|mix|edit|version|remaster|remastered|acoustic|demo|mono)\b"
)
_EDITION_SUFFIX_PATTERN = rf"[(\[][^()\[\]]*{_EDITION_KEYWORD_PATTERN}[^()\[\]]*[)\]]|\s-\s[^-]*{_EDITION_KEYWORD_PATTERN}[^-]*$"


def repair_encoding(text: ColumnOrName) -> Column:
    """Restore UTF-8 that was read as Latin-1 or Windows-1252, also if only parts of it were."""
    text = as_column(text)

    def restore(piece: Column) -> Column:
        latin = F.translate(
            piece, "".join(_CP1252_TO_LATIN1), "".join(_CP1252_TO_LATIN1.values())
        )
        restored = F.try_validate_utf8(F.encode(latin, "ISO-8859-1").cast("string"))
        return F.coalesce(F.when(F.length(piece) > 1, restored), piece)

    pieces = F.regexp_extract_all(text, F.lit(f"(?s){_MOJIBAKE_PATTERN}|."), 0)
    repaired = F.array_join(F.transform(pieces, restore), "")
    return F.when(text.rlike(_MOJIBAKE_PATTERN), repaired).otherwise(text)


def normalize_name(text: ColumnOrName) -> Column:
    """The text repaired, trimmed, in lower case and without accents."""
    return F.translate(
        trim_and_lower(repair_encoding(text)),
        "".join(_BASE_LETTERS),
        "".join(_BASE_LETTERS.values()),
    )


def strip_featured_artists(plain: ColumnOrName) -> Column:
    """A plain spelling without its ``feat. Somebody``."""
    return F.regexp_replace(plain, _FEATURED_ARTIST_PATTERN, "")


def strip_edition_suffix(plain: ColumnOrName) -> Column:
    """A plain spelling without suffixes such as ``(live)`` or ``- 2009 remaster``."""
    return F.regexp_replace(plain, _EDITION_SUFFIX_PATTERN, "")


def strip_non_alphanumeric(plain: ColumnOrName) -> Column:
    """The letters and digits of a name; the name itself if it has none, and null if empty."""
    letters = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", "")
    return F.coalesce(F.nullif(letters, F.lit("")), null_if_empty(plain))
