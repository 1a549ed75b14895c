"""Utilities for hashing document lines and removing lines by index."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import DOC_KEY, normalize_whitespace, evaluate_once


def split_lines(text: Column) -> Column:
    """Split text on line feeds. Null or empty text yields a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def explode_hashed_lines(df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per non-blank line, with the document key and ``columns``.

    ``line_no`` is the zero-based line index, counting blank lines. ``line`` is lowercased and
    whitespace-normalized, and ``line_hash`` is its 64-bit hash.
    """
    lines = df.select(
        *DOC_KEY,
        *columns,
        F.posexplode(split_lines(F.col("text"))).alias("line_no", "raw")
    )
    normalized = lines.filter(F.col("raw").rlike(r"\S")).withColumn(
        "line", F.lower(normalize_whitespace(F.col("raw")))
    )
    return normalized.withColumn("line_hash", F.xxhash64("line")).drop("raw")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove lines by zero-based index. The text is unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), line_numbers)
        return F.array_join(F.transform(indices, lambda i: lines[i]), "\n")

    return F.when(line_numbers.isNull(), text).otherwise(
        evaluate_once(split_lines(text), join_remaining_lines)
    )
