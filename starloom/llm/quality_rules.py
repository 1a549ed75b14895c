"""Rule-based quality filtering using text metrics and per-host template line detection.

Template lines are boilerplate repeated across many of a host's pages. They are removed, and
documents with too little remaining content are rejected.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    stored,
    storing_only,
    evaluate_once,
    with_results,
    split_words,
)
from starloom.llm.lines import explode_hashed_lines, split_lines, remove_lines
from starloom.operators.joins import lookup, salted_lookup

SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for :func:`assess_quality`.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` of them fall in repeated windows. A template line appears in more than
    ``max_line_documents`` and more than ``max_line_percent`` of its host's documents. After
    template removal, a document must retain at least ``min_words`` words and ``min_left_percent``
    of its original word count.
    """

    min_words: int = 10
    max_repeat_percent: float = 20
    max_line_documents: int = 5
    max_line_percent: float = 1
    min_left_percent: float = 20


def assess_quality(
    docs: DataFrame, rules: QualityRules | None = None, *, host: str = "source"
) -> DataFrame:
    """Remove template lines from ``text`` and add quality metrics and flags to every row.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    original text. ``n_template_lines`` and ``n_template_words`` count what was removed. A document
    is ``kept`` unless it is ``base_failed`` or ``depleted`` (too short after template removal).
    Existing columns with these names are overwritten.

    Line matching ignores case and spacing. Identical texts count as one document per host, leaving
    duplicate rows and documents to deduplication. Rows with a null host are grouped as one host,
    null ids have no effect, and null or empty text fails the base rules.
    """
    rules = rules or QualityRules()
    keyed_docs = with_doc_key(docs, host=host)
    # Emit the metrics from a generator so they are evaluated once, regardless of downstream use.
    with_metrics = keyed_docs.select(
        "*", F.inline(F.array(compute_text_metrics(F.col("text"))))
    )
    with_templates = lookup(
        with_metrics, _find_template_lines(keyed_docs, rules), DOC_KEY
    ).fillna({"template_words": 0})

    num_words = F.col("n_words")
    num_remaining = F.col("n_words") - F.col("template_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * num_words
    base_failed = (num_words < rules.min_words) | is_repetitive
    is_too_short = (num_remaining < rules.min_words) | (
        100 * num_remaining < rules.min_left_percent * num_words
    )
    too_short_after_removal = (num_remaining < num_words) & is_too_short
    return with_results(
        with_templates,
        docs,
        text=remove_lines(F.col("text"), F.col("template")),
        **{
            name: F.col(name)
            for name in with_metrics.columns
            if name not in keyed_docs.columns
        },
        base_failed=base_failed,
        kept=~base_failed & ~too_short_after_removal,
        depleted=too_short_after_removal,
        n_template_lines=F.coalesce(F.array_size("template"), F.lit(0)).cast("bigint"),
        n_template_words=F.col("template_words"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules | None = None, *, host: str = "source"
) -> DataFrame:
    """Return rows that pass :func:`assess_quality`, with the input columns and cleaned ``text``."""
    assessed_docs = assess_quality(with_doc_key(docs, host=host), rules, host="host")
    return with_results(assessed_docs.filter("kept"), docs)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the quality metrics that depend only on the text."""
    text = F.coalesce(text, F.lit(""))
    non_blank_lines = F.filter(split_lines(text), lambda line: line.rlike(r"\S"))

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": evaluate_once(non_blank_lines, _count_duplicates),
            "n_repeat_words": evaluate_once(
                _hash_word_windows(words), _count_words_in_repeated_windows
            ),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in metrics.items())
        )

    return evaluate_once(split_words(text), build_metrics)


def _find_template_lines(keyed_docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return template line numbers and their total word count for each document that has any."""
    hashed_docs = keyed_docs.withColumns(
        {"host_hash": F.xxhash64("host"), "text_hash": F.xxhash64("text")}
    )
    doc_count = F.count_distinct("text_hash")
    with storing_only(keyed_docs.sparkSession, "template-lines") as store_result:
        lines = explode_hashed_lines(hashed_docs, "host_hash", "text_hash")
        lines = lines.withColumn("words", F.size(F.split("line", " "))).drop("line")
        lines = stored(lines, "lines")

        host_counts = lines.groupBy("host_hash").agg(doc_count.alias("host_documents"))
        line_counts = lines.groupBy("host_hash", "line_hash").agg(
            doc_count.alias("documents")
        )
        frequent_lines = line_counts.filter(
            F.col("documents") > rules.max_line_documents
        )
        template_lines = salted_lookup(
            stored(frequent_lines, "frequent"), host_counts, ["host_hash"], "inner"
        ).filter(
            100 * F.col("documents") > rules.max_line_percent * F.col("host_documents")
        )

        template_lines = stored(template_lines, "template")
        matched_lines = salted_lookup(
            lines, template_lines, ["host_hash", "line_hash"], "semi"
        ).distinct()
        return store_result(
            matched_lines.groupBy(*DOC_KEY).agg(
                F.collect_list("line_no").alias("template"),
                F.sum("words").alias("template_words"),
            )
        )


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _hash_word_windows(words: Column) -> Column:
    first_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return F.transform(
        first_words,
        lambda word, i: F.xxhash64(
            word, *(words[i + n] for n in range(1, REPEAT_WINDOW))
        ),
    )


def _count_words_in_repeated_windows(hashes: Column) -> Column:
    """Count the words covered by windows that occur more than once.

    Sorting by hash makes duplicate windows adjacent. Most texts have none and skip the sort.
    """

    def find_repeated_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return window["hash"].isin(
                F.get(windows, i - 1)["hash"], F.get(windows, i + 1)["hash"]
            )

        return F.sort_array(F.filter(windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping_words(start: Column, i: Column) -> Column:
            return F.least(F.get(starts, i + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping_words),
            F.lit(0),
            lambda acc, x: acc + x,
        )

    windows = F.transform(
        hashes, lambda value, i: F.struct(value.alias("hash"), i.alias("start"))
    )
    num_words = evaluate_once(
        evaluate_once(F.sort_array(windows), find_repeated_starts), count_covered_words
    )
    return F.when(_count_duplicates(hashes) > 0, num_words).otherwise(0)
