"""Removal of boilerplate lines that appear on many distinct sites.

Each line's distinct site count is estimated with a HyperLogLog sketch. Sketches have a fixed size
and merge in a regular aggregation, so even a line on a third of all pages causes no skew. Exact
counts are computed only for lines whose estimate is too close to the threshold to be conclusive.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    stored,
    storing_only,
    with_results,
)
from starloom.llm.lines import explode_hashed_lines, split_lines, remove_lines
from starloom.operators.joins import lookup, salted_lookup

_ERROR_MARGIN_STDDEVS = 6


def remove_boilerplate(
    docs: DataFrame, *, site: str = "source", min_sites: int = 10, sketch_bits: int = 10
) -> DataFrame:
    """Remove lines that appear on at least ``min_sites`` distinct sites.

    Line matching ignores case and spacing, and blank lines are always kept. Rows with a null
    ``site`` count as one site, and duplicate rows or lines do not increase a line's site count. All
    rows are returned, including those with a null id, and null text stays null. Replaces ``text``,
    and adds or replaces ``n_lines`` (count before removal) and ``removed_lines`` (zero-based).
    """
    keyed_docs = with_doc_key(docs, site=site)
    with storing_only(docs.sparkSession, "boilerplate") as materialize_result:
        lines = explode_hashed_lines(keyed_docs, "site").select(
            *DOC_KEY, "line_no", "line_hash", F.xxhash64("site").alias("site_hash")
        )
        lines = stored(lines, "lines")
        boilerplate_hashes = stored(
            find_cross_site_lines(lines, min_sites, sketch_bits), "widespread"
        )
        matched_lines = salted_lookup(lines, boilerplate_hashes, ["line_hash"], "semi")
        removals = materialize_result(
            matched_lines.groupBy(*DOC_KEY).agg(
                F.sort_array(F.collect_set("line_no")).alias("removed")
            )
        )
    return with_results(
        lookup(keyed_docs, removals, DOC_KEY),
        docs,
        text=remove_lines(F.col("text"), F.col("removed")),
        n_lines=F.size(split_lines(F.col("text"))).cast("bigint"),
        removed_lines=F.coalesce("removed", F.array()),
    )


def find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    """Return each ``line_hash`` with at least ``min_sites`` distinct ``site_hash`` values.

    Each sketch has ``2 ** sketch_bits`` registers. Its estimate is used only if it is more than six
    standard errors, and more than one site, from the threshold. Other lines are counted exactly.
    """
    sketch = F.hll_sketch_agg("site_hash", sketch_bits)
    estimates = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("sites")
    )
    error_factor = 1 + _ERROR_MARGIN_STDDEVS * 1.04 / math.sqrt(2**sketch_bits)
    candidates = stored(
        estimates.filter(F.col("sites") >= min_sites / error_factor - 1), "spread"
    )

    is_conclusive = F.col("sites") > min_sites * error_factor + 1
    borderline_lines = salted_lookup(
        lines, candidates.filter(~is_conclusive), ["line_hash"], "semi"
    )
    exact_counts = borderline_lines.groupBy("line_hash").agg(
        F.count_distinct("site_hash").alias("sites")
    )
    site_counts = candidates.filter(is_conclusive).unionByName(exact_counts)
    return site_counts.filter(F.col("sites") >= min_sites).select("line_hash")
