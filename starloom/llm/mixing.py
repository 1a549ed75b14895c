"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are shuffled with a seed, repeated up to the limit, and split into blocks.
Each successive block of the mix is allocated to the source with the highest quotient
``target / (2k + 1)``, where ``k`` is the number of blocks it already has. Consecutive blocks form a
shard, so each shard holds a whole number of blocks from each source, and every prefix of the mix
follows the target proportions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    DOC_KEY,
    with_doc_key,
    deduplicate_by_doc_key,
    stored,
    with_results,
    word_count,
)
from starloom.llm.prefix_sums import with_exclusive_prefix_sum
from starloom.operators.joins import salted_lookup
from starloom.operators.ordered import ordered_groups
from starloom.operators.rows import repeat_rows

MAX_BLOCK_WORDS = 1024

_BLOCKS_PER_SOURCE = 1000
_NUM_BUCKETS = 4096
_CLAIMS_PER_ROW = 256


@dataclass(frozen=True)
class MixResult:
    """The result of :func:`mix_sources`."""

    _docs: DataFrame
    _keyed: DataFrame
    _sizes: DataFrame
    _targets: DataFrame
    _blocks: DataFrame
    _pieces: DataFrame

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        return self._blocks.groupBy("shard", "origin.source").agg(
            F.count("*").alias("blocks")
        )

    def pieces(self) -> DataFrame:
        """Return the document slices in each ``shard``.

        A slice has offset ``first_word`` and length ``words`` within one ``repeat`` of a document.
        """
        return self._pieces.select(
            "shard", "origin.source", "doc_id", "repeat", "first_word", "words"
        )

    def usage(self) -> DataFrame:
        """Return each row's ``size`` and words ``taken``, with its source's size and ``target``."""
        usage_df = salted_lookup(self._taken(), self._targets, ["origin"], "inner")
        return usage_df.select(
            "doc_id", "size", "source_size", "target", "taken", "origin.source"
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole documents, with one row for each time a document is sampled.

        The document truncated by a source's last block counts if at least half of it is sampled.
        """
        num_copies = F.sum(F.round(F.col("taken") / F.col("size")).cast("bigint"))
        copy_counts = (
            self._taken()
            .filter("taken > 0")
            .groupBy(*DOC_KEY)
            .agg(num_copies.alias("copies"))
        )
        sampled_docs = deduplicate_by_doc_key(self._keyed).join(
            copy_counts.filter("copies > 0"), DOC_KEY
        )
        return with_results(repeat_rows(sampled_docs, "copies", "copy"), self._docs)

    def _taken(self) -> DataFrame:
        sampled_words = self._pieces.groupBy("row_no").agg(
            F.sum("words").alias("taken")
        )
        return self._sizes.join(sampled_words, "row_no", "left").fillna({"taken": 0})


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    *,
    source: str = "source",
    budget_share: float = 1.0,
    max_repeats: int = 3,
    block_words: int | None = None,
    blocks_per_shard: int = 4096,
    seed: int = 0,
) -> MixResult:
    """Allocate ``budget_share`` of the total word count across sources according to ``weights``.

    ``weights`` maps each ``source`` to its ``weight``; unlisted sources are excluded. No source or
    document is sampled more than ``max_repeats`` times, and any shortfall is redistributed to the
    other sources by weight. Each source ends up within about one block of its target. The block
    size defaults to a thousandth of the mean target, capped at ``MAX_BLOCK_WORDS``.

    Null is treated as a regular source. Quotient ties are broken by ascending source name, nulls
    first. Rows with null or duplicate ids count as separate documents, and null or empty texts are
    never sampled. Other columns are ignored. The result is deterministic for a given ``seed``.
    """
    if isinstance(weights, Mapping):
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
    keyed_docs = with_doc_key(docs, source=source)
    # Wrap the source in a struct to make the join key null-safe.
    source_key = F.struct("source").alias("origin")
    doc_sizes = keyed_docs.select(
        *DOC_KEY,
        "doc_id",
        source_key,
        word_count(F.col("text")).alias("size"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    doc_sizes = stored(doc_sizes, "sizes")
    weights = weights.groupBy(source_key).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    targets = _compute_capped_targets(doc_sizes, weights, budget_share, max_repeats)

    positive_targets = targets.filter("target > 0")
    word_budget, num_sources = positive_targets.agg(
        F.coalesce(F.sum("target"), F.lit(0)), F.count("*")
    ).first()
    word_budget = round(word_budget)
    auto_block_words = word_budget // (max(num_sources, 1) * _BLOCKS_PER_SOURCE)
    block_words = block_words or min(max(auto_block_words, 1), MAX_BLOCK_WORDS)

    allocated = _allocate_blocks(
        positive_targets, word_budget, num_sources, block_words, max_repeats
    )
    shard = F.expr(f"turn div {blocks_per_shard}").alias("shard")
    blocks = stored(allocated.select("origin", "block", shard), "blocks")
    doc_slices = _pieces(
        doc_sizes, positive_targets, blocks, block_words, max_repeats, seed
    )
    return MixResult(docs, keyed_docs, doc_sizes, targets, blocks, doc_slices)


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by name, nulls last."""
    sources = stored(
        with_doc_key(docs, source="source").select("source").distinct(), "sources"
    )
    ordered = ordered_groups(
        sources.withColumn("unnamed", F.isnull("source")), [], ["unnamed", "source"]
    )
    weight = F.lit([float(value) for value in cycle])[(F.col("rank") - 1) % len(cycle)]
    return (
        ordered.with_row_number("rank").rows().select("source", weight.alias("weight"))
    )


def _compute_capped_targets(
    doc_sizes: DataFrame, weights: DataFrame, budget_share: float, max_repeats: int
) -> DataFrame:
    """Compute capacity-capped word targets per source using weighted water-filling.

    Sources are sorted by capacity-to-weight ratio. Each yields the level (words per unit weight)
    that would exhaust the budget if only the preceding sources were capped. The maximum of these
    levels is the solution. No single task needs all sources, so their number is unbounded.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    weighted = source_sizes.join(weights.filter("weight > 0"), "origin", "left").fillna(
        {"weight": 0}
    )
    weighted = stored(weighted, "weighted")
    total_words, total_weight = (
        weighted.agg(F.sum("source_size"), F.sum("weight")).fillna(0).first()
    )

    weight = F.col("weight")
    capacity = F.when(weight > 0, F.col("source_size") * max_repeats).otherwise(0)
    saturation_levels = weighted.withColumn("full_at", F.try_divide(capacity, weight))
    running_totals = (
        ordered_groups(saturation_levels, [], ["full_at", "origin"])
        .with_running_total("capacity_through", capacity)
        .with_running_total("weight_through", weight)
        .rows()
    )
    remaining_words = budget_share * total_words - (
        F.col("capacity_through") - capacity
    )
    remaining_weight = total_weight - (F.col("weight_through") - weight)
    level = (
        running_totals.agg(
            F.max(F.try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = F.least(capacity, level * weight).alias("target")
    return weighted.select("origin", "source_size", target)


def _allocate_blocks(
    targets: DataFrame,
    word_budget: int,
    num_sources: int,
    block_words: int,
    max_repeats: int,
) -> DataFrame:
    """Return each allocated source ``block`` with its position in the mix (``turn``)."""
    num_blocks = -(-word_budget // block_words)
    # Sainte-Laguë gives no source more than its share of num_blocks + num_sources, rounded up.
    max_blocks = F.ceil(
        F.col("target") / max(word_budget, 1) * (num_blocks + num_sources)
    )
    available_blocks = F.ceil(F.col("source_size") * max_repeats / block_words)
    candidates = (
        targets.withColumn("last", F.least(max_blocks, available_blocks) - 1)
        .selectExpr("*", f"explode(sequence(0L, last, {_CLAIMS_PER_ROW}L)) AS first")
        .repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .selectExpr(
            "origin",
            "target",
            f"explode(sequence(first, least(first + {_CLAIMS_PER_ROW - 1}, last))) AS block",
        )
        .withColumn("quotient", F.col("target") / (2 * F.col("block") + 1))
    )
    # Bucket by the fraction of the target reached, which grows uniformly as quotients decrease.
    target_fraction = F.least(block_words / 2 / F.col("quotient"), F.lit(1))
    candidates = candidates.withColumn(
        "bucket", F.floor(target_fraction * _NUM_BUCKETS)
    )
    ranked = with_exclusive_prefix_sum(
        candidates, "turn", F.lit(1), [], [F.desc("quotient"), "origin"]
    )
    return ranked.filter(F.col("turn") < num_blocks)


def _pieces(
    doc_sizes: DataFrame,
    targets: DataFrame,
    blocks: DataFrame,
    block_words: int,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    """Concatenate each source's documents in seeded order and slice them by allocated blocks."""
    sort_key = F.xxhash64(F.lit(seed), *DOC_KEY)
    bucketed = doc_sizes.filter("size > 0").withColumns(
        {"draw": sort_key, "bucket": F.pmod(sort_key, _NUM_BUCKETS)}
    )
    doc_offsets = with_exclusive_prefix_sum(
        salted_lookup(bucketed, targets, ["origin"], "inner"),
        "offset",
        F.col("size"),
        ["origin"],
        ["draw", *DOC_KEY, "row_no"],
    )
    block_range_sql = (
        f"sequence(start div {block_words}, (start + size - 1) div {block_words})"
    )
    # Force a sort-merge join: the blocks table grows with the corpus, but compresses so well that
    # Spark would otherwise broadcast it.
    block_slices = (
        doc_offsets.selectExpr(
            "*", f"explode(sequence(0, {max_repeats - 1})) AS repeat"
        )
        .selectExpr("*", "offset + repeat * source_size AS start")
        .selectExpr("*", f"explode({block_range_sql}) AS block")
        .join(blocks.hint("merge"), ["origin", "block"])
        .selectExpr("*", f"block * {block_words} - start AS cut")
    )
    slice_start = F.greatest("cut", F.lit(0))
    slice_end = F.least(F.col("cut") + block_words, "size")
    return block_slices.groupBy("row_no", "doc_id", "origin", "shard", "repeat").agg(
        F.min(slice_start).alias("first_word"),
        F.sum(slice_end - slice_start).alias("words"),
    )
