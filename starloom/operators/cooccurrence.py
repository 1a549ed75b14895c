"""Exact co-occurrence counts for pairs of items in baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import join_in_blocks, lookup, salted_lookup
from starloom.operators.ranking import top_per_key
from starloom.operators.rows import filter_not_null
from starloom.workspace import materialize

BLOCK_ITEMS = 256


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Find item pairs that share at least ``min_support`` baskets, given ``(basket, item)`` rows.

    Returns each pair with ``item_a < item_b``, its co-occurrence count ``shared``, and the per-item
    basket counts ``baskets_a`` and ``baskets_b``. Basket size is not capped, but a full self-join
    of very large baskets is avoided:

    * Items in fewer than ``min_support`` baskets cannot form a frequent pair and are pruned first.
    * Up to ``min_support - 1`` oversized baskets are excluded per item, largest first. A pair that
      shares ``min_support`` baskets still co-occurs in one that is excluded for neither item, and
      the excluded baskets are then counted by lookup. This is the prefix filter of Chaudhuri et
      al., "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
    * The remaining items of a large basket are joined in blocks, one task per block.
    """
    basket_items = _with_sizes(basket_items, min_support)
    oversized = basket_items.filter(F.col("size") > block_size)
    if min_support < 2 or oversized.isEmpty():
        return _count_cooccurrences(basket_items, block_size).filter(
            F.col("shared") >= min_support
        )

    largest_first = [F.desc("size"), "basket"]
    excluded = top_per_key(
        oversized, ["item"], largest_first, min_support - 1, "_place"
    )
    excluded = materialize(excluded.select("item", "basket"), "set-aside")
    prefix_items = lookup(basket_items, excluded, ["item", "basket"], "anti")
    pairs = _add_excluded_basket_counts(
        _count_cooccurrences(prefix_items, block_size), excluded, oversized
    )
    return pairs.filter(F.col("shared") >= min_support)


def _with_sizes(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return distinct frequent-item rows with item support (``baskets``) and basket ``size``."""
    basket_items = (
        filter_not_null(basket_items, "basket", "item")
        .select("basket", "item")
        .distinct()
    )
    basket_items = materialize(basket_items, "members")
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("size"))
    frequent_items = salted_lookup(
        basket_items,
        item_counts.filter(F.col("baskets") >= min_support),
        ["item"],
        "inner",
    )
    with_sizes = salted_lookup(
        frequent_items,
        basket_sizes.filter("size > 1"),
        ["basket"],
        "inner",
        keys_like=basket_items,
    )
    return materialize(with_sizes, "baskets")


def _count_cooccurrences(basket_items: DataFrame, block_size: int) -> DataFrame:
    left = basket_items.selectExpr("basket", "item AS item_a", "baskets AS baskets_a")
    right = basket_items.selectExpr("basket", "item AS item_b", "baskets AS baskets_b")
    return (
        join_in_blocks(left, right, ["basket"], block_size)
        .filter("item_a < item_b")
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg(F.count("*").alias("shared"))
    )


def _add_excluded_basket_counts(
    pairs: DataFrame, excluded: DataFrame, oversized: DataFrame
) -> DataFrame:
    """Increment ``shared`` for baskets that contain both items but were excluded for either one.

    A single item can appear in a large fraction of pairs, so lookups are salted by the other item.
    """
    columns = pairs.columns
    salt_cols_by_side = {"a": ["item_b"], "b": ["item_a"]}
    excluded_by_item = excluded.groupBy("item").agg(F.collect_list("basket"))
    pairs = candidate_pairs = materialize(pairs, "pairs")
    for side, salt_cols in salt_cols_by_side.items():
        side_excluded = excluded_by_item.toDF(f"item_{side}", f"aside_{side}")
        pairs = salted_lookup(
            pairs,
            side_excluded,
            [f"item_{side}"],
            keys_like=candidate_pairs,
            salt_by=salt_cols,
        )
    basket = F.explode_outer(F.array_union("aside_a", "aside_b")).alias("basket")
    pairs = pair_baskets = materialize(pairs.select(*columns, basket), "pair-baskets")
    for side, salt_cols in salt_cols_by_side.items():
        membership = oversized.selectExpr(
            "basket", f"item AS item_{side}", f"true AS holds_{side}"
        )
        join_keys = ["basket", f"item_{side}"]
        pairs = salted_lookup(
            pairs, membership, join_keys, keys_like=pair_baskets, salt_by=salt_cols
        )
    pair_counts = pairs.groupBy(*columns).agg(
        F.expr("count_if(holds_a AND holds_b) AS _more")
    )
    return pair_counts.withColumn("shared", F.expr("shared + _more")).drop("_more")
