"""Skew-resistant joins for data in which a few hot keys account for many of the rows."""

import math
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.rows import repeat_rows, filter_not_null
from starloom.workspace import estimated_bytes, materialize

BLOCK_PAIR = ("_left_block", "_right_block")

MAX_HOT_KEYS = 1000
MAX_BROADCAST_HASHES = 1_000_000
MAX_CODED_TEXTS = 10_000
_MAX_CODED_BYTES = 500
_SAMPLE_FRACTION = 0.01
# Salts are hash-partitioned, so several are needed per task to balance the load.
_SALTS_PER_TASK = 8

# Equality-preserving string forms of key values. Adding zero normalizes -0.0 to 0.0.
_KEY_STRING_EXPRS = {"string": "`{}`", "double": "string(`{}` + 0D)"}


def lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join facts to a dimension on ``keys`` in a way that lets Spark split skewed partitions.

    Spark broadcasts the dimension if it is small enough. Otherwise adaptive query execution (AQE)
    splits the skewed partitions of ``fact_df``, but only if no other operator shares the join's
    partitioning, and a dimension has usually just been grouped by the same keys.
    A null-safe join condition gives the join its own partitioning.
    """
    if not nulls_match:
        dim_df = filter_not_null(dim_df, *keys)
        if how in ("inner", "semi"):
            fact_df = filter_not_null(fact_df, *keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = reduce(
        operator.and_, (F.expr(f"`{a}` <=> `{b}`") for a, b in aliases.items())
    )
    return fact_df.join(dim_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def salted_lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
    keys_like: DataFrame | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a :func:`lookup` with hot keys salted, for raw facts that may be heavily skewed.

    AQE detects skew by compressed size, so it misses hot keys whose rows compress well. Unless the
    dimension can be broadcast, hot keys are found by eagerly sampling the facts, or ``keys_like``
    if given as a cheaper source. Their fact rows are salted by the ``salt_by`` columns or, by
    default, by input partition ID, which also spreads exact duplicates and is stable across
    retries. Only the dimension rows of hot keys are replicated.
    """
    if _fits_broadcast(dim_df):
        return lookup(fact_df, dim_df, keys, how, nulls_match=nulls_match)

    key_hash = _key_hash(fact_df, keys)
    salt_counts = _hot_key_salt_counts(
        fact_df if keys_like is None else keys_like, key_hash
    )
    if not salt_counts:
        return lookup(fact_df, dim_df, keys, how, nulls_match=nulls_match)

    map_entries = ", ".join(
        f"{hot_hash}L, {count}" for hot_hash, count in salt_counts.items()
    )
    num_salts = f"IF({key_hash} IN ({', '.join(map(str, salt_counts))}), map({map_entries})[{key_hash}], 1)"
    salt_source = f"hash({', '.join(salt_by)})" if salt_by else "spark_partition_id()"
    fact_df = fact_df.selectExpr("*", f"pmod({salt_source}, {num_salts}) AS _salt")
    dim_df = dim_df.selectExpr("*", f"explode(sequence(0, {num_salts} - 1)) AS _salt")
    return lookup(fact_df, dim_df, [*keys, "_salt"], how, nulls_match=nulls_match).drop(
        "_salt"
    )


def compact_lookup(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    repetitive: Sequence[str] = (),
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run a :func:`salted_lookup` that avoids shuffling and sorting long strings in the facts.

    String keys are joined on a SHA-256 digest truncated to 128 bits; the originals are shuffled
    only if needed downstream. In the ``repetitive`` string columns, the most frequent sampled
    values are dictionary-encoded for the shuffle, and all others are left unchanged.
    """
    if _fits_broadcast(dim_df):
        return lookup(fact_df, dim_df, keys, how)

    hashed_df, dim_df, keys = _with_key_digest(fact_df, dim_df, keys)
    dictionary_df = (
        _build_encoding_dictionary(fact_df, repetitive) if repetitive else None
    )
    encoded_df = hashed_df
    for name in repetitive:
        encoded_df = _encode(encoded_df, name, dictionary_df)
    joined_df = salted_lookup(
        encoded_df, dim_df, keys, how, keys_like=hashed_df, salt_by=salt_by
    )
    for name in repetitive:
        joined_df = _decode(joined_df, name, dictionary_df)
    return joined_df.drop("_key_digest")


def join_every_match(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    repetitive: Sequence[str] = (),
) -> DataFrame:
    """Run a :func:`compact_lookup` on a dimension with duplicates, returning one row per match.

    If the join needs a shuffle, duplicates are collapsed into counts before it and expanded
    afterwards, so a heavily duplicated record does not overload a single task.
    """
    if _fits_broadcast(dim_df):
        return lookup(fact_df, dim_df, keys, how)
    counts_df = dim_df.groupBy(*dim_df.columns).agg(F.count("*").alias("_copies"))
    joined_df = compact_lookup(
        fact_df, counts_df, keys, how, repetitive=repetitive
    ).fillna({"_copies": 1})
    return repeat_rows(joined_df, "_copies", "_copy").drop("_copies", "_copy")


def prefilter_by_batch_keys(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    *,
    batch_rows: int | None = None,
) -> DataFrame:
    """Drop most rows of a large table whose keys are not in the batch, without a shuffle.

    Uses a broadcast semi join on the batch's key hashes. If the batch is too large, or the table
    is already small, the table is returned unfiltered. Pass ``batch_rows`` if the row count is
    known, to avoid an extra scan of the batch.
    """
    if _fits_broadcast(target_df):
        return target_df
    if (batch_df.count() if batch_rows is None else batch_rows) > MAX_BROADCAST_HASHES:
        return target_df
    key_hash = _key_hash(target_df, keys)
    hashes_df = F.broadcast(batch_df.selectExpr(f"{key_hash} AS _wanted"))
    return target_df.join(hashes_df, F.expr(f"{key_hash} = _wanted"), "semi")


def join_in_blocks(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], block_rows: int
) -> DataFrame:
    """Run a many-to-many inner join whose output should be filtered and aggregated immediately.

    The output can explode even for small inputs, which AQE cannot detect, so keys with more than
    ``block_rows`` right-side rows are joined block by block. ``right_df`` is read twice.
    """
    hot_keys_df = find_hot_keys(right_df, keys, block_rows, block_rows)
    # An explicit partition count stops AQE from coalescing partitions based on input size.
    left_df, right_df = (
        df.repartition(_shuffle_partitions(df), *keys, *BLOCK_PAIR)
        for df in salt_block_pairs(left_df, right_df, hot_keys_df, keys)
    )
    return left_df.join(right_df, [*keys, *BLOCK_PAIR]).drop(*BLOCK_PAIR)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], threshold: int, block_rows: int
) -> DataFrame:
    """Return the keys with more than ``threshold`` rows and the number of blocks each needs."""
    counts_df = df.groupBy(*keys).count().filter(F.col("count") > threshold)
    num_blocks = F.ceil(F.col("count") / block_rows).alias("_blocks")
    return materialize(counts_df.select(*keys, num_blocks), "crowded-keys")


def salt_block_pairs(
    left_df: DataFrame,
    right_df: DataFrame,
    hot_keys_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
) -> list[DataFrame]:
    """Salt both sides so that each pair of matching rows shares exactly one ``BLOCK_PAIR``.

    A block pair contains one block from each side. With ``how="inner"``, only hot keys are kept.
    """

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.col("_blocks")) + 1
        joined_df = lookup(df, hot_keys_df, keys, how).fillna({"_blocks": 1})
        return repeat_rows(
            joined_df.withColumn(salt_col, salt), "_blocks", replica_col
        ).drop("_blocks")

    return [
        salt_and_replicate(left_df, *BLOCK_PAIR),
        salt_and_replicate(right_df, *reversed(BLOCK_PAIR)),
    ]


def _with_key_digest(
    fact_df: DataFrame, dim_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame, Sequence[str]]:
    """Hash string and double keys into one digest, and return both sides and the new join keys.

    The digest is null if any of its inputs is null.
    """
    types = dict(set(fact_df.dtypes) & set(dim_df.dtypes))
    digest_keys = [key for key in keys if types.get(key) in _KEY_STRING_EXPRS]
    if "string" not in map(types.get, digest_keys):
        return fact_df, dim_df, keys
    key_exprs = (_KEY_STRING_EXPRS[types[key]].format(key) for key in digest_keys)
    concat_args = ", ".join(
        f"string(octet_length({expr})), ':', {expr}" for expr in key_exprs
    )
    digest = F.expr(f"unhex(substr(sha2(concat({concat_args}), 256), 1, 32))")
    return (
        fact_df.withColumn("_key_digest", digest),
        dim_df.withColumn("_key_digest", digest).drop(*digest_keys),
        ["_key_digest", *(key for key in keys if key not in digest_keys)],
    )


def _build_encoding_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map each frequent ``_text`` to a ``_code``. Count and length limits bound the broadcast."""
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0).select(
        F.explode(F.array(*columns)).alias("_text")
    )
    counts_df = (
        sample_df.filter(F.octet_length("_text") <= _MAX_CODED_BYTES)
        .groupBy("_text")
        .count()
    )
    frequent_df = counts_df.orderBy(F.desc("count"), "_text").limit(MAX_CODED_TEXTS)
    dictionary_df = frequent_df.select(
        "_text", F.monotonically_increasing_id().alias("_code")
    )
    return F.broadcast(materialize(dictionary_df, "text-codes"))


def _encode(df: DataFrame, name: str, dictionary_df: DataFrame) -> DataFrame:
    joined_df = df.join(dictionary_df, F.col(name) == F.col("_text"), "left")
    unencoded = F.when(F.isnull("_code"), F.col(name))
    return (
        joined_df.withColumn(name, unencoded)
        .withColumnRenamed("_code", f"_code_{name}")
        .drop("_text")
    )


def _decode(df: DataFrame, name: str, dictionary_df: DataFrame) -> DataFrame:
    joined_df = df.join(dictionary_df, F.col(f"_code_{name}") == F.col("_code"), "left")
    return joined_df.withColumn(name, F.coalesce("_text", name)).drop(
        "_text", "_code", f"_code_{name}"
    )


def _hot_key_salt_counts(df: DataFrame, key_hash: str) -> dict[int, int]:
    """Map the hash of each key filling at least half a partition to a proportional salt count."""
    sample_df = df.sample(_SAMPLE_FRACTION, seed=0).selectExpr(f"{key_hash} AS key")
    counts = dict(
        sample_df.rollup("key").count().orderBy(F.desc("count")).take(MAX_HOT_KEYS + 1)
    )
    rows_per_task = counts.pop(None, 0) / _shuffle_partitions(df)
    return {
        key: math.ceil(_SALTS_PER_TASK * count / rows_per_task)
        for key, count in counts.items()
        if count >= max(rows_per_task / 2, 2)
    }


def _key_hash(reference_df: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the keys, cast to ``reference_df``'s types so both join sides agree."""
    types = dict(reference_df.dtypes)
    casts = ", ".join(f"try_cast(`{key}` AS {types[key]})" for key in keys)
    return f"xxhash64({casts})"


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()
