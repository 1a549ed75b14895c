"""Incremental exact deduplication of each delivery (input batch) against all earlier ones.

The digests of all texts seen so far are stored in a Parquet table bucketed and sorted by digest.
Each delivery is aggregated to one row per digest and checked against that table with a sort-merge
anti-join, which shuffles only the delivery. The unmatched digests are new and are appended.
"""

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.corpus import (
    DOC_KEY,
    WHITESPACE_PATTERN,
    with_doc_key,
    deduplicate_by_doc_key,
    stored,
    with_results,
)
from starloom.operators.joins import salted_lookup
from starloom.sources.filesystem import Folder

_BUCKETS_FILE = "_buckets"


def text_digest(text: Column) -> Column:
    """Return the 32-byte SHA-256 of the text with whitespace removed. Null is treated as empty."""
    stripped_text = F.regexp_replace(
        F.coalesce(text, F.lit("")), f"{WHITESPACE_PATTERN}+", ""
    )
    return F.unhex(F.sha2(stripped_text, 256))


class DigestIndex:
    """A persistent index of text digests at ``location``, created if it does not exist.

    ``buckets`` is fixed at creation and defaults to the session's number of shuffle partitions.
    Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str, buckets: int | None = None):
        folder = Folder(spark, location)
        if not folder.exists(_BUCKETS_FILE):
            folder.create()
            num_buckets = buckets or spark.conf.get("spark.sql.shuffle.partitions")
            folder.create_text(_BUCKETS_FILE, str(num_buckets))
        self.buckets = int(folder.read_text(_BUCKETS_FILE))
        if buckets not in (None, self.buckets):
            raise ValueError(
                f"The index in {location} has {self.buckets} buckets, not {buckets}."
            )

        # Spark only reads bucketing metadata from the catalog, so register an external table.
        self._spark = spark
        self._table = (
            f"digest_index_{hashlib.sha256(folder.location.encode()).hexdigest()[:16]}"
        )
        escaped = folder.location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._table} "
            "(digest binary, keep_id bigint, delivery string) USING parquet "
            f"CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            f"LOCATION '{escaped}'"
        )

    def entries(self) -> DataFrame:
        """Return each indexed ``digest`` with its retained row's ``keep_id`` and ``delivery``."""
        self._spark.catalog.refreshTable(self._table)
        return self._spark.table(self._table)

    def add(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Index a delivery's new texts and flag which of its rows are kept.

        Texts that differ only in whitespace are duplicates; null, empty and blank texts all match.
        A row from an earlier delivery takes precedence. For a new text, the row with the most code
        points is kept, with ties broken by smallest id (nulls last). Only one copy of an identical
        row is kept. The operation is idempotent: rerunning the same ``delivery``, such as after an
        interruption, returns the same result and adds no duplicate entries.

        Returns ``doc_id``, ``keep_id``, ``group_size`` (matching rows in this delivery), ``kept``
        and ``text_sha256``, regardless of other columns in ``docs``. Empty input yields no rows.
        """
        return self._judge(docs, delivery).select(
            "doc_id",
            "keep_id",
            "group_size",
            "kept",
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def new_documents(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Like :meth:`add`, but return the retained rows of ``docs``."""
        retained_keys = self._judge(docs, delivery).filter("kept").select(*DOC_KEY)
        return with_results(
            deduplicate_by_doc_key(with_doc_key(docs)).join(
                retained_keys, DOC_KEY, "semi"
            ),
            docs,
        )

    def compacted(self, location: str, buckets: int | None = None) -> "DigestIndex":
        """Write and return a compacted copy of the index at ``location``, one file per bucket."""
        target_index = DigestIndex(self._spark, location, buckets or self.buckets)
        target_index._append(target_index.unseen(self.entries()))
        return target_index

    def unseen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose ``digest`` is not indexed, partitioned and sorted like the index."""
        return self._merge_join(df, "anti")

    def _judge(self, docs: DataFrame, delivery: str) -> DataFrame:
        digests = with_doc_key(docs).select(
            *DOC_KEY,
            "doc_id",
            text_digest(F.col("text")).alias("digest"),
            F.coalesce(F.length("text"), F.lit(0)).alias("length"),
            F.monotonically_increasing_id().alias("row_no"),
        )
        digests = stored(digests, "digests")
        groups = digests.groupBy("digest").agg(
            F.min(F.struct(-F.col("length"), *DOC_KEY, "row_no", "doc_id")).alias(
                "best"
            ),
            F.count("*").alias("group_size"),
        )
        # Materialize so that the optimizer cannot push the anti-join below the aggregation.
        groups = stored(groups, "groups")
        self._append(
            self.unseen(groups).select("digest", "best.doc_id", F.lit(delivery))
        )

        from_this_delivery = (F.col("delivery") == delivery) & F.expr(
            "keep_id <=> best.doc_id"
        )
        keep_row_no = F.when(from_this_delivery, F.col("best.row_no")).alias("row")
        survivors = self._merge_join(groups, "inner").select(
            "digest", "keep_id", "group_size", keep_row_no
        )
        joined_df = salted_lookup(
            digests, survivors, ["digest"], "inner", salt_by=["row_no"]
        )
        return joined_df.withColumn("kept", F.col("row_no").eqNullSafe(F.col("row")))

    def _merge_join(self, df: DataFrame, how: str) -> DataFrame:
        bucketed_df = df.repartition(self.buckets, "digest")
        return bucketed_df.join(self.entries().hint("merge"), "digest", how)

    def _append(self, entries: DataFrame) -> None:
        entries.write.insertInto(self._table)
