"""Refresh sales from monthly releases and postcodes from yearly editions.

A release is small but touches nearly every year partition, so it is first committed to a recent
changes table, which :func:`current_sales` merges on read. Compacting those changes into the year
partitions is a separate step that handles any number of releases in a single rewrite.
"""

import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.property import postcode_key
from starloom.housing import postcodes
from starloom.housing.sales import (
    DELETED,
    RELEASE_ORDER,
    filter_added_records,
    has_known_status,
    with_price_and_date,
)
from starloom.sources import schemas
from starloom.sources.schemas import SALE_ID
from starloom.tables.loads import apply_changes, with_changes
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse

logger = logging.getLogger(__name__)

_RELEASE = {"release_date": "date"}
_APPLIED = "applied"

SALES = TableSpec(
    "sales",
    {**schemas.PRICE_PAID, "price": "int", "date": "date", **_RELEASE, "year": "int"},
    key=(SALE_ID,),
    partition_by=("year",),
)
RECENT_CHANGES = replace(
    SALES.with_columns(record_no="bigint"),
    name="recent_changes",
    latest_by=RELEASE_ORDER,
    partition_by=(),
)
REJECTED_CHANGES = TableSpec(
    "rejected_changes",
    {"record_no": "bigint", **schemas.PRICE_PAID, **_RELEASE},
    partition_by=("release_date",),
    gather=False,
)
POSTCODES = TableSpec(
    "postcodes",
    {**schemas.POSTCODE_GRID, "eastings": "int", "northings": "int"},
    key=("postcode",),
)


def load_full_snapshot(warehouse: Warehouse, price_paid: DataFrame) -> None:
    """Overwrite the sales table with a full snapshot and reset the recent changes table."""
    sales = _to_stored_format(filter_added_records(price_paid).distinct()).withColumn(
        "release_date", F.lit(None)
    )
    warehouse.table(SALES).replace(sales)
    warehouse.reset(RECENT_CHANGES)


def apply_releases(
    warehouse: Warehouse,
    changes: DataFrame,
    release_date: date = date.max,
    *,
    fold: bool = True,
) -> list[date]:
    """Merge pending releases in date order, up to and including ``release_date``.

    Additions and changes upsert the full sale record, deletions remove it, and records with any
    other status are quarantined. Each release is committed atomically with its date, so after an
    interruption readers see the last complete release and the next run resumes from there. If
    ``fold`` is false, compaction into the year partitions is deferred to a later run.

    An out-of-order release is applied together with a replay of all later releases, so
    ``changes`` must include those too. Otherwise this raises ``ValueError``.

    Returns the dates of the newly applied releases.
    """
    changes_table = warehouse.table(RECENT_CHANGES)
    quarantine = warehouse.table(REJECTED_CHANGES)
    applied_dates = set(map(date.fromisoformat, changes_table.mark(_APPLIED, [])))
    input_dates = [
        day for (day,) in changes.select("release_date").distinct().collect()
    ]
    if None in input_dates:
        raise ValueError(
            "Every change needs a release date; put it in the file's name."
        )
    pending_dates = sorted(
        day for day in input_dates if day not in applied_dates and day <= release_date
    )
    if missing_dates := sorted(
        day
        for day in applied_dates - set(input_dates)
        if pending_dates and day > pending_dates[0]
    ):
        raise ValueError(
            f"The release of {pending_dates[0]} is late. Deliver that of {missing_dates[0]} again."
        )

    rejected_df = changes.filter(
        F.col("release_date").isin(pending_dates) & ~has_known_status()
    )
    quarantine.replace(
        rejected_df, partitions=[quarantine.partition(day) for day in pending_dates]
    )
    valid_df = _to_stored_format(changes.filter(has_known_status()))
    for day in pending_dates:
        applied_dates.add(day)
        releases = valid_df.filter(
            F.col("release_date").isin(
                [applied_date for applied_date in applied_dates if applied_date >= day]
            )
        )
        changes_table.upsert(
            releases, marks={_APPLIED: sorted(map(date.isoformat, applied_dates))}
        )
        logger.info("Applied the release of %s.", day)

    if fold and changes_table.version().writes:
        # Reapplying compacted changes is idempotent, so a failure between these steps is safe.
        apply_changes(warehouse.table(SALES), changes_table.read(), _is_deletion())
        changes_table.clear()
    return pending_dates


def current_sales(warehouse: Warehouse) -> DataFrame:
    """Return sales as of the last complete release, whether or not it has been compacted."""
    # Read the changes first, so a concurrent compaction cannot cause both reads to miss them.
    changes = warehouse.table(RECENT_CHANGES).read()
    return with_changes(
        warehouse.table(SALES).read(), changes, SALES.key, _is_deletion()
    )


def replace_postcodes(warehouse: Warehouse, postcode_grid: DataFrame) -> DataFrame:
    """Overwrite the postcodes table with a new edition and return each postcode's change status.

    An empty edition is treated as an upstream failure: it is reported, but the table is unchanged.
    """
    table = warehouse.table(POSTCODES)
    old_df = table.read()
    new_df = postcodes.deduplicate_postcodes(postcode_grid)
    if postcodes.get_nonblank_entries(postcode_grid).isEmpty():
        logger.warning("The edition is empty, so the stored postcodes stay.")
        return postcodes.compare_editions(old_df, new_df)
    table.replace(new_df)
    return postcodes.compare_editions(old_df, table.read())


def with_sale_counts(postcode_diff: DataFrame, price_paid: DataFrame) -> DataFrame:
    """Add ``sale_count`` per postcode, counting sales under their originally recorded postcode."""
    sale_counts = (
        filter_added_records(price_paid)
        .groupBy(postcode_key("postcode").alias("postcode"))
        .agg(F.count_distinct(SALE_ID).alias("sale_count"))
    )
    return postcode_diff.join(sale_counts, "postcode", "left").fillna({"sale_count": 0})


def _is_deletion() -> Column:
    return F.col("record_status") == DELETED


def _to_stored_format(records: DataFrame) -> DataFrame:
    return with_price_and_date(records).withColumn("postcode", postcode_key("postcode"))
