"""A streaming job that updates yearly district price totals as monthly releases arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.housing.sales import (
    DELETED,
    RELEASE_ORDER,
    filter_added_records,
    filter_market_value_records,
    has_known_status,
    with_price_and_date,
)
from starloom.operators.ranking import last_per_key
from starloom.sources.delivery import record_number
from starloom.sources.schemas import SALE_ID
from starloom.streaming.runner import MicroBatch, Schedule, for_each_batch
from starloom.tables.loads import add_to_totals
from starloom.tables.spec import TableSpec
from starloom.tables.warehouse import Warehouse
from starloom.workspace import materialize

# Deleted sales are kept as tombstones, so that an older, late-arriving change cannot restore them.
CURRENT_RECORDS = TableSpec(
    "records_in_force",
    {
        SALE_ID: "string",
        "record_status": "string",
        "ppd_category_type": "string",
        "district": "string",
        "price": "int",
        "date": "date",
        "release_date": "date",
        "record_no": "bigint",
    },
    key=(SALE_ID,),
    latest_by=RELEASE_ORDER,
)
DISTRICT_TOTALS = TableSpec(
    "district_totals",
    {
        "district": "string",
        "year": "int",
        "sale_count": "bigint",
        "total_price": "bigint",
    },
    key=("district", "year"),
    nullable_key=True,
)


def bootstrap_from_snapshot(warehouse: Warehouse, price_paid: DataFrame) -> None:
    """Load sales and their totals from the full snapshot, unless the totals already exist."""
    records = warehouse.table(CURRENT_RECORDS)
    totals = warehouse.table(DISTRICT_TOTALS)
    if totals.exists():
        return
    null_release_columns = dict.fromkeys(RELEASE_ORDER, F.lit(None))
    records.upsert(
        with_price_and_date(filter_added_records(price_paid)).withColumns(
            null_release_columns
        )
    )
    totals.replace(_signed_totals(records.read(), sign=1))


def keep_totals_current(
    changes: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Update the totals by subtracting each changed sale's old record and adding its latest one."""
    records = warehouse.table(CURRENT_RECORDS)
    totals = warehouse.table(DISTRICT_TOTALS)

    def process_batch(batch: MicroBatch) -> None:
        numbered = batch.rows.withColumn("record_no", record_number())
        updates = materialize(
            last_per_key(numbered, [SALE_ID], RELEASE_ORDER), "changes"
        )
        # Write totals first: until the records are upserted, a replay reads the same old versions.
        if batch.is_new_to(totals):
            previous = materialize(
                records.read_keys(updates.select(SALE_ID)), "superseded"
            )
            latest = last_per_key(
                previous.unionByName(updates), [SALE_ID], RELEASE_ORDER
            )
            deltas = _signed_totals(latest, sign=1).unionByName(
                _signed_totals(previous, sign=-1)
            )
            add_to_totals(totals, deltas, marks=batch.marks)
        records.upsert(updates)

    valid_changes = with_price_and_date(changes.filter(has_known_status()))
    return for_each_batch(
        valid_changes.select(*CURRENT_RECORDS.columns), schedule, process_batch
    )


def dashboard(warehouse: Warehouse) -> DataFrame:
    """Return the current totals and average price per district and year."""
    totals = warehouse.table(DISTRICT_TOTALS).read()
    return totals.withColumn("avg_price", F.expr("total_price / sale_count"))


def _signed_totals(records: DataFrame, sign: int) -> DataFrame:
    return (
        filter_market_value_records(records.filter(F.col("record_status") != DELETED))
        .groupBy("district", F.year("date").alias("year"))
        .agg(
            (F.count("*") * sign).alias("sale_count"),
            (F.sum("price") * sign).alias("total_price"),
        )
    )
