"""Builders for small test records and source files. People, songs and addresses are fictional."""

import csv
import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.sources import schemas
from starloom.sources.datasets import DATASETS


def epoch_ms(timestamp: str) -> int:
    """Convert an ISO timestamp in UTC to epoch milliseconds."""
    return round(
        datetime.fromisoformat(timestamp).replace(tzinfo=UTC).timestamp() * 1000
    )


def event(**values) -> dict:
    """Build an event that defaults to a play of :func:`song` on a Thursday."""
    return {
        "file_date": date(2018, 11, 1),
        "page": "NextSong",
        "artist": "Band",
        "song": "Tune",
        "length": 200.25,
        "user_id": "1",
        "first_name": "Ann",
        "last_name": "Lee",
        "gender": "F",
        "level": "free",
        "session_id": 139,
        "item_in_session": 0,
        "ts": epoch_ms("2018-11-01 21:01:46.796"),
    } | values


def song(**values) -> dict:
    return {
        "song_id": "S1",
        "title": "Tune",
        "artist_id": "A1",
        "artist_name": "Band",
        "duration": 200.25,
        "year": 1999,
    } | values


def sale(identifier: str, **values) -> dict:
    return {
        schemas.SALE_ID: "{" + identifier + "}",
        "price": "100000",
        "date_of_transfer": "2001-03-04 00:00",
        "postcode": "AB1 2CD",
        "property_type": "T",
        "old_new": "N",
        "duration": "F",
        "paon": "12",
        "street": "HIGH STREET",
        "district": "NORTH",
        "county": "SHIRE",
        "ppd_category_type": "A",
        "record_status": "A",
    } | values


def postcode(**values) -> dict:
    return {
        "postcode": "AB1 2CD",
        "eastings": "530000",
        "northings": "180000",
        "country_code": "E92",
        "admin_district_code": "D1",
    } | values


def make_dataframe(
    spark: SparkSession, ddl: str, rows: Iterable[Sequence | dict]
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(ddl)
    names = schema.names
    records = [
        row if isinstance(row, dict) else dict(zip(names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_dataset(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a dataset's schema. ``record_no`` defaults to the row index."""
    numbered_rows = ({"record_no": index} | row for index, row in enumerate(rows))
    return make_dataframe(spark, schemas.ddl(DATASETS[name]), numbered_rows)


def write_json(path: Path, records: Iterable[dict | str]) -> None:
    """Write records as JSON Lines. Strings are written verbatim."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = (
        record if isinstance(record, str) else json.dumps(record) for record in records
    )
    path.write_text("".join(f"{line}\n" for line in lines), "utf-8")


def write_log(root: Path, day: str, events: Iterable[dict | str]) -> None:
    """Write a daily log file using the app's folder layout and camelCase field names."""
    records = (
        entry if isinstance(entry, str) else _to_log_record(entry) for entry in events
    )
    write_json(root / day[:4] / day[5:7] / f"{day}-events.json", records)


def write_csv(
    path: Path, columns: Iterable[str], records: Iterable[dict], header=False
) -> str:
    """Write a CSV file with CRLF line endings, as spreadsheets and Python's csv module do."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file)
        if header:
            writer.writerow(map(schemas.camel_case, columns))
        writer.writerows([record.get(name) for name in columns] for record in records)
    return str(path)


def write_export(root: Path, day: str, events: Iterable[dict]) -> None:
    write_csv(root / f"{day}-events.csv", schemas.EXPORTED_EVENT, events, header=True)


def write_dictionary(path: Path) -> str:
    """Write the data dictionary for the sales files, with its inconsistently formatted labels."""
    label_overrides = {"old_new": "Old/New ", "town_city": " Town/City"}
    labels = (
        label_overrides.get(name, name.replace("_", " ").title())
        for name in schemas.PRICE_PAID
    )
    path.write_text(
        "Data item \tExplanation\n" + "".join(f"{label}\ttext\n" for label in labels)
    )
    return str(path)


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def sum_shuffle_metric(df: DataFrame, metric: str) -> int:
    """Execute a DataFrame and sum a metric over its shuffle exchanges. AQE must be disabled."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes, total = [execution.executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply(metric).value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def _to_log_record(record: dict) -> dict:
    field_names = {name: schemas.camel_case(name) for name in schemas.EVENT} | {
        "record_no": "record_no"
    }
    return {
        field_names[name]: value
        for name, value in record.items()
        if name in field_names
    }
