"""Tests that jobs avoid redundant scans and still handle edge-case rows correctly.

All records, including the malformed ones, are synthetic.
"""

import logging
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from starloom.functions.times import WeekdayNumbering
from starloom.music import star
from starloom.plans import periodic_star, property_files
from starloom.quality.checks import QualityError
from starloom.sources import schemas
from starloom.tables import loads
from starloom.tables.warehouse import Warehouse
from tests import builders
from tests.builders import event, epoch_ms, sale, song
from tests.comparison import assert_rows_equal

DECEMBER = epoch_ms("2018-12-03")


@pytest.fixture
def plans_of(monkeypatch):
    """Capture the physical plan for each call to a given DataFrame method."""

    def capture_plans(method: str) -> list[str]:
        plans = []
        original_method = getattr(DataFrame, method)

        def record_and_call(df: DataFrame, *args, **kwargs):
            query = df.groupBy().count() if method == "count" else df
            plans.append(query._jdf.queryExecution().sparkPlan().toString())
            return original_method(df, *args, **kwargs)

        monkeypatch.setattr(DataFrame, method, record_and_call)
        return plans

    return capture_plans


@pytest.fixture
def song_path(tmp_path) -> str:
    """Write a catalog with one song under two IDs, a duplicate row and a null title."""
    records = [song(song_id="S2"), song(), song(), song(song_id="S0", title=None)]
    builders.write_json(tmp_path / "songs/songs.json", records)
    return str(tmp_path / "songs")


@pytest.fixture
def log_path(tmp_path) -> str:
    """Write two months of logs with duplicate and late plays, and null keys and strings."""
    november = [
        event(),
        event(),
        event(song=None, item_in_session=1),
        event(user_id=" "),
    ]
    november += [event(page="Home"), event(page=None)]
    december = [event(), event(ts=DECEMBER, user_id=" 2 ", level=None), event(ts=None)]
    builders.write_log(tmp_path / "logs", "2018-11-30", november)
    builders.write_log(tmp_path / "logs", "2018-12-03", december)
    return str(tmp_path / "logs")


def write_sales_input_files(directory: Path, sales: list[dict]) -> dict[str, str]:
    return {
        "input_path": builders.write_csv(
            directory / "sales.csv", schemas.PRICE_PAID, sales
        ),
        "headers_path": builders.write_dictionary(directory / "headers.tsv"),
    }


def test_periodic_quality_check_gets_exact_counts_from_parquet_footers(
    spark, tmp_path, song_path, log_path, settings, plans_of, caplog
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    caplog.set_level(logging.INFO, "starloom.quality.checks")
    warehouse = Warehouse(spark, str(tmp_path / "the star"))
    count_plans = plans_of("count")
    for day in (date(2018, 11, 9), date(2018, 12, 9)):
        periodic_star.run(
            warehouse, run_date=day, song_path=song_path, log_root=log_path
        )

    fact_df = warehouse.table(periodic_star.SONGPLAYS).read()
    assert_rows_equal(
        fact_df.select("song_id"), [("S1",), ("S1",), ("S2",)] * 4 + [(None,)]
    )
    counts = dict(record.args for record in caplog.records)
    assert counts == {"songplays": 13, "users": 2, "songs": 3, "artists": 1, "time": 2}
    assert count_plans and all(
        "PushedAggregation: [COUNT(*)]" in plan for plan in count_plans
    )
    assert "FileScan" in builders.executed_plan(fact_df)


def test_periodic_quality_check_fails_on_empty_table(tmp_path, warehouse, log_path):
    builders.write_json(tmp_path / "songs/songs.json", [song(song_id=None)])
    sources = {"song_path": str(tmp_path / "songs"), "log_root": log_path}
    with pytest.raises(QualityError, match="songs is empty"):
        periodic_star.run(warehouse, run_date=date(2018, 11, 9), **sources)


def test_sales_csv_is_scanned_once(spark, tmp_path, plans_of, written_plans, caplog):
    sales = [sale("copied", property_type="X")] * 2 + [
        sale("later", property_type="X", date_of_transfer="2002-05-06"),
        sale("blank", property_type=None, date_of_transfer=None),
        sale("no-postcode", postcode=None, date_of_transfer="2003-01-01"),
        sale(
            "changed",
            property_type="Y",
            date_of_transfer="2004-01-01",
            record_status="C",
        ),
    ]
    files = write_sales_input_files(tmp_path, sales)
    take_plans = plans_of("take")
    tables = property_files.clean_price_paid(
        spark, **files, output=str(tmp_path / "out")
    )

    assert_rows_equal(
        tables["sale"].select("id"), [("copied",), ("copied",), ("later",), ("blank",)]
    )
    assert_rows_equal(tables["time"].select("year"), [(2001,), (2002,), (2003,)])
    assert_rows_equal(tables["unknown_codes"], [("X", 3), (None, 1)])
    assert "{'X': 3, None: 1}" in caplog.text
    assert (
        sum(
            f"FileScan csv [{schemas.SALE_ID}" in plan
            for plan in take_plans + written_plans
        )
        == 1
    )


def test_empty_sales_file_produces_empty_tables(spark, tmp_path):
    options = {"output": str(tmp_path / "out"), "strict": True}
    tables = property_files.clean_price_paid(
        spark, **write_sales_input_files(tmp_path, []), **options
    )
    assert [df.count() for df in tables.values()] == [0] * 4
