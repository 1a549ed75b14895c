"""End-to-end tests for the property sales jobs, from source files to output tables."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from starloom.functions.geo import NATIONAL_GRID, UTM_ZONE_30
from starloom.housing import star
from starloom.plans import property_files, property_warehouse, refresh, staging
from starloom.quality.checks import QualityError, enforce
from starloom.quality.constraints import REJECTED_ROWS, audit_keys
from starloom.sources import schemas
from tests import builders
from tests.builders import make_dataset, postcode, sale
from tests.comparison import assert_rows_equal
from tests.stops import stopped_before_publishing

SALES = [
    sale("copied", saon=' FLAT "A", B'),
    sale("copied", saon=' FLAT "A", B'),
    sale(
        "new-flat",
        property_type="F",
        old_new="Y",
        date_of_transfer="2002-05-06",
        paon="1",
    ),
    sale("additional", ppd_category_type="B", price="n/a", paon="1"),
    sale("odd-type", property_type="X", postcode="\tzz9 9zz"),
    sale("no-postcode", postcode=None, date_of_transfer="2003-01-01", street=None),
    sale("changed", record_status="C"),
    sale("twin", paon="1"),
    sale("twin}", paon="1"),
]


@pytest.fixture
def sale_files(tmp_path) -> dict[str, str]:
    return {
        "input_path": builders.write_csv(
            tmp_path / "sales.csv", schemas.PRICE_PAID, SALES
        ),
        "headers_path": builders.write_dictionary(tmp_path / "headers.tsv"),
    }


@pytest.fixture
def postcode_files(tmp_path) -> dict[str, str]:
    records = [postcode(), postcode(postcode="ab12cd", admin_district_code="D2")]
    records += [
        postcode(postcode="X1", country_code="L9"),
        postcode(postcode="X2", eastings="0"),
    ]
    records.append(postcode(postcode="X3", admin_district_code="D9"))
    (tmp_path / "regions.csv").write_text('Old name,D1\nZed,D2\n"Vale, The",D1\n')
    return {
        "input_path": builders.write_csv(
            tmp_path / "grid.csv", schemas.POSTCODE_GRID, records
        ),
        "region_names_path": str(tmp_path / "regions.csv"),
    }


def test_sales_are_cleaned_into_three_csv_tables(spark, tmp_path, sale_files):
    tables = property_files.clean_price_paid(
        spark, **sale_files, output=str(tmp_path / "out")
    )

    sales_by_id = {row.id: row for row in tables["sale"].collect()}
    assert tables["sale"].count() == 7 and "no-postcode" not in sales_by_id
    assert sales_by_id["copied"].property_address == 'HIGH STREET; 12;  FLAT "A", B'
    assert (sales_by_id["additional"].price, sales_by_id["odd-type"].postcode) == (
        None,
        "ZZ99ZZ",
    )
    assert_rows_equal(
        tables["property"].filter("property_address NOT LIKE '%FLAT%'"),
        [
            ("HIGH STREET; 1", "flat", True, "freehold"),
            ("None; 12", "terraced", False, "freehold"),
        ],
    )
    assert (date(2001, 3, 4), 2001, 3, 4, 9, 1) in tables["time"].collect()
    assert_rows_equal(tables["unknown_codes"], [("X", 1)])
    (part_file,) = (tmp_path / "out/sale/year=2002/month=5").glob("*.csv")
    assert part_file.read_text() == "new-flat,100000,2002-05-06,AB12CD,HIGH STREET; 1\n"


def test_skips_write_without_output_path(spark, sale_files, monkeypatch):
    for file_format in ("csv", "parquet"):
        monkeypatch.delattr(DataFrameWriter, file_format)
    tables = property_files.clean_price_paid(spark, **sale_files, standard_only=True)
    assert tables["sale"].count() == 6


def test_strict_jobs_fail_on_unknown_codes(spark, tmp_path, sale_files, postcode_files):
    options = {"output": str(tmp_path / "out"), "strict": True}
    with pytest.raises(QualityError, match="'X': 1"):
        property_files.clean_price_paid(spark, **sale_files, **options)
    with pytest.raises(QualityError, match="'L9': 1"):
        property_files.clean_postcodes(
            spark, **postcode_files, grid=NATIONAL_GRID, **options
        )
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    ("grid", "degrees"),
    [(NATIONAL_GRID, (-0.126748, 51.503480)), (UTM_ZONE_30, (-2.730290, 1.628494))],
)
def test_postcode_coordinates_are_converted_from_given_grid(
    spark, tmp_path, postcode_files, grid, degrees
):
    output = str(tmp_path / "out")
    tables = property_files.clean_postcodes(
        spark, **postcode_files, grid=grid, output=output
    )
    rows = sorted(tables["postcode"].collect())
    assert [row.district for row in rows] == ["Vale, The", "Zed"]
    assert {(row.postcode, row.country) for row in rows} == {("AB12CD", "England")}
    assert rows[0][3:] == pytest.approx(degrees, abs=1e-5)


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_cleaned_files_bulk_load_into_an_existing_table(
    spark, tmp_path, warehouse, sale_files, file_format
):
    options = {
        "parquet": file_format == "parquet",
        "by_postcode": True,
        "null_text": "?",
    }
    tables = property_files.clean_price_paid(
        spark, **sale_files, output=str(tmp_path), **options
    )
    assert ("?; 12", "terraced", False, "freehold", None) in tables[
        "property"
    ].collect()

    warehouse.create(property_files.SALE)
    totals_df = staging.bulk_load(
        warehouse, [("sale", str(tmp_path / "sale"))], file_format
    )
    assert_rows_equal(totals_df, [("sale", 7, 1, 0, None, None)])
    assert_rows_equal(warehouse.open("sale").read(), tables["sale"].collect())


def test_property_dimension_can_distinguish_addresses_by_postcode(spark):
    raw_df = make_dataset(
        spark, "price_paid", [sale("1"), sale("2", postcode="Z1 1ZZ")]
    )
    sales_df = star.clean_sales(raw_df)
    assert star.build_property_dimension(sales_df).count() == 1
    assert star.build_property_dimension(sales_df, by_postcode=True).count() == 2


def test_warehouse_constraints_hold_after_interrupted_run(
    warehouse, sale_files, postcode_files
):
    def run_job() -> None:
        property_warehouse.run(
            warehouse,
            sales_path=sale_files["input_path"],
            headers_path=sale_files["headers_path"],
            postcodes_path=postcode_files["input_path"],
            region_names_path=postcode_files["region_names_path"],
            grid=NATIONAL_GRID,
        )

    with stopped_before_publishing("rejected_rows"):
        run_job()
    run_job()

    sales_df = property_warehouse.sales_with_dimensions(warehouse)
    assert_rows_equal(
        sales_df.select("id", "year", "month", "type", "is_new", "district", "weekday"),
        [
            ("copied", 2001, 3, "terraced", False, "Vale, The", 1),
            ("new-flat", 2002, 5, "flat", True, "Vale, The", 2),
        ],
    )
    reasons = [
        "no_price",
        "no_property_id,unknown_postcode",
        "no_postcode",
        *["repeated_key"] * 2,
    ]
    assert_rows_equal(
        warehouse.table(REJECTED_ROWS).read().select("reason"), zip(reasons)
    )
    enforce(audit_keys([warehouse.table(spec) for spec in property_warehouse.TABLES]))

    Path(postcode_files["region_names_path"]).write_text("Nowhere,D0\n")
    with pytest.raises(QualityError, match="sale is empty"):
        run_job()


def test_clean_price_paid_handles_mixed_line_endings(spark, tmp_path):
    lines = (
        ",".join(sale(str(n)).get(name, "") for name in schemas.PRICE_PAID)
        for n in range(100)
    )
    text = "".join(line + ("\n" if n < 50 else "\r\n") for n, line in enumerate(lines))
    (tmp_path / "sales.csv").write_bytes(text.encode())
    headers_path = builders.write_dictionary(tmp_path / "headers.tsv")
    input_path = str(tmp_path / "sales.csv")
    tables = property_files.clean_price_paid(
        spark, input_path=input_path, headers_path=headers_path
    )
    assert tables["sale"].count() == 100


def test_late_arriving_release_matches_in_order_result(spark, warehouse):
    june, july = date(2020, 6, 1), date(2020, 7, 1)
    records = [
        sale(sale_id, release_date=june, price="6")
        for sale_id in ("new", "changed", "deleted")
    ]
    records.append(sale("changed", release_date=july, record_status="C", price="7"))
    records.append(sale("deleted", release_date=july, record_status="D"))
    changes_df = make_dataset(spark, "price_paid_monthly", records)
    refresh.load_full_snapshot(warehouse, make_dataset(spark, "price_paid", []))
    refresh.apply_releases(
        warehouse, changes_df.filter(changes_df.release_date == july)
    )

    with pytest.raises(ValueError, match="2020-06-01 is late"):
        refresh.apply_releases(
            warehouse, changes_df.filter(changes_df.release_date == june)
        )
    assert refresh.apply_releases(warehouse, changes_df) == [june]
    sales_df = refresh.current_sales(warehouse).select(schemas.SALE_ID, "price")
    assert_rows_equal(sales_df, [("{new}", 6), ("{changed}", 7)])


def test_releases_apply_exactly_once_despite_interruptions(spark, warehouse):
    june, july, august = (date(2020, month, 1) for month in (6, 7, 8))
    changes_df = make_dataset(
        spark,
        "price_paid_monthly",
        [
            sale(
                "moves",
                release_date=july,
                record_status="C",
                date_of_transfer="2005-01-01",
            ),
            sale("returns", release_date=june, record_status="D"),
            sale("stays", release_date=june, record_status="?", price="1"),
            sale("returns", release_date=july, record_status="C", price="2"),
            sale("returns", release_date=july, record_status="C", price=None),
            sale("stays", release_date=august, record_status="D"),
        ],
    )
    snapshot_df = make_dataset(
        spark, "price_paid", map(sale, ["moves", "returns", "stays", "stays"])
    )
    refresh.load_full_snapshot(warehouse, snapshot_df)

    def assert_sales(sales_df, *expected: tuple) -> None:
        assert_rows_equal(
            sales_df.select(schemas.SALE_ID, "price", "year"),
            [*expected, unchanged_row],
        )

    unchanged_row = ("{stays}", 100000, 2001)
    with stopped_before_publishing("recent_changes", after=1):
        refresh.apply_releases(warehouse, changes_df, july)
    assert_sales(refresh.current_sales(warehouse), ("{moves}", 100000, 2001))

    july_rows = [("{moves}", 100000, 2005), ("{returns}", None, 2001)]
    with stopped_before_publishing("sales"):
        refresh.apply_releases(warehouse, changes_df, july)
    assert_sales(refresh.current_sales(warehouse), *july_rows)

    assert refresh.apply_releases(warehouse, changes_df, july) == []
    assert_sales(refresh.current_sales(warehouse), *july_rows)
    assert_sales(warehouse.table(refresh.SALES).read(), *july_rows)
    assert_rows_equal(
        warehouse.table(refresh.REJECTED_CHANGES).read().select("record_status"),
        [("?",)],
    )


def test_replace_postcodes_handles_empty_snapshot_and_interruption(spark, warehouse):
    def load_snapshot(*records: dict):
        return refresh.replace_postcodes(
            warehouse, make_dataset(spark, "postcode_grid", records)
        )

    assert_rows_equal(load_snapshot(postcode()), [("AB12CD", "added", None, "D1")])
    assert_rows_equal(
        load_snapshot(postcode(postcode=" ")), [("AB12CD", "removed", "D1", None)]
    )
    with stopped_before_publishing("postcodes"):
        load_snapshot(postcode(postcode="X1"))
    assert_rows_equal(
        load_snapshot(postcode(northings=None)), [("AB12CD", "moved", "D1", "D1")]
    )


def test_bulk_load_appends_and_reports_full_table_totals(warehouse, sale_files):
    sources = [("staging_sale", sale_files["input_path"])]
    staging.bulk_load(warehouse, sources, "csv")
    with pytest.raises(Exception, match="Not a valid int: n/a"):
        staging.bulk_load(warehouse, sources, "csv", strict=True)
    totals_df = staging.bulk_load(warehouse, sources, "csv")
    assert_rows_equal(
        totals_df,
        [("staging_sale", 18, 2, 1_600_000, date(2001, 3, 4), date(2003, 1, 1))],
    )
