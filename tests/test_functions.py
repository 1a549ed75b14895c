"""Tests for column expressions against known expected values."""

import json
import math
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starloom.functions import geo, names, text, times
from starloom.functions import property as homes
from tests.builders import make_dataframe


def assert_function_outputs(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    df = make_dataframe(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", function("value")).collect()) == cases


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_conversions_are_strict_in_either_ansi_mode(spark, settings, ansi):
    settings({"spark.sql.ansi.enabled": ansi})
    valid_integers = {"7": 7, " +7\t": 7, "-007\n": -7, "2147483647": 2**31 - 1}
    invalid_integers = [
        "",
        " ",
        "7.0",
        "1e3",
        "1,000",
        "7 7",
        "٧",
        "7\x01",
        "2147483648",
        None,
    ]
    integer_cases = valid_integers | dict.fromkeys(invalid_integers)
    assert_function_outputs(
        spark, lambda value: text.to_integer(value, "int"), integer_cases
    )

    valid_numbers = {" 1.5 ": 1.5, "-.5": -0.5, "5.": 5.0, "1.54246E+12": 1.54246e12}
    invalid_numbers = ["", ".", "NaN", "Infinity", "1e999", "1d", "0x10", "3:41", None]
    assert_function_outputs(
        spark, text.to_number, valid_numbers | dict.fromkeys(invalid_numbers)
    )

    valid_dates = {
        "2004-02-29": date(2004, 2, 29),
        "\t1995-03-24 00:00": date(1995, 3, 24),
    }
    invalid_dates = [
        "2003-02-29",
        "2004-2-9",
        "24/03/1995",
        "2004",
        "0000-01-01",
        "",
        None,
    ]
    assert_function_outputs(
        spark, text.leading_date, valid_dates | dict.fromkeys(invalid_dates)
    )


def test_trim_removes_only_ascii_whitespace(spark):
    assert_function_outputs(
        spark, text.trimmed, {"\t\f a b\r\n": "a b", " a": " a", None: None}
    )


def test_normalizes_data_dictionary_labels_to_column_names(spark):
    assert_function_outputs(
        spark, text.column_name, {" Town/City": "town_city", "PPD Type ": "ppd_type"}
    )


def test_utc_conversions_ignore_session_time_zone(spark):
    # The second timestamp falls in the session time zone's spring DST gap.
    cases = {
        1541106106796: datetime(2018, 11, 1, 21, 1, 46, 796000),
        1552185000123: datetime(2019, 3, 10, 2, 30, 0, 123000),
        2**63 - 1: None,
        None: None,
    }
    assert_function_outputs(spark, times.utc_time, cases, "bigint")
    truncated_cases = {
        ms: timestamp and timestamp.replace(microsecond=0)
        for ms, timestamp in cases.items()
    }
    assert_function_outputs(
        spark,
        lambda value: times.utc_time(value, times.SECOND_MS),
        truncated_cases,
        "bigint",
    )
    assert_function_outputs(
        spark, times.utc_date, {1546300799999: date(2018, 12, 31)}, "bigint"
    )
    assert_function_outputs(
        spark, times.utc_week, {1546300800000: date(2018, 12, 31)}, "bigint"
    )


@pytest.mark.parametrize(
    ("numbering", "sunday", "monday"),
    [
        (times.WeekdayNumbering.MONDAY_0, 6, 0),
        (times.WeekdayNumbering.SUNDAY_0, 0, 1),
        (times.WeekdayNumbering.SUNDAY_1, 1, 2),
    ],
)
def test_calendar_parts_use_iso_week_and_calendar_year(
    spark, numbering, sunday, monday
):
    cases = {
        date(2018, 12, 30): (30, 52, 12, 2018, sunday),
        date(2018, 12, 31): (31, 1, 12, 2018, monday),
    }
    assert_function_outputs(
        spark,
        lambda day: F.struct(*times.calendar_parts(day, numbering).values()),
        cases,
        "date",
    )


def test_property_codes(spark):
    assert_function_outputs(
        spark, homes.property_type_name, {"S": "semi-detached", "s": None, None: None}
    )
    assert_function_outputs(
        spark, homes.is_new_build, {"Y": True, "y": False, None: False}
    )
    assert_function_outputs(
        spark, homes.tenure_name, {"F": "freehold", "U": "leasehold", None: "leasehold"}
    )
    assert_function_outputs(
        spark, homes.country_name, {"N92": "Northern Ireland", "L9": None, "": None}
    )
    assert_function_outputs(
        spark, homes.strip_braces, {"{a}": "a", "}{{a}}": "a", "{}a{": "}a"}
    )
    assert_function_outputs(
        spark, homes.stored_postcode, {"\tab1 2cd ": "AB12CD", "a\tb": "A\tB"}
    )
    assert_function_outputs(
        spark, homes.postcode_key, {"\tab1 2cd ": "AB12CD", "a\tb": "AB", None: None}
    )


def test_format_address_preserves_field_positions(spark):
    parts = [("ROAD", "1", "FLAT 2"), (None, "12", ""), ("", None, None)]
    df = make_dataframe(spark, "street string, paon string, saon string", parts)
    addresses_df = df.select(
        homes.format_address(*df.columns), homes.format_address(*df.columns, "?")
    )
    assert addresses_df.collect() == [
        ("ROAD; 1; FLAT 2", "ROAD; 1; FLAT 2"),
        ("None; 12", "?; 12"),
        ("None; None", "?; ?"),
    ]


def test_repair_encoding_fixes_mojibake(spark):
    # The corrupted strings are synthetic test data.
    cases = {
        "VÃ¶smül": "Vösmül",
        "Itâ€™s": "It’s",
        "Zoë 🎵": "Zoë 🎵",
        "Ã": "Ã",
        None: None,
    }
    cases["カナ🎵".encode().decode("latin-1")] = "カナ🎵"
    assert_function_outputs(spark, names.repair_encoding, cases)


def project(grid: geo.Grid, latitude: float, longitude: float) -> tuple[float, float]:
    """Project to (easting, northing) using a longitude power series and a numerically integrated meridian arc."""
    a = grid.semi_major_axis
    e2 = 1 - (grid.semi_minor_axis / grid.semi_major_axis) ** 2
    phi = math.radians(latitude)
    phi0 = math.radians(grid.origin_latitude)
    steps = 20_000
    step_size = (phi - phi0) / steps
    sines = (math.sin(phi0 + (step + 0.5) * step_size) for step in range(steps))
    arc = a * (1 - e2) * step_size * sum((1 - e2 * sine**2) ** -1.5 for sine in sines)
    nu = a / math.sqrt(1 - e2 * math.sin(phi) ** 2)
    t = math.tan(phi) ** 2
    c = e2 / (1 - e2) * math.cos(phi) ** 2
    d = math.radians(longitude - grid.origin_longitude) * math.cos(phi)
    x = (
        d
        + (1 - t + c) * d**3 / 6
        + (5 - 18 * t + t**2 + 14 * c - 58 * t * c) * d**5 / 120
    )
    y = (
        d**2 / 2
        + (5 - t + 9 * c + 4 * c**2) * d**4 / 24
        + (61 - 58 * t + t**2) * d**6 / 720
    )
    return (
        grid.false_easting + grid.scale * nu * x,
        grid.false_northing + grid.scale * (arc + nu * math.tan(phi) * y),
    )


@pytest.mark.parametrize("grid", geo.GRIDS.values(), ids=geo.GRIDS)
def test_with_lat_lon_inverts_forward_projection(spark, grid):
    coords = [
        (latitude, longitude)
        for latitude in (50, 54.5, 60)
        for longitude in (-6, -2, 1)
    ]
    points_df = make_dataframe(
        spark, "eastings double, northings double", [project(grid, *c) for c in coords]
    )
    actual = geo.with_lat_lon(points_df, grid).select("latitude", "longitude").collect()
    assert [tuple(row) for row in actual] == [
        pytest.approx(coord, abs=1e-7) for coord in coords
    ]


def test_with_lat_lon_matches_national_grid_worked_example(spark):
    point_df = make_dataframe(
        spark, "eastings double, northings double", [(651409.903, 313177.270)]
    )
    actual = geo.with_lat_lon(point_df, geo.NATIONAL_GRID).first()
    assert actual.latitude == pytest.approx(52 + 39 / 60 + 27.2531 / 3600, abs=1e-7)
    assert actual.longitude == pytest.approx(1 + 43 / 60 + 4.5177 / 3600, abs=1e-7)
