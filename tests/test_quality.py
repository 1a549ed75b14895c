"""Tests for data quality checks and gates, using deliberately invalid data."""

import logging
from collections import Counter

import pytest

from starloom.quality import checks, queries
from starloom.quality.constraints import audit_keys, split_by_constraints
from starloom.sources.datasets import read_dataset
from starloom.tables.spec import TableSpec
from tests.builders import executed_plan, make_dataframe
from tests.comparison import assert_rows_equal

TOWNS = TableSpec("towns", {"town": "int"}, key=("town",))
HOMES = TableSpec(
    "homes",
    {"id": "string", "price": "int", "town": "int"},
    key=("id",),
    required=("price",),
    max_lengths={"id": 2},
    foreign_keys={"town": "towns"},
)


@pytest.fixture
def towns(spark, warehouse):
    table = warehouse.table(TOWNS)
    table.replace(make_dataframe(spark, "town int", [(1,)]))
    return table


def test_row_counts_are_logged_and_gate_reports_first_empty_table(spark, caplog):
    tables = {
        "full": spark.range(3),
        "bare": spark.range(0),
        "also_bare": spark.range(0),
    }
    with caplog.at_level(logging.INFO, "starloom"):
        report_df = checks.row_counts(spark, tables)
    assert_rows_equal(
        report_df, [("full", 3, True), ("bare", 0, False), ("also_bare", 0, False)]
    )
    assert "Table full has 3 rows." in caplog.messages
    with pytest.raises(checks.QualityError, match="Table bare is empty"):
        checks.require_rows(spark, tables)


@pytest.mark.parametrize(
    "check",
    [
        queries.check_not_empty,
        queries.check_not_null,
        queries.check_primary_keys,
        queries.check_foreign_keys,
        queries.check_types_and_lengths,
    ],
)
def test_gates_raise_on_dirty_data(spark, sample_dir, check):
    with pytest.raises(checks.QualityError):
        check(spark, sample_dir, gate=True)


def test_gates_pass_on_valid_data(spark, sample_dir, empty_dir):
    assert (
        queries.check_not_empty(spark, sample_dir, tables=["songs"], gate=True).count()
        == 1
    )
    assert queries.check_not_null(spark, empty_dir, gate=True).count() == 14


def test_split_by_constraints_reports_all_rejection_reasons(spark, towns):
    rows = [("🎵🎵", 1, 1), ("b", 1, None), ("b", None, 1), ("c", 1, 1), ("c", 2, 1)]
    rows += [("abc", None, 2), (None, 1, 1)]
    homes_df = make_dataframe(spark, "id string, price int, town int", rows)
    valid_df, rejected_df = split_by_constraints(homes_df, HOMES, [towns])
    assert_rows_equal(valid_df, [("🎵🎵", 1, 1), ("b", 1, None)])
    reasons = [
        "no_price",
        "repeated_key",
        "repeated_key",
        "no_price,long_id,unknown_town",
        "no_id",
    ]
    assert Counter(row.reason for row in rejected_df.collect()) == Counter(reasons)


def test_key_audit_counts_duplicates_and_orphans_but_not_nulls(spark, warehouse, towns):
    homes = warehouse.table(HOMES)
    homes.replace(
        make_dataframe(
            spark, "id string, price int, town int", [("a", 1, 2), ("a", 1, None)]
        )
    )
    assert_rows_equal(
        audit_keys([homes, towns]),
        [
            ("homes key", 2, 1, False),
            ("homes.town in towns", 1, 1, False),
            ("towns key", 1, 0, True),
        ],
    )


def test_nullable_key_check_treats_null_as_regular_value(spark):
    df = make_dataframe(spark, "k int", [(1,), (None,), (None,)])
    assert_rows_equal(checks.key_violations(df, ["k"]), [(3, 2, 0, 2, False)])
    assert_rows_equal(
        checks.key_violations(df, ["k"], nullable=True), [(3, 0, 1, 1, False)]
    )


def test_preview_returns_source_rows_without_shuffle(spark, sample_dir):
    preview_df = queries.table_preview(spark, sample_dir)
    source_rows = Counter(read_dataset(spark, sample_dir, "postcode_grid").collect())
    assert (
        len(preview_df.collect()) == 5
        and not Counter(preview_df.collect()) - source_rows
    )
    assert "Exchange" not in executed_plan(preview_df)
