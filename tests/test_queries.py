"""Tests comparing queries with their reference SQL, where an equivalent exists."""

import pytest

from starloom.crosscheck import load_expected_sql
from starloom.registry import QUERIES
from tests.comparison import assert_matches_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_expected_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]

UNSCALABLE_PLAN_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)

JOIN_HEAVY_QUERIES = [
    "fact_songplays",
    "songplays_backfill",
    "top_songs",
    "artists_heard_together",
    "artist_identity_groups",
    "price_change_by_district",
    "sale_locations",
    "monthly_sales_refresh",
]


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_on_empty_input(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    [
        name
        for name in QUERIES_WITH_SQL
        if name.startswith(("check_", "sidecar_", "parquet_"))
    ],
)
def test_report_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_dir), load_expected_sql(QUERIES[name]), empty_dir
    )
