"""Table-level data quality checks.

Each check returns a small report with a ``passed`` column instead of raising. Use :func:`enforce`
or :func:`require_rows` as a quality gate to fail the job.
"""

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.rows import filter_not_null
from starloom.workspace import materialize, run_concurrently

logger = logging.getLogger(__name__)


class QualityError(ValueError):
    """Raised when data fails a quality gate."""


def enforce(report: DataFrame) -> None:
    """Raise a :class:`QualityError` listing the report's failed checks, if there are any."""
    failed_checks = report.filter("NOT passed").drop("passed").collect()
    if failed_checks:
        raise QualityError(
            f"Failed checks: {[check.asDict() for check in failed_checks]}"
        )


def enforce_if_gate(report: DataFrame, gate: bool) -> DataFrame:
    """Return the report. If ``gate`` is set, raise when any check has failed."""
    if gate:
        report = materialize(report, "report")
        enforce(report)
    return report


def row_counts(
    spark: SparkSession, tables: Mapping[str, DataFrame], *, gate: bool = False
) -> DataFrame:
    """Report and log each table's row count. With ``gate``, raise for the first empty table."""
    results = run_concurrently(
        spark, *(partial(_count_and_log, *table) for table in tables.items())
    )
    counts = dict(zip(tables, results, strict=True))
    empty_tables = [name for name, count in counts.items() if not count]
    if gate and empty_tables:
        raise QualityError(f"Table {empty_tables[0]} is empty.")
    count_map = F.create_map(
        *(F.lit(part) for entry in counts.items() for part in entry)
    )
    report = spark.tvf.explode(count_map.cast("map<string,bigint>")).toDF(
        "table_name", "row_count"
    )
    return report.withColumn("passed", F.expr("row_count > 0"))


def require_rows(spark: SparkSession, tables: Mapping[str, DataFrame]) -> None:
    """Raise if any table is empty. Used as a post-load quality gate."""
    row_counts(spark, tables, gate=True)


def missing_values(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the null or empty-string values of each column in a single pass."""
    dtypes = dict(rows.dtypes)
    count_exprs = {
        name: (F.count("*"), F.count_if(~_has_value(name, dtypes[name])))
        for name in columns
    }
    return _column_report(rows, "rows_checked", count_exprs)


def invalid_values(rows: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Count the non-missing values that fail each column's validation rule in a single pass."""
    dtypes = dict(rows.dtypes)
    is_present = {name: _has_value(name, dtypes[name]) for name in rules}
    count_exprs = {
        name: (
            F.count_if(is_present[name]),
            F.count_if(is_present[name] & ~condition.eqNullSafe(True)),
        )
        for name, condition in rules.items()
    }
    return _column_report(rows, "values_checked", count_exprs)


def key_violations(
    rows: DataFrame, key: Sequence[str], *, nullable: bool = False
) -> DataFrame:
    """Report null and duplicate values of ``key``.

    ``violations`` is the number of rows that must be removed for it to be a valid primary key.
    """
    valid_key_sql = (
        "true" if nullable else " AND ".join(f"`{name}` IS NOT NULL" for name in key)
    )
    key_counts = rows.groupBy(*key).agg(F.count("*").alias("_rows"))
    return _with_passed_flag(
        key_counts.selectExpr(
            "coalesce(sum(_rows), 0) AS rows_checked",
            f"coalesce(sum(IF({valid_key_sql}, 0, _rows)), 0) AS null_keys",
            f"count_if({valid_key_sql} AND _rows > 1) AS repeated_keys",
            f"coalesce(sum(_rows), 0) - count_if({valid_key_sql}) AS violations",
        )
    )


def orphan_keys(child_df: DataFrame, parent_df: DataFrame) -> DataFrame:
    """Report non-null foreign keys in ``child_df`` that are missing from ``parent_df``.

    Both inputs must have a single column, and are reduced to distinct values before the join.
    """
    child_counts = (
        filter_not_null(child_df.toDF("key"), "key")
        .groupBy("key")
        .agg(F.count("*").alias("uses"))
    )
    parent_keys = parent_df.toDF("key").distinct().withColumn("known", F.lit(True))
    return _with_passed_flag(
        child_counts.join(parent_keys, "key", "left").selectExpr(
            "coalesce(sum(uses), 0) AS rows_checked",
            "coalesce(sum(IF(known, 0, uses)), 0) AS violations",
            "count_if(known IS NULL) AS missing_keys",
        )
    )


def _count_and_log(name: str, rows: DataFrame) -> int:
    count = rows.count()
    logger.info("Table %s has %d rows.", name, count)
    return count


def _has_value(name: str, data_type: str) -> Column:
    return (
        F.expr(f"coalesce(`{name}`, '') != ''")
        if data_type == "string"
        else F.isnotnull(name)
    )


def _column_report(
    rows: DataFrame,
    checked_alias: str,
    count_exprs: Mapping[str, tuple[Column, Column]],
) -> DataFrame:
    entries = (
        F.struct(
            F.lit(name).alias("column_name"),
            checked.alias(checked_alias),
            violations.alias("violations"),
        )
        for name, (checked, violations) in count_exprs.items()
    )
    return _with_passed_flag(
        rows.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))
    )


def _with_passed_flag(report: DataFrame) -> DataFrame:
    return report.withColumn("passed", F.expr("violations = 0"))
