"""Enforce declared table constraints at load time, or audit them after loading."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import concat_reasons
from starloom.operators.joins import salted_lookup
from starloom.operators.rows import union_labelled
from starloom.quality.checks import key_violations, orphan_keys
from starloom.tables.spec import TableSpec
from starloom.tables.table import Table
from starloom.workspace import materialize

REJECTED_ROWS = TableSpec(
    "rejected_rows", {"table_name": "string", "reason": "string", "record": "string"}
)


def split_by_constraints(
    df: DataFrame, spec: TableSpec, dimensions: Sequence[Table] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split the input into valid and rejected rows, the latter in the ``REJECTED_ROWS`` schema.

    Not-null, length and foreign key constraints are checked first. Remaining rows with a duplicate
    key are all rejected, because there is no way to tell which one is correct.
    """
    checked_df = materialize(
        _with_rejection_reasons(spec.conform(df), spec, dimensions), "screened"
    )
    if spec.key:
        key_counts = checked_df.filter("reason IS NULL").groupBy(*spec.key).count()
        duplicate_keys = key_counts.filter("count > 1").selectExpr(
            *spec.key, "'repeated_key' AS key_fault"
        )
        duplicate_keys = materialize(duplicate_keys, "repeated-keys")
        checked_df = salted_lookup(
            checked_df, duplicate_keys, spec.key, nulls_match=True
        )
        checked_df = checked_df.withColumn("reason", F.coalesce("reason", "key_fault"))
    rejected_df = checked_df.filter("reason IS NOT NULL").select(
        F.lit(spec.name).alias("table_name"),
        "reason",
        F.to_json(F.struct(*spec.columns)).alias("record"),
    )
    return checked_df.filter("reason IS NULL").select(*spec.columns), rejected_df


def audit_keys(tables: Sequence[Table]) -> DataFrame:
    """Report violations of the tables' primary keys and of the foreign keys between them."""
    table_dfs = {table.spec.name: table.read() for table in tables}
    checks = {}
    for spec in (table.spec for table in tables):
        df = table_dfs[spec.name]
        if spec.key:
            checks[f"{spec.name} key"] = key_violations(
                df, spec.key, nullable=spec.nullable_key
            )
        for column, parent_table in spec.foreign_keys.items():
            if parent_table in table_dfs:
                parent_keys = table_dfs[parent_table].select(column)
                checks[f"{spec.name}.{column} in {parent_table}"] = orphan_keys(
                    df.select(column), parent_keys
                )
    if not checks:
        raise ValueError(f"No key is declared for {', '.join(table_dfs)}.")
    report = union_labelled("check_name", checks)
    return report.select("check_name", "rows_checked", "violations", "passed")


def _with_rejection_reasons(
    df: DataFrame, spec: TableSpec, dimensions: Sequence[Table]
) -> DataFrame:
    required_columns = (
        spec.required if spec.nullable_key else (*spec.key, *spec.required)
    )
    violations = {f"no_{name}": F.isnull(name) for name in required_columns}
    violations |= {
        f"long_{name}": F.length(name) > max_length
        for name, max_length in spec.max_lengths.items()
    }
    dimensions_by_name = {table.spec.name: table for table in dimensions}
    joined_df = df
    for column, parent_table in spec.foreign_keys.items():
        match_flag = f"_found_{column}"
        parent_keys = (
            dimensions_by_name[parent_table]
            .read()
            .select(column, F.lit(True).alias(match_flag))
            .distinct()
        )
        joined_df = salted_lookup(joined_df, parent_keys, [column], keys_like=df)
        violations[f"unknown_{column}"] = F.isnotnull(column) & F.isnull(match_flag)
    return joined_df.select(*spec.columns, concat_reasons(violations).alias("reason"))
