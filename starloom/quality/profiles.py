"""Profile raw data before it is loaded."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.json_text import field_name, json_type, marked_fields
from starloom.functions.text import column_name, null_if_empty
from starloom.workspace import materialize


def column_profile(df: DataFrame, data_dictionary: DataFrame) -> DataFrame:
    """Profile the string columns of a headerless file, naming them from its data dictionary.

    ``data_dictionary`` maps each 1-based ``column_no`` to its ``data_item`` label. All columns
    are profiled in a single pass, and all counts are exact.
    """
    value_counts = (
        df.select(F.posexplode(F.array(*df.columns)).alias("position", "text"))
        .groupBy(
            F.expr("bigint(position + 1) AS column_no"),
            null_if_empty("text").alias("value"),
        )
        .count()
    )
    column_stats = value_counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(IF(value IS NULL, count, 0)) AS missing_count"),
        F.count("value").alias("distinct_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.max(F.length("value")).alias("max_length"),
    )
    names_df = data_dictionary.filter(
        F.col("column_no").between(1, len(df.columns))
    ).select("column_no", column_name("data_item").alias("column_name"))
    count_columns = ["row_count", "missing_count", "distinct_count"]
    return names_df.join(column_stats, "column_no", "left").fillna(0, count_columns)


def json_fields(lines: DataFrame, file_pattern: str = "**") -> DataFrame:
    """Profile the top-level fields and types of raw JSON lines, with each one's first and last file.

    In ``file_pattern``, ``*`` matches anything except a slash and ``**`` matches anything. Lines
    that are not a single JSON object are skipped.
    """
    path_regex = re.escape(file_pattern).replace(r"\*\*", ".*").replace(r"\*", "[^/]*")
    # Append a null sentinel entry to each object, so objects are counted in the same pass.
    entries = F.array_append(F.map_entries(marked_fields("line")), F.lit(None))
    field_stats = materialize(
        lines.filter(F.col("file_path").rlike(rf"(?s)^{path_regex}\z"))
        .select("file_path", F.inline(entries))
        .groupBy("file_path", "key", F.substring("value", 1, 1).alias("mark"))
        .count()
        .groupBy(
            field_name("key").alias("field_name"), json_type("mark").alias("json_type")
        )
        .agg(
            F.sum("count").alias("line_count"),
            F.min("file_path").alias("first_file"),
            F.max("file_path").alias("last_file"),
        ),
        "json-fields",
    )
    object_count = (
        field_stats.filter("field_name IS NULL").select("line_count").scalar()
    )
    return field_stats.filter("field_name IS NOT NULL").select(
        "field_name",
        "json_type",
        "line_count",
        (F.col("line_count") / object_count).alias("share"),
        "first_file",
        "last_file",
    )
