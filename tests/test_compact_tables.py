"""Tests for the shuffle size and file size of the star schema tables."""

from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from starloom.functions.times import WeekdayNumbering
from starloom.music import star
from starloom.operators.rows import sorted_distinct
from starloom.workspace import concurrent_output_writers
from tests.builders import make_dataframe, epoch_ms, sum_shuffle_metric


def test_md5_ids_compress_to_under_22_bytes_each(spark, tmp_path):
    ids_df = spark.range(20_000, numPartitions=1).selectExpr(
        "md5(string(id)) AS songplay_id"
    )
    replace(star.SONGPLAYS, columns={"songplay_id": "string"}).write_parquet(
        ids_df, f"{tmp_path}/ids"
    )
    assert (
        0
        < sum(file.stat().st_size for file in tmp_path.glob("ids/*.parquet"))
        < 20_000 * 22
    )


def test_sorted_distinct_keeps_shuffle_small_for_dense_values(spark, settings):
    settings({"spark.sql.adaptive.enabled": "false"})
    distinct_df = sorted_distinct(spark.range(-30_000, 30_000, 3), "id")
    assert sum_shuffle_metric(distinct_df, "dataSize") < 20_000 * 5
    assert [row.id for row in distinct_df.collect()] == list(range(-30_000, 30_000, 3))


@pytest.mark.parametrize("whole_seconds", [True, False])
def test_sorted_time_dimension_has_one_row_per_timestamp(spark, whole_seconds):
    boundaries = [
        epoch_ms("0001-01-02 00:00:00.001"),
        epoch_ms("9999-12-30 23:59:59.999"),
    ]
    timestamps = [
        None,
        2**62,
        -10_001,
        -10_000,
        -1,
        0,
        1,
        999,
        9_999,
        10_000,
        epoch_ms("2018-11-04 06:30"),
    ]
    events_df = make_dataframe(
        spark, "ts long", [(ts,) for ts in (boundaries + timestamps) * 2]
    )
    plays_df = star.with_start_time(events_df, whole_seconds=whole_seconds)
    actual_df = star.sorted_time_dimension(
        plays_df, WeekdayNumbering.SUNDAY_0, whole_seconds=whole_seconds
    )
    expected_df = star.time_dimension(plays_df, WeekdayNumbering.SUNDAY_0).orderBy(
        "start_time"
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert actual_df.toArrow().to_pylist() == expected_df.toArrow().to_pylist()


def test_time_dimension_files_are_sorted_by_start_time(spark, tmp_path):
    plays_df = star.with_start_time(
        spark.range(500).selectExpr("id * 7 % 500 * 12345678 AS ts")
    )
    with concurrent_output_writers(spark, star.MAX_OPEN_MONTH_FILES):
        time_df = star.sorted_time_dimension(plays_df, WeekdayNumbering.SUNDAY_1)
        star.TIME.write_parquet(time_df, f"{tmp_path}/time")
    times_by_file = [
        pq.read_table(file)["start_time"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, times_by_file)) == 500
    assert all(start_times == sorted(start_times) for start_times in times_by_file)
