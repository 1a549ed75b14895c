"""Tests for the data lake job's Parquet writes."""

from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from starloom.plans import lake
from tests import builders
from tests.builders import event, epoch_ms, song

MAX_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_monthly_fact_partitions_use_concurrent_writers(spark, tmp_path, monkeypatch):
    writer_limits = {}
    original_write = DataFrameWriter.parquet
    original_limit = spark.conf.get(MAX_CONCURRENT_WRITERS_KEY)

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        writer_limits[path] = int(spark.conf.get(MAX_CONCURRENT_WRITERS_KEY))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    song_dir, log_dir, output_dir = (
        tmp_path / name for name in ("songs", "logs", "lake")
    )
    plays = [
        event(ts=epoch_ms(f"2018-{10 + n % 3}-01"), session_id=n) for n in range(9)
    ]
    builders.write_json(song_dir / "songs.json", [song()])
    builders.write_log(log_dir, "2018-12-01", plays)
    lake.build_lake(
        spark, song_path=str(song_dir), log_path=str(log_dir), output=str(output_dir)
    )

    assert writer_limits[f"{output_dir}/songplays"] >= 3
    assert spark.conf.get(MAX_CONCURRENT_WRITERS_KEY) == original_limit
    files = sorted(output_dir.glob("songplays/year=2018/month=*/*.parquet"))
    session_ids = [pq.read_table(file)["session_id"].to_pylist() for file in files]
    assert session_ids == [[0, 3, 6], [1, 4, 7], [2, 5, 8]]


def test_lake_writes_zstd_and_derives_calendar_columns_after_shuffle(
    spark, tmp_path, monkeypatch
):
    plans = {}
    codecs = set()
    original_write = DataFrameWriter.parquet

    def write_and_record(writer: DataFrameWriter, path: str) -> None:
        plans[path] = writer._df._jdf.queryExecution().executedPlan().toString()
        original_write(writer, path)
        footers = map(pq.read_metadata, Path(urlsplit(path).path).rglob("*.parquet"))
        codecs.update(
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_record)
    song_dir, log_dir, output_dir = (
        tmp_path / name for name in ("songs", "logs", "lake")
    )
    builders.write_json(song_dir / "songs.json", [song()])
    builders.write_log(log_dir, "2018-11-01", [event()])
    lake.build_lake(
        spark, song_path=str(song_dir), log_path=str(log_dir), output=str(output_dir)
    )

    assert codecs == {"ZSTD"}
    assert "weekday" not in plans[f"{output_dir}/time"].split("Exchange", 1)[1]
