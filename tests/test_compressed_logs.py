"""Tests for running the song-play jobs on gzip-compressed logs."""

import gzip
from datetime import date
from pathlib import Path

import pytest

from starloom.commands import stream_songplays
from starloom.music.star import MONTHLY_SONGPLAYS
from starloom.plans import lake, periodic_star
from starloom.sources.json_files import read_songs, stream_events
from starloom.streaming.ingest import ingest_songplays
from starloom.streaming.runner import Schedule
from tests import builders
from tests.builders import event, song
from tests.comparison import assert_rows_equal

COMPRESSED_LOG_GLOB = "*.json.gz"
PLAYS = [(1, "S1"), (2, None)]


def write_compressed_log(root: Path, day: str, events: list[dict | str]) -> None:
    """Write a gzipped log, leaving the uncompressed file empty so tests fail if it is read instead."""
    builders.write_log(root, day, events)
    (json_path,) = root.rglob(f"{day}-events.json")
    json_path.with_suffix(".json.gz").write_bytes(gzip.compress(json_path.read_bytes()))
    json_path.write_text("")


@pytest.fixture
def songs(tmp_path) -> str:
    builders.write_json(tmp_path / "songs/songs.json", [song()])
    return str(tmp_path / "songs")


@pytest.fixture
def logs(tmp_path) -> Path:
    write_compressed_log(
        tmp_path / "logs", "2018-11-01", [event(), event(user_id="2", song="New")]
    )
    return tmp_path / "logs"


@pytest.mark.parametrize("strict", [True, False])
def test_periodic_run_stages_compressed_files(warehouse, songs, logs, strict):
    sources = {
        "song_path": songs,
        "log_root": str(logs),
        "log_names": COMPRESSED_LOG_GLOB,
    }
    periodic_star.run(warehouse, run_date=date(2018, 11, 9), strict=strict, **sources)
    assert_rows_equal(
        warehouse.table(periodic_star.SONGPLAYS).read().select("user_id", "song_id"),
        PLAYS,
    )


def test_lake_reads_compressed_files_and_quarantines_malformed_lines(
    spark, tmp_path, songs, logs
):
    # The truncated line is synthetic test data.
    write_compressed_log(logs, "2018-11-02", ['{"page":"Next'])
    sources = {
        "song_path": songs,
        "log_path": str(logs),
        "log_names": COMPRESSED_LOG_GLOB,
    }
    tables = lake.build_lake(spark, **sources, output=str(tmp_path / "lake"))
    assert_rows_equal(tables["songplays"].select("user_id", "song_id"), PLAYS)
    assert spark.read.parquet(f"{tmp_path}/lake/rejected_log_lines").count() == 1


def test_stream_ingests_each_compressed_file_exactly_once(
    spark, tmp_path, warehouse, songs, logs
):
    events_df = stream_events(spark, str(logs), names=COMPRESSED_LOG_GLOB)
    catalog_df = read_songs(spark, songs)
    schedule = Schedule(str(tmp_path / "progress"))
    ingest_songplays(events_df, catalog_df, warehouse, schedule).awaitTermination()
    write_compressed_log(logs, "2018-11-02", [event(user_id="3")])
    ingest_songplays(events_df, catalog_df, warehouse, schedule).awaitTermination()
    facts_df = warehouse.table(MONTHLY_SONGPLAYS).read()
    assert_rows_equal(facts_df.select("user_id", "song_id"), [*PLAYS, (3, "S1")])


def test_stream_command_reads_compressed_files(tmp_path, warehouse, songs, logs):
    sources = {"song_path": songs, "path": str(logs), "log_names": COMPRESSED_LOG_GLOB}
    stream_songplays(warehouse, **sources, checkpoint=str(tmp_path / "progress"))
    assert_rows_equal(
        warehouse.table(MONTHLY_SONGPLAYS).read().select("user_id", "song_id"), PLAYS
    )
