"""Tests for streaming jobs with out-of-order micro-batches and injected failures."""

import os
from collections.abc import Callable
from contextlib import nullcontext
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from starloom.crosscheck import load_expected_sql
from starloom.music.star import MONTHLY_SONGPLAYS
from starloom.plans.keyed_tables import USERS_BY_SONG
from starloom.plans.staging import REJECTED_LOG_LINES
from starloom.sources.csv_files import read_event_export
from starloom.sources.datasets import dataset_path, read_dataset, stream_dataset
from starloom.sources.json_files import stream_events
from starloom.streaming import activity, ingest, prices, queries, upserts
from starloom.streaming.runner import Schedule
from starloom.tables.table import KeyedTable, Table
from tests import builders
from tests.builders import make_dataset, event, epoch_ms, song
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import stopped_after_publishing, stopped_before_publishing


@pytest.fixture
def schedule(tmp_path) -> Schedule:
    return Schedule(str(tmp_path / "progress"))


@pytest.fixture
def run_in_pieces(
    spark, awkward_dir, tmp_path, warehouse, schedule, monkeypatch
) -> Callable:
    """Stream a dataset to a job out of order, one file at a time, injecting two failures.

    MAX_FOLDERS is lowered so that compaction also runs during the test.
    """
    monkeypatch.setattr(Table, "MAX_FOLDERS", 2)
    monkeypatch.setattr(KeyedTable, "MAX_FOLDERS", 2)

    def run(job: Callable, dataset_name: str, stop_at: str) -> None:
        rows = pq.read_table(dataset_path(awkward_dir, dataset_name))
        input_dir = Path(dataset_path(str(tmp_path), dataset_name))
        input_dir.mkdir()
        stream_df = stream_dataset(spark, str(tmp_path), dataset_name)
        failure_modes = (
            nullcontext,
            stopped_before_publishing,
            stopped_after_publishing,
            nullcontext,
        )
        for batch_index, failure_mode in enumerate(failure_modes):
            batch_rows = rows.take(
                list(range(batch_index, len(rows), len(failure_modes)))
            )
            pq.write_table(batch_rows, input_dir / f"{batch_index}.parquet")
            with failure_mode(stop_at):
                job(stream_df, warehouse, schedule).awaitTermination()

    return run


@pytest.mark.parametrize(
    ("job", "spec", "stop_at", "query"),
    [
        (
            ingest.store_unique_plays,
            ingest.UNIQUE_PLAYS,
            None,
            queries.stream_play_dedupe,
        ),
        (
            upserts.keep_users_current,
            upserts.CURRENT_USERS,
            None,
            queries.stream_current_users,
        ),
        (activity.track_spells, activity.SPELLS, None, queries.stream_listening_spells),
        (
            activity.count_hourly_plays,
            activity.HOURLY_PLAYS,
            None,
            queries.stream_hourly_plays,
        ),
        (
            activity.count_hourly_plays,
            activity.HOURLY_PLAYS,
            "hourly_listeners",
            queries.stream_hourly_plays,
        ),
    ],
    ids=["dedupe", "users", "spells", "hours", "hours_between_tables"],
)
def test_log_stream_matches_batch_result(
    run_in_pieces, warehouse, awkward_dir, job, spec, stop_at, query
):
    run_in_pieces(job, "activity_log", stop_at or spec.name)
    actual_df = warehouse.table(spec).read().drop("week", "end_week", "record_no")
    assert_matches_sql(actual_df, load_expected_sql(query), awkward_dir)


@pytest.mark.parametrize("stop_at", ["staging_plays", "load_report"])
def test_staging_and_quarantine_counts_match_report(
    run_in_pieces, warehouse, awkward_dir, stop_at
):
    run_in_pieces(ingest.stage_raw_logs, "log_lines", stop_at)
    report_df = warehouse.table(ingest.LOAD_REPORT).read()
    assert_matches_sql(
        report_df, load_expected_sql(queries.stream_raw_log_staging), awkward_dir
    )
    totals_df = report_df.selectExpr(
        "sum(valid_plays)", "sum(malformed + invalid_plays)"
    )
    valid_count, rejected_count = totals_df.first()
    assert warehouse.table(ingest.STAGING_PLAYS).read().count() == valid_count
    assert warehouse.table(REJECTED_LOG_LINES).read().dropna().count() == rejected_count


@pytest.mark.parametrize("stop_at", ["district_totals", "records_in_force"])
def test_dashboard_applies_each_change_once(
    spark, run_in_pieces, warehouse, awkward_dir, stop_at
):
    snapshot_df = read_dataset(spark, awkward_dir, "price_paid")
    prices.bootstrap_from_snapshot(warehouse, snapshot_df)
    run_in_pieces(prices.keep_totals_current, "price_paid_monthly", stop_at)
    prices.bootstrap_from_snapshot(warehouse, snapshot_df)
    sql = load_expected_sql(queries.stream_price_dashboard)
    assert_matches_sql(prices.dashboard(warehouse), sql, awkward_dir)


def test_each_log_file_is_ingested_once(spark, tmp_path, warehouse, schedule):
    log_dir = tmp_path / "logs"
    catalog_df = make_dataset(spark, "song_catalog", [song(), song()])

    def ingest_new_files():
        events_df = stream_events(spark, str(log_dir))
        ingest.ingest_songplays(
            events_df, catalog_df, warehouse, schedule
        ).awaitTermination()
        return warehouse.table(MONTHLY_SONGPLAYS).read().select("song_id", "month")

    builders.write_log(log_dir, "2018-11-01", [event()])
    assert_rows_equal(ingest_new_files(), [("S1", 11)] * 2)
    assert_rows_equal(ingest_new_files(), [("S1", 11)] * 2)

    builders.write_log(log_dir, "2018-12-01", [event(song="Late")])
    # A late-arriving file may retain a much older modification time when copied.
    os.utime(log_dir / "2018/12/2018-12-01-events.json", (10**9, 10**9))
    # The truncated line is synthetic test data.
    builders.write_log(
        log_dir, "2018-12-02", [event(song="Undated", ts=None), '{"page":"Next']
    )
    for failure_mode in (stopped_before_publishing, stopped_after_publishing):
        with failure_mode("songplays"):
            ingest_new_files()
    assert_rows_equal(
        ingest_new_files(), [("S1", 11), ("S1", 11), (None, 11), (None, None)]
    )
    assert_rows_equal(
        warehouse.table(REJECTED_LOG_LINES).read().select("line"), [('{"page":"Next',)]
    )


def test_late_play_merges_sessions_across_week_boundary(
    spark, tmp_path, warehouse, schedule
):
    start = datetime(2018, 11, 4, 23, 40)
    session_gap = timedelta(minutes=30)
    next_session_start = start + 3 * session_gap + timedelta(milliseconds=1)

    def ingest_plays(day: str, *timestamps: datetime):
        builders.write_log(
            tmp_path / "logs", day, [event(ts=epoch_ms(str(ts))) for ts in timestamps]
        )
        events_df = stream_events(spark, str(tmp_path / "logs"))
        activity.track_spells(events_df, warehouse, schedule).awaitTermination()
        return (
            warehouse.table(activity.SPELLS)
            .read()
            .select("first_play", "last_play", "plays")
        )

    assert (
        ingest_plays(
            "2018-11-05", start, start + 2 * session_gap, next_session_start
        ).count()
        == 3
    )
    assert_rows_equal(
        ingest_plays("2018-12-20", start + session_gap),
        [
            (start, start + 2 * session_gap, 3),
            (next_session_start, next_session_start, 1),
        ],
    )

    existing_files = set(warehouse.table(activity.SPELLS).read().inputFiles())
    assert existing_files < set(
        ingest_plays("2018-12-21", datetime(1970, 1, 1)).inputFiles()
    )


def test_late_play_merges_into_session_ending_weeks_later(
    spark, tmp_path, warehouse, schedule
):
    start_ms = epoch_ms("2018-11-01 00:00")
    step_ms = 20 * 60_000
    for day, steps in (("2018-11-30", range(1600)), ("2018-12-01", [1])):
        builders.write_log(
            tmp_path / "logs", day, [event(ts=start_ms + n * step_ms) for n in steps]
        )
        events_df = stream_events(spark, str(tmp_path / "logs"))
        activity.track_spells(events_df, warehouse, schedule).awaitTermination()
    assert_rows_equal(
        warehouse.table(activity.SPELLS).read().select("plays"), [(1601,)]
    )


def test_older_file_does_not_overwrite_newer_records(
    spark, tmp_path, warehouse, schedule
):
    def ingest_export(day: str, *events: dict) -> None:
        builders.write_export(tmp_path / "export", day, events)
        export_df = read_event_export(spark, str(tmp_path / "export"), streaming=True)
        upserts.keep_song_listeners_current(
            export_df, warehouse, schedule
        ).awaitTermination()

    with stopped_before_publishing(USERS_BY_SONG.name):
        ingest_export(
            "2018-11-02", event(last_name="Earlier"), event(last_name="Newest")
        )
    ingest_export(
        "2018-11-01",
        event(last_name="Oldest"),
        event(user_id=" 2 "),
        event(user_id="?"),
    )
    expected = [("Tune", 1, "Ann", "Newest"), ("Tune", 2, "Ann", "Lee")]
    assert_rows_equal(
        warehouse.table(USERS_BY_SONG).read().drop("file_date", "record_no"), expected
    )
