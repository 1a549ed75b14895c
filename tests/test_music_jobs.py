"""End-to-end tests for the song-play jobs, from source files to output tables."""

import json
import uuid
from datetime import date, datetime
from pathlib import Path

import pytest

from starloom.crosscheck import prepend_shared_ctes
from starloom.functions.times import WeekdayNumbering
from starloom.music import star
from starloom.plans import (
    backfill,
    extract,
    keyed_tables,
    lake,
    periodic_star,
    queries,
    warehouse_star,
)
from starloom.quality.checks import QualityError
from starloom.sources import jdbc
from starloom.sources.json_files import read_lines, read_ordered_lines
from starloom.sources.schemas import ddl
from starloom.tables.warehouse import Warehouse
from tests import builders
from tests.builders import make_dataset, event, executed_plan, epoch_ms, song
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.stops import stopped_before_publishing

FIRST_PLAY_TIME = datetime(2018, 11, 1, 21, 1, 46, 796000)
DRIFTED = datetime(2018, 11, 4, 8)
LATE = datetime(2018, 11, 2, 9)
DECEMBER = datetime(2018, 12, 3)


@pytest.fixture
def song_path(tmp_path) -> str:
    """Write a catalog with one song under two IDs, an update to the first, and a null song ID."""
    records = [song(), song(song_id="S2"), song(title="Edited", artist_name="The Band")]
    records.append(song(song_id=None, artist_id="A2", title="Other", year=0))
    numbered_records = [
        record | {"record_no": index} for index, record in enumerate(records)
    ]
    builders.write_json(tmp_path / "song data/A/B/C/songs.json", numbered_records)
    return str(tmp_path / "song data")


@pytest.fixture
def log_path(tmp_path) -> str:
    """Write two months of event logs.

    November has a matched play, a duration mismatch, a guest play and a page view.
    December has a late-arriving play and a new user.
    """
    root = tmp_path / "log data"
    november_events = [
        event(),
        event(ts=epoch_ms(str(DRIFTED)), length=200.4, level="paid", last_name="Day"),
        event(user_id="guest", song="Unknown"),
        event(page="Home", user_id="3"),
    ]
    december_events = [
        event(ts=epoch_ms(str(LATE)), song="Unknown", level="trial"),
        event(ts=epoch_ms(str(DECEMBER)), song="Unknown", user_id="2"),
    ]
    builders.write_log(root, "2018-11-30", november_events)
    builders.write_log(root, "2018-12-03", december_events)
    return str(root)


def test_lake_keeps_all_plays_and_latest_record_per_user(
    spark, tmp_path, song_path, log_path
):
    output_dir = tmp_path / "lake"
    tables = lake.build_lake(
        spark, song_path=song_path, log_path=log_path, output=str(output_dir)
    )

    assert_rows_equal(
        tables["songplays"].select("start_time", "user_id", "song_id", "month"),
        [
            (FIRST_PLAY_TIME, 1, "S1", 11),
            (FIRST_PLAY_TIME, 1, "S2", 11),
            (FIRST_PLAY_TIME, None, None, 11),
            (DRIFTED, 1, None, 11),
            (LATE, 1, None, 11),
            (DECEMBER, 2, None, 12),
        ],
    )
    assert_rows_equal(
        tables["users"],
        [(1, "Ann", "Day", "F", "paid"), (2, "Ann", "Lee", "F", "free")],
    )
    assert (FIRST_PLAY_TIME, 21, 1, 44, 11, 2018, 5) in tables["time"].collect()
    assert [tables[name].count() for name in ("time", "songs", "artists")] == [4, 3, 3]
    for partition_dir in (
        "songs/year=1999",
        "time/year=2018/month=12",
        "songplays/year=2018/month=11",
    ):
        assert (output_dir / partition_dir).is_dir()


def test_lake_stages_run_separately_and_never_overwrite(
    spark, tmp_path, song_path, log_path
):
    output_dir = tmp_path / "lake"
    paths = {"song_path": song_path, "log_path": log_path, "output": str(output_dir)}
    tables = lake.build_lake(spark, **paths, stages=["songs"], folder_per_artist=True)
    assert set(tables) == {"songs", "artists"}
    assert (output_dir / "songs/year=1999/artist_id=A1").is_dir()
    with pytest.raises(FileExistsError, match="songs, artists"):
        lake.build_lake(spark, **paths)
    assert not (output_dir / "users").exists()
    tables = lake.build_lake(spark, **paths, stages=["logs"], gather_months=True)
    assert set(tables) == {"users", "time", "songplays"}
    assert len(tables["songplays"].inputFiles()) == 2


def test_lake_quarantines_malformed_lines(spark, tmp_path, song_path, log_path, caplog):
    # The truncated line is synthetic test data.
    builders.write_log(Path(log_path), "2018-12-04", ['{"page":"Next', event(ts="12")])
    paths = {
        "song_path": song_path,
        "log_path": log_path,
        "output": str(tmp_path / "lake"),
    }
    with pytest.raises(QualityError, match="2018-12-04-events.json"):
        lake.build_lake(spark, **paths, strict=True)
    assert lake.build_lake(spark, **paths, stages=["logs"])["songplays"].count() == 6
    assert spark.read.parquet(f"{tmp_path}/lake/rejected_log_lines").count() == 2
    assert "2 damaged lines" in caplog.text


def test_warehouse_appends_matched_plays_with_unique_ids(
    spark, warehouse, song_path, log_path
):
    # The truncated line is synthetic test data.
    builders.write_log(Path(log_path), "2018-12-04", ['{"page":"Next', event(ts=None)])
    warehouse_star.reset(warehouse)
    for _ in range(2):
        warehouse_star.load(
            warehouse, read_lines(spark, log_path), read_lines(spark, song_path)
        )

    facts_df, users_df, songs_df, artists_df, time_df = (
        warehouse.table(s).read() for s in warehouse_star.STAR
    )
    truncated_time = FIRST_PLAY_TIME.replace(microsecond=0)
    assert_rows_equal(
        facts_df.select("start_time", "song_id"),
        [(truncated_time, "S1"), (truncated_time, "S2")] * 2,
    )
    assert facts_df.selectExpr(
        "count(DISTINCT songplay_id)", "min(songplay_id)"
    ).first() == (4, 0)
    assert_rows_equal(time_df, [(truncated_time, 21, 1, 44, 11, 2018, 4)])
    assert [users_df.count(), songs_df.count(), artists_df.count()] == [4, 3, 3]

    rejected_lines_df, _, rejected_plays_df = (
        warehouse.table(spec).read() for spec in warehouse_star.QUARANTINE
    )
    assert_rows_equal(
        rejected_lines_df.select("reason"),
        [("bad_user_id",), ("not_a_json_object",)] * 2,
    )
    assert_rows_equal(rejected_plays_df.select("reason"), [("no_start_time",)] * 2)

    warehouse_star.reset(warehouse)
    assert warehouse.table(star.SONGPLAYS).read().isEmpty()


def test_warehouse_facts_match_sql_except_surrogate_keys(spark, awkward_dir):
    facts_df = queries.warehouse_star_job(spark, awkward_dir)
    sql_path = Path(queries.__file__).parent / "sql" / "warehouse_songplays.sql"
    sql = prepend_shared_ctes(sql_path.read_text())
    assert_matches_sql(facts_df.drop("songplay_id"), sql, awkward_dir)
    assert facts_df.selectExpr("count(DISTINCT songplay_id) = count(*)").first()[0]


def test_periodic_run_overwrites_only_target_month(warehouse, song_path, log_path):
    def run_month(month: int) -> None:
        run_date = date(2018, month, 9)
        periodic_star.run(
            warehouse, run_date=run_date, song_path=song_path, log_root=log_path
        )

    with pytest.raises(QualityError, match="songplays is empty"):
        run_month(10)
    run_month(11)
    with stopped_before_publishing("time"):
        run_month(12)
    run_month(12)

    facts_df, users_df, _, _, time_df = (
        warehouse.table(spec).read() for spec in periodic_star.STAR
    )
    truncated_time = FIRST_PLAY_TIME.replace(microsecond=0)
    matched = [
        (start_time, song_id)
        for start_time in (truncated_time, DRIFTED)
        for song_id in ("S1", "S2")
    ]
    assert_rows_equal(
        facts_df.select("start_time", "song_id"),
        [*matched, (LATE, None), (DECEMBER, None)],
    )
    ids_by_start_time = dict(facts_df.select("start_time", "songplay_id").collect())
    assert ids_by_start_time[truncated_time] == "e30eb65b5ce5534fed9764a7996916ec"
    expected_levels = [(1, "free"), (1, "paid"), (1, "trial"), (2, "free")]
    assert_rows_equal(users_df.select("user_id", "level"), expected_levels)
    assert_rows_equal(
        time_df.select("day", "weekday"), [(1, 4), (2, 5), (4, 0), (3, 1)]
    )
    rejected_df = warehouse.table(periodic_star.REJECTED_PLAYS).read()
    assert_rows_equal(rejected_df.select("reason"), [("no_user_id",)])


def test_backfill_updates_only_unmatched_plays(spark, warehouse, tmp_path):
    table = warehouse.table(backfill.PLAY_MATCHES)
    plays_df = make_dataset(
        spark, "activity_log", [event(), event(song="New"), event(song="Never")]
    )
    late_songs = [
        song(song_id="S0"),
        song(song_id="S9", title="New", duration="200.25", year="soon"),
    ]
    builders.write_json(tmp_path / "later/songs.json", late_songs)
    for _ in range(2):
        backfill.store_plays(
            table, plays_df, make_dataset(spark, "song_catalog", [song()])
        )
        backfill.backfill(table, read_lines(spark, str(tmp_path / "later")))
        assert_rows_equal(
            table.read().select("record_no", "song_id", "origin"),
            [(0, "S1", "catalog"), (1, "S9", "backfill"), (2, None, "unmatched")],
        )


def test_keyed_table_lookups_return_expected_rows(spark, tmp_path):
    day1_events = [
        event(item_in_session=10, song="Ten"),
        event(song="Replaced"),
        event(song="Zero"),
    ]
    day2_events = [
        event(item_in_session=2, last_name=None),
        event(artist="", song="No listen"),
    ]
    day2_events.append(
        event(item_in_session=3, user_id="?", length="1.5", song='12" Mix')
    )
    builders.write_export(tmp_path / "export", "2018-11-01", day1_events)
    builders.write_export(tmp_path / "export", "2018-11-02", day2_events)
    warehouse = Warehouse(spark, str(tmp_path / "tables"), "lookups")
    paths = {
        "export_path": str(tmp_path / "export"),
        "extract_path": str(tmp_path / "extract"),
    }
    with stopped_before_publishing("users_by_song"):
        keyed_tables.run(warehouse, **paths)
    for _ in range(2):
        keyed_tables.run(warehouse, **paths)

    assert_rows_equal(
        keyed_tables.song_at(warehouse, 139, 3), [("Band", '12" Mix', 1.5)]
    )
    playlist = keyed_tables.session_playlist(warehouse, 1, 139).collect()
    assert [row.list_position for row in playlist] == [1, 2, 3]
    assert [row.song for row in playlist] == ["Zero", "Tune", "Ten"]
    assert_rows_equal(keyed_tables.listeners_of(warehouse, "Tune"), [(1, "Ann", None)])
    assert_rows_equal(
        spark.sql("SELECT table_name, reason, user_id FROM lookups.rejected_listens"),
        [
            (name, "bad_user_id", "?")
            for name in ("song_by_user_session", "users_by_song")
        ],
    )
    version_dir = (tmp_path / "extract/editions/0000000003.txt").read_text()
    csv_text = "".join(
        part.read_text() for part in (tmp_path / "extract" / version_dir).glob("*.csv")
    )
    assert (
        csv_text.startswith('"artist","firstName",')
        and '"","139","12"" Mix","?"\n' in csv_text
    )

    spec = keyed_tables.SONG_BY_SESSION_ITEM
    table_args = {"columns": [*spec.key, "artist", "song", "length"], "key": spec.key}
    other_warehouse = Warehouse(spark, str(tmp_path / "elsewhere"))
    loaded_df = extract.load_extract(
        other_warehouse, extract_path=paths["extract_path"], table="t", **table_args
    )
    assert_rows_equal(
        loaded_df, warehouse.table(spec).read().select(*loaded_df.columns).collect()
    )

    keyed_tables.drop(warehouse)
    assert spark.catalog.listTables("lookups") == []


def test_external_extract_is_loaded_in_file_order(tmp_path, warehouse):
    header = ",".join(extract.EXTRACT)
    (tmp_path / "in").mkdir()
    (tmp_path / "in/b.csv").write_bytes(
        f'{header}\r\nNew,,,,,1,,,,"a\nb",7\r\n'.encode()
    )
    older_records = ['Old,,,,,2,,,,"a\nb",7', "Bad,,,,,1e99,,,,c,7", "Short,,"]
    (tmp_path / "in/a.csv").write_text("\n".join([header, *older_records]))
    table_args = {
        "columns": ["user_id", "song", "artist", "length"],
        "key": ["user_id", "song"],
    }
    for _ in range(2):
        loaded_df = extract.load_extract(
            warehouse, extract_path=f"{tmp_path}/in", table="t", **table_args
        )
    assert_rows_equal(loaded_df, [(7, "a\nb", "New", 1.0)])
    rejected_df = (
        warehouse.table(extract.REJECTED_RECORDS).read().select("artist", "reason")
    )
    assert_rows_equal(
        rejected_df, [("Bad", "bad_length"), ("Short", "wrong_number_of_fields")]
    )
