"""Tests for readers and writers, using real files and an embedded database."""

import itertools
import logging
import uuid
from datetime import date
from functools import partial

import pytest

from starloom.sources import csv_files, jdbc, json_files, schemas
from starloom.sources.filesystem import Folder
from starloom.workspace import materialize
from tests import builders
from tests.awkward_data import TEXTS
from tests.builders import event, make_dataframe, song
from tests.comparison import assert_rows_equal


def test_json_is_read_recursively_and_by_glob(spark, tmp_path):
    builders.write_json(tmp_path / "one.json", [song(song_id="S1"), song(song_id="S2")])
    builders.write_json(
        tmp_path / "A/B/C/deep.json", [song(song_id="S3", label="extra")]
    )
    builders.write_json(tmp_path / "A/old.json.bak", [song(song_id="S4")])

    songs_df = json_files.read_songs(spark, str(tmp_path))
    assert_rows_equal(songs_df.select("song_id"), [("S1",), ("S2",), ("S3",)])
    inferred_df = json_files.read_json(spark, f"{tmp_path}/*/*/*/*.json")
    assert_rows_equal(
        inferred_df.select("song_id", "year", "label"), [("S3", 1999, "extra")]
    )


def test_file_date_is_parsed_from_file_name(spark, tmp_path):
    builders.write_log(
        tmp_path / "copied-2020-01-01", "2018-12-24", [event(user_id="")]
    )
    events_df = json_files.read_events(spark, str(tmp_path))
    actual_df = events_df.select("file_date", "user_id", "session_id")
    assert_rows_equal(actual_df, [(date(2018, 12, 24), "", 139)])


def test_file_date_is_parsed_from_directory_name(spark, tmp_path):
    builders.write_json(tmp_path / "day=2018-12-24/part-0.json", [{"page": "Home"}])
    events_df = json_files.read_events(spark, str(tmp_path))
    assert_rows_equal(events_df.select("file_date"), [(date(2018, 12, 24),)])


def test_corrupt_json_raises_or_is_quarantined(spark, tmp_path):
    # The truncated line is synthetic test data.
    builders.write_log(
        tmp_path, "2018-11-01", [event(), '{"ts":"12"}', '{"page":"Next']
    )
    permissive_df = json_files.read_events(spark, str(tmp_path), strict=False)
    valid_df, corrupt_df = json_files.split_corrupt_records(
        materialize(permissive_df, "events")
    )
    assert_rows_equal(valid_df.select("page"), [("NextSong",)])
    assert_rows_equal(corrupt_df.select("line"), [('{"ts":"12"}',), ('{"page":"Next',)])
    with pytest.raises(Exception, match="2018-11-01-events.json"):
        json_files.read_events(spark, str(tmp_path)).collect()


def test_read_lines_returns_paths_relative_to_root(spark, tmp_path):
    root = tmp_path / "my logs+more"
    builders.write_json(root / "a b/c+d.json", ["one", ""])
    lines_df = json_files.read_lines(spark, str(root))
    assert_rows_equal(lines_df, [("a b/c+d.json", "one"), ("a b/c+d.json", "")])


@pytest.mark.parametrize("quoted", [False, True])
def test_csv_round_trip_preserves_values(spark, tmp_path, quoted):
    columns = {"first": "string", "part": "int", "last": "string"}
    edge_cases = (
        "".join(chars) for chars in itertools.product('a",\\ \r\n#', repeat=3)
    )
    rows = [
        (text, n % 2 or None, text)
        for n, text in enumerate([*edge_cases, '""', *TEXTS])
    ]
    path = str(tmp_path / "out")
    csv_files.write_csv(
        make_dataframe(spark, schemas.ddl(columns), rows),
        path,
        partition_by=["part"],
        header=quoted,
        quote_all=quoted,
    )
    expected = [(text or None, part, text or None) for text, part, _ in rows]
    assert_rows_equal(
        csv_files.read_written_csv(spark, path, columns, header=quoted), expected
    )


@pytest.mark.parametrize("line_breaks", [False, True])
@pytest.mark.parametrize("ends", [("\n", "\r\n"), ("\r\n", "\n")])
def test_read_csv_handles_mixed_line_endings_and_blank_lines(
    spark, tmp_path, ends, line_breaks
):
    last_fields = {"x": "x", '"y"': "y", "": None, '""': None, "z ": "z "}
    lines = [f"{n},{field}" for n in range(20) for field in last_fields]
    halves = (
        end.join([*half, "  ", "", ""])
        for end, half in zip(ends, (lines[:50], lines[50:]))
    )
    (tmp_path / "a.csv").write_bytes("".join(halves).encode())
    df = csv_files.read_csv(
        spark, str(tmp_path), ["n", "last"], line_breaks=line_breaks
    )
    assert_rows_equal(
        df, [(str(n), value) for n in range(20) for value in last_fields.values()]
    )


def test_csv_with_unescaped_quotes_is_splittable(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    (tmp_path / "a.csv").write_text("".join(f'12" Mix,{n}\n' for n in range(200)))
    df = csv_files.read_csv(spark, str(tmp_path), ["title", "n"])
    assert df.rdd.getNumPartitions() > 1
    assert_rows_equal(df, [('12" Mix', str(n)) for n in range(200)])


def test_multiline_fields_require_line_breaks_option(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'12" Mix,"two\nlines",7" Edit\r\na,"b\r\n","c\r"\r\n'
    )
    read = partial(csv_files.read_csv, spark, str(tmp_path), ["a", "b", "c"])
    assert_rows_equal(
        read(line_breaks=True),
        [('12" Mix', "two\nlines", '7" Edit'), ("a", "b\r\n", "c\r")],
    )
    with pytest.raises(Exception, match="Wrong number of CSV fields"):
        read().filter("c = 'x'").count()


@pytest.mark.parametrize("line_breaks", [False, True])
def test_records_with_wrong_field_count_are_flagged_as_corrupt(
    spark, tmp_path, line_breaks
):
    valid_lines = ["a,", 'a,",",c']
    corrupt_lines = ["a", '"a,b"', "a,b,c,d", "a,b,c,d,"]
    (tmp_path / "a.csv").write_text("\n".join(valid_lines + corrupt_lines))
    df = csv_files.read_records(
        spark, str(tmp_path), ["a", "b"], optional=["c"], line_breaks=line_breaks
    )
    assert [row.damaged_record for row in df.collect()] == [None, None, *corrupt_lines]


def test_last_numbered_file_is_found_without_directory_listing(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    for number in range(10):
        assert folder.last_number("{}.txt") == number
        folder.create_text(f"{number + 1}.txt", "")


def test_read_event_export_skips_headers_and_preserves_order(spark, tmp_path):
    builders.write_export(
        tmp_path, "2018-11-02", [event(song='b "2"'), event(song="c,\n3")]
    )
    builders.write_export(tmp_path, "2018-11-01", [event(song=" a\\")])
    export_df = csv_files.read_event_export(spark, str(tmp_path), line_breaks=True)
    rows = sorted(
        export_df.select("file_date", "record_no", "song", "user_id").collect()
    )
    assert [row[2:] for row in rows] == [(" a\\", "1"), ('b "2"', "1"), ("c,\n3", "1")]


def test_sales_column_names_come_from_data_dictionary(spark, tmp_path):
    path = builders.write_csv(
        tmp_path / "sales.csv", schemas.PRICE_PAID, [builders.sale("1")]
    )
    sales_df = csv_files.read_price_paid(
        spark, path, builders.write_dictionary(tmp_path / "h.tsv")
    )
    assert sales_df.columns == list(schemas.PRICE_PAID)
    with pytest.raises(ValueError, match="Data item"):
        csv_files.read_price_paid(spark, path, path)


@pytest.fixture
def database() -> jdbc.Database:
    # Dummy password; the embedded database does not check it.
    url = (
        f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true;password=made-up-secret"
    )
    return jdbc.Database(url, {"password": "made-up-secret"}, connections=2)


def test_jdbc_load_overwrites_table_without_logging_password(spark, database, caplog):
    schema = "id int, text string, day date, flag boolean"
    rows = [
        (n, text, date(1999, 1, 2), True)
        for n, text in enumerate([*TEXTS, "y" * 40_000])
    ]
    rows.append((None, None, None, None))
    with caplog.at_level(logging.INFO, "starloom"):
        for batch_rows in ([(99, "old", None, False)], rows):
            jdbc.deliver(
                database, jdbc.Load("things", make_dataframe(spark, schema, batch_rows))
            )
    assert_rows_equal(jdbc.read_table(spark, database, "things", split_by="id"), rows)
    assert "Delivered" in caplog.text and "secret" not in caplog.text + repr(database)


def test_failed_jdbc_load_does_not_leak_password(spark):
    # Dummy password used only in tests.
    missing_database = jdbc.Database("jdbc:derby:memory:absent;password=made-up-secret")
    with pytest.raises(Exception, match="not found") as exc_info:
        jdbc.deliver(missing_database, jdbc.Load("things", spark.range(1)))
    assert "made-up-secret" not in str(exc_info.value)


def test_jdbc_load_is_not_committed_on_row_count_mismatch(spark, database, monkeypatch):
    jdbc.deliver(database, jdbc.Load("things", spark.range(1)))
    monkeypatch.setattr(jdbc, "_count", lambda *_: 4)
    with pytest.raises(RuntimeError, match="attempts"):
        jdbc.deliver(database, jdbc.Load("things", spark.range(2)))
    assert_rows_equal(jdbc.read_table(spark, database, "things", split_by="id"), [(0,)])


def test_jdbc_load_preserves_existing_schema_and_primary_key(spark, database):
    with jdbc._transaction(spark, database) as session:
        session.run(
            "CREATE TABLE users (level VARCHAR(9), id VARCHAR(9) PRIMARY KEY, age INT)"
        )

    def load_users(mode: str, *rows: tuple, **options) -> None:
        batch_df = make_dataframe(spark, "id string, age int, level string", rows)
        jdbc.deliver(database, jdbc.Load("users", batch_df, mode, **options))

    load_users("replace", ("a", 1, "free"))
    load_users("append", ("b", 2, None))
    load_users(
        "merge", ("a", 9, "paid"), ("c", 3, "free"), key=["id"], update=["level"]
    )
    with pytest.raises(Exception, match="duplicate key"):
        load_users("append", ("d", 4, None), ("a", 5, None))
    actual_df = jdbc.read_table(spark, database, "users")
    assert_rows_equal(actual_df, [("paid", "a", 1), (None, "b", 2), ("free", "c", 3)])
    with jdbc._transaction(spark, database) as session:
        table_count = session.first_row(
            "SELECT COUNT(*) FROM sys.systables WHERE tabletype = 'T'"
        )
    assert table_count == ["1"]
