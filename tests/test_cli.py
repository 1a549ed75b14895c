"""End-to-end tests for the CLI."""

import inspect
import shlex

import pytest

from starloom import cli
from starloom.commands import COMMANDS
from starloom.plans import backfill, refresh, upkeep
from starloom.sources import jdbc, schemas
from starloom.sources.datasets import DATASETS, read_dataset
from starloom.streaming import prices
from tests import builders
from tests.builders import event, postcode, sale, song
from tests.comparison import assert_rows_equal


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Write a small file per source and return a CLI runner that expands ``@`` to ``tmp_path``."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    songs = [song(), song(song_id=None, title="No id")]
    builders.write_json(tmp_path / "song_data/A/songs.json", songs)
    builders.write_log(
        tmp_path / "log_data", "2018-11-01", [event(), event(user_id="2")]
    )
    builders.write_export(tmp_path / "export", "2018-11-01", [event()])
    builders.write_csv(tmp_path / "sales.csv", schemas.PRICE_PAID, [sale("1")])
    release = [sale("1"), sale("1", record_status="C", price="5")]
    builders.write_csv(
        tmp_path / "releases/2020-06-01.csv", schemas.PRICE_PAID, release
    )
    builders.write_dictionary(tmp_path / "headers.tsv")
    builders.write_csv(tmp_path / "grid.csv", schemas.POSTCODE_GRID, [postcode()])
    (tmp_path / "regions.csv").write_text("North,D1\n")
    return lambda command: cli.main(shlex.split(command.replace("@", str(tmp_path))))


def test_commands_expose_all_non_secret_parameters_as_options(capsys):
    parser = cli.build_parser()
    for name, command in COMMANDS.items():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        usage = capsys.readouterr().out
        for parameter in list(inspect.signature(command).parameters.values())[1:]:
            has_option = f"--{parameter.name.replace('_', '-')}" in usage
            assert has_option or parameter.annotation == jdbc.Database | None


def test_queries_run_on_archived_datasets(spark, tmp_path, run, capsys):
    paths = [
        "log_data",
        "song_data",
        "log_data",
        "song_data",
        "export",
        "sales.csv",
        "releases",
    ]
    paths += ["headers.tsv", "grid.csv", "grid.csv", "regions.csv"]
    for name, path in zip(DATASETS, paths, strict=True):
        run(f"archive --dataset {name} --path @/{path} --data-dir @/data")
        assert read_dataset(spark, f"{tmp_path}/data", name).first()[0] is not None

    run("query top_songs --data-dir @/data --save @/chart")
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/chart"), [("S1", 1, "Tune", "Band", 2, 2)]
    )
    run("query log_schema_discovery --data-dir @/data")
    assert "log_data/2018/11/2018-11-01-events.json" in capsys.readouterr().out
    run("query check_not_empty --data-dir @/data --run-date 2018-11-20 --gate")
    with pytest.raises(SystemExit, match="staging_events is empty"):
        run("query check_not_empty --data-dir @/data --run-date 2018-12-01 --gate")


def test_song_play_commands(spark, warehouse, run, capsys):
    source_args = "--song-path @/song_data --log-path @/log_data"
    run("warehouse-reset --warehouse @/warehouse --namespace music")
    run(f"warehouse-load --warehouse @/warehouse --namespace music {source_args}")
    assert (
        spark.table("music.songplays")
        .join(spark.table("music.time"), "start_time")
        .count()
        == 2
    )

    run(f"store-plays --warehouse @/warehouse {source_args}")
    run("backfill-plays --warehouse @/warehouse --song-path @/song_data")
    assert warehouse.table(backfill.PLAY_MATCHES).read().count() == 2

    run(
        "stream-listeners --warehouse @/warehouse --path @/export --checkpoint @/progress"
    )
    run("listeners-of --warehouse @/warehouse --title Tune")
    assert "Ann" in capsys.readouterr().out


def test_maintenance_commands_work_on_any_stored_table(
    spark, tmp_path, warehouse, run, capsys
):
    with pytest.raises(SystemExit, match="no tables"):
        run("count-rows --warehouse @/warehouse")
    run(
        "upsert-load --warehouse @/warehouse --song-path @/song_data --log-path @/log_data"
    )
    run("check-keys --warehouse @/warehouse --gate --save @/report")
    primary_key_count, foreign_key_count = 6, 4
    assert (
        spark.read.parquet(f"{tmp_path}/report").count()
        == primary_key_count + foreign_key_count
    )
    run("count-rows --warehouse @/warehouse --tables songplays time --gate")
    with pytest.raises(SystemExit, match="rejected_log_lines is empty"):
        run("count-rows --warehouse @/warehouse --gate")

    run("compact --warehouse @/warehouse --table time")
    run("unused-folders --warehouse @/warehouse")
    run("preview --warehouse @/warehouse --table users")
    stdout = capsys.readouterr().out
    assert stdout.count("year=2018/month=11") == 1 and "Ann" in stdout

    database = jdbc.configured_database(spark)
    upkeep.deliver(warehouse, tables=["time", "users"], database=database)
    expected = warehouse.open("time").read().collect()
    assert_rows_equal(jdbc.read_table(spark, database, "time"), expected)


def test_database_commands(spark, run, tmp_path):
    spark.conf.set(jdbc.URL_SETTING, f"jdbc:derby:memory:{tmp_path.name};create=true")
    try:
        run("database-create")
        run(
            "database-load --warehouse @/warehouse --song-path @/song_data --log-path @/log_data"
        )
        plays_df = jdbc.read_table(spark, jdbc.configured_database(spark), "songplays")
    finally:
        spark.conf.unset(jdbc.URL_SETTING)
    assert_rows_equal(plays_df.select("user_id", "song_id"), [(1, "S1"), (2, "S1")])


def test_sale_commands(spark, tmp_path, warehouse, run, capsys):
    full_load_args = (
        "--warehouse @/warehouse --sales-path @/sales.csv --headers-path @/headers.tsv"
    )
    run(f"sales-init {full_load_args}")
    release_args = "--releases-path @/releases --release-date 2020-06-01"
    run(f"sales-refresh --warehouse @/warehouse {release_args}")
    assert_rows_equal(warehouse.table(refresh.SALES).read().select("price"), [(5,)])

    run(f"dashboard-init {full_load_args}")
    run(
        "stream-dashboard --warehouse @/warehouse --path @/releases --checkpoint @/progress"
    )
    assert_rows_equal(prices.dashboard(warehouse), [("NORTH", 2001, 1, 5, 5.0)])

    run(f"sales-quarantine {full_load_args} --postcodes-path @/grid.csv")
    run("postcode-refresh --warehouse @/warehouse --postcodes-path @/grid.csv")
    run(
        "bulk-load --warehouse @/warehouse --file-format csv --sources staging_postcode=@/grid.csv"
    )
    stdout = capsys.readouterr().out
    assert "added" in stdout and "530000" in stdout


def test_sql_load_creates_table_from_sql_file(spark, tmp_path, run):
    spark.range(3).write.parquet(f"{tmp_path}/numbers")
    (tmp_path / "sum.sql").write_text("SELECT sum(id) AS total FROM n")
    load_command = (
        "sql-load --warehouse @/w --namespace mine --table sums --sql-file @/sum.sql"
    )
    run(f"{load_command} --inputs n=@/numbers")
    run(f"{load_command} --inputs n=@/numbers --append-only")
    assert_rows_equal(spark.table("mine.sums").select("total"), [(3,), (3,)])
