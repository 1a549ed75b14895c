"""Tests for table state after each load mode, including failed loads."""

from dataclasses import replace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from starloom.tables import loads
from starloom.tables.spec import TableSpec
from starloom.tables.table import KeyedTable, Table
from starloom.tables.warehouse import Warehouse
from tests.builders import executed_plan, make_dataframe
from tests.comparison import assert_rows_equal
from tests.stops import stopped_before_publishing

PEOPLE = TableSpec(
    "people", {"id": "bigint", "name": "string", "level": "string"}, key=("id",)
)
PEOPLE_BY_LEVEL = replace(PEOPLE, partition_by=("level",))
LATEST_PEOPLE = replace(
    PEOPLE.with_columns(seq="int"), latest_by=("seq",), sort_by=("id",)
)


@pytest.fixture
def batch(spark):
    """Return a factory for people DataFrames with ``seq`` incrementing from ``start``."""

    def make_batch(*rows, start=0):
        numbered_rows = [(*row, seq) for seq, row in enumerate(rows, start)]
        return make_dataframe(
            spark, "id int, name string, level string, seq int", numbered_rows
        )

    return make_batch


def test_create_drop_and_reset(warehouse, batch):
    table = warehouse.table(PEOPLE)
    assert not table.exists()
    warehouse.create(PEOPLE)
    assert table.exists() and table.read().dtypes == list(PEOPLE.columns.items())

    table.append(batch((1, "Ann", "free")), marks={"through": 1})
    warehouse.create(PEOPLE)
    assert table.read().count() == 1 and table.mark("through") == 1
    warehouse.reset(PEOPLE)
    assert table.exists() and table.read().isEmpty() and table.mark("through") is None
    warehouse.drop(PEOPLE)
    assert not table.exists()


def test_read_raises_on_schema_mismatch(warehouse):
    warehouse.create(PEOPLE)
    with pytest.raises(ValueError, match="other columns"):
        warehouse.table(PEOPLE.with_columns(id="string")).read()


def test_load_overwrites_unless_append_only(warehouse, batch):
    table = warehouse.table(PEOPLE)
    loads.load(table, batch((1, "Ann", "free")))
    snapshot_df = table.read()
    loads.load(table, batch((2, "Bo", "paid")))
    loads.load(
        table, batch((2, "Bo", "paid")).select("level", "name", "id"), append_only=True
    )
    assert_rows_equal(table.read(), [(2, "Bo", "paid")] * 2)
    assert_rows_equal(snapshot_df, [(1, "Ann", "free")])
    assert len(table.unused_folders()) == 1


def test_failed_or_interrupted_load_preserves_existing_data(warehouse, batch):
    table = warehouse.table(PEOPLE)
    table.replace(batch((1, "Ann", "free")))
    with pytest.raises(Exception, match="bad row"):
        table.replace(table.read().withColumn("name", F.raise_error("bad row")))
    with stopped_before_publishing("people"):
        table.replace(batch((2, "Bo", "paid")))
    assert_rows_equal(table.read(), [(1, "Ann", "free")])


def test_concurrent_write_conflict_is_detected(warehouse, batch, monkeypatch):
    table = warehouse.table(PEOPLE)
    stale_version = table.version()
    table.append(batch((1, "Ann", "free")))
    monkeypatch.setattr(table, "version", lambda: stale_version)
    with pytest.raises(FileExistsError):
        table.append(batch((2, "Bo", "paid")))


def test_partition_overwrite_preserves_other_partitions(warehouse, batch):
    table = warehouse.table(PEOPLE_BY_LEVEL)
    table.replace(batch((1, "Ann", "free"), (2, "Bo", "paid"), (3, "Cy", None)))
    table.replace(
        batch((4, "Di", "free")), partitions=[table.partition(None), "level=free"]
    )
    assert_rows_equal(table.read(), [(2, "Bo", "paid"), (4, "Di", "free")])
    assert_rows_equal(table.read(["level=paid"]), [(2, "Bo", "paid")])


def test_compaction_rewrites_only_fragmented_partitions(warehouse, batch, monkeypatch):
    monkeypatch.setattr(Table, "MAX_FOLDERS", 2)
    table = warehouse.table(PEOPLE_BY_LEVEL)
    ann = (1, "Ann", "free")
    bo = (2, "Bo", "paid")
    for batch_id, rows in enumerate([(ann, bo), (ann, bo), (ann,)]):
        table.append(batch(*rows), marks={"batch": batch_id})
    table.compact_if_scattered()
    assert_rows_equal(table.read(), [ann, ann, ann, bo, bo])
    assert len(table.version().folders) == 3 and table.mark("batch") == 2


def test_insert_new_keys_keeps_first_row_per_key(warehouse, batch):
    table = warehouse.table(PEOPLE)
    loads.insert_new_keys(table, batch((1, None, "free"), (1, "Ann", "paid")), ["seq"])
    existing_files = set(table.read().inputFiles())
    for _ in range(2):
        loads.insert_new_keys(
            table, batch((2, "Bo", "paid"), (1, "Anna", "paid")), ["seq"]
        )
    assert_rows_equal(table.read(), [(1, None, "free"), (2, "Bo", "paid")])
    assert existing_files <= set(table.read().inputFiles())


@pytest.mark.parametrize("cut", [0, 1, 3])
def test_upsert_updates_only_specified_columns_for_any_batch_split(
    warehouse, batch, cut
):
    rows = [(1, "Ann", "free"), (2, None, "free"), (1, "Anna", "paid"), (2, "Bo", None)]
    table = warehouse.table(PEOPLE)
    for batch_rows in (rows[:cut], rows[cut:], rows[cut:]):
        loads.upsert_columns(table, batch(*batch_rows), ["seq"], update=["level"])
    assert_rows_equal(table.read(), [(1, "Ann", "paid"), (2, None, None)])


def test_apply_changes_rewrites_only_affected_partitions(warehouse, batch):
    table = warehouse.table(PEOPLE_BY_LEVEL)
    table.replace(batch((1, "Ann", "free"), (2, "Bo", "trial"), (3, "Cy", "staff")))
    unaffected_files = table.read(["level=staff"]).inputFiles()
    changes_df = batch((1, "Ann", "paid"), (2, None, None), (9, None, None))
    loads.apply_changes(table, changes_df, deletes=F.isnull("name"))
    assert_rows_equal(table.read(), [(1, "Ann", "paid"), (3, "Cy", "staff")])
    assert table.read(["level=staff"]).inputFiles() == unaffected_files


def test_add_to_totals_applies_deltas_and_drops_zero_totals(spark, warehouse):
    table = warehouse.table(
        TableSpec("totals", {"k": "string", "n": "bigint"}, key=("k",))
    )
    for deltas in ([("a", 2), (None, 1), ("b", 1)], [("a", -2), (None, 4)]):
        loads.add_to_totals(table, make_dataframe(spark, "k string, n int", deltas))
    assert_rows_equal(table.read(), [(None, 5), ("b", 1)])


def test_serial_keys_are_consecutive_across_loads(warehouse, batch):
    table = warehouse.table(PEOPLE)
    for names in ("ba", "dc"):
        df = batch(*((None, name, "free") for name in names)).drop("id")
        table.append(loads.with_serial_keys(table, df, ["name"]))
    assert_rows_equal(table.read().drop("level"), enumerate("abcd", 1))


def test_identity_keys_are_unique_across_loads(warehouse, batch):
    table = warehouse.table(PEOPLE)
    for _ in range(2):
        loads.append_with_identity(
            table, batch(*[(None, "Ann", "free")] * 9).repartition(3)
        )
    assert table.read().selectExpr("count(DISTINCT id)", "min(id)").first() == (18, 0)
    with pytest.raises(ValueError, match="shuffles"):
        loads.append_with_identity(warehouse.table(PEOPLE_BY_LEVEL), batch())


def test_keyed_table_returns_latest_row_before_and_after_compaction(
    warehouse, batch, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_FOLDERS", 2)
    table = warehouse.table(LATEST_PEOPLE)
    table.upsert(batch((1, "Ann", "free"), (1, None, "paid"), start=10))
    table.upsert(batch((1, "Old", "free"), (2, "Bo", "free")))
    assert_rows_equal(table.read(), [(1, None, "paid", 11), (2, "Bo", "free", 1)])
    assert "EqualTo(id,2)" in executed_plan(table.read().filter("id = 2"))

    table.upsert(batch((2, "Bo", "paid"), start=20))
    assert table.version().writes == 1
    assert_rows_equal(table.read(), [(1, None, "paid", 11), (2, "Bo", "paid", 20)])


def test_small_upserts_are_compacted_without_rewriting_base_data(
    spark, warehouse, batch, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "MAX_FOLDERS", 3)
    table = warehouse.table(LATEST_PEOPLE)
    table.upsert(
        spark.range(20_000).selectExpr(
            "id", "md5(string(id)) name", "'' level", "0 seq"
        )
    )
    (base_folder,) = table.version().folders
    for seq in range(1, 7):
        table.upsert(batch((1, "Ann", "paid"), start=seq))
        assert (
            base_folder in table.version().folders and len(table.version().folders) <= 3
        )
    assert_rows_equal(table.read().filter("id = 1"), [(1, "Ann", "paid", 6)])


def test_late_rows_in_large_batch_use_separate_lookup(
    warehouse, batch, settings, monkeypatch
):
    monkeypatch.setattr(loads, "MAX_BROADCAST_HASHES", 2)
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = warehouse.table(PEOPLE_BY_LEVEL)
    table.append(batch((1, "", "late"), (2, "", "late"), (3, "", None)))
    batch_df = batch(
        (1, "", "late"), (7, "", "late"), (3, "", None), (8, "", None), (9, "", None)
    )
    new_ids_df = loads.unseen(table, batch_df).select("id")
    assert_rows_equal(new_ids_df, [(7,), (8,), (9,)])
    assert "_wanted" in executed_plan(new_ids_df)


def test_sql_load_isolates_temp_views_and_propagates_errors(spark, warehouse, batch):
    table = warehouse.table(PEOPLE)
    inputs = {"staged": batch((1, "Ann", "free"))}
    query = "WITH named AS (SELECT id, '{' || name || '}' AS name, level FROM staged) TABLE named;"
    loads.load_from_sql(table, query, inputs)
    loads.load_from_sql(
        table, "SELECT * FROM staged -- as it is", inputs, append_only=True
    )
    with pytest.raises(AnalysisException):
        loads.load_from_sql(table, "SELECT id FROM staged", inputs)
    assert_rows_equal(table.read(), [(1, "{Ann}", "free"), (1, "Ann", "free")])
    assert not spark.catalog.tableExists("staged")


@pytest.mark.parametrize(
    "spec", [PEOPLE_BY_LEVEL, LATEST_PEOPLE], ids=["partitioned", "keyed"]
)
def test_namespace_exposes_committed_rows_to_sql(spark, tmp_path, batch, spec):
    warehouse = Warehouse(spark, str(tmp_path / "the team's tables"), "team")
    warehouse.create(spec)
    assert spark.table("team.people").isEmpty()

    table = warehouse.table(spec)
    load = table.upsert if spec.latest_by else table.replace
    load(batch((1, "Old", "free")))
    load(batch((1, None, "paid"), (2, "Bo", None), start=5))
    actual_df = spark.sql("SELECT id, name, level FROM team.people")
    assert_rows_equal(actual_df, [(1, None, "paid"), (2, "Bo", None)])

    warehouse.drop(spec)
    assert spark.catalog.listTables("team") == []
