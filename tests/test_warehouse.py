"""Tests for atomic writes to warehouse tables."""

import pytest
from pyspark.sql import functions as F

from panelscore.operators.keys import KeyViolationError
from panelscore.sources.warehouse import Table, Warehouse
from tests.support import to_multiset, make_df

SCHEMA = "code string, year int"
KEYED_TABLE = Table("keyed", SCHEMA, key=("code",))
PARTITIONED_TABLE = Table("yearly", SCHEMA, partition_by="year")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "a folder=with odd name"))


def reopen_warehouse(warehouse):
    return Warehouse(warehouse.spark, warehouse.location)


def test_rows_are_cast_to_declared_schema(spark, warehouse):
    input_df = make_df(spark, "extra int, year string, code int", [(0, "2020", 7)])
    stored_df = warehouse.replace(KEYED_TABLE, input_df)
    assert stored_df.dtypes == [("code", "string"), ("year", "int")]
    assert to_multiset(stored_df) == {("7", 2020): 1}


@pytest.mark.parametrize("rows", [[], [("", 1), (None, 1), ("a", None), ("a", -1)]])
def test_partitioned_table_round_trips_edge_cases(spark, warehouse, rows):
    assert to_multiset(
        warehouse.replace(PARTITIONED_TABLE, make_df(spark, SCHEMA, rows))
    ) == to_multiset(rows)


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, warehouse):
    snapshot_df = warehouse.replace(KEYED_TABLE, make_df(spark, SCHEMA, [("a", 1)]))
    initial_writes = warehouse.writes(KEYED_TABLE)
    warehouse.replace(KEYED_TABLE, snapshot_df.withColumn("year", F.col("year") + 1))
    assert to_multiset(reopen_warehouse(warehouse).read(KEYED_TABLE)) == {("a", 2): 1}
    assert to_multiset(snapshot_df) == {("a", 1): 1}
    assert warehouse.unused_writes(KEYED_TABLE) == initial_writes


@pytest.mark.parametrize("rows", [[("a", 1), ("a", 2)], [(None, 1)]])
def test_key_violation_rolls_back_transaction(spark, warehouse, rows):
    warehouse.replace(PARTITIONED_TABLE, make_df(spark, SCHEMA, [("old", 1)]))
    with pytest.raises(KeyViolationError), warehouse.draft() as txn:
        txn.marks["progress"] = 1
        txn.replace_all(
            {
                table: make_df(spark, SCHEMA, rows)
                for table in (PARTITIONED_TABLE, KEYED_TABLE)
            }
        )
    reopened_warehouse = reopen_warehouse(warehouse)
    assert to_multiset(reopened_warehouse.read(PARTITIONED_TABLE)) == {("old", 1): 1}
    assert reopened_warehouse.mark("progress") is None
    with pytest.raises(LookupError):
        reopened_warehouse.read(KEYED_TABLE)


def test_replace_partitions_overwrites_only_target_partitions(spark, warehouse):
    before_df = warehouse.replace(
        PARTITIONED_TABLE, make_df(spark, SCHEMA, [("a", 1), ("b", 2), ("c", 12)])
    )
    with warehouse.draft() as txn:
        txn.replace_partitions(
            PARTITIONED_TABLE, make_df(spark, SCHEMA, [("d", 1), ("e", 3)]), [1, 2, 3]
        )
        with pytest.raises(ValueError, match="outside the partitions"):
            txn.replace_partitions(
                PARTITIONED_TABLE, make_df(spark, SCHEMA, [("f", 12)]), [2]
            )
    after_df = reopen_warehouse(warehouse).read(PARTITIONED_TABLE)
    assert to_multiset(after_df) == to_multiset([("d", 1), ("e", 3), ("c", 12)])
    (unchanged_file,) = set(before_df.inputFiles()) & set(after_df.inputFiles())
    assert "year=12" in unchanged_file


def test_append_adds_rows_and_rejects_keyed_tables(spark, warehouse):
    for _ in range(2):
        with warehouse.draft() as txn:
            txn.append(PARTITIONED_TABLE, make_df(spark, SCHEMA, [("a", 1)]))
    assert to_multiset(warehouse.read(PARTITIONED_TABLE)) == {("a", 1): 2}
    with pytest.raises(ValueError, match="key"):
        warehouse.draft().append(KEYED_TABLE, make_df(spark, SCHEMA, []))


def test_stale_writer_cannot_commit(spark, warehouse):
    stale_writer = reopen_warehouse(warehouse)
    warehouse.replace(KEYED_TABLE, make_df(spark, SCHEMA, [("first", 1)]))
    with pytest.raises(FileExistsError):
        stale_writer.replace(KEYED_TABLE, make_df(spark, SCHEMA, [("second", 1)]))
    assert to_multiset(reopen_warehouse(warehouse).read(KEYED_TABLE)) == {
        ("first", 1): 1
    }
