"""Tests that large-table code paths match small-table results and avoid unnecessary shuffles."""

import pytest
from pyspark.sql import functions as F
from panelscore.operators import layout
from panelscore.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    semi_join,
    anti_join_parts,
)
from panelscore.session import MAX_FILE_WRITERS_SETTING, unsorted_writes
from panelscore.sources import tables
from tests.support import (
    to_multiset,
    settings,
)

AREAS = range(20)
INDICATORS = range(200)
YEARS = range(2016, 2026)
ROWS = len(AREAS) * len(INDICATORS) * len(YEARS)
ROWS_PER_TASK = 2000


@pytest.fixture(autouse=True)
def large(spark, monkeypatch):
    """Lower thresholds so the panel counts as large and its corrections are too big to broadcast."""
    monkeypatch.setattr(layout, "_SMALL_TABLE_ROWS", 1000)
    monkeypatch.setattr(layout, "_ROWS_PER_TASK", ROWS_PER_TASK)
    with settings(spark, {BROADCAST_LIMIT_SETTING: 16_000}):
        yield


@pytest.mark.parametrize("step", [4, 50], ids=["crowded filter", "roomy filter"])
def test_prefiltered_joins_match_native_joins(spark, step):
    df = spark.range(60_000).selectExpr("id", "nullif(id % 50000, 0) as key")
    lookup_df = spark.range(0, 50_000, step).select(
        F.nullif("id", F.lit(0)).cast("int").alias("key")
    )
    unshuffled_df, shuffled_df = anti_join_parts(df, lookup_df, ["key"])
    assert unshuffled_df.count() > shuffled_df.count()
    assert to_multiset(unshuffled_df.union(shuffled_df)) == to_multiset(
        df.join(lookup_df, "key", "left_anti")
    )
    assert to_multiset(semi_join(df, lookup_df, ["key"])) == to_multiset(
        df.join(lookup_df, "key", "left_semi")
    )


def test_unsorted_writes_restores_session_config(spark):
    with unsorted_writes(spark):
        with unsorted_writes(spark):
            pass
        assert int(spark.conf.get(MAX_FILE_WRITERS_SETTING)) > 0
    assert spark.conf.get(MAX_FILE_WRITERS_SETTING, None) is None


@pytest.mark.parametrize("kinds", [3, 5000], ids=["few", "too many"])
def test_dictionary_encoded_shuffle_preserves_rows(spark, kinds):
    name_expr = f"string(nullif(id % {kinds}, 0)) as name"
    note_expr = "if(id % 2 = 0, '', null) as note"
    df = spark.range(5000).selectExpr(name_expr, "id", note_expr)
    shuffled_df = layout.shuffle_dictionary_encoded(
        df, ["name", "note"], lambda encoded_df: encoded_df.repartition("id")
    )
    assert to_multiset(shuffled_df) == to_multiset(df)


def test_range_sort_partition_count_scales_with_row_count(spark):
    sorted_df = layout.range_sort(spark.range(ROWS), ["id"], ROWS)
    assert (
        sorted_df.select(F.spark_partition_id()).distinct().count()
        == ROWS // ROWS_PER_TASK
    )
