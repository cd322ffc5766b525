"""Scalability tests: skew handling, broadcast limits, scan pruning and shared scratch storage."""

import re
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from panelscore.config import DEFAULT
from panelscore.models.analogues import limit_duplicate_vectors
from panelscore.operators.audits import series_outliers
from panelscore.operators.hierarchy import roll_up_descendant_scores, build_ancestry
from panelscore.operators.joins import BROADCAST_LIMIT_SETTING, join_lookup
from panelscore.operators.layout import repartition_by_size, partition_sizes
from panelscore.operators.ranking import first_per_group
from panelscore.plans import preparation
from panelscore.plans.audits_sql import VALUE_OUTLIERS_SQL
from panelscore.plans.common import score_observations
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.scratch import scratch_path, shared_folder
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_df,
    recorded_stages,
    run_sql,
    sample_folder,
    settings,
)


@pytest.fixture
def plan(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def count_full_scans(spark, stages, table_name):
    """Count the stages whose input record count equals the sample table's row count."""
    row_count = Inputs(spark, sample_folder("sf0.01")).read(table_name).count()
    return sum(stage.inputRecords() == row_count for stage in stages)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which 50% of rows share one hot key and 10% have a null key."""
    key = F.expr("case when id % 2 = 0 then 0 when id % 10 != 1 then id % 1000 end")
    return spark.range(0, 20_000, 1, 10).select(key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_large, skewed, how):
    lookup = make_df(
        spark, "key int, tag string", [(0, "a"), (0, "b"), (3, "c"), (None, "d")]
    )
    assert to_multiset(join_lookup(skewed, lookup, ["key"], how)) == to_multiset(
        skewed.join(lookup, "key", how)
    )


def test_hot_key_is_distributed_across_tasks(spark, as_if_large, skewed):
    lookup = spark.range(1000).selectExpr("id as key", "id as tag")
    assert largest_task_share(skewed.join(lookup.hint("merge"), "key", "left")) > 0.5
    assert largest_task_share(join_lookup(skewed, lookup, ["key"], "left")) < 0.4


def test_lookup_is_broadcast_only_within_size_limit(spark, skewed, plan):
    def join_with_tag(tag):
        return join_lookup(
            skewed, make_df(spark, "key bigint, tag string", [(0, tag)]), ["key"]
        )

    with settings(spark, {BROADCAST_LIMIT_SETTING: 1000}):
        assert "BroadcastHashJoin" in plan(join_with_tag("short"))
        assert "Broadcast" not in plan(join_with_tag("long" * 1000))


def test_large_partition_is_written_by_multiple_tasks(spark, as_if_large):
    df = spark.range(0, 2_000_000, 1, 2).selectExpr(
        "id", "if(id % 3 = 0, id % 7, 9) as year"
    )
    assert (
        largest_task_share(repartition_by_size(df, "year", partition_sizes(df, "year")))
        < 0.5
    )


def test_long_series_outliers_match_reference_sql(spark, awkward_folder):
    panel = Inputs(spark, awkward_folder).read("observations")
    outliers = series_outliers(panel, long_series_rows=15)
    assert_same_rows(outliers, run_sql(awkward_folder, VALUE_OUTLIERS_SQL))


def test_top_n_limit_is_applied_before_shuffle(skewed, plan):
    top_n = first_per_group(skewed.withColumn("draw", F.rand()), ["key"], ["draw"], 3)
    assert re.search(r"row_number\(\), 3, Partial", plan(top_n))


def test_scoring_reads_four_columns_and_shuffles_once(spark, awkward_folder, plan):
    plan_text = plan(
        score_observations(spark, awkward_folder, DEFAULT).in_report_year().composites()
    )
    assert (
        "struct<country_code:string,indicator_code:string,year:int,value:double>"
        in plan_text
    )
    assert "GreaterThanOrEqual(year,2025)" in plan_text
    assert len(re.findall(r"\) Exchange", plan_text)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SortAggregate|Window", plan_text)


def test_unpivot_scans_release_once(spark):
    with recorded_stages(spark) as stages:
        preparation.long_panel_build(spark, sample_folder("sf0.01"))
    assert count_full_scans(spark, stages, "wide_import") == 1


def test_rollup_aggregates_skewed_parent_before_join(spark, as_if_large):
    countries = spark.range(3000).selectExpr(
        "string(id) as country_code", "string(least(id - 1, 1)) as parent_code"
    )
    scores = countries.selectExpr(
        "*", "2025 as year", "1.00 as esg_score", "'Low' as esg_tier"
    )
    ancestry = build_ancestry(countries)
    with recorded_stages(spark) as stages:
        result = roll_up_descendant_scores(scores, ancestry).select(
            "ancestor_code", "scored_descendants"
        )
        assert dict(result.collect()) == {"0": 2999, "1": 2998}
    # Only the join on each area's own code reads two rows per area. That join key is never skewed.
    assert sum(stage.shuffleReadRecords() > 4000 for stage in stages) == 1


def test_excess_duplicate_vectors_are_dropped_before_shuffle(spark, as_if_large):
    vectors = spark.range(0, 30_000, 1, 4).selectExpr(
        "string(id) as country_code", "2025 as year", "array(int(id % 3), 7) as vector"
    )
    with recorded_stages(spark) as stages:
        assert len(limit_duplicate_vectors(vectors, 5).collect()) == 3 * 6
    assert 0 < sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert scratch_path(spark, "x").startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
