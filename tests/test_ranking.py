"""Check that the distributed ranking operators match Spark's single-task window functions."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelscore.functions.scores import ntile_bucket
from panelscore.operators import ranking
from tests.support import to_multiset, make_df

TEAM_SIZE = "count(*) over (partition by team)"


@pytest.fixture
def rows(spark, as_if_large):
    """Return data skewed towards one team and one value, so that ties span several partitions."""
    rng = random.Random(0)
    teams = ["big"] * 900 + ["small"] * 60 + ["alone"]
    values = [
        rng.choice([1.5] * 6 + [0.0, -0.0, rng.gauss(0, 9), rng.random()])
        for _ in teams
    ]
    df = make_df(
        spark, "id int, team string, value double", zip(range(961), teams, values)
    )
    return df.repartition(7, "id")


def test_position_matches_row_number(rows):
    order = [F.desc("value"), "id"]
    position = F.row_number().over(Window.partitionBy("team").orderBy(*order))
    expected = rows.select("*", position, F.expr(TEAM_SIZE))
    assert to_multiset(ranking.with_position(rows, ["team"], order)) == to_multiset(
        expected
    )


def test_rank_matches_window_rank(rows):
    expected = rows.selectExpr(
        "*", "rank() over (partition by team order by value)", TEAM_SIZE
    )
    assert to_multiset(ranking.with_rank(rows, ["team"], "value")) == to_multiset(
        expected
    )


def test_score_rank_matches_descending_window_rank(rows):
    rank = F.rank().over(Window.partitionBy("team").orderBy(F.desc("value")))
    expected = rows.select("*", rank, F.expr(TEAM_SIZE))
    assert to_multiset(ranking.with_score_rank(rows, ["team"], "value")) == to_multiset(
        expected
    )


def test_running_total_matches_window_sum(rows):
    amount = F.col("id") % 7 - 3
    totals = ranking.with_running_total(rows, ["team"], ["id"], amount, "total")
    expected = rows.select(
        "*", F.sum(amount).over(Window.partitionBy("team").orderBy("id"))
    )
    assert to_multiset(totals) == to_multiset(expected)


def test_next_value_matches_lead(rows):
    expected = rows.selectExpr("*", "lead(id) over (partition by team order by id)")
    assert to_multiset(
        ranking.with_next_value(rows, ["team"], "id", "next")
    ) == to_multiset(expected)


def test_top_n_rows_are_numbered_when_input_is_below_limit(spark, as_if_large):
    top_n = ranking.top_n_rows(spark.range(0, 6, 1, 3), [F.desc("id")], 20)
    assert list(map(tuple, top_n.collect())) == [(n + 1, 5 - n) for n in range(6)]


def test_ties_are_distributed_across_partitions(rows):
    sizes = (
        ranking.sort_into_slices(rows, ["team", "value"]).groupBy(ranking.SLICE).count()
    )
    assert max(size for _, size in sizes.collect()) < 961 / 3


def test_percentiles_are_exact_when_input_exceeds_sketch_size(spark):
    rng = random.Random(0)
    teams = {
        "spread": [rng.lognormvariate(0, 3) for _ in range(150_001)],
        "tied": [rng.choice([2.0, 2.0, rng.random()]) for _ in range(60_000)],
        "tiny": [4.0, 3.0],
    }
    df = make_df(
        spark, "team string, value double", [(t, v) for t in teams for v in teams[t]]
    )
    percentiles = {"a": 1, "b": 5, "c": 50, "d": 100}
    result = ranking.exact_percentiles(
        df.repartition(9), ["team"], "value", **percentiles
    )
    assert to_multiset(result) == to_multiset(
        (
            team,
            *[
                sorted(values)[math.ceil(p * len(values) / 100) - 1]
                for p in percentiles.values()
            ],
        )
        for team, values in teams.items()
    )


@pytest.mark.parametrize("buckets", [2, 5, 7])
def test_buckets_match_ntile(spark, buckets):
    positions = [(size, position + 1) for size in range(30) for position in range(size)]
    actual = ntile_bucket(F.col("position"), F.col("size"), buckets)
    expected = F.ntile(buckets).over(Window.partitionBy("size").orderBy("position"))
    comparison = make_df(spark, "size bigint, position bigint", positions).select(
        actual == expected
    )
    assert set(to_multiset(comparison)) == {(True,)}
