"""Tests for rollups over deep and cyclic hierarchies, checked against brute-force traversal."""

import random
from collections import defaultdict
from decimal import Decimal

import pytest

from panelscore.operators.hierarchy import roll_up_descendant_scores, build_ancestry
from tests.support import arrow_table, assert_same_rows, make_df

SCORES_SCHEMA = "country_code string, year int, esg_score decimal(5,2), esg_tier string"
RESULT_SCHEMA = (
    "ancestor_code string, year int, scored_descendants bigint, max_depth int, high_count bigint,"
    " mean_score double"
)


def brute_force_rollup(parents, scores):
    descendants = defaultdict(list)
    for node, year, score, tier in scores:
        path = [node]
        while parents.get(path[-1]) in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
            descendants[path[-1], year].append((len(path) - 1, tier == "High", score))
    for key, rows in descendants.items():
        depths, high_flags, esg_scores = zip(*rows)
        yield *key, len(rows), max(depths), sum(high_flags), float(
            sum(esg_scores)
        ) / len(rows)


def tangled(rng):
    """Build a parent map: a long chain, a star, cycles of varying length with tails, random edges."""
    parents = {f"chain{n}": f"chain{n + 1}" for n in range(150)}
    parents |= {f"leaf{n}": "chain90" for n in range(100)}
    for length in (1, 2, 3, 8, 37):
        cycle = [f"loop{length}.{n}" for n in rng.sample(range(length), length)]
        parents |= dict(zip(cycle, cycle[1:] + cycle[:1]))
        tail = [f"{rng.choice('az')}{length}.{n}" for n in range(length + 2)]
        parents |= dict(zip(tail, tail[1:] + cycle[:1]))
    return parents | {f"any{n}": f"any{rng.randrange(60)}" for n in range(60)}


@pytest.mark.parametrize(
    "make_parents",
    [
        tangled,
        lambda rng: {"a": "b", "b": "c", "c": "d", "d": None},
        lambda rng: {"a": "gone"},
    ],
    ids=["tangled", "tree", "no_links"],
)
def test_descendant_rollup_matches_brute_force(spark, make_parents):
    rng = random.Random(0)
    parents = make_parents(rng)
    scores = [
        (
            node,
            year,
            Decimal(rng.randrange(-500, 9000)) / 100,
            rng.choice(["High", "Low"]),
        )
        for node in [*parents, "unlisted"]
        for year in rng.sample([2023, 2024, 2025], 2)
    ]
    countries_df = make_df(
        spark, "country_code string, parent_code string", parents.items()
    )
    result_df = roll_up_descendant_scores(
        make_df(spark, SCORES_SCHEMA, scores), build_ancestry(countries_df)
    )
    assert_same_rows(
        result_df, arrow_table(RESULT_SCHEMA, brute_force_rollup(parents, scores))
    )
