"""Validate nearest-neighbour search against brute-force pairwise distances."""

from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from panelscore.models.analogues import nearest_vectors
from panelscore.operators.neighbours import nearest_by_pillars
from panelscore.plans.modelling import approx_profile_analogues
from panelscore.plans.scoring_sql import CELL_SCORES_SQL
from tests.support import (
    PILLAR_SCORES_SCHEMA,
    arrow_table,
    assert_same_rows,
    make_df,
    recorded_stages,
    run_sql,
    sample_folder,
)


@pytest.mark.parametrize("size", [0, 1, 4, 900])
def test_nearest_by_pillars_is_exact(spark, as_if_large, size):
    rng = np.random.default_rng(0)
    point_clouds = [
        np.full((300, 3), 5000),
        rng.integers(4998, 5003, (200, 3)),
        rng.normal(3000, 900, (380, 3)).astype(int),
        rng.choice([-99999, 0, 99999], (20, 3)),
    ]
    points = rng.permutation(np.concatenate(point_clouds))[:size]
    codes = [f"C{n:03d}" for n in range(size)]
    expected = []
    for code, point in zip(codes, points):
        sq_dists = np.square(points - point).sum(axis=1)
        nearest = sorted(pair for pair in zip(sq_dists, codes) if pair[1] != code)[:5]
        expected += [
            (code, n + 1, peer, sq_dist**0.5 / 100)
            for n, (sq_dist, peer) in enumerate(nearest)
        ]

    rows = [
        (code, *[Decimal(int(x)) / 100 for x in point])
        for code, point in zip(codes, points)
    ]
    result = nearest_by_pillars(
        make_df(spark, PILLAR_SCORES_SCHEMA, [*rows, ("partial", Decimal(50))])
    )
    schema = "country_code string, position int, peer_code string, distance double"
    assert_same_rows(result, arrow_table(schema, expected))


def compute_recall(matches, keys, vectors):
    """Validate each query's neighbour list and distances, and return recall@5."""
    neighbours = defaultdict(list)
    for row in sorted(matches.collect()):
        neighbours[row.country_code, row.year].append(row)
    index_by_key = {key: n for n, key in enumerate(keys)}
    countries = np.array(keys)[:, 0]
    hits = []
    assert set(neighbours) <= set(keys)
    for key, vector in zip(keys, vectors):
        distances = np.linalg.norm(vectors - vector, axis=1)
        exact_distances = np.sort(distances[countries != key[0]])[:5]
        indices = [
            index_by_key[row.match_code, row.match_year] for row in neighbours[key]
        ]
        assert [row.position for row in neighbours[key]] == list(
            range(1, len(exact_distances) + 1)
        )
        assert len(set(indices)) == len(indices) and key[0] not in countries[indices]
        reported = [row.distance for row in neighbours[key]]
        assert reported == sorted(reported) == pytest.approx(distances[indices])
        hits += [distance <= exact_distances[-1] + 1e-9 for distance in reported]
    return np.mean(hits)


def test_analogue_recall_on_sample_data(spark):
    folder = sample_folder("sf0.01")
    cells = run_sql(folder, CELL_SCORES_SQL).to_pandas().astype({"cell_score": float})
    wide = cells.set_index(
        ["country_code", "year", "indicator_code"]
    ).cell_score.unstack()
    wide = wide.dropna(thresh=60).fillna(50)
    assert (
        compute_recall(
            approx_profile_analogues(spark, folder), list(wide.index), wide.values
        )
        > 0.9
    )


@pytest.mark.parametrize("countries", [2, 300])
def test_analogue_recall_with_duplicate_vectors_and_outliers(spark, countries):
    rng = np.random.default_rng(0)
    profiles = {
        ("FAR", year): rng.integers(90_000, 91_000, 8) for year in range(1900, 2000)
    }
    for n in range(countries):
        profiles[f"C{n}", 2024] = np.full(8, 5000)
        profiles[f"C{n}", 2025] = rng.integers(0, 10_000, 8)
    rows = [(*key, vector.tolist()) for key, vector in profiles.items()]
    vectors = make_df(spark, "country_code string, year int, vector array<int>", rows)
    matches = nearest_vectors(vectors, width=3, list_rows=16, shard_rows=25)
    assert (
        compute_recall(matches, list(profiles), np.array(list(profiles.values())) / 100)
        > 0.75
    )


@pytest.mark.parametrize("dimensions, levels", [(24, 10_000), (2, 10_000), (6, 3)])
def test_analogues_are_exact_with_minimal_initial_search_width(
    spark, dimensions, levels
):
    points = np.random.default_rng(0).integers(0, levels, (600, dimensions))
    keys = [(f"C{n // 4:03d}", 2020 + n % 4) for n in range(len(points))]
    rows = [(*key, point.tolist()) for key, point in zip(keys, points)]
    vectors = make_df(spark, "country_code string, year int, vector array<int>", rows)
    expected = []
    for key, point in zip(keys, points):
        ranked = sorted(zip(np.square(points - point).sum(axis=1).tolist(), keys))
        candidates = [match for _, match in ranked if match[0] != key[0]]
        expected += [
            (*key, position, *match) for position, match in enumerate(candidates[:5], 1)
        ]
    matches = nearest_vectors(vectors, width=1, list_rows=8, shard_rows=200)
    assert sorted(map(tuple, matches.drop("distance").collect())) == expected


def test_recall_target_generalizes_beyond_sample_and_reduces_shuffle(spark):
    std_devs = 3000 / np.arange(1, 25) ** 0.7
    points = (np.random.default_rng(0).normal(size=(5000, 24)) * std_devs).astype(int)
    keys = [(f"C{n // 4:04d}", 2020 + n % 4) for n in range(len(points))]
    rows = [(*key, point.tolist()) for key, point in zip(keys, points)]
    vectors = make_df(spark, "country_code string, year int, vector array<int>", rows)
    actual_recall, shuffle_records = {}, {}
    for target in (1, 0.95):
        with recorded_stages(spark) as stages:
            matches = nearest_vectors(
                vectors, width=2, list_rows=8, recall=target, trial_rows=300
            )
            actual_recall[target] = compute_recall(matches, keys, points / 100)
        shuffle_records[target] = sum(stage.shuffleWriteRecords() for stage in stages)
    assert actual_recall[1] == 1 and 0.93 < actual_recall[0.95] < 1
    assert shuffle_records[0.95] < 0.85 * shuffle_records[1]


@pytest.mark.parametrize("countries", [0, 1, 3, 40])
def test_recall_target_with_small_sets_of_identical_profiles(spark, countries):
    rows = [(f"C{n}", 2025, [5000, 5000]) for n in range(countries)]
    vectors = make_df(spark, "country_code string, year int, vector array<int>", rows)
    assert nearest_vectors(vectors, recall=0.9).count() == countries * min(
        5, countries - 1
    )
