"""Validate models against dense reference solutions or on held-out data."""

import hashlib
import itertools
import random
from dataclasses import replace
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, INCOME_GROUPS
from panelscore.models import clusters, correlation, factors, forecast, income, levels
from panelscore.models.bootstrap import bootstrap_intervals
from panelscore.operators.composite import PILLAR_SCORE_COLUMNS
from panelscore.operators.scoring import ScoredPanel
from panelscore.plans import methods, modelling
from panelscore.plans.common import score_observations
from panelscore.plans.scoring_sql import CELL_SCORES_SQL, FINAL_SCORES_SQL
from panelscore.sources.inputs import Inputs
from panelscore.sources.tables import accuracy_report_table
from panelscore.sources.warehouse import Warehouse
from tests.support import (
    PILLAR_SCORES_SCHEMA,
    assert_same_rows,
    to_multiset,
    make_df,
    run_sql,
    sample_folder,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return sample_folder("sf0.01") if request.param == "sample" else awkward_folder


def load_cell_scores(folder):
    return run_sql(folder, CELL_SCORES_SQL).to_pandas().astype({"cell_score": float})


def rmse(predicted, actual):
    return np.sqrt(
        np.nanmean(np.square(predicted.astype(float) - actual.astype(float)))
    )


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def test_adjusted_scores_match_ridge_solution(spark, folder):
    result = modelling.coverage_adjusted_scores(spark, folder).toPandas()
    for year, cells in load_cell_scores(folder).groupby("year"):
        countries, indicators = map(
            pd.get_dummies, (cells.country_code, cells.indicator_code)
        )
        design = np.hstack([countries, indicators]).astype(float)
        mean = cells.cell_score.mean()
        penalized = design.T @ design + np.eye(design.shape[1])
        effects = np.linalg.solve(penalized, design.T @ (cells.cell_score - mean))
        actual = result[result.year == year].sort_values("country_code")
        raw_scores = cells.groupby("country_code").cell_score
        assert list(actual.country_code) == list(countries)
        assert list(actual.cell_count) == list(raw_scores.size())
        np.testing.assert_allclose(actual.plain_mean, raw_scores.mean(), atol=1e-8)
        np.testing.assert_allclose(
            actual.adjusted_score, mean + effects[: len(actual)], atol=1e-8
        )


def test_principal_weights_match_dense_svd(spark, folder):
    result = (
        modelling.principal_weights(spark, folder)
        .toPandas()
        .sort_values("indicator_code")
    )
    for category, cells in (
        load_cell_scores(folder).query("2020 <= year <= 2025").groupby("esg_category")
    ):
        wide = cells.set_index(
            ["country_code", "year", "indicator_code"]
        ).cell_score.unstack()
        _, singular, components = np.linalg.svd(
            (wide - wide.mean()).fillna(0), full_matrices=False
        )
        actual = result[result.esg_category == category]
        assert list(actual.indicator_code) == list(wide)
        loadings = components[0] * np.sign(components[0].sum())
        np.testing.assert_allclose(actual.loading, loadings, atol=1e-8)
        np.testing.assert_allclose(actual.weight, loadings**2, atol=1e-8)
        np.testing.assert_allclose(
            actual.explained_share, singular[0] ** 2 / (singular**2).sum()
        )


def test_zero_variance_pillar_has_null_weights(spark):
    panel = make_df(
        spark, "observations", [("", area, "", "G1", 2025, 7.0) for area in "ABC"]
    )
    scored = ScoredPanel.fit(
        panel, make_df(spark, "series_meta", [("G1", "Governance")])
    )
    assert to_multiset(correlation.component_weights(scored)) == {
        ("G", "G1", None, None, None): 1
    }


def test_transitive_closure_follows_long_chains():
    chain = random.Random(0).sample(range(40), 40)
    adjacency = np.zeros((43, 43), dtype=bool)
    for a, b in [*zip(chain, chain[1:]), (41, 42)]:
        adjacency[a, b] = adjacency[b, a] = True
    assert list(correlation.transitive_closure(adjacency).argmax(axis=1)) == [
        0
    ] * 40 + [40, 41, 41]


def assert_converged(assignments):
    """Assert that clustering converged and return the within-cluster sum of squares.

    Each point must be assigned to its nearest centroid, and each centroid must be close to
    its cluster's mean.
    """
    points = assignments[PILLAR_SCORE_COLUMNS].astype(float)
    centroids = assignments[clusters.CENTRE_COLUMNS].to_numpy()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - np.unique(centroids, axis=0), axis=2
    )
    assigned_distances = np.linalg.norm(points - centroids, axis=1)
    np.testing.assert_allclose(assigned_distances, distances.min(axis=1), atol=1e-9)
    means = points.groupby(assignments.cluster_id).transform("mean")
    np.testing.assert_allclose(means, centroids, atol=0.1)
    return np.square(assigned_distances).sum()


def test_clusters_outperform_composite_score_quintiles(spark):
    folder = sample_folder("sf0.01")
    result = modelling.country_clusters(spark, folder).toPandas()
    scores = run_sql(folder, FINAL_SCORES_SQL).to_pandas().query("year == 2025")
    scores = scores.dropna(subset=PILLAR_SCORE_COLUMNS).sort_values(
        ["esg_score", "country_code"]
    )
    quintiles = np.array_split(scores[PILLAR_SCORE_COLUMNS].to_numpy(float), 5)
    assert sorted(result.country_code) == sorted(scores.country_code)
    assert set(result.cluster_id) == {1, 2, 3, 4, 5}
    assert assert_converged(result) < 0.9 * sum(
        np.square(q - q.mean(axis=0)).sum() for q in quintiles
    )


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_no_empty_clusters_given_enough_distinct_points(spark, distinct):
    scores = [Decimal(0)] * 200 + [
        Decimal(900),
        *[Decimal(n) / 100 for n in range(1, 5)],
    ]
    rows = [(f"C{n}", x, x, x) for n, x in enumerate(scores[: 199 + distinct])]
    result = clusters.cluster_countries(
        make_df(spark, PILLAR_SCORES_SCHEMA, rows), starts=1
    ).toPandas()
    assert set(result.cluster_id) == set(range(1, min(distinct, 5) + 1))
    assert_converged(result)


def test_imputation_outperforms_indicator_mean_baseline(spark, tmp_path):
    folder = sample_folder("sf0.1")
    result = (
        modelling.score_imputation(spark, folder, str(tmp_path)).toArrow().to_pandas()
    )
    cells = load_cell_scores(folder).query("year == 2025")
    train = cells[
        ~(cells.country_code + cells.indicator_code).map(md5).str.startswith("0")
    ]
    pairs = {(c, i) for c in set(train.country_code) for i in set(train.indicator_code)}
    missing_pairs = pairs - set(zip(train.country_code, train.indicator_code))
    assert to_multiset(zip(result.country_code, result.indicator_code)) == to_multiset(
        missing_pairs
    )
    assert np.isfinite(result.predicted_score).all()
    held_out_scores = result.merge(cells, "left").cell_score
    np.testing.assert_allclose(result.actual_score.astype(float), held_out_scores)

    means = result.indicator_code.map(train.groupby("indicator_code").cell_score.mean())
    errors = rmse(result.predicted_score, result.actual_score), rmse(
        means, result.actual_score
    )
    assert errors[0] < 0.75 * errors[1]
    report = (
        Warehouse(spark, str(tmp_path))
        .read(accuracy_report_table("imputation"))
        .first()
    )
    assert (report.model, report.baseline) == pytest.approx(errors)


def test_forecast_outperforms_last_value_baseline(spark):
    folder = sample_folder("sf0.01")
    result = modelling.score_forecast(spark, folder)
    expected_sql = f"""
        SELECT country_code, indicator_code, max(cell_score) FILTER (year = 2024) AS last_score,
               max(cell_score) FILTER (year = 2025) AS actual_score
        FROM ({CELL_SCORES_SQL}) GROUP BY ALL HAVING last_score IS NOT NULL"""
    assert_same_rows(result.drop("predicted_score"), run_sql(folder, expected_sql))
    result = result.toPandas()
    assert np.isfinite(result.predicted_score).all()
    baseline = rmse(result.last_score, result.actual_score)
    assert rmse(result.predicted_score, result.actual_score) < 0.95 * baseline


def test_income_prediction_outperforms_majority_class_baseline(spark):
    folder = sample_folder("sf0.01")
    result = modelling.income_group_prediction(spark, folder)
    expected_sql = f"""
        SELECT country_code, md5(country_code) < '4' AS held_out,
               if(income_group IN {INCOME_GROUPS}, income_group, NULL) AS actual_group
        FROM countries
        SEMI JOIN (FROM ({FINAL_SCORES_SQL}) WHERE year BETWEEN 2020 AND 2025) USING (country_code)
        WHERE area_kind IS DISTINCT FROM 'aggregate'"""
    assert_same_rows(result.drop("predicted_group"), run_sql(folder, expected_sql))
    result = result.toPandas()
    assert result.predicted_group.isin(INCOME_GROUPS).all()
    test_set = result[result.held_out].dropna()
    majority_class = result[~result.held_out].actual_group.mode()[0]
    accuracy = (test_set.predicted_group == test_set.actual_group).mean()
    assert accuracy > (test_set.actual_group == majority_class).mean() + 0.15


@pytest.mark.parametrize("label", [None, "high"])
def test_income_prediction_with_fewer_than_two_classes(spark, awkward_folder, label):
    countries = Inputs(spark, awkward_folder).read("countries")
    countries = countries.withColumn("income_group", F.lit(label).cast("string"))
    scored = score_observations(spark, awkward_folder, DEFAULT)
    result = income.predict_income(scored, countries, F.lit(False))
    assert set(to_multiset(result.select("predicted_group"))) == {(label,)}


def test_held_out_data_does_not_leak_into_predictions(spark, awkward_folder):
    scored = score_observations(spark, awkward_folder, DEFAULT)

    def assert_no_leakage(predict, is_held_out):
        perturbed = F.when(is_held_out, F.col("value") / 2).otherwise(F.col("value"))
        result = predict(
            replace(scored, panel=scored.panel.withColumn("value", perturbed))
        )
        assert_same_rows(
            predict(scored).drop("actual_score"), result.drop("actual_score").toArrow()
        )

    is_masked = F.xxhash64("country_code", "indicator_code") % 4 == 0
    assert_no_leakage(
        lambda panel: factors.impute_report_year(panel, is_masked), is_masked
    )
    assert_no_leakage(forecast.forecast_report_year, F.col("year") > 2024)

    countries = Inputs(spark, awkward_folder).read("countries")
    held_out = F.crc32("country_code") % 3 == 0
    masked_countries = countries.withColumn(
        "income_group", F.when(~held_out, F.col("income_group"))
    )
    predictions = [
        income.predict_income(scored, c, held_out)
        for c in (countries, masked_countries)
    ]
    assert to_multiset(predictions[0].drop("actual_group")) == to_multiset(
        predictions[1].drop("actual_group")
    )


def test_anomaly_detection_flags_inconsistent_but_not_uniformly_high_profiles(spark):
    rng = random.Random(0)
    codes = [f"S{n}" for n in range(12)]
    area_means = {f"C{n}": rng.uniform(10, 90) for n in range(400)} | {
        "best": 99,
        "mixed": 85,
    }
    values = {
        (area, code): rng.gauss(mean, 4)
        for area, mean in area_means.items()
        for code in codes
    }
    values["mixed", "S3"] = values["mixed", "S7"] = 20
    values["mixed", "S5"] = 10
    rows = [("", area, "", code, 2025, value) for (area, code), value in values.items()]
    panel = make_df(spark, "observations", [*rows, ("", "alone", "", "S0", 2001, 50)])
    scored = ScoredPanel.fit(
        panel, make_df(spark, "series_meta", [(c, "Social") for c in codes])
    )
    result = factors.score_profile_anomalies(scored).collect()
    assert len(result) == len(area_means) + 1
    (flagged,) = [row for row in result if row.is_unusual]
    assert (flagged.country_code, flagged.oddest_indicator) == ("mixed", "S5")
    assert flagged.expected_score > flagged.reported_score + 30


def test_detects_anomalies_injected_into_sample_data(spark):
    folder = sample_folder("sf0.01")
    rng = np.random.default_rng(0)
    scored = score_observations(spark, folder, DEFAULT)
    cells = load_cell_scores(folder)
    # Inject synthetic anomalies by inverting half of the scores in each selected profile.
    injected = []
    for _, profile in cells.sort_values("indicator_code").groupby(
        ["country_code", "year"]
    ):
        half = profile.iloc[::2]
        large_shift_count = (abs(100 - 2 * half.cell_score) >= 40).sum()
        if large_shift_count >= max(3, len(half) / 4) and rng.random() < 0.06:
            injected.append(half[["country_code", "year", "indicator_code"]])
    inversions = spark.createDataFrame(pd.concat(injected)).join(
        scored.scale, "indicator_code"
    )
    inversions = inversions.selectExpr(*injected[0], "min_value + max_value as mirror")
    panel = scored.panel.join(inversions, list(injected[0]), "left")
    panel = panel.withColumn("value", F.expr("coalesce(mirror - value, value)"))

    result = factors.score_profile_anomalies(replace(scored, panel=panel)).toPandas()
    keys = (
        pd.concat(injected)[["country_code", "year"]]
        .drop_duplicates()
        .assign(planted=True)
    )
    result = result.merge(keys, "left")
    assert len(keys) >= 25
    assert result[result.planted.notna()].is_unusual.mean() >= 0.8
    assert result[result.planted.isna()].is_unusual.mean() <= 0.01


def test_models_support_more_than_1000_indicators(spark):
    values = np.random.default_rng(0).integers(0, 101, (32, 1100))
    values[:2] = [[0], [100]]
    codes = [f"S{n:04}" for n in range(values.shape[1])]
    rows = [
        ("", f"C{a:02}", "", codes[i], 2025, float(v))
        for (a, i), v in np.ndenumerate(values)
    ]
    metadata = make_df(spark, "series_meta", [(code, "Social") for code in codes])
    scored = ScoredPanel.fit(make_df(spark, "observations", rows), metadata)
    pairs = correlation.pairwise_correlations(scored).toArrow().to_pandas()
    actual = pairs.sort_values(["indicator_a", "indicator_b"]).correlation
    np.testing.assert_allclose(
        actual, np.corrcoef(values.T)[np.triu_indices(1100, 1)], atol=1e-9
    )
    adjusted = levels.adjusted_levels(scored).toPandas()
    np.testing.assert_allclose(adjusted.adjusted_score, adjusted.plain_mean, atol=0.05)


def test_imputation_uses_history_of_stale_series(spark):
    cells = [("A", "S1", 2025, 0), ("B", "S1", 2025, 100)]
    cells += [("C", "S1", 2005, 90), ("C", "S2", 2025, 1)]
    metadata = make_df(spark, "series_meta", [("S1", "Social"), ("S2", "Social")])
    panel = make_df(
        spark, "observations", [("", area, "", *rest) for area, *rest in cells]
    )
    scored = ScoredPanel.fit(panel, metadata)
    estimates = factors.impute_report_year(scored, F.lit(False)).where(
        "country_code = 'C'"
    )
    assert estimates.first().predicted_score > 70


def test_bootstrap_matches_exhaustive_resampling(spark):
    values = {
        "A": (100, 100, 0),
        "B": (0, 60, 100),
        "C": (50, 0, 61),
        "D": (20, None, None),
    }
    rows = [
        ("", a, "", f"S{i}", 2025, v) for a in values for i, v in enumerate(values[a])
    ]
    panel = make_df(spark, "observations", [*rows, ("", "E", "", "unknown", 2025, 1.0)])
    metadata = make_df(spark, "series_meta", [(f"S{i}", "Social") for i in range(3)])
    result = bootstrap_intervals(
        ScoredPanel.fit(panel, metadata), trials=4000
    ).collect()

    table = pd.DataFrame(values | {"E": None}, dtype=float)
    resamples = itertools.product(range(3), repeat=3)
    scores = pd.DataFrame(
        [table.iloc[list(sample)].mean().fillna(0) / 3 for sample in resamples]
    )
    ranks = scores.rank(axis=1, ascending=False, method="first")
    tiers = ranks.map(lambda rank: {1: "High", 5: "Low"}.get(rank, "Medium"))
    assert len(result) == 5
    for area, score, tier, *intervals, probability in result:
        exact = np.quantile(
            [scores[area], ranks[area]], [0.05, 0.95], 1, method="inverted_cdf"
        ).T
        assert float(score) == pytest.approx(
            table.mean().fillna(0)[area] / 3, abs=0.005
        )
        assert list(map(float, intervals)) == pytest.approx(np.ravel(exact), abs=0.005)
        assert probability == pytest.approx((tiers[area] == tier).mean(), abs=0.03)


def test_tier_confidence_matches_published_scores_and_is_deterministic(spark, folder):
    result = methods.tier_confidence(spark, folder)
    columns = ["country_code", "esg_score", "esg_tier"]
    expected = run_sql(folder, f"FROM ({FINAL_SCORES_SQL}) WHERE year = 2025")
    assert_same_rows(result.select(columns), expected.select(columns))
    assert to_multiset(result) == to_multiset(methods.tier_confidence(spark, folder))
