"""Tests for the positive-unlabelled (PU) quality classifier, evaluated on held-out texts."""

import zlib

import numpy as np
import pytest

from panelscore.llm import jobs
from panelscore.llm.quality import (
    STATISTICS,
    estimate_prior,
    fit_quality_model,
    score_quality,
    text_statistics,
)
from tests.llm.corpus import make_documents, random_text, read_sample_rows
from tests.support import to_multiset, sample_folder


def junk(seed):
    """Generate synthetic, deliberately low-quality text."""
    text = random_text(seed, 80)
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), text[:12] * 40][
        seed % 3
    ]


def compute_text_statistics(spark, texts):
    return make_documents(spark, enumerate(texts)).select(
        text_statistics("text").alias("statistics")
    )


def test_job_is_accurate_on_held_out_documents(spark):
    labels = {row["doc_id"]: row["quality"] for row in read_sample_rows("labels")}
    rows = jobs.quality_scores(spark, sample_folder("sf0.01")).collect()
    assert len(rows) == len(read_sample_rows("documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out]
    for label in (0, 1):
        predictions = [
            row.predicted for row in held_out_rows if labels.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_text_statistics_match_hand_computed_values(spark):
    values = dict(
        zip(
            STATISTICS,
            compute_text_statistics(spark, ["Go go go go\n#1234."]).first().statistics,
        )
    )
    assert values["log_words"] == pytest.approx(np.log(6))
    assert values["stutter_share"] == values["top_word_share"] == pytest.approx(3 / 5)
    assert values["distinct_trigram_share"] == pytest.approx(2 / 3)
    assert values["digit_share"] == pytest.approx(4 / 18)
    assert values["symbol_share"] == values["upper_share"] == pytest.approx(1 / 18)


def test_prior_is_density_ratio_in_positive_only_score_bins():
    positive_counts = np.array([0, 2000, 8000])
    unlabelled_counts = np.array([70_000, 6000, 24_000])
    assert estimate_prior(positive_counts, unlabelled_counts) == pytest.approx(
        0.3, abs=0.01
    )


def test_learns_without_negative_labels_from_mostly_low_quality_data(spark):
    positives = [random_text(seed, 60 + seed % 40) for seed in range(400)]
    unlabelled = [random_text(seed, 60 + seed % 40) for seed in range(1000, 1400)]
    unlabelled += [*map(junk, range(600)), None, ""]
    model = fit_quality_model(
        compute_text_statistics(spark, positives),
        compute_text_statistics(spark, unlabelled),
        sample_rows=800,
    )
    assert model.prior == pytest.approx(0.4, abs=0.06)

    high_quality = [random_text(seed, 70) for seed in range(5000, 5020)]
    low_quality = [*map(junk, range(6000, 6020))]
    low_quality.append(random_text(1, 100) + " $$$ BUY" * 100_000)
    rows = [
        (None, text)
        for text in high_quality + high_quality + low_quality + [None, "", " \n"]
    ]
    scored_rows = score_quality(
        make_documents(spark, rows, "score", "statistics"), model
    ).collect()
    scores = {row.text: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        row.score == scores[row.text] for row in scored_rows
    )
    assert (
        min(scores[text] for text in high_quality)
        > 0.5
        > max(scores[text] for text in low_quality)
    )
    assert scores[None] == scores[""] == scores[" \n"] == 0


def test_heavy_duplication_does_not_bias_sample(spark):
    positives = [random_text(seed, 70) for seed in range(200)] + [
        random_text(0, 70)
    ] * 200
    unlabelled = [random_text(seed, 70) for seed in range(1000)] + [
        random_text(0, 70)
    ] * 1000
    unlabelled += map(junk, range(500))
    model = fit_quality_model(
        compute_text_statistics(spark, positives),
        compute_text_statistics(spark, unlabelled),
        sample_rows=300,
    )
    held_out_texts = [
        *map(junk, range(6000, 6030)),
        *(random_text(seed, 70) for seed in range(6030, 6060)),
    ]
    scored_rows = score_quality(
        make_documents(spark, enumerate(held_out_texts)), model
    ).collect()
    assert all((row.score >= 0.3) == (row.doc_id >= 30) for row in scored_rows)


def test_fit_uses_all_unlabelled_rows(spark):
    positive_df = compute_text_statistics(
        spark, [random_text(seed, 60 + seed) for seed in range(40)]
    )
    texts = [random_text(seed, 60 + seed % 40) for seed in range(100, 300)]
    unlabelled_df = compute_text_statistics(
        spark, texts + [*map(junk, range(100))] + [junk(0)] * 50
    ).checkpoint()
    small_sample_model, large_sample_model = (
        fit_quality_model(positive_df, unlabelled_df, size, prior=0.5)
        for size in (40, 1000)
    )
    features = np.array([row.statistics for row in unlabelled_df.collect()])
    assert small_sample_model.mean == pytest.approx(features.mean(axis=0), abs=1e-6)
    assert small_sample_model.spread == pytest.approx(
        features.std(axis=0) + 1e-3, abs=1e-6
    )
    assert small_sample_model.weights == pytest.approx(large_sample_model.weights)


def reference_risks(positives, unlabelled, prior, weights):
    """Return the positive risk and an unbiased estimate of the negative risk for each weight column."""
    positive_loss, negative_loss = (
        np.logaddexp(0, sign * positives @ weights).mean(axis=0) for sign in (-1, 1)
    )
    return (
        prior * positive_loss,
        np.logaddexp(0, unlabelled @ weights).mean(axis=0) - prior * negative_loss,
    )


def minimize_numerically(objective, num_weights):
    """Return the best weights found by finite-difference gradient descent."""
    iterates = [np.zeros((num_weights, 1))]
    perturbations = 1e-6 * np.eye(num_weights)
    for step in range(2000):
        gradient = (
            objective(iterates[-1] + perturbations) - objective(iterates[-1])
        ) / 1e-6
        iterates.append(iterates[-1] - gradient[:, None] / (1 + step / 200))
    return min(iterates, key=objective)


@pytest.mark.parametrize("prior", [0.5, 0.7])
def test_fit_matches_numerical_minimum_of_non_negative_risk(spark, prior):
    texts = [random_text(seed, 60 + seed % 40) for seed in range(90)] + [
        *map(junk, range(60))
    ]
    feature_dfs = [
        compute_text_statistics(spark, subset).checkpoint()
        for subset in (texts[:30], texts[30:])
    ]
    model = fit_quality_model(*feature_dfs, prior=prior)
    positives, unlabelled = (
        model.terms(np.array([row[0] for row in df.collect()])) for df in feature_dfs
    )

    def objective(weights, floor=0.0):
        positive_risk, negative_risk = reference_risks(
            positives, unlabelled, prior, weights
        )
        return (
            positive_risk
            + np.maximum(negative_risk, floor)
            + 1e-3 * (weights[1:] ** 2).sum(axis=0)
        )

    reference_weights = minimize_numerically(objective, len(model.weights))
    uncorrected_weights = minimize_numerically(
        lambda weights: objective(weights, -np.inf), len(model.weights)
    )
    assert objective(model.weights) == pytest.approx(
        objective(reference_weights)[0], abs=0.005
    )
    assert reference_risks(positives, unlabelled, prior, model.weights)[1] > -0.001
    assert reference_risks(positives, unlabelled, prior, uncorrected_weights)[1] < -0.05


def test_handles_empty_inputs(spark):
    model = fit_quality_model(
        compute_text_statistics(spark, []),
        compute_text_statistics(spark, ["some words"]),
    )
    scored_df = score_quality(
        make_documents(spark, [(1, "some words"), (2, None)]), model
    )
    assert to_multiset(scored_df.select("doc_id", "score")) == to_multiset(
        [(1, 0.5), (2, 0.0)]
    )
    assert score_quality(make_documents(spark, []), model).isEmpty()
