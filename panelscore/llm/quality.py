"""A text quality classifier trained with positive-unlabelled (PU) learning on trusted and web text.

Web text includes high-quality documents, so it can't serve as the negative class. Instead, the
class prior (its fraction of positives) is estimated, and the loss due to those positives is
subtracted from the loss of labelling all web text negative. The result is an unbiased estimate of
the negative-class risk, which is constrained to be non-negative (Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator", 2017). The model is additive over language-independent,
document-level statistics.

The unlabelled loss, gradient and Hessian are aggregated over all rows in Spark. The weights are
optimized on this quadratic approximation, which is recomputed until it is accurate at the
resulting weights.
"""

import logging
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.llm.arrays import (
    list_array,
    is_run_start,
    segment_ids,
    segment_sums,
    run_offsets,
)
from panelscore.llm.shingles import shingle_sets, sort_segments
from panelscore.llm.texts import (
    code_points,
    decode_texts,
    hash_words,
    map_characters,
    text_udf,
)
from panelscore.session import run_concurrently

log = logging.getLogger(__name__)

_CHARACTER_KINDS = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_break",
    "punctuation",
    "symbol",
)
STATISTICS = (
    "log_words",
    "log_word_bytes",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "distinct_trigram_share",
    *(f"{kind}_share" for kind in _CHARACTER_KINDS),
)

# Knots of each statistic's piecewise-linear effect, in standard deviations from the web mean.
_KNOTS = np.array([0.0, 1.0])
_MAX_Z_SCORE = 4.0
_STEPS = 300
_STEP_SIZE = 0.05
_WEIGHT_DECAY = 2e-3
_MAX_PASSES, _TOLERANCE = 50, 1e-4
_SCORE_BINS = 1000
# Round averages so that the summation order across tasks doesn't affect the optimization.
_DECIMALS = 8

# A loss and its gradient.
_Risk = tuple[float, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A logistic model over text statistics, with its assumed positive class prior."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    prior: float = 0.5

    def terms(self, statistics: np.ndarray) -> np.ndarray:
        """Build the design matrix: an intercept and hinge features on both sides of the mean."""
        z_scores = np.clip(
            (statistics - self.mean) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE
        )
        hinges = [
            np.maximum(sign * z_scores - knot, 0) for sign in (1, -1) for knot in _KNOTS
        ]
        return np.hstack([np.ones((len(z_scores), 1)), *hinges])

    def score(self, statistics: Column | str) -> Column:
        """Return the probability that a text is high quality, given its :func:`text_statistics`.

        A text without words scores 0. An untrained model scores all other texts 0.5.
        """

        def predict_proba(batch: pa.Array) -> pa.Array:
            values = _to_feature_matrix(batch)
            logits = (
                0.0
                if self.weights is None
                else (self.terms(values) * self.weights).sum(1)
            )
            return pa.array(
                _sigmoid(logits) * (values[:, STATISTICS.index("log_words")] > 0)
            )

        return F.arrow_udf(predict_proba, "double")(statistics)


def text_statistics(text: Column | str) -> Column:
    """Compute the ``STATISTICS`` of a full text as an array. All are 0 for null or empty text."""
    return text_udf(_compute_statistics, "array<float>")(text)


def fit_quality_model(
    trusted: DataFrame,
    unlabelled: DataFrame,
    sample_rows: int = 20_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a model on the ``statistics`` column of trusted (positive) and unlabelled web texts.

    Training uses all unlabelled rows and at most ``sample_rows`` distinct trusted rows, sampled by
    hash and weighted by duplicate count. If omitted, the class ``prior`` of the web text is
    estimated from all rows. Both inputs are scanned repeatedly, so they should be materialized.
    """
    web_df = unlabelled.select("statistics").filter(F.col("statistics").isNotNull())
    positives, pos_weights, pos_folds = _priority_sample(trusted, sample_rows)
    web_count, mean, std = _moments(web_df)
    if not len(positives) or not web_count:
        return QualityModel(np.zeros(len(STATISTICS)), np.ones(len(STATISTICS)))
    model = QualityModel(mean, std + 1e-3)
    positives = model.terms(positives)
    model = replace(model, weights=np.zeros(positives.shape[1]))

    def fit_ranker(fold: int) -> QualityModel:
        """Fit a trusted-vs-web classifier, holding out the fold that it will score."""
        features = positives[pos_folds != fold]
        sample_weights = pos_weights[pos_folds != fold]

        def compute_gradient(web_loss: _Risk, weights: np.ndarray) -> np.ndarray:
            return _logistic_risk(features, sample_weights, weights, 1)[1] + web_loss[1]

        return _fit(
            model, compute_gradient, web_df.filter(_fold_id() != fold), web_count
        )

    if prior is None:
        rankers = run_concurrently(
            web_df.sparkSession, partial(fit_ranker, 0), partial(fit_ranker, 1)
        )
        fold0_score, fold1_score = (ranker.score("statistics") for ranker in rankers)
        holdout_score = F.when(_fold_id() == 0, fold0_score).otherwise(fold1_score)
        prior = estimate_prior(
            _histogram(trusted, holdout_score), _histogram(web_df, holdout_score)
        )

    def compute_nnpu_gradient(web_loss: _Risk, weights: np.ndarray) -> np.ndarray:
        web_risk, web_grad = web_loss
        correction_risk, correction_grad = _logistic_risk(
            positives, prior * pos_weights, weights, -1
        )
        if web_risk < correction_risk:
            # A negative-class risk below zero can only come from overfitting, so reverse its gradient.
            return correction_grad - web_grad
        return (
            _logistic_risk(positives, prior * pos_weights, weights, 1)[1]
            + web_grad
            - correction_grad
        )

    return replace(_fit(model, compute_nnpu_gradient, web_df, web_count), prior=prior)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality ``score`` for each ``text``. Null texts and texts without words score 0.

    All rows and columns are preserved, except that an existing ``score`` is overwritten. Identical
    texts get the same score.
    """
    return docs.withColumn("score", model.score(text_statistics("text")))


def estimate_prior(trusted_counts: np.ndarray, web_counts: np.ndarray) -> float:
    """Estimate the web text's class prior from histograms of a score that ranks positives high.

    Above a threshold that only positives pass, the fraction of web rows equals the prior times the
    fraction of trusted rows. The threshold with the lowest upper bound on this ratio is chosen
    (Garg et al., "Mixture proportion estimation and PU learning", 2021). The ratio is then reduced
    by its standard error: underestimating the prior only lowers the scores, while overestimating
    it lets low-quality text through.
    """
    trusted_above = np.cumsum(trusted_counts[::-1])
    web_above = np.cumsum(web_counts[::-1])
    is_valid = (trusted_above > 0) & (web_above > 0)
    trusted_above = trusted_above[is_valid]
    web_above = web_above[is_valid]
    trusted_share = trusted_above / trusted_above[-1]
    web_share = web_above / web_above[-1]
    ratios = web_share / trusted_share
    margin = np.sqrt(2 / trusted_above[-1]) + np.sqrt(2 / web_above[-1])
    best = np.argmin(ratios + margin / trusted_share)
    relative_errors = np.sqrt(
        (1 - trusted_share) / trusted_above + (1 - web_share) / web_above
    )
    return float(ratios[best] / (1 + relative_errors[best]))


def _character_kind(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        kind = "line_break" if character == "\n" else "space"
    elif category[0] in "LM":
        kind = "upper" if character.isupper() else "lower"
    elif category[0] == "N":
        kind = "digit"
    else:
        is_punctuation = character in ".,;:'\"。、，" or category in ("Pd", "Pi", "Pf")
        kind = "punctuation" if is_punctuation else "symbol"
    return _CHARACTER_KINDS.index(kind)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    codepoints, text_offsets = code_points(decode_texts(texts))
    kinds = map_characters(codepoints, _character_kind).astype(np.uint8)
    num_chars = np.maximum(np.diff(text_offsets), 1)

    hashes, lengths, offsets = hash_words(texts)
    counts = np.diff(offsets)
    num_words = np.maximum(counts, 1)
    text_ids = segment_ids(counts)
    word_run_offsets = run_offsets(text_ids, sort_segments(hashes, offsets))
    run_text_ids = text_ids[word_run_offsets[:-1]]
    top_word_counts = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_counts, run_text_ids, np.diff(word_run_offsets))

    columns = {
        "log_words": np.log1p(counts),
        "log_word_bytes": np.log1p(segment_sums(lengths, offsets) / num_words),
        "short_word_share": segment_sums(lengths <= 3, offsets) / num_words,
        "distinct_word_share": np.bincount(run_text_ids, minlength=len(texts))
        / num_words,
        "top_word_share": np.maximum(top_word_counts - 1, 0) / num_words,
        "stutter_share": segment_sums(~is_run_start(text_ids, hashes), offsets)
        / num_words,
        "distinct_trigram_share": (
            np.diff(shingle_sets(hashes, offsets, 3)[1]) / np.maximum(counts - 2, 1)
        ),
    }
    for kind_id, kind in enumerate(_CHARACTER_KINDS):
        columns[f"{kind}_share"] = (
            segment_sums(kinds == kind_id, text_offsets) / num_chars
        )
    matrix = np.column_stack([columns[name] for name in STATISTICS]).astype(np.float32)
    return list_array(matrix.ravel(), len(STATISTICS) * np.arange(len(texts) + 1))


def _to_feature_matrix(statistics: pa.Array) -> np.ndarray:
    return (
        statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(np.float64)
    )


def _fold_id() -> Column:
    return F.pmod(F.hash("statistics"), F.lit(2))


def _priority_sample(
    df: DataFrame, limit: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sample up to ``limit`` distinct statistics vectors, with normalized weights and fold ids.

    Priority sampling (Duffield et al., 2007) ensures that a heavily duplicated text is included
    and weighted by its frequency in the input.
    """
    uniform = (F.pmod(F.xxhash64("statistics"), F.lit(2**52)) + 1) / 2**52
    sample = (
        df.filter(F.col("statistics").isNotNull())
        .groupBy("statistics")
        .agg(F.count("*").alias("copies"))
        .withColumns({"priority": F.col("copies") / uniform, "half": _fold_id()})
        .orderBy(F.desc("priority"))
        .limit(limit + 1)
        .toArrow()
    )
    sample, cutoff = sample[:limit], sum(sample["priority"][limit:].to_pylist())
    sample_weights = np.maximum(sample["copies"].to_numpy(), cutoff)
    statistics = _to_feature_matrix(sample["statistics"].combine_chunks())
    return statistics, sample_weights / sample_weights.sum(), sample["half"].to_numpy()


def _moments(df: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each statistic's mean and standard deviation."""
    columns = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    agg_exprs = [F.array(*map(agg_fn, columns)) for agg_fn in (F.avg, F.stddev_pop)]
    count, *moments = df.agg(F.count("*"), *agg_exprs).first()
    return count, *np.array(moments, float).round(_DECIMALS)


def _histogram(df: DataFrame, score: Column) -> np.ndarray:
    scored = df.filter(F.col("statistics").isNotNull()).select(score.alias("score"))
    counts = dict(
        scored.groupBy(F.floor(F.col("score") * _SCORE_BINS)).count().collect()
    )
    return np.array([counts.get(bin_idx, 0) for bin_idx in range(_SCORE_BINS + 1)])


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _logistic_risk(
    features: np.ndarray, sample_weights: np.ndarray, weights: np.ndarray, label: int
) -> _Risk:
    """Return the weighted logistic loss and gradient with all rows labelled ``label`` (1 or -1)."""
    error_probs = _sigmoid(-label * (features @ weights))
    return (
        -sample_weights @ np.log(np.maximum(1 - error_probs, 1e-15)),
        -label * (sample_weights * error_probs) @ features,
    )


def _web_loss(
    model: QualityModel, web_df: DataFrame, web_count: int
) -> Callable[[np.ndarray], _Risk]:
    """Return a quadratic approximation of the loss with all web rows labelled negative.

    The loss is divided by ``web_count`` and expanded around the model's current weights.
    """
    dim = len(model.weights)
    num_sums = 1 + dim + dim**2

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(num_sums)
        for batch in batches:
            features = model.terms(_to_feature_matrix(batch["statistics"]))
            logits = features @ model.weights
            probs = _sigmoid(logits)
            hessian = (features.T * (probs * (1 - probs))) @ features
            sums += np.hstack(
                [np.logaddexp(0, logits).sum(), probs @ features, hessian.ravel()]
            )
        yield pa.record_batch({"place": np.arange(num_sums), "part": sums})

    partial_sums = web_df.mapInArrow(aggregate_partition, "place long, part double")
    totals = dict(partial_sums.groupBy("place").sum("part").collect())
    means = np.array([totals.get(i, 0) / web_count for i in range(num_sums)]).round(
        _DECIMALS
    )
    risk = means[0]
    grad = means[1 : 1 + dim]
    hessian = means[1 + dim :].reshape(dim, dim)

    def approximate_loss(weights: np.ndarray) -> _Risk:
        grad_delta = hessian @ (delta := weights - model.weights)
        return risk + (grad + grad_delta / 2) @ delta, grad + grad_delta

    return approximate_loss


def _fit(
    model: QualityModel,
    gradient_fn: Callable[[_Risk, np.ndarray], np.ndarray],
    web_df: DataFrame,
    web_count: int,
) -> QualityModel:
    """Optimize until the approximate loss and gradient match a full pass over ``web_df``."""
    web_loss = _web_loss(model, web_df, web_count)
    for _ in range(_MAX_PASSES):
        model = replace(
            model, weights=_minimize_adam(gradient_fn, web_loss, model.weights)
        )
        estimate = np.hstack(web_loss(model.weights))
        web_loss = _web_loss(model, web_df, web_count)
        error = np.abs(np.hstack(web_loss(model.weights)) - estimate).max()
        if error <= _TOLERANCE:
            return model
    log.warning(
        "the quality model has not settled; its loss or gradient is off by %.2g", error
    )
    return model


def _minimize_adam(
    gradient_fn: Callable[[_Risk, np.ndarray], np.ndarray],
    web_loss: Callable[[np.ndarray], _Risk],
    weights: np.ndarray,
) -> np.ndarray:
    """Run Adam with a linearly decaying learning rate and weight decay on all but the intercept."""
    first_moment, second_moment = np.zeros((2, len(weights)))
    for step in range(1, _STEPS + 1):
        grad = gradient_fn(web_loss(weights), weights)
        grad[1:] += _WEIGHT_DECAY * weights[1:]
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        weights = weights - _STEP_SIZE * (1 - step / _STEPS) * direction
    return weights
