"""Predict an area's income group from its scores.

Areas report different indicators, so scores can't be used as features directly. Each indicator is
first regressed on income level. An area's scores are then combined into one income level estimate
per pillar, weighted by each indicator's slope over its residual variance. A logistic regression
predicts the income group from the three estimates.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import INCOME_GROUPS, PILLARS
from panelscore.functions.scores import income_level
from panelscore.operators.joins import broadcast_if_small, join_lookup
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import SERIES_KEY
from panelscore.sources.scratch import checkpointed

_MIN_EXAMPLES = 5
_MIDDLE_LEVEL = (len(INCOME_GROUPS) + 1) / 2


def _is_training_example() -> Column:
    return ~F.col("held_out") & F.col("level").isNotNull()


def _fit_indicator_regressions(train_df: DataFrame) -> DataFrame:
    """Regress score on centred income level per indicator. ``noise`` is residual variance + 1."""
    score = F.col("score")
    centred_level = F.col("level") - _MIDDLE_LEVEL
    slope = F.regr_slope(score, centred_level)
    return (
        train_df.groupBy("indicator_code")
        .agg(
            F.count(score).alias("examples"),
            slope.alias("slope"),
            F.regr_intercept(score, centred_level).alias("intercept"),
            (F.var_pop(score) - slope * F.covar_pop(score, centred_level) + 1).alias(
                "noise"
            ),
        )
        .filter(F.col("examples") >= _MIN_EXAMPLES)
    )


def _level_estimate(pillar: str) -> Column:
    """Aggregate a pillar's scores into a centred income level estimate, shrunk toward zero."""
    weight = F.when(F.col("esg_category") == pillar, F.col("slope") / F.col("noise"))
    weighted_sum = F.sum(weight * (F.col("score") - F.col("intercept")))
    return F.coalesce(weighted_sum / (F.sum(weight * F.col("slope")) + 1), F.lit(0.0))


def _features(scored: ScoredPanel, areas: DataFrame) -> DataFrame:
    """Build a feature vector of per-pillar level estimates for each area with baseline rows."""
    series_means = checkpointed(
        scored.in_years(*scored.config.baseline_years)
        .rows()
        .groupBy(*SERIES_KEY, "esg_category")
        .agg((F.avg("score") / 100).alias("score"))
        .join(broadcast_if_small(areas), "country_code")
    )
    regressions = checkpointed(
        _fit_indicator_regressions(series_means.filter(_is_training_example()))
    )
    return (
        join_lookup(series_means, regressions, ["indicator_code"], "left")
        .groupBy(*areas.columns)
        .agg(array_to_vector(F.array(*map(_level_estimate, PILLARS))).alias("features"))
    )


def predict_income(
    scored: ScoredPanel, countries: DataFrame, held_out: Column
) -> DataFrame:
    """Return ``predicted_group`` for each non-aggregate area in ``countries`` with baseline rows.

    Labels of ``held_out`` areas are never used for fitting. ``baseline_group`` is the majority
    class of the training set.
    """
    level = income_level(F.col("income_group"))
    areas = countries.filter(~F.col("area_kind").eqNullSafe("aggregate")).select(
        "country_code",
        held_out.alias("held_out"),
        F.when(level.isNotNull(), F.col("income_group")).alias("actual_group"),
        level.alias("level"),
    )
    features = checkpointed(_features(scored, areas))
    train_df = features.filter(_is_training_example()).withColumn(
        "label", F.col("level") - 1
    )
    label_counts = (
        train_df.groupBy("actual_group")
        .count()
        .orderBy(F.desc("count"), "actual_group")
    )
    top_labels = [row.actual_group for row in label_counts.take(2)]
    predicted = baseline = F.lit(top_labels[0] if top_labels else None).cast("string")
    if len(top_labels) > 1:
        classifier = LogisticRegression(
            family="multinomial", regParam=0.01, maxIter=30, tol=1e-4
        )
        features = classifier.fit(train_df).transform(features)
        predicted = F.get(F.lit(list(INCOME_GROUPS)), F.col("prediction").cast("int"))
    prediction_cols = [
        predicted.alias("predicted_group"),
        baseline.alias("baseline_group"),
    ]
    return features.select("country_code", "held_out", "actual_group", *prediction_cols)
