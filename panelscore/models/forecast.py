"""One-year-ahead forecasts of indicator scores.

Series are too short to fit individually, so a single regression is pooled over all of them. It
predicts next year's change from the differences between the latest score and its moving averages,
which captures shared drift, per-series trend and mean-reverting noise.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.functions.rounding import as_points, rounded_ratio
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import SERIES_KEY
from panelscore.sources.scratch import checkpointed

_MOVING_AVERAGE_YEARS = (2, 3, 6, 10)

# Clip changes to this many points so that outliers, such as misplaced decimals, don't skew the fit.
_MAX_SCORE_CHANGE = 10.0


def _build_histories(scored: ScoredPanel, years: range) -> DataFrame:
    """Return one row per series, with arrays of its yearly score ``totals`` and ``counts``."""

    def sum_by_year(value_expr: str) -> Column:
        return F.array(
            *[F.expr(f"sum(if(year = {year}, {value_expr}, 0))") for year in years]
        )

    return (
        scored.in_years(years[0], years[-1])
        .counted_rows()
        .groupBy(*SERIES_KEY)
        .agg(sum_by_year("score").alias("totals"), sum_by_year("1").alias("counts"))
    )


def _score_at_offset(years_ahead: int) -> Column:
    """Return the score ``years_ahead`` years after index ``now``, or null if it is missing."""
    index = F.col("now") + years_ahead
    return rounded_ratio(F.col("totals")[index], F.col("counts")[index])


def _clip_change(hundredths: Column) -> Column:
    return F.greatest(
        F.least(hundredths / 100, F.lit(_MAX_SCORE_CHANGE)), F.lit(-_MAX_SCORE_CHANGE)
    )


def _features() -> dict[str, Column]:
    """Build the features: an intercept and each trailing average minus the score at ``now``."""

    def moving_average(years: int) -> Column:
        total, count = (
            F.expr(
                " + ".join(
                    f"zeroifnull(get({name}, now - {lag}))" for lag in range(years)
                )
            )
            for name in ("totals", "counts")
        )
        return F.try_divide(total, count)

    deltas = {
        f"gap_{years}": _clip_change(moving_average(years) - moving_average(1))
        for years in _MOVING_AVERAGE_YEARS
    }
    return {"drift": F.lit(1.0), **deltas}


def _fit_ridge(histories: DataFrame) -> np.ndarray:
    """Fit ridge regression weights from sums of products aggregated in a single pass."""
    features = _features()
    change = _score_at_offset(1) - _score_at_offset(0)
    products = [
        f"coalesce(sum({a} * {b}), 0)" for a in features for b in [*features, "move"]
    ]
    examples = histories.filter(change.isNotNull()).withColumns(
        {**features, "move": _clip_change(change)}
    )
    sums = np.reshape(examples.selectExpr(*products).first(), (len(features), -1))
    return np.linalg.solve(sums[:, :-1] + np.eye(len(features)), sums[:, -1])


def forecast_report_year(scored: ScoredPanel) -> DataFrame:
    """Forecast the report year for every series with a score in the previous year.

    The model is trained on all year-over-year changes before the report year. The report-year
    score is held out and appears only as ``actual_score``.
    """
    report_year = scored.config.report_year
    years = range(min(scored.config.first_year, report_year - 2), report_year + 1)
    histories = checkpointed(_build_histories(scored, years))
    origin_index = years.index(report_year - 1)
    training_indices = F.explode(F.sequence(F.lit(0), F.lit(origin_index - 1)))
    weights = _fit_ridge(histories.withColumn("now", training_indices)).tolist()
    change = sum(
        feature * weight for feature, weight in zip(_features().values(), weights)
    )
    return (
        histories.withColumn("now", F.lit(origin_index))
        .filter(_score_at_offset(0).isNotNull())
        .select(
            *SERIES_KEY,
            as_points(_score_at_offset(0)).alias("last_score"),
            (_score_at_offset(0) / 100 + change).alias("predicted_score"),
            as_points(_score_at_offset(1)).alias("actual_score"),
        )
    )
