"""Metrics that compare a model with a naive baseline on held-out data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _compare_to_baseline(
    df: DataFrame, metric: str, model: Column, baseline: Column
) -> DataFrame:
    return df.agg(
        F.lit(metric).alias("metric"),
        F.count("*").alias("row_count"),
        model.alias("model"),
        baseline.alias("baseline"),
    )


def score_rmse(predictions: DataFrame, baseline_col: str) -> DataFrame:
    """Compute the root mean squared error of ``predicted_score`` and of a baseline column."""

    def rmse(prediction_col: str) -> Column:
        return F.sqrt(F.avg(F.pow(F.col(prediction_col) - F.col("actual_score"), 2)))

    labelled = predictions.filter(F.col("actual_score").isNotNull())
    return _compare_to_baseline(
        labelled, "rmse", rmse("predicted_score"), rmse(baseline_col)
    )


def label_accuracy(predictions: DataFrame, baseline_col: str) -> DataFrame:
    """Compute the accuracy of ``predicted_group`` and of a baseline column on held-out rows."""

    def accuracy(prediction_col: str) -> Column:
        return F.avg((F.col(prediction_col) == F.col("actual_group")).cast("int"))

    labelled = predictions.filter(F.col("held_out") & F.col("actual_group").isNotNull())
    return _compare_to_baseline(
        labelled, "accuracy", accuracy("predicted_group"), accuracy(baseline_col)
    )
