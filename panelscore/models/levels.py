"""Estimate country score levels adjusted for indicator effects.

Per year, a score is modelled as the year's mean plus a country effect plus an indicator effect
(the ``ease`` column), with a ridge penalty of 1 on all effects. Given the indicator effects, a
country's effect is the sum of its residuals divided by (cell count + 1). Substituting that leaves
a small linear system in the indicator effects alone, so the exact solution takes two passes and
no iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.models.profiles import (
    Axes,
    build_profiles,
    to_square_matrix,
    sum_matrices,
)
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import COUNTRY_YEAR_KEY
from panelscore.sources.scratch import checkpointed

_TERMS = ("overlap", "cells", "total", "explained")


def _system_terms(
    scores: np.ndarray, present: np.ndarray, rows: slice
) -> list[np.ndarray]:
    weights = present / (present.sum(axis=1, keepdims=True) + 1)
    indicator_sums = [
        present.sum(axis=0),
        scores.sum(axis=0),
        scores.sum(axis=1) @ weights,
    ]
    overlap = weights[:, rows].T @ present
    diagonal_mask = np.eye(*overlap.shape, rows.start)
    return [overlap, *[diagonal_mask * sums for sums in indicator_sums]]


def _solve_year(terms: pa.Table, size: int) -> pa.Table:
    overlap = to_square_matrix(terms, size, "overlap")
    counts, totals, explained = (
        to_square_matrix(terms, size, name).diagonal() for name in _TERMS[1:]
    )
    mean = totals.sum() / counts.sum()
    residuals = totals - explained - mean * overlap.diagonal()
    indicator_effects = np.linalg.solve(np.diag(counts + 1) - overlap, residuals)
    return pa.table(
        {"year": terms["group"][:1], "mean": [mean], "ease": [indicator_effects]}
    )


def adjusted_levels(scored: ScoredPanel) -> DataFrame:
    """Return each country-year's mean cell score and its score adjusted for indicator effects."""
    axes = Axes.of(scored)
    profiles = checkpointed(build_profiles(scored, axes))
    solutions = (
        sum_matrices(profiles, axes, F.col("year"), _TERMS, _system_terms)
        .groupBy("group")
        .applyInArrow(
            lambda terms: _solve_year(terms, len(axes)),
            "year int, mean double, ease array<double>",
        )
    )
    # Safe to collect: there is only one row per year.
    params_by_year = {
        row.year: (row.mean, np.array(row.ease)) for row in solutions.collect()
    }

    def adjust_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in axes.in_blocks(batches):
            scores, present = axes.unpack(batch)
            total = scores.sum(axis=1)
            count = present.sum(axis=1)
            years = batch["year"].to_numpy()
            level = np.empty(len(years))
            for year in np.unique(years):
                (mean, effects), mask = params_by_year[year], years == year
                level[mask] = (total[mask] - present[mask] @ effects + mean) / (
                    count[mask] + 1
                )
            yield pa.record_batch(
                {
                    **{key: batch[key] for key in COUNTRY_YEAR_KEY},
                    "cell_count": count.astype(np.int64),
                    "plain_mean": total / count / 100,
                    "adjusted_score": level / 100,
                }
            )

    metrics_ddl = "cell_count bigint, plain_mean double, adjusted_score double"
    return profiles.mapInArrow(
        adjust_partition, f"country_code string, year int, {metrics_ddl}"
    )
