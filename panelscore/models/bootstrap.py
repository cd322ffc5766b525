"""Bootstrap estimates of how sensitive a year's scores, ranks and tiers are to indicator choice.

Each trial resamples every pillar's indicators with replacement and scores all areas on the same
sample. The resampling weights form a small matrix, so one matrix product gives an area's pillar
totals for all trials. These go through the standard composite and tier logic, with the trial
number stored in the ``year`` column.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import PILLARS
from panelscore.models.profiles import Axes
from panelscore.operators.composite import (
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    with_composite_and_tier,
)
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import SERIES_KEY
from panelscore.sources.scratch import checkpointed

_AREA_BATCH_SIZE = 256


def draw_bootstrap_weights(pillars: np.ndarray, trials: int, seed: int) -> np.ndarray:
    """Return sample counts per indicator and trial, stratified by pillar. Trial 0 is all ones."""
    weights = np.ones((len(pillars), trials + 1), np.int64)
    rng = np.random.default_rng(seed)
    for pillar in np.unique(pillars):
        size = np.count_nonzero(pillars == pillar)
        weights[pillars == pillar, 1:] = rng.multinomial(
            size, np.full(size, 1 / size), trials
        ).T
    return weights


def _trial_totals(scored: ScoredPanel, trials: int, seed: int) -> DataFrame:
    series = checkpointed(
        scored.in_report_year()
        .rows()
        .filter(F.col("country_code").isNotNull())
        .groupBy(*SERIES_KEY, "esg_category")
        .agg(F.sum("score").alias("total"), F.count("score").alias("count"))
    )
    has_pillar_score = F.col("esg_category").isin(*PILLARS) & (F.col("count") > 0)
    indicators = (
        series.filter(has_pillar_score)
        .select("indicator_code", "esg_category")
        .distinct()
    )
    pillar_by_code = dict(sorted(indicators.collect()))
    axes = Axes(tuple(pillar_by_code))
    pillars = np.array(list(pillar_by_code.values()), str)

    def compute_pillar_totals(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        weights = draw_bootstrap_weights(pillars, trials, seed)
        for batch in batches:
            for areas in pa.table(batch).to_batches(_AREA_BATCH_SIZE):
                row_ids = np.arange(len(areas))
                axis, *values = (
                    field.to_numpy() for field in areas["cells"].flatten().flatten()
                )
                cells = np.zeros((2, len(areas), len(axes)), np.int64)
                cells[:, row_ids.repeat(areas["cells"].value_lengths()), axis] = values
                sums = [
                    m[:, pillars == p] @ weights[pillars == p]
                    for m in cells
                    for p in PILLARS
                ]
                yield pa.record_batch(
                    {
                        "country_code": areas["country_code"].take(
                            row_ids.repeat(trials + 1)
                        ),
                        "year": np.tile(np.arange(trials + 1), len(areas)),
                        **dict(zip(TOTAL_COLUMNS + COUNT_COLUMNS, map(np.ravel, sums))),
                    }
                )

    cell = F.struct(axes.axis_of("indicator_code").alias("axis"), "total", "count")
    columns = ", ".join(
        f"{name} bigint" for name in ["year", *TOTAL_COLUMNS, *COUNT_COLUMNS]
    )
    return (
        series.groupBy("country_code")
        .agg(F.collect_list(F.when(has_pillar_score, cell)).alias("cells"))
        .mapInArrow(compute_pillar_totals, f"country_code string, {columns}")
    )


def bootstrap_intervals(
    scored: ScoredPanel, trials: int = 400, seed: int = 0
) -> DataFrame:
    """Return each area's 90% score and rank intervals and tier probability for the report year.

    With 400 trials, ``tier_probability`` has a standard error of at most 0.025.
    """
    trial_results = with_composite_and_tier(
        _trial_totals(scored, trials, seed), scored.config
    )
    is_resampled = F.col("year") > 0

    def collect_sorted_samples(name: str) -> Column:
        return F.sort_array(F.collect_list(F.when(is_resampled, F.col(name))))

    def percentile(array_col: str, percent: int) -> str:
        return f"get({array_col}, int(ceil(size({array_col}) * {percent} / 100)) - 1)"

    return (
        trial_results.repartition("country_code")
        .groupBy("country_code")
        .agg(
            *[
                F.max(F.when(~is_resampled, F.col(name))).alias(name)
                for name in ("esg_score", "esg_tier")
            ],
            collect_sorted_samples("esg_score").alias("scores"),
            collect_sorted_samples("position").alias("ranks"),
            collect_sorted_samples("esg_tier").alias("tiers"),
        )
        .selectExpr(
            "country_code",
            "esg_score",
            "esg_tier",
            f"{percentile('scores', 5)} as score_low",
            f"{percentile('scores', 95)} as score_high",
            f"{percentile('ranks', 5)} as rank_low",
            f"{percentile('ranks', 95)} as rank_high",
            "try_divide(size(filter(tiers, t -> t = esg_tier)), size(tiers)) as tier_probability",
        )
    )
