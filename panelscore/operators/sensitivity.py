"""Leave-one-out sensitivity of one year's scores and tiers to each indicator.

Recomputing the tiers for every indicator would cross join indicators with countries. But dropping
an indicator only changes the scores of the countries that report it. The others keep their relative
order, so their tier changes follow from how many reporters end up in each tier. The cost is
therefore proportional to the number of cells.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import PILLARS
from panelscore.functions.rounding import div
from panelscore.functions.scores import TIERS
from panelscore.operators.composite import (
    COUNT_COLUMNS,
    TOTAL_COLUMNS,
    tier_sort_order,
    pillar_sums,
    tier_at,
    with_composite,
    with_composite_and_tier,
)
from panelscore.operators.ranking import with_running_total
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import CELL_KEY, COUNTRY_YEAR_KEY

HIGH, _, LOW = TIERS


def _tiers_with_cells(scored_panel: ScoredPanel) -> DataFrame:
    """Compute each country's tier, with an array of the ``cells`` that count toward it."""
    is_counted = F.col("esg_category").isin(*PILLARS) & (F.col("count") > 0)
    cell = F.struct("indicator_code", "esg_category", "total", "count")
    totals = (
        scored_panel.rows()
        .filter(F.col("country_code").isNotNull())
        .groupBy(*CELL_KEY, "esg_category")
        .agg(F.sum("score").alias("total"), F.count("score").alias("count"))
        .groupBy(*COUNTRY_YEAR_KEY)
        .agg(
            *pillar_sums(F.col("total"), F.col("count")),
            F.collect_list(F.when(is_counted, cell)).alias("cells"),
        )
    )
    return with_composite_and_tier(totals, scored_panel.config)


def _totals_without_cell() -> dict[str, Column]:
    adjusted_totals = {}
    for pillar, total_col, count_col in zip(PILLARS, TOTAL_COLUMNS, COUNT_COLUMNS):
        in_pillar = (F.col("esg_category") == pillar).cast("int")
        adjusted_totals[total_col] = F.col(total_col) - in_pillar * F.col("total")
        adjusted_totals[count_col] = F.col(count_col) - in_pillar * F.col("count")
    return adjusted_totals


def _reporter_tier_changes(scored_panel: ScoredPanel) -> DataFrame:
    """Compute ``change``, ``esg_tier`` and ``new_tier`` per indicator and reporting country.

    A reporter's new position is the number of countries whose original composite ranks ahead of its
    new one, minus the reporters among those, plus the reporters whose new composite ranks ahead.
    """
    tiered_df = _tiers_with_cells(scored_panel)
    reporters = tiered_df.select("*", F.inline("cells")).withColumnRenamed(
        "esg_score", "actual"
    )
    step = F.col("step")
    ranking_cols = [*COUNTRY_YEAR_KEY, "composite"]
    change = F.abs(F.col("esg_score") - F.col("actual")).alias("change")
    new_scores = with_composite(
        reporters.withColumns(_totals_without_cell()), scored_panel.config
    ).select(
        *ranking_cols,
        F.lit(1).alias("step"),
        "indicator_code",
        "esg_tier",
        "group_size",
        change,
    )
    old_score_cols = [*ranking_cols, F.lit(-1).alias("step")]
    order = [*tier_sort_order(), step]

    all_scores = new_scores.unionByName(
        tiered_df.select(*old_score_cols), allowMissingColumns=True
    )
    new_scores = with_running_total(
        all_scores, ["year"], order, (step < 0).cast("int"), "ahead"
    )
    reporter_scores = new_scores.filter(step > 0).unionByName(
        reporters.select("indicator_code", *old_score_cols), allowMissingColumns=True
    )
    new_scores = with_running_total(
        reporter_scores, ["indicator_code"], order, step, "net_moved"
    )
    new_tier = tier_at(
        F.col("ahead") + F.col("net_moved"), F.col("group_size"), scored_panel.config
    )
    return new_scores.filter(step > 0).withColumn("new_tier", new_tier)


def _non_reporter_ranges(
    tier_col: str, num_buckets: int
) -> list[tuple[Column, Column]]:
    """Return aggregate expressions for each tier's start and end position among non-reporters."""
    group_size = F.max("group_size")
    non_reporter_count = group_size - F.count("*")
    high_end = div(group_size + num_buckets - 1, num_buckets) - F.count_if(
        F.col(tier_col) == HIGH
    )
    low_start = (
        non_reporter_count
        - div(group_size, num_buckets)
        + F.count_if(F.col(tier_col) == LOW)
    )
    return [
        (F.lit(0), high_end),
        (high_end, low_start),
        (low_start, non_reporter_count),
    ]


def leave_one_out(scored_panel: ScoredPanel) -> DataFrame:
    """Measure how the report year's scores and tiers change when each indicator is dropped.

    Every country stays ranked, so a pillar left empty counts as zero.
    """
    config = replace(scored_panel.config, missing_pillar="zero")
    tier_ranges = zip(
        _non_reporter_ranges("esg_tier", config.tier_buckets),
        _non_reporter_ranges("new_tier", config.tier_buckets),
    )
    unchanged_count = F.count_if(F.col("esg_tier") == F.col("new_tier")) + sum(
        F.greatest(
            F.least(old_end, new_end) - F.greatest(old_start, new_start), F.lit(0)
        )
        for (old_start, old_end), (new_start, new_end) in tier_ranges
    )
    metrics = {
        "reporting_countries": F.count("*"),
        "mean_abs_change": F.sum("change").cast("double") / F.count("*"),
        "max_abs_change": F.max("change"),
        "tier_changes": F.max("group_size") - unchanged_count,
    }
    return (
        _reporter_tier_changes(replace(scored_panel, config=config).in_report_year())
        .groupBy("indicator_code")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(scored_panel.scale, "indicator_code")
        .select("indicator_code", "esg_category", *metrics)
    )
