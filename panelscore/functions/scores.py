"""Column expressions for computing scores and tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelscore.config import HIGHER_BETTER, INCOME_GROUPS, LOWER_BETTER, ScoringConfig
from panelscore.functions.rounding import div

TIERS = ("High", "Medium", "Low")

# The smallest magnitude, in hundredths, that overflows decimal(5,2).
SCORE_LIMIT = 100_000


def in_scored_years(config: ScoringConfig) -> Column:
    """Check whether ``year`` is in the scoring period."""
    if config.last_year is None:
        return F.col("year") >= config.first_year
    return F.col("year").between(config.first_year, config.last_year)


def in_baseline_years(config: ScoringConfig) -> Column:
    """Check whether ``year`` is in the baseline period used for normalization."""
    return F.col("year").between(*config.baseline_years)


def in_used_years(config: ScoringConfig) -> Column:
    """Check whether ``year`` is in the scoring or baseline period."""
    return in_scored_years(config) | in_baseline_years(config)


def minmax_score(
    value: Column, low: Column, high: Column, direction: Column, config: ScoringConfig
) -> Column:
    """Compute a direction-adjusted min-max score, in hundredths of a point.

    Equal bounds yield ``config.flat_score`` regardless of direction. Otherwise the score is null
    if the value, bounds or direction are missing, or if its magnitude exceeds 999.99 points.
    """
    distance_from_worst = F.when(direction == HIGHER_BETTER, value - low).when(
        direction == LOWER_BETTER, high - value
    )
    points = F.try_divide(distance_from_worst, high - low) * 100
    if config.clamp:
        points = F.when(points < 0, 0.0).when(points > 100, 100.0).otherwise(points)
    magnitude = F.abs(points) * 100 + 0.5
    return F.when(
        value.isNotNull() & (low == high), round(config.flat_score * 100)
    ).when(magnitude < SCORE_LIMIT, (F.signum(points) * magnitude).try_cast("bigint"))


def ntile_bucket(position: Column, row_count: Column, num_buckets: int) -> Column:
    """Return the ``NTILE`` bucket for a 1-based position among ``row_count`` rows."""
    base_size = div(row_count, num_buckets)
    remainder = row_count % num_buckets
    index = position - 1
    return 1 + F.when(
        index < remainder * (base_size + 1), div(index, base_size + 1)
    ).otherwise(div(index - remainder, base_size))


def tier_label(bucket: Column, num_buckets: int) -> Column:
    """Label the first bucket High, the last Low and the rest Medium."""
    high, medium, low = TIERS
    return F.when(bucket == 1, high).when(bucket == num_buckets, low).otherwise(medium)


def income_level(income_group: Column) -> Column:
    """Map an income group to a level from 1 (low) to 4 (high), or null if unrecognized."""
    level = F.array_position(F.lit(list(INCOME_GROUPS)), income_group)
    return F.when(level > 0, level.cast("int"))
