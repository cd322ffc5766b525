"""Exact k-nearest-neighbour search over the three pillar scores.

Nearby points on a Z-order curve give each point a search radius guaranteed to contain enough
neighbours. The point is then joined only with the few grid cells that overlap this radius. The
cell width is roughly the radius, so the grid is fine in dense regions and coarse in sparse
ones. Coordinates are integer hundredths, so distance comparisons are exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscore.functions.rounding import as_hundredths
from panelscore.functions.scores import SCORE_LIMIT
from panelscore.operators.composite import PILLAR_SCORE_COLUMNS
from panelscore.operators.joins import join_lookup
from panelscore.operators.keys import all_not_null
from panelscore.operators.ranking import ROW, SLICE, first_per_group, sort_into_slices
from panelscore.sources.scratch import checkpointed

AXES = ["x", "y", "z"]
CELL_KEY = ["level", *[f"cell_{axis}" for axis in AXES]]

# Bit width of a score in hundredths after it is offset to be positive.
_BITS = (2 * SCORE_LIMIT).bit_length()


def _z_order() -> Column:
    return F.expr(
        " | ".join(
            f"(({axis} & {1 << bit}) << {2 * bit + offset})"
            for offset, axis in enumerate(AXES)
            for bit in range(_BITS)
        )
    )


def _squared_distance(other: Column) -> Column:
    deltas = [F.col(axis) - other[axis] for axis in AXES]
    return sum(delta * delta for delta in deltas)


def _search_radii(candidates_df: DataFrame, k: int) -> DataFrame:
    """Compute a squared radius, ``bound``, that covers ``k`` candidates for each distinct point."""
    z_order_window = Window.partitionBy(SLICE).orderBy(ROW).rowsBetween(-2 * k, 2 * k)
    distances = F.sort_array(F.transform("nearby", _squared_distance))
    bound = F.coalesce(
        F.try_element_at(distances, F.lit(k)), F.lit(len(AXES) * 4**_BITS)
    )
    return (
        sort_into_slices(candidates_df.withColumn("curve", _z_order()), ["curve"])
        .withColumn("nearby", F.collect_list(F.struct(*AXES)).over(z_order_window))
        .filter(F.col("position") == 1)
        .select(*AXES, bound.alias("bound"))
        .withColumn("radius", F.ceil(F.sqrt("bound")))
        .withColumn("level", F.ceil(F.log2(F.col("radius") + 1)).cast("int"))
    )


def _explode_overlapping_cells(radii_df: DataFrame) -> DataFrame:
    """Explode each point into one row per grid cell its radius overlaps, at most three per axis."""
    for axis in AXES:
        cells_expr = f"sequence(shiftright({axis} - radius, level), shiftright({axis} + radius, level))"
        radii_df = radii_df.withColumn(f"cell_{axis}", F.explode(F.expr(cells_expr)))
    return radii_df.drop("radius")


def _nearest_to_points(points_df: DataFrame, k: int) -> DataFrame:
    """Return each distinct point's ``k`` nearest countries in order, including any at distance 0."""
    # Ties are broken by lowest country code, so only the first k countries at a point can qualify.
    candidates_df = checkpointed(first_per_group(points_df, AXES, ["country_code"], k))
    radii_df = checkpointed(_search_radii(candidates_df, k))
    levels = sorted(radii_df.agg(F.collect_set("level")).first()[0])
    grid_df = candidates_df.select(
        F.col("country_code").alias("peer_code"),
        F.struct(*AXES).alias("peer"),
        F.explode(F.lit(levels).cast("array<int>")).alias("level"),
    ).selectExpr(
        "*", *[f"shiftright(peer.{axis}, level) as cell_{axis}" for axis in AXES]
    )
    within_radius_df = (
        join_lookup(grid_df, _explode_overlapping_cells(radii_df), CELL_KEY)
        .withColumn("squared", _squared_distance(F.col("peer")))
        .filter(F.col("squared") <= F.col("bound"))
        .select(*AXES, "squared", "peer_code")
    )
    return (
        first_per_group(within_radius_df, AXES, ["squared", "peer_code"], k)
        .groupBy(*AXES)
        .agg(
            F.sort_array(F.collect_list(F.struct("squared", "peer_code"))).alias(
                "nearest"
            )
        )
    )


def nearest_by_pillars(scores_df: DataFrame, k: int = 5) -> DataFrame:
    """Return each country's ``k`` nearest neighbours, excluding itself, from one year's scores.

    Countries missing any of the three pillar scores are ignored.
    """
    coordinates = [
        (as_hundredths(score) + SCORE_LIMIT).alias(axis)
        for score, axis in zip(PILLAR_SCORE_COLUMNS, AXES)
    ]
    points_df = checkpointed(
        scores_df.filter(all_not_null(PILLAR_SCORE_COLUMNS)).select(
            "country_code", *coordinates
        )
    )
    neighbours = F.filter(
        "nearest", lambda match: match["peer_code"] != F.col("country_code")
    )
    return (
        join_lookup(points_df, checkpointed(_nearest_to_points(points_df, k + 1)), AXES)
        .select(
            "country_code",
            F.posexplode(F.slice(neighbours, 1, k)).alias("index", "match"),
        )
        .select(
            "country_code",
            (F.col("index") + 1).alias("position"),
            "match.peer_code",
            (F.sqrt("match.squared") / 100).alias("distance"),
        )
    )
