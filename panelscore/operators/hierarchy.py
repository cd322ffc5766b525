"""Roll up scores through the area hierarchy, which may be arbitrarily deep and contain cycles.

A full transitive closure would take quadratic space for a long chain. Instead, binary lifting
builds jump tables of the 1st, 2nd, 4th, ... ancestor, and partial sums are propagated through
them and merged at each step. This takes a logarithmic number of steps of linear size.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions.rounding import as_hundredths
from panelscore.functions.scores import TIERS
from panelscore.operators.composite import sum_columns
from panelscore.operators.joins import (
    materialize_lookup,
    broadcast_if_small,
    join_lookup,
)
from panelscore.sources.scratch import checkpointed, materialize_to_parquet

_STEPS_PER_PLAN = 6


def _build_jump_tables(countries_df: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return the jump tables and the areas whose parent chain reaches a cycle.

    Table i maps each ``area`` to its 2**i-th ancestor, ``above``. Doubling stops once all remaining
    targets are on cycles (the distinct target count stops falling) and every path has reached its
    cycle's minimum code, which becomes the cycle ID, ``loop``.
    """
    edges_df = countries_df.selectExpr("country_code as area", "parent_code as above")
    valid_edges_df = join_lookup(
        edges_df, edges_df.selectExpr("area as above"), ["above"], "left_semi"
    )
    jumps_df = materialize_to_parquet(valid_edges_df.withColumn("least", F.col("area")))
    jump_tables, prev_target_count = [], None
    while True:
        jump_tables.append(jumps_df.select("area", "above"))
        next_hop_df = jumps_df.selectExpr(
            "area as above", "above as further", "least as loop"
        )
        jumps_df = materialize_to_parquet(
            jumps_df.select("area", "above", "least")
            .transform(join_lookup, next_hop_df, ["above"])
            .select(
                "area",
                F.col("further").alias("above"),
                F.least("least", "loop").alias("least"),
                (F.col("loop") < F.col("least")).alias("improved"),
                "loop",
            )
        )
        target_count, improved_count = jumps_df.agg(
            F.count_distinct("above"), F.count_if("improved")
        ).first()
        if target_count == 0 or (
            target_count == prev_target_count and not improved_count
        ):
            return jump_tables, jumps_df
        prev_target_count = target_count


def _ancestor_counts(
    jump_tables: list[DataFrame], cycle_paths_df: DataFrame
) -> DataFrame:
    """Return the parent (``area``) and ancestor count (``span``) of each area that has a parent.

    Traverse as far up as possible without entering a cycle, taking the longest jumps first.
    If the path reaches a cycle, all other areas on that cycle also count as ancestors.
    """
    cycle_nodes_df = checkpointed(cycle_paths_df.select("above", "loop").distinct())
    paths_df = jump_tables[0].selectExpr(
        "area as country_code", "above as parent", "area", "0L as steps"
    )
    for power, jump_table in reversed(list(enumerate(jump_tables))):
        acyclic_jumps_df = join_lookup(
            jump_table, cycle_nodes_df, ["above"], "left_anti"
        )
        paths_df = join_lookup(paths_df, acyclic_jumps_df, ["area"], "left").selectExpr(
            "country_code",
            "parent",
            "coalesce(above, area) as area",
            f"steps + if(above is null, 0, {2**power}) as steps",
        )
    cycle_ancestor_counts_df = (
        join_lookup(
            cycle_paths_df,
            checkpointed(cycle_nodes_df.groupBy("loop").count()),
            ["loop"],
        )
        .join(cycle_nodes_df.selectExpr("above as area", "1 as itself"), "area", "left")
        .selectExpr("area as country_code", "count - coalesce(itself, 0) as others")
    )
    return paths_df.join(cycle_ancestor_counts_df, "country_code", "left").selectExpr(
        "country_code", "parent as area", "steps + coalesce(others, 0) as span"
    )


class Ancestry(NamedTuple):
    """Precomputed hierarchy for rollups: jump tables (``jumps``) and ancestor counts (``spans``)."""

    jumps: list[DataFrame]
    spans: DataFrame


def build_ancestry(countries_df: DataFrame) -> Ancestry:
    """Build the area hierarchy from ``parent_code``. A null or unknown parent ends a chain."""
    jump_tables, cycle_paths_df = _build_jump_tables(countries_df)
    spans_df = materialize_lookup(
        _ancestor_counts(jump_tables, cycle_paths_df).filter(F.col("span") > 0)
    )
    return Ancestry(
        [broadcast_if_small(jump_table) for jump_table in jump_tables], spans_df
    )


def roll_up_descendant_scores(scores_df: DataFrame, ancestry: Ancestry) -> DataFrame:
    """Aggregate descendant scores per area and year, excluding the area's own score.

    Each partial sum applies to ``span`` consecutive ancestors, starting at ``area``. Each step
    splits the longer spans in two, until every sum applies to a single area.
    """
    sums_df = scores_df.join(ancestry.spans, "country_code").withColumns(
        {
            "depth": F.lit(1),
            "scored_descendants": F.lit(1),
            "high_count": (F.col("esg_tier") == TIERS[0]).cast("int"),
            "total": as_hundredths("esg_score"),
        }
    )
    metric_columns = ["scored_descendants", "high_count", "total"]
    span, depth = F.col("span"), F.col("depth")

    def merge_partial_sums(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("area", "span", "year")
        return grouped.agg(F.max(depth).alias("depth"), *sum_columns(metric_columns))

    # Pre-aggregate to avoid skew: even a parent of most areas keeps only a row or two per year.
    sums_df = merge_partial_sums(sums_df)
    for power, jump_table in reversed(list(enumerate(ancestry.jumps))):
        stride = 2**power
        lower_segment = F.struct(
            "area", F.least(span, F.lit(stride)).alias("span"), depth
        )
        upper_segment = F.struct(
            F.col("above").alias("area"),
            (span - stride).alias("span"),
            (depth + stride).alias("depth"),
        )
        sums_df = merge_partial_sums(
            sums_df.join(jump_table, "area", "left")
            .select(
                "year", *metric_columns, F.inline(F.array(lower_segment, upper_segment))
            )
            .filter(span > 0)
        )
        if power and power % _STEPS_PER_PLAN == 0:
            sums_df = materialize_to_parquet(sums_df)
    return sums_df.select(
        F.col("area").alias("ancestor_code"),
        "year",
        "scored_descendants",
        depth.cast("int").alias("max_depth"),
        "high_count",
        (F.col("total") / (F.col("scored_descendants") * 100)).alias("mean_score"),
    )
