"""Tests for the scoring methodology against hand-calculated examples."""

import random
from dataclasses import replace
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.functions.rounding import as_points, rounded_ratio, scaled_ratio
from panelscore.operators import views
from panelscore.operators.scale import cell_coverage, row_coverage
from panelscore.operators.scoring import ScoredPanel, to_display_decimal
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from tests.support import to_multiset, make_df, sample_folder, settings

METADATA = [
    ("E1", "Environment: Emissions", None, "Mt CO2eq"),
    ("S1", "Social: Health", None, "Percent"),
    ("S2", "Education", None, "Percent"),
    ("G1", "Governance: Law", None, None),
    ("U1", "Education: Inputs", None, "km"),
]
VALUES = {
    ("E1", 2025): {"AAA": 10, "BBB": 20, "CCC": 30, "DDD": 40, "EEE": 50},
    ("S1", 2025): {"AAA": 90, "BBB": 60, "CCC": 30, "DDD": 0},
    ("G1", 2025): {"AAA": 7, "BBB": 7},
    ("U1", 2025): {"AAA": 3, "FFF": 1},
    ("E1", 2010): {"AAA": 70},
    ("G1", 2010): {"AAA": 9},
    ("S2", 2010): {"AAA": 5},
    ("E1", 1999): {"AAA": 1},
}


def make_panel(spark, values):
    rows = [
        (area, area, code, code, year, value)
        for (code, year), values_by_area in values.items()
        for area, value in values_by_area.items()
    ]
    return make_df(spark, "observations", rows)


def fit(spark, values=VALUES, overrides=(), **config_changes):
    panel_df = make_panel(spark, values)
    metadata_df = make_df(spark, "series_meta", METADATA)
    return ScoredPanel.fit(
        panel_df, metadata_df, overrides, replace(DEFAULT, **config_changes)
    )


def format_rows(df):
    return sorted(
        " ".join("-" if value is None else str(value) for value in row)
        for row in to_multiset(df)
    )


def collect_row_scores(scored_panel):
    return {
        (r.indicator_code, r.year, r.country_code): r.score
        for r in scored_panel.rows().collect()
    }


def test_final_scores_match_worked_example(spark):
    assert format_rows(fit(spark).final().drop("country_name")) == [
        "AAA 2010 -50.00 - 50.00 0.00 High 1 0 1",
        "AAA 2025 100.00 100.00 50.00 83.33 High 1 1 1",
        "BBB 2025 75.00 66.67 50.00 63.89 High 1 1 1",
        "CCC 2025 50.00 33.33 - 27.78 Medium 1 1 0",
        "DDD 2025 25.00 0.00 - 8.33 Medium 1 1 0",
        "EEE 2025 0.00 - - 0.00 Medium 1 0 0",
        "FFF 2025 - - - 0.00 Low 0 0 0",
    ]


def test_clamping_and_skipping_missing_pillars(spark):
    scores_df = fit(spark, clamp=True, missing_pillar="skip", tier_buckets=2).tiers()
    assert format_rows(
        scores_df.select("country_code", "year", "esg_score", "esg_tier")
    ) == [
        "AAA 2010 25.00 High",
        "AAA 2025 83.33 High",
        "BBB 2025 63.89 High",
        "CCC 2025 41.67 High",
        "DDD 2025 12.50 Low",
        "EEE 2025 0.00 Low",
    ]


def test_direction_override_inverts_scores(spark):
    default_scores = collect_row_scores(fit(spark))
    overridden_scores = collect_row_scores(
        fit(spark, overrides=[("S1", "Lower_Better", "Less is more")])
    )
    for key, score in default_scores.items():
        assert overridden_scores[key] == (100_00 - score if key[0] == "S1" else score)


def test_baseline_scores_span_0_to_100(spark):
    scored_panel = ScoredPanel.from_inputs(Inputs(spark, sample_folder("sf0.001")))
    baseline_df = (
        scored_panel.in_years(*DEFAULT.baseline_years)
        .rows()
        .filter("score is not null")
    )
    ranges_df = baseline_df.groupBy("indicator_code").agg(
        F.min("score"), F.max("score")
    )
    assert set(to_multiset(ranges_df.drop("indicator_code"))) == {
        (0, 100_00),
        (50_00, 50_00),
    }


def test_scores_are_independent_of_row_order_and_partitioning(spark, awkward_folder):
    inputs = Inputs(spark, awkward_folder)
    shuffled_df = (
        inputs.read("observations")
        .repartition(13)
        .sortWithinPartitions(F.desc("value"))
    )
    reordered_panel = ScoredPanel.from_inputs(inputs, panel=shuffled_df)
    assert to_multiset(reordered_panel.final()) == to_multiset(
        ScoredPanel.from_inputs(inputs).final()
    )


@pytest.mark.parametrize("ansi", [True, False])
def test_overflowing_scores_become_null(spark, ansi):
    values = {
        ("S1", 2025): {"low": 0, "high": 100},
        ("S1", 2010): {"a": 999.99, "b": 999.996, "c": -999.99, "d": -1000, "e": 1e308},
        ("S2", 2025): {"low": -1e308, "high": 1e308},
    }
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        scores = collect_row_scores(fit(spark, values))
    assert [scores["S1", 2010, area] for area in "abcde"] == [
        999_99,
        None,
        -999_99,
        None,
        None,
    ]
    assert scores["S2", 2025, "high"] is None


def test_coverage_must_exceed_threshold_after_rounding(spark):
    def make_indicator_df(code, non_null_count, row_count):
        value_col = F.when(F.col("id") < non_null_count, 1.0).alias("value")
        return spark.range(row_count).select(
            F.lit(code).alias("indicator_code"), value_col
        )

    panel_df = (
        make_indicator_df("at", 3, 10)
        .union(make_indicator_df("near", 7501, 25000))
        .union(make_indicator_df("over", 6001, 20000))
    )
    coverage_df = row_coverage(panel_df.withColumn("year", F.lit(2000)))
    assert format_rows(
        coverage_df.select("indicator_code", "coverage_pct", "meets_threshold")
    ) == [
        "at 30.00 False",
        "near 30.00 False",
        "over 30.01 True",
    ]


def test_cell_coverage_handles_year_range_wider_than_one_bitmask(spark):
    panel_df = make_panel(
        spark, {("S1", year): {"A": 1, "B": None} for year in (1926, 1990, 2025)}
    )
    coverage_df = cell_coverage(
        panel_df.union(panel_df), replace(DEFAULT, first_year=1926)
    )
    assert format_rows(coverage_df) == ["S1 200 3 1.50 False"]


def test_data_quality_label_boundaries(spark):
    rows = [
        ("n", "c", 2025, *[None] * 5, 36, total - 36, 0) for total in (59, 60, 67, 68)
    ]
    dashboard_rows = views.dashboard(
        make_df(spark, tables.FINAL_SCORES.schema, rows)
    ).collect()
    assert [row.data_quality for row in dashboard_rows] == [
        "Partial",
        "Good",
        "Good",
        "Complete",
    ]
    assert {(row.e_coverage_pct, row.g_coverage_pct) for row in dashboard_rows} == {
        (102.9, 0.0)
    }


def test_ratios_are_exact_for_large_counts(spark):
    cases = [(3, 2), (-3, 2), (-1, 3), (5, 0), (99_999 * 10**12 + 1, 3 * 10**12)]
    total, count = F.col("total"), F.col("count")
    ratios_df = make_df(spark, "total bigint, count bigint", cases).select(
        rounded_ratio(total, count), scaled_ratio(total, count, 10_000)
    )
    expected = [
        (2, 15_000),
        (-2, -15_000),
        (0, -3333),
        (None, None),
        (33_333, 333_330_000),
    ]
    assert list(map(tuple, ratios_df.collect())) == expected


def test_display_decimal_rounds_shortest_repr_half_up(spark):
    rng = random.Random(0)
    values = [
        float(f"{rng.uniform(-1, 1) * 10 ** rng.randrange(9):.6f}5")
        for _ in range(5000)
    ]
    rows = (
        make_df(spark, "value double", zip(values))
        .select("value", to_display_decimal("value"))
        .collect()
    )
    for value, actual in rows:
        assert actual == Decimal(repr(value)).quantize(
            Decimal("0.000001"), ROUND_HALF_UP
        )


def test_display_decimal_matches_try_cast_across_magnitudes(spark):
    rng = random.Random(0)
    samples = [
        rng.uniform(-1, 1) * 10.0 ** rng.randrange(-8, 14) for _ in range(20_000)
    ]
    edge_cases = [
        None,
        0.0,
        -0.0,
        5e-7,
        -5e-7,
        5e-324,
        999_999_999_999.9999,
        1e12,
        -1e12,
        1.7e308,
    ]
    values = [
        *samples,
        *[round(value, 7) for value in samples],
        *edge_cases,
        float("nan"),
        float("inf"),
    ]
    df = make_df(spark, "value double", zip(values))
    assert not to_multiset(
        df.filter(
            ~to_display_decimal("value").eqNullSafe(df.value.try_cast("decimal(18,6)"))
        )
    )


def test_as_points_is_exact_across_full_score_range(spark):
    scores_df = spark.range(-99_999, 100_000).withColumn(
        "points", as_points(F.col("id"))
    )
    assert dict(scores_df.dtypes)["points"] == "decimal(5,2)"
    assert not to_multiset(scores_df.filter("not points * 100 <=> id"))


@pytest.mark.parametrize(
    "changes",
    [
        {"baseline_years": (2025, 2020)},
        {"last_year": 1999},
        {"bound_percentiles": (0, 95)},
        {"missing_pillar": "ignore"},
        {"tier_buckets": 1},
        {"expected_indicators": (35, 0, 17)},
    ],
)
def test_invalid_config_values_are_rejected(changes):
    with pytest.raises(ValueError, match=next(iter(changes))):
        ScoringConfig(**changes)
