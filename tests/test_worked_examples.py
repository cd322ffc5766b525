"""Tests for the explanatory jobs on small panels with hand-calculated results."""

import pytest

from panelscore.plans import analysis, audits, methods, preparation
from tests.support import write_inputs


@pytest.fixture
def run(spark, tmp_path):
    """Return a job runner for (area, indicator, year, value) rows, all in the Social pillar."""

    def run_job(job, rows):
        input_dir = write_inputs(
            tmp_path,
            observations=[(area, area, "", *rest) for area, *rest in rows],
            series_meta=[(code, "Social") for _, code, *_ in rows],
        )
        return job(spark, input_dir).collect()

    return run_job


def test_gap_fill_interpolates_and_forward_fills_five_years(run):
    rows = [
        ("A", "X", *year_value)
        for year_value in [(2010, 10), (2011, None), (2013, 30), (2013, 50)]
    ]
    assert sorted(row[2:] for row in run(preparation.gap_fill, rows)) == [
        (2010, 10, "observed"),
        (2011, 20, "interpolated"),
        (2012, 30, "interpolated"),
        (2013, 40, "observed"),
        *[(year, 40, "carried") for year in range(2014, 2019)],
    ]


def test_bound_setters_identifies_area_dominating_baseline_range(run):
    rows = [
        ("A", "X", 2025, 0),
        ("B", "X", 2025, 10),
        ("C", "X", 2024, 90),
        ("C", "X", 2025, 100),
    ]
    assert sorted(
        map(tuple, run(audits.bound_setters, [*rows, ("D", "X", 2019, 500)]))
    ) == [
        ("X", "max", "C", 100, 10, 0.9),
        ("X", "min", "A", 0, 10, 0.1),
    ]


def test_score_change_attributes_new_indicator_to_coverage_not_performance(run):
    baseline_rows = [
        ("B", code, year, bound)
        for code in "XY"
        for year, bound in [(2020, 0), (2025, 100)]
    ]
    rows = [("A", "X", 2010, 30), ("A", "X", 2011, 60), ("A", "Y", 2011, 90)]
    # The pillar score rises from 30 to 75, with 30 points due to X. Each pillar has a weight of 1/3.
    (breakdown,) = run(analysis.score_change_breakdown, baseline_rows + rows)
    assert tuple(breakdown) == pytest.approx(("A", 2011, 15, 10, 5, 1, 0))


def test_excluding_indicator_can_swap_area_ranks(run):
    values = {"A": (100, 40), "B": (10, 100), "C": (0, 0)}
    rows = [
        (area, code, 2025, v) for area in values for code, v in zip("XY", values[area])
    ]
    # A scores 23.33 and B 18.33. Without X they score 13.33 and 33.33, without Y 33.33 and 3.33.
    results_by_indicator = {
        row.indicator_code: row for row in run(methods.indicator_sensitivity, rows)
    }
    assert tuple(results_by_indicator["X"]) == (
        "X",
        "S",
        3,
        pytest.approx(25 / 3),
        15,
        2,
    )
    assert tuple(results_by_indicator["Y"]) == (
        "Y",
        "S",
        3,
        pytest.approx(25 / 3),
        15,
        0,
    )
