"""Tests for sketch error bounds and for unbiased, reproducible sampling."""

from collections import Counter

import numpy as np

from panelscore.operators.sampling import stratified_sample
from panelscore.plans import audits, methods, profiling, scoring_sql
from tests.support import to_multiset, make_df, run_sql, sample_folder


def assert_near_quantile(estimate, values, quantile, rank_error):
    assert estimate in values
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1


def test_approx_reporter_counts_are_within_error_bounds(spark):
    data_dir = sample_folder("sf0.1")
    exact = run_sql(
        data_dir,
        """SELECT indicator_code, year, count(*) AS n, count(DISTINCT country_code) AS truth
           FROM observations WHERE country_code || indicator_code || value IS NOT NULL
           GROUP BY indicator_code, ROLLUP (year)""",
    ).to_pandas()
    joined = (
        profiling.approx_reporter_counts(spark, data_dir)
        .toPandas()
        .merge(exact, how="outer")
    )
    assert (joined.value_count == joined.n).all()
    assert (
        (joined.reporters - joined.truth).abs() <= np.maximum(2, 0.05 * joined.truth)
    ).all()


def test_approx_value_quantiles_are_within_error_bounds(spark):
    data_dir = sample_folder("sf0.1")
    baseline = run_sql(
        data_dir, scoring_sql.baseline_sql(scoring_sql.OBSERVATIONS)
    ).to_pandas()
    values = {
        code: rows.value.to_numpy() for code, rows in baseline.groupby("indicator_code")
    }
    estimates = profiling.approx_value_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * len(values)
    for code, percentile, count, estimate in estimates:
        assert count == len(values[code])
        assert_near_quantile(estimate, values[code], percentile / 100, 0.001)


def test_approx_tiers_match_estimated_cutoffs(spark):
    data_dir = sample_folder("sf0.1")
    tiers = methods.approx_tiers(spark, data_dir).toArrow().to_pandas()
    exact = run_sql(data_dir, scoring_sql.FINAL_SCORES_SQL).to_pandas()
    columns = ["country_code", "year", "esg_score"]
    assert to_multiset(tiers[columns].values) == to_multiset(exact[columns].values)
    for _, group in tiers.groupby("year"):
        (low,), (high,), scores = (
            set(group.low_cut),
            set(group.high_cut),
            group.esg_score.to_numpy(),
        )
        assert_near_quantile(low, scores, 0.2, 0.005)
        assert_near_quantile(high, scores, 0.8, 0.005)
        expected = np.select([scores > high, scores <= low], ["High", "Low"], "Medium")
        assert (group.approx_tier == expected).all()


def test_audit_sample_draws_source_rows_from_every_stratum(spark, awkward_folder):
    columns = ["indicator_code", "year", "country_code", "value", "normalized_score"]
    rows = (
        run_sql(awkward_folder, scoring_sql.NORMALIZED_SQL).select(columns).to_pylist()
    )
    sizes = Counter((row["indicator_code"], row["year"]) for row in rows)
    sample_df = audits.audit_sample(spark, awkward_folder)
    assert to_multiset(sample_df.select(*columns)) <= to_multiset(
        row.values() for row in rows
    )
    assert to_multiset(
        sample_df.select("indicator_code", "year", "draw_no", "stratum_rows")
    ) == to_multiset(
        (*stratum, n + 1, size)
        for stratum, size in sizes.items()
        for n in range(min(size, 5))
    )


def test_sampling_is_uniform_with_duplicate_rows(spark):
    num_strata = 3000
    items = [0] * 10 + [1] * 3 + [2, 3, 4, 5, 6, 7, None]
    df = make_df(
        spark,
        "stratum int, item int",
        [(s, i) for s in range(num_strata) for i in items],
    )
    sample = stratified_sample(df, ["stratum"], 5, seed=0, lots=4).collect()
    for draws in (sample, [row for row in sample if row.draw_no == 1]):
        observed = Counter(row.item for row in draws)
        for item, frequency in Counter(items).items():
            expected = len(draws) * frequency / len(items)
            assert abs(observed[item] - expected) < 4 * expected**0.5


def test_sample_depends_on_seed_but_not_row_order(spark):
    def draw_sample(rows, seed):
        return to_multiset(
            stratified_sample(make_df(spark, "s int, item int", rows), ["s"], 5, seed)
        )

    rows = [(n % 3, n % 200) for n in range(900)]
    assert draw_sample(rows, 1) == draw_sample(rows[::-1], 1) != draw_sample(rows, 2)
