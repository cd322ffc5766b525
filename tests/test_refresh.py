"""Tests for the full refresh: output tables, resuming after failure and reconciliation."""

import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from panelscore.config import DEFAULT
from panelscore.plans import reports, scoring_sql
from panelscore.plans.refresh import full_refresh, reconcile, run_refresh
from panelscore.plans.refresh_sql import REFRESHED_DASHBOARD_SQL, REFRESHED_ROWS_SQL
from panelscore.sources import tables
from panelscore.sources.inputs import Inputs
from panelscore.sources.schemas import RELEASE_YEARS
from panelscore.sources.warehouse import Warehouse
from panelscore.stages.building import RowCountMismatchError
from panelscore.stages.publishing import (
    DASHBOARD_VIEW,
    DRILLDOWN_VIEW,
    publish_drilldown,
)
from tests.support import assert_same_rows, to_multiset, run_sql


class FailingWarehouse(Warehouse):
    """Warehouse that injects task failures partway through writing the given table."""

    def __init__(self, spark, location, failing_table):
        super().__init__(spark, location)
        self.doomed = failing_table

    def write_folders(self, table, df):
        if table.name == self.doomed.name:
            df = df.filter(F.assert_true(F.rand() < 0.9, "the disk is full").isNull())
        return super().write_folders(table, df)


@pytest.fixture(scope="module")
def inputs(spark, awkward_folder):
    return Inputs(spark, awkward_folder)


@pytest.fixture(scope="module")
def refreshed(spark, awkward_folder, tmp_path_factory):
    location = tmp_path_factory.mktemp("refreshed")
    spark.sql("create database reporting")
    full_refresh(spark, awkward_folder, str(location), database="reporting")
    return location


@pytest.fixture
def warehouse(spark, refreshed, tmp_path):
    """Return an isolated copy of the warehouse after a completed refresh."""
    return Warehouse(spark, str(shutil.copytree(refreshed, tmp_path / "copy")))


def test_catalog_views_are_queryable_from_another_session(
    spark, awkward_folder, warehouse
):
    new_session = spark.newSession()
    dashboard = new_session.table(f"reporting.{DASHBOARD_VIEW}")
    assert_same_rows(dashboard, run_sql(awkward_folder, REFRESHED_DASHBOARD_SQL))
    assert to_multiset(new_session.table(f"reporting.{DRILLDOWN_VIEW}")) == to_multiset(
        publish_drilldown(warehouse)
    )


def test_refresh_requires_only_release_and_metadata_csv_files(spark, tmp_path):
    # The areas and values are synthetic test data.
    years = ",".join(map(str, RELEASE_YEARS))
    empty_fields = "," * 66
    (tmp_path / "wide_import.csv").write_text(
        f"Country Name,Country Code,Indicator Name,Indicator Code,{years}\n"
        f"Aland,A,Unemployment,SL.UEM.TOTL.ZS{empty_fields}4\n"
        f"Beland,B,Unemployment,SL.UEM.TOTL.ZS{empty_fields}9\n"
    )
    (tmp_path / "series_meta.csv").write_text(
        "series_code,topic,indicator_name,unit_of_measure,long_definition\n"
        "SL.UEM.TOTL.ZS,Social: Work,Unemployment,Percent,\n"
    )
    dashboard = full_refresh(spark, str(tmp_path)).select(
        "country_code", "s_score", "esg_tier"
    )
    assert to_multiset(dashboard) == to_multiset(
        [("A", 100, "High"), ("B", 0, "Medium")]
    )


def test_refresh_writes_report_and_quarantine_tables(awkward_folder, warehouse):
    expected_sql = scoring_sql.top_scores_sql(
        scoring_sql.final_scores_sql(REFRESHED_ROWS_SQL), 20
    )
    assert_same_rows(
        warehouse.read(tables.TOP_COUNTRIES_REPORT),
        run_sql(awkward_folder, expected_sql),
    )
    conditions = {
        tables.CATEGORIZED_PANEL: "esg_category = 'E' or indicator_code is distinct from 'E.GAS'",
        tables.COVERAGE_REPORT: "coverage_rate_pct = 100",
        tables.DIRECTION_REPORT: "size(split(examples, ', ')) = indicator_count",
        tables.TIER_REPORT: "avg_esg_score between min_esg_score and max_esg_score",
        tables.BAD_CELLS: "cell_text in ('..', 'NaN', '1e999', '1,204.5', '3d', '1\\t')",
        tables.MISSING_INDICATOR_ROWS: "indicator_code is null",
        tables.MISSING_COUNTRY_ROWS: "country_code is null",
        tables.NAME_CONFLICT_REPORT: "name_count = 2",
        tables.OVERFLOW_REPORT: "indicator_code in ('E.HUGE', 'G.WILD')",
    }
    for table, condition in conditions.items():
        assert set(to_multiset(warehouse.read(table).selectExpr(condition))) == {
            (True,)
        }, table.name


def test_failed_rerun_does_not_publish_and_can_resume(spark, inputs, warehouse):
    with pytest.raises(Exception, match="the disk is full"):
        run_refresh(
            inputs, FailingWarehouse(spark, warehouse.location, tables.NORMALIZED)
        )
    with pytest.raises(Exception, match="the disk is full"):
        run_refresh(
            inputs, FailingWarehouse(spark, warehouse.location, tables.FINAL_SCORES)
        )

    restarted = Warehouse(spark, warehouse.location)
    output_tables = [
        tables.LONG_PANEL,
        tables.DIRECTIONS,
        tables.NORMALIZED,
        tables.FINAL_SCORES,
    ]
    assert all(
        restarted.folders(table) == warehouse.folders(table) for table in output_tables
    )
    assert run_refresh(inputs, restarted) == ["final_scores", "reports"]
    for table in output_tables:
        assert restarted.folders(table) != warehouse.folders(table)
        assert to_multiset(restarted.read(table)) == to_multiset(warehouse.read(table))


def test_incomplete_refresh_restarts_when_config_changes(spark, inputs, tmp_path):
    with pytest.raises(OverflowError, match="too large"):
        run_refresh(
            inputs,
            Warehouse(spark, str(tmp_path)),
            replace(DEFAULT, on_overflow="error"),
        )
    assert run_refresh(inputs, Warehouse(spark, str(tmp_path)))[0] == "indicators"


def test_reconciliation_detects_missing_row(inputs, warehouse):
    reconcile(inputs, warehouse)
    warehouse.replace(tables.BAD_CELLS, warehouse.read(tables.BAD_CELLS).offset(1))
    with pytest.raises(RowCountMismatchError, match="unreadable_cells"):
        reconcile(inputs, warehouse)


def test_report_raises_when_source_tables_are_missing(spark, awkward_folder, tmp_path):
    with pytest.raises(LookupError, match="no published table"):
        reports.coverage_summary(spark, awkward_folder, str(tmp_path))
