"""Publish the dashboard and drill-down views over the committed tables, always as a pair."""

import hashlib
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import DEFAULT, ScoringConfig
from panelscore.operators import views
from panelscore.sources import tables
from panelscore.sources.catalog_views import sql_string_literal
from panelscore.sources.warehouse import Draft, Table, Warehouse

DASHBOARD_VIEW = "scores_dashboard"
DRILLDOWN_VIEW = "drilldown_detail"

_METHOD_MARKER = "method"
_VIEW_SOURCE_TABLES = (tables.FINAL_SCORES, tables.NORMALIZED, tables.DIRECTIONS)


def begin_publication(
    warehouse: Warehouse, config: ScoringConfig, database: str | None = None
) -> Draft:
    """Begin a transaction that publishes scores along with the config used to compute them.

    Both views are persisted in ``database``, which must exist, and in any databases registered by
    earlier jobs, so that other sessions and BI tools can query them.
    """
    if database and not warehouse.spark.catalog.databaseExists(database):
        raise LookupError(f"the catalog has no database {database}")
    draft = warehouse.draft()
    draft.marks[_METHOD_MARKER] = asdict(config)
    if databases := {*warehouse.databases, *filter(None, [database])}:
        draft.define_views(databases, _build_view_queries(config), _VIEW_SOURCE_TABLES)
    return draft


def register_view_database(warehouse: Warehouse, database: str) -> None:
    """Persist both views of the published scores in an additional database, which must exist."""
    warehouse.require(*_VIEW_SOURCE_TABLES)
    draft = begin_publication(warehouse, get_published_config(warehouse), database)
    if database not in warehouse.databases:
        warehouse.commit(draft.tables, draft.marks)


def _build_view_queries(config: ScoringConfig) -> dict[str, str]:
    def build_select(columns: list[str], table: Table) -> str:
        return f"select {', '.join(columns)} from {{{table.name}}}"

    return {
        DASHBOARD_VIEW: build_select(
            views.dashboard_columns(config), tables.FINAL_SCORES
        ),
        DRILLDOWN_VIEW: (
            f"{build_select(views.drilldown_columns(config), tables.NORMALIZED)}"
            f" left join ({build_select(views.EXPLANATION_COLUMNS, tables.DIRECTIONS)}) using (indicator_code)"
        ),
    }


def get_published_config(warehouse: Warehouse) -> ScoringConfig:
    """Return the config used for the published scores, or the default if there are none."""
    return ScoringConfig.from_dict(warehouse.mark(_METHOD_MARKER, {}))


def get_warehouse_database(warehouse: Warehouse) -> str:
    """Create a database inside the warehouse if needed and return its location-derived name."""
    database = (
        f"panelscore_{hashlib.sha256(warehouse.location.encode()).hexdigest()[:12]}"
    )
    location_sql = sql_string_literal(f"{warehouse.location}/_catalog")
    warehouse.spark.sql(
        f"create database if not exists {database} location {location_sql}"
    )
    return database


def read_persistent_views(
    spark: SparkSession, database: str
) -> tuple[DataFrame, DataFrame]:
    """Read the dashboard and drill-down views from the catalog by name."""
    return tuple(
        spark.table(f"{database}.{name}") for name in (DASHBOARD_VIEW, DRILLDOWN_VIEW)
    )


def _publish_to_session(warehouse: Warehouse, config: ScoringConfig) -> None:
    """Replace the temp views, dropping any with no source table to avoid serving a stale panel."""
    read = warehouse.read
    catalog = warehouse.spark.catalog
    if warehouse.has(tables.NORMALIZED):
        drilldown_df = views.drilldown(
            read(tables.NORMALIZED), read(tables.DIRECTIONS), config
        )
        drilldown_df.createOrReplaceTempView(DRILLDOWN_VIEW)
    else:
        catalog.dropTempView(DRILLDOWN_VIEW)
    if warehouse.has(tables.FINAL_SCORES):
        views.dashboard(read(tables.FINAL_SCORES), config).createOrReplaceTempView(
            DASHBOARD_VIEW
        )
    else:
        catalog.dropTempView(DASHBOARD_VIEW)


def publish_dashboard(
    warehouse: Warehouse, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Replace this session's temp views and return the dashboard view."""
    warehouse.require(tables.FINAL_SCORES)
    _publish_to_session(warehouse, config)
    return warehouse.spark.table(DASHBOARD_VIEW)


def publish_drilldown(
    warehouse: Warehouse, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Replace this session's temp views and return the drill-down view."""
    warehouse.require(tables.NORMALIZED)
    _publish_to_session(warehouse, config)
    return warehouse.spark.table(DRILLDOWN_VIEW)
