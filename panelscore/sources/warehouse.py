"""A directory of Parquet tables with atomic multi-table commits.

Every write goes to a new subfolder. A small numbered commit file then lists the subfolders
that make up each table::

    <location>/<table>/write=<id>/[<partition>=<value>/]part-*.parquet
    <location>/_commits/0000000007.json

Readers use the latest commit, so they never see a partially written table, and a job may read
the table it is replacing. Files are never overwritten or deleted. Only one writer is supported
at a time.

After a commit that affects persistent views, the views are updated in the catalog and a success
marker is written. If the marker is missing when the warehouse is opened, the update is retried.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from panelscore.operators.keys import validate_primary_key
from panelscore.operators.layout import (
    cluster_by_keys,
    repartition_by_size,
    is_large,
    partition_sizes,
)
from panelscore.session import run_concurrently, unsorted_writes
from panelscore.sources import catalog_views, lineage
from panelscore.sources.files import Folder
from panelscore.sources.scratch import scratch_path

# Tombstone prefix: marks an entry in a table's folder list as a logically deleted file.
RETIRED = "-"
# Optional column holding the path of the file each row was read from.
FILE_COLUMN = "stored_in"

_VIEWS_MARKER = "lasting_views"
# Write ID suffix indicating that the rows are sorted by the table's ``cluster_by`` columns.
_CLUSTERED = "_clustered"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Table:
    """The definition of a stored table.

    Attributes:
        schema: Column names and types, as DDL. Rows are cast to this schema on write.
        key: Primary key columns, validated as unique and non-null before each write.
        partition_by: Integer partition column, with one folder per value.
        cluster_by: Columns used to split and sort files, so that filters on them can skip
            files and row groups.
        sparse: Whether the rows are a small subset of a large input and need rebalancing to
            avoid writing one tiny file per task.
    """

    name: str
    schema: str
    key: tuple[str, ...] = ()
    partition_by: str | None = None
    cluster_by: tuple[str, ...] = ()
    sparse: bool = False

    @cached_property
    def types(self) -> dict[str, str]:
        """Mapping of column name to data type."""
        return {
            f.name: f.dataType.simpleString() for f in StructType.fromDDL(self.schema)
        }

    @property
    def file_sql(self) -> str:
        """SQL expression for a row's source file path, relative to the table's folder."""
        return f"substring_index(_metadata.file_path, '/', {-3 if self.partition_by else -2})"

    def live_parts(self, folders: list[str]) -> tuple[list[str], str]:
        """Return the subfolders to read and a SQL predicate that excludes tombstoned files."""
        tombstoned = [f"'{name[1:]}'" for name in folders if name.startswith(RETIRED)]
        predicate = (
            f"{self.file_sql} not in ({', '.join(tombstoned)})"
            if tombstoned
            else "true"
        )
        return [name for name in folders if not name.startswith(RETIRED)], predicate

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the schema's columns in order and cast them to the declared types."""
        return df.selectExpr(
            *[f"cast({c} as {dtype}) as {c}" for c, dtype in self.types.items()]
        )

    def arrange(
        self, df: DataFrame, sizes: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Repartition rows to produce evenly sized files, regardless of partition skew.

        Passing ``sizes``, the expected row count per partition, avoids a counting or sampling pass.
        """
        if self.cluster_by:
            return cluster_by_keys(df, self.partition_by, self.cluster_by, sizes)
        if self.partition_by:
            sizes = partition_sizes(df, self.partition_by) if sizes is None else sizes
            return repartition_by_size(df, self.partition_by, sizes)
        return df.hint("rebalance") if self.sparse else df


class Warehouse:
    """A snapshot of a location's tables at the last commit seen. Reopen it to see later commits."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, location or scratch_path(spark, "warehouse"))
        self.location = self._folder.location
        self._commit = self._latest_commit()
        self._catch_up(self._finish_publication())

    def _catch_up(self, databases: list[str]) -> None:
        """Update these databases' views again if a writer committed during the last update."""
        while databases and (latest := self._latest_commit()) != self._commit:
            self._commit = latest
            for database in databases:
                self.switch_views(database)

    def _latest_commit(self) -> dict[str, Any]:
        commit_files = [
            name for name in self._folder.names("_commits") if name.endswith(".json")
        ]
        if not commit_files:
            return {"number": 0, "tables": {}, "marks": {}}
        return json.loads(self._folder.read_text(f"_commits/{commit_files[-1]}"))

    def has(self, table: Table) -> bool:
        """Return whether the table has been published."""
        return table.name in self._commit["tables"]

    def require(self, *tables: Table) -> None:
        """Raise :class:`LookupError` unless all these tables have been published."""
        if missing := [table.name for table in tables if not self.has(table)]:
            raise LookupError(
                f"{self.location} has no published table {', '.join(missing)}"
            )

    def folders(self, table: Table) -> list[str]:
        """Return the published table's subfolders and file tombstones."""
        return self._commit["tables"].get(table.name, [])

    def mark(self, name: str, default: Any = None) -> Any:
        """Return a metadata marker committed with the tables, or ``default`` if it is unset."""
        return self._commit["marks"].get(name, default)

    def read(self, table: Table) -> DataFrame:
        """Read a published table."""
        self.require(table)
        return self.read_folders(table, self.folders(table))

    def links(self) -> list[lineage.LineageEdge]:
        """Return the lineage edges between derived tables and their sources."""
        edges = lineage.links(self._commit["tables"], self._commit["marks"])
        return [edge for edge in edges if edge.table_name != edge.source_name]

    def require_replaceable(self, *tables: Table) -> None:
        """Fail fast if replacing only these tables would break a downstream dependency."""
        names = {table.name for table in tables}
        other_edges = (edge for edge in self.links() if edge.table_name not in names)
        lineage.check_broken_dependencies(
            edge for edge in other_edges if edge.source_name in names
        )

    def draft(self) -> Draft:
        """Begin a transaction. When used as a context manager, it commits on success."""
        return Draft(self)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace one table and read it back."""
        with self.draft() as draft:
            draft.replace(table, df)
        return self.read(table)

    def seed(self, table: Table, df: DataFrame) -> None:
        """Initialize a table from ``df`` unless it has already been published.

        Large inputs that need no clustering are written without a shuffle.
        """
        if not self.has(table):
            with self.draft() as draft:
                draft.replace(
                    table, df, arranged=not table.cluster_by and is_large(df.count())
                )

    def writes(self, table: Table) -> set[str]:
        """Return the paths of the write directories referenced by the published table."""
        root = f"{self.location}/{table.name}"
        folders, _ = table.live_parts(self.folders(table))
        return {f"{root}/{folder.split('/')[0]}" for folder in folders}

    def unused_writes(self, table: Table) -> set[str]:
        """Return a table's unreferenced write directories, for a retention job to expire.

        These include uncommitted writes, so call this only when no job is running or unfinished.
        """
        root = f"{self.location}/{table.name}"
        return {
            f"{root}/{name}" for name in self._folder.names(table.name)
        } - self.writes(table)

    def read_folders(
        self, table: Table, folders: list[str], with_file: bool = False
    ) -> DataFrame:
        """Read the given subfolders of a table, adding ``FILE_COLUMN`` if ``with_file`` is set."""
        folders, is_live = table.live_parts(folders)
        if not folders:
            empty_df = self.spark.range(0).selectExpr(
                *[f"null as {name}" for name in table.types]
            )
            df = table.conform(empty_df).limit(0)
            file_expr = "string(null)"
        else:
            root = f"{self.location}/{table.name}"
            reader = self.spark.read.schema(table.schema).option("basePath", root)
            df = reader.parquet(*[f"{root}/{name}" for name in folders])
            file_expr = table.file_sql
        return df.filter(is_live).selectExpr(
            *table.types, *[f"{file_expr} as {FILE_COLUMN}"] * with_file
        )

    def write_folders(self, table: Table, df: DataFrame) -> list[str]:
        """Write rows to a new, uncommitted directory and return the new subfolders."""
        write_dir = f"write=w{uuid.uuid4().hex}{_CLUSTERED if table.cluster_by else ''}"
        path = f"{table.name}/{write_dir}"
        with unsorted_writes(df.sparkSession):
            df.write.parquet(f"{self.location}/{path}", partitionBy=table.partition_by)
        if not table.partition_by:
            return [write_dir]
        return [
            f"{write_dir}/{name}" for name in self._folder.names(path) if "=" in name
        ]

    def file_count(self, table: Table, folder: str) -> int:
        """Count the Parquet files in one of a table's subfolders."""
        return self._folder.count(f"{table.name}/{folder}", "*.parquet")

    def commit(self, tables: Mapping[str, list[str]], marks: Mapping[str, Any]) -> None:
        """Atomically commit new table subfolders and markers, then update the persistent views.

        The commit is rejected if it would leave a table out of sync with a ``bound_to`` source.
        """
        commit = {
            "number": self._commit["number"] + 1,
            "tables": {**self._commit["tables"], **tables},
            "marks": {**self._commit["marks"], **marks},
        }
        edges = lineage.links(commit["tables"], commit["marks"])
        lineage.check_broken_dependencies(edge for edge in edges if not edge.is_current)
        views = commit["marks"].get(_VIEWS_MARKER)
        if views and (_VIEWS_MARKER in marks or tables.keys() & views["tables"].keys()):
            commit["marks"][_VIEWS_MARKER] = {**views, "commit": commit["number"]}
        commit_json = json.dumps(commit)
        self._folder.create_text(f"_commits/{commit['number']:010d}.json", commit_json)
        self._commit = json.loads(commit_json)
        self._finish_publication()

    @property
    def databases(self) -> list[str]:
        """The databases in which the warehouse maintains persistent views."""
        return self.mark(_VIEWS_MARKER, {}).get("databases", [])

    def _finish_publication(self) -> list[str]:
        """Update views in databases with no success marker and return the updated databases."""
        updated_databases = []
        for database in self.databases:
            marker_path = f"_commits/{self.mark(_VIEWS_MARKER)['commit']:010d}.{database}.published"
            if self._folder.has(marker_path):
                continue
            if not self.spark.catalog.databaseExists(database):
                log.warning(
                    "the views in %s wait for a job whose catalog has them", database
                )
                continue
            self.switch_views(database)
            updated_databases.append(database)
            with suppress(FileExistsError):
                self._folder.create_text(marker_path, "")
        return updated_databases

    def restore_views(self) -> None:
        """Recreate the persistent views in each registered database that exists in the catalog."""
        databases = list(filter(self.spark.catalog.databaseExists, self.databases))
        for database in databases:
            self.switch_views(database)
        self._catch_up(databases)

    def switch_views(self, database: str) -> None:
        """Point one database's persistent views at the committed tables."""
        views = self.mark(_VIEWS_MARKER)
        table_queries = {}
        for name, (schema, partition_by) in views["tables"].items():
            table = Table(name, schema, partition_by=partition_by)
            folders, is_live = table.live_parts(self.folders(table))
            source_sql = catalog_views.register_partitions(
                self.spark,
                database,
                f"{self.location}/{name}",
                schema,
                partition_by,
                folders,
            )
            table_queries[name] = (
                f"select {', '.join(table.types)} from {source_sql} and {is_live}"
            )
        catalog_views.switch_views(
            self.spark, database, views["queries"], table_queries
        )


class Draft:
    """Staged changes to tables and markers, invisible to other readers until committed."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.tables: dict[str, list[str]] = {}
        self.marks: dict[str, Any] = {}

    def __enter__(self) -> Draft:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is None and (self.tables or self.marks):
            self.warehouse.commit(self.tables, self.marks)

    def folders(self, table: Table) -> list[str]:
        """Return a table's subfolders and file tombstones, including staged changes."""
        return self.tables.get(table.name, self.warehouse.folders(table))

    def is_clustered(self, table: Table) -> bool:
        """Return whether all of a table's data was written with clustering."""
        return all(_CLUSTERED in folder for folder in self.folders(table))

    def as_stored(self, table: Table) -> Table:
        """Return the table definition, clearing ``cluster_by`` if the data is not clustered."""
        return table if self.is_clustered(table) else replace(table, cluster_by=())

    def _write(self, table: Table, df: DataFrame, arranged: bool = False) -> list[str]:
        df = table.conform(df)
        if table.key:
            validate_primary_key(df, table.key, table.name)
        return self.warehouse.write_folders(
            table, df if arranged else table.arrange(df)
        )

    def read(self, table: Table, with_file: bool = False) -> DataFrame:
        """Read a table, including staged changes. The result is empty if it was never written."""
        return self.warehouse.read_folders(table, self.folders(table), with_file)

    def trace(
        self,
        table: Table,
        bound_to: Iterable[Table] = (),
        based_on: Iterable[Table] = (),
    ) -> None:
        """Record lineage between the current versions of a table and its sources.

        A later commit that changes the table or a ``bound_to`` source must record lineage again.
        """
        hard_dependencies, soft_dependencies = (
            {source.name: self.folders(source) for source in sources}
            for sources in ([table, *bound_to], based_on)
        )
        self.marks.update(
            lineage.build_lineage_marker(
                table.name, hard_dependencies, soft_dependencies
            )
        )

    def define_views(
        self,
        databases: Iterable[str],
        queries: Mapping[str, str],
        tables: Iterable[Table],
    ) -> None:
        """Define persistent views that are updated whenever any job changes their source tables.

        Queries reference each of the ``tables`` with a ``{name}`` placeholder.
        """
        self.marks[_VIEWS_MARKER] = {
            "databases": sorted(databases),
            "queries": dict(queries),
            "tables": {
                table.name: [table.schema, table.partition_by] for table in tables
            },
        }

    def replace(self, table: Table, df: DataFrame, arranged: bool = False) -> None:
        """Replace a table. Set ``arranged`` to skip the shuffle if ``df`` has the target layout."""
        self.tables[table.name] = self._write(table, df, arranged)

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> None:
        """Replace several tables concurrently."""
        run_concurrently(
            self.spark, *[partial(self.replace, *item) for item in table_dfs.items()]
        )

    def replace_partitions(
        self,
        table: Table,
        df: DataFrame,
        partition_values: Iterable[int],
        arranged: bool = False,
    ) -> None:
        """Replace the given partitions, leaving files in other partitions untouched."""
        replaced = {f"{table.partition_by}={value}" for value in partition_values}
        written = self._write(table, df, arranged)
        if unexpected := [
            folder for folder in written if folder.split("/")[1] not in replaced
        ]:
            raise ValueError(
                f"rows for {table.name} fall outside the partitions named: {unexpected}"
            )
        retained = [
            folder
            for folder in self.folders(table)
            if folder.split("/")[1] not in replaced
        ]
        self.tables[table.name] = retained + written

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to a table that has no primary key."""
        if table.key:
            raise ValueError(f"appending could break the key of {table.name}")
        self.tables[table.name] = self.folders(table) + self._write(table, df)
