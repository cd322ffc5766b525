"""Persistent catalog views over stored tables that switch to new data atomically.

Each table directory is registered as an external table with one partition per write. Adding
partitions does not affect readers, because each view filters on an explicit partition list. A
single view, ``publication``, unions the rows of all public views, and each public view selects
its own rows from it. Redefining that view switches them all at once, so a failed job cannot leave
a partial switch. Spark prunes the unused union branches, and filter pushdown still applies.
"""

import hashlib
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import SparkSession

_PUBLICATION_VIEW = "publication"


def sql_string_literal(text: str) -> str:
    """Escape and quote text as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_partitions(
    spark: SparkSession,
    database: str,
    root: str,
    schema: str,
    partition_by: str | None,
    folders: Sequence[str],
) -> str:
    """Register subfolders as catalog partitions and return ``<table> where <partition filter>``."""
    table_hash = hashlib.sha256(f"{root} {schema}".encode()).hexdigest()[:8]
    table_name = f"{database}.files_of_{root.rpartition('/')[2]}_{table_hash}"
    spark.sql(
        f"create table if not exists {table_name} ({schema}, write string) using parquet"
        f" partitioned by ({', '.join(filter(None, ['write', partition_by]))})"
        f" location {sql_string_literal(root)}"
    )
    if not folders:
        return f"{table_name} where false"

    partition_specs = []
    values_by_write = defaultdict(list)
    for folder in folders:
        write_spec, _, partition = folder.partition("/")
        write_spec = f"write = '{write_spec.removeprefix('write=')}'"
        partition_specs.append(
            f"partition ({', '.join(filter(None, [write_spec, partition]))})"
        )
        values_by_write[write_spec].append(partition.partition("=")[2])
    spark.sql(f"alter table {table_name} add if not exists {' '.join(partition_specs)}")
    predicates = [
        (
            f"{write_spec} and {partition_by} in ({', '.join(values)})"
            if partition_by
            else write_spec
        )
        for write_spec, values in values_by_write.items()
    ]
    return f"{table_name} where ({' or '.join(predicates)})"


def switch_views(
    spark: SparkSession,
    database: str,
    queries: Mapping[str, str],
    tables: Mapping[str, str],
) -> None:
    """Create or redefine views. ``tables`` maps each ``{name}`` query placeholder to its SQL.

    Columns with the same name must have the same type in all views.
    """
    resolved_queries = {
        view: re.sub(r"\{(\w+)\}", lambda match: f"({tables[match[1]]})", query)
        for view, query in queries.items()
    }
    view_columns = {
        view: spark.sql(query).columns for view, query in resolved_queries.items()
    }
    all_columns = dict.fromkeys(
        name for names in view_columns.values() for name in names
    )

    def build_union_branch(view: str) -> str:
        select_exprs = [
            name if name in view_columns[view] else f"null as {name}"
            for name in all_columns
        ]
        return f"select '{view}' as view_name, {', '.join(select_exprs)} from ({resolved_queries[view]})"

    publication_view = f"{database}.{_PUBLICATION_VIEW}"
    _create_or_alter_view(
        spark, publication_view, " union all ".join(map(build_union_branch, queries))
    )
    for view, names in view_columns.items():
        view_query = f"select {', '.join(names)} from {publication_view} where view_name = '{view}'"
        _create_or_alter_view(spark, f"{database}.{view}", view_query)


def _create_or_alter_view(spark: SparkSession, view: str, query: str) -> None:
    # Avoid CREATE OR REPLACE: Spark drops the view first, so a reader could find it missing.
    spark.sql(
        f"{'alter' if spark.catalog.tableExists(view) else 'create'} view {view} as {query}"
    )
