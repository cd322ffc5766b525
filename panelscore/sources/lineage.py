"""Lineage tracking and staleness checks for derived tables.

A table's lineage (its *origin*) records the version of every stored table it was built from. A
*bound* source may only change together with the derived table, as with the normalized and final
tables. Unbound sources, such as the long panel, may change independently, which leaves the derived
table stale until it is rebuilt.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping
from typing import Any, NamedTuple

_MARKER_PREFIX = "origin:"


class InconsistentPublicationError(RuntimeError):
    """Raised when a change would leave tables that are published together inconsistent."""


class LineageEdge(NamedTuple):
    """A table's dependency on one source, with the source's recorded and current versions."""

    table_name: str
    source_name: str
    is_bound: bool
    derived_from: str
    now_stored: str

    @property
    def is_current(self) -> bool:
        """Whether the source is unchanged since the table was built."""
        return self.derived_from == self.now_stored


def compute_version(folders: Iterable[str]) -> str:
    """Return a short hash of a table's write folders that identifies the version of its data."""
    return hashlib.sha256("\n".join(sorted(folders)).encode()).hexdigest()[:16]


def build_lineage_marker(
    table_name: str,
    bound_sources: Mapping[str, list[str]],
    unbound_sources: Mapping[str, list[str]],
) -> dict[str, Any]:
    """Build the marker that records a table's lineage, given the folders of its sources."""
    sources = {**unbound_sources, **bound_sources}
    lineage = {
        source: [source in bound_sources, compute_version(folders)]
        for source, folders in sources.items()
    }
    return {f"{_MARKER_PREFIX}{table_name}": lineage}


def links(
    table_folders: Mapping[str, list[str]], markers: Mapping[str, Any]
) -> Iterator[LineageEdge]:
    """Yield each lineage edge in ``markers``, with current versions from ``table_folders``."""
    for marker, lineage in markers.items():
        if marker.startswith(_MARKER_PREFIX):
            for source, (is_bound, recorded_version) in lineage.items():
                current_version = compute_version(table_folders.get(source, []))
                yield LineageEdge(
                    marker.removeprefix(_MARKER_PREFIX),
                    source,
                    is_bound,
                    recorded_version,
                    current_version,
                )


def check_broken_dependencies(broken_edges: Iterable[LineageEdge]) -> None:
    """Raise :class:`InconsistentPublicationError` if any broken edge has a bound source."""
    errors = [
        (
            f"{edge.table_name} would have no known origin"
            if edge.table_name == edge.source_name
            else f"{edge.table_name} would no longer match {edge.source_name}"
        )
        for edge in broken_edges
        if edge.is_bound
    ]
    if errors:
        raise InconsistentPublicationError(
            f"{'; '.join(errors)}. Run a job that rebuilds them together."
        )
