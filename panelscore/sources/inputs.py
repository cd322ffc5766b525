"""Readers for the tables in the input folder."""

import hashlib
import logging
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelscore.config import STANDARD_OVERRIDES
from panelscore.operators.catalog import overrides_to_df
from panelscore.sources import csv_files
from panelscore.sources.files import Folder
from panelscore.sources.schemas import RELEASE_FIELDS, SCHEMAS

_WIDE_IMPORT_CSV = "wide_import.csv"

log = logging.getLogger(__name__)


def read_input_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read table ``name`` as CSV with a header if ``path`` ends in ``.csv``, otherwise as Parquet."""
    if not path.endswith(".csv"):
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    if name == "series_meta":
        return csv_files.read_metadata_csv(spark, path)
    return csv_files.read_csv_with_header(spark, path, SCHEMAS[name])


@dataclass(frozen=True)
class Inputs:
    """An input folder with one ``<name>.parquet`` or ``<name>.csv`` file or subfolder per table."""

    spark: SparkSession
    location: str

    @cached_property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.location)

    def _entry(self, name: str) -> str | None:
        return next(filter(self._folder.has, (f"{name}.parquet", f"{name}.csv")), None)

    def fingerprint(self, names: Iterable[str], constants: object = None) -> str:
        """Hash the tables' file metadata and ``constants`` to detect changes to either."""
        file_stats = [
            self._folder.stamp(entry) for entry in map(self._entry, names) if entry
        ]
        return hashlib.sha256(repr((file_stats, constants)).encode()).hexdigest()

    def file_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes, without scanning its rows."""
        entry = self._entry(name)
        return sum(size for _, size, _ in self._folder.stamp(entry)) if entry else 0

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema. Overrides default to ``STANDARD_OVERRIDES``."""
        entry = self._entry(name)
        if entry is None and name == "direction_overrides":
            log.warning(
                "%s has no %s; using the standard overrides", self.location, name
            )
            return overrides_to_df(self.spark, STANDARD_OVERRIDES)
        if entry is None:
            raise FileNotFoundError(
                f"{self.location} has neither {name}.parquet nor {name}.csv"
            )
        path = f"{self._folder.location}/{entry}"
        if name == "wide_import":
            return self._read_release(path)
        return read_input_table(self.spark, path, name)

    @cached_property
    def malformed_import_lines(self) -> DataFrame | None:
        """The malformed lines rejected from the wide import, or ``None`` if it is not CSV."""
        if self._entry("wide_import") != _WIDE_IMPORT_CSV:
            return None
        return csv_files.find_malformed_lines(
            self.spark, f"{self._folder.location}/{_WIDE_IMPORT_CSV}"
        )

    def _read_release(self, path: str) -> DataFrame:
        """Read a wide release, validating CSV first. Year column names are kept for reshaping."""
        if self.malformed_import_lines is not None:
            return csv_files.read_wide_csv(self.spark, path)
        release_df = self.spark.read.parquet(path)
        if release_df.dtypes != [(field, "string") for field in RELEASE_FIELDS]:
            return release_df
        return self.spark.read.schema(SCHEMAS["wide_import"]).parquet(path)
