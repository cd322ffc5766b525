"""Readers for publishers' release and metadata files: UTF-8 CSV with quotes escaped by doubling."""

import logging
import re
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from panelscore.operators.joins import join_lookup
from panelscore.sources.schemas import (
    HEADER_MARKER,
    LINE_KEY,
    RELEASE_FIELDS,
    RELEASE_YEARS,
    SCHEMAS,
)
from panelscore.sources.scratch import checkpointed, materialize_to_parquet

MAX_MALFORMED_RATIO_SETTING = "spark.panelscore.maxMalformedShare"
DEFAULT_MAX_MALFORMED_RATIO = 0.5

_BLOCK_KEY = ["file_path", "file_block_start"]
_CSV_OPTIONS = {"quote": '"', "escape": '"', "encoding": "UTF-8"}

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'

log = logging.getLogger(__name__)


class UnreadableReleaseError(ValueError):
    """Raised when a release has unexpected year columns or too many malformed lines."""


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def read_csv_with_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns in ``schema`` from CSV files that share the same header.

    Extra columns and any column order are allowed. Fields may span lines and a byte-order mark
    is ignored. Reading fails if the header is missing a column or a record has the wrong number
    of fields.
    """
    options = {**_CSV_OPTIONS, "header": True, "recursiveFileLookup": True}
    schema_fields = {field.name: field for field in StructType.fromDDL(schema)}
    header = [name.lower() for name in spark.read.options(**options).csv(path).columns]
    if header and (missing := [name for name in schema_fields if name not in header]):
        raise ValueError(f"the header of {path} lacks {', '.join(missing)}")
    fields = [
        schema_fields.get(name, StructField(name, StringType()))
        for name in header or schema_fields
    ]
    reader = spark.read.schema(StructType(fields)).options(**options, multiLine=True)
    # A single file's header was validated above. With multiple files, Spark must check each one.
    is_single_file = len(_files(spark, path)) == 1
    return reader.csv(path, enforceSchema=is_single_file, mode="FAILFAST").select(
        *schema_fields
    )


def _files(spark: SparkSession, path: str) -> list[str]:
    input_files = spark.read.text(path, recursiveFileLookup=True).inputFiles()
    return [_escape_glob(unquote(file)) for file in input_files]


def read_metadata_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read and union a small number of indicator metadata files whose headers may differ."""
    files = _files(spark, path) or [path]
    dfs = [read_csv_with_header(spark, file, SCHEMAS["series_meta"]) for file in files]
    return reduce(DataFrame.union, dfs)


def _read_lines_with_blocks(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text lines with their file block and a ``row`` ID that is consecutive per block."""
    escaped_paths = [_escape_glob(path) for path in paths]
    return spark.read.text(
        escaped_paths, lineSep="\n", recursiveFileLookup=True
    ).select(
        *[f"_metadata.{name}" for name in _BLOCK_KEY],
        F.expr("url_decode(replace(_metadata.file_name, '+', '%2B')) as file_name"),
        F.col("value").alias("line_text"),
        F.monotonically_increasing_id().alias("row"),
    )


def _add_line_numbers(lines_df: DataFrame, line_counts_df: DataFrame) -> DataFrame:
    """Convert ``row`` IDs to line numbers within each file.

    ``lines_df`` may be a subset of the lines, but ``line_counts_df`` must cover complete blocks,
    with a ``lines`` count and the maximum ``row`` for each group of lines.
    """
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    offsets_df = (
        line_counts_df.groupBy(*_BLOCK_KEY)
        .agg(F.sum("lines").alias("lines"), F.max("row").alias("last_row"))
        .select(*_BLOCK_KEY, (cumulative_lines - F.col("last_row")).alias("shift"))
    )
    joined_df = join_lookup(lines_df, checkpointed(offsets_df), _BLOCK_KEY)
    return joined_df.selectExpr("file_name", "row + shift as line_no", "line_text")


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read text files into the ``release_lines`` schema. Large files are split into blocks."""
    lines_df = materialize_to_parquet(_read_lines_with_blocks(spark, paths))
    return _add_line_numbers(lines_df, lines_df.withColumn("lines", F.lit(1)))


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed lines of wide CSV files, including headers, into the ``wide_import`` schema.

    Use :func:`find_malformed_lines` to get the rejected lines.
    """
    return _parse_fields(_read_lines_with_blocks(spark, [path]).select("line_text"))


def find_malformed_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the lines :func:`read_wide_csv` rejects, in :func:`select_malformed_lines` format.

    Scans the files once. Well-formed lines are only counted per block, so the full input is never
    materialized or shuffled. Raises :class:`UnreadableReleaseError` if the malformed ratio among
    non-empty lines exceeds ``spark.panelscore.maxMalformedShare``, so that files in the wrong
    layout cannot overwrite a panel with a nearly empty one. Also raises if a header's years differ
    from the expected years, since every value would be stored under the wrong year.
    """
    lines_df = _with_cleaned_record(_read_lines_with_blocks(spark, [path]))
    malformed_key = F.when(~F.col("whole"), F.struct("row", "line_text")).alias("bad")
    line_counts_df = materialize_to_parquet(
        lines_df.groupBy(*_BLOCK_KEY, "file_name", malformed_key).agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("record") != "").alias("filled"),
            F.max("row").alias("row"),
            F.bool_or(_is_mismatched_year_header()).alias("other_years"),
        )
    )
    is_malformed = F.col("bad").isNotNull()
    malformed_count, non_empty_count, mismatched_file = line_counts_df.agg(
        F.sum(F.when(is_malformed, F.col("filled"))),
        F.sum("filled"),
        F.min(F.when(F.col("other_years"), F.col("file_path"))),
    ).first()
    if mismatched_file:
        years = f"{RELEASE_YEARS[0]} to {RELEASE_YEARS[-1]}"
        raise UnreadableReleaseError(
            f"the header of {mismatched_file} doesn't name {years} in order"
        )
    max_ratio = float(
        spark.conf.get(MAX_MALFORMED_RATIO_SETTING, str(DEFAULT_MAX_MALFORMED_RATIO))
    )
    if malformed_count and malformed_count > max_ratio * non_empty_count:
        raise UnreadableReleaseError(
            f"{malformed_count} of the {non_empty_count} lines of {path} are malformed"
        )
    if malformed_count:
        log.warning(
            "%d of the %d lines of %s are malformed and left out",
            malformed_count,
            non_empty_count,
            path,
        )
    malformed_df = line_counts_df.filter(is_malformed).select(
        *_BLOCK_KEY, "file_name", "bad.*"
    )
    return select_malformed_lines(_add_line_numbers(malformed_df, line_counts_df))


def _is_mismatched_year_header() -> Column:
    """Return a predicate matching well-formed headers that list years other than ``RELEASE_YEARS``."""
    is_header = F.col("whole") & F.col("record").rlike(rf'\A"?{HEADER_MARKER}"?,')
    years = F.array_distinct(F.regexp_extract_all("record", F.lit("([0-9]{4})")))
    return is_header & ~F.array_join(years, " ").isin(
        "", " ".join(map(str, RELEASE_YEARS))
    )


def _with_cleaned_record(lines_df: DataFrame) -> DataFrame:
    """Add ``record`` (the line without a BOM or trailing CR) and ``whole`` (true if well-formed)."""
    record = F.regexp_replace("line_text", r"\A\x{FEFF}|\r\z", "")
    record_pattern = (
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{len(RELEASE_FIELDS) - 1}}}\z"
    )
    return lines_df.withColumn("record", record).withColumn(
        "whole", F.col("record").rlike(record_pattern)
    )


def _parse_fields(lines_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    fields = F.from_csv("record", SCHEMAS["wide_import"], _CSV_OPTIONS)
    # The inline generator stops downstream filters from reparsing the line for each field they use.
    return (
        _with_cleaned_record(lines_df)
        .filter("whole")
        .select(*passthrough_cols, F.inline(F.array(fields)))
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the well-formed lines of a wide release, keeping ``file_name`` and ``line_no``."""
    return _parse_fields(lines_df, *LINE_KEY)


def select_malformed_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines with a ``reason`` of ``empty``, ``field_count`` or ``quoting``."""
    record = F.col("record")
    reason = (
        F.when(record == "", "empty")
        .when(
            record.rlike(rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"), "field_count"
        )
        .otherwise("quoting")
    )
    return (
        _with_cleaned_record(lines_df)
        .filter("not whole")
        .select(*lines_df.columns, reason.alias("reason"))
    )
