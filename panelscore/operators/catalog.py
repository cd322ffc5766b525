"""Derive each indicator's pillar, direction and footnotes from the metadata."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelscore.config import DEFAULT, HIGHER_BETTER, LOWER_BETTER, ScoringConfig
from panelscore.functions.rules import first_match
from panelscore.operators.joins import join_lookup
from panelscore.sources.schemas import SCHEMAS
from panelscore.sources.scratch import checkpointed

Overrides = DataFrame | Iterable[tuple[str, str, str]]


def classify_topics(metadata: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Add ``esg_category`` by matching each row's topic against the topic rules."""
    return metadata.withColumn(
        "esg_category", first_match(F.col("topic"), config.topic_rules)
    )


def _consistent_attribute(metadata: DataFrame, attribute: str) -> DataFrame:
    """Return ``attribute`` for each code with exactly one distinct value, counting null as one."""
    attribute_struct = F.struct(attribute)
    return (
        metadata.filter(F.col("series_code").isNotNull())
        .groupBy(F.col("series_code").alias("indicator_code"))
        .agg(
            F.min(attribute_struct).alias("least"),
            F.max(attribute_struct).alias("greatest"),
        )
        .filter(F.col("least") == F.col("greatest"))
        .select("indicator_code", f"least.{attribute}")
    )


def rejected_metadata(metadata: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Return the metadata rows excluded from an indicator lookup table, with the ``reason``."""
    codes = lookup_df.select(F.col("indicator_code").alias("series_code"))
    reason = F.when(F.col("series_code").isNull(), "null_code").otherwise("conflict")
    return metadata.join(codes, "series_code", "left_anti").withColumn("reason", reason)


def indicator_categories(
    metadata: DataFrame, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Return each indicator's ``esg_category``, excluding those with conflicting categories."""
    return _consistent_attribute(classify_topics(metadata, config), "esg_category")


def with_category(panel: DataFrame, categories: DataFrame) -> DataFrame:
    """Add or replace ``esg_category``, which is null for uncategorized indicators."""
    panel = panel.drop("esg_category")
    joined = join_lookup(panel, checkpointed(categories), ["indicator_code"], "left")
    return joined.select(*panel.columns, "esg_category")


def infer_directions(metadata: DataFrame, config: ScoringConfig = DEFAULT) -> DataFrame:
    """Infer ``directionality`` and ``rationale`` for each indicator with a single ``unit``."""
    unit = F.col("unit_of_measure")
    return _consistent_attribute(metadata, "unit_of_measure").select(
        "indicator_code",
        unit.alias("unit"),
        first_match(unit, config.direction_rules).alias("directionality"),
        first_match(unit, config.rationale_rules).alias("rationale"),
    )


def overrides_to_df(spark: SparkSession, overrides: Overrides) -> DataFrame:
    """Validate ``(code, direction, rationale)`` tuples and convert them to a DataFrame.

    A DataFrame input is returned unchanged.
    """
    if isinstance(overrides, DataFrame):
        return overrides
    columns = StructType.fromDDL(SCHEMAS["direction_overrides"]).names
    records = [dict(zip(columns, override, strict=True)) for override in overrides]
    if len({record["indicator_code"] for record in records}) < len(records):
        raise ValueError("an indicator has more than one override")
    if {record["new_directionality"] for record in records} - {
        HIGHER_BETTER,
        LOWER_BETTER,
    }:
        raise ValueError(
            f"an override's direction must be {HIGHER_BETTER} or {LOWER_BETTER}"
        )
    schema = pa.schema([(name, pa.string()) for name in columns])
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def apply_overrides(directions: DataFrame, overrides: Overrides) -> DataFrame:
    """Update direction and rationale where an override matches. Unmatched overrides are ignored."""
    overrides = overrides_to_df(directions.sparkSession, overrides)
    return directions.join(overrides, "indicator_code", "left").select(
        "indicator_code",
        "unit",
        F.coalesce("new_directionality", "directionality").alias("directionality"),
        F.coalesce("new_rationale", "rationale").alias("rationale"),
    )


def indicator_directions(
    metadata: DataFrame, overrides: Overrides, config: ScoringConfig = DEFAULT
) -> DataFrame:
    """Infer the scoring directions from units, then apply the overrides."""
    return apply_overrides(infer_directions(metadata, config), overrides)


def count_matched_overrides(directions: DataFrame, overrides: DataFrame) -> DataFrame:
    """Return a single-row count (``updated_rows``) of override matches, including no-op updates."""
    matched = directions.join(overrides, "indicator_code", "left_semi")
    return matched.agg(F.count("*").alias("updated_rows"))


def override_effects(directions: DataFrame, overrides: DataFrame) -> DataFrame:
    """Compare each override with the direction inferred from the unit and report its ``status``."""
    inferred = F.col("directionality")
    status = (
        F.when(inferred.isNull(), "unmatched")
        .when(inferred == F.col("new_directionality"), "confirmed")
        .otherwise("changed")
    )
    return overrides.join(directions, "indicator_code", "left").select(
        "indicator_code",
        inferred.alias("rule_directionality"),
        "new_directionality",
        status.alias("status"),
        count_matched_overrides(directions, overrides).scalar().alias("updated_rows"),
    )


def validate_footnotes(notes: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` column, which is null for valid footnotes."""
    has_valid_year = F.coalesce(
        F.col("year_label").rlike(r"\AYR[0-9]{4}\z"), F.lit(False)
    )
    reason = (
        F.when(F.col("series_code").isNull(), "null_code")
        .when(F.col("description").isNull(), "no_text")
        .when(~has_valid_year, "bad_year_label")
    )
    return notes.withColumn("reason", reason)


def with_footnotes(panel: DataFrame, notes: DataFrame) -> DataFrame:
    """Add the ``note_count`` and concatenated ``notes`` for each row's indicator and year."""
    descriptions = F.sort_array(F.collect_set("description"))
    footnotes = (
        validate_footnotes(notes)
        .filter(F.col("reason").isNull())
        .groupBy(
            F.col("series_code").alias("indicator_code"),
            F.substring("year_label", 3, 4).try_cast("int").alias("year"),
        )
        .agg(
            F.size(descriptions).alias("note_count"),
            F.array_join(descriptions, " | ").alias("notes"),
        )
    )
    note_count = F.coalesce("note_count", F.lit(0)).cast("bigint").alias("note_count")
    joined = join_lookup(
        panel, checkpointed(footnotes), ["indicator_code", "year"], "left"
    )
    return joined.select(*panel.columns, note_count, "notes")
