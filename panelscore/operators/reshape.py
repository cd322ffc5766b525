"""Convert between a wide release (one column per year) and the long panel (one row per value)."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.functions.cells import is_blank, is_numeric, is_unparseable
from panelscore.operators.layout import partition_sizes, spread
from panelscore.sources.schemas import (
    HEADER_MARKER,
    IDENTIFIERS,
    LINE_KEY,
    RELEASE_YEARS,
)

SeriesTransform = Callable[[DataFrame], DataFrame]

_YEAR_LABEL = re.compile(r"y?([0-9]{4})|\[([0-9]{4})\]")


def year_column(year: int) -> str:
    """Return the normalized column name for a year."""
    return f"y{year}"


def parse_year_label(label: str) -> int | None:
    """Parse the year from a column name like ``1960``, ``[1960]`` or ``y1960``, or return None."""
    match = _YEAR_LABEL.fullmatch(label)
    return int(match[1] or match[2]) if match else None


def normalize_column_names(
    raw_df: DataFrame, first_year: int = RELEASE_YEARS[0]
) -> DataFrame:
    """Rename the first four columns to the identifiers and the rest to ``y<year>``, cast to string.

    Each year is parsed from the column name, or inferred from the position if the column is named
    ``column<k>``. Leading ``file_name`` and ``line_no`` columns are left unchanged.
    """
    lineage_cols = LINE_KEY if raw_df.columns[: len(LINE_KEY)] == LINE_KEY else []
    names = list(IDENTIFIERS)
    for offset, label in enumerate(
        raw_df.columns[len(lineage_cols) + len(IDENTIFIERS) :]
    ):
        is_positional = label == f"column{len(names) + 1}"
        year = first_year + offset if is_positional else parse_year_label(label)
        if year is None or year_column(year) in names:
            raise ValueError(
                f"column {label!r} names no year, or one that is already taken"
            )
        names.append(year_column(year))
    cast_exprs = [f"cast({name} as string) as {name}" for name in names]
    return raw_df.toDF(*lineage_cols, *names).selectExpr(*lineage_cols, *cast_exprs)


def drop_header_rows(wide_df: DataFrame) -> DataFrame:
    """Drop header lines that were imported as rows. Rows with a null ``country_name`` are kept."""
    return wide_df.filter(~F.col("country_name").eqNullSafe(HEADER_MARKER))


def parse_release(raw_df: DataFrame) -> DataFrame:
    """Normalize an imported release's column names and drop its header rows."""
    return drop_header_rows(normalize_column_names(raw_df))


def _year_columns(wide_df: DataFrame) -> dict[str, int]:
    return {name: year for name in wide_df.columns if (year := parse_year_label(name))}


def release_size(wide_df: DataFrame) -> tuple[int, int]:
    """Return a release's row count and non-null cell count."""
    cell_count_expr = " + ".join(f"count({name})" for name in _year_columns(wide_df))
    return wide_df.selectExpr("count(*)", cell_count_expr or "0").first()


def nullify_blank_cells(
    wide_df: DataFrame, years: Iterable[int] | None = None
) -> DataFrame:
    """Replace empty and all-space cells with null in the given years (all years by default)."""
    names = _year_columns(wide_df) if years is None else map(year_column, years)
    return wide_df.withColumns(
        {name: F.when(~is_blank(wide_df[name]), wide_df[name]) for name in names}
    )


def unpivot_cells(
    wide_df: DataFrame, transform: SeriesTransform | None = None
) -> DataFrame:
    """Unpivot the year columns into ``year`` and ``cell_text``, one row per cell, blanks included.

    An optional ``transform`` can first repartition the series or add columns. It receives the
    years packed into one array column, since a join or shuffle of about 70 columns is slow.
    """
    years = _year_columns(wide_df)
    id_cols = [name for name in wide_df.columns if name not in years]
    array_expr = f"array({', '.join(years)})"
    if transform:
        wide_df, array_expr = (
            transform(wide_df.selectExpr(*id_cols, f"{array_expr} as _cells")),
            "_cells",
        )
        id_cols = wide_df.drop(array_expr).columns
    explode_expr = f"posexplode({array_expr}) as (_offset, cell_text)"
    year_expr = f"array({', '.join(map(str, years.values()))})[_offset] as year"
    return wide_df.selectExpr(*id_cols, explode_expr).selectExpr(
        *id_cols, year_expr, "cell_text"
    )


def to_long(wide_df: DataFrame) -> DataFrame:
    """Unpivot to the long panel: one row per numeric cell, with its ``year`` and ``value``."""
    text = F.col("cell_text")
    numeric_df = unpivot_cells(wide_df).filter(is_numeric(text))
    return numeric_df.withColumn("value", text.try_cast("double")).drop("cell_text")


def unreadable_cells(wide_df: DataFrame) -> DataFrame:
    """Return non-blank cells that aren't valid numbers, with their ``year`` and ``cell_text``."""
    return unpivot_cells(wide_df).filter(is_unparseable(F.col("cell_text")))


def non_blank_cells(
    wide_df: DataFrame, transform: SeriesTransform | None = None
) -> DataFrame:
    """Return each non-blank cell, with its ``value`` if numeric and its ``cell_text`` otherwise."""
    text = F.col("cell_text")
    return (
        unpivot_cells(wide_df, transform)
        .filter(~is_blank(text))
        .withColumn("value", F.when(is_numeric(text), text.try_cast("double")))
        .withColumn("cell_text", F.when(F.col("value").isNull(), text))
    )


def to_wide(panel: DataFrame) -> DataFrame:
    """Pivot a panel into a release: one row per identifier combination, one column per year.

    The output has columns for the standard release years and for any other year in the panel.
    Duplicate values for a cell resolve to the maximum, as they do when a release is merged.
    """
    sizes = partition_sizes(panel, "year")
    years = sorted({*RELEASE_YEARS, *sizes} - {None})
    pivot_exprs = [
        f"max(if(year = {year}, value, null)) as `{year_column(year)}`"
        for year in years
    ]
    partitioned_df = spread(panel, IDENTIFIERS, sum(sizes.values()))
    return partitioned_df.groupBy(*IDENTIFIERS).agg(*map(F.expr, pivot_exprs))
