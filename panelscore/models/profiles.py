"""Build indicator score vectors (profiles) and aggregate matrices over them.

The number of areas is unbounded, but the number of indicators is small. Each task therefore
reduces its partition to indicator-by-indicator matrices with a few matrix products, Spark sums
the partial results, and the models are solved on the sums. This avoids a self-join on area.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.config import PILLARS
from panelscore.functions.rounding import rounded_ratio
from panelscore.functions.scores import SCORE_LIMIT
from panelscore.operators.scoring import ScoredPanel
from panelscore.sources.schemas import COUNTRY_YEAR_KEY

# Tasks process blocks of about this many elements, regardless of the number of indicators.
MAX_BLOCK_ELEMENTS = 2**20
MOMENTS = ("pair_count", "sum_a", "sum_b", "square_a", "square_b", "product")

MatrixBuilder = Callable[[np.ndarray, np.ndarray, slice], Sequence[np.ndarray]]


@dataclass(frozen=True)
class Axes:
    """The indicator codes that define a score vector's dimensions, in ascending order."""

    codes: tuple[str, ...]

    @classmethod
    def of(cls, scored: ScoredPanel) -> Axes:
        """Build the axes from the indicators that belong to a pillar."""
        eligible = scored.scale.filter(F.col("esg_category").isin(*PILLARS))
        return cls(
            tuple(
                sorted(code for (code,) in eligible.select("indicator_code").collect())
            )
        )

    def __len__(self) -> int:
        return len(self.codes)

    def _literal(self) -> Column:
        return F.from_json(F.lit(json.dumps(self.codes)), "array<string>")

    def axis_of(self, code_col: str) -> Column:
        """Map a column of indicator codes to zero-based axis indices."""
        return (F.array_position(self._literal(), F.col(code_col)) - 1).cast("int")

    def code_at(self, axis_col: str) -> Column:
        """Map a column of axis indices to indicator codes."""
        return F.get(self._literal(), axis_col)

    @property
    def block_rows(self) -> int:
        """The number of dense rows that fit in one block."""
        return max(1, MAX_BLOCK_ELEMENTS // max(len(self), 1))

    def in_blocks(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split batches of profiles into slices of at most ``block_rows`` rows."""
        for batch in batches:
            for offset in range(0, batch.num_rows, self.block_rows):
                yield batch.slice(offset, self.block_rows)

    def unpack(
        self, batch: pa.RecordBatch, column: str = "cells"
    ) -> tuple[np.ndarray, np.ndarray]:
        """Unpack cell arrays into a score matrix and a presence mask, both 0 for missing cells."""
        row_idx = np.repeat(
            np.arange(batch.num_rows), batch[column].value_lengths().to_numpy()
        )
        col_idx, shifted_scores = np.divmod(
            batch[column].flatten().to_numpy(), 2 * SCORE_LIMIT
        )
        scores, present = np.zeros((2, batch.num_rows, len(self)))
        scores[row_idx, col_idx], present[row_idx, col_idx] = (
            shifted_scores - SCORE_LIMIT,
            1,
        )
        return scores, present


def pack_score(axis: Column, score: Column) -> Column:
    """Pack an axis index and a score in hundredths into one bigint.

    A single integer is cheap to shuffle and to collect into an array.
    """
    return axis.cast("bigint") * (2 * SCORE_LIMIT) + score + SCORE_LIMIT


def build_profiles(
    scored: ScoredPanel, axes: Axes, keys: Sequence[str] = COUNTRY_YEAR_KEY
) -> DataFrame:
    """Return one profile per key: an array of packed ``cells``, at most one per indicator."""
    indexed_scale = scored.scale.withColumn("axis", axes.axis_of("indicator_code"))
    return (
        replace(scored, scale=indexed_scale)
        .counted_rows()
        .groupBy(*keys, "axis")
        .agg(
            pack_score(
                F.col("axis"), rounded_ratio(F.sum("score"), F.count("*"))
            ).alias("cell")
        )
        # Repartition first: partial aggregation of collect_list doesn't reduce shuffle size.
        .repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list("cell").alias("cells"))
    )


def sum_matrices(
    profiles: DataFrame,
    axes: Axes,
    group: Column,
    names: Sequence[str],
    matrix_fn: MatrixBuilder,
    exact: bool = False,
) -> DataFrame:
    """Sum named square matrices per integer ``group``, returning one row per entry with ``a <= b``.

    ``matrix_fn`` computes a row slice of each matrix for any subset of the profiles. If ``exact``
    is set, entries must be integers and are summed without rounding error.
    """
    dtype, partial_type, total_type = (
        (np.int64, "bigint", "decimal(28,0)")
        if exact
        else (np.float64, "double", "double")
    )

    def flush(totals: dict[tuple[int, int], np.ndarray]) -> Iterator[pa.RecordBatch]:
        while totals:
            (key, offset), block = totals.popitem()
            a, b = np.nonzero(np.triu(block.any(axis=0), offset))
            key_arrays = [
                arr.astype(np.int32) for arr in (np.full(len(a), key), a + offset, b)
            ]
            yield pa.record_batch(
                [*key_arrays, *block[:, a, b]], ["group", "a", "b", *names]
            )

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in axes.in_blocks(batches):
            groups = batch["group"].to_numpy()
            for key in np.unique(groups):
                scores, present = axes.unpack(batch.filter(groups == key))
                for offset in range(0, len(axes), axes.block_rows):
                    block = matrix_fn(
                        scores, present, slice(offset, offset + axes.block_rows)
                    )
                    totals[key, offset] = totals.get((key, offset), 0) + np.array(
                        block, dtype
                    )
                    if (
                        sum(buffered[0].size for buffered in totals.values())
                        > MAX_BLOCK_ELEMENTS
                    ):
                        yield from flush(totals)
        yield from flush(totals)

    schema = ", ".join(
        ["group int, a int, b int", *[f"{name} {partial_type}" for name in names]]
    )
    return (
        profiles.select(group.cast("int").alias("group"), "cells")
        .mapInArrow(reduce_partition, schema)
        .groupBy("group", "a", "b")
        .agg(*[F.sum(F.col(name).cast(total_type)).alias(name) for name in names])
    )


def _moment_matrices(
    scores: np.ndarray, present: np.ndarray, rows: slice
) -> list[np.ndarray]:
    powers = present, scores, np.square(scores)
    exponents = (0, 0), (1, 0), (0, 1), (2, 0), (0, 2), (1, 1)
    return [powers[exp_a][:, rows].T @ powers[exp_b] for exp_a, exp_b in exponents]


def pair_moments(
    profiles: DataFrame, axes: Axes, group: Column | None = None
) -> DataFrame:
    """Compute exact moment sums and ``correlation`` per indicator pair, over profiles with both.

    Scores must be integers. The correlation is null if either indicator has zero variance.
    """
    group = F.lit(0) if group is None else group
    moments = sum_matrices(profiles, axes, group, MOMENTS, _moment_matrices, exact=True)
    count, sum_a, sum_b, sum_sq_a, sum_sq_b, sum_ab = map(F.col, MOMENTS)
    scaled_var_a = (count * sum_sq_a - sum_a * sum_a).cast("double")
    scaled_var_b = (count * sum_sq_b - sum_b * sum_b).cast("double")
    scaled_cov = (count * sum_ab - sum_a * sum_b).cast("double")
    return moments.withColumns(
        {
            "variance_a": scaled_var_a / count / count,
            "correlation": F.try_divide(
                scaled_cov, F.sqrt(scaled_var_a * scaled_var_b)
            ),
        }
    )


def to_square_matrix(
    entries: pa.Table, size: int, upper: str, lower: str | None = None
) -> np.ndarray:
    """Build a dense matrix from aggregated entries. It is symmetric unless ``lower`` is given."""
    a = entries["a"].to_numpy()
    b = entries["b"].to_numpy()
    matrix = np.zeros((size, size))
    for row_idx, col_idx, name in ((b, a, lower or upper), (a, b, upper)):
        matrix[row_idx, col_idx] = (
            entries[name].cast(pa.float64()).fill_null(0).to_numpy()
        )
    return matrix
