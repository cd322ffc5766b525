"""Primary key validation and order-independent content digests."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class KeyViolationError(ValueError):
    """Raised when rows have a null or duplicate primary key."""


def any_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(or_, (F.col(name).isNull() for name in columns))


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if none of the columns is null.

    Unlike ``dropna``, this is pushed down to the Parquet scan.
    """
    return ~any_null(columns)


def find_invalid_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per null or duplicate key, with its ``problem`` and ``row_count``."""
    violation = F.when(any_null(key_columns), "null_key").when(
        F.col("row_count") > 1, "duplicate"
    )
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("row_count"))
        .select(*key_columns, violation.alias("problem"), "row_count")
        .filter(F.col("problem").isNotNull())
    )


def validate_primary_key(
    df: DataFrame, key_columns: Sequence[str], table_name: str
) -> None:
    """Raise :class:`KeyViolationError` with a few examples if any key is null or duplicated."""
    examples = find_invalid_keys(df, key_columns).take(3)
    if examples:
        raise KeyViolationError(
            f"{table_name} has bad keys: {[row.asDict() for row in examples]}"
        )


def content_digest(df: DataFrame) -> tuple[int, str]:
    """Return the row count and an order-independent digest of the rows."""
    hash_sum = F.sum(F.xxhash64(*df.columns).cast("decimal(28,0)"))
    return df.agg(F.count("*"), F.md5(F.concat_ws(" ", F.count("*"), hash_sum))).first()
