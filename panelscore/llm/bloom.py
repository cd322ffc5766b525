"""A blocked Bloom filter over a key column, built with Spark and small enough to broadcast.

All bits for a key are in one 64-bit word, so a lookup costs a single memory read. Keys must be
hashes: the low bits select the bit positions (six bits per probe) and the rest select the word.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_FILTER_BYTES = 32 * 2**20

# These give a false positive rate of about 0.5%.
_BITS_PER_KEY = 16
_PROBES = 4


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes with possible false positives but no false negatives."""

    words: np.ndarray

    @classmethod
    def of(
        cls, keys: DataFrame, num_keys: int, max_bytes: int = DEFAULT_FILTER_BYTES
    ) -> BloomFilter:
        """Build a filter from the ``key`` column, sized for ``num_keys`` keys.

        The filter is capped at ``max_bytes``, and nothing else is collected to the driver.
        Exceeding its capacity only raises the false positive rate.
        """
        num_words = max(1, min(num_keys * _BITS_PER_KEY // 64 + 1, max_bytes // 8))
        word_index = F.shiftrightunsigned("key", 6 * _PROBES) % num_words
        bit_exprs = [
            f"shiftleft(1L, int(shiftright(key, {6 * n}) & 63))" for n in range(_PROBES)
        ]
        nonzero_words = (
            keys.select(
                word_index.alias("place"), F.expr(" | ".join(bit_exprs)).alias("bits")
            )
            .groupBy("place")
            .agg(F.bit_or("bits").alias("bits"))
            .toArrow()
        )
        words = np.zeros(num_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words.view(np.uint64))

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Check whether each key may be in the set."""
        remaining_bits = keys.astype(np.uint64)
        masks = np.zeros(len(keys), np.uint64)
        for _ in range(_PROBES):
            masks |= np.uint64(1) << (remaining_bits & 63)
            remaining_bits >>= 6
        return (
            self.words.take((remaining_bits % len(self.words)).view(np.int64)) & masks
            == masks
        )

    def as_function(self, spark: SparkSession) -> Callable[..., Column]:
        """Broadcast the filter and wrap :meth:`may_contain` in an Arrow UDF for non-null keys."""
        broadcast_filter = spark.sparkContext.broadcast(self)

        def check_membership(keys: pa.Array) -> pa.Array:
            return pa.array(broadcast_filter.value.may_contain(keys.to_numpy()))

        return F.arrow_udf(check_membership, "boolean")
