"""Detect documents that contain benchmark items, including reformatted, edited or partial copies.

Texts are normalized to lowercase letters and digits, with everything else collapsed to single
spaces. A document leaks an item if it contains a long enough substring of it, from any offset,
within the edit distance limit. Items are split into passages that overlap enough for every such
substring to be fully contained in one passage.

Passages are sent to the tasks, so documents are read once and never shuffled. Each task indexes one
block of passages at a time and searches its buffered texts against every block. A benchmark is
sharded only if it is too large to send at once, and each shard takes one pass over the corpus.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.llm.qgram_filter import PassageIndex
from panelscore.llm.texts import normalize_characters, text_chunks, text_udf
from panelscore.operators.joins import join_lookup
from panelscore.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

_COMPARED_CATEGORIES = "LMN"
# Bytes per passage for its item ID and offset.
_PASSAGE_OVERHEAD = 12
# Buffer enough text to amortize the cost of rebuilding each block's index.
_BUFFER_BYTES = 2**24
_LEAKS_SQL = "array<struct<item_id: long, edits: int>>"
_LEAKS_ARROW_TYPE = pa.list_(pa.struct({"item_id": pa.int64(), "edits": pa.int32()}))


@dataclass(frozen=True)
class LeakRule:
    """Matching thresholds that define a benchmark leak.

    Any ``passage_length``-character substring of an item can match, at any offset. Shorter items
    must match in full, and items under ``min_length`` characters are ignored because such short
    phrases occur by chance. A match allows up to ``error_rate`` edits per character of the
    substring.
    """

    passage_length: int = 96
    min_length: int = 32
    error_rate: float = 0.1

    def __post_init__(self):
        if (
            not 2 <= self.min_length <= self.passage_length
            or not 0 <= self.error_rate <= 0.25
        ):
            raise ValueError(
                "need 2 <= min_length <= passage_length and 0 <= error_rate <= 0.25"
            )

    def passages(self, items: pa.Array) -> pa.Array:
        """Normalize each item's text and split it into overlapping passages."""
        code_points, offsets = normalize_characters(items, _COMPARED_CATEGORIES)
        texts = code_points.tobytes().decode("utf-32-le")
        item_passages = [
            self._cut(texts[start:end].strip(" ")) for start, end in pairwise(offsets)
        ]
        return pa.array(item_passages, pa.list_(pa.string()))

    def _cut(self, text: str) -> list[str]:
        if len(text) < self.min_length:
            return []
        length = self.passage_length
        starts = range(0, max(len(text) - length, 0) + 1, length)
        return [text[start : start + 2 * length - 1] for start in starts]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 16_384,
    shard_bytes: int = 2**26,
) -> DataFrame:
    """Add a ``leaks`` column with each ``item_id`` found in ``text`` and its minimum edit distance.

    ``benchmark`` has ``item_id`` and ``text`` columns. Items missing either are skipped, and
    duplicates count once. Null texts, empty texts and an empty benchmark produce no leaks. Texts
    are searched in full, however long or repetitive. All rows and columns are preserved, except
    that an existing ``leaks`` column is replaced. Each task receives at most about ``shard_bytes``
    of passages and indexes ``block_passages`` of them at a time.
    """
    with_leaks = _search(
        docs.drop("leaks"), benchmark, rule, block_passages, shard_bytes
    )
    return with_leaks.select("row.*", "leaks")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule = LeakRule(),
    block_passages: int = 16_384,
    shard_bytes: int = 2**26,
) -> DataFrame:
    """Drop rows in which :func:`find_leaks` finds a leak, leaving the rest unchanged."""
    with_leaks = _search(docs, benchmark, rule, block_passages, shard_bytes)
    return with_leaks.filter("size(leaks) = 0").select("row.*")


def _search(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: LeakRule,
    block_size: int,
    shard_bytes: int,
) -> DataFrame:
    """Return each document as a ``row`` struct alongside its ``leaks``."""
    passage = F.explode_outer(text_udf(rule.passages, "array<string>")("text"))
    items = benchmark.filter(F.col("item_id").isNotNull())
    exploded = materialize_to_parquet(
        items.select(F.col("item_id").cast("long"), passage.alias("passage")).distinct()
    )
    row_bytes = F.octet_length("passage") + _PASSAGE_OVERHEAD
    total_bytes, num_too_short = exploded.agg(
        F.zeroifnull(F.sum(row_bytes)), F.count_if(F.isnull("passage"))
    ).first()
    if num_too_short:
        log.warning("%d items are too short to be evidence of a leak", num_too_short)
    passages = exploded.dropna()
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))

    def search_shard(shard_id: int) -> Column:
        in_shard = (
            F.pmod(F.xxhash64("item_id", "passage"), F.lit(num_shards)) == shard_id
        )
        shard = passages.filter(in_shard).toArrow()
        if not len(shard):
            return F.array().cast(_LEAKS_SQL)
        return _find_shard_leaks(shard, rule, block_size)

    with_leaks = docs.select(F.struct("*").alias("row"), search_shard(0).alias("leaks"))
    if num_shards == 1:
        return with_leaks

    # Search each remaining shard and materialize its few matches before collecting the next shard.
    shard_matches = [
        materialize_to_parquet(
            docs.select(
                F.md5("text").alias("digest"), F.explode(search_shard(shard_id))
            )
        )
        for shard_id in range(1, num_shards)
    ]
    extra_leaks = (
        reduce(DataFrame.union, shard_matches)
        .groupBy("digest")
        .agg(F.collect_set("col").alias("more"))
    )
    with_leaks = with_leaks.withColumn("digest", F.md5("row.text"))
    is_best_match = (
        "(leak, at) -> leak.item_id is distinct from get(leaks, at - 1).item_id"
    )
    return (
        join_lookup(with_leaks, materialize_to_parquet(extra_leaks), ["digest"], "left")
        .withColumn(
            "leaks", F.sort_array(F.coalesce(F.concat("leaks", "more"), "leaks"))
        )
        .select("row", F.expr(f"filter(leaks, {is_best_match}) as leaks"))
    )


def _buffer_chunks(
    batches: Iterator[pa.Array], flush_bytes: int
) -> Iterator[list[pa.RecordBatch]]:
    """Buffer consecutive text chunks, flushing whenever the buffer exceeds ``flush_bytes``."""
    buffer, buffered_bytes = [], 0
    for chunk in text_chunks(pa.record_batch({"text": texts}) for texts in batches):
        buffer.append(chunk)
        buffered_bytes += chunk.nbytes
        if buffered_bytes > flush_bytes:
            yield buffer
            buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _find_shard_leaks(shard: pa.Table, rule: LeakRule, block_size: int) -> Column:
    @F.arrow_udf(_LEAKS_SQL)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        @lru_cache(maxsize=1)
        def build_block_index(offset: int) -> tuple[PassageIndex, list[int]]:
            block = shard.slice(offset, block_size).to_pydict()
            index = PassageIndex(block["passage"], rule.error_rate, rule.passage_length)
            return index, block["item_id"]

        for chunks in _buffer_chunks(
            batches, _BUFFER_BYTES if len(shard) > block_size else 0
        ):
            texts = [
                normalize_characters(chunk["text"], _COMPARED_CATEGORIES)
                for chunk in chunks
            ]
            matches = [[{} for _ in range(len(chunk))] for chunk in chunks]
            for index, item_ids in map(
                build_block_index, range(0, len(shard), block_size)
            ):
                for chunk, min_edits in zip(texts, matches):
                    for row, passage_id, edits in index.find(*chunk).tolist():
                        item_id = item_ids[passage_id]
                        min_edits[row][item_id] = min(
                            edits, min_edits[row].get(item_id, edits)
                        )
            yield pa.array(
                [sorted(leaks.items()) for min_edits in matches for leaks in min_edits],
                _LEAKS_ARROW_TYPE,
            )

    return search("text")
