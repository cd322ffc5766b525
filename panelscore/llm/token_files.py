"""Read and write a corpus as a single Simple-8b encoded stream of token ids.

The stream is partitioned into shards of consecutive documents. Each shard is an uncompressed
Parquet file, so Spark can commit it safely on any file system and look up documents by id. There
is one row per document:

* ``doc_id``, ``shard``: the document id and the index of its shard in the stream.
* ``shard_start``, ``n_tokens``: the document's token offset within the shard and its token count.
* ``words``: the token ids, packed in blocks of ``BLOCK_IDS`` into little-endian 64-bit words.
* ``block_offsets``: the word offset of each block.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm import simple8b
from panelscore.llm.arrays import (
    binary_array,
    chunk_bounds,
    flat_values,
    list_array,
    lengths_to_offsets,
    concat_ranges,
)
from panelscore.llm.tokenizing import TOKEN_ID, TextEncoder

BLOCK_IDS = 512

_SHARD_SCHEMA = (
    "doc_id long, shard int, shard_start long, n_tokens long, words binary, "
    "block_offsets array<int>"
)
_ROW_GROUP_BYTES = 16 * 2**20
_IDS_PER_CHUNK = 2**18


def write_token_files(docs: DataFrame, encoder: TextEncoder, path: str) -> None:
    """Tokenize documents and write them to a new directory in ascending ``doc_id`` order.

    Rows are not deduplicated. Null ids sort first, and rows with the same id are ordered by a hash
    of their text. A null or empty text produces only the end token. Other columns are ignored, and
    empty input produces an empty stream.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for chunk, ids, offsets in encoder.encode(batches):
            block_counts = -(-np.diff(offsets) // BLOCK_IDS)
            block_starts = np.repeat(
                offsets[:-1], block_counts
            ) + BLOCK_IDS * concat_ranges(0, block_counts)
            words, block_offsets = simple8b.encode(
                ids, np.append(block_starts, len(ids))
            )
            doc_offsets = block_offsets[lengths_to_offsets(block_counts)]
            relative_offsets = block_offsets[:-1] - np.repeat(
                doc_offsets[:-1], block_counts
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "shard": np.full(len(chunk), shard, np.int32),
                    "shard_start": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "words": binary_array(words, doc_offsets),
                    "block_offsets": list_array(
                        relative_offsets.astype(np.int32),
                        lengths_to_offsets(block_counts),
                    ),
                }
            )
            tokens_written += len(ids)

    sort_keys = "doc_id", F.xxhash64("text")
    (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(encode_partition, _SHARD_SCHEMA)
        .write.option("parquet.block.size", _ROW_GROUP_BYTES)
        .parquet(path, compression="none")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only per-shard token counts are collected
    to compute the offsets; the token ids are not shuffled.
    """
    shards_df = spark.read.schema(_SHARD_SCHEMA).parquet(path)
    token_counts = dict(shards_df.groupBy("shard").sum("n_tokens").collect())
    shard_starts = lengths_to_offsets(
        [token_counts.get(shard, 0) for shard in range(max(token_counts, default=0))]
    )

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(
                batch["n_tokens"].to_numpy(), _IDS_PER_CHUNK
            ):
                chunk = batch[start:end]
                words, doc_offsets = flat_values(chunk["words"], simple8b.WORD)
                ids, word_offsets = simple8b.decode(words)
                base_offsets = shard_starts[chunk["shard"].to_numpy()]
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": base_offsets + chunk["shard_start"].to_numpy(),
                        "n_tokens": np.diff(word_offsets[doc_offsets]),
                        "ids": binary_array(
                            ids.astype(TOKEN_ID), word_offsets[doc_offsets]
                        ),
                    }
                )

    return shards_df.drop("block_offsets").mapInArrow(
        decode_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def decode_token_slice(
    words: bytes, block_offsets: Sequence[int], start: int, end: int
) -> np.ndarray:
    """Return a document's token ids in ``[start, end)``, decoding only the overlapping blocks."""
    encoded = np.frombuffer(words, simple8b.WORD)
    start_block = start // BLOCK_IDS
    end_block = -(-end // BLOCK_IDS)
    start_word, end_word = np.append(block_offsets, len(encoded)).take(
        [start_block, end_block], mode="clip"
    )
    ids, _ = simple8b.decode(encoded[start_word:end_word])
    return ids[start - start_block * BLOCK_IDS : end - start_block * BLOCK_IDS].astype(
        TOKEN_ID
    )
