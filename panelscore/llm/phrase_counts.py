"""Compute exact phrase (n-gram) counts per language in a single pass over the texts.

Text is split into *segments* on ``.,;:!?`` and line breaks, then into words on spaces and tabs, and
ASCII letters are lowercased. A phrase is a run of consecutive words within one segment, joined by
single spaces.

Counts are pre-aggregated map-side, so a common phrase is shuffled once per block of text. Phrases
are packed by bucket for the shuffle, and the bucket count scales with the corpus size. Phrases are
compared by their bytes; hashes are only used for bucketing and Bloom filter lookups.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelscore.llm.arrays import (
    binary_array,
    flat_values,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from panelscore.llm.bloom import BloomFilter
from panelscore.llm.texts import SPACE, hash_words, release_freed_memory, text_chunks
from panelscore.operators.joins import get_shuffle_partitions

_BREAK = ord("\n")
_SEGMENT_DELIMITERS = b".,;:!?\n\v\f\r"
# Maps segment delimiters to newlines, tabs to spaces and ASCII uppercase to lowercase.
_NORMALIZATION_TABLE = bytes.maketrans(
    _SEGMENT_DELIMITERS + b"\t", b"\n" * len(_SEGMENT_DELIMITERS) + b" "
).lower()

_BLOCK_BYTES = 2**21
_BUFFER_BYTES = 2**23
_TEXT_BYTES_PER_BUCKET = 2**23
_MERGE_BYTES = 2**22


@dataclass(frozen=True)
class _Words:
    """The dictionary-encoded word sequence for a block of texts in one language."""

    vocabulary: pa.Array
    ids: np.ndarray
    hashes: np.ndarray
    opens_piece: np.ndarray

    @classmethod
    def of(cls, lang: bytes, texts: pa.Array) -> _Words:
        content, offsets = flat_values(texts, np.uint8)
        normalized = (
            np.insert(content, offsets, _BREAK)
            .tobytes()
            .translate(_NORMALIZATION_TABLE)
        )
        data = np.frombuffer(normalized, np.uint8)
        is_delimiter = data == _BREAK
        in_word = ~(is_delimiter | (data == SPACE))
        word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = word_bounds[::2], word_bounds[1::2]
        encoded = binary_array(
            data[in_word], lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        is_segment_start = np.zeros(len(starts) + 1, bool)
        is_segment_start[starts.searchsorted(np.flatnonzero(is_delimiter))] = True
        ids = encoded.indices.to_numpy()
        hashes = hash_words(encoded.dictionary)[0] + np.uint64(xxh3_64_intdigest(lang))
        return cls(encoded.dictionary, ids, mix64(hashes).take(ids), is_segment_start)

    def phrases(
        self, max_words: int, subphrase_filter: BloomFilter | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start word indices, hashes) for each phrase length, starting at 1.

        If ``subphrase_filter`` is given, a multi-word phrase is kept only if the filter contains
        both its (n-1)-word prefix and its (n-1)-word suffix.
        """
        starts = np.arange(len(self.ids), dtype=np.int32)
        keys = self.hashes
        yield 1, starts, keys
        for length in range(2, max_words + 1):
            if subphrase_filter is not None:
                in_filter = subphrase_filter.may_contain(keys)
                starts, keys = starts[in_filter], keys[in_filter]
            extendable = np.flatnonzero(
                (np.diff(starts) == 1) & ~self.opens_piece[starts[1:]]
            )
            starts = starts[extendable]
            keys = mix64(keys[extendable]) + self.hashes[starts + (length - 1)]
            yield length, starts, keys

    def tallies(
        self, max_words: int, subphrase_filter: BloomFilter | None
    ) -> Iterator[tuple]:
        """Like :meth:`phrases`, but deduplicate the phrases and append their counts to each tuple."""
        prefix_ids = np.zeros(len(self.ids), np.int64)
        for length, starts, keys in self.phrases(max_words, subphrase_filter):
            phrase_ids = self.ids
            if length > 1:
                pairs = (
                    prefix_ids[starts] * len(self.vocabulary)
                    + self.ids[starts + (length - 1)]
                )
                phrase_ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
            prefix_ids[starts] = phrase_ids
            counts = np.bincount(phrase_ids)
            unique_idx = np.empty(len(counts), np.int64)
            unique_idx[phrase_ids] = np.arange(len(phrase_ids))
            yield length, starts[unique_idx], keys[unique_idx], counts

    def spelled(
        self, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Serialize phrases as newline-terminated bytes and return the buffer and phrase offsets."""
        suffixes = [pa.scalar(suffix, pa.binary()) for suffix in (b" ", b"\n")]
        empty = pa.scalar(b"", pa.binary())
        suffixed_words = [
            pc.binary_join_element_wise(self.vocabulary, s, empty) for s in suffixes
        ]
        ids = self.ids[concat_ranges(starts, lengths)]
        bounds = lengths_to_offsets(lengths)
        ids[bounds[1:] - 1] += len(self.vocabulary)
        content, offsets = flat_values(
            pa.concat_arrays(suffixed_words).take(ids), np.uint8
        )
        return content, offsets[bounds]


def _blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[bytes, _Words]]:
    """Buffer ``(lang, text)`` rows by language and yield tokenized blocks of bounded size."""
    buffers: dict[bytes, list[pa.Array]] = {}
    buffer_sizes: dict[bytes, int] = {}

    def flush(lang: bytes) -> tuple[bytes, _Words]:
        del buffer_sizes[lang]
        return lang, _Words.of(lang, pa.concat_arrays(buffers.pop(lang)))

    for chunk in text_chunks(batches, _BLOCK_BYTES // 4):
        for label in chunk["lang"].unique():
            lang, texts = label.as_py(), chunk["text"].filter(
                pc.equal(chunk["lang"], label)
            )
            buffers.setdefault(lang, []).append(texts)
            buffer_sizes[lang] = buffer_sizes.get(lang, 0) + texts.nbytes
            if buffer_sizes[lang] >= _BLOCK_BYTES:
                yield flush(lang)
        while sum(buffer_sizes.values()) > _BUFFER_BYTES:
            yield flush(max(buffer_sizes, key=buffer_sizes.get))
    yield from map(flush, list(buffers))
    release_freed_memory()


def _merge_counts(batches: Iterable[pa.RecordBatch]) -> tuple[pa.Array, np.ndarray]:
    """Merge one bucket's partial counts into distinct newline-terminated phrases and totals."""
    phrases, counts, unmerged_bytes = [], [], 0

    def merge() -> tuple[pa.Array, np.ndarray]:
        encoded = pa.concat_arrays(phrases).dictionary_encode()
        sums = np.zeros(len(encoded.dictionary), np.int64)
        np.add.at(
            sums, encoded.indices.to_numpy(), np.concatenate(counts, dtype=np.int64)
        )
        return encoded.dictionary, sums

    for batch in batches:
        content, _ = flat_values(batch["phrases"], np.uint8)
        phrases.append(
            binary_array(content, np.append(0, np.flatnonzero(content == _BREAK) + 1))
        )
        counts.append(flat_values(batch["counts"], np.uint32)[0])
        unmerged_bytes += len(content)
        if unmerged_bytes > _MERGE_BYTES:
            distinct, sums = merge()
            phrases, counts, unmerged_bytes = [distinct], [sums], 0
    return merge()


def count_phrases(
    texts: DataFrame,
    text_bytes: float,
    max_words: int,
    min_count: int,
    subphrase_filter: Broadcast | None = None,
) -> DataFrame:
    """Count phrases per language, keeping those that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``words`` and ``count``. ``texts`` must have a binary ``lang``
    column and a ``text`` column totalling about ``text_bytes``. Every single word is counted, and
    the empty phrase holds the language's total word count. If ``subphrase_filter`` (a broadcast
    from :func:`phrase_filter`) is given, a multi-word phrase is counted only if the filter contains
    both its (n-1)-word prefix and its (n-1)-word suffix.
    """
    num_partitions = get_shuffle_partitions(texts)
    num_buckets = num_partitions * (
        int(text_bytes) // (num_partitions * _TEXT_BYTES_PER_BUCKET) + 1
    )

    def build_batch(
        lang: bytes, bucket_ids: np.ndarray, *packed: pa.Array
    ) -> pa.RecordBatch:
        columns = [bucket_ids, pa.repeat(lang, len(bucket_ids)), *packed]
        return pa.record_batch(columns, ["bucket", "lang", "phrases", "counts"])

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, words in _blocks(batches):
            total = np.uint32(len(words.ids)).tobytes()
            lang_bucket = np.array([xxh3_64_intdigest(lang) % num_buckets])
            yield build_batch(lang, lang_bucket, pa.array([b"\n"]), pa.array([total]))
            for length, starts, keys, counts in words.tallies(
                max_words, subphrase_filter and subphrase_filter.value
            ):
                bucket_ids = (keys % num_buckets).astype(
                    np.min_scalar_type(num_buckets)
                )
                order = np.argsort(bucket_ids, kind="stable")
                bucket_offsets = run_offsets(bucket_ids[order])
                content, offsets = words.spelled(
                    starts[order], np.full(len(order), length)
                )
                yield build_batch(
                    lang,
                    bucket_ids[order[bucket_offsets[:-1]]].astype(np.int64),
                    binary_array(content, offsets[bucket_offsets]),
                    binary_array(counts[order].astype(np.uint32), bucket_offsets),
                )

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            langs = batch["lang"].dictionary_encode().indices.to_numpy()
            for start, end in pairwise(
                run_offsets(batch["bucket"].to_numpy(), langs).tolist()
            ):
                yield (batch["bucket"][start].as_py(), batch["lang"][start]), batch[
                    start:end
                ]

    def reduce_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, lang), group in groupby(split_by_key(batches), itemgetter(0)):
            phrases, counts = _merge_counts(map(itemgetter(1), group))
            frequent = counts >= min_count
            phrases = pc.binary_slice(phrases.filter(frequent), 0, -1)
            columns = [
                pa.repeat(lang, len(phrases)),
                phrases,
                pc.count_substring(phrases, " "),
            ]
            yield pa.record_batch(
                [*columns, counts[frequent]], ["lang", "phrase", "gaps", "count"]
            )
        release_freed_memory()

    return (
        texts.select("lang", "text")
        .mapInArrow(
            emit_partial_counts,
            "bucket long, lang binary, phrases binary, counts binary",
        )
        .repartitionById(num_partitions, (F.col("bucket") % num_partitions).cast("int"))
        .sortWithinPartitions("bucket", "lang")
        .mapInArrow(reduce_counts, "lang binary, phrase binary, gaps int, count long")
        .selectExpr(
            "string(lang)",
            "string(phrase)",
            "gaps + int(length(phrase) > 0) as words",
            "count",
        )
    )


def phrase_filter(phrases: DataFrame, max_words: int, max_bytes: int) -> Broadcast:
    """Broadcast a Bloom filter of materialized ``(lang, phrase)`` rows of 1 to ``max_words`` words."""

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _blocks(batches):
            for length, starts, keys in words.phrases(max_words):
                is_full_segment = (
                    words.opens_piece[starts] & words.opens_piece[starts + length]
                )
                yield pa.record_batch({"key": keys[is_full_segment].view(np.int64)})

    keys_df = phrases.selectExpr("binary(lang)", "phrase as text").mapInArrow(
        hash_phrases, "key long"
    )
    bloom_filter = BloomFilter.of(keys_df, phrases.count(), max_bytes)
    return phrases.sparkSession.sparkContext.broadcast(bloom_filter)


def filter_matching_segments(
    texts: DataFrame, bloom_filter: Broadcast, max_words: int
) -> DataFrame:
    """Return ``(lang, text)`` rows with only the segments containing a phrase in the Bloom filter."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words in _blocks(batches):
            bounds = np.flatnonzero(words.opens_piece)
            has_match = np.zeros(len(bounds) - 1, bool)
            for _, starts, keys in words.phrases(max_words):
                match_starts = starts[bloom_filter.value.may_contain(keys)]
                has_match[bounds.searchsorted(match_starts, "right") - 1] = True
            if has_match.any():
                content, _ = words.spelled(
                    bounds[:-1][has_match], np.diff(bounds)[has_match]
                )
                yield pa.record_batch({"lang": [lang], "text": [content.tobytes()]})

    return texts.select("lang", "text").mapInArrow(
        extract_segments, "lang binary, text binary"
    )
