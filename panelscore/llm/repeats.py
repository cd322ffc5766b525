"""Exact substring deduplication: remove long passages that occur more than once in a corpus.

The corpus is too large to index on one machine, so it is partitioned to co-locate equal passages:

1. Each window of the minimum length has an *anchor* (minimizer): the minimum hash of its shorter
   substrings. Consecutive windows with the same anchor form a *segment*. Equal windows have equal
   anchors, so a segment is pruned if its anchor is unique and it cannot contain an internal repeat.
2. The remaining segments are deduplicated, and their bytes are fetched and sorted by anchor. Tasks
   build a run-length index over a few hundred kilobytes of complete anchor groups at a time, and
   mark the bytes where the matching statistics reach the minimum length.
3. A skewed anchor, with too many distinct segments for one index or task (e.g. boilerplate that
   appears in many contexts), is split by repeating these steps with longer substrings.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelscore.llm.arrays import (
    flat_values,
    is_run_start,
    segment_ids,
    concat_ranges,
    run_offsets,
    sliding_reduce,
    rebatch_by_group,
    window_hashes,
)
from panelscore.llm.run_index import MAX_SYMBOLS, RunLengthIndex
from panelscore.llm.texts import text_chunks
from panelscore.operators.joins import join_lookup, join_salted, get_shuffle_partitions
from panelscore.sources.scratch import materialize_to_parquet

# Composite key of a text. The first pass uses the document id and the text hash, which
# distinguishes rows that share an id. Later passes use a segment's anchor and fingerprint.
_TEXT_KEY = ["owner", "variant"]
_SEGMENT_KEY = ["anchor", "fingerprint"]


def remove_repeats(
    docs: DataFrame, min_length: int = 200, index_bytes: int = 2**18
) -> DataFrame:
    """Remove every byte covered by a duplicated substring of at least ``min_length`` bytes.

    Adds ``spans``, the maximal removed ranges as ``start`` and ``end`` offsets into the UTF-8 bytes
    of ``text``, and ``kept``, the remaining bytes. A span boundary may fall inside a character. All
    occurrences are removed, including overlapping ones and those within a single document. Matches
    never cross documents. Each index holds between ``index_bytes`` and twice that many bytes.

    Null text is treated as empty. Every row counts as a document, even with a null or duplicate
    ``doc_id``, so duplicate rows match each other. All rows and columns are preserved, except that
    existing ``spans`` and ``kept`` columns are replaced.
    """
    if not 1 <= min_length <= index_bytes // 2 or index_bytes > MAX_SYMBOLS // 4:
        raise ValueError(
            f"need 2 <= 2 * min_length <= index_bytes <= {MAX_SYMBOLS // 4}"
        )
    keyed_docs = docs.drop("spans", "kept").select(
        F.struct("*").alias("row"),
        F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias("owner"),
        F.hash("text").cast("long").alias("variant"),
    )
    text = F.col("row.text").cast("binary")
    texts = keyed_docs.select(*_TEXT_KEY, F.lit(1).alias("copies"), text.alias("text"))
    spans = _merge_spans(
        _repeated_spans(texts, min_length, 2 * min_length // 3, index_bytes)
    )
    return (
        join_lookup(keyed_docs, materialize_to_parquet(spans), _TEXT_KEY, "left")
        .withColumn("spans", F.coalesce("spans", F.array()))
        .select(
            "row.*",
            "spans",
            F.arrow_udf(_remove_spans, "binary")(text, "spans").alias("kept"),
        )
    )


def _repeated_spans(
    texts: DataFrame, window: int, slack: int, index_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte ranges that cover all repeated windows in the texts.

    Anchors are hashes of ``window - slack`` bytes. ``copies`` is capped at 2.
    """
    segments = materialize_to_parquet(_segments(texts, window, slack))
    anchor_counts = segments.groupBy("anchor").agg(
        F.expr("sum(copies + int(periodic)) as total")
    )
    shared_anchors = materialize_to_parquet(
        anchor_counts.filter("total > 1").select("anchor")
    )
    occurrences = materialize_to_parquet(
        join_lookup(segments, shared_anchors, ["anchor"], "left_semi")
    )
    distinct = materialize_to_parquet(_fetch_distinct_segments(occurrences, texts))

    partition_bytes = (
        distinct.agg(F.sum("length")).first()[0] or 0
    ) // get_shuffle_partitions(texts)
    skew_threshold = min(index_bytes, max(index_bytes // 4, partition_bytes))
    anchor_sizes = distinct.groupBy("anchor").agg(F.sum("length").alias("load"))
    # With zero slack, an anchor hashes the whole window and has only one distinct segment.
    hot_keys = materialize_to_parquet(
        anchor_sizes.filter((F.col("load") > skew_threshold) & F.lit(slack > 0))
    )
    if hot_keys.isEmpty():
        matches = _long_matches(distinct, window, index_bytes)
    else:
        regular, skewed = (
            join_lookup(distinct, hot_keys, ["anchor"], how) for how in ("anti", "semi")
        )
        skewed_texts = skewed.select(*_SEGMENT_KEY, "copies", "text").toDF(
            *texts.columns
        )
        matches = _long_matches(regular, window, index_bytes).union(
            _repeated_spans(skewed_texts, window, slack // 6, index_bytes)
        )
    return join_salted(occurrences, matches, _SEGMENT_KEY).selectExpr(
        *_TEXT_KEY, "start + mark_start as start", "start + mark_end as end"
    )


def _segments(texts: DataFrame, window: int, slack: int) -> DataFrame:
    """Split texts into overlapping segments so that each window belongs to exactly one."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            content, offsets = flat_values(chunk["text"], np.uint8)
            anchors = sliding_reduce(
                window_hashes(content, window - slack), slack + 1, np.minimum
            )
            window_ends = offsets[1:] - window + 1
            bounds = np.unique(
                np.concatenate([run_offsets(anchors), offsets[:-1], window_ends])
            )
            rows = offsets.searchsorted(bounds[:-1], "right") - 1
            # Periodic text can keep the same anchor indefinitely, so split long runs further.
            counts = np.where(
                bounds[:-1] < window_ends[rows], -(-np.diff(bounds) // (slack + 1)), 0
            )
            run_ids = segment_ids(counts)
            starts, rows = (
                bounds[run_ids] + concat_ranges(0, counts) * (slack + 1),
                rows[run_ids],
            )
            ends = np.minimum(starts + slack + 1, bounds[run_ids + 1]) + window - 1
            raw = content.tobytes()
            segments = [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())]
            # If a segment has two equal windows, the substring common to all its windows repeats.
            periodic = [
                s.find(s[-window:window], len(s) - window + 1) >= 0 for s in segments
            ]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(rows) for name in (*_TEXT_KEY, "copies")},
                    "start": (starts - offsets[rows]).astype(np.int32),
                    "length": (ends - starts).astype(np.int32),
                    "anchor": anchors[starts].view(np.int64),
                    "fingerprint": np.fromiter(
                        map(xxh3_64_intdigest, segments), "u8"
                    ).view("i8"),
                    "periodic": np.array(periodic, bool),
                }
            )

    return texts.filter(F.length("text") >= window).mapInArrow(
        split_texts,
        "owner long, variant long, copies int, start int, length int, "
        "anchor long, fingerprint long, periodic boolean",
    )


def _fetch_distinct_segments(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Deduplicate segments and fetch the bytes of each from its first occurrence."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        previous_key = None
        for chunk in text_chunks(batches):
            # Duplicate rows are adjacent after the sort-merge join, so keep only the first.
            keys = list(zip(*(chunk[name].to_pylist() for name in _TEXT_KEY)))
            chunk = chunk.filter([a != b for a, b in zip(keys, [previous_key, *keys])])
            previous_key = keys[-1]
            content, offsets = flat_values(chunk["text"], np.uint8)
            segments = pa.RecordBatch.from_struct_array(chunk["wanted"].flatten())
            rows = segment_ids(chunk["wanted"].value_lengths().to_numpy())
            starts, raw = (
                offsets[rows] + segments["start"].to_numpy(),
                content.tobytes(),
            )
            ends = starts + segments["length"].to_numpy()
            slices = pa.array(
                [raw[a:b] for a, b in zip(starts.tolist(), ends.tolist())], "binary"
            )
            yield segments.drop_columns("start").append_column("text", slices)

    segments_by_text = (
        occurrences.groupBy(*_SEGMENT_KEY, "length")
        .agg(
            F.least(F.sum("copies"), F.lit(2)).cast("int").alias("copies"),
            F.min(F.struct(*_TEXT_KEY, "start")).alias("first"),
        )
        .select(*_SEGMENT_KEY, "length", "copies", "first.*")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.collect_list(F.struct(*_SEGMENT_KEY, "length", "copies", "start")).alias(
                "wanted"
            )
        )
    )
    return texts.join(segments_by_text.hint("merge"), _TEXT_KEY).mapInArrow(
        extract_segments,
        "anchor long, fingerprint long, length int, copies int, text binary",
    )


def _long_matches(segments: DataFrame, window: int, index_bytes: int) -> DataFrame:
    """Return the byte ranges covered by repeated windows in each segment."""

    def find_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "anchor", "length", index_bytes):
            batch = batch.filter(
                is_run_start(*(batch[name].to_numpy() for name in _SEGMENT_KEY))
            )
            content, offsets = flat_values(batch["text"], np.uint8)
            index = RunLengthIndex(content, offsets, batch["copies"].to_numpy())
            is_repeated = index.matching_statistics() >= window
            bounds = np.union1d(run_offsets(is_repeated), offsets)
            matches = np.flatnonzero(is_repeated[bounds[:-1]])
            rows = offsets.searchsorted(bounds[matches], "right") - 1
            yield pa.record_batch(
                {
                    **{name: batch[name].take(rows) for name in _SEGMENT_KEY},
                    "mark_start": (bounds[matches] - offsets[rows]).astype(np.int32),
                    "mark_end": (
                        bounds[matches + 1] - offsets[rows] + window - 1
                    ).astype(np.int32),
                }
            )

    return (
        segments.repartition("anchor")
        .sortWithinPartitions(*_SEGMENT_KEY)
        .mapInArrow(
            find_matches, "anchor long, fingerprint long, mark_start int, mark_end int"
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent spans into one sorted list per text."""
    by_start = Window.partitionBy(*_TEXT_KEY).orderBy("start")
    previous_max_end = F.max("end").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = by_start.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        spans.withColumn("after_gap", F.col("start") > previous_max_end)
        .withColumn("run", F.count_if("after_gap").over(running_window))
        .groupBy(*_TEXT_KEY, "run")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy(*_TEXT_KEY)
        .agg(F.sort_array(F.collect_list("span")).alias("spans"))
    )


def _remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
        bounds = [0, *(offset for span in spans for offset in span.values()), len(text)]
        return b"".join(
            text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
        )

    cleaned = (
        strip_spans(text.as_py() or b"", spans.as_py())
        for text, spans in zip(texts, span_lists)
    )
    return pa.array(cleaned, pa.binary(), size=len(texts))
