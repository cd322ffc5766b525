"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved, with one bit per language in every cell, so the AND of an n-gram's
three cells is the mask of all languages that contain it. A text is assigned to the language with
the most hits, after correcting for the filter's false positive rate.

The expected hit rate varies by language: one with a large alphabet has more n-grams than a filter
retains. Rejection thresholds are therefore calibrated on each language's own training texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelscore.llm.arrays import mix64, segment_sums, window_hashes
from panelscore.llm.texts import (
    SPACE,
    decode_texts,
    normalize_characters,
    text_chunks,
    text_udf,
)
from panelscore.operators.joins import join_lookup
from panelscore.sources.scratch import materialize_to_parquet

UNDETERMINED = "und"

_PROBES = 3
_LETTERS_AND_MARKS = "LM"
_CELLS_PER_NGRAM = 12
_USUAL_CELL_BITS, _MOST_CELL_BITS = 20, 24
_FILTER_BUDGET_BYTES = 2**26
# Tolerance for sampling noise, in standard deviations below the expected hit rate.
_DEVIATIONS = 4


@dataclass(frozen=True)
class LanguageFilters:
    """Bloom filters for all languages, ordered from most to least common.

    Bit ``i`` of ``cells[plane, cell]`` belongs to language ``8 * plane + i``. The filters also hold
    single letters. ``usual_letter_shares`` and ``usual_ngram_shares`` are the expected letter and
    n-gram hit rates for unseen text in each language.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray
    usual_letter_shares: np.ndarray
    usual_ngram_shares: np.ndarray

    def _shares(
        self, symbols: np.ndarray, offsets: np.ndarray, orders: tuple[int, ...]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return corrected hit rates by text and language, and the n-gram count of each text."""
        num_cells = self.cells.shape[1]
        hits = np.zeros((len(offsets) - 1, len(self.languages)))
        ngram_counts = np.zeros((len(hits), 1))
        for hashes, valid in _ngrams(symbols, offsets, orders):
            probes = [
                hashes >> s & (num_cells - 1)
                for s in _shifts(num_cells.bit_length() - 1)
            ]
            masks = (
                np.bitwise_and.reduce([self.cells.take(idx, axis=1) for idx in probes])
                * valid
            )
            ngram_counts[:, 0] += segment_sums(valid, offsets)
            for lang_idx in range(len(self.languages)):
                hits[:, lang_idx] += segment_sums(
                    masks[lang_idx // 8] >> lang_idx % 8 & 1, offsets
                )
        fpr = self.false_positive_rates
        ngram_counts = np.maximum(ngram_counts, 1)
        return np.clip((hits / ngram_counts - fpr) / (1 - fpr), 0, 1), ngram_counts

    def hit_shares(self, texts: pa.Array) -> np.ndarray:
        """Estimate the fraction of each text's n-grams that each language contains."""
        return self._shares(
            *normalize_characters(texts, _LETTERS_AND_MARKS), self.orders
        )[0]

    def recognizes(self, texts: pa.Array, min_score: float) -> pa.Array:
        """Flag texts that reach ``min_score``, absolutely or relative to a language's baseline."""
        normalized = normalize_characters(texts, _LETTERS_AND_MARKS)
        hit_rates, ngram_counts = self._shares(*normalized, self.orders)
        recognized = (hit_rates >= min_score).any(axis=1)
        if not recognized.all():
            expected = self.usual_ngram_shares
            fpr = self.false_positive_rates
            std_error = np.sqrt(
                (expected * (1 - expected) + fpr / (1 - fpr)) / ngram_counts
            )
            thresholds = np.minimum(
                min_score * expected, expected - _DEVIATIONS * std_error
            )
            in_script = (
                self._shares(*normalized, (1,))[0]
                > min_score * self.usual_letter_shares
            )
            recognized |= (in_script & (hit_rates >= thresholds)).any(axis=1)
        return pa.array(recognized & has_letters(texts))

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``lang_pred`` and ``score`` for each text."""
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = has_letters(texts)
            hit_rates = self.hit_shares(texts)[has_letter]
            labels[has_letter] = np.array(self.languages, object)[
                hit_rates.argmax(axis=1)
            ]
            scores[has_letter] = hit_rates.max(axis=1)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def has_letters(texts: pa.Array) -> np.ndarray:
    """Return whether each text contains at least one letter."""
    return np.array([any(map(str.isalpha, text)) for text in decode_texts(texts)])


def _shifts(cell_bits: int) -> list[int]:
    """Return the bit offset of each probe's cell index within an n-gram hash."""
    return [probe * min(cell_bits, _USUAL_CELL_BITS) for probe in range(_PROBES)]


def _choose_cell_bits(max_ngrams: int, num_planes: int) -> int:
    """Size the filters for the largest n-gram set, subject to the total memory budget."""
    required_bits = (max_ngrams * _CELLS_PER_NGRAM).bit_length()
    budget_bits = (_FILTER_BUDGET_BYTES // max(num_planes, 1)).bit_length() - 1
    return max(_USUAL_CELL_BITS, min(required_bits, budget_bits, _MOST_CELL_BITS))


def fit_language_filters(
    examples: DataFrame,
    orders: tuple[int, ...] = (2, 4),
    min_share: float = 2e-6,
    min_ratio: float = 0.1,
    cell_bits: int | None = None,
) -> LanguageFilters:
    """Fit filters on the ``text`` and ``lang`` columns of ``examples``, ignoring null labels.

    N-grams of the given ``orders`` are extracted from lowercased letters and word boundaries. An
    n-gram is selected for a language if its relative frequency there is at least ``min_share``,
    which bounds the filter's load, and at least ``min_ratio`` of its highest in any language, which
    excludes quotations and mislabelled texts. Each filter has ``2 ** cell_bits`` bits, or is sized
    from its load by default. Only these bits are collected to the driver, not the n-grams.
    Examples are not deduplicated.
    """
    if cell_bits is not None and not 6 <= cell_bits <= _MOST_CELL_BITS:
        raise ValueError(f"cell_bits must be from 6 to {_MOST_CELL_BITS}")
    group_cols = ["lang", "is_letter"]
    counts = materialize_to_parquet(_count_ngrams(examples, orders))
    totals = materialize_to_parquet(
        counts.groupBy(*group_cols).agg(F.sum("count").alias("total"))
    )
    lang_totals = totals.filter("not is_letter").collect()
    languages = [
        row.lang for row in sorted(lang_totals, key=lambda row: (-row.total, row.lang))
    ]
    selected = materialize_to_parquet(
        join_lookup(counts, totals, group_cols)
        .withColumn("share", F.col("count") / F.col("total"))
        .filter(F.col("share") >= min_share)
        .withColumn("top_share", F.max("share").over(Window.partitionBy("ngram")))
        .filter(F.col("share") >= min_ratio * F.col("top_share"))
    )

    # Leave-one-out estimate for unseen text: an occurrence hits if its n-gram is kept without it.
    is_held_out_hit = (F.col("count") - 1) / F.col("total") >= min_share
    hit_rate = F.sum(F.when(is_held_out_hit, F.col("share")).otherwise(0)).alias(
        "usual"
    )
    stats = (
        selected.groupBy(*group_cols)
        .agg(hit_rate, F.count("*").alias("load"))
        .collect()
    )
    expected_rates = np.zeros((2, len(languages)))
    planes = -(-len(languages) // 8)
    for row in stats:
        expected_rates[int(not row.is_letter), languages.index(row.lang)] = min(
            row.usual, 1
        )
    cell_bits = cell_bits or _choose_cell_bits(
        max((row.load for row in stats), default=0), planes
    )

    cells = np.zeros((planes, 2**cell_bits), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for lang_idx, bitset in enumerate(
        _build_filter_bitsets(selected, languages, cell_bits)
    ):
        bits = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        cells[lang_idx // 8] |= bits << lang_idx % 8
        fill_ratios[lang_idx] = bits.mean()
    return LanguageFilters(
        tuple(languages), orders, cells, fill_ratios**_PROBES, *expected_rates
    )


def _build_filter_bitsets(
    ngrams: DataFrame, languages: list[str], cell_bits: int
) -> np.ndarray:
    """Build each language's Bloom filter as a bitset of 64-bit words."""
    probes = [F.shiftright("ngram", shift) for shift in _shifts(cell_bits)]
    cells = F.array(*[probe.bitwiseAND(2**cell_bits - 1) for probe in probes])
    words = (
        ngrams.select("lang", F.explode(cells).alias("cell"))
        .groupBy("lang", F.shiftright("cell", 6).alias("word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(cell % 64)))").alias("bits"))
        .toArrow()
    )
    bitsets = np.zeros((len(languages), 2**cell_bits // 64), "<i8")
    lang_indices = pc.index_in(words["lang"], pa.array(languages, pa.string()))
    bitsets[lang_indices.to_numpy(), words["word"].to_numpy()] = words[
        "bits"
    ].to_numpy()
    return bitsets


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its n-gram hit rate as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the filters
    contain no languages. Texts are never truncated, and ties go to the language with the most
    training text. All rows and columns are preserved, except that existing ``lang_pred`` and
    ``score`` columns are overwritten. No shuffle is required.
    """
    predicted = text_udf(filters.predict, "lang_pred string, score double")("text")
    return docs.withColumns(
        {"lang_pred": predicted["lang_pred"], "score": predicted["score"]}
    )


def keep_known_languages(
    docs: DataFrame, filters: LanguageFilters, min_score: float = 0.4
) -> DataFrame:
    """Return the rows whose text is in one of the fitted languages, unchanged.

    A text passes if it scores at least ``min_score``, or reaches that fraction of a language's
    expected letter and n-gram hit rates, allowing for sampling noise in the latter. Null texts and
    texts without letters are dropped. If the filters contain no languages, all other texts pass.
    """

    def is_accepted(texts: pa.Array) -> pa.Array:
        if not filters.languages:
            return pa.array(has_letters(texts))
        return filters.recognizes(texts, min_score)

    return docs.filter(text_udf(is_accepted, "boolean")("text"))


def _ngrams(
    symbols: np.ndarray, offsets: np.ndarray, orders: tuple[int, ...]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, yield the n-gram hash at every position and a validity mask.

    The mask excludes single spaces and n-grams that cross a text boundary.
    """
    for order in orders:
        hashes = mix64(window_hashes(np.pad(symbols, (0, order - 1)), order))
        valid = (symbols != SPACE) | (order > 1)
        valid[np.maximum(offsets[1:, None] - np.arange(1, order), 0)] = False
        yield hashes.view(np.int64), valid


def _count_ngrams(examples: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    def to_batch(
        hashes: np.ndarray, counts: np.ndarray, is_letter: bool
    ) -> pa.RecordBatch:
        letter_flags = pa.repeat(is_letter, len(hashes))
        return pa.record_batch(
            {"is_letter": letter_flags, "ngram": hashes, "n": counts}
        )

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        symbols, offsets = normalize_characters(chunk["text"], _LETTERS_AND_MARKS)
        for hashes, valid in _ngrams(symbols, offsets, orders):
            yield to_batch(
                *np.unique(hashes[valid], return_counts=True), is_letter=False
            )
        alphabet, counts = np.unique(symbols, return_counts=True)
        for hashes, valid in _ngrams(alphabet, np.array([0, len(alphabet)]), (1,)):
            yield to_batch(hashes[valid], counts[valid], is_letter=True)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                chunks = text_chunks([batch.filter(pc.equal(batch["lang"], lang))])
                parts = pa.Table.from_batches(
                    [part for c in chunks for part in count_chunk(c)]
                )
                grouped = parts.group_by(["is_letter", "ngram"], use_threads=False)
                summed = grouped.aggregate([("n", "sum")])
                labelled = summed.append_column("lang", pa.repeat(lang, len(summed)))
                yield from labelled.select(
                    ["lang", "is_letter", "ngram", "n_sum"]
                ).to_batches()

    return (
        examples.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(
            count_partition, "lang string, is_letter boolean, ngram long, n_sum long"
        )
        .groupBy("lang", "is_letter", "ngram")
        .agg(F.sum("n_sum").alias("count"))
    )
