"""Collocation mining with Toivonen's sampling algorithm.

Candidate phrases are mined from a document sample with a lowered support threshold. Their *negative
border* is every non-candidate word, plus every non-candidate phrase whose prefix (without the last
word) and suffix (without the first) are both candidates. One full pass counts the candidates and
their border exactly. If nothing in the border is frequent, nothing beyond it can be.

A frequent phrase in the border is a *failure*. It is added to the known phrases and the expanded
border is counted, repeating until a pass finds no failures. Any phrase still missing must contain
one of the latest failures, so these passes scan only the text segments that contain one. The sample
therefore affects the amount of work but never the result (Toivonen, "Sampling large databases for
association rules", 1996).
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelscore.llm.bloom import DEFAULT_FILTER_BYTES
from panelscore.llm.language import UNDETERMINED
from panelscore.llm.phrase_counts import (
    count_phrases,
    phrase_filter,
    filter_matching_segments,
)
from panelscore.operators.joins import join_lookup
from panelscore.operators.ranking import with_position
from panelscore.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)

_PHRASE = ["lang", "phrase"]
# The score of a phrase whose parts only occur together.
_MAX_SCORE = 1_000_000


@dataclass(frozen=True)
class MiningPlan:
    """Performance settings for phrase mining. They don't affect the result.

    Attributes:
        sample_share: The fraction of documents sampled to generate candidate phrases.
        lowering: The factor that lowers the support threshold after scaling it to the sample.
        filter_bytes: The maximum per-task size of the Bloom filter of candidate or known phrases.
            Exceeding its capacity enlarges the border that is counted.
    """

    sample_share: float = 0.1
    lowering: float = 0.7
    filter_bytes: int = DEFAULT_FILTER_BYTES


def frequent_phrases(
    docs: DataFrame,
    min_count: int = 30,
    max_words: int = 4,
    plan: MiningPlan = MiningPlan(),
) -> DataFrame:
    """Find phrases of up to ``max_words`` words that occur at least ``min_count`` times in a language.

    The result has columns ``lang``, ``phrase``, ``words`` and ``count``. Counts include overlapping
    occurrences and duplicate rows, in texts of any length. The empty phrase holds its language's
    total word count. A null ``lang`` is treated as ``und`` and a null ``text`` as empty. ``doc_id``
    is used only for sampling and may be null or duplicated. Other columns are ignored, and empty
    input gives an empty result.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("min_count must be at least 1, and max_words at least 2")
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED)).cast("binary")
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) < plan.sample_share * 2**30
    texts = docs.select(lang.alias("lang"), "text", is_sampled.alias("drawn"))
    total_bytes = _text_bytes(texts)
    max_part_words = max_words - 1
    is_extendable = F.col("words").between(1, max_part_words)

    def count_with_border(
        phrases: DataFrame, corpus: DataFrame, text_bytes: int
    ) -> DataFrame:
        part_filter = phrase_filter(
            phrases.filter(is_extendable), max_part_words, plan.filter_bytes
        )
        return count_phrases(corpus, text_bytes, max_words, min_count, part_filter)

    sample_min_count = max(1, int(min_count * plan.sample_share * plan.lowering))
    sample_bytes = total_bytes * plan.sample_share
    candidates = materialize_to_parquet(
        count_phrases(
            texts.filter("drawn"), sample_bytes, max_part_words, sample_min_count
        )
    )
    known = materialize_to_parquet(count_with_border(candidates, texts, total_bytes))
    failures = materialize_to_parquet(
        known.filter(is_extendable).join(candidates, _PHRASE, "left_anti")
    )
    while num_failures := failures.count():
        log.info(
            "%d phrases of the border are frequent; counting those beyond them",
            num_failures,
        )
        failure_filter = phrase_filter(failures, max_part_words, plan.filter_bytes)
        texts = materialize_to_parquet(
            filter_matching_segments(texts, failure_filter, max_part_words)
        )
        counts = count_with_border(known, texts, _text_bytes(texts))
        new_phrases = materialize_to_parquet(counts.join(known, _PHRASE, "left_anti"))
        known = known.unionByName(new_phrases)
        failures = new_phrases.filter(is_extendable)
    return known


def _text_bytes(texts: DataFrame) -> int:
    return texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0


def score_collocations(frequent: DataFrame, absorbed_percent: int = 80) -> DataFrame:
    """Score multi-word :func:`frequent_phrases` by their minimum Dice coefficient over all splits.

    A phrase occurs ``a`` times among its language's ``n`` words, and the two parts of a split occur
    ``l`` and ``r`` times. The ``score`` is ``2a / (l + r)``, computed exactly in integer millionths.
    Ties go to the earliest split. A phrase is dropped if a longer frequent phrase accounts for at
    least ``absorbed_percent`` percent of its occurrences.
    """
    phrase = F.col("phrase")
    num_words = F.col("words")
    candidates = frequent.filter(num_words > 1).withColumnRenamed("count", "a")

    # One-word extensions suffice: each is at least as frequent as any phrase that contains it.
    subphrases = F.array(_slice_phrase("words - 1"), _slice_phrase("1 - words"))
    extension_counts = (
        candidates.filter(num_words > 2)
        .select("lang", F.explode(subphrases).alias("phrase"), "a")
        .groupBy(*_PHRASE)
        .agg(F.max("a").alias("longer"))
    )
    standalone_phrases = candidates.join(extension_counts, _PHRASE, "left").filter(
        f"longer is null or 100BD * longer < {int(absorbed_percent)}BD * a"
    )

    part_structs = F.array(
        F.struct(F.lit(True).alias("is_first"), _slice_phrase("cut").alias("part")),
        F.struct(
            F.lit(False).alias("is_first"), _slice_phrase("cut - words").alias("part")
        ),
    )
    splits = standalone_phrases.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), num_words - 1))
    )
    split_parts = materialize_to_parquet(
        splits.select(*_PHRASE, "a", "cut", F.inline(part_structs))
    )
    part_counts = frequent.select("lang", phrase.alias("part"), "count")
    min_score_splits = (
        join_lookup(split_parts, part_counts, ["lang", "part"])
        .repartition(*_PHRASE)
        .groupBy(*_PHRASE, "a", "cut")
        .agg(
            F.max(F.when(F.col("is_first"), F.col("count"))).alias("l"),
            F.max(F.when(~F.col("is_first"), F.col("count"))).alias("r"),
        )
        .withColumn("score", F.expr(f"{2 * _MAX_SCORE}BD * a div (0BD + l + r)"))
        .groupBy(*_PHRASE, "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select(*_PHRASE, "a", "weakest.l", "weakest.r", "weakest.score")
    )
    totals = frequent.filter(num_words == 0).select("lang", F.col("count").alias("n"))
    scored = join_lookup(materialize_to_parquet(min_score_splits), totals, ["lang"])
    return scored.select(*_PHRASE, "a", "l", "r", "n", "score")


def _slice_phrase(count_expr: str) -> Column:
    """Return the first ``count_expr`` words of ``phrase``, or the last if the count is negative."""
    return F.expr(f"substring_index(phrase, ' ', {count_expr})")


def top_collocations(scored: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` phrases per language with their ``rank``.

    Phrases are ranked by descending score, then descending occurrence count, then byte order.
    """
    ranked = with_position(
        scored, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")]
    )
    rank = F.col("position").alias("rank")
    return ranked.filter(rank <= top_n).select(
        "lang", rank, *scored.drop("lang").columns
    )
