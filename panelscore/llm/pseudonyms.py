"""Pseudonymize a corpus by replacing personal data (PII) with unique, consistent surrogates.

Mentions are detected across the whole corpus and each entity is assigned a surrogate before any
text is edited. As a result, no two entities share a surrogate, no surrogate matches a real entity,
and each entity has the same surrogate everywhere. Only documents that may need edits are joined to
the edits; the rest pass through unchanged.

No raw text or PII is written to the scratch directory. It holds only text hashes, mention offsets,
keyed entity digests and surrogates. Anyone with the key can still test guesses against these.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelscore.llm.bloom import BloomFilter
from panelscore.llm.mentions import TEXT_ID, corpus_mentions, text_id
from panelscore.llm.personal_data import Mention, remove_overlaps
from panelscore.llm.surrogate_claims import assign_surrogates
from panelscore.llm.surrogates import render
from panelscore.llm.texts import decode_texts
from panelscore.operators.joins import fits_broadcast, join_lookup, join_salted
from panelscore.sources.scratch import materialize_to_parquet


def pseudonymize(
    docs: DataFrame,
    key: bytes,
    count_column: str | None = "n_replaced",
    given_names: DataFrame | None = None,
) -> DataFrame:
    """Replace the personal data in each ``text``, and count the replacements in ``count_column``.

    Surrogates preserve the entity's type, format and script, and the gender of names. An entity
    gets the same surrogate in every document, regardless of case or punctuation, and the mapping
    is deterministic for a given corpus and ``key``. ``given_names`` optionally lists extra given
    names to detect, with columns ``name`` and ``gender`` (``female``, ``male`` or null).

    Texts are scanned in full regardless of length. Texts without mentions, including null and empty
    ones, are unchanged; in edited texts, invalid UTF-8 bytes become the replacement character. All
    rows are preserved, including duplicates, and no id column is required. Other columns are
    preserved too, but an existing ``count_column`` is overwritten. Pass ``None`` to omit the count.
    """
    if not key:
        raise ValueError("the key must not be empty")
    mentions = corpus_mentions(docs, key, given_names)
    edits = materialize_to_parquet(
        join_lookup(mentions, assign_surrogates(mentions, key), ["entity"])
        .groupBy(*TEXT_ID)
        .agg(
            F.collect_set(F.struct("start", "end", "kind", "surrogate")).alias("edits")
        )
    )

    unchanged, candidates = _split_by_edits(
        docs.select(F.struct("*").alias("row"), *text_id()), edits
    )
    edited = F.arrow_udf(_apply_edits, "text string, replaced int")(
        "row.text", F.sort_array("edits")
    )
    text = F.when(edited["replaced"] > 0, edited["text"]).otherwise(F.col("row.text"))
    rewritten = candidates.select(
        F.col("row").withField("text", text).alias("row"),
        edited["replaced"].alias("replaced"),
    )
    result = unchanged.select("row", F.lit(0).alias("replaced")).unionByName(rewritten)
    if count_column:
        result = result.withColumn(
            "row", F.col("row").withField(count_column, F.col("replaced"))
        )
    return result.select("row.*")


def _split_by_edits(docs: DataFrame, edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` into rows known to have no edits and candidate rows joined to ``edits``.

    If ``edits`` is too large to broadcast, a Bloom filter on the text hash selects the rows to
    shuffle. False positives get null edits.
    """
    if fits_broadcast(edits):
        unchanged = docs.join(F.broadcast(edits.select(TEXT_ID)), TEXT_ID, "left_anti")
        return unchanged, docs.join(F.broadcast(edits), TEXT_ID)
    bloom_filter = BloomFilter.of(edits.selectExpr("text_hash as key"), edits.count())
    is_candidate = bloom_filter.as_function(docs.sparkSession)("text_hash")
    return docs.filter(~is_candidate), join_salted(
        docs.filter(is_candidate), edits, TEXT_ID, "left"
    )


def _apply_edits(texts: pa.Array, edit_lists: pa.Array) -> pa.Array:
    rewritten = []
    for text, edits in zip(decode_texts(texts), edit_lists.to_pylist()):
        parts, offset = [], 0
        non_overlapping = remove_overlaps(
            Mention(*edit.values()) for edit in edits or ()
        )
        for start, end, kind, surrogate in non_overlapping:
            parts += text[offset:start], render(text[start:end], kind, surrogate)
            offset = end
        rewritten.append(("".join([*parts, text[offset:]]), len(non_overlapping)))
    return pa.array(rewritten, pa.struct({"text": pa.string(), "replaced": pa.int32()}))
