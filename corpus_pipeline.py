"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, including extra ones. Every stage handles empty
input, and none truncates long texts.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.decontamination import drop_contaminated
from panelscore.llm.jobs import (
    SEQUENCE_TOKENS,
    prefer_small_batches,
    read_table,
    standard_encoder,
    surrogate_key,
)
from panelscore.llm.language import fit_language_filters, keep_known_languages
from panelscore.llm.near_duplicates import drop_near_duplicates
from panelscore.llm.packing import cut_documents, pack_pieces
from panelscore.llm.pseudonyms import pseudonymize
from panelscore.sources.scratch import materialize_to_parquet

log = logging.getLogger(__name__)


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents written in one of the corpus's labelled languages.

    Null texts and texts without letters are dropped. Unlabelled documents are classified by their
    text like any other. If no document is labelled, log a warning and keep every text that contains
    a letter.
    """
    prefer_small_batches(spark)
    filters = fit_language_filters(docs)
    if not filters.languages:
        log.warning(
            "no document is labelled with a language, so none is rejected as foreign"
        )
    return keep_known_languages(docs, filters)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest id per cluster.

    Null and empty texts never match other texts and are kept.
    """
    prefer_small_batches(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace personal data (PII) with surrogates and update ``n_chars``. No rows are dropped."""
    prefer_small_batches(spark)
    pseudonymized = pseudonymize(docs, surrogate_key(spark), count_column=None)
    if "n_chars" not in docs.columns:
        return pseudonymized
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    return pseudonymized.withColumn("n_chars", F.coalesce(length, "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence.

    A null or empty text yields only the end-of-text token. Duplicate rows are each packed, and
    input columns other than the id and text are dropped.
    """
    prefer_small_batches(spark)
    pieces = cut_documents(docs, standard_encoder(spark), SEQUENCE_TOKENS)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", replace_personal_data),
    ("packing", pack),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, sf_dir))
    return docs
