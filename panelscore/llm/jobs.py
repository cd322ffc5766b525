"""Jobs that run each corpus operator on a folder of tables with production parameters.

The folder contains ``documents``, ``labels``, ``pages``, ``embeddings``, ``benchmark`` and
``conversations`` as ``<name>.parquet``. Each job reads only the tables it needs.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelscore.llm.collocations import (
    frequent_phrases,
    score_collocations,
    top_collocations,
)
from panelscore.llm.conversations import repair_conversations
from panelscore.llm.decontamination import find_leaks
from panelscore.llm.exact_duplicates import exact_duplicate_groups
from panelscore.llm.language import fit_language_filters, identify_languages
from panelscore.llm.near_duplicates import near_duplicate_components
from panelscore.llm.packing import cut_documents, pack_pieces
from panelscore.llm.pseudonyms import pseudonymize
from panelscore.llm.quality import fit_quality_model, text_statistics
from panelscore.llm.repeats import remove_repeats
from panelscore.llm.token_files import read_token_files, write_token_files
from panelscore.llm.tokenizing import TextEncoder
from panelscore.llm.url_rules import apply_url_rules
from panelscore.llm.vector_search import nearest_neighbours
from panelscore.sources.scratch import scratch_path, materialize_to_parquet

log = logging.getLogger(__name__)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SURROGATE_KEY_SETTING = "spark.panelscore.surrogateSecret"
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 4096
QUALITY_THRESHOLD = 0.3
COLLOCATIONS_PER_LANGUAGE = 2000
# Each rule is (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)


def prefer_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents it uses several hundred megabytes of
    off-heap memory per task. The setting does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from ``folder`` and default the session to small Arrow batches."""
    prefer_small_batches(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def standard_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return TextEncoder(spark, os.path.join(folder, TOKENIZER_FILE), END_ID)


def surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization secret, or a public default meant only for testing."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is unset, so anyone can test guesses at surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (key or "public trial key").encode()


def _fold_id(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model trained on trusted and unlabelled documents.

    One in five documents is held out from training. Negative quality labels are never used.
    """
    features = materialize_to_parquet(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (_fold_id(5) == 0).alias("held_out"),
            text_statistics("text").alias("statistics"),
        )
    )
    training = features.filter(~F.col("held_out"))
    trusted_ids = (
        read_table(spark, folder, "labels").filter("quality = 1").select("doc_id")
    )
    model = fit_quality_model(
        materialize_to_parquet(training.join(trusted_ids, "doc_id", "left_semi")),
        training,
    )
    scored = features.select(
        "doc_id", "held_out", model.score("statistics").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Replace PII in every document with keyed surrogates."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(docs, surrogate_key(spark))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the longest rule that matches its URL."""
    rules = spark.createDataFrame(
        list(URL_RULES), "host string, path string, verdict string"
    )
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return apply_url_rules(pages, rules).drop("url")


def token_stream(
    spark: SparkSession,
    folder: str,
    path: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's location and checksum.

    Files are written to ``path``, which defaults to a new folder under ``spark.checkpoint.dir``.
    """
    path = path or scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    write_token_files(docs, standard_encoder(spark, tokenizer_dir), path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all repeated passages of at least 200 bytes and report removals per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeats(docs, min_length=200).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Bin-pack documents into training sequences and return each piece's position and checksum."""
    docs = read_table(spark, folder, "documents")
    encoder = standard_encoder(spark, tokenizer_dir)
    pieces = cut_documents(docs, encoder, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours among all embeddings, using every 50th as a query."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group all documents whose five-word shingles have a Jaccard similarity of 0.75 or more."""
    return near_duplicate_components(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Report the benchmark items found in each document and the minimum edit distance."""
    docs = read_table(spark, folder, "documents")
    return find_leaks(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language. One in three documents is held out from training."""
    docs = read_table(spark, folder, "documents").withColumn(
        "held_out", _fold_id(3) == 1
    )
    filters = fit_language_filters(docs.filter(~F.col("held_out")))
    return identify_languages(docs, filters).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Rank each language's top collocations of two to four words that occur at least 30 times."""
    phrases = frequent_phrases(
        read_table(spark, folder, "documents"), min_count=30, max_words=4
    )
    return top_collocations(score_collocations(phrases), COLLOCATIONS_PER_LANGUAGE)


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair conversations to have alternating roles and valid turns, with an audit of edits."""
    return repair_conversations(read_table(spark, folder, "conversations"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Map each document to the one kept from its exact-duplicate group, ignoring whitespace."""
    return exact_duplicate_groups(read_table(spark, folder, "documents"))
