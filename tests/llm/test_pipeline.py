"""Tests that the corpus pipeline applies every stage and preserves clean documents."""

import pyarrow.parquet as pq

import corpus_pipeline
from panelscore.sources.scratch import materialize_to_parquet
from tests.llm.corpus import random_text, replace_words
from tests.support import arrow_table

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, score string, row string"
)


def write_corpus(folder, document_rows, benchmark_rows):
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, document_rows), folder / "documents.parquet"
    )
    pq.write_table(
        arrow_table("item_id long, text string", benchmark_rows),
        folder / "benchmark.parquet",
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    # The email address is synthetic.
    email = "someone.12@mail.example.com"
    benchmark_text = random_text(99, 40)
    clean = [(n, random_text(n, 200), "aa") for n in range(10)]
    clean += [
        (10, random_text(10, 30_000), None),
        (11, f"{random_text(11, 100)} {email}", "aa", 1, "x", "y"),
    ]
    unknown_lang = [
        (20, None, "aa"),
        (21, "", "aa"),
        (22, "12 34", None),
        (23, "αβγ δεζ " * 9, None),
    ]
    duplicates = [
        clean[0],
        (30, random_text(1, 200), "aa"),
        (31, replace_words(random_text(2, 200), 2, 0), "aa"),
    ]
    contaminated = [
        (40, f"{random_text(40, 100)} {benchmark_text} {random_text(41, 100)}", "aa")
    ]
    folder = write_corpus(
        tmp_path,
        clean + unknown_lang + duplicates + contaminated,
        [(1, benchmark_text)],
    )

    docs_df = spark.read.parquet(f"{folder}/documents.parquet")
    expected_dtypes = docs_df.dtypes
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        cleaning_stages,
        [clean + duplicates + contaminated, clean + contaminated, clean, clean],
    ):
        docs_df = materialize_to_parquet(stage(spark, docs_df, folder))
        assert docs_df.dtypes == expected_dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(
            row[0] for row in expected_rows
        )

    *unchanged_rows, pii_row = docs_df.orderBy("doc_id").collect()
    assert [row.text for row in unchanged_rows] == [row[1] for row in clean[:-1]]
    assert email not in pii_row.text and "@" in pii_row.text
    assert pii_row[3:] == (len(pii_row.text), "x", "y")
    pieces = pack(spark, docs_df, folder).collect()
    assert {piece.doc_id for piece in pieces} == set(range(12))
    assert max(piece.offset + piece.length for piece in pieces) == 4096


def test_runs_end_to_end_without_language_labels(spark, tmp_path, caplog):
    benchmark_text = random_text(9, 40)
    rows = [
        (1, random_text(1, 200)),
        (2, random_text(1, 200)),
        (3, "12 34"),
        (4, benchmark_text),
        (5, random_text(5, 50)),
    ]
    pieces_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, rows, [(1, benchmark_text)])
    )
    assert sorted(piece.doc_id for piece in pieces_df.collect()) == [1, 5]
    assert "no document is labelled" in caplog.text


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(spark, write_corpus(tmp_path, [], [])).isEmpty()
