"""Jobs give each row a result, even of nulls or broken bytes, and learn nothing held out."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from panelscore.llm import jobs
from tests.llm.corpus import random_text, read_sample_rows
from tests.support import arrow_table, assert_same_rows, sample_folder

# These bytes are deliberately not valid UTF-8, and made up for the test.
INVALID_UTF8 = [b"\xff\xfe caf\xe9 " * 60, b"\xc3", b"cut \xe2\x82 192.0.2.1 \x80" * 30]
TEXTS = {
    "null": pa.nulls(3, pa.string()),
    "broken": pa.array(INVALID_UTF8).view(pa.string()),
}
JOBS = [
    jobs.quality_scores,
    jobs.pseudonymized_documents,
    jobs.url_verdicts,
    jobs.token_stream,
    jobs.repeated_passages,
    jobs.packed_sequences,
    jobs.near_duplicate_groups,
    jobs.benchmark_leaks,
    jobs.document_languages,
    jobs.exact_duplicates,
]


@pytest.fixture(scope="module", params=TEXTS)
def folder(request, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    ids = [1, 2, 3]
    texts = TEXTS[request.param]
    tables = {
        "documents": pa.table(
            {"doc_id": ids, "text": texts, "lang": ["aa", "aa", None]}
        ),
        "pages": pa.table({"page_id": ids, "url": texts}),
        "labels": arrow_table(
            "doc_id long, quality int", [(1, 1), (2, 1), (3, None), (None, 1)]
        ),
        "benchmark": arrow_table(
            "item_id long, text string", [(1, random_text(0, 30)), (None, None)]
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_gets_a_result(spark, folder, job):
    result = job(spark, folder).toArrow()
    assert sorted(result.column(0).to_pylist()) == [1, 2, 3]


@pytest.mark.parametrize(
    "job", [jobs.quality_scores, jobs.document_languages], ids=lambda job: job.__name__
)
def test_held_out_labels_change_no_result(spark, tmp_path, job):
    def fold(row, folds):
        return zlib.crc32(b"%d" % row["doc_id"]) % folds

    docs = [
        row | {"lang": "xx"} if fold(row, 3) == 1 else row
        for row in read_sample_rows("documents")
    ]
    labels = [
        row | {"quality": 1} if fold(row, 5) == 0 else row
        for row in read_sample_rows("labels")
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    assert_same_rows(
        job(spark, str(tmp_path)), job(spark, sample_folder("sf0.01")).toArrow()
    )
