"""Test exact deduplication against the reference SQL and an in-memory implementation."""

import hashlib
import re
from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from panelscore.llm import jobs
from panelscore.llm.arrays import mix64
from panelscore.llm.bloom import BloomFilter
from panelscore.llm.exact_duplicates import (
    drop_exact_duplicates,
    exact_duplicate_groups,
)
from panelscore.llm.jobs_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpus import make_documents, random_text, query_sample_table
from tests.support import assert_same_rows, to_multiset, recorded_stages, sample_folder


def brute_force(rows):
    """Return the expected duplicate-group row for each document, and the deduplicated documents."""
    groups = defaultdict(list)
    group_rows = []
    deduped_rows = []
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((doc_id, text))
    for normalized_text, members in groups.items():
        members.sort(key=lambda row: (-len(row[1] or ""), row[0] is None, row[0]))
        digest, (keep_id, _) = (
            hashlib.sha256(normalized_text.encode()).hexdigest(),
            members[0],
        )
        for rank, (doc_id, _) in enumerate(members):
            group_rows.append((doc_id, keep_id, len(members), rank == 0, digest))
        deduped_rows.append(members[0])
    return to_multiset(group_rows), to_multiset(deduped_rows)


def make_edge_case_rows():
    rng = Random(0)
    long_text = random_text(0, 200_000)
    texts = [None, "", " \t\n\v\f\r", "a b", "ab", "a b", "A b", "é😀 ", " é😀", "é😀"]
    texts += [long_text, long_text.replace(" ", "\n"), long_text + "x"]
    texts += [
        random_text(rng.randrange(150), 5).replace(" ", " " * rng.randrange(3))
        for _ in range(300)
    ]
    rows = list(enumerate(texts + ["a flood of copies"] * 200))
    return rows + [
        rows[3],
        rows[3],
        (None, "a b"),
        (None, "nameless"),
        (None, "nameless"),
    ]


def test_job_matches_reference_sql(spark):
    expected = query_sample_table("documents", EXACT_DUPLICATES_SQL)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(jobs.exact_duplicates(spark, sample_folder("sf0.01")), expected)


@pytest.mark.parametrize(
    "filter_bytes", [8, 2**20], ids=["saturated filter", "roomy filter"]
)
def test_handles_edge_case_documents(spark, as_if_large, filter_bytes):
    rows = make_edge_case_rows()
    docs, (expected_groups, expected_docs) = make_documents(
        spark, rows, "digest", "row", "kept"
    ), brute_force(rows)
    assert to_multiset(exact_duplicate_groups(docs, filter_bytes)) == expected_groups
    deduped = drop_exact_duplicates(docs, filter_bytes)
    assert to_multiset(deduped) == to_multiset(
        (*row, "extra", "extra", "extra") for row in expected_docs.elements()
    )


def test_handles_empty_input(spark):
    assert exact_duplicate_groups(make_documents(spark, [])).isEmpty()
    assert drop_exact_duplicates(make_documents(spark, [])).isEmpty()


@pytest.mark.parametrize("operator", [exact_duplicate_groups, drop_exact_duplicates])
def test_unique_rows_are_not_shuffled(spark, as_if_large, operator):
    docs = spark.range(0, 100_000, 1, 4).selectExpr(
        "id as doc_id", "string(id % 99900) as text"
    )
    with recorded_stages(spark) as stages:
        operator(docs).write.format("noop").mode("append").save()
    assert 0 < max(stage.shuffleWriteRecords() for stage in stages) < 2000


def test_bloom_filter_accuracy_and_size_limit(spark):
    inserted_keys, absent_keys = np.split(
        mix64(np.arange(200_000)).view(np.int64), [20_000]
    )
    keys_df = spark.createDataFrame(pa.table({"key": inserted_keys}))
    large_filter, small_filter = (
        BloomFilter.of(keys_df, 20_000, max_bytes) for max_bytes in (2**20, 1000)
    )
    assert (
        large_filter.may_contain(inserted_keys).all()
        and small_filter.may_contain(inserted_keys).all()
    )
    assert large_filter.may_contain(absent_keys).mean() < 0.01
    assert small_filter.words.nbytes <= 1000
