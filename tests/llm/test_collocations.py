"""Test collocation mining against the reference SQL and brute-force phrase counts."""

import logging
import re
from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from panelscore.llm import jobs
from panelscore.llm.collocations import (
    MiningPlan,
    frequent_phrases,
    score_collocations,
    top_collocations,
)
from panelscore.llm.jobs_sql import PHRASE_COLLOCATIONS_SQL
from panelscore.llm.phrase_counts import count_phrases, phrase_filter
from tests.llm.corpus import random_text, query_sample_table
from tests.support import assert_same_rows, to_multiset, make_df, sample_folder

DOCUMENTS_SCHEMA = (
    "doc_id long, lang string, text string, phrase string, count string, drawn string"
)
FREQUENT_PHRASES_SCHEMA = "lang string, phrase string, words int, count long"


def brute_force(rows, min_count):
    counts = Counter()
    for _, lang, text, *_ in rows:
        lowercased = (text or "").encode().lower().decode()
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", lowercased):
            words = re.findall(r"[^\x20\x09]+", segment)
            for size in range(5):
                for start in range(len(words) + 1 - max(size, 1)):
                    phrase = " ".join(words[start : start + size])
                    counts["und" if lang is None else lang, phrase, size] += 1
    return to_multiset(
        (*key, count) for key, count in counts.items() if count >= min_count
    )


def make_edge_case_rows():
    # Synthetic text built from a random mix of words and separators.
    rng = Random(0)
    tokens = [*"a a a a B b c É é 😀 x y \0".split(" "), *".,;:!?\n\v\f\r"[::3], "\t"]
    rows = [
        (
            n,
            rng.choice(["aa", "aa", "und", "", None]),
            " ".join(rng.choices(tokens, k=60)),
            "extra",
        )
        for n in range(150)
    ]
    rows += [
        (200 + n, "aa", f"{random_text(n, 5)}; one rare long saying{'!' * n}")
        for n in range(5)
    ]
    rows += [
        (300, "bb", "la " * 2_000_000),
        (301, "cc", None),
        (302, "cc", ""),
        (303, "cc", "?"),
    ]
    return rows + [rows[0], (None, *rows[1][1:])]


def test_job_matches_reference_sql(spark):
    expected = query_sample_table("documents", PHRASE_COLLOCATIONS_SQL)
    assert expected.num_rows > 100
    assert_same_rows(jobs.phrase_collocations(spark, sample_folder("sf0.01")), expected)


@pytest.mark.parametrize(
    "plan, expansions",
    [
        (MiningPlan(sample_share=1), {0}),
        (MiningPlan(sample_share=0.3, lowering=2), {1, 2, 3}),
        (MiningPlan(sample_share=0), {3}),
        (MiningPlan(sample_share=0.3, filter_bytes=8), {1}),
    ],
    ids=["no failure", "some failures", "empty sample", "saturated filter"],
)
def test_every_plan_finds_all_frequent_phrases(
    spark, as_if_large, caplog, plan, expansions
):
    rows = make_edge_case_rows()
    caplog.set_level(logging.INFO, "panelscore.llm.collocations")
    actual = frequent_phrases(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3), 5, 4, plan
    )
    assert to_multiset(actual) == brute_force(rows[:155] + rows[156:], 5) + to_multiset(
        ("bb", " ".join(["la"] * size), size, 2_000_001 - max(size, 1))
        for size in range(5)
    )
    assert len(caplog.messages) in expansions


def test_counts_only_candidates_and_negative_border(spark):
    candidates = [("aa", phrase) for phrase in ("a", "b", "c", "a b", "b c")] + [
        ("bb", "d")
    ]
    candidate_filter = phrase_filter(
        make_df(spark, "lang string, phrase string", candidates), 3, 2**20
    )
    texts = make_df(spark, "lang binary, text string", [(b"aa", "a b c a d")])
    counted = {
        row.phrase for row in count_phrases(texts, 9, 4, 1, candidate_filter).collect()
    }
    assert counted == {"", "a", "b", "c", "d", "a b", "b c", "c a", "a b c"}


def test_scores_match_hand_computed_values(spark, as_if_large):
    counts = {"": 1000, "x": 100, "y": 200, "z": 60, "x y": 50, "y z": 51, "x y z": 40}
    counts |= {"p": 70, "q": 999, "r": 60, "p q": 50, "q r": 40, "p q r": 30}
    rows = [
        ("aa", phrase, len(phrase.split()), count) for phrase, count in counts.items()
    ]
    large_counts = {"": 9 * 10**18, "é": 5 * 10**18, "é é": 4 * 10**18 - 1}
    rows += [
        ("bb", phrase, len(phrase.split()), count)
        for phrase, count in large_counts.items()
    ]
    ranked = top_collocations(
        score_collocations(make_df(spark, FREQUENT_PHRASES_SCHEMA, rows)), 4
    )
    assert to_multiset(ranked) == to_multiset(
        [
            ("aa", 1, "p q r", 30, 70, 40, 1000, 545_454),
            ("aa", 2, "x y z", 40, 100, 51, 1000, 529_801),
            ("aa", 3, "y z", 51, 200, 60, 1000, 392_307),
            ("aa", 4, "p q", 50, 70, 999, 1000, 93_545),
            (
                "bb",
                1,
                "é é",
                large_counts["é é"],
                large_counts["é"],
                large_counts["é"],
                large_counts[""],
                799_999,
            ),
        ]
    )


def test_invalid_utf8_is_counted_as_raw_bytes(spark):
    # These synthetic bytes are deliberately invalid UTF-8.
    texts = pa.array([b"\xff \xe2\x82." * 30 + b"\xfe \xe2\x82." * 10]).view(
        pa.string()
    )
    docs = spark.createDataFrame(
        pa.table({"doc_id": [1], "lang": ["aa"], "text": texts})
    )
    scored = score_collocations(frequent_phrases(docs)).selectExpr(
        "hex(phrase)", "a", "l", "r"
    )
    assert to_multiset(scored) == to_multiset([("FF20E282", 30, 30, 40)])


def test_handles_empty_input(spark):
    frequent = frequent_phrases(make_df(spark, DOCUMENTS_SCHEMA, []))
    assert top_collocations(score_collocations(frequent), 5).isEmpty()
