"""Tests for the run-length index and repeated substring removal against brute-force window counts."""

import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from panelscore.llm import jobs
from panelscore.llm.arrays import lengths_to_offsets
from panelscore.llm.repeats import remove_repeats
from panelscore.llm.run_index import RunLengthIndex
from tests.llm.corpus import (
    make_documents,
    random_text,
    replace_words,
    read_sample_rows,
)
from tests.support import to_multiset, sample_folder

STRINGS = st.lists(st.sampled_from([b"\0", b"a", b"\xff", b"a" * 9]), max_size=12).map(
    b"".join
)


def build_index(strings, counts):
    content = np.frombuffer(b"".join(strings), np.uint8)
    return RunLengthIndex(
        content, lengths_to_offsets([len(s) for s in strings]), np.array(counts)
    )


def brute_force_remove_repeats(texts, width):
    """Yield the removed spans and remaining bytes of each text."""
    texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[start : start + width] for t in texts for start in range(len(t) - width + 1)
    )
    for text in texts:
        removed_mask = np.zeros(len(text), bool)
        for start in range(len(text) - width + 1):
            if window_counts[text[start : start + width]] > 1:
                removed_mask[start : start + width] = True
        boundaries = np.flatnonzero(np.diff(removed_mask, prepend=False, append=False))
        yield tuple(zip(boundaries[::2], boundaries[1::2])), np.frombuffer(text, "u1")[
            ~removed_mask
        ].tobytes()


def assert_matches_brute_force(spark, rows, width, **options):
    docs_df = make_documents(spark, rows, "spans", "owner", "start", "row")
    result = remove_repeats(docs_df, width, **options).collect()
    expected = brute_force_remove_repeats([text for _, text in rows], width)
    assert to_multiset(
        (row.doc_id, row.owner, tuple(row.spans), row.kept) for row in result
    ) == to_multiset(
        (doc_id, "extra", *expected_values)
        for (doc_id, _), expected_values in zip(rows, expected)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(STRINGS, st.integers(1, 2)), min_size=1, max_size=4))
def test_matching_statistics_equal_longest_match_at_other_positions(entries):
    strings, counts = zip(*entries)
    suffixes = Counter(
        s[start:] for s, n in entries for start in range(len(s)) for _ in range(n)
    )

    def get_longest_match_length(suffix):
        return max(
            [0, *(len(commonprefix([suffix, s])) for s in suffixes - Counter([suffix]))]
        )

    expected = [
        get_longest_match_length(s[start:]) for s in strings for start in range(len(s))
    ]
    assert build_index(strings, counts).matching_statistics().tolist() == expected


def test_near_duplicates_add_few_index_runs():
    versions = [
        replace_words(random_text(0, 300), 1, seed).encode() for seed in range(40)
    ]
    assert (
        build_index(versions, [1] * 40).runs < 2 * build_index(versions[:1], [1]).runs
    )


def test_job_matches_brute_force(spark):
    docs = read_sample_rows("documents", "sf0.001")
    expected = brute_force_remove_repeats([doc["text"] for doc in docs], 200)
    sizes = [len(doc["text"].encode()) for doc in docs]
    assert to_multiset(
        jobs.repeated_passages(spark, sample_folder("sf0.001"))
    ) == to_multiset(
        (
            doc["doc_id"],
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc, size, (spans, remaining) in zip(docs, sizes, expected)
    )


def test_handles_edge_case_documents(spark):
    exact_width, below_width, split_text = (
        random_text(seed, 80)[:size] for seed, size in enumerate([200, 199, 300])
    )
    texts = [
        None,
        "",
        exact_width,
        f"<{exact_width}>",
        f"[{below_width}]",
        f"({below_width})",
        "a" * 200,
        "b" * 201,
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        "é" * 500,
        "ab\0" * 900,
        random_text(5, 60) * 2,
    ]
    texts += [
        f"é{random_text(6, 60)}é",
        f"ĩ{random_text(6, 60)}è",
        random_text(7, 60_000) + exact_width,
    ]
    rows = [
        *enumerate(texts),
        *[(50, random_text(8, 70))] * 3,
        (50, random_text(9, 70)),
    ]
    rows += [
        (None, random_text(10, 70) + "!"),
        (None, random_text(10, 70)),
        (None, None),
    ]
    assert_matches_brute_force(spark, rows, 200)


def test_skewed_anchors_are_split_without_missing_repeats(spark, as_if_large):
    passage = random_text(0, 30)
    texts = [
        random_text(n, 6) + passage[: 25 + n % 25] + random_text(1000 + n, 6)
        for n in range(1, 300)
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, index_bytes=1500)


def test_handles_empty_input(spark):
    assert remove_repeats(make_documents(spark, [])).isEmpty()
