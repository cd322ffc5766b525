"""Tests for the PartEnum similarity join and connected components against an all-pairs reference."""

from fractions import Fraction
from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from panelscore.llm import jobs, jobs_sql
from panelscore.llm.arrays import lengths_to_offsets
from panelscore.llm.components import connected_components
from panelscore.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_components,
)
from panelscore.llm.partenum import PartEnum
from tests.llm.corpus import (
    make_documents,
    random_text,
    replace_words,
    query_sample_table,
)
from tests.support import (
    assert_same_rows,
    to_multiset,
    make_df,
    recorded_stages,
    sample_folder,
)


def brute_force(rows):
    """Return each row's ID, distinct shingle count and component ID. Row IDs must be unique."""
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            b not in groups[a]
            and 4 * len(shingles[a] & shingles[b])
            >= 3 * len(shingles[a] | shingles[b])
            > 0
        ):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    return [(doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in shingles]


@pytest.mark.parametrize("threshold", ["3/4", "1/3", "9/10", "1"])
def test_sets_at_threshold_share_a_selected_signature(threshold):
    scheme = PartEnum(Fraction(threshold))
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 70), 127, 128, 129, 171, 1024, 1366] * 4:
        elements = rng.integers(2**64, size=union_size, dtype=np.uint64)
        num_differing = int(union_size * (1 - scheme.threshold))
        num_left_only = rng.choice([0, num_differing // 2, num_differing])
        pair = (
            elements[: union_size - num_differing + num_left_only],
            elements[num_left_only:],
        )
        sizes = np.array([len(members) for members in pair])
        signatures = scheme.signatures(np.concatenate(pair), lengths_to_offsets(sizes))
        # Worst case: the signatures shared by both sets are the most frequent in the corpus.
        _, signature_ids, frequencies = np.unique(
            signatures, return_inverse=True, return_counts=True
        )
        selected = signatures[
            scheme.telling(sizes, frequencies[signature_ids], signature_ids)
        ]
        assert len(set(selected)) < len(selected)


def test_job_matches_reference_sql(spark):
    groups_df = jobs.near_duplicate_groups(spark, sample_folder("sf0.01"))
    assert_same_rows(
        groups_df, query_sample_table("documents", jobs_sql.NEAR_DUPLICATE_GROUPS_SQL)
    )


def test_large_sparse_component_stays_connected_across_blocks(spark, as_if_large):
    texts = [
        replace_words(random_text(0, 120), 1 + seed % 4, seed) for seed in range(200)
    ]
    chain_words = random_text(1, 400).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 320, 10)]
    texts += [random_text(2, 50)] * 100
    Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert 10 < len({component for *_, component in expected}) < 150
    components_df = near_duplicate_components(
        make_documents(spark, rows), block_shingles=1500
    )
    assert to_multiset(components_df) == to_multiset(expected)


def test_finds_all_near_duplicates_among_templated_pages(spark):
    template = random_text(0, 100)
    texts = [
        f"{template} {random_text(seed, 17 + seed % 14)}" for seed in range(1, 250)
    ]
    texts += [replace_words(text, 1, 0) for text in texts[:40:4]] + [
        f"{template} {random_text(999, 14)}"
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert 150 < len({component for *_, component in expected}) < 230
    components_df = near_duplicate_components(
        make_documents(spark, rows), block_shingles=2000
    )
    assert to_multiset(components_df) == to_multiset(expected)


def test_templated_pages_are_not_replicated_to_every_block(spark):
    template = random_text(0, 400)
    docs_df = make_documents(
        spark, [(n, f"{template} {random_text(n, 75)}") for n in range(1, 3001)]
    )
    with recorded_stages(spark) as stages:
        components_df = near_duplicate_components(docs_df, block_shingles=2**14)
        assert components_df.filter("doc_id = component_id").count() == 3000
    total_shingle_bytes = 3000 * 471 * 8
    assert max(stage.shuffleWriteBytes() for stage in stages) < 3 * total_shingle_bytes


def test_finds_all_near_duplicates_across_templated_page_versions(spark):
    template = random_text(0, 100)
    pages = [
        f"{template} {random_text(seed, 17 + seed % 14)}" for seed in range(1, 150)
    ]
    texts = [
        *pages,
        *(f"{page} v2" for page in pages),
        *(f"{pages[9]} v{n}" for n in range(40)),
    ]
    texts += [replace_words(page, 1, 0) for page in pages[:40:4]] + [
        f"{template} {random_text(999, 14)}"
    ]
    rows = list(enumerate(texts))
    expected = brute_force(rows)
    assert 100 < len({component for *_, component in expected}) < 140
    components_df = near_duplicate_components(
        make_documents(spark, rows), block_shingles=2000
    )
    assert to_multiset(components_df) == to_multiset(expected)


def test_templated_page_versions_are_not_replicated_to_every_block(spark):
    template = random_text(0, 400)
    rows = [
        (n, f"{template} {random_text(n // 3, 75)} v{n % 3}") for n in range(3, 3003)
    ]
    with recorded_stages(spark) as stages:
        components_df = near_duplicate_components(
            make_documents(spark, rows), block_shingles=2**14
        )
        assert (
            components_df.filter("component_id = doc_id - doc_id % 3").count() == 3000
        )
    total_shingle_bytes = 3000 * 472 * 8
    assert max(stage.shuffleWriteBytes() for stage in stages) < 3 * total_shingle_bytes


def test_handles_short_texts_with_skewed_signatures(spark):
    texts = [f"{random_text(seed % 2, 10 + seed % 3)} x{seed}" for seed in range(300)]
    rows = list(enumerate(texts))
    assert to_multiset(
        near_duplicate_components(make_documents(spark, rows))
    ) == to_multiset(brute_force(rows))


def test_handles_edge_case_documents(spark):
    long_text = random_text(0, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "a b",
        "A\t b\r",
        "a b c",
        "É",
        "é",
        "a\xa0b",
        "x " * 5,
    ]
    texts += [
        "x " * 99,
        "a b c d e f g",
        "a b c d e f g h",
        "1 2 3 4 5 6",
        "1 2 3 4 5 6 7",
    ]
    texts += [
        long_text,
        replace_words(long_text, 500, 1),
        long_text[:100_000] + random_text(1, 40_000),
    ]
    rows = list(enumerate(texts))
    docs_df = make_documents(spark, rows, "doc", "owner", "n_shingles", "component_id")
    assert to_multiset(near_duplicate_components(docs_df)) == to_multiset(
        brute_force(rows)
    )


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    a, b, c, d = (random_text(seed, 200) for seed in range(4))
    expected_rows = [(1, a), (1, b), (5, c), (None, d), (7, None), (8, None)]
    duplicate_rows = [
        (1, a),
        (1, a),
        (2, replace_words(b, 1, 0)),
        (None, c),
        (None, d),
        (7, None),
    ]
    docs_df = make_documents(spark, expected_rows + duplicate_rows, "row", "keepers")
    assert to_multiset(drop_near_duplicates(docs_df)) == to_multiset(
        (*row, "extra", "extra") for row in expected_rows
    )


def test_handles_empty_input(spark):
    assert near_duplicate_components(make_documents(spark, [])).isEmpty()


def test_labels_chain_and_star_components_larger_than_one_task(spark):
    groups = [range(0, 300), range(300, 600), range(600, 602)]
    edges = [
        *pairwise(groups[0]),
        *((450, n) for n in groups[1]),
        (600, 601),
        (601, 600),
        (9, 9),
    ]
    labels = dict(
        connected_components(make_df(spark, "a long, b long", edges), 40).collect()
    )
    assert sorted(labels) == list(range(602))
    for group in groups:
        (label,) = {labels[node] for node in group}
        assert label in group
