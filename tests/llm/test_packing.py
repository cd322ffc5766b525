"""Tests that sequence packing places each token exactly once and local search improves on best fit."""

import math
import zlib
from collections import Counter
from itertools import combinations, permutations, product
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from panelscore.llm import jobs
from panelscore.llm.packing import (
    assemble_sequences,
    best_fit,
    cut_documents,
    improve_by_swaps,
    pack_pieces,
)
from tests.llm.corpus import make_documents, random_text, read_sample_rows
from tests.llm.test_token_files import reference_token_ids
from tests.support import to_multiset, make_df, sample_folder


def validated_sequence_lengths(packed_rows, capacity):
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    lengths = Counter()
    for row in sorted(packed_rows, key=lambda row: (row.offset, row.length or 0)):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length or 0
    assert max(lengths.values()) <= capacity
    return lengths


def test_swaps_use_one_fewer_bin_than_best_fit():
    sizes = [4, 4, 3, 3, 3, 3]
    bins = best_fit(sizes, 10)
    assert len(bins) == 3
    improved = improve_by_swaps(bins, sizes, 10)
    assert [sorted(sizes[item] for item in members) for members in improved] == [
        [3, 3, 4]
    ] * 2


def test_sequence_count_matches_exact_solver(spark):
    def find_min_bins(sizes, loads=()):
        if not sizes:
            return len(loads)
        candidates = [
            (*loads[:n], load + sizes[0], *loads[n + 1 :])
            for n, load in enumerate(loads)
        ]
        feasible = [candidate for candidate in candidates if max(candidate) <= 10] + [
            (*loads, sizes[0])
        ]
        return min(find_min_bins(sizes[1:], candidate) for candidate in feasible)

    sizes = [5, 5, 4, 4, 3, 3, 3, 3]
    packed_rows = pack_pieces(
        make_df(spark, "length long", [(size,) for size in sizes]), 10
    ).collect()
    assert (
        len(validated_sequence_lengths(packed_rows, 10))
        == find_min_bins(sizes)
        < len(best_fit(sizes, 10))
    )


def test_swaps_reduce_bin_count_for_medium_length_pieces():
    sizes = Random(0).choices(range(800, 2000), k=600)
    bins = best_fit(sizes, 4096)
    assert len(improve_by_swaps(bins, sizes, 4096)) <= 0.97 * len(bins)


def test_local_search_stops_only_when_no_improving_swap_remains():
    def get_subset_sums(members):
        return {
            sum(sizes[i] for i in subset)
            for n in range(3)
            for subset in combinations(members, n)
        }

    sizes = Random(1).choices(range(1100, 2000), k=600)
    bins = improve_by_swaps(best_fit(sizes, 4096), sizes, 4096)
    assert len(bins) > math.ceil(sum(sizes) / 4096)
    bin_stats = [
        (sum(sizes[item] for item in members), get_subset_sums(members))
        for members in bins
    ]
    for (source_load, source_sums), (target_load, target_sums) in permutations(
        bin_stats, 2
    ):
        for delta in (
            outgoing - incoming
            for outgoing, incoming in product(source_sums, target_sums)
        ):
            assert not (
                0 < delta <= 4096 - target_load and target_load + delta > source_load
            )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 30), min_size=1, max_size=60))
def test_local_search_preserves_items_and_never_lowers_sum_of_squared_loads(sizes):
    def get_loads(bins):
        return [sum(sizes[item] for item in members) for members in bins]

    before = best_fit(sizes, 30)
    after = improve_by_swaps(before, sizes, 30)
    assert sorted(item for members in after for item in members) == list(
        range(len(sizes))
    )
    assert max(get_loads(after)) <= 30 and len(after) <= len(before)
    assert sum(load**2 for load in get_loads(after)) >= sum(
        load**2 for load in get_loads(before)
    )


def test_job_packs_reference_token_ids_with_near_minimal_padding(spark):
    docs = read_sample_rows("documents")
    packed_rows = jobs.packed_sequences(spark, sample_folder("sf0.01")).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(
        (
            doc["doc_id"],
            start // 4096,
            start,
            len(ids[start : start + 4096]),
            zlib.crc32(ids[start : start + 4096]),
        )
        for doc, ids in zip(docs, reference_token_ids(doc["text"] for doc in docs))
        for start in range(0, len(ids), 4096)
    )
    lengths = validated_sequence_lengths(packed_rows, 4096)
    assert len(lengths) <= math.ceil(lengths.total() / 4096) + 1


def test_assembles_edge_case_documents_across_shards(spark):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, random_text(1, 20_000)),
        *[(4, "a copy")] * 300,
    ]
    docs_df = make_documents(spark, rows, "length", "offset", "ids")
    pieces_df = cut_documents(docs_df, jobs.standard_encoder(spark), 64)
    packed = pack_pieces(pieces_df, 64, shard_pieces=100)
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    packed = packed.collect()
    expected = reference_token_ids(text for _, text in rows)
    assert validated_sequence_lengths(packed, 64).total() == sum(map(len, expected))
    assert all(
        sequences[p.sequence_id][4 * p.offset :].startswith(p.ids) for p in packed
    )
    long_doc_pieces = sorted((p.piece, p.ids) for p in packed if p.doc_id == 3)
    assert b"".join(ids for _, ids in long_doc_pieces) == expected[3].tobytes()


def test_handles_edge_case_pieces(spark):
    schema = "length int, offset string, row string, number string"
    packed_df = pack_pieces(
        make_df(spark, schema, [(None, "a", "b", "c"), (8,), (0,), (8,)]), 8
    )
    assert packed_df.columns == ["length", "row", "number", "sequence_id", "offset"]
    assert list(validated_sequence_lengths(packed_df.collect(), 8).values()) == [8, 8]
    assert pack_pieces(make_df(spark, schema, []), 8).isEmpty()
    with pytest.raises(PythonException, match="from 0 to 8"):
        pack_pieces(make_df(spark, schema, [(9,)]), 8).collect()
