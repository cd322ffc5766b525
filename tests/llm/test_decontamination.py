"""Test benchmark leak detection against a brute-force edit-distance computation."""

import tracemalloc
from random import Random

import numpy as np
import pytest

from panelscore.llm import jobs
from panelscore.llm.decontamination import LeakRule, drop_contaminated, find_leaks
from panelscore.llm.qgram_filter import PassageIndex
from panelscore.llm.texts import code_points
from tests.llm.corpus import make_documents, random_text, read_sample_rows
from tests.support import to_multiset, make_df, recorded_stages, sample_folder

ITEMS_SCHEMA = "item_id long, text string"


def substring_edit_distance(passage, text):
    """Return the minimum edit distance between the passage and any substring of the text."""
    chars = np.array(list(text), str)
    offsets = np.arange(len(text) + 1)
    costs = np.zeros(len(text) + 1, int)
    for char in passage:
        costs = np.append(
            costs[0] + 1, np.minimum(costs[1:] + 1, costs[:-1] + (chars != char))
        )
        costs = np.minimum.accumulate(costs - offsets) + offsets
    return costs.min()


def apply_random_edits(text, num_edits, rng):
    """Add synthetic typos: random insertions, deletions, substitutions or a mix of them."""
    edit_types = rng.choice([[(0, 1)], [(1, 0)], [(1, 1)], [(0, 1), (1, 0), (1, 1)]])
    for removed, added in rng.choices(edit_types, k=num_edits):
        offset = rng.randrange(len(text))
        text = text[:offset] + rng.choice("abz") * added + text[offset + removed :]
    return text


@pytest.mark.parametrize("error_rate", [0.0, 0.1, 0.25])
def test_filter_finds_all_matches_within_error_rate(error_rate):
    rng = Random(3)
    passages = [random_text(seed, 30)[: rng.randint(20, 96)] for seed in range(6)] + [
        "ab" * 30
    ]
    texts = [
        random_text(100 + n, rng.choice([0, 0, 5, 40]))
        + apply_random_edits(rng.choice(passages), rng.randint(0, 13), rng)
        + random_text(500 + n, rng.choice([0, 9]))
        for n in range(120)
    ]
    # One passage is split across two texts, and another spans two q-gram counting batches.
    texts += [passages[0][:10], passages[0][10:], ""]
    texts.insert(0, "q" * (2**16 - 30) + passages[1] + "q")
    actual = {}
    for text, passage, edits in PassageIndex(passages, error_rate).find(
        *code_points(texts)
    ):
        actual[text, passage] = min(edits, actual.get((text, passage), edits))
    assert actual == {
        (t, p): edits
        for t, text in enumerate(texts)
        for p, passage in enumerate(passages)
        if (edits := substring_edit_distance(passage, text))
        <= len(passage) * error_rate
    }


@pytest.mark.parametrize("error_rate", [0.0, 0.1, 0.25])
def test_sliding_window_finds_best_matching_substring_per_passage(error_rate):
    rng, window = Random(5), 32
    passages = [
        random_text(seed, 30)[:size] for seed, size in enumerate([20, 32, 45, 63])
    ] + ["ab" * 20]
    texts = [
        random_text(100 + n, rng.choice([0, 5]))
        + apply_random_edits(
            rng.choice(passages)[rng.randint(0, 12) :][:38], rng.randint(0, 6), rng
        )
        for n in range(60)
    ]
    index = PassageIndex(passages, error_rate, window)
    actual = {}
    for text, passage, edits in index.find(*code_points(texts)):
        actual[text, passage] = min(edits, actual.get((text, passage), edits))
    expected = {}
    for p, passage in enumerate(passages):
        size = min(window, len(passage))
        substrings = {
            passage[start : start + size] for start in range(len(passage) + 1 - size)
        }
        for t, text in enumerate(texts):
            if (
                edits := min(
                    substring_edit_distance(substring, text) for substring in substrings
                )
            ) <= size * error_rate:
                expected[t, p] = edits
    assert actual == expected != {}


def test_partial_quote_is_detected_at_every_offset(spark):
    # A synthetic benchmark item, quoted both verbatim and with nine typos.
    item = "".join(Random(1).choices("abcdefghijklmnopqrstuvwxyz", k=400))
    quotes = [item[start : start + 96] for start in range(len(item) - 95)]
    noisy_quotes = [
        "".join("0" if n % 10 == 9 else c for n, c in enumerate(quote))
        for quote in quotes
    ]
    docs = make_documents(spark, enumerate(quotes + noisy_quotes))
    items = make_df(spark, ITEMS_SCHEMA, [(1, item)])
    actual = [row.leaks for row in find_leaks(docs, items).orderBy("doc_id").collect()]
    assert actual == [[(1, 0)]] * len(quotes) + [[(1, 9)]] * len(noisy_quotes)
    assert drop_contaminated(docs, items).isEmpty()


def test_lower_min_length_detects_short_items(spark):
    docs = make_documents(spark, [(1, "Well, yes.")])
    items = make_df(spark, ITEMS_SCHEMA, [(4, "yes")])
    assert find_leaks(docs, items, LeakRule(min_length=2)).first().leaks == [(4, 0)]


def test_job_flags_exactly_the_contaminated_documents(spark):
    items = read_sample_rows("benchmark")
    expected = {
        doc["doc_id"]: [
            i["item_id"] for i in items if i["text"].upper() in doc["text"].upper()
        ]
        for doc in read_sample_rows("documents")
    }
    rows = jobs.benchmark_leaks(spark, sample_folder("sf0.01")).collect()
    assert {row.doc_id: row.item_ids for row in rows} == expected
    assert (
        sum(row.contaminated for row in rows) == sum(map(bool, expected.values())) > 0
    )


def test_finds_all_matches_in_repetitive_text_with_bounded_memory():
    passages = [f"table {n} is {'0 ' * 95}"[:191] for n in range(100)] + [
        "0 " * 40 + "7 " * 8
    ]
    texts = ["0 " * 500_000, "0 " * 50_000 + "7 " * 7]
    index = PassageIndex(passages, 0.1, 96)
    tracemalloc.start()
    actual = index.find(*code_points(texts)).tolist()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    suffix_matches = [
        [text, 100, substring_edit_distance(passages[100], texts[text][-300:])]
        for text in range(2)
    ]
    assert actual == sorted(
        [[text, n, 0] for text in range(2) for n in range(100)] + suffix_matches
    )
    assert peak_bytes < 150 * 2**20


def test_corpus_is_scanned_once_for_all_blocks(spark):
    docs = jobs.read_table(spark, sample_folder("sf0.01"), "documents")
    items = make_df(spark, ITEMS_SCHEMA, [(n, random_text(n, 20)) for n in range(40)])
    with recorded_stages(spark) as stages:
        clean_count = drop_contaminated(docs, items, block_passages=4).count()
    assert sum(stage.inputRecords() >= clean_count for stage in stages) == 1


@pytest.mark.parametrize("shipment_bytes", [2**20, 400])
def test_handles_edge_case_documents_and_items_across_blocks(spark, shipment_bytes):
    long_text = random_text(1, 100)
    short_text = random_text(2, 30)[:60]
    items = [
        (1, long_text),
        (2, short_text),
        (2, short_text),
        (3, None),
        (4, "yes"),
        (None, random_text(3, 50)),
    ]
    cases = [
        (None, []),
        ("", []),
        (f"yes {random_text(3, 50)}", []),
        (long_text.upper().replace(" ", ",\n "), [(1, 0)]),
        (f"{random_text(4, 100_000)} {long_text[200:350]}", [(1, 0)]),
        (f"{long_text} {short_text[:20]}xyz{short_text[20:]}", [(1, 0), (2, 3)]),
    ] * 2
    docs = make_documents(
        spark, [(None, text) for text, _ in cases], "leaks", "passage"
    )
    actual = find_leaks(
        docs, make_df(spark, ITEMS_SCHEMA, items), LeakRule(), 4, shipment_bytes
    ).collect()
    assert to_multiset((row.text, *row.leaks) for row in actual) == to_multiset(
        (t, *leaks) for t, leaks in cases
    )
    clean_docs = drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, items))
    assert to_multiset(clean_docs) == to_multiset(
        (None, text, "extra", "extra") for text, leaks in cases if not leaks
    )


def test_handles_empty_inputs(spark):
    assert (
        find_leaks(
            make_documents(spark, [(1, "text")]), make_df(spark, ITEMS_SCHEMA, [])
        )
        .first()
        .leaks
        == []
    )
    assert find_leaks(
        make_documents(spark, []),
        make_df(spark, ITEMS_SCHEMA, [(1, random_text(1, 20))]),
    ).isEmpty()
