"""Tests for language identification, evaluated on held-out texts."""

import zlib
from itertools import accumulate
from random import Random

import pyarrow as pa
import pytest

from panelscore.llm import jobs
from panelscore.llm.language import (
    fit_language_filters,
    identify_languages,
    keep_known_languages,
)
from tests.llm.corpus import make_documents, random_text, read_sample_rows
from tests.support import to_multiset, make_df, sample_folder

EXAMPLES_SCHEMA = "lang string, text string"
CYRILLIC_SYLLABLES = "ба ве ги до жу за ки ло му не".split()


def test_job_is_accurate_on_held_out_documents(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in read_sample_rows("documents")}
    rows = jobs.document_languages(spark, sample_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_saturated_filter_false_positives_do_not_affect_predictions(spark):
    # Twelve synthetic languages, which need two bit planes. "crowded" has far more n-grams.
    latin_syllables = [a + b for a in "bcdfghjklmnpqrstvwxz" for b in "aeiouy"]
    syllables_by_lang = {
        f"l{n}": Random(n).sample(latin_syllables, 6) for n in range(1, 12)
    }
    syllables_by_lang["crowded"] = [a + b for a in "βγδζθκλ" for b in "αεηιου"]
    examples = [
        (lang, random_text(0, 5000, syllables))
        for lang, syllables in syllables_by_lang.items()
    ]
    filters = fit_language_filters(
        make_df(spark, EXAMPLES_SCHEMA, examples), cell_bits=12
    )
    saturated_index = filters.languages.index("crowded")
    assert filters.false_positive_rates[saturated_index] > 0.6
    texts = pa.array(
        [random_text(1, 300, syllables) for syllables in syllables_by_lang.values()]
    )
    assert filters.predict(texts).field("lang_pred").to_pylist() == list(
        syllables_by_lang
    )
    assert (
        filters.hit_shares(pa.array([random_text(2, 3000, latin_syllables)]))[
            0, saturated_index
        ]
        < 0.25
    )


def test_hit_rates_match_exact_ngram_sets(spark):
    def extract_ngrams(text):
        return [
            f" {text} "[i : i + n] for n in (2, 4) for i in range(len(text) + 3 - n)
        ]

    examples = {
        "aa": random_text(0, 400),
        "bb": random_text(1, 300, ["ba", "di", "ku", "zo", "xe"]),
    }
    filters = fit_language_filters(
        make_df(spark, EXAMPLES_SCHEMA, examples.items()), min_ratio=0
    )
    texts = [random_text(2, 50), random_text(3, 50, ["zo", "xe", "la"]), "x"]
    vocabs = [set(extract_ngrams(examples[lang])) for lang in filters.languages]
    expected = [
        sum(g in vocab for g in extract_ngrams(t)) / len(extract_ngrams(t))
        for t in texts
        for vocab in vocabs
    ]
    assert filters.hit_shares(pa.array(texts)).ravel() == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("size", [1000, 20_000])
@pytest.mark.parametrize("skew", [0, 1], ids=["even letters", "some letters common"])
def test_keeps_large_alphabet_language_at_any_corpus_size(spark, size, skew):
    # Synthetic text made of random CJK characters.
    rng = Random(0)
    alphabet = [chr(0x4E00 + n) for n in range(3500)]
    cum_weights = list(accumulate(1 / (n + 1) ** skew for n in range(3500)))
    texts = [
        "".join(rng.choices(alphabet, cum_weights=cum_weights, k=100))
        for _ in range(size)
    ]
    rows = [("zh" if n % 50 else None, text) for n, text in enumerate(texts)]
    unknown_lang_texts = [
        random_text(1, 80, CYRILLIC_SYLLABLES),
        random_text(2, 80, ["ist", "erk", "ond", "ult", "ams"]),
    ]
    docs_df = make_df(
        spark,
        EXAMPLES_SCHEMA,
        [*rows, ("aa", random_text(0, 4000)), *((None, t) for t in unknown_lang_texts)],
    )
    filtered_df = keep_known_languages(docs_df, fit_language_filters(docs_df))
    assert {row.text for row in filtered_df.collect()} == {*texts, random_text(0, 4000)}


def test_handles_edge_case_documents(spark):
    examples = [
        ("aa", random_text(0, 4000)),
        ("bb", random_text(0, 2000, CYRILLIC_SYLLABLES)),
    ]
    examples += [(None, "αβγ δεζ"), ("cc", None), ("cc", "")]
    filters = fit_language_filters(make_df(spark, EXAMPLES_SCHEMA, examples))
    unknown_cases = [
        (None, "und"),
        ("", "und"),
        ("12 ?! \u0301 😀", "und"),
        ("αβγ δεζ", "aa"),
    ]
    known_cases = [
        (random_text(1, 50).upper(), "aa"),
        (random_text(2, 500) + random_text(3, 80_000, CYRILLIC_SYLLABLES), "bb"),
    ] * 2
    docs_df = make_documents(
        spark,
        [(None, text) for text, _ in unknown_cases + known_cases],
        "score",
        "lang",
    )
    predictions = identify_languages(docs_df, filters).collect()
    assert to_multiset((row.text, row.lang_pred) for row in predictions) == to_multiset(
        unknown_cases + known_cases
    )
    assert sorted(round(row.score) for row in predictions) == [0] * 4 + [1] * 4
    filtered_df = keep_known_languages(docs_df, filters)
    assert to_multiset(filtered_df) == to_multiset(
        (None, text, "extra", "extra") for text, _ in known_cases
    )


def test_handles_empty_inputs(spark):
    filters = fit_language_filters(make_df(spark, EXAMPLES_SCHEMA, []))
    predictions_df = identify_languages(
        make_documents(spark, [(1, "some words")]), filters
    )
    assert to_multiset(predictions_df) == to_multiset([(1, "some words", "und", 0.0)])
    assert identify_languages(make_documents(spark, []), filters).isEmpty()
    filtered_df = keep_known_languages(
        make_documents(spark, [(1, "some words"), (2, "12")]), filters
    )
    assert to_multiset(filtered_df) == to_multiset([(1, "some words")])
