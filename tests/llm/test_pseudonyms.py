"""Tests for PII pseudonymization. All names, numbers and credentials here are synthetic."""

import re
import string
from datetime import date, timedelta
from ipaddress import IPv4Address

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from panelscore.llm import jobs
from panelscore.llm.personal_data import GIVEN_NAMES, PII_PREFILTER, find_mentions
from panelscore.llm.pseudonyms import pseudonymize
from panelscore.llm.surrogate_claims import assign_surrogates
from panelscore.llm.surrogates import digest, propose_surrogate, render
from tests.llm.corpus import make_documents, random_text, read_sample_rows
from tests.support import to_multiset, make_df, sample_folder

KEY = b"made-up key"


def pseudonymize_text(text, key=KEY):
    for start, end, kind, value in reversed(find_mentions(text)):
        surrogate = render(text[start:end], kind, propose_surrogate(key, kind, value))
        text = text[:start] + surrogate + text[end:]
    return text


def surrogates_for(spark, kind, values):
    rows = [
        (kind, digest(KEY, kind, value), propose_surrogate(KEY, kind, value))
        for value in values
    ]
    mentions_df = make_df(spark, "kind string, entity binary, model string", rows)
    surrogates = {
        bytes(entity): surrogate
        for entity, surrogate in assign_surrogates(mentions_df, KEY).collect()
    }
    return {value: surrogates[digest(KEY, kind, value)] for value in values}


@pytest.mark.parametrize(
    "text, kinds, shape",
    [
        (
            "Jo.42@mail7.example.com###",
            ["email"],
            r"[A-Z][a-z]\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com###",
        ),
        ("пётр@example.org", ["email"], r"[а-я]{4}@[a-z]{7}\.org"),
        ("+1 (017) 555-0113!!", ["phone"], r"\+1 \(\d{3}\) \d{3}-\d{4}!!"),
        ("+33 1 99 00 12 34.", ["phone"], r"\+33 \d( \d\d){4}\."),
        (
            "+1 017-555-0113 10.0.0.1",
            ["phone", "ip"],
            r"\+1 (\d{3}-){2}\d{4} \d\d(\.\d){3}",
        ),
        ("at 192.0.2.17.", ["ip"], r"at (1\d|2[0-5])\d\.\d\.\d\.[1-9]\d\."),
        ("4111-1111-1111-1111", ["card"], r"4\d{3}(-\d{4}){3}"),
        ("000-12-3456", ["ssn"], r"\d{3}-\d\d-\d{4}"),
        ("DE00 1234 5678 0000 1111 22", ["iban"], r"DE\d\d( \d{4}){4} \d\d"),
        ('TOKEN = "00AA11BB22CC33DD"', ["secret"], r'TOKEN = "[0-9A-F]{16}"'),
        ("ghp_abcDEF123abcDEF123", ["secret"], r"ghp_([a-z]{3}[A-Z]{3}\d{3}){2}"),
        ("Prof. Dr. O'Blimp", ["surname"], r"Prof\. Dr\. [AEIOU]'[A-Z][a-z]{4}"),
        (
            "Ольга Выдумова",
            ["given_name", "surname"],
            r"[А-Я][а-я]+[ая] [А-Я][а-я]{4}ова",
        ),
        ("Νίκος Φανταστικος", ["given_name", "surname"], r"\w+ς [Α-Ω][α-ω]{8}ος"),
        (
            "Mrs. Zorka Quibb",
            ["surname"] * 2,
            r"Mrs\. (?!Zork)[A-Z][a-z]{3}a (?!Quibb)[A-Z]\w{4}",
        ),
        (
            "Me llamo Zorko de Blimp",
            ["surname"] * 2,
            r"Me llamo [A-Z][a-z]{3}o de [A-Z][a-z]{4}",
        ),
        (
            "Kevin Quibble",
            ["given_name", "surname"],
            r"[A-Z][a-z]+ (?!Quibb)[A-Z][a-z]{5}e",
        ),
        ("JOHN QUIBBLE", ["given_name", "surname"], r"[A-Z]+ (?!QUIBB)[A-Z]{6}E"),
        (
            "Quibble, John",
            ["surname", "given_name"],
            r"(?!Quibb)[A-Z][a-z]{5}e, [A-Z][a-z]+",
        ),
        (
            "Maria Lopez Garcia",
            ["given_name", *["surname"] * 2],
            r"\w+ \w{5} (?!Garc)\w{5}a",
        ),
        ("My name is 王伟", ["surname"], r"My name is [一-鿿]{2}"),
        (
            "password: Tr0ub4dor&3xyz!",
            ["secret"],
            r"password: \w{9}&(?!3xyz)\d[a-z]{3}!",
        ),
        ("378282246310005", ["card"], r"3\d{14}"),
        ("card no. 1234567890123", ["card"], r"card no\. 1\d{12}"),
        ("Herr von Blimp", ["surname"], r"Herr von [A-Z][a-z]{4}"),
        (
            "2001:db8::8A2E:370",
            ["hex_address"],
            r"\d{4}:[a-f]{2}\d::\d[A-F]\d[A-F]:\d{3}",
        ),
        ("00:00:5e:00:53:af", ["hex_address"], r"(\d\d:){2}\d[a-f](:\d\d){2}:[a-f]{2}"),
        ("DOB: 1984-03-27", ["birth_date"], r"DOB: 1984-[01]\d-[123]\d"),
        ("geboren am 7.3.1984", ["birth_date"], r"geboren am 1?\d\.1?\d\.1984"),
        (
            "221 Old Blimp Street",
            ["street"],
            r"[1-9]\d\d [A-Z][a-z]{2} [A-Z][a-z]{4} Street",
        ),
        ("12, rue Blimp", ["street"], r"[1-9]\d, rue [A-Z][a-z]{4}"),
        ("Calle Blimp 5", ["street"], r"Calle [A-Z][a-z]{4} [1-9]"),
        ("Blimpstraße 17", ["street"], r"[A-Z][a-z]{4}straße [1-9]\d"),
        ("Blimpweg 192.0.2.17", ["ip"], r"Blimpweg \d{3}\.\d\.\d\.\d\d"),
    ],
)
def test_surrogate_preserves_format_and_depends_on_key(text, kinds, shape):
    assert pc.match_substring_regex(pa.scalar(text), PII_PREFILTER).as_py()
    assert [mention.kind for mention in find_mentions(text)] == kinds
    assert re.fullmatch(shape, pseudonymize_text(text))
    assert (
        len({text, pseudonymize_text(text), pseudonymize_text(text, b"another key")})
        == 3
    )


def test_check_digits_stay_valid():
    digits = [int(digit) for digit in pseudonymize_text("4111111111111111")]
    assert (
        sum(digits[1::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[::2])
    ) % 10 == 0
    iban = pseudonymize_text("DE00123456780000111122")
    assert int(f"{iban[4:]}1314{iban[2:4]}") % 97 == 1


@pytest.mark.parametrize(
    "text",
    [
        "Apache License, Version 2.0.",
        "1.2.3.4.5 or 300.1.1.1",
        "in 1999-2001",
        "password: unknown",
        "at 12:30:45, call Face::add",
        "released 1984-03-27, born 1984-13-45",
        "Wall Street fell 3 points",
        "my name is not important",
        "ISBN 9780306406157, at 1700000000004 ms",
    ],
)
def test_no_false_positives_on_pii_lookalikes(text):
    assert find_mentions(text) == []


def test_email_surrogate_matches_owner_name_surrogate():
    given_name, surname, email = pseudonymize_text(
        "Anna Quibble Anna.Quibble7@example.org"
    ).split()
    assert given_name != "Anna" and surname != "Quibble"
    assert re.fullmatch(rf"{given_name}\.{surname}\d@[a-z]{{7}}\.org", email)


def test_birth_dates_stay_distinct_and_consistent_across_formats(spark):
    dates = [date(1984, 1, 1) + timedelta(offset) for offset in range(366)]
    format_date = "born {0} DOB {0:%m/%d/%Y} geboren am {0:%d.%m.%Y}".format
    rows = pseudonymize(
        make_documents(spark, enumerate(map(format_date, dates))), KEY
    ).collect()
    assert sorted(row.text for row in rows) == list(map(format_date, dates))
    assert all(row.text != format_date(dates[row.doc_id]) for row in rows)


def test_surrogates_are_consistent_across_formats_and_documents(spark, as_if_large):
    rows = [
        (1, "Anna Quibble met Peter Quibble and then Anna left . QUIBBLE stayed"),
        (2, "Ms. Quibble ab@example.org (017) 555-0113"),
        (3, "AB@EXAMPLE.ORG +1 017-555-0113"),
    ]
    result = pseudonymize(make_documents(spark, rows), KEY).orderBy("doc_id").collect()
    prose_words, contact_words, uppercase_words = (row.text.split() for row in result)
    assert [row.n_replaced for row in result] == [6, 3, 2]
    assert (
        "Anna"
        != prose_words[0]
        == prose_words[7]
        in GIVEN_NAMES["latin", "female"].split()
    )
    assert "Peter" != prose_words[3] in GIVEN_NAMES["latin", "male"].split()
    assert (
        "Quibble"
        != prose_words[1]
        == prose_words[4]
        == prose_words[10].capitalize()
        == contact_words[1]
    )
    assert contact_words[2].upper() == uppercase_words[0]
    assert f"{contact_words[3].strip('()')}-{contact_words[4]}" == uppercase_words[2]


def test_surrogates_stay_distinct_when_format_is_exhausted(spark):
    values = list(string.ascii_lowercase[:16])
    surrogates = surrogates_for(spark, "surname", values * 3)
    assert sorted(surrogates) == values
    assert len(set(surrogates.values()) - set(values)) == len(values)
    assert set(surrogates.values()) > set(string.ascii_lowercase[16:])


@pytest.mark.parametrize("addresses, in_shape", [(3000, 3000), (6000, 4000)])
def test_format_is_exhausted_before_widening_to_longer_valid_values(
    spark, addresses, in_shape
):
    values = [".".join(f"{number:04}") for number in range(addresses)]
    surrogates = set(surrogates_for(spark, "ip", values).values()) - set(values)
    assert len(surrogates) == addresses and all(
        IPv4Address(address) for address in surrogates
    )
    assert sum(len(address) == 7 for address in surrogates) == in_shape


def test_names_are_learned_from_the_whole_corpus(spark, as_if_large):
    texts = [
        "Mrs. Zorka Quibble joined us",
        "Later Quibble was fired",
        "then ZORKA and Zorka Blimp left",
        "ask Mr. Vlork Green",
        "Green leaves are green and grass is green",
        "Xandor O'Zump and Выдумка waved",
        "Sooner, John said , and sooner is sooner",
    ]
    given_names_df = make_df(
        spark, "name string, gender string", [("Xandor", "male"), ("выдумка", "female")]
    )
    result_df = pseudonymize(
        make_documents(spark, enumerate(texts)), KEY, given_names=given_names_df
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [row.n_replaced for row in rows] == [2, 1, 3, 2, 0, 3, 1]
    female_title_doc, surname_doc, given_name_doc, male_title_doc, _, lookup_doc, _ = (
        row.text.split() for row in rows
    )
    assert "Quibble" != female_title_doc[2] == surname_doc[1]
    assert (
        female_title_doc[1]
        == given_name_doc[1].title()
        == given_name_doc[3]
        in GIVEN_NAMES["latin", "female"].split()
    )
    assert (
        len(
            {male_title_doc[2], lookup_doc[0]}
            & set(GIVEN_NAMES["latin", "male"].split())
        )
        == 2
    )
    assert lookup_doc[3] in GIVEN_NAMES["cyrillic", "female"].split()


def test_scratch_folder_contains_no_document_text_or_raw_pii(
    spark, tmp_path, monkeypatch
):
    text = "Anna Quibble wrote from someone.real@example.org"
    monkeypatch.setattr(
        "panelscore.sources.scratch.shared_folder", lambda _: str(tmp_path)
    )
    assert pseudonymize(
        make_documents(spark, [(1, text)]), KEY
    ).first().text == pseudonymize_text(text)
    scratch_contents = str(
        [pq.read_table(file).to_pylist() for file in tmp_path.rglob("*.parquet")]
    )
    assert "surrogate" in scratch_contents and not re.search(
        "(?i)anna|quibbl|wrote|someone|example", scratch_contents
    )


def test_job_replaces_all_pii_and_preserves_other_text(spark):
    pii_pattern = re.compile(
        r"\w[\w.]*@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|\b[\da-fA-F]{40}\b|\b\d{16}\b"
    )
    original_texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents")
    }
    rows = jobs.pseudonymized_documents(spark, sample_folder("sf0.01")).collect()
    assert sorted(row.doc_id for row in rows) == sorted(original_texts)
    original_pii = {
        value for text in original_texts.values() for value in pii_pattern.findall(text)
    }
    assert original_pii
    for row in rows:
        assert pii_pattern.split(row.text) == pii_pattern.split(
            original_texts[row.doc_id]
        )
        assert original_pii.isdisjoint(pii_pattern.findall(row.text))


def test_handles_edge_case_documents(spark):
    filler = random_text(1, 100_000)
    rows = [(1, None), (1, ""), *[(None, "192.0.2.1")] * 3, (2, f"{filler} 192.0.2.1")]
    docs_df = make_documents(spark, rows, "mentions", "row", "n_replaced")
    surrogate_ip = pseudonymize_text("192.0.2.1")
    assert to_multiset(pseudonymize(docs_df, KEY)) == to_multiset(
        (
            doc_id,
            text and text.replace("192.0.2.1", surrogate_ip),
            "extra",
            "extra",
            int(bool(text)),
        )
        for doc_id, text in rows
    )
    assert pseudonymize(make_documents(spark, []), KEY).isEmpty()


def test_injected_pii_replacement_matches_local_reference(spark, as_if_large):
    surnames = {
        "latin": "Quibblezork",
        "cyrillic": "Выдумщиков",
        "greek": "Φανταστικος",
    }
    name_categories, texts = [], []
    for n, (script, gender) in enumerate(list(GIVEN_NAMES) * 20):
        name = f"{GIVEN_NAMES[script, gender].split()[n % 7]} {surnames[script]}"
        name_categories.append((script, gender))
        texts.append(
            f"{name} {random_text(n, 30)}, +1 (017) 555-01{n % 50:02d} or 000-12-34{n % 9:02d}."
        )
    result = dict(
        pseudonymize(make_documents(spark, enumerate(texts)), KEY, None).collect()
    )
    assert result == {n: pseudonymize_text(text) for n, text in enumerate(texts)}
    for n, category in enumerate(name_categories):
        given_name, surname, *_ = result[n].split()
        assert given_name in GIVEN_NAMES[category].split()
        assert not {given_name, surname} & set(texts[n].split())
