"""Detect personally identifiable information (PII) in text."""

import re
import unicodedata
from collections.abc import Collection, Iterable, Iterator
from datetime import date
from typing import NamedTuple

import regex

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Angela Anna Ashley Barbara Brigitte Camille Carmen Catherine Charlotte "
        "Christine Claire Claudia Cristina Deborah Dorothy Elizabeth Emily Emma Fatima Francesca "
        "Giulia Helen Helga Ingrid Isabel Isabelle Jane Jennifer Jessica Julia Karen Kimberly "
        "Laura Linda Lisa Lucia Margaret Maria Marie Marta Mary Melissa Michelle Monika Nancy "
        "Nathalie Nicole Olivia Patricia Priya Rebecca Sabine Sandra Sarah Sophie Stephanie Susan "
        "Ursula"
    ),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel "
        "David Donald Edward Francisco George Giovanni Giuseppe Hans Henry Jacob Jacques James "
        "Jason Javier Jeffrey John Jonathan Joseph Joshua Juan Kenneth Kevin Klaus Lucas Manuel "
        "Matthew Michael Michel Miguel Mohammed Nicolas Oliver Pablo Patrick Paul Peter Philippe "
        "Pierre Rahul Richard Robert Ronald Ryan Stefan Steven Thomas Timothy William Wolfgang"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία",
    ("greek", "male"): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
}
GENDERS = ("female", "male")
UNKNOWN_GENDER = "unknown"
# Honorifics that precede a name, by the gender they indicate.
TITLES = {
    "female": "Frau Madame Mme Mrs Ms Señora",
    "male": "Herr Monsieur Mr Señor",
    UNKNOWN_GENDER: "Dr Prof",
}
# Self-introduction phrases.
INTRODUCTIONS = (
    "ich heiße",
    "je m'appelle",
    "me llamo",
    "my name is",
    "меня зовут",
    "我叫",
)
# Gendered name suffixes. These are preserved so that family members share one surrogate stem.
GENDERED_ENDINGS = (
    "a e i o ova ska ski u а ев ева ий ин ина ов ова ская ский я α ας η ης ος ου"
)
# Street types, by position: after the street name, before it, or joined to it as a suffix.
STREET_WORDS = {
    "after": "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street",
    "before": "Avenida avenue boulevard Calle Plaza rue",
    "joined": "allee gasse platz strasse straße weg",
}

# PII types whose values are normalized by stripping spaces and punctuation.
COMPACT_KINDS = frozenset({"iban", "ssn", "card", "phone"})

LISTED_GENDERS = {
    name.lower().replace("ς", "σ"): gender
    for (_, gender), names in GIVEN_NAMES.items()
    for name in names.split()
}
_TITLE_GENDERS = {
    title: gender for gender, titles in TITLES.items() for title in titles.split()
}

_SECRET_LABEL = r"(?i:token|secret|(?:api|access|secret)[_-]?key)[\"']? ?[:=]"
_PASSWORD_LABEL = r"(?i:passwd|password)[\"']? ?[:=]"
_CARD_LABEL = regex.compile(r"(?i:card|carte|karte|tarjeta|visa|amex)\D{0,12}\Z")
_SECRET_PREFIX = r"(?:AKIA|ghp_|sk-|xoxb-)"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]"
_HEXTETS = rf"{_HEX}{{1,4}}(?::{_HEX}{{1,4}})"
_BIRTH_LABEL = "(?i:born(?: on)?|date of birth|dob|geboren am|nacid[ao] el|née? le)"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"
_NAME = r"(?:\p{Lu}['’]|Mc)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?"
_PARTICLES = "(?:(?:da|de|del|der|des|di|du|la|van|von) ){0,2}"
_AFTER, _BEFORE, _JOINED = ("|".join(words.split()) for words in STREET_WORDS.values())
_HOUSE = "[1-9][0-9]{0,4}"
# Avoid matching the start of an email, IP address, phone number or card number as a house number.
_END_BOUNDARY = r"\b(?![.@-]\w| [0-9]{4,6} [0-9])"
# Each pattern's named group identifies the PII type and captures the span to replace.
_FORMAT_PATTERNS = (
    rf"{_SECRET_LABEL} ?[\"']?(?P<secret>(?=[A-Za-z_+/-]*+[0-9])[A-Za-z0-9_+/-]{{8,}})",
    rf"{_PASSWORD_LABEL} ?[\"']?(?P<secret>(?=[^\s\"',;0-9]*+[0-9])[^\s\"',;]{{7,128}}\w)",
    rf"\b{_SECRET_PREFIX}(?P<secret>(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{{16,}})",
    r"\b(?P<email>\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}\p{L}{2,24})",
    r"\b(?P<iban>[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?[0-9]{4}){2,6}(?: ?[0-9]{1,3})?)\b",
    r"\b(?P<card>[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})\b",
    r"\b(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})\b",
    rf"\b(?<![0-9]\.)(?P<ip>{_OCTET}(?:\.{_OCTET}){{3}})\b(?!\.[0-9])",
    rf"\b(?P<hex_address>{_HEXTETS}{{7}}|{_HEXTETS}{{1,5}}::{_HEXTETS}{{0,4}})\b",
    rf"\b(?P<hex_address>{_HEX}{{2}}(?::{_HEX}{{2}}){{5}})\b",
    rf"\b{_BIRTH_LABEL}:? (?P<birth_date>{_DATE})\b",
    r"(?P<phone>(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4})\b",
    r"\+(?:[17]|[0-9]{2,3}?)[ .-]?(?P<phone>\(?[0-9](?:\)?[ .-]?[0-9]){6,11})\b(?!\.[0-9])",
    rf"\b(?P<street>{_HOUSE} (?:{_NAME} ){{1,3}}(?:{_AFTER}))\b",
    rf"\b(?P<street>{_HOUSE},? (?:{_BEFORE}) {_PARTICLES}{_NAME}(?: {_NAME})?)\b",
    rf"\b(?P<street>(?:{_BEFORE}) {_PARTICLES}{_NAME}(?: {_NAME})?,? {_HOUSE}){_END_BOUNDARY}",
    rf"\b(?P<street>\p{{Lu}}\p{{Ll}}{{2,30}}(?:{_JOINED}) {_HOUSE}){_END_BOUNDARY}",
)
# Compile separately: each regex can skip ahead to its first character, unlike a single alternation.
_FORMAT_REGEXES = [regex.compile(pattern) for pattern in _FORMAT_PATTERNS]

_GIVEN = "|".join(" ".join(GIVEN_NAMES.values()).split())
_TITLE = "|".join(_TITLE_GENDERS)
_INTRODUCTION = f"(?i:{'|'.join(INTRODUCTIONS)})"
_INITIALS = r"(?:\p{Lu}\. ){0,3}"
_NAME_PART = rf"{_INITIALS}{_PARTICLES}(?!(?:{_TITLE})\b)(?P<name>{_NAME})\b"
_CASELESS_NAME = r"(?P<name>\p{Han}{2,3}|(?!\p{Han})\p{Lo}[\p{Lo}\p{Lm}\p{M}]{1,20})"
_PERSON = regex.compile(
    rf"\b(?:(?P<name>{_GIVEN}) ){{1,3}}{_NAME_PART}(?: {_NAME_PART})?"
    rf"|\b(?:(?P<title>{_TITLE})\.? |{_INTRODUCTION}(?: |(?=\p{{Han}})))"
    rf"(?:{_NAME_PART}(?: {_NAME_PART}){{0,3}}|{_CASELESS_NAME})"
)
# These forms can produce false positives, e.g. in all-caps text or in "Later, John left".
_POSSIBLE_PERSON = regex.compile(
    rf"\b(?P<name>{_GIVEN.upper()}) (?P<name>\p{{Lu}}{{2,}})\b"
    rf"|\b(?P<name>{_NAME}), (?P<name>{_GIVEN})\b(?! \p{{Lu}}\p{{Ll}})"
)
NEXT_NAME = regex.compile(f" {_NAME_PART}")
_STEM = re.compile(
    rf".{{3,}}?(?=(?:{'|'.join(GENDERED_ENDINGS.split())})$)|.*", re.IGNORECASE
)

# Prefilters that a finite automaton can evaluate in one pass. The first matches every text with a
# name cue, and the second matches every text with a PII mention.
NAME_PREFILTER = rf"{_INTRODUCTION}|(?:{_GIVEN}|{_GIVEN.upper()}|{_TITLE})\.? {_PARTICLES}[^a-z]|, (?:{_GIVEN})"
PII_PREFILTER = (
    rf"@|[0-9](?:[ .)-]{{0,2}}[0-9]){{3}}|{_SECRET_LABEL}|{_PASSWORD_LABEL}|{_SECRET_PREFIX}"
    rf"|:{_HEX}{{0,4}}:|{NAME_PREFILTER}|(?:{_BEFORE}) {_PARTICLES}[^a-z]"
    rf"|[0-9] (?:\S+ ){{1,3}}(?:{_AFTER})|(?:{_JOINED}) [0-9]"
)


class Mention(NamedTuple):
    """A character span containing PII. All mentions of an entity share one normalized ``value``."""

    start: int
    end: int
    kind: str
    value: str


class NameCue(NamedTuple):
    """Context for a detected name: whether it is unambiguous and, for a given name, its gender."""

    is_sure: bool
    gender: str | None


def find_mentions(text: str) -> list[Mention]:
    """Return the PII mentions detectable from this text alone, sorted by position."""
    name_mentions = (
        name_mention(*match) for match in occurrences(text, find_cued_names(text))
    )
    return remove_overlaps([*formatted_mentions(text), *name_mentions])


def formatted_mentions(text: str) -> Iterator[Mention]:
    """Yield mentions of PII with a recognizable format. Mentions may overlap.

    Covers secrets, labelled dates of birth, email, IP, MAC and street addresses, IBANs, and card,
    social security and phone numbers.
    """
    for pattern in _FORMAT_REGEXES:
        for match in pattern.finditer(text):
            kind = match.lastgroup
            (start, end), value = match.span(kind), lower_case(match[kind])
            if kind == "birth_date":
                value = (birth_date := _parse_date(value)) and birth_date.isoformat()
            elif kind == "card" and not _is_card(
                value, text[max(start - 20, 0) : start]
            ):
                value = None
            elif kind in COMPACT_KINDS:
                value = "".join(filter(str.isalnum, value))
            if value:
                yield Mention(start, end, kind, value)


def find_cued_names(text: str) -> dict[str, NameCue]:
    """Find names cued by a title, introduction or known given name, including uppercase variants."""
    cues = {}
    for pattern in (_POSSIBLE_PERSON, _PERSON):
        for match in pattern.finditer(text):
            names = match.captures("name")
            is_sure = pattern is _PERSON
            for i, name in enumerate(names):
                gender = LISTED_GENDERS.get(lower_case(name))
                if is_sure and not gender and i == 0 and len(names) > 1:
                    gender = _TITLE_GENDERS.get(match["title"], UNKNOWN_GENDER)
                if name in cues:
                    gender = gender or cues[name].gender
                cues |= dict.fromkeys((name, name.upper()), NameCue(is_sure, gender))
    return cues


def occurrences(text: str, names: Collection[str]) -> Iterator[tuple[int, str]]:
    """Yield ``(start, name)`` for each occurrence. Caseless scripts need no word boundary."""
    if names:
        pattern = r"(?<![\p{LC}\d_])\L<names>(?![\p{LC}\p{M}\d_])"
        for match in regex.finditer(pattern, text, names=list(names)):
            yield match.start(), match[0]


def name_mention(start: int, name: str) -> Mention:
    """Build a mention for a known given name in full, or for any other name as a surname stem."""
    is_given_name = lower_case(name) in LISTED_GENDERS
    kind, span_text = (
        ("given_name", name) if is_given_name else ("surname", name_stem(name))
    )
    return Mention(start, start + len(span_text), kind, lower_case(span_text))


def remove_overlaps(mentions: Iterable[Mention]) -> list[Mention]:
    """Sort mentions by position and drop overlaps, preferring the earliest, then the longest."""
    non_overlapping: list[Mention] = []
    for mention in sorted(mentions, key=lambda mention: (mention.start, -mention.end)):
        if not non_overlapping or non_overlapping[-1].end <= mention.start:
            non_overlapping.append(mention)
    return non_overlapping


def detect_script(name: str) -> str | None:
    """Return the name's Unicode script, or None if ``GIVEN_NAMES`` does not cover it."""
    script = unicodedata.name(name[0], "").partition(" ")[0].lower()
    return script if (script, GENDERS[0]) in GIVEN_NAMES else None


def luhn(digits: str) -> int:
    """Compute the Luhn checksum, which is 0 for a valid card number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(product, 10)) for product in weighted) % 10


def lower_case(text: str) -> str:
    """Lowercase text, preserving its length, so that a word and its uppercase form match."""
    return "".join(char.lower()[0] for char in text).replace("ς", "σ")


def name_stem(name: str) -> str:
    """Strip the gendered suffix from a name."""
    return _STEM.match(name)[0]


def date_fields(date_str: str) -> dict[str, str]:
    """Split a numeric date into ``year``, ``month`` and ``day``, preserving their original order.

    Slash-separated dates are read as month-first unless the first number is greater than 12.
    """
    parts = re.findall("[0-9]+", date_str)
    if len(parts[0]) == 4:
        return dict(zip(("year", "month", "day"), parts))
    if "/" in date_str and int(parts[0]) <= 12:
        return dict(zip(("month", "day", "year"), parts))
    return dict(zip(("day", "month", "year"), parts))


def _parse_date(date_str: str) -> date | None:
    try:
        return date(
            **{field: int(digits) for field, digits in date_fields(date_str).items()}
        )
    except ValueError:
        return None


def _is_card(candidate: str, left_context: str) -> bool:
    """Return whether the candidate looks like a payment card number.

    Grouped digits and 16-digit runs are always accepted. Other runs could be timestamps or ISBNs,
    so they need either a preceding label, or an issuer's leading digit and a valid Luhn checksum.
    """
    if len(candidate) == 16 or not candidate.isdigit():
        return True
    return bool(_CARD_LABEL.search(left_context)) or (
        candidate[0] in "23456" and luhn(candidate) == 0
    )
