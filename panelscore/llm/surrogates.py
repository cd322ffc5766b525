"""Keyed, format-preserving surrogates for pseudonymizing personal data.

A surrogate depends only on the key and the entity. Without the key, it reveals only the entity's
kind and shape, the gender of a name and the year of a birth date. A *shape* is the set of values
with the same format as a template (``model``): all possible outcomes of a sequence of choices, such
as picking a digit or a vowel.
"""

import hmac
import math
import re
import string
import unicodedata
from collections.abc import Sequence
from datetime import date
from functools import lru_cache
from random import Random

from panelscore.llm.personal_data import (
    COMPACT_KINDS,
    GIVEN_NAMES,
    LISTED_GENDERS,
    STREET_WORDS,
    date_fields,
    lower_case,
    luhn,
    name_stem,
)

# Low-cardinality kinds. A corpus may contain every possible value, so the values are permuted.
CYCLED_KINDS = ("birth_date", "given_name")
# An unlisted given name. Its model specifies the script and gender of the name pool to sample.
LEARNED_NAME = "learned_name"

# Maximum number of values scanned per shape.
_MAX_VALUES = 2**62
_LETTERS = re.compile(r"([^\W\d_]+)")
_STREET_WORD = re.compile(
    rf"({'|'.join(' '.join(STREET_WORDS.values()).lower().split())})\b"
)

# Characters are replaced within their class: digits, or the vowels or consonants of a script.
_CHARACTER_CLASSES = (
    string.digits,
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "βγδζθκλμνξπρστφχψ",
)


class _MixedRadixChooser:
    """Selects options by the mixed-radix digits of a number and counts the possible outcomes."""

    def __init__(self, number: int):
        self._number, self.capacity = number, 1

    def choice(self, options: Sequence):
        self._number, digit = divmod(self._number, len(options))
        self.capacity *= len(options)
        return options[digit]


_Chooser = Random | _MixedRadixChooser


def digest(key: bytes, kind: str, value: str) -> bytes:
    """Return a keyed digest for comparing real or surrogate values without exposing them."""
    namespace = "given_name" if kind == LEARNED_NAME else kind
    return hmac.digest(
        key, f"digest\0{namespace}\0{lower_case(value)}".encode(), "sha256"
    )[:16]


def propose_surrogate(key: bytes, kind: str, value: str) -> str:
    """Return an entity's initial surrogate, in the same canonical form as ``value``."""
    if kind == "given_name":
        return _next_given_name(key, value)
    if kind == "birth_date":
        return _next_birthday(key, date.fromisoformat(value)).isoformat()
    rng = _keyed_rng(key, kind, value, 0)
    if kind != "email":
        return _generate_with_shape(kind, value, rng)
    user, domain = value.rsplit("@", 1)
    domain_name, tld = domain.rsplit(".", 1)
    # Seed the domain separately so that addresses with the same domain still share one.
    domain_name = _scramble(domain_name, _keyed_rng(key, "domain", domain))
    return f"{_mailbox_surrogate(key, user, rng)}@{domain_name}.{tld}"


def drawn_claim(
    key: bytes, attempt: int, kind: str, model: str, entity: bytes
) -> tuple:
    """Return a candidate surrogate and digest. Attempt 0 uses ``model``, except for learned names."""
    if attempt or kind == LEARNED_NAME:
        model = _generate_with_shape(
            kind, model, _keyed_rng(key, entity.hex(), attempt)
        )
    return model, digest(key, kind, model)


@lru_cache(maxsize=1024)
def _shape(key: bytes, kind: str, model: str, extra: int) -> tuple[bytes, int]:
    chooser = _MixedRadixChooser(0)
    first_value = _generate_with_shape(kind, model, chooser, extra)
    return (
        digest(key, kind, f"{first_value} {extra} {chooser.capacity:x}"),
        chooser.capacity,
    )


def shape_of(key: bytes, kind: str, model: str, extra: int) -> tuple[bytes, int]:
    """Return the id and capped cardinality of a model's shape, widened ``extra`` times."""
    shape_id, capacity = _shape(key, kind, model, extra)
    return shape_id, min(capacity, _MAX_VALUES)


def walked_claim(
    key: bytes, kind: str, model: str, extra: int, step: int
) -> tuple[str, bytes]:
    """Return the value at index ``step`` of a keyed permutation of the shape, and its digest."""
    shape_id, capacity = _shape(key, kind, model, extra)
    rng = _keyed_rng(key, shape_id.hex())
    start = rng.randrange(capacity)
    stride = rng.randrange(capacity)
    while math.gcd(stride, capacity) != 1:
        stride += 1
    value = _generate_with_shape(
        kind, model, _MixedRadixChooser((start + step * stride) % capacity), extra
    )
    return value, digest(key, kind, value)


def _generate_with_shape(
    kind: str, model: str, chooser: _Chooser, extra: int = 0
) -> str:
    """Generate a value of the model's shape. Each ``extra`` widens it, usually by one character."""
    if kind == LEARNED_NAME:
        pool = GIVEN_NAMES[tuple(model.split())].lower().split()
        return "-".join(chooser.choice(pool) for _ in range(1 + extra))
    if kind == "email":
        user, domain = model.rsplit("@", 1)
        return f"{_scramble(user + '0' * extra, chooser)}@{domain}"
    if kind == "street":
        return _street_surrogate(model, chooser, extra)
    if kind == "ip":
        return _ip_address_surrogate(model, chooser, extra)
    if kind == "card":
        body = model[0] + _scramble(model[1:-1] + "0" * extra, chooser)
        return next(
            body + digit for digit in string.digits if luhn(body + digit) == luhn(model)
        )
    if kind == "iban":
        country = model[:2]
        account = _scramble(model[4:] + "0" * extra, chooser)
        number = int(
            "".join(str(int(character, 36)) for character in f"{account}{country}00")
        )
        return f"{country}{98 - number % 97:02}{account}"
    template = model + (model * extra)[:extra]
    if kind == "hex_address" or (
        kind == "secret" and set(model) <= set(string.hexdigits)
    ):
        return "".join(
            chooser.choice("abcdef" if c.isalpha() else _replacement_characters(c))
            for c in template
        )
    return _scramble(template, chooser)


def render(written: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the case, spacing and punctuation of the mention it replaces."""
    if kind == "birth_date":
        new = date.fromisoformat(surrogate)
        old = date_fields(written)
        numbers = (
            str(getattr(new, field)).zfill(len(digits)) for field, digits in old.items()
        )
        return re.sub("[0-9]+", lambda _: next(numbers), written)
    if kind == LEARNED_NAME:
        return surrogate.upper() if written.isupper() else surrogate.title()
    if kind in ("email", "street"):
        # Word lengths may change, so copy the case word by word.
        original_tokens = _LETTERS.split(written)
        surrogate_tokens = _LETTERS.split(surrogate)
        if len(original_tokens) == len(surrogate_tokens):
            return "".join(map(_copy_formatting, original_tokens, surrogate_tokens))
    return _copy_formatting(written, surrogate, compact=kind in COMPACT_KINDS)


def _copy_formatting(written: str, surrogate: str, compact: bool = False) -> str:
    remaining = iter(surrogate)
    is_uppercase = written.isupper()
    characters = []
    for original in written:
        if compact and not original.isalnum():
            characters.append(original)
        else:
            character = next(remaining, "")
            characters.append(character.upper() if original.isupper() else character)
    rendered = "".join([*characters, *remaining])
    return rendered.upper() if is_uppercase else rendered


def _keyed_rng(key: bytes, *seed_parts: object) -> Random:
    return Random(hmac.digest(key, "\0".join(map(str, seed_parts)).encode(), "sha256"))


@lru_cache(maxsize=1024)
def _next_given_name(key: bytes, value: str) -> str:
    """Return the next name in a keyed cycle of names with the same script and gender."""
    for group, pool in GIVEN_NAMES.items():
        names = pool.lower().split()
        _keyed_rng(key, *group).shuffle(names)
        for name, next_name in zip(names, names[1:] + names[:1]):
            if lower_case(name) == value:
                return next_name
    raise ValueError("only listed given names have surrogates")


def _next_birthday(key: bytes, birth_date: date) -> date:
    """Return the next date in a keyed cycle of dates in the same year.

    Days 1 to 12 could be parsed as a month, so they cycle separately to preserve the inferred
    field order.
    """
    first = date(birth_date.year, 1, 1).toordinal()
    last = date(birth_date.year, 12, 31).toordinal()
    year_dates = map(date.fromordinal, range(first, last + 1))
    days = [day for day in year_dates if (day.day <= 12) == (birth_date.day <= 12)]
    _keyed_rng(key, "birth_date", birth_date.year).shuffle(days)
    return days[days.index(birth_date) - 1]


def _mailbox_surrogate(key: bytes, user: str, rng: Random) -> str:
    """Replace each word with its initial name surrogate so the address still matches its owner."""

    def replace_name(word: str) -> str:
        if word in LISTED_GENDERS:
            return _next_given_name(key, word)
        stem = name_stem(word)
        return propose_surrogate(key, "surname", stem) + word[len(stem) :]

    parts = enumerate(_LETTERS.split(user))
    return "".join(
        replace_name(part) if i % 2 else _scramble(part, rng) for i, part in parts
    )


def _street_surrogate(value: str, chooser: _Chooser, extra: int) -> str:
    """Replace the street name and house number, preserving the street type."""

    def replace_house_number(match: re.Match) -> str:
        num_digits = len(match[0]) + extra
        return str(chooser.choice(range(10 ** (num_digits - 1), 10**num_digits)))

    parts = enumerate(_STREET_WORD.split(value))
    scrambled = "".join(
        part if i % 2 else _scramble(part, chooser) for i, part in parts
    )
    return re.sub("[0-9]+", replace_house_number, scrambled)


def _replacement_characters(character: str) -> str:
    """Return the valid replacements for a character."""
    if not character.isalnum():
        return character
    base_char = unicodedata.normalize("NFD", character)[0]
    if char_class := next(
        (chars for chars in _CHARACTER_CLASSES if base_char in chars), None
    ):
        return char_class
    # For other scripts, fall back to nearby code points in the same Unicode category.
    start = ord(character) & ~63
    category = unicodedata.category(character)
    candidates = map(chr, range(start, start + 64))
    return "".join(c for c in candidates if unicodedata.category(c) == category)


def _scramble(value: str, chooser: _Chooser) -> str:
    return "".join(
        chooser.choice(_replacement_characters(character)) for character in value
    )


def _ip_address_surrogate(value: str, chooser: _Chooser, extra: int) -> str:
    """Generate an IP address, preserving the digit count of all but the last ``extra`` octets.

    Falls back to an IPv6 documentation address only when the IPv4 space is exhausted.
    """
    if extra > 4:
        return "2001:db8:" + ":".join(
            f"{chooser.choice(range(2**16)):x}" for _ in range(6)
        )
    ranges_by_width = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
    octet_ranges = [
        ranges_by_width[len(octet)] for octet in value.split(".")[: 4 - extra]
    ]
    return ".".join(
        str(chooser.choice(options)) for options in octet_ranges + [range(256)] * extra
    )
