"""Compile ordered text-matching rules into a single ``CASE`` expression."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelscore.config import Rules


def matches_any(
    text: Column, patterns: tuple[str, ...], case_sensitive: bool = False
) -> Column:
    """Check whether the entire text matches any pattern. ``%`` is the only wildcard."""
    alternatives = "|".join(
        ".*".join(map(re.escape, pattern.split("%"))) for pattern in patterns
    )
    flags = "s" if case_sensitive else "siu"
    return text.rlike(rf"(?{flags})\A(?:{alternatives})\z")


def first_match(text: Column, rules: Rules) -> Column:
    """Return the outcome of the first case that matches the text, or the default."""
    outcome = F.lit(rules.default)
    for label, patterns in reversed(rules.cases):
        matched = matches_any(text, patterns, rules.case_sensitive)
        outcome = F.when(matched, label).otherwise(outcome)
    return outcome
