"""Predicates that classify cells in a wide-format release as blank, numeric or unparseable."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than a cast, which would also accept "NaN", "Infinity", "3d" and hexadecimal.
_NUMBER = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"

# Fast path: nearly all numbers match this pattern and are known to be finite without parsing.
_PLAIN_NUMBER = r"\A-?+[0-9]{1,18}+(?:\.[0-9]++)?+\z"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def is_numeric(text: Column) -> Column:
    """Check for a finite decimal number with an optional sign, exponent and surrounding spaces."""
    is_finite = F.abs(text.try_cast("double")) < math.inf
    return text.isNotNull() & (
        text.rlike(_PLAIN_NUMBER) | (text.rlike(_NUMBER) & is_finite)
    )


def is_unparseable(text: Column) -> Column:
    """Check whether the text is neither blank nor numeric, such as ``..`` or ``1,204.5``."""
    return ~is_blank(text) & ~is_numeric(text)
