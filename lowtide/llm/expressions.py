"""Column expressions for text processing."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word delimiters: ASCII whitespace, or any non-alphanumeric ASCII character.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NON_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def split_words(text: Column, separator: str) -> Column:
    return F.array_remove(F.split(text, separator), "")
