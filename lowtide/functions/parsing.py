"""Strict text parsing. Malformed input returns null, so one bad value cannot fail a job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL = r"-?[0-9]++(?:\.[0-9]++)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Possessive quantifiers keep the regex engine from recursing on very long fields.
_QUOTED_FIELD = r'"(?:[^"]++|"")*+"'


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``."""
    return text.rlike(rf"\A(?:{pattern})\z")


def plain_decimal(text: Column) -> Column:
    """Parse a decimal number, rejecting exponents, thousands separators, plus signs and whitespace."""
    return F.when(is_full_match(text, DECIMAL), text.try_cast("double"))


def iso_date(text: Column) -> Column:
    """Parse a valid calendar date in yyyy-MM-dd format."""
    return F.when(is_full_match(text, ISO_DATE), text.try_cast("date"))


def split_nonempty_lines(body: Column) -> Column:
    """Split text on LF or CRLF and drop empty lines. Returns an empty array for null input."""
    return F.array_remove(F.split(F.coalesce(body, F.lit("")), r"\r?\n"), "")


def drop_header(lines: Column) -> Column:
    return F.slice(lines, 2, F.size(lines))


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into fields, preserving their quotes.

    ``from_csv`` is not an option because it requires the number of columns in advance.
    """
    return F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"({_QUOTED_FIELD}|[^,]*+),"), 1
    )


def unquoted(field: Column) -> Column:
    """Strip a CSV field's enclosing quotes and unescape doubled inner quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        is_full_match(field, _QUOTED_FIELD), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
