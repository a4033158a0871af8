"""Format numbers, dates and flags for reports. Nulls propagate unless noted otherwise."""

from collections.abc import Callable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill(template: str, **values: Column) -> Column:
    """Substitute columns for the ``{name}`` placeholders in a template."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name in values:
            parts.append(values[name].cast("string"))
        elif name is not None:
            raise ValueError(
                f"The template {template!r} may only name {', '.join(values)}."
            )
    return F.concat(*parts)


def two_decimals(number: Column) -> Column:
    """Format a number as ``1234.50``, rounding the double's exact value half to even to match Python.

    ``format_string`` is unsuitable because it rounds the shortest decimal representation half up: 2.675 to 2.68.
    """
    return F.call_function("format_number", number, F.lit("0.00"))


def percent(fraction: Column) -> Column:
    """Format a fraction as a percentage, e.g. -0.061 as ``-6.10%``."""
    return F.concat(two_decimals(fraction * 100), F.lit("%"))


def price(amount: Column) -> Column:
    """Format a price as ``€1234.50``."""
    return F.concat(F.lit("€"), two_decimals(amount))


def cash(amount: Column) -> Column:
    """Format a cash amount as ``€12,000.00``."""
    return F.concat(F.lit("€"), F.format_number(amount, 2))


def long_date(day: Column) -> Column:
    """Format a date as ``June 05, 2025``."""
    return F.date_format(day, "MMMM dd, yyyy")


def weekday_and_date(day: Column) -> Column:
    """Format a date as ``Thursday, June 05``."""
    return F.date_format(day, "EEEE, MMMM dd")


def format_yes_no(flag: Column) -> Column:
    """Return ``Yes`` for true and ``No`` for false or null."""
    return F.when(flag, "Yes").otherwise("No")


def fill_not_available(text: Column) -> Column:
    """Replace null with ``N/A``."""
    return F.coalesce(text, F.lit("N/A"))


def lines(items: Column, format_line: Callable[[Column], Column]) -> Column:
    """Format each array element and join the results with newlines. Returns null for an empty array."""
    return F.when(
        F.size(items) > 0, F.array_join(F.transform(items, format_line), "\n")
    )
