"""Reading the numbers that the exports carry as text.

Each reader accepts exactly one written form and yields NULL for anything
else, so a stray ``n/a`` never aborts a job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Written forms accepted by the readers below.
SIGNED_INT = r"^[+-]?\d+\z"
SIGNED_INT_1_TO_9 = r"^[+-]?\d{1,9}\z"
PLAIN_DIGITS = r"^\d+\z"
GROUPED_DIGITS = r"^(\d+|\d{1,3}(,\d{3})+)\z"
DECIMAL_TEXT = r"^\d+(\.\d+)?\z"


def vote_value(text: Column) -> Column:
    """A vote: optional sign and digits, read as an integer."""
    return F.when(text.rlike(SIGNED_INT), text.try_cast("bigint"))


def is_valid_vote(text: Column) -> Column:
    """True when a vote text is an optional sign and one to nine digits."""
    return text.rlike(SIGNED_INT_1_TO_9)


def declared_count(text: Column) -> Column:
    """A declared comment count: digits, optionally grouped by commas in threes."""
    return F.when(text.rlike(GROUPED_DIGITS),
                  F.regexp_replace(text, ",", "").try_cast("bigint"))


def plain_count(text: Column) -> Column:
    """A count written as plain digits."""
    return F.when(text.rlike(PLAIN_DIGITS), text.try_cast("bigint"))


def trim_spaces(text: Column) -> Column:
    return F.trim(text)


def decimal_text(text: Column) -> Column:
    """Space-trimmed digits with an optional '.' and digits, as a double."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(DECIMAL_TEXT), trimmed.try_cast("double"))


def is_decimal_text(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(DECIMAL_TEXT), F.lit(False))


def score_value(text: Column) -> Column:
    """An influence score: the space-trimmed text read as a decimal number.

    'n/a', 'NaN', '-', empty and NULL give NULL.
    """
    return F.trim(text).try_cast("decimal(38,10)")
