"""Text validation expressions for raw lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII digits only: Java's [0-9] never matches full-width or other digits.
DIGITS = r"^[0-9]+\z"
# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The same with at least one digit before the fraction.
COUNT = r"^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?\z"
# Not-a-number in any letter case.
NAN_WORD = r"^(?i)nan\z"


def strip_blanks(c: Column) -> Column:
    """Remove leading and trailing spaces and carriage returns."""
    return F.btrim(c, F.lit(" \r"))


def is_digits(c: Column) -> Column:
    return F.coalesce(c.rlike(DIGITS), F.lit(False))


def is_count(c: Column) -> Column:
    return F.coalesce(c.rlike(COUNT), F.lit(False))


def is_nan_word(c: Column) -> Column:
    return F.coalesce(c.rlike(NAN_WORD), F.lit(False))


def field(arr: Column, i: int) -> Column:
    """Element ``i`` (0-based) of an array, null past its end."""
    return F.get(arr, i)
