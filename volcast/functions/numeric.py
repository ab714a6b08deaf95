"""Numeric coercion and null handling shared by the cleaning steps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional fraction (or
# a bare fraction), optional exponent.  'NaN', 'inf', '-', '' and '12%' fail.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_spaces(text: Column) -> Column:
    """Remove surrounding white space of any kind (tabs and newlines too)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def parse_decimal(text: Column, trim: bool = False) -> Column:
    """Parse vendor text into a double; anything but a decimal number is null."""
    value = strip_spaces(text) if trim else text
    return F.when(value.rlike(DECIMAL_TEXT), value.try_cast("double"))


def nan_to_null(value: Column) -> Column:
    """Turn NaN into SQL null so that counts and means skip it."""
    return F.when(~F.isnan(value), value)


def null_if_not_positive(value: Column) -> Column:
    return F.when(value > 0, value)
