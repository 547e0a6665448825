"""Text-to-number conversions that never throw under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_number(text: Column) -> Column:
    """The text as a double when it is a finite decimal number, else NULL.

    Empty text, ``NaN``, infinities and words all give NULL.
    """
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_grouped_number(text: Column) -> Column:
    """A number written with thousands commas, such as ``'23,361.05'``."""
    return finite_number(F.regexp_replace(text, ",", ""))
