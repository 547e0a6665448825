"""Replacing parts of texts by what they stand for."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def replace_each(text: Column, pattern: str, change: Callable[[Column], Column]) -> Column:
    """``text`` with every match of ``pattern`` replaced by what ``change`` makes of it."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    changed = F.transform(found, change)
    pieces = F.transform(F.split(text, pattern, -1), lambda gap, i: F.concat(gap, F.coalesce(F.get(changed, i), F.lit(""))))
    return F.when(F.size(found) > 0, F.array_join(pieces, "")).otherwise(text)


def character(hex_digits: Column) -> Column:
    """The character with this code in hexadecimal, NULL if there is none."""
    digits = F.upper(F.regexp_replace(hex_digits, "^0+", ""))
    code = F.lpad(digits, 8, "0")
    known = (F.length(digits) <= 6) & (code <= "0010FFFF") & ~code.between("0000D800", "0000DFFF")
    return F.when(known, F.decode(F.unhex(code), "UTF-32"))
