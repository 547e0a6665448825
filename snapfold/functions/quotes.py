"""Quote-page text extraction and quote-time parsing.

The page fields are pulled with regular expressions rather than an HTML
parser: the quote markup is a flat ``div`` with a fixed class, so a JVM-side
``regexp_substr`` keeps the whole job inside codegen.
"""

from __future__ import annotations

import json
import re
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.functions.text import character, replace_each

# Class attributes of the two quote elements.
PRICE_CLASS = "px-val lg"
TIME_CLASS = "px-time"

# A reference to a character by number or by name.
REFERENCE = "&(?:#(?:[0-9]{1,9}|[xX][0-9a-fA-F]{1,8})|[A-Za-z][A-Za-z0-9]{1,31});"

# White space that a quote time may carry between its parts.
QUOTE_SPACE = "[ \\t\\r\\n\\f\\u00A0\\u202F]+"
QUOTE_TIME_FORMAT = "MMM d, h:mm:ss a yyyy"


def _div_pattern(css_class: str) -> str:
    """First ``div`` with exactly this class; group 1 is ``'>'`` plus its inner HTML."""
    cls = re.escape(css_class).replace("\\ ", " ")
    return (
        r"(?s)<div(?=[\s>])[^>]*?\sclass\s*=\s*(?:\"" + cls + r"\"|'" + cls + r"')[^>]*(>.*?)</div>"
    )


def element_match(html: Column, css_class: str) -> Column:
    """One regular-expression pass over the page for the element.

    ``''`` when the element is absent, else ``'>'`` followed by its inner
    HTML; the leading ``'>'`` tells an absent element from an empty one.
    """
    return F.regexp_extract(html, _div_pattern(css_class), 1)


def _numbered_character(reference: Column) -> Column:
    """What ``&#8239;`` or ``&#x202F;`` stands for; itself if no character has that number."""
    decimal = F.hex(F.regexp_extract(reference, "^&#([0-9]+);", 1).try_cast("bigint"))
    hexadecimal = F.regexp_extract(reference, "^&#[xX]([0-9a-fA-F]+);", 1)
    return F.coalesce(character(F.coalesce(decimal, hexadecimal)), reference)


def _named_characters() -> Column:
    """What each HTML character name stands for, by the name with its semicolon."""
    return F.from_json(F.lit(json.dumps(html5)), "map<string,string>")


def _referenced_character(reference: Column) -> Column:
    named = F.try_element_at(_named_characters(), F.substring(reference, 2, 40))
    return F.when(F.substring(reference, 2, 1) == "#", _numbered_character(reference)).otherwise(F.coalesce(named, reference))


def text_of_match(match: Column) -> Column:
    """Element text from :func:`element_match`: inner tags dropped, entities resolved."""
    inner = F.substring(match, 2, 1 << 30)
    text = F.regexp_replace(inner, r"(?s)<[^>]*>", "")
    text = replace_each(text, REFERENCE, _referenced_character)
    return F.when(match != "", text)


def element_text(html: Column, css_class: str) -> Column:
    """Inner text of the first ``div`` whose class attribute is exactly ``css_class``.

    Inner tags are dropped and character references resolved; no trimming.  NULL
    when the element is absent or ``html`` is NULL.
    """
    return text_of_match(element_match(html, css_class))


def price_text(html: Column) -> Column:
    return element_text(html, PRICE_CLASS)


def time_text(html: Column) -> Column:
    return element_text(html, TIME_CLASS)


def quote_time(text: Column, fetched_at: Column) -> Column:
    """Parse ``'Feb 3, 9:15:00 AM GMT+5:30 · XIDX · Terms'`` using the fetch year.

    The text is cut before the first ``' · '`` and then before ``' GMT'``;
    white-space runs become one space; the year of ``fetched_at`` is appended
    and the result parsed on a 12-hour clock.  The zone offset is dropped, so
    the result is exchange wall-clock time.  NULL when unparseable.
    """
    head = F.substring_index(F.substring_index(text, " · ", 1), " GMT", 1)
    normal = F.regexp_replace(head, QUOTE_SPACE, " ")
    with_year = F.concat(normal, F.lit(" "), F.year(fetched_at).cast("string"))
    parsed = F.try_to_timestamp(with_year, F.lit(QUOTE_TIME_FORMAT))
    return parsed.cast("timestamp_ntz")


def tick_text(ts: Column) -> Column:
    """Whole-second text, ``yyyy-MM-dd HH:mm:ss``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def truncate_to(unit: str, ts: Column) -> Column:
    """``date_trunc`` that keeps a zoneless timestamp zoneless."""
    return F.date_trunc(unit, ts).cast("timestamp_ntz")


def symbol_from_url(url: Column) -> Column:
    """Instrument symbol: the text between ``/quote/`` and the next ``:``."""
    return F.nullif(F.regexp_extract(url, r"/quote/([^:]*)", 1), F.lit(""))
