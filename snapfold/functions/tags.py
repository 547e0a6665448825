"""Tag lists stored in CSV cells as Python list literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapfold.functions.text import character, replace_each

# JSON reader options that accept Python-style single-quoted strings and
# backslash escapes such as \' inside them.
_LITERAL_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
}


_STRING = r"""(?:'(?:[^'\\\n]|\\.)*+'|"(?:[^"\\\n]|\\.)*+")"""
#: A whole list literal of strings; a comma may follow the last one.
_LITERAL = rf"^\s*\[\s*(?:{_STRING}\s*(?:,\s*{_STRING}\s*)*+,?\s*)?\]\s*$"


def _json_escape(escape: Column) -> Column:
    """A character given by its code in two or eight digits, as JSON can hold it; other escapes as they are."""
    return (
        F.when(escape.rlike("^.x"), F.concat(F.lit("\\u00"), F.substring(escape, 3, 2)))
        .when(escape.rlike("^.U"), F.coalesce(character(F.substring(escape, 3, 8)), escape))
        .otherwise(escape)
    )


def parse_tags_text(text: Column) -> Column:
    """``"['a', \"it's b\"]"`` to ``['a', "it's b"]``; NULL unless it is a list of strings throughout."""
    escapes = r"(?s)\\(?:x[0-9a-fA-F]{2}|U[0-9a-fA-F]{8}|.)"
    plain = F.regexp_replace(replace_each(text, escapes, _json_escape), r",\s*\]\s*$", "]")
    return F.when(text.rlike(_LITERAL), F.from_json(plain, "array<string>", _LITERAL_OPTIONS))


def render_tags_text(tags: Column) -> Column:
    """Render a list of strings the way Python's ``repr`` writes it.

    A string holding a single quote and no double quote is written in double
    quotes; anything else in single quotes with ``\\`` and ``'`` escaped.
    """

    def one(t: Column) -> Column:
        escaped = F.replace(t, F.lit("\\"), F.lit("\\\\"))
        for raw, esc in (("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t")):
            escaped = F.replace(escaped, F.lit(raw), F.lit(esc))
        double = t.contains("'") & ~t.contains('"')
        return F.when(double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
            F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
        )

    body = F.array_join(F.transform(F.coalesce(tags, F.array().cast("array<string>")), one), ", ")
    return F.concat(F.lit("["), body, F.lit("]"))
