"""Title-derived attributes: guest name and three episode-type flags.

Every rule is a plain ``Column`` expression, so classification runs inside
whole-stage codegen over a whole table.  The show names are configuration:
:class:`TitleRules` holds them, and its defaults describe the channel the
landed data comes from.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class TitleRules:
    """Case-sensitive unless a field says otherwise.

    ``guest_rules`` is an ordered list of ``(title prefix, separator)``; the
    first prefix that matches takes the trimmed second field of the title
    split on its separator (``''`` when there is none).  Titles matching no
    prefix get ``'-'``.
    """

    # Guest-name rules: main-show titles split on '-', fight-night titles on 'with'.
    guest_rules: tuple = (("Late Lantern Show", "-"), ("LLS Fight Night", "with"))
    # Main episodes: these prefixes ignoring case, or any title containing these texts.
    main_prefixes_ignore_case: tuple = ("Late Lantern Show #", "Late Lantern Shows #")
    main_contains: tuple = ("#857",)
    # Fight-night episodes: these prefixes, or any title containing these texts.
    mma_prefixes: tuple = ("LLS Fight Night",)
    mma_contains: tuple = ("Ringside Companion",)
    # Cartoon episodes: any title containing these texts.
    toon_contains: tuple = ("LLS Toon",)


DEFAULT_RULES = TitleRules()


def _any(conds):
    out = None
    for c in conds:
        out = c if out is None else (out | c)
    return out if out is not None else F.lit(False)


def guest_name(title: Column, rules: TitleRules = DEFAULT_RULES) -> Column:
    """Guest taken from the title; ``'-'`` when no rule applies (NULL included)."""
    expr = None
    for prefix, sep in rules.guest_rules:
        part = F.trim(F.split_part(title, F.lit(sep), F.lit(2)))
        cond = title.startswith(prefix)
        expr = F.when(cond, part) if expr is None else expr.when(cond, part)
    if expr is None:
        return F.lit("-")
    return expr.otherwise(F.lit("-"))


def main_episode(title: Column, rules: TitleRules = DEFAULT_RULES) -> Column:
    lowered = F.lower(title)
    conds = [lowered.startswith(p.lower()) for p in rules.main_prefixes_ignore_case]
    conds += [title.contains(s) for s in rules.main_contains]
    return F.coalesce(_any(conds), F.lit(False))


def mma_episode(title: Column, rules: TitleRules = DEFAULT_RULES) -> Column:
    conds = [title.startswith(p) for p in rules.mma_prefixes]
    conds += [title.contains(s) for s in rules.mma_contains]
    return F.coalesce(_any(conds), F.lit(False))


def toon_episode(title: Column, rules: TitleRules = DEFAULT_RULES) -> Column:
    return F.coalesce(_any([title.contains(s) for s in rules.toon_contains]), F.lit(False))


def classification_columns(title: Column, rules: TitleRules = DEFAULT_RULES) -> dict:
    """All four derived attributes, keyed by output column name."""
    return {
        "guest_name": guest_name(title, rules),
        "main_episode": main_episode(title, rules),
        "mma_episode": mma_episode(title, rules),
        "toon_episode": toon_episode(title, rules),
    }
