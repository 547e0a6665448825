"""Secrets in texts: known forms, and strings that look random.

Known forms are values assigned to names such as ``token``, access key ids and
long hexadecimal strings.  Any other long string is judged by the Shannon
entropy of a window that slides over it, against what its character class
reaches by chance; strings that are known to be harmless are let off.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.llm.text import matches

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]+"
HEX = "[0-9a-f]{16,}"

KINDS = ["assign", "access", "hex"]


@dataclass(frozen=True)
class CharacterClass:
    """Characters that a random string may be made of, and the entropy in bits
    a character from which a window counts as random.

    ``form`` is what a string of the class looks like.  Where words joined to
    numbers reach the limit too, it asks for several separate digits.
    """

    symbols: str
    limit: float
    form: str = "."


#: Window and least length of a candidate.  Of random strings of 32 characters,
#: at most one in twenty stays below the limit of its class.
WINDOW = 24
_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
HEXADECIMAL = CharacterClass(_DIGITS + "abcdef", 3.2, "^[0-9a-fA-F]+$")
LOWER_CASE = CharacterClass(_DIGITS + _LETTERS, 3.75, "^(?=(?:[a-z]*[0-9]+[a-z]+){3})[0-9a-z]+$")
UPPER_CASE = CharacterClass(_DIGITS + _LETTERS.upper(), 3.65, "^(?=(?:[A-Z]*[0-9]+[A-Z]+){2})[0-9A-Z]+$")
ALPHANUMERIC = CharacterClass(_DIGITS + _LETTERS + _LETTERS.upper() + "+/_=-", 4.05)

CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{24,}"

#: Parts of strings that are no secrets: placeholders and plain sequences.
HARMLESS = "(?i)example|sample|dummy|placeholder|changeme|xxxxxx|000000|12345678|abcdefgh|deadbeef"
#: What stands in front of checksums, identifiers and embedded files.
HARMLESS_BEFORE = r"(?i)(sha-?[0-9]*|md5|checksum|digest|commit|uuid|etag|base64)[\x20\"':=,-]*$"
CONTEXT_CHARS = 24


def known_forms(text: Column) -> dict[str, Column]:
    """Arrays of the spans of each kind; a match that is too short is dropped."""
    return {
        "assign": F.filter(matches(text, ASSIGN), lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= 12),
        "access": F.filter(matches(text, ACCESS), lambda s: F.length(s["found"]) >= 18),
        "hex": matches(text, HEX),
    }


def peak_entropy(string: Column, characters: CharacterClass) -> Column:
    """The highest entropy of any window of WINDOW characters of ``string``.

    Counts of the characters in the window, and with them the entropy, are
    updated by the character that enters and the one that leaves.  Characters
    outside the class share one count.
    """
    size = len(characters.symbols) + 1
    share = F.array(*[F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)])
    codes = F.transform(F.split(string, ""), lambda c: F.instr(F.lit(characters.symbols), c))

    def slide(acc: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        more = F.get(acc["counts"], enters)
        grown = acc["sum"] + F.get(share, more + 1) - F.get(share, more)
        # the one that leaves is counted after the one that enters
        fewer = F.get(acc["counts"], leaves) + F.when(enters == leaves, 1).otherwise(0)
        total = F.when(leaves.isNull(), grown).otherwise(grown + F.get(share, fewer - 1) - F.get(share, fewer))
        counts = F.transform(
            acc["counts"],
            lambda n, k: n + F.when(k == enters, 1).otherwise(0) - F.when(k == F.coalesce(leaves, F.lit(-1)), 1).otherwise(0),
        )
        entropy = F.lit(math.log2(WINDOW)) - total / WINDOW
        seen = acc["seen"] + 1
        return F.struct(
            counts.alias("counts"),
            total.alias("sum"),
            seen.alias("seen"),
            F.when(seen >= WINDOW, F.greatest(acc["peak"], entropy)).otherwise(acc["peak"]).alias("peak"),
        )

    start = F.struct(
        F.array_repeat(F.lit(0), size).alias("counts"), F.lit(0.0).alias("sum"), F.lit(0).alias("seen"), F.lit(0.0).alias("peak")
    )
    before = F.concat(F.array_repeat(F.lit(None).cast("int"), WINDOW), codes)
    steps = F.arrays_zip(codes.alias("enters"), F.slice(before, 1, F.length(string)).alias("leaves"))
    return F.aggregate(steps, start, slide)["peak"]


def random_strings(text: Column) -> Column:
    """Spans of long strings with letters and digits that look random."""
    candidates = F.filter(
        matches(text, CANDIDATE, CONTEXT_CHARS),
        lambda s: s["found"].rlike("[0-9]")
        & s["found"].rlike("[A-Za-z]")
        & ~s["before"].rlike(HARMLESS_BEFORE),
    )

    def looks_random(s: Column) -> Column:
        # a harmless part clears what it is joined to, not the rest of a path or address
        string = F.array_join(F.filter(F.split(s["found"], "[/=]"), lambda part: ~part.rlike(HARMLESS)), "/")
        random = lambda kind, of: peak_entropy(of, kind) >= kind.limit
        return (
            F.when(string.rlike(HEXADECIMAL.form), random(HEXADECIMAL, F.lower(string)))
            .when(string.rlike(LOWER_CASE.form), random(LOWER_CASE, string))
            .when(string.rlike(UPPER_CASE.form), random(UPPER_CASE, string))
            .otherwise(random(ALPHANUMERIC, string))
        )

    return F.filter(candidates, looks_random)


def find_secrets(docs: DataFrame, name: str = "secrets") -> DataFrame:
    """Add struct column ``name`` with the spans of the secrets in every text.

    One array each for assign, access, hex and random, of (start, end, found,
    before, after) in code points, end exclusive.  A null text counts as empty; a
    column called ``name`` is replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = {**known_forms(text), "random": random_strings(text)}
    return docs.withColumn(name, F.struct(*[spans.alias(k) for k, spans in kinds.items()]))
