"""Personal data in texts: fixed forms, and identifiers found by their context.

E-mail addresses, IP addresses, card numbers and phone numbers have fixed
forms.  They are also the seeds from which further identifiers are learnt: the
words around a seed form patterns, patterns and the strings they stand with
form a graph, and a few rounds of scoring tell which patterns mostly go with
identifiers.  Numbers behind those are reported too, whatever their form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.llm.text import cut_spans, free_name, matches
from snapfold.operators.joins import broadcast_if_bounded
from snapfold.work import WorkTables

# Possessive quantifiers keep long runs from being read again and again; \G
# lets an address start right after the one before it.
_LOCAL = "A-Za-z0-9._%+-"
EMAIL = rf"(?:(?<![{_LOCAL}])|\G)[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: A number of some length, with up to four letters in front, whose digits may stand in groups.
NUMBER = r"(?<![0-9A-Za-z])[A-Za-z]{0,4}+[0-9](?:[\x20./()-]{0,2}+[0-9])++"
MIN_DIGITS = 5

KINDS = ["email", "ip", "card", "phone"]
#: Characters on each side of a number that its patterns are taken from.
CONTEXT_CHARS = 60
_OPENING = r"\s*[+(\[\"'#]*$"
#: What forms a pattern in front of a number: one word, two words, or all that its line has there.
BEFORE = {
    "word": rf"(\S+){_OPENING}",
    "words": rf"(\S+\s+\S+){_OPENING}",
    "line": rf"\n[^\S\n]*(\S[^\n]*?)[^\S\n]*[+(\[\"'#]*$",
}
#: And behind it.
AFTER = {"next": r"^\W*(\w\S*)", "nexts": r"^\W*(\w\S*\s+\S+)"}
#: A pattern is trusted from this many different seeds and this mean score on.
MIN_SEEDS = 5
TRUST = 0.8
ROUNDS = 3


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def fixed_forms(text: Column) -> dict[str, Column]:
    """Arrays of the spans of each kind; a match that fails its check is dropped."""
    digits = lambda s: F.length(_digits(s["found"]))
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda s: s["found"].rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": F.filter(
            matches(text, CARD), lambda s: digits(s).between(13, 19) & F.call_function("luhn_check", _digits(s["found"]))
        ),
        "phone": F.filter(matches(text, PHONE), lambda s: digits(s).between(9, 15)),
    }


def patterns_around(number: Column) -> Column:
    """The different patterns that a number stands in, each with its kind in front."""
    # the start of a text is the start of a line
    first = number["start"] == F.length(number["before"])
    before = F.when(first, F.concat(F.lit("\n"), number["before"])).otherwise(number["before"])
    texts = {k: F.regexp_extract(before, p, 1) for k, p in BEFORE.items()}
    texts |= {k: F.regexp_extract(number["after"], p, 1) for k, p in AFTER.items()}
    named = [F.when(t != "", F.concat(F.lit(f"{k} "), F.lower(F.regexp_replace(t, r"\s+", " ")))) for k, t in texts.items()]
    return F.array_compact(F.array(*named))


def trusted_patterns(spark: SparkSession, mentions: DataFrame, work: WorkTables) -> DataFrame:
    """The patterns that mostly introduce identifiers.

    ``mentions`` has (pattern, number, seed), one row per place and pattern.  A number scores
    1 if it is a seed, else the best score of its patterns so far; a pattern
    scores the mean of its different numbers.  Rounds pass scores along, so a
    pattern can earn trust by numbers that trusted patterns introduced.
    """
    edges = work.store(mentions.groupBy("pattern", "number").agg(F.max(F.col("seed").cast("int")).alias("seed")), "edges")
    seeds = edges.groupBy("number").agg(F.max("seed").alias("seed"))
    scores = work.store(seeds.select("number", F.col("seed").cast("double").alias("score")), "scores-0")
    for i in range(1, ROUNDS + 1):
        patterns = (
            edges.join(scores, "number").groupBy("pattern")
            .agg(F.avg("score").alias("trust"), F.sum((F.col("score") >= TRUST).cast("int")).alias("known"))
            .where(F.col("known") >= MIN_SEEDS)
        )
        patterns = broadcast_if_bounded(patterns)
        if i < ROUNDS:
            reached = edges.join(patterns, "pattern").groupBy("number").agg(F.max("trust").alias("reached"))
            scores = work.store(
                scores.join(reached, "number", "left").select("number", F.greatest("score", F.coalesce("reached", F.lit(0.0))).alias("score")),
                f"scores-{i}",
            )
    return patterns.where(F.col("trust") >= TRUST).select("pattern")


def find_identifiers(
    spark: SparkSession, docs: DataFrame, carry: list[str] | None = None, name: str = "personal"
) -> DataFrame:
    """Find personal data in every text of ``docs``.

    Returns the columns in ``carry`` (by default all; one called ``name`` is
    replaced) and struct column ``name`` with an array of spans for each of
    email, ip, card, phone and context, the identifiers found by their context
    outside all other spans.  Spans are (start, end) in code points, end
    exclusive.  A null text counts as empty.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != name]
    work = WorkTables(spark, "personal-data")
    text = F.coalesce(F.col("text"), F.lit(""))
    numbers = F.filter(matches(text, NUMBER, CONTEXT_CHARS), lambda s: F.length(_digits(s["found"])) >= MIN_DIGITS)
    spans = lambda found: F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end")))
    found = work.store(
        docs.select(
            F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"),
            F.monotonically_increasing_id().alias("row"),
            *[spans(s).alias(k) for k, s in fixed_forms(text).items()],
            numbers.alias("numbers"),
        ),
        "found",
    )
    known = F.concat(*KINDS)
    places = (
        found.where(F.size("numbers") > 0)
        .select("row", known.alias("known"), F.explode("numbers").alias("n"))
        .select(
            "row",
            F.struct(F.col("n.start").alias("start"), F.col("n.end").alias("end")).alias("span"),
            F.explode(patterns_around(F.col("n"))).alias("pattern"),
            _digits(F.col("n.found")).alias("number"),
            F.exists("known", lambda k: (k["start"] < F.col("n.end")) & (F.col("n.start") < k["end"])).alias("seed"),
        )
    )
    places = work.store(places, "places")
    trusted = trusted_patterns(spark, places.select("pattern", "number", "seed"), work)
    context = places.where("NOT seed").join(trusted, "pattern", "left_semi").groupBy("row").agg(F.collect_set("span").alias("context"))
    context = broadcast_if_bounded(context)
    none = F.array().cast("array<struct<start:int,end:int>>")
    all_kinds = [*[F.col(k) for k in KINDS], F.array_sort(F.coalesce("context", none)).alias("context")]
    return found.join(context, "row", "left").select("doc.*", F.struct(*all_kinds).alias(name))


def redact_identifiers(spark: SparkSession, docs: DataFrame, instead: str = "[removed]") -> DataFrame:
    """``docs`` with ``instead`` in place of all personal data in its texts.

    Texts without any stay as they are, null texts null.  Column n_chars, where
    there is one, follows the text.
    """
    name = free_name(docs, "personal")
    found = find_identifiers(spark, docs, name=name)
    spans = F.concat(*[F.col(name)[k] for k in [*KINDS, "context"]])
    out = found.withColumn("text", cut_spans(F.col("text"), spans, instead))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])
