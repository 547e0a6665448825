"""Quality rules for documents: fixed counts, then robust outliers per language and source.

Every whole text gets a few counts.  Documents that fail the fixed rules are
rejected.  For the others, a minimum-covariance-determinant estimate of their
transformed statistics is fitted for each language and source over all its
documents, and documents far from it by Mahalanobis distance are rejected.  The
fewer documents a group has, the more its estimate leans on what all groups share.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfold.llm.text import SPACES, with_text_results
from snapfold.operators.joins import broadcast_if_bounded
from snapfold.work import WorkTables

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

#: The transformed statistics and the least standard deviation each is given,
#: so that a statistic that is constant in a source does not reject every
#: document that differs a little.
STATISTICS = {
    "word_length": 0.1,  # log of characters a word
    "symbols": 0.5,  # log of 1 + symbols per hundred words
    "repeats": 0.1,  # share of words in repeated three-word windows
    "line_copies": 0.1,  # share of lines that repeat an earlier one
    "capitals": 0.1,  # share of ASCII letters in upper case
    "marks": 0.2,  # log of 1 + exclamation and question marks per ten words
}
#: Share of a group's documents that its estimate is fitted to.
CORE_SHARE = 0.75
#: The nearest documents vary less than all do.  This brings their covariance up to that of
#: a normal distribution with six statistics: 0.75 over the share that a chi-square
#: distribution with eight degrees of freedom has below the 0.75 quantile of one with six.
CORE_SCALE = 1.361
#: Squared distance beyond which a document is rejected.  Of the chi-square
#: distribution with six degrees of freedom, 3 in a million lie beyond it.
CUT = 35.5
#: What all groups share counts as this many documents of each group: in its
#: covariance, and in its centre, where one is enough to keep a lone document
#: from vouching for itself.
SHARED_SPREAD = 100
SHARED_CENTRE = 1
STEPS = 6

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
RESULT = T.StructType(
    [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("x", T.ArrayType(T.DoubleType()))]
)
_SPACE_CHARS = SPACES.decode()
_UPPER = bytes(range(65, 91))
_LETTERS = _UPPER + bytes(range(97, 123))


def _repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur twice or more."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple, int] = {}
    inside = bytearray(len(words))
    for i, window in enumerate(windows):
        earlier = first.setdefault(window, i)
        if earlier != i:
            inside[i : i + 3] = inside[earlier : earlier + 3] = b"\1\1\1"
    return sum(inside)


def text_counts(text: bytes | None) -> tuple[int, int, int, int, int, list[float]]:
    """The counts of one text, in the order of COUNTS, and its transformed statistics."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACES)]
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    chars = len(text.translate(None, SPACES).decode())
    copies = len(lines) - len(set(lines))
    repeats = _repeated_words(words)
    n = max(len(words), 1)
    letters = len(text) - len(text.translate(None, _LETTERS))
    capitals = len(text) - len(text.translate(None, _UPPER))
    x = [
        math.log(max(chars, 1) / n),
        math.log1p(100 * symbols / n),
        repeats / n,
        copies / max(len(lines), 1),
        capitals / max(letters, 1),
        math.log1p(10 * (text.count(b"!") + text.count(b"?")) / n),
    ]
    return len(words), chars, symbols, copies, repeats, x


def with_counts(docs: DataFrame, carry: list[str] | None = None, name: str = "rules") -> DataFrame:
    """Add struct column ``name`` with the counts and statistics of every text."""

    def judge(texts):
        rows = [text_counts(t) for t in texts]
        columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(len(COUNTS))]
        return pa.StructArray.from_arrays([*columns, pa.array([r[-1] for r in rows], pa.list_(pa.float64()))], RESULT.names)

    return with_text_results(docs, name, RESULT, judge, carry=carry)


def base_failed(rules: Column) -> Column:
    """Fewer than 50 words, or over half the words in repeated windows."""
    return (rules["n_words"] < MIN_WORDS) | (100 * rules["n_repeat_words"] > MAX_REPEAT_PERCENT * rules["n_words"])


_ESTIMATE = "lang string, source string, centre array<double>, inverse array<double>"


def _distance(x: Column, centre: Column, inverse: Column) -> Column:
    """Squared Mahalanobis distance; ``inverse`` holds the matrix row by row."""
    p = len(STATISTICS)
    off = [x[i] - centre[i] for i in range(p)]
    terms = [off[i] * off[j] * inverse[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)]
    return sum(terms[1:], terms[0])


def _sums() -> list[Column]:
    p = len(STATISTICS)
    x = F.col("x")
    first = F.array(*[F.sum(x[i]) for i in range(p)])
    second = F.array(*[F.sum(x[i] * x[j]) for i in range(p) for j in range(p)])
    return [F.count(F.lit(1)).alias("n"), first.alias("first"), second.alias("second")]


@dataclass(frozen=True)
class Shared:
    """What all groups have in common: their mean, and the covariance within them."""

    centre: np.ndarray
    spread: np.ndarray


def _shared(sums: DataFrame) -> Shared | None:
    """Put the sums of all groups together; None if there are no documents."""
    p = len(STATISTICS)
    first, second, n = F.col("first"), F.col("second"), F.col("n")
    total = sums.agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("groups"),
        F.array(*[F.sum(first[i]) for i in range(p)]).alias("first"),
        F.array(*[F.sum(second[i * p + j] - first[i] * first[j] / n) for i in range(p) for j in range(p)]).alias("within"),
    ).first()
    if not total.n:
        return None
    within = CORE_SCALE * np.array(total.within).reshape(p, p) / max(total.n - total.groups, 1)
    return Shared(np.array(total["first"]) / total.n, within)


def _solve(sums: DataFrame, shared: Shared | None) -> DataFrame:
    """Centre and inverse covariance of each group from its sums and what all groups share."""
    floors = np.diag(np.array(list(STATISTICS.values())) ** 2)
    p = len(floors)

    def run(batches):
        for group in batches:
            if not len(group):
                continue
            n = group["n"].to_numpy(float)[:, None]
            first = np.stack(group["first"].to_list())
            second = np.stack(group["second"].to_list()).reshape(-1, p, p)
            scatter = CORE_SCALE * (second - first[:, :, None] * first[:, None, :] / n[:, :, None])
            cov = (scatter + SHARED_SPREAD * shared.spread) / (n[:, :, None] - 1 + SHARED_SPREAD)
            cov = (cov + cov.transpose(0, 2, 1)) / 2 + floors
            centre = (first + SHARED_CENTRE * shared.centre) / (n + SHARED_CENTRE)
            inverse = np.linalg.inv(cov).reshape(-1, p * p)
            yield pd.DataFrame({"lang": group["lang"], "source": group["source"], "centre": list(centre), "inverse": list(inverse)})

    return sums.mapInPandas(run, _ESTIMATE)


def robust_estimates(spark: SparkSession, stats: DataFrame) -> tuple[DataFrame, Shared | None]:
    """Minimum-covariance-determinant estimates from ``stats`` (lang, source, x).

    One row per language and source, and what all groups share.  Each group
    starts from its medians and median deviations; then, step by step, it is
    fitted anew to the share of its documents that lie nearest to the last fit.
    Every document takes part in every step, through partial sums.  A group of
    any size has its own centre; its covariance is a mean of its own and the
    shared one, weighted by the number of its documents.
    """
    p = len(STATISTICS)
    work = WorkTables(spark, "robust-estimates")
    rows = work.store(stats.select("lang", "source", "x"), "rows")
    keys = ["lang", "source"]
    same = lambda a, b: a["lang"].eqNullSafe(b["lang"]) & a["source"].eqNullSafe(b["source"])

    middle = rows.groupBy(*keys).agg(F.array(*[F.percentile_approx(F.col("x")[i], 0.5) for i in range(p)]).alias("m"))
    middle = broadcast_if_bounded(middle)
    spread = (
        rows.alias("r").join(middle.alias("m"), same(rows, middle)).groupBy("r.lang", "r.source", "m")
        .agg(*[F.percentile_approx(F.abs(F.col("x")[i] - F.col("m")[i]), 0.5).alias(f"s{i}") for i in range(p)])
    )
    deviation = lambda i: 1.4826 * F.col(f"s{i}")
    floors = list(STATISTICS.values())
    estimate = spread.select(
        *keys, F.col("m").alias("centre"),
        F.array(*[1 / (deviation(i) ** 2 + floors[i] ** 2) if i == j else F.lit(0.0) for i in range(p) for j in range(p)]).alias("inverse"),
    )
    for step in range(STEPS):
        fit = broadcast_if_bounded(estimate)
        away = rows.join(fit, same(rows, fit)).select(rows["lang"], rows["source"], "x", _distance(F.col("x"), F.col("centre"), F.col("inverse")).alias("d"))
        core = broadcast_if_bounded(away.groupBy(*keys).agg(F.percentile_approx("d", CORE_SHARE, 1000).alias("most")))
        inner = away.join(core, same(away, core)).where("d <= most").select(away["lang"], away["source"], "x")
        sums = work.store(inner.groupBy(*keys).agg(*_sums()), f"sums-{step}")
        shared = _shared(sums)
        estimate = _solve(sums, shared)
    return work.store(estimate, "estimate"), shared


def with_distance(counted: DataFrame, estimates: DataFrame, shared: Shared | None) -> DataFrame:
    """Add ``_distance``: how far each document is from its group's estimate.

    A group of which no document passed the fixed rules has none, and is held
    against what the others share.
    """
    if shared is None:
        return counted.withColumn("_distance", F.lit(0.0))
    own = broadcast_if_bounded(
        estimates.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct("centre", "inverse").alias("_own"))
    )
    matched = counted.join(own, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    inverse = np.linalg.inv(shared.spread + np.diag(np.array(list(STATISTICS.values())) ** 2)).ravel()
    use = F.coalesce("_own", F.struct(F.lit(shared.centre.tolist()).alias("centre"), F.lit(inverse.tolist()).alias("inverse")))
    return matched.withColumn("_distance", _distance(F.col("rules.x"), use["centre"], use["inverse"])).drop("_lang", "_source", "_own")


def judge_documents(spark: SparkSession, docs: DataFrame, carry: list[str] | None = None, name: str = "rules") -> DataFrame:
    """Apply the fixed and the fitted rules to every document.

    ``docs`` has text, lang and source, each of which may be null; a null text
    has no words.  Returns the columns in ``carry`` (by default all) with struct
    column ``name``: the counts, base_failed, distance (squared, from the
    group's estimate) and kept.  Rows are judged one by one, so repeated rows
    all stay or all go.
    """
    carry = [c for c in (docs.columns if carry is None else carry) if c != name]
    nested = docs.select(F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc"), "lang", "source", "text")
    work = WorkTables(spark, "quality-rules")
    counted = work.store(with_counts(nested, ["doc", "lang", "source"]), "counted")
    rules = F.col("rules")
    failed = base_failed(rules)
    passed = counted.where(~failed).select("lang", "source", "rules.x")
    judged = with_distance(counted, *robust_estimates(spark, passed))
    verdict = F.struct(
        *[rules[c].alias(c) for c in COUNTS], failed.alias("base_failed"), F.col("_distance").alias("distance"),
        (~failed & (F.col("_distance") <= CUT)).alias("kept"),
    )
    return judged.select("doc.*", verdict.alias(name))
