"""Mix the sources of a corpus to target weights by repeating documents.

Each source gets a repetition rate that brings its share of the characters to
its target.  A document's number of copies is drawn from the Poisson
distribution with that mean by inverting it at a uniform number hashed from the
document, so a rerun, or a retried task, draws the same.  All copies are then
shuffled across the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfold.operators.joins import broadcast_if_bounded

#: Without given weights, a source's share goes by its size to this power.
SIZE_POWER = 0.5
#: Larger means are drawn as sums of independent parts, to keep the tables short.
MAX_PART = 8.0
#: Enough steps for a mean of MAX_PART: less than 1e-16 lies beyond them.
STEPS = 50


def _uniform(*parts: Column) -> Column:
    """A number from 0 to 1, 1 excluded, that depends on ``parts`` alone."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11) / F.lit(float(1 << 53))


def _distribution(mean: Column) -> Column:
    """P(X <= k) of the Poisson distribution, for k from 0 to STEPS."""
    first = F.exp(-mean)
    start = F.struct(first.alias("p"), first.alias("sum"), F.array(first).alias("all"))

    def step(acc: Column, k: Column) -> Column:
        p = acc["p"] * mean / k
        total = acc["sum"] + p
        return F.struct(p.alias("p"), total.alias("sum"), F.concat(acc["all"], F.array(total)).alias("all"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), start, step)["all"]


def repetition_rates(docs: DataFrame, targets: DataFrame | None = None, budget: float = 1.0) -> DataFrame:
    """(source, size, rate): how often each source's documents appear on average.

    ``targets`` has (source, weight), one row per source; weights need not add
    up to 1, and a source that is missing has weight 0.  Without it, a source
    weighs its size to the power SIZE_POWER.  ``budget`` is the size of the
    mixture in characters as a multiple of the corpus.  Null is a source of its
    own.  A source without any characters keeps its documents once.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.length("text"), F.lit(0))).cast("double").alias("size"))
    if targets is None:
        weighed = sizes.withColumn("weight", F.pow("size", F.lit(SIZE_POWER)))
    else:
        t = targets.select(F.col("source").alias("_source"), F.col("weight").cast("double").alias("weight"))
        weighed = sizes.join(t, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "size", F.coalesce("weight", F.lit(0.0)).alias("weight")
        )
    weighed = broadcast_if_bounded(weighed)
    size, weight = weighed.where("size > 0").agg(F.sum("size"), F.sum("weight")).first()
    scale = budget * (size or 0.0) / weight if weight else 0.0
    rate = F.when(F.col("size") > 0, F.col("weight") * scale / F.col("size")).otherwise(1.0)
    return weighed.select("source", "size", rate.alias("rate"))


def mix_sources(docs: DataFrame, targets: DataFrame | None = None, budget: float = 1.0, seed: int = 0) -> DataFrame:
    """The mixture: every document as many times as drawn, in random order.

    Returns the columns of ``docs`` and ``copy``, from 1 on (an existing column
    of that name is replaced).  Rows that are equal in doc_id and text are drawn
    alike.  Texts of any length pass as they are; an empty table gives an empty
    mixture.  See repetition_rates for ``targets`` and ``budget``.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / MAX_PART)).cast("int")
    rates = repetition_rates(docs, targets, budget).select(
        F.col("source").alias("_source"), parts.alias("_parts"), _distribution(F.col("rate") / parts).alias("_below")
    )
    rates = broadcast_if_bounded(rates)
    drawn = F.aggregate(
        F.sequence(F.lit(1), F.col("_parts")),
        F.lit(0),
        lambda n, part: n + F.size(F.filter("_below", lambda below: below <= _uniform(F.col("_key"), part, F.lit(seed)))),
    )
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "copy"])
    rows = docs.select(row.alias("doc"), F.xxhash64("doc_id", "text").alias("_key"))
    keyed = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("_source")))
    copies = (
        keyed.withColumn("_copies", drawn).where("_copies > 0")
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .withColumn("_order", F.xxhash64("_key", "copy", F.lit(seed), F.lit("order")))
    )
    return copies.repartition("_order").sortWithinPartitions("_order").select("doc.*", "copy")
