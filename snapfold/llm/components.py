"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfold.work import WorkTables

MAX_ROUNDS = 60


def connected_components(spark: SparkSession, links: DataFrame, work: WorkTables, label: str) -> DataFrame:
    """Give every node of ``links`` (a, b: bigint) the smallest node it is connected to.

    Returns (node, root).  Each round points every node's larger neighbours,
    then its smaller ones, at the smallest node of its neighbourhood; the link
    table never grows, and the number of rounds follows the logarithm of the
    longest chain.  Rounds are stored tables, so a lost executor costs one
    round at most.  Nodes without a link to another node are not returned.
    """
    def larger_first(df: DataFrame) -> DataFrame:
        return (
            df.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
            .distinct()
        )

    state = work.store(larger_first(links), f"{label}-0")
    mark = _mark(state)
    for i in range(1, MAX_ROUNDS + 1):
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        # larger neighbours point at the smallest of the neighbourhood
        state = larger_first(
            both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        # smaller neighbours do the same
        lowest = state.groupBy("a").agg(F.min("b").alias("m"))
        state = larger_first(
            state.join(lowest, "a")
            .select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*")
        )
        state = work.store(state, f"{label}-{i}")
        work.drop(f"{label}-{i - 1}")
        before, mark = mark, _mark(state)
        if mark == before:
            break
    else:
        raise RuntimeError(f"components did not settle within {MAX_ROUNDS} rounds")
    roots = state.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())


def _mark(state: DataFrame) -> tuple:
    """A fingerprint of the link table that does not depend on row order."""
    return tuple(state.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
