"""The mixture meets its target weights and its counts follow the Poisson distribution."""

from __future__ import annotations

import math
from collections import Counter

from snapfold.llm import mixing


def test_counts_follow_the_distribution(spark, documents):
    n = 20_000
    docs = documents([(i, "x") for i in range(n)])
    for budget in (0.7, 20.0):
        drawn = Counter(r["count"] for r in mixing.mix_sources(docs, budget=budget).groupBy("doc_id").count().collect())
        drawn[0] = n - sum(drawn.values())
        for k in range(int(budget), int(budget) + 4):
            p = math.exp(k * math.log(budget) - budget - math.lgamma(k + 1))
            assert abs(drawn[k] - n * p) < 5 * math.sqrt(n * p)


def test_targets_are_met(spark, documents):
    docs = documents([(i, "word " * 4) for i in range(6000)], source="big").unionByName(
        documents([(9000 + i, "word " * 2) for i in range(3000)], source=None)
    ).unionByName(documents([(20000 + i, "gone") for i in range(10)], source="left out"))
    targets = spark.createDataFrame([("big", 1.0), (None, 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, targets).selectExpr("source", "length(text) n").groupBy("source").sum("n").collect()
    sizes = {r.source: r["sum(n)"] for r in mixed}
    assert set(sizes) == {"big", None}
    assert abs(sizes["big"] / sizes[None] - 1) < 0.1
    assert abs(sum(sizes.values()) / 150_040 - 1) < 0.1


def test_a_rerun_draws_the_same_and_odd_rows_pass(spark, documents):
    docs = documents([(None, None), (1, ""), (1, ""), (2, "a")], source=None).selectExpr("*", "'x' AS copy")
    runs = [sorted(map(tuple, mixing.mix_sources(docs, seed=3).collect()), key=str) for _ in range(2)]
    assert runs[0] == runs[1]
    assert mixing.mix_sources(documents([])).count() == 0
    empty = mixing.mix_sources(documents([(i, None) for i in range(500)]))
    assert 400 < empty.count() < 600
