"""Counts equal a plain count; the fitted rules reject what departs from its source."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from snapfold.llm import quality_rules


def slow_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    copies = sum(1 for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i])
    return [len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), copies, len(repeated)]


def test_counts_match_a_plain_count():
    rng = random.Random(4)
    parts = ["a", "b ", "é", "\n", " \x0b", "\x85", " ", "#", "*$", "cd ef\n", " a b a b "]
    texts = [None, "", "\n\n", "x\nx\nx"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]
    for t in texts:
        assert list(quality_rules.text_counts(None if t is None else t.encode())[:5]) == slow_counts(t)


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(n))


def test_outliers_of_a_source_are_rejected(spark, documents):
    rng = random.Random(6)
    clean = [(i, prose(rng, rng.randint(60, 300))) for i in range(300)]
    shouted = [(1000 + i, prose(rng, 100).upper()) for i in range(20)]
    short = [(2000, "few words"), (2001, None), (2002, ""), (2003, "again and " * 100), (None, prose(rng, 80))]
    other = documents([(3000 + i, prose(rng, 90).upper()) for i in range(150)], source="capitals")
    docs = documents(clean + shouted + short).unionByName(other).selectExpr("*", "1 AS rules")
    judged = quality_rules.judge_documents(spark, docs, carry=["doc_id"]).collect()
    rejected = {r.doc_id for r in judged if not r.rules.kept}
    assert len(judged) == docs.count()
    # a source that is written in capitals throughout keeps its documents
    assert rejected == {1000 + i for i in range(20)} | {2000, 2001, 2002, 2003}


def test_small_sources_have_their_own_centre(spark, documents):
    rng = random.Random(7)
    docs = documents([(i, prose(rng, rng.randint(60, 300))) for i in range(300)])
    for first, n in ((1000, 90), (2000, 8)):
        shouted = [(first + i, prose(rng, 100).upper()) for i in range(n)]
        docs = docs.unionByName(documents(shouted, source=f"capitals-{n}"))
    # a few documents of a small source that depart from it
    mixed = [(3000 + i, prose(rng, 100)) for i in range(20)] + [(3100 + i, " # $ ".join(prose(rng, 100).upper().split())) for i in range(2)]
    docs = docs.unionByName(documents(mixed, source="mixed"))
    rejected = {r.doc_id for r in quality_rules.judge_documents(spark, docs, carry=["doc_id"]).collect() if not r.rules.kept}
    assert rejected == {3100, 3101}


def test_no_rows_and_nulls_everywhere(spark, documents):
    assert quality_rules.judge_documents(spark, documents([])).count() == 0
    docs = documents([(None, None), (None, None)], lang=None, source=None)
    assert [r.rules.kept for r in quality_rules.judge_documents(spark, docs).collect()] == [False, False]


def test_distances_of_normal_statistics_follow_their_distribution(spark):
    columns = [F.randn(i) * (5 + i) + i for i in range(6)]
    stats = spark.range(20_000).select(F.lit("en").alias("lang"), F.lit("s").alias("source"), F.array(*columns).alias("x"))
    counted = stats.withColumn("rules", F.struct("x"))
    away = quality_rules.with_distance(counted, *quality_rules.robust_estimates(spark, stats))
    half, most = away.agg(F.percentile("_distance", F.array(F.lit(0.5), F.lit(0.99)))).first()[0]
    # the quantiles of a chi-square distribution with six degrees of freedom
    assert abs(half / 5.35 - 1) < 0.05 and abs(most / 16.8 - 1) < 0.07
