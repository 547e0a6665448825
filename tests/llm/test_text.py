"""Matches and cuts in texts, also where one text has very many."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from snapfold.llm.text import cut_spans, matches


def slow_cut(text, spans, instead):
    gone = {i for start, end in spans for i in range(start, end)}
    kept = "".join("\0" if i in gone else c for i, c in enumerate(text))
    return re.sub("\0+", instead, kept)


def test_many_matches_take_time_in_proportion(spark):
    texts = [(n, " ".join(f"é1.2.3.{i % 250} word" for i in range(n))) for n in (0, 1, 127, 128, 129, 10_000, 100_000)]
    rows = spark.createDataFrame(texts, "n int, text string")
    began = time.monotonic()
    found = rows.select("n", "text", matches(F.col("text"), "[0-9.]+", 2).alias("m")).collect()
    assert time.monotonic() - began < 60
    for r in found:
        want = [m.span() for m in re.finditer("[0-9.]+", r.text)]
        assert [(m.start, m.end) for m in r.m] == want
        assert all(r.text[m.start : m.end] == m.found and r.text[: m.start].endswith(m.before) for m in r.m)


def test_cuts_match_marking_every_character(spark):
    rng = random.Random(3)
    rows = [("é" * 5, [(0, 5)]), ("ab", []), ("", []), ("abc", [(0, 1), (2, 3)])]
    for n in (1, 5, 300, 900):
        text = "".join(rng.choice("aéx\n") for _ in range(4 * n))
        starts = [rng.randrange(4 * n - 1) for _ in range(n // 2 + 1)]
        rows.append((text, [(s, min(s + rng.randint(1, 4), 4 * n)) for s in starts]))
    frame = spark.createDataFrame(rows, "text string, spans array<struct<start:int,end:int>>")
    for r in frame.withColumn("cut", cut_spans(F.col("text"), F.col("spans"), "#")).collect():
        assert r.cut == slow_cut(r.text, r.spans, "#")
