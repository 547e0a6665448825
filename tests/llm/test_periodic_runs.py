"""Periodic runs: splitting and scanning by lag finds the runs that trying every period finds."""

from __future__ import annotations

import random
import time

from snapfold.llm.periodic_runs import find_periodic_runs


def slow_runs(words):
    out = []
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            run = words[start : i + period]
            smaller = any(run[p:] == run[:-p] for p in range(1, period))
            if i > start and len(run) >= max(6, 4 * period) and not smaller:
                out.append((start, len(run), period))
            i += i == start
    return sorted(out, key=lambda r: (r[0], r[2]))


def made_up(seed=5):
    rng = random.Random(seed)
    texts = [None, "", " \n", "a " * 5, "a " * 6, "É é\x85 É é\x85 É é\x85 É é\x85"]
    for _ in range(800):
        letters, words = "abcdefghijklmnopqrst"[: rng.choice([1, 2, 3, 5, 20])], []
        while len(words) < rng.randint(0, 90):
            words += [rng.choice(letters) for _ in range(rng.randint(1, 9))] * rng.choice([1, 1, 2, 4, 5, 6])
        texts.append(" ".join(words[: len(words) - rng.randint(0, 3)]))
    return texts


def test_runs_match_trying_every_period(spark, documents):
    texts = made_up()
    total = 0
    for row in find_periodic_runs(documents(enumerate(texts))).collect():
        words = (texts[row.doc_id] or "").split(" ") if row.doc_id == 5 else (texts[row.doc_id] or "").split()
        want = slow_runs(words)
        assert [tuple(r) for r in row.periodic.runs] == want
        again = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.periodic.collapsed == " ".join(w for i, w in enumerate(words) if i not in again)
        assert row.periodic.n_words == len(words)
        total += len(want)
    assert total > 500


def test_long_texts_take_time_in_proportion(spark, documents):
    rng = random.Random(2)
    texts = ["a " * 300_000, " ".join(rng.choice("ab") for _ in range(300_000)), "".join(f"{c} " * 6 for c in "abcd" * 12_000)]
    began = time.monotonic()
    found = {r.doc_id: r.periodic.runs for r in find_periodic_runs(documents(enumerate(texts)), carry=["doc_id"]).collect()}
    assert time.monotonic() - began < 60
    assert [tuple(r) for r in found[0]] == [(0, 300_000, 1)]
    assert len(found[2]) == 48_001  # every letter six times, and all of them with period 24


def test_empty_table_and_clashing_columns(spark, documents):
    assert find_periodic_runs(documents([])).count() == 0
    row = find_periodic_runs(documents([(1, "a")]).selectExpr("*", "'x' AS runs", "'y' AS periodic")).first()
    assert (row.runs, row.periodic.collapsed) == ("x", "a")
