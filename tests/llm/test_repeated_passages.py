"""Repeated passages: the two passes find what comparing all windows finds."""

from __future__ import annotations

import random

import pytest

from snapfold.llm.repeated_passages import cut_repeated_passages


def slow_cut(rows, window):
    last = float("inf")
    first = {}
    for doc_id, text in rows:
        words = (text or "").split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            first[key] = min(first.get(key, last), last if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        words = (text or "").split()
        cut = set()
        for i in range(len(words) - window + 1):
            if first[tuple(words[i : i + window])] < (last if doc_id is None else doc_id):
                cut |= set(range(i, i + window))
        out.append((doc_id, len(words), len(cut), " ".join(w for i, w in enumerate(words) if i not in cut)))
    return sorted(out, key=str)


def made_up(seed=1):
    """Texts of shared and own stretches; ids repeat and are missing at times."""
    rng = random.Random(seed)
    say = lambda n: " ".join(rng.choice("abcdef") for _ in range(n))
    shared = [say(n) for n in (30, 80, 12, 9, 200)]
    rows = [(1, None), (2, ""), (3, " \n"), (None, shared[1])]
    for _ in range(120):
        parts = [rng.choice("\n \t") + rng.choice([*shared, say(rng.randint(0, 30))]) for _ in range(rng.randint(0, 5))]
        rows.append((rng.choice([None, *range(60)]), "".join(parts)))
    return rows + [rows[9]] * 3


def found(docs_rows):
    return sorted(((r.doc_id, r.passages.n_words, r.passages.n_removed, r.passages.kept) for r in docs_rows), key=str)


@pytest.mark.parametrize(("window", "max_cells"), [(1, 1 << 20), (5, 1 << 20), (50, 1 << 20), (10, 8)])
def test_passages_match_comparing_all_windows(spark, documents, window, max_cells):
    rows = made_up()
    docs = documents(rows).repartition(5)
    got = found(cut_repeated_passages(spark, docs, window, max_cells=max_cells).collect())
    assert got == slow_cut(rows, window)


def test_a_long_text_and_other_columns_pass_whole(spark, documents):
    words = " ".join(map(str, range(200_000)))
    docs = documents([(1, words), (2, "new " + words)]).selectExpr("*", "'x' AS id", "'y' AS print", "'z' AS spans", "1 AS passages")
    rows = cut_repeated_passages(spark, docs).orderBy("doc_id").collect()
    assert [(r.passages.n_removed, len(r.passages.kept), r.id, r.print, r.spans) for r in rows] == [
        (0, len(words), "x", "y", "z"),
        (200_000, 3, "x", "y", "z"),
    ]


def test_empty_table(spark, documents):
    assert cut_repeated_passages(spark, documents([])).count() == 0
