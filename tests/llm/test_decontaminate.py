"""Benchmark passages: the index search equals a plain scan of every window."""

from __future__ import annotations

import random
import re

import numpy as np

from snapfold.llm import decontaminate
from snapfold.llm.fm_index import FMIndex

ITEMS = "item_id bigint, text string"


def words_of(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def slow_search(text, items, size=10):
    words, hit, found = words_of(text), set(), set()
    for item_id, item in items:
        w = words_of(item)
        n = min(size, len(w))
        for i in range(len(w) - n + 1) if w else []:
            for j in range(len(words) - n + 1):
                if words[j : j + n] == w[i : i + n]:
                    hit.update(range(j, j + n))
                    found |= {str(item_id)} if item_id is not None else set()
    return len(words), len(hit), sorted(found)


def made_up(seed=3):
    """Random texts over few words, so that windows occur often and overlap."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "cé", "D4", "É", "\x85", "ſ"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", ", ", "\n"]) for _ in range(n))
    items = [(i, say(n)) for i, n in enumerate([3, 12, 15, 10, 10, 5, 0, 40])] + [(None, say(4)), (1, say(11)), (9, None)]
    docs = [None, "", "..", say(400), say(3000)] + [say(rng.randint(1, 60)) for _ in range(40)]
    docs += [f"new {items[7][1]} other words {items[1][1].upper()} end" for _ in range(5)]
    return docs, items


def test_index_finds_every_place():
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, 4, 3000)
    tokens[-1] = 0
    index = FMIndex(tokens)
    phrases = rng.integers(1, 6, (60, 3))
    which, at = index.find(phrases)
    want = {(p, i) for p in range(60) for i in range(2998) if (tokens[i : i + 3] == phrases[p]).all()}
    assert set(zip(which.tolist(), at.tolist())) == want and len(at) == len(want)


def test_passages_match_a_plain_scan(spark, documents):
    docs, items = made_up()
    bench = spark.createDataFrame(items, ITEMS)
    want = {i: slow_search(t, items) for i, t in enumerate(docs)}
    for options in ({}, {"block_words": 20, "shard_words": 50}):
        found = decontaminate.find_passages(documents(enumerate(docs)), bench, **options).collect()
        got = {r.doc_id: (r.passages.n_words, r.passages.n_hit, r.passages["items"]) for r in found}
        assert got == want
        for r in found:  # the spans hold exactly the hit words
            inside = " ".join(r.text[s.start : s.end] for s in r.passages.spans)
            assert len(words_of(inside)) == r.passages.n_hit


def test_removal_leaves_clean_text_alone(spark, documents):
    passage = "one two three four five six seven eight nine ten eleven"
    bench = spark.createDataFrame([(1, passage)], ITEMS)
    docs = documents([(1, f"Before, {passage.title()}! After."), (2, "Clean text."), (3, passage), (4, None), (4, "")])
    out = decontaminate.remove_passages(docs, bench)
    assert out.columns == docs.columns
    got = sorted(((r.doc_id, r.text, r.n_chars) for r in out.collect()), key=str)
    assert got == sorted(
        [(1, "Before, \n! After.", 17), (2, "Clean text.", 11), (3, "\n", 1), (4, None, None), (4, "", 0)], key=str
    )


def test_long_items_are_searched_whole(spark, documents, monkeypatch):
    monkeypatch.setattr(decontaminate, "PART_WINDOWS", 7)
    words = [f"w{i}" for i in range(100)]
    bench = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[30:45]))], ITEMS)
    docs = documents([(i, " ".join(["x", *words[i : i + 10], "y"])) for i in range(91)] + [(91, " ".join(words[3:12]))])
    found = {r.doc_id: r.passages for r in decontaminate.find_passages(docs, bench, block_words=40).collect()}
    assert all(found[i].n_hit == 10 and found[i]["items"] == (["1", "2"] if 30 <= i <= 35 else ["1"]) for i in range(91))
    assert found[91].n_hit == 0


def test_empty_tables_and_clashing_columns(spark, documents):
    none = spark.createDataFrame([], ITEMS)
    docs = documents([(1, "a b")])
    assert decontaminate.find_passages(documents([]), none).count() == 0
    clash = docs.selectExpr("*", "'x' AS passages", "'y' AS items")
    row = decontaminate.find_passages(clash, none).first()
    assert (row.passages.n_words, row.passages.n_hit, row["items"]) == (2, 0, "y")
    assert decontaminate.remove_passages(clash, none).first() == clash.first()
