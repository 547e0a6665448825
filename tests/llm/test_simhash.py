"""SimHash groups equal those of comparing every pair of fingerprints."""

from __future__ import annotations

import random
import re

import xxhash

from snapfold.llm import simhash


def slow_fingerprint(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    grams = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, distance):
    """The smallest id that each id reaches, by comparing all pairs."""
    ids = list(prints)
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if (prints[i] ^ prints[j]).bit_count() <= distance and low[j] < low[i]:
                    low[i], changed = low[j], True
    return low


def test_fingerprints_of_odd_texts(spark, documents):
    texts = [None, "", " \n\t", "one", "One two", "a b c d", "É é x \x85 y z w", "x " * 5000, "K K K k Σ"]
    rng = random.Random(1)
    texts += [" ".join(rng.choice("ab cd EF gé".split()) for _ in range(rng.randint(1, 60))) for _ in range(30)]
    got = {r.doc_id: r.fingerprint % 2**64 for r in simhash.fingerprints(documents(enumerate(texts))).collect()}
    assert got == {i: slow_fingerprint(t) for i, t in enumerate(texts)}


def test_groups_match_all_pairs(spark):
    rng = random.Random(7)
    prints = {}
    for centre in [rng.getrandbits(64) for _ in range(8)] + [0, 2**64 - 1]:
        fragile = rng.sample(range(64), 14)
        for _ in range(45):
            flips = rng.sample(fragile, rng.randint(0, 6))
            prints[len(prints)] = centre ^ sum(1 << b for b in flips)
    for distance in (1, 4):
        rows = [(i, f - 2**64 if f >> 63 else f) for i, f in prints.items()]
        rng.shuffle(rows)
        df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
        got = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(spark, df, distance).collect()}
        assert got == slow_groups(prints, distance), distance


def test_repeated_rows_and_null_ids_stay(spark):
    far = (1 << 40) - 1
    rows = [(3, 5), (3, 5), (None, 5), (None, far)]
    df = spark.createDataFrame(rows, "doc_id bigint, fingerprint bigint")
    got = sorted(map(tuple, simhash.near_duplicate_groups(spark, df).collect()), key=str)
    assert got == sorted([(3, 5, 3), (3, 5, 3), (None, 5, 3), (None, far, None)], key=str)


def test_empty_table(spark, documents):
    prints = simhash.fingerprints(documents([]))
    assert simhash.near_duplicate_groups(spark, prints).count() == 0


def test_one_row_of_each_group_is_kept(spark, documents):
    text = "one two three four five six seven eight"
    docs = documents([(7, text), (3, text.upper()), (3, text), (None, text), (9, "something else entirely here"), (None, None), (None, "")])
    kept = simhash.keep_first_of_groups(spark, docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["3", "9", "None"]
