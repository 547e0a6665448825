"""Fixed forms equal a plain scan; contexts of known identifiers find unknown ones.

All identifiers here are made up for the test.
"""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from snapfold.llm import personal_data
from snapfold.llm.text import cut_spans, span_list


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def slow_scan(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    }
    return ",".join(
        f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in forms.items() for m in re.finditer(p, text or "") if ok(m)
    )


def test_fixed_forms_match_a_plain_scan(spark, documents):
    rng = random.Random(5)
    pieces = ["a.b@c.de", "@", "x@y.z..w", "_q@r.st", "1.2.3.4", "256.1.1.1", "001.2.3.4.5", ".", " ", "-", "+", "\n", "é", "😀",
              "4111 1111 1111 1111", "4111111111111111", "+1 (555) 010-9999", "+49.30 555", "7", "00", "(", ")", "k", "%"]
    texts = [None, "", "4 " * 9000, "a" * 50000, "1." * 3000, "x@" * 3000, "a@b.c" * 400]
    texts += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    text = F.coalesce("text", F.lit(""))
    found = documents(enumerate(texts)).select("doc_id", span_list(personal_data.fixed_forms(text), by_start=False).alias("s"))
    assert {r.doc_id: r.s for r in found.collect()} == {i: slow_scan(t) for i, t in enumerate(texts)}


def test_contexts_discover_other_numbers(spark, documents):
    seeds = [f"Please call me at +1 (555) 010-{i:04d} today." for i in range(12)]
    others = ["Oh, call me at 555 77139 now", "we sold 12 00034 units", "we sold 99 81734 units", None]
    rows = personal_data.find_identifiers(spark, documents(enumerate(seeds + others))).collect()
    got = {r.doc_id: [r.text[s.start : s.end] for s in r.personal.context] for r in rows if r.text}
    assert got == {**{i: [] for i in range(12)}, 12: ["555 77139"], 13: [], 14: []}


def test_one_word_labels_discover_other_numbers(spark, documents):
    names = "Ross Bell Hunt Lane Shaw Wood Park Dean".split()
    seeds = [f"Anna {n}\nPhone: +1 (555) 010-{i:04d}" for i, n in enumerate(names)]
    seeds += [f"Fax +1 (555) 020-{i:04d}\n{n}" for i, n in enumerate(names)]
    seeds += [f"{n} +1 (555) 030-{i:04d} (mobile)" for i, n in enumerate(names)]
    others = ["Tom Reed\nPhone: 0151 234567", "Fax 0151 765432", "Reed 0151 222333 (mobile)", "sold 81734 units", "81734"]
    rows = personal_data.find_identifiers(spark, documents(enumerate(seeds + others))).collect()
    got = {r.doc_id - len(seeds): [r.text[s.start : s.end] for s in r.personal.context] for r in rows}
    assert [got[i] for i in range(len(others))] == [["0151 234567"], ["0151 765432"], ["0151 222333"], [], []]


def test_redaction(spark, documents):
    docs = documents([(1, "Mail a@b.cd, c@d.ef!"), (2, "Clean."), (3, None), (3, "1.2.3.4")])
    got = sorted(((r.doc_id, r.text, r.n_chars) for r in personal_data.redact_identifiers(spark, docs).collect()), key=str)
    want = [(1, "Mail [removed], [removed]!", 26), (2, "Clean.", 6), (3, None, None), (3, "[removed]", 9)]
    assert got == sorted(want, key=str)
    assert personal_data.redact_identifiers(spark, documents([])).columns == docs.columns


def test_cut_spans_overlapping(spark):
    df = spark.sql("SELECT 'aébcdefg' AS t, array(struct(6 AS start, 8 AS end), struct(1 AS start, 3 AS end), struct(2 AS start, 4 AS end)) AS s")
    assert df.select(cut_spans(F.col("t"), F.col("s"), "_")).first()[0] == "a_de_"
