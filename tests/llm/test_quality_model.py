"""The quality score tells good from bad documents that it did not learn from."""

from __future__ import annotations

import random
import zlib

import numpy as np

from snapfold.llm import quality_model


def test_isotonic_is_the_nearest_rising_sequence():
    got = quality_model.isotonic(np.array([0.0, 0.6, 0.2, 0.4, 0.9]), np.array([1, 1, 1, 2, 1]))
    assert np.allclose(got, [0, 0.4, 0.4, 0.4, 0.9])


def test_held_out_documents_are_told_apart(spark, documents):
    rng = random.Random(12)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    good = lambda: " ".join(word() for _ in range(rng.randint(20, 200))) + "."
    bad = lambda: " ".join(word().upper() + rng.choice(["!!", "##", ""]) for _ in range(rng.randint(20, 200)))
    rows = [(i, bad() if i % 3 == 0 else good()) for i in range(900)] + [(2000, None), (2001, ""), (None, "x"), (5, good())]
    labels = spark.createDataFrame([(i, int(i % 3 != 0)) for i in range(900)] + [(None, 1), (7, None)], "doc_id bigint, quality int")
    scored = quality_model.score_documents(spark, documents(rows), labels).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored if r.doc_id is not None)
    held = [r for r in scored if r.held_out and r.doc_id is not None and r.doc_id < 900]
    assert sum((r.score >= 0.7) == (r.doc_id % 3 != 0) for r in held) > 0.97 * len(held)


def test_without_labels_or_rows(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    assert [r.score for r in quality_model.score_documents(spark, documents([(1, "a")]), none).collect()] == [0.5]
    assert quality_model.score_documents(spark, documents([]), none).count() == 0
