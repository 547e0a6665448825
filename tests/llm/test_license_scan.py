"""Licence phrases are found word for word, licence texts also with changes."""

from __future__ import annotations

import random
import re

from snapfold.llm import license_scan
from snapfold.llm.license_texts import PHRASES, TEXTS


def slow_phrases(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label) for label, p in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
    ]
    return len(words), sorted(found)


def test_phrases_match_a_plain_scan(spark, documents):
    rng = random.Random(10)
    pieces = ["under", "the", "MIT", "license", "Apache", "version", "2", "CC", "BY", "NC", "é", "K", "under the MIT License", "CC BY-NC"]
    texts = [None, "", "cc by nc", "cc by"] + [" ".join(rng.choice(pieces) for _ in range(rng.randint(1, 60))) for _ in range(200)]
    rows = [*enumerate(texts), (2, "cc by nc"), (None, "cc by nc")]
    found = license_scan.find_licenses(spark, documents(rows).selectExpr("*", "1 AS licenses"), carry=["doc_id", "text"]).collect()
    assert len(found) == len(rows)
    for r in found:
        phrases = sorted((p.first_word, p.label) for p in r.licenses.places if p.phrase)
        assert (r.licenses.n_words, phrases) == slow_phrases(r.text)


def test_changed_licence_text(spark, documents):
    words = dict(TEXTS)["mit"].split()
    changed = words[:20] + ["truly", "new"] + words[20:50] + words[52:]
    rows = [(1, "intro " + " ".join(changed) + " more"), (2, " ".join(words[:15])), (3, "The software is new.")]
    found = {r.doc_id: r.licenses.places for r in license_scan.find_licenses(spark, documents(rows)).collect()}
    assert [(p.label, p.first_word) for p in found[1]] == [("mit", 1)] and 0.8 < found[1][0].score < 1
    assert found[2] == found[3] == []
    assert license_scan.find_licenses(spark, documents([])).count() == 0


#: Notices as they stand in source files, with the label each should get.
NOTICES = {
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1",
    "gpl": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    "isc": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 International License.",
}


def test_related_licences_get_their_own_labels(spark, documents):
    rows = [(i, f"/* Copyright someone. {text} */ int main") for i, text in enumerate(NOTICES.values())]
    rows.append((100, " and ".join(NOTICES.values())))
    found = {r.doc_id: [p.label for p in r.licenses.places] for r in license_scan.find_licenses(spark, documents(rows)).collect()}
    assert [found[i] for i in range(len(NOTICES))] == [[label] for label in NOTICES]
    assert sorted(found[100]) == sorted(NOTICES)
