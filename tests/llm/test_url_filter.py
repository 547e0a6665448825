"""Parts, rules and learnt verdicts of addresses.  All addresses are made up for the test."""

from __future__ import annotations

import random

from snapfold.llm import url_filter

URLS = {
    "http://A.Example.NET/en/1?q=/de/": ("a.example.net", "/en/1", "example.net/en/"),
    "https://example.com/de/": ("example.com", "/de/", "example.com/de/"),
    "https://notexample.com/de/x#y": ("notexample.com", "/de/x", None),
    "x://b.org/fr/://c.net/": ("b.org", "/fr/://c.net/", "org/fr/"),
    "http://a.net": ("a.net", "", None),
    "http://a.net?x/": ("a.net", "", None),
    "ftp://net/": ("net", "/", "net/"),
    "no scheme.net/": ("", "", None),
    "": ("", "", None),
    None: ("", "", None),
    "http://\n.net/\n": ("\n.net", "/\n", "net/"),
}


def test_parts_and_rules(spark):
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(URLS)], "page_id bigint, url string").selectExpr("*", "1 AS host")
    none = spark.createDataFrame([], "url string, label double")
    got = {r.page_id: (r.host, r.path, r.rule) for r in url_filter.judge_urls(spark, pages, none).collect()}
    assert got == dict(enumerate(URLS.values()))
    assert url_filter.judge_urls(spark, pages.limit(0), none).count() == 0


def test_learnt_verdicts_on_new_hosts(spark):
    rng = random.Random(13)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(3, 9)))
    good = lambda: f"https://{word()}.example.com/{word()}/{rng.randint(1, 99)}"
    bad = lambda: f"https://{word()}-{word()}-{rng.randint(100, 999)}.example.com/?a={rng.randint(1, 9)}&b={word()}"
    labelled = spark.createDataFrame([(good(), 0.0) for _ in range(300)] + [(bad(), 1.0) for _ in range(100)], "url string, label double")
    pages = spark.createDataFrame([(i, bad() if i % 2 else good()) for i in range(200)] + [(1000, None)], "page_id bigint, url string")
    rows = url_filter.judge_urls(spark, pages, labelled).collect()
    assert len(rows) == 201
    assert sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows if r.page_id < 1000) > 190


def test_own_labels_have_no_part_in_an_endings_share(spark):
    urls = [(f"http://h{i}.example.com/", float(i % 2)) for i in range(40)]
    changed = [(u, 1 - label if i == 7 else label) for i, (u, label) in enumerate(urls)]
    shares = []
    for rows in (urls, changed):
        labelled = spark.createDataFrame(rows, "url string, label double")
        described = url_filter.with_features(labelled, url_filter.ending_shares(labelled, 0.5), 0.5, known=True)
        shares.append({r.url: r.blocked_share for r in described.collect()})
    assert shares[0][urls[7][0]] == shares[1][urls[7][0]]
    assert shares[0] != shares[1]
