"""Main text of pages in layouts that the trees did not see.  All pages are made up for the test."""

from __future__ import annotations

import random

import pytest

from snapfold.llm import page_text
from snapfold.llm.page_layouts import layout
from snapfold.llm.page_tree import PageTree

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa".split()


def sentences(rng, n):
    return [" ".join(rng.choice(WORDS) for _ in range(rng.randint(4, 60))).capitalize() + "." for _ in range(n)]


@pytest.fixture(scope="module")
def trees(spark):
    rng = random.Random(14)
    pages = [(i, "<p>" + "<p>".join(sentences(rng, 12))) for i in range(400)]
    return page_text.fit_trees(spark, spark.createDataFrame(pages, "page_id bigint, html string"))


def test_unseen_layouts(trees):
    rng, right = random.Random(15), 0
    for _ in range(200):
        tree = PageTree(layout(sentences(rng, 20), rng))
        want = "\n".join(text for node, text in tree.blocks if tree.marked[node])
        right += tree.text_of(trees.log_odds(tree.features())) == want
    assert right > 185


def test_short_articles_come_out_whole(trees):
    rng, wrong = random.Random(16), []
    title, lines = "<h1>Alpha beta</h1>", [["Gamma delta."], ["Gamma delta epsilon zeta eta theta iota kappa alpha."], ["Beta", "Gamma delta eta."]]
    around = [
        ("", ""),
        ('<nav><ul><li><a href="/">Home</a><li><a href="/a">About</a></ul></nav>', "<footer>&copy; Site</footer>"),
        (f"<header><p>Site</p></header><div class=\"cookie\"><p>{sentences(rng, 1)[0]}</p></div>", f"<aside><p>{sentences(rng, 1)[0]}</p></aside>"),
    ]
    for before, after in around:
        for parts in lines:
            for head in ("", title):
                inner = head + "".join(f"<p>{p}</p>" for p in parts)
                tree = PageTree(f"<html><head><title>T</title></head><body>{before}<article>{inner}</article>{after}</body></html>")
                want = "\n".join((["Alpha beta"] if head else []) + parts)
                if (got := tree.text_of(trees.log_odds(tree.features()))) != want:
                    wrong.append((before, want, got))
    assert not wrong


def test_a_page_with_everything_around_the_article(spark, trees):
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
    <header><p>Site</p></header><nav><ul><li><a href="/">Home</a><li><a href="/a">About us</a></ul></nav>
    <div class="cookie"><p>We use cookies on this site.</p></div>
    <article><h1>Title &amp; more</h1><p><b>First &eacute;
      part</b>,&#32;joined.<br><p>Second <a href="/x">with a link</a> inside.<script>var t = "</p>";</script>
    <div class="ad">Buy this thing now.</div><p>Third and last part of it all.</p></article>
    <section class="comments"><h3>Comments</h3><p>What a long comment this is, and it goes on.</p></section>
    <footer>&copy; Site</footer>"""
    rows = [(1, page), (2, None), (3, ""), (3, "<"), (4, "<div>" * 3000 + "deep")]
    df = spark.createDataFrame(rows, "page_id bigint, html string").selectExpr("*", "1 AS main")
    got = [(r.page_id, r.main.text) for r in page_text.main_text(df, trees).collect()]
    want = "Title & more\nFirst é part, joined.\nSecond with a link inside.\nThird and last part of it all."
    assert got[0] == (1, want) and got[1:3] == [(2, ""), (3, "")] and len(got) == 5


def test_hidden_elements_left_open():
    pages = {
        "<html><head><meta charset=utf-8><title>T</title><p>One<p>Two": ["One", "Two"],
        "<head><title>T</title>\nOne<p>Two": ["One", "Two"],
        "<head><noscript><img src=x></noscript><head><title>T</title></head><p>One": ["One"],
        "<div><p>One</p><button>Go</div><p>Two</p>": ["One", "Two"],
        "<div>One<svg><g><text>x</text></div>Two": ["One", "Two"],
        "<div>One<button><div>x</div></b>y</button>Two</div>": ["OneTwo"],
    }
    assert {page: [text for _, text in PageTree(page).blocks] for page in pages} == pages


def test_empty_table(spark):
    none = spark.createDataFrame([], "page_id bigint, html string")
    assert page_text.fit_trees(spark, none) is None
    assert page_text.main_text(none, None).count() == 0
