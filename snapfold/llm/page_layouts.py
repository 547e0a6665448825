"""Pages with known main text, to learn from.

The texts of real pages are set into layouts of many kinds: the article in
different containers, with menus, notices, adverts, forms and reader comments
around and inside it.  Elements of the article carry attribute ``data-main``.
"""

from __future__ import annotations

import html
import random
import re

#: Share of the articles that are a single line or two.
SHORT_ARTICLES = 0.3
#: Share of the pages that have nothing around the article.
BARE_PAGES = 0.15

ARTICLES = [
    ("<article>", "</article>"),
    ("<main><article>", "</article></main>"),
    ("<main>", "</main>"),
    ('<div class="content">', "</div>"),
    ('<div id="post"><div class="entry">', "</div></div>"),
    ('<section class="story">', "</section>"),
    ("<div><div>", "</div></div>"),
    ("", ""),
]


def layout(texts: list[str], rng: random.Random) -> str:
    """A page made of ``texts``; the same texts and state of ``rng`` give the same page."""
    say = lambda: html.escape(rng.choice(texts))
    short = lambda: html.escape(" ".join(rng.choice(texts).split()[: rng.randint(1, 5)]))
    line = lambda: html.escape(re.split(r"(?<=[.!?])\s", rng.choice(texts))[0])
    links = lambda n: "".join(f'<li><a href="/x">{short()}</a></li>' for _ in range(n))
    either = lambda *options: rng.choice(options)

    def paragraph() -> str:
        kind = rng.random()
        if kind < 0.75:
            return f"<p data-main>{say()}" + either("</p>", "</p>", "<br>")
        if kind < 0.85:
            return f"<ul data-main><li data-main>{say()}</li><li data-main>{short()}</li></ul>"
        return either(f"<blockquote data-main>{say()}</blockquote>", f"<h2 data-main>{short()}</h2>", f"<pre data-main>{say()}</pre>",
                      f"<table data-main><tr data-main><td data-main>{short()}</td><td data-main>{say()}</td></tr></table>")

    def menu() -> str:
        items = f"<ul>{links(rng.randint(2, 9))}</ul>"
        return either(f"<nav>{items}</nav>", f'<div class="menu">{items}</div>', f'<div role="navigation">{items}</div>')

    def advert() -> str:
        name = either("ad", "ads", "advert", "sponsored", "promo", "banner")
        return either(f'<div class="{name}">{say()}</div>', f'<div id="{name}"><p>{say()}</p></div>', f'<aside class="{name}"><p>{short()}</p></aside>')

    def notice() -> str:
        name = either("cookie", "consent", "notice", "newsletter", "popup", "alert")
        return f'<div class="{name}"><p>{say()}</p><button>{short()}</button></div>'

    def form() -> str:
        return f'<form action="/s"><label>{short()}</label><input name="q"><p>{short()}</p></form>'

    def side() -> str:
        inner = either(f"<h3>{short()}</h3><ul>{links(4)}</ul>", f"<p>{say()}</p>", f"<h3>{short()}</h3><p>{say()}</p>")
        return either(f"<aside>{inner}</aside>", f'<div class="{either("sidebar", "related", "widget", "social")}">{inner}</div>')

    def comments() -> str:
        each = "".join(either(f"<p>{say()}</p>", f'<div class="comment"><p>{say()}</p></div>', f"<li>{say()}</li>") for _ in range(rng.randint(1, 6)))
        return either(f'<section class="comments"><h3>{short()}</h3>{each}</section>', f'<div id="comments">{each}</div>', f'<ul class="comments">{each}</ul>')

    def maybe(share: float, *parts) -> str:
        return either(*parts)() if rng.random() < share else ""

    start, end = either(*ARTICLES)
    title = f"<h1 data-main>{short()}</h1>"
    title = f"<header data-main>{title}</header>" if start and rng.random() < 0.15 else title
    body = [paragraph() for _ in range(rng.randint(1, 14))]
    if start and rng.random() < SHORT_ARTICLES:
        body = [f"<p data-main>{either(line, line, short)()}</p>" for _ in range(rng.choice([1, 1, 2]))]
    if start:
        for _ in range(rng.choice([0, 0, 1, 2])):
            body.insert(rng.randint(0, len(body)), either(advert, notice, form, side)())
        body.append(maybe(0.2, comments))
    article = start + (title if rng.random() < 0.85 else "") + "".join(body) + end
    top = either(f"<header><p>{short()}</p>{maybe(0.5, menu)}</header>", f'<div class="header">{short()}</div>', "", "")
    foot = either(f"<footer>&copy; {short()}</footer>", f"<footer>&copy; {short()} &middot; {say()}</footer>", f'<div class="footer"><p>{say()}</p></div>', f"<footer><ul>{links(3)}</ul></footer>", "")
    before = top + maybe(0.7, menu) + maybe(0.5, advert, notice) + maybe(0.3, side, form)
    if rng.random() < BARE_PAGES:
        return f"<html><head><title>{short()}</title></head><body>{article}</body></html>"
    after = maybe(0.3, comments) + maybe(0.4, side, advert, form) + foot
    return f"<!DOCTYPE html><html><head><title>{short()}</title></head><body>{before}{article}{after}</body></html>"
