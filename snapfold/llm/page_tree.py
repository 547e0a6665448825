"""The elements of a web page with their text blocks and what describes them.

Only elements that form blocks are nodes; inline ones such as links and bold
text belong to the block around them.  Markup that real pages get wrong, such
as paragraphs that are never closed, is read as browsers do.
"""

from __future__ import annotations

import math
import re
from html.parser import HTMLParser

import numpy as np

INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub "
    "sup time tt u var wbr picture source".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as text.
HIDDEN = set("script style noscript template head svg iframe object textarea select button canvas audio video".split())
#: Elements that can stand in a head; any other one, or text, ends a head that is still open.
IN_HEAD = set("base link meta title style script noscript template".split())
#: An element that starts closes an open one of these, up to the given bound.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}

TAGS = "p h1 h2 h3 ul ol li div section article main nav aside header footer form table td blockquote pre figure body html".split()
#: Words in class, id and role attributes that tell what an element is for.
ATTRIBUTE_WORDS = {
    "advert": "ad ads advert advertisement adsense sponsor sponsored promo promotion banner",
    "menu": "nav navigation navbar menu breadcrumb breadcrumbs pagination toolbar tabs",
    "frame": "footer foot header masthead copyright legal contentinfo bottom",
    "side": "sidebar side aside widget related recommended popular trending share social tags complementary",
    "comment": "comment comments reply replies disqus discussion respond reviews",
    "notice": "cookie cookies consent gdpr notice alert popup modal newsletter subscribe signup login overlay dialog",
    "content": "article content post entry story main text articlebody prose",
}
_GROUPS = [set(words.split()) for words in ATTRIBUTE_WORDS.values()]
_SEMANTIC = ["article", "main", "nav", "aside", "header", "footer", "form"]

FEATURES = [
    *[f"is_{t}" for t in TAGS],
    *[f"named_{g}" for g in ATTRIBUTE_WORDS],
    *[f"under_{g}" for g in ATTRIBUTE_WORDS],
    *[f"inside_{t}" for t in _SEMANTIC],
    "depth", "text", "page_share", "link_share", "elements", "text_per_element", "sentences", "siblings", "position", "like_siblings",
]


class PageTree(HTMLParser):
    """Parse a page into parallel lists: one entry per node, parents first.

    ``blocks`` has (node, text) in page order, white space made single and
    character references decoded; empty blocks are left out.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.words, self.marked = ["#page"], [-1], [[]], [False]
        self.blocks: list[tuple[int, str]] = []
        self.link_chars = [0]
        self._open = [0]
        self._text: list[str] = []
        self._hidden: list[str] = []
        self._links = 0
        self.feed(html)
        self.close()
        self._flush()

    def _flush(self) -> None:
        text = " ".join("".join(self._text).split())
        self._text.clear()
        if text:
            self.blocks.append((self._open[-1], text))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._hidden == ["head"]:
            if tag in ("html", "head"):
                return
            if tag not in IN_HEAD:
                self._hidden.clear()
        if self._hidden or tag in HIDDEN:
            if tag not in VOID:
                # a page whose head is never closed still has a body
                if tag == "body":
                    self._hidden.clear()
                else:
                    self._hidden.append(tag)
                    return
            else:
                return
        if tag in INLINE:
            self._links += tag == "a"
            if tag == "br":
                self._text.append(" ")
            return
        self._flush()
        if tag in VOID:
            return
        self._close_implied(tag)
        self.tags.append(tag)
        self.parents.append(self._open[-1])
        found = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop")).lower()
        self.words.append(re.findall("[a-z]+", found))
        self.marked.append(any(k == "data-main" for k, _ in attrs))
        self.link_chars.append(0)
        self._open.append(len(self.tags) - 1)
        self._links = 0

    def _close_implied(self, tag: str) -> None:
        closed, bounds = CLOSES.get(tag, ({"p"}, {"td", "th", "li", "div", "article", "section", "blockquote", "table"}))
        for depth in range(len(self._open) - 1, 0, -1):
            name = self.tags[self._open[depth]]
            if name in closed:
                del self._open[depth:]
                return
            if name in bounds:
                return

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                while self._hidden.pop() != tag:
                    pass
                return
            # the end of an element around a hidden one ends that too
            if not any(self.tags[node] == tag for node in self._open):
                return
            self._hidden.clear()
        if tag in INLINE:
            self._links = max(0, self._links - (tag == "a"))
            return
        self._flush()
        for depth in range(len(self._open) - 1, 0, -1):
            if self.tags[self._open[depth]] == tag:
                del self._open[depth:]
                self._links = 0
                return

    def handle_data(self, data: str) -> None:
        if self._hidden == ["head"] and data.strip():
            self._hidden.clear()
        if not self._hidden:
            self._text.append(data)
            if self._links:
                self.link_chars[self._open[-1]] += len(data.strip())

    def features(self) -> np.ndarray:
        """One row of FEATURES for each node."""
        n = len(self.tags)
        chars, links, elements, ends = [0] * n, self.link_chars[:], [1] * n, [0] * n
        for node, text in self.blocks:
            chars[node] += len(text)
            ends[node] += sum(text.count(c) for c in ".!?")
        siblings, alike = [0] * n, [0] * n
        position, seen, kinds = [0] * n, {}, {}
        for i in range(1, n):
            parent = self.parents[i]
            position[i] = seen[parent] = seen.get(parent, 0) + 1
            kinds[parent, self.tags[i]] = kinds.get((parent, self.tags[i]), 0) + 1
        for i in range(n - 1, 0, -1):
            parent = self.parents[i]
            siblings[i], alike[i] = seen[parent], kinds[parent, self.tags[i]]
            for total in (chars, links, elements, ends):
                total[parent] += total[i]
        named = [[any(w in group for w in words) for group in _GROUPS] for words in self.words]
        under, inside, depth = [[False] * len(_GROUPS)], [[False] * len(_SEMANTIC)], [0]
        for i in range(1, n):
            p = self.parents[i]
            under.append([a or b for a, b in zip(under[p], named[p], strict=True)])
            inside.append([a or self.tags[p] == t for a, t in zip(inside[p], _SEMANTIC, strict=True)])
            depth.append(depth[p] + 1)
        page = max(chars[0], 1)
        return np.array(
            [
                [
                    *[self.tags[i] == t for t in TAGS], *named[i], *under[i], *inside[i],
                    depth[i], math.log1p(chars[i]), chars[i] / page, min(links[i] / max(chars[i], 1), 1), math.log1p(elements[i]),
                    math.log1p(chars[i] / elements[i]), 100 * ends[i] / max(chars[i], 1), siblings[i],
                    position[i] / max(siblings[i], 1), alike[i] / max(siblings[i], 1),
                ]
                for i in range(n)
            ],
            np.float64,
        )

    def holds_marked(self) -> np.ndarray:
        """Which nodes have an element with attribute ``data-main`` in them, or are one."""
        held = np.array(self.marked)
        for i in range(len(held) - 1, 0, -1):
            held[self.parents[i]] |= held[i]
        return held

    def text_of(self, log_odds: np.ndarray) -> str:
        """The text of the likeliest choice of nodes that has no node without its parent.

        A subtree is worth the log-odds of its top node and what its children's
        subtrees are worth, or nothing if it is left out as a whole.
        """
        worth = log_odds.astype(float)
        for i in range(len(worth) - 1, 0, -1):
            if worth[i] > 0:
                worth[self.parents[i]] += worth[i]
        kept = worth > 0
        kept[0] = True
        for i in range(1, len(worth)):
            kept[i] &= kept[self.parents[i]]
        return "\n".join(text for node, text in self.blocks if kept[node])
