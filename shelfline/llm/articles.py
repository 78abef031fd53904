"""The article of a web page, without menus, adverts, comments and markup."""

from __future__ import annotations

import re
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm import boosting
from shelfline.llm.layouts import lessons
from shelfline.llm.texts import map_rows

#: Elements that belong to the text around them.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
FIELDS = {"input", "button", "select", "textarea"}
#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose text is never shown as part of the page.
HIDDEN = set("head iframe math noscript object script style svg template title".split())
#: A start tag of the first kind ends an open element of the second.
ENDS = {
    **dict.fromkeys("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split(), {"p"}),
    **{"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}, "body": {"head"}},
}
#: An open element is not ended by what lies inside one of these.
HOLDS = set("ul ol dl table div article section td th main aside form body".split())
NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Made-up pages that the model learns from.
LESSONS = 1000
#: What it costs, in log-odds, to change between article and other text on the way down.
SWITCH = 1.5


class Page(HTMLParser):
    """The block elements of a page, parents before children, with their texts."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.hidden, self.marks = [0], ["page"], [()], [False], [None]
        self.texts: list[tuple[int, list[str]]] = []
        self.linked = [0]
        self.open, self.in_link, self.fresh = [0], False, True
        self.feed(html)
        self.close()

    def words(self, node: int) -> list[str]:
        """An element's names and its tag, which means more where there are no names."""
        names = self.names[node]
        return [f"<{self.tags[node]} >" if names else f"<{self.tags[node]}>", *names]

    def handle_starttag(self, tag, attrs):
        if tag in INLINE:
            self.in_link = tag == "a" or self.in_link
            if tag == "br":
                self.handle_data(" ")
            return
        ended = ENDS.get(tag, ())
        for k in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[k]] in ended:
                del self.open[k:]
            elif self.tags[self.open[k]] in HOLDS:
                break
        self.fresh = True
        given = dict(attrs)
        node, above = len(self.tags), self.open[-1]
        self.parent.append(above)
        self.tags.append(tag)
        self.linked.append(0)
        self.hidden.append(self.hidden[above] or tag in HIDDEN)
        self.marks.append(True if "data-article" in given else False if "data-other" in given else self.marks[above])
        self.names.append([n.lower() for key in ("class", "id", "role") for n in NAME.findall(given.get(key) or "")])
        if tag not in VOID:
            self.open.append(node)

    def handle_endtag(self, tag):
        if tag == "a":
            self.in_link = False
        if tag in INLINE:
            return
        self.fresh = True
        for k in range(len(self.open) - 1, 0, -1):
            if self.tags[self.open[k]] == tag:
                del self.open[k:]
                return

    def handle_data(self, data):
        node = self.open[-1]
        if self.hidden[node]:
            return
        if self.fresh:
            self.texts.append((node, []))
            self.fresh = False
        self.texts[-1][1].append(data)
        if self.in_link:
            self.linked[node] += len(data)


def measures(pages: list[Page], weights: dict[str, float]) -> np.ndarray:
    """What the model knows of each element of all pages: its subtree's density,
    the weights of its attribute names and tag and of those above it, its depth,
    and how it compares with its siblings."""
    parents, counts, own, named = [], [], [], []
    for page in pages:
        first, size = len(parents), len(page.tags)
        texts = [[0, 0, 0] for _ in range(size)]
        for node, parts in page.texts:
            text = "".join(parts)
            if not text.isspace():
                of = texts[node]
                of[0] += len(text)
                of[1] += text.count(".") + text.count(",") + text.count("。")
                of[2] += 1
        below, seen = [1] * size, [0] * size
        for node in range(size - 1, 0, -1):
            below[page.parent[node]] += below[node]
        lines = [(0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)]
        for node in range(1, size):
            above = page.parent[node]
            depth, _, _, _, _, least, most = lines[above]
            known = [weights.get(n, 0.0) for n in page.words(node)]
            low, high = min(known), max(known)
            lines.append((depth + 1, seen[above], sum(known), low, high, min(least, low), max(most, high)))
            seen[above] += 1
        parents += [first + above for above in page.parent]
        own += zip(*zip(*texts), page.linked, [tag == "li" for tag in page.tags], [tag in FIELDS for tag in page.tags], [tag == "h1" for tag in page.tags])
        counts += zip(below, seen, [first] * size)
        named += lines
    parent, own, named = np.array(parents), np.array(own, float), np.array(named)
    below, children, root = np.array(counts).T
    # A subtree's elements follow each other.
    sums = np.concatenate([np.zeros((1, own.shape[1])), np.cumsum(own, 0)])
    place = np.arange(len(parent))
    chars, signs, runs, links, items, fields, titles = (sums[place + below] - sums[place]).T
    siblings, around, whole = children[parent], chars[parent], chars[root] + 1
    return np.column_stack([
        np.log1p(chars), np.log1p(own[:, 0]), links / (chars + 1), 100 * signs / (chars + 1), np.log1p(chars / (runs + 1)), chars / whole, np.log1p(below),
        items / below, np.log1p(fields), np.minimum(titles, 2), named[:, 1] / (siblings + 1), np.log1p(siblings), chars / (around + 1),
        np.log1p((around - chars) / (siblings + 1)), (sums[place, 0] - sums[root, 0]) / whole, named[:, [0, 2, 3, 4, 5, 6]], named[parent][:, 5:],
    ])


class Model(NamedTuple):
    weights: dict[str, float]
    trees: list[boosting.Tree]


def learn(marked: list[str]) -> Model:
    """Learns from pages whose elements are marked ``data-article`` where the
    article begins and ``data-other`` where something else begins inside it."""
    pages = [Page(html) for html in marked]
    counts: dict[str, list[int]] = {}
    for page in pages:
        for node, mark in enumerate(page.marks):
            for name in {*page.words(node)}:
                counts.setdefault(name, [1, 1])[bool(mark)] += 1
    share = sum(n[1] for n in counts.values()) / sum(n[0] for n in counts.values())
    weights = {name: float(np.log(inside / outside / share)) for name, (outside, inside) in counts.items()}
    rows = measures(pages, weights)
    wanted = np.array([bool(mark) for page in pages for mark in page.marks], float)
    used = rows[:, 0] > 0
    return Model(weights, boosting.fit(rows[used], wanted[used]))


@lru_cache(maxsize=1)
def standard_model() -> Model:
    """Learned from made-up pages in many layouts; always the same."""
    return learn(lessons(LESSONS))


def decode(page: Page, odds: np.ndarray) -> np.ndarray:
    """Which elements are article text, by the best choice for the whole tree.

    On the way down, text is first outside the article, then in it, then in
    something else inside it, and never comes back: an element can't be article
    text below an advert.  The choice maximises the summed log-likelihood of all
    elements, less ``SWITCH`` for each change."""
    # The three states' scores, from the leaves up; a child keeps its parent's state or takes the next.
    odds = np.clip(odds, -4, 4)
    score = [[-o / 2, o / 2, -o / 2] for o in odds.tolist()]
    for node in range(len(score) - 1, 0, -1):
        first, inside, after = score[node]
        above = score[page.parent[node]]
        above[0] += max(first, inside - SWITCH)
        above[1] += max(inside, after - SWITCH)
        above[2] += after
    state = [0] * len(score)
    for node in range(1, len(score)):
        now = state[page.parent[node]]
        state[node] = now + (now < 2 and score[node][now + 1] - SWITCH > score[node][now])
    return np.array(state) == 1


def article_texts(htmls: list[str | None], model: Model) -> list[str]:
    pages = [Page(html or "") for html in htmls]
    odds = boosting.log_odds(measures(pages, model.weights), model.trees)
    found, at = [], 0
    for page in pages:
        chosen = decode(page, odds[at : at + len(page.tags)])
        at += len(page.tags)
        found.append(" ".join(" ".join("".join(parts) for node, parts in page.texts if chosen[node]).split()))
    return found


def extract_articles(pages: DataFrame, model: Model | None = None) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for each row of ``pages``.

    ``text`` joins the article's blocks in page order by one space.  Boosted trees
    judge every block element, and one choice for the whole page keeps elements
    and those inside them consistent.  Character references are decoded and white
    space is one space; nothing else is dropped.  A null or empty page, or one
    without an article, gives an empty text; repeated rows are each treated alone.
    """
    model = model or standard_model()

    def convert(ids, urls, htmls):
        texts = article_texts(htmls, model)
        return {"page_id": ids, "url": urls, "text": texts, "n_chars": [len(t) for t in texts]}

    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    return map_rows(rows, convert, "page_id long, url string, text string, n_chars long")
