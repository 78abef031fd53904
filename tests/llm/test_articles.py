"""Article extraction: accuracy on layouts that the model hasn't seen, and pages
with odd markup.  All pages are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from shelfline.llm import articles, boosting
from shelfline.llm.layouts import lessons

SCHEMA = "page_id long, url string, html string, text string, n_chars int"

#: Pages and their articles.
PAGES = [
    (None, ""),
    ("", ""),
    ("<html><body></body></html>", ""),
    (
        '<!DOCTYPE html><html><head><title>Not this</title><style>p{}</style><script>var t = "<p>nor this</p>";</script></head><body>'
        '<div id="cookie-notice"><p>We use cookies, as all sites do.</p><button>Fine</button></div><nav><ul><li><a href=/>Home</a><li><a href=/n>News</a></ul></nav>'
        '<div class="page"><div class="post-content"><h1>Rain &amp; wind</h1><p>It   rained\n<b>all</b> day.<br>Then it sto<i>pp</i>ed.<p>Short.'
        '<div class="ad"><p>Buy an umbrella, now.</p></div><p>&Uuml;ber all, it was wet &lt;and&gt; cold, said those who went out.</p></div>'
        '<section id="comments"><h3>Two comments</h3><div class="comment"><p>I was there and it was not that wet at all, to be honest.</p></div></section></div>'
        "<footer>&copy; The Weather, all rights reserved</footer>",
        "Rain & wind It rained all day. Then it stopped. Short. Über all, it was wet <and> cold, said those who went out.",
    ),
    (
        "<body><header><a href=/>Site</a></header><main><h1>雨</h1><p>今日は雨が降りました。とても寒かったです。</p></main><aside><ul><li><a href=/1>More</a></ul></aside></body>",
        "雨 今日は雨が降りました。とても寒かったです。",
    ),
]


def test_pages_with_odd_markup(spark):
    rows = [(i, "u", html, "x", 1) for i, (html, _) in enumerate(PAGES + PAGES[-1:])] + [(None, None, PAGES[-1][0], None, None)]
    found = articles.extract_articles(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()
    expected = {i: text for i, (_, text) in enumerate(PAGES + PAGES[-1:])} | {None: PAGES[-1][1]}
    assert len(found) == len(rows)
    assert {r.page_id: r.text for r in found} == expected
    assert all(r.n_chars == len(r.text) for r in found)
    assert articles.extract_articles(spark.createDataFrame([], SCHEMA)).count() == 0


def test_accuracy_on_unseen_layouts():
    model, held_out = articles.standard_model(), lessons(400, seed=77)
    right = 0
    for html, text in zip(held_out, articles.article_texts(held_out, model)):
        page = articles.Page(html)
        right += text == " ".join(" ".join("".join(parts) for node, parts in page.texts if page.marks[node]).split())
    assert right >= 0.97 * len(held_out)


def plain_decode(parents, odds):
    """The best of all consistent choices, by trying each."""
    best, size = (-np.inf, None), len(parents)
    for choice in np.ndindex(*[3] * size):
        steps = [choice[k] - choice[parents[k]] for k in range(1, size)]
        if choice[0] == 0 and all(s in (0, 1) for s in steps):
            score = sum((o if c == 1 else -o) / 2 for o, c in zip(odds, choice)) - articles.SWITCH * sum(steps)
            best = max(best, (score, choice))
    return [c == 1 for c in best[1]]


def test_choice_for_the_page_is_the_best_consistent_one():
    draw = np.random.default_rng(3)
    page = articles.Page("")
    for _ in range(60):
        size = int(draw.integers(1, 8))
        page.parent = [0] + [int(draw.integers(0, k)) for k in range(1, size)]
        odds = draw.normal(0, 2.5, size).clip(-4, 4)
        assert articles.decode(page, odds).tolist() == plain_decode(page.parent, odds)


@pytest.mark.parametrize("wanted", [lambda x: x[:, 0] > 0.3, lambda x: (x[:, 0] > 0) & (x[:, 1] < 0.5)])
def test_boosted_trees_learn_rules(wanted):
    rows = np.random.default_rng(1).normal(size=(6000, 4))
    trees = boosting.fit(rows[:4000], wanted(rows[:4000]).astype(float))
    assert np.mean((boosting.log_odds(rows[4000:], trees) > 0) == wanted(rows[4000:])) > 0.97
