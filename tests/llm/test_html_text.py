"""Main text of invented pages, and the cut against all labellings."""

from __future__ import annotations

import random
import time
from itertools import product

import pytest

from deployscope.llm import html_text

ARTICLE = ["A title", "It rained all day & night, and the river rose above the old stone bridge.", "Then it stopped.", "No.",
           "Later the town rebuilt the bridge with wood from the hills, which took the whole summer."]
PAGES = {
    "semantic": """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p><p>no";</script></head><body class="has-sidebar">
        <header><a href="/">Home</a><p>Site name</p></header><nav><ul><li><a href="/a">One</a></li><li><a>Two</a></li></ul></nav><!-- x > y -->
        <div class="cookie-notice">We use cookies to make this site better for all our visitors.</div>
        <article><header><h1>A title</h1></header><p><b>It rained all day &amp; night,<br> and the
        river</b> rose above the old stone bridge.<p>Then it stopped.</p><p>No.</p>
        <div class="ad">Buy the best boots in town today, only at our store.</div>
        <p>Later the town rebuilt the bridge with <a href="/w">wood</a> from the hills, which took the whole summer.</p></article>
        <aside><p>Read more about other long and interesting stories from the same region.</p></aside>
        <section id="comments"><article class="comment"><p>I was there and it was much worse than they say here.</p></article></section>
        <form><label>Your mail</label><button>Send</button></form><footer>&copy; example &middot; All rights reserved.</footer>""",
    "plain": """<div><div><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport</a></div><div class="content"><h1>A title</h1>
        <p>It rained all day &#38; night, and the river rose above the old stone bridge.</p><p>Then it stopped.</p><p>No.</p>
        <p>Later the town rebuilt the bridge with wood from the hills, which took the whole summer.</p></div>
        <div class="share"><a>Share</a></div><div><a>Terms</a> <a>Privacy</a></div></div><p""",
}


@pytest.mark.parametrize("name", PAGES)
def test_article_without_the_rest(name):
    assert html_text.main_text(PAGES[name]).split("\n") == ARTICLE


@pytest.mark.parametrize("start, end", [("<form id=page>", "</form>"), ('<div class="content-sidebar-wrap">', "</div>"),
                                        ('<form><div class="has-sidebar">', "</div></form>")])
def test_article_inside_a_form_or_wrapper(start, end):
    body = "".join(f"<p>{line.replace('&', '&amp;')}</p>" for line in ARTICLE[1:])
    article = f'<article><header class="entry-header"><h1>{ARTICLE[0]}</h1></header>{body}</article>'
    rest = '<div class="sidebar"><p>Subscribe to our letter and read it every morning.</p></div><footer><p>All rights reserved.</p></footer>'
    assert html_text.main_text(start + '<ul class="menu"><li>Home</li></ul>' + article + rest + end).split("\n") == ARTICLE


@pytest.mark.parametrize("around", [('<div class="ad">', "</div>"), ('<div class="adBox">', "</div>"), ("<aside>", "</aside>"), ("<form>", "</form>"),
                                    ('<aside><div class="content">', "</div></aside>")])
@pytest.mark.parametrize("times", [1, 2, 5, 40])
def test_adverts_between_paragraphs_stay_out(around, times):
    """An invented advert of any length inside the article."""
    advert = "<p>" + "Buy the best boots in town today, only at our own store. " * times + "</p>"
    paragraphs = [f"The river rose {i} times above the old stone bridge, and each time the town rebuilt it with wood from the hills." for i in range(4)]
    body = [f"<p>{p}</p>" for p in paragraphs]
    page = f"<body><article><h1>A title</h1>{body[0]}{body[1]}{advert.join(around)}{body[2]}{body[3]}</article></body>"
    assert html_text.main_text(page).split("\n") == ["A title", *paragraphs]


def test_headline_in_a_plain_element():
    body = "".join(f"<p>{line.replace('&', '&amp;')}</p>" for line in ARTICLE[1:])
    page = f"<body><div><a>Home</a> <a>News</a></div><div><h1>{ARTICLE[0]}</h1>{body}</div><div><a>Terms</a></div></body>"
    assert html_text.main_text(page).split("\n") == ARTICLE


def test_time_follows_the_nesting():
    def seconds(depth: int) -> float:
        page = "<div><section>x</p>" * depth
        start = time.process_time()
        html_text.main_text(page)
        return time.process_time() - start

    seconds(100)
    assert seconds(16_000) < 12 * max(seconds(4_000), 0.02)


def test_teasers_stay_out():
    teaser = '<div class="related"><article><h2>More</h2><p>The next town has a bridge as well.</p></article></div>'
    for page in PAGES.values():
        for around in (("", ""), ("<aside>", "</aside>")):
            assert html_text.main_text(page.removesuffix("<p") + teaser.join(around)).split("\n") == ARTICLE


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(7)
    for _ in range(60):
        n = rng.randint(1, 8)
        odds = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]

        def cost(kept):
            return sum(abs(o) for o, k in zip(odds, kept) if (o > 0) != k) + sum(c for a, b, c in edges if kept[a] != kept[b])

        best = min(map(cost, product((False, True), repeat=n)))
        assert cost(html_text.content_side(odds, edges)) == pytest.approx(best)


def test_odd_rows(spark):
    rows = [(1, None, None, "x"), (1, None, "", "x"), (None, "u", "<p>", "x"), (4, "u", "<article><p>Short &am", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = html_text.extract(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(r.text for r in got.collect()) == ["", "", "", "Short &am"]
    assert html_text.extract(pages.limit(0)).count() == 0
