"""Main text of pages in several layouts, all made up for the test."""

from __future__ import annotations

import random

import pytest

from gridlens.llm.main_text import best_region, fit_weights, main_text, with_main_text

ARTICLE = ("<h1>Storm &amp; tide</h1><p>The harbour <b>stayed\n closed</b> all&nbsp;day.</p><p>Ferries wait.</p>"
           "<ul><li>North pier</li><li>South pier</li></ul><p>Done.")
TEXT = "Storm & tide\nThe harbour stayed closed all day.\nFerries wait.\nNorth pier\nSouth pier\nDone."
LAYOUTS = {
    "marked": f"<body><nav><a href=/>Home</a></nav><article>{ARTICLE}</article><footer>Imprint</footer></body>",
    "main": f"<header><h2>The Paper</h2></header><main>{ARTICLE}</main><aside><p>More stories for you today</p></aside>",
    "named": f"<div id='top-nav'><ul><li><a>Home</a><li><a>News</a></ul></div><div class='content'>{ARTICLE}</div>"
             "<div class='readerComments'><p>First comment, a rather long one about nothing at all</p></div>",
    "unnamed menu": f"<div><a href='/a'>Home</a> <a href='/b'>News</a></div><div>{ARTICLE}</div>",
    "table": f"<table><tr><td class=sidebar>Menu of the day<td>{ARTICLE}</table>",
    "notice": f"<div class='cookie-notice'><p>We use cookies on this site</p></div><div class='with-sidebar'>{ARTICLE}</div>",
    "advert inside": "<article>" + ARTICLE.replace("<ul>", "<div class=ad><p>Buy now, buy now, buy now</p></div><ul>") + "</article>",
    "form inside": "<article>" + ARTICLE.replace("<ul>", "<form><p>Your address</p><input></form><ul>") + "</article>",
    "unclosed menu": f"<nav><a>Home</a><article>{ARTICLE}</article>",
    "scripts": f"<script>if (a < b) document.write('<p>no</p>')</script><style>p > b {{}}</style><div>{ARTICLE}</div><!-- <p>old -->",
    "quoted markup": f"<div title='a > b' data-x=\"</div>\">{ARTICLE}</div>",
}


@pytest.fixture(scope="module")
def weights(spark):
    pages = [(LAYOUTS["marked"],), (LAYOUTS["main"],), (None,), ("",), ("no markup",)]
    return fit_weights(spark.createDataFrame(pages, "html string"))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_finds_the_article_alone(weights, layout):
    assert main_text(LAYOUTS[layout], weights) == TEXT


def test_weights_come_from_marked_pages(spark, weights):
    lists = "<article>" + "<ul><li>point</li></ul>" * 300 + "</article>"
    learned = fit_weights(spark.createDataFrame([(lists,)], "html string"))
    assert learned["tag ul"] > weights["tag ul"] and learned["word item"] > weights["word item"]


def test_best_region_equals_trying_all():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 9))]
        sums = [sum(scores[i:j]) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        start, end = best_region(scores)
        assert sum(scores[start:end]) == max([0, *sums])


def test_odd_pages(spark, weights):
    assert main_text(None, weights) == main_text("", weights) == main_text("<nav>Menu</nav><p>", weights) == ""
    assert main_text("just words &lt;b&gt; and a < sign", weights) == "just words <b> and a < sign"
    assert main_text("<p>cut off <a href='x", weights) == "cut off"
    deep = "<div>" * 20_000 + "<b>" * 20_000 + "deep text" + "</i>" * 20_000
    assert main_text(deep, weights) == "deep text"
    assert main_text("<p>" + "word " * 200_000, weights).count("word") == 200_000
    pages = spark.createDataFrame([(1, "<p>a", "old"), (1, "<p>a", "old"), (2, None, None)], "page_id long, html string, text string")
    rows = with_main_text(pages, weights).collect()
    assert sorted(tuple(r) for r in rows if r[1]) == [(1, "<p>a", "a")] * 2 and [r.text for r in rows if not r.html] == [""]
    assert with_main_text(pages.limit(0), weights).count() == 0
