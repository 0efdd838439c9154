"""Labels against all labellings of small graphs, and made-up pages."""

import itertools
import random
import time

from pyspark.sql import functions as F

from tifo.llm.main_text import extracted, main_text, minimum_cut, text_blocks


def test_cut_is_the_cheapest_labelling():
    rng = random.Random(6)
    for _ in range(200):
        n = rng.randint(0, 7)
        prefer = [rng.uniform(-3, 3) for _ in range(n)]
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a) if rng.random() < 0.5]
        cost = lambda labels: sum(abs(p) for p, x in zip(prefer, labels) if (p > 0) != x) + sum(w for a, b, w in edges if labels[a] != labels[b])
        assert abs(cost(minimum_cut(prefer, edges)) - min(map(cost, itertools.product((False, True), repeat=n)))) < 1e-6


PAGE = """<!DOCTYPE html><html class="js menu"><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site</header><nav><ul><li><a href=/a>One</a></li></ul></nav><div id="cookie-notice">We use cookies.</div><!-- <p>no</p> -->
<article><header><h1>A  title</h1></header><p>First &amp; <b>bo</b>ld<br>line &lt;p&gt;.<p>Second &#233;.</p><div class='ad'>Buy now!</div><p>Short</p></article>
<section class="comments"><p>I was here first, said a reader.</p></section><form>Name <input></form><aside>More</aside><footer>&copy; us</footer></body></html>"""


def test_pages():
    assert main_text(PAGE) == "A title First & bold line <p>. Second é. Short"
    plain = "<body><div><a href=x>Home</a> <a href=y>News</a></div><div><p>" + "A long story about nothing. " * 9 + "</p><p>And so it ends.</p></div><div><a href=z>Next</a></div>"
    assert main_text(plain) == ("A long story about nothing. " * 9 + "And so it ends.")


def test_long_tables_without_end_tags_end_with_their_element():
    story = "<article><p>" + "A long story about nothing. " * 9 + "</p></article>"
    for rows in ("<tr><td>one<td>two" * 500, "<tr><td><div>one" * 500):
        assert main_text(f"<body><aside><table>{rows}</table></aside>{story}</body>") == ("A long story about nothing. " * 9).strip()
    assert [b.apart for b in text_blocks("<nav>" + "<div>" * 1000 + "menu</nav>story")] == [True, False]
    nested = "<table><tr><td>a<table><tr><td>b</table>c<td>d</table>e"
    assert [(b.text, b.tag) for b in text_blocks(nested)] == [("a", "td"), ("b", "td"), ("c", "td"), ("d", "td"), ("e", "")]


def test_odd_rows(spark):
    pages = [None, "", "<", "<p", "&amp;" * 3, "</div></p>", "<div>" * 30_000 + "x", "<p>Some words here, and more.</p>" * 20_000, PAGE, PAGE]
    out = [r[0] for r in spark.createDataFrame([(p,) for p in pages], "html string").select(extracted(F.col("html"))).collect()]
    assert out[:2] == ["", ""]
    assert len(out[7]) == 20_000 * 27 - 1
    assert out[8] == out[9]


def test_names_do_not_outweigh_the_article():
    story = "A long story about nothing. " * 9
    text = f"<p>{story}</p>"
    side = "<div class=sidebar><p>More to read on other pages.</p></div>"
    for page in (
        f"<html><head><title>T</title><meta charset=utf-8><body><article>{text}</article>{side}",
        f"<body><form action=/><article>{text}</article>{side}</form></body>",
        f"<body><form action=/><div>{text}</div>{side}</form></body>",
        f'<body><div class="content-sidebar-wrap"><main>{text}</main>{side}</div></body>',
        f'<body><div class="has-sidebar">{text}{side}</div></body>',
        f'<body><article>{text}</article><section class="comments"><p>{story * 5}</p></section></body>',
        f'<body><div class="wrap menu"><article>{text}<div id="comments"><p>{story * 5}</p></div></article></div></body>',
    ):
        assert main_text(page) == story.strip(), page
    assert main_text(f'<article><div class="article-header"><h1>The title</h1></div>{text}</article>') == "The title " + story.strip()


def test_broken_markup_takes_time_in_proportion():
    for part in ("<p", "<a href=", '<a b="', "<a b='\"", "<!", "</", "<script ", "<div class=x ", "<b>", "<li>x", "<div>x.", "<p>x<div><a>long"):
        start = time.process_time()
        main_text(part * (1_000_000 // len(part)))
        assert time.process_time() - start < 10, part
