"""Main text of hand-written pages, and of the page table by its article marks."""

from __future__ import annotations

import html
import re
import time

import pytest

from brewlake.llm import jobs
from brewlake.llm.html_text import extract, main_text

LONG = "This is a paragraph of the article that has a fair number of words in it."


@pytest.mark.parametrize(
    "page, text",
    [
        (None, ""),
        ("", ""),
        ("<html><body></body></html>", ""),
        ("plain text &amp; more", "plain text & more"),
        (f"<title>T</title><nav>Home</nav><article><h1>A</h1><p>x<b>y</b> z<br>w<p>{LONG}</article><footer>F</footer>", f"A xy z w {LONG}"),
        # An advert inside the article splits it, a header there holds the title.
        (f"<article><header><h1>Title</h1></header><p>One.</p><div class='ad'>Buy <p>now</p></div><p>Two.</p></article><p>{LONG}", "Title One. Two."),
        # Without an article mark, stray lines fall away.
        (f"<div>12</div>{'<div></div>' * 9}<script>if (a<b) '</p>'</script><div><p>{LONG}</p><p>So.</p><p>{LONG}</p></div><div id='comments'>Nice!</div><form>Send</form><p>ok</p>", f"{LONG} So. {LONG}"),
        ("<article><p>cut of", "cut of"),
        ("<article><p>a < b &lt;i&gt; &#233;&nbsp;&copy;\n\t c</p></article", "a < b <i> é © c"),
        ("<main><p class=ad>no<p>yes</p><!-- <p>no</p> --><aside>no</aside></main>", "yes"),
        ('<article><p title="a>b">yes</p><p title="open>still</p></article>', "yes still"),
        ("<article><section class='post-comments'><p>no</p></section><section><p>yes</p></section></article>", "yes"),
        # An advert in an article without a mark cuts off a short end, which stays; a stray line elsewhere does not.
        (f"<div id=page><div>{f'<p>{LONG}</p>' * 3}<div class=ad>Buy</div><p>The end.</p></div><form>Send</form><p>no</p></div>", f"{LONG} {LONG} {LONG} The end."),
        (f"<div><div>{LONG}</div><div>{LONG}</div><div class=ad>Buy</div><ul><li>One</li></ul><aside>no</aside><div>Two</div></div>", f"{LONG} {LONG} One Two"),
        # Forms and parts with such names can wrap the article.
        (f"<form id=form1><nav>Home</nav><div><p>{LONG}</p><p>{LONG}</p></div><div class=comments>Nice!</div></form>", f"{LONG} {LONG}"),
        (f"<p>{LONG}</p><form><article><p>yes</p></article><p>{LONG}</p></form>", "yes"),
        (f"<main><h1>Title</h1><form><p>{LONG}</p></form></main>", f"Title {LONG}"),
        (f"<div class='content-with-sidebar'><p>{LONG}</p><div class='left-sidebar'>no</div></div>", LONG),
        (f"<div class='has-sidebar'><p>{LONG}</p></div>", LONG),
        (f"<p>{LONG}</p><div class='content-sidebar-wrap'><main><p>yes</p></main><p>no</p></div>", "yes"),
        (f"<p>Stray</p><div class='sidebar-layout'><article><p>{LONG}</p></article><p>no</p></div>", LONG),
        # Comments marked as articles are not the article.
        (f"<main><p>yes</p></main><div id=comments><article><p>{LONG}</p></article></div>", "yes"),
        (f"<div><p>{LONG}</p></div><div id=comments><article><p>Nice!</p></article></div>", LONG),
        (f"<p>yes</p><div id=comments><article class=comment><p>{LONG}</p></article></div>", "yes"),
    ],
)
def test_pages(page, text):
    assert main_text(page) == text


def test_odd_rows(spark):
    table = spark.createDataFrame([("<p>a", 1, None, "x"), (None, None, "u", "x"), ("<p>" * 20000 + "a " * 200000, 2, "u", "x")], "html string, page_id long, url string, text string")
    assert [(r.page_id, r.url, len(r.text)) for r in extract(table).collect()] == [(1, None, 1), (None, "u", 0), (2, "u", 399999)]
    assert extract(table.limit(0)).count() == 0


def test_whole_table(spark, medium):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{medium}/pages.parquet").collect()}
    for row in jobs.extract_page_text(spark, medium).collect():
        inside = re.search(r"<article>(.*)</article>", pages[row.page_id], re.S)[1]
        blocks = re.split(r"</?(?:h1|p|br)>", inside)
        want = " ".join(" ".join(html.unescape(re.sub(r"</?b>", "", b)).split()) for b in blocks)
        assert row.text == " ".join(want.split()) and row.n_chars == len(row.text)


def test_broken_page_takes_linear_time():
    n = 60_000
    started = time.process_time()
    assert main_text("<div>x" * n + "</table>" * n) == " ".join("x" * n)
    assert time.process_time() - started < 60
