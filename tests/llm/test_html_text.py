from __future__ import annotations

import os
import re
import time
from html import unescape

import pytest

from strata.llm import html_text as h

LONG = "This paragraph is long enough to stand for the main text of a page, as it goes on and on."
PLAIN = f"""<html><body><div id="top"><a href="/">Home</a> <a href="/n">News and more</a></div>
<div class="cookie-notice">{LONG} We use cookies.</div>
<div>{LONG}</div><div>A short &amp; simple   line<br>goes on</div><div class=ad>{LONG} Buy!</div>
<p>{LONG} <a href=x>Link</a></p><ul id="comments"><li>{LONG} says a reader</li></ul>
<div>&copy; Somebody, all rights reserved</div></body></html>"""


def test_page_without_semantic_markup():
    assert h.main_text(PLAIN) == f"{LONG}\nA short & simple line goes on\n{LONG} Link"


def test_marked_article():
    page = f"""<header><h1>Site</h1></header><nav>Menu</nav><main><article class="post ad-free">
    <header><h1>Title</h1></header><p>Short.<aside>{LONG}</aside><form>{LONG}<input></form>
    <p>Last &lt;line&gt; a<a class="share">b</a>c</article><article class="comment">{LONG}{LONG}</article></main>
    <script>document.write("<p>{LONG}</p>")</script><footer>{LONG}</footer>"""
    assert h.main_text(page) == "Title\nShort.\nLast <line> abc"


def test_articles_share_a_region():
    assert h.main_text("<main><h1>Title</h1><p>Lead</p><article>Body</article></main>") == "Title\nLead\nBody"
    assert h.main_text("<article>Part one</article><article>Two</article>") == "Part one\nTwo"
    page = f"<p>Site</p><p>{LONG}</p><article>Body</article><p>a</p><p>b</p><p>c</p><p>{LONG}</p>"
    assert h.main_text(page) == f"{LONG}\nBody"


def test_wrappers_of_the_page():
    for name in ("no-sidebar", "has-sidebar", "with-menu", "right-sidebar"):
        assert h.main_text(f"<div class='{name}'><p>{LONG}</p><article>Body</article></div>") == f"{LONG}\nBody"
        assert h.main_text(f"<div class='{name}'><div>{LONG}</div></div>") == LONG
    page = f"<form id=aspnetForm><nav>Menu</nav><div>{LONG}</div><div class='site-footer'>{LONG[:40]}</div></form>"
    assert h.main_text(page) == LONG
    assert h.main_text(f"<div class='cookie-notice'>{LONG}</div>") == ""
    assert h.main_text(f"<article>Body</article><div class='related'>{LONG}{LONG}</div>") == "Body"


def test_short_pages():
    assert h.main_text("<p>Hello world, a short article.</p>") == "Hello world, a short article."
    assert h.main_text(f"<p>Hi</p><hr><nav>Menu</nav><nav>x</nav><nav>y</nav><p>{LONG}</p>") == LONG


def test_names_of_comments_and_adverts():
    for name in ("reader-comments", "comment-thread", "discussion", "ad-slot-300x250", "adsbygoogle"):
        assert h.main_text(f"<div>{LONG}</div><section class='{name}'>{LONG} Other.</section>") == LONG, name
    assert h.main_text(f"<div class='comments-closed ad-free'>{LONG}</div>") == LONG


def test_broken_tags():
    assert h.main_text(f"<p data-x=don't>{LONG}</p><p title = 'a > b'>{LONG}</p>") == f"{LONG}\n{LONG}"
    assert h.main_text(f"<p class=\"open>{LONG}</p>") == LONG
    assert h.main_text(f"<div <p>{LONG}</p>") == LONG


@pytest.mark.parametrize("piece", ["<a b", "<div>", "<div class=sidebar>", "<script ", "<!", "<a b='", "<b></i>", "</div>", "< ",
                                   "<p>&", "<!--", "<span><div></span>"])
def test_time_follows_length(piece):
    """A page of 1 MB of broken or open tags takes no longer than ten times one of 100 KB, or so."""
    times = []
    for size in (100_000, 1_000_000):
        page = piece * (size // len(piece))
        start = time.process_time()
        h.main_text(page)
        times.append(time.process_time() - start)
    assert times[1] < 0.5 + 25 * times[0]


def test_windows():
    assert h.between_surge_and_dive([0, 0, 5, 0, 0, 0, 90, 0], 60, 2) == [
        False, False, False, False, False, True, True, False]
    assert h.between_surge_and_dive([], 0) == []


def test_odd_pages(spark):
    pages = [None, "", "no markup", "<p>", "<", "<article>a", "<!-- <article>x</article>",
             "<article><script>x", "<article>" + "é " * 200_000 + "</article>", "</div></p>a > b"]
    df = spark.createDataFrame([(1, p, "t") for p in pages] * 2, "page_id int, html string, text string")
    got = [r["text"] for r in h.extract_text(df).collect()]
    assert got == [h.main_text(p) for p in pages] * 2
    assert got[:8] == ["", "", "no markup", "", "<", "a", "", ""] and got[8] == " ".join(["é"] * 200_000)
    assert h.extract_text(df.limit(0)).collect() == []


def test_articles_of_whole_pages(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    rows = {r["page_id"]: r["text"] for r in h.page_text_report(spark, folder).collect()}
    for page in spark.read.parquet(f"{folder}/pages.parquet").collect():
        article = re.search("<article>(.*)</article>", page["html"], re.S)[1]
        blocks = [unescape(re.sub("<[/a-z][^>]*>", " ", b)) for b in re.split("</?(?:p|h1)>", article)]
        assert rows[page["page_id"]] == "\n".join(" ".join(b.split()) for b in blocks if b.split())
