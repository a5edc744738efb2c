"""Main text of made-up pages, with and without marks for their parts."""

import html
import re

import pytest

from dispatchlens.llm import queries
from dispatchlens.llm.main_text import extract_main_text, main_text

LONG = "The harbour was quiet in the morning, and the boats that had come in at night were still at the pier with their nets."
MORE = "It is said that the old crane on the north side has not moved for a year, but the people who work there do not agree."
SHORT = "Nobody knows why."
LINKS = '<ul><li><a href="/a">Home</a></li><li><a href="/b">All the news of the day and of the week</a></li></ul>'


def test_marked_parts_are_left_out():
    page = f"""<!DOCTYPE html><html class="has-sidebar"><head><title>Harbour</title><style>p{{}}</style></head><body class="no-ads">
    <header><h2>The Daily Harbour</h2></header><nav>{LINKS}</nav><div class="cookie-notice"><p>{MORE}</p></div>
    <p class="alert">{MORE}</p><main><article><header><h1>At the harbour</h1></header><p>{LONG}</p><div class="ad">{MORE}</div>
    <p>{SHORT}</p><script>var x = "</p><p>{LONG}";</script><form><p>{MORE}</p><input></form><ul><li>One</li><li>Two</li></ul></article></main>
    <section id="comments"><h3>Comments</h3><article class="comment"><p>{MORE}</p></article></section>
    <aside><p>{MORE}</p></aside><div style="display:none">{LONG}</div><footer>&copy; {LONG}</footer></body></html>"""
    assert main_text(page).split("\n") == ["At the harbour", LONG, SHORT, "One", "Two"]


def test_short_blocks_follow_the_nearest_decided_ones():
    page = f"""<div><div>{LINKS}</div><div>Log in</div></div><div><h1>At the harbour</h1><p>{LONG}</p><p>{SHORT}</p><p>{MORE}</p><p>The end.</p></div>
    <div><p>See also</p>{LINKS}</div>"""
    assert main_text(page).split("\n") == ["At the harbour", LONG, SHORT, MORE, "The end."]


@pytest.mark.parametrize(
    "page, want",
    [
        (None, ""),
        ("", ""),
        ("<nav>" + LINKS + "</nav>", ""),
        ("Only words", "Only words"),
        ("<article><p>Short.</p></article><p>Other.</p>", "Short."),
        ("<article><p>a&amp;lt; b&nbsp;&#8364;&#x41;\n\t c<br>d<b>e</b>f < g</article>", "a&lt; b €A c def < g"),
        ("<article><p>One<p><b>Two<br><p>Three", "One\nTwo\nThree"),
        ("<article><!-- <p>no --> yes <script>never closed", "yes"),
        ("<article><p title='a > b'>x</p><p title=it's>y</p><p", "x\ny"),
        ('<div class="ad">Buy<article><p>Text</p></article>', "Text"),
    ],
)
def test_odd_pages(page, want):
    assert main_text(page) == want


def test_a_very_long_page_is_kept_whole():
    page = "<article>" + f"<p>{LONG}</p><div>{SHORT}</div>" * 20000 + "</article>"
    assert main_text(page) == "\n".join([LONG, SHORT] * 20000)


def test_table_of_pages(spark):
    rows = [(1, "<p>é😀", 5, "x"), (1, "<p>é😀", 5, "x"), (None, None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, n_chars int, text string")
    found = extract_main_text(pages)
    assert found.columns == ["page_id", "text", "n_chars"]
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "é😀", 2), (1, "é😀", 2), (None, "", 0)]
    assert extract_main_text(pages.where("false")).count() == 0


def test_page_main_text(spark, data_root):
    """These pages hold their text in one article of paragraphs."""
    data = f"{data_root}/odd"
    pages = {r.page_id: r for r in spark.read.parquet(f"{data}/pages.parquet").collect()}
    found = queries.page_main_text(spark, data).collect()
    assert len(found) == len(pages)
    for row in found:
        article = re.search("<article>(.*)</article>", pages[row.page_id].html or "", re.DOTALL)
        parts = re.split("</?(?:p|h1)>", article[1] if article else "")
        texts = [" ".join(html.unescape(re.sub("<[^>]*>", " ", part)).split()) for part in parts]
        want = "\n".join(text for text in texts if text)
        assert (row.url, row.text, row.n_chars) == (pages[row.page_id].url, want, len(want))
