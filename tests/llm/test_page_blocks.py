"""Main text of small made-up pages, and the part that the minimum cut has in it."""

from __future__ import annotations

import time

import pytest

from lakepress.llm import html


@pytest.mark.parametrize("page,text", [
    ("<body><p>Hello world.</p></body>", "Hello world."),
    ("just text &amp; more", "just text & more"),
    ("<body>" + "<p>Short.</p>" * 2000, "\n".join(["Short."] * 2000)),
    ("<body><nav><a href=x>Home</a></nav><p>Body.</p><footer>Imprint</footer>", "Body."),
    ("<article><h2 class='search-results'>Found</h2><p class='related-work'>Others did so too.</p></article>",
     "Found\nOthers did so too."),
    ("<article><p>One <span class='ad'>Buy <span>this</span> <b>now</b></span> two.</p></article>", "One two."),
    ("<article><p>One <span class='ad'>Buy<p>Next.</p></article>", "One\nNext."),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>1</mn></math> hold.</p></article>", "Let x=1 hold."),
    ("<article><button>Go<p>Text after a button that nothing closes.</p></article>",
     "Go\nText after a button that nothing closes."),
    ("<article><p>Text.</p><div class='ad'>Buy now</div><section id='comments'><p>First!</p></section></article>", "Text."),
])
def test_text_of_small_pages(page, text):
    assert html.main_text(page) == text


def test_neighbours_decide_unclear_blocks():
    # Short lines outside the article count as boilerplate alone, but not between long paragraphs.
    long = "<p>" + "Many words of plain text. " * 12 + "</p>"
    page = f"<main></main><div>{long}<p>Short line.</p>{long}</div><div class='menu'><p>Short line.</p></div>"
    alone = [e > 0 for _, e, _ in html.blocks_of(page)]
    assert alone == [True, False, True, False]
    assert [len(line) > 20 for line in html.main_text(page).split("\n")] == [True, False, True]


@pytest.mark.parametrize("page", [
    "<main></main><div>" + ("<p>Short.</p><p>" + "Longer text than that. " * 5 + "</p>") * 50_000,
    "<main></main>" + "<div>x" * 20_000 + "</b></i></div>" * 20_000,
    "<p>" + "<a href=x>a</a> b " * 100_000,
    "<button>x" * 50_000,
], ids=["blocks", "depth", "links", "unclosed"])
def test_large_pages_take_seconds(page):
    start = time.process_time()
    html.main_text(page)
    assert time.process_time() - start < 20
