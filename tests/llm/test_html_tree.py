"""Pages with inline icons, stray quotes and signs."""

from __future__ import annotations

import time

import pytest

from recordlens.llm.html_tree import read_page


def test_text_after_a_self_closed_icon_stays():
    page = '<p>One <svg class="a>b" width=1 /> two</p><p>Three <svg><path d="M0"/><title>icon</title></svg>four</p><SVG/><p>Five</p>'
    assert [text for _, text in read_page(page).blocks] == ["One two", "Three four", "Five"]


@pytest.mark.parametrize("page, texts", [
    ("<p title=it's>Hello world</p><p>it's fine</p>", ["Hello world", "it's fine"]),
    ("""<p title="a > b" class = 'c>d' "e>One</p>""", ["One"]),
    ("<p>if a<b and c<d then</p><p>x</p>", ["if a<b and c<d then", "x"]),
    ("<a href=/x/>link</a> <p data-x='>no end</p><p>next</p>", ["link", "no end", "next"]),
    ("<!doctype html><title>t</title><script>a<b</script>text", ["text"]),
])
def test_quotes_and_signs(page, texts):
    assert [text for _, text in read_page(page).blocks] == texts


@pytest.mark.parametrize("piece", ["a<b ", "<", "<p ", "<p x='", '<a b="', "<!", "</", "<svg ", "<p =", "&", "<!-- "])
def test_broken_pages_take_linear_time(piece):
    start = time.process_time()
    read_page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 5
