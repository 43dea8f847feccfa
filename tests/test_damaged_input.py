"""Damaged pages, long CSV fields and loose JSON. All input here is made up for the test."""

import pytest
from tejado.operators import html_pages

from pagegen import page_html


def test_a_malformed_link_stays_as_written():
    assert html_pages.resolve("https://a.example/x", "http://[x") == "http://[x"


def test_text_after_a_script_and_a_growing_letter():
    page = '<div id="listing">' + "\u0130" * 9 + "<SCRIPT>a</SCRIPT><table><tr><td>b</td></tr></table></div>"
    assert html_pages.read_page(page, "https://a.example/")[0] is False  # read to the end, without cards


def test_apostrophes_outside_quoted_values():
    root = html_pages.parse_html("<p title=o'brien>one</p><p>two</p><p title=d'or>three</p>")
    assert [html_pages.text_of(p) for p in root.children] == ["one", "two", "three"]


def test_private_use_characters_are_text():
    assert html_pages.text_of(html_pages.parse_html("a\ue000b<br>c")) == "a\ue000b\nc"


def test_a_tag_that_never_closes_takes_the_rest():
    assert html_pages.text_of(html_pages.parse_html("a" + "<a x" * 250_000)) == "a"


@pytest.mark.parametrize("comment", ["<!-->", "<!--->", "<!-- note --!>", "<!-- note -->"])
def test_short_comments_end_at_once(comment):
    cards = {(r, c): {"title": f"T{r}-{c}", "rooms": "", "price": "$1", "type1": "Casa", "location": "A , B", "link": f"/d?{r}{c}"}
             for r in range(1, 16) for c in (1, 2)}
    page = page_html(cards, next_href="/p2")
    whole = html_pages.read_page(page, "https://h.example/p1")
    assert len(whole[3]) == 30
    for place in ("", "<span>T3-1</span>", "<span>T9-2</span>"):
        damaged = page.replace(place, comment + place, 1)
        assert html_pages.read_page(damaged, "https://h.example/p1") == whole


def test_empty_query_and_fragment_are_kept():
    base = "https://h.example/a/b?x=1"
    wanted = {"/p?#": "https://h.example/p?#", "/p?": "https://h.example/p?", "c?y=#z": "https://h.example/a/c?y=#z", "?": "https://h.example/a/b?",
              "#top": "https://h.example/a/b?x=1#top", "": base, "https://o.example/?q": "https://o.example/?q"}
    assert {h: html_pages.resolve(base, h) for h in wanted} == wanted
