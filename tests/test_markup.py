"""Tests for CardReader on malformed HTML. All pages are synthetic and intentionally malformed."""

import time
from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketsift.functions.text import WHITE_SPACE
from marketsift.operators.cards import Field, Layout
from marketsift.operators.markup import CardReader
from tests.support import dom

URL = "https://site.example/a/b.html?q=1"


def read(html, selector, mode="text"):
    return [
        value
        for (value,) in CardReader(selector, [Field(None, mode)], WHITE_SPACE).read(
            html, URL
        )
    ]


@pytest.mark.parametrize(
    ("html", "selector", "texts"),
    [
        (
            "<DIV CLASS=a>1</div><div class='ab'>2</div><div class='b\ta'>3</div><div class=A>4",
            "div.a",
            ["1", "3"],
        ),
        (
            "<!-- <p>no</p> --><script>'<p>no</p>'</script><textarea><p>no</textarea><p>sí",
            "p",
            ["sí"],
        ),
        ("<!--><p>1</p><!-- <p>2", "p", ["1"]),
        ("<div><span>1<b>2</div>3", "span", ["12"]),
        ("<p>1<p>2<div>3</div>4", "p", ["1", "2"]),
        ("<ul><li>1<li><div>2<li>3<ul><li>4</ul>5</ul>", "li", ["1", "2", "345", "4"]),
        (
            "<table><tr><td>1<td>2<tr><th>3<table><tr><td>4</table>5</table>6",
            "tr",
            ["12", "345", "4"],
        ),
        ("<div>1</span></b>2</div>", "div", ["12"]),
        ("<i/>1<br>2<svg><use/>3</svg>", "i, br, use", ["123", "", ""]),
        ("<p title='a>b' x=\"<p>\">1 < 2</p>", "p", ["1 < 2"]),
        ("<p>1</p><p class='cut>2", "p", ["1"]),
        (
            "<p>&nbsp;a &amp;amp; &am<b></b>p; &#237;\r\nb&nbsp;</p>",
            "p",
            ["a &amp; &amp; í\nb"],
        ),
        (f"<p>&#{'9' * 5000};</p>", "p", ["�"]),
        ("<b><i>1</i><u><i>2</i></u></b><i>3</i>", "b i", ["1", "2"]),
        ("<b><i>1</i><u><i>2</i></u></b><i>3</i>", "b > i", ["1"]),
        (
            "<i id=x>1</i><b data-k='u v'>2</b><u data-k>3</u>",
            "[data-k^=u], #x",
            ["1", "2"],
        ),
        ("<b class=x class=y>1</b>", ".y", []),
        (
            "<p>1<template>a<p>b<template></template><p>c</template>2</template><p>3<TEMPLATE><p>",
            "p",
            ["12", "3"],
        ),
        ("<iframe><p>no</iframe><p>sí", "p", ["sí"]),
        ("<h2>1</h3>2<h2>3<h4>4</h4>", "h2", ["1", "3"]),
        (
            "<div><table><td>1</div>2<div>3</td><td>4</table>5</div>6",
            "div",
            ["12345", "3"],
        ),
        ("<b class='un&#111;&lowbar;dos'>1</b>", ".uno_dos", ["1"]),
    ],
)
def test_element_selection_matches_browser_behavior(html, selector, texts):
    assert read(html, selector) == texts


@pytest.mark.parametrize(
    ("html", "reading", "value"),
    [
        (
            "<a href=' ../c?x=1&amp;y=2&copy=3 '>",
            "link",
            "https://site.example/c?x=1&y=2&copy=3",
        ),
        ("<a href=//other.example/d/>", "link", "https://other.example/d/"),
        ("<a href=''>", "link", URL),
        ("<a href='http://[bad'>", "link", "http://[bad"),
        ("<a>", "link", None),
        ("<a title>", "@title", ""),
        ("<a><b>marca</b> nombre <!-- x --></a>", "last_child_text", "nombre"),
        ("<a>marca<b>nom<i>bre</i></b></a>", "last_child_text", "nombre"),
        ("<a><b>marca</b> </a>", "last_child_text", ""),
        ("<a>marca<b>nombre", "last_child_text", "nombre"),
        ("<a></a>x", "last_child_text", ""),
        ("<a><i>marca</i>otro<!-- x -->nom</b>bre</a>", "last_child_text", "nombre"),
        ("<a>1<style>&amp;</style>&amp;</a>", "text", "1&amp;&"),
        ("<a>1<style>&amp;</style>&amp;</a>", "visible_text", "1&"),
        ("<a>1<i x='#bed'>2</i></a>3", "inner_markup", "1<i x='#bed'>2</i>"),
    ],
)
def test_field_extraction_modes(html, reading, value):
    assert read(html, "a", reading) == [value]


@pytest.mark.parametrize(
    ("html", "body"),
    [
        (
            "<html><head><title>t</title><script>s</script></head><body>a</body></html>b",
            "ab",
        ),
        ("<title>t</title><p>a", "a"),
        ("<title>t</title>a<b>b", "ab"),
        ("solo texto", "solo texto"),
        ("<title>t", ""),
        ("", ""),
    ],
)
def test_body_tag_is_optional(html, body):
    assert read(html, None) == [body]


def test_fields_are_scoped_to_card_but_ancestor_selectors_are_not():
    reader = CardReader(
        ".card", [Field("main b"), Field(".card"), Field("b", every=True)], WHITE_SPACE
    )
    html = "<main><b>0</b><div class=card></div><div class=card><b>1</b><b>2</b></div></main>"
    assert reader.read(html, URL) == [(None, None, []), ("1", None, ["1", "2"])]


@pytest.mark.parametrize("selector", ["a:hover", "a + b", "a,", "> a", "[x"])
def test_unsupported_selector_fails_before_any_task_runs(selector):
    with pytest.raises(ValueError, match="unsupported selector"):
        Layout(selector, {"text": Field(None)})


@pytest.mark.parametrize(
    "piece",
    ["<b>", "</i><b>", "<a ", "<!--", "<script>", "<p x='", "&", "<", "<template>"],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    read(f"<div>{piece * 200_000}", "div")
    assert time.process_time() - start_time < 10


HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<div class=a>",
    "<SPAN class='a b'>",
    "</span>",
    "<p>",
    "</p>",
    "<br>",
    "<ul>",
    "</ul>",
]
HTML_FRAGMENTS += [
    "<li>",
    "</li>",
    "x",
    " y ",
    "&amp;",
    "<!-- <div class=a> -->",
    "<script><p class=a></script>",
]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30).map("".join), max_size=3
    )
)
def test_reused_reader_matches_reference_dom(pages):
    reader = CardReader(".a, li", [Field(None), Field("div span, p")], WHITE_SPACE)
    for html in pages:
        assert reader.read(html, URL) == [
            (e.text(), e.text("div span, p")) for e in dom.parse(html).all(".a, li")
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.sampled_from(["", "/", "//other.example/", "https://other.example/"]),
    st.lists(st.sampled_from(["a", "b.html", "ñ", ".", "..", ".x"]), max_size=4).map(
        "/".join
    ),
    st.sampled_from(["", "/", "?q=/../1", "#f?g", "?q#f"]),
)
def test_link_resolution_matches_urljoin(prefix, path, suffix):
    href = prefix + path + suffix
    assert read(f"<a href='{href}'>", "a", "link") == [urljoin(URL, href)]


@settings(max_examples=300, deadline=None, database=None)
@given(st.text("<>/!-='\" &#;ap1\n", max_size=60))
def test_arbitrary_input_does_not_raise(html):
    modes = [
        "text",
        "visible_text",
        "last_child_text",
        "inner_markup",
        "link",
        "name",
        "@p",
    ]
    CardReader("*", [Field(None, mode) for mode in modes], WHITE_SPACE).read(html, URL)
    assert len(read(html, None)) == 1
