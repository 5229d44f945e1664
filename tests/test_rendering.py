"""Test rendered text against a reference DOM traversal and the expected browser output for synthetic pages."""

import random

import pytest

from marketsift.operators.rendering import with_rendered_text
from marketsift.sites.aggregator import AMENITY_KEYWORDS
from tests.support import dom

RENDERED_TEXT_CASES = {
    None: None,
    "": "",
    "<html><head><title>t</title><style>p {}</style></head><body> \n </body>": "",
    "<title>t</title>Pis<b>cina</b> &amp;&nbsp;\u2028gym<br>next&#10;line": "Piscina & gym\nnext line",
    "<p>a<p>b<ul><li>c<li>d</ul>e": "a\nb\nc\nd\ne",
    "<table><tr><th>a<td>b<td hidden>x<td>c<tr><td>d</table>": "a b c\nd",
    "a<div hidden>x<p>y</p></div>b<br hidden>c<hr style='display:none'>d<hr>e": "abcd\ne",
    "a<i style='color:red; DISPLAY :\tNone !important'>x</i><i style='visibility:hidden;'>y</i>b": "ab",
    "<i style='backface-visibility:hidden;display:nonesuch' data-hidden>a</i>": "a",
    "a<nav>x<aside>y</aside>z</nav>b<script>s</script><template><p>t</template><noscript>n</noscript><!-- c -->": "ab",
    "<p hidden>x<p>a<div hidden>y</div>b": "a\nb",
    "<div><span hidden>x</div>a<span hidden>never closed<p>y": "a",
    "a</p>b</br>c</div>d<p hidden>x</p>e": "a\nb\ncde",
    "<body hidden>x": "",
    "<div hidden>" * 20_000
    + "x"
    + "</div>" * 20_000
    + "<b hidden>x</b>a" * 20_000: "a" * 20_000,
}


def render_pages(spark, pages):
    pages_df = spark.createDataFrame(list(enumerate(pages)), "number int, html string")
    return [
        row.rendered_text
        for row in sorted(with_rendered_text(pages_df, "nav, aside").collect())
    ]


def test_rendered_text_matches_browser_output(spark):
    assert render_pages(spark, RENDERED_TEXT_CASES) == list(
        RENDERED_TEXT_CASES.values()
    )


def test_random_html_matches_reference_renderer(spark):
    rng = random.Random(4)

    def generate_html(depth):
        if not depth or rng.random() < 0.2:
            return rng.choice(["a", "b ", "\nc", "<br>", "<hr hidden>", "<img>", ""])
        tag = rng.choice(["div", "span", "span", "section", "td", "nav"])
        attrs = rng.choice([""] * 8 + [" hidden", " style='display: none'"])
        return f"<{tag}{attrs}>{''.join(generate_html(0 if tag == 'td' else depth - 1) for _ in range(3))}</{tag}>"

    pages = [generate_html(4) + generate_html(2) for _ in range(300)]
    assert render_pages(spark, pages) == [
        dom.render_lines(page, "nav, aside") for page in pages
    ]


def test_hidden_selector_is_configurable_and_rendering_does_not_shuffle(spark):
    pages_df = spark.createDataFrame(
        [("<nav>a</nav><div class='x closed'><p>b</div>",)], "html string"
    )
    rendered_dfs = [
        with_rendered_text(pages_df, hidden_selector)
        for hidden_selector in (None, ".closed > p")
    ]
    assert [df.first().rendered_text for df in rendered_dfs] == ["a\nb", "a"]
    assert (
        "Exchange"
        not in rendered_dfs[0]._jdf.queryExecution().executedPlan().toString()
    )
    with pytest.raises(ValueError, match="selector"):
        with_rendered_text(pages_df, "a:hover")
