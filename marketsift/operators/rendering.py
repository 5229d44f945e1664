"""Browser-style text extraction from HTML: drop hidden elements, break lines around blocks and collapse whitespace.

The Python UDF only parses each page into an array of nodes. Visibility, its inheritance and line breaks are computed
with array expressions, so there is no shuffle and a page of n nodes takes O(n log n) time at any nesting depth.
"""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_join,
    array_prepend,
    arrow_udf,
    btrim,
    col,
    concat,
    flatten,
    lit,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from marketsift.functions import ColumnOrName, as_column, let
from marketsift.operators import elements, markup

# Pickle these modules by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(markup)
cloudpickle.register_pickle_by_value(elements)

NODES_SCHEMA = """array<struct<
    place: int, stop: int, name: string, selected: boolean, hidden: string, style: string, text: string
>>"""

# Tags by default browser display type (none, block or table cell), unless a stylesheet overrides it.
NON_RENDERED_TAGS = "noscript script style template".split()
BLOCK_TAGS = """article aside blockquote dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section
    table tr ul""".split()
CELL_TAGS = "td th".split()

_HIDDEN_STYLE_PATTERN = r"(?iU)(\A|;)\s*+(display\s*+:\s*+none|visibility\s*+:\s*+hidden)\s*+(!\s*+important\s*+)?(;|\z)"


def parse_page_nodes(html: ColumnOrName, selector: str | None = None) -> Column:
    """Parse HTML with ``elements.NodeLister`` into a ``NODES_SCHEMA`` array in document order; null for null input."""
    # Validate the selector on the driver rather than failing in the first task.
    elements.NodeLister(selector)
    arrow_type = to_arrow_type(DataType.fromDDL(NODES_SCHEMA))

    @arrow_udf(NODES_SCHEMA)
    def list_nodes(pages: pa.Array) -> pa.Array:
        parser = elements.NodeLister(selector)
        contents = (page.as_py() for page in pages)
        node_lists = (
            None if data is None else parser.nodes(data.decode("utf-8-sig", "replace"))
            for data in contents
        )
        return pa.concat_arrays([pa.array([nodes], arrow_type) for nodes in node_lists])

    return list_nodes(as_column(html).cast("binary"))


def _is_hidden(node: Column) -> Column:
    has_hidden_style = node["style"].rlike(_HIDDEN_STYLE_PATTERN)
    return (
        node["name"].isin(NON_RENDERED_TAGS)
        | node["selected"]
        | node["hidden"].isNotNull()
        | has_hidden_style
    ).eqNullSafe(True)


def filter_visible_nodes(nodes: Column) -> Column:
    """Return the nodes that are not inside any hidden element.

    With the start and stop indices of hidden elements sorted independently, the visible ranges are exactly the gaps
    between stop n and start n + 1. This avoids testing every node against every hidden element.
    """

    def slice_nodes(start: Column, stop: Column) -> Column:
        return when(
            start < stop,
            transform(sequence(start, stop - 1), lambda index: nodes[index]),
        )

    def exclude_hidden_ranges(hidden: Column) -> Column:
        starts = array_prepend(sort_array(hidden["stop"]), 0)
        return flatten(
            array_compact(
                zip_with(
                    starts, array_append(hidden["place"], size(nodes)), slice_nodes
                )
            )
        )

    return let(F.filter(nodes, _is_hidden), exclude_hidden_ranges)


def _render_text(shown: Column) -> Column:
    """Concatenate node text with a newline per line break. Closing separators sort before text at the same index."""

    def render_opening(node: Column) -> Column:
        # An empty hidden element has an empty range, so its node survives: keep its trailing text but skip its break.
        separator = when(
            node["name"].isin("br", *BLOCK_TAGS) & ~_is_hidden(node), "\n"
        ).otherwise("")
        text = concat(separator, replace(node["text"], lit("\n"), lit(" ")))
        return struct((2 * node["place"] + 1).alias("at"), text.alias("piece"))

    def render_closing(node: Column) -> Column:
        separator = when(node["name"].isin(CELL_TAGS), " ").otherwise("\n")
        return struct((2 * node["stop"]).alias("at"), separator.alias("piece"))

    containers = F.filter(
        shown,
        lambda node: (node["stop"] > node["place"])
        & node["name"].isin(*BLOCK_TAGS, *CELL_TAGS),
    )
    fragments = concat(
        transform(shown, render_opening), transform(containers, render_closing)
    )
    return array_join(sort_array(fragments)["piece"], "")


def with_rendered_text(
    pages: DataFrame,
    hidden_selector: str | None = None,
    output_col: str = "rendered_text",
) -> DataFrame:
    """Replace ``html`` with the visible text of its body as trimmed, non-empty lines. Null HTML yields null.

    An element and its descendants are hidden if it is in ``NON_RENDERED_TAGS``, has the ``hidden`` attribute, is styled
    inline as ``display: none`` or ``visibility: hidden``, or matches ``hidden_selector``, which emulates the site's
    stylesheets. Lines break at ``br`` and around ``BLOCK_TAGS``, and ``CELL_TAGS`` are followed by a space.
    """
    collapsed_text = regexp_replace(
        let(filter_visible_nodes(col(output_col)), _render_text),
        r"(?U)[\s&&[^\n]]++",
        " ",
    )
    text = btrim(regexp_replace(collapsed_text, r" ?\n[ \n]*+", "\n"), lit(" \n"))
    return (
        pages.withColumn(output_col, parse_page_nodes("html", hidden_selector))
        .drop("html")
        .withColumn(output_col, text)
    )
