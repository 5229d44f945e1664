"""Extract cards from a table of stored HTML pages.

A card is the block of markup that a site repeats for each advert or product. A ``Layout`` specifies how
to locate the cards and which raw strings to extract from each. Only extraction runs in Python; fallbacks,
defaults, validation and cleaning are column expressions on the result.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    get,
    inline_outer,
    lit,
    nullifzero,
    posexplode_outer,
    reverse,
    size,
    struct,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from marketsift.functions.text import WHITE_SPACE, Lexicon, first_label
from marketsift.operators import markup
from marketsift.session import PAGE_BATCH_BYTES, use_page_batches

# Pickle by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(markup)


class Field(NamedTuple):
    """A raw value to extract from a card: null if no element matches, or an array of all matches if ``every`` is set.

    ``selector`` is a CSS selector supporting tags, classes, ids, attribute selectors, descendant and child
    combinators and selector lists. None selects the card itself, or the body when the card is a whole page.
    ``reading`` is the extraction mode, one of:

    - ``text``: descendant text, with entities decoded and surrounding whitespace stripped
    - ``exact_text``: like ``text``, but not stripped
    - ``visible_text``: text excluding scripts and styles
    - ``last_child_text``: the text of the last child node
    - ``inner_markup``: the raw inner HTML
    - ``link``: the ``href`` resolved against the page's URL
    - ``name``: the tag name, useful for checking that the element exists
    - ``@attribute``: that attribute's value
    """

    selector: str | None
    reading: str = "text"
    every: bool = False


@dataclass(frozen=True)
class Layout:
    """A site's card selector and the fields to extract. Without a selector, each page is treated as one card."""

    card: str | None
    fields: Mapping[str, Field]

    def __post_init__(self):
        # Fail fast on an invalid selector, on the driver rather than in the first task.
        markup.CardReader(self.card, self.fields.values(), WHITE_SPACE)

    def only(self, *names: str) -> "Layout":
        """Return a layout with only the given fields.

        Spark cannot prune fields extracted in Python, so each job selects the ones it needs.
        """
        return Layout(self.card, {name: self.fields[name] for name in names})


def _parse(
    pages: DataFrame, keep: Sequence[str], choice: Column, layouts: Mapping[str, Layout]
) -> DataFrame:
    """Parse each page's HTML into a ``cards`` array, using the layout selected by ``choice``."""
    fields = {
        name: field
        for layout in layouts.values()
        for name, field in layout.fields.items()
    }
    str_type = StringType()
    array_type = ArrayType(StringType())
    cards_type = ArrayType(
        StructType(
            [
                StructField(n, array_type if f.every else str_type)
                for n, f in fields.items()
            ]
        )
    )
    # Task closures must capture only plain values, or executors would have to import this module.
    arrow_type = to_arrow_type(cards_type)
    whitespace = WHITE_SPACE
    layout_specs = {
        key: (
            layout.card,
            list(layout.fields),
            [tuple(field) for field in layout.fields.values()],
        )
        for key, layout in layouts.items()
    }

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split large Arrow batches by HTML size, because cards use far more memory as Python objects."""
        for batch in batches:
            start = chunk_bytes = 0
            for stop, page_bytes in enumerate(
                pc.binary_length(batch.columns[-1]).fill_null(0).to_pylist(), 1
            ):
                if (
                    chunk_bytes := chunk_bytes + page_bytes
                ) >= PAGE_BATCH_BYTES or stop == len(batch):
                    yield batch[start:stop]
                    start, chunk_bytes = stop, 0

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {
            key: (
                field_names,
                markup.CardReader(card_selector, field_specs, whitespace),
            )
            for key, (card_selector, field_names, field_specs) in layout_specs.items()
        }
        for batch in split_batches(batches):
            *passthrough_columns, layout_keys, urls, documents = batch.columns
            cards = []
            for key, url, document in zip(
                layout_keys.to_pylist(), urls.to_pylist(), documents
            ):
                field_names, reader = readers[key]
                html = document.as_py()
                page_cards = (
                    []
                    if html is None
                    else reader.read(html.decode("utf-8-sig", "replace"), url)
                )
                cards.append([dict(zip(field_names, values)) for values in page_cards])
            yield pa.record_batch(
                [*passthrough_columns, pa.array(cards, arrow_type)],
                names=[*keep, "cards"],
            )

    has_link_field = any(
        field.reading == "link"
        for layout in layouts.values()
        for field in layout.fields.values()
    )
    base_url = col("url") if has_link_field else lit("")
    input_df = pages.select(
        *keep,
        choice.alias("_layout"),
        base_url.alias("_base"),
        col("html").cast("binary"),
    )
    schema = StructType(
        [*input_df.schema.fields[: len(keep)], StructField("cards", cards_type)]
    )
    use_page_batches(pages.sparkSession)
    return input_df.mapInArrow(parse_batches, schema)


def extract_cards_by_page(
    pages: DataFrame, layout: Layout, keep: Sequence[str]
) -> DataFrame:
    """Return one row per page with the ``keep`` columns and a ``cards`` array, which is empty for null HTML."""
    return _parse(pages, keep, lit(""), {"": layout})


def extract_cards_by_site(
    pages: DataFrame, layouts: Mapping[str, Layout], keep: Sequence[str]
) -> DataFrame:
    """Like ``extract_cards_by_page``, for several sites in one scan. Fields missing from a site's layout are null."""
    site = col("site")
    return _parse(pages.where(site.isin(*layouts)), keep, site, layouts)


def explode_cards(pages: DataFrame) -> DataFrame:
    """Explode ``cards`` into one row per ``card`` struct, with a 1-based ``card_pos``."""
    # With an inner explode, Spark would evaluate a derived array two more times just to check that it is non-empty.
    cards_df = pages.select(
        "*", posexplode_outer("cards").alias("card_pos", "card")
    ).drop("cards")
    return cards_df.where(col("card_pos").isNotNull()).withColumn(
        "card_pos", col("card_pos") + 1
    )


def extract_cards(
    pages: DataFrame, layout: Layout, keep: Sequence[str] = ("page_id",)
) -> DataFrame:
    """Return one row per card with the page's ``keep`` columns, ``card_pos`` and the fields in a ``card`` struct."""
    return explode_cards(extract_cards_by_page(pages, layout, keep))


def extract_page_fields(
    pages: DataFrame, keep: Sequence[str], **fields: Field
) -> DataFrame:
    """Return one row per page with the ``keep`` columns and one column per field. Null HTML yields null fields."""
    parsed_df = extract_cards_by_page(pages, Layout(None, fields), keep)
    return parsed_df.select(*keep, inline_outer("cards"))


def first_cards(
    pages: DataFrame,
    is_valid: Callable[[Column], Column],
    count: int,
    search_limit: int,
) -> DataFrame:
    """Select the first ``count`` valid cards among each page's first ``search_limit``, numbered by ``pick_no``."""
    candidates = transform(
        F.slice("cards", 1, search_limit),
        lambda card, i: struct((i + 1).alias("card_pos"), card.alias("card")),
    )
    valid_cards = F.slice(
        F.filter(candidates, lambda candidate: is_valid(candidate["card"])), 1, count
    )
    selected_df = explode_cards(
        pages.withColumn("cards", valid_cards)
    ).withColumnRenamed("card_pos", "pick_no")
    return (
        selected_df.withColumnRenamed("card", "_placed")
        .select("*", "_placed.*")
        .drop("_placed")
    )


def last_cards(pages: DataFrame, count: int) -> DataFrame:
    """Select the last ``count`` cards of each page, with ``pick_no`` counting from the end."""
    cards_df = explode_cards(pages.withColumn("_on_page", size("cards")))
    ranked_df = cards_df.withColumn(
        "pick_no", col("_on_page") - col("card_pos") + 1
    ).drop("_on_page")
    return ranked_df.where(col("pick_no") <= count)


def items_by_marker(
    texts: Column, markups: Column, markers: Lexicon
) -> dict[str, Column]:
    """Map each label to the text of the last item whose markup matches its marker and no earlier label's marker."""
    labels = transform(markups, lambda item: first_label(item, markers))

    def get_last_item(label: str) -> Column:
        return try_element_at(
            reverse(texts),
            nullifzero(array_position(reverse(labels), label)).cast("int"),
        )

    return {label: get_last_item(label) for label in markers}


def items_by_position(texts: Column, names: Sequence[str]) -> dict[str, Column]:
    """Map ``names`` to items by position, regardless of content. Missing items are null."""
    return {name: get(texts, position) for position, name in enumerate(names)}
