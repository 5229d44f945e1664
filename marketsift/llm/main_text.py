"""Main-text extraction from web pages by maximum subsequence segmentation (Pasternack and Roth, WWW 2009).

A page is tokenized into words, which have positive scores, and tags, which have negative scores. The contiguous
span with the highest sum is the article. A token's weight is the log ratio of its kind's frequency inside
articles to its frequency outside them, estimated from labelled pages: those whose publisher or annotator
has wrapped the content in ``<article>`` or ``<main>``. Each labelled page is also counted as if it had no
such marker, which provides the weights for unmarked pages.

A marked article may span several sibling ``<article>`` elements and start at a title that precedes them in
``<main>``. The rest of that ``<main>`` is scored like an unmarked page, so the span can extend into its prose.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import lru_cache
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, length, pmod, xxhash64

from marketsift.functions.text import WHITE_SPACE
from marketsift.llm.frames import restore, isolate_input_columns, spread, text_or_empty
from marketsift.llm.tasks import Batches, distribute_library
from marketsift.operators.markup import (
    ATTRIBUTE,
    PARAGRAPH_CLOSING_TAGS,
    TAG,
    TOKEN,
    VOID,
    decode,
)

# Tag names grouped by structural role. Any other element is a container.
_TAG_KINDS = {
    "inline": """a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q rp rt ruby s samp small
        span strike strong sub sup time tt u var wbr""",
    "paragraph": "blockquote br figcaption figure h1 h2 h3 h4 h5 h6 p pre",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td tfoot th thead tr",
}
_KIND_BY_TAG = {
    name: kind for kind, names in _TAG_KINDS.items() for name in names.split()
}
_CONTAINER_KINDS = ("container", "article", "main")
_LINK_BLOCK_KINDS = {
    "word": "link word",
    "outlying word": "link word",
    "inline": "link",
}

# Boilerplate ("furniture") surrounds or interrupts an article. It is detected by tag name, ARIA role, or a
# keyword in the element's class or id.
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer form menu nav noscript object select svg video".split()
)
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads advert advertisement adverts breadcrumb breadcrumbs footer masthead nav navbar newsletter pager
    pagination popup promo sidebar sponsored subscribe toolbar topbar pubblicita publicidad publicidade publicite
    werbung""".split()
)
_COMMENT_WORDS = set(
    "comments replies comentarios commentaires commenti kommentare respuestas".split()
)
# These can also be article topics, as in "market-share", so they are conclusive only alone or with layout words.
_AMBIGUOUS_WORDS = set(
    """banner comment consent cookie cookies menu modal navigation notice related reply share sharing social sponsor
    widget comentario commentaire commento kommentar respuesta""".split()
)
_LAYOUT_WORDS = set(
    """area article articles author bar block body bottom box btn button buttons container content entry form header
    icons inner item left link links list main media meta page panel post posts primary reader right section site
    stories text thread top user wrap wrapper""".split()
)
# Classes to ignore because they describe a state, a topic, or the article's own header.
_NEUTRAL_CLASS = re.compile(
    r"""(?<!\S)(?:(?:has|with|no|tag|category)-\S*
    | comments?-(?:open|closed|enabled|disabled)
    | (?:article|entry|post)[-_]+header)""",
    re.VERBOSE,
)
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# A short author name, optionally followed by "says" or a colon, without sentence-ending punctuation.
_BYLINE = re.compile(r"\s*+(?:\S++\s++){0,4}\S++(?<![.!?])\s*+")

SAMPLE_PAGES = 5_000

# Keyed by token zone and kind (see ``tokenize_page``).
Weights = Mapping[tuple[str, str], float]

_LEAST, _MOST = 0.001, 6.0
_WORD_KINDS = ("word", "outlying word", "link word")
_UNMARKED_WEIGHTS = {
    "word": 1.0,
    "outlying word": 0.2,
    "link word": _LEAST,
    "inline": -_LEAST,
    "paragraph": -0.2,
    "list": -0.5,
    "table": -0.5,
    "link": -2.0,
    "container": -3.0,
    "furniture": -3.0,
}
# Default weights, used when the labelled pages have too few tokens of a kind.
PRIOR_WEIGHTS = {
    **{("unmarked", kind): weight for kind, weight in _UNMARKED_WEIGHTS.items()},
    **{
        ("main", kind): max(weight, -_LEAST)
        for kind, weight in _UNMARKED_WEIGHTS.items()
    },
    **{
        ("beside", kind): _LEAST if kind in _WORD_KINDS else -_MOST
        for kind in _UNMARKED_WEIGHTS
    },
}
_MIN_TOKENS = 20

_MAIN_MARKER_PATTERN = r"(?i)<(article|main)[\s>]|role\s*=\s*.?(article|main)"
# Any whitespace run except a single plain space, which needs no replacement.
_SPACES = re.compile(f"[{WHITE_SPACE}](?:[{WHITE_SPACE}]+|(?<! ))")


# --- Page tokenization


class Token(NamedTuple):
    """A tag or a run of ``count`` words, with the text it contributes to the output.

    ``zone`` is "main" inside the article the page marks as its content, "unmarked" in the rest of the
    enclosing ``<main>`` and on pages without a marker, and "beside" elsewhere. A boilerplate element is
    represented by its start tag, which has the kind "furniture"; its other tokens are ``hidden``.
    """

    zone: str
    kind: str
    count: int
    text: str
    hidden: bool


class _Tag(NamedTuple):
    name: str
    kind: str
    opens: bool = False
    closes: bool = False
    furniture: bool = False
    header: bool = False
    doubtful: bool = False
    may_wrap: bool = False


@lru_cache(maxsize=4096)
def _read_tag(markup: str) -> _Tag | None:
    if not (tag := TAG.fullmatch(markup)):
        return None
    name = tag[2].lower()
    kind = _KIND_BY_TAG.get(name, "container")
    if tag[1]:
        return _Tag(name, kind, closes=True)
    attributes = {
        key.lower(): "".join(values) for key, *values in ATTRIBUTE.findall(tag[3])
    }
    # Ignore heading ids, which are usually generated from the heading text.
    names = (
        attributes.get("class", "")
        + " "
        + ("" if re.fullmatch("h[1-6]", name) else attributes.get("id", ""))
    )
    word_sets = [
        set(map(str.lower, _NAME_WORD.findall(part)))
        for part in _NEUTRAL_CLASS.sub("", names).split()
    ]
    words = set().union(*word_sets)
    role = attributes.get("role", "").lower()
    is_boilerplate = (
        name in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS | _COMMENT_WORDS)
        or any(
            word_set & _AMBIGUOUS_WORDS and word_set - _AMBIGUOUS_WORDS <= _LAYOUT_WORDS
            for word_set in word_sets
        )
        or name == "template"
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
    opens = name not in VOID and not (name == "svg" and tag[3].endswith("/"))
    if name in ("html", "body"):
        return _Tag(name, kind, opens)
    kind = (
        "article"
        if "article" in (name, role)
        else "main" if "main" in (name, role) else kind
    )
    is_ambiguous = (
        not is_boilerplate
        and not words.isdisjoint(_AMBIGUOUS_WORDS)
        and kind not in ("inline", "table")
    )
    may_wrap = (
        name == "form" or is_ambiguous or (name != "aside" and "sidebar" in words)
    )
    return _Tag(
        name,
        kind,
        opens,
        False,
        is_boilerplate,
        name == "header" or "header" in words,
        is_ambiguous,
        may_wrap,
    )


def _find_element_ends(tags: list[_Tag | None]) -> dict[int, int]:
    """Map each start tag's position to that of its end tag, or of the tag that implicitly closes it."""
    ends, stack, open_counts = {}, [], Counter()

    def close_element(name: str, pos: int) -> None:
        while True:
            ends[start := stack.pop()] = pos
            open_counts[tags[start].name] -= 1
            if tags[start].name == name:
                return

    for pos, tag in enumerate(tags):
        if tag and tag.closes and open_counts[tag.name]:
            close_element(tag.name, pos)
        elif tag and tag.opens:
            if open_counts["p"] and tag.name in PARAGRAPH_CLOSING_TAGS:
                close_element("p", pos)
            if (
                tag.name in ("a", "li", "td")
                and stack
                and tags[stack[-1]].name == tag.name
            ):
                close_element(tag.name, pos)
            stack.append(pos)
            open_counts[tag.name] += 1
    return dict(sorted({**ends, **dict.fromkeys(stack, len(tags))}.items()))


class _Page:
    """A parsed page with its content and boilerplate regions. ``texts[i]`` is the text following ``tags[i]``."""

    def __init__(self, html: str):
        pieces = TOKEN.split(html)
        self.tags = [None, *map(_read_tag, pieces[1::4])]
        self.texts = pieces[0::4]
        self.ends = _find_element_ends(self.tags)
        self._sizes = [0, *accumulate(len(text.strip()) for text in self.texts)]
        self._titles = [pos for pos in self.ends if self.tags[pos].name == "h1"]
        self._links, self._paragraphs = (
            [pos for pos in self.ends if self.tags[pos].name == name] for name in "ap"
        )
        articles, mains = (
            [pos for pos in self.ends if self.tags[pos].kind == kind]
            for kind in ("article", "main")
        )
        self._essential = sorted(
            mains + [pos for pos in articles if self._holds(pos, self._titles)]
        )
        self._wrapped = []
        self.furniture = self._outermost(self._is_furniture)
        full_articles = [pos for pos in articles if not self._is_teaser(pos)]
        if all(self._is_within_furniture(pos + 1) for pos in full_articles + mains):
            self._wrapped = sorted(full_articles + self._titles)
            self.furniture = self._outermost(self._is_furniture)
        content = self._marked_content(articles) or self._marked_content(mains)
        self.marked = next(
            (range(i, self.ends[i]) for i in mains if i < content.start < self.ends[i]),
            content,
        )
        # Content without its own title uses the closest preceding one, including any header that contains it.
        preamble = range(self.marked.start, content.start)
        has_title = any(pos in content for pos in self._titles)
        titled_span = content if has_title else range(preamble.start, content.stop)
        replies = {
            pos
            for pos in articles
            if content and pos >= content.stop and self._is_reply(pos, content.start)
        }
        self.furniture = self._outermost(
            lambda i: self._is_furniture(i, content)
            or i in replies
            or (self.tags[i].header and i not in titled_span)
        )
        self.hidden = {
            pos for start in self.furniture for pos in range(start, self.ends[start])
        }
        titles = [
            pos
            for pos in self._titles
            if pos in preamble and pos in titled_span and pos not in self.hidden
        ]
        self.main = range(max(titles, default=content.start), content.stop)
        self.core = self._core().union(range(titled_span.start, content.start))

    def _holds(self, pos: int, positions: list[int]) -> bool:
        return bisect_left(positions, pos) < bisect_left(positions, self.ends[pos])

    def _size(self, start: int, end: int) -> int:
        return self._sizes[end] - self._sizes[start]

    def _is_furniture(self, pos: int, content: range = range(0)) -> bool:
        """Check for boilerplate. Inside ``content``, an ambiguous element qualifies only with links and no ``<p>``."""
        if not self.tags[pos].doubtful:
            return self.tags[pos].furniture
        return pos not in content or (
            self._holds(pos, self._links) and not self._holds(pos, self._paragraphs)
        )

    def _is_within_furniture(self, pos: int) -> bool:
        num_before = bisect_left(self.furniture, pos)
        return bool(num_before) and pos <= self.ends[self.furniture[num_before - 1]]

    def _wraps_content(self, pos: int) -> bool:
        """Check whether an element wraps the main content and so must not be treated as boilerplate.

        Wrappers such as a page-wide form or a "left-sidebar-layout" container are detected by containing a title
        or an article when the page has no article elsewhere.
        """
        return self._holds(pos, self._essential) or (
            self.tags[pos].may_wrap and self._holds(pos, self._wrapped)
        )

    def _outermost(self, is_boilerplate) -> list[int]:
        outermost = []
        for pos in filter(is_boilerplate, self.ends):
            if (
                not outermost or pos >= self.ends[outermost[-1]]
            ) and not self._wraps_content(pos):
                outermost.append(pos)
        return outermost

    def _siblings(self, pos: int) -> list[int]:
        """Return the positions of all elements that share this element's parent, including its own."""
        parent = max(
            (start for start, end in self.ends.items() if start < pos < end), default=0
        )
        parent_span = range(parent + 1, self.ends.get(parent, len(self.tags)))
        children = []
        for start in self.ends:
            if start in parent_span and (
                not children or start >= self.ends[children[-1]]
            ):
                children.append(start)
        return children

    def _first_text(self, pos: int) -> int:
        return min(bisect_right(self._sizes, self._sizes[pos]), self.ends[pos]) - 1

    def _starts_with_link(self, pos: int) -> bool:
        num_before = bisect_right(self._links, first_text := self._first_text(pos))
        return bool(num_before) and self.ends[self._links[num_before - 1]] > first_text

    def _is_teaser(self, pos: int) -> bool:
        """Check for a teaser for another page: it starts with a link and has no title and at most one paragraph."""
        num_paragraphs = bisect_left(self._paragraphs, self.ends[pos]) - bisect_left(
            self._paragraphs, pos
        )
        return (
            num_paragraphs < 2
            and self._starts_with_link(pos)
            and not self._holds(pos, self._essential)
        )

    def _is_reply(self, pos: int, content_start: int) -> bool:
        """Check for a reader comment: it follows the content and starts with a byline, not a heading or sentence."""
        first_text = self._first_text(pos)
        has_heading = any(
            tag and re.fullmatch("h[1-6]", tag.name)
            for tag in self.tags[pos : first_text + 1]
        )
        following = range(first_text + 1, self.ends[pos])
        stop = next(
            (
                end
                for end in following
                if self.tags[end] and self.tags[end].kind != "inline"
            ),
            following.stop,
        )
        is_byline = _BYLINE.fullmatch(
            "".join(self.texts[first_text:stop])
        ) and self._size(stop, following.stop)
        return pos > content_start and not has_heading and bool(is_byline)

    def _marked_content(self, markers: list[int]) -> range:
        """Return the span covering the marked element with the most non-boilerplate text and its marked siblings.

        Teasers and reader comments are excluded. The amount of text surrounding the article has no effect.
        """
        boilerplate_cumsum = [
            0,
            *accumulate(self._size(pos, self.ends[pos]) for pos in self.furniture),
        ]

        def content_size(start: int, end: int) -> int:
            first = bisect_right(self.furniture, start)
            stop = bisect_left(self.furniture, end)
            if first and start < self.ends[self.furniture[first - 1]]:
                return -1
            return self._size(start, end) - (
                boilerplate_cumsum[stop] - boilerplate_cumsum[first]
            )

        sizes = {
            i: size
            for i in markers
            if (size := content_size(i, self.ends[i])) >= 0 and not self._is_teaser(i)
        }
        if not sizes:
            return range(0)
        best = max(sizes, key=sizes.get)
        parts = [
            best,
            *(
                part
                for part in self._siblings(best)
                if sizes.get(part) and not self._is_reply(part, best)
            ),
        ]
        return range(min(parts), self.ends[max(parts)])

    def _core(self) -> set[int]:
        """Return positions in the container with the most direct text or directly in the first title's container."""
        by_container, stack = defaultdict(list), [0]
        for pos, tag in enumerate(self.tags):
            while self.ends.get(stack[-1], pos + 1) <= pos:
                stack.pop()
            if pos in self.ends and tag.kind in _CONTAINER_KINDS:
                stack.append(pos)
            if pos not in self.hidden:
                by_container[stack[-1]].append(pos)
        largest = max(
            by_container,
            key=lambda start: sum(
                self._size(pos, pos + 1) for pos in by_container[start]
            ),
        )
        title = next((pos for pos in self._titles if pos not in self.hidden), None)
        title_container = next(
            (positions for positions in by_container.values() if title in positions), ()
        )
        return {
            *range(largest, self.ends.get(largest, len(self.tags))),
            *title_container,
        }


def tokenize_page(html: str) -> list[Token]:
    """Split a page into word and tag tokens, in order. Scripts, styles, HTML comments and ``<title>`` yield no words.

    In a block that is mostly link text and is not a paragraph or heading, words get the kind "link word" and
    inline tags get the kind "link". Other words outside both the largest text container and the title's
    container, such as those in reader comments and teasers, get the kind "outlying word".
    """
    page, tokens = _Page(html), []
    boilerplate = set(page.furniture)
    block_start = block_words = link_words = link_end = 0
    is_prose = False

    def end_block() -> None:
        if not is_prose and 2 * link_words > block_words:
            for i, token in enumerate(tokens[block_start:], block_start):
                tokens[i] = token._replace(
                    kind=_LINK_BLOCK_KINDS.get(token.kind, token.kind)
                )

    for pos, (tag, text) in enumerate(zip(page.tags, page.texts)):
        zone = (
            "main"
            if pos in page.main
            else "beside" if page.main and pos not in page.marked else "unmarked"
        )
        if tag:
            if tag.kind != "inline":
                end_block()
                block_start, block_words, link_words = len(tokens), 0, 0
                is_prose = (
                    is_prose
                    if tag.name == "br"
                    else tag.opens and tag.kind == "paragraph"
                )
            elif tag.name == "a" and tag.opens:
                link_end = page.ends[pos]
            kind = (
                "furniture"
                if pos in boilerplate
                else "container" if tag.kind in _CONTAINER_KINDS else tag.kind
            )
            hidden = pos not in boilerplate and pos - tag.closes in page.hidden
            tokens.append(
                Token(zone, kind, 1, "" if tag.kind == "inline" else " ", hidden)
            )
        if text:
            text = decode(text) if "&" in text else text
            count = len(text.split())
            tokens.append(
                Token(
                    zone,
                    "word" if pos in page.core else "outlying word",
                    count,
                    text,
                    pos in page.hidden,
                )
            )
            block_words += count
            link_words += count * (pos < link_end)
    end_block()
    return tokens


# --- Weight estimation, span selection and the Spark job


def _tokenize_pages(column: pa.Array) -> Iterable[list[Token]]:
    return (
        tokenize_page(html.as_py().decode("utf-8-sig", "replace")) for html in column
    )


def _is_marked_prose(token: Token) -> bool:
    return (
        token.zone == "main"
        and token.kind in ("word", "outlying word")
        and token.count > 0
        and not token.hidden
    )


def _count_tokens(batches: Batches) -> Batches:
    counts = Counter()
    for tokens in (
        tokens for batch in batches for tokens in _tokenize_pages(batch["html"])
    ):
        prose_indices = [i for i, token in enumerate(tokens) if _is_marked_prose(token)]
        for i, token in enumerate(tokens if prose_indices else ()):
            inside = prose_indices[0] <= i <= prose_indices[-1] and not token.hidden
            counts["unmarked", token.kind, inside] += token.count
            # When a marker delimits the article, containers nested inside it do not signal the article's end.
            is_marked_content = token.zone == "main" and not token.kind.startswith(
                "link"
            )
            if not token.hidden and token.zone != "unmarked":
                counts[
                    token.zone, token.kind, inside or is_marked_content
                ] += token.count
    if counts:
        columns = zip(*((*key, count) for key, count in counts.items()))
        yield pa.record_batch(
            [pa.array(column) for column in columns],
            names=["zone", "kind", "inside", "tokens"],
        )


def learn_weights(pages: DataFrame, sample_pages: int = SAMPLE_PAGES) -> Weights:
    """Estimate token weights from a hash-based sample of about ``sample_pages`` labelled pages in ``html``.

    The sample is deduplicated. Unmarked and null pages are ignored, and if there are no labelled pages
    the result equals ``PRIOR_WEIGHTS``.
    """
    labelled = pages.select("html").filter(col("html").rlike(_MAIN_MARKER_PATTERN))
    modulus = max(1, math.ceil(labelled.count() / sample_pages))
    sample = (
        labelled.filter(pmod(xxhash64("html"), modulus) == 0)
        .distinct()
        .select(col("html").cast("binary"))
    )
    distribute_library(pages.sparkSession)
    counts_df = sample.mapInArrow(
        _count_tokens, "zone string, kind string, inside boolean, tokens long"
    )
    counts = Counter(
        {
            tuple(row[:3]): row[3]
            for row in counts_df.groupBy("zone", "kind", "inside").sum().collect()
        }
    )
    totals = {
        inside: sum(counts["unmarked", kind, inside] for kind in _UNMARKED_WEIGHTS)
        for inside in (True, False)
    }

    def estimate_weight(zone: str, kind: str) -> float:
        inside_count = counts[zone, kind, True]
        outside_count = counts[zone, kind, False]
        if min(inside_count + outside_count, *totals.values()) < _MIN_TOKENS:
            return PRIOR_WEIGHTS[zone, kind]
        smoothing = 1 / sum(totals.values())
        log_ratio = math.log(
            (inside_count / totals[True] + smoothing)
            / (outside_count / totals[False] + smoothing)
        )
        sign = 1 if kind in _WORD_KINDS else -1
        return sign * min(max(sign * log_ratio, _LEAST), _MOST)

    return {key: estimate_weight(*key) for key in PRIOR_WEIGHTS}


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice using Kadane's algorithm, or an empty slice if no score is positive."""
    best = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best, best_sum = slice(start, i + 1), running_sum
    return best


def _score_token(token: Token, weights: Weights) -> float:
    """Score a token. A run of words in the "beside" zone counts once, so its length cannot outweigh the article."""
    count = min(token.count, 1) if token.zone == "beside" else token.count
    return 0 if token.hidden else weights[token.zone, token.kind] * count


def _extract_text_batch(column: pa.Array, weights: Weights) -> pa.Array:
    texts = []
    for tokens in _tokenize_pages(column):
        # Keep tags inside boilerplate, since they still separate the words on either side of it.
        retained = [
            token
            for token in tokens
            if not token.hidden or token.kind not in _WORD_KINDS
        ]
        scores = (_score_token(token, weights) for token in retained)
        texts.append(
            _SPACES.sub(
                " ",
                "".join(token.text for token in retained[find_max_subarray(scores)]),
            ).strip(" ")
        )
    return pa.array(texts, pa.string())


def extract_main_text(pages: DataFrame, weights: Weights = PRIOR_WEIGHTS) -> DataFrame:
    """Add a ``text`` column containing the highest-scoring span of ``html``, with boilerplate removed.

    Character references are decoded, Unicode whitespace is collapsed, and blocks are joined with a single
    space. Null, empty and boilerplate-only pages produce an empty string; long and malformed pages are parsed
    in full. Ties go to the first span. Duplicate rows and all other columns are preserved, an existing ``text``
    column is replaced, and empty input produces empty output.
    """
    distribute_library(pages.sparkSession)

    @arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return _extract_text_batch(column, weights)

    return restore(
        isolate_input_columns(pages, html=text_or_empty("html").cast("binary")),
        pages,
        text=extract("html"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learnt from the labelled subset."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = extract_main_text(spread(pages, "page_id"), learn_weights(pages))
    return texts.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
