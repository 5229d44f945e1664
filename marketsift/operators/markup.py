"""Extract elements from an HTML page. This is the only per-row Python code in the page jobs.

Spark's XPath functions require well-formed XML, which stored pages are not. This parser ignores elements inside
comments, scripts and templates, handles omitted and stray end tags like a browser, and ends an unclosed element
with its parent or the page. Misnested formatting and stray table content are not rearranged.

This module is pickled by value for executors, so it must import only the standard library.
"""

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape
from html.entities import html5
from itertools import accumulate
from urllib.parse import urljoin

_ATTRIBUTES = r"""[^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)[^>=]*+)*+"""
_RAW_TEXT_TAGS = "script|style|title|textarea|iframe|noembed|noframes|xmp"
# Splitting a page on this pattern gives four parts per tag: the preceding text, the tag itself, and for
# raw text elements, the tag name and content.
TOKEN = re.compile(
    rf"""<(
        /[a-z0-9]++>                                                 # a plain end tag, the commonest case
      | ((?i:{_RAW_TEXT_TAGS}))(?=[\s/>]){_ATTRIBUTES}>?                 # opens text that holds no elements
      | /?[a-zA-Z]{_ATTRIBUTES}>?                                    # any other tag
      | !--(?:-?>|.*?(?:--!?>|\Z))                                   # a comment
      | [!?/][^>]*+>?                                                # a doctype or the like
    )((?(2)(?:[^<]++|<(?!/(?i:\2)[\s/>]))*+))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
TAG = re.compile(rf"(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>", re.ASCII)
ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_TEMPLATE = re.compile(r"<(/?)template[\s/>]", re.ASCII | re.IGNORECASE)
_ATTRIBUTE_ENTITY = re.compile(r"&(#\w+;?|[a-zA-Z0-9]++(?:;|(?!=)))", re.ASCII)
_OVERLONG_ENTITY = re.compile(r"&#[0-9]{100,};?")
_ORIGIN = re.compile(r"https?://[\w.:-]++(?![^/?#])")
# An absolute or root-relative link that needs no normalisation.
_PLAIN_LINK = re.compile(
    rf"({_ORIGIN.pattern})?(?:/[^/.?#\s][^/?#\s]*+)++(?:[?#]\S*+)?"
)
_SELECTOR_PART = re.compile(
    r"""\s*([,>])\s*|(\s+)|([.#]?)([\w-]+|\*)|\[([\w-]+)(?:([*^$~]?=)(?:"([^"]*)"|'([^']*)'|([^\]]*)))?\]"""
)
_ATTRIBUTE_OPERATORS = {
    "": lambda value, expected: True,
    "=": str.__eq__,
    "*=": str.__contains__,
    "^=": str.startswith,
    "$=": str.endswith,
    "~=": lambda value, expected: expected in value
    and expected in re.split("[\t\n\f\r ]", value),
}

# Element names from the HTML standard's parsing rules.
VOID = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEAD_TAGS = set(
    "base head html link meta noscript script style template title".split()
)
_HEADING_TAGS = "h1 h2 h3 h4 h5 h6".split()
_SECTION_TAGS = """article aside blockquote center dd details dialog dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol pre section summary table ul""".split()
PARAGRAPH_CLOSING_TAGS = {"address", "div", "p", *_SECTION_TAGS}
# Rules for omitted end tags: (start tags, open elements they close, intervening elements that prevent closing).
_IMPLIED_END_TAG_RULES = (
    (["li"], ["li"], _SECTION_TAGS),
    (["dd", "dt"], ["dd", "dt"], _SECTION_TAGS),
    (PARAGRAPH_CLOSING_TAGS, ["p"], ["button", "table"]),
    (["td", "th", "tr", "tbody", "tfoot", "thead"], ["td", "th"], ["table"]),
    (["tr", "tbody", "tfoot", "thead"], ["tr"], ["table"]),
    (["tbody", "tfoot", "thead"], ["tbody", "tfoot", "thead"], ["table"]),
    (["option", "optgroup"], ["option"], ["select"]),
    (["a"], ["a"], ["div", *_SECTION_TAGS]),
    (_HEADING_TAGS, ["h1"], ["a", "div", "span", *_SECTION_TAGS]),
)

_IGNORED, _START, _END, _EMPTY, _SELF_CLOSED = range(5)
# The key that stores a tag's name in its attribute dict.
_TAG_NAME_KEY = ""
_MAX_CACHED_TAGS = 4096

# A parsed CSS selector: a list of alternatives, each a chain of steps. A step holds whether its element must be
# a direct child of the previous one, and the ``(attribute, operator, value)`` conditions it must satisfy.
Selector = list[list[tuple[bool, tuple[tuple[str, str, str], ...]]]]


def _parse_selector(selector: str) -> Selector:
    alternatives = [[(False, [])]]
    text = selector.strip()
    at = 0
    while part := _SELECTOR_PART.match(text, at):
        combinator, space, prefix, identifier, attribute, operator, *values = (
            part.groups("")
        )
        conditions, at = alternatives[-1][-1][1], part.end()
        if combinator == ",":
            alternatives.append([(False, [])])
        elif combinator or space:
            alternatives[-1].append((combinator == ">", []))
        elif attribute:
            conditions.append((attribute.lower(), operator, "".join(values)))
        elif prefix:
            conditions.append(
                ("class", "~=", identifier)
                if prefix == "."
                else ("id", "=", identifier)
            )
        else:
            conditions.append(
                (_TAG_NAME_KEY, "" if identifier == "*" else "=", identifier.lower())
            )
    if at < len(text) or not all(
        conditions for steps in alternatives for _, conditions in steps
    ):
        raise ValueError(f"unsupported selector: {selector!r}")
    return [
        [(must_be_child, tuple(conditions)) for must_be_child, conditions in steps]
        for steps in alternatives
    ]


def decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        return unescape(_OVERLONG_ENTITY.sub("&#xFFFD;", text))


def _decode_attribute(value: str) -> str:
    """Decode HTML entities in an attribute value, leaving query strings such as ``?a=1&copy=2`` intact."""
    return _ATTRIBUTE_ENTITY.sub(
        lambda m: decode(m[0]) if m[1][0] == "#" or m[1] in html5 else m[0], value
    )


def _strip_template_content(parts: list[str]) -> list[str]:
    result, depth = parts[:1], 0
    for at in range(1, len(parts), 4):
        template = _TEMPLATE.match("<" + parts[at])
        if template and not template[1]:
            result += [] if depth else [*parts[at : at + 3], ""]
            depth += 1
        elif not (depth := max(0, depth - bool(template))):
            result += parts[at : at + 4]
    return result


class CardReader:
    """Extracts a fixed set of fields from each card on a page. Reusable across pages.

    An element is identified by the index of its start tag among the page's tags, and its descendants are the
    indices up to its end. Sites repeat the same tags heavily, so parsed tags are cached.
    """

    def __init__(
        self,
        card_selector: str | None,
        fields: Iterable[tuple[str | None, str, bool]],
        whitespace: str,
    ):
        self._white_space = whitespace
        self._card = card_selector and _parse_selector(card_selector)
        self._fields = [
            (
                selector and _parse_selector(selector),
                self._reading(extractor_name),
                match_all,
            )
            for selector, extractor_name, match_all in fields
        ]
        selectors = [selector for selector, _, _ in self._fields]
        alternatives = [
            steps
            for selector in filter(None, [self._card, *selectors])
            for steps in selector
        ]
        # For each selector step, the matching elements on the current page, mapped to their parents.
        self._matches = {
            conditions: {} for steps in alternatives for _, conditions in steps
        }
        required = self._card or (alternatives if all(selectors) else [[]])
        self._clues = [
            [
                value
                for _, conditions in steps
                for key, _, value in conditions
                if key != _TAG_NAME_KEY
            ]
            for steps in required
        ]
        # For each tag name, the stack of currently open elements, outermost first.
        # Headings share one stack, since any heading's end tag closes the open heading.
        self._open = defaultdict(list, dict.fromkeys(_HEADING_TAGS, []))
        self._implied = defaultdict(list)
        for start_tags, closed_tags, barriers in _IMPLIED_END_TAG_RULES:
            for start_tag in start_tags:
                self._implied[start_tag] += [
                    (self._open[c], [self._open[b] for b in barriers])
                    for c in closed_tags
                ]
        self._known = {}

    def read(self, html: str, url: str | None) -> list[tuple]:
        """Return one tuple of field values per card. Without a card selector, the whole page is one card."""
        self._load(
            html if self._has_clue(html) or self._has_clue(decode(html)) else "", url
        )
        if self._card:
            cards = self._select(self._card)
            spans = [(card, self._ends[card]) for card in cards]
        else:
            cards, spans = [self._body()], [(-1, len(self._tags))]
        columns = []
        for selector, extract, match_all in self._fields:
            if not selector:
                columns.append(
                    [extract(card, end) for card, (_, end) in zip(cards, spans)]
                )
                continue
            matches, ends = self._select(selector), self._ends
            matches_by_card = [
                matches[bisect_right(matches, start) : bisect_left(matches, end)]
                for start, end in spans
            ]
            if match_all:
                columns.append(
                    [[extract(at, ends[at]) for at in hits] for hits in matches_by_card]
                )
            else:
                columns.append(
                    [
                        extract(hits[0], ends[hits[0]]) if hits else None
                        for hits in matches_by_card
                    ]
                )
        return list(zip(*columns))

    def _has_clue(self, html: str) -> bool:
        """Return whether the page contains the attribute values a selector requires. If not, parsing can be skipped."""
        return any(all(value in html for value in values) for values in self._clues)

    def _examine(self, token: str) -> tuple:
        """Parse a tag and cache the result.

        Return its kind, open-element stack, implied end tags or scope barrier, matched selector steps and attributes.
        """
        tag = TAG.fullmatch(token)
        name = tag[2].lower() if tag else None
        if not tag or (tag[1] and name in ("body", "html")):
            parsed_tag = (_IGNORED, None, (), (), None)
        elif tag[1]:
            parsed_tag = (_END, self._open[name], self._open["table"], (), None)
        else:
            attributes = {_TAG_NAME_KEY: name}
            for key, double_quoted, single_quoted, unquoted in ATTRIBUTE.findall(
                tag[3]
            ):
                value = double_quoted or single_quoted or unquoted
                attributes.setdefault(
                    key.lower(), _decode_attribute(value) if "&" in value else value
                )
            matched_steps = []
            for conditions, matches in self._matches.items():
                for key, operator, expected in conditions:
                    if key not in attributes or not _ATTRIBUTE_OPERATORS[operator](
                        attributes[key], expected
                    ):
                        break
                else:
                    matched_steps.append(matches)
            kind = (
                _EMPTY
                if name in VOID
                else _SELF_CLOSED if tag[3].endswith("/") else _START
            )
            parsed_tag = (
                kind,
                self._open[name],
                self._implied.get(name, ()),
                matched_steps,
                attributes,
            )
        self._known[token] = parsed_tag
        return parsed_tag

    def _load(self, html: str, url: str | None) -> None:
        """Parse a page, recording where each element ends and which selector steps it matches."""
        if len(self._known) > _MAX_CACHED_TAGS:
            self._known.clear()
        for matches in self._matches.values():
            matches.clear()
        parts = TOKEN.split(
            html.replace("\r\n", "\n").replace("\r", "\n") if "\r" in html else html
        )
        if _TEMPLATE.search(html):
            parts = _strip_template_content(parts)
        self._url, self._texts, self._tokens, self._code = (
            url or "",
            parts[0::4],
            parts[1::4],
            set(),
        )
        get_cached_tag = self._known.get
        parse_tag = self._examine
        self._tags = [
            get_cached_tag(token) or parse_tag(token) for token in self._tokens
        ]
        ends = self._ends = [-1] * len(self._tags)
        # All open elements, outermost first, each represented by its tag's stack in ``_open``.
        open_elements = [[-1]]
        svg_stack = self._open["svg"]

        def close_element(tag_stack: list[int], at: int) -> None:
            while (innermost := open_elements.pop()) is not tag_stack:
                ends[innermost.pop()] = at
            ends[tag_stack.pop()] = at

        for at, (kind, tag_stack, implied, matched_steps, attributes) in enumerate(
            self._tags
        ):
            if kind == _END:
                if open_elements[-1] is tag_stack:
                    ends[open_elements.pop().pop()] = at
                elif tag_stack and not (implied and implied[-1] > tag_stack[-1]):
                    close_element(tag_stack, at)
            elif kind:
                for target_stack, barriers in implied:
                    if target_stack and not any(
                        barrier[-1] > target_stack[-1]
                        for barrier in filter(None, barriers)
                    ):
                        close_element(target_stack, at)
                for matches in matched_steps:
                    matches[at] = open_elements[-1][-1]
                if kind == _START or (
                    kind == _SELF_CLOSED
                    and not svg_stack
                    and tag_stack is not svg_stack
                ):
                    tag_stack.append(at)
                    open_elements.append(tag_stack)
                else:
                    ends[at] = at
                if content := parts[4 * at + 3]:
                    self._texts[at + 1] = content
                    if attributes[_TAG_NAME_KEY] in ("script", "style"):
                        self._code.add(at + 1)
        for tag_stack in reversed(open_elements[1:]):
            ends[tag_stack.pop()] = len(ends)

    def _select(self, selector: Selector) -> list[int]:
        """Return the elements that match a selector, in document order."""
        selected = set()
        for (_, first_conditions), *steps in selector:
            matches = list(self._matches[first_conditions])
            for must_be_child, conditions in steps:
                ancestors, candidates = matches, self._matches[conditions]
                if must_be_child:
                    parents = set(ancestors)
                    matches = [
                        at for at, parent in candidates.items() if parent in parents
                    ]
                else:
                    max_ends = [
                        -1,
                        *accumulate((self._ends[at] for at in ancestors), max),
                    ]
                    matches = [
                        at
                        for at in candidates
                        if max_ends[bisect_left(ancestors, at)] > at
                    ]
            selected.update(matches)
        return sorted(selected)

    def _body(self) -> int:
        """Return the index after which the body begins, even if its start tag is omitted."""
        in_title = False
        for at, (*_, attributes) in enumerate(self._tags):
            if (
                self._texts[at].strip("\t\n\f ")
                and not in_title
                and at not in self._code
            ):
                return at - 1
            if attributes and attributes[_TAG_NAME_KEY] not in _HEAD_TAGS:
                return at
            in_title = bool(attributes) and attributes[_TAG_NAME_KEY] == "title"
        last = len(self._tags)
        return last if in_title or last in self._code else last - 1

    def _reading(self, name: str) -> Callable[[int, int], str | None]:
        """Return the named extractor, a function of an element's start and end indices."""
        if name.startswith("@"):
            return lambda at, end: self._tags[at][-1].get(name[1:])
        if not hasattr(self, f"_read_{name}"):
            raise ValueError(f"unknown reading: {name!r}")
        return getattr(self, f"_read_{name}")

    def _read_exact_text(self, at: int, end: int) -> str:
        text = "".join(self._texts[at + 1 : end + 1])
        if "&" not in text:
            return text
        texts = self._texts
        return "".join(
            [
                texts[n] if n in self._code else decode(texts[n])
                for n in range(at + 1, end + 1)
            ]
        )

    def _read_text(self, at: int, end: int) -> str:
        return self._read_exact_text(at, end).strip(self._white_space)

    def _read_visible_text(self, at: int, end: int) -> str:
        visible = [
            decode(self._texts[n])
            for n in range(at + 1, end + 1)
            if n not in self._code
        ]
        return "".join(visible).strip(self._white_space)

    def _read_last_child_text(self, at: int, end: int) -> str:
        last_span, child = (at, at), at + 1
        while child < end:
            if self._tags[child][-1]:
                last_span = (child, self._ends[child])
            child = max(child + 1, self._ends[child])
        trailing = [n for n in range(last_span[1] + 1, end + 1) if self._texts[n]]
        if not trailing:
            return self._read_text(*last_span)
        # A comment ends a text node, but a stray end tag does not.
        comments = [
            n
            for n in range(last_span[1] + 1, trailing[-1])
            if self._tokens[n][0] != "/"
        ]
        return self._read_text(max([last_span[1], *comments]), trailing[-1])

    def _read_inner_markup(self, at: int, end: int) -> str:
        inner = [f"<{self._tokens[n]}{self._texts[n + 1]}" for n in range(at + 1, end)]
        return self._texts[at + 1] + "".join(inner) if end > at else ""

    def _read_link(self, at: int, end: int) -> str | None:
        href = self._tags[at][-1].get("href")
        if href is None:
            return None
        if (plain_link := _PLAIN_LINK.fullmatch(href)) and (
            origin := _ORIGIN.match(self._url)
        ):
            return href if plain_link[1] else origin[0] + href
        try:
            return urljoin(self._url, href.strip("\t\n\f "))
        except ValueError:
            return href

    def _read_name(self, at: int, end: int) -> str:
        return self._tags[at][-1][_TAG_NAME_KEY]
