"""A minimal DOM built on the standard library's HTML parser, independent of the parser under test."""

import re
from html.parser import HTMLParser

VOID = {"br", "hr", "img", "input", "link", "meta"}
CLOSES_PARAGRAPH = {
    "article",
    "aside",
    "div",
    "footer",
    "h1",
    "h2",
    "h3",
    "li",
    "ol",
    "p",
    "section",
    "table",
    "ul",
}
BREAKS_LINE = CLOSES_PARAGRAPH | set(
    "blockquote br dd dl dt form h4 h5 h6 header hr main nav pre tr".split()
)


class Element:
    def __init__(self, tag, attributes=(), parent=None):
        self.tag = tag
        self.parent = parent
        self.children = []
        self.attributes = {name: value or "" for name, value in reversed(attributes)}

    def get(self, name):
        return self.attributes.get(name)

    def descendants(self):
        for child in self.children:
            if isinstance(child, Element):
                yield child
                yield from child.descendants()

    def ancestors(self):
        return [self.parent, *self.parent.ancestors()] if self.parent else []

    def content(self, skip_tags=()):
        if self.tag in skip_tags:
            return ""
        return "".join(
            child if isinstance(child, str) else child.content(skip_tags)
            for child in self.children
        )

    def _is(self, compound_selector):
        tag = re.match(r"\w*", compound_selector)[0]
        classes = re.findall(r"\.([\w-]+)", compound_selector)
        for name, operator, expected in re.findall(
            r"\[([\w-]+)(\*?=)?([^\]]*)\]", compound_selector
        ):
            value = self.get(name)
            if (
                value is None
                or expected not in value
                or (operator == "=" and value != expected)
            ):
                return False
        return tag in ("", self.tag) and set(classes) <= set(
            (self.get("class") or "").split()
        )

    def matches(self, selector):
        for alternative in selector.split(", "):
            ancestor_selector, _, subject = alternative.rpartition(" ")
            if self._is(subject) and (
                not ancestor_selector
                or any(node.matches(ancestor_selector) for node in self.ancestors())
            ):
                return True
        return False

    def all(self, selector):
        return [element for element in self.descendants() if element.matches(selector)]

    def first(self, selector):
        return next(
            (element for element in self.descendants() if element.matches(selector)),
            None,
        )

    def text(self, selector=None):
        element = self.first(selector) if selector else self
        return element and element.content().strip()

    def attribute(self, selector, name):
        element = self.first(selector)
        return element and element.get(name)


def _visible_text(element, hidden_selector):
    declarations = re.sub(
        r"\s|!important", "", (element.get("style") or "").lower()
    ).split(";")
    is_hidden = element.get("hidden") is not None or {
        "display:none",
        "visibility:hidden",
    } & set(declarations)
    if is_hidden or element.matches(
        f"title, script, style, template, noscript, {hidden_selector}"
    ):
        return ""
    parts = (
        (
            node.replace("\n", " ")
            if isinstance(node, str)
            else _visible_text(node, hidden_selector)
        )
        for node in element.children
    )
    separator = "\n" if element.tag in BREAKS_LINE else ""
    return (
        separator + "".join(parts) + (" " if element.tag in ("td", "th") else separator)
    )


def render_lines(html, hidden_selector):
    """Traverse the DOM and return the page's visible text as newline-separated lines."""
    lines = (
        " ".join(line.split())
        for line in _visible_text(parse(html), hidden_selector).split("\n")
    )
    return None if html is None else "\n".join(filter(None, lines))


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Element("#document")

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self.handle_endtag("p")
        if tag == "li":
            open_list_tags = [
                e.tag
                for e in (self.current, *self.current.ancestors())
                if e.tag in ("li", "ol", "ul")
            ]
            if open_list_tags[:1] == ["li"]:
                self.handle_endtag("li")
        element = Element(tag, attrs, self.current)
        self.current.children.append(element)
        if tag not in VOID:
            self.current = element

    def handle_endtag(self, tag):
        for element in (self.current, *self.current.ancestors()):
            if element.tag == tag and tag not in ("body", "html"):
                self.current = element.parent
                return

    def handle_data(self, data):
        self.current.children.append(data)


def parse(html):
    builder = _TreeBuilder()
    builder.feed(re.sub(r"<[^>]*\Z", "", html or ""))
    builder.close()
    return builder.root
