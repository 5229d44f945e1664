"""Flatten an HTML page into a list of nodes, for jobs that apply their own rules to them in Spark.

Like ``markup``, this module is pickled by value and shipped to executors.
"""

from marketsift.operators.markup import CardReader, decode

# Browsers create an empty element when one of these end tags has no matching start tag.
_STANDALONE_END_TAGS = ("/br", "/p")


class NodeLister(CardReader):
    """Lists a page's nodes and flags the elements that match a selector.

    A node is a tag plus the text that follows it; the first node is the text before any tag. A node that opens an
    element has a name, and the element spans the nodes from that index up to its ``stop`` index.
    """

    def __init__(self, selector: str | None):
        super().__init__(selector, [], "")

    def nodes(self, html: str) -> list[tuple]:
        """Return a tuple per node: index, stop, name, match flag, ``hidden`` and ``style`` attributes, body text."""
        self._load(html, None)
        selected = set(self._select(self._card or []))
        body_index = self._body()
        end_indices = set(self._ends)
        texts = [
            decode(text) if i > body_index else "" for i, text in enumerate(self._texts)
        ]
        nodes = [(0, 0, None, False, None, None, texts[0])]
        for index, (token, (*_, attributes)) in enumerate(
            zip(self._tokens, self._tags)
        ):
            if attributes:
                name = self._read_name(index, index)
                stop = self._ends[index] + 1
                properties = (
                    index in selected,
                    attributes.get("hidden"),
                    attributes.get("style"),
                )
            else:
                tag = token.lower().rstrip("\t\n\f />")
                name = (
                    tag[1:]
                    if tag in _STANDALONE_END_TAGS and index not in end_indices
                    else None
                )
                stop, properties = index + 1, (False, None, None)
            nodes.append((index + 1, stop, name, *properties, texts[index + 1]))
        return nodes
