"""A lenient HTML tree builder based on the standard library's parser, producing element and text nodes."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

# Element names from the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside center details dialog div fieldset footer form header main nav section table tbody td tr".split()
)
LIST_TAGS = frozenset("dl ol ul".split())
_OTHER_BLOCK_TAGS = frozenset(
    "address blockquote br caption dd dt figcaption figure hgroup hr li menu p pre summary tfoot th thead".split()
)
BLOCK_TAGS = CONTAINER_TAGS | HEADING_TAGS | LIST_TAGS | _OTHER_BLOCK_TAGS
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_FORMATTING_TAGS = frozenset(
    "b big code em font i s small span strike strong tt u".split()
)
_DOCUMENT_TAGS = frozenset("html head body".split())

# Start tag -> (tags it implicitly closes, scope tags). An element stays open if a scope tag is open inside it.
_IMPLIED_END_TAGS = {
    "a": ("a", "table"),
    "li": ("li", "ul ol menu"),
    "dd": ("dd dt", "dl"),
    "dt": ("dd dt", "dl"),
    "td": ("td th", "table"),
    "th": ("td th", "table"),
    "tr": ("tr", "table"),
}


@dataclass(slots=True, eq=False)
class Node:
    """An element, or a text node if ``tag`` is empty. ``parent`` and ``end`` are indices into the page's node list."""

    tag: str
    parent: int
    end: int
    text: str = ""
    attributes: dict[str, str | None] = field(default_factory=dict)


def parse(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, body first. The subtree of node ``i`` is ``nodes[i:nodes[i].end]``."""
    builder = _TreeBuilder()
    # Treat marked sections as comments, as browsers do, because HTMLParser rejects those it does not recognize.
    builder.feed(html.replace("<![", "<!-["))
    builder.close()
    builder.end_from(0)
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", -1, 1)]
        self._open = [0]
        self._depths: dict[str, list[int]] = defaultdict(list, body=[0])

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        if tag in BLOCK_TAGS and tag != "br" and self._depths["p"]:
            self.end_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, names.split())) for names in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self.end_from(close_depth)
        self.nodes.append(
            Node(tag, self._open[-1], len(self.nodes) + 1, attributes=dict(attrs))
        )
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(len(self.nodes) - 1)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            # Closing a formatting element does not close a paragraph opened inside it, as in <b><p>one</b> two</p>.
            if (
                tag in BLOCK_TAGS
                or depth > self._depth("p")
                or tag not in _FORMATTING_TAGS
            ):
                self.end_from(depth)
        elif tag in ("p", "br"):
            self.handle_starttag("br", [])

    def handle_data(self, data: str) -> None:
        self.nodes.append(Node("", self._open[-1], len(self.nodes) + 1, data))

    def end_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and all its open descendants."""
        while len(self._open) > depth:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._depths[node.tag].pop()

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0
