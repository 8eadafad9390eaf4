"""Main content extraction from HTML using composite text density (Sun, Song and Liao, 2011).

Articles have a high text-to-tag ratio and few links. The container whose children have the highest density sum is the
core of the article, and the minimum density on its path to the body is the threshold for including other subtrees.

Density alone cannot distinguish a plain-text ad or comment from a paragraph, so semantic markup is also used. Nodes
marked as boilerplate, or outside a declared article, count as link text, get zero density and are left out.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from churnhouse.llm.batches import with_computed_columns
from churnhouse.llm.columns import text_or_empty
from churnhouse.llm.html_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    LIST_TAGS,
    Node,
    parse,
)

# Elements whose content is not rendered as text.
_HIDDEN_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Tags, ARIA roles and class/id keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup
    promo related replies reply share sidebar signup social sponsor sponsored subscribe toolbar topbar""".split()
)
# Skip keyword matching on headings, whose ids usually just repeat the heading text.
_NON_HEADING_BLOCK_TAGS = BLOCK_TAGS - HEADING_TAGS
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.75


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the main content extracted from the full ``html`` of each page.

    Menus, headers, footers, sidebars, notices, ads, forms, scripts, styles, markup and user comments are removed.
    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    The text is empty if the page is null, empty or has no article. Malformed and arbitrarily nested HTML is supported.
    Rows are processed independently, regardless of their other columns, with no shuffle.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [
            [
                main_text(html.decode(errors="replace"))
                for html in html_batch.to_pylist()
            ]
        ]

    return with_computed_columns(
        pages, text_or_empty("html").cast("binary"), "text string", extract_batch
    )


def main_text(html: str) -> str:
    """Extract the main text from a single HTML page."""
    page = _Page(parse(html.removeprefix("\N{BYTE ORDER MARK}")))
    return " ".join(
        " ".join("".join(page.texts(root)) for root in page.content()).split()
    )


def composite_density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, discounted by link density relative to the page. Zero divisors are treated as 1."""
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


class _Page:
    """A parsed page with per-node counts, densities, and hidden (``unseen``) and boilerplate (``furniture``) flags."""

    def __init__(self, nodes: list[Node]) -> None:
        self.nodes = nodes
        self.unseen = self._inherited([_is_hidden(node) for node in nodes])
        in_link = self._inherited(
            [node.tag == "a" and "href" in node.attributes for node in nodes]
        )
        node_chars = [
            0 if is_hidden else len(node.text.strip())
            for node, is_hidden in zip(nodes, self.unseen)
        ]
        node_tags = [
            bool(node.tag) and not is_hidden
            for node, is_hidden in zip(nodes, self.unseen)
        ]
        self.chars = self._totals(node_chars)
        self.titles = self._totals([node.tag == "h1" for node in nodes])

        def sum_masked(mask: list[bool], counts: list[int]) -> list[int]:
            return self._totals(
                [count if flag else 0 for flag, count in zip(mask, counts)]
            )

        in_boilerplate = self._inherited(self._declared_furniture())
        self.articles = self._declared_articles(
            sum_masked(
                [not (a or b) for a, b in zip(in_boilerplate, in_link)], node_chars
            )
        )
        self.furniture = (
            [a or b for a, b in zip(in_boilerplate, self._outside_articles())]
            if self.articles
            else in_boilerplate
        )
        is_noise = [
            is_link or is_boilerplate
            for is_link, is_boilerplate in zip(in_link, self.furniture)
        ]
        noise_chars = sum_masked(is_noise, node_chars)
        noise_ratio = max(noise_chars[0], 1) / max(self.chars[0], 1)
        counts = zip(
            self.chars,
            self._totals(node_tags),
            noise_chars,
            sum_masked(is_noise, node_tags),
        )
        self.density = [
            composite_density(*subtree_counts, noise_ratio) for subtree_counts in counts
        ]
        self.density_sum = [0.0] * len(nodes)
        for node, density in zip(nodes[1:], self.density[1:]):
            self.density_sum[node.parent] += density
        self.link_chars, self.links = sum_masked(in_link, node_chars), self._totals(
            [node.tag == "a" for node in nodes]
        )

    def content(self) -> Iterator[int]:
        """Yield the root index of each content subtree, in document order.

        For each node that meets the threshold along with all its ancestors, select the container with the highest
        density sum in its subtree, or the node itself if it is a block with no containers. If the core has no title,
        also select any ``h1`` whose parent is on the path from the core to the body.
        """
        densest = self._densest_containers()
        core = idx = densest[0]
        path = {core}
        while idx:
            path.add(idx := self.nodes[idx].parent)
        threshold = min(self.density[ancestor] for ancestor in path)
        selected = {core}
        while idx < len(self.nodes):
            node = self.nodes[idx]
            meets_threshold = self.density[idx] >= threshold
            is_title = (
                node.tag == "h1" and node.parent in path and not self.titles[core]
            )
            if meets_threshold and densest[idx] is not None:
                selected.add(densest[idx])
            elif is_title or (meets_threshold and node.tag in BLOCK_TAGS):
                selected.add(idx)
            idx = idx + 1 if meets_threshold else node.end
        prev_end = 0
        for root in sorted(selected):
            if root >= prev_end:
                yield root
                prev_end = self.nodes[root].end

    def texts(self, root: int) -> Iterator[str]:
        """Yield a subtree's visible text with spaces at block boundaries, skipping boilerplate and link lists."""
        idx, block_ends = root, set()
        while idx < self.nodes[root].end:
            node = self.nodes[idx]
            if node.tag in BLOCK_TAGS or idx in block_ends:
                yield " "
            if node.tag in BLOCK_TAGS:
                block_ends.add(node.end)
            if self.unseen[idx] or self.furniture[idx] or self._is_link_list(idx):
                idx = node.end
            else:
                yield node.text
                idx += 1

    def _densest_containers(self) -> list[int | None]:
        """Find each subtree's container with the highest density sum. Ties go to the outermost, then the first.

        A declared article is treated as a single candidate so that its low-density sections are not dropped.
        """
        densest: list[int | None] = [None] * len(self.nodes)

        def update_densest(idx: int, candidate: int) -> None:
            if (
                densest[idx] is None
                or self.density_sum[candidate] >= self.density_sum[densest[idx]]
            ):
                densest[idx] = candidate

        for idx in reversed(range(len(self.nodes))):
            if idx in self.articles:
                densest[idx] = idx
            elif not idx or self.nodes[idx].tag in CONTAINER_TAGS:
                update_densest(idx, idx)
            if idx and densest[idx] is not None:
                update_densest(self.nodes[idx].parent, densest[idx])
        return densest

    def _declared_furniture(self) -> list[bool]:
        """Flag nodes whose markup identifies them as boilerplate.

        Wrappers around ``main``, or around the title and its text, are exempt even with a class like ``with-sidebar``.
        """
        main_counts, paragraph_counts = (
            self._totals([node.tag == tag for node in self.nodes])
            for tag in ("main", "p")
        )

        def is_wrapper(idx: int) -> bool:
            is_large = (
                self.nodes[idx].tag == "article" or 2 * self.chars[idx] > self.chars[0]
            )
            return bool(
                main_counts[idx]
                or (self.titles[idx] and paragraph_counts[idx] and is_large)
            )

        return [
            _has_boilerplate_attributes(node) and not is_wrapper(idx)
            for idx, node in enumerate(self.nodes)
        ]

    def _declared_articles(self, content_chars: list[int]) -> set[int]:
        """Find the ``article`` elements that hold the main content, falling back to ``main`` elements.

        Prefer those with a title. Otherwise use all of them if together they hold at least a third of the content.
        """
        for tag in ("article", "main"):
            candidates = {
                idx
                for idx, node in enumerate(self.nodes)
                if node.tag == tag and content_chars[idx]
            }
            if with_title := {idx for idx in candidates if self.titles[idx]}:
                return with_title
            if (
                candidates
                and 3 * sum(content_chars[idx] for idx in candidates)
                >= content_chars[0]
            ):
                return candidates
        return set()

    def _outside_articles(self) -> list[bool]:
        is_article = [idx in self.articles for idx in range(len(self.nodes))]
        return [
            not (has_article or in_article)
            for has_article, in_article in zip(
                self._totals(is_article), self._inherited(is_article)
            )
        ]

    def _is_link_list(self, idx: int) -> bool:
        return (
            self.links[idx] >= _MENU_MIN_LINKS
            and self.link_chars[idx] >= _MENU_LINK_DENSITY * self.chars[idx]
            and (
                self.nodes[idx].tag in CONTAINER_TAGS
                or self.nodes[idx].tag in LIST_TAGS
            )
        )

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each node's flag to its descendants, in place."""
        for idx in range(1, len(flags)):
            flags[idx] = flags[idx] or flags[self.nodes[idx].parent]
        return flags

    def _totals(self, values: list[int]) -> list[int]:
        """Sum the per-node values over each node's subtree."""
        prefix_sums = [0, *accumulate(values)]
        return [
            prefix_sums[node.end] - start_sum
            for node, start_sum in zip(self.nodes, prefix_sums)
        ]


def _is_hidden(node: Node) -> bool:
    if not node.attributes:
        return node.tag in _HIDDEN_TAGS
    hidden = "hidden" in node.attributes or _HIDDEN_STYLE_PATTERN.search(
        node.attributes.get("style") or ""
    )
    return node.tag in _HIDDEN_TAGS or bool(hidden)


def _has_boilerplate_attributes(node: Node) -> bool:
    if node.tag in _BOILERPLATE_TAGS or not node.attributes:
        return node.tag in _BOILERPLATE_TAGS
    class_and_id = (
        f"{node.attributes.get('class') or ''} {node.attributes.get('id') or ''}"
    )
    has_keyword = (
        node.tag in _NON_HEADING_BLOCK_TAGS
        and not _BOILERPLATE_KEYWORDS.isdisjoint(
            map(str.lower, _NAME_TOKEN_PATTERN.findall(class_and_id))
        )
    )
    return has_keyword or node.attributes.get("role") in _BOILERPLATE_ROLES
