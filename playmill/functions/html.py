"""Split HTML pages into sections by heading."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

_LINK_TYPE = pa.struct({"href": pa.string(), "text": pa.string()})
_SECTIONS_TYPE = pa.list_(
    pa.struct(
        {
            "heading": pa.string(),
            "blocks": pa.list_(pa.string()),
            "links": pa.list_(_LINK_TYPE),
        }
    )
)

# Void elements have no closing tag; script and style content is not visible text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CODE_TAGS = frozenset({"script", "style"})


@dataclass(slots=True)
class _Node:
    """An element or text node. Its descendants follow it in the node list, up to index ``end`` (exclusive)."""

    tag: str | None
    parent: int
    end: int | None = None
    text: str = ""
    href: str | None = None


class _FlatDom(HTMLParser):
    """A DOM stored as a flat node list in document order. Tolerates deeply nested and unbalanced tags."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.nodes = [_Node("#document", -1)]
        self._open = [0]
        self._open_tags: Counter[str] = Counter()
        self._in_text = False
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        href = (
            {name: value or "" for name, value in attrs}.get("href")
            if tag == "a"
            else None
        )
        self.nodes.append(_Node(tag, self._open[-1], href=href))
        self._open.append(len(self.nodes) - 1)
        self._open_tags[tag] += 1
        self._in_text = False
        if tag in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        self._in_text = False
        closing = self._open_tags[tag] > 0
        while closing:
            node = self.nodes[self._open.pop()]
            node.end = len(self.nodes)
            self._open_tags[node.tag] -= 1
            closing = node.tag != tag

    def handle_data(self, data: str) -> None:
        if self._in_text:
            self.nodes[-1].text += data
        elif self.nodes[self._open[-1]].tag not in _CODE_TAGS:
            self.nodes.append(_Node(None, self._open[-1], len(self.nodes) + 1, data))
            self._in_text = True

    def handle_comment(self, data: str) -> None:
        self._in_text = False

    handle_decl = handle_pi = handle_comment

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...>`` as browsers do; the base implementation raises on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def text(self, index: int) -> str:
        """Trim and concatenate the text nodes inside an element."""
        return "".join(
            node.text.strip() for node in self.nodes[index : self.nodes[index].end]
        )

    def section(self, heading_index: int) -> dict[str, Any]:
        """Return a heading's text, plus the text and links of its sibling elements up to the next heading."""
        blocks, links = [], []
        n_nodes = len(self.nodes)
        index = self.nodes[heading_index].end or n_nodes
        while (
            index < n_nodes
            and self.nodes[index].parent == self.nodes[heading_index].parent
        ):
            tag, end = self.nodes[index].tag, self.nodes[index].end or n_nodes
            if tag in ("h2", "h3"):
                break
            if tag:
                blocks.append(self.text(index))
                anchor_indices = (
                    i for i in range(index + 1, end) if self.nodes[i].href is not None
                )
                links.extend(
                    {"href": self.nodes[i].href, "text": self.text(i)}
                    for i in anchor_indices
                )
            index = end
        return {"heading": self.text(heading_index), "blocks": blocks, "links": links}


def _parse_sections(pages: pa.Array) -> pa.Array:
    doms = (_FlatDom(html or "") for html in pages.to_pylist())
    sections = [
        [dom.section(index) for index, node in enumerate(dom.nodes) if node.tag == "h3"]
        for dom in doms
    ]
    return pa.array(sections, _SECTIONS_TYPE)


def extract_page_sections(html: Column | str) -> Column:
    """Extract the heading text, block texts and links of each ``h3`` section in a page."""
    return arrow_udf(_parse_sections, from_arrow_type(_SECTIONS_TYPE))(html)
