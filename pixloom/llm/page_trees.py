"""Parse a web page into text blocks and the full tree of their containing elements, with no depth limit."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

from pixloom.llm.page_names import ElementDescriptor, naming

HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
# Tag categories: prose content, page layout, and elements that contribute no visible page text.
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dt figcaption figure legend li p pre summary".split()
)
_LAYOUT_TAGS = set(
    "article aside center details dialog div dl fieldset footer form header main menu nav ol".split()
)
_LAYOUT_TAGS |= set("section table td th tr ul".split())
_IGNORED_TAGS = set(
    "audio button canvas datalist iframe noscript object script select style svg template".split()
)
_IGNORED_TAGS |= set("noembed noframes textarea title video".split())
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# For elements with optional end tags, map each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{32,};?")
_MIN_MENU_LINKS = 3


@dataclass(eq=False, slots=True, repr=False)
class Node:
    """An HTML element that spans the non-empty block range ``[start, end)``."""

    tag: str
    name: ElementDescriptor
    parent: Node | None
    start: int
    after_advert: bool = False
    end: int = 0
    previous: Node | None = None
    children: list[Node] = field(default_factory=list)


class Block(NamedTuple):
    """Text between two block boundaries. ``linked`` counts its link characters, and ``menu`` flags a link-only row."""

    text: str
    linked: int
    menu: bool
    node: Node


class Page(NamedTuple):
    """A parsed page. ``nodes`` is in document order, so the root is first and parents precede their children."""

    title: str
    blocks: list[Block]
    nodes: list[Node]


def parse_page(html: str) -> Page:
    """Parse the visible content of a page. Accepts any string, including malformed HTML."""
    parser = _PageParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("�", html.removeprefix("﻿")))
    parser.close()
    return parser.finish()


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self._node = Node("body", naming("body"), None, 0)
        self._nodes = [self._node]
        self._blocks = []
        self._title = ""
        self._unseen: list[str] = []
        self._n_open = Counter()
        self._texts = []
        self._linked = []
        self._in_link = False
        self._n_links = 0
        self._last_advert = -1

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _VOID_TAGS:
            self.handle_data(" " if tag in ("br", "hr") else "")
            return
        attributes = {name: value or "" for name, value in attrs}
        descriptor = naming(
            tag,
            attributes.get("class", ""),
            attributes.get("id", ""),
            attributes.get("role", ""),
        )
        is_block = tag in _LAYOUT_TAGS or tag in PROSE_TAGS
        if is_block:
            while (self._unseen[-1] if self._unseen else self._node.tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._close_innermost()
        if (
            self._unseen
            or tag in _IGNORED_TAGS
            or (attributes and tag not in ("html", "body") and _is_hidden(attributes))
        ):
            if is_block:
                self._end_block()
            self._unseen.append(tag)
            self._n_open[tag] += 1
            self._last_advert = (
                len(self._blocks) if descriptor.advert else self._last_advert
            )
            return
        if is_block or (descriptor.advert and tag in ("a", "ins", "span")):
            self._end_block()
            self._node = Node(
                tag,
                descriptor,
                self._node,
                len(self._blocks),
                self._last_advert == len(self._blocks),
            )
            self._nodes.append(self._node)
            self._n_open[tag] += 1
        if tag == "a":
            self._in_link = "href" in attributes
            self._n_links += self._in_link

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if self._n_open[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_block()

    def handle_data(self, data: str) -> None:
        if not self._unseen:
            self._texts.append(data)
            if self._in_link:
                self._linked.append(data)
        elif self._unseen == ["title"]:
            self._title = self._title or " ".join(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i, report)

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is unused here and takes a significant share of parse time."""
        return j

    def finish(self) -> Page:
        while self._unseen or self._node.parent:
            self._close_innermost()
        self._end_block()
        self._node.end = len(self._blocks)
        return Page(self._title, self._blocks, self._nodes)

    def _end_block(self) -> None:
        if self._texts and not self._unseen:
            if text := " ".join("".join(self._texts).split()):
                link_text = " ".join(" ".join(self._linked).split())
                is_menu = self._n_links >= _MIN_MENU_LINKS and _count_alphanumeric(
                    text
                ) == _count_alphanumeric(link_text)
                self._blocks.append(
                    Block(
                        text,
                        len(text) if is_menu else min(len(link_text), len(text)),
                        is_menu,
                        self._node,
                    )
                )
            self._texts, self._linked, self._n_links = [], [], 0

    def _close_innermost(self) -> str:
        if self._unseen:
            tag = self._unseen.pop()
        else:
            self._end_block()
            node, self._node = self._node, self._node.parent
            tag, node.end, siblings = node.tag, len(self._blocks), self._node.children
            if node.end == node.start:
                self._nodes.pop()
            else:
                node.previous = siblings[-1] if siblings else None
                siblings.append(node)
            self._last_advert = node.end if node.name.advert else self._last_advert
        self._n_open[tag] -= 1
        return tag


def _count_alphanumeric(text: str) -> int:
    return sum(map(str.isalnum, text))


def _is_hidden(attributes: dict[str, str]) -> bool:
    hidden_by_style = "style" in attributes and _HIDDEN_STYLE_PATTERN.search(
        attributes["style"]
    )
    return bool(
        hidden_by_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )
