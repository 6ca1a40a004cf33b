"""Extract the main content of an aligned page using its slot profiles.

The core is the slot with the most variable body text on a typical page. Together with the headline, it determines the
article container. Every other node inside or next to the container is then scored by its position, its slot's profile
across pages (constant text, link-heavy, repeated records), and its markup hints.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

from pixloom.llm.page_names import COMMENTS_HEADING_PATTERN, FURNITURE, STORY
from pixloom.llm.page_slots import MAJORITY_THRESHOLD, AlignedPage, is_in_text_flow
from pixloom.llm.page_trees import HEADING_TAGS, PROSE_TAGS, Node

# Score terms added to a node's markup hint. The node is content if the total is positive.
_AMID_STORY = 4
_IN_MARKED_FRAME = 3
_IN_FRAME = 2
_BESIDE_FRAME = -1
_CONTINUES, _SECTION = 3, 2
_CONSTANT = -7
_LINKS = -7
_TEMPLATE = -3
_RECORDS = -3
_SCRAP = -2
_SET_OFF = -1
# Headline scoring: the title match bonus, the bonus per heading tag, and the minimum score required.
_TITLE = 4
_RANKS = {"h1": 3, "h2": 1}
_HEADLINE = 3

# Text shorter than this many characters is treated as a label or a name rather than prose.
_LINE_CHARS = 50
# The first prose after the headline is the core unless a later slot outscores it by this factor.
_INITIAL_BONUS = 5
# Minimum amount of body text for a node marked as boilerplate to qualify as the core.
_FLOW_OVERRIDE_THRESHOLD = 200
_CELL_TAGS = {"tr", "td", "th", "caption", "dt"}


def extract_article_text(aligned: AlignedPage) -> str:
    """Return the article's text blocks in page order, joined by single spaces."""
    return " ".join(
        aligned.page.blocks[i].text for i in _ArticleExtractor(aligned).blocks()
    )


class _ArticleExtractor:
    def __init__(self, aligned: AlignedPage):
        self._aligned = aligned
        self._page = aligned.page
        self._blocks = aligned.page.blocks
        self._headline = self._find_headline()
        self._without_records = set()
        self._cores = self._find_cores()
        if self._headline is None and self._cores:
            self._headline = self._heading_above(aligned.flows[self._cores[0]][0])

    def blocks(self) -> list[int]:
        headlines = [] if self._headline is None else [self._headline]
        if not self._cores:
            return headlines
        body = sorted(i for core in self._cores for i in self._aligned.flows[core])
        end = self._comments_from(body[0])
        self._frame, self._spine = self._frame_of(
            [*self._cores, *(self._blocks[i].node for i in headlines)]
        )
        self._span = range(
            min(*headlines, body[0]) if headlines else body[0],
            max(i for i in body if i < end) + 1,
        )

        outer = self._frame
        while outer.parent and (outer.parent.start, outer.parent.end) == (
            outer.start,
            outer.end,
        ):
            outer = outer.parent
        content = set(self._spine)
        for node in self._page.nodes[1:]:
            if node not in content and (
                node.parent in content
                or (node.parent is outer.parent and node is not outer)
            ):
                if sum(self._evidence(node, outer)) > 0:
                    content.add(node)

        selected = []
        for i in reversed(range(max(end, self._span.stop))):
            if self._blocks[i].node in content and self._is_content(
                i, selected[-1:] == [i + 1]
            ):
                selected.append(i)
        return selected[::-1]

    def _find_headline(self) -> int | None:
        penalties = {None: 0}
        n_chars = self._page.chars(self._page.nodes[0])
        title = self._page.title
        for node in self._page.nodes:
            # A node containing most of the page's text is not boilerplate, regardless of its markup hint.
            penalties[node] = min(
                penalties[node.parent],
                node.name.hint if 2 * self._page.chars(node) < n_chars else 0,
            )

        def score_headline(block_idx: int) -> float:
            block = self._blocks[block_idx]
            novelty = self._aligned.novel[block_idx]
            matches_title = 2 * len(block.text) >= len(title) and block.text in title
            uniqueness = (
                self._aligned.profiles[block.node].n_pages > 1 if novelty == 1 else -2
            )
            score = (
                _TITLE * matches_title
                + _RANKS.get(block.node.tag, 0)
                + uniqueness
                - self._is_linked(block_idx)
            )
            return score + penalties[block.node] if novelty else 0

        best = max(range(len(self._blocks)), key=score_headline, default=None)
        return best if best is not None and score_headline(best) >= _HEADLINE else None

    def _find_cores(self) -> list[Node]:
        """Return this page's nodes in the slot with the most body text, stopping at a constant heading between them."""
        aligned = self._aligned
        headline = -1 if self._headline is None else self._headline
        penalties, bonuses = {None: 0}, {None: 0}
        for node in self._page.nodes:
            penalties[node] = min(
                penalties[node.parent],
                0 if node.start <= headline < node.end else node.name.hint,
            )
            bonuses[node] = max(bonuses[node.parent], STORY * _has_article_markup(node))

        @functools.cache
        def score_core(node: Node) -> float:
            profile = aligned.profiles[node]
            has_heading = (
                headline < 0 and self._heading_above(aligned.flows[node][0]) is not None
            )
            return profile.typical_flow * 2.0 ** (
                penalties[node] + bonuses[node] + has_heading - profile.repeats
            )

        eligible = [
            node
            for node in aligned.flows
            if penalties[node] > FURNITURE
            or aligned.profiles[node].typical_flow >= _FLOW_OVERRIDE_THRESHOLD
        ]
        eligible.sort(key=lambda node: aligned.flows[node][-1] < headline)
        prose_starts = (
            aligned.flows[node][0]
            for node in eligible
            if score_core(node) >= _FLOW_OVERRIDE_THRESHOLD
        )
        end, best = (
            self._comments_from(max(next(prose_starts, len(self._blocks)), headline)),
            None,
        )
        eligible = [node for node in eligible if aligned.flows[node][0] < end]
        for node in eligible:
            min_ratio = (
                _INITIAL_BONUS
                if best and headline >= 0 and score_core(best) >= _LINE_CHARS
                else 1
            )
            best = (
                node
                if not best or score_core(node) > min_ratio * score_core(best)
                else best
            )

        cores = [
            node
            for node in eligible
            if aligned.profiles[node] is aligned.profiles[best]
        ]
        for count, (prev, node) in enumerate(itertools.pairwise(cores), 1):
            if node.start < prev.start or any(
                map(self._is_constant_heading, range(prev.end, node.start))
            ):
                return cores[:count]
        return cores

    def _heading_above(self, start: int) -> int | None:
        """Return the index of a page-specific heading at most a line or two above block ``start``, if any."""
        gap_chars = 0
        for i in reversed(range(start)):
            if self._blocks[i].node.tag in HEADING_TAGS and self._aligned.novel[i] == 1:
                return i if self._blocks[i].node.parent.end > start else None
            gap_chars += len(self._blocks[i].text)
            if gap_chars > 2 * _LINE_CHARS:
                break
        return None

    def _comments_from(self, start: int) -> int:
        """Return the index of the first comments heading after ``start``, or the block count if there is none.

        A non-constant comments heading followed by more sections at the same slot path is part of the article.
        """
        later_heading_paths = set()
        end = len(self._blocks)
        for i in reversed(range(start + 1, end)):
            node = self._blocks[i].node
            if node.tag in HEADING_TAGS:
                if COMMENTS_HEADING_PATTERN.fullmatch(self._blocks[i].text):
                    end = (
                        end
                        if self._page.paths[node] in later_heading_paths
                        and not self._aligned.constant[i]
                        else i
                    )
                elif self._aligned.novel[i] == 1 and not self._is_linked(i):
                    later_heading_paths.add(self._page.paths[node])
        return end

    def _frame_of(self, anchors: list[Node]) -> tuple[Node, set[Node]]:
        """Return the article container and the nodes on the paths from it down to ``anchors``.

        The container is the nearest enclosing ``article``, or else the lowest common ancestor that is not a ``header``.
        """
        start = min(node.start for node in anchors)
        end = max(node.end for node in anchors)
        ancestors = [
            node
            for node in _iter_self_and_ancestors(anchors[0])
            if node.start <= start and end <= node.end
        ]
        containers = [n for n in ancestors if n.tag == "article"] or [
            n for n in ancestors if n.tag != "header"
        ]
        on_path = {containers[0]}
        for anchor in anchors:
            on_path.update(
                list(
                    itertools.takewhile(
                        lambda n: n not in on_path, _iter_self_and_ancestors(anchor)
                    )
                )
            )
        return containers[0], on_path

    def _evidence(self, node: Node, outer: Node) -> Iterator[int]:
        """Yield the content score terms for a child of a content node or a sibling of the article container."""
        profile = self._aligned.profiles[node]
        is_sibling = node.parent is outer.parent
        in_body = node.start in self._span or (
            is_in_text_flow(node)
            and node.parent in self._aligned.flows
            and not is_sibling
        )
        yield (
            _AMID_STORY
            if in_body
            else _BESIDE_FRAME if is_sibling else self._place(node)
        )
        yield 0 if node.tag in HEADING_TAGS else node.name.hint
        if node.tag in PROSE_TAGS or node.tag in _CELL_TAGS:
            yield _LINKS * (not node.children and self._blocks[node.start].menu)
        else:
            is_teaser = self._blocks[
                node.start
            ].node.tag in HEADING_TAGS and self._is_linked(node.start)
            yield _LINKS * (
                profile.is_linked
                or (is_teaser and not in_body and node.tag != "section")
            )
            yield (
                _TEMPLATE * profile.is_template
                if self._aligned.varies(node)
                else _CONSTANT
            )
            yield FURNITURE * (
                node.tag == self._frame.tag == "article" and not is_sibling
            )

        same_label = node.name.label == outer.name.label
        if (
            self._is_section(node)
            and (same_label or not is_sibling)
            and (node.name.hint > FURNITURE or node.tag == "section")
        ):
            yield _SECTION
        elif (
            is_sibling
            and same_label
            and (node.tag == "article" or self._is_interrupted(node))
        ):
            is_new_article = (
                self._blocks[node.start].node.tag == "h1" or node.start < outer.start
            )
            yield _CONTINUES * (not is_new_article and not self._is_signed(node))
            yield _RECORDS * (
                node.tag != "article" and self._holds_records(node, is_sibling)
            )
        elif not in_body or node.start >= self._span.stop:
            yield _RECORDS * self._holds_records(node, is_sibling) * (1 + in_body)
            if (
                node.parent in self._spine
                and not is_in_text_flow(node)
                and node.tag != "table"
            ):
                yield _SCRAP * (
                    self._is_scrap(node) and not self._is_scrap(self._cores[0])
                )
                yield _SET_OFF * (
                    (node not in self._aligned.flows)
                    + self._aligned.constant[node.start - 1]
                )

    def _place(self, node: Node) -> int:
        """Return the position score of a node inside the container but before the headline or after the core."""
        if node.parent not in self._spine or self._frame.tag == "article":
            return _IN_MARKED_FRAME
        if not self._frame.parent or (
            node.start < self._span.start and self._headline is not None
        ):
            return 0
        return _IN_MARKED_FRAME if _has_article_markup(self._frame) else _IN_FRAME

    def _holds_records(self, node: Node, is_sibling: bool) -> bool:
        """Return whether a node consists mostly of repeated records, such as comments, or of a record with a byline.

        If the core is only a lead paragraph, records without a byline count as individually wrapped article paragraphs.
        """
        after_lead = (
            not is_sibling
            and len(self._cores) == len(self._aligned.flows[self._cores[0]]) == 1
        )
        half_chars = self._aligned.profiles[node].chars / 2
        visited = []
        while node and node not in self._without_records and not self._is_section(node):
            visited.append(node)
            is_repeated = (
                node.tag in ("div", "section", "article")
                and self._aligned.profiles[node].repeats
            )
            if self._is_signed(node) or (is_repeated and not after_lead):
                return True
            if node in self._aligned.flows:
                break
            node = next(
                (
                    child
                    for child in node.children
                    if self._aligned.profiles[child].chars > half_chars
                ),
                None,
            )
        self._without_records.update(visited)
        return False

    def _is_section(self, node: Node) -> bool:
        """Return whether a node consists of a variable subheading followed by body text."""
        first = node.children[0] if node.children else node
        has_heading = (
            first.tag in ("h2", "h3")
            and self._aligned.novel[node.start]
            and not self._is_linked(node.start)
        )
        return bool(has_heading) and node in self._aligned.flows

    def _is_signed(self, node: Node) -> bool:
        """Return whether a node starts with a byline (a short label such as a name or date) followed by paragraphs."""
        first = self._blocks[node.start]
        has_byline = len(first.text) < _LINE_CHARS and first.node.tag not in (
            PROSE_TAGS | _CELL_TAGS
        ) - {"li", "address"}
        has_paragraphs = any(
            element.tag == "p"
            for child in node.children
            for element in (child, *child.children[:1])
        )
        return (
            has_byline
            and has_paragraphs
            and not any(child.tag == "li" for child in node.children)
        )

    def _is_interrupted(self, node: Node) -> bool:
        """Return whether only an advert, possibly a bare link, separates a node from the previous one."""
        separator = node.previous
        return node.after_advert or bool(
            separator
            and separator.end == separator.start + 1
            and self._is_linked(separator.start)
        )

    def _is_scrap(self, node: Node) -> bool:
        blocks = self._blocks[node.start : min(node.end, node.start + 3)]
        return all(
            block.node.tag not in PROSE_TAGS and len(block.text) < 3 * _LINE_CHARS
            for block in blocks
        )

    def _is_content(self, block_idx: int, precedes_content: bool) -> bool:
        """Return whether a block is content. Template text qualifies only as a heading or table label for content."""
        node = self._blocks[block_idx].node
        is_constant = self._aligned.constant[block_idx]
        if (
            node.tag in HEADING_TAGS
            and block_idx != self._headline
            and (is_constant or block_idx >= self._span.stop)
        ):
            return precedes_content and block_idx > self._span.start
        if self._blocks[block_idx].menu and node in self._spine:
            return False
        return not is_constant or (
            node.tag in _CELL_TAGS and node.parent not in self._spine
        )

    def _is_constant_heading(self, block_idx: int) -> bool:
        return (
            self._aligned.constant[block_idx]
            and self._blocks[block_idx].node.tag in HEADING_TAGS
        )

    def _is_linked(self, block_idx: int) -> bool:
        return self._blocks[block_idx].linked > MAJORITY_THRESHOLD * len(
            self._blocks[block_idx].text
        )


def _has_article_markup(node: Node) -> bool:
    return node.tag in ("article", "main") or node.name.hint == STORY


def _iter_self_and_ancestors(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent
