"""Profile each wrapper slot across a host's pages: detect template text and collect statistics on the rest."""

from __future__ import annotations

import itertools
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import xxhash

from pixloom.llm.page_names import FURNITURE
from pixloom.llm.page_trees import HEADING_TAGS, PROSE_TAGS, Node, Page
from pixloom.llm.tree_matching import Slot, Wrapper

# Template text must appear in the same slot on this many distinct pages, and on this fraction of pages with the slot.
MIN_WITNESSES, TEMPLATE_SHARE = 4, 0.9
# An element is classified as links or as template when such text exceeds this fraction of its characters.
MAJORITY_THRESHOLD = 0.7

_TEXT_FLOW_TAGS = PROSE_TAGS | {"details", "dl", "ol", "ul"}
_FULL_FLOW = 3


class HashedPage:
    """A page with cohort-independent hashes of its slot paths, the text at each path, and its layout.

    A slot path is the sequence of labels from the root, and the layout is the set of slot paths. XORing a key with
    the layout hash scopes that key to pages with this layout. Pages that look the same share an ``identity`` hash.
    """

    def __init__(self, page: Page):
        self.title, self.blocks, self.nodes = page
        self._chars = [
            0,
            *itertools.accumulate(len(block.text) for block in self.blocks),
        ]
        self._linked = [0, *itertools.accumulate(block.linked for block in self.blocks)]
        self.labels, self.paths, menu_nodes = {}, {self.nodes[0]: 0}, set()
        for node in self.nodes[1:]:
            is_menu = node.tag not in PROSE_TAGS and self.linked(
                node
            ) > MAJORITY_THRESHOLD * self.chars(node)
            self.labels[node] = (
                f"{node.name.label} of links" if is_menu else node.name.label
            )
            self.paths[node] = _hash_key(
                f" {self.labels[node]}", self.paths[node.parent]
            )
            if is_menu or (node.tag in PROSE_TAGS and node.parent in menu_nodes):
                menu_nodes.add(node)
        self.text_keys = [
            _hash_key(block.text, self.paths[block.node]) for block in self.blocks
        ]
        self.layout = _hash_key(str(sorted(set(self.paths.values()))), 1)
        outline = [
            (node.start, node.end, node.name.hint, node.after_advert)
            for node in self.nodes
        ]
        self.identity = _hash_key(
            str((self.title, self.text_keys, self._linked, outline)), self.layout
        )
        self._counted = [
            i for i, block in enumerate(self.blocks) if block.node not in menu_nodes
        ]

    def keys(self) -> list[int]:
        """Return the distinct path and text keys to count per host. Menus are skipped as their counts don't matter."""
        key_pairs = (
            (self.paths[self.blocks[i].node], self.text_keys[i]) for i in self._counted
        )
        return list(dict.fromkeys(itertools.chain.from_iterable(key_pairs)))

    def chars(self, node: Node) -> int:
        return self._chars[node.end] - self._chars[node.start]

    def linked(self, node: Node) -> int:
        return self._linked[node.end] - self._linked[node.start]


@dataclass(eq=False, slots=True)
class SlotProfile:
    """Aggregate statistics for one slot across the pages of a cohort."""

    n_pages: int = 0
    texts: Counter = field(default_factory=Counter)
    chars: int = 0
    linked_chars: int = 0
    constant_chars: int = 0
    varying_node_chars: int = 0
    n_followers: int = 0
    n_flows: int = 0
    flow: float = 0.0

    @property
    def is_linked(self) -> bool:
        return self.linked_chars > MAJORITY_THRESHOLD * self.chars

    @property
    def is_template(self) -> bool:
        """Whether even this slot's variable nodes are mostly constant text, such as a notice with a changing date."""
        return self.constant_chars > MAJORITY_THRESHOLD * self.varying_node_chars

    @property
    def repeats(self) -> bool:
        """Whether variable nodes in this slot commonly appear as consecutive siblings."""
        return 4 * self.n_followers >= self.n_pages

    @property
    def typical_flow(self) -> float:
        """Mean amount of variable body text held directly by a node, weighted in favour of multiple paragraphs."""
        return self.flow / self.n_flows


class AlignedPage:
    """A page aligned to its cohort's wrapper.

    ``profiles`` maps each node to its slot profile. For each block, ``constant`` flags template text and ``novel``
    holds a novelty score from 0 to 1 (page-specific). ``flows`` maps nodes to the indices of the variable blocks
    in their body text.
    """

    def __init__(
        self,
        page: HashedPage,
        runs: Mapping[SlotProfile, list[Node]],
        counts: Mapping[int, int],
    ):
        self.page = page
        self.runs = runs
        self._counts = counts
        self.profiles = {
            node: profile for profile, nodes in runs.items() for node in nodes
        }
        self.constant = []
        self.novel = []
        self.flows = defaultdict(list)
        self._varying = [0]
        self._n_witnesses = [counts.get(key, 1) for key in page.text_keys]
        boilerplate = set()
        for node in page.nodes:
            if node.name.hint <= FURNITURE or node.parent in boilerplate:
                boilerplate.add(node)
        content_mask = [
            not block.linked and block.node not in boilerplate for block in page.blocks
        ]
        self._n_copies = min(
            itertools.compress(self._n_witnesses, content_mask), default=1
        )
        for profile in runs:
            profile.n_pages += 1
        for profile, key in set(
            zip((self.profiles[block.node] for block in page.blocks), page.text_keys)
        ):
            profile.texts[key] += 1

    def vote(self, votes: Counter) -> None:
        """Vote for text found on nearly all pages as template, or against if they are duplicates of one article."""
        page, counts = self.page, self._counts
        for block, key, doc_freq in zip(
            page.blocks, page.text_keys, self._n_witnesses, strict=True
        ):
            if doc_freq >= MIN_WITNESSES:
                profile, path = self.profiles[block.node], page.paths[block.node]
                scopes = [
                    (counts.get(key ^ scope, 1), counts.get(path ^ scope, 1))
                    for scope in (0, page.layout)
                ]
                scopes.append((profile.texts[key], profile.n_pages))
                if any(
                    n_matches >= max(MIN_WITNESSES, TEMPLATE_SHARE * n_pages)
                    for n_matches, n_pages in scopes
                ):
                    votes[key] += 1 if doc_freq > self._n_copies else -1

    def describe(self, votes: Counter) -> None:
        """Classify the page's blocks using the final template votes and add their statistics to the slot profiles."""
        page = self.page
        self.constant = [votes[key] > 0 for key in page.text_keys]
        self.novel = [
            0 if const else min(self._n_copies / n, 1)
            for const, n in zip(self.constant, self._n_witnesses)
        ]
        varying_chars = [
            novelty * (len(block.text) - block.linked)
            for novelty, block in zip(self.novel, page.blocks)
        ]
        self._varying += itertools.accumulate(chars > 0 for chars in varying_chars)

        flow_roots = {}
        for node in page.nodes:
            flow_roots[node] = (
                flow_roots[node.parent] if is_in_text_flow(node) else node
            )
        for i, block in enumerate(page.blocks):
            if varying_chars[i] and block.node.tag not in HEADING_TAGS:
                self.flows[flow_roots[block.node]].append(i)
        for node, block_indices in self.flows.items():
            paragraph_chars = [
                varying_chars[i]
                for i in block_indices
                if page.blocks[i].node.tag == "p"
            ]
            other_chars = [
                varying_chars[i]
                for i in block_indices
                if page.blocks[i].node.tag != "p"
            ]
            profile = self.profiles[node]
            profile.n_flows += 1
            profile.flow += sum(paragraph_chars) * min(len(paragraph_chars), _FULL_FLOW)
            profile.flow += (
                sum(other_chars) * _FULL_FLOW / max(len(other_chars), _FULL_FLOW)
            )

        const_cumsum = [
            0,
            *itertools.accumulate(
                len(b.text) * const for b, const in zip(page.blocks, self.constant)
            ),
        ]
        for profile, nodes in self.runs.items():
            for prev, node in itertools.pairwise([None, *nodes]):
                profile.chars += page.chars(node)
                profile.linked_chars += page.linked(node)
                if self.varies(node):
                    profile.varying_node_chars += page.chars(node)
                    profile.constant_chars += (
                        const_cumsum[node.end] - const_cumsum[node.start]
                    )
                    if (
                        prev in self.flows
                        and node in self.flows
                        and self._is_resumed(prev, node)
                    ):
                        profile.n_flows -= 1
                    elif prev and node.previous is prev:
                        profile.n_followers += self.varies(prev)

    def varies(self, node: Node) -> bool:
        """Return whether a node contains any text other than template or link text."""
        return self._varying[node.end] > self._varying[node.start]

    def _is_resumed(self, prev: Node, node: Node) -> bool:
        """Return whether ``node`` continues the body text of ``prev`` after only an advert or a constant line."""
        separator = node.previous
        if separator is prev:
            return node.after_advert
        one_block_apart = (
            separator
            and separator.previous is prev
            and separator.end == separator.start + 1
        )
        return (
            bool(one_block_apart)
            and self.constant[separator.start]
            and not self.page.blocks[separator.start].linked
        )


def align_cohort(
    pages: Sequence[HashedPage], counts: Mapping[int, int]
) -> list[AlignedPage]:
    """Induce one wrapper from distinct pages and align them to it.

    ``counts`` maps each key shared by multiple pages to the number of the host's pages that contain it.
    """
    wrapper = Wrapper()
    profiles = defaultdict[Slot, SlotProfile](SlotProfile)
    aligned = []
    votes = Counter()
    for page in pages:
        runs = wrapper.align(page.nodes[0], page.labels)
        aligned.append(
            AlignedPage(
                page, {profiles[slot]: nodes for slot, nodes in runs.items()}, counts
            )
        )
    for page in aligned:
        page.vote(votes)
    for page in aligned:
        page.describe(votes)
    return aligned


def is_in_text_flow(node: Node) -> bool:
    """Return whether a node is part of its parent's body text, such as a paragraph or a plain list."""
    return (
        node.tag in _TEXT_FLOW_TAGS
        and node.name.hint > FURNITURE
        and not (node.tag in ("li", "dd") and node.children)
    )


def _hash_key(text: str, seed: int) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="surrogatepass"), seed) >> 1
