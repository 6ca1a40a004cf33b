"""Align page trees with simple tree matching (Yang, 1991) and merge them into one wrapper (Zhai and Liu, 2005).

Siblings with the same label and set of child tags are collapsed into a run and matched against a single repeating
slot. Five comments therefore cost the same to align as five thousand, and all map to the same slot. Traversal is
iterative, so tree depth is not bounded by the recursion limit.
"""

from __future__ import annotations

import bisect
from collections import defaultdict
from dataclasses import dataclass, field

from pixloom.llm.page_trees import Node


@dataclass(eq=False, slots=True, repr=False)
class Slot:
    """A wrapper node, or a run of similar nodes in a page. ``form`` is the set of its child tags."""

    label: str
    form: frozenset[str]
    children: list[Slot] = field(default_factory=list)


Pair = tuple[Slot, Slot]


class Wrapper:
    """The merged tree of a host's pages, with slots for both shared and page-specific nodes."""

    def __init__(self):
        self.root = Slot("body", frozenset())
        self._known_shapes: dict[tuple, list[Slot]] = {}

    def align(self, root: Node, labels: dict[Node, str]) -> dict[Slot, list[Node]]:
        """Merge a page tree into the wrapper and return its nodes grouped by slot, in document order."""
        shape, runs = _collapse_runs(root, labels)
        if shape not in self._known_shapes:
            collapsed = [Slot(label, form) for _, label, form in shape]
            for run, (parent_idx, *_) in zip(collapsed[1:], shape[1:], strict=True):
                collapsed[parent_idx].children.append(run)
            matched = self._merge(collapsed[0])
            self._known_shapes[shape] = [matched.get(run, run) for run in collapsed]
        return dict(zip(self._known_shapes[shape], runs, strict=True))

    def _merge(self, tree: Slot) -> dict[Slot, Slot]:
        """Map matched runs to slots, and insert each unmatched run as a new slot after its last matched sibling."""
        alignments = _match_trees(self.root, tree)
        matched = {}
        stack = [(self.root, tree)]
        while stack:
            slot, run = pair = stack.pop()
            matched[run] = slot
            stack += alignments[pair]
            slots, inserts, anchor = (
                {child: target for target, child in alignments[pair]},
                defaultdict(list),
                None,
            )
            for child in run.children:
                if child in slots:
                    anchor = slots[child]
                else:
                    inserts[anchor].append(child)
            if inserts:
                slot.children = inserts[None] + [
                    node
                    for old in slot.children
                    for node in (old, *inserts.get(old, ()))
                ]
        return matched


def _collapse_runs(
    root: Node, labels: dict[Node, str]
) -> tuple[tuple, list[list[Node]]]:
    """Collapse similar siblings into runs, breadth first. Return each run's (parent index, label, form) and nodes."""
    shape = [(-1, "body", frozenset())]
    runs = [[root]]
    for parent_idx, nodes in enumerate(runs):
        groups = defaultdict(list)
        for node in nodes:
            for child in node.children:
                groups[
                    parent_idx,
                    labels[child],
                    frozenset([subnode.tag for subnode in child.children]),
                ].append(child)
        shape += groups
        runs += groups.values()
    return tuple(shape), runs


def _match_trees(slot: Slot, run: Slot) -> dict[Pair, list[Pair]]:
    """Return the best alignment of children for each candidate pair of subtrees."""
    pairs, candidates = [(slot, run)], {}
    for pair in pairs:
        by_label = defaultdict(list)
        for pos, child in reversed(list(enumerate(pair[0].children))):
            by_label[child.label].append((pos, child))
        candidates[pair] = [
            (pos, (target, child))
            for child in pair[1].children
            for pos, target in by_label[child.label]
        ]
        pairs += (child_pair for _, child_pair in candidates[pair])
    weights, alignments = {}, {}
    for pair in reversed(pairs):
        weight, alignments[pair] = _max_weight_alignment(candidates[pair], weights)
        weights[pair] = weight + 1 + (pair[0].form == pair[1].form)
    return alignments


def _max_weight_alignment(
    candidates: list[tuple[int, Pair]], weights: dict[Pair, int]
) -> tuple[int, list[Pair]]:
    """Return the best alignment's weight and pairs. The DP row stores only increases, so label mismatches are free."""
    positions, totals, chains = [-1], [0], [None]
    for pos, pair in candidates:
        idx = bisect.bisect_left(positions, pos)
        total = totals[idx - 1] + weights[pair]
        if idx == len(positions) or positions[idx] > pos or totals[idx] < total:
            dominated = slice(idx, bisect.bisect_right(totals, total))
            positions[dominated], totals[dominated], chains[dominated] = (
                [pos],
                [total],
                [(pair, chains[idx - 1])],
            )
    chain, alignment = chains[-1], []
    while chain:
        pair, chain = chain
        alignment.append(pair)
    return totals[-1], alignment
