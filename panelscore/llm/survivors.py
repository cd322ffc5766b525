"""Online Viterbi decoding that emits each step as soon as it is final.

Each state has one *survivor path*: the minimum-cost path ending in that state. Survivor paths share
prefixes in a reference-counted backpointer tree. A node is freed when no survivor or child refers
to it, and merged with its child when that is its only reference, so the tree has fewer than two
nodes per state. Once all survivors share an ancestor, the path to it is final and is emitted.
Memory usage therefore scales with the unresolved suffix rather than the input length.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Transition(NamedTuple):
    """A state transition, with its cost and the steps it appends to a path."""

    source: int
    target: int
    cost: int
    steps: Sequence


class _Node:
    """A path segment. ``references`` counts its children plus any survivor that ends here."""

    __slots__ = ("parent", "steps", "children", "references")

    def __init__(self, parent: _Node | None, steps: Sequence):
        self.parent = parent
        self.steps = list(steps)
        self.children = []
        self.references = 1
        if parent:
            parent.children.append(self)
            parent.references += 1

    def ancestry(self) -> list[_Node]:
        return [*self.parent.ancestry(), self] if self.parent else [self]


class SurvivorPaths:
    """Tracks the minimum-cost path to each state, breaking ties lexicographically.

    Steps must be comparable, and no path may be a prefix of a competing path with the same cost.
    """

    def __init__(self, initial_state: int):
        self._root = _Node(None, ())
        self._ends = {initial_state: self._root}
        self.costs = {initial_state: 0}

    @property
    def held_steps(self) -> int:
        """The number of steps buffered in the tree."""
        nodes = {node for leaf in self._ends.values() for node in leaf.ancestry()}
        return sum(len(node.steps) for node in nodes)

    def advance(self, transitions: Iterable[Transition]) -> list:
        """Extend the survivor paths by one transition and return the newly finalized steps.

        States that no transition reaches from a current survivor are dropped.
        """
        best: dict[int, Transition] = {}
        costs: dict[int, int] = {}
        for transition in transitions:
            if transition.source not in self.costs:
                continue
            cost = self.costs[transition.source] + transition.cost
            min_cost = costs.get(transition.target)
            if min_cost is None or cost < min_cost:
                best[transition.target], costs[transition.target] = transition, cost
            elif cost == min_cost and self._precedes(
                transition, best[transition.target]
            ):
                best[transition.target] = transition
        if not best:
            raise ValueError("no move continues any survivor")

        prev_ends = self._ends
        self._ends = {
            state: _Node(prev_ends[t.source], t.steps) for state, t in best.items()
        }
        self.costs = costs
        for node in prev_ends.values():
            self._release(node)
        finalized_steps, self._root.steps = self._root.steps, []
        return finalized_steps

    def abandon(self, state: int) -> None:
        """Prune a survivor that can no longer be optimal, so the remaining paths can converge."""
        del self.costs[state]
        self._release(self._ends.pop(state))

    def in_order(self) -> list[int]:
        """Return the states sorted lexicographically by survivor path."""

        def get_path(state: int) -> list:
            return [
                step for node in self._ends[state].ancestry() for step in node.steps
            ]

        return sorted(self._ends, key=get_path)

    def _precedes(self, left: Transition, right: Transition) -> bool:
        """Return whether the left path sorts before the right, skipping their common ancestors."""
        left_nodes = self._ends[left.source].ancestry()
        right_nodes = self._ends[right.source].ancestry()
        common_depth = sum(a is b for a, b in zip(left_nodes, right_nodes))

        def iter_suffix(nodes: list[_Node], transition: Transition) -> Iterable:
            for node in nodes[common_depth:]:
                yield from node.steps
            yield from transition.steps

        pairs = zip(iter_suffix(left_nodes, left), iter_suffix(right_nodes, right))
        return next((a < b for a, b in pairs if a != b), False)

    def _release(self, node: _Node) -> None:
        node.references -= 1
        if node.references == 0:
            node.parent.children.remove(node)
            self._release(node.parent)
        elif node.references == 1 and node.children:
            (child,) = node.children
            node.steps.extend(child.steps)
            child.steps, child.parent = node.steps, node.parent
            if node.parent:
                node.parent.children[node.parent.children.index(node)] = child
            else:
                self._root = child
