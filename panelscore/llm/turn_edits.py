"""Find the minimum-cost edits that make a conversation's roles alternate.

A valid conversation is empty, or has an optional system turn followed by one or more user/assistant
pairs. Roles are encoded by their initials. Each row is represented by one symbol: its role code
``s``, ``u`` or ``a``, ``?`` for any other role, or ``-`` if the row must be deleted.

An edit is a two-character code: the initial of the operation (Keep, Rerole, Delete or Insert),
then the resulting role code or ``-``. Ties between repairs are broken lexicographically.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

from panelscore.llm.survivors import Transition, SurvivorPaths

# States are named after the role of the most recent turn.
START, SYSTEM, USER, ASSISTANT = STATES = range(4)
END = len(STATES)
UNUSABLE, OTHER_ROLE = "-", "?"

_STATE_AFTER_ROLE = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
_EXPECTED_ROLE = {START: "u", SYSTEM: "u", USER: "a", ASSISTANT: "u"}
_MISSING_AT_END = {START: "", SYSTEM: "ua", USER: "a", ASSISTANT: ""}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit other than Keep, and the penalty for retaining a truncated row."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(self.rerole, self.delete, self.insert) < 1 or self.truncated < 0:
            raise ValueError("edits must cost at least 1, and the surcharge at least 0")


@cache
def _candidate_moves(symbol: str, costs: EditCosts) -> list[Transition]:
    """List the transitions that consume a row after any insertions. ``~`` marks a truncated row."""
    role = symbol[0]
    penalty = costs.truncated * symbol.endswith("~")
    transitions = []
    for source in STATES:
        state, insertions = source, ()
        # A third insertion would reach the same state as the first.
        for _ in range(3):
            expected = _EXPECTED_ROLE[state]
            options = [("D-", state, costs.delete)]
            if role == expected or (role == "s" and state == START):
                options.append((f"K{role}", _STATE_AFTER_ROLE[role], penalty))
            if role not in (expected, UNUSABLE):
                options.append(
                    (
                        f"R{expected}",
                        _STATE_AFTER_ROLE[expected],
                        costs.rerole + penalty,
                    )
                )
            base_cost = costs.insert * len(insertions)
            for edit, target, cost in options:
                transitions.append(
                    Transition(source, target, base_cost + cost, (*insertions, edit))
                )
            state = _STATE_AFTER_ROLE[expected]
            insertions = (*insertions, f"I{expected}")
    return transitions


def closing_moves(costs: EditCosts) -> list[Transition]:
    """Return the transition from each state to ``END``, inserting any missing final turns."""
    return [
        Transition(
            state, END, costs.insert * len(missing), [f"I{role}" for role in missing]
        )
        for state, missing in _MISSING_AT_END.items()
    ]


def _advance_survivors(
    survivors: SurvivorPaths, symbols: Iterable[str], costs: EditCosts
) -> Iterator[str]:
    for symbol in symbols:
        yield from survivors.advance(_candidate_moves(symbol, costs))
        # A path that deletes everything except a system turn would block convergence. It can save
        # at most one deletion over a path that just completed a pair, so prune it beyond that.
        if ASSISTANT in survivors.costs:
            prune_threshold = survivors.costs[ASSISTANT] + costs.delete
            for state in (START, SYSTEM):
                if survivors.costs.get(state, 0) > prune_threshold:
                    survivors.abandon(state)


def find_min_cost_edits(
    symbols: Iterable[str],
    costs: EditCosts = EditCosts(),
    start_state: int = START,
    end_state: int = END,
) -> Iterator[str]:
    """Yield each edit of the minimum-cost repair as soon as it is final.

    For a conversation segment, ``start_state`` and ``end_state`` are its boundary states.
    """
    survivors = SurvivorPaths(start_state)
    yield from _advance_survivors(survivors, symbols, costs)
    final_transitions = (
        closing_moves(costs)
        if end_state == END
        else [Transition(end_state, END, 0, ())]
    )
    yield from survivors.advance(final_transitions)


def find_segment_transitions(
    symbols: list[str], costs: EditCosts
) -> Iterator[tuple[int, int, int, int]]:
    """Yield the minimum-cost paths through a conversation segment from every start state.

    Each result is ``(start_state, end_state, cost, rank)``, where ``rank`` is the lexicographic
    rank of the path's edits among paths with the same start state.
    """
    for start_state in STATES:
        survivors = SurvivorPaths(start_state)
        for _ in _advance_survivors(survivors, symbols, costs):
            continue
        for rank, end_state in enumerate(survivors.in_order()):
            yield start_state, end_state, survivors.costs[end_state], rank
