"""Viterbi decoding of the minimum-cost edits for one chunk of a conversation.

A well-formed conversation is empty, or has an optional system turn followed by one or more
user/assistant turn pairs. A *cost vector* holds the minimum remaining cost from each state of that
grammar. Only relative costs affect the result, so vectors are normalized to 0 at the start state.
This leaves few distinct vectors, so each step can be memoized.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# For each state, a mapping from role initial to next state.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
# For each state, the role assigned to an inserted or relabelled turn.
_EXPECTED_ROLES = ("user", "user", "assistant", "user")
# For each state, the turns needed to complete a conversation that ends there.
_CLOSING_TURNS = ((), ("user", "assistant"), ("assistant",), ())

CostVector = tuple[int, ...]
# An operation code (Keep, Rerole, Delete or Insert, by initial) and the role it assigns, if any.
Edit = tuple[str, str | None]


@dataclass(frozen=True)
class EditCosts:
    """Cost per edit. Keeping a turn is free; truncated turns add ``truncated`` unless deleted."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    @property
    def at_end(self) -> CostVector:
        """The cost vector after a conversation's last turn."""
        return tuple(self.insert * len(turns) for turns in _CLOSING_TURNS)


class Lattice:
    """Viterbi lattice over turn *symbols*: one role initial per turn, uppercase if truncated."""

    def __init__(self, costs: EditCosts) -> None:
        self._costs = costs
        self._step_back, self._step_on = cache(self._step_back), cache(self._step_on)

    def sweep(
        self, symbols: str, end_costs: CostVector
    ) -> tuple[list[CostVector], int]:
        """Return the cost vector at every turn boundary and the total normalization offset."""
        vectors, total_offset = [tuple(end_costs)], 0
        for symbol in reversed(symbols):
            vector, offset = self._step_back(symbol, vectors[-1])
            vectors.append(vector)
            total_offset += offset
        return vectors[::-1], total_offset

    def cost_matrix(self, symbols: str) -> list[CostVector]:
        """Return the minimum cost of the turns, indexed by end state and then start state.

        The min-plus product of this matrix and a cost vector equals a sweep from that vector. Two
        insertions and a deletion compensate for any state mismatch, so a wrong end state is charged
        that cost instead of infinity, which keeps the number of distinct vectors small.
        """
        mismatch_cost = 2 * self._costs.insert + self._costs.delete
        matrix = []
        for end in STATES:
            vectors, offset = self.sweep(
                symbols, tuple(mismatch_cost * (state != end) for state in STATES)
            )
            matrix.append(tuple(cost + offset for cost in vectors[0]))
        return matrix

    def trace(
        self, symbols: str, end_costs: CostVector, state: int
    ) -> tuple[list[list[Edit]], int]:
        """Return the cheapest path's per-turn edits and end state, breaking ties by edit code."""
        edits = []
        for symbol, next_costs in zip(
            symbols, self.sweep(symbols, end_costs)[0][1:], strict=True
        ):
            turn_edits, state = self._step_on(state, symbol, next_costs)
            edits.append(turn_edits)
        return edits, state

    @staticmethod
    def closing(state: int) -> list[Edit]:
        """Return the insertions that complete a conversation ending in ``state``."""
        return [("I", role) for role in _CLOSING_TURNS[state]]

    def _step_back(self, symbol: str, next_costs: CostVector) -> tuple[CostVector, int]:
        costs = [min(self._options(state, symbol, next_costs))[0] for state in STATES]
        return tuple(cost - costs[START] for cost in costs), costs[START]

    def _step_on(
        self, state: int, symbol: str, next_costs: CostVector
    ) -> tuple[list[Edit], int]:
        return min(self._options(state, symbol, next_costs))[1:]

    def _options(
        self, state: int, symbol: str, next_costs: CostVector, may_insert: bool = True
    ) -> Iterator[tuple[int, list[Edit], int]]:
        """Yield (remaining cost, edits, next state) for each candidate transition over one turn."""
        costs = self._costs
        expected_role = _EXPECTED_ROLES[state]
        next_state = _TRANSITIONS[state][expected_role[0]]
        penalty = costs.truncated * symbol.isupper()
        yield costs.delete + next_costs[state], [("D", None)], state
        yield costs.rerole + penalty + next_costs[next_state], [
            ("R", expected_role)
        ], next_state
        if (state_if_kept := _TRANSITIONS[state].get(symbol.lower())) is not None:
            yield penalty + next_costs[state_if_kept], [("K", None)], state_if_kept
        # Insert at most once: a second insertion would cycle back to the same expected role.
        if may_insert:
            for cost, edits, end_state in self._options(
                next_state, symbol, next_costs, may_insert=False
            ):
                yield costs.insert + cost, [("I", expected_role), *edits], end_state
