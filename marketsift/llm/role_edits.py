"""Find the minimum-cost edits that make a role sequence alternate, using checkpointed dynamic programming.

The role initials of a well-formed conversation match ``(s?(ua)+)?``, which a four-state automaton recognises.
A backward pass computes, before each row, the minimum remaining cost per state. In the forward pass, an edit is
*optimal* if its cost plus the remaining cost after it equals that minimum. Always choosing the first optimal
edit in ASCII order yields the lexicographically smallest minimum-cost edit script. The backward pass checkpoints
one cost vector every sqrt(n) rows; the forward pass recomputes the others block by block.

Each row is encoded as one character: its role's initial if that is s, u or a, otherwise ``OTHER``, or ``UNUSABLE``
if it must be deleted. The character is uppercase if the row's text is truncated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from functools import lru_cache
from math import inf, isqrt

OTHER, UNUSABLE = "o", "x"

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)

# Transition tables indexed by state: the expected role's initial and the resulting state.
_EXPECTED_ROLE = "uuau"
_NEXT_STATE = (AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER)

_STEP_CACHE_SIZE = 1 << 16

# Minimum remaining cost from each state, normalized by subtracting the smallest of the four.
Costs = tuple[float, ...]


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit, and the penalty for a ``truncated`` row that is not deleted. Keeping a row is free."""

    rerole: int = 2
    delete: int = 3
    insert: int = 2
    truncated: int = 1

    def __post_init__(self):
        if self.insert <= 0 or min(astuple(self)) < 0:
            raise ValueError(
                "no cost may be negative, and an insertion must cost something"
            )


def _normalize_costs(costs: Sequence[float]) -> tuple[float, Costs]:
    min_cost = min(costs)
    return min_cost, tuple(cost - min_cost for cost in costs)


class EditSearch:
    """Finds edit scripts. Each edit is an opcode (D, I, K or R) followed by the resulting role's initial, or ``-``.

    Cost vectors are normalized by subtracting their minimum. Few distinct vectors exist, so steps are memoized.
    """

    def __init__(self, costs: EditCosts):
        self._costs = costs
        self._step_back = lru_cache(_STEP_CACHE_SIZE)(self._step_back)
        self._step_forward = lru_cache(_STEP_CACHE_SIZE)(self._step_forward)
        self._at_end = self._with_insertions(
            [0 if state in (START, AFTER_ASSISTANT) else inf for state in STATES]
        )

    def script(
        self, rows: str, state: int = START, costs_after: Sequence[float] | None = None
    ) -> str:
        """Return the edit script for ``rows`` from ``state``. Without ``costs_after``, they end the conversation."""
        edits, state = self._walk(rows, state, costs_after or self._at_end)
        return (
            edits
            if costs_after
            else edits + {AFTER_SYSTEM: "IuIa", AFTER_USER: "Ia"}.get(state, "")
        )

    def crossing(self, rows: str) -> list[list[float]]:
        """Return the matrix of minimum costs to consume ``rows``, indexed by exit state and then entry state."""
        matrix = []
        for exit_state in STATES:
            total, costs = 0, tuple(
                0 if state == exit_state else inf for state in STATES
            )
            for row in reversed(rows):
                min_cost, costs = self._step_back(row, costs)
                total += min_cost
            matrix.append([total + cost for cost in costs])
        return matrix

    def checkpoints(
        self, cost_matrices: Sequence[Sequence[Sequence[float]]]
    ) -> list[Costs]:
        """Return the remaining costs after each block of a conversation, given each block's ``crossing`` matrix."""
        costs_after = [self._at_end]
        for matrix in cost_matrices[:0:-1]:
            costs = [
                min(
                    matrix[exit_state][state] + costs_after[-1][exit_state]
                    for exit_state in STATES
                )
                for state in STATES
            ]
            costs_after.append(_normalize_costs(costs)[1])
        return costs_after[::-1]

    def outcomes(
        self, rows: str, costs_after: Sequence[float]
    ) -> list[tuple[int, int]]:
        """Return a block's exit state and number of output turns for each entry state."""
        paths = (self._walk(rows, state, costs_after) for state in STATES)
        return [(state, len(edits) // 2 - edits.count("D")) for edits, state in paths]

    def _edits(self, row: str, state: int) -> Iterator[tuple[str, int, int]]:
        """Yield ``(edit, cost, next_state)`` for each edit that consumes the row."""
        role = row.lower()
        penalty = self._costs.truncated * row.isupper()
        yield "D-", self._costs.delete, state
        if role == _EXPECTED_ROLE[state]:
            yield f"K{role}", penalty, _NEXT_STATE[state]
        if role == "s" and state == START:
            yield "Ks", penalty, AFTER_SYSTEM
        if role != UNUSABLE:
            yield f"R{_EXPECTED_ROLE[state]}", self._costs.rerole + penalty, _NEXT_STATE[
                state
            ]

    def _with_insertions(self, costs: Sequence[float]) -> Costs:
        """Relax costs over up to two consecutive insertions. A third would reach the same state as the first."""
        for _ in range(2):
            costs = tuple(
                min(costs[state], self._costs.insert + costs[_NEXT_STATE[state]])
                for state in STATES
            )
        return costs

    def _before(self, row: str, costs_after: Costs) -> Costs:
        costs = [
            min(
                cost + costs_after[next_state]
                for _, cost, next_state in self._edits(row, state)
            )
            for state in STATES
        ]
        return self._with_insertions(costs)

    def _step_back(self, row: str, costs_after: Costs) -> tuple[float, Costs]:
        return _normalize_costs(self._before(row, costs_after))

    def _step_forward(
        self, row: str, state: int, costs_after: Costs
    ) -> tuple[str, int]:
        """Return the lexicographically first optimal edits that consume the row, and the resulting state."""
        costs_before = self._before(row, costs_after)
        insertions = ""
        while True:
            candidates = [
                (cost + costs_after[next_state], edit, next_state)
                for edit, cost, next_state in self._edits(row, state)
            ]
            insertion = (
                self._costs.insert + costs_before[_NEXT_STATE[state]],
                f"I{_EXPECTED_ROLE[state]}",
                _NEXT_STATE[state],
            )
            _, edit, state = min(insertion, *candidates)
            if edit[0] != "I":
                return insertions + edit, state
            insertions += edit

    def _backwards(self, rows: str, costs_after: Costs) -> list[Costs]:
        """Return the cost vectors before each row and after the last row."""
        costs = [costs_after]
        for row in reversed(rows):
            costs.append(self._step_back(row, costs[-1])[1])
        return costs[::-1]

    def _walk(
        self, rows: str, state: int, costs_after: Sequence[float]
    ) -> tuple[str, int]:
        block_size = isqrt(len(rows)) + 1
        starts = range(0, len(rows), block_size)
        checkpoints = [tuple(costs_after)]
        edits = []
        for start in starts[:0:-1]:
            checkpoints.append(
                self._backwards(rows[start : start + block_size], checkpoints[-1])[0]
            )
        for start in starts:
            block = rows[start : start + block_size]
            for row, remaining_costs in zip(
                block, self._backwards(block, checkpoints.pop())[1:]
            ):
                edit, state = self._step_forward(row, state, remaining_costs)
                edits.append(edit)
        return "".join(edits), state


def entries(outcomes: Sequence[Sequence[Sequence[int]]]) -> list[tuple[int, int]]:
    """Return each block's entry state and number of preceding turns, given the ``outcomes`` of every block."""
    block_entries = [(START, 0)]
    for outcome_by_state in outcomes[:-1]:
        state, n_turns = block_entries[-1]
        block_entries.append(
            (outcome_by_state[state][0], n_turns + outcome_by_state[state][1])
        )
    return block_entries
