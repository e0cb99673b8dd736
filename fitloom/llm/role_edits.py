"""Minimum-cost edits that make a conversation's roles match `(s?(ua)+)?`, using run-length DP.

Each row is encoded as a two-character symbol: its role initial and its defect code. The cost of a
row between each pair of role-pattern states forms a small matrix, and rows compose by min-plus
multiplication. A run of equal symbols therefore needs one cached matrix power per set bit of its
length. The edits are then reconstructed in a forward pass by recursively halving those powers.
"""

from collections.abc import Sequence
from functools import cache, lru_cache
from math import inf
from operator import add
from typing import NamedTuple

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
OTHER_ROLE = "?"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
EDIT_COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATION_COST = 3

_STATES = _START, _AFTER_SYSTEM, _AFTER_USER, _AFTER_ASSISTANT = range(4)
# Indexed by state: the next state for each allowed role, and the inserts needed for a valid ending.
_TRANSITIONS = (
    {"s": _AFTER_SYSTEM, "u": _AFTER_USER},
    {"u": _AFTER_USER},
    {"a": _AFTER_ASSISTANT},
    {"u": _AFTER_USER},
)
_FINAL_EDITS = ("", 2 * INSERT, INSERT, "")

Run = tuple[str, int]
Costs = tuple[float, ...]


class _Transition(NamedTuple):
    letters: str
    cost: int
    state: int


def find_min_cost_edits(runs: Sequence[Run]) -> tuple[int, str]:
    """Return the minimum cost and edits for `(symbol, length)` runs, with ties in ASCII order."""
    cost = 0
    cost_to_go = tuple(EDIT_COSTS[INSERT] * len(edits) for edits in _FINAL_EDITS)
    spans = []
    for symbol, length in reversed(runs):
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                spans.append((symbol, exponent, cost_to_go))
                base_cost, cost_to_go = _propagate_costs_backward(
                    symbol, exponent, cost_to_go
                )
                cost += base_cost

    state, edit_script = _START, []
    for span in reversed(spans):
        edits, state = _reconstruct_edits(state, *span)
        edit_script.append(edits)
    return int(cost + cost_to_go[_START]), "".join(edit_script) + _FINAL_EDITS[state]


@cache
def _get_transitions(symbol: str, state: int) -> list[_Transition]:
    """List the transitions for one row in ASCII order. A third insert would only repeat a state."""
    (role, defect), transitions = symbol, []
    for n_inserts in range(3):
        next_state = _AFTER_ASSISTANT if state == _AFTER_USER else _AFTER_USER
        end_states = {DELETE: state}
        if defect not in (BLANK, DUPLICATE):
            end_states[REROLE] = next_state
            if role in _TRANSITIONS[state]:
                end_states[KEEP] = _TRANSITIONS[state][role]
        for edit, end_state in end_states.items():
            edits = INSERT * n_inserts + edit
            penalty = TRUNCATION_COST if defect == TRUNCATED and edit != DELETE else 0
            transitions.append(
                _Transition(edits, sum(map(EDIT_COSTS.get, edits)) + penalty, end_state)
            )
        state = next_state
    return sorted(transitions)


@cache
def _cost_matrix_power(symbol: str, exponent: int) -> tuple[Costs, ...]:
    """Return the state-to-state minimum cost matrix for `2 ** exponent` rows of `symbol`."""

    def min_cost(start: int, end: int) -> float:
        if exponent == 0:
            return min(
                (t.cost for t in _get_transitions(symbol, start) if t.state == end),
                default=inf,
            )
        half = _cost_matrix_power(symbol, exponent - 1)
        return min(half[start][middle] + half[middle][end] for middle in _STATES)

    return tuple(tuple(min_cost(start, end) for end in _STATES) for start in _STATES)


@lru_cache(maxsize=2**16)
def _propagate_costs_backward(
    symbol: str, exponent: int, after: Costs
) -> tuple[float, Costs]:
    """Return the minimum cost-to-go and per-state offsets, which repeat often and cache well."""
    totals = [min(map(add, row, after)) for row in _cost_matrix_power(symbol, exponent)]
    return min(totals), tuple(total - min(totals) for total in totals)


@lru_cache(maxsize=2**14)
def _reconstruct_edits(
    state: int, symbol: str, exponent: int, after: Costs
) -> tuple[str, int]:
    """Return the optimal edits and end state for `2 ** exponent` rows, with ties in ASCII order."""
    if exponent == 0:
        best = min(
            _get_transitions(symbol, state), key=lambda t: t.cost + after[t.state]
        )
        return best.letters, best.state
    _, midpoint_costs = _propagate_costs_backward(symbol, exponent - 1, after)
    first_half, state = _reconstruct_edits(state, symbol, exponent - 1, midpoint_costs)
    second_half, state = _reconstruct_edits(state, symbol, exponent - 1, after)
    return first_half + second_half, state
