"""Depth-first branch-and-bound search for the minimum-cost edits that make conversation turns alternate.

A *shape* encodes each turn as one character: its role's initial (``s``, ``u``, ``a``, or ``x`` for any other role),
uppercased if the text is truncated, or ``-`` if the turn must be deleted. A *state* is the initial of the last role
emitted. An *edit script* is a string of edit codes: K (keep), R (reassign role), D (delete) and I (insert).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

START = "^"
SYSTEM = "s"
USER = "u"
ASSISTANT = "a"
END = "$"
UNUSABLE_TURN = "-"

EDIT_COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
# The expected next role in each state, and the set of all valid state transitions.
NEXT_ROLE = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_VALID_TRANSITIONS = {
    START + SYSTEM,
    *(state + next_role for state, next_role in NEXT_ROLE.items()),
}
# The minimum cost of fixing a turn or gap, on top of its unavoidable cost.
_MIN_FIX_COST = min(EDIT_COSTS["R"], EDIT_COSTS["I"], EDIT_COSTS["D"] - TRUNCATED_COST)


def compute_lower_bounds(shape: str, goal: str) -> list[dict[str, int]]:
    """Compute a lower bound on the repair cost for each suffix of the shape and each state.

    The bound is the sum of the unavoidable costs, plus one fix for each of a set of invalid transitions that have no
    turn in common.
    """
    next_role, base_cost, conflicts, later_conflicts = (
        NEXT_ROLE.get(goal, USER),
        0,
        0,
        0,
    )
    bounds = []
    for symbol in [None, *reversed(shape)]:
        if symbol == UNUSABLE_TURN:
            base_cost += EDIT_COSTS["D"]
        elif symbol:
            role, prev_conflicts = symbol.lower(), conflicts
            base_cost += TRUNCATED_COST * symbol.isupper()
            if role not in (USER, ASSISTANT):
                conflicts += 1
            elif role + next_role not in _VALID_TRANSITIONS:
                conflicts = max(conflicts, later_conflicts + 1)
            next_role, later_conflicts = role, prev_conflicts
        fixes = {
            state: max(
                conflicts,
                later_conflicts + (state + next_role not in _VALID_TRANSITIONS),
            )
            for state in NEXT_ROLE
        }
        # One system turn at the start of the conversation needs no fix.
        fixes[START] = max(conflicts - 1, 0)
        bounds.append(
            {state: base_cost + _MIN_FIX_COST * count for state, count in fixes.items()}
        )
    return bounds[::-1]


def _iter_allowed_edits(symbol: str, state: str) -> Iterator[tuple[str, int, str]]:
    """Yield ``(edit, cost, next_state)`` for each edit that can be applied to a turn."""
    yield "D", EDIT_COSTS["D"], state
    if symbol != UNUSABLE_TURN:
        penalty = TRUNCATED_COST * symbol.isupper()
        if state + symbol.lower() in _VALID_TRANSITIONS:
            yield "K", penalty, symbol.lower()
        if symbol.lower() != NEXT_ROLE[state]:
            yield "R", EDIT_COSTS["R"] + penalty, NEXT_ROLE[state]


def find_min_cost_edits(
    shape: str, entry: str = START, goal: str = END
) -> tuple[float, str]:
    """Return the minimum cost and its edit script, breaking ties in ASCII order. The cost is infinite if infeasible.

    The goal ``END`` requires a complete conversation: either empty or ending with an assistant turn. Any other goal is
    the required state immediately after the last turn.
    """
    bounds = compute_lower_bounds(shape, goal)
    incumbent = (math.inf, "")
    goal_states = (START, ASSISTANT) if goal == END else (goal,)
    allowed_states = (START, goal) if goal in (START, SYSTEM) else NEXT_ROLE
    best_prefixes: list[dict[str, tuple[int, str]]] = [{} for _ in bounds]
    stack = [(bounds[0][entry], "", 0, 0, entry)]
    while stack:
        lower_bound, script, cost, pos, state = stack.pop()
        if (lower_bound, script) >= incumbent or (cost, script) >= best_prefixes[
            pos
        ].get(state, (math.inf, "")):
            continue
        best_prefixes[pos][state] = cost, script
        if pos == len(shape) and state in goal_states:
            incumbent = cost, script
            continue
        moves = (
            [(pos + 1, *move) for move in _iter_allowed_edits(shape[pos], state)]
            if pos < len(shape)
            else []
        )
        if pos < len(shape) or goal == END:
            moves.append((pos, "I", EDIT_COSTS["I"], NEXT_ROLE[state]))
        branches = (
            (
                cost + edit_cost + bounds[next_pos][next_state],
                script + edit,
                cost + edit_cost,
                next_pos,
                next_state,
            )
            for next_pos, edit, edit_cost, next_state in moves
            if next_state in allowed_states
        )
        stack += sorted(branches, reverse=True)
    return incumbent


def steps(shape: str, entry: str, goal: str) -> list[tuple[str, int | None, str]]:
    """Return the minimum-cost edits as ``(edit, turn_index, next_state)``. The index is None for insertions."""
    edit_steps, pos, state = [], 0, entry
    for edit in find_min_cost_edits(shape, entry, goal)[1]:
        state = (
            shape[pos].lower()
            if edit == "K"
            else state if edit == "D" else NEXT_ROLE[state]
        )
        edit_steps.append((edit, None if edit == "I" else pos, state))
        pos += edit != "I"
    return edit_steps


def crossings(shape: str, is_first: bool, is_last: bool) -> list[tuple[str, str, int]]:
    """Return ``(entry, goal, min_cost)`` for each feasible state pair of one segment, sorted by edit script."""
    state_pairs = [
        (entry, goal)
        for entry in ([START] if is_first else NEXT_ROLE)
        for goal in ([END] if is_last else NEXT_ROLE)
    ]
    options = sorted(
        (find_min_cost_edits(shape, *pair)[::-1], pair) for pair in state_pairs
    )
    return [(*pair, cost) for (_, cost), pair in options if cost < math.inf]


def find_best_route(
    segments: Sequence[Sequence[tuple[str, str, int]]],
) -> list[tuple[str, str]]:
    """Pick the entry and goal from each segment's :func:`crossings` that minimize total cost, then edit script order.

    For a given segment and entry, no edit script is a prefix of another, so taking the first option that achieves the
    minimum cost breaks ties correctly.
    """
    suffix_costs = [{END: 0}]
    for options in reversed(segments):
        costs = dict.fromkeys(NEXT_ROLE, math.inf)
        for entry, goal, cost in options:
            costs[entry] = min(costs[entry], cost + suffix_costs[-1][goal])
        suffix_costs.append(costs)

    route, state = [], START
    for options in segments:
        min_cost = suffix_costs.pop()[state]
        route.append(
            next(
                opt[:2]
                for opt in options
                if opt[0] == state and opt[2] + suffix_costs[-1][opt[1]] == min_cost
            )
        )
        state = route[-1][1]
    return route
