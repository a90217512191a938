"""Find the minimum-cost edits that make a conversation's roles alternate, in linear space.

A conversation is well formed if its role initials match ``(s?(ua)+)?``. The pattern is a four-state
machine, and each row is a step with weighted transitions between states. As in Hirschberg (1975),
a forward pass and a backward pass compute costs up to the midpoint. That determines the optimal
path's state at the midpoint, and both halves are then solved recursively.

A path's edit script (``audit``) lists its edits by initial: Delete, Insert, Keep, Rerole. Cost ties
are broken by the lexicographically smallest script. The forward pass therefore also tracks the
ranks of its four partial scripts, without storing the scripts themselves.
"""

import math
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

STATES = START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
# The next state for each role initial, indexed by the current state.
_TRANSITIONS = (
    {"s": AFTER_SYSTEM, "u": AFTER_USER},
    {"u": AFTER_USER},
    {"a": AFTER_ASSISTANT},
    {"u": AFTER_USER},
)
# A conversation's shape has one symbol per row: its role's initial, or 'o' for any other role, in
# upper case if the row is truncated. A '-' marks a row that must be deleted. A '$' terminates the
# conversation and transitions back to START.
UNUSABLE, END = "-", "$"


class EditCosts(NamedTuple):
    """The cost of each edit, and the penalty for keeping a truncated row. All are positive."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


class Transition(NamedTuple):
    """A step's optimal transition between two states. Ties from one state are broken by ``audit``."""

    before: int
    after: int
    cost: int
    audit: str | int


Step = Sequence[Transition]


def _get_expected_role(state: int) -> str:
    """Return the initial of the role that an insertion or role change must use in this state."""
    return "a" if state == AFTER_USER else "u"


def _build_transitions(symbol: str, costs: EditCosts) -> Step:
    """Build the minimum-cost transitions between states for one shape symbol.

    Insertions precede the row's own edit. They are not tried before a deletion, since inserting
    after it is equivalent.
    """
    candidates = []
    penalty = costs.truncated * symbol.isupper()
    for source in STATES:
        state = source
        if symbol != END:
            candidates.append(Transition(source, source, costs.delete, "D"))
        for n_inserts in range(3 * (symbol != UNUSABLE)):
            cost = n_inserts * costs.insert + penalty
            edits = n_inserts * "I"
            next_states = _TRANSITIONS[state]
            expected_state = next_states[_get_expected_role(state)]
            if symbol != END:
                candidates.append(
                    Transition(source, expected_state, cost + costs.rerole, edits + "R")
                )
            elif state in (START, AFTER_ASSISTANT):
                candidates.append(Transition(source, START, cost, edits))
            if symbol.lower() in next_states:
                candidates.append(
                    Transition(source, next_states[symbol.lower()], cost, edits + "K")
                )
            state = expected_state
    return list(
        {
            transition[:2]: transition
            for transition in sorted(candidates, reverse=True)
        }.values()
    )


def build_row_steps(costs: EditCosts) -> dict[str, Step]:
    """Map each shape symbol to its transitions."""
    return {
        symbol: _build_transitions(symbol, costs)
        for symbol in "suaoSUAO" + UNUSABLE + END
    }


def _forward_pass(
    steps: Sequence[Step], start_state: int
) -> dict[int, tuple[int, int]]:
    """Return each reachable state's minimum cost and the rank of that path's edit script."""
    reachable = {start_state: (0, 0)}
    for step in steps:
        best: dict[int, tuple] = {}
        for source, target, cost, audit in step:
            if source in reachable:
                candidate = (reachable[source][0] + cost, reachable[source][1], audit)
                best[target] = min(candidate, best.get(target, candidate))
        ranked_states = sorted(best, key=lambda state: best[state][1:])
        reachable = {
            state: (best[state][0], rank) for rank, state in enumerate(ranked_states)
        }
    return reachable


def _backward_pass(steps: Sequence[Step], end_state: int) -> list[float]:
    """Return the minimum cost from each state to ``end_state``."""
    costs = [0 if state == end_state else math.inf for state in STATES]
    for step in reversed(steps):
        next_costs = costs
        costs = [math.inf] * len(STATES)
        for source, target, cost, _ in step:
            costs[source] = min(costs[source], cost + next_costs[target])
    return costs


def find_optimal_states(
    steps: Sequence[Step], start_state: int = START, end_state: int = START
) -> list[int]:
    """Return the optimal path's state before each step, followed by its final state."""
    if len(steps) < 2:
        return [start_state, end_state][: len(steps) + 1]
    left = steps[: len(steps) // 2]
    right = steps[len(steps) // 2 :]
    forward = _forward_pass(left, start_state)
    backward = _backward_pass(right, end_state)
    *_, mid_state = min(
        (cost + backward[state], rank, state) for state, (cost, rank) in forward.items()
    )
    return (
        find_optimal_states(left, start_state, mid_state)
        + find_optimal_states(right, mid_state, end_state)[1:]
    )


def as_one_step(steps: Sequence[Step]) -> Step:
    """Compose consecutive steps into one, so ``find_optimal_states`` can treat chunks like rows."""
    return [
        Transition(source, target, *best)
        for source in STATES
        for target, best in _forward_pass(steps, source).items()
    ]


class RepairResult(NamedTuple):
    """The result of applying the optimal edits to a sequence of rows.

    For each output message, ``sources`` holds the index of its source row, or None if it was
    inserted, and ``roles`` holds its new role, or None if the role is unchanged.
    """

    cost: int
    audit: str
    sources: list[int | None]
    roles: list[str | None]


def find_min_cost_repair(
    steps: Sequence[Step], start_state: int = START, end_state: int = START
) -> RepairResult:
    """Find the minimum-cost edits between two states, given row steps from ``build_row_steps``."""
    path = zip(steps, pairwise(find_optimal_states(steps, start_state, end_state)))
    transitions = [
        transition
        for step, endpoints in path
        for transition in step
        if transition[:2] == endpoints
    ]
    sources, roles = [], []
    for row, (state, _, _, edits) in enumerate(transitions):
        for edit in edits.replace("D", ""):
            sources.append(None if edit == "I" else row)
            roles.append(
                None
                if edit == "K"
                else {"u": "user", "a": "assistant"}[_get_expected_role(state)]
            )
            state = _TRANSITIONS[state][_get_expected_role(state)]
    edits = "".join(transition.audit for transition in transitions)
    return RepairResult(
        sum(transition.cost for transition in transitions), edits, sources, roles
    )
