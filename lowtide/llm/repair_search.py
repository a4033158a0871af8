"""Find the minimum-cost edits that make roles alternate, using depth-first branch and bound.

The search runs over a layered graph. Each layer maps a grammar state to its allowed transitions, sorted by edit
string. A layer represents a single turn, the end of the conversation, or a block of turns that has already been solved
for every pair of states.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from typing import NamedTuple

# Grammar states. A valid conversation is empty, or an optional system prompt followed by one or more exchanges.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, END = range(5)
NON_TERMINAL_STATES = range(END)

# Each turn is encoded as one symbol: DOOMED if it must be deleted, otherwise its role's initial (OTHER_ROLE for an
# unrecognized role), uppercased if the text is truncated.
DOOMED, OTHER_ROLE = "x", "o"
ROLE_INITIAL_BY_STATE = {AFTER_SYSTEM: "s", AFTER_USER: "u", AFTER_ASSISTANT: "a"}


@dataclass(frozen=True)
class EditCosts:
    """The cost of each edit type and the penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3

    def __post_init__(self):
        if min(astuple(self)) < 0 or not self.insert:
            raise ValueError(
                "No cost may be negative, and an insertion must cost something"
            )


class Transition(NamedTuple):
    """An edge to the state ``after``. ``audit`` is its edit string: D (delete), I (insert), K (keep), R (rerole)."""

    audit: str
    cost: int
    after: int


Layer = Mapping[int, Sequence[Transition]]


def find_min_cost_path(
    layers: Sequence[Layer], entry_state: int, goal_state: int
) -> list[Transition] | None:
    """Return the cheapest path from ``entry_state`` to ``goal_state``, one transition per layer, or None if none exists.

    Ties are broken by edit string. Prefixes are popped in that order, so a later one must be strictly cheaper to
    replace the best path or to revisit a node. The lower bounds are within a few edits of the true cost regardless of
    suffix length, so each node is expanded only a few times and the search runs in linear time.
    """
    lower_bounds, upper_bound = _compute_suffix_bounds(layers, goal_state)
    best_cost, best_path = upper_bound + 1, None
    visited_costs: list[dict[int, int]] = [{} for _ in lower_bounds]
    stack = [(0, entry_state, 0, ())]
    while stack:
        depth, state, cost, path = stack.pop()
        if cost + lower_bounds[depth].get(
            state, math.inf
        ) >= best_cost or cost >= visited_costs[depth].get(state, math.inf):
            continue
        visited_costs[depth][state] = cost
        if depth < len(layers):
            edges = reversed(layers[depth].get(state, ()))
            stack += (
                (depth + 1, edge.after, cost + edge.cost, (edge, path))
                for edge in edges
            )
        else:
            best_cost, best_path = cost, path
    return None if best_path is None else _backtrack_moves(best_path)


def build_layers(symbols: str, goal_state: int, costs: EditCosts) -> list[Layer]:
    """Build one layer per turn, plus the end-of-conversation layer if ``goal_state`` is ``END``."""
    return [_build_turn_layer(symbol, costs) for symbol in symbols] + [
        build_final_layer(costs)
    ] * (goal_state == END)


def build_final_layer(costs: EditCosts) -> Layer:
    missing_turns = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
    return {
        state: [Transition("I" * count, count * costs.insert, END)]
        for state, count in missing_turns.items()
    }


def get_next_state(state: int) -> int:
    """Return the state reached after the next expected user or assistant turn."""
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


@cache
def _build_turn_layer(symbol: str, costs: EditCosts) -> Layer:
    """Build the transitions for a single turn.

    Consecutive insertions are omitted because they never help. Insert-then-delete is omitted because the equivalent
    delete-then-insert sorts first.
    """
    penalty = costs.truncated if symbol.isupper() else 0

    def keep_or_rerole(state: int) -> list[Transition]:
        next_states = (
            [get_next_state(state), AFTER_SYSTEM]
            if state == START
            else [get_next_state(state)]
        )
        keep_edges = [
            Transition("K", penalty, after)
            for after in next_states
            if ROLE_INITIAL_BY_STATE[after] == symbol.lower()
        ]
        return (
            []
            if symbol == DOOMED
            else [
                *keep_edges,
                Transition("R", penalty + costs.rerole, get_next_state(state)),
            ]
        )

    def build_transitions(state: int) -> list[Transition]:
        insert_edges = [
            Transition(f"I{edits}", cost + costs.insert, after)
            for edits, cost, after in keep_or_rerole(get_next_state(state))
        ]
        return [
            Transition("D", costs.delete, state),
            *insert_edges,
            *keep_or_rerole(state),
        ]

    return {state: build_transitions(state) for state in NON_TERMINAL_STATES}


def _compute_suffix_bounds(
    layers: Sequence[Layer], goal_state: int
) -> tuple[list[dict[int, int]], int]:
    """Return a lower bound on the cost of each suffix, and an upper bound on the optimal total cost if a path exists.

    A suffix's lower bound holds for any prefix, but is only listed for states from which the goal is reachable.
    """
    lower_bounds, cost_to_goal = [{goal_state: 0}], {goal_state: 0}
    for layer in reversed(layers):
        path_costs = {
            state: [
                edge.cost + cost_to_goal[edge.after]
                for edge in edges
                if edge.after in cost_to_goal
            ]
            for state, edges in layer.items()
        }
        cost_to_goal = {
            state: min(candidates)
            for state, candidates in path_costs.items()
            if candidates
        }
        lower_bounds.append(
            dict.fromkeys(cost_to_goal, min(cost_to_goal.values(), default=0))
        )
    return lower_bounds[::-1], max(cost_to_goal.values(), default=0)


def _backtrack_moves(linked_path: tuple) -> list[Transition]:
    transitions = []
    while linked_path:
        transition, linked_path = linked_path
        transitions.append(transition)
    return transitions[::-1]
