"""Reference implementations of conversation repair: brute-force search and dynamic programming over suffixes."""

import re
from collections.abc import Iterator
from itertools import count

from lowtide.llm.repair_search import EditCosts


def detect_turn_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    def detect_fault(index: int, text: str) -> str | None:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        if not non_whitespace:
            return "blank"
        return (
            "duplicate"
            if turns[index] in turns[:index]
            else None if non_whitespace[-1] in ".!?" else "truncated"
        )

    return [detect_fault(index, text) for index, (_, text) in enumerate(turns)]


def _iter_candidate_edits(
    row: tuple | None, fault: str | None, costs: EditCosts
) -> Iterator[tuple[str, int, list]]:
    """Yield each possible next edit with its cost and the turns it emits."""
    yield from (("I", costs.insert, [(role, "")]) for role in ("user", "assistant"))
    if row:
        yield "D", costs.delete, []
    if row and fault in (None, "truncated"):
        penalty = costs.truncated if fault else 0
        yield "K", penalty, [row]
        yield from (
            ("R", penalty + costs.rerole, [(role, row[1])])
            for role in ("user", "assistant")
        )


def repair_by_brute_force(
    turns: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, list]:
    """Return the minimum cost, edit script and repaired turns, using iterative deepening on the cost budget."""
    rows = [*zip(turns, detect_turn_faults(turns)), (None, None)]

    def search(
        index: int, budget: int, edit_script: str, repaired: list
    ) -> Iterator[tuple]:
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if index == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            yield edit_script, repaired
        if re.fullmatch("s?(ua)*u?", initials):
            for edit, cost, emitted in _iter_candidate_edits(*rows[index], costs):
                if cost <= budget:
                    yield from search(
                        index + (edit != "I"),
                        budget - cost,
                        edit_script + edit,
                        repaired + emitted,
                    )

    return next(
        (budget, *min(solutions))
        for budget in count()
        if (solutions := list(search(0, budget, "", [])))
    )


def repair_by_dynamic_programming(
    turns: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, list]:
    """Compute the brute-force result for long conversations from the best suffix repair after each role initial."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}
    next_best = {}
    for row, fault in reversed([*zip(turns, detect_turn_faults(turns)), (None, None)]):
        best = {} if row else dict.fromkeys(["", "a"], (0, "", []))
        for state in [*transitions] * 3:
            for edit, cost, emitted in _iter_candidate_edits(row, fault, costs):
                next_state = (emitted[0][0][:1] or "?") if emitted else state
                suffix = (best if edit == "I" else next_best).get(next_state)
                if suffix and (not emitted or next_state in transitions[state]):
                    candidate = (
                        cost + suffix[0],
                        edit + suffix[1],
                        emitted + suffix[2],
                    )
                    best[state] = min(candidate, best.get(state, candidate))
        next_best = best
    return next_best[""]
