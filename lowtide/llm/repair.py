"""Repair conversation structure with a minimum-cost sequence of edits.

Spark detects faulty turns and applies the edits; the search only receives one symbol per turn. Conversations longer
than one block are split into blocks, which are solved in parallel for every pair of entry and goal states. A second
search over those solutions picks the state at each block boundary, giving the same edits as one search over all turns.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.llm import repair_search as search
from lowtide.llm import tasks
from lowtide.llm.repair_search import END, START, EditCosts, Transition
from lowtide.llm.turns import TURN_ORDER, normalize_turns, split_by_size
from lowtide.operators.skew import salted_join
from lowtide.session import checkpointed

TURNS_PER_BLOCK = 1024

_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_ENDS = (".", "!", "?")
_ROLE_BY_STATE = {search.AFTER_USER: "user", search.AFTER_ASSISTANT: "assistant"}
_BLOCK_KEY = ["conversation", "block_no"]


def repair_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Repair malformed conversations, given as rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    A well-formed conversation is either empty or an optional system prompt followed by user/assistant exchanges. Roles
    are matched on their first letter. A turn's ``fault`` is the first that applies of: ``blank``, ``duplicate`` (same
    role and text as an earlier turn) and ``truncated`` (the last non-whitespace character is not one of ``.!?``). Blank
    and duplicate turns must be deleted. Any turn may be deleted or reassigned to the user or assistant role, and empty
    turns may be inserted. The minimum-cost edit sequence is chosen, with ties broken lexicographically by edit code.

    Returns one row per input turn and per insertion, ordered by ``step`` within each ``conv_id``. Each row has the
    ``edit`` (K, R, D or I for keep, rerole, delete or insert), its ``cost``, the original ``turn``, ``fault`` and
    ``old_role`` (all null for insertions), and the resulting ``role`` and ``text``. Filter out the D rows to get the
    repaired conversation.

    Null roles and texts are treated as empty, and text length is unlimited. Rows with a null id form one conversation.
    Null turn numbers sort first, ties are ordered by role and text, and repeated rows count as duplicates. All other
    columns are dropped regardless of name, and empty input returns no rows.
    """
    short_df, long_df = split_by_size(normalize_turns(turns), F.lit(1), TURNS_PER_BLOCK)
    blocks = _build_short_conversation_blocks(short_df)
    if long_df is not None:
        blocks = blocks.unionByName(
            _with_boundary_states(_build_long_conversation_blocks(long_df), costs)
        )

    def plan_edits(
        symbols: pa.Array, entries: pa.Array, goals: pa.Array
    ) -> tasks.Columns:
        problems = zip(symbols.to_pylist(), entries.to_pylist(), goals.to_pylist())
        return {
            "edits": [_compute_block_edits(*problem, costs) for problem in problems]
        }

    schema = "edits array<struct<edit: string, place: int, new_role: string>>"
    planned = blocks.withColumn(
        "plan",
        tasks.per_text(
            plan_edits, schema, F.col("symbols"), F.col("entry"), F.col("goal")
        ),
    )
    edit = F.col("planned.edit")
    source_turn = F.get("turns", F.col("planned.place"))
    edit_cost = (
        F.when(edit == "R", costs.rerole)
        .when(edit == "D", costs.delete)
        .when(edit == "I", costs.insert)
    )
    truncation_cost = F.when(
        (edit != "D") & (source_turn["fault"] == "truncated"), costs.truncated
    )
    return planned.select(
        *_BLOCK_KEY, "turns", F.posexplode("plan.edits").alias("edit_no", "planned")
    ).select(
        "conversation.conv_id",
        (F.col("block_no") * (2 * TURNS_PER_BLOCK + 2) + F.col("edit_no")).alias(
            "step"
        ),
        edit,
        (edit_cost.otherwise(0) + truncation_cost.otherwise(0))
        .cast("long")
        .alias("cost"),
        source_turn["turn"].alias("turn"),
        source_turn["fault"].alias("fault"),
        source_turn["role"].alias("old_role"),
        F.coalesce("planned.new_role", source_turn["role"]).alias("role"),
        F.coalesce(source_turn["text"], F.lit("")).alias("text"),
    )


def _build_short_conversation_blocks(turns: DataFrame) -> DataFrame:
    dedup_window = Window.partitionBy("conversation", "role", "text").orderBy("turn")
    flagged = turns.repartition("conversation").withColumn(
        "is_repeat", F.row_number().over(dedup_window) > 1
    )
    blocks = _gathered(flagged.withColumn("block_no", F.lit(0).cast("long")))
    return blocks.withColumns({"entry": F.lit(START), "goal": F.lit(END)})


def _build_long_conversation_blocks(turns: DataFrame) -> DataFrame:
    hashed = turns.withColumn("digest", F.unhex(F.sha2("text", 256)))
    dedup_keys = ["conversation", "role", "digest"]
    first_seen = hashed.groupBy(*dedup_keys).agg(F.min("before").alias("first"))
    new_cols = {
        "is_repeat": F.col("before") > F.col("first"),
        "block_no": F.expr(f"before div {TURNS_PER_BLOCK}"),
    }
    return checkpointed(
        _gathered(
            salted_join(hashed, first_seen, dedup_keys, "before").withColumns(new_cols)
        )
    )


def _gathered(turns: DataFrame) -> DataFrame:
    """Flag faults and aggregate to one row per block, with its sorted ``turns`` and their encoded ``symbols``."""
    last_char = F.right(F.btrim("text", F.lit(_WHITE_SPACE)), F.lit(1))
    fault = F.when(last_char == "", "blank").when(F.col("is_repeat"), "duplicate")
    flagged = turns.withColumn(
        "fault", fault.when(~last_char.isin(*_SENTENCE_ENDS), "truncated")
    )
    turn_struct = F.struct(
        *TURN_ORDER, "is_repeat", "fault", _encode_turn_symbol().alias("symbol")
    )
    blocks = flagged.groupBy(*_BLOCK_KEY).agg(
        F.sort_array(F.collect_list(turn_struct)).alias("turns")
    )
    return blocks.withColumn("symbols", F.array_join("turns.symbol", ""))


def _encode_turn_symbol() -> Column:
    initial = F.left("role", F.lit(1))
    symbol = F.when(
        initial.isin(*search.ROLE_INITIAL_BY_STATE.values()), initial
    ).otherwise(search.OTHER_ROLE)
    return (
        F.when(F.isnull("fault"), symbol)
        .when(F.col("fault") == "truncated", F.upper(symbol))
        .otherwise(search.DOOMED)
    )


def _with_boundary_states(blocks: DataFrame, costs: EditCosts) -> DataFrame:
    """Add each block's ``entry`` and ``goal`` states. At most ten costs per block are collected into a single task."""

    def solve_blocks(symbols: pa.Array) -> tasks.Columns:
        return {
            "crossings": [
                _compute_transition_costs(block, costs) for block in symbols.to_pylist()
            ]
        }

    schema = "crossings array<struct<entry: int, goal: int, cost: long>>"
    solved = blocks.select(
        *_BLOCK_KEY,
        tasks.per_text(solve_blocks, schema, F.col("symbols"))["crossings"].alias(
            "crossings"
        ),
    )
    sorted_transitions = F.sort_array(
        F.collect_list(F.struct("block_no", "crossings"))
    )["crossings"]
    conversations = solved.groupBy("conversation").agg(
        sorted_transitions.alias("blocks")
    )
    schema = "conversation struct<conv_id: long>, block_no long, entry int, goal int"
    return blocks.join(
        tasks.map_rows(
            conversations, partial(_resolve_boundary_states, costs=costs), schema
        ),
        _BLOCK_KEY,
    )


def _compute_transition_costs(
    symbols: str, costs: EditCosts
) -> list[tuple[int, int, int]]:
    """Return ``(entry, goal, minimum cost)`` for each feasible pair of states, sorted by edit string."""
    solutions = []
    for entry, goal in product(search.NON_TERMINAL_STATES, repeat=2):
        if path := search.find_min_cost_path(
            search.build_layers(symbols, goal, costs), entry, goal
        ):
            solutions.append(
                (
                    "".join(step.audit for step in path),
                    entry,
                    goal,
                    sum(step.cost for step in path),
                )
            )
    return [solution[1:] for solution in sorted(solutions)]


def _resolve_boundary_states(
    conversation: dict, blocks: list[list[dict]], costs: EditCosts
) -> Iterator[tuple]:
    layers = [defaultdict(list) for _ in blocks]
    for layer, transitions in zip(layers, blocks):
        for transition in transitions:
            layer[transition["entry"]].append(
                Transition("", transition["cost"], transition["goal"])
            )
    path = search.find_min_cost_path(
        [*layers, search.build_final_layer(costs)], START, END
    )
    states = [START, *(step.after for step in path[:-2]), END]
    return (
        (conversation, block_no, states[block_no], states[block_no + 1])
        for block_no in range(len(blocks))
    )


@lru_cache(maxsize=1024)
def _compute_block_edits(
    symbols: str, entry: int, goal: int, costs: EditCosts
) -> list[tuple]:
    """Return ``(edit, turn index in the block, new role)`` per edit. Cached because most blocks encode identically."""
    edits, state = [], entry
    for index, step in enumerate(
        search.find_min_cost_path(
            search.build_layers(symbols, goal, costs), entry, goal
        )
    ):
        for edit in step.audit:
            state = search.get_next_state(state)
            edits.append(
                (
                    edit,
                    None if edit == "I" else index,
                    _ROLE_BY_STATE[state] if edit in "IR" else None,
                )
            )
        state = step.after
    return edits
