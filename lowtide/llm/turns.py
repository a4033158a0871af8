"""Ordering of conversation turns, including conversations too large for a single task."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.llm.tables import text_or_empty
from lowtide.operators.ordering import with_running_total
from lowtide.operators.skew import salted_join
from lowtide.session import checkpointed

TURN_ORDER = ("turn", "role", "text")
# Above this many oversized conversations, use a shuffle join instead of broadcasting their ids.
MAX_BROADCAST_IDS = 1_000_000


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Select the ``TURN_ORDER`` columns and the join key ``conversation``, which wraps the id in a struct for null-safe joins."""
    return turns.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        *(
            F.make_valid_utf8(text_or_empty(name)).alias(name)
            for name in ("role", "text")
        ),
    )


def split_by_size(
    turns: DataFrame, size: Column, limit: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``normalize_turns`` output into conversations with total size at most ``limit`` and oversized ones, if any.

    Oversized conversations are sorted with range partitioning, and each turn gets the total size of earlier turns as ``before``.
    """
    sizes = turns.groupBy("conversation").agg(F.sum(size).alias("size"))
    oversized_ids = checkpointed(
        sizes.filter(F.col("size") > limit).select("conversation")
    )
    if not (n_oversized := oversized_ids.count()):
        return turns, None

    def join_oversized_ids(how: str) -> DataFrame:
        if n_oversized <= MAX_BROADCAST_IDS:
            return turns.join(F.broadcast(oversized_ids), "conversation", how)
        return salted_join(turns, oversized_ids, ["conversation"], "turn", how)

    # The order of duplicate rows is irrelevant, but a tiebreaker lets a range partition boundary fall between them.
    oversized_turns = join_oversized_ids("left_semi").withColumn(
        "copy_no", F.monotonically_increasing_id()
    )
    with_totals = with_running_total(
        oversized_turns, ["conversation"], [*TURN_ORDER, "copy_no"], size, "before"
    )
    return join_oversized_ids("left_anti"), with_totals.withColumn(
        "before", F.col("before") - size
    ).drop("copy_no")
