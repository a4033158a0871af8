"""Jobs that adjust prices for stock splits and reconcile recorded splits with price jumps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.formulas import is_official
from lowtide.functions.windows import earlier
from lowtide.operators import bars, splits
from lowtide.operators.indicators import compute_screen_indicators
from lowtide.plans.inputs import Inputs
from lowtide.settings import DEFAULT_RULES, ScreenRules
from lowtide.sources.store import publish


def split_adjusted_bars(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Adjust each ticker's history for splits, which would otherwise cause a month of false signals.

    ``was_signal`` and ``is_signal`` flag official signals before and after adjustment. Publishes ``adjusted_bars``, and
    writes splits that cannot be applied to ``unusable_actions``. Every run recomputes from the raw prices, including
    archived ones, so no price is adjusted twice and canceled splits are reverted.
    """
    inputs = Inputs(spark, data_dir)
    factor = F.col("split_factor")
    unadjusted_df = compute_screen_indicators(
        _load_bars_with_split_factors(inputs).drop("splits"), rules
    )
    price_cols = (
        F.try_divide(name, factor).alias(name)
        for name in bars.VALUES
        if name != "volume"
    )
    adjusted_df = unadjusted_df.select(
        *bars.BAR_KEY,
        *price_cols,
        (F.col("volume") * factor).alias("volume"),
        factor,
        is_official(rules).alias("was_signal"),
    )
    flagged_df = compute_screen_indicators(adjusted_df, rules).select(
        *adjusted_df.columns, is_official(rules).alias("is_signal")
    )
    unusable_df = splits.unusable_actions(inputs.table("corporate_actions"))
    return publish(
        spark, output, adjusted_bars=flagged_df, unusable_actions=unusable_df
    ).read("adjusted_bars")


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile recorded splits with price jumps, showing which jumps adjustment removes and which stay unexplained.

    Returns one row per pair of consecutive bars that spans a recorded split, or whose close moves up or down by a
    common split ratio before or after adjustment. ``is_flagged`` is true if ``suspect_signals``, run with the archive,
    reports a split at that bar.
    """

    def price_ratio(prev_col: str, curr_col: str) -> Column:
        return F.try_divide(F.nullif(prev_col, F.lit(0.0)), curr_col)

    def is_jump(prev_col: str, curr_col: str) -> Column:
        prev_price = F.col(prev_col)
        curr_price = F.col(curr_col)
        return splits.looks_like_split(
            prev_price, curr_price
        ) | splits.looks_like_split(curr_price, prev_price)

    def is_between_bars(split: Column) -> Column:
        return (split["ex_date"] > F.col("prev_date")) & (
            split["ex_date"] <= F.col("trade_date")
        )

    raw_cols = ("prev_close", "close_price")
    adjusted_cols = ("prev_adjusted", "adjusted")
    changes_df = (
        compute_screen_indicators(
            _load_bars_with_split_factors(Inputs(spark, data_dir))
        )
        .withColumn("adjusted", F.try_divide("close_price", "split_factor"))
        .withColumns(
            {"prev_date": earlier("trade_date"), "prev_adjusted": earlier("adjusted")}
        )
        .select(
            *bars.BAR_KEY,
            splits.combined_ratio(F.filter("splits", is_between_bars)).alias(
                "recorded_ratio"
            ),
            price_ratio(*raw_cols).alias("raw_step"),
            price_ratio(*adjusted_cols).alias("adjusted_step"),
            F.when(is_jump(*adjusted_cols), "unexplained")
            .when(is_jump(*raw_cols), "repaired")
            .otherwise("no_jump")
            .alias("status"),
            (is_official() & splits.has_split_in_window()).alias("is_flagged"),
        )
    )
    return changes_df.filter(
        F.col("recorded_ratio").isNotNull() | (F.col("status") != "no_jump")
    )


def _load_bars_with_split_factors(inputs: Inputs) -> DataFrame:
    splits_df = splits.collect_recorded_splits(inputs.table("corporate_actions"))
    return splits.with_split_factor(
        bars.deduplicate(inputs.deliveries_with_archive()), splits_df
    )
