"""Money-weighted and time-weighted returns for accounts that receive deposits.

Money-weighted growth is the constant rate at which the deposits would compound to the final value. The time-weighted
index excludes the effect of deposits. Both fold over an array of a portfolio's runs, bounded in size by the calendar.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.operators.asof import join_series_as_of

DAYS_PER_MONTH = 30
# The growth rate is defined only if the final value, net of any last-day deposit, exceeds this amount.
MIN_REMAINDER = 0.01

_NEWTON_ITERATIONS = 40


def compute_account_returns(accounts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Compute each portfolio's final value and growth, and those of the same deposits invested in the benchmark.

    ``accounts`` has ``paid_in``, ``free_cash`` and ``open_value`` after each run, and ``benchmark`` has one ticker's
    closes. The benchmark metrics are null unless it has a positive close as of every run.
    """
    run_window = Window.partitionBy("portfolio_id").orderBy("run_date")
    value = F.col("value")
    deposit = F.col("deposit")
    close = F.col("close_price")
    closes = benchmark.select(F.col("trade_date").alias("run_date"), "close_price")
    prev_value = F.lag(value).over(run_window)
    benchmark_units = F.when(
        F.count_if(close > 0) == F.count("*"), F.sum(F.try_divide(deposit, close))
    )
    summary = (
        join_series_as_of(accounts, closes, "run_date")
        .withColumn("value", F.col("free_cash") + F.col("open_value"))
        .withColumn(
            "deposit", F.col("paid_in") - F.lag("paid_in", default=0.0).over(run_window)
        )
        .withColumn(
            "factor",
            F.when(prev_value > 0, (value - deposit) / prev_value).otherwise(1.0),
        )
        .groupBy("portfolio_id")
        .agg(
            F.max("run_date").alias("last_date"),
            F.max_by("paid_in", "run_date").alias("paid_in"),
            F.max_by(value, "run_date").alias("final_value"),
            (benchmark_units * F.max_by(close, "run_date")).alias("benchmark_value"),
            F.sort_array(
                F.collect_list(F.when(deposit != 0, F.struct("run_date", "deposit")))
            ).alias("deposits"),
            F.sort_array(F.collect_list(F.struct("run_date", "factor")))[
                "factor"
            ].alias("factors"),
        )
    )
    growth_to_value_col = {
        "monthly_growth": "final_value",
        "benchmark_growth": "benchmark_value",
    }
    growth_exprs = (
        monthly_growth(F.col(value_col), F.col("deposits"), F.col("last_date"))
        for value_col in growth_to_value_col.values()
    )
    growth_cols = (
        growth.alias(name) for name, growth in zip(growth_to_value_col, growth_exprs)
    )
    index_cols = F.inline(
        F.array(time_weighted_index(F.col("factors")).dropFields("peak"))
    )
    return summary.select(
        "portfolio_id",
        "paid_in",
        *growth_to_value_col.values(),
        *growth_cols,
        index_cols
    )


def monthly_growth(final_value: Column, deposits: Column, last_date: Column) -> Column:
    """Solve for the 30-day growth factor that compounds each ``deposit`` from its ``run_date`` to the final value.

    Returns null when there may be no unique solution: after a withdrawal, with no deposit before ``last_date``, or if
    those deposits have lost all value. The log of the sum is convex in the log of the factor, so Newton's method
    converges from any initial guess above the root. The initial guess is the lowest rate at which a single deposit
    would reach the target, so no term can overflow.
    """

    def sum_by(entries: Column, term: Callable[[Column], Column]) -> Column:
        return F.aggregate(entries, F.lit(0.0), lambda acc, entry: acc + term(entry))

    def months_held(entry: Column) -> Column:
        return F.datediff(last_date, entry["run_date"]) / DAYS_PER_MONTH

    def newton_step(rate: Column, _: Column) -> Column:
        future_value = sum_by(
            prior_deposits,
            lambda entry: entry["deposit"] * F.exp(rate * months_held(entry)),
        )
        derivative = sum_by(
            prior_deposits,
            lambda entry: entry["deposit"]
            * F.exp(rate * months_held(entry))
            * months_held(entry),
        )
        return rate - F.log(future_value / target_value) * F.try_divide(
            future_value, derivative
        )

    prior_deposits = F.filter(deposits, lambda entry: entry["run_date"] < last_date)
    last_deposit = sum_by(
        deposits,
        lambda entry: F.when(
            entry["run_date"] == last_date, entry["deposit"]
        ).otherwise(0),
    )
    target_value = final_value - last_deposit
    initial_rate = F.array_min(
        F.transform(
            prior_deposits,
            lambda entry: F.log(target_value / entry["deposit"]) / months_held(entry),
        )
    )
    is_defined = F.forall(deposits, lambda entry: entry["deposit"] > 0) & (
        target_value > MIN_REMAINDER
    )
    return F.when(
        is_defined,
        F.exp(
            F.aggregate(
                F.sequence(F.lit(1), F.lit(_NEWTON_ITERATIONS)),
                initial_rate,
                newton_step,
            )
        ),
    )


def time_weighted_index(factors: Column) -> Column:
    """Compound ``factors`` from 1 and return the ``final_index``, ``peak`` and ``lowest_ratio`` to the running peak."""

    def build_state(index: Column, peak: Column, lowest_ratio: Column) -> Column:
        return F.struct(
            index.alias("final_index"),
            peak.alias("peak"),
            lowest_ratio.alias("lowest_ratio"),
        )

    def update_state(state: Column, factor: Column) -> Column:
        index = state["final_index"] * factor
        return build_state(
            index,
            F.greatest(index, state["peak"]),
            F.least(index / state["peak"], state["lowest_ratio"]),
        )

    return F.aggregate(factors, build_state(*[F.lit(1.0)] * 3), update_state)
