"""Simulate trading on the briefings: spend all free cash on each new best signal, and sell a lot once it regains its high.

A lot's sale date depends only on prices and run dates, so it is computed for all buy candidates in parallel. Only the
cash balance is sequential, and it is computed in a single fold over each portfolio's candidates. All arrays here are
bounded by the number of calendar days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lowtide.functions.windows import later
from lowtide.operators.indicators import with_drawdown, with_history_columns
from lowtide.operators.sizing import repartition_by_row_count
from lowtide.operators.skew import find_hot_keys, salted_join
from lowtide.operators.strategy import RUN_KEY

_LOT_SCHEMA = "struct<run_date: date, cash: double, sold_on: date, sale_price: double, shares: double>"


def find_buy_candidates(
    briefings_df: DataFrame, closes_df: DataFrame, n_rows: int = 0
) -> DataFrame:
    """Return each run with a new best signal at a positive price, and the outcome of a lot bought on that run.

    ``marks`` holds the latest close as of each run from purchase until sale. The lot is sold (``sold_on``,
    ``sale_price``) on the first later run date with a same-day bar that closes at or above the signal's rolling high.
    ``n_rows`` is the size of both inputs, used to size the partitions of the join between their arrays.
    """
    n_days = F.coalesce(F.datediff(later("trade_date"), "trade_date"), F.lit(1))
    filled_bars = F.flatten(
        F.collect_list(
            F.array_repeat(
                F.struct("trade_date", "close_price", "rolling_high"), "n_days"
            )
        )
    )
    highs_df = with_drawdown(with_history_columns(closes_df)).withColumn(
        "n_days", n_days
    )
    series_df = highs_df.groupBy("ticker").agg(
        F.min("trade_date").alias("first_date"), F.sort_array(filled_bars).alias("days")
    )

    def get_bar_as_of(day: Column) -> Column:
        return F.get("days", F.least(F.datediff(day, "first_date"), F.size("days") - 1))

    def should_sell(day: Column) -> Column:
        has_recovered = (
            get_bar_as_of(day)["close_price"]
            >= get_bar_as_of(F.col("run_date"))["rolling_high"]
        )
        return (
            (day > F.col("run_date"))
            & (get_bar_as_of(day)["trade_date"] == day)
            & has_recovered
        )

    def is_held(day: Column) -> Column:
        return (day >= F.col("run_date")) & (
            F.isnull("sold_on") | (day < F.col("sold_on"))
        )

    def mark_to_market(day: Column) -> Column:
        return F.struct(
            day.alias("day"), get_bar_as_of(day)["close_price"].alias("close_price")
        )

    candidates_df = briefings_df.filter("is_new_best and best.price > 0").select(
        *RUN_KEY, "cash", "best.ticker", "best.price"
    )
    run_dates_df = briefings_df.groupBy("portfolio_id").agg(
        F.collect_list("run_date").alias("run_dates")
    )
    joined_df = candidates_df.join(run_dates_df, "portfolio_id")
    return (
        salted_join(
            joined_df,
            series_df,
            ["ticker"],
            "portfolio_id",
            hot=find_hot_keys(candidates_df, ["ticker"]),
            n_rows=n_rows,
        )
        .withColumn("sold_on", F.array_min(F.filter("run_dates", should_sell)))
        .select(
            *candidates_df.columns,
            "sold_on",
            F.when(
                F.isnotnull("sold_on"), get_bar_as_of(F.col("sold_on"))["close_price"]
            ).alias("sale_price"),
            F.transform(F.filter("run_dates", is_held), mark_to_market).alias("marks"),
        )
    )


def simulate_purchases(candidates_df: DataFrame) -> DataFrame:
    """Return the candidates for which there was free cash, with the ``shares`` bought. The input is read twice."""

    def apply_candidate(lots: Column, candidate: Column) -> Column:
        """Append a lot if there is free cash.

        Each purchase spends all cash, so free cash is the deposits plus sale proceeds since the last purchase.
        """
        last_lot = F.try_element_at(lots, F.lit(-1))
        sold_lots = F.filter(
            lots,
            lambda lot: (lot["sold_on"] > last_lot["run_date"])
            & (lot["sold_on"] <= candidate["run_date"]),
        )
        deposits = candidate["cash"] - F.coalesce(last_lot["cash"], F.lit(0.0))
        free_cash = F.aggregate(
            sold_lots,
            deposits,
            lambda acc, lot: acc + lot["shares"] * lot["sale_price"],
        )
        new_lot = candidate.withField(
            "shares", free_cash / candidate["price"]
        ).dropFields("price")
        return F.when(free_cash > 0, F.array_append(lots, new_lot)).otherwise(lots)

    sorted_candidates = F.sort_array(
        F.collect_list(F.struct("run_date", "cash", "sold_on", "sale_price", "price"))
    )
    collected_df = candidates_df.groupBy("portfolio_id").agg(
        sorted_candidates.alias("chances")
    )
    lots_df = collected_df.select(
        "portfolio_id",
        F.inline(
            F.aggregate(
                "chances", F.array().cast(f"array<{_LOT_SCHEMA}>"), apply_candidate
            )
        ),
    )
    return candidates_df.join(lots_df.select(*RUN_KEY, "shares"), list(RUN_KEY))


def lots_to_trades(lots_df: DataFrame) -> DataFrame:
    """Explode lots into buy and sell trades, each with the purchase date of its lot."""
    purchase = F.struct("run_date", F.lit("buy").alias("side"), "price")
    sale = F.struct(
        F.col("sold_on").alias("run_date"),
        F.lit("sell").alias("side"),
        F.col("sale_price").alias("price"),
    )
    exploded_trades = F.inline(F.array(purchase, sale))
    trades_df = lots_df.select(
        "portfolio_id",
        exploded_trades,
        "ticker",
        "shares",
        F.col("run_date").alias("bought_on"),
    )
    return trades_df.filter(F.col("run_date").isNotNull())


def accounts(briefings_df: DataFrame, lots_df: DataFrame) -> DataFrame:
    """Return the account balances after each run's trades. Counts ``briefings_df`` first to size the partitions."""
    is_sale = F.col("side") == "sell"
    run_trades = lots_to_trades(lots_df).groupBy(*RUN_KEY)
    run_trades = run_trades.agg(
        F.max(F.when(~is_sale, F.col("ticker"))).alias("bought_ticker"),
        F.count_if(is_sale).alias("n_sold"),
        F.sum(F.when(is_sale, F.col("shares") * F.col("price"))).alias("proceeds"),
    )
    marks_df = lots_df.select(
        "portfolio_id", "shares", F.inline("marks")
    ).withColumnRenamed("day", "run_date")
    market_value = F.sum(F.col("shares") * F.col("close_price"))
    open_lots_df = marks_df.groupBy(*RUN_KEY).agg(
        F.count("*").alias("n_open"), market_value.alias("open_value")
    )

    has_bought = F.col("bought_ticker").isNotNull()
    purchase_window = Window.partitionBy("portfolio_id", "n_purchases").orderBy(
        "run_date"
    )
    spent_deposits = F.max(F.when(has_bought, F.col("cash"))).over(purchase_window)
    unspent_proceeds = F.sum(F.when(has_bought, 0.0).otherwise(F.col("proceeds"))).over(
        purchase_window
    )
    joined_df = briefings_df.join(run_trades, list(RUN_KEY), "left").join(
        open_lots_df, list(RUN_KEY), "left"
    )
    return (
        repartition_by_row_count(joined_df, ["portfolio_id"], briefings_df.count())
        .fillna(0, ["n_sold", "proceeds", "n_open", "open_value"])
        .withColumn(
            "n_purchases",
            F.count_if(has_bought).over(
                Window.partitionBy("portfolio_id").orderBy("run_date")
            ),
        )
        .withColumn(
            "free_cash",
            F.col("cash") - F.coalesce(spent_deposits, F.lit(0.0)) + unspent_proceeds,
        )
        .select(
            *RUN_KEY,
            "bought_ticker",
            "n_sold",
            "n_open",
            "free_cash",
            "open_value",
            F.col("cash").alias("paid_in"),
        )
    )
