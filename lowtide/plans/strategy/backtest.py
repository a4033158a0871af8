"""Backtests of the strategy, assuming the portfolio owner acts on every briefing."""

from pyspark.sql import DataFrame, SparkSession

from lowtide.operators import trading
from lowtide.operators.bars import CLOSE
from lowtide.operators.returns import compute_account_returns
from lowtide.operators.strategy import RUN_KEY
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import BENCHMARK, MONTHLY_FUNDING
from lowtide.sources.store import publish


def strategy_backtest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    funding: float = MONTHLY_FUNDING,
) -> DataFrame:
    """Simulate trading each portfolio's briefings with its own cash: buy each new best dip, sell on recovery, reinvest.

    Each run applies funding, sells the lots whose close that day has recovered to the 20-bar high at purchase, and then
    invests all available cash in a new best signal. Assumes fractional shares and no transaction costs. Publishes
    ``accounts`` (as of the end of each run) and ``trades``; the saved strategy state is not modified.
    """
    briefings, lots = _simulate_trading(Inputs(spark, data_dir), funding)
    tables = {
        "accounts": trading.accounts(briefings, lots),
        "trades": trading.lots_to_trades(lots),
    }
    return publish(spark, output, **tables).read("accounts")


def backtest_returns(
    spark: SparkSession,
    data_dir: str,
    funding: float = MONTHLY_FUNDING,
    benchmark: str = BENCHMARK,
) -> DataFrame:
    """Compare each portfolio's backtest with investing the same contributions in the benchmark.

    Returns the final value and money-weighted 30-day growth factor of both, the account's time-weighted
    ``final_index``, and its maximum drawdown, expressed as the index's ``lowest_ratio`` to a prior peak.
    """
    inputs = Inputs(spark, data_dir)
    return compute_account_returns(
        trading.accounts(*_simulate_trading(inputs, funding)), inputs.closes(benchmark)
    )


def _simulate_trading(inputs: Inputs, funding: float) -> tuple[DataFrame, DataFrame]:
    """Return all briefings and the lots purchased by acting on them."""
    replayed_runs = inputs.replayed_runs(
        inputs.listed_official_signals(), funding=funding
    )
    briefings = checkpointed(
        replayed_runs.select(*RUN_KEY, "cash", "is_new_best", "best")
    )
    selected_tickers = briefings.filter("is_new_best").select("best.ticker")
    closes = inputs.series(CLOSE, only=selected_tickers)
    buy_candidates = checkpointed(
        trading.find_buy_candidates(
            briefings, closes, inputs.n_prices + briefings.count()
        )
    )
    return briefings, checkpointed(trading.simulate_purchases(buy_candidates))
