"""Benchmark beta and pairwise correlation, used to identify tickers whose dips represent the same opportunity."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators import sectors, similarity
from lowtide.operators.asof import join_series_as_of
from lowtide.operators.components import find_connected_components
from lowtide.operators.indicators import with_history_columns, with_returns
from lowtide.operators.sessions import number_sessions
from lowtide.operators.skew import salted_join
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import BENCHMARK, DEFAULT_DAY
from lowtide.sources.tables import read_table

# Correlation lookback window, and the minimum number of sessions in it for which a ticker must have a return.
LOOKBACK_SESSIONS = 120
MIN_SESSIONS = 110
MIN_CORRELATION = 0.9


def benchmark_beta(
    spark: SparkSession,
    data_dir: str,
    benchmark: str = BENCHMARK,
    min_returns: int = 20,
) -> DataFrame:
    """Regress each ticker's returns on the benchmark's over the same dates to get beta, alpha and R-squared."""

    def has_variance(column: Column) -> Column:
        return F.min(column) < F.max(column)

    inputs = Inputs(spark, data_dir)
    benchmark_closes = inputs.closes(benchmark).select(
        "trade_date", F.col("close_price").alias("sector_close")
    )
    aligned = join_series_as_of(
        inputs.closes().filter(F.col("ticker") != benchmark), benchmark_closes
    )
    stock_ret = F.col("stock_return")
    market_ret = F.col("sector_return")
    beta = F.when(
        has_variance(stock_ret),
        F.try_divide(F.covar_pop(stock_ret, market_ret), F.var_pop(market_ret)),
    ).otherwise(0.0)
    return (
        sectors.with_relative_returns(with_history_columns(aligned))
        .filter(stock_ret.isNotNull() & market_ret.isNotNull())
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_returns"),
            beta.alias("beta"),
            (F.avg(stock_ret) - beta * F.avg(market_ret)).alias("alpha"),
            F.when(
                has_variance(stock_ret),
                F.try_divide(
                    beta * F.covar_pop(stock_ret, market_ret), F.var_pop(stock_ret)
                ),
            ).alias("r_squared"),
            has_variance(market_ret).alias("has_slope"),
        )
        .filter((F.col("n_returns") >= min_returns) & F.col("has_slope"))
        .drop("has_slope")
    )


def correlated_tickers(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    benchmark: str = BENCHMARK,
    min_correlation: float = MIN_CORRELATION,
    miss_rate: float = 0.001,
) -> DataFrame:
    """Find ticker pairs across the whole market whose excess returns over the benchmark are correlated.

    Candidates are generated by hashing, with a false negative rate of at most ``miss_rate``. Returned pairs are
    verified exactly.
    """
    return similarity.find_correlated_pairs(
        _build_excess_return_vectors(spark, data_dir, day, benchmark),
        min_correlation,
        miss_rate,
    )


def comoving_groups(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    benchmark: str = BENCHMARK,
    min_correlation: float = MIN_CORRELATION,
) -> DataFrame:
    """Group each sector's tickers into connected components of the correlation graph. No edges are missed."""
    tracked_entries = sectors.get_tracked_entries(
        Inputs(spark, data_dir).table("tracked_tickers"), None
    )
    ticker_sectors = tracked_entries.filter(F.col("sector_ticker").isNotNull()).select(
        "ticker", "sector_ticker"
    )
    vectors = checkpointed(
        _build_excess_return_vectors(spark, data_dir, day, benchmark).join(
            ticker_sectors, "ticker"
        )
    )
    links = checkpointed(
        similarity.summarize_links(vectors, "sector_ticker", min_correlation)
    )
    components = find_connected_components(
        links.select("ticker", "root")
    ).withColumnRenamed("node", "ticker")
    members = (
        vectors.join(components, "ticker", "left")
        .join(
            links.groupBy("ticker").agg(F.sum("n_links").alias("n_links")),
            "ticker",
            "left",
        )
        .select(
            "ticker",
            "sector_ticker",
            F.coalesce("root", "ticker").alias("group_ticker"),
            "n_links",
        )
    )
    group_sizes = components.groupBy(F.col("root").alias("group_ticker")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = salted_join(
        members, group_sizes, ["group_ticker"], "ticker", "left"
    ).fillna({"group_size": 1, "n_links": 0})
    return grouped.select(
        "ticker", "sector_ticker", "group_ticker", "group_size", "n_links"
    )


def _build_excess_return_vectors(
    spark: SparkSession, data_dir: str, day: date, benchmark: str
) -> DataFrame:
    """Build a unit vector of each ticker's excess returns over the benchmark within the lookback window."""
    sessions = read_table(spark, data_dir, "trading_sessions").filter(
        F.col("session_date") <= day
    )
    lookback_sessions = sessions.orderBy(F.desc("session_date")).limit(
        LOOKBACK_SESSIONS
    )
    start_date = lookback_sessions.agg(F.min("session_date")).first()[0] or day

    # The first return needs only the last close before the window, so avoid shuffling the rest of the earlier history.
    prior_closes = Inputs(
        spark, data_dir, through=start_date - timedelta(days=1)
    ).latest_closes()
    closes = (
        Inputs(spark, data_dir, since=start_date, through=day)
        .closes()
        .unionByName(prior_closes)
    )
    returns = with_returns(with_history_columns(closes))
    market_returns = (
        returns.filter(F.col("ticker") == benchmark)
        .join(
            F.broadcast(number_sessions(lookback_sessions)),
            F.col("trade_date") == F.col("session_date"),
        )
        .select(
            "trade_date",
            (F.col("session_no") - 1).alias("index"),
            F.col("stock_return").alias("market_return"),
        )
    )
    excess_return = (F.col("stock_return") - F.col("market_return")).alias("value")
    vector_entries = returns.join(F.broadcast(market_returns), "trade_date").select(
        "ticker", "index", excess_return
    )
    return similarity.build_unit_vectors(
        vector_entries.filter(F.col("value").isNotNull()),
        LOOKBACK_SESSIONS,
        MIN_SESSIONS,
    )
