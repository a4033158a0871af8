"""Jobs that check price coverage for the tickers other jobs require."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators.bars import summarize_histories, latest_closes
from lowtide.operators.lists import build_fetch_lists
from lowtide.operators.skew import join_by_portfolio, join_by_ticker, salted_join
from lowtide.operators.stacking import union_with_tag
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import ALWAYS_FETCHED, MIN_SCREEN_BARS, SECTOR_FUND
from lowtide.sources.store import Store
from lowtide.sources.tables import build_parameter_grid


def fetch_list_coverage(
    spark: SparkSession, data_dir: str, always_fetched: Sequence[str] = ALWAYS_FETCHED
) -> DataFrame:
    """Count, per portfolio, the fetch list tickers that have prices and those with enough bars to screen."""
    inputs = Inputs(spark, data_dir)
    requested_df = build_fetch_lists(inputs.table("universe"), always_fetched)
    return (
        join_by_ticker(requested_df, summarize_histories(inputs.closes()), "left")
        .groupBy("portfolio_id")
        .agg(
            F.count("*").alias("n_requested"),
            F.count("n_bars").alias("n_with_bars"),
            F.count_if(F.col("n_bars") >= MIN_SCREEN_BARS).alias("n_screenable"),
            F.coalesce(F.sum("n_bars"), F.lit(0)).alias("n_bars"),
            F.min("last_date").alias("stalest_date"),
        )
        .withColumn("is_complete", F.col("n_with_bars") == F.col("n_requested"))
    )


def missing_tickers(
    spark: SparkSession,
    data_dir: str,
    always_needed: Sequence[str] = (*ALWAYS_FETCHED, SECTOR_FUND),
) -> DataFrame:
    """List required tickers that have no valid price, with the number of portfolios affected."""
    inputs = Inputs(spark, data_dir)
    requested_df = union_with_tag(
        "origin",
        listing=inputs.table("universe").select("ticker", "portfolio_id"),
        holding=inputs.table("holdings").select("ticker", "portfolio_id"),
        tracking=inputs.table("tracked_tickers").select(
            F.explode(F.array("ticker", "sector_ticker")).alias("ticker")
        ),
        default=build_parameter_grid(spark, ticker=always_needed),
    )
    origin = F.col("origin")
    return (
        requested_df.filter(F.col("ticker").isNotNull())
        .distinct()
        .groupBy("ticker")
        .agg(
            F.count_if(origin == "listing").alias("n_listing"),
            F.count_if(origin == "holding").alias("n_holding"),
            F.bool_or(origin == "tracking").alias("is_tracked"),
        )
        .join(_get_priced_tickers(inputs), "ticker", "left_anti")
    )


def ticker_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a priced ticker for each missing ticker, since a typo silently hides its dips.

    Candidates differ only in case, whitespace or separators. If several match, the most recently traded is suggested.
    """
    match_key = F.upper(F.regexp_replace("ticker", r"[ \t./_-]", "")).alias("spelling")
    sort_key = F.struct(-F.unix_date("trade_date"), "ticker")
    candidates_df = (
        latest_closes(Inputs(spark, data_dir).deliveries())
        .groupBy(match_key)
        .agg(
            F.min_by("ticker", sort_key).alias("suggested_ticker"),
            F.count("*").alias("n_candidates"),
        )
    )
    matched_df = salted_join(
        missing_tickers(spark, data_dir).select("*", match_key),
        candidates_df,
        ["spelling"],
        "ticker",
    )
    return matched_df.select(
        "ticker",
        "suggested_ticker",
        "n_candidates",
        "n_listing",
        "n_holding",
        "is_tracked",
    )


def market_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    force_refresh: bool = False,
    always_fetched: Sequence[str] = ALWAYS_FETCHED,
) -> DataFrame:
    """Publish a price snapshot for each portfolio whose tickers all have bars, and summarize the stored result.

    All portfolios share the ``bars`` table. ``members`` maps each complete portfolio to its tickers, and ``withheld``
    lists the unpriced tickers of the incomplete ones. An existing snapshot is reused unless ``force_refresh`` is set.
    """
    store = Store(spark, output)
    if force_refresh or "members" not in store:
        inputs = Inputs(spark, data_dir)
        requested_df = checkpointed(
            build_fetch_lists(inputs.table("universe"), always_fetched)
        )
        withheld_df = store.overwrite(
            "withheld",
            join_by_ticker(requested_df, _get_priced_tickers(inputs), "left_anti"),
        )
        incomplete_df = withheld_df.select("portfolio_id").distinct()
        members_df = store.overwrite(
            "members", join_by_portfolio(requested_df, incomplete_df, "left_anti")
        )
        store.overwrite(
            "bars",
            inputs.bars().join(
                members_df.select("ticker").distinct(), "ticker", "left_semi"
            ),
        )
        store.commit()
    summary_df = join_by_ticker(
        store.read("members"), summarize_histories(store.read("bars"))
    )
    return summary_df.select(
        "portfolio_id", "ticker", "n_bars", "first_date", "last_date", "last_close"
    )


def _get_priced_tickers(inputs: Inputs) -> DataFrame:
    return inputs.closes().select("ticker").distinct()
