"""Models trained on historical bars. Supervised models train up to a cutoff date and score only later rows."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.formulas import in_dip, is_screenable, simple_return
from lowtide.functions.validity import REQUIRED_VALUE_COLUMNS
from lowtide.functions.windows import earlier, later, cumulative_aggregate
from lowtide.operators import indicators, learning
from lowtide.operators.bars import BAR_KEY
from lowtide.operators.learning import clip
from lowtide.operators.smoothing import (
    ExponentialMean,
    span_alpha,
    with_exponential_means,
)
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import ATR_WINDOW, OFFICIAL_LIMITS, OUTCOME_BARS
from lowtide.sources.store import publish

log = logging.getLogger(__name__)

TRAIN_THROUGH = date(2025, 2, 28)

_RANGE_FEATURES = ("last_range", "usual_range", "recent_range", "recent_intraday")


def ticker_clusters(spark: SparkSession, data_dir: str, clusters: int = 6) -> DataFrame:
    """Cluster tickers by dip behavior, as a basis for per-cluster thresholds. Cluster 0 has the deepest drawdowns."""
    screened = (
        Inputs(spark, data_dir)
        .indicators()
        .filter(is_screenable() & F.col("drawdown").isNotNull())
    )
    ticker_features = screened.groupBy("ticker").agg(
        F.avg("drawdown").alias("mean_drawdown"),
        F.avg("rsi").alias("mean_rsi"),
        F.avg(in_dip(*OFFICIAL_LIMITS).cast("double")).alias("signal_share"),
    )
    return learning.with_clusters(
        ticker_features,
        "ticker",
        ["mean_drawdown", "mean_rsi", "signal_share"],
        clusters,
    )


def rebound_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_through: date = TRAIN_THROUGH,
) -> DataFrame:
    """Predict the probability that each official signal after ``train_through`` closes higher ten bars later.

    Fits a logistic regression on the depth, speed and relative volume of the decline. Trains only on signals whose
    outcome was known by ``train_through``. Publishes the ROC AUC of the scored signals as ``evaluation``.
    """
    close = F.col("close_price")
    features = {
        "depth": clip(-F.col("drawdown"), 0, 0.4),
        "strength": clip(F.col("rsi"), 0, 100),
        "ranges_fallen": clip(F.col("depth_in_atr"), 0, 12),
        "volume_surge": F.log1p(clip(F.col("rvol"), 0, 20)),
        "recent_return": clip(
            simple_return(close, earlier(close, OUTCOME_BARS)), -0.4, 0.4
        ),
    }
    label_columns = {
        "rebounded": later(close, OUTCOME_BARS) > close,
        "judged_on": later("trade_date", OUTCOME_BARS),
    }
    labeled_bars = indicators.compute_dip_profile(
        Inputs(spark, data_dir).series(REQUIRED_VALUE_COLUMNS)
    ).withColumns(features | label_columns)
    signals = checkpointed(
        labeled_bars.filter(in_dip(*OFFICIAL_LIMITS)).select(
            *BAR_KEY, *features, *label_columns
        )
    )

    probability = learning.fit_logistic_regression(
        signals.filter(F.col("judged_on") <= train_through), list(features), "rebounded"
    )
    scored = signals.filter(F.col("trade_date") > train_through).select(
        *BAR_KEY, "rebounded", probability.alias("probability")
    )

    auc = learning.area_under_roc(scored, "probability", "rebounded")
    log.info("Area under the ROC curve of the signals after %s: %s", train_through, auc)
    evaluation = scored.agg(
        F.count("rebounded").alias("n_judged"),
        F.lit(auc).cast("double").alias("area_under_roc"),
    )
    publish(spark, output, evaluation=evaluation)
    return scored


def true_range_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    train_through: date = TRAIN_THROUGH,
) -> DataFrame:
    """Forecast the next bar's true range as a fraction of the current close, improving on an ATR baseline.

    The average true range (ATR) overreacts to single jumps and ignores mean reversion in volatility, so a linear model
    combines recent and long-run ranges instead. It trains only on pairs of bars that both fall on or before
    ``train_through``. Because its features are clipped, it is not valid when the close has dropped by more than half;
    those bars fall back to the baseline. Publishes the model and baseline mean squared errors as ``evaluation``.
    """
    history = indicators.with_history_columns(
        Inputs(spark, data_dir).series(("high_price", "low_price", "close_price"))
    )
    eligible_bars = _with_range_features(history).filter(
        is_screenable() & (F.col("close_price") > 0)
    )
    bars = checkpointed(
        eligible_bars.select(
            *BAR_KEY,
            "baseline",
            "actual",
            "judged_on",
            "has_collapsed",
            *_RANGE_FEATURES,
        )
    )

    training_bars = bars.filter(F.col("judged_on") <= train_through)
    training_data = training_bars.withColumn("target", clip(F.col("actual"), 0, 0.5))
    prediction = learning.fit_linear_regression(
        training_data, _RANGE_FEATURES, "target", fallback=F.col("recent_range")
    )
    forecast = (
        F.when(F.col("has_collapsed"), F.col("baseline"))
        .otherwise(clip(prediction, 0, 1))
        .alias("forecast")
    )
    scored = bars.filter(F.col("trade_date") > train_through).select(
        *BAR_KEY, "baseline", "actual", forecast
    )

    mse_columns = (
        F.avg((F.col(name) - F.col("actual")) ** 2).alias(f"{name}_mse")
        for name in ("forecast", "baseline")
    )
    publish(
        spark,
        output,
        evaluation=scored.agg(F.count("actual").alias("n_judged"), *mse_columns),
    )
    return scored


def _with_range_features(history: DataFrame) -> DataFrame:
    """Add the features, the ``baseline`` and the ``actual`` next range, all as fractions of the price."""
    high = F.col("high_price")
    low = F.col("low_price")
    close = F.col("close_price")
    alpha = span_alpha(ATR_WINDOW)
    ranges = (
        history.withColumn("true_range", indicators.true_range())
        .withColumn(
            "last_range",
            clip(F.try_divide("true_range", F.greatest(close, "prev_close")), 0, 0.15),
        )
        .withColumns(
            {
                "usual_range": cumulative_aggregate(F.avg("last_range")),
                "has_collapsed": close * 2 < F.col("prev_close"),
                "actual": F.try_divide(later("true_range"), close),
                "judged_on": later("trade_date"),
            }
        )
    )
    smoothed = with_exponential_means(
        ranges,
        atr=indicators.average_true_range(),
        recent_range=ExponentialMean(F.col("last_range"), alpha),
        recent_intraday=ExponentialMean(
            clip(F.try_divide(high - low, close), 0, 0.3), alpha
        ),
    )
    return smoothed.withColumn("baseline", F.try_divide("atr", close))
