"""Jobs that render the daily dip report and daily briefing as text."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions import text
from lowtide.functions.dates import FRIDAY
from lowtide.operators import screening
from lowtide.operators.indicators import is_in_last_bars
from lowtide.operators.lists import collect_in_list_order
from lowtide.operators.strategy import RUN_KEY
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.settings import CHART_BARS, DEFAULT_DAY, DEFAULT_RULES, ScreenRules
from lowtide.sources.store import publish

log = logging.getLogger(__name__)

# Dip report templates.
QUOTE_LINK = "https://quotes.example/{ticker}"
_REPORT_SUBJECT = "Daily Portfolio Dip Report: {day} - {verdict}"
_OPPORTUNITIES_FOUND_TEXT = "{count} Opportunities Found!"
_NO_OPPORTUNITIES_TEXT = "No immediate dip buying opportunities were identified today."

# Briefing templates.
_BRIEFING_SUBJECT = "Daily Briefing: {day}"
_NEW_BEST = "Actionable Update"
_NO_NEWS = "Holding"
_BEST_SIGNAL_TEMPLATE = "{ticker} {price} (as of {day})"
_WATCHLIST_LINE = "- **{ticker}:** RSI: {rsi}, Drawdown: {drawdown}"


def dip_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date = DEFAULT_DAY,
    link_template: str = QUOTE_LINK,
    rules: ScreenRules = DEFAULT_RULES,
    price_store: str | None = None,
) -> DataFrame:
    """Build each portfolio's dip report with a subject line, opportunity count and formatted scorecard.

    Publishes ``reports`` and the ``chart_series`` for flagged tickers. On weekends, publishes nothing and returns an
    empty DataFrame.
    """
    inputs = Inputs(spark, data_dir, through=day, rules=rules, price_store=price_store)
    recent_bars = inputs.listed_indicators().filter(is_in_last_bars(CHART_BARS))
    recent_bars = recent_bars.select(
        "ticker", "trade_date", "close_price", "bar_no", "n_bars", "drawdown", "rsi"
    )
    if day.weekday() > FRIDAY:
        log.info("There is no dip report on %s, a weekend day.", day)
        return _build_reports(
            screening.build_scorecard(inputs.listings(), recent_bars, rules),
            day,
            link_template,
        ).limit(0)
    recent_bars = checkpointed(recent_bars)
    reports = _build_reports(
        screening.build_scorecard(inputs.listings(), recent_bars, rules),
        day,
        link_template,
    )
    return publish(
        spark,
        output,
        reports=reports,
        chart_series=screening.chart_series(recent_bars, rules),
    ).read("reports")


def briefing_messages(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Render the briefing for each logged run, optionally filtered to ``day``, and publish it to ``messages``."""
    inputs = Inputs(spark, data_dir, through=day, rules=rules)
    signal_struct = F.when(matches_run_date(day), F.struct("ticker", "rsi", "drawdown"))
    briefings = inputs.replayed_runs(
        inputs.listed_signals(), listed=signal_struct
    ).filter(matches_run_date(day))
    return publish(
        spark, output, messages=briefings.select(*RUN_KEY, *briefing_texts())
    ).read("messages")


def matches_run_date(day: date | None) -> Column:
    """Return a predicate matching runs on ``day``, or all runs if ``day`` is None."""
    return F.col("run_date") == day if day else F.lit(True)


def briefing_texts() -> list[Column]:
    """Return the briefing's text columns, built from a run's state and ``signals`` array."""

    def format_watchlist_line(signal: Column) -> Column:
        rsi = text.two_decimals(signal.rsi)
        drawdown = text.percent(signal.drawdown)
        return text.fill(
            _WATCHLIST_LINE, ticker=signal.ticker, rsi=rsi, drawdown=drawdown
        )

    run_date = F.col("run_date")
    return [
        text.fill(_BRIEFING_SUBJECT, day=text.long_date(run_date)).alias("subject"),
        text.weekday_and_date(run_date).alias("day_text"),
        F.when(F.col("is_new_best"), _NEW_BEST).otherwise(_NO_NEWS).alias("status"),
        text.cash(F.col("cash")).alias("cash_text"),
        best_signal_text(F.col("best")).alias("best_text"),
        text.lines(F.col("signals"), format_watchlist_line).alias("watchlist_text"),
    ]


def best_signal_text(best_signal: Column) -> Column:
    return text.fill(
        _BEST_SIGNAL_TEMPLATE,
        ticker=best_signal.ticker,
        price=text.price(best_signal.price),
        day=best_signal.date,
    )


def _build_reports(scorecard: DataFrame, day: date, link_template: str) -> DataFrame:
    table_line = F.concat_ws(
        "|",
        "ticker",
        text.fill_not_available(text.percent(F.col("drawdown"))),
        text.fill_not_available(text.two_decimals(F.col("rsi"))),
        text.format_yes_no(F.col("meets_drawdown")),
        text.format_yes_no(F.col("meets_rsi")),
        text.fill_not_available(F.col("trend")),
        text.format_yes_no(F.col("is_signal")),
        text.fill(link_template, ticker=F.col("ticker")),
    )
    count = F.col("n_opportunities")
    summary_text = F.when(
        count > 0, text.fill(_OPPORTUNITIES_FOUND_TEXT, count=count)
    ).otherwise(_NO_OPPORTUNITIES_TEXT)
    return (
        scorecard.groupBy("portfolio_id")
        .agg(
            F.count_if("is_signal").alias("n_opportunities"),
            collect_in_list_order(table_line).alias("table_lines"),
        )
        .select(
            "portfolio_id",
            count,
            text.fill(_REPORT_SUBJECT, day=F.lit(day), verdict=summary_text).alias(
                "subject"
            ),
            "table_lines",
        )
    )
