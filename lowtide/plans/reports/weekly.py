"""Jobs that build the Friday report's summary data, narrative and benchmark comparison series."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions import text
from lowtide.functions.dates import is_friday, week_end
from lowtide.functions.formulas import is_official
from lowtide.functions.windows import later
from lowtide.operators import screening
from lowtide.operators.bars import BAR_KEY
from lowtide.operators.indicators import compute_screen_indicators
from lowtide.operators.lists import collect_in_list_order, join_portfolio_runs
from lowtide.operators.rewriting import call_model
from lowtide.operators.sessions import forward_fill_sessions, number_sessions
from lowtide.operators.strategy import RUN_KEY, flatten_best_signal
from lowtide.operators.valuation import compare_to_benchmark_as_of, with_recent_change
from lowtide.plans.inputs import Inputs
from lowtide.plans.reports.daily import best_signal_text, matches_run_date
from lowtide.session import checkpointed, run_concurrently
from lowtide.settings import BENCHMARK, COMPARISON_WEEKS, DEFAULT_RULES, ScreenRules
from lowtide.sources.store import publish

# Weekly report templates.
_SUBJECT = "Weekly Report: {day}"
_REPORT_TEMPLATE = """\
# Weekly Report: {day}

## Where we stand
- Cash ready to deploy: {cash}
- Best signal this month: {best}

## Dip signals
{signals}

## Listed tickers over five bars
{performance}

[CHART_PORTFOLIO_HEALTH]

## Against the benchmark

[CHART_PERFORMANCE_COMPARISON]

## Plan
{plan}"""
_LOG_HEADING = "The following dip signals were observed this week:"
_LOG_LINE = "- {day}: {ticker} at {price} (RSI: {rsi})"
_EMPTY_LOG = "No official dip signals were identified this week."
_PERFORMANCE_LINE = "- {ticker}: {change}%"
_PLAN_WITH_BEST_SIGNAL = (
    "Continue to hold our {cash} cash, looking for an entry in {ticker} below {price}."
)
_PLAN_WITHOUT_SIGNAL = (
    "Continue to hold our {cash} cash and wait for a compelling dip signal to emerge."
)
_NONE_TEXT = "None."
_REWRITE_PROMPT = (
    "Rewrite this weekly portfolio report as short, plain Markdown prose. Use only the facts given. "
    "Keep both chart placeholders in square brackets, each on a line of its own.\n\n"
)
_PLACEHOLDERS = ("[CHART_PORTFOLIO_HEALTH]", "[CHART_PERFORMANCE_COMPARISON]")


def weekly_summary(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    day: date | None = None,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Summarize each Friday run: cash, best signal, signals, ticker performance and plan.

    Publishes ``summaries``, filtered to one Friday if ``day`` is given. Portfolios without holdings get no report and
    are listed in ``skipped_portfolios``.
    """
    inputs = Inputs(spark, data_dir, through=day, rules=rules)
    summaries = _build_friday_report_data(inputs, day).select(
        *RUN_KEY,
        "cash",
        *flatten_best_signal(("date", "ticker", "price")),
        F.col("signals.ticker").alias("signal_log"),
        "performance",
        F.when(F.col("best").isNull(), "wait_for_signal")
        .otherwise("wait_for_lower_price")
        .alias("plan"),
    )
    friday_portfolios = _get_friday_runs(inputs, day).select("portfolio_id").distinct()
    skipped = friday_portfolios.join(inputs.holders(), "portfolio_id", "left_anti")
    return publish(spark, output, summaries=summaries, skipped_portfolios=skipped).read(
        "summaries"
    )


def weekly_report_narrative(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    day: date | None = None,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Render each Friday run's report as Markdown with two chart placeholders, and publish it to ``reports``.

    A draft is rendered from a template, then rewritten as prose by a language ``model``, specified as
    ``package.module:function``. Falls back to the draft if no model is given or the call fails; ``written_by`` records
    which was used. Pass ``day`` to limit both the output and the model calls to that Friday.
    """
    reports = _build_friday_report_data(
        Inputs(spark, data_dir, through=day, rules=rules), day
    ).withColumn("draft", _render_draft())
    reply = (
        call_model(F.concat(F.lit(_REWRITE_PROMPT), "draft"), model)
        if model
        else F.lit(None).cast("string")
    )
    reports = reports.withColumn("reply", reply)
    for placeholder in _PLACEHOLDERS:
        missing_placeholder = F.when(
            F.col("reply").contains(placeholder), ""
        ).otherwise(f"\n\n{placeholder}")
        reports = reports.withColumn("reply", F.concat("reply", missing_placeholder))
    reports = reports.select(
        *RUN_KEY,
        text.fill(_SUBJECT, day=text.long_date(F.col("run_date"))).alias("subject"),
        F.coalesce("reply", "draft").alias("report_markdown"),
        F.when(F.col("reply").isNull(), "template")
        .otherwise("model")
        .alias("written_by"),
    )
    return publish(spark, output, reports=reports).read("reports")


def weekly_report_comparisons(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    benchmark: str = BENCHMARK,
    weeks: int = COMPARISON_WEEKS,
) -> DataFrame:
    """Build the portfolio vs. benchmark chart series for each past Friday report, as of its run date.

    Publishes ``comparisons``, where each report's series is keyed by portfolio and run date.
    """
    inputs = Inputs(spark, data_dir)
    friday_runs = _get_friday_runs(inputs).join(
        inputs.sound_states(), "portfolio_id", "left_semi"
    )
    series = compare_to_benchmark_as_of(
        friday_runs,
        inputs.positions(),
        inputs.closes(),
        inputs.closes(benchmark),
        weeks,
    )
    return publish(
        spark, output, comparisons=series.sortWithinPartitions(*RUN_KEY, "week_end")
    ).read("comparisons")


def plan_text() -> Column:
    """Render the recommended next action from a run's state."""
    best_signal = F.col("best")
    cash = text.cash(F.col("cash"))
    entry_plan = text.fill(
        _PLAN_WITH_BEST_SIGNAL,
        cash=cash,
        ticker=best_signal.ticker,
        price=text.price(best_signal.price),
    )
    return F.coalesce(entry_plan, text.fill(_PLAN_WITHOUT_SIGNAL, cash=cash))


def log_text(official_signals: Column) -> Column:
    """Render a run's array of official signals as the report's signal log."""

    def format_log_line(signal: Column) -> Column:
        price = text.price(signal.price)
        rsi = text.two_decimals(signal.rsi)
        return text.fill(
            _LOG_LINE, day=F.col("run_date"), ticker=signal.ticker, price=price, rsi=rsi
        )

    return F.coalesce(
        F.concat(
            F.lit(f"{_LOG_HEADING}\n"), text.lines(official_signals, format_log_line)
        ),
        F.lit(_EMPTY_LOG),
    )


def _get_friday_runs(inputs: Inputs, day: date | None = None) -> DataFrame:
    return (
        inputs.runs()
        .filter(is_friday("run_date") & matches_run_date(day))
        .select(*RUN_KEY)
        .distinct()
    )


def _build_friday_report_data(inputs: Inputs, day: date | None) -> DataFrame:
    """Return the state, official ``signals`` and ranked ``performance`` per Friday run, for portfolios with holdings."""
    bars = _get_report_bars(inputs)
    is_report_run = is_friday("run_date") & matches_run_date(day)
    signal_struct = F.when(is_report_run, F.struct("ticker", "price", "rsi"))
    initial_states = inputs.sound_states().join(
        inputs.holders(), "portfolio_id", "left_semi"
    )
    official_signals = screening.signals(bars, inputs.rules).filter("is_official")
    replayed_runs, performance = run_concurrently(
        bars.sparkSession,
        lambda: inputs.replayed_runs(
            official_signals, opening=initial_states, listed=signal_struct
        ),
        lambda: _rank_performance(
            inputs.listings(), _get_friday_runs(inputs, day), bars.filter("ends_week")
        ),
    )
    report_data = replayed_runs.filter(is_report_run).join(
        performance, list(RUN_KEY), "left"
    )
    return report_data.withColumn("performance", F.coalesce("performance", F.array()))


def _get_report_bars(inputs: Inputs) -> DataFrame:
    """Select bars with an official signal and the last bar of each week, in a single pass over the prices."""
    ends_week = ~week_end("trade_date").eqNullSafe(week_end(later("trade_date")))
    changes = with_recent_change(inputs.listed_closes())
    screened = compute_screen_indicators(
        changes.withColumn("ends_week", ends_week), inputs.rules
    )
    report_bars = screened.filter(F.col("ends_week") | is_official(inputs.rules))
    return checkpointed(
        report_bars.select(
            *BAR_KEY,
            "close_price",
            "bar_no",
            "drawdown",
            "rsi",
            "change_pct",
            "ends_week",
        )
    )


def _rank_performance(
    listings: DataFrame, friday_runs: DataFrame, week_end_bars: DataFrame
) -> DataFrame:
    """Rank each Friday run's listed tickers by descending five-bar change as of the run date."""
    report_days = checkpointed(
        number_sessions(friday_runs.select(F.col("run_date").alias("session_date")))
    )
    changes = (
        forward_fill_sessions(week_end_bars.select(*BAR_KEY, "change_pct"), report_days)
        .filter(F.col("change_pct").isNotNull())
        .join(F.broadcast(report_days), "session_no")
        .select("ticker", F.col("session_date").alias("trade_date"), "change_pct")
    )
    ranked_changes = collect_in_list_order(
        F.struct("ticker", "change_pct"), -F.col("change_pct")
    )
    return (
        join_portfolio_runs(changes, listings, friday_runs)
        .groupBy(*RUN_KEY)
        .agg(ranked_changes.alias("performance"))
    )


def _render_draft() -> Column:
    def format_performance_line(entry: Column) -> Column:
        return text.fill(
            _PERFORMANCE_LINE,
            ticker=entry.ticker,
            change=text.two_decimals(entry.change_pct),
        )

    return text.fill(
        _REPORT_TEMPLATE,
        day=text.long_date(F.col("run_date")),
        cash=text.cash(F.col("cash")),
        best=F.coalesce(best_signal_text(F.col("best")), F.lit(_NONE_TEXT)),
        signals=log_text(F.col("signals")),
        performance=F.coalesce(
            text.lines(F.col("performance"), format_performance_line), F.lit(_NONE_TEXT)
        ),
        plan=plan_text(),
    )
