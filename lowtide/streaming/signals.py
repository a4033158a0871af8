"""Streaming jobs that screen bars as they arrive.

Both keep each ticker's trailing 19 bars and their running averages as state, which is enough to screen the next bar.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lowtide.functions.dates import moment
from lowtide.functions.formulas import is_official
from lowtide.functions.validity import is_late
from lowtide.operators import bars, screening
from lowtide.operators.indicators import SCREEN_COLUMNS, extend_screen_indicators
from lowtide.operators.ledger import load_batch, build_quarantine_rows
from lowtide.operators.merging import (
    CLOSE_COLUMNS,
    advance_clock,
    earliest_changes,
    merge_bars,
    require_windows,
    stored_rows,
)
from lowtide.session import checkpointed, run_concurrently
from lowtide.settings import GRACE_DAYS, DEFAULT_RULES, ScreenRules
from lowtide.sources.schemas import TABLE_SCHEMAS
from lowtide.sources.store import Store
from lowtide.sources.tables import empty_table, stream_table
from lowtide.streaming.runner import run_stream


def stream_dip_signals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    feed_continues: bool = False,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Emit watchlist and official dip alerts, after a three-day grace period for late rows and corrections.

    Batches must arrive in ``fetched_at`` order. A bar is buffered in ``waiting`` until the watermark passes its grace
    period; its alert is then appended to ``alerts`` and never revised. Rows that arrive later are written to
    ``too_late``, and invalid rows to ``quarantine``.

    Returns ``alerts``. Unless ``poll_seconds`` or ``feed_continues`` is set, the available files are treated as the
    complete feed: the buffered bars are finalized too, and the store rejects further rows.
    """
    deliveries = stream_table(
        spark, data_dir, "raw_bars", files_per_batch, with_origin=True
    )
    store = run_stream(
        "alerts",
        deliveries,
        partial(_process_alerts_batch, rules=rules),
        output,
        poll_seconds,
    )
    if not (feed_continues or poll_seconds or store.marks.get("feed_has_ended")):
        _emit_alerts(store, store.read("waiting"), rules)
        store.overwrite("waiting", store.read("waiting").limit(0))
        store.marks["feed_has_ended"] = True
        store.commit()
    return store.read("alerts")


def stream_latest_indicators(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    rules: ScreenRules = DEFAULT_RULES,
) -> DataFrame:
    """Maintain each ticker's latest drawdown, RSI, trend and buy flag in ``board``. Rows may arrive in any order.

    A ticker that only received newer bars is updated incrementally from its trailing bars. A ticker with historical
    corrections is fully recomputed from the ``bars`` table. All other tickers are left unchanged.
    """
    deliveries = stream_table(
        spark, data_dir, "raw_bars", files_per_batch, with_origin=True
    )
    return run_stream(
        "board",
        deliveries,
        partial(_update_indicator_board, rules=rules),
        output,
        poll_seconds,
    ).read("board")


def _process_alerts_batch(
    store: Store, deliveries: DataFrame, rules: ScreenRules
) -> None:
    if store.marks.get("feed_has_ended"):
        raise RuntimeError(
            f"The alerts at {store.location} were closed, but the feed has delivered more rows."
        )

    def is_final(watermark: Column) -> Column:
        return F.col("trade_date") < F.date_sub(watermark.cast("date"), GRACE_DAYS)

    previous_watermark, current_watermark = map(
        moment, advance_clock(store, deliveries)
    )
    valid_df = bars.filter_valid_rows(deliveries)
    is_too_late = is_late() | is_final(previous_watermark)
    candidates_df = (
        valid_df.filter(~is_too_late)
        .select(*CLOSE_COLUMNS)
        .union(store.read_or_empty("waiting", CLOSE_COLUMNS))
    )
    closes_df = checkpointed(bars.newest(candidates_df, bars.CLOSE))
    run_concurrently(
        store.spark,
        partial(
            _emit_alerts, store, closes_df.filter(is_final(current_watermark)), rules
        ),
        partial(
            store.overwrite, "waiting", closes_df.filter(~is_final(current_watermark))
        ),
        partial(store.append, "quarantine", build_quarantine_rows(deliveries)),
        partial(
            store.append,
            "too_late",
            valid_df.filter(is_too_late).select(*TABLE_SCHEMAS["raw_bars"]),
        ),
    )


def _emit_alerts(store: Store, final_closes: DataFrame, rules: ScreenRules) -> None:
    trailing_bars_df = _load_trailing_bars(store, final_closes)
    screened = checkpointed(
        extend_screen_indicators(trailing_bars_df, final_closes, rules)
    )
    run_concurrently(
        store.spark,
        partial(store.append, "alerts", screening.signals(screened, rules)),
        partial(_save_trailing_bars, store, trailing_bars_df.union(screened), rules),
    )


def _update_indicator_board(
    store: Store, deliveries: DataFrame, rules: ScreenRules
) -> None:
    merged_df = load_batch(store, deliveries, partial(merge_bars, values=bars.CLOSE))
    changes_df = earliest_changes(merged_df)
    board_df = store.read_or_empty("board", {"ticker": "string", "trade_date": "date"})
    is_historical_change = F.col("changed_from") <= F.col("trade_date")
    corrected_tickers_df = checkpointed(
        changes_df.join(board_df, "ticker")
        .filter(is_historical_change)
        .select("ticker")
    )

    valid_trailing_bars_df = _load_trailing_bars(
        store, changes_df.join(corrected_tickers_df, "ticker", "left_anti")
    )
    new_closes_df = merged_df.filter("is_changed").join(
        corrected_tickers_df, "ticker", "left_anti"
    )
    full_history_df = stored_rows(store, "bars", corrected_tickers_df)
    screened = extend_screen_indicators(
        valid_trailing_bars_df, new_closes_df.unionByName(full_history_df), rules
    )
    trailing_bars_df = _save_trailing_bars(
        store, valid_trailing_bars_df.union(screened), rules
    )

    n_bars = F.max("bar_no").over(Window.partitionBy("ticker")).cast("long")
    scores_df = screening.get_latest_scores(
        trailing_bars_df.withColumn("n_bars", n_bars), rules
    )
    output_cols = (
        "ticker",
        "n_bars",
        "trade_date",
        "close_price",
        "drawdown",
        "rsi",
        "trend",
    )
    store.upsert(
        "board",
        scores_df.select(*output_cols, is_official(rules).alias("is_signal")),
        ["ticker"],
    )


def _load_trailing_bars(store: Store, df: DataFrame) -> DataFrame:
    """Load the stored trailing bars for the tickers in ``df``."""
    if "tails" not in store:
        return empty_table(store.spark, SCREEN_COLUMNS)
    return (
        store.read("tails")
        .join(df.select("ticker").distinct(), "ticker", "left_semi")
        .select(F.inline("bars"))
    )


def _save_trailing_bars(
    store: Store, screened: DataFrame, rules: ScreenRules
) -> DataFrame:
    """Upsert each ticker's trailing screened bars into ``tails`` and return them."""
    require_windows(store, rules)
    bars_agg = F.collect_list(F.struct(*SCREEN_COLUMNS)).alias("bars")
    trailing_bars_df = (
        bars.get_latest_bars(screened, rules.tail_bars).groupBy("ticker").agg(bars_agg)
    )
    return store.upsert("tails", trailing_bars_df, ["ticker"]).select(F.inline("bars"))
