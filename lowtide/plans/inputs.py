"""Access to a data directory's input tables and the derived views shared by most jobs."""

from collections.abc import Sequence
from datetime import date
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.operators import (
    bars,
    indicators,
    lists,
    screening,
    sessions,
    strategy,
    valuation,
)
from lowtide.operators.ledger import require_up_to_date
from lowtide.operators.sizing import (
    fits_one_wave,
    repartition_by_row_count,
    scan_sized_by_row_count,
)
from lowtide.session import checkpointed
from lowtide.settings import MONTHLY_FUNDING, DEFAULT_RULES, ScreenRules
from lowtide.sources.state_json import is_corrupt, parse_state
from lowtide.sources.store import Store
from lowtide.sources.tables import Source, locate_table, read_table

# Caps the broadcast ticker filter at a few megabytes.
MAX_BROADCAST_TICKERS = 100_000


class Inputs:
    """Lazy views over one data directory. Prices are filtered to ``since`` and ``through`` at the scan, before any
    window function. Only the row counts used to size scan and window partitions are computed eagerly.

    Bars and signals are derived from ``raw_bars``, or read from a ``price_store`` maintained by one of the merge
    jobs. The store is rejected as stale if any landed file has not been loaded into it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        since: date | None = None,
        through: date | None = None,
        rules: ScreenRules = DEFAULT_RULES,
        price_store: str | None = None,
    ):
        self._spark, self._data_dir = spark, data_dir
        self._since = since
        self._through = through
        self.rules = rules
        self._tables: dict[str, DataFrame] = {}
        self._store = self._current_store(price_store) if price_store else None

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = read_table(self._spark, self._data_dir, name)
        return self._tables[name]

    def deliveries(self) -> DataFrame:
        return self._within_dates(self.table("raw_bars"))

    def deliveries_with_archive(self) -> DataFrame:
        return self.deliveries().union(self._within_dates(self.table("archived_bars")))

    def bars(self, values: Sequence[str] = bars.VALUES) -> DataFrame:
        if self._store is None:
            return bars.deduplicate(self._counted_deliveries, values).drop("fetched_at")
        stored_df = self._within_dates(self._store.read("bars"))
        if missing_cols := [name for name in values if name not in stored_df.columns]:
            raise ValueError(
                f"The bars at {self._store.location} lack {', '.join(missing_cols)}."
            )
        return stored_df.select(*bars.BAR_KEY, *values)

    def latest_closes(self) -> DataFrame:
        """Return each ticker's latest close. Large inputs are pruned first, because each scan task sorts its rows."""
        deliveries_df = self._counted_deliveries
        is_small = fits_one_wave(self._spark, self.n_prices)
        return bars.latest_closes(
            deliveries_df
            if is_small
            else bars.prune_to_latest_candidates(deliveries_df)
        )

    def closes(self, ticker: str | None = None) -> DataFrame:
        closes_df = self.bars(bars.CLOSE)
        return (
            closes_df if ticker is None else closes_df.filter(F.col("ticker") == ticker)
        )

    def by_ticker(self, df: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Repartition bars or thinned deliveries by ticker, with the partition count based on the price row count.

        ``only`` holds the tickers to keep. Spark pushes a semi join that it expects to broadcast below the
        deduplication. If that join falls back to a shuffle, all deliveries of a frequently refetched ticker land in
        one task. To avoid this skew, the tickers are counted first: a small set is broadcast explicitly, and a large
        set is inner joined to the repartitioned rows, so that the window functions reuse the join's shuffle.
        """
        if only is None:
            return repartition_by_row_count(df, ["ticker"], self.n_prices)
        tickers_df = only.select("ticker").distinct()
        if tickers_df.count() <= MAX_BROADCAST_TICKERS:
            return self.by_ticker(
                df.join(F.broadcast(tickers_df), "ticker", "left_semi")
            )
        return self.by_ticker(df).join(
            self.by_ticker(tickers_df).hint("shuffle_hash"), "ticker"
        )

    def series(self, values: Sequence[str], only: DataFrame | None = None) -> DataFrame:
        """Return the bars of all tickers, or of those in ``only``, partitioned as in ``by_ticker``.

        Deduplication sorts on both sides of its shuffle, in partitions that Spark sizes by compressed bytes. Large
        inputs are therefore deduplicated after repartitioning, sharing the window functions' shuffle and first sort.
        """
        if self._store is not None or fits_one_wave(self._spark, self.n_prices):
            return self.by_ticker(self.bars(values), only)
        return bars.deduplicate(
            self.by_ticker(self._thinned_deliveries, only), values
        ).drop("fetched_at")

    def listed_closes(self) -> DataFrame:
        return self.series(bars.CLOSE, only=self.table("universe"))

    def of_listed_tickers(self, df: DataFrame) -> DataFrame:
        """Filter rows to the tickers listed by at least one portfolio."""
        return df.join(
            self.table("universe").select("ticker").distinct(), "ticker", "left_semi"
        )

    def indicators(self) -> DataFrame:
        return indicators.compute_screen_indicators(self.series(bars.CLOSE), self.rules)

    def listed_indicators(self) -> DataFrame:
        return indicators.compute_screen_indicators(self.listed_closes(), self.rules)

    def signals(self) -> DataFrame:
        stored_df = self._stored_indicators()
        return screening.signals(
            self.indicators() if stored_df is None else stored_df, self.rules
        )

    def listed_signals(self) -> DataFrame:
        """Return all signals visible to any run. Indicators are not computed for unlisted tickers."""
        stored_df = self._stored_indicators()
        indicators_df = (
            self.listed_indicators()
            if stored_df is None
            else self.of_listed_tickers(stored_df)
        )
        return screening.signals(indicators_df, self.rules)

    def listed_official_signals(self) -> DataFrame:
        return self.listed_signals().filter("is_official")

    def runs(self) -> DataFrame:
        runs_df = self._counted_runs
        return (
            runs_df.filter(F.col("run_date") <= self._through)
            if self._through
            else runs_df
        )

    def holders(self) -> DataFrame:
        """Return the portfolios that have at least one holdings row and therefore get a weekly report."""
        return self.table("holdings").select("portfolio_id").distinct()

    def calendar(self) -> DataFrame:
        return sessions.number_sessions(self.table("trading_sessions"))

    def listings(self) -> DataFrame:
        return lists.listings(self.table("universe"))

    def positions(self) -> DataFrame:
        return valuation.positions(self.table("holdings"))

    def states(self, saved_df: DataFrame | None = None) -> DataFrame:
        """Return each open portfolio with its raw and parsed state, read from ``state_files`` by default."""
        saved_df = self.table("state_files") if saved_df is None else saved_df
        return parse_state(
            self.table("portfolios")
            .select("portfolio_id")
            .join(saved_df, "portfolio_id", "left")
        )

    def sound_states(self) -> DataFrame:
        return self.states().filter(~is_corrupt())

    def run_summaries(
        self,
        signals: DataFrame,
        runs: DataFrame,
        best_by: strategy.Measure = "price",
        listed: Column | None = None,
    ) -> DataFrame:
        """Summarize the ``signals`` visible to each distinct run, sizing partitions from the listings and runs."""
        listings_df = self.listings()
        n_rows = lists.estimate_run_rows(listings_df, runs)
        run_signals_df = lists.join_portfolio_runs(signals, listings_df, runs, n_rows)
        return strategy.summarise_runs(
            runs, run_signals_df, best_by, listed, n_rows=max(n_rows, runs.count())
        )

    def replayed_runs(
        self,
        signals: DataFrame,
        runs: DataFrame | None = None,
        opening: DataFrame | None = None,
        funding: float = MONTHLY_FUNDING,
        listed: Column | None = None,
    ) -> DataFrame:
        """Replay ``runs`` (the full run log by default) and return each run's signal summary and resulting state.

        ``listed`` is the expression collected per signal into the ``signals`` array, for reports that show them all.
        """
        runs = self.runs() if runs is None else runs
        opening = self.sound_states() if opening is None else opening
        summaries_df = self.run_summaries(signals, runs, listed=listed)
        if listed is None:
            return strategy.apply_runs(
                summaries_df, opening, funding, n_runs=runs.count()
            )
        return strategy.apply_listing_runs(checkpointed(summaries_df), opening, funding)

    @cached_property
    def n_prices(self) -> int:
        """An upper bound on the bar count, since deliveries are counted before validation and deduplication."""
        return (self.deliveries() if self._store is None else self.closes()).count()

    @cached_property
    def _counted_deliveries(self) -> DataFrame:
        """Deliveries with scan partitions sized by row count, for steps that sort or shuffle in the scan stage."""
        return self._within_dates(self._scanned("raw_bars", self.n_prices))

    @cached_property
    def _thinned_deliveries(self) -> DataFrame:
        return bars.thinned(self._counted_deliveries)

    @cached_property
    def _counted_runs(self) -> DataFrame:
        """Runs with scan partitions sized by row count, since rows are tiny on disk and the whole log is shuffled."""
        return self._scanned("runs", self.table("runs").count())

    def _scanned(self, name: str, n_rows: int) -> DataFrame:
        return scan_sized_by_row_count(
            self.table(name),
            partial(read_table, data_dir=self._data_dir, name=name),
            n_rows,
        )

    def _current_store(self, location: str) -> Store:
        store = Store(self._spark, location)
        if "bars" not in store or "ledger" not in store:
            raise ValueError(f"{location} has no bars that a merging job keeps.")
        landing = store.marks.get("landing")
        source = (
            Source(*landing)
            if landing
            else locate_table(self._spark, self._data_dir, "raw_bars")
        )
        require_up_to_date(store, source, self._within_dates)
        return store

    def _stored_indicators(self) -> DataFrame | None:
        """Return the stored indicators if any, or None if ``since`` or different windows require recomputing them."""
        if self._store is None or "indicators" not in self._store or self._since:
            return None
        has_same_windows = self._store.marks["windows"] == self.rules.windows
        return (
            self._within_dates(self._store.read("indicators"))
            if has_same_windows
            else None
        )

    def _within_dates(self, df: DataFrame) -> DataFrame:
        if self._since:
            df = df.filter(F.col("trade_date") >= self._since)
        if self._through:
            df = df.filter(F.col("trade_date") <= self._through)
        return df
