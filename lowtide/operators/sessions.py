"""Exchange calendar operations. The calendar has at most one row per day, so it is always safe to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lowtide.functions.windows import earlier, later
from lowtide.operators.asof import join_series_as_of


def number_sessions(trading_sessions: DataFrame) -> DataFrame:
    """Return each distinct ``session_date`` with a 1-based ``session_no``."""
    sorted_dates = trading_sessions.agg(
        F.sort_array(F.collect_set("session_date")).alias("dates")
    )
    indexed_dates = sorted_dates.select(
        F.posexplode("dates").alias("index", "session_date")
    )
    return indexed_dates.select(
        "session_date", (F.col("index") + 1).alias("session_no")
    )


def with_session_counts(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the number of sessions before each bar's date, and on or before it. The two differ only on session dates."""
    joined = join_series_as_of(
        bars, calendar.withColumn("trade_date", F.col("session_date"))
    )
    sessions_through = F.coalesce("session_no", F.lit(0))
    is_session = F.col("trade_date").eqNullSafe(F.col("session_date"))
    return joined.select(
        *bars.columns,
        (sessions_through - is_session.cast("int")).alias("sessions_before"),
        sessions_through.alias("sessions_through")
    )


def find_missing_sessions(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the gaps of consecutive sessions without a bar within each ticker's history.

    Gaps are derived from the session numbers of adjacent bars, so the missing dates are never materialized.
    """

    def build_date_lookup(number_col: str, date_col: str) -> DataFrame:
        return F.broadcast(
            calendar.select(
                F.col("session_no").alias(number_col),
                F.col("session_date").alias(date_col),
            )
        )

    # A bar on a non-trading day does not split a gap, but it still bounds the history if it is the first or last bar.
    is_session = F.col("sessions_through") > F.col("sessions_before")
    is_boundary = (
        is_session | earlier("trade_date").isNull() | later("trade_date").isNull()
    )
    return (
        with_session_counts(bars.select("ticker", "trade_date"), calendar)
        .withColumn("is_bound", is_boundary)
        .filter("is_bound")
        .withColumns(
            {
                "first_no": earlier("sessions_through") + 1,
                "last_no": F.col("sessions_before"),
            }
        )
        .withColumn(
            "n_sessions", (F.col("last_no") - F.col("first_no") + 1).cast("long")
        )
        .filter(F.col("n_sessions") > 0)
        .join(build_date_lookup("first_no", "gap_start"), "first_no")
        .join(build_date_lookup("last_no", "gap_end"), "last_no")
        .select("ticker", "gap_start", "gap_end", "n_sessions")
    )


def forward_fill_sessions(series: DataFrame, calendar: DataFrame) -> DataFrame:
    """Forward-fill each ticker's values to every ``session_no`` from its first bar to the end of the calendar.

    ``is_stale`` flags values carried forward from an earlier date.
    """
    value_cols = [
        name for name in series.columns if name not in ("ticker", "trade_date")
    ]
    first_no = F.col("sessions_before") + 1
    last_no = F.col("last_no")
    return (
        with_session_counts(series, calendar)
        .withColumn(
            "last_no",
            F.coalesce(
                later("sessions_before"), calendar.agg(F.max("session_no")).scalar()
            ),
        )
        .filter(first_no <= last_no)
        .withColumn("session_no", F.explode(F.sequence(first_no, last_no)))
        .select(
            "ticker",
            "session_no",
            *value_cols,
            (F.col("session_no") > F.col("sessions_through")).alias("is_stale")
        )
    )
