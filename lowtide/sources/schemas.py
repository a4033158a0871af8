"""Input table schemas, as mappings from column name to type. Timestamps are UTC, stored without a time zone."""

_DELIVERY_SCHEMA = {
    "ticker": "string",
    "trade_date": "date",
    "open_price": "double",
    "high_price": "double",
    "low_price": "double",
    "close_price": "double",
    "volume": "double",
    "fetched_at": "timestamp_ntz",
}

TABLE_SCHEMAS = {
    # All daily bars received from the primary price source, including duplicates and corrections.
    "raw_bars": _DELIVERY_SCHEMA,
    # Additional bars from the same source. They are rarely refetched, so most are not split-adjusted.
    "archived_bars": _DELIVERY_SCHEMA,
    # Announced splits and dividends, in insertion order.
    "corporate_actions": {
        "action_id": "bigint",
        "ticker": "string",
        "ex_date": "date",
        "split_ratio": "double",
        "dividend": "double",
    },
    # Unparsed CSV downloads, one ticker per file.
    "feed_files": {
        "file_id": "bigint",
        "ticker": "string",
        "fetched_at": "timestamp_ntz",
        "body": "string",
    },
    # Wide-format downloads from a secondary source, with one column per field and ticker.
    "wide_frames": {
        "frame_id": "bigint",
        "fetched_at": "timestamp_ntz",
        "headings": "array<struct<field_name: string, ticker: string>>",
        "day_rows": "array<struct<trade_date: date, cells: array<double>>>",
    },
    # Tickers included in the metrics export, each with its sector fund.
    "tracked_tickers": {
        "entry_id": "bigint",
        "ticker": "string",
        "sector_ticker": "string",
    },
    # Open portfolios and their custom dip limits.
    "portfolios": {
        "portfolio_id": "bigint",
        "portfolio_name": "string",
        "drawdown_limit": "double",
        "rsi_limit": "double",
    },
    # Each portfolio's ordered list of tickers to screen.
    "universe": {
        "portfolio_id": "bigint",
        "ticker": "string",
        "list_position": "bigint",
    },
    # The shares that each portfolio owns, one row per purchase.
    "holdings": {"portfolio_id": "bigint", "ticker": "string", "shares": "double"},
    # Uploaded CSV files, each a full snapshot of a portfolio's holdings.
    "holding_files": {
        "upload_id": "bigint",
        "portfolio_id": "bigint",
        "uploaded_at": "timestamp_ntz",
        "body": "string",
    },
    # Each portfolio's saved strategy state, as JSON.
    "state_files": {"portfolio_id": "bigint", "body": "string"},
    # Run log, with one row each time a portfolio's daily job starts.
    "runs": {
        "portfolio_id": "bigint",
        "run_date": "date",
        "started_at": "timestamp_ntz",
    },
    # Trading calendar: the days on which the exchange is open.
    "trading_sessions": {"session_date": "date"},
}

# Columns that may be missing from an input, in which case they are read as null.
OPTIONAL_COLUMNS = frozenset(
    {
        "open_price",
        "dividend",
        "sector_ticker",
        "portfolio_name",
        "drawdown_limit",
        "rsi_limit",
    }
)

# Keys of versioned tables, where appending a row with the same key and a higher ``revision`` supersedes the old row.
REVISION_KEYS = {"state_files": "portfolio_id"}
