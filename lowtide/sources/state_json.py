"""Parse and serialize a portfolio's strategy state as JSON.

The parsed state consists of ``cash``, ``last_funded_month`` and ``best``, a nullable signal struct.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.functions.parsing import iso_date
from lowtide.functions.validity import is_finite

# Keys of the JSON state object, and the fields of the signal struct.
CASH_KEY = "cash_on_hand"
MONTH_KEY = "last_capital_injection_month"
BEST_KEY = "this_months_best_signal"
SIGNAL_FIELDS = ("date", "ticker", "price", "rsi", "drawdown")

# The ticker is read as a variant, because a string field would coerce any JSON value to text.
_SCHEMA = f"""
    state struct<
        {CASH_KEY}: double,
        {MONTH_KEY}: int,
        {BEST_KEY}: struct<date: string, ticker: variant, price: double, rsi: double, drawdown: double>
    >,
    unreadable string
"""
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_state(df: DataFrame) -> DataFrame:
    """Parse the JSON ``body`` column and add the typed state columns and a ``status``.

    A null body yields the ``default`` state. An incomplete or incorrectly typed body is marked ``corrupt`` and
    yields nulls, because falling back to the default state would silently lose the portfolio's cash.
    """
    # from_json ignores trailing content. Only a single JSON value is valid when wrapped in both an object and an array.
    parsed = F.from_json(
        F.concat(F.lit('{"state":'), "body", F.lit(',"end":0}')),
        _SCHEMA,
        _STRICT_JSON_OPTIONS,
    )
    n_values = F.json_array_length(F.concat(F.lit("["), "body", F.lit("]")))

    cash, month, best = (
        F.col("json.state")[key] for key in (CASH_KEY, MONTH_KEY, BEST_KEY)
    )
    signal = F.col("signal")
    is_valid = (
        F.isnull("json.unreadable")
        & (n_values == 1)
        & is_finite(cash)
        & (best.isNull() | signal.isNotNull())
    )
    is_default = F.col("status") == "default"
    is_loaded = F.col("status") == "loaded"
    return (
        # explode forces a single, full parse; Spark would re-evaluate a plain expression for each field accessed.
        df.withColumn("json", F.explode(F.array(parsed)))
        .withColumn("signal", _signal_if_complete(best))
        .withColumn(
            "status",
            F.when(F.isnull("body"), "default")
            .when(is_valid, "loaded")
            .otherwise("corrupt"),
        )
        .select(
            *df.columns,
            "status",
            F.when(is_default, 0.0).when(is_loaded, cash).alias("cash"),
            F.when(is_default, 0)
            .when(is_loaded, F.coalesce(month, F.lit(0)))
            .alias("last_funded_month"),
            F.when(is_loaded, signal).alias("best"),
        )
    )


def is_corrupt() -> Column:
    return F.col("status") == "corrupt"


def state_fields() -> list[Column]:
    """Return the state columns aliased to their JSON keys."""
    return [
        F.col("cash").alias(CASH_KEY),
        F.col("last_funded_month").alias(MONTH_KEY),
        F.col("best").alias(BEST_KEY),
    ]


def serialize_state() -> Column:
    """Serialize the state columns to JSON that round-trips losslessly through ``parse_state``."""
    return F.to_json(F.struct(*state_fields()), {"ignoreNullFields": "false"})


def _signal_if_complete(raw_signal: Column) -> Column:
    """Return the typed signal struct, or null if any field is missing or has the wrong type."""
    signal_date = iso_date(raw_signal.date)
    numeric_cols = [raw_signal[name].alias(name) for name in SIGNAL_FIELDS[2:]]
    is_complete = signal_date.isNotNull() & (
        F.schema_of_variant(raw_signal.ticker) == "STRING"
    )
    for numeric_col in numeric_cols:
        is_complete &= is_finite(numeric_col)
    return F.when(
        is_complete,
        F.struct(
            signal_date.alias("date"),
            raw_signal.ticker.try_cast("string").alias("ticker"),
            *numeric_cols,
        ),
    )
