"""Jobs that check bars and runs against the exchange calendar."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.dates import is_friday, is_weekday, week_start
from lowtide.operators import bars
from lowtide.operators.sessions import find_missing_sessions
from lowtide.operators.strategy import RUN_KEY
from lowtide.plans.inputs import Inputs


def session_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter bars to the days the exchange was open and add the session number."""
    inputs = Inputs(spark, data_dir)
    sessions_df = F.broadcast(
        inputs.calendar().withColumnRenamed("session_date", "trade_date")
    )
    return (
        inputs.bars()
        .join(sessions_df, "trade_date")
        .select(*bars.BAR_KEY, *bars.VALUES, "session_no")
    )


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing sessions in each ticker's history, which silently widen its rolling windows."""
    inputs = Inputs(spark, data_dir)
    return find_missing_sessions(inputs.closes(), inputs.calendar())


def run_gates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the tasks due for each logged run: report on weekdays, strategy on sessions, weekly on Friday sessions."""
    inputs = Inputs(spark, data_dir)
    runs_df = (
        inputs.table("runs")
        .groupBy(*RUN_KEY)
        .agg(F.count_distinct("started_at").alias("n_starts"))
    )
    sessions_df = F.broadcast(inputs.table("trading_sessions").distinct())
    is_session = F.col("session_date").isNotNull()
    return runs_df.join(
        sessions_df, F.col("run_date") == F.col("session_date"), "left"
    ).select(
        *runs_df.columns,
        week_start("run_date").alias("week_start"),
        is_weekday("run_date").alias("report_due"),
        is_session.alias("strategy_due"),
        (is_session & is_friday("run_date")).alias("weekly_due"),
    )
