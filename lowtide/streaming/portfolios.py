"""Streaming jobs that update portfolio valuations and check data readiness for portfolio runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lowtide.functions.dates import moment
from lowtide.operators import bars
from lowtide.operators.merging import advance_clock
from lowtide.operators.readiness import count_arrivals, arrival_deadline
from lowtide.operators.skew import join_by_portfolio, join_by_ticker
from lowtide.operators.valuation import position_value
from lowtide.plans.inputs import Inputs
from lowtide.session import checkpointed
from lowtide.sources.store import Store
from lowtide.sources.tables import stream_table
from lowtide.streaming.runner import run_stream

_RUN_START_COLUMNS = {
    "portfolio_id": "bigint",
    "run_date": "date",
    "started_at": "timestamp_ntz",
}


def stream_portfolio_value(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain each portfolio's value at the latest close prices in ``values``. Price rows may arrive in any order.

    A streaming aggregation tracks the latest close per ticker. Only portfolios that hold a ticker in the micro-batch
    are revalued.
    """
    positions_df = checkpointed(Inputs(spark, data_dir).positions())

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        updated_prices_df = store.upsert("marks", batch_df, ["ticker"])
        affected_portfolios_df = (
            join_by_ticker(
                positions_df, updated_prices_df.select("ticker"), "left_semi"
            )
            .select("portfolio_id")
            .distinct()
        )
        priced_df = join_by_ticker(
            join_by_portfolio(positions_df, affected_portfolios_df, "left_semi"),
            store.read("marks"),
            "left",
        )
        values_df = priced_df.groupBy("portfolio_id").agg(
            F.sum(position_value()).alias("total_value"),
            F.count("close_price").alias("n_priced"),
            F.count_if(F.isnull("close_price")).alias("n_unpriced"),
            F.min("trade_date").alias("oldest_mark"),
            F.max("trade_date").alias("newest_mark"),
        )
        store.upsert(
            "values", values_df.filter(F.col("n_priced") > 0), ["portfolio_id"]
        )

    latest_closes_df = bars.latest_closes(
        stream_table(spark, data_dir, "raw_bars", files_per_batch)
    )
    return run_stream(
        "values",
        latest_closes_df,
        process_batch,
        output,
        poll_seconds,
        output_mode="update",
    ).read("values")


def stream_run_readiness(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Join the run stream with the price stream to find runs that started before that day's bars had arrived.

    Price batches must arrive in ``fetched_at`` order, but either stream may be ahead of the other. Each run start is
    written to ``readiness`` immediately. It stays in ``open_starts``, and its counts are recomputed with each batch,
    until the price feed's watermark is a day past it.
    """
    listings_df = checkpointed(Inputs(spark, data_dir).listings())

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        raw_bars_df = batch_df.filter(F.isnotnull("fetched_at"))
        new_starts_df = batch_df.filter(F.isnotnull("started_at"))
        _, watermark = advance_clock(store, raw_bars_df)
        grouped_bars = bars.filter_valid_rows(raw_bars_df).groupBy(
            "ticker", F.col("trade_date").alias("run_date")
        )
        store.append(
            "arrivals",
            grouped_bars.agg(
                F.min("fetched_at").alias("arrived_at")
            ).sortWithinPartitions("run_date"),
        )

        starts_df = checkpointed(
            new_starts_df.select(*_RUN_START_COLUMNS)
            .union(store.read_or_empty("open_starts", _RUN_START_COLUMNS))
            .distinct()
        )
        min_run_date = starts_df.agg(F.min("run_date")).first()[0]
        recent_arrivals_df = store.read("arrivals").filter(
            F.col("run_date") >= F.lit(min_run_date)
        )
        first_arrivals_df = recent_arrivals_df.groupBy("ticker", "run_date").agg(
            F.min("arrived_at").alias("arrived_at")
        )
        store.upsert(
            "readiness",
            count_arrivals(starts_df, listings_df, first_arrivals_df),
            list(_RUN_START_COLUMNS),
        )
        store.overwrite(
            "open_starts",
            starts_df.filter(
                arrival_deadline(F.col("started_at")) >= moment(watermark)
            ),
        )

    bars_stream, runs_stream = (
        stream_table(spark, data_dir, name, files_per_batch)
        for name in ("raw_bars", "runs")
    )
    events_stream = bars_stream.unionByName(runs_stream, allowMissingColumns=True)
    return run_stream(
        "readiness", events_stream, process_batch, output, poll_seconds
    ).read("readiness")
