"""Count how many of a portfolio's tickers had that day's bar available when a run started."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.operators.lists import join_portfolio_periods
from lowtide.operators.ordering import with_running_total
from lowtide.operators.skew import salted_join
from lowtide.operators.strategy import RUN_KEY
from lowtide.session import checkpointed

# Bars that arrive within this many hours after a run starts count as just missed.
JUST_MISSED_HOURS = 24


def arrival_deadline(started_at: Column) -> Column:
    """Return the latest arrival time at which a bar still affects the counts for a run start."""
    return started_at + F.make_dt_interval(hours=F.lit(JUST_MISSED_HOURS))


def count_arrivals(
    run_starts: DataFrame, listings_df: DataFrame, arrivals: DataFrame
) -> DataFrame:
    """Count the listed tickers that were ready, just missed and absent for each distinct run start.

    ``arrivals`` has the first ``arrived_at`` per ticker and ``run_date``. A run may be started any number of times,
    so listings are not joined to every start. Instead, arrivals and starts are unioned into one timeline, and each
    start reads the cumulative count twice: at its start time and at its deadline. The timeline is range-partitioned,
    so the starts of one run can be spread across tasks.
    """
    arrived_at = F.col("arrived_at")
    first_start = F.col("first_start")
    last_start = F.col("last_start")
    runs = run_starts.groupBy(*RUN_KEY).agg(
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
    )
    daily_period = {"period": F.col("run_date")}
    run_arrivals = join_portfolio_periods(
        arrivals.withColumns(daily_period).drop("run_date"),
        listings_df,
        runs.withColumns(daily_period),
    )
    # Bucket arrivals with the same status for all starts of a run, so a run with one start aggregates to three rows.
    event_time = (
        F.when(arrived_at <= first_start, first_start)
        .when(
            (arrived_at > last_start) & (arrived_at <= arrival_deadline(first_start)),
            arrival_deadline(first_start),
        )
        .when(arrived_at <= arrival_deadline(last_start), arrived_at)
    )
    arrival_counts = run_arrivals.groupBy(*RUN_KEY, event_time.alias("moment")).agg(
        F.count("*").alias("n")
    )
    probe_times = F.explode(
        F.array("started_at", arrival_deadline(F.col("started_at")))
    )
    list_sizes = listings_df.groupBy("portfolio_id").agg(F.count("*").alias("n_listed"))
    starts_with_sizes = salted_join(
        run_starts, list_sizes, ["portfolio_id"], "started_at", "left"
    ).fillna({"n_listed": 0})
    probes = starts_with_sizes.withColumn("moment", probe_times).withColumn(
        "n", F.lit(0)
    )

    timeline = checkpointed(
        probes.unionByName(
            arrival_counts.dropna(subset="moment"), allowMissingColumns=True
        )
    )
    n_ready = F.min("n_so_far")
    n_arrived = F.max("n_so_far")
    return (
        with_running_total(
            timeline,
            RUN_KEY,
            ["moment", F.asc_nulls_first("started_at")],
            F.col("n"),
            "n_so_far",
        )
        .filter(F.col("started_at").isNotNull())
        .groupBy(*RUN_KEY, "started_at", "n_listed")
        .agg(
            n_ready.alias("n_ready"),
            (n_arrived - n_ready).alias("n_just_missed"),
            (F.col("n_listed") - n_arrived).alias("n_absent"),
        )
    )
