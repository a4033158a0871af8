"""Tests that skew-aware operators match their single-task equivalents and spread large groups across partitions."""

import random
import re
import statistics
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lowtide.operators import bars, skew
from lowtide.operators.components import find_connected_components
from lowtide.operators.ordering import compute_exact_medians, with_running_total
from lowtide.operators.readiness import count_arrivals
from lowtide.settings import DEFAULT_DAY
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.tables import make_raw_bar, evening, create_input_df, listing


def get_max_partition_share(df):
    counts = [
        count
        for (count,) in to_sorted_rows(
            df.groupBy(F.spark_partition_id()).count(), "count"
        )
    ]
    return max(counts) / sum(counts)


@pytest.mark.usefixtures("as_if_large")
class TestHotKeys:
    @pytest.fixture
    def many(self, spark):
        key = F.when(F.col("id") % 10 < 7, 0).when(
            F.col("id") % 10 < 9, F.col("id") % 23
        )
        return spark.range(600).withColumn("key", key)

    @pytest.fixture
    def few(self, spark):
        return spark.range(30).select(
            (F.col("id") % 15).alias("key"), F.col("id").alias("value")
        )

    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_matches_regular_join(self, many, few, how):
        assert to_sorted_rows(
            skew.salted_join(many, few, ["key"], "id", how)
        ) == to_sorted_rows(many.join(few, "key", how))

    def test_hot_keys_beyond_broadcast_limit_are_still_joined(
        self, many, few, monkeypatch
    ):
        monkeypatch.setattr(skew, "MAX_HOT_KEYS", 2)
        monkeypatch.setattr(skew, "MAX_SLICES", 5)
        assert to_sorted_rows(
            skew.salted_join(many, few, ["key"], "id")
        ) == to_sorted_rows(many.join(few, "key"))

    def test_salted_join_balances_partitions(self, many, few):
        assert get_max_partition_share(many.join(few, "key")) > 0.8
        assert (
            get_max_partition_share(skew.salted_join(many, few, ["key"], "id")) < 0.25
        )

    def test_salted_join_rejects_full_outer_join(self, many, few):
        with pytest.raises(ValueError, match="would repeat"):
            skew.salted_join(many, few, ["key"], "id", "full")

    def test_join_series_spreads_large_portfolio_across_partitions(self, spark):
        members_df = spark.range(300).selectExpr(
            "greatest(id, 270) AS portfolio_id", "id AS ticker"
        )
        series_df = spark.range(1000).selectExpr(
            "id % 290 AS ticker", "id", "nullif(id, 7) AS value"
        )
        joined_df = skew.join_series(members_df, series_df)
        assert to_sorted_rows(joined_df) == to_sorted_rows(
            members_df.join(series_df, "ticker"), *joined_df.columns
        )
        assert get_max_partition_share(joined_df) < 0.25

    @pytest.mark.parametrize("keys", [[], ["key"]])
    def test_running_total_matches_window_sum(self, many, keys):
        df = many.dropna()
        order_by = [F.desc(F.hash("id")), "id"]
        expected_df = df.withColumn(
            "total", F.sum("id").over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        totals_df = with_running_total(df, keys, order_by, F.col("id"), "total")
        assert to_sorted_rows(totals_df, *expected_df.columns) == to_sorted_rows(
            expected_df
        )

    def test_version_history_spreads_frequently_refetched_bar_across_partitions(
        self, spark
    ):
        timestamps = [evening(DEFAULT_DAY) + timedelta(seconds=i) for i in range(900)]
        raw_bars = [
            make_raw_bar("A", DEFAULT_DAY, i // 3 % 2, ts)
            for i, ts in enumerate(timestamps)
        ]
        versions_df = bars.build_version_history(
            create_input_df(spark, "raw_bars", raw_bars)
        )
        expected = zip(range(1, 301), timestamps[::3], [*timestamps[3::3], None])
        assert sorted(
            to_sorted_rows(versions_df, "version_no", "valid_from", "valid_to")
        ) == list(expected)
        assert get_max_partition_share(versions_df) < 0.5

    def test_count_arrivals_range_partitions_start_times_of_single_run(
        self, spark, capsys
    ):
        timestamps = [
            evening(DEFAULT_DAY) + timedelta(minutes=5 * i) for i in range(400)
        ]
        raw_bars_df = create_input_df(
            spark,
            "raw_bars",
            [make_raw_bar(f"T{ts}", DEFAULT_DAY, 1, ts) for ts in timestamps],
        )
        counts_df = count_arrivals(
            create_input_df(spark, "runs", [(1, DEFAULT_DAY, ts) for ts in timestamps]),
            create_input_df(
                spark, "universe", listing(1, *(f"T{ts}" for ts in timestamps))
            ),
            raw_bars_df.selectExpr(
                "ticker", "trade_date AS run_date", "fetched_at AS arrived_at"
            ),
        )
        expected = [(ts, i + 1, min(399 - i, 288)) for i, ts in enumerate(timestamps)]
        assert (
            sorted(to_sorted_rows(counts_df, "started_at", "n_ready", "n_just_missed"))
            == expected
        )
        counts_df.explain()
        window_specs = re.findall(
            r"sum\(n#\w+\) windowspecdefinition\((.*?)specified",
            capsys.readouterr().out,
        )
        assert window_specs and all("range_no" in spec for spec in window_specs)

    def test_medians_are_exact(self, spark):
        rng = random.Random(5)
        groups = {
            "single": [4.0],
            "far apart": [-90.0, 250.0],
            "all equal": [0.0] * 50,
            "mostly tied": [1.5] * 40 + [rng.random() for _ in range(40)],
            "odd": [rng.gauss(0, 3) for _ in range(501)],
            "one bucket": [rng.random() for _ in range(500)],
        }
        records = [
            {"name": name, "value": value}
            for name, values in groups.items()
            for value in values
        ]
        df = spark.createDataFrame(pa.Table.from_pylist(records))
        medians_df = compute_exact_medians(df, ["name"], "value", F.floor("value"))
        assert_rows_equal(
            to_sorted_rows(medians_df),
            [(name, statistics.median(values)) for name, values in groups.items()],
        )


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(2)
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((199, node) for node in range(150, 199)),
        (300, 300),
        (301, 302),
        (302, 301),
    ]
    edges += [(rng.randrange(400, 460), rng.randrange(400, 460)) for _ in range(40)]

    components = defaultdict(set)
    for src, dst in edges:
        merged = components[src] | components[dst] | {src, dst}
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]

    edge_table = pa.table(list(map(list, zip(*edges))), names=["first", "second"])
    assert_rows_equal(
        to_sorted_rows(find_connected_components(spark.createDataFrame(edge_table))),
        expected,
    )
