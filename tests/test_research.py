"""Tests for approximate and ML jobs, checked against brute force, error bounds or holdout accuracy."""

import math
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lowtide.operators import similarity
from lowtide.operators.components import find_connected_components
from lowtide.plans.research.comovement import comoving_groups, correlated_tickers
from lowtide.plans.research.models import (
    TRAIN_THROUGH,
    rebound_model,
    ticker_clusters,
    true_range_forecast,
)
from lowtide.plans.research.sketches import (
    approx_indicator_quantiles,
    approx_signal_reach,
)
from lowtide.session import checkpointed
from lowtide.sources.store import Store
from tests.awkward_market import generate_edge_case_tables
from tests.comparing import assert_rows_equal, run_reference_sql, to_sorted_rows
from tests.tables import make_raw_bar, make_price_history


def get_reference_pdf(data_dir, name):
    return run_reference_sql(data_dir, name).to_pandas()


def all_links(series: pd.DataFrame) -> list[tuple]:
    """Return every pair of columns with a correlation of at least 0.9."""
    pairs = series.corr().rename_axis(index="first", columns="second").stack()
    return [
        (first, second, corr)
        for (first, second), corr in pairs.items()
        if first < second and corr >= 0.9
    ]


def least_reachable(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    while unmerged_edges := [
        (src, dst) for src, dst, _ in edges if roots[src] != roots[dst]
    ]:
        for src, dst in unmerged_edges:
            roots[src] = roots[dst] = min(roots[src], roots[dst])
    return roots


def excess_returns(data_dir):
    return get_reference_pdf(data_dir, "excess_returns").pivot(
        index="trade_date", columns="ticker", values="excess"
    )


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_dir, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


class TestManyCorrelatedSeries:
    @pytest.fixture
    def series(self):
        """Generate near-threshold pairs, a long correlated chain, many duplicates and one constant series."""
        noise = np.random.default_rng(1).standard_normal
        bases = noise((150, 120))
        chain = [noise(120)]
        for _ in range(40):
            chain.append(0.95 * chain[-1] + 0.31 * noise(120))
        columns = np.vstack(
            [
                bases,
                bases + 0.47 * noise(bases.shape),
                chain,
                [noise(120)] * 170,
                np.full(120, 0.1),
            ]
        )
        return pd.DataFrame(
            columns.T, columns=[f"T{i * 37 % 512:03d}" for i in range(512)]
        )

    @pytest.fixture
    def vectors(self, spark, series, monkeypatch):
        monkeypatch.setattr(similarity, "BUCKET_ROWS", 16)
        monkeypatch.setattr(similarity, "BLOCK_ROWS", 64)
        points_pdf = series.reset_index().melt("index", var_name="ticker")
        return similarity.build_unit_vectors(
            spark.createDataFrame(pa.Table.from_pandas(points_pdf)), 120, 110
        )

    def test_lsh_has_high_recall_without_duplicates_or_false_positives(
        self, series, vectors
    ):
        actual = to_sorted_rows(
            similarity.find_correlated_pairs(vectors, 0.9, miss_rate=0.001)
        )
        expected = all_links(series)
        actual_pairs = {row[:2] for row in actual}
        assert_rows_equal(
            actual, [link for link in expected if link[:2] in actual_pairs]
        )
        near_threshold_hits = [
            link[:2] in actual_pairs for link in expected if link[2] < 0.93
        ]
        assert len(near_threshold_hits) > 50 and np.mean(near_threshold_hits) > 0.97

    def test_tiling_covers_all_links_with_far_fewer_rows(self, series, vectors):
        links = all_links(series)
        summaries_df = similarity.summarize_links(
            vectors.withColumn("sector", F.lit("S")), "sector", 0.9
        ).checkpoint()
        assert dict(to_sorted_rows(summaries_df.groupBy("ticker").sum())) == Counter(
            node for link in links for node in link[:2]
        )
        assert summaries_df.count() < len(links) / 5
        roots = dict(
            to_sorted_rows(
                find_connected_components(summaries_df.select("ticker", "root"))
            )
        )
        assert roots == {
            node: root
            for node, root in least_reachable(series, links).items()
            if node != root
        }


def test_pivot_pruning_limits_replication_for_separated_clusters(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_ROWS", 20)
    noise = np.random.default_rng(2).standard_normal
    series = pd.DataFrame(
        (noise((8, 1, 120)) + 0.2 * noise((8, 100, 120))).reshape(800, 120).T
    ).add_prefix("T")
    points_df = spark.createDataFrame(
        pa.Table.from_pandas(series.reset_index().melt("index", var_name="ticker"))
    )
    vectors_df = similarity.build_unit_vectors(points_df, 120, 110).selectExpr(
        "*", "'S' AS sector", "1L AS n_copies"
    )
    # Without pruning, each series would be replicated once for each of the 40 blocks.
    assert (
        similarity.assign_tiles_by_pivot(
            checkpointed(vectors_df), "sector", 0.9
        ).count()
        < 800 * 40 / 4
    )


def test_lsh_candidate_fraction_shrinks_as_input_grows():
    lsh_params = [
        similarity.choose_lsh_params(count, 0.9, 0.001)
        for count in (10**5, 10**7, 10**9)
    ]
    fractions = [n_tables / 2**n_bits for n_bits, n_tables in lsh_params]
    assert (
        fractions[0] < 0.1
        and fractions[1] < fractions[0] / 20
        and fractions[2] < fractions[1] / 20
    )


def test_correlated_tickers_match_brute_force(spark, data_dir):
    expected = all_links(excess_returns(data_dir))
    assert expected
    assert_rows_equal(to_sorted_rows(correlated_tickers(spark, data_dir)), expected)


def test_comoving_groups_match_brute_force(spark, data_dir):
    series = excess_returns(data_dir)
    funds = (
        get_reference_pdf(data_dir, "own_funds")
        .set_index("ticker")
        .entered_fund.dropna()
    )
    series = series[series.columns.intersection(funds.index)]
    links = [link for link in all_links(series) if funds[link[0]] == funds[link[1]]]
    roots = least_reachable(series, links)
    sizes = Counter(roots.values())
    degrees = Counter(node for link in links for node in link[:2])
    expected = [
        (ticker, funds[ticker], root, sizes[root], degrees[ticker])
        for ticker, root in roots.items()
    ]
    assert links
    assert_rows_equal(to_sorted_rows(comoving_groups(spark, data_dir)), expected)


def test_quantile_estimates_are_within_one_percent_rank_error(spark, data_dir):
    bars = (
        get_reference_pdf(data_dir, "screened_bars")
        .merge(get_reference_pdf(data_dir, "relative_volume"))
        .query("bar_no >= 21")
    )
    bars = bars.assign(
        month=[day.replace(day=1) for day in bars.trade_date], rvol=bars.rvol_20
    )
    values = (
        bars.melt("month", ["drawdown", "rsi", "rvol"])
        .dropna()
        .groupby(["month", "variable"])
        .value.apply(sorted)
    )
    estimates = to_sorted_rows(approx_indicator_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(values)
    for month, indicator, pct, count, estimate in estimates:
        sorted_values = values[month, indicator]
        min_rank = max((pct - 1) * count // 100, 1)
        max_rank = min(math.ceil((pct + 1) * count / 100) + 1, count)
        assert (
            count == len(sorted_values)
            and sorted_values[min_rank - 1] - 1e-9
            <= estimate
            <= sorted_values[max_rank - 1] + 1e-9
        )


def test_reach_estimates_are_within_five_percent(spark, data_dir):
    signals = get_reference_pdf(data_dir, "run_signals").query("is_official")
    signals_by_month = dict(
        list(signals.groupby(signals.run_date.map(lambda day: day.replace(day=1))))
    )
    estimates = to_sorted_rows(approx_signal_reach(spark, data_dir))
    assert {row[:2] for row in estimates} == {
        (month, len(rows)) for month, rows in signals_by_month.items()
    }
    for month, _, *counts in estimates:
        keys = ("portfolio_id", "ticker", ["portfolio_id", "ticker"])
        assert counts == pytest.approx(
            [len(signals_by_month[month].drop_duplicates(key)) for key in keys],
            rel=0.05,
        )


def test_clusters_are_compact_and_independent_of_partitioning(spark, data_dir):
    clustered = ticker_clusters(spark, data_dir).toArrow()
    screened = (
        get_reference_pdf(data_dir, "screened_bars")
        .query("bar_no >= 21")
        .dropna(subset="drawdown")
    )
    features = screened.groupby("ticker")[["drawdown", "rsi", "is_official"]].mean()
    assert_rows_equal(
        [row[:4] for row in to_sorted_rows(clustered)],
        list(features.itertuples(name=None)),
    )

    scaled = (features - features.mean()) / features.std(ddof=0)
    labels = clustered.to_pandas().set_index("ticker").cluster_no[scaled.index]
    centroids = scaled.groupby(labels).mean()
    sq_distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        list(centroids.index) == list(range(6))
        and centroids.drawdown.is_monotonic_increasing
    )
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        sq_distances[np.arange(len(scaled)), labels].sum()
        <= 0.4 * (scaled**2).to_numpy().sum()
    )

    other_session = spark.newSession()
    other_session.conf.set("spark.sql.shuffle.partitions", "3")
    other_session.conf.set("spark.sql.adaptive.enabled", "false")
    columns = ("ticker", "cluster_no")
    assert to_sorted_rows(
        ticker_clusters(other_session, data_dir), *columns
    ) == to_sorted_rows(clustered, *columns)


def test_identical_tickers_form_one_cluster(spark, tables):
    data_dir = tables(
        raw_bars=[
            row
            for ticker in "ABC"
            for row in make_price_history(ticker, [3] * 20 + [2.9])
        ]
    )
    assert to_sorted_rows(ticker_clusters(spark, data_dir), "cluster_no") == [(0,)] * 3


def test_rebound_model_beats_chance_on_holdout_signals(spark, sample_dir, output):
    data_dir = sample_dir("sf0.01")
    result = rebound_model(spark, data_dir, output).toArrow()
    bars = get_reference_pdf(data_dir, "screened_bars").sort_values("trade_date")
    future_close = bars.groupby("ticker").close_price.shift(-10)
    bars["rebounded"] = (
        (future_close > bars.close_price)
        .astype(object)
        .where(future_close.notna(), None)
    )
    expected = bars[bars.is_official & (bars.trade_date > TRAIN_THROUGH)][
        ["ticker", "trade_date", "rebounded"]
    ]
    assert_rows_equal(
        to_sorted_rows(result, *expected),
        list(expected.itertuples(index=False, name=None)),
    )

    scored = result.to_pandas()
    labeled = scored.dropna()
    rebounds = labeled.rebounded.astype(bool)
    ranks = labeled.probability.rank()
    auc = (ranks[rebounds].mean() - (rebounds.sum() + 1) / 2) / (~rebounds).sum()
    assert (
        scored.probability.between(0, 1).all() and len(labeled) >= 2000 and auc >= 0.53
    )
    assert to_sorted_rows(Store(spark, output).read("evaluation")) == [
        (len(labeled), pytest.approx(auc, abs=1e-12))
    ]


def test_range_forecast_beats_atr_baseline_on_holdout_bars(spark, sample_dir, output):
    data_dir = sample_dir("sf0.01")
    result = true_range_forecast(spark, data_dir, output).toArrow()
    bars = (
        get_reference_pdf(data_dir, "screened_bars")
        .merge(get_reference_pdf(data_dir, "average_true_range"))
        .sort_values("trade_date")
    )
    actual = bars.groupby("ticker").true_range.shift(-1) / bars.close_price
    bars["actual"] = actual.astype(object).where(actual.notna(), None)
    bars["baseline"] = bars.atr_14 / bars.close_price
    holdout = bars[
        (bars.bar_no >= 21) & (bars.close_price > 0) & (bars.trade_date > TRAIN_THROUGH)
    ]
    expected = holdout[["ticker", "trade_date", "baseline", "actual"]]
    assert_rows_equal(
        to_sorted_rows(result, *expected),
        list(expected.itertuples(index=False, name=None)),
    )

    scored = result.to_pandas()
    mses = [
        ((scored[column] - scored.actual) ** 2).mean()
        for column in ("forecast", "baseline")
    ]
    assert (
        scored.forecast.between(0, 1).all()
        and scored.actual.count() >= 10_000
        and mses[0] < mses[1]
    )
    assert_rows_equal(
        to_sorted_rows(Store(spark, output).read("evaluation")),
        [(int(scored.actual.count()), *mses)],
    )


@pytest.mark.parametrize(
    ("job", "score"),
    [(rebound_model, "probability"), (true_range_forecast, "forecast")],
)
def test_scores_have_no_lookahead_bias(spark, tables, awkward_dir, job, score):
    cutoff = date(2025, 3, 7)
    truncated_dir = tables(
        raw_bars=[
            row
            for row in generate_edge_case_tables()["raw_bars"]
            if row[1] and row[1] <= cutoff
        ]
    )
    expected = to_sorted_rows(job(spark, truncated_dir), "ticker", "trade_date", score)
    assert expected
    assert (
        to_sorted_rows(
            job(spark, awkward_dir).where(F.col("trade_date") <= cutoff),
            "ticker",
            "trade_date",
            score,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("job", "score"),
    [(rebound_model, "probability"), (true_range_forecast, "forecast")],
)
def test_models_handle_constant_labels(spark, tables, job, score):
    data_dir = tables(
        raw_bars=make_price_history("SINKING", [0.9**step for step in range(200)])
    )
    scores = [value for (value,) in to_sorted_rows(job(spark, data_dir), score)]
    assert len(scores) == 112 and all(0 <= value <= 1 for value in scores)


@pytest.mark.parametrize("afterwards", [100, 0.01], ids=["undone", "lasting"])
def test_range_forecast_falls_back_to_baseline_on_price_collapse(
    spark, tables, afterwards
):
    closes = [100 + step % 3 for step in range(150)] + [0.01] + [afterwards] * 40
    days = [row[1] for row in make_price_history("A", closes)]
    raw_bars = [
        make_raw_bar("A", day, close, high_price=close, low_price=close)
        for day, close in zip(days, closes)
    ]
    scored = true_range_forecast(spark, tables(raw_bars=raw_bars)).toPandas()
    assert list(scored.trade_date[scored.forecast == scored.baseline]) == [days[150]]
    assert scored.forecast[scored.trade_date != days[150]].between(0, 1).all()
