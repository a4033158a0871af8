"""Tests that recovery detection runs in the same stage as the indicators without sorting the bars again."""

from lowtide.operators.episodes import find_recoveries
from lowtide.plans.inputs import Inputs
from tests.tables import make_price_history


def test_find_recoveries_detects_dip_starts_without_extra_sort(spark, tables, capsys):
    def count_sorts(df):
        df.explain()
        return capsys.readouterr().out.count("Sort [")

    two_dip_bars = make_price_history("TWICE", [100] * 20 + [50, 40, 100, 30, 20])
    indicators_df = Inputs(
        spark, tables(raw_bars=two_dip_bars + make_price_history("NEVER", [100] * 25))
    ).indicators()
    recoveries_df = find_recoveries(indicators_df)
    assert count_sorts(recoveries_df) == count_sorts(indicators_df)
    days = [row[1] for row in two_dip_bars]
    assert sorted(recoveries_df.collect()) == [
        ("TWICE", days[20], 100, days[22], 2, 40),
        ("TWICE", days[23], 100, None, None, 20),
    ]
