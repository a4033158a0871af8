"""Tests for split-adjusting prices and auditing recorded splits."""

from datetime import date, timedelta

from lowtide.plans.feeds.splits import split_adjusted_bars, split_audit
from lowtide.plans.screening.market import suspect_signals
from lowtide.settings import DEFAULT_DAY
from lowtide.sources.store import Store
from tests.comparing import to_sorted_rows
from tests.tables import make_raw_bar, evening, make_price_history


def test_split_adjustment_is_idempotent_and_reverted_on_cancellation(
    spark, tables, output
):
    first_day = DEFAULT_DAY - timedelta(days=20)
    restated_bar = make_raw_bar(
        "A", first_day, 50, evening(DEFAULT_DAY, 1), volume=2000
    )
    actions = [
        (1, "A", DEFAULT_DAY, 2, None),
        (2, "A", date(2025, 7, 1), 3, None),
        (3, "A", None, 2, None),
    ]
    data_dir = tables(
        archived_bars=make_price_history("A", [100] * 20 + [50]),
        raw_bars=[restated_bar],
        corporate_actions=actions,
    )
    columns = (
        "trade_date",
        "close_price",
        "volume",
        "split_factor",
        "was_signal",
        "is_signal",
    )

    def run_adjustment():
        return [
            row[1:]
            for row in sorted(
                to_sorted_rows(split_adjusted_bars(spark, data_dir, output), *columns)
            )
        ]

    expected = [
        (50, 2000, 1, False, False),
        *[(50, 2000, 2, False, False)] * 19,
        (50, 1000, 1, True, False),
    ]
    assert run_adjustment() == run_adjustment() == expected
    assert to_sorted_rows(
        Store(spark, output).read("unusable_actions"), "action_id"
    ) == [(3,)]
    tables(corporate_actions=[*actions, (4, "A", DEFAULT_DAY, 1, None)])
    assert run_adjustment()[-2:] == [
        (100, 1000, 1, False, False),
        (50, 1000, 1, True, True),
    ]


def test_split_audit_distinguishes_repaired_from_unexplained_jumps(spark, tables):
    last_closes = {
        "REPAIRED": 50,
        "UNRECORDED": 25,
        "REVERSE": 1000,
        "PHANTOM": 100,
        "SMALL": 80,
        "QUIET": 99,
    }
    ratios = {"REPAIRED": 2, "REVERSE": 0.1, "PHANTOM": 2, "SMALL": 1.25}
    data_dir = tables(
        archived_bars=[
            row
            for ticker, close in last_closes.items()
            for row in make_price_history(ticker, [100] * 20 + [close])
        ],
        corporate_actions=[
            (action_id, ticker, DEFAULT_DAY, ratios[ticker], None)
            for action_id, ticker in enumerate(ratios)
        ],
    )
    assert to_sorted_rows(split_audit(spark, data_dir).drop("trade_date")) == [
        ("PHANTOM", 2, 1, 0.5, "unexplained", False),
        ("REPAIRED", 2, 2, 1, "repaired", True),
        ("REVERSE", 0.1, 0.1, 1, "repaired", False),
        ("SMALL", 1.25, 1.25, 1, "no_jump", False),
        ("UNRECORDED", None, 4, 4, "unexplained", True),
    ]
    suspect_df = suspect_signals(spark, data_dir, with_archive=True).filter("has_split")
    assert to_sorted_rows(suspect_df, "ticker") == [("REPAIRED",), ("UNRECORDED",)]
