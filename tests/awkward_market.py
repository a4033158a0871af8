"""A small synthetic market dataset dense in edge cases: ties, zeros, gaps, corrections and malformed files."""

import math
import random
from datetime import date, datetime, timedelta

from tests.tables import (
    make_raw_bar,
    evening,
    listing,
    make_saved_signal,
    make_state_json,
)

_FIRST_DAY = date(2024, 10, 1)
_LAST_DAY = date(2025, 6, 25)
_HOLIDAYS = {date(2024, 12, 25), date(2025, 4, 18), date(2025, 6, 19)}
_INVALID_VALUES = (None, math.nan, math.inf, -math.inf, -1.0)
_OHLCV_COLUMNS = ("open_price", "high_price", "low_price", "close_price", "volume")
# In code point order the first comes before the second; in UTF-16 order it is the other way around.
_WIDE_LETTER = "\N{FULLWIDTH LATIN CAPITAL LETTER A}"
_BEYOND_BASIC_PLANE = "\U0001d538"


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    closes = _generate_closes(rng)
    tickers = [*closes, "NOPRICE", " MEGA01", "mega01"]
    return {
        "raw_bars": _generate_raw_bars(rng, closes),
        "feed_files": _build_feed_files(),
        "wide_frames": _build_wide_frames(),
        "tracked_tickers": [
            (
                entry_id,
                ticker,
                rng.choice([None, "FUND", "FUND", "FUND", "ENDED", "NOPRICE"]),
            )
            for entry_id, ticker in enumerate(tickers[1:] + tickers[3:8])
        ],
        "portfolios": [
            (
                portfolio_id,
                None,
                rng.choice([None, math.nan, -0.02, 0.0, -0.2]),
                rng.choice([None, math.nan, 100.0]),
            )
            for portfolio_id in range(1, 11)
        ],
        "universe": listing(1, *tickers, "TWIN")
        + listing(2, "NOPRICE")
        + [
            row
            for portfolio_id in range(4, 13)
            for row in listing(portfolio_id, *rng.sample(tickers, 4), "MEGA01", "TWIN")
        ],
        "holdings": _generate_holdings(rng, tickers),
        "holding_files": _build_holding_files(),
        "state_files": [
            (
                1,
                make_state_json(
                    2500.5,
                    10,
                    make_saved_signal(date="2024-10-01", ticker="MEGA02", price=0.5),
                ),
            ),
            (2, make_state_json(-3, 6, make_saved_signal(ticker='Q"Å'))),
            (
                4,
                make_state_json(
                    1234567.895, 6, make_saved_signal(ticker="FUND", price=1e6)
                ),
            ),
            (5, make_state_json("plenty")),
            (6, make_state_json(10, None)),
            (7, make_state_json(10, 3)[:-9]),
            (12, make_state_json(99, 1)),
        ],
        "runs": _generate_runs(rng),
        "trading_sessions": [
            (day,) for day in _get_trading_days(date(2024, 10, 7), date(2025, 6, 23))
        ],
        "archived_bars": _build_archived_bars(),
        "corporate_actions": _build_corporate_actions(),
    }


def _get_calendar_days(
    start_date: date = _FIRST_DAY, end_date: date = _LAST_DAY
) -> list[date]:
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def _get_trading_days(
    start_date: date = _FIRST_DAY, end_date: date = _LAST_DAY
) -> list[date]:
    return [
        day
        for day in _get_calendar_days(start_date, end_date)
        if day.weekday() < 5 and day not in _HOLIDAYS
    ]


def _generate_closes(rng: random.Random) -> dict[str, dict[date, float]]:
    def random_walk(
        days: list[date], price: float = 60.0, missing_rate: float = 0.0
    ) -> dict[date, float]:
        """Generate whole-number prices, so that equal closes and tied signals are common."""
        series = {}
        for day in days:
            price = max(5.0, price + rng.choice([-5, -2, -1, 0, 0, 1, 2, 5]))
            if rng.random() >= missing_rate:
                series[day] = price
        return series

    sessions = _get_trading_days()
    closes = {
        "BENCH0": random_walk(
            [
                day
                for day in sessions[4:-1]
                if not date(2025, 1, 6) <= day <= date(2025, 1, 10)
            ],
            500,
        ),
        "SECTOR0": random_walk(sessions[30:-5], 100, missing_rate=0.1),
        "FUND": random_walk(sessions[50:], missing_rate=0.2),
        "MEGA01": random_walk(sessions),
        "MEGA02": random_walk(sessions, missing_rate=0.02),
        "COIN-EUR": random_walk(_get_calendar_days(), missing_rate=0.1),
        "ENDED": random_walk(sessions[:70]),
        "PAUSED": random_walk(sessions[:60] + [date(2025, 1, 18)] + sessions[110:]),
        "FLAT": dict.fromkeys(sessions, 7.0),
        "RISING": {day: 10.0 + i for i, day in enumerate(sessions)},
        "BUST": random_walk(sessions[:100]) | dict.fromkeys(sessions[100:], 0.0),
        "REBORN": dict.fromkeys(sessions[:30], 0.0) | random_walk(sessions[30:]),
        "SPLIT": random_walk(sessions[:90], 400)
        | {sessions[40]: 900.0, sessions[89]: 400.0}
        | random_walk(sessions[90:], 200),
        "ONE": {date(2025, 6, 21): 3.0},
        **{
            f"BARS{count}": random_walk(sessions[-3 - count : -3])
            for count in (4, 5, 20, 21)
        },
    }
    return closes | dict.fromkeys(
        ("TWIN", _WIDE_LETTER, _BEYOND_BASIC_PLANE, "", 'A|"B,'), closes["MEGA01"]
    )


def _generate_raw_bars(
    rng: random.Random, closes: dict[str, dict[date, float]]
) -> list[tuple]:
    rows = []
    for ticker, series in closes.items():
        for day, close in series.items():
            volume = (
                0
                if ticker == "FLAT" and day.month == 3
                else rng.choice([0, 500, 1000, 9000])
            )
            fetched_at = evening(
                day, rng.choices([0, 1, 3, 4, 40, -1], [88, 3, 3, 2, 3, 1])[0]
            )
            row = make_raw_bar(ticker, day, close, fetched_at, volume=volume)
            invalid = make_raw_bar(
                ticker,
                day,
                close,
                evening(day, 2),
                **{rng.choice(_OHLCV_COLUMNS): rng.choice(_INVALID_VALUES)},
            )
            tied = make_raw_bar(
                ticker,
                day,
                close,
                fetched_at,
                **{"volume": volume, rng.choice(_OHLCV_COLUMNS): close + 2},
            )
            provisional = make_raw_bar(ticker, day, close // 2, evening(day, hour=18))
            corrected = make_raw_bar(
                ticker, day, close, evening(day, rng.choice([1, 3, 4, 60]))
            )
            variants = [
                [row],
                [row, row],
                [row, invalid],
                [invalid],
                [row, tied],
                [provisional, corrected],
            ]
            rows += (
                rng.choices(variants, [76, 5, 6, 1, 5, 7])[0]
                if ticker != "FLAT"
                else [row]
            )
    for refetched_at in (
        datetime(2024, 11, 3, 1, 30),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 6, 16),
    ):
        prior_closes = [
            (day, close)
            for day, close in closes["BENCH0"].items()
            if day < refetched_at.date()
        ]
        rows += [
            make_raw_bar("BENCH0", day, close, refetched_at)
            for day, close in prior_closes
        ]
    rows += [make_raw_bar("MEGA01", None, 1.0, evening(_LAST_DAY))] * 7 + [
        make_raw_bar("NOPRICE", _LAST_DAY, -1.0)
    ]
    rng.shuffle(rows)
    return rows


def _build_feed_files() -> list[tuple]:
    def make_feed_file(
        file_id: int, ticker: str, days_later: int, *lines: str
    ) -> tuple:
        return (
            file_id,
            ticker,
            evening(date(2025, 6, 18), days_later),
            "\n".join(["day,o,h,l,c,v", *lines]),
        )

    valid = "2025-06-18,7,8,6,7,1000"
    malformed = [
        "2025-02-30,1,1,1,1,1",
        "2025-6-18,1,1,1,1,1",
        "2025-06-18,1,1,1,1",
        f"{valid},0",
        f"{valid} ",
        f"{valid}\r",
    ]
    invalid_numbers = (
        "",
        "1e3",
        "+1",
        ".5",
        "5.",
        "NaN",
        '"1"',
        "\N{ARABIC-INDIC DIGIT THREE}",
    )
    malformed += [f"2025-06-18,1,1,1,{number},1" for number in invalid_numbers]
    return [
        *[
            make_feed_file(
                1,
                "FLAT",
                0,
                valid,
                "",
                "2025-06-17,-1,8.25,6,7.50,0\r",
                valid,
                "2025-06-16,1,1,1,-2,1",
                "",
            )
        ]
        * 3,
        make_feed_file(2, "FLAT", 0, valid),
        make_feed_file(3, "FRESH", 9, valid),
        *(
            make_feed_file(10 + i, "FLAT", i % 3 - 1, valid, line)
            for i, line in enumerate(malformed)
        ),
        make_feed_file(40, "FRESH", 1),
        (41, "NOPRICE", evening(_LAST_DAY), None),
        (42, "NOPRICE", evening(_LAST_DAY), "\r\n\n"),
        (43, "FRESH", evening(_LAST_DAY, 9), f"\n\r\n{valid}\r\n{valid}"),
    ]


def _build_wide_frames() -> list[tuple]:
    def make_headers(ticker: str, fields: str) -> list[tuple]:
        return [(field, ticker) for field in fields.split(",")]

    day = date(2025, 6, 18)
    fetched_at = evening(date(2025, 6, 18))
    columns = [
        None,
        ("Close", None),
        (None, "FLAT"),
        *make_headers("FLAT", "Volume,Close,Adj Close,High,Low,Close,Open"),
    ]
    columns += make_headers("BUST", "High,Low,Close,Volume") + make_headers(
        "MEGA01", "High,Low,close,Open"
    )
    cells = [
        1.0,
        2.0,
        3.0,
        1000.0,
        7.0,
        6.5,
        8.0,
        6.0,
        99.0,
        7.0,
        1.0,
        0.0,
        0.5,
        10.0,
        1.0,
        1.0,
        1.0,
        1.0,
    ]
    day_rows = [
        (day, cells),
        (day, cells),
        (None, cells),
        None,
        (date(2025, 6, 12), cells[:5]),
    ]
    day_rows += [
        (date(2025, 6, 13), None),
        (date(2025, 6, 14), [math.nan] * 18),
        (date(2025, 6, 15), [math.inf] * 18),
    ]
    day_rows += [
        (date(2025, 6, day_of_month), [7.7] * 18) for day_of_month in (8, 10, 11)
    ]
    return [
        (1, fetched_at, columns, day_rows),
        (2, fetched_at, None, day_rows),
        (3, fetched_at, columns, []),
    ]


def _generate_holdings(rng: random.Random, tickers: list[str]) -> list[tuple]:
    shares = [None, math.nan, math.inf, 0.0, -2.0, 0.25, 3.0, 3.0, 10.0, 10.0]
    rows = [(1, ticker, 2.0) for ticker in tickers]
    rows += [
        (2, "NOPRICE", 5.0),
        (3, None, 1.0),
        (4, "ENDED", 1.0),
        (6, "MEGA01", 4.0),
        (6, "MEGA01", -4.0),
    ]
    rows += [(portfolio_id, "RISING", 8.0) for portfolio_id in (20, 21, 22, 23, 24)] + [
        (25, "COIN-EUR", 1.0),
        (26, "MEGA02", -1.0),
    ]
    for portfolio_id in range(9, 14):
        rows += [
            (portfolio_id, ticker, rng.choice(shares))
            for ticker in [*rng.choices(tickers, k=5), "MEGA01"] * 2
        ]
    return rows


def _build_holding_files() -> list[tuple]:
    messy_lines = [
        'Note,"Shares",Ticker,Shares',
        '"a, ""b""",1.5,A,9',
        "",
        ',"2","A"',
        'x,"1,200", B ',
        "x",
        'x,-3,""',
    ]
    files = [
        (1, 0, "Ticker,Shares\nOLD,1"),
        (1, 1, "\N{BYTE ORDER MARK}" + "\r\n".join(messy_lines)),
        (1, 2, "Ticker,Shares"),
        (1, 3, None),
        (2, 0, "Shares,Ticker\n1,FIRST"),
        (2, 0, 'Shares,Ticker\n2,"Q""T"\n-2,"Q""T"'),
        (4, 0, "Ticker,Shares\nENDED,ten"),
        (6, 0, "ticker,shares\nA,1"),
        (50, 0, 'Ticker,Note,Shares\nNEW,"' + 'long, ""note"" ' * 5000 + '",4\n'),
        (51, 0, ""),
    ]
    return [
        (file_id, portfolio_id, evening(_LAST_DAY, days_later), body)
        for file_id, (portfolio_id, days_later, body) in enumerate(files)
    ]


def _generate_runs(rng: random.Random) -> list[tuple]:
    schedules = {
        1: _get_calendar_days(),
        2: [date(2024, 6, 7), date(2025, 6, 6)],
        4: _get_calendar_days(date(2025, 6, 1)),
    }
    extended_days = _get_calendar_days(date(2024, 9, 1), date(2025, 7, 20))
    schedules |= {
        portfolio_id: rng.sample(extended_days, 60)
        for portfolio_id in (3, 5, 6, 8, 9, 11)
    }
    rows = []
    for portfolio_id, days in schedules.items():
        for day in days:
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                days_later = rng.choice([0] * 8 + [1, 4])
                hour = rng.choice([20, 21, 22])
                rows.append((portfolio_id, day, evening(day, days_later, hour)))
    return rows


def _build_archived_bars() -> list[tuple]:
    """Cover a partly refetched weekend split, a reverse split, an unrecorded price jump and a ticker in both tables."""
    split_date = date(2025, 2, 1)
    reverse_split_date = date(2025, 4, 1)
    outlier_date = date(2025, 5, 14)
    days = _get_trading_days(date(2024, 12, 1))
    closes = {
        day: (90 + day.day)
        / (2 if day >= split_date else 1)
        * (10 if day >= reverse_split_date else 1)
        for day in days
    }
    return [
        *(
            make_raw_bar("SPLIT", day, close * (4 if day == outlier_date else 1))
            for day, close in closes.items()
        ),
        *(
            make_raw_bar(
                "SPLIT", day, closes[day] / 2, evening(split_date, 1), open_price=None
            )
            for day in days[30:36]
        ),
        *(
            make_raw_bar("SPLIT", day, closes[day], evening(split_date))
            for day in days[:3]
        ),
        *(make_raw_bar("MEGA01", day, 0, evening(day, 400)) for day in days[50:52]),
    ]


def _build_corporate_actions() -> list[tuple]:
    actions = [
        ("SPLIT", date(2025, 2, 1), 3, None),
        ("SPLIT", date(2025, 2, 1), 4, None),
        ("SPLIT", date(2025, 2, 2), 0.5, None),
        ("SPLIT", date(2025, 2, 1), None, 0.2),
        ("SPLIT", date(2025, 4, 1), 0.1, None),
        *(("SPLIT", date(2025, 4, 1), ratio, None) for ratio in (0, *_INVALID_VALUES)),
        *(
            ("SPLIT", day, 2, None)
            for day in (None, date(2019, 1, 1), date(2025, 6, 26))
        ),
        ("MEGA01", date(2025, 3, 3), 2, None),
        ("MEGA01", date(2025, 3, 3), 1, None),
        ("MEGA01", date(2025, 2, 13), 5, None),
        ("split", date(2025, 1, 2), 2, None),
    ]
    return [(action_id, *action) for action_id, action in enumerate(actions)]
