"""Synthetic input tables covering the edge cases their schemas allow.

The data is skewed: one symbol and one run account for about half of the rows. IDs increase with
time for one symbol, decrease for another and are shuffled for a third. Timestamps include
duplicates, non-zero seconds and both DST transitions. Prices use a coarse tick size, so exact
level hits and tied results are common.
"""

import random
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

from tests.building import write_table

HOT = "HOT"
REVERSED = "é/+ 50%"
SHUFFLED = "hot"
QUIET = ""
TWIN = "TWIN"
SYMBOLS = (HOT, HOT, HOT, REVERSED, SHUFFLED, QUIET, "UNPRICED")

DAYS = [
    start + timedelta(offset)
    for start in (
        date(2022, 12, 29),
        date(2023, 3, 9),
        date(2023, 11, 2),
        date(2023, 11, 20),
    )
    for offset in range(6)
] + [date(2024, 2, 29)]
TIMES = "00:00 01:30 02:30 04:00 08:59 09:00 09:00 09:00:30 09:01 09:07 09:14 15:59 16:00".split()

# Deliberately corrupted or unusual CSV lines.
EDGE_CASE_LINES = [
    "",
    " ",
    ",,,,,,",
    "date,hour,open,high,low,close,flag",
    "2023.01.03,09:00,1,2,3,4",
    "2023.01.03,09:00,1,2,3,4,0,",
    '2023.01.03,09:00,"",2,3,4,0',
    '2023.01.03,09:00,"1,5",2,3,4,0',
    '2023.01.03,09:00, "1",2,3,4,0',
    '",",1,2,3,4,0',
    '"2023.01.03","9:0"," 1. ",+.5,-0.005,0009999.994," Yes "',
    "2023.01.03,09:00,9999.995,2,3,4,0",
    "2023.01.03,09:00,9999,-9999.99,9998.999,4,OFF",
    "2023.01.03,09:00,1e2,2,3,4,0",
    "2023.01.03,09:00,.,2,3,4,0",
    "2023.01.03,09:00, ,2,3,4,0",
    "2023.01.03,09:00,١٢,2,3,4,0",
    "2023.01.03,09:00,\t1,2,3,4,0",
    f"2023.01.03,09:00,{'9' * 50},2,3,4,maybe",
    f"2023.01.03,09:00,1.{'4' * 50},2,3,4,t",
    "2023.01.03,09:00,1,2,3,4,7",
    "2023.01.03,09:00,1,2,3,4,0\r",
    "2023.01.03  ,09:00,x,2,3,4,0",
    "2023.01.03,09:00:00,1,2,3,4,0",
    "🕘🕘🕘🕘🕘🕘🕘🕘🕘🕘🕘,🕘,1,2,3,4,0",
    "2023.02.29,09:00,1,2,3,4,0",
    "2023.01.03,24:00,1,2,3,4,0",
    "2023.01.03, 9:00,1,2,3,4,0",
]
INVALID_TIMESTAMPS = [
    ("2023.02.29", "09:00"),
    ("23.01.03", "09:00"),
    ("0000.01.03", "09:00"),
    ("2023-01-03", "09:00"),
    ("2023.01.03", "24:00"),
    ("2023.01.03", "9:60"),
    ("2023.01.03", "09:00\n"),
    ("", ""),
]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> None:
    generator = _TestDataGenerator(seed)
    tables = {
        "candles": generator.candles(),
        "candle_lines": generator.candle_lines(),
        "staged_candles": generator.staged_candles(),
        "ticks": generator.ticks(),
        "trade_entries": generator.trade_entries(),
        "trade_levels": generator.trade_levels(),
        "trade_closings": generator.trade_closings(),
        "past_journals": generator.past_journals(),
        "run_requests": generator.run_requests(),
        "strategies": [(i - 3, *generator.parameters(), 0.2) for i in range(24)],
        "instruments": [
            (HOT, "hot", "metal", "Europe/London", 0.13, 50),
            (REVERSED, None, None, "UTC+1", None, None),
            (SHUFFLED, "shuffled", "metal", "europe/london", -0.5, 2_000_000_000),
            (TWIN, "twin", "unknown", "EST", 1, 0),
            ("UNPRICED", "unpriced", "bond", None, 0, 1),
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)


class _TestDataGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.04 else value

    def moment(self) -> datetime:
        return datetime.combine(
            self.choice(DAYS), time.fromisoformat(self.choice(TIMES))
        )

    def price(self) -> Decimal:
        return Decimal(self.randint(3940, 4040)) / 2

    def prices(
        self, open_: Decimal, tick_size: Decimal = Decimal("0.5")
    ) -> list[Decimal]:
        close = open_ + self.randint(-3, 3) * tick_size
        high = max(open_, close) + self.randint(0, 2) * tick_size
        low = min(open_, close) - tick_size
        wide_candle = [open_, high + 30 * tick_size, low - 30 * tick_size, close]
        anomalies = [[open_, low, high, close], wide_candle, [0] * 4]
        return self.choices(
            [[open_, high, low, close], *anomalies], [200, 4, 2, float(tick_size)]
        )[0]

    def side(self) -> str | None:
        return self.choices(["buy", "sell", "BUY", "sell ", None], [12, 12, 1, 1, 1])[0]

    def parameters(self) -> list:
        hour, minute = self.choice(
            [(9, 0), (9, 0), (9, 1), (1, 30), (2, 30), (8, 60), (25, 0)]
        )
        distances = self.choices(
            [10, 5, 3, 0, -4, 2_000_000_000], [4, 4, 4, 1, 1, 1], k=2
        )
        return [
            self.maybe(hour),
            self.maybe(minute),
            self.side(),
            *map(self.maybe, distances),
        ]

    def series(self, scale_factor: int, tick_size: str) -> list[tuple]:
        open_, rows = Decimal(1990), []
        for ts in sorted(self.moment() for _ in range(scale_factor * 220)):
            ohlc = self.prices(open_, Decimal(tick_size))
            rows.append((ts, *ohlc))
            open_ = ohlc[3] or open_
        return rows

    def candles(self) -> list[tuple]:
        hot_rows = self.series(4, "0.5")
        shuffled_rows = self.series(1, "1")
        self.shuffle(shuffled_rows)
        for _ in range(30):
            hot_rows.insert(
                self.randrange(len(hot_rows)),
                hot_rows.pop(self.randrange(len(hot_rows))),
            )
        rows_by_symbol = {
            HOT: hot_rows,
            TWIN: hot_rows[200:330],
            REVERSED: self.series(1, "1")[::-1],
            SHUFFLED: shuffled_rows,
            QUIET: self.series(1, "0.01"),
        }
        ids = count(-(2**40) * 500, 2**40)
        return [
            (next(ids), symbol, *row)
            for symbol, rows in rows_by_symbol.items()
            for row in rows
        ]

    def candle_lines(self) -> list[tuple]:
        def make_valid_lines(scale_factor: int) -> list[str]:
            rows = self.series(scale_factor, "1")
            return [
                f"{ts:%Y.%m.%d,%H:%M},{','.join(map(str, ohlc))},0"
                for ts, *ohlc in rows
            ]

        files = [
            (HOT, make_valid_lines(3)),
            (REVERSED, make_valid_lines(1)),
            (QUIET, make_valid_lines(1)[:9]),
            ("NEVER", ["bad"]),
        ]
        files += [
            (SHUFFLED, [*make_valid_lines(1)[: self.randint(0, 2)], line])
            for line in EDGE_CASE_LINES
        ]
        return [
            (file_index - 1, symbol, 3 * line_index - 5, line)
            for file_index, (symbol, lines) in enumerate(files)
            for line_index, line in enumerate(lines)
        ]

    def staged_candles(self) -> list[tuple]:
        timestamps = [
            self.moment() - timedelta(hours=self.randint(0, 1)) for _ in range(700)
        ]
        records = [
            (0, f"{ts.year}.{ts.month}.{ts.day:02}", f"{ts.hour}:{ts.minute}")
            for ts in timestamps
        ]
        for load_id, invalid_ts in enumerate(INVALID_TIMESTAMPS, start=1):
            records += [(load_id, *invalid_ts), (load_id, "2023.11.21", "09:00")]
        self.shuffle(records)
        return [
            (
                7 * i,
                load_id,
                self.choice(SYMBOLS),
                *raw_ts,
                *self.prices(self.price()),
                i % 2 == 0,
            )
            for i, (load_id, *raw_ts) in enumerate(records)
        ]

    def ticks(self) -> list[tuple]:
        rows = []
        for tick_id in self.sample(range(10_000), 1200):
            offset = timedelta(
                seconds=self.choice([0, 0, 0.000001, 59.999999, 300, 600])
            )
            event_time = self.moment() + offset
            delay = timedelta(seconds=self.choice([0, 1, 600, 600.000001, -1e5, 3e7]))
            values = map(
                self.maybe, (event_time, self.price(), self.randint(1, 2_000_000_000))
            )
            tick = (tick_id, self.choice(SYMBOLS), *values, event_time + delay)
            rows += [tick] * self.choice([1, 1, 3])
        return rows + rows[:1] * 600

    def trade_ids(self) -> list[int]:
        return self.sample(range(-20, 500), 480)

    def trade_entries(self) -> list[tuple]:
        return [
            (
                trade_id,
                self.choice(SYMBOLS),
                self.maybe(self.odd_moment()),
                self.maybe(self.price()),
            )
            for trade_id in self.trade_ids()
        ]

    def odd_moment(self) -> datetime:
        return self.moment() + timedelta(
            seconds=self.choice([0, 0, 0.5, 59.9, 60, -86400])
        )

    def trade_levels(self) -> list[tuple]:
        return [
            (
                trade_id,
                *map(self.maybe, (self.price(), self.price() - 15, self.side(), 1)),
            )
            for trade_id in self.trade_ids()
        ]

    def noted_trade(self) -> list:
        lot_size = self.choice([0.2, 1, -0.5])
        prices = [self.price() for _ in range(4)]
        return list(
            map(
                self.maybe,
                [self.moment(), self.side(), lot_size, *prices, self.odd_moment()],
            )
        )

    def trade_closings(self) -> list[tuple]:
        return [(trade_id, *self.noted_trade()) for trade_id in self.trade_ids()]

    def past_journals(self) -> list[tuple]:
        profits_by_run = [
            self.choices([10, -5, -5, 0, None, 0.5, -2.49], k=500),
            [None] * 90 + [300] * 60 + [-1] * 90,
            [10] * 5 + [-2000] + [10] * 5,
            [None, None],
            [0.1] * 7,
            [-0.4, 0.5],
            [0],
        ]
        return [
            (
                run_id,
                2**33 * trade_index - 9,
                self.choice(SYMBOLS),
                *self.noted_trade(),
                pips,
            )
            for run_id, profits in enumerate(profits_by_run)
            for trade_index, pips in enumerate(profits)
        ]

    def run_requests(self) -> list[tuple]:
        def make_request() -> tuple:
            date_range = self.choices(
                [None, None, date(1900, 1, 1), date.max, *DAYS[::3]], k=2
            )
            lot_size = self.maybe(self.choice([0.2, 0.2, 0.2, 9.99, -10]))
            return (
                self.maybe(self.choice(SYMBOLS)),
                *self.parameters(),
                lot_size,
                *date_range,
            )

        requests = self.choices([make_request() for _ in range(200)], k=300)
        rows = [
            (i, *request, self.moment(), None) for i, request in enumerate(requests)
        ]
        return rows + rows[:20]
