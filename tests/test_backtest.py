"""Trading strategy tests using short synthetic price histories and hand-calculated results."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql.functions import raise_error

from tests.building import parse_timestamp, make_df, collect_sorted_rows
from wickwork import (
    Bracket,
    Strategy,
    prepare_files,
    read_candle_file,
    register_trade_exit,
    run_backtest,
    trade_exit,
)
from wickwork.plans import backtest
from wickwork.sources.scratch import materialize
from wickwork.strategy import MORNING_BUY

PRICE_HISTORIES = {
    # A breach before entry, an exact touch, an exit on the entry candle, both levels in one candle,
    # a weekend gap, a DST entry at 08:00 file time, and a final trade that never exits.
    "varied": """\
2023.01.03,08:59,1799.00,1830.00,1770.00,1800.00,0
2023.01.03,09:00,1800.00,1801.00,1799.00,1800.50,0
2023.01.03,09:01,1800.50,1810.00,1800.25,1809.00,1
2023.01.04,09:00,1820.00,1821.00,1813.40,1814.00,0
2023.01.05,09:00,1830.00,1831.00,1829.00,1830.00,0
2023.01.05,09:01,1830.00,1842.00,1818.00,1825.00,0
2023.01.06,09:00,1850.00,1851.00,1849.00,1850.00,0
2023.01.08,18:00,1835.00,1836.00,1833.00,1834.00,0
2023.07.03,08:00,1900.00,1901.00,1899.00,1900.50,0
2023.07.03,09:00,1900.50,1902.00,1894.75,1896.00,0
2023.07.05,08:00,1897.00,1898.00,1896.00,1897.50,0
""",
    "open_before_closed": """\
2023.01.03,09:00,100.00,101.00,99.00,100.00,0
2023.01.04,09:00,107.00,108.00,106.00,107.00,0
2023.01.04,09:01,107.00,107.00,101.00,102.00,0
""",
    "repeated_autumn_hour": """\
2023.11.05,00:30,100.00,101.00,99.00,100.00,0
2023.11.05,00:45,100.00,111.00,100.00,110.00,0
2023.11.05,01:00,110.00,120.00,110.00,120.00,0
2023.11.05,01:30,120.00,121.00,119.00,120.00,0
""",
}


@pytest.fixture(scope="module")
def candles(spark, tmp_path_factory):
    def load_history(name):
        path = tmp_path_factory.mktemp("history") / "gold.csv"
        path.write_text(PRICE_HISTORIES[name])
        files = prepare_files(read_candle_file(spark, str(path), "GOLD"))
        return materialize(files.rows.withColumnRenamed("id", "bar_id"))

    return {name: load_history(name) for name in PRICE_HISTORIES}


def format_rows(df):
    projected_df = df.drop("symbol", "type", "lot_size", "entry_id")
    return [" ".join(map(str, row)) for row in collect_sorted_rows(projected_df)]


# id, entry time, open, take profit, stop loss, close, exit time, seconds, pips
VARIED_BUYS = """\
1 2023-01-03 09:00:00 1800.00 1810.00 1795.00 1810.00 2023-01-03 09:01:00 60 10.00
2 2023-01-04 09:00:00 1820.00 1830.00 1815.00 1813.40 2023-01-04 09:00:00 0 -5.00
3 2023-01-05 09:00:00 1830.00 1840.00 1825.00 1842.00 2023-01-05 09:01:00 60 10.00
4 2023-01-06 09:00:00 1850.00 1860.00 1845.00 1833.00 2023-01-08 18:00:00 205200 -5.00
5 2023-07-03 09:00:00 1900.00 1910.00 1895.00 1894.75 2023-07-03 10:00:00 3600 -5.00
"""
VARIED_SELLS = """\
1 2023-01-03 09:00:00 1800.00 1790.00 1805.00 1810.00 2023-01-03 09:01:00 60 -5.00
2 2023-01-04 09:00:00 1820.00 1810.00 1825.00 1831.00 2023-01-05 09:00:00 86400 -5.00
3 2023-01-05 09:00:00 1830.00 1820.00 1835.00 1842.00 2023-01-05 09:01:00 60 -5.00
4 2023-01-06 09:00:00 1850.00 1840.00 1855.00 1833.00 2023-01-08 18:00:00 205200 10.00
"""
SECOND_TRADE_ONLY = """\
1 2023-01-04 09:00:00 107.00 117.00 102.00 101.00 2023-01-04 09:01:00 60 -5.00
"""
TWO_ENTRIES_IN_A_DAY = """\
1 2023-11-05 01:30:00 100.00 110.00 95.00 111.00 2023-11-05 01:45:00 900 10.00
2 2023-11-05 01:30:00 120.00 130.00 115.00 99.00 2023-11-05 01:30:00 0 -5.00
"""

CASES = {
    "buys": ("varied", (9, 0, "buy"), VARIED_BUYS, "5 2 3 20 15 5 40.00% 1.33 15 5"),
    "sells": (
        "varied",
        (9, 0, "sell"),
        VARIED_SELLS,
        "4 1 3 10 15 -5 25.00% 0.67 -5 -15",
    ),
    "impossible_hour": (
        "varied",
        (25, 0, "buy"),
        "",
        "None 0 0 None None None % None None None",
    ),
    "an_open_trade_does_not_shift_later_ones": (
        "open_before_closed",
        (9, 0, "buy"),
        SECOND_TRADE_ONLY,
        "1 0 1 None 5 -5 0.00% None -5 -5",
    ),
    "first_means_lowest_id_not_earliest_time": (
        "repeated_autumn_hour",
        (1, 30, "buy"),
        TWO_ENTRIES_IN_A_DAY,
        "2 1 1 10 5 5 50.00% 2.00 10 5",
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_journal_and_statistics(candles, store, case):
    history, time_and_side, expected_journal, expected_statistics = CASES[case]
    result = run_backtest(candles[history], Strategy(*time_and_side, 10, 5, 0.2), store)
    assert format_rows(result.journal) == expected_journal.splitlines()
    assert format_rows(result.statistics) == [expected_statistics]


@pytest.mark.parametrize(
    "parameters, statistics",
    [
        ((8, 59, "buy", 10, 5), "1 1 0 10 None 10 100.00% None 10 10"),
        ((8, 59, "sell", 10, 5), "1 0 1 None 5 -5 0.00% None -5 -5"),
        ((9, 0, "buy", 0, 5), "6 0 0 None None 0 0.00% None 0 0"),
    ],
)
def test_statistics_without_wins_or_without_losses(
    candles, store, parameters, statistics
):
    result = run_backtest(candles["varied"], Strategy(*parameters, 0.2), store)
    assert format_rows(result.statistics) == [statistics]


def test_run_overwrites_tables_only_on_success(spark, candles, store, monkeypatch):
    run_backtest(candles["varied"], MORNING_BUY, store)
    run_backtest(candles["varied"], replace(MORNING_BUY, type_order="sell"), store)

    def failing_summary(journal, *_, **__):
        return journal.select(raise_error("no statistics").cast("int"))

    monkeypatch.setattr(backtest, "summarize", failing_summary)
    with pytest.raises(Exception, match="no statistics"):
        run_backtest(candles["open_before_closed"], MORNING_BUY, store)

    expected_counts = {"entries": 6, "levels": 6, "journal": 4, "statistics": 1}
    assert {
        name: store.table(name).read().count() for name in expected_counts
    } == expected_counts
    assert collect_sorted_rows(spark.sql("SELECT type, win_rate FROM statistics")) == [
        ("sell", "25.00%")
    ]
    assert spark.sql("SELECT * FROM journal").count() == 4


def test_prices_preserve_candle_precision(spark, store):
    price_fields = ", ".join(
        f"bar_{name} decimal(10,5)" for name in ("open", "high", "low", "close")
    )
    high_precision_df = make_df(
        spark,
        f"bar_id long, symbol string, bar_time timestamp_ntz, {price_fields}",
        [
            (
                1,
                "A",
                "2023-01-03 09:00",
                "60000.00001",
                "60010.00000",
                "60000",
                "60000",
            ),
            (2, "A", "2023-01-03 09:01", "60000", "60010.00001", "60000", "60000"),
        ],
    )
    journal = run_backtest(high_precision_df, MORNING_BUY, store).journal
    assert collect_sorted_rows(journal, "close_price", "duration_seconds") == [
        (Decimal("60010.00001"), 60)
    ]


def test_trade_exit_returns_same_row_from_python_and_sql(spark, candles):
    expected = [("GOLD", parse_timestamp("2023-01-03 09:01"), Decimal("1810.00"), 60)]
    for levels in ((1810, 1795), (1795, 1810)):
        assert (
            collect_sorted_rows(
                trade_exit(
                    candles["varied"], parse_timestamp("2023-01-03 09:00"), *levels
                )
            )
            == expected
        )
    assert trade_exit(
        candles["varied"], parse_timestamp("2023-01-03 09:00"), 0, 5000
    ).isEmpty()

    register_trade_exit(candles["varied"])
    query = "SELECT * FROM trade_exit(TIMESTAMP_NTZ '2023-01-03 09:00:00', 1795, 1810)"
    assert collect_sorted_rows(spark.sql(query)) == expected


@pytest.mark.parametrize(
    "change",
    [
        {"type_order": "BUY"},
        {"type_order": "hold"},
        {"type_order": None},
        {"start_hour": None},
        {"stop_loss": None},
        {"lot_size": 10},
        {"lot_size": Decimal("-9.995")},
    ],
)
def test_invalid_parameters_are_rejected(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(MORNING_BUY, **change)


def test_lot_size_is_rounded_to_two_decimals():
    assert Bracket("sell", 0, -3, 0.205).lot_size == Decimal("0.21")


def test_fractional_distance_is_rejected():
    with pytest.raises(ValueError, match="whole number"):
        Bracket("buy", 0.5, 5, 1)


def test_python_lookup_does_not_affect_registered_sql_function(spark, candles):
    register_trade_exit(candles["open_before_closed"])
    trade_exit(
        candles["varied"],
        parse_timestamp("2023-01-03 09:00"),
        Decimal(1810),
        Decimal(1795),
    )
    result = spark.sql(
        "SELECT * FROM trade_exit(TIMESTAMP_NTZ '2023-01-03 09:00:00', 108, 0)"
    )
    assert collect_sorted_rows(result, "close_price") == [(108,)]
