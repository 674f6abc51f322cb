"""Tests for reading, parsing and loading candle files. All file contents are synthetic."""

from datetime import datetime, time
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.awkward_tables import EDGE_CASE_LINES
from tests.building import parse_timestamp, make_df, collect_sorted_rows, settings
from tests.comparing import get_physical_plan
from wickwork import (
    LoadError,
    candle_table,
    prepare_files,
    read_candle_file,
    store_history,
)
from wickwork.functions.clock import parse_market_time
from wickwork.operators.lines import validate_lines, parse_lines
from wickwork.plans import history, loading, staging
from wickwork.sources.candle_files import add_line_numbers, read_deliveries

VALID_LINE = "2023.01.03,09:00,1,2,3,4,0"


def make_lines_df(spark, lines):
    return make_df(spark, "line_no int, line_text string", enumerate(lines))


def test_invalid_lines_get_the_expected_fault_code(spark):
    faults = {
        VALID_LINE: None,
        "2023.13.01,09:00,1,2,3,4,off": None,
        "2023.01.03,09:00,1,2,3,4": "field_count",
        f"{VALID_LINE},0": "field_count",
        "2023.01.03,09:00,,2,3,4,0": "empty_field",
        "2023.01.03 Tuesday,09:00,1,2,3,4,0": "too_long",
        "date,hour,open,high,low,close,flag": "bad_number",
        "2023.01.03,09:00,10000.00,2,3,4,0": "out_of_range",
        "2023.01.03,09:00,1,2,3,4,7": "bad_flag",
    }
    assert (
        dict(
            collect_sorted_rows(
                parse_lines(make_lines_df(spark, faults)), "line_text", "fault"
            )
        )
        == faults
    )


def test_fast_validation_matches_full_parsing(spark):
    lines = make_lines_df(spark, EDGE_CASE_LINES)
    assert collect_sorted_rows(validate_lines(lines)) == collect_sorted_rows(
        parse_lines(lines), *lines.columns, "fault"
    )


def test_prices_round_half_away_from_zero(spark):
    parsed = parse_lines(
        make_lines_df(spark, ['2023.1.3,9:00,"100.005", -100.005,1.004,7, YES'])
    )
    prices = [Decimal(text) for text in ("100.01", "-100.01", "1.00")]
    assert collect_sorted_rows(
        parsed, "bar_open", "bar_high", "bar_low", "delete_flag"
    ) == [(*prices, True)]


@pytest.mark.parametrize(
    "session_zone", ["UTC", "America/New_York", "Australia/Lord_Howe"]
)
def test_file_timestamps_are_converted_to_new_york_time(spark, session_zone):
    cases = [
        ("2023.01.03", "09:00", parse_timestamp("2023-01-03 09:00")),
        ("2023.03.12", "01:59", parse_timestamp("2023-03-12 01:59")),
        ("2023.03.12", "02:00", parse_timestamp("2023-03-12 03:00")),
        ("2023.07.03", "08:00", parse_timestamp("2023-07-03 09:00")),
        ("2023.07.03", "23:30", parse_timestamp("2023-07-04 00:30")),
        ("2023.11.05", "00:30", parse_timestamp("2023-11-05 01:30")),
        ("2023.11.05", "01:30", parse_timestamp("2023-11-05 01:30")),
        ("2023.13.01", "09:00", None),
        ("2023.2.3", "4:5", parse_timestamp("2023-02-03 04:05")),
    ]
    raw_df = make_df(spark, "day string, hour string", [case[:2] for case in cases])
    with settings(spark, {"spark.sql.session.timeZone": session_zone}):
        assert (
            collect_sorted_rows(
                raw_df.withColumn("time", parse_market_time("day", "hour"))
            )
            == cases
        )


def test_line_order_is_preserved_across_part_files_and_splits(spark, tmp_path):
    for part in range(12):
        numbers = range(1000 * part + 1, 1000 * part + 1001)
        (tmp_path / f"part{part}.csv").write_text(
            "".join(f"{number}\r\n" for number in numbers)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines, _ = add_line_numbers(read_candle_file(spark, str(tmp_path), "A"))
    assert (
        lines.filter(col("line_no").cast("string") == col("line_text")).count()
        == 12_000
    )


def test_empty_inbox_loads_no_rows_and_unpartitioned_files_raise(
    spark, store, tmp_path
):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    assert loading.load_files(read_deliveries(spark, str(inbox)), store).rows.isEmpty()
    (inbox / "gold.csv").write_text(VALID_LINE)
    with pytest.raises(ValueError, match="delivery_id"):
        read_deliveries(spark, str(inbox))


def test_invalid_file_leaves_stored_history_unchanged(spark, store, tmp_path):
    def load(symbol, *lines):
        path = tmp_path / f"{symbol}{len(lines)}.csv"
        path.write_text("\n".join(lines))
        return store_history(
            prepare_files(read_candle_file(spark, str(path), symbol)), store
        )

    assert [
        load("A", VALID_LINE, VALID_LINE),
        load("B", VALID_LINE),
        load("A", VALID_LINE),
    ] == [2, 1, 1]
    with pytest.raises(LoadError, match="1 of 3 lines are bad, the first being line 2"):
        load("A", VALID_LINE, "2023.13.01,09:00,1,2,3,4,0", VALID_LINE)
    assert collect_sorted_rows(candle_table(store).read(), "symbol", "bar_id") == [
        ("A", 1),
        ("B", 1),
    ]


def test_reloads_in_separate_runs_keep_the_latest_valid_file(spark, store):
    def reload(*lines):
        return collect_sorted_rows(
            loading.reload_symbols(make_df(spark, "candle_lines", lines), store)
        )

    first_batch = [
        (2, "A", 1, VALID_LINE),
        (2, "A", 2, VALID_LINE),
        (2, "B", 1, VALID_LINE),
    ]
    assert (
        reload(*first_batch)
        == reload(*first_batch)
        == [("A", 2, 2, 8, 0), ("B", 2, 1, 4, 0)]
    )
    second_batch = [
        (1, "A", 1, VALID_LINE),
        (3, "A", 1, "cut off"),
        (3, "B", 1, VALID_LINE),
    ]
    assert reload(*second_batch) == [("A", 2, 2, 8, 1), ("B", 3, 1, 4, 0)]


def test_merge_is_idempotent_and_reports_rejected_loads(spark, store):
    candles = [
        (5, "A", "2023-01-03 09:00", 1, 1, 1, 1),
        (9, "A", "2023-01-03 09:01", 2, 2, 2, 2),
    ]
    staged = [
        (1, 1, "A", "2023.01.03", "09:01", 3, 3, 3, 3, False),
        (2, 1, "A", "2023.01.03", "09:02", 4, 4, 4, 4, True),
        (3, 2, "A", "2023.01.03", "09:00", 5, 5, 5, 5, False),
        (4, 2, "A", "2023.01.03", "25:00", 6, 6, 6, 6, False),
    ]
    staging.initialize_history(make_df(spark, "candles", candles), store)
    for _ in range(2):
        merged = staging.merge_into_history(
            make_df(spark, "staged_candles", staged), store
        )
        assert collect_sorted_rows(merged, "bar_id", "bar_close") == [
            (5, 1),
            (9, 3),
            (10, 4),
        ]
    assert collect_sorted_rows(store.table("refused_loads").read()) == [(2, 1, 4)]


def test_clustered_write_is_idempotent_and_reads_push_down_time_filters(spark, store):
    times = [
        "2022-12-31 23:59",
        "2023-01-01 00:00",
        "2023-12-31 23:59",
        "2024-01-01 00:00",
    ]
    candles = make_df(
        spark, "candles", [(n, "A", text, 1, 1, 1, 1) for n, text in enumerate(times)]
    )
    for _ in range(2):
        history.write_clustered(candles, store)
    year_df = history.read_clustered(store, datetime(2023, 1, 1), datetime(2024, 1, 1))
    assert collect_sorted_rows(year_df, "bar_id", "minute_of_day") == [
        (1, 0),
        (2, 1439),
    ]

    plan = get_physical_plan(year_df).splitlines()
    scan_filters = dict(line.split(": ", 1) for line in plan if "Filters: " in line)
    assert "2023" in scan_filters["PartitionFilters"]
    assert "GreaterThanOrEqual(bar_time" in scan_filters["PushedFilters"]

    midnight_df = history.read_time_of_day(store, time(0, 0))
    assert collect_sorted_rows(midnight_df, "bar_id") == [(1,), (3,)]
    assert "EqualTo(minute_of_day,0)" in get_physical_plan(midnight_df)
