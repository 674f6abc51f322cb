"""Tests that exported files round-trip through the loader."""

from pathlib import Path

import pytest

import wickwork as ww
from tests.building import (
    parse_timestamp,
    make_df,
    collect_sorted_rows,
    stop_before_write,
)
from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.plans.export import read_exported_lines, list_superseded_exports

CANDLES = [
    (9, "A/B", "2023-07-03 00:04:59", 1660.21, 1660.65, 1659.5, 1659.58),
    (2, "A/B", "2023-11-05 01:30", 0, -0.5, 9999.99, 1),
    (5, "A/B", "2023-03-12 02:30", 1, 1, 1, 1),
    (7, "A/B", "2023-11-05 01:30", 2, 2, 2, 2),
    (1, "A/B", "2024-01-01 00:00", 3, 3, 3, 3),
    (3, "", "2023-01-03 09:00", 4, 4, 4, 4),
]


def read_exported_files(export_dir):
    files = sorted(Path(export_dir).glob("*/*/*.csv"))
    return [
        (str(file.parent.relative_to(export_dir)), file.read_text().splitlines())
        for file in files
    ]


def test_writes_one_file_per_symbol_and_year_in_load_order(spark, tmp_path):
    export_dir = ww.export_history(
        make_df(spark, "candles", CANDLES[:5]).repartition(4), str(tmp_path)
    )
    assert read_exported_files(export_dir) == [
        (
            "delivery_id=2023/symbol=A%252FB",
            [
                "2023.11.05,00:30,0.00,-0.50,9999.99,1.00,0",
                "2023.03.12,02:30,1.00,1.00,1.00,1.00,0",
                "2023.11.05,00:30,2.00,2.00,2.00,2.00,0",
                "2023.07.02,23:04,1660.21,1660.65,1659.50,1659.58,0",
            ],
        ),
        ("delivery_id=2024/symbol=A%252FB", ["2024.01.01,00:00,3.00,3.00,3.00,3.00,0"]),
    ]


def test_export_round_trips_through_loader(spark, tmp_path):
    candles = make_df(spark, "candles", CANDLES)
    export_dir = ww.export_history(candles, str(tmp_path))
    loaded = ww.prepare_files(ww.read_deliveries(spark, export_dir))
    assert loaded.refused.isEmpty()
    assert collect_sorted_rows(
        loaded.rows, "symbol", *PRICE_COLUMNS
    ) == collect_sorted_rows(candles, "symbol", *PRICE_COLUMNS)
    expected_times = [
        "2023-11-05 01:30",
        "2023-03-12 03:30",
        "2023-11-05 01:30",
        "2023-07-03 00:04",
    ]
    single_file_df = loaded.rows.filter("symbol = 'A/B' AND delivery_id = 2023")
    assert collect_sorted_rows(single_file_df, "id", "bar_time") == list(
        enumerate(map(parse_timestamp, expected_times), start=1)
    )


def test_only_complete_export_supersedes_previous_export(spark, tmp_path):
    candles = make_df(spark, "candles", CANDLES)
    target = str(tmp_path / "shared")
    with pytest.raises(FileNotFoundError):
        ww.current_export(spark, target)
    first_export = ww.export_history(candles, target)
    with stop_before_write("shared"):
        ww.export_history(candles.limit(0), target)
    assert (
        ww.current_export(spark, target) == first_export
        and list_superseded_exports(spark, target) == []
    )

    ww.export_history(candles.filter("bar_id = 3"), target)
    expected_line = "2023.01.03,09:00,4.00,4.00,4.00,4.00,0"
    assert collect_sorted_rows(read_exported_lines(spark, target)) == [
        ("", 2023, 1, expected_line)
    ]
    assert list_superseded_exports(spark, target) == [
        first_export,
        f"{target}/export-000002",
    ]
