"""CLI tests using a synthetic CSV file."""

from wickwork.cli import main

CSV = """\
2023.01.03,09:00,1800.00,1801.00,1799.00,1800.50,0
2023.01.03,09:01,1800.50,1810.25,1800.25,1809.00,0
"""


def test_commands_run_end_to_end(store, tmp_path, capsys):
    path = tmp_path / "inbox" / "delivery_id=1" / "symbol=GOLD" / "gold.csv"
    path.parent.mkdir(parents=True)
    path.write_text(CSV)
    for command, expected_output in [
        (["rebuild", store.path, str(tmp_path / "inbox")], "stored 2 candles"),
        (["load", store.path, str(path), "GOLD"], "loaded 2 candles of GOLD"),
        (["backtest", store.path, "9", "0", "buy", "10", "5", "0.2"], "100.00%"),
        (["show", store.path, "journal"], "1810.25"),
        (["show", store.path, "statistics"], "100.00%"),
        (["exit", store.path, "2023-01-03T09:00", "1795", "1810"], "1810.25"),
        (["indicators", store.path, "--ema-span", "3"], "1804.75"),
        (["crossover", store.path, "1", "2"], "GOLD"),
        (["export", store.path, str(tmp_path / "out")], "export-000001"),
        (
            ["rebuild", store.path, str(tmp_path / "out" / "export-000001")],
            "stored 2 candles",
        ),
    ]:
        assert main(command) == 0
        assert expected_output in capsys.readouterr().out


def test_errors_print_message_and_return_nonzero_exit_code(store, tmp_path, capsys):
    path = tmp_path / "gold.csv"
    path.write_text("date,hour,open,high,low,close,flag\n" + CSV)
    for command, expected_error in [
        (["load", store.path, str(path), "GOLD"], "the first being line 1"),
        (["backtest", store.path, "9", "0", "buy", "10", "5", "0.2"], "no table"),
        (["show", store.path, "journal"], "no table"),
        (["backtest", store.path, "9", "0", "buy", "10", "5", "10"], "lot_size"),
    ]:
        assert main(command) == 1
        assert expected_error in capsys.readouterr().err


def test_lists_and_runs_queries(spark, small_data, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "load_report" in capsys.readouterr().out
    assert (
        main(["query", "load_report", small_data, "--output", str(tmp_path / "report")])
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "report")).isEmpty()
