"""The command line: load or export CSV files, backtest, show results, or run a query."""

import argparse
import sys
from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from wickwork.functions.clock import FILE_ZONE, MARKET_ZONE
from wickwork.functions.trading import CANDLE_PRICE_TYPE
from wickwork.plans.backtest import Backtest, open_backtest, run_backtest
from wickwork.plans.crossovers import run_crossover
from wickwork.plans.export import export_history
from wickwork.plans.indicators import store_indicators
from wickwork.plans.loading import (
    candle_table,
    prepare_files,
    rebuild_history,
    store_history,
)
from wickwork.plans.lookup import trade_exit
from wickwork.queries.catalog import all_queries
from wickwork.session import build_session
from wickwork.sources.candle_files import read_candle_file, read_deliveries
from wickwork.sources.store import Store
from wickwork.strategy import PARAMETER_NAMES, SIDES, Strategy


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(arguments)
    try:
        options.run(options)
    except (ValueError, FileNotFoundError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _load(options: argparse.Namespace) -> None:
    """Replace a symbol's stored candles with those of a CSV file."""
    store = _open_store(options)
    lines = read_candle_file(store.spark, options.csv, options.symbol)
    files = prepare_files(lines, **_get_format_options(options))
    print(f"loaded {store_history(files, store)} candles of {options.symbol}")


def _rebuild(options: argparse.Namespace) -> None:
    """Replace all stored candles with the joined files of a folder of deliveries."""
    store = _open_store(options)
    lines = read_deliveries(store.spark, options.deliveries)
    files = rebuild_history(lines, store, **_get_format_options(options))
    print(f"stored {files.rows.count()} candles; refused files:")
    files.refused.show(options.rows)


def _export(options: argparse.Namespace) -> None:
    """Write the stored candles as yearly CSV files, in place of the target's last export."""
    candles = candle_table(_open_store(options)).read()
    zones = {"file_zone": options.file_zone, "market_zone": options.market_zone}
    print(export_history(candles, options.target, **zones))


def _indicators(options: argparse.Namespace) -> None:
    """Store trend, volatility and momentum for every minute of the stored candles."""
    store = _open_store(options)
    lengths = {
        name: getattr(options, name)
        for name in ("ema_span", "atr_period", "rsi_period")
    }
    stored = store_indicators(candle_table(store).read(), store, **lengths)
    stored.orderBy("bar_time", "symbol", ascending=[False, True]).show(options.rows)


def _backtest(options: argparse.Namespace) -> None:
    """Test a strategy on the stored candles, and show its statistics and journal."""
    strategy = Strategy(*(getattr(options, name) for name in PARAMETER_NAMES))
    store = _open_store(options)
    result = run_backtest(candle_table(store).read(), strategy, store)
    result.statistics.orderBy("symbol").show(options.rows)
    result.journal.orderBy("symbol", "id").show(options.rows)


def _crossover(options: argparse.Namespace) -> None:
    """Test reversing where two moving averages cross, and show the statistics and journal."""
    store = _open_store(options)
    result = run_crossover(
        candle_table(store).read(), options.fast, options.slow, store
    )
    result.statistics.orderBy("symbol").show(options.rows)
    result.journal.orderBy("symbol", "id").show(options.rows)


def _show(options: argparse.Namespace) -> None:
    """Show a table of the stored run, without running anything."""
    table = getattr(
        open_backtest(build_session(options.master), options.store), options.table
    )
    order = [
        name
        for name in ("symbol", "delivery_id", "type", "id")
        if name in table.columns
    ]
    table.orderBy(order or table.columns).show(options.rows)


def _exit(options: argparse.Namespace) -> None:
    """Show where one trade would have exited on the stored candles."""
    candles = candle_table(_open_store(options)).read()
    trade_exit(candles, options.entry_time, *options.level).orderBy("symbol").show(
        options.rows
    )


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = all_queries()[options.name].run(
        build_session(options.master), options.data_dir
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows)


def _list(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:27}{query.summary}")


def _open_store(options: argparse.Namespace) -> Store:
    return Store(build_session(options.master), options.store)


def _get_format_options(options: argparse.Namespace) -> dict[str, str]:
    return {
        name: getattr(options, name)
        for name in ("price_type", "file_zone", "market_zone")
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickwork", description=__doc__)
    parser.add_argument(
        "--master", help="where Spark runs; by default as spark-submit decides"
    )
    parser.add_argument("--rows", type=int, default=20, help="how many rows to show")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *positionals: str) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        for name in positionals:
            subparser.add_argument(name)
        return subparser

    loaders = command(_load, "store", "csv", "symbol"), command(
        _rebuild, "store", "deliveries"
    )
    for loader in loaders:
        loader.add_argument("--price-type", default=CANDLE_PRICE_TYPE)
    for with_files in (*loaders, command(_export, "store", "target")):
        with_files.add_argument("--file-zone", default=FILE_ZONE)
        with_files.add_argument("--market-zone", default=MARKET_ZONE)

    indicators = command(_indicators, "store")
    indicators.add_argument("--ema-span", type=int, default=200)
    indicators.add_argument("--atr-period", type=int, default=14)
    indicators.add_argument("--rsi-period", type=int, default=14)

    backtest = command(_backtest, "store")
    backtest.add_argument("start_hour", type=int)
    backtest.add_argument("start_minute", type=int)
    backtest.add_argument("type_order", choices=SIDES)
    backtest.add_argument("take_profit", type=int)
    backtest.add_argument("stop_loss", type=int)
    backtest.add_argument("lot_size", type=_number)

    crossover = command(_crossover, "store")
    crossover.add_argument("fast", type=int)
    crossover.add_argument("slow", type=int)

    command(_show, "store").add_argument("table", choices=Backtest._fields)

    exit_ = command(_exit, "store")
    exit_.add_argument("entry_time", type=datetime.fromisoformat)
    exit_.add_argument("level", type=_number, nargs=2)

    query = command(_query)
    query.add_argument("name", choices=all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument("--output", help="write the result to this new Parquet folder")

    command(_list)
    return parser


def _number(text: str) -> Decimal:
    try:
        return Decimal(text)
    except ArithmeticError:
        raise argparse.ArgumentTypeError(f"not a number: {text!r}") from None
