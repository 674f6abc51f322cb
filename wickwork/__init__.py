"""Backtests of bracket strategies over candle histories, on Apache Spark."""

from wickwork.operators.candles import candles_at, candles_between
from wickwork.operators.statistics import summarize
from wickwork.operators.touch import first_touch
from wickwork.plans.backtest import (
    Backtest,
    open_backtest,
    run_backtest,
    store_entries,
    store_journal,
    store_levels,
    store_statistics,
)
from wickwork.plans.crossovers import run_crossover
from wickwork.plans.export import current_export, export_history
from wickwork.plans.indicators import store_indicators
from wickwork.plans.loading import (
    LoadError,
    candle_table,
    prepare_files,
    rebuild_history,
    store_history,
)
from wickwork.plans.lookup import register_trade_exit, trade_exit
from wickwork.session import build_session
from wickwork.sources.candle_files import read_candle_file, read_deliveries
from wickwork.sources.store import Store
from wickwork.strategy import Bracket, Strategy

__all__ = [
    "Backtest",
    "Bracket",
    "LoadError",
    "Store",
    "Strategy",
    "build_session",
    "candle_table",
    "candles_at",
    "candles_between",
    "current_export",
    "export_history",
    "first_touch",
    "open_backtest",
    "prepare_files",
    "read_candle_file",
    "read_deliveries",
    "rebuild_history",
    "register_trade_exit",
    "run_backtest",
    "run_crossover",
    "store_entries",
    "store_history",
    "store_indicators",
    "store_journal",
    "store_levels",
    "store_statistics",
    "summarize",
    "trade_exit",
]
