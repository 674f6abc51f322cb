"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wickwork.queries import (
    backtests,
    exit_rules,
    files,
    history,
    journals,
    markets,
    models,
    stored_trades,
    streams,
    sweeps,
    trade_analysis,
    tuning,
)

_QUERY_MODULES = (
    files,
    history,
    backtests,
    stored_trades,
    sweeps,
    tuning,
    exit_rules,
    trade_analysis,
    journals,
    markets,
    models,
    streams,
)


class Query(NamedTuple):
    run: Callable[[SparkSession, str], DataFrame]
    summary: str
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in pipeline order."""
    return {
        name: Query(
            member, member.__doc__, getattr(module, f"{name.upper()}_SQL", None)
        )
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
