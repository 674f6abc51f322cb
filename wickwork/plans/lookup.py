"""Look up a single trade's exit for each symbol, given an entry time and two price levels."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame

# With constant arguments, the whole predicate is pushed down to the scan, leaving one aggregation.
_FIRST_EXIT_SQL = """
    SELECT symbol,
           min_by(bar_time, bar_id) AS close_time,
           min_by(extreme, bar_id) AS close_price,
           min_by(seconds, bar_id) AS duration_seconds
    FROM (
        SELECT symbol, bar_id, bar_time,
               if(bar_high >= greatest({levels}), bar_high, bar_low) AS extreme,
               CAST(bar_time - {entry_time} AS BIGINT) AS seconds
        FROM {candles}
        WHERE bar_time >= {entry_time} AND {bar_date} >= CAST({entry_time} AS DATE)
          AND (bar_high >= greatest({levels}) OR bar_low <= least({levels})))
    GROUP BY symbol
"""


def register_trade_exit(candles: DataFrame) -> None:
    """Register the SQL table function `trade_exit(entry_time, one_level, other_level)`.

    Intended for constant arguments. In a lateral join it compares every trade with every candle;
    use `first_touch` for a table of trades.
    """
    candles.createOrReplaceTempView("trade_exit_candles")
    query = _FIRST_EXIT_SQL.format(
        candles="trade_exit_candles",
        bar_date=_date_column(candles),
        entry_time="entry_time",
        levels="one_level, other_level",
    )
    candles.sparkSession.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION trade_exit("
        "entry_time TIMESTAMP_NTZ, one_level DECIMAL(18,8), other_level DECIMAL(18,8)) "
        f"RETURNS TABLE RETURN {query}"
    )


def trade_exit(
    candles: DataFrame, entry_time: datetime, level_a: Decimal, level_b: Decimal
) -> DataFrame:
    """Return each symbol's first candle at or after `entry_time` that hits either level, if any."""
    query = _FIRST_EXIT_SQL.format(
        candles="{candles}",
        bar_date=_date_column(candles),
        entry_time="CAST(:entry_time AS TIMESTAMP_NTZ)",
        levels=":one, :other",
    )
    query_params = {
        "entry_time": entry_time.isoformat(),
        "one": level_a,
        "other": level_b,
    }
    return candles.sparkSession.sql(query, query_params, candles=candles)


def _date_column(candles: DataFrame) -> str:
    """Return the SQL date expression, preferring a stored `bar_date` to enable file pruning."""
    return "bar_date" if "bar_date" in candles.columns else "CAST(bar_time AS DATE)"
