"""Trading rules as expressions over the standard candle and trade columns."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnull, least, when

from wickwork.strategy import BUY, SELL

PRICE_COLUMNS = ("bar_open", "bar_high", "bar_low", "bar_close")

CANDLE_PRICE_TYPE = "decimal(6,2)"
TRADE_PRICE_TYPE = "decimal(7,2)"
TRADE_DIFFERENCE_TYPE = "decimal(8,2)"
PIP_TOTAL_TYPE = "decimal(18,2)"


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, (isnull(name) for name in columns))


def to_cents(pips: Column) -> Column:
    """Convert a decimal with scale 2 to integer hundredths."""
    return (pips * 100).cast("long")


def candle_range() -> Column:
    """Return a candle's absolute range in pips, since feeds sometimes swap high and low."""
    return F.abs(col("bar_high") - col("bar_low"))


def bracket_prices(take_profit: Column, stop_loss: Column) -> dict[str, Column]:
    """Compute `tp_price` and `sl_price` from a trade's `type_order` and `open_price`."""
    side = col("type_order")
    open_price = col("open_price")
    is_buy, is_sell = side == BUY, side == SELL
    return {
        "tp_price": when(is_buy, open_price + take_profit).when(
            is_sell, open_price - take_profit
        ),
        "sl_price": when(is_buy, open_price - stop_loss).when(
            is_sell, open_price + stop_loss
        ),
    }


def upper_level() -> Column:
    """Return the higher of the take-profit and stop-loss prices, ignoring nulls."""
    return greatest("tp_price", "sl_price")


def lower_level() -> Column:
    """Return the lower of the take-profit and stop-loss prices, ignoring nulls."""
    return least("tp_price", "sl_price")


def exit_price(high: Column, low: Column) -> Column:
    """Return the exit candle's high or low, whichever reached a level; the high if both did."""
    return when(high >= upper_level(), high).otherwise(low)


def reached_both_levels() -> Column:
    """Check whether the exit candle reached both levels, making it ambiguous which came first."""
    return (col("exit_high") >= upper_level()) & (col("exit_low") <= lower_level())


def pips_at(price: Column) -> Column:
    """Return the profit in pips from closing a trade at exactly `price`."""
    price_change = price - col("open_price")
    return when(col("type_order") == SELL, -price_change).otherwise(price_change)


def nominal_profit() -> Column:
    """Return the take-profit distance for a winning trade, else the negated stop-loss distance.

    Gaps, spreads and lot size are ignored. An unknown side or closing price counts as a loss.
    """
    side = col("type_order")
    open_price = col("open_price")
    close_price = col("close_price")
    price_rose = close_price > open_price
    price_fell = close_price < open_price
    is_win = ((side == BUY) & price_rose) | ((side == SELL) & price_fell)
    gain = F.abs(open_price - col("tp_price"))
    loss = F.abs(open_price - col("sl_price"))
    return when(is_win, gain).otherwise(-loss)
