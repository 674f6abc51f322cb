"""Parameters of a daily bracket strategy, validated before any job starts."""

from dataclasses import dataclass, fields
from decimal import ROUND_HALF_UP, Decimal

BUY = "buy"
SELL = "sell"
SIDES = (BUY, SELL)

LOT_TYPE = "decimal(3,2)"
LOT_LIMIT = 10


def validate_side(type_order: str) -> None:
    """Raise ValueError unless `type_order` is exactly 'buy' or 'sell'."""
    if type_order not in SIDES:
        raise ValueError(f"type_order must be 'buy' or 'sell', not {type_order!r}")


def _reject_nulls(parameters: object) -> None:
    missing = [name for name, value in vars(parameters).items() if value is None]
    if missing:
        raise ValueError(f"strategy parameters must not be null: {', '.join(missing)}")


@dataclass(frozen=True)
class Bracket:
    """A bracket order: a side, a lot size, and take-profit and stop-loss distances in pips.

    One pip is a price change of 1.00. Distances must be whole numbers and may be zero or negative.
    The lot size does not affect results measured in pips.
    """

    type_order: str
    take_profit: int
    stop_loss: int
    lot_size: Decimal

    def __post_init__(self) -> None:
        _reject_nulls(self)
        validate_side(self.type_order)
        for name in ("take_profit", "stop_loss"):
            if (distance := getattr(self, name)) % 1:
                raise ValueError(
                    f"{name} must be a whole number of pips, not {distance}"
                )
            object.__setattr__(self, name, int(distance))
        lot_size = Decimal(str(self.lot_size)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(lot_size) >= LOT_LIMIT:
            raise ValueError(f"lot_size must be below {LOT_LIMIT}, not {self.lot_size}")
        object.__setattr__(self, "lot_size", lot_size)


@dataclass(frozen=True)
class Strategy:
    """A strategy that opens the same bracket order every day at `start_hour`:`start_minute`.

    An out-of-range time is accepted but produces no entries.
    """

    start_hour: int
    start_minute: int
    type_order: str
    take_profit: int
    stop_loss: int
    lot_size: Decimal

    def __post_init__(self) -> None:
        _reject_nulls(self)
        object.__setattr__(self, "lot_size", self.bracket.lot_size)

    @property
    def bracket(self) -> Bracket:
        return Bracket(self.type_order, self.take_profit, self.stop_loss, self.lot_size)


PARAMETER_NAMES = tuple(field.name for field in fields(Strategy))

# The parameters that affect results measured in pips.
RULE_PARAMETER_NAMES = tuple(name for name in PARAMETER_NAMES if name != "lot_size")

MORNING_BUY = Strategy(9, 0, BUY, take_profit=10, stop_loss=5, lot_size=Decimal("0.20"))
