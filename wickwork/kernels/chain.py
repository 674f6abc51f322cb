"""Per-symbol trade selection kernel for `plans.exit_rules.backtest_sequential_trades`."""

import numpy as np
import pyarrow as pa


def take_in_turn(candidates: pa.Table) -> pa.Table:
    """Greedily select non-overlapping trades in entry order and assign a sequential `id`."""
    trades = candidates.sort_by("entry_time")
    # A null exit time becomes NaT, which sorts after every entry and so terminates the loop.
    next_index = np.searchsorted(
        trades["entry_time"].to_numpy(), trades["exit_time"].to_numpy(), side="right"
    )
    selected = [0]
    while next_index[selected[-1]] < len(next_index):
        selected.append(next_index[selected[-1]])
    return trades.take(selected).append_column(
        "id", pa.array(range(1, len(selected) + 1), pa.int64())
    )
