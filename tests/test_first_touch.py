"""Both exit search algorithms match a linear scan, regardless of bar id ordering."""

import random
from datetime import datetime, timedelta
from functools import partial
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when

from tests.building import make_df, collect_sorted_rows, settings
from tests.comparing import measured_work, get_physical_plan
from wickwork.kernels.reach import answer_probes
from wickwork.operators import reach
from wickwork.operators.joins import BROADCAST_ROWS_SETTING
from wickwork.operators.ordered import MIN_SLICE_ROWS_SETTING
from wickwork.operators.touch import first_touch, first_touch_daily, first_touch_since
from wickwork.sources.scratch import materialize

TRADES_SCHEMA = (
    "trade int, symbol string, entry_bar_id long, entry_time timestamp_ntz, "
    "tp_price decimal(7,2), sl_price decimal(7,2)"
)
LONG_AGO = datetime(2000, 1, 1)
ID_ORDERS = {
    "in_order": lambda index, rng: index,
    "some_late": lambda index, rng: index + rng.choice([0] * 20 + [300]),
    "newest_first": lambda index, rng: -index,
    "random": lambda index, rng: rng.random(),
}

PRICE = st.none() | st.integers(0, 6).map(float)
ROW = st.fixed_dictionaries(
    {"group": st.integers(0, 2), "is_point": st.booleans(), "high": PRICE, "low": PRICE}
)


@given(st.lists(ROW, min_size=1, max_size=60), st.randoms(), st.integers(1, 20))
@hypothesis_settings(max_examples=300, deadline=None, database=None)
def test_search_kernel_matches_linear_scan(generated_rows, rng, batch_rows):
    ranks = rng.sample(range(len(generated_rows)), len(generated_rows))
    rows = [{**row, "rank": rank} for row, rank in zip(generated_rows, ranks)]
    rows.sort(key=lambda row: row["group"])

    def at_least(a, b):
        return a is not None and b is not None and a >= b

    def matches_probe(row, probe):
        hits_level = at_least(row["high"], probe["high"]) or at_least(
            probe["low"], row["low"]
        )
        return row["is_point"] and row["group"] == probe["group"] and hits_level

    expected = [
        min(
            (row["rank"] for row in rows[:index] if matches_probe(row, probe)),
            default=None,
        )
        for index, probe in enumerate(rows)
        if not probe["is_point"]
    ]
    types = {
        "group": "int64",
        "is_point": "bool",
        "high": "f8",
        "low": "f8",
        "rank": "int64",
    }
    batches = pa.Table.from_pylist(rows, pa.schema(types)).to_batches(batch_rows)
    actual = answer_probes(
        batches, ["group"], ["rank"], ["rank"], ["rank"], chunk_rows=batch_rows
    )
    assert [
        hit and hit["rank"] for batch in actual for hit in batch["hit"].to_pylist()
    ] == expected


def make_candles(id_order, per_day=12, days=40):
    rng, rows = random.Random(3), []
    for symbol in ("A", "B"):
        price = 500
        for index in range(per_day * days):
            day, minute = divmod(index, per_day)
            time = datetime(2023, 1, 1) + timedelta(days=11 * day, minutes=minute // 2)
            price += rng.randint(-1, 1)
            load_order = ID_ORDERS[id_order](index, rng)
            rows.append((load_order, symbol, time, price, price + 1, price - 1, price))
    return [(5 * index, *row[1:]) for index, row in enumerate(sorted(rows))]


def make_trades(candles, count):
    rng, trades = random.Random(4), []
    for bar_id, symbol, time, price, *_ in rng.choices(candles, k=count):
        tp_offset = rng.choice([0, 3, 9, 400])
        sl_offset = rng.choice([2, 7, 400])
        trades.append((symbol, bar_id, time, price + tp_offset, price - sl_offset))
    trades += [
        ("A", 0, None, 1, 2),
        ("A", 0, LONG_AGO, None, None),
        ("A", 0, LONG_AGO, None, 9),
        (None, 0, LONG_AGO, 1, 2),
        ("C", 0, LONG_AGO, 1, 2),
    ]
    return [(trade_id, *trade) for trade_id, trade in enumerate(trades)]


def brute_force_exits(trades, candles, on_arrival=False):
    def find_exit(symbol, entry_id, entry_time, *nullable_levels):
        levels = [level for level in nullable_levels if level is not None]
        series = [
            candle
            for candle in candles
            if candle[1] == symbol and levels and entry_time
        ]
        for bar_id, _, time, _, high, low, _ in series:
            if time >= entry_time and (bar_id >= entry_id or not on_arrival):
                if high >= max(levels):
                    return bar_id, time, high
                if low <= min(levels):
                    return bar_id, time, low
        return None, None, None

    return [(trade_id, *find_exit(*trade)) for trade_id, *trade in trades]


def join(spark, join_fn, trades, candles):
    return join_fn(
        make_df(spark, TRADES_SCHEMA, trades), make_df(spark, "candles", candles)
    )


def collect_exits(joined):
    return collect_sorted_rows(
        joined, "trade", "exit_bar_id", "exit_time", "close_price"
    )


@pytest.mark.parametrize("id_order", ID_ORDERS)
@pytest.mark.parametrize("few", [0, 10**6])
def test_first_touch_matches_scan_across_slices(
    spark, as_if_large, monkeypatch, id_order, few
):
    monkeypatch.setattr(reach, "SUMMARIES_PER_PARTITION", few)
    candles = make_candles(id_order)
    trades = make_trades(candles, 900)
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        assert collect_exits(
            join(spark, first_touch, trades, candles)
        ) == brute_force_exits(trades, candles)


@pytest.mark.parametrize("id_order", ["in_order", "some_late", "newest_first"])
def test_daily_trades_are_joined_without_python_udfs(spark, id_order):
    candles = make_candles(id_order, per_day=160)
    trades = make_trades(candles, 80)
    joined = join(spark, first_touch_daily, trades, candles)
    assert "Arrow" not in get_physical_plan(joined)
    assert collect_exits(joined) == brute_force_exits(trades, candles)


def test_daily_trades_fall_back_to_sorting_when_summaries_cannot_prune(spark):
    candles = make_candles("random", per_day=160, days=80)
    trades = [(level, "A", 0, LONG_AGO, level, level) for level in range(500, 660)]
    joined = join(spark, first_touch_daily, trades, candles)
    assert "MapInArrow" in get_physical_plan(joined)
    assert collect_exits(joined) == brute_force_exits(trades, candles)


@pytest.mark.parametrize("id_order", ID_ORDERS)
@pytest.mark.parametrize("most_pairs", [0, 10**9])
def test_live_trades_ignore_candles_ingested_before_entry(
    spark, monkeypatch, id_order, most_pairs
):
    monkeypatch.setattr("wickwork.operators.touch.MOST_PAIRS_PER_CANDLE", most_pairs)
    candles = make_candles(id_order)
    trades = make_trades(candles, 200)
    joined = join(
        spark, partial(first_touch_since, since="entry_bar_id"), trades, candles
    )
    assert collect_exits(joined) == brute_force_exits(trades, candles, on_arrival=True)


STEPS, AHEAD = 60_000, 300
RANKS = {
    "in_order": lambda step: step,
    "newest_first": lambda step: -step,
    "scattered": lambda step: step * 7919 % 60_013,
    # In a trend every point is a new running extreme, and each slice spans every rank range.
    "interleaved": lambda step: step % 1000 * 1000 + step,
}


def run_trend_search(spark, num_slices, slope, rank_order, target, broadcast_rows=0):
    """Probe from every step for the price at step `target`. Return hits and shuffled row count."""
    steps = spark.range(STEPS).withColumn("symbol", lit("A"))
    step = col("id")
    price, distance = slope * step, target - step
    prices = {
        "position": step,
        "rank": RANKS[rank_order](step),
        "high": price,
        "low": price,
    }
    levels = {"upper": price + distance, "lower": price - distance}
    conf = {
        "spark.sql.shuffle.partitions": str(num_slices // 4),
        MIN_SLICE_ROWS_SETTING: "900",
        BROADCAST_ROWS_SETTING: str(broadcast_rows),
    }
    with settings(spark, conf), measured_work() as metrics:
        points = steps.withColumns(prices).drop("id")
        joined = reach.join_first_hit(
            steps, points, ["symbol"], start="id", rank_by=["rank"], **levels
        )
        hits = materialize(joined).toArrow().sort_by("id")["hit_rank"].to_pylist()
    return hits, metrics.shuffled_rows


def suffix_min_ranks(rank_order):
    """Return the minimum rank at or after each step, computed with a reverse scan."""
    reversed_steps = range(STEPS - 1, -1, -1)
    return dict(
        zip(reversed_steps, accumulate(map(RANKS[rank_order], reversed_steps), min))
    )


@pytest.mark.parametrize(
    ("slices", "ranks"),
    [(32, "in_order"), (128, "in_order"), (128, "newest_first"), (128, "scattered")],
)
@pytest.mark.parametrize("slope", [1, -1])
def test_trend_points_are_not_replicated_to_every_earlier_slice(
    spark, slope, slices, ranks
):
    # 1% of the levels are never reached, and another 1% only by the last point.
    distant_targets = {0: 10**9, 1: STEPS - 1}
    step = col("id")
    target = (
        when(step % 100 == 0, distant_targets[0])
        .when(step % 100 == 1, distant_targets[1])
        .otherwise(step + AHEAD)
    )
    hits, shuffled_rows = run_trend_search(spark, slices, slope, ranks, target)

    min_ranks = suffix_min_ranks(ranks)
    assert hits == [
        min_ranks.get(distant_targets.get(n % 100, n + AHEAD)) for n in range(STEPS)
    ]
    input_rows = 2 * STEPS
    assert input_rows <= shuffled_rows <= 2 * input_rows


def test_probes_skewed_to_one_point_are_distributed_across_tasks(spark, monkeypatch):
    original_run, group_sizes = reach._Search.run, []

    def run_spy(search, df, *args, **kwargs):
        group_sizes.extend(
            row["count"] for row in df.groupBy(*search.keys).count().collect()
        )
        return original_run(search, df, *args, **kwargs)

    monkeypatch.setattr(reach._Search, "run", run_spy)
    hits, shuffled_rows = run_trend_search(spark, 128, 1, "in_order", lit(STEPS - 1))
    assert hits == [STEPS - 1] * STEPS
    assert max(group_sizes) <= STEPS / 8 and shuffled_rows <= 4 * STEPS


@pytest.mark.parametrize(("broadcast_rows", "moves"), [(STEPS // 4, 2), (0, 3)])
def test_extra_probe_shuffle_only_if_no_summary_can_be_broadcast(
    spark, broadcast_rows, moves
):
    target = col("id") + 5000
    hits, shuffled_rows = run_trend_search(
        spark, 128, -1, "interleaved", target, broadcast_rows
    )
    min_ranks = suffix_min_ranks("interleaved")
    assert hits == [min_ranks.get(n + 5000) for n in range(STEPS)]
    assert moves - 1 < shuffled_rows / (2 * STEPS) <= moves
