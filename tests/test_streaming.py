"""Tests for streaming jobs: incremental processing and recovery from mid-batch failures."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.building import parse_timestamp, collect_sorted_rows, stop_before_write
from wickwork.strategy import MORNING_BUY
from wickwork.streaming import candles, ticks, trades
from wickwork.streaming.feeds import replay_in_order
from wickwork.streaming.runner import run_available_now, for_each_batch


def stop_and_resume(job, table_name):
    with stop_before_write(table_name):
        run_available_now(job)
    run_available_now(job)


def make_tick(tick_id, event_time, price, received_time):
    return (
        tick_id,
        "A",
        f"2023-03-12 {event_time}",
        price,
        1,
        f"2023-03-12 {received_time}",
    )


def test_replay_emits_batches_in_order(spark, store):
    ranges = []

    def record_id_range(batch_df, _):
        ranges.append(tuple(batch_df.agg(F.min("id"), F.max("id") + 1).first()))

    job = partial(for_each_batch, store=store, name="ranges", apply=record_id_range)
    replay_in_order(spark.range(1200).repartition(5), ["id"], job, min_batches=12)
    starts, ends = zip(*ranges)
    assert len(ranges) == 12
    assert (*starts, 1200) == (0, *ends)


def test_files_are_ingested_exactly_once(store, tmp_path):
    def write_delivery(delivery_id, text):
        folder = tmp_path / "inbox" / f"delivery_id={delivery_id}" / "symbol=A"
        folder.mkdir(parents=True)
        (folder / "candles.csv").write_text(text)

    (tmp_path / "inbox").mkdir()
    job = candles.ingest_files(str(tmp_path / "inbox"), store)
    run_available_now(job)
    assert candles.ingested_table(store).read().isEmpty()

    # Synthetic files; the second contains a truncated line.
    line = "2023.07.03,08:00,1,4,2,3,0\n"
    write_delivery(3, line * 2)
    run_available_now(job)
    write_delivery(1, line + "2023.07.03,08:01,1\n")
    write_delivery(2, line)
    stop_and_resume(job, "ingested_candles")

    ingested_df = candles.ingested_table(store).read()
    assert collect_sorted_rows(ingested_df, "delivery_id", "id") == [
        (2, 1),
        (3, 1),
        (3, 2),
    ]
    rejected_df = store.table("refused_deliveries").read()
    assert collect_sorted_rows(rejected_df, "delivery_id", "first_bad_line") == [(1, 2)]


def test_backlog_is_committed_in_batches_without_splitting_deliveries(store, tmp_path):
    for delivery_id in (1, 2):
        folder = tmp_path / "in box" / f"delivery_id={delivery_id}" / "symbol=A"
        folder.mkdir(parents=True)
        for part in ("1.csv", "2.csv"):
            (folder / part).write_text("2023.07.03,08:00,1,4,2,3,0\n")

    job = candles.ingest_files(str(tmp_path / "in box"), store, parts_per_batch=1)
    with stop_before_write("ingested_candles", skip=1):
        run_available_now(job)
    assert collect_sorted_rows(candles.ingested_table(store).read(), "id") == [
        (1,),
        (2,),
    ]
    run_available_now(job)
    ingested_df = candles.ingested_table(store).read()
    assert collect_sorted_rows(ingested_df, "delivery_id", "id") == [
        (1, 1),
        (1, 2),
        (2, 1),
        (2, 2),
    ]


@pytest.mark.parametrize("stopped", ["handled_parts", "refused_deliveries"])
def test_late_part_file_is_rejected_exactly_once(store, tmp_path, stopped):
    folder = tmp_path / "inbox/delivery_id=1/symbol=A"
    line = "2023.07.03,08:00,1,4,2,3,0\n"
    folder.mkdir(parents=True)
    (folder / "part[1].csv").write_text(line)
    job = candles.ingest_files(str(tmp_path / "inbox"), store)

    # One part file arrives while the first batch is interrupted, and another after it commits.
    with stop_before_write("ingested_candles"):
        run_available_now(job)
    (folder / "second.csv").write_text(line * 2)
    run_available_now(job)
    (folder / "third.csv").write_text(line * 3)
    stop_and_resume(job, stopped)

    assert collect_sorted_rows(
        candles.ingested_table(store).read(), "delivery_id", "id"
    ) == [(1, 1)]
    rejected_df = store.table("refused_deliveries").read()
    assert collect_sorted_rows(
        rejected_df, "symbol", "status", "late_part", "line_count"
    ) == [
        ("A", "late", "second.csv", 2),
        ("A", "late", "third.csv", 3),
    ]


def test_upsert_keeps_highest_row_id_per_minute_regardless_of_arrival_order(
    store, feed
):
    def enqueue_batch(*rows):
        staged_rows = [
            (row_id, 1, "A", "2023.01.03", hour, *[row_id] * 4, False)
            for row_id, hour in rows
        ]
        return candles.upsert_staged(feed("staged_candles", *staged_rows), store)

    run_available_now(enqueue_batch((5, "09:00"), (2, "09:01"), (3, "09:02")))
    run_available_now(enqueue_batch((8, "99:99")))
    stop_and_resume(
        enqueue_batch((1, "9:00"), (6, "09:01"), (7, "noon")), "newest_candles"
    )

    latest_df = candles.latest_candles_table(store).read()
    assert collect_sorted_rows(latest_df, "row_id", "bar_close", "versions") == [
        (3, 3, 1),
        (5, 5, 2),
        (6, 6, 2),
    ]
    assert collect_sorted_rows(store.table("unreadable_rows").read(), "row_id") == [
        (7,),
        (8,),
    ]


@pytest.mark.parametrize("stopped", ["tick_candles", "tick_candles_seen_ticks"])
def test_build_candles_deduplicates_and_quarantines_late_ticks(store, feed, stopped):
    first_tick = make_tick(2, "02:30:30", 20, "02:30:31")
    run_available_now(ticks.build_candles(feed("ticks", first_tick), store))
    next_batch = [
        first_tick,
        make_tick(1, "02:30:10", 10, "02:40:10"),
        make_tick(3, "02:30:00", 99, "02:40:11"),
    ]
    stop_and_resume(ticks.build_candles(feed("ticks", *next_batch), store), stopped)

    minute = parse_timestamp("2023-03-12 02:30")
    assert collect_sorted_rows(ticks.read_candles(store)) == [
        ("A", minute, 10, 20, 10, 20, 2, 2)
    ]
    assert collect_sorted_rows(store.table("late_ticks").read(), "tick_id") == [(3,)]


def test_ticks_are_processed_exactly_once_when_feed_lags_by_days(store, feed):
    leading_tick = (9, "B", "2023-03-15 12:00", 7, 1, "2023-03-15 12:00")
    lagging_tick = make_tick(1, "09:00", 10, "09:00")
    same_minute_tick = make_tick(2, "09:00:30", 20, "09:01")
    for batch in (
        [leading_tick],
        [lagging_tick],
        [leading_tick, lagging_tick, same_minute_tick],
    ):
        stream = feed("ticks", *batch)
        for build_job in (ticks.build_candles, ticks.track_sessions):
            run_available_now(build_job(stream, store))
    for read_output in (ticks.read_candles, ticks.read_sessions):
        assert collect_sorted_rows(read_output(store), "symbol", "tick_count") == [
            ("A", 2),
            ("B", 1),
        ]


def test_late_tick_merges_two_sessions(store, feed):
    times = ["09:00", "09:10", "09:15:01"]
    on_time_ticks = [
        make_tick(tick_id, time, tick_id, time) for tick_id, time in enumerate(times)
    ]
    run_available_now(ticks.track_sessions(feed("ticks", *on_time_ticks), store))
    assert ticks.read_sessions(store).count() == 3

    late_tick = make_tick(7, "09:05", 7, "23:00")
    stop_and_resume(
        ticks.track_sessions(feed("ticks", on_time_ticks[2], late_tick), store),
        "feed_sessions",
    )
    assert collect_sorted_rows(ticks.read_sessions(store)) == [
        (
            "A",
            parse_timestamp("2023-03-12 09:00"),
            parse_timestamp("2023-03-12 09:10"),
            3,
            7,
            0,
        ),
        (
            "A",
            parse_timestamp("2023-03-12 09:15:01"),
            parse_timestamp("2023-03-12 09:15:01"),
            1,
            2,
            2,
        ),
    ]


def test_open_trades_are_recovered_after_restart(store, feed):
    def enqueue_batch(*rows):
        flat_candles = [
            (bar_id, "A", f"2023-01-{time}", *[price] * 4)
            for bar_id, time, price in rows
        ]
        return trades.trade_live(feed("candles", *flat_candles), MORNING_BUY, store)

    run_available_now(enqueue_batch((1, "03 09:00", 100)))
    assert collect_sorted_rows(
        trades.read_journal(store), "entry_bar_id", "utility_pips"
    ) == [(1, None)]

    # Candle 2 predates the first entry, and candle 3 arrives before the late second entry.
    job = enqueue_batch((2, "03 08:00", 50), (3, "04 10:00", 110), (4, "04 09:00", 100))
    stop_and_resume(job, "live_open_trades")
    journal_df = trades.read_journal(store)
    assert collect_sorted_rows(journal_df, "entry_bar_id", "utility_pips") == [
        (1, 10),
        (4, None),
    ]

    with pytest.raises(Exception, match="A goes back from bar_id 4 to 0"):
        run_available_now(enqueue_batch((0, "05 09:00", 200)))
    assert collect_sorted_rows(trades.read_journal(store)) == collect_sorted_rows(
        journal_df
    )


def test_unmatched_entries_and_levels_are_recovered_after_restart(store, feed):
    def enqueue_batch(entries, levels):
        return trades.pair_entries_with_levels(
            feed(
                "trade_entries", *((trade_id, "A", None, None) for trade_id in entries)
            ),
            feed(
                "trade_levels",
                *((trade_id, None, None, None, None) for trade_id in levels),
            ),
            store,
        )

    run_available_now(enqueue_batch(entries=[1, 2, 5], levels=[1, 3]))
    stop_and_resume(enqueue_batch(entries=[3], levels=[2, 4]), "waiting_halves")
    assert collect_sorted_rows(
        trades.paired_trades_table(store).read(), "trade_id"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(store.table("waiting_halves").read(), "trade_id") == [
        (4,),
        (5,),
    ]


def test_run_totals_count_each_trade_once(store, feed):
    def enqueue_batch(*rows):
        journal_rows = [
            (run_id, trade_no, "A", *[None] * 8, pips)
            for run_id, trade_no, pips in rows
        ]
        return trades.upsert_run_totals(feed("past_journals", *journal_rows), store)

    run_available_now(enqueue_batch((1, 1, 10), (2, 1, None)))
    stop_and_resume(enqueue_batch((1, 2, -4)), "run_totals")
    totals_df = trades.run_totals_table(store).read()
    assert collect_sorted_rows(
        totals_df, "run_id", "total_trades", "profit_factor"
    ) == [(1, 2, 2.5), (2, 1, None)]
