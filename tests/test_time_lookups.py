"""Use Spark scan metrics to verify that small batches read only the relevant time range."""

from collections import Counter
from datetime import timedelta

import pytest

from tests.building import parse_timestamp, make_df, collect_sorted_rows, settings
from tests.comparing import ExecutionMetrics, measured_work
from wickwork import candle_table
from wickwork.plans import incremental
from wickwork.sources import store as store_module
from wickwork.sources.timeline import Timeline
from wickwork.strategy import MORNING_BUY
from wickwork.streaming import candles, ticks
from wickwork.streaming.runner import run_available_now

# Hourly timestamps from January through June.
HOURS = [
    parse_timestamp("2023-01-01") + timedelta(hours=offset)
    for offset in range(181 * 24)
]
FEBRUARY_HOURS = 28 * 24
ONE_HOUR = [
    parse_timestamp("2023-02-10 09:00") + timedelta(minutes=offset)
    for offset in range(60)
]
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def max_scan_size(metrics, table_name):
    scans = metrics.scans_of(table_name)
    return max(scan.files for scan in scans), max(scan.rows for scan in scans)


def max_files_listed(metrics, table_name):
    return max(scan.listed_files for scan in metrics.scans_of(table_name))


def measure_execution(df):
    metrics = ExecutionMetrics()
    metrics.measure(df)
    return metrics


def test_correction_batch_scans_only_files_covering_its_time_range(store, feed):
    def upsert_batch(load_id, times):
        rows = [
            (
                load_id * 10_000 + n,
                load_id,
                "A",
                f"{time:%Y.%m.%d}",
                f"{time:%H:%M}",
                *[load_id] * 4,
                False,
            )
            for n, time in enumerate(times)
        ]
        run_available_now(candles.upsert_staged(feed("staged_candles", *rows), store))

    upsert_batch(1, HOURS)
    upsert_batch(2, HOURS)
    with measured_work() as metrics:
        upsert_batch(3, ONE_HOUR)
    assert max_scan_size(metrics, "newest_candles") == (2, 2 * FEBRUARY_HOURS)
    assert max_files_listed(metrics, "newest_candles") == 2
    counts = Counter(
        collect_sorted_rows(candles.read_latest_candles(store), "bar_close", "versions")
    )
    assert counts == {(2, 2): len(HOURS) - 1, (3, 3): 1, (3, 1): 59}


def make_tick_rows(first_id, times):
    return [(first_id + n, "A", time, 1, 1, time) for n, time in enumerate(times)]


def test_tick_batch_prunes_candle_and_seen_tick_scans(store, feed):
    initial_ticks = make_tick_rows(0, HOURS)
    run_available_now(ticks.build_candles(feed("ticks", *initial_ticks), store))
    duplicate_tick = initial_ticks[HOURS.index(ONE_HOUR[0])]
    with measured_work() as metrics:
        run_available_now(
            ticks.build_candles(
                feed("ticks", duplicate_tick, *make_tick_rows(10_000, ONE_HOUR)), store
            )
        )
    for table_name in ("tick_candles", "tick_candles_seen_ticks"):
        assert max_scan_size(metrics, table_name) == (1, FEBRUARY_HOURS)
        assert max_files_listed(metrics, table_name) == 1
    counts = Counter(collect_sorted_rows(ticks.read_candles(store), "tick_count"))
    assert counts == {(1,): len(HOURS) + 58, (2,): 1}


def test_tick_batch_scans_only_candidate_sessions(store, feed):
    run_available_now(
        ticks.track_sessions(feed("ticks", *make_tick_rows(0, HOURS)), store)
    )
    with measured_work() as metrics:
        run_available_now(
            ticks.track_sessions(
                feed("ticks", *make_tick_rows(10_000, ONE_HOUR)), store
            )
        )
    assert max_scan_size(metrics, "feed_sessions")[1] == FEBRUARY_HOURS
    # A session that covers this hour could end in any month from February to June.
    assert max_files_listed(metrics, "feed_sessions") == 5

    # The 10:00 session was merged into the previous one; a nearby tick must not restore it.
    nearby_ticks = make_tick_rows(20_000, [parse_timestamp("2023-02-10 10:04")])
    run_available_now(ticks.track_sessions(feed("ticks", *nearby_ticks), store))
    counts = Counter(collect_sorted_rows(ticks.read_sessions(store), "tick_count"))
    assert counts == {(1,): len(HOURS) - 2, (63,): 1}


def test_incremental_batch_scans_history_only_from_its_first_entry(spark, store):
    def make_flat_candle(bar_id, time, price):
        return bar_id, "A", time, *[price] * 4

    history_rows = [
        make_flat_candle(n, time, 120 if time == HOURS[-1] else 100)
        for n, time in enumerate(HOURS)
    ]
    with settings(spark, NO_COALESCE_CONF):
        history_df = candle_table(store).replace(
            make_df(spark, "candles", history_rows)
        )
    late_entry_df = make_df(
        spark,
        "candles",
        [make_flat_candle(10_000, parse_timestamp("2023-06-28 09:00"), 100)],
    )
    with measured_work() as metrics:
        incremental.upsert_journal(store, MORNING_BUY, 1, late_entry_df, history_df)
    assert 0 < max_scan_size(metrics, "candles")[1] <= len(HOURS) / 6
    journal_df = incremental.journal_table(store).read()
    assert collect_sorted_rows(journal_df, "exit_time", "utility_pips") == [
        (HOURS[-1], 10)
    ]


def test_lookup_skips_partitions_between_distant_timestamps(spark, store):
    timeline = Timeline("time")
    schema = "time timestamp_ntz"
    table = store.table("t", layout=timeline.layout)
    table.append(make_df(spark, schema, zip(HOURS)))
    result_df = timeline.read_near(
        table, make_df(spark, schema, zip([HOURS[0], None, HOURS[-1]]))
    )
    assert collect_sorted_rows(result_df) == [(HOURS[0],), (HOURS[-1],)]
    assert max_scan_size(measure_execution(result_df), "t") == (2, (31 + 30) * 24)

    sparse_times = HOURS[::97]
    result_df = timeline.read_near(table, make_df(spark, schema, zip(sparse_times)))
    assert set(zip(sparse_times)) <= set(collect_sorted_rows(result_df))
    assert timeline.read_near(table, make_df(spark, schema, [])).isEmpty()


def test_lookup_lists_only_matching_month_partitions_across_commits(spark, store):
    timeline = Timeline("time")
    schema = "time timestamp_ntz, version int"
    table = store.table("t", key=["time"], layout=timeline.layout)
    year_end, new_year, june = map(
        parse_timestamp, ("2022-12-31 23:59", "2023-01-01 00:00", "2023-06-01 00:00")
    )
    for version, times in enumerate([(year_end, june), (new_year,), (june,)]):
        table.upsert(make_df(spark, schema, [(time, version) for time in times]))

    def run_lookup(time, margin=0):
        result_df = timeline.read_near(
            table, make_df(spark, schema, [(time, None)]), margin
        )
        return sorted(collect_sorted_rows(result_df)), len(result_df.inputFiles())

    assert run_lookup(year_end) == ([(year_end, 0)], 1)
    assert run_lookup(new_year) == ([(new_year, 1)], 1)
    assert (
        run_lookup(year_end, 1)
        == run_lookup(new_year, 1)
        == ([(year_end, 0), (new_year, 1)], 2)
    )
    assert run_lookup(june) == ([(june, 2)], 2)
    assert (
        run_lookup("2023-03-01")
        == run_lookup("0001-01-01", 5)
        == run_lookup("9999-12-31 23:59", 5)
        == ([], 0)
    )


def test_null_timestamps_are_stored_but_excluded_from_lookups(spark, store):
    timeline = Timeline("time")
    table = store.table("t", layout=timeline.layout)
    table.append(df := make_df(spark, "time timestamp_ntz", [(None,), (HOURS[0],)]))
    assert timeline.read(table).count() == 2
    assert collect_sorted_rows(timeline.read_near(table, df)) == [(HOURS[0],)]


def test_lookup_finds_interval_from_any_month_it_spans(spark, store):
    timeline = Timeline("since", "until")
    schema = "since timestamp_ntz, until timestamp_ntz"
    table = store.table("t", key=["since"], layout=timeline.layout)
    for _ in range(2):
        table.upsert(make_df(spark, schema, []))
    assert timeline.read(table).collect() == []
    for end_time in ("2023-02-28 23:58", "2023-06-30 23:58"):
        table.upsert(make_df(spark, schema, [("2023-01-05", end_time)]))

    def run_lookup(time):
        return collect_sorted_rows(
            timeline.read_near(table, make_df(spark, schema, [(time, time)]), 5),
            "until",
        )

    assert (
        run_lookup("2023-02-01")
        == run_lookup("2023-07-01 00:03")
        == [(parse_timestamp("2023-06-30 23:58"),)]
    )
    assert run_lookup("2023-07-01 00:04") == []


@pytest.mark.parametrize("compacted", [False, True])
def test_compaction_keeps_files_clustered_by_time(spark, store, monkeypatch, compacted):
    monkeypatch.setattr(store_module, "MOST_COMMITS", 9 if compacted else 1)
    timeline = Timeline("time")
    schema = "time timestamp_ntz"
    january = HOURS[: 31 * 24]
    table = store.table("t", key=["time"], layout=timeline.layout)
    with settings(spark, NO_COALESCE_CONF):
        for batch_times in (january[::2], january[1::2]):
            table.upsert(make_df(spark, schema, zip(batch_times)))
        if compacted:
            table.compact()
    assert len(table.superseded()) == 2
    result_df = timeline.read_near(table, make_df(spark, schema, [(january[300],)]))
    assert (
        result_df.count() == 1
        and max_scan_size(measure_execution(result_df), "t")[1] <= len(january) / 6
    )
