"""Test the generic operators against plain Spark windows and Python reference implementations."""

import random
from itertools import combinations
from statistics import correlation

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, last, lead, row_number, when

from tests.building import make_df, collect_sorted_rows, settings
from tests.comparing import get_physical_plan, stored_plans
from wickwork.operators.components import connected_components
from wickwork.operators.correlation import pairwise_correlation
from wickwork.operators.joins import (
    BROADCAST_ROWS_SETTING,
    broadcast_if_small,
    cross_join_keys,
)
from wickwork.operators.ordered import (
    SLICE,
    OrderedGroups,
    running_max,
    running_last,
    running_count,
    total,
)


def in_order():
    return Window.partitionBy("key").orderBy("time", "id")


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows where half share one hot key and a third of those share one time."""
    row_id = col("id")
    return spark.range(6000).select(
        "id",
        when(row_id % 2 == 0, -1).otherwise(row_id % 101).alias("key"),
        when(row_id % 3 == 0, 7)
        .when(row_id % 50 != 4, F.hash(row_id) % 500)
        .alias("time"),
        when(row_id % 7 > 2, F.hash(row_id) % 10).alias("value"),
    )


@pytest.mark.parametrize("partitions", [3, 8, 40])
def test_running_aggregates_match_a_plain_window(
    spark, skewed, as_if_large, partitions
):
    value = col("value")
    running_window = in_order().rowsBetween(Window.unboundedPreceding, 0)
    expected = skewed.withColumns(
        {
            "place": row_number().over(in_order()),
            "sum": F.sum(value).over(running_window),
            "last": last(value, ignorenulls=True).over(running_window),
        }
    ).withColumn(
        "peak", F.max("sum").over(in_order().rowsBetween(Window.unboundedPreceding, -1))
    )

    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    assert groups.is_cut
    result = groups.running(
        place=running_count(), sum=total(value), last=running_last(value)
    )
    assert collect_sorted_rows(
        result.running(peak=running_max(col("sum")).before()).rows
    ) == collect_sorted_rows(expected)


def test_each_running_aggregate_adds_one_scan(skewed, as_if_large):
    groups = OrderedGroups.of(skewed, ["key"], ["time", "id"])
    with stored_plans() as plans:
        for name, source in zip("abc", ["value", "a", "b"]):
            groups = groups.running(**{name: total(col(source))})
    assert [
        plan.count(") Range") for plan in (*plans, get_physical_plan(groups.rows))
    ] == [1] * 4


def test_lag_and_lead_cross_slice_boundaries(skewed, as_if_large):
    def build_lag_lead(window):
        return {"back": lag("id", 32).over(window), "ahead": lead("id", 5).over(window)}

    result = OrderedGroups.of(skewed, ["key"], ["time", "id"]).with_neighbours(
        32, 5, build_lag_lead
    )
    assert collect_sorted_rows(result) == collect_sorted_rows(
        skewed.withColumns(build_lag_lead(in_order()))
    )


def test_hot_key_slices_are_smaller_than_a_partition(skewed, as_if_large):
    sliced = OrderedGroups.of(skewed, ["key"], ["time", "id"]).sliced
    assert (
        sliced.groupBy("key", SLICE).count().agg(F.max("count")).first()[0] < 6000 / 8
    )


def test_small_groups_use_a_plain_window(skewed):
    result = OrderedGroups.of(skewed, ["key"], ["id"]).running(place=running_count())
    assert "Join" not in get_physical_plan(result.rows)


@pytest.mark.parametrize("limit, is_broadcast", [(10, True), (9, False)])
def test_broadcast_respects_row_count_threshold(spark, limit, is_broadcast):
    no_auto_broadcast = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    with settings(spark, {BROADCAST_ROWS_SETTING: str(limit), **no_auto_broadcast}):
        plan = get_physical_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10)), "id")
        )
    assert ("BroadcastHashJoin" in plan) == is_broadcast


def test_cross_join_keys_returns_each_pair_once(spark):
    grid = cross_join_keys(spark.range(20).toDF("row"), spark.range(3).toDF("column"))
    assert collect_sorted_rows(grid) == [
        (row, column) for row in range(20) for column in range(3)
    ]


@pytest.mark.parametrize("offset", [0, 10**15])
def test_correlations_are_exact_across_tiles_and_buckets(spark, offset):
    rng = random.Random(5)
    series = {
        member: {time: rng.randint(-9, 9) for time in rng.sample(range(60), 40)}
        for member in range(9)
    }
    series |= {9: dict.fromkeys(range(60), 3), 10: {99: 1}}
    rows = [
        (member, time, value + offset)
        for member, values in series.items()
        for time, value in values.items()
    ]

    expected = []
    for a, b in combinations(range(10), 2):
        shared_times = series[a].keys() & series[b].keys()
        aligned = [[series[member][time] for time in shared_times] for member in (a, b)]
        expected.append(
            (
                a,
                b,
                len(shared_times),
                None if b == 9 else round(correlation(*aligned), 6),
            )
        )

    values = make_df(spark, "member int, time int, value long", rows)
    result = pairwise_correlation(
        values, "member", ["time"], "value", tile_members=4, bucket_rows=40
    )
    assert collect_sorted_rows(result) == expected


def test_connected_components_handle_long_chains(spark):
    chain = random.Random(6).sample(range(10, 30), 20)
    edges = make_df(
        spark, "a int, b int", [*zip(chain, chain[1:]), (2, 1), (3, 2), (1, 3)]
    )
    expected = [(1, 1), (2, 1), (3, 1), *((node, 10) for node in range(10, 30))]
    assert collect_sorted_rows(connected_components(edges)) == expected
