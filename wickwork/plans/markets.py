"""Market analytics: volatility profiles and correlations between symbols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    convert_timezone,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    weekday,
    when,
    year,
)

from wickwork.functions.clock import MARKET_ZONE, is_at_minute, minute_number
from wickwork.functions.trading import candle_range, to_cents
from wickwork.operators.candles import get_latest_versions, filter_valid_ticks
from wickwork.operators.components import connected_components
from wickwork.operators.correlation import pairwise_correlation
from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.quantiles import sketch_quantiles, build_value_histogram
from wickwork.operators.trades import candles_to_entries
from wickwork.sources.scratch import checkpoint

# 2**14 registers per HyperLogLog sketch, for a standard error of 0.8%.
_SKETCH_BITS = 14

# Fixed-offset IANA zone names that Spark accepts but Java does not list.
_FIXED_OFFSET_ZONES = ("EST", "MST", "HST", "GMT+0", "GMT-0")


def compute_range_profile(candles: DataFrame) -> DataFrame:
    """Compute mean, exact median and max candle range per symbol, weekday (Monday = 1) and hour."""
    group_keys = ["symbol", "weekday", "hour_of_day"]
    with_time_parts = candles.withColumns(
        {"weekday": weekday("bar_time") + 1, "hour_of_day": F.hour("bar_time")}
    )
    pips, weight = col("value"), col("weight")
    return (
        build_value_histogram(with_time_parts, group_keys, candle_range())
        .groupBy(*group_keys)
        .agg(
            F.sum(weight).alias("candle_count"),
            (F.sum(pips * weight).cast("double") / F.sum(weight)).alias("mean_pips"),
            F.max(when(col("is_median"), pips)).alias("median_pips"),
            F.max(pips).alias("max_pips"),
        )
    )


def estimate_range_quantiles(candles: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 candle range per symbol and year."""
    return sketch_quantiles(
        candles.withColumn("bar_year", year("bar_time")),
        ["symbol", "bar_year"],
        candle_range(),
        {"p50_pips": 0.5, "p90_pips": 0.9, "p99_pips": 0.99},
        count="candle_count",
    )


def estimate_minute_coverage(candles: DataFrame, ticks: DataFrame) -> DataFrame:
    """Estimate the distinct minutes with price data per symbol, by year and overall ('all')."""
    timestamps = candles.select("symbol", "bar_time").union(
        filter_valid_ticks(ticks).select("symbol", "tick_time")
    )
    return (
        timestamps.groupBy("symbol", year("bar_time").alias("year"))
        .agg(
            count("*").alias("observations"),
            hll_sketch_agg(minute_number("bar_time"), _SKETCH_BITS).alias("minutes"),
        )
        .withColumn("period", explode(array(col("year").cast("string"), lit("all"))))
        .groupBy("symbol", "period")
        .agg(
            F.sum("observations").alias("observations"),
            hll_sketch_estimate(hll_union_agg("minutes")).alias("distinct_minutes"),
        )
    )


def correlate_price_changes(candles: DataFrame) -> DataFrame:
    """Correlate price changes (close minus open) for each symbol pair over shared timestamps."""
    price_changes = get_latest_versions(
        candles, move=to_cents(col("bar_close") - col("bar_open"))
    )
    return pairwise_correlation(price_changes, "symbol", ["bar_time"], "move").toDF(
        "symbol_a", "symbol_b", "shared_minutes", "correlation"
    )


def group_correlated_symbols(
    candles: DataFrame, min_shared_minutes: int = 20, min_correlation: float = 0.5
) -> DataFrame:
    """Group directly or transitively correlated symbols into connected components."""
    is_correlated = (col("shared_minutes") >= min_shared_minutes) & (
        col("correlation") >= min_correlation
    )
    edges = checkpoint(
        correlate_price_changes(candles)
        .filter(is_correlated)
        .select("symbol_a", "symbol_b")
        .toDF("a", "b")
    )
    degrees = (
        edges.select(explode(array("a", "b")).alias("symbol"))
        .groupBy("symbol")
        .agg(count("*").alias("links"))
    )
    components = connected_components(edges).toDF("symbol", "group_symbol")
    component_sizes = components.groupBy("group_symbol").agg(
        count("*").alias("group_size")
    )
    return (
        candles.select("symbol")
        .distinct()
        .join(
            components.join(component_sizes, "group_symbol").join(degrees, "symbol"),
            "symbol",
            "left",
        )
        .withColumn("group_symbol", coalesce("group_symbol", "symbol"))
        .fillna({"group_size": 1, "links": 0})
    )


def select_local_time_entries(
    candles: DataFrame, instruments: DataFrame, hour: int, minute: int
) -> DataFrame:
    """Select entries at a time of day in each instrument's time zone, falling back to New York."""
    is_valid_zone = col("market_zone").isin(_list_time_zones(candles.sparkSession))
    zones = broadcast_if_small(
        instruments.filter(is_valid_zone).select("symbol", "market_zone")
    )
    local_time = convert_timezone(lit(MARKET_ZONE), col("zone_used"), "entry_time")
    # Prefilter because conversion is slow. Since 1980, all zones differ by multiples of 15 minutes.
    is_candidate = (F.minute("bar_time") % 15 == minute % 15) | (
        year("bar_time") < 1980
    )
    return (
        candles_to_entries(candles.filter(is_candidate))
        .join(zones, "symbol", "left")
        .withColumn("zone_used", coalesce("market_zone", lit(MARKET_ZONE)))
        .withColumn("local_time", local_time)
        .filter(is_at_minute("local_time", hour, minute))
        .select(
            "entry_bar_id",
            "symbol",
            "zone_used",
            "entry_time",
            "local_time",
            "open_price",
        )
    )


def _list_time_zones(spark: SparkSession) -> list[str]:
    """List IANA zone names. Spark also accepts offsets and aliases, but fails on anything else."""
    java = spark._jvm.java
    zone_ids = java.lang.String.join(",", java.time.ZoneId.getAvailableZoneIds()).split(
        ","
    )
    return [
        *(name for name in zone_ids if not name.startswith("SystemV/")),
        *_FIXED_OFFSET_ZONES,
    ]
