"""Compute per-group quantiles without shuffling all of a group's rows to one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, percentile_approx

# The relative rank error of an approximate quantile is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 1000


def build_value_histogram(
    df: DataFrame, keys: Sequence[str], value: Column
) -> DataFrame:
    """Return each distinct `value` per group with its count (`weight`) and an `is_median` flag.

    Prices are whole cents, so the histogram stays small regardless of the row count. For an
    even count, the median is the lower of the two middle values.
    """
    group_window = Window.partitionBy(*keys)
    cum_weight = F.sum("weight").over(group_window.orderBy("value"))
    median_rank = ceil(F.sum("weight").over(group_window) / 2)
    return (
        df.groupBy(*keys, value.alias("value"))
        .agg(F.count("*").alias("weight"))
        .withColumn(
            "is_median", median_rank.between(cum_weight - col("weight") + 1, cum_weight)
        )
    )


def sketch_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    count: str,
) -> DataFrame:
    """Return each group's exact size as `count` and its named quantiles, using a single sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), _SKETCH_ACCURACY)
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias(count), estimates.alias("estimates"))
        .select(
            *keys,
            count,
            *(col("estimates")[i].alias(q) for i, q in enumerate(quantiles))
        )
    )
