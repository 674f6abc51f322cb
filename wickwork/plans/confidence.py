"""Bootstrap confidence intervals for assessing the statistical significance of a run's profit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    isnotnull,
    pandas_udf,
    sort_array,
    struct,
)

from wickwork.functions.trading import PIP_TOTAL_TYPE, to_cents
from wickwork.kernels.resampling import resample_means
from wickwork.session import get_shuffle_partitions


def estimate_mean_profit_intervals(journals: DataFrame) -> DataFrame:
    """Estimate a 90% confidence interval for each run's mean profit per trade.

    Also returns the probability that the mean is negative. Spark aggregates each run into a
    histogram whose size is bounded by the number of distinct profit values, not the trade count.
    Resamples are drawn from the full histogram, seeded by the run id.
    """
    histogram_bin = struct(to_cents(col("booked_pips")).alias("cents"), "count")
    bootstrap_udf = pandas_udf(
        resample_means, "low_mean double, high_mean double, loss_chance double"
    )
    return (
        journals.filter(isnotnull("booked_pips"))
        .groupBy("run_id", "booked_pips")
        .count()
        # The rows are few but expensive to process, so use a fixed partition count, not data size.
        .repartition(get_shuffle_partitions(journals.sparkSession), "run_id")
        .groupBy("run_id")
        .agg(
            F.sum("count").alias("trades"),
            F.sum(col("booked_pips") * col("count"))
            .cast(PIP_TOTAL_TYPE)
            .alias("net_pips"),
            sort_array(collect_list(histogram_bin)).alias("histogram"),
        )
        .withColumn(
            "interval", bootstrap_udf("run_id", "histogram.cents", "histogram.count")
        )
        .select("run_id", "trades", "net_pips", "interval.*")
    )
