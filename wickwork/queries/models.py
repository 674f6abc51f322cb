"""Queries that train models on the candle history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wickwork.plans import day_shapes, forecasts
from wickwork.sources.datasets import read_table
from wickwork.sources.store import Store
from wickwork.strategy import MORNING_BUY

FIRST_SCORED_DAY = date(2023, 11, 19)


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on earlier 09:00 buy trades and predict the win probability of each later one."""
    candles = read_table(spark, data_dir, "candles")
    return forecasts.predict_wins(
        candles, MORNING_BUY, FIRST_SCORED_DAY, Store.temporary(spark)
    )


def daily_range_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each symbol's daily price range from data available before the day starts."""
    candles = read_table(spark, data_dir, "candles")
    return forecasts.forecast_ranges(candles, FIRST_SCORED_DAY, Store.temporary(spark))


def day_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group trading days into four clusters by where they open and close within their range."""
    return day_shapes.cluster_days(
        read_table(spark, data_dir, "candles"), Store.temporary(spark)
    )
