"""Backtest request queue. Each request tests one strategy on one symbol over an entry date range."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    hour,
    isnotnull,
    isnull,
    least,
    lit,
    minute,
    sequence,
    stack,
    struct,
    unix_date,
    when,
)

from wickwork.functions.clock import date_of
from wickwork.functions.metrics import outcome_aggregates
from wickwork.functions.trading import bracket_prices
from wickwork.operators.joins import as_of_join, materialize_lookup
from wickwork.operators.trades import candles_to_entries, settle_trades
from wickwork.plans.sweeps import parameter_error
from wickwork.sources.scratch import checkpoint, materialize
from wickwork.sources.store import Store
from wickwork.strategy import PARAMETER_NAMES, RULE_PARAMETER_NAMES

_REQUEST_DEDUP_KEY = ("symbol", *PARAMETER_NAMES, "from_day", "until_day")
_RUN_KEY = ("symbol", *RULE_PARAMETER_NAMES)
_METRIC_COLUMNS = ("entries", "closed_trades", "win_trades", "loss_trades", "net_pips")
_PERIOD_DAYS = 32


def validate_requests(
    requests: DataFrame, candles: DataFrame, store: Store
) -> DataFrame:
    """Return each request's validation status and, if 'ok', the first identical request's ID.

    Overwrites the `rejected_requests` table with the invalid requests.
    """
    symbols = materialize_lookup(
        candles.select("symbol", lit(True).alias("is_known")).distinct()
    )
    status = coalesce(
        _request_error(), when(col("is_known"), "ok"), lit("unknown_symbol")
    )
    validated = checkpoint(
        _distinct(requests)
        .join(symbols, "symbol", "left")
        .select("request_id", *_REQUEST_DEDUP_KEY, status.alias("verdict"))
    )
    is_valid = col("verdict") == "ok"
    store.table("rejected_requests").replace(validated.filter(~is_valid))

    keyed_requests = validated.select(
        "request_id", "verdict", struct(*_REQUEST_DEDUP_KEY).alias("question")
    )
    canonical_ids = (
        keyed_requests.filter(is_valid)
        .groupBy("question")
        .agg(F.min("request_id").alias("same_as"))
    )
    return keyed_requests.join(
        materialize_lookup(canonical_ids), "question", "left"
    ).drop("question")


def process_pending_requests(
    requests: DataFrame, candles: DataFrame, store: Store
) -> DataFrame:
    """Upsert the results of all pending requests into `request_results` and return that table.

    Invalid requests overwrite the `rejected_requests` table and do not block the others. Results
    are written atomically, so a rerun after an interruption processes only the remaining requests.
    """
    table = store.table("request_results", key=["request_id"])
    validated = checkpoint(_distinct(requests).withColumn("verdict", _request_error()))
    store.table("rejected_requests").replace(validated.filter(isnotnull("verdict")))
    pending = validated.filter(isnull("verdict"))
    if table.exists():
        pending = pending.join(table.read(), "request_id", "left_anti")
    table.upsert(compute_request_results(pending, candles))
    return table.read()


def compute_request_results(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Compute trade counts and net pips per request. Requests must be valid and deduplicated.

    Many requests differ only in date range, so each rule's trades are settled once and aggregated
    into cumulative sums by date. A request's result is the difference between two cumulative rows.
    """
    date_bounds = candles.groupBy("symbol").agg(
        date_of(F.min("bar_time")).alias("first_day"),
        date_of(F.max("bar_time")).alias("last_day"),
    )
    bounded_requests = (
        requests.join(materialize_lookup(date_bounds), "symbol")
        .withColumn("first_day", greatest("first_day", "from_day"))
        .withColumn("last_day", least("last_day", "until_day"))
        .filter(col("first_day") <= col("last_day"))
    )
    run_window = Window.partitionBy(*_RUN_KEY).orderBy("day")
    cumulative_metrics = materialize(
        settle_trades(_generate_requested_trades(bounded_requests, candles), candles)
        .groupBy(*_RUN_KEY, date_of("entry_time").alias("day"))
        .agg(*outcome_aggregates(*_METRIC_COLUMNS))
        .withColumns({name: F.sum(name).over(run_window) for name in _METRIC_COLUMNS})
    )
    signed_bounds = stack(
        lit(2), lit(1), col("last_day"), lit(-1), col("first_day") - 1
    )
    endpoints = bounded_requests.select(
        "request_id", *_RUN_KEY, signed_bounds.alias("sign", "day")
    )
    totals = (
        as_of_join(endpoints, cumulative_metrics, _RUN_KEY, at="day", order=["day"])
        .groupBy("request_id")
        .agg(
            *(
                F.sum(col("match")[name] * col("sign")).alias(name)
                for name in _METRIC_COLUMNS
            )
        )
    )
    return requests.select("request_id").join(totals, "request_id", "left").fillna(0)


def _generate_requested_trades(
    bounded_requests: DataFrame, candles: DataFrame
) -> DataFrame:
    """Generate each trade the requests may need once, using a range join binned by period."""
    range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    binned_ranges = (
        bounded_requests.groupBy(
            *_RUN_KEY, _period_index(col("first_day")).alias("period")
        )
        .agg(*range_aggs)
        .withColumn(
            "period", explode(sequence("period", _period_index(col("last_day"))))
        )
        .groupBy(*_RUN_KEY, "period")
        .agg(*range_aggs)
    )
    entry_date = date_of("entry_time")
    join_keys = {
        "start_hour": hour("entry_time"),
        "start_minute": minute("entry_time"),
        "period": _period_index(entry_date),
    }
    return materialize(
        candles_to_entries(candles)
        .withColumns(join_keys)
        .join(materialize_lookup(binned_ranges), ["symbol", *join_keys])
        .filter(entry_date.between(col("first_day"), col("last_day")))
        .select(*_RUN_KEY, "entry_time", "open_price")
    ).withColumns(bracket_prices(col("take_profit"), col("stop_loss")))


def _period_index(day: Column) -> Column:
    return floor(unix_date(day) / _PERIOD_DAYS)


def _distinct(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", *_REQUEST_DEDUP_KEY).distinct()


def _request_error() -> Column:
    return when(isnull("symbol"), "missing_parameter").otherwise(parameter_error())
