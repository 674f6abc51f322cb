"""Models trained on data before a cutoff date and evaluated on data from that date onwards.

Features use earlier dates only. Their windows hold one row per symbol and date, so partition size
is bounded by the length of the history. Each job saves its model, predicts with the reloaded copy,
and overwrites a report table with the model path, its error and the error of a naive baseline.
"""

from collections.abc import Mapping
from datetime import date
from uuid import uuid4

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lag,
    lit,
    log,
    log1p,
    percentile_approx,
    sort_array,
    tanh,
    zeroifnull,
)

from wickwork.functions.clock import date_of
from wickwork.operators.candles import aggregate_daily_candles
from wickwork.operators.trades import filter_closed_trades, compute_strategy_results
from wickwork.sources.scratch import materialize
from wickwork.sources.store import Store
from wickwork.strategy import Strategy

# One cent, added to ranges to avoid log(0) and division by zero.
_MIN_RANGE = 0.01

# Wins are mostly noise, so regularize the coefficients as if by this many uninformative trades.
_PRIOR_TRADES = 200


def forecast_ranges(candles: DataFrame, cutoff: date, store: Store) -> DataFrame:
    """Return each symbol's actual, previous and predicted daily range from `cutoff` onwards.

    A symbol's usual range is based on trailing medians, which are robust to bad ticks. A linear
    regression predicts the log ratio of a day's range to the usual range, so one model fits symbols
    of any scale. Without training data, the forecast falls back to the usual range.
    """
    examples = _build_range_examples(candles)
    is_train = col("bar_date") < cutoff
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)

    model_path = None
    forecast = col("usual_range") - _MIN_RANGE
    if not train_df.isEmpty():
        estimator = LinearRegression(
            solver="normal", regParam=0.005, weightCol="weight"
        )
        model, model_path = _fit_and_reload(estimator, train_df, store)
        test_df = model.transform(test_df)
        forecast = col("usual_range") * exp("prediction") - _MIN_RANGE
    predicted_range = greatest(forecast, lit(0.0)).alias("predicted_range")
    predictions = test_df.select(
        "symbol", "bar_date", "actual_range", "previous_range", predicted_range
    )
    errors = {
        "model_absolute_error": F.abs(col("predicted_range") - col("actual_range")),
        "previous_range_absolute_error": F.abs(
            col("previous_range") - col("actual_range")
        ),
    }
    _write_model_report(store, "range_forecast_errors", model_path, predictions, errors)
    return predictions


def predict_wins(
    candles: DataFrame, strategy: Strategy, cutoff: date, store: Store
) -> DataFrame:
    """Return the win probability and outcome of each closed trade entered on or after `cutoff`.

    Fits a logistic regression on trades that exited before `cutoff`. Features include recent
    volatility, the previous day's price change and the change since its close. Without training
    data, the probability defaults to 0.5.
    """
    examples = _build_win_examples(candles, strategy)
    train_df = examples.filter(date_of("exit_time") < cutoff)
    test_df = examples.filter(date_of("entry_time") >= cutoff)

    train_count, win_rate = train_df.agg(
        count("*"), coalesce(avg("label"), lit(0.5))
    ).first()
    model_path = None
    win_probability = lit(win_rate)
    if train_count:
        reg_param = 0.05 + _PRIOR_TRADES / train_count
        estimator = LogisticRegression(family="binomial", regParam=reg_param, tol=1e-4)
        model, model_path = _fit_and_reload(estimator, train_df, store)
        test_df = model.transform(test_df)
        win_probability = vector_to_array("probability")[1]
    errors = {
        "model_squared_error": (win_probability - col("label")) ** 2,
        "constant_squared_error": (win_rate - col("label")) ** 2,
    }
    _write_model_report(store, "win_model_errors", model_path, test_df, errors)
    return test_df.select(
        "entry_bar_id", "symbol", "won", win_probability.alias("win_probability")
    )


def _build_range_examples(candles: DataFrame) -> DataFrame:
    """Build lagged `features` and a log range ratio `label` for every day except a symbol's first."""
    date_window = Window.partitionBy("symbol").orderBy("bar_date")
    weekday_window = Window.partitionBy("symbol", F.weekday("bar_date")).orderBy(
        "bar_date"
    )
    lag_features = {
        "previous_range": lag("actual_range").over(date_window),
        "last_week": _trailing_median("actual_range", date_window, 5),
        "last_month": _trailing_median("actual_range", date_window, 21),
        "same_weekday": _trailing_median("actual_range", weekday_window, 5),
    }
    daily_ranges = materialize(
        aggregate_daily_candles(candles)
        .select(
            "symbol", "bar_date", (col("top") - col("bottom")).alias("actual_range")
        )
        .withColumns(lag_features)
        .filter(isnotnull("previous_range"))
    )
    medians = array("last_week", "last_month", coalesce("same_weekday", "last_week"))

    def log_ratio(name: str) -> Column:
        return log((col(name) + _MIN_RANGE) / col("usual_range"))

    # These weights make squared error in the log ratio approximate absolute error in pips.
    label = log_ratio("actual_range")
    weight = col("usual_range") / greatest(F.abs(label), lit(0.02))
    features = _assemble_features(
        *map(log_ratio, lag_features), *_one_hot_weekday("bar_date")
    )
    return daily_ranges.withColumn(
        "usual_range", sort_array(medians)[1] + _MIN_RANGE
    ).withColumns({"features": features, "label": label, "weight": weight})


def _build_win_examples(candles: DataFrame, strategy: Strategy) -> DataFrame:
    """Build `features` known at entry time and a win/loss `label` for every closed trade."""
    date_window = Window.partitionBy("symbol").orderBy("bar_date")
    usual_range = (
        _trailing_median(col("top") - col("bottom"), date_window, 5) + _MIN_RANGE
    )
    daily_features = aggregate_daily_candles(candles).select(
        "symbol",
        "bar_date",
        usual_range.alias("usual_range"),
        lag("first_open").over(date_window).alias("previous_open"),
        lag("last_close").over(date_window).alias("previous_close"),
    )
    trades = materialize(
        filter_closed_trades(compute_strategy_results(candles, strategy))
        .withColumns(
            {"bar_date": date_of("entry_time"), "won": col("utility_pips") > 0}
        )
        .join(daily_features, ["symbol", "bar_date"])
    )
    features = _assemble_features(
        log1p("usual_range"),
        tanh((col("previous_close") - col("previous_open")) / col("usual_range")),
        tanh((col("open_price") - col("previous_close")) / col("usual_range")),
        *_one_hot_weekday("bar_date"),
    )
    return trades.withColumns(
        {"features": features, "label": col("won").cast("double")}
    )


def _trailing_median(column: Column | str, window: WindowSpec, num_rows: int) -> Column:
    return percentile_approx(column, 0.5).over(window.rowsBetween(-num_rows, -1))


def _one_hot_weekday(date_column: str) -> list[Column]:
    return [F.weekday(date_column) == weekday for weekday in range(1, 7)]


def _assemble_features(*columns: Column) -> Column:
    return array_to_vector(
        array(*(zeroifnull(column.cast("double")) for column in columns))
    )


def _fit_and_reload(
    estimator: Estimator, train_df: DataFrame, store: Store
) -> tuple[Model, str]:
    model = estimator.fit(train_df)
    model_path = f"{store.path}/models/{uuid4().hex}"
    model.save(model_path)
    return type(model).load(model_path), model_path


def _write_model_report(
    store: Store,
    name: str,
    model_path: str | None,
    predictions: DataFrame,
    errors: Mapping[str, Column],
) -> None:
    mean_errors = [
        avg(error.cast("double")).alias(metric) for metric, error in errors.items()
    ]
    report = predictions.agg(count("*").alias("predictions"), *mean_errors)
    store.table(name).replace(
        report.withColumn("model_path", lit(model_path).cast("string"))
    )
