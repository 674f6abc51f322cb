"""Candle file ingestion. Each file loads atomically, and a rejected file does not block others."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    convert_timezone,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from wickwork.functions.clock import FILE_ZONE, MARKET_ZONE, parse_market_time
from wickwork.functions.trading import (
    CANDLE_PRICE_TYPE,
    PIP_TOTAL_TYPE,
    PRICE_COLUMNS,
    candle_range,
)
from wickwork.operators.candles import MINUTE_KEY, clustered_by_time
from wickwork.operators.joins import materialize_lookup
from wickwork.operators.lines import (
    FIELDS,
    FILE_KEY,
    bad_lines,
    validate_lines,
    build_file_report,
    parse_lines,
    merge_partial_reports,
)
from wickwork.operators.ordered import add_row_numbers
from wickwork.sources.candle_files import add_line_numbers
from wickwork.sources.scratch import checkpoint, materialize
from wickwork.sources.store import Layout, Store, Table


class LoadError(ValueError):
    """Raised when a required file fails validation."""


class ValidatedFiles(NamedTuple):
    """Rows from the accepted files and a report on all files (see `build_file_report`)."""

    rows: DataFrame
    report: DataFrame

    @property
    def refused(self) -> DataFrame:
        return self.report.filter(col("status") == "error")

    @property
    def accepted(self) -> DataFrame:
        return self.report.filter(col("status") == "done")


def load_files(
    lines: DataFrame, store: Store, price_type: str = CANDLE_PRICE_TYPE
) -> ValidatedFiles:
    """Validate raw file lines, then overwrite the `loaded_rows` and `load_report` tables."""
    validated = _validate_files(parse_lines(lines, price_type))
    with store.replacing() as publish:
        rows = publish("loaded_rows", validated.rows.select(*FILE_KEY, "id", *FIELDS))
        report = publish("load_report", validated.report)
    return ValidatedFiles(rows, report)


def prepare_files(
    lines: DataFrame,
    *,
    price_type: str = CANDLE_PRICE_TYPE,
    file_zone: str = FILE_ZONE,
    market_zone: str = MARKET_ZONE,
) -> ValidatedFiles:
    """Parse lines into candles in market time, rejecting files with invalid lines or timestamps."""
    bar_time = parse_market_time("date_text", "hour_text", file_zone, market_zone)
    validated = _validate_files(
        parse_lines(lines, price_type)
        .withColumn("bar_time", bar_time)
        .withColumn("fault", coalesce("fault", when(isnull("bar_time"), "bad_time")))
        .drop("date_text", "hour_text", "delete_flag")
    )
    pips = candle_range().alias("pips")
    candles = validated.rows.select(*FILE_KEY, "id", "bar_time", *PRICE_COLUMNS, pips)
    return ValidatedFiles(candles, validated.report)


def candle_table(store: Store) -> Table:
    """Return the `candles` table, laid out by `clustered_by_time`. IDs start at 1 per symbol."""
    return store.table("candles", key=["symbol"], layout=Layout(clustered_by_time))


def store_history(files: ValidatedFiles, store: Store) -> int:
    """Overwrite each symbol's history with the output of `prepare_files` (one file per symbol).

    Returns the number of candles. Raises `LoadError` without writing if any file was rejected.
    """
    if rejected := files.refused.first():
        raise LoadError(
            f"{rejected.symbol}: {rejected.bad_lines} of {rejected.line_count} lines are bad, "
            f"the first being line {rejected.first_bad_line}"
        )
    candle_table(store).upsert(files.rows.withColumnRenamed("id", "bar_id"))
    return files.report.agg(F.sum("rows_loaded")).first()[0] or 0


def rebuild_history(
    lines: DataFrame,
    store: Store,
    *,
    price_type: str = CANDLE_PRICE_TYPE,
    file_zone: str = FILE_ZONE,
    market_zone: str = MARKET_ZONE,
) -> ValidatedFiles:
    """Merge each symbol's overlapping files and atomically overwrite `candles` and `refused_files`.

    Candles are deduplicated per minute, keeping the last line of the latest delivery, and assigned
    IDs in time order. Both steps use the file time zone, which unlike the market time zone never
    repeats an hour.
    """
    files = prepare_files(
        lines, price_type=price_type, file_zone=file_zone, market_zone=file_zone
    )
    latest = F.max(struct("delivery_id", "id", *PRICE_COLUMNS, "pips")).alias("newest")
    deduplicated = materialize(
        files.rows.groupBy(*MINUTE_KEY)
        .agg(latest)
        .select(*MINUTE_KEY, "newest.*")
        .drop("id")
    )
    market_time = convert_timezone(lit(file_zone), lit(market_zone), "bar_time")
    history = (
        add_row_numbers(deduplicated, ["symbol"], ["bar_time"])
        .withColumn("bar_time", market_time)
        .select(*files.rows.columns)
        .withColumnRenamed("id", "bar_id")
    )
    with store.replacing() as publish:
        publish("refused_files", files.refused)
        return ValidatedFiles(
            publish("candles", clustered_by_time(history)), files.report
        )


def quarantine_lines(lines: DataFrame, store: Store) -> DataFrame:
    """Overwrite the `quarantined_lines` table with the numbered lines that fail validation."""
    invalid_lines = bad_lines(lines).select(*FILE_KEY, "line_no", "reason", "line_text")
    return store.table("quarantined_lines").replace(invalid_lines.hint("rebalance"))


def reload_symbols(lines: DataFrame, store: Store) -> DataFrame:
    """Replace each symbol's rows in the `current_rows` table with its latest valid file.

    Loading deliveries sequentially would end with that file, so only it is written, and only if it
    is newer than the stored delivery. Returns a summary of the stored rows and the number of later
    files that failed, for each symbol in `lines`.
    """
    table = store.table("current_rows", key=["symbol"])
    report = checkpoint(build_file_report(validate_lines(lines)))
    latest_valid = _get_latest_deliveries(report.filter(col("status") == "done"))
    if table.exists():
        existing = _get_latest_deliveries(table.read())
        latest_valid = _get_latest_deliveries(latest_valid.union(existing)).subtract(
            existing
        )
    lines_to_load = lines.join(
        materialize_lookup(latest_valid), list(FILE_KEY), "left_semi"
    )
    table.upsert(parse_lines(lines_to_load).select(*FILE_KEY, "line_no", *FIELDS))

    stored_summary = (
        table.read()
        .groupBy("symbol")
        .agg(
            F.max("delivery_id").alias("held_id"),
            count("*").alias("stored_rows"),
            F.sum("bar_close").cast(PIP_TOTAL_TYPE).alias("close_sum"),
        )
    )
    is_newer = isnull("held_id") | (col("delivery_id") > col("held_id"))
    return (
        report.join(stored_summary, "symbol", "left")
        .groupBy("symbol", "held_id", "stored_rows", "close_sum")
        .agg(count_if(is_newer).alias("failed_since"))
        .withColumnRenamed("held_id", "delivery_id")
        .fillna({"stored_rows": 0})
    )


def _validate_files(parsed: DataFrame) -> ValidatedFiles:
    lines, partial_reports = add_line_numbers(
        parsed.drop("line_text"), is_bad=isnotnull("fault")
    )
    accepted = lines.filter("in_good_file")
    return ValidatedFiles(
        accepted.withColumnRenamed("line_no", "id"),
        merge_partial_reports(partial_reports),
    )


def _get_latest_deliveries(files: DataFrame) -> DataFrame:
    return files.groupBy("symbol").agg(F.max("delivery_id").alias("delivery_id"))
