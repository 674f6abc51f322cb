"""Streaming jobs that update the candle history from delivered files and staged rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from wickwork.functions.clock import parse_market_time, is_valid_file_time
from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.operators.candles import MINUTE_KEY
from wickwork.operators.lines import FILE_KEY
from wickwork.plans.loading import prepare_files
from wickwork.sources.candle_files import list_parts, read_parts, stream_parts
from wickwork.sources.datasets import PRICE_FIELDS
from wickwork.sources.scratch import checkpoint
from wickwork.sources.store import Store, Table
from wickwork.streaming.runner import (
    MINUTE_TIMELINE,
    upsert_minutes,
    for_each_batch,
    minute_table,
)

_INGESTED_SCHEMA = (
    "delivery_id bigint, symbol string, id bigint, bar_time timestamp_ntz, "
    f"{PRICE_FIELDS}, pips decimal(7,2)"
)


def ingested_table(store: Store) -> Table:
    """Return the table of candles from all files accepted by `ingest_files`."""
    return store.table("ingested_candles")


def ingest_files(
    input_dir: str, store: Store, parts_per_batch: int = 5000
) -> DataStreamWriter:
    """Append each valid file delivered to `input_dir` to `ingested_candles`, exactly once.

    Rejected files are recorded in `refused_deliveries`. The first micro-batch to see any part of a
    multipart file reads all parts present at that time, so processing a backlog never splits a
    file across batches. A part that arrives later is rejected with status `late` and identified in
    `late_part`; to load it, redeliver the whole file under a new ID.
    """
    spark = store.spark
    rejected_table = store.table("refused_deliveries")

    def ingest_batch(batch_df: DataFrame, label: str) -> None:
        claimed_parts = _claim_parts(
            batch_df, store.table("handled_parts"), label
        ).collect()
        if on_time_paths := [part.path for part in claimed_parts if not part.is_late]:
            prepared = prepare_files(read_parts(spark, input_dir, on_time_paths))
            null_part = lit(None).cast("string")
            rejected_table.append(
                prepared.refused.withColumn("late_part", null_part), label=label
            )
            ingested_table(store).append(prepared.rows, label=label)
        if late_paths := [part.path for part in claimed_parts if part.is_late]:
            rejected_table.append(
                _build_late_parts_report(read_parts(spark, input_dir, late_paths)),
                label=f"{label}_late",
            )

    ingested_table(store).create_if_missing(_INGESTED_SCHEMA)
    return for_each_batch(
        stream_parts(spark, input_dir, parts_per_batch), store, "ingest", ingest_batch
    )


def _claim_parts(batch_df: DataFrame, claims_table: Table, label: str) -> DataFrame:
    """Claim and return all parts of new files and any late parts of known files for this batch.

    Claims are persisted before any part is read, so a retried batch processes the same parts even
    if more have arrived since.
    """
    if not claims_table.has_label(label):
        parts_df, new_df = batch_df.limit(0).withColumn("is_late", lit(True)), batch_df
        if claims_table.exists():
            claimed_df = claims_table.read()
            unclaimed_df = checkpoint(batch_df.join(claimed_df, "path", "left_anti"))
            late_df = unclaimed_df.join(claimed_df, "location", "left_semi")
            parts_df = late_df.select("path", "location", lit(True).alias("is_late"))
            new_df = unclaimed_df.join(claimed_df, "location", "left_anti")
        if locations := [
            row.location for row in new_df.select("location").distinct().collect()
        ]:
            available_df = list_parts(batch_df.sparkSession, locations)
            parts_df = parts_df.union(available_df.withColumn("is_late", lit(False)))
        claims_table.append(
            parts_df.withColumn("batch", lit(label)).hint("rebalance"), label=label
        )
    return claims_table.read(col("batch") == label)


def _build_late_parts_report(lines_df: DataFrame) -> DataFrame:
    """Return one row per late part, with the `build_file_report` columns plus `late_part`."""
    zero = lit(0).cast("long")
    return (
        lines_df.groupBy(*FILE_KEY, "part")
        .count()
        .select(
            *FILE_KEY,
            lit("late").alias("status"),
            col("count").alias("line_count"),
            zero.alias("bad_lines"),
            lit(None).cast("long").alias("first_bad_line"),
            zero.alias("rows_loaded"),
            col("part").alias("late_part"),
        )
    )


def latest_candles_table(store: Store) -> Table:
    """Return the `upsert_staged` target table: each candle's latest version and version count."""
    return minute_table(store, "newest_candles")


def read_latest_candles(store: Store) -> DataFrame:
    """Read `latest_candles_table` without its internal lookup columns."""
    return MINUTE_TIMELINE.read(latest_candles_table(store))


def upsert_staged(staged_df: DataFrame, store: Store) -> DataStreamWriter:
    """Upsert the row with the highest `row_id` per symbol and minute into `newest_candles`.

    Rows may arrive in any order. Each row with an unparseable timestamp is appended to
    `unreadable_rows` without deduplication.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        has_valid_time = is_valid_file_time("date_text", "hour_text")
        store.table("unreadable_rows").append(
            batch_df.filter(~has_valid_time), label=label
        )
        versions = batch_df.filter(has_valid_time).withColumns(
            {
                "bar_time": parse_market_time("date_text", "hour_text"),
                "versions": lit(1),
            }
        )
        upsert_minutes(
            latest_candles_table(store),
            _merge_versions(versions),
            _merge_versions,
            label,
        )

    return for_each_batch(staged_df, store, "staged", upsert_batch)


def _merge_versions(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*MINUTE_KEY).agg(
        F.max("row_id").alias("row_id"),
        *(max_by(price_col, "row_id").alias(price_col) for price_col in PRICE_COLUMNS),
        F.sum("versions").alias("versions"),
    )
