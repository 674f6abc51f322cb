"""Stream input tables for backfills and for testing streaming jobs on historical data."""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, format_string, spark_partition_id
from pyspark.sql.streaming import DataStreamWriter

from wickwork.sources.datasets import SCHEMAS
from wickwork.sources.filesystem import Folder
from wickwork.sources.scratch import new_scratch_path
from wickwork.streaming.runner import run_available_now

_BYTES_PER_CORE_AND_BATCH = 128 * 2**20
_ROWS_PER_FILE = 500_000


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as an unordered stream, including any files added later."""
    # The file source requires a directory or a glob; the braces turn the path into a glob.
    path = f"{data_dir}/{{{name}.parquet}}"
    batch_bytes = spark.sparkContext.defaultParallelism * _BYTES_PER_CORE_AND_BATCH
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(path)


def replay_in_order(
    df: DataFrame,
    order_cols: Sequence[str],
    build_writer: Callable[[DataFrame], DataStreamWriter],
    min_batches: int = 2,
) -> None:
    """Replay `df` through a streaming job in micro-batches ordered by `order_cols`.

    The file source orders files by modification time, which cannot be set on object stores. Each
    range of rows is therefore exposed to the stream only after the previous one has been processed.
    """
    spark = df.sparkSession
    staging_dir = Folder(spark, new_scratch_path(spark, "replay"))
    num_cores = spark.sparkContext.defaultParallelism
    num_files = ceil(df.count() / _ROWS_PER_FILE)
    if num_files:
        files_per_batch = num_cores if num_files > 1 else 1
        num_partitions = max(min_batches, ceil(num_files / num_cores)) * files_per_batch
        batch_id = format_string("%09d", floor(spark_partition_id() / files_per_batch))
        staged_df = df.repartitionByRange(num_partitions, *order_cols).withColumn(
            "held", batch_id
        )
        staged_df.write.partitionBy("held").parquet(staging_dir.path)
    else:
        # One empty batch lets the job create its tables.
        df.write.parquet(staging_dir.path_of("held=0"))

    reader = spark.readStream.schema(df.schema).option("maxFileAge", "36500d")
    writer = build_writer(reader.parquet(staging_dir.path_of("released-*")))
    for name in staging_dir.names():
        if name.startswith("held="):
            staging_dir.rename(name, name.replace("held=", "released-"))
            run_available_now(writer)
