"""Read and write candle CSV files as numbered lines.

A deliveries folder is partitioned as `delivery_id=<id>/symbol=<URL-encoded symbol>/`. The part
files in each partition, ordered by name, form one logical candle file, so large files can be
written and read in parallel.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    url_decode,
    url_encode,
    when,
)

from wickwork.operators.joins import broadcast_if_small
from wickwork.operators.lines import FILE_KEY
from wickwork.sources.filesystem import Folder
from wickwork.sources.scratch import checkpoint, materialize, new_scratch_path

_SPLIT_KEY = (*FILE_KEY, "part", "split_start")


def write_deliveries(lines: DataFrame, folder: str) -> None:
    """Write numbered lines partitioned by delivery and symbol. `folder` must not already exist."""
    encoded_lines = lines.withColumn("symbol", url_encode("symbol"))
    (
        encoded_lines.repartitionByRange(*FILE_KEY, "line_no")
        .sortWithinPartitions(*FILE_KEY, "line_no")
        .select(*FILE_KEY, "line_text")
        .write.partitionBy(*FILE_KEY)
        .text(folder, lineSep="\r\n")
    )


def write_scratch_deliveries(lines: DataFrame) -> str:
    """Write deliveries to a new scratch folder and return its path."""
    folder = new_scratch_path(lines.sparkSession, "deliveries")
    write_deliveries(lines, folder)
    return folder


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Read all lines from a deliveries folder."""
    if not any(
        name.startswith("delivery_id=") for name in Folder(spark, folder).names()
    ):
        return _empty_delivery_lines(spark, folder)
    return _read_delivery_lines(spark.read, folder)


def stream_parts(
    spark: SparkSession, folder: str, max_files_per_trigger: int
) -> DataFrame:
    """Stream each new part file's `path` and parent folder (`location`) without reading it."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.format("binaryFile").schema(schema)
    part_files = reader.load(
        folder,
        recursiveFileLookup=True,
        maxFilesPerTrigger=max_files_per_trigger,
        maxFileAge="36500d",
    )
    return _with_location(part_files)


def list_parts(spark: SparkSession, locations: Sequence[str]) -> DataFrame:
    """Return the `path` and `location` of every part file currently under `locations`."""
    reader = spark.read.format("binaryFile")
    return _with_location(
        reader.load(_escape_glob_paths(locations), recursiveFileLookup=True)
    )


def read_parts(spark: SparkSession, folder: str, paths: Sequence[str]) -> DataFrame:
    """Read lines from only the given part files in a deliveries folder."""
    return _read_delivery_lines(
        spark.read.option("basePath", folder), _escape_glob_paths(paths)
    )


def read_candle_file(
    spark: SparkSession, path: str, symbol: str, delivery_id: int = 1
) -> DataFrame:
    """Read one symbol's lines from a CSV file or a folder of part files."""
    raw_lines = spark.read.text(path, lineSep="\n")
    file_key = {"delivery_id": lit(delivery_id).cast("long"), "symbol": lit(symbol)}
    return _select_line_columns(raw_lines.withColumns(file_key))


def add_line_numbers(
    lines: DataFrame, is_bad: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Add a 1-based `line_no` within each file. `lines` must not have been filtered or shuffled.

    Returns the numbered lines with an `in_good_file` flag, and a summary with the `line_count`,
    `bad_lines` and `first_bad_line` of each input split.

    Each split is read in order by one task, so a line's number is its position in the split plus
    the line count of all preceding splits. Row IDs are materialized first because two scans may
    split the files differently. This also ensures any parsing applied to `lines` runs only once.
    """
    lines_with_id = materialize(
        lines.withColumn("_place", monotonically_increasing_id())
    )
    file_window = Window.partitionBy(*FILE_KEY)
    ordered_window = file_window.orderBy(
        _natural_sort_key("part"), "part", "split_start"
    )
    preceding_line_count = F.sum("line_count").over(ordered_window) - col("line_count")
    bad_row_id = when(lit(False) if is_bad is None else is_bad, col("_place"))
    split_stats = checkpoint(
        lines_with_id.groupBy(*_SPLIT_KEY)
        .agg(
            count("*").alias("line_count"),
            count(bad_row_id).alias("bad_lines"),
            F.min("_place").alias("first_place"),
            F.min(bad_row_id).alias("first_bad_place"),
        )
        .withColumn("_shift", preceding_line_count + 1 - col("first_place"))
        .withColumn("first_bad_line", col("first_bad_place") + col("_shift"))
        .withColumn("in_good_file", F.sum("bad_lines").over(file_window) == 0)
    )
    split_offsets = broadcast_if_small(
        split_stats.select(*_SPLIT_KEY, "_shift", "in_good_file")
    )
    numbered_lines = (
        lines_with_id.join(split_offsets, list(_SPLIT_KEY))
        .withColumn("line_no", col("_place") + col("_shift"))
        .drop("part", "split_start", "_place", "_shift")
    )
    return numbered_lines, split_stats


def _with_location(part_files: DataFrame) -> DataFrame:
    return part_files.select(
        "path", regexp_replace("path", "/[^/]*$", "").alias("location")
    )


def _escape_glob_paths(paths: Sequence[str]) -> list[str]:
    """Escape glob metacharacters so that Spark treats the paths literally."""
    return [re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", path) for path in paths]


def _natural_sort_key(name: str) -> Column:
    """Build a sort key with zero-padded numbers, so that part 9 sorts before part 10."""
    padded = regexp_replace(name, r"\d+", "0" * 20 + "$0")
    return regexp_replace(padded, r"\d*(\d{20})", "$1")


def _read_delivery_lines(reader: DataFrameReader, paths: str | list[str]) -> DataFrame:
    schema = "value string, delivery_id bigint, symbol string"
    lines = _select_line_columns(reader.schema(schema).text(paths, lineSep="\n"))
    return lines.withColumn("symbol", coalesce(url_decode("symbol"), lit("")))


def _empty_delivery_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return an empty DataFrame of lines, or raise ValueError if `folder` contains data files.

    Partition discovery cannot supply the key columns for an empty folder, so they are added here.
    """
    lines = read_candle_file(spark, folder, symbol="")
    if lines.inputFiles():
        raise ValueError(
            f"{folder} has files, but no delivery_id=<id>/symbol=<symbol> folders"
        )
    return lines


def _select_line_columns(raw_lines: DataFrame) -> DataFrame:
    line = col("value")
    line_without_cr = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    return raw_lines.select(
        *FILE_KEY,
        col("_metadata.file_name").alias("part"),
        col("_metadata.file_block_start").alias("split_start"),
        line_without_cr.alias("line_text"),
    )
