"""Export candle history as CSV files in the loader's input format.

An export is a folder of deliveries with one file per symbol and year, using the year as the
delivery id. Each export is written to a new numbered folder under the target and supersedes the
previous one only once complete, so readers never see partial output and failures are harmless:

    target/export-000002/delivery_id=2023/symbol=GOLD/part-00000-....csv
    target/export-000002/_complete

Nothing is deleted; `list_superseded_exports` lists what a retention job may remove.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, url_encode

from wickwork.functions.clock import FILE_ZONE, MARKET_ZONE, format_file_time_fields
from wickwork.functions.trading import PRICE_COLUMNS
from wickwork.operators.lines import FILE_KEY
from wickwork.sources.candle_files import add_line_numbers, read_deliveries
from wickwork.sources.filesystem import Folder

_EXPORT_FOLDER_PATTERN = re.compile(r"export-(\d+)")
_COMPLETION_MARKER = "_complete"


def export_history(
    candles: DataFrame,
    target_dir: str,
    *,
    file_zone: str = FILE_ZONE,
    market_zone: str = MARKET_ZONE,
) -> str:
    """Write all candles in load order to a new export under `target_dir` and return its path.

    Years are in the market time zone, and seconds are truncated. Ambiguous DST times resolve to
    their first occurrence, and times in a DST gap use the offset from before the transition.
    """
    folder = Folder(candles.sparkSession, target_dir)
    export_name = f"export-{max(_attempts(folder), default=0) + 1:06}"
    partition_columns = {
        "delivery_id": F.year("bar_time"),
        "symbol": url_encode("symbol"),
    }
    date_text, time_text = format_file_time_fields("bar_time", file_zone, market_zone)
    (
        candles.withColumns(partition_columns)
        .repartition(*FILE_KEY)
        .sortWithinPartitions(*FILE_KEY, "bar_id")
        .select(
            *FILE_KEY,
            date_text,
            time_text,
            *(col(c).cast("string") for c in PRICE_COLUMNS),
        )
        .withColumn("flag", lit(0))
        .write.partitionBy(*FILE_KEY)
        .csv(folder.path_of(export_name))
    )
    folder.write_text(f"{export_name}/{_COMPLETION_MARKER}", "")
    return folder.path_of(export_name)


def current_export(spark: SparkSession, target_dir: str) -> str:
    """Return the path of the latest completed export in `target_dir`."""
    folder = Folder(spark, target_dir)
    for export_name in reversed(_attempts(folder).values()):
        if folder.has(f"{export_name}/{_COMPLETION_MARKER}"):
            return folder.path_of(export_name)
    raise FileNotFoundError(f"no export has been completed in {target_dir}")


def list_superseded_exports(spark: SparkSession, target_dir: str) -> list[str]:
    """Return the paths of all exports older than the current one, including incomplete ones."""
    folder = Folder(spark, target_dir)
    current_path = current_export(spark, target_dir)
    paths = list(map(folder.path_of, _attempts(folder).values()))
    return paths[: paths.index(current_path)]


def read_exported_lines(spark: SparkSession, target_dir: str) -> DataFrame:
    """Read the lines of the current export, numbered from 1 within each file."""
    lines, _ = add_line_numbers(
        read_deliveries(spark, current_export(spark, target_dir))
    )
    year = col("delivery_id").cast("int").alias("bar_year")
    return lines.select("symbol", year, "line_no", "line_text")


def _attempts(folder: Folder) -> dict[int, str]:
    matches = filter(None, map(_EXPORT_FOLDER_PATTERN.fullmatch, folder.names()))
    return dict(sorted((int(match[1]), match[0]) for match in matches))
