"""SparkSession setup for the CLI and scripts. The library itself works with any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A backtest runs more distinct stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Table size checks use a limit, which by default runs successive jobs of 1, 4, 16, ... tasks.
    "spark.sql.limit.initialNumPartitions": "32",
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A byte limit makes Spark measure the Arrow batch after every row, which for candles costs more
# than the exit search itself. The row limit is sufficient for narrow rows.
_NARROW_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**31 - 1)}
# Keep text batches small, because each task holds several off-heap copies of a batch.
_WIDE_ROW_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def build_session(
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    *,
    wide_rows: bool = False,
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is left to `spark-submit`.

    Set `wide_rows` if the session will send long strings or other large values to Python.
    """
    defaults = DEFAULT_SETTINGS | (
        _WIDE_ROW_SETTINGS if wide_rows else _NARROW_ROW_SETTINGS
    )
    builder = SparkSession.builder.appName("wickwork")
    if master:
        builder = builder.master(master)
    return builder.config(map={**defaults, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which serves as a proxy for data size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
