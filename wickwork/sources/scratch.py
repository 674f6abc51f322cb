"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wickwork.sources.filesystem import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory in local mode only."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
    )


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path, cleaned up with the active `scratch_scope` or on application exit."""
    return f"{_scope_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so they do not accumulate in long-running jobs."""
    folder = TemporaryFolder(spark, get_shared_folder(spark))
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write `df` to a scratch Parquet table and read it back, which allows column pruning."""
    return _write_and_read_parquet(new_scratch_path(df.sparkSession, "rows"), df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `build_df`, then delete its intermediate scratch tables."""
    path = new_scratch_path(spark, "rows")
    with scratch_scope(spark):
        return _write_and_read_parquet(path, build_df())


def checkpoint(df: DataFrame) -> DataFrame:
    """Write `df` to a reliable checkpoint. Faster than `materialize` for summary tables."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_get_application_folder(spark))
    return df.checkpoint()


def checkpoint_compacted(df: DataFrame) -> DataFrame:
    """Rebalance and checkpoint a small subset of a large table, avoiding a tiny file per split."""
    return checkpoint(df.hint("rebalance"))


def _write_and_read_parquet(path: str, df: DataFrame) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_application_folder(spark: SparkSession) -> str:
    parent = get_shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, parent)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = TemporaryFolder(spark, parent).path
    return _application_folders[cache_key]
