"""Compare DataFrames with DuckDB query results by column names, types and unordered rows."""

import io
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager, redirect_stdout
from dataclasses import dataclass, field
from pathlib import Path
from typing import NamedTuple

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

from tests.building import settings


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return pa.table(connection.sql(sql))


def assert_same_result(actual_df: DataFrame, expected: pa.Table) -> None:
    actual = actual_df.toArrow()
    assert _columns(actual) == _columns(expected)

    float_cols = [
        column.name for column in expected.schema if pa.types.is_floating(column.type)
    ]
    actual_counts, expected_counts = (
        Counter(_iter_rows(table.drop_columns(float_cols)))
        for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"unexpected {unexpected[:3]}, missing {missing[:3]}"

    sort_keys = [
        (name, "ascending") for name in expected.column_names if name not in float_cols
    ]
    for name in float_cols:
        actual_values, expected_values = (
            table.sort_by(sort_keys)[name] for table in (actual, expected)
        )
        assert actual_values.is_null() == expected_values.is_null(), name
        np.testing.assert_allclose(
            actual_values, expected_values, rtol=1e-9, atol=1e-12, err_msg=name
        )


def _columns(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, str(column.type)) for column in table.schema]


def _iter_rows(table: pa.Table) -> zip:
    return zip(*(column.to_pylist() for column in table.columns))


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def _capture_materializations(note: Callable[[DataFrame], None]) -> Iterator[None]:
    """Call `note` on each DataFrame written or checkpointed within the context.

    Writes and checkpoints account for most of a job's execution.
    """

    def with_callback(method):
        def wrapper(df: DataFrame):
            note(df)
            return method(df)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            ClassicDataFrame, "checkpoint", with_callback(ClassicDataFrame.checkpoint)
        )
        patch.setattr(
            ClassicDataFrame,
            "write",
            property(with_callback(ClassicDataFrame.write.fget)),
        )
        yield


@contextmanager
def stored_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each DataFrame written or checkpointed within the context."""
    plans = []
    with _capture_materializations(lambda df: plans.append(get_physical_plan(df))):
        yield plans


class ScanMetrics(NamedTuple):
    folder: str
    files: int
    rows: int
    listed_files: int


@dataclass
class ExecutionMetrics:
    """Scan and shuffle metrics accumulated from executed Spark plans."""

    scans: list[ScanMetrics] = field(default_factory=list)
    shuffled_rows: int = 0

    def measure(self, df: DataFrame) -> None:
        with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
            plan = df.select("*")._jdf.queryExecution().executedPlan()
            plan.execute().count()
        self._add(plan)

    def scans_of(self, table_name: str) -> list[ScanMetrics]:
        return [scan for scan in self.scans if f"/{table_name}/" in scan.folder]

    def _add(self, node) -> None:
        def get_metric(name: str) -> int:
            return node.metrics().apply(name).value()

        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            self.shuffled_rows += get_metric("shuffleRecordsWritten")
        elif node_type == "FileSourceScanExec":
            file_index = node.relation().location()
            root_path = file_index.rootPaths().take(1).mkString()
            num_listed_files = len(file_index.inputFiles())
            self.scans.append(
                ScanMetrics(
                    root_path,
                    get_metric("numFiles"),
                    get_metric("numOutputRows"),
                    num_listed_files,
                )
            )
        for i in range(node.children().size()):
            self._add(node.children().apply(i))


@contextmanager
def measured_work() -> Iterator[ExecutionMetrics]:
    """Collect scan and shuffle metrics for all writes and checkpoints within the context."""
    metrics = ExecutionMetrics()
    with _capture_materializations(metrics.measure):
        yield metrics


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read by the first file scan in the physical plan."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
    scan = replanned_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()
