import os
from collections.abc import Iterator
from itertools import count

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tests.building import settings, write_table
from wickwork import Store, build_session
from wickwork.operators.joins import BROADCAST_ROWS_SETTING
from wickwork.operators.ordered import MIN_SLICE_ROWS_SETTING
from wickwork.streaming.feeds import stream_table


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a SparkSession in a time zone with DST to expose session time zone dependencies."""
    return build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.log.level": "OFF",
        },
    )


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    """Force the large-table code paths: split groups into slices and disable broadcast hints."""
    with settings(spark, {MIN_SLICE_ROWS_SETTING: "1", BROADCAST_ROWS_SETTING: "0"}):
        yield


@pytest.fixture
def feed(spark, tmp_path):
    """`feed(table, *rows)` appends a file to an input table and returns the table as a stream."""
    file_counter = count()

    def append_file(table, *rows):
        write_table(
            tmp_path / f"{table}.parquet" / f"{next(file_counter)}.parquet", table, rows
        )
        return stream_table(spark, str(tmp_path), table)

    return append_file
