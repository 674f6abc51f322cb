"""Helpers for building small test inputs and collecting results as plain Python values."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickwork.sources.datasets import SCHEMAS
from wickwork.sources.filesystem import Folder

parse_timestamp = datetime.fromisoformat


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table from rows, where `schema` is a DDL string or an input table name.

    Timestamps may be given as ISO strings, and decimals as plain numbers.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))

    def coerce(value, field: pa.Field):
        if value is not None and pa.types.is_decimal(field.type):
            return Decimal(str(value))
        return (
            parse_timestamp(value)
            if isinstance(value, str) and pa.types.is_timestamp(field.type)
            else value
        )

    records = [
        {f.name: coerce(v, f) for v, f in zip(row, arrow_schema, strict=True)}
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_table(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples, optionally selecting only the given columns."""
    selected_df = df.select(*(columns or df.columns))
    return list(
        map(
            tuple,
            selected_df.coalesce(1)
            .sortWithinPartitions(*selected_df.columns)
            .collect(),
        )
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_write(table: str, skip: int = 0) -> Iterator[None]:
    """Inject a failure after a table's data files are written but before they are committed."""
    original_write_text = Folder.write_text
    write_counter = count()

    def write_or_fail(folder: Folder, name: str, text: str) -> None:
        if Path(folder.path).name == table and next(write_counter) >= skip:
            raise OSError("stopped by the test")
        original_write_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write_text", write_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
