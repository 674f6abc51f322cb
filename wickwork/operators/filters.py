"""Filter on expensive derived columns without predicate pushdown."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, when


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter like `df.filter(condition)`, but only after the columns of `df` are computed.

    Spark pushes a filter below projections by inlining each column's full expression at every
    reference. Exploding a single-element or null array keeps the same rows and is not pushed down.
    """
    return df.withColumn("_kept", explode(when(condition, lit([True])))).drop("_kept")
