"""Join helpers that stay safe when a table turns out larger or more skewed than expected."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, isnotnull, lit, struct, xxhash64

from wickwork.operators.ordered import OrderedGroups, running_last
from wickwork.sources.scratch import checkpoint

BROADCAST_ROWS_SETTING = "spark.wickwork.maxBroadcastRows"
_DEFAULT_BROADCAST_ROWS = "500000"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's maximum row count for broadcasting a narrow table."""
    return int(spark.conf.get(BROADCAST_ROWS_SETTING, _DEFAULT_BROADCAST_ROWS))


def broadcast_if_small(df: DataFrame, at_most: int | None = None) -> DataFrame:
    """Add a broadcast hint to a narrow table within the row limit; otherwise return it unchanged.

    Triggers a count unless `at_most` provides a known upper bound on the number of rows.
    """
    limit = get_broadcast_limit(df.sparkSession)
    return (
        broadcast(df) if (df.count() if at_most is None else at_most) <= limit else df
    )


def materialize_lookup(summary: DataFrame) -> DataFrame:
    """Checkpoint a summary and broadcast it if small, to avoid shuffling the join's large side."""
    return broadcast_if_small(checkpoint(summary))


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    *,
    at: str,
    order: Sequence[str],
) -> DataFrame:
    """Add a `match` struct with the latest history row for the same keys at or before each probe.

    The probe's `at` column is compared with the first `order` column; the others break ties. Both
    sides are unioned and sorted, avoiding a range join. `match` is null if no row qualifies.
    """
    time_col, *tiebreakers = order
    versions = history.filter(isnotnull(time_col)).select(
        *keys,
        col(time_col).alias(at),
        lit(False).alias("_is_probe"),
        *(col(name).alias(f"_tie_{name}") for name in tiebreakers),
        struct(*(name for name in history.columns if name not in keys)).alias("match"),
    )
    salt_columns = {f"_tie_{name}": xxhash64(*probes.columns) for name in tiebreakers}
    combined = probes.withColumns({"_is_probe": lit(True), **salt_columns}).unionByName(
        versions, allowMissingColumns=True
    )
    return (
        OrderedGroups.of(combined, keys, [at, "_is_probe", *salt_columns])
        .running(match=running_last(col("match")))
        .rows.filter("_is_probe")
        .select(*probes.columns, "match")
    )


def cross_join_keys(row_keys: DataFrame, column_keys: DataFrame) -> DataFrame:
    """Return every combination of row key and column key, one row per report cell.

    Both inputs are key lists, such as symbols and strategies. The Cartesian product is intentional.
    """
    return row_keys.crossJoin(broadcast_if_small(column_keys))
