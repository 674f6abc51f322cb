"""Pairwise Pearson correlation of series over their shared observations.

A self-join would emit one row per pair and observation. Instead, observations are hashed into
buckets and reduced with matrix products, so only one row of sums per pair and bucket is shuffled.
Members are hashed into tiles, which keeps the matrices small regardless of the member count.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from wickwork.kernels.moments import pair_moments
from wickwork.sources.scratch import materialize

_SUMS = ("sum_a", "sum_b", "sum_aa", "sum_bb", "sum_ab")


def pairwise_correlation(
    df: DataFrame,
    member_col: str,
    observation_cols: Sequence[str],
    value_col: str,
    *,
    tile_members: int = 256,
    bucket_rows: int = 100_000,
) -> DataFrame:
    """Return `shared` and `correlation` for each member pair `a < b` with a common observation.

    `df` must have one integer value per member and observation. The sums are exact, so the
    correlation, rounded to six decimal places, is null if and only if either series is constant.
    """
    input_df = materialize(df.select(member_col, *observation_cols, value_col))
    row_count, member_count = input_df.agg(
        count("*"), count_distinct(member_col)
    ).first()
    num_tiles = max(1, ceil(member_count / tile_members))
    num_buckets = max(1, ceil(row_count / num_tiles / bucket_rows))

    member_type = input_df.schema[member_col].dataType.simpleString()
    sum_fields = ", ".join(f"{name} decimal(38,0)" for name in _SUMS)
    sums = (
        input_df.select(
            col(member_col).alias("member"),
            struct(*observation_cols).alias("observation"),
            col(value_col).cast("long").alias("value"),
            pmod(xxhash64(*observation_cols), lit(num_buckets)).alias("bucket"),
            pmod(F.hash(member_col), lit(num_tiles)).alias("tile"),
            explode(sequence(lit(0), lit(num_tiles - 1))).alias("partner"),
        )
        .withColumns(
            {"first": least("tile", "partner"), "second": greatest("tile", "partner")}
        )
        .drop("partner")
        .groupBy("bucket", "first", "second")
        .applyInArrow(
            pair_moments, f"a {member_type}, b {member_type}, shared long, {sum_fields}"
        )
        .groupBy("a", "b")
        .agg(*(F.sum(name).alias(name) for name in ("shared", *_SUMS)))
    )

    n, a, b, aa, bb, ab = map(col, ("shared", *_SUMS))
    covariance = (n * ab - a * b).cast("double")
    variance_product = (n * aa - a * a).cast("double") * (n * bb - b * b).cast("double")
    correlation = F.round(try_divide(covariance, sqrt(variance_product)), 6)
    return sums.select("a", "b", "shared", correlation.alias("correlation"))
