"""A forward as-of join with a price condition, which Spark does not support natively.

As a plain join, finding the first later point that reaches a price level compares every probe with
every point in its series. Instead, probes and points are shuffled together, sorted, and matched in
one pass at logarithmic cost per row, regardless of the distance to the match or whether rank order
agrees with position order.

A large series is split into slices by position, so it does not have to fit in one task:

1. Each slice matches its own probes and emits its *records*, the points that set a new high or
   low in rank order. No other point can be the first hit for a probe from an earlier slice.
2. A probe is unresolved if later slices reach its level and hold a lower rank than any local hit.
3. The records are split into *bands* by rank. A *cell* holds the price extremes of one slice in one
   band, so the cells identify exactly which band contains a probe's first hit.
4. Each unresolved probe is routed to that band. If there are few records, they are broadcast instead.

Each row is therefore shuffled at most about twice, regardless of prices, levels and rank order.
Unresolved probes need an extra shuffle only if the cells are also too numerous to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import ge, le, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    desc_nulls_first,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from wickwork.kernels.reach import answer_probes_from_table, answer_probes
from wickwork.operators.joins import get_broadcast_limit
from wickwork.operators.ordered import (
    SLICE,
    UNSLICED,
    OrderedGroups,
    get_min_slice_rows,
)
from wickwork.session import get_shuffle_partitions
from wickwork.sources.scratch import checkpoint, materialize

# Like slice boundaries, a table with this many rows per shuffle partition can always be broadcast.
SUMMARIES_PER_PARTITION = 64

_BAND, _SHARE = "_band", "_share"
_PROBES_PER_COPIED_POINT = 4
_EXTREMES = {"high": F.max, "low": F.min}
_NEAREST_LEVELS = {"high": F.min, "low": F.max}
_REACHES = {"high": ge, "low": le}


def join_first_hit(
    probes: DataFrame,
    points: DataFrame,
    series: Sequence[str],
    *,
    start: str,
    upper: Column,
    lower: Column | None = None,
    rank_by: Sequence[str],
) -> DataFrame:
    """Join each probe to the first point in its series that reaches one of its price levels.

    `points` has the `series` columns, `position`, `high`, `low` (only with `lower`) and any others.
    A point qualifies if `position >= start` and either `high >= upper` or `low <= lower`. The
    columns of the first by `rank_by` are added as `hit_<name>`, null if there is no match. Nulls
    satisfy no comparison. Prices are cast to double, which is exact up to 15 significant digits.
    """
    levels = {"high": upper} if lower is None else {"high": upper, "low": lower}
    point_fields = [field for field in points.schema if field.name not in series]
    probe_aliases = {
        name: f"_probe_{name}"
        for name in probes.columns
        if name not in (*series, start)
    }

    point_rows = points.filter(isnotnull("position")).withColumns(
        {
            **{side: col(side).cast("double") for side in levels},
            "is_point": lit(True),
            "_tie": xxhash64(*rank_by),
        }
    )
    probe_rows = probes.select(
        *series,
        col(start).alias("position"),
        *(level.cast("double").alias(side) for side, level in levels.items()),
        lit(False).alias("is_point"),
        xxhash64(start, *probe_aliases).alias("_tie"),
        *(col(name).alias(alias) for name, alias in probe_aliases.items()),
    )
    combined = point_rows.unionByName(probe_rows, allowMissingColumns=True)
    groups = OrderedGroups.of(combined, series, ["position", "is_point", "_tie"])
    rows = groups.partitioned(groups.sliced.drop("_tie"))

    search = _Search(
        list(series), list(rank_by), list(levels), [f.name for f in point_fields]
    )
    probe_columns = [*series, "position", *probe_aliases.values()]
    if groups.is_cut:
        slice_results = search.per(SLICE).run(
            rows, [*probe_columns, *levels, SLICE, "is_point"], with_records=True
        )
        is_needed = ~col("is_point") | (col(SLICE) > 0)
        results = _search_across_slices(
            materialize(slice_results.filter(is_needed)), search
        )
    else:
        results = search.run(rows, probe_columns)
    return (
        results.select(*probe_columns, "hit")
        .toDF(*series, start, *probe_aliases, "hit")
        .select(
            *probes.columns,
            *(
                col("hit")[f.name].cast(f.dataType).alias(f"hit_{f.name}")
                for f in point_fields
            ),
        )
    )


@dataclass(frozen=True)
class _Search:
    """Join strategies that add `hit`, a struct of the matched `point_columns`, to each probe."""

    keys: list[str]
    rank_by: list[str]
    sides: list[str]
    point_columns: list[str]

    def per(self, key: str) -> "_Search":
        return replace(self, keys=[*self.keys, key])

    def rank_of(self, point: str) -> Column:
        """Return the point's `rank_by` fields as a struct, or null if the point is null."""
        return when(
            isnotnull(point), struct(*(f"{point}.{name}" for name in self.rank_by))
        )

    def reaches(self, prices: Column, levels: Column) -> Column:
        """Check whether the `prices` struct reaches the `levels` struct on either side."""
        return reduce(
            or_, (_REACHES[side](prices[side], levels[side]) for side in self.sides)
        )

    def run(
        self, rows: DataFrame, kept: list[str], with_records: bool = False
    ) -> DataFrame:
        """Search a union of probes and points. All rows for a key must be in one partition."""
        kernel = partial(
            answer_probes, **self._columns(kept), with_records=with_records
        )
        order = *self.keys, desc_nulls_first("position"), desc("is_point")
        return rows.sortWithinPartitions(*order).mapInArrow(
            kernel, self._schema(rows, kept)
        )

    def in_place(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Search by broadcasting `points`, which must pass `_is_small`. Probes are not shuffled."""
        rows = _union_probes_and_points(probes, points)
        columns = self._columns(probes.columns)
        broadcast_points = rows.sparkSession.sparkContext.broadcast(
            rows.filter("is_point").toArrow()
        )
        return rows.filter(~col("is_point")).mapInArrow(
            lambda batches: answer_probes_from_table(
                broadcast_points.value, batches, **columns
            ),
            self._schema(rows, probes.columns),
        )

    def in_shares(self, probes: DataFrame, points: DataFrame) -> DataFrame:
        """Search with salted keys. Assumes few keys per slice, each with points that fit one task.

        A single price spike may match most probes, so the probes of a hot key are salted, and the
        points that reach any of the key's levels are replicated to each salt. Both inputs are
        read twice.
        """
        rows = _union_probes_and_points(probes, points)
        is_point = col("is_point")
        min_rows = greatest(
            count_if(is_point), lit(get_min_slice_rows(rows.sparkSession))
        )
        required_salts = ceil(
            count_if(~is_point) / (_PROBES_PER_COPIED_POINT * min_rows)
        )
        nearest_levels = (
            _NEAREST_LEVELS[s](when(~is_point, col(s))).alias(s) for s in self.sides
        )
        key_aggs = required_salts.alias("_shares"), struct(*nearest_levels).alias(
            "_nearest"
        )
        key_stats = checkpoint(rows.groupBy(*self.keys).agg(*key_aggs))

        num_salts = col("_shares")
        probe_salt = array(pmod(xxhash64(*probes.columns), num_salts))
        salts = when(is_point, sequence(lit(0), num_salts - 1)).otherwise(probe_salt)
        salted = (
            rows.join(broadcast(key_stats.filter(num_salts > 0)), self.keys)
            .filter(~is_point | self.reaches(struct(*self.sides), col("_nearest")))
            .select(*rows.columns, explode(salts).alias(_SHARE))
            .repartition(*self.keys, _SHARE)
        )
        return self.per(_SHARE).run(salted, probes.columns)

    def _columns(self, kept: list[str]) -> dict[str, list[str]]:
        return {
            "group_by": self.keys,
            "rank_by": self.rank_by,
            "probe_columns": kept,
            "point_columns": self.point_columns,
        }

    def _schema(self, rows: DataFrame, kept: list[str]) -> StructType:
        return rows.select(
            *kept, struct(*self.point_columns).alias("hit")
        ).schema.toNullable()


def _search_across_slices(slice_results: DataFrame, search: _Search) -> DataFrame:
    """Return the probes, replacing each local `hit` if a later slice has a better-ranked match."""
    resolved, unresolved = _split_unresolved(slice_results, search)
    if unresolved.isEmpty():
        return resolved
    probes = unresolved.withColumnRenamed("hit", "_own")
    records = slice_results.filter("is_point").select(*search.keys, SLICE, "hit.*")
    if _is_small(records):
        results = search.in_place(probes, records)
    else:
        rank_groups = OrderedGroups.of(
            records.withColumnRenamed(SLICE, "_home"), search.keys, search.rank_by
        )
        banded = rank_groups.sliced.withColumnRenamed(SLICE, _BAND).withColumnRenamed(
            "_home", SLICE
        )
        results = search.per(_BAND).in_shares(
            materialize(_route_probes(probes, banded, search)), banded
        )

    keep_local_hit = isnull("hit") | (search.rank_of("_own") <= search.rank_of("hit"))
    best_hit = when(keep_local_hit, col("_own")).otherwise(col("hit"))
    return resolved.unionByName(
        results.withColumn("hit", best_hit).select(resolved.columns)
    )


def _split_unresolved(
    slice_results: DataFrame, search: _Search
) -> tuple[DataFrame, DataFrame]:
    """Split probes into those no later slice can improve and the rest, using per-slice bounds."""
    slice_key = [*search.keys, SLICE]
    descending_window = Window.partitionBy(*search.keys).orderBy(desc(SLICE))
    later_slices = descending_window.rowsBetween(Window.unboundedPreceding, -1)

    def aggregate_later_records(agg_fn, value: Column) -> Column:
        return agg_fn(agg_fn(when(col("is_point"), value))).over(later_slices)

    bounds = struct(
        aggregate_later_records(F.min, search.rank_of("hit")).alias("rank"),
        *(
            aggregate_later_records(_EXTREMES[side], col(side)).alias(side)
            for side in search.sides
        ),
    )
    slice_bounds = (
        slice_results.filter(col(SLICE) != UNSLICED)
        .groupBy(*slice_key)
        .agg(bounds.alias("_later"))
    )
    probes = slice_results.filter(~col("is_point")).drop("is_point")
    joined = probes.join(broadcast(checkpoint(slice_bounds)), slice_key, "left")

    later_bounds = col("_later")
    is_unresolved = (
        isnotnull("position")
        & search.reaches(later_bounds, struct(*search.sides))
        & (isnull("hit") | (later_bounds["rank"] < search.rank_of("hit")))
    ).eqNullSafe(True)
    return joined.filter(~is_unresolved).drop("_later"), joined.filter(
        is_unresolved
    ).drop("_later")


def _route_probes(probes: DataFrame, records: DataFrame, search: _Search) -> DataFrame:
    """Assign each probe the first band in which a later slice reaches its level.

    Reuses the same search, with cells as points, slices as positions and bands as ranks. There are
    about two cells per slice, unless prices trend with ranks that are unrelated to position.
    """
    extremes = [_EXTREMES[side](side).alias(side) for side in search.sides]
    cell_key = *search.keys, _BAND, col(SLICE).alias("position")
    cells = checkpoint(records.groupBy(*cell_key).agg(*extremes))
    cell_probes = probes.withColumns(
        {"_start": col("position"), "position": col(SLICE) + 1}
    )
    band_search = replace(search, rank_by=[_BAND], point_columns=[_BAND])
    routed = (band_search.in_place if _is_small(cells) else band_search.in_shares)(
        cell_probes, cells
    )
    return routed.withColumn("position", col("_start")).select(
        *probes.columns, f"hit.{_BAND}"
    )


def _is_small(points: DataFrame) -> bool:
    spark = points.sparkSession
    limit = max(
        get_broadcast_limit(spark),
        SUMMARIES_PER_PARTITION * get_shuffle_partitions(spark),
    )
    return points.count() <= limit


def _union_probes_and_points(probes: DataFrame, points: DataFrame) -> DataFrame:
    return probes.withColumn("is_point", lit(False)).unionByName(
        points.withColumn("is_point", lit(True)), allowMissingColumns=True
    )
