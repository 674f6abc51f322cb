"""Link similar members of arbitrarily large candidate groups using bounded-size tiles.

A candidate group (`crowd`) requires an exact similarity search. Each member belongs to an already
known connected component (`clan`). A small group fits in one tile; a larger one is partitioned into
blocks that are compared pairwise. Since this replicates each shingle set to many tiles, large
groups are first split by prefix filtering on their members' rarest shingles, like posting lists
within a tile, for as long as that reduces shuffle volume.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from wickwork.llm.components import find_connected_components
from wickwork.llm.minhash import MinHash
from wickwork.llm.tiles import link_similar_pairs
from wickwork.sources.scratch import materialize

# Up to this many probe blocks, tiling a group is cheaper than counting its shingles.
_SMALL_GROUP_BLOCKS = 4
# `behind` counts a member's consumed shingles. Only an `anchor` can be the smaller set of an edge.
_MEMBER_COLUMNS = ("group", "node", "clan", "n_shingles", "behind", "anchor")


@dataclass(frozen=True)
class TaskSizes:
    """Per-task size limits. These affect the execution plan but never drop candidates."""

    list_members: int = 512
    block_members: int = 4096
    block_shingles: int = 500_000
    links: int = 500_000


def link_candidate_groups(
    members_df: DataFrame, sets_df: DataFrame, minhash: MinHash, sizes: TaskSizes
) -> DataFrame:
    """Return edges (`a`, `b`) that connect all similar members of each candidate group.

    `members_df` has `crowd`, `node`, `clan` and `n_shingles`, with one row per node. `sets_df` has
    `node`, `marks` and `shingles`.
    """
    return (
        assign_tiles(members_df, sets_df, minhash, sizes)
        .join(sets_df, "node")
        .groupBy("group", "probe_block", "partner_block")
        .applyInArrow(lambda tile: link_similar_pairs(tile, minhash), "a long, b long")
    )


def assign_tiles(
    members_df: DataFrame, sets_df: DataFrame, minhash: MinHash, sizes: TaskSizes
) -> DataFrame:
    """Return one row per member and assigned tile.

    Probes occupy a group's first blocks, each of which is paired with itself and all later blocks.
    """
    is_probe, probe_blocks, other_blocks = map(
        col, ("is_probe", "probe_blocks", "other_blocks")
    )
    block = col("block")
    paired_block = col("met")
    node_hash = xxhash64("node")
    own_block = when(is_probe, pmod(node_hash, probe_blocks)).otherwise(
        probe_blocks + pmod(node_hash, other_blocks)
    )
    paired_blocks = sequence(
        lit(0), probe_blocks + when(is_probe, other_blocks).otherwise(0) - 1
    )
    return (
        _build_comparison_groups(members_df, sets_df, minhash, sizes)
        .withColumns({"block": own_block, "met": explode(paired_blocks)})
        .select(
            *("group", "node", "clan", "n_shingles"),
            least(block, paired_block).alias("probe_block"),
            greatest(block, paired_block).alias("partner_block"),
            (block <= paired_block).alias("probe"),
            (block >= paired_block).alias("partner"),
        )
    )


def _build_comparison_groups(
    members_df: DataFrame, sets_df: DataFrame, minhash: MinHash, sizes: TaskSizes
) -> DataFrame:
    """Group members so that every similar pair from different components shares a group.

    The result includes the columns added by `_with_tile_layout`.
    """
    is_large = col("probe_blocks") > _SMALL_GROUP_BLOCKS
    initial_columns = {
        "group": col("crowd"),
        "behind": lit(0).cast("long"),
        "anchor": lit(True),
    }
    candidates_df = _with_tile_layout(
        members_df.withColumns(initial_columns).select(*_MEMBER_COLUMNS), sizes
    )
    if (large_df := candidates_df.filter(is_large)).isEmpty():
        return candidates_df

    ranked_df = materialize(_rank_shingles_by_rarity(large_df, sets_df))
    postings_df = _with_tile_layout(
        _build_postings(large_df, ranked_df, minhash, depth=0), sizes
    )
    groups_df = _with_tile_layout(
        _regroup_by_component(large_df, postings_df, sizes), sizes
    )
    final_dfs = [candidates_df.filter(~is_large)]
    for depth in count():
        large_df = groups_df.filter(
            is_large & ~minhash.are_similar(depth, 2 * col("smallest"))
        )
        if large_df.isEmpty():
            return reduce(DataFrame.unionByName, final_dfs, groups_df)
        postings_df = _with_tile_layout(
            _build_postings(large_df, ranked_df, minhash, depth), sizes
        )
        savings_df = large_df.select("group", "sent").union(
            postings_df.select("parent", -col("sent"))
        )
        split_groups_df = materialize(
            savings_df.groupBy("group")
            .agg(F.sum("sent").alias("saved"))
            .filter("saved > 0")
        ).select("group")
        final_dfs.append(groups_df.join(split_groups_df, "group", "left_anti"))
        groups_df = materialize(
            postings_df.join(split_groups_df.toDF("parent"), "parent").drop("parent")
        )


def _with_tile_layout(members_df: DataFrame, sizes: TaskSizes) -> DataFrame:
    """Add tile layout columns, keeping only the groups that can produce a new edge.

    A new edge needs an anchor and a member outside the largest component, so the smaller of those
    two sets is used as the probe side. `sent` is a member's shuffle volume, measured in shingles.
    """
    members_df = materialize(members_df)
    block_size = sizes.block_shingles
    load = greatest("n_shingles", lit(block_size // sizes.block_members))
    anchor_load = F.sum("anchors")
    load_outside_largest = F.sum("load") - F.max("load")
    non_probe_load = F.sum("load") - least(anchor_load, load_outside_largest)
    passive_load = when(non_probe_load >= block_size, non_probe_load).otherwise(0)
    layouts_df = materialize(
        members_df.groupBy("group", "clan")
        .agg(
            F.sum(load).alias("load"),
            F.sum(when(col("anchor"), load).otherwise(0)).alias("anchors"),
            F.min("n_shingles").alias("smallest"),
        )
        .groupBy("group")
        .agg(
            ceil((F.sum("load") - passive_load) / block_size).alias("probe_blocks"),
            ceil(passive_load / block_size).alias("other_blocks"),
            F.min("smallest").alias("smallest"),
            when(load_outside_largest <= anchor_load, max_by("clan", "load")).alias(
                "passive_clan"
            ),
            (least(anchor_load, load_outside_largest) > 0).alias("can_link"),
        )
        .filter("can_link")
    )
    is_active = coalesce(col("clan") != col("passive_clan"), "anchor")
    num_tiles = col("probe_blocks") + when(is_active, col("other_blocks")).otherwise(0)
    return materialize(
        members_df.join(layouts_df, "group")
        .withColumns(
            {
                "is_probe": is_active | (col("other_blocks") == 0),
                "sent": load * num_tiles,
            }
        )
        .drop("passive_clan", "can_link")
    )


def _rank_shingles_by_rarity(members_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Collect the shingles each `node` shares within its group into `common`, rarest first."""
    group_shingles = transform("shingles", lambda shingle: xxhash64("group", shingle))
    shingles_df = members_df.join(sets_df, "node").select(
        "node", explode(group_shingles).alias("shingle")
    )
    counts_df = materialize(shingles_df.groupBy("shingle").count().filter("count > 1"))
    by_rarity = sort_array(collect_list(struct("count", "shingle")))["shingle"]
    return (
        shingles_df.join(counts_df, "shingle")
        .groupBy("node")
        .agg(by_rarity.alias("common"))
    )


def _build_postings(
    members_df: DataFrame, ranked_df: DataFrame, minhash: MinHash, depth: int
) -> DataFrame:
    """Index members that already share `depth` shingles by each possible next shared shingle."""
    size = col("n_shingles")
    num_unshared = col("n_shingles") - F.size("common")
    offset = greatest("behind", num_unshared)
    remaining_overlap = minhash.least_shared(size, col("smallest")) - depth
    prefix_length = greatest(size - offset - remaining_overlap + 1, lit(0)).cast("int")
    prefix = F.slice("common", (offset - num_unshared + 1).cast("int"), prefix_length)
    return (
        members_df.join(ranked_df, "node")
        .select("*", posexplode(prefix).alias("skipped", "shingle"))
        .withColumns({"parent": col("group"), "behind": offset + col("skipped") + 1})
        .withColumn("group", xxhash64("parent", "shingle"))
        .withColumn(
            "anchor", minhash.are_similar(size - col("behind") + depth + 1, 2 * size)
        )
        .select(*_MEMBER_COLUMNS, "parent")
    )


def _regroup_by_component(
    members_df: DataFrame, postings_df: DataFrame, sizes: TaskSizes
) -> DataFrame:
    """Regroup members connected through posting lists, splitting groups without replication."""
    min_nodes_df = materialize(
        postings_df.groupBy("group").agg(F.min("node").alias("first"))
    )
    edges_df = (
        postings_df.join(min_nodes_df, "group")
        .select("first", "node")
        .toDF("a", "b")
        .distinct()
    )
    components_df = find_connected_components(edges_df, sizes.links)
    regrouped_df = members_df.join(components_df, "node").withColumn(
        "group", xxhash64("component")
    )
    return regrouped_df.select(*_MEMBER_COLUMNS)
