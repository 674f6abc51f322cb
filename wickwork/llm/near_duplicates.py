"""Near-duplicate detection using an inverted index over MinHash signature coordinates.

1. Collapse documents with identical shingle sets into one node.
2. Index each node under every (coordinate, value) of its signature. Two nodes that collide in at
   least T of K coordinates must share a posting list among the K - T + 1 shortest of each, so only
   that prefix of their postings is merged (prefix filtering).
3. Count collisions within each list, using direct lookups instead of scanning the other lists.
   Nodes that reach T form a neighbourhood, led by the member with the highest `typicality`. A list
   too long for one task becomes a neighbourhood without this check.
4. Verify every member against its leader on the full shingle sets. This resolves a group of close
   copies in linear time.
5. Merge overlapping neighbourhoods that still span several components into candidate groups, so no
   pair is compared twice. Run an exact similarity join within each group on its members' rarest
   shingles, which resolves pages generated from one template in nearly linear time.
6. Compute the connected components of the verified edges.

No step materializes all pairs of a group, and candidate lists are never truncated. Aggregates are
materialized before they are joined back, which lets Spark split skewed partitions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
)

from wickwork.llm.components import find_connected_components
from wickwork.llm.crowds import TaskSizes, link_candidate_groups
from wickwork.llm.minhash import MinHash, cluster_posting_lists
from wickwork.llm.rows import nest_rows, document_key, map_rows, unnest_rows, utf8
from wickwork.operators.joins import broadcast_if_small
from wickwork.sources.scratch import materialize, materialize_with_cleanup

_SUMMARY_SCHEMA = "n_shingles long, digest binary, signature array<long>, marks binary"


def group_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for every input row.

    `component_id` is the minimum id in the row's connected component of near duplicates, and `kept`
    is true if that is the row's own id. Texts that are null or have no words match nothing. Rows
    with a null id are matched normally, but a component's id is null only if all its ids are null.
    Duplicate rows get the same result, long texts are not truncated, and empty input gives empty
    output. Other columns are ignored, regardless of their names.
    """
    return _assign_canonical_keys(docs, minhash, sizes).select(
        "key.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("key.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), sizes: TaskSizes = TaskSizes()
) -> DataFrame:
    """Keep exactly one unchanged copy of the row with the minimum id in each component.

    Only keys with rows to drop are joined to the texts, so texts are not shuffled unless there are
    too many such keys to broadcast. Only rows with duplicate keys are aggregated. No columns are
    added, so names cannot collide. Other edge cases are handled as in `group_near_duplicates`.
    """
    duplicates = materialize(
        _assign_canonical_keys(docs, minhash, sizes)
        .groupBy("key", (col("key") == col("keeper")).alias("kept"))
        .count()
        .filter("NOT kept OR count > 1")
    )
    n_duplicates, n_repeated = duplicates.agg(count("*"), count_if("kept")).first()
    rows = nest_rows(docs, key=document_key())
    deduped = rows.join(
        broadcast_if_small(duplicates.select("key"), n_duplicates), "key", "left_anti"
    )
    if n_repeated:
        repeated = broadcast_if_small(
            duplicates.filter("kept").select("key"), n_repeated
        )
        deduped = deduped.unionByName(
            rows.join(repeated, "key", "left_semi").dropDuplicates(["key"])
        )
    return unnest_rows(deduped)


def _assign_canonical_keys(
    docs: DataFrame, minhash: MinHash, sizes: TaskSizes
) -> DataFrame:
    """Return each row's `key` and `n_shingles`, with its component's minimum key as `keeper`."""

    def build() -> DataFrame:
        texts = docs.select(document_key().alias("key"), utf8("text").alias("text"))
        summaries = materialize(
            texts.withColumn(
                "summary", map_rows(minhash.summary, _SUMMARY_SCHEMA, col("text"))
            ).select("key", monotonically_increasing_id().alias("node"), "summary.*")
        )
        nodes = materialize(
            summaries.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                *(F.min(name).alias(name) for name in ("node", "key")),
                *(any_value(name).alias(name) for name in ("signature", "marks")),
            )
        )
        postings = materialize(_prefix_postings(nodes, minhash))
        members = materialize(_build_neighbourhoods(postings, minhash, sizes))
        shingle_sets = materialize(
            _compute_shingle_sets(texts, nodes, members, minhash)
        )
        comparisons = materialize(_compare_with_leaders(members, shingle_sets, minhash))
        leader_edges = (
            comparisons.filter("linked").select("leader", "node").toDF("a", "b")
        )
        groups = _build_candidate_groups(
            comparisons, find_connected_components(leader_edges, sizes.links), sizes
        )
        edges = link_candidate_groups(groups, shingle_sets, minhash, sizes).union(
            leader_edges
        )
        canonical_keys = materialize(
            _get_min_component_keys(
                nodes, find_connected_components(edges, sizes.links)
            )
        )
        return summaries.join(canonical_keys, "digest", "left").select(
            "key", "n_shingles", coalesce("keeper", "key").alias("keeper")
        )

    return materialize_with_cleanup(docs.sparkSession, build)


def _prefix_postings(nodes: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each node's postings, excluding singleton lists and its T - 1 longest lists.

    `typicality` is the total length of a node's posting lists, which is highest for the most
    central nodes of a cluster.
    """
    postings = nodes.select("node", explode("signature").alias("entry"))
    lengths = materialize(
        postings.groupBy("entry").agg(count("*").alias("length")).filter("length > 1")
    )
    prefix = F.slice(sort_array("lists"), 1, size("lists") - minhash.min_collisions + 1)
    return (
        postings.join(lengths, "entry")
        .groupBy("node")
        .agg(
            collect_list(struct("length", "entry")).alias("lists"),
            F.sum("length").alias("typicality"),
        )
        .filter(size("lists") >= minhash.min_collisions)
        .join(nodes.select("node", "marks"), "node")
        .select(inline(prefix), "typicality", "node", "marks")
    )


def _build_neighbourhoods(
    postings: DataFrame, minhash: MinHash, sizes: TaskSizes
) -> DataFrame:
    """Return neighbourhood membership as `leader` and `node` rows.

    Any two nodes with at least T collisions share a neighbourhood.
    """
    is_short = col("length") <= sizes.list_members
    members = sort_array(collect_list(struct("typicality", "node", "marks")), asc=False)
    short_list_pairs = (
        postings.filter(is_short)
        .groupBy("entry")
        .agg(members.alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(
            lambda batches: cluster_posting_lists(batches, minhash),
            "leader long, node long",
        )
    )
    long_postings = postings.filter(~is_short)
    central_node = F.max(struct("typicality", "node"))["node"]
    leaders = materialize(
        long_postings.groupBy("entry").agg(central_node.alias("leader"))
    )
    long_list_pairs = (
        long_postings.join(leaders, "entry")
        .filter("leader != node")
        .select("leader", "node")
    )
    return short_list_pairs.union(long_list_pairs).distinct()


def _compute_shingle_sets(
    texts: DataFrame, nodes: DataFrame, members: DataFrame, minhash: MinHash
) -> DataFrame:
    """Recompute the candidates' shingle sets, which is cheaper than storing one per document."""
    candidate_ids = members.select(
        explode(array("leader", "node")).alias("node")
    ).distinct()
    candidates = materialize(
        nodes.join(candidate_ids, "node").select("key", "node", "marks")
    )
    shingles = map_rows(minhash.shingles, "array<long>", col("text"))
    return (
        texts.join(broadcast_if_small(candidates), "key")
        .dropDuplicates(["node"])
        .select("node", "marks", shingles.alias("shingles"))
    )


def _compare_with_leaders(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    leader_sets = shingle_sets.select(
        col("node").alias("leader"), col("shingles").alias("of_leader")
    )
    node_size, leader_size, overlap = (
        size(shingles).cast("long")
        for shingles in (
            "shingles",
            "of_leader",
            array_intersect("shingles", "of_leader"),
        )
    )
    is_similar = minhash.are_similar(overlap, node_size + leader_size)
    return (
        members.join(shingle_sets, "node")
        .join(leader_sets, "leader")
        .select(
            "leader", "node", node_size.alias("n_shingles"), is_similar.alias("linked")
        )
    )


def _build_candidate_groups(
    comparisons: DataFrame, components: DataFrame, sizes: TaskSizes
) -> DataFrame:
    """Merge overlapping neighbourhoods that span multiple components into candidate groups.

    Returns `node`, `n_shingles`, `clan` (current component id) and `crowd` (candidate group id).
    """
    members = materialize(
        comparisons.join(components, "node", "left").select(
            "leader", "node", "n_shingles", coalesce("component", "node").alias("clan")
        )
    )
    spans_components = (F.min("clan") != F.max("clan")).alias("is_mixed")
    unresolved_leaders = materialize(
        members.groupBy("leader").agg(spans_components).filter("is_mixed")
    )
    unresolved = members.join(unresolved_leaders, "leader", "left_semi")
    groups = find_connected_components(
        unresolved.select("leader", "node").toDF("a", "b"), sizes.links
    )
    return (
        unresolved.drop("leader").distinct().join(groups.toDF("node", "crowd"), "node")
    )


def _get_min_component_keys(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each `digest` to the minimum key in its node's component."""
    node_components = nodes.select("node", "digest", "key").join(
        components, "node", "left"
    )
    min_keys = materialize(
        node_components.dropna(subset="component")
        .groupBy("component")
        .agg(F.min("key").alias("keeper"))
    )
    # Isolated nodes have a null component, so use the node id as the join key to avoid skew.
    return (
        node_components.withColumn("component", coalesce("component", "node"))
        .join(min_keys, "component", "left")
        .select("digest", coalesce("keeper", "key").alias("keeper"))
    )
