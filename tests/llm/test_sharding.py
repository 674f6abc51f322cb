import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from tests.building import settings
from tests.comparing import get_physical_plan
from tests.llm.corpus import make_df, make_edge_case_rows, with_conflicting_columns
from wickwork.llm.sharding import Permutation, assign_shards, write_shards

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("size", [1, 2, 5, 100, 101, 10_007])
def test_permutation_is_bijective_and_round_trips(spark, size):
    permutation = Permutation(size, seed=3)
    permuted_df = spark.range(size).withColumn("to", permutation.forward(col("id")))
    columns = (
        permuted_df.withColumn("back", permutation.backward(col("to")))
        .toArrow()
        .to_pydict()
    )
    assert sorted(columns["to"]) == columns["back"] == list(range(size))


def test_different_seeds_give_uncorrelated_permutations(spark):
    permuted_cols = [Permutation(5000, seed).forward(col("id")) for seed in (0, 1)]
    orderings = np.array(spark.range(5000).select("id", *permuted_cols).collect()).T
    correlations = np.corrcoef([*orderings, np.roll(orderings[1], 1)])
    assert np.abs(correlations - np.eye(4)).max() < 0.05


def test_shards_are_balanced_gapless_and_independent_of_partitioning(spark, tmp_path):
    input_rows = [(n, "x") for n in range(200)] + [(7, "x")] * 100
    docs = with_conflicting_columns(make_df(spark, input_rows + make_edge_case_rows()))
    sharded = assign_shards(docs, 7)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(sharded))
    rows = sharded.collect()
    assert Counter(row[: len(docs.columns)] for row in rows) == Counter(
        map(tuple, docs.collect())
    )
    assert sorted(7 * row.slot + row.shard for row in rows) == list(range(len(rows)))
    ids = [row.doc_id for row in sorted(rows, key=lambda row: row.row_number)]
    assert ids == [None, None, *sorted(ids[2:])]

    with settings(spark, NO_COALESCE_CONF):
        repartitioned = assign_shards(docs.repartition(5), 7)
        assert Counter(repartitioned.collect()) == Counter(rows)
        write_shards(repartitioned, str(tmp_path / "shards"))
    for shard, size in Counter(row.shard for row in rows).items():
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(size))
