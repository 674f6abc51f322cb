"""Tests for stored tables and scratch storage."""

import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.building import make_df, collect_sorted_rows
from wickwork import Store
from wickwork.sources import store as store_module
from wickwork.sources.filesystem import Folder
from wickwork.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_folder,
)


def pairs(spark, *rows):
    return make_df(spark, "key int, value string", rows)


def test_failed_replace_preserves_table_and_allows_retry(spark, store):
    table = store.table("t")
    table.replace(spark.range(3))
    failing_df = spark.range(100).select(
        when(col("id") < 99, 0).otherwise(raise_error("stop"))
    )
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df.toDF("id"))
    assert table.read().count() == 3
    assert table.replace(spark.range(5)).count() == 5


def test_replace_from_same_table_keeps_earlier_snapshot_readable(spark, store):
    table = store.table("t")
    original_df = table.replace(spark.range(3))
    assert collect_sorted_rows(table.replace(original_df.filter("id > 1"))) == [(2,)]
    assert original_df.count() == 3


def test_upsert_replaces_all_rows_with_matching_keys(spark, store):
    table = store.table("t", key=["key"])
    table.upsert(pairs(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d")))
    table.upsert(pairs(spark, (1, "e"), (4, "f")))
    table.upsert(pairs(spark, (4, "g"), (4, "h"), (2, "i")))
    expected = [(1, "e"), (2, "i"), (3, "d"), (4, "g"), (4, "h")]
    assert collect_sorted_rows(table.read()) == expected
    assert table.superseded() == []

    table.compact()
    assert collect_sorted_rows(table.read()) == expected
    assert [Path(path).is_dir() for path in table.superseded()] == [True] * 3


def test_labelled_write_is_idempotent(spark, store):
    table = store.table("t")
    for label in ("one", "two", "one"):
        table.append(pairs(spark, (1, label)), label=label)
    assert collect_sorted_rows(table.read()) == [(1, "one"), (1, "two")]


def copy_with_retention_applied(store, table, target_path):
    """Return a copy of the store without the table's superseded commit directories."""
    ignore_superseded = shutil.ignore_patterns(
        *(Path(folder).name for folder in table.superseded())
    )
    return Store(
        store.spark, shutil.copytree(store.path, target_path, ignore=ignore_superseded)
    )


def test_labelled_write_stays_idempotent_after_compaction_and_retention(
    spark, store, tmp_path
):
    table = store.table("t", key=["key"])
    for label in ("one", "two"):
        table.upsert(pairs(spark, (1, label)), label=label)
        table.compact()
    table = copy_with_retention_applied(store, table, tmp_path / "later").table(
        "t", key=["key"]
    )
    table.upsert(pairs(spark, (1, "one")), label="one")
    assert collect_sorted_rows(table.read()) == [(1, "two")]


def test_compacts_small_commits_without_rewriting_large_commit(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MOST_COMMITS", 3)
    table, expected = store.table("t", key=["key"]), {
        n: f"bulk {n}" for n in range(5000)
    }
    table.upsert(pairs(spark, *expected.items()))
    base_files = set(table.read().inputFiles())
    for batch in range(8):
        expected[batch % 3] = f"batch {batch}"
        table.upsert(pairs(spark, (batch % 3, f"batch {batch}")), label=f"batch{batch}")

    table = copy_with_retention_applied(store, table, tmp_path / "later").table(
        "t", key=["key"]
    )
    table.upsert(pairs(spark, (0, "a repeat")), label="batch0")
    assert collect_sorted_rows(table.read()) == list(expected.items())
    assert len(list((tmp_path / "later" / "t").glob("commit=*"))) <= 3
    assert {Path(file).name for file in base_files} <= {
        Path(f).name for f in table.read().inputFiles()
    }


def test_empty_partitioned_table_preserves_schema(spark, store):
    stored_df = store.table("t").replace(pairs(spark), partition_by=["key"])
    assert (stored_df.dtypes, stored_df.count()) == (
        [("key", "int"), ("value", "string")],
        0,
    )


def test_upsert_rejects_schema_mismatch(spark, store):
    table = store.table("t", key=["key"])
    table.upsert(pairs(spark, (1, "a")))
    with pytest.raises(ValueError, match="cannot take"):
        table.upsert(make_df(spark, "key int, value int", [(2, 5)]))
    assert collect_sorted_rows(table.read()) == [(1, "a")]


def test_invalid_table_operations_raise(spark, store):
    with pytest.raises(FileNotFoundError):
        store.table("t").read()
    with pytest.raises(ValueError, match="key"):
        store.table("t").upsert(spark.range(1))
    with pytest.raises(ValueError, match="key"):
        store.table("t", key=["id"]).append(spark.range(1))
    with pytest.raises(ValueError, match="label"):
        store.table("t").append(spark.range(1), label="../elsewhere")


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        file = materialize(spark.range(3)).inputFiles()[0]
        scoped_folder = Folder(spark, file.rpartition("/")[0])
        assert get_shared_folder(spark) in file and scoped_folder.names()
    assert scoped_folder.names() == []
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_folder_lists_names_with_special_characters(spark, tmp_path):
    folder, names = Folder(spark, tmp_path), [
        "a b",
        "a, b",
        "line\nbreak",
        "symbol=A%2FB",
        "x#y?",
    ]
    assert folder.names() == []
    for name in names:
        (tmp_path / name).mkdir()
    assert folder.names() == names
