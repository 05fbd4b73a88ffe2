import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import SparkSession

from fare_ledger.session import run_concurrently
from fare_ledger.sources import store as store_module
from fare_ledger.sources.store import Store
from fare_ledger.workspace import (
    Scratch,
    materialize,
    new_temp_path,
    get_shared_folder,
    temporary_tables,
)
from tests.support import to_multiset, make_df_from_tuples, collect_tuples


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "store")


def pairs(spark, *rows):
    return make_df_from_tuples(spark, "key string, value int", rows)


def test_failed_commit_leaves_store_unchanged(spark, root):
    store = Store(spark, root)
    store.seed("a", pairs(spark, ("x", 1)))
    with pytest.raises(ZeroDivisionError), store.commit(step=1) as txn:
        txn.append("a", pairs(spark, ("y", 2)))
        txn.replace("b", pairs(spark, ("z", 3)))
        raise ZeroDivisionError
    for reader in (store, Store(spark, root)):
        assert (collect_tuples(reader.read("a")), "b" in reader, reader.progress) == (
            [("x", 1)],
            False,
            {},
        )


def test_upsert_replaces_all_rows_with_matching_keys(spark, root, monkeypatch):
    monkeypatch.setattr(store_module, "CHANGES_PER_MERGE", 2)
    expected = [("x", 0), ("x", 0), (None, 0), ("kept", 0), ("kept", 0)]
    Store(spark, root).seed("a", pairs(spark, *expected))
    for step, key in enumerate(["x", None, "x", "y", None, "x"], start=1):
        with Store(spark, root).commit() as txn:
            txn.upsert("a", pairs(spark, (key, step), (key, step)), ["key"])
        expected = [row for row in expected if row[0] != key] + [(key, step)] * 2
        stored_df = Store(spark, root).read("a")
        assert to_multiset(collect_tuples(stored_df)) == to_multiset(expected)
        assert len({path.rsplit("/", 1)[0] for path in stored_df.inputFiles()}) <= 3


def test_append_compaction_preserves_partitioning_and_base_files(
    spark, root, monkeypatch
):
    monkeypatch.setattr(store_module, "CHANGES_PER_MERGE", 2)
    store = Store(spark, root)
    rows = [("x", 1), ("x", 1), (None, 2), ("y", 3), ("x", 1)]
    for row in rows:
        with store.commit() as txn:
            txn.append("a", pairs(spark, row), partition_by=["key"])
    stored_df = Store(spark, root).read("a")
    assert to_multiset(collect_tuples(stored_df)) == to_multiset(rows)
    path_matches = [
        re.search(r"commit=(\d+)/[^/]+/key=", path) for path in stored_df.inputFiles()
    ]
    assert {match[1] for match in path_matches} == {"1", "5"}


def test_second_writer_fails_on_commit_conflict(spark, root):
    first_writer = Store(spark, root)
    second_writer = Store(spark, root)
    first_writer.seed("a", pairs(spark, ("x", 1)))
    with pytest.raises(FileExistsError):
        second_writer.seed("a", pairs(spark, ("y", 2)))
    assert collect_tuples(Store(spark, root).read("a")) == [("x", 1)]


def test_intermediate_tables_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert spark.conf.get("spark.checkpoint.dir", "").removeprefix("file:") in folder
    assert all(folder in path for path in materialize(spark.range(3)).inputFiles())


def test_scratch_deletes_only_its_own_tables_on_exit(spark):
    with Scratch(spark) as scratch:
        scratch_df = scratch.store(spark.range(3))
        materialized_df = materialize(scratch_df)
    assert not any(
        Path(urlparse(path).path).exists() for path in scratch_df.inputFiles()
    )
    assert materialized_df.count() == 3


def test_scratch_tables_use_session_config_without_modifying_it(
    spark, configure, monkeypatch
):
    configure({"spark.sql.files.maxRecordsPerFile": "2"})
    with monkeypatch.context() as patch, Scratch(spark) as scratch:
        patch.setattr(spark.conf, "set", None)
        assert len(scratch.store(spark.range(0, 6, 1, 1)).inputFiles()) == 3
    assert SparkSession.getActiveSession() is spark


def test_temporary_table_cleanup_preserves_result(spark):
    path = new_temp_path(spark, "result")
    with temporary_tables(spark):
        [temp_df] = run_concurrently(spark, lambda: materialize(spark.range(3)))
        result_df = materialize(temp_df, path)
    assert not any(Path(urlparse(path).path).exists() for path in temp_df.inputFiles())
    assert result_df.count() == materialize(result_df).count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
