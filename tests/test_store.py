"""Tests for store commits, upserts and the shared folder for intermediate tables."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tallyline import workspace
from tallyline.jobs.compacting import compact
from tallyline.sources import store as store_module
from tallyline.sources.store import Append, Replace, Store, Upsert
from tallyline.workspace import (
    discarding_intermediates,
    materialize,
    materialize_all,
    get_shared_folder,
)
from tests.support.compare import to_multiset


@pytest.fixture
def store(spark, tmp_path):
    return Store.open(spark, str(tmp_path / "store"))


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS t(key, value)"
    )


def reopen_store(store, version=None):
    return Store.open(store.spark, store.root, version)


def test_writes_become_visible_atomically_on_commit(store, pairs):
    staged = store.write(a=Append(pairs((1, "x"))), b=Append(pairs((2, "y"))))
    assert not reopen_store(store).tables
    staged.mark(note="done").commit()
    assert (set(reopen_store(store).tables), reopen_store(store).marks) == (
        {"a", "b"},
        {"note": "done"},
    )


def test_reader_snapshot_is_isolated_from_later_commits(store, pairs):
    snapshot = store.write(a=Append(pairs((1, "x")))).commit()
    snapshot.write(a=Replace(pairs((2, "y")))).commit()
    assert (
        to_multiset(snapshot.read("a"))
        == to_multiset(reopen_store(store, 1).read("a"))
        == to_multiset([(1, "x")])
    )
    assert to_multiset(reopen_store(store).read("a")) == to_multiset([(2, "y")])


def test_append_rejects_schema_mismatch(store, pairs):
    with pytest.raises(ValueError, match="value"):
        store.write(a=Append(pairs((1, "x")))).write(a=Append(pairs((2, 3))))


def test_second_writer_fails_on_commit_conflict(store):
    store.mark(writer=1).commit()
    with pytest.raises(FileExistsError):
        store.mark(writer=2).commit()
    assert reopen_store(store).marks == {"writer": 1}


def test_open_finds_latest_version(store):
    for version in range(1, 20):
        store = store.commit()
        assert reopen_store(store).version == version


def test_upserts_replace_all_rows_per_key_and_merge_without_table_rewrite(
    store, pairs, monkeypatch
):
    monkeypatch.setattr(store_module, "PATCHES_PER_MERGE", 2)
    for rows in (
        [(1, "a"), (1, "b"), (2, "c")],
        [(1, "d"), (3, "e")],
        [(3, "f"), (3, "g")],
    ):
        store = store.write(t=Upsert(pairs(*rows), ["key"])).commit()
    assert to_multiset(reopen_store(store).read("t")) == to_multiset(
        [(1, "d"), (2, "c"), (3, "f"), (3, "g")]
    )
    store = store.write(
        t=Upsert(pairs((3, "h")), ["key"], removed=pairs((2, ""), (3, "")))
    )
    assert to_multiset(store.read("t")) == to_multiset([(1, "d"), (3, "h")])
    store = store.write(t=Upsert(pairs((4, "i")), ["key"], removed=pairs((1, ""))))
    assert to_multiset(store.read("t")) == to_multiset([(3, "h"), (4, "i")])
    assert len(store.tables["t"].patches) == 1
    assert store.tables["t"].folders == reopen_store(store, 1).tables["t"].folders


def test_compaction_preserves_rows(store, pairs):
    for key in range(3):
        store = store.write(t=Append(pairs((key, "x")))).commit()
    compacted = compact(store, max_folders=2)
    assert len(compacted.tables["t"].folders) == 1
    assert to_multiset(compacted.read("t")) == to_multiset(store.read("t"))
    assert compact(compacted, max_folders=2).version == compacted.version


def test_copied_store_reads_its_own_files(spark, store, pairs, tmp_path):
    store.write(a=Append(pairs((1, "x")))).commit()
    copied_store = Store.open(
        spark, str(shutil.copytree(store.root, tmp_path / "copy"))
    )
    assert all("/copy/" in path for path in copied_store.read("a").inputFiles())


def test_intermediate_tables_are_written_to_shared_folder(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )


def test_job_cleans_up_only_its_own_intermediate_tables(spark):
    external_df = materialize(spark.range(1))
    with discarding_intermediates():
        job_dfs = materialize_all(spark.range(2), spark.range(3))
        files = [
            Path(urlparse(df.inputFiles()[0]).path) for df in (external_df, *job_dfs)
        ]
    assert [file.exists() for file in files] == [True, False, False]


def test_fallback_folder_is_used_only_in_local_mode(monkeypatch, tmp_path):
    def get_folder_for_master(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))

    monkeypatch.setattr(workspace, "_local_folders", [])
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_folder_for_master("local[2]")
    workspace.set_local_fallback_folder(str(tmp_path))
    assert get_folder_for_master("local[2]") == str(tmp_path)
    for cluster_master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            get_folder_for_master(cluster_master)
