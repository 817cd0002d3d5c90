from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pytest

from shelfcast.concurrency import run_concurrently
from shelfcast.sources import filesystem, scratch
from shelfcast.sources import store as store_module
from shelfcast.sources.store import TableStore
from tests.tables import collect_sorted_rows


@pytest.fixture
def store(spark, output):
    return TableStore(spark, output)


def make_key_value_df(store, *rows):
    return store.spark.createDataFrame(
        pa.table(list(zip(*rows)), ["key", "value"])
    ).coalesce(1)


def test_replace_overwrites_and_append_preserves_existing_rows(store):
    for write_mode, row in [
        ("append", (1, "a")),
        ("replace", (2, "b")),
        ("append", (3, "c")),
    ]:
        with store.commit() as commit:
            getattr(commit, write_mode)("things", make_key_value_df(store, row))
    assert collect_sorted_rows(TableStore(store.spark, store.root).read("things")) == [
        (2, "b"),
        (3, "c"),
    ]


def test_failed_commit_leaves_tables_unchanged(store):
    with store.commit("job", progress=1) as commit:
        commit.replace("left", make_key_value_df(store, (1, "old")))
    with pytest.raises(RuntimeError), store.commit("job", progress=2) as commit:
        commit.replace_all(
            {
                "left": make_key_value_df(store, (1, "new")),
                "right": make_key_value_df(store, (1, "new")),
            }
        )
        raise RuntimeError("stopped")
    assert collect_sorted_rows(store.read("left")) == [(1, "old")]
    assert not store.has_table("right")
    assert store.progress("job") == 1 and store.progress("other job") is None


def test_compaction_preserves_rows_without_listing_directories(store, monkeypatch):
    monkeypatch.setattr(store_module, "FOLDERS_PER_MERGE", 3)
    expected = {}
    with monkeypatch.context() as patch:
        patch.delattr(filesystem, "list_names")
        for key in range(11):
            changes = {key: f"new {key}", key // 2: f"changed {key}"}
            with store.commit() as commit:
                commit.upsert(
                    "things", make_key_value_df(store, *changes.items()), ["key"]
                )
                commit.append("log", make_key_value_df(store, (key, "logged")))
            expected |= changes
            assert len(store.folders("things")) == len(store.folders("log")) <= 5
        reopened_store = TableStore(store.spark, store.root)
        assert dict(collect_sorted_rows(reopened_store.read("things"))) == expected
        assert collect_sorted_rows(reopened_store.read("log"), "key") == [
            (key,) for key in range(11)
        ]
    assert (len(store.folders("log")), len(store.superseded("log"))) == (3, 12)


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(FileNotFoundError, match="things"):
        store.read("things")


def test_materializes_to_checkpoint_dir_and_cleans_up_staged_tables(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        scratch.get_checkpoint_dir(spark).removeprefix("file:") in f
        for f in materialized_df.inputFiles()
    )
    with scratch.staged(spark, spark.range(3)) as staged_df:
        staged_file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert staged_file.exists()
    assert not staged_file.exists()
    assert materialized_df.count() == 3


def test_job_cleans_up_scratch_tables_from_all_threads(spark):
    def list_scratch_paths():
        return set(
            Path(scratch.get_checkpoint_dir(spark).removeprefix("file:")).glob(
                "shelfcast-*"
            )
        )

    @scratch.releases_scratch
    def run_job(session):
        run_concurrently(session, lambda: scratch.materialize(session.range(3)))
        with scratch.scratch_scope(session) as retain:
            retained_df = retain(scratch.materialize(session.range(3)))
        assert (
            retained_df.count() == 3 and len(list_scratch_paths() - initial_paths) == 2
        )

    initial_paths = list_scratch_paths()
    run_job(spark)
    assert list_scratch_paths() == initial_paths


def test_cluster_requires_explicit_checkpoint_dir():
    def make_cluster_session(checkpoint_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert (
        scratch.get_checkpoint_dir(make_cluster_session("hdfs:///checkpoints"))
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session(None))
