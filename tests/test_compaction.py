"""Compaction of a micro-batch store: readers see the same rows at any moment."""

from __future__ import annotations

import tempfile

import pytest

from sentiflow.sources import store


@pytest.fixture
def root(spark):
    folder = tempfile.mkdtemp(prefix="sentiflow-compaction-") + "/store"
    for batch in range(9):
        assert store.write_batch_once(rows(spark, batch), folder, batch)
    return folder


def rows(spark, batch):
    return spark.createDataFrame([(batch * 10 + i, None if i else "Zoë\n", [1.0, None]) for i in range(3)], "k int, t string, a array<double>")


def seen(spark, root):
    return sorted(((r.batch_id, r.k, r.t, r.a) for r in store.read_batches(spark, root).collect()), key=lambda r: r[:2])


def test_merges_files_and_keeps_rows_and_batch_ids(spark, root):
    before = seen(spark, root)
    report = store.compact(spark, root)
    assert report["files_before"] >= 9 and report["files_after"] == 1
    assert seen(spark, root) == before
    assert store.committed_batches(spark, root) == list(range(9))
    assert len(store.merged_batch_folders(spark, root)) == 9
    # Nothing new: nothing to do.
    assert store.compact(spark, root) == {"files_before": 1, "files_after": 1}
    assert store.latest_manifest(spark, root).number == 1


def test_a_merged_batch_that_runs_again_adds_nothing(spark, root):
    store.compact(spark, root)
    before = seen(spark, root)
    assert store.write_batch_once(rows(spark, 4), root, 4) is False
    assert seen(spark, root) == before


def test_a_batch_that_arrives_during_compaction_is_kept(spark, root, monkeypatch):
    publish = store.publish_text_file

    def late(*args):
        store.write_batch_once(rows(spark, 9), root, 9)
        return publish(*args)

    monkeypatch.setattr(store, "publish_text_file", late)
    store.compact(spark, root)
    monkeypatch.setattr(store, "publish_text_file", publish)
    assert [r[0] for r in seen(spark, root)] == [i for i in range(10) for _ in range(3)]
    assert store.compact(spark, root)["files_after"] == 1  # the small merged file is merged again
    assert [r[0] for r in seen(spark, root)] == [i for i in range(10) for _ in range(3)]


def test_a_stop_halfway_changes_nothing(spark, root, monkeypatch):
    before = seen(spark, root)

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(store, "publish_text_file", stop)
        with pytest.raises(KeyboardInterrupt):
            store.compact(spark, root)
    assert seen(spark, root) == before
    store.compact(spark, root)
    assert seen(spark, root) == before


def test_of_two_compactions_at_once_one_counts(spark, root, monkeypatch):
    before = seen(spark, root)
    read = store._read

    def other_one_first(*args):
        monkeypatch.setattr(store, "_read", read)
        store.compact(spark, root)
        return read(*args)

    monkeypatch.setattr(store, "_read", other_one_first)
    with pytest.raises(RuntimeError, match="another compaction"):
        store.compact(spark, root)
    assert seen(spark, root) == before


def test_groups_of_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "COMMITS_TOGETHER", 2)
    root = f"{tmp_path}/store"
    for batch in (0, 1, 2, 5):
        store.write_batch_once(rows(spark, batch), root, batch)
    store.compact(spark, root)
    store.write_batch_once(rows(spark, 3), root, 3)
    assert store.committed_batches(spark, root) == [0, 1, 2, 3, 5]
    assert sorted({r[0] for r in seen(spark, root)}) == [0, 1, 2, 3, 5]
    assert store.latest_manifest(spark, root).ranges == [[0, 2], [5, 5]]
