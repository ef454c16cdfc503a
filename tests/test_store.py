"""Tests for the versioned result store and scratch tables."""

import os
from types import SimpleNamespace

import pytest

from reelwise.sources import store, tables, workspace
from tests.support import to_multiset, rows


def test_republish_supersedes_previous_version_without_deleting_files(spark, tmp_path):
    (tmp_path / "mine.txt").write_text("keep")
    first_version = store.publish(spark.range(3), str(tmp_path))
    store.publish(first_version.read().filter("id = 2"), str(tmp_path), answer=42)

    assert rows(store.read(spark, str(tmp_path))) == [(2,)]
    assert store.require_latest_version(spark, str(tmp_path)).notes == {"answer": 42}
    assert store.list_superseded_paths(spark, str(tmp_path)) == [first_version.path]
    assert (
        first_version.read().count() == 3
        and (tmp_path / "mine.txt").read_text() == "keep"
    )


def test_version_commit_is_atomic(spark, out):
    with pytest.raises(InterruptedError), store.new_version(spark, out) as version:
        version.write("first", spark.range(1))
        raise InterruptedError
    assert (
        store.find_latest_version(spark, out) is None
        and store.list_superseded_paths(spark, out) == []
    )
    with pytest.raises(FileNotFoundError):
        store.read(spark, out, "first")


@pytest.mark.parametrize("file_format", store.FORMAT_OPTIONS)
def test_edge_case_titles_round_trip(spark, out, file_format):
    titles = [
        None,
        "",
        " ",
        " padded ",
        "title",
        'a,"b"',
        "two\nlines",
        "back\\slash",
        "#hash",
        "null",
        "\U0001f3ac",
    ]
    df = tables.create_local_df(spark, [(title,) for title in titles], "title string")
    assert to_multiset(store.publish(df, out, file_format).read()) == to_multiset(df)
    assert store.publish(df.limit(0), out, file_format).read().dtypes == df.dtypes


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(5), "numbers").inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_scratch_tables_are_evicted_oldest_first(spark):
    scratch = workspace.ScratchTables(spark, keep=2)
    paths = [
        scratch.materialize(spark.range(1), "step")
        .inputFiles()[0]
        .removeprefix("file://")
        for _ in range(3)
    ]
    assert [os.path.exists(path) for path in paths] == [False, True, True]
    scratch.clear()
    assert not any(map(os.path.exists, paths))


def test_cleanup_removes_only_scratch_tables_created_in_scope(spark, out):
    outer_df = workspace.materialize(spark.range(2), "before")
    with workspace.scratch_cleanup_scope():
        scoped_df = workspace.materialize(outer_df, "within")
        paths = [uri.removeprefix("file://") for uri in scoped_df.inputFiles()]
        store.publish(scoped_df, out)
    assert paths and not any(map(os.path.exists, paths))
    assert outer_df.count() == store.read(spark, out).count() == 2


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    fake_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(fake_spark)
