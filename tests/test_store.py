"""Tests for table stores, snapshot merges, the writer lease, scratch directories and file outputs."""

import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from claimwright.concurrency import run_concurrently
from claimwright.errors import (
    ClaimwrightError,
    ConcurrentWriteError,
    QualityError,
    SchemaError,
    SourceError,
)
from claimwright.operators.changes import merge_snapshot
from claimwright.operators.frames import create_small_df
from claimwright.sources import store as store_module
from claimwright.sources.files import Location
from claimwright.sources.lease import writer_lease
from claimwright.sources.outputs import SUPERSEDED, replace_output
from claimwright.sources.scratch import (
    CHECKPOINT_SETTING,
    IterationCheckpoint,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from claimwright.sources.store import TableStore
from tests.support import values, write_text


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


def test_all_versions_remain_readable(spark, store):
    for row_count in range(1, 6):
        store.write("other" if row_count == 3 else "numbers", spark.range(row_count))
        assert store.latest_version() == row_count
    assert store.history("numbers") == [5, 4, 2, 1]
    assert [store.read("numbers", version).count() for version in (1, 3, None)] == [
        1,
        2,
        5,
    ]


def test_uncommitted_draft_is_isolated_and_rolled_back_on_error(spark, store):
    store.write("a", spark.range(1))
    with pytest.raises(RuntimeError), store.draft() as draft:
        assert draft.write("a", spark.range(2)).count() == 2
        draft.write("b", spark.range(3))
        assert store.read("a").count() == 1
        raise RuntimeError
    assert list(store.release().tables) == ["a"]
    assert len(list(Path(store.root).glob("?/v*"))) == 1
    with pytest.raises(SourceError, match="no table b"):
        store.read("b")


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(ConcurrentWriteError), store.draft() as stale_draft:
        stale_draft.write("a", spark.range(1))
        store.write("a", spark.range(2))
        stale_draft.commit()
    assert store.read("a").count() == 2


def test_appended_parts_are_compacted(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_APPENDED_PARTS", 3)
    for i in range(5):
        with store.draft() as draft:
            assert values(draft.append("log", spark.range(i, i + 1)), "id") == [i]
            draft.commit()
    assert values(store.read("log"), "id") == [0, 1, 2, 3, 4]
    assert len(store.release().paths("log")) == 3


def test_write_empty_truncates_table(spark, store):
    schema = store.write("t", spark.range(3)).schema
    with store.draft() as draft:
        draft.write_empty("t", schema)
        draft.commit()
    assert (
        store.read("t").columns,
        store.read("t").count(),
        store.read("t", 1).count(),
    ) == (["id"], 0, 3)


def test_merge_upserts_deletes_and_allows_only_additive_schema_changes(spark, store):
    evolved_schema = "id string, amount int, note string"
    initial_df = create_small_df(
        spark, [("kept", 1), ("gone", 2)], "id string, amount int"
    )
    updated_df = create_small_df(
        spark, [("kept", None, "n"), ("new", 4, None)], evolved_schema
    )
    previous_version = merge_snapshot(store, "t", initial_df, ["id"])
    merge_snapshot(store, "t", updated_df, ["id"])
    latest_version = merge_snapshot(store, "t", updated_df, ["id"])

    for incompatible_df in (initial_df, updated_df.withColumn("amount", F.lit("text"))):
        with pytest.raises(SchemaError):
            merge_snapshot(store, "t", incompatible_df, ["id"])
    with pytest.raises(QualityError):
        merge_snapshot(store, "t", updated_df.union(updated_df), ["id"])

    assert store.latest_version() == latest_version
    assert values(store.read("t"), "id", "amount", "note") == [
        ("kept", None, "n"),
        ("new", 4, None),
    ]
    assert values(store.read("t", previous_version), "id", "amount") == [
        ("gone", 2),
        ("kept", 1),
    ]


def test_active_writer_holds_lease_past_timeout(spark, tmp_path):
    with writer_lease(spark, str(tmp_path), seconds=2):
        time.sleep(2.5)
        with pytest.raises(ConcurrentWriteError), writer_lease(
            spark, str(tmp_path), seconds=2
        ):
            pass
    with writer_lease(spark, str(tmp_path)):
        pass


def test_writer_waits_for_abandoned_lease_to_expire(spark, tmp_path):
    abandoned_lease = Path(write_text(tmp_path / "_writers/dead", "an application"))
    with writer_lease(spark, str(tmp_path), seconds=1):
        assert time.time() - abandoned_lease.stat().st_mtime > 0.9


def test_scratch_dir_is_created_under_checkpoint_dir(spark):
    scratch_dir = create_scratch_dir(spark, "test")
    assert scratch_dir.startswith(spark.conf.get(CHECKPOINT_SETTING))


def test_iteration_checkpoint_retains_only_latest_table(spark):
    checkpoint = IterationCheckpoint(spark, "test")
    first_df = checkpoint.replace(spark.range(3))
    first_file = Location(spark, first_df.inputFiles()[0])
    assert (
        values(checkpoint.replace(first_df.selectExpr("id + 1 as id")), "id")
        == [1, 2, 3]
        and not first_file.exists()
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ClaimwrightError, match=CHECKPOINT_SETTING):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=spark_context), "test")


def test_scratch_scope_cleans_up_own_tables_including_from_concurrent_jobs(spark):
    unscoped_df = materialize(spark.range(3), "lasting")
    with scratch_scope(spark):
        (scoped_file,) = run_concurrently(
            spark, lambda: materialize(spark.range(3), "passing").inputFiles()[0]
        )
        assert Location(spark, scoped_file).exists()
    assert not Location(spark, scoped_file).exists() and unscoped_df.count() == 3


def test_output_is_replaced_only_after_successful_write(spark, tmp_path):
    path = str(tmp_path / "out")
    replace_output(spark.range(5), path, "parquet")
    replace_output(spark.range(2), path, "parquet")
    with pytest.raises(Exception, match="lost"):
        replace_output(
            spark.range(9).select(F.raise_error("lost").cast("int")), path, "parquet"
        )

    assert spark.read.parquet(path).count() == 2
    assert sorted(entry.name for entry in tmp_path.iterdir()) == [SUPERSEDED, "out"]
    (superseded_path,) = (tmp_path / SUPERSEDED).iterdir()
    assert spark.read.parquet(str(superseded_path)).count() == 5


def test_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = write_text(tmp_path / "out/notes.txt", "keep me")
    for target in (str(tmp_path / "out"), notes_path):
        with pytest.raises(SourceError, match="not an earlier output"):
            replace_output(spark.range(1), target, "parquet")
    assert Path(notes_path).exists()
