from pathlib import Path
from unittest import mock

import pytest

from nightledger.sources import store as store_module
from nightledger.sources.scratch import scratch_space, get_shared_folder
from nightledger.sources.store import Append, Draft, Replace, TableStore, Upsert
from tests.support import get_query_plan, collect_sorted, settings


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(rows, "label string, key bigint")


def reopen_store(store):
    return TableStore(store.spark, store.path)


def test_changes_accumulate_and_small_folders_are_merged(store, frame, monkeypatch):
    monkeypatch.setattr(store_module, "MERGE_FAN_IN", 2)
    store.start_from({"state": frame(("start", 0), ("start", 9))})
    expected_state = {0: "start", 9: "start"}
    expected_log = []
    for step in range(7):
        row = (f"step {step}", step % 4)
        store.publish({"state": Upsert(frame(row), ["key"]), "log": Append(frame(row))})
        expected_state[row[1]] = row[0]
        expected_log.append(row)
        reopened = reopen_store(store)
        assert reopened.version == step + 1
        assert collect_sorted(reopened["state"]) == sorted(
            (label, key) for key, label in expected_state.items()
        )
        assert collect_sorted(reopened["log"]) == expected_log
        assert len(reopened.folders("state")) <= 3
        assert collect_sorted(reopened.lookup("state", frame(row).select("key"))) == [
            row
        ]


def test_repeated_appends_have_bounded_write_amplification(spark, store):
    for step in range(40):
        store.publish({"log": Append(spark.range(step, step + 1, numPartitions=1))})
    assert collect_sorted(store["log"]) == [(step,) for step in range(40)]
    assert spark.read.parquet(f"{store.path}/log/*").count() < 3 * 40


def test_upsert_deletes_key_when_row_fails_condition(store, frame):
    for rows in [("in", 1), ("in", 2), ("out", 3)], [("out", 2), ("in", 3)]:
        store.publish({"state": Upsert(frame(*rows), ["key"], kept_if="label = 'in'")})
    assert collect_sorted(reopen_store(store)["state"]) == [("in", 1), ("in", 3)]


def test_small_lookup_avoids_sort_merge_join_with_upserts(spark, store):
    def make_labelled_df(label):
        return spark.range(20_000).selectExpr(f"'{label}' AS label", "id AS key")

    store.publish({"state": Replace(make_labelled_df("old"))})
    store.publish({"state": Upsert(make_labelled_df("new"), ["key"])})
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
        result_df = store.lookup("state", spark.range(7, 8).toDF("key"))
        assert "SortMergeJoin" in get_query_plan(store["state"])
        assert "SortMergeJoin" not in get_query_plan(result_df)
        assert collect_sorted(result_df) == [("new", 7)]


def test_compaction_preserves_rows_and_retains_superseded_folders(store, frame):
    store.publish({"state": Replace(frame(("old", 1), ("old", 2)))})
    store.publish({"state": Upsert(frame(("new", 2)), ["key"])})
    original_folders = store.folders("state")
    store.compact()
    assert len(store.folders("state")) == 1
    assert collect_sorted(store["state"]) == [("new", 2), ("old", 1)]
    assert store.superseded_folders() == original_folders


def test_publish_is_atomic_when_one_table_fails(store, frame):
    store.publish({"good": Replace(frame(("before", 1)))})
    failing_df = frame(("x", 1)).selectExpr("string(raise_error('no disk')) AS label")
    with pytest.raises(Exception, match="no disk"):
        store.publish(
            {"good": Replace(frame(("after", 1))), "bad": Replace(failing_df)}
        )
    assert list(reopen_store(store)) == ["good"]
    assert collect_sorted(reopen_store(store)["good"]) == [("before", 1)]


def test_staged_writes_are_invisible_and_readers_keep_their_snapshot(store, frame):
    store.publish({"state": Replace(frame(("first", 1)))})
    reader, staged = reopen_store(store), Draft(store)
    staged.write("state", Replace(frame(("second", 1))))
    assert collect_sorted(reopen_store(store)["state"]) == [("first", 1)]
    assert reader.superseded_folders() == []
    staged.publish()
    assert collect_sorted(reopen_store(store)["state"]) == [("second", 1)]
    assert collect_sorted(reader["state"]) == [("first", 1)]


def test_concurrent_writer_cannot_overwrite_published_version(store, frame):
    concurrent_writer = reopen_store(store)
    store.publish({"state": Replace(frame(("winner", 1)))})
    with pytest.raises(FileExistsError):
        concurrent_writer.publish({"state": Replace(frame(("loser", 1)))})
    assert collect_sorted(reopen_store(store)["state"]) == [("winner", 1)]


def test_append_rejects_schema_mismatch(store, frame):
    store.publish({"state": Replace(frame(("first", 1)))})
    with pytest.raises(ValueError, match="state holds"):
        store.publish({"state": Append(frame(("second", 2)).drop("key"))})


def test_scratch_space_removes_its_own_folder_only(spark, frame):
    with scratch_space(spark) as outer:
        outer_df = outer.stage(frame(("kept", 1)))
        with scratch_space(spark) as inner:
            inner.stage(frame(("gone", 1)))
        assert not Path(inner.path.removeprefix("file:")).exists()
        assert collect_sorted(outer_df) == [("kept", 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
