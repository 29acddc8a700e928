"""Test table stores under failed, retried and out-of-order writes, and scratch storage handling."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from tests.comparison import assert_same_rows, collect_rows, table
from tests.folders import make_response, write_data_folder
from voxtally.errors import MissingInputError, VoxtallyError
from voxtally.operators.versions import CurrentResponses
from voxtally.plans.merges import merge_load, merge_responses
from voxtally.session import background_actions
from voxtally.sources import files, stores
from voxtally.sources.scratch import materialize, scratch_scope, get_checkpoint_dir
from voxtally.sources.stores import (
    MAX_TAIL_BATCHES,
    BatchTable,
    SnapshotTable,
    write_partitioned_tables,
    write_table,
)


def make_failing_df(spark):
    return spark.range(100, numPartitions=4).selectExpr(
        "IF(id = 99, raise_error('lost'), id) AS id"
    )


def test_snapshot_stays_readable_after_failed_publish(spark, tmp_path):
    snapshot = SnapshotTable(spark, str(tmp_path))
    with pytest.raises(MissingInputError):
        snapshot.read()
    snapshot.publish(spark.range(1), note="first")
    with pytest.raises(PySparkException):
        snapshot.publish(make_failing_df(spark))
    assert (collect_rows(snapshot.read()), snapshot.facts()["note"]) == (
        [(0,)],
        "first",
    )
    for _ in range(2):
        snapshot.publish(snapshot.read().selectExpr("id + 1 AS id"))
    assert collect_rows(SnapshotTable(spark, str(tmp_path)).read()) == [(2,)]


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path))
    batch_table.append(spark.range(1), 0)
    with pytest.raises(PySparkException):
        batch_table.append(make_failing_df(spark), 1)
    assert collect_rows(batch_table.read()) == [(0,)]
    for _ in range(2):
        batch_table.append(spark.range(1, 2), 1)
    assert_same_rows(batch_table.read(), [(0,), (1,)])


@pytest.mark.parametrize("order", ["aba", "ba"])
def test_merge_result_is_independent_of_load_order(spark, tmp_path, order):
    early = datetime(2025, 3, 3)
    late = datetime(2025, 3, 4)
    loads = {
        "a": [
            (1, 1, late, None),
            (2, 2, None, "undated"),
            (3, 3, early, "tied"),
            (4, None, late, "no ID"),
        ],
        "b": [
            (5, 1, early, "outdated"),
            (6, 2, early, "dated"),
            (7, 3, early, "later row"),
        ],
    }
    for load_name in order:
        load_df = table(
            spark,
            "row_no bigint, i bigint, submitted_at timestamp_ntz, note string",
            loads[load_name],
        )
        merged_df = merge_load(load_df, str(tmp_path), load_name)
    assert_same_rows(merged_df, [loads["a"][0], *loads["b"][1:]])
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/responses_without_id").select("row_no")
    ) == [(4,)]


def test_merge_job_upserts_one_load_per_call(spark, tmp_path):
    for load_name, rows in {
        "first": [make_response(1), make_response(2)],
        "second": [make_response(3, i=1)],
    }.items():
        data_dir = write_data_folder(tmp_path / load_name, survey_responses=rows)
        merged_df = merge_responses(spark, data_dir, f"{tmp_path}/out", load_name)
    assert_same_rows(merged_df.select("row_no", "i"), [(2, 2), (3, 1)])


def test_compaction_limits_directories_read_and_recovers_from_crashes(
    spark, tmp_path, monkeypatch
):
    store = CurrentResponses(spark, str(tmp_path))
    latest_by_id = {}

    def fail_before_commit(*_, **metadata):
        raise RuntimeError(f"crash staged by the test, with {sorted(metadata)}")

    for batch_id in range(30):
        rows = [
            (2 * batch_id, batch_id % 4, None),
            (2 * batch_id + 1, 100 + batch_id, None),
        ]
        batch_df = table(
            spark, "row_no bigint, i bigint, submitted_at timestamp_ntz", rows
        ).coalesce(1)
        if batch_id and batch_id % MAX_TAIL_BATCHES == 0:
            with monkeypatch.context() as patch, pytest.raises(
                RuntimeError, match="through"
            ):
                patch.setattr(stores, "_write_receipt", fail_before_commit)
                store.merge(batch_df, batch_id)
            assert_same_rows(store.read(), latest_by_id.values())
        store.merge(batch_df, batch_id)
        latest_by_id |= {row[1]: row for row in rows}
        assert (
            len({Path(file).parent for file in store.read().inputFiles()})
            <= MAX_TAIL_BATCHES + 1
        )
    assert_same_rows(
        store.merge(batch_df, 29).select("row_no", "change"),
        [(58, 1), (59, 1), (50, -1)],
    )
    assert_same_rows(store.read(), latest_by_id.values())


def test_partitioned_write_overwrites_all_partitions_including_empty_ones(
    spark, tmp_path
):
    for kind in ("good", "bad"):
        df = table(spark, "n int, kind string", [(1, kind)])
        good_df, bad_df = write_partitioned_tables(
            df, f"{tmp_path}/split", "kind", ["good", "bad"]
        )
    assert (collect_rows(good_df), collect_rows(bad_df)) == ([], [(1,)])


def test_write_table_refuses_to_overwrite_non_table_paths(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for path, as_csv in [(tmp_path, False), (tmp_path / "notes.txt", True)]:
        with pytest.raises(VoxtallyError, match="will not be replaced"):
            write_table(spark.range(1), str(path), as_csv)
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark), background_actions(spark) as submit:
        scoped_file = submit(materialize, spark.range(3)).result().inputFiles()[0]
        assert files.is_within(spark, scoped_file, get_checkpoint_dir(spark))
    assert not files.exists(spark, scoped_file)
    assert unscoped_df.count() == 3


def test_owned_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        files.OwnedFolder(spark, str(tmp_path))
    assert Path(tmp_path).exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    assert (
        get_checkpoint_dir(
            SimpleNamespace(sparkContext=sc, conf={"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(VoxtallyError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))
