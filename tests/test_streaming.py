"""Streaming results match batch results after incremental loads, a restart and a replayed micro-batch."""

import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests.comparison import assert_matches_sql, collect_rows
from tests.folders import append_table_file, make_response, write_data_folder
from tests.hostile import generate_adversarial_tables
from voxtally.expected import expected_sql
from voxtally.jobs import JOBS
from voxtally.session import background_actions
from voxtally.sources.stores import SnapshotTable
from voxtally.sources.tables import EXPORTS, RESPONSES, SIGNUPS
from voxtally.streaming.runtime import Pace, StreamJob
from voxtally.streaming.scores import stream_latest_response_nps, stream_sector_scores

STREAMED_TABLES = (RESPONSES, EXPORTS, SIGNUPS)


def inject_crash_before_commit(monkeypatch, fatal_batch: int) -> None:
    """Fail the stream after a micro-batch's output is written but before Spark commits it to the checkpoint."""
    original_run = StreamJob.run

    def run_until_crash(job, stream_df, output_mode, process_batch):
        def process_batch_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == fatal_batch:
                raise RuntimeError("crash staged by the test")

        original_run(job, stream_df, output_mode, process_batch_then_crash)

    monkeypatch.setattr(StreamJob, "run", run_until_crash)


@pytest.mark.parametrize("name", [name for name in JOBS if name.startswith("stream_")])
def test_restart_after_crash_is_exactly_once(spark, tmp_path, monkeypatch, name):
    data_dir = tmp_path / "data"
    tables = generate_adversarial_tables(seed=2, responses=400)
    for table in tables:
        for rows in (
            (tables[table][0::3], tables[table][1::3])
            if table in STREAMED_TABLES
            else [tables[table]]
        ):
            append_table_file(data_dir, table, rows)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="crash staged"
    ):
        inject_crash_before_commit(patch, fatal_batch=1)
        JOBS[name](spark, str(data_dir), tmp_path, Pace(files_per_batch=1))

    for table in STREAMED_TABLES:
        append_table_file(data_dir, table, tables[table][2::3])
    assert_matches_sql(
        JOBS[name](spark, str(data_dir), tmp_path), expected_sql(name), data_dir
    )


def test_correction_reassigns_response_and_removes_empty_group(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", survey_responses=[make_response(1)])
    assert collect_rows(stream_latest_response_nps(spark, data_dir, tmp_path)) == [
        ("ALDER BANK", 1, 1, 100.0)
    ]
    correction = make_response(
        2,
        i=1,
        comp_inte_with="Birch",
        like_to_reco="0",
        submitted_at=datetime(2025, 4, 1),
    )
    append_table_file(
        data_dir, RESPONSES, [correction, make_response(3, i=1, submitted_at=None)]
    )
    for _ in range(2):
        assert collect_rows(stream_latest_response_nps(spark, data_dir, tmp_path)) == [
            ("BIRCH", 1, 1, -100.0)
        ]


def test_running_stream_processes_new_files_until_stopped(spark, tmp_path):
    data_dir = write_data_folder(tmp_path / "data", survey_responses=[make_response(1)])
    scores_table = SnapshotTable(spark, f"{tmp_path}/live_sector_scores/scores")

    def await_version(version: int) -> None:
        deadline = time.monotonic() + 120
        while scores_table.facts().get("version") != version:
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with background_actions(spark) as submit:
        future = submit(
            stream_sector_scores,
            spark,
            data_dir,
            tmp_path,
            Pace(interval="200 milliseconds"),
        )
        try:
            await_version(0)
            append_table_file(
                data_dir, RESPONSES, [make_response(2, comp_inte_with="Birch")]
            )
            await_version(1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert collect_rows(future.result().select("sector", "company_count")) == [(1, 2)]
