"""Test the shuffle and storage volume of a run, using synthetic responses."""

import re
import uuid
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.comparison import assert_same_rows, collect_rows, table
from tests.folders import make_response, write_data_folder
from voxtally.operators.sentiment import get_label_store, update_label_store
from voxtally.plans import checks
from voxtally.session import clone_session
from voxtally.sources.stores import StageStore

COMMENT_BYTES = 4096


class LeadingLabelModel:
    identity = "leading-label"

    def predict(self, texts_df):
        return texts_df.selectExpr("text_key", "split_part(text, ' ', 1) AS label")


@pytest.fixture
def wide_spark(large_spark):
    """Clone ``large_spark`` with more shuffle partitions than cores."""
    num_partitions = 2 * large_spark.sparkContext.defaultParallelism
    return clone_session(
        large_spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )


@pytest.fixture
def data(tmp_path) -> str:
    return write_data_folder(
        tmp_path / "data", survey_responses=[make_response(1), make_response(2)]
    )


def get_response_table_codecs(spark, store_path: str) -> list[set[str]]:
    store = StageStore.published(spark, store_path)
    stage_files = (
        Path(store.folder(f"stage_{stage}")).glob("part-*") for stage in range(1, 10)
    )
    stage_footers = (map(pq.read_metadata, files) for files in stage_files)
    return [
        {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        }
        for footers in stage_footers
    ]


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle write bytes of its jobs."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(group_id)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage).shuffleWriteBytes()
        for stage in stage_ids
    )


def generate_long_comments(spark, num_rows: int):
    """Generate synthetic comments: a label, then ``COMMENT_BYTES`` of hex digits that resist shuffle compression."""
    payload_sql = f"array_join(transform(sequence(1, {COMMENT_BYTES // 64}), part -> sha2(id || '-' || part, 256)), '')"
    label_sql = "element_at(array('positive', 'negative', 'neutral'), int(id % 3) + 1)"
    return spark.range(num_rows, numPartitions=2).selectExpr(
        f"{label_sql} || ' ' || {payload_sql} AS impr_on_cust"
    )


def test_label_store_passes_long_comments_to_model_with_short_keys(
    large_spark, tmp_path
):
    class FirstWordModel:
        identity = "first-word"

        def predict(self, texts_df):
            assert all(len(key) < 20 for key, _ in collect_rows(texts_df))
            return texts_df.selectExpr("text_key", "split_part(text, ' ', 1) AS label")

    model, expected = FirstWordModel(), []
    for run in (1, 2):
        expected += [
            (f"{label} {run}{' very' * 20}", label.upper(), run, 1)
            for label in ("positive", "negative")
        ]
        responses_df = table(
            large_spark, "impr_on_cust string", [row[:1] for row in expected]
        )
        stored_df = update_label_store(
            get_label_store(large_spark, str(tmp_path), model), responses_df, model, run
        )
        assert_same_rows(stored_df, expected)


def test_label_store_shuffles_each_comment_once(wide_spark, tmp_path):
    model = LeadingLabelModel()
    responses_df = generate_long_comments(wide_spark, 600)
    store = get_label_store(wide_spark, str(tmp_path), model)
    shuffle_bytes = measure_shuffle_bytes(
        wide_spark, lambda: update_label_store(store, responses_df, model, run=1)
    )
    assert 0.5 < shuffle_bytes / (600 * COMMENT_BYTES) < 1.5
    assert_same_rows(
        store.read(),
        [
            (text, text.split()[0].upper(), 1, 1)
            for (text,) in collect_rows(responses_df)
        ],
    )


def test_checks_read_every_row_of_compressed_stage_tables(spark, data, tmp_path):
    results_df = checks.stage_output_checks(spark, data, f"{tmp_path}/out")
    assert (
        collect_rows(results_df.filter("stage < 10").select("total_rows", "passed"))
        == [(2, True)] * 6
    )
    assert get_response_table_codecs(spark, f"{tmp_path}/out") == [{"ZSTD"}] * 9
