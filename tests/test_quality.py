"""Test data quality checks, severity levels and response quarantine."""

import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.folders import make_response, write_data_folder
from voxtally.errors import DataQualityError
from voxtally.plans.checks import response_quarantine, signup_quality_run
from voxtally.plans.inputs import read_raw_responses


def test_strict_run_raises_only_on_error_severity_failures(spark, tmp_path, caplog):
    # The email addresses are synthetic.
    warning_dir = write_data_folder(
        tmp_path / "doubtful", user_signups=[(1, "a@b", "30", None)]
    )
    signup_quality_run(spark, warning_dir, tmp_path, strict=True)
    assert [(record.levelname, record.args[0]) for record in caplog.records] == [
        ("WARNING", "emails_are_valid")
    ]

    signups = [(None, " A@b.example", "30.0", None), (None, "a@b.example", "30", None)]
    with pytest.raises(DataQualityError, match="no_null_user_ids"):
        signup_quality_run(
            spark,
            write_data_folder(tmp_path / "broken", user_signups=signups),
            tmp_path,
            strict=True,
        )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/cleaned_signups")) == [
        (None, "a@b.example", 30, None)
    ]
    failed_checks_df = spark.read.parquet(f"{tmp_path}/signup_checks").filter(
        "NOT passed"
    )
    assert collect_rows(failed_checks_df) == [
        ("no_null_user_ids", "ERROR", 1, 1, False)
    ]


def test_quarantine_writes_each_response_unchanged_to_exactly_one_partition(
    spark, tmp_path
):
    responses = [
        make_response(1),
        make_response(2, i=1, ag="27"),
        make_response(3, trus_exte_of=" "),
        make_response(4, ease_of_doin="5.5"),
    ]
    data_dir = write_data_folder(tmp_path / "data", survey_responses=responses)
    response_quarantine(spark, data_dir, tmp_path)

    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/responses/verdict={v}")
        for v in ("passing", "quarantined")
    )
    assert_same_rows(
        valid_df.union(quarantined_df).drop("broken_rules"),
        collect_rows(read_raw_responses(spark, data_dir)),
    )
    assert_same_rows(
        quarantined_df.select("row_no", "broken_rules"),
        [(2, ["repeated_id", "unmapped_age"]), (3, ["bad_rating"])],
    )
    failures_df = spark.read.parquet(f"{tmp_path}/failures_per_rule")
    assert dict(collect_rows(failures_df)) == {
        "repeated_id": 1,
        "unmapped_age": 1,
        "bad_rating": 1,
    }
