"""Test answer transformations and scores against hand-calculated examples."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows, collect_rows, table
from tests.folders import make_response, write_data_folder
from voxtally.errors import DataQualityError, MissingColumnsError
from voxtally.operators import answers, scores, subsectors
from voxtally.plans.scoring import subsector_cx_scores, subsector_lookup_gate

LOOKUP_SCHEMA = "company_id string, subsector string"
SCORES_SCHEMA = "company_id string, sector bigint, overall_cx_score double"


def test_percentages_are_not_clamped_and_missing_columns_are_skipped(spark):
    df = table(
        spark,
        "trus_exte_of string, orde_of_impo double",
        [("7", 2), ("3.5", float("nan")), ("14", None)],
    )
    assert collect_rows(answers.rescale_percent(df)) == [
        (100, 25),
        (50, None),
        (200, None),
    ]


def test_multi_select_keeps_duplicates_and_drops_empty_items(spark):
    df = table(
        spark,
        "i bigint, chan_of_inte string",
        [(1, "In  Person, Email"), (2, "Post,,Post, "), (3, None)],
    )
    assert_same_rows(
        answers.split_multi_select(df),
        [(1, "In  Person"), (1, "Email"), (2, "Post"), (2, "Post")],
    )


def test_null_recommendation_counts_in_nps_denominator_and_null_sector_is_dropped(
    spark,
):
    df = table(
        spark,
        "sect int, like_to_reco string",
        [(1, "10"), (1, "9"), (1, None), (1, "3"), (None, "0")],
    )
    assert collect_rows(
        scores.net_promoter_scores(answers.add_nps_category(df), ["sect"])
    ) == [(1, 4, 2, 1, 1, 25.0)]


def test_unknown_nps_category_counts_as_a_response(spark):
    df = table(
        spark,
        "sect int, nps_category string",
        [(1, "promoter"), (1, None), (1, "fan"), (1, "passive")],
    )
    assert collect_rows(scores.net_promoter_scores(df, ["sect"])) == [
        (1, 4, 1, 0, 1, 25.0)
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.none() | st.text("0179-. x", max_size=4)),
        min_size=30,
    )
)
def test_nps_counts_sum_to_total_and_score_is_bounded(spark, replies):
    df = answers.add_nps_category(
        table(spark, "sect int, like_to_reco string", replies)
    )
    groups = collect_rows(scores.net_promoter_scores(df, ["sect"]))
    assert sum(total for _, total, *_ in groups) == len(replies)
    assert all(
        sum(counts) == total and -100 <= score <= 100
        for _, total, *counts, score in groups
    )


def test_missing_rating_counts_as_zero_and_sector_mean_is_unweighted(spark):
    df = table(
        spark,
        "company string, sector int, r1 double, w1 double, r2 double, w2 double",
        [
            ("A", 1, 100, 100, 50, 50),
            ("A", 1, None, 100, 100, None),
            ("B", 1, 80, 25, None, None),
            ("C", 1, 100, None, None, None),
        ],
    )
    company_scores_df = scores.experience_scores(
        df, ["company", "sector"], {"r1": "w1", "r2": "w2"}, rating_top=100
    )
    assert_same_rows(
        company_scores_df, [("A", 1, 50.0), ("B", 1, 80.0), ("C", 1, None)]
    )
    assert_same_rows(scores.sector_scores(company_scores_df), [(1, 65.0)])


def test_experience_score_reports_all_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="r2, sector, w1"):
        scores.experience_scores(
            table(spark, "r1 int, w2 int", []), ["sector"], {"r1": "w1", "r2": "w2"}
        )


def test_attribute_without_numeric_values_has_null_mean(spark):
    df = table(
        spark,
        "company string, a string, b string",
        [("A", "2", "x"), ("A", "5", None), (None, "1", "1")],
    )
    assert_same_rows(
        scores.mean_importances(df, "company", ["a", "b"]),
        [("A", "a", 3.5), ("A", "b", None)],
    )


def test_regions_are_counted_without_normalization(spark):
    df = table(spark, "regi string", zip(["North", "North ", "NORTH", None]))
    assert_same_rows(
        scores.value_counts(df, "regi"), [("North", 1), ("North ", 1), ("NORTH", 1)]
    )


def test_duplicate_lookup_rows_and_multi_sector_companies_are_not_deduplicated(spark):
    scores_df = table(
        spark,
        SCORES_SCHEMA,
        [("A", 1, 10), ("B", 1, 40), ("B", 2, 60), ("C", 1, None), ("D", 1, 99)],
    )
    lookup_df = table(
        spark,
        LOOKUP_SCHEMA,
        [("A", "X"), ("A", "X"), ("B", "X"), ("B", None), ("C", "Y")],
    )
    assert_same_rows(
        subsectors.subsector_scores(scores_df, lookup_df), [("X", 30.0), ("Y", None)]
    )
    assert_same_rows(
        subsectors.find_unassigned_companies(scores_df, lookup_df),
        [("B", "null_subsector", 2), ("D", "absent", 1)],
    )


def test_incomplete_lookup_does_not_overwrite_published_subsector_scores(
    spark, tmp_path
):
    lookup = [("COMP_00001", "ALDER BANK", "LENDERS")]
    matched_dir = write_data_folder(
        tmp_path / "covered",
        survey_responses=[make_response(1)],
        assigned_companies=lookup,
    )
    unmatched_dir = write_data_folder(
        tmp_path / "grown",
        survey_responses=[
            make_response(1, trus_exte_of="1"),
            make_response(2, comp_inte_with="Birch"),
        ],
        assigned_companies=lookup,
    )
    assert collect_rows(subsector_lookup_gate(spark, matched_dir, tmp_path)) == []
    assert collect_rows(subsector_lookup_gate(spark, unmatched_dir, tmp_path)) == [
        ("COMP_00002", "BIRCH", "absent", 1)
    ]
    with pytest.raises(DataQualityError, match="COMP_00002"):
        subsector_cx_scores(spark, unmatched_dir, tmp_path, strict=True)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/subsector_cx_scores"), [("LENDERS", 500 / 7)]
    )
