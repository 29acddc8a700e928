"""Tests for sketches, samples and confidence intervals against exact results."""

import numpy as np

from tests.comparison import assert_same_rows, collect_rows, query_shared_views, table
from tests.folders import make_response, write_data_folder
from voxtally.operators import profiling
from voxtally.operators.raking import fit_cell_weights
from voxtally.plans.comments import comment_review_sample
from voxtally.plans.estimates import approx_cx_quartiles, cx_bootstrap_intervals
from voxtally.plans.profiles import approx_column_profile


def assert_valid_quartiles(
    values: list[float] | None, quartiles: list[float | None]
) -> None:
    if not values:
        assert quartiles == [None] * 3
        return
    for probability, quartile in zip((0.25, 0.5, 0.75), quartiles):
        diffs = np.array(values) - quartile
        assert np.abs(diffs).min() < 1e-6
        assert (diffs < -1e-6).mean() <= probability + 0.01 and (
            diffs <= 1e-6
        ).mean() >= probability - 0.01


def test_approx_column_profile_is_within_tolerance(spark, any_data):
    exact_rows = query_shared_views(
        "SELECT column_name, count(cell), count(DISTINCT cell), list(number) FILTER (number IS NOT NULL) "
        "FROM answer_cells GROUP BY column_name",
        any_data,
    )
    exact_stats = {name: stats for name, *stats in exact_rows}
    profile = collect_rows(approx_column_profile(spark, any_data))
    assert len(profile) == 34
    for name, count, approx_distinct, *quartiles in profile:
        exact_count, exact_distinct, values = exact_stats.get(name, (0, 0, None))
        assert (
            count == exact_count
            and abs(approx_distinct - exact_distinct) <= 0.03 * exact_distinct
        )
        assert_valid_quartiles(values, quartiles)


def test_approx_cx_quartiles_are_within_tolerance(spark, any_data):
    query = "SELECT sector, list(points / importances) FROM scored NATURAL JOIN cx_terms WHERE importances > 0"
    scores_by_sector = dict(query_shared_views(query + " GROUP BY sector", any_data))
    rows = collect_rows(approx_cx_quartiles(spark, any_data))
    assert {sector: count for sector, count, *_ in rows} == {
        sector: len(scores_by_sector[sector]) for sector in scores_by_sector
    }
    for sector, _, *quartiles in rows:
        assert_valid_quartiles(scores_by_sector[sector], quartiles)


def test_profiling_supports_arbitrary_schemas(spark):
    df = table(
        spark,
        "`a.b` int, word string",
        [(1, "y"), (2, "x"), (3, "y"), (4, "x"), (None, None)],
    )
    assert_same_rows(
        profiling.describe_columns(df),
        [
            (
                "a.b",
                5,
                4,
                None,
                None,
                None,
                2.5,
                (5 / 3) ** 0.5,
                1.0,
                1.75,
                2.5,
                3.25,
                4.0,
            ),
            ("word", 5, 4, 2, "x", 2, *[None] * 7),
        ],
    )
    assert_same_rows(
        profiling.count_missing_values(df),
        [("a.b", 5, 1, 0, 0.2), ("word", 5, 1, 0, 0.2)],
    )
    assert collect_rows(profiling.row_count(df)) == [(5,)]


def test_bootstrap_bounds_are_about_two_standard_errors_from_score(
    spark, large_spark, any_data
):
    exact_rows = query_shared_views(
        """
        SELECT company_name, sector, count(*), overall_cx_score,
            sqrt(sum((points - overall_cx_score * importances) ^ 2)) / sum(importances)
        FROM scored JOIN cx_terms USING (row_no) JOIN company_scores USING (company_name, sector)
        WHERE overall_cx_score IS NOT NULL
        GROUP BY company_name, sector, overall_cx_score
        HAVING count(*) FILTER (importances > 0) >= 30
        """,
        any_data,
    )
    intervals = sorted(collect_rows(cx_bootstrap_intervals(spark, any_data)))
    assert_same_rows([row[:4] for row in intervals], [row[:4] for row in exact_rows])
    within_tolerance = [
        all(
            0.96 * std_error <= margin <= 2.96 * std_error
            for margin in (score - lower, upper - score)
        )
        for (*_, score, lower, upper), (*_, std_error) in zip(
            intervals, sorted(exact_rows)
        )
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)
    assert_same_rows(cx_bootstrap_intervals(large_spark, any_data), intervals)


def test_review_sample_has_expected_size_per_stratum(spark, any_data):
    eligible_rows = query_shared_views(
        "SELECT row_no, sector, sentiment, count(*) OVER (PARTITION BY sector, sentiment), impr_on_cust "
        "FROM scored JOIN sentiments USING (row_no) WHERE comment_text IS NOT NULL",
        any_data,
    )
    sample = collect_rows(comment_review_sample(spark, any_data))
    assert {
        (row_no, sector, sentiment, size, text)
        for sector, sentiment, _, size, row_no, text in sample
    } <= set(eligible_rows)
    expected_draws = {
        (sector, sentiment, draw + 1)
        for _, sector, sentiment, size, _ in eligible_rows
        for draw in range(min(size, 25))
    }
    assert [
        row[:3] for row in sorted(sample, key=lambda row: (*row[:2], row[4]))
    ] == sorted(expected_draws)


def test_review_sample_is_uniform_and_independent_of_partitioning(spark, tmp_path):
    responses = [
        make_response(row_no, sect=str(row_no % 40), impr_on_cust="good")
        for row_no in range(8000)
    ]
    single_file_sample, multi_file_sample = (
        collect_rows(
            comment_review_sample(
                spark,
                write_data_folder(tmp_path / str(n), n, survey_responses=responses),
            )
        )
        for n in (1, 5)
    )
    assert_same_rows(single_file_sample, multi_file_sample)
    bucket_counts = np.bincount([row[4] // 2000 for row in single_file_sample])
    assert bucket_counts.min() > 200 and bucket_counts.max() < 300


def test_in_memory_and_distributed_raking_give_same_weights(spark):
    responses_df = table(
        spark,
        "a string, r string",
        [("young", "N")] * 5 + [("old", "N"), ("old", "S"), ("young", "?")],
    )
    margin_rows = [
        ("young", "age", 1),
        ("old", "age", 3),
        ("N", "region", 6),
        ("S", "region", 1),
        ("W", "region", 9),
    ]
    margins_df = table(
        spark, "category string, margin_of string, people bigint", margin_rows
    )
    # Raking by age gives cell totals of 1.75, 2.625 and 2.625; the two "N" cells are then scaled from 4.375 to 6.
    expected = [("young", "N", 0.48), ("old", "N", 3.6), ("old", "S", 1.0)]
    for max_cells in (10, 1):
        weights_df = fit_cell_weights(
            responses_df,
            margins_df,
            {"a": "age", "r": "region"},
            sweeps=1,
            max_cells_in_memory=max_cells,
        )
        assert_same_rows(weights_df, expected)
