"""Test audits, reports and estimates against hand-calculated results for small synthetic datasets."""

from datetime import date, datetime

import pytest

from tests.comparison import assert_same_rows
from tests.folders import make_response, write_data_folder
from voxtally.jobs import JOBS
from voxtally.questionnaire import IMPORTANCES, RATINGS

MONDAY = date(2025, 3, 3)
NEXT_WEEK = date(2025, 3, 12)
LATER_TIMESTAMPS = {
    "submitted_at": datetime(2025, 3, 12, 9),
    "loaded_at": datetime(2025, 3, 12, 10),
}


def make_rating_answers(*values) -> dict:
    return dict(zip(RATINGS, map(str, values * 8)))


def make_importance_answers(*values) -> dict:
    return dict(zip(IMPORTANCES, map(str, values)))


@pytest.fixture(scope="module")
def survey(tmp_path_factory) -> str:
    """ALDER has two responses in sector 1, scoring 100 and 50, and one in sector 2. BIRCH has one missing rating."""
    return write_data_folder(
        tmp_path_factory.mktemp("worked"),
        survey_responses=[
            make_response(
                1, comp_inte_with="Alder", sect="2", **make_rating_answers(7), gend="F"
            ),
            make_response(
                2,
                comp_inte_with="aldr",
                **make_rating_answers(7),
                chan_of_inte="App, branch",
                regi=" north",
                gend="f "
            ),
            make_response(
                3,
                comp_inte_with="ALDR",
                **make_rating_answers(3.5),
                like_to_reco="0",
                regi="South",
                i=2,
                **LATER_TIMESTAMPS
            ),
            make_response(
                4,
                comp_inte_with="Birch",
                **make_rating_answers(7) | {RATINGS[0]: None},
                like_to_reco="?",
                ag="old"
            ),
            make_response(
                5, comp_inte_with=" ", loaded_at=LATER_TIMESTAMPS["loaded_at"]
            ),
        ],
        company_aliases=[("ALDR", "ALDER"), ("ALDRE", "ALDR")],
        assigned_companies=[
            ("COMP_00001", "Birch", "MOBILE"),
            ("COMP_00001", "Birch", "MOBILE"),
        ],
        sector_subsectors=[("TELECOMMUNICATIONS", "MOBILE")],
    )


EXPECTED = {
    "daily_cleaning_losses": [
        (MONDAY, 3, 0, 0, 3, 1, 1, 0),
        (NEXT_WEEK, 2, 1, 0, 1, 0, 0, 1),
    ],
    "unmapped_category_values": [("ag", "old", 1, 4), ("like_to_reco", "?", 1, 4)],
    "repeated_response_ids": [(2, 2, 2, 2, 3)],
    "company_sector_conflicts": [("ALDER", 2, 1, 2, 2, 3, False)],
    "alias_usage_audit": [
        ("ALDR", "ALDER", 2, 2, False),
        ("ALDRE", "ALDR", 0, 0, True),
    ],
    "lookup_id_drift": [
        ("ALDER", "COMP_00001", None, "MOBILE", None, "unlisted"),
        ("BIRCH", "COMP_00002", "COMP_00001", None, "MOBILE", "misassigned"),
    ],
    "subsector_sector_mismatches": [("BIRCH", "MOBILE", "BANKING", "other_sector")],
    "cx_missing_rating_effect": [
        ("ALDER", 1, 0, 75.0, 75.0),
        ("ALDER", 2, 0, 100.0, 100.0),
        ("BIRCH", 1, 1, 87.5, 100.0),
    ],
    "rekeyed_subsector_lookup": [
        ("COMP_00001", "ALDER", None),
        ("COMP_00002", "BIRCH", "MOBILE"),
    ],
    "company_subsector_scores": [
        ("COMP_00001", "ALDER", 1, 75.0, "MOBILE", 2),
        ("COMP_00001", "ALDER", 2, 100.0, "MOBILE", 2),
        ("COMP_00002", "BIRCH", 1, 87.5, None, None),
    ],
    "cx_index_hierarchy": [
        ("overall", None, None, 3, 2, 87.5),
        ("sector", 1, None, 2, 2, 81.25),
        ("sector", 2, None, 1, 1, 100.0),
        ("subsector", None, "MOBILE", 1, 1, 87.5),
        ("subsector", None, "UNASSIGNED", 2, 1, 87.5),
        ("sector_subsector", 1, "MOBILE", 1, 1, 87.5),
        ("sector_subsector", 1, "UNASSIGNED", 1, 1, 75.0),
        ("sector_subsector", 2, "UNASSIGNED", 1, 1, 100.0),
    ],
    "company_scorecard": [
        ("ALDER", 1, "COMP_00001", None, 2, 0.0, 75.0, 81.25, 0, 0, 0),
        ("ALDER", 2, "COMP_00001", None, 1, 100.0, 100.0, 100.0, 0, 0, 0),
        ("BIRCH", 1, "COMP_00002", "MOBILE", 1, 0.0, 87.5, 81.25, 0, 0, 0),
    ],
    "channel_scores": [
        (1, "APP", 1, 1 / 3, 100.0, 100.0),
        (1, "BRANCH", 3, 1.0, 0.0, 237.5 / 3),
        (2, "BRANCH", 1, 1.0, 100.0, 100.0),
    ],
    "region_sector_scores": [
        ("NORTH", 1, 2, 2, 50.0, 93.75),
        ("NORTH", 2, 1, 1, 100.0, 100.0),
        ("SOUTH", 1, 1, 1, -100.0, 50.0),
    ],
    "company_rolling_nps": [
        ("ALDER", MONDAY, 2, 2, 100.0, 100.0),
        ("ALDER", NEXT_WEEK, 1, 1, -100.0, 100 / 3),
        ("BIRCH", MONDAY, 1, 1, 0.0, 0.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, survey, name):
    assert_same_rows(JOBS[name](spark, survey), EXPECTED[name])


def test_league_table_and_score_changes_between_runs(spark, survey):
    assert_same_rows(
        JOBS["sector_league_table"](spark, survey, top=1, min_responses=1),
        [(1, 1, "BIRCH", 1, 87.5, 0.0), (2, 1, "ALDER", 1, 100.0, 100.0)],
    )
    assert_same_rows(
        JOBS["score_changes_between_runs"](spark, survey, "2025-03-10").filter(
            "change_kind <> 'unchanged'"
        ),
        [
            (
                "ALDER",
                1,
                "updated",
                "COMP_00001",
                "COMP_00001",
                1,
                2,
                100.0,
                0.0,
                100.0,
                75.0,
            )
        ],
    )


@pytest.mark.parametrize(
    "name, part, expected",
    [
        (
            "attribute_priorities",
            "company_name = 'BIRCH' AND points_lost > 0",
            [("BIRCH", 1, RATINGS[0], 0.125, 12.5, 1)],
        ),
        (
            "nps_by_demographics",
            "age_category = 'ALL' AND income_category = 'ALL'",
            [
                ("ALL", "ALL", "f", 2, 100.0),
                ("ALL", "ALL", "unknown", 2, -50.0),
                ("ALL", "ALL", "ALL", 4, 25.0),
            ],
        ),
        (
            "answer_frequencies",
            "sector = 1 AND question = 'gend'",
            [(1, "gend", "F", 1, 1 / 3), (1, "gend", "no answer", 2, 2 / 3)],
        ),
    ],
)
def test_filtered_report_returns_expected_rows(spark, survey, name, part, expected):
    assert_same_rows(JOBS[name](spark, survey).filter(part), expected)


def test_careless_response_rates(spark, tmp_path):
    baseline = make_rating_answers(4, 6) | make_importance_answers(
        3, 1, 2, 8, 7, 6, 5, "4.0"
    )
    cases = {
        "careful": {},
        "flat": make_rating_answers(6),
        "off scale": make_rating_answers(99),
        "tied": make_importance_answers(1, 1, 2, 3, 4, 5, 6, 7),
        "no ranks": make_importance_answers(1, 1.5, 2, 2.5, 3, 3.5, 4, 77),
        "torn": {"over_sati_with": "1"},
    }
    responses = [
        make_response(n, comp_inte_with=name, **baseline | overrides)
        for n, (name, overrides) in enumerate(cases.items())
    ]
    assert_same_rows(
        JOBS["careless_response_rates"](
            spark, write_data_folder(tmp_path, survey_responses=responses)
        ),
        [
            ("CAREFUL", 1, 0, 0, 0, 0.0),
            ("FLAT", 1, 1, 0, 0, 1.0),
            ("OFF SCALE", 1, 0, 0, 0, 0.0),
            ("TIED", 1, 0, 1, 0, 1.0),
            ("NO RANKS", 1, 0, 1, 0, 1.0),
            ("TORN", 1, 0, 0, 1, 1.0),
        ],
    )


def test_credibility_weighted_scores(spark, tmp_path):
    # In rating points: means are 2 and 6, within-company variance is 2, between-company variance is 8 - 2 / 2 = 7.
    # With two responses, the credibility factor is 2 / (2 + 2 / 7) = 7 / 8.
    ratings = [("A", 1), ("A", 3), ("B", 5), ("B", 7)]
    responses = [
        make_response(n, comp_inte_with=name, **make_rating_answers(rating))
        for n, (name, rating) in enumerate(ratings)
    ]
    assert_same_rows(
        JOBS["credible_company_scores"](
            spark, write_data_folder(tmp_path, survey_responses=responses)
        ),
        [
            ("A", 1, 2, 200 / 7, 400 / 7, 0.875, 225 / 7),
            ("B", 1, 2, 600 / 7, 400 / 7, 0.875, 575 / 7),
        ],
    )


def test_scale_reliability(spark, tmp_path):
    # The first attribute is independent of the other seven, which are perfectly correlated. All have variance v.
    # Their sum has variance 50 v, so Cronbach's alpha is 8 / 7 * (1 - 8 / 50).
    responses = [
        make_response(n, **make_rating_answers(a, *[b] * 7))
        for n, (a, b) in enumerate([(1, 1), (1, 3), (3, 1), (3, 3)])
    ]
    result_df = JOBS["rating_scale_reliability"](
        spark, write_data_folder(tmp_path, survey_responses=responses), 4
    )
    assert_same_rows(
        result_df.select("attribute", "rest_correlation", "alpha", "alpha_without"),
        [
            (RATINGS[0], 0.0, 0.96, 1.0),
            *((name, 6 / 37**0.5, 0.96, 35 / 37) for name in RATINGS[1:]),
        ],
    )
