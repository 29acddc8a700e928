"""Test fitted models against reference solutions and holdout accuracy thresholds."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows, query_shared_views, table
from tests.folders import make_response, write_data_folder
from voxtally.models.feature_weights import FeatureWeightModel
from voxtally.models.kmeans import fit_segments
from voxtally.models.linear import regress_by_group
from voxtally.models.topics import NO_TERMS
from voxtally.plans import learning
from voxtally.plans.comments import (
    comment_sentiment_model,
    comment_topics,
    sentiment_classifier_training,
)
from voxtally.questionnaire import IMPORTANCES, RATINGS, SATISFACTIONS


def compute_holdout_accuracy(rows: list[tuple]) -> float:
    return np.mean(
        [actual == predicted for _, is_holdout, actual, predicted in rows if is_holdout]
    )


def load_complete_responses(data_dir: str, columns: tuple[str, ...]) -> list[tuple]:
    """Return the row number, sector and answers of responses with an in-range answer in every given column."""
    return query_shared_views(
        f"""
        SELECT row_no, sector, list(number ORDER BY list_position({list(columns)}, column_name)) AS answers
        FROM named JOIN answer_cells USING (row_no)
        WHERE column_name IN {columns} AND number BETWEEN 1 AND scale_top
        GROUP BY row_no, sector HAVING len(answers) = {len(columns)} ORDER BY row_no
        """,
        data_dir,
    )


def test_regression_matches_numpy_least_squares(spark, any_data):
    answers_by_sector = defaultdict(list)
    for _, sector, answers in load_complete_responses(any_data, SATISFACTIONS):
        answers_by_sector[sector].append(answers)
    expected = []
    for sector, rows in answers_by_sector.items():
        if sector is not None and len(rows) >= 50:
            target = np.array(rows)[:, 0]
            design_matrix = np.array([[1, *row[1:]] for row in rows])
            coefs, (rss,), *_ = np.linalg.lstsq(design_matrix, target)
            fit_stats = (len(rows), 1 - rss / target.var() / len(rows))
            expected += [
                (sector, term, value, *fit_stats)
                for term, value in zip(["intercept", *RATINGS], coefs)
            ]
    assert_same_rows(learning.satisfaction_drivers(spark, any_data), expected)


def test_regression_skips_rank_deficient_groups(spark):
    grid = [(a + 0.1, b + 0.3) for a in range(5) for b in range(5)]
    groups = {
        "tied": [[b, a, 7 - a] for a, b in grid],
        "constant term": [[b, a, 5.1] for a, b in grid],
        "constant outcome": [[2.1, a, b] for a, b in grid],
    }
    df = table(
        spark,
        "key string, v array<double>",
        [(key, row) for key in groups for row in groups[key]],
    )
    assert_same_rows(
        regress_by_group(df, "key", "v", ["a", "b"], min_rows=25),
        [
            ("constant outcome", term, value, 25, None)
            for term, value in {"intercept": 2.1, "a": 0.0, "b": 0.0}.items()
        ],
    )


def test_segments_converge_and_report_distance_to_centroid(
    spark, any_data, typical_data
):
    responses = load_complete_responses(any_data, IMPORTANCES)
    result = sorted(collect_rows(learning.respondent_segments(spark, any_data)))
    assert [row[0] for row in result] == [row[0] for row in responses]
    if not result:
        return
    points = np.array([row[2] for row in responses])
    segments = np.array([row[1] for row in result])
    assert set(segments) == {0, 1, 2, 3}
    distances = np.linalg.norm(
        points[:, None] - [points[segments == k].mean(axis=0) for k in range(4)], axis=2
    )
    assigned_distances = distances[np.arange(len(points)), segments]
    assert np.allclose(assigned_distances, [row[2] for row in result])
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    if any_data == typical_data:
        assert (assigned_distances**2).sum() <= 0.35 * (
            (points - points.mean(axis=0)) ** 2
        ).sum()


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_segment_count_is_capped_by_distinct_points(spark, distinct):
    df = table(
        spark,
        "p array<double>",
        zip([[1.0, 1.0]] * 500 + [[1.0, 2.0 + k] for k in range(distinct - 1)]),
    )
    assigned_df = fit_segments(df, "p", 4).assign(df, "p")
    assert {segment for _, segment, _ in collect_rows(assigned_df)} == set(
        range(min(distinct, 4))
    )


def test_trained_sentiment_model_generalises_and_can_be_loaded(
    spark, any_data, typical_data, tmp_path
):
    rows = collect_rows(sentiment_classifier_training(spark, any_data, tmp_path))
    expected = query_shared_views(
        "SELECT comment_id, comment_id % 5 = 0 FROM labelled_comments "
        "WHERE regexp_full_match(hand_label, 'LABEL_[012]|negative|neutral|positive') "
        "AND regexp_replace(comment_text, $gap, '') <> ''",
        any_data,
    )
    assert_same_rows([row[:2] for row in rows], expected)
    assert {row[3] for row in rows} <= {"NEGATIVE", "NEUTRAL", "POSITIVE"}
    if any_data == typical_data:
        reported_accuracy = (
            spark.read.parquet(f"{tmp_path}/held_out_accuracy").first().accuracy
        )
        assert (
            reported_accuracy == pytest.approx(compute_holdout_accuracy(rows))
            and reported_accuracy >= 0.8
        )
        model = FeatureWeightModel.load(spark, f"{tmp_path}/sentiment_model")
        assert (
            len(
                {
                    label
                    for _, label in collect_rows(
                        comment_sentiment_model(spark, any_data, model)
                    )
                }
            )
            == 3
        )


def test_holdout_comments_are_excluded_from_training(spark, tmp_path):
    examples = [
        (1, "fine", "positive"),
        (2, "poor", "negative"),
        (3, "so poor", "negative"),
        (5, "new", "positive"),
    ]
    df = sentiment_classifier_training(
        spark, write_data_folder(tmp_path / "data", labelled_comments=examples)
    )
    assert [row[3] for row in sorted(collect_rows(df))] == [
        "POSITIVE",
        "NEGATIVE",
        "NEGATIVE",
        "NEUTRAL",
    ]


def test_nps_prediction_beats_majority_class_baseline(spark, any_data, typical_data):
    rows = collect_rows(learning.missing_nps_prediction(spark, any_data))
    expected = query_shared_views(
        "SELECT row_no, basis <> 'default' AND row_no % 5 = 0, IF(basis = 'default', NULL, nps_category) FROM named",
        any_data,
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row[3] for row in rows} <= {"promoter", "passive", "detractor"}
    if any_data == typical_data:
        [(majority, _)] = Counter(
            actual for _, is_holdout, actual, _ in rows if actual and not is_holdout
        ).most_common(1)
        assert (
            compute_holdout_accuracy(rows)
            >= compute_holdout_accuracy([(*row[:3], majority) for row in rows]) + 0.15
        )


def test_suggested_subsectors_come_from_training_companies(
    spark, any_data, typical_data
):
    rows = collect_rows(learning.subsector_suggestions(spark, any_data))
    expected = query_shared_views(
        "SELECT company_name, subsector IS NOT NULL AND min(row_no) % 5 = 0, subsector "
        "FROM named LEFT JOIN subsector_by_name USING (company_name) GROUP BY company_name, subsector",
        any_data,
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert {row[3] for row in rows} <= {
        actual for _, is_holdout, actual, _ in rows if not is_holdout
    } - {None}
    if any_data == typical_data:
        assert compute_holdout_accuracy(rows) >= 0.7


def test_topic_counts_sum_to_sector_comment_counts(spark, any_data):
    expected = dict(
        query_shared_views(
            "SELECT sector, count(*) FROM scored WHERE comment_text <> '' GROUP BY 1",
            any_data,
        )
    )
    actual = Counter()
    for sector, *_, comment_count, share in collect_rows(
        comment_topics(spark, any_data)
    ):
        actual[sector] += comment_count
        assert share == pytest.approx(comment_count / expected[sector])
    assert actual == expected


def test_finds_two_topics_with_only_two_companies_in_one_sector(spark, tmp_path):
    vocabs = ["teller loan card account branch", "nurse ward doctor bed clinic"]
    rng = random.Random(1)
    texts = [" ".join(rng.sample(vocabs[i % 2].split(), 3)) for i in range(400)] + [
        "so-so",
        "10/10",
    ]
    responses = [
        make_response(n, comp_inte_with=rng.choice("AB"), impr_on_cust=text)
        for n, text in enumerate(texts)
    ]
    topics = collect_rows(
        comment_topics(
            spark, write_data_folder(tmp_path, survey_responses=responses), topics=2
        )
    )
    assert {
        frozenset(words.split(", ")): count for _, _, words, count, _ in topics
    } == {
        frozenset([NO_TERMS]): 2,
        **{frozenset(vocab.split()): 200 for vocab in vocabs},
    }


def test_recovers_synthetic_topics(spark, tmp_path):
    vocabs = {
        1: "teller loan card account branch cash vault cheque",
        4: "nurse ward doctor bed clinic drug scan pill",
    }
    rng = random.Random(5)
    responses = [
        make_response(
            row_no,
            sect=str(sector),
            comp_inte_with=f"Firm {sector} {row_no % 11}",
            impr_on_cust="The "
            + " and the ".join(rng.sample(vocabs[sector].split(), 3)),
        )
        for row_no, sector in enumerate([1, 4] * 300)
    ]
    topics = collect_rows(
        comment_topics(
            spark, write_data_folder(tmp_path, survey_responses=responses), topics=2
        )
    )
    dominant_topics = {
        sector: set(words.split(", "))
        for sector, _, words, _, share in topics
        if share > 0.9
    }
    assert dominant_topics == {
        sector: set(words.split()) for sector, words in vocabs.items()
    }
