"""Machine learning jobs: driver analysis, respondent segmentation and prediction of missing values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.categories import PASSIVE, nps_category
from voxtally.functions.numbers import to_numbers
from voxtally.functions.text import words
from voxtally.models.clue_votes import predict_by_feature_votes
from voxtally.models.kmeans import fit_segments
from voxtally.models.linear import LinearDiscriminant, regress_by_group
from voxtally.operators.answers import filter_complete_answers
from voxtally.operators.subsectors import attach_subsector_by_name
from voxtally.plans.inputs import (
    COMPANY_KEYS,
    read_keyed_responses,
    is_held_out,
    read_responses_with_company,
    read_responses_with_sector,
)
from voxtally.questionnaire import (
    IMPORTANCE_MAX,
    IMPORTANCES,
    RATING_MAX,
    RATINGS,
    RECOMMENDATION,
    ROW_NO,
    SATISFACTIONS,
)
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import LOOKUP, read_table


def satisfaction_drivers(
    spark: SparkSession, data_dir: str, min_responses: int = 50
) -> DataFrame:
    """Fit a linear regression of overall satisfaction on the attribute ratings for each sector."""
    responses = read_responses_with_sector(spark, data_dir, SATISFACTIONS)
    complete = filter_complete_answers(responses, SATISFACTIONS, RATING_MAX, "answers")
    return regress_by_group(complete, "sector", "answers", RATINGS, min_responses)


def _with_imputed_ratings(responses: DataFrame, output_col: str) -> DataFrame:
    """Add an array of satisfaction ratings, imputing missing or invalid values with the respondent's mean."""
    validated = F.transform(
        to_numbers(SATISFACTIONS),
        lambda value: F.when(value.between(1, RATING_MAX), value),
    )
    observed = F.array_compact(output_col)
    row_mean = F.try_divide(
        F.aggregate(observed, F.lit(0.0), lambda acc, x: acc + x), F.size(observed)
    )
    return (
        responses.withColumn(output_col, validated)
        .withColumn("_filler", F.coalesce(row_mean, F.lit((1 + RATING_MAX) / 2)))
        .withColumn(
            output_col,
            F.transform(output_col, lambda value: F.coalesce(value, "_filler")),
        )
        .drop("_filler")
    )


def missing_nps_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each response's NPS category from its ratings, as an alternative to a default category.

    Of the responses with a stated category, 20% are held out of training to evaluate accuracy.
    """
    responses = read_responses_with_company(
        spark, data_dir, [ROW_NO, RECOMMENDATION, *SATISFACTIONS]
    )
    examples = (
        _with_imputed_ratings(responses, "ratings")
        .withColumn("stated_category", nps_category(RECOMMENDATION, default=None))
        .withColumn("held_out", is_held_out(ROW_NO) & F.isnotnull("stated_category"))
    )
    training = examples.filter(~is_held_out(ROW_NO) & F.isnotnull("stated_category"))
    model = LinearDiscriminant.fit(
        training, "stated_category", "ratings", len(SATISFACTIONS), fallback=PASSIVE
    )
    return examples.select(
        ROW_NO,
        "held_out",
        "stated_category",
        model.predict("ratings").alias("predicted_category"),
    )


def respondent_segments(
    spark: SparkSession, data_dir: str, segments: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster respondents by importance ratings and return each one's segment and distance to its centroid."""
    responses = read_responses_with_company(spark, data_dir, [ROW_NO, *IMPORTANCES])
    points = filter_complete_answers(
        responses, IMPORTANCES, IMPORTANCE_MAX, "priorities"
    )
    model = fit_segments(points, "priorities", segments, seed)
    return model.assign(points, "priorities").select(ROW_NO, "segment", "distance")


def subsector_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each company's subsector from its name and most frequent sector.

    The subsector lookup provides the labels; 20% of labelled companies are held out to evaluate accuracy.
    """
    by_company_sector = read_keyed_responses(spark, data_dir, [ROW_NO]).groupBy(
        *COMPANY_KEYS
    )
    counts = by_company_sector.agg(
        F.count("sector").alias("responses"), F.min(ROW_NO).alias("first_row")
    )
    companies = counts.groupBy("company_name").agg(
        F.max_by("sector", F.struct("responses", "sector")).alias("sector"),
        F.min("first_row").alias("first_row"),
    )
    with_subsector = materialize(
        attach_subsector_by_name(companies, read_table(spark, data_dir, LOOKUP))
    )
    # Name tokens contain only letters, so they cannot collide with a sector code.
    features = F.array_compact(
        F.array_append(
            F.array_distinct(words("company_name")), F.col("sector").cast("string")
        )
    )
    examples = with_subsector.withColumns(
        {
            "clues": features,
            "held_out": F.isnotnull("subsector") & is_held_out("first_row"),
            "taught": F.when(~is_held_out("first_row"), F.col("subsector")),
        }
    )
    return predict_by_feature_votes(
        examples, "company_name", "clues", "taught", "suggested_subsector"
    ).selectExpr(
        "company_name",
        "held_out",
        "subsector AS listed_subsector",
        "suggested_subsector",
    )
