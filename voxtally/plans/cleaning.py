"""Jobs that run the response cleaning and enrichment stages, individually or combined."""

from pyspark.sql import DataFrame, SparkSession

from voxtally.functions.categories import recommendation_basis, recommendation_score
from voxtally.operators.answers import (
    add_age_category,
    add_income_category,
    add_nps_category,
    rescale_percent,
    split_multi_select,
)
from voxtally.operators.companies import (
    add_sector_name,
    apply_aliases,
    attach_company_ids,
    build_company_dimension,
    clean_company_names,
    normalize_names,
)
from voxtally.operators.enrichment import enrich_responses
from voxtally.operators.sentiment import SentimentModel, distinct_texts, label_texts
from voxtally.plans.inputs import (
    read_cleaned_responses,
    read_responses_with_company,
    read_raw_responses,
    load_sentiment_model,
)
from voxtally.questionnaire import (
    AGE,
    CHANNELS,
    COMPANY,
    INCOME,
    RECOMMENDATION,
    REQUIRED_COLUMNS,
    RESPONSE_ID,
    ROW_NO,
    SCALE_MAX_BY_COLUMN,
    SECTOR_CODE,
    TIMESTAMPS,
)
from voxtally.sources.stores import resolve_output_dir, publish
from voxtally.sources.tables import ALIASES, read_table


def cleaned_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 2: Return each response's canonical company name and whether an alias was applied."""
    normalized = normalize_names(
        read_raw_responses(spark, data_dir, [ROW_NO, RESPONSE_ID, COMPANY])
    )
    cleaned = apply_aliases(
        normalized, read_table(spark, data_dir, ALIASES), flag="was_aliased"
    )
    return cleaned.select(ROW_NO, RESPONSE_ID, COMPANY, "was_aliased")


def company_dimension(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 3: Build the company dimension, with IDs in name order and the sector of each company's first response."""
    responses = read_cleaned_responses(spark, data_dir, [ROW_NO, SECTOR_CODE])
    return publish(build_company_dimension(responses), output_dir, "companies")


def responses_with_company_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 3: Add the company ID to each cleaned response."""
    responses = read_cleaned_responses(
        spark, data_dir, [ROW_NO, RESPONSE_ID, SECTOR_CODE]
    )
    with_company_ids = attach_company_ids(responses, build_company_dimension(responses))
    return with_company_ids.select(ROW_NO, RESPONSE_ID, COMPANY, "company_id")


def nps_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 5: Classify each response as promoter, passive or detractor, with the underlying score and basis."""
    return add_nps_category(
        read_raw_responses(spark, data_dir, [ROW_NO, RECOMMENDATION])
    ).select(
        ROW_NO,
        recommendation_score(RECOMMENDATION).alias("score"),
        recommendation_basis(RECOMMENDATION).alias("basis"),
        "nps_category",
    )


def channel_mentions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 6: Explode each response into one row per service channel mentioned."""
    responses = read_responses_with_company(spark, data_dir, [RESPONSE_ID, CHANNELS])
    return publish(split_multi_select(responses), output_dir, "channel_mentions")


def age_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 7: Map each response's age band to a life stage."""
    return add_age_category(
        read_raw_responses(spark, data_dir, [ROW_NO, AGE]).select(ROW_NO, AGE)
    )


def income_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 8: Map each response's income band to a socioeconomic category."""
    return add_income_category(
        read_raw_responses(spark, data_dir, [ROW_NO, INCOME]).select(ROW_NO, INCOME)
    )


def ratings_as_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 9: Rescale satisfaction and importance answers to percentages so the two scales are comparable."""
    responses = read_raw_responses(spark, data_dir, [ROW_NO])
    return rescale_percent(
        responses.select(
            ROW_NO, *(name for name in SCALE_MAX_BY_COLUMN if name in responses.columns)
        )
    )


def company_sector_names(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage 15: Build the company dimension with sector names.

    A ``strict`` run fails before writing if a sector code is fractional.
    """
    companies = build_company_dimension(
        read_cleaned_responses(spark, data_dir, [ROW_NO, SECTOR_CODE]), strict=strict
    )
    return publish(add_sector_name(companies), output_dir, "company_sector_names")


def survey_enriched_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Stages 2 to 8: Return typed responses with company ID, sentiment, and NPS, age and income categories."""
    output_path = resolve_output_dir(spark, output_dir)
    responses = read_raw_responses(spark, data_dir, [ROW_NO, *REQUIRED_COLUMNS]).drop(
        *TIMESTAMPS
    )
    aliases = read_table(spark, data_dir, ALIASES)

    def publish_companies() -> DataFrame:
        return publish(
            build_company_dimension(clean_company_names(responses, aliases)),
            output_path,
            "companies",
        )

    def predict_sentiment(df: DataFrame) -> DataFrame:
        return label_texts(
            distinct_texts(df), model or load_sentiment_model(spark, data_dir)
        )

    enriched = enrich_responses(
        responses, aliases, predict_sentiment, publish_companies
    )
    return publish(enriched, output_path, "enriched_responses")
