"""Data profiling and data quality jobs for raw responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators import profiling
from voxtally.plans.inputs import read_responses_with_company, read_raw_responses
from voxtally.questionnaire import (
    ANSWER_COLUMNS,
    COMPANY,
    NUMERIC_COLUMNS,
    ROW_NO,
    SCALE_MAX_BY_COLUMN,
)


def response_preview(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the first ``count`` raw responses."""
    columns = [ROW_NO, *ANSWER_COLUMNS]
    return profiling.preview_rows(
        read_raw_responses(spark, data_dir, columns).select(*columns), ROW_NO, count
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total row count and the number of missing values in each answer column."""
    return profiling.count_missing_values(
        read_raw_responses(spark, data_dir), ANSWER_COLUMNS
    )


def survey_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact column statistics: dispersion and quartiles for numbers, distinct and top values for text."""
    return profiling.describe_columns(
        read_raw_responses(spark, data_dir), ANSWER_COLUMNS, NUMERIC_COLUMNS
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile very large datasets cheaply, using sketches to approximate distinct counts and quartiles."""
    return profiling.sketch_columns(
        read_raw_responses(spark, data_dir), ANSWER_COLUMNS, NUMERIC_COLUMNS
    )


def numeric_coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each rating column that parse as numbers, fail to parse or are out of range."""
    return profiling.profile_numeric_conversion(
        read_raw_responses(spark, data_dir), SCALE_MAX_BY_COLUMN
    )


def approx_frequent_spellings(
    spark: SparkSession, data_dir: str, one_in: int = 1000
) -> DataFrame:
    """Return the most frequent raw company name spellings, to help prioritize new aliases.

    The counts are exact, since spellings repeat often enough for partial aggregation before the shuffle.
    """
    frequent = profiling.frequent_values(
        read_responses_with_company(spark, data_dir), COMPANY, one_in
    )
    return frequent.select(
        F.col(COMPANY).alias("spelling"), F.col("count").alias("estimated_count")
    )
