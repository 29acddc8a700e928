"""Input readers, filter predicates and model loaders shared across jobs."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.text import has_text
from voxtally.models.feature_weights import FeatureWeightModel
from voxtally.models.lexicon import Lexicon
from voxtally.models.pretrained import ONNX_FILES, BatchedModel, build_onnx_model
from voxtally.operators.answers import coerce_integer, drop_null_keys
from voxtally.operators.companies import clean_company_names
from voxtally.operators.partitions import ensure_parallelism
from voxtally.questionnaire import (
    COMPANY,
    IMPORTANCES,
    RATINGS,
    RECOMMENDATION,
    ROW_NO,
    SECTOR_CODE,
)
from voxtally.sources.tables import (
    ALIASES,
    LEXICON,
    RESPONSES,
    SENTIMENT_NETWORK,
    SENTIMENT_WEIGHTS,
    read_table,
    table_path,
)

COMPANY_KEYS = ("company_name", "sector")
CX_COLUMNS = (*RATINGS, *IMPORTANCES)
SCORING_COLUMNS = (RECOMMENDATION, *CX_COLUMNS)


def read_raw_responses(
    spark: SparkSession, data_dir: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read the raw responses table."""
    return read_table(spark, data_dir, RESPONSES, required_cols)


def read_repartitioned_responses(
    spark: SparkSession, data_dir: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read responses for compute-heavy jobs, repartitioning small inputs so they do not run on a single core."""
    return ensure_parallelism(
        read_raw_responses(spark, data_dir, [ROW_NO, *required_cols]), ROW_NO
    )


def read_responses_with_company(
    spark: SparkSession, data_dir: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read raw responses that have a non-blank company name."""
    return read_raw_responses(spark, data_dir, [COMPANY, *required_cols]).filter(
        has_text(COMPANY)
    )


def read_responses_with_sector(
    spark: SparkSession, data_dir: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read responses that have a company name and an integer ``sector``."""
    responses = read_responses_with_company(
        spark, data_dir, [SECTOR_CODE, *required_cols]
    )
    return drop_null_keys(coerce_integer(responses, SECTOR_CODE, "sector"), "sector")


def read_cleaned_responses(
    spark: SparkSession, data_dir: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read responses that have a company name, and normalize it to its canonical spelling."""
    responses = read_raw_responses(spark, data_dir, [COMPANY, *required_cols])
    return clean_company_names(responses, read_table(spark, data_dir, ALIASES))


def with_company_keys(responses: DataFrame) -> DataFrame:
    """Add the ``COMPANY_KEYS`` columns to cleaned responses. Rows with a null sector are kept."""
    return coerce_integer(responses, SECTOR_CODE, "sector").withColumnRenamed(
        COMPANY, "company_name"
    )


def read_keyed_responses(
    spark: SparkSession, data_dir: str, required_cols: Iterable[str] = ()
) -> DataFrame:
    """Read cleaned responses with the ``COMPANY_KEYS`` columns."""
    return with_company_keys(
        read_cleaned_responses(spark, data_dir, [SECTOR_CODE, *required_cols])
    )


def loaded_before(cutoff: str) -> Column:
    """Return a predicate for responses loaded before the ``cutoff`` date or timestamp."""
    return F.col("loaded_at") < F.lit(cutoff).cast("timestamp_ntz")


def loaded_late(hours: int) -> Column:
    """Return a predicate for late-arriving responses, loaded more than ``hours`` hours after submission."""
    return F.timestamp_add("HOUR", F.lit(-hours), "loaded_at") > F.col("submitted_at")


def is_held_out(id_col: str) -> Column:
    """Return a predicate for rows in the 20% holdout set used for model evaluation."""
    return F.col(id_col) % 5 == 0


def load_sentiment_model(spark: SparkSession, data_dir: str) -> FeatureWeightModel:
    """Load the sentiment model bundled with the dataset."""
    return FeatureWeightModel.of_table(read_table(spark, data_dir, SENTIMENT_WEIGHTS))


def load_pretrained_model(spark: SparkSession, data_dir: str) -> BatchedModel:
    """Load the bundled pretrained ONNX model from the table that stores its files."""
    files = read_table(
        spark, data_dir, SENTIMENT_NETWORK, ["file_name", "content"]
    ).select("file_name", "content")
    contents = dict(files.filter(F.col("file_name").isin(*ONNX_FILES)).collect())
    return build_onnx_model(spark, contents, table_path(data_dir, SENTIMENT_NETWORK))


def load_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Load the sentiment lexicon bundled with the dataset."""
    return Lexicon(read_table(spark, data_dir, LEXICON))
