"""Input table schemas and readers. Each table is a ``<name>.parquet`` file or directory in the data directory."""

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from voxtally.errors import MissingColumnsError
from voxtally.questionnaire import ANSWER_COLUMNS, RESPONSE_ID, ROW_NO
from voxtally.sources.files import require_path

RESPONSES = "survey_responses"
EXPORTS = "survey_exports"
LOOKUP = "assigned_companies"
ALIASES = "company_aliases"
SECTOR_SUBSECTORS = "sector_subsectors"
LABELLED_COMMENTS = "labelled_comments"
LEXICON = "sentiment_lexicon"
SENTIMENT_WEIGHTS = "sentiment_weights"
SENTIMENT_NETWORK = "sentiment_network"
MARGINS = "population_margins"
SIGNUPS = "user_signups"

COLUMN_TYPES = {
    RESPONSES: {
        ROW_NO: "bigint",
        **{
            name: "bigint" if name == RESPONSE_ID else "string"
            for name in ANSWER_COLUMNS
        },
        "submitted_at": "timestamp_ntz",
        "loaded_at": "timestamp_ntz",
    },
    EXPORTS: {
        "file_id": "bigint",
        "file_name": "string",
        "loaded_at": "timestamp_ntz",
        "csv_text": "string",
    },
    LOOKUP: {"company_id": "string", "company_name": "string", "subsector": "string"},
    ALIASES: {"alias_name": "string", "canonical_name": "string"},
    SECTOR_SUBSECTORS: {"sector": "string", "subsector": "string"},
    LABELLED_COMMENTS: {
        "comment_id": "bigint",
        "comment_text": "string",
        "hand_label": "string",
    },
    LEXICON: {"word": "string", "polarity": "int"},
    SENTIMENT_WEIGHTS: {
        "feature": "string",
        "weight_0": "int",
        "weight_1": "int",
        "weight_2": "int",
    },
    SENTIMENT_NETWORK: {"file_name": "string", "content": "binary"},
    MARGINS: {"category": "string", "margin_of": "string", "people": "bigint"},
    SIGNUPS: {
        "user_id": "bigint",
        "email": "string",
        "age": "string",
        "signed_up_at": "timestamp_ntz",
    },
}


def get_table_schema(table_name: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    return ", ".join(
        f"{column} {data_type}"
        for column, data_type in COLUMN_TYPES[table_name].items()
    )


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def require_columns(
    df: DataFrame, required_cols: Iterable[str], table_name: str = "the input"
) -> None:
    """Raise ``MissingColumnsError`` listing any required columns missing from the DataFrame."""
    if missing_cols := set(required_cols) - set(df.columns):
        raise MissingColumnsError(table_name, missing_cols)


def checksum(df: DataFrame) -> str:
    """Return a short checksum of the DataFrame's content, independent of row order."""
    return df.selectExpr("concat_ws('-', count(*), hex(bit_xor(xxhash64(*))))").first()[
        0
    ]


def files_checksum(spark: SparkSession, paths: Iterable[str]) -> str:
    """Checksum file metadata recursively to detect added, removed or rewritten files without reading them."""
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
    )
    return checksum(files_df.drop("content"))


def read_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    required_cols: Iterable[str] = (),
) -> DataFrame:
    """Read an input table using the schema in its files, and validate that it has the required columns."""
    path = table_path(data_dir, table_name)
    require_path(spark, path)
    df = spark.read.parquet(path)
    require_columns(df, required_cols, table_name)
    return df


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, files_per_batch: int | None
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    path = table_path(data_dir, table_name)
    require_path(spark, path)
    reader = spark.readStream.schema(get_table_schema(table_name))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source rejects a single-file path, but accepts a glob that matches only that path.
    return reader.parquet(re.sub(r"t$", "[t]", path))
