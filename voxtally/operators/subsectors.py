"""Map companies to subsectors using the manually maintained lookup table.

The join key can be ``company_id``, which goes stale whenever companies are renumbered, or
``company_name``, which does not.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.errors import DataQualityError
from voxtally.operators.answers import drop_null_keys
from voxtally.operators.companies import normalize_names
from voxtally.operators.joins import lookup_join, find_unmatched_rows
from voxtally.sources.tables import require_columns

logger = logging.getLogger(__name__)

MAX_REPORTED_EXAMPLES = 5


def deduplicate_listings(lookup: DataFrame) -> DataFrame:
    """Return one row per normalized ``company_name``, with its minimum ``listed_id`` and ``subsector``."""
    require_columns(
        lookup, ["company_id", "company_name", "subsector"], "the subsector lookup"
    )
    by_name = normalize_names(lookup, "company_name").groupBy("company_name")
    return by_name.agg(
        F.min("company_id").alias("listed_id"), F.min("subsector").alias("subsector")
    )


def attach_subsector_by_name(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``subsector`` by joining on ``company_name``, with null if unmatched. The join never duplicates rows."""
    return lookup_join(
        df, deduplicate_listings(lookup).drop("listed_id"), "company_name"
    )


def attach_subsector(
    df: DataFrame, lookup: DataFrame, join_key: str = "company_id"
) -> DataFrame:
    """Join each row to every subsector for its key; ``listings`` counts the lookup rows for that pair.

    Unmatched rows are kept with a null ``subsector``.
    """
    require_columns(df, [join_key])
    require_columns(lookup, [join_key, "subsector"], "the subsector lookup")
    grouped_lookup = drop_null_keys(lookup, join_key, "subsector").groupBy(
        join_key, "subsector"
    )
    return lookup_join(df, grouped_lookup.agg(F.count("*").alias("listings")), join_key)


def subsector_scores(
    company_scores: DataFrame, lookup: DataFrame, join_key: str = "company_id"
) -> DataFrame:
    """Return the mean company score per subsector, counting each score once per matching lookup row."""
    require_columns(company_scores, [join_key, "overall_cx_score"])
    score = F.col("overall_cx_score")
    listing_count = F.col("listings")
    mean = F.sum(score * listing_count) / F.sum(
        F.when(score.isNotNull(), listing_count)
    )
    matched = drop_null_keys(
        attach_subsector(company_scores, lookup, join_key), "subsector"
    )
    return matched.groupBy("subsector").agg(mean.alias("cx_score"))


def find_unassigned_companies(
    company_scores: DataFrame, lookup: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return scored companies whose ID is missing from the lookup or maps to a null subsector."""
    require_columns(lookup, ["company_id", "subsector"], "the subsector lookup")
    score_counts = company_scores.groupBy("company_id", *extra_columns).agg(
        F.count("*").alias("score_rows")
    )
    unmatched = find_unmatched_rows(score_counts, lookup, "company_id", "subsector")
    return unmatched.select("company_id", *extra_columns, "reason", "score_rows")


def report_unassigned(unassigned: DataFrame, strict: bool = False) -> bool:
    """Warn about companies without a subsector, or raise if ``strict``. Return whether any were found."""
    examples = (
        unassigned.select("company_id")
        .orderBy("company_id")
        .take(MAX_REPORTED_EXAMPLES)
    )
    if examples:
        message = "Scored companies have no subsector, among them " + ", ".join(
            row[0] for row in examples
        )
        if strict:
            raise DataQualityError(message)
        logger.warning(message)
    return bool(examples)
