"""Pipeline stages that compute and publish scores. Each scans the responses once."""

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators.answers import add_nps_category, drop_null_keys
from voxtally.operators.companies import assign_company_ids
from voxtally.operators.scores import (
    cx_score,
    cx_totals,
    experience_scores,
    mean_importances,
    net_promoter_scores,
    sector_scores,
    value_counts,
)
from voxtally.operators.subsectors import (
    attach_subsector,
    report_unassigned,
    subsector_scores,
    find_unassigned_companies,
)
from voxtally.plans.inputs import (
    COMPANY_KEYS,
    CX_COLUMNS,
    read_cleaned_responses,
    read_keyed_responses,
    read_responses_with_company,
)
from voxtally.questionnaire import COMPANY, IMPORTANCES, RECOMMENDATION, REGION
from voxtally.sources.stores import resolve_output_dir, publish
from voxtally.sources.tables import LOOKUP, read_table


def importance_by_attribute(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 10: compute the mean importance of each service attribute per company."""
    means = mean_importances(read_cleaned_responses(spark, data_dir, IMPORTANCES))
    published = publish(means, output_dir, "importance_by_attribute", as_csv=True)
    return published.toDF(COMPANY, "attribute", "average_score")


def company_nps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 11: compute the Net Promoter Score and its underlying counts per company and sector."""
    responses = add_nps_category(
        read_keyed_responses(spark, data_dir, [RECOMMENDATION])
    )
    return publish(
        net_promoter_scores(responses, COMPANY_KEYS), output_dir, "company_nps"
    )


def region_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 12: count responses per region, without normalizing region names."""
    counts = value_counts(
        read_responses_with_company(spark, data_dir, [REGION]), REGION
    ).toDF("State", "Count")
    return publish(counts, output_dir, "region_counts", as_csv=True).toDF(
        "state", "response_count"
    )


def _scores_with_company_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CX scores with company name and ID.

    IDs are assigned after aggregation to avoid joining the responses to the company table. Groups with a null
    sector are dropped only afterwards, because their companies also consume an ID.
    """
    responses = read_keyed_responses(spark, data_dir, CX_COLUMNS)
    totals_with_ids = assign_company_ids(
        responses.groupBy(*COMPANY_KEYS).agg(*cx_totals(responses)), "company_name"
    )
    return drop_null_keys(totals_with_ids, "sector").withColumn(
        "overall_cx_score", cx_score()
    )


def company_cx_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 13: compute the importance-weighted customer experience (CX) score per company and sector."""
    scores = _scores_with_company_ids(spark, data_dir).select(
        "company_id", "sector", "overall_cx_score"
    )
    return publish(scores, output_dir, "company_cx_scores")


def sector_cx_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage 14: compute each sector's CX score as the unweighted mean of its company scores."""
    scores = experience_scores(
        read_keyed_responses(spark, data_dir, CX_COLUMNS), COMPANY_KEYS
    )
    return publish(sector_scores(scores), output_dir, "sector_cx_scores")


def company_subsector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail rows for stage 16: company scores joined to the subsector lookup on company ID.

    ``listings`` weights each score by its number of matching lookup rows. Both ``subsector`` and ``listings``
    are null for companies missing from the lookup.
    """
    scores = _scores_with_company_ids(spark, data_dir).select(
        "company_id", *COMPANY_KEYS, "overall_cx_score"
    )
    return attach_subsector(scores, read_table(spark, data_dir, LOOKUP))


def subsector_cx_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage 16: compute each subsector's CX score, joining to the lookup on company ID.

    Scored companies without a subsector are written to the ``unassigned_companies`` table. If there are any,
    ``strict`` mode fails without writing scores.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    lookup = read_table(spark, data_dir, LOOKUP, ["company_id", "subsector"])
    scores = _scores_with_company_ids(spark, data_dir)
    report_unassigned(
        publish(
            find_unassigned_companies(scores, lookup),
            resolved_dir,
            "unassigned_companies",
        ),
        strict,
    )
    return publish(
        subsector_scores(scores, lookup), resolved_dir, "subsector_cx_scores"
    )


def subsector_lookup_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the scored companies that have no subsector in the lookup.

    Subsector scores are published only if there are none; otherwise the existing output is left unchanged.
    """
    resolved_dir = resolve_output_dir(spark, output_dir)
    lookup = read_table(spark, data_dir, LOOKUP, ["company_id", "subsector"])
    scores = _scores_with_company_ids(spark, data_dir).withColumnRenamed(
        "company_name", COMPANY
    )
    unassigned = publish(
        find_unassigned_companies(scores, lookup, COMPANY),
        resolved_dir,
        "unassigned_companies",
    )
    if not report_unassigned(unassigned):
        publish(subsector_scores(scores, lookup), resolved_dir, "subsector_cx_scores")
    return unassigned
