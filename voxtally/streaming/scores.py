"""Streaming score aggregations. State holds only a few running totals per group, not individual responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.basics import truncate_to_hour
from voxtally.functions.text import has_text
from voxtally.operators.answers import add_nps_category, coerce_integer, drop_null_keys
from voxtally.operators.companies import clean_company_names, assign_company_ids
from voxtally.operators.scores import (
    NPS_TOTALS,
    nps_score,
    nps_totals,
    score_totals,
    with_scores,
)
from voxtally.operators.versions import VERSION_ORDER, CurrentResponses
from voxtally.plans.inputs import COMPANY_KEYS, loaded_late, with_company_keys
from voxtally.questionnaire import COMPANY, RECOMMENDATION, RESPONSE_ID, SECTOR_CODE
from voxtally.sources.tables import ALIASES, RESPONSES, read_table
from voxtally.streaming.runtime import Pace, StreamJob, add_to_totals, upsert


def _company_totals(job: StreamJob, data_dir: str) -> DataFrame:
    """Compute running totals per company and sector, keyed by name because company IDs are not stable."""
    cleaned_df = clean_company_names(
        job.read(data_dir, RESPONSES), read_table(job.spark, data_dir, ALIASES)
    )
    return score_totals(with_company_keys(cleaned_df), *COMPANY_KEYS)


def stream_company_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Update each company's NPS and customer experience score as responses arrive.

    A new company name can change any ID, so each batch reassigns IDs and republishes all companies.
    """
    job = StreamJob(spark, "live_company_scores", output_dir, pace)
    table = job.snapshot_table("scores")

    def publish_scores(totals_df: DataFrame, _: int) -> None:
        companies_df = drop_null_keys(
            assign_company_ids(totals_df, "company_name"), "sector"
        )
        output_cols = [
            *COMPANY_KEYS,
            "company_id",
            *NPS_TOTALS,
            "nps_score",
            "overall_cx_score",
        ]
        table.publish(with_scores(companies_df).select(*output_cols))

    job.run(_company_totals(job, data_dir), "complete", publish_scores)
    return table.read()


def stream_sector_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Update the sector index as responses arrive, averaging company scores computed over all responses to date."""
    job = StreamJob(spark, "live_sector_scores", output_dir, pace)
    table = job.snapshot_table("scores")

    def publish_index(totals_df: DataFrame, _: int) -> None:
        sector_index_df = (
            with_scores(totals_df)
            .groupBy("sector")
            .agg(
                F.sum("count_of_responses").alias("count_of_responses"),
                F.count("*").alias("company_count"),
                F.count("overall_cx_score").alias("scored_companies"),
                F.avg("overall_cx_score").alias("sector_score"),
            )
        )
        table.publish(sector_index_df)

    job.run(
        drop_null_keys(_company_totals(job, data_dir), "sector"),
        "complete",
        publish_index,
    )
    return table.read()


def stream_hourly_sector_nps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Track response counts and NPS per sector and submission hour, updating past hours when late data arrives."""
    job = StreamJob(spark, "hourly_sector_nps", output_dir, pace)
    table = job.snapshot_table("hours")
    keys = ["hour_start", "sector"]
    with_company_df = coerce_integer(
        job.read(data_dir, RESPONSES).filter(has_text(COMPANY)), SECTOR_CODE, "sector"
    )
    responses_df = add_nps_category(
        drop_null_keys(with_company_df, "sector", "submitted_at")
    )
    by_hour = responses_df.withColumn(
        "hour_start", truncate_to_hour("submitted_at")
    ).groupBy(*keys)
    totals_df = by_hour.agg(
        *nps_totals(), F.count_if(loaded_late(hours=1)).alias("late_count")
    )
    hourly_df = totals_df.select(
        *keys, "count_of_responses", "late_count", nps_score().alias("nps_score")
    )
    job.run(hourly_df, "update", lambda updates_df, _: upsert(table, updates_df, keys))
    return table.read()


def stream_latest_response_nps(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Update company NPS using the latest version of each response ID, so corrections replace earlier answers.

    Each batch is merged into a narrow table of current versions. New versions are added to the
    totals and superseded versions are subtracted.
    """
    job = StreamJob(spark, "latest_response_nps", output_dir, pace)
    table = job.snapshot_table("scores")
    current_responses = CurrentResponses(spark, f"{job.folder}/current_responses")
    aliases_df = read_table(spark, data_dir, ALIASES)
    answer_cols = [COMPANY, SECTOR_CODE, RECOMMENDATION]

    def finalize_scores(totals_df: DataFrame) -> DataFrame:
        return totals_df.filter("count_of_responses > 0").withColumn(
            "nps_score", nps_score()
        )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        null_id_df = batch_df.filter(F.isnull(RESPONSE_ID)).withColumn(
            "change", F.lit(1)
        )
        changes_df = current_responses.merge(
            batch_df, batch_id, recall=answer_cols
        ).unionByName(null_id_df)
        valid_df = drop_null_keys(
            with_company_keys(clean_company_names(changes_df, aliases_df)), "sector"
        )
        totals_df = (
            add_nps_category(valid_df)
            .groupBy(*COMPANY_KEYS, "change")
            .agg(*nps_totals())
        )
        delta_df = totals_df.selectExpr(
            *COMPANY_KEYS, *(f"change * {name} AS {name}" for name in NPS_TOTALS)
        )
        add_to_totals(table, delta_df, COMPANY_KEYS, batch_id, finalize_scores)

    job.run(
        job.read(data_dir, RESPONSES).select(RESPONSE_ID, *VERSION_ORDER, *answer_cols),
        "append",
        merge_batch,
    )
    return table.read().select(*COMPANY_KEYS, "count_of_responses", "nps_score")
