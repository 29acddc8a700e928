"""Streaming data quality checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.basics import truncate_to_hour
from voxtally.operators.answers import drop_null_keys
from voxtally.operators.companies import clean_company_names
from voxtally.operators.subsectors import deduplicate_listings
from voxtally.operators.validation import SIGNUP_COLUMNS, signup_checks, clean_signups
from voxtally.questionnaire import COMPANY, ROW_NO
from voxtally.sources.tables import ALIASES, LOOKUP, RESPONSES, SIGNUPS, read_table
from voxtally.streaming.runtime import Pace, StreamJob, add_to_totals, upsert

# Maps each sign-up check to its failure count column.
FAILURE_COLUMNS = {
    "no_null_user_ids": "null_id_rows",
    "emails_are_valid": "bad_email_rows",
    "age_values": "bad_age_rows",
}


def stream_unassigned_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Maintain a table of companies that have responses but no subsector in the lookup table."""
    job = StreamJob(spark, "unassigned_work_list", output_dir, pace)
    table = job.snapshot_table("companies")
    assigned_df = drop_null_keys(
        deduplicate_listings(read_table(spark, data_dir, LOOKUP)), "subsector"
    )
    cleaned_df = clean_company_names(
        job.read(data_dir, RESPONSES), read_table(spark, data_dir, ALIASES)
    )
    companies_df = cleaned_df.groupBy(F.col(COMPANY).alias("company_name")).agg(
        F.count("*").alias("response_count"),
        F.min(ROW_NO).alias("first_row_no"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )

    def upsert_unassigned(updates_df: DataFrame, _: int) -> None:
        upsert(
            table,
            updates_df.join(assigned_df, "company_name", "left_anti"),
            ["company_name"],
        )

    job.run(companies_df, "update", upsert_unassigned)
    return table.read()


def stream_signup_checks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Validate incoming sign-ups and maintain hourly check results. Duplicate sign-ups are counted once."""
    job = StreamJob(spark, "signup_check_history", output_dir, pace)
    table = job.snapshot_table("hours")
    # A row is new if its earliest and latest batch timestamps match. Unlike dropDuplicates, an aggregation
    # combines duplicates before the shuffle, so a heavily duplicated sign-up does not cause data skew.
    timestamped_df = clean_signups(job.read(data_dir, SIGNUPS)).withColumn(
        "batch_time", F.current_timestamp()
    )
    signups_df = timestamped_df.groupBy(*SIGNUP_COLUMNS).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )

    def add_passed_flag(totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn(
            "passed", F.greatest(*FAILURE_COLUMNS.values()) == 0
        )

    def update_failure_counts(batch_df: DataFrame, batch_id: int) -> None:
        failure_aggs = (
            F.count_if(check.fails).alias(FAILURE_COLUMNS[check.name])
            for check in signup_checks()
        )
        by_hour = batch_df.filter("is_new").groupBy(
            truncate_to_hour("signed_up_at").alias("hour_start")
        )
        counts_df = by_hour.agg(F.count("*").alias("total_rows"), *failure_aggs)
        add_to_totals(table, counts_df, ["hour_start"], batch_id, add_passed_flag)

    job.run(signups_df, "update", update_failure_counts)
    return table.read()
