"""Exactly-once streaming ingestion of survey responses and CSV exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.text import has_text
from voxtally.operators.answers import (
    add_categories,
    add_nps_category,
    coerce_integer,
    drop_null_keys,
)
from voxtally.operators.companies import clean_company_names
from voxtally.operators.exports import content_digest, load_files
from voxtally.operators.scores import nps_score, nps_totals
from voxtally.operators.sentiment import (
    SentimentModel,
    attach_labels,
    distinct_texts,
    label_texts,
)
from voxtally.plans.inputs import COMPANY_KEYS, load_sentiment_model, with_company_keys
from voxtally.questionnaire import (
    AGE,
    COMMENT,
    COMPANY,
    INCOME,
    RECOMMENDATION,
    RESPONSE_ID,
    ROW_NO,
    SECTOR_CODE,
)
from voxtally.session import background_actions
from voxtally.sources.stores import CompactedLog
from voxtally.sources.tables import ALIASES, EXPORTS, RESPONSES, read_table
from voxtally.streaming.runtime import Pace, StreamJob, add_to_totals


def stream_enriched_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
    model: SentimentModel | None = None,
) -> DataFrame:
    """Clean incoming responses, add categories and sentiment labels, and append them to the enriched table.

    Company IDs are omitted because they can change when new company names arrive.
    """
    job = StreamJob(spark, "live_enriched_responses", output_dir, pace)
    table = job.batch_table("responses")
    model = model or load_sentiment_model(spark, data_dir)
    aliases_df = read_table(spark, data_dir, ALIASES)
    id_cols = [ROW_NO, RESPONSE_ID, COMPANY, SECTOR_CODE]
    answer_cols = [COMMENT, RECOMMENDATION, AGE, INCOME]

    def enrich_and_append(batch_df: DataFrame, batch_id: int) -> None:
        cleaned_df = coerce_integer(
            clean_company_names(batch_df, aliases_df), SECTOR_CODE
        )
        labels_df = label_texts(
            distinct_texts(batch_df.filter(has_text(COMPANY))), model
        )
        table.append(
            add_categories(attach_labels(cleaned_df, labels_df)).drop(*answer_cols),
            batch_id,
        )

    job.run(
        job.read(data_dir, RESPONSES).select(*id_cols, *answer_cols),
        "append",
        enrich_and_append,
    )
    return table.read()


def _deduplicate_files(
    files_df: DataFrame, digest_log: CompactedLog, batch_id: int
) -> DataFrame:
    """Deduplicate files within and across batches, comparing content digests rather than the full text."""
    digests_df = files_df.groupBy(content_digest().alias("digest")).agg(
        F.min("file_id").alias("file_id")
    )

    def get_new_digests(seen_df: DataFrame | None) -> DataFrame:
        return (
            digests_df
            if seen_df is None
            else digests_df.join(seen_df, "digest", "left_anti")
        )

    return files_df.join(
        digest_log.append(get_new_digests, batch_id).select("file_id"),
        "file_id",
        "left_semi",
    )


def stream_export_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace | None = None,
) -> DataFrame:
    """Ingest CSV exports as they arrive, skipping duplicate files, and update company NPS incrementally.

    Valid records are appended to ``records``, and invalid files and records to ``quarantine``.
    """
    job = StreamJob(spark, "export_intake", output_dir, pace)
    digest_log = CompactedLog(spark, f"{job.folder}/seen_files", "digest")
    records_table, quarantine_table = map(job.batch_table, ("records", "quarantine"))
    scores_table = job.snapshot_table("scores")
    aliases_df = read_table(spark, data_dir, ALIASES)

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_result = load_files(_deduplicate_files(batch_df, digest_log, batch_id))
        with background_actions(spark) as submit:
            submit(quarantine_table.append, load_result.quarantine, batch_id)
            valid_df = records_table.append(load_result.accepted, batch_id)
        responses_df = drop_null_keys(
            with_company_keys(clean_company_names(valid_df, aliases_df)), "sector"
        )
        # Each digest belongs to exactly one batch, so distinct file counts are additive across batches.
        by_company = add_nps_category(responses_df).groupBy(*COMPANY_KEYS)
        delta_df = by_company.agg(
            *nps_totals(), F.count_distinct("file_id").alias("file_count")
        )
        add_to_totals(
            scores_table,
            delta_df,
            COMPANY_KEYS,
            batch_id,
            lambda df: df.withColumn("nps_score", nps_score()),
        )

    job.run(
        job.read(data_dir, EXPORTS).select("file_id", "csv_text"),
        "append",
        ingest_batch,
    )
    return scores_table.read().select(
        *COMPANY_KEYS, "count_of_responses", "file_count", "nps_score"
    )
