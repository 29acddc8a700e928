"""Data quality checks for stored runs, responses and account sign-ups."""

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.errors import DataQualityError
from voxtally.functions.categories import NPS_CATEGORIES, SENTIMENTS
from voxtally.functions.text import has_text
from voxtally.operators.joins import lookup_join, with_unmatched_reason
from voxtally.operators.quality import Check, evaluate_checks, report_failures
from voxtally.operators.scores import NPS_TOTALS
from voxtally.operators.validation import (
    add_rule_violations,
    signup_checks,
    clean_signups,
)
from voxtally.plans.inputs import read_repartitioned_responses
from voxtally.plans.runs import TABLES, RunInputs, run_stages
from voxtally.questionnaire import (
    CHANNELS,
    COMPANY,
    RESPONSE_ID,
    ROW_NO,
    SECTOR_CODE,
    SENTIMENT,
)
from voxtally.session import background_actions
from voxtally.sources.stores import (
    StageStore,
    resolve_output_dir,
    publish,
    write_partitioned_tables,
)
from voxtally.sources.tables import SIGNUPS, read_table

logger = logging.getLogger(__name__)

# Column names and order that downstream consumers of the published score tables depend on.
PUBLISHED_SCHEMAS = {
    "stage_10": [COMPANY, "Attribute", "Average_score"],
    "stage_11": ["company_name", "sector", *NPS_TOTALS, "nps_score"],
    "stage_12": ["State", "Count"],
    "stage_13": ["company_id", "sector", "overall_cx_score"],
    "stage_14": ["sector", "sector_score"],
    "stage_15": ["company_id", COMPANY, SECTOR_CODE, "sector_name"],
    "stage_16": ["subsector", "cx_score"],
}


def check_stage_rows(store: StageStore, lookup: DataFrame) -> DataFrame:
    """Count the rows of a stored run that violate each invariant. A missing table raises an error."""
    tables = {name: store.read(name) for name in TABLES}

    def add_listed_id(df: DataFrame) -> DataFrame:
        return lookup_join(
            df,
            tables["companies"].selectExpr(COMPANY, "company_id AS listed_id"),
            COMPANY,
        )

    def flag_unmatched_subsectors(df: DataFrame) -> DataFrame:
        return with_unmatched_reason(df, lookup, "company_id", "subsector")

    def evaluate(
        stage: int,
        check: Check,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        df = tables[f"stage_{stage}"]
        try:
            result = evaluate_checks(prepare(df) if prepare else df, [check])
        except AnalysisException as error:
            logger.error(
                "Check %s cannot be evaluated, so every row fails it: %s",
                check.name,
                error,
            )
            result = evaluate_checks(df, [Check(check.name, F.lit(False))])
        return result.select(
            "check_name",
            F.lit(stage).alias("stage"),
            "total_rows",
            "failed_rows",
            "passed",
        )

    counts_match_sql = "count_of_promoters + count_of_detractors + count_of_passives = count_of_responses"
    results = [
        evaluate(2, Check("names_present", has_text(COMPANY))),
        evaluate(
            3,
            Check("company_ids_match", F.expr("company_id = listed_id")),
            add_listed_id,
        ),
        evaluate(4, Check("sentiment_valid", F.col(SENTIMENT).isin(*SENTIMENTS))),
        evaluate(5, Check("nps_valid", F.col("nps_category").isin(*NPS_CATEGORIES))),
        evaluate(6, Check("channels_present", has_text(CHANNELS))),
        evaluate(7, Check("ages_mapped", F.isnotnull("age_category"))),
        evaluate(11, Check("nps_counts_add_up", F.expr(counts_match_sql))),
        evaluate(12, Check("states_present", F.isnotnull("State"))),
        evaluate(
            13,
            Check("subsectors_mapped", F.isnull("reason")),
            flag_unmatched_subsectors,
        ),
    ]
    return reduce(DataFrame.union, results)


def check_stage_schemas(store: StageStore) -> None:
    """Raise ``DataQualityError`` listing every published table whose columns differ from the expected schema."""
    with background_actions(store.spark) as submit:
        column_futures = {
            name: submit(store.stored_columns, name) for name in PUBLISHED_SCHEMAS
        }
    mismatches = [
        f"{name} has {column_futures[name].result()} instead of {expected}"
        for name, expected in PUBLISHED_SCHEMAS.items()
        if column_futures[name].result() != expected
    ]
    if mismatches:
        raise DataQualityError("; ".join(mismatches))


def verify_run(store: StageStore, lookup: DataFrame) -> DataFrame:
    """Write a completed run's row-level check results to its ``reports/checks``, then validate its schemas."""
    results = publish(check_stage_rows(store, lookup), store.path, "reports/checks")
    check_stage_schemas(store)
    return results


def stage_output_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages, verify the stored tables before publishing them, and return the failures per check."""
    inputs = RunInputs.from_tables(spark, data_dir)
    store = StageStore.begin(
        spark, resolve_output_dir(spark, output_dir), inputs.fingerprint()
    )
    run_stages(inputs, store)
    results = verify_run(store, inputs.lookup)
    store.publish()
    return results


def signup_quality_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write cleaned, deduplicated sign-ups, validate their IDs, emails and ages, and return the check results.

    Failures are logged at their severity level. A ``strict`` run raises on a failed ``ERROR`` check, after both
    tables are written.
    """
    output_path = resolve_output_dir(spark, output_dir)
    cleaned = publish(
        clean_signups(read_table(spark, data_dir, SIGNUPS)).distinct(),
        output_path,
        "cleaned_signups",
    )
    results = publish(
        evaluate_checks(cleaned, signup_checks()), output_path, "signup_checks"
    )
    report_failures(results, strict)
    return results


def response_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Partition responses into passing and quarantined tables, and return one row per rule violation.

    The two tables are ``responses/verdict=passing`` and ``responses/verdict=quarantined``. They contain the
    original rows plus ``broken_rules``. Violation counts are written to ``failures_per_rule``.
    """
    output_path = resolve_output_dir(spark, output_dir)
    status = F.when(F.size("broken_rules") == 0, "passing").otherwise("quarantined")
    flagged = add_rule_violations(
        read_repartitioned_responses(spark, data_dir)
    ).withColumn("verdict", status)
    _, quarantined = write_partitioned_tables(
        flagged, f"{output_path}/responses", "verdict", ["passing", "quarantined"]
    )
    failures = quarantined.select(
        ROW_NO, F.explode("broken_rules").alias("rule_name"), RESPONSE_ID
    )
    publish(
        failures.groupBy("rule_name").agg(F.count("*").alias("failed_rows")),
        output_path,
        "failures_per_rule",
    )
    return failures
