"""Jobs that maintain tables persisted across runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators.companies import assign_company_ids
from voxtally.operators.registry import merge_into_registry
from voxtally.operators.subsectors import attach_subsector_by_name
from voxtally.operators.versions import CurrentResponses
from voxtally.plans.inputs import read_cleaned_responses, read_raw_responses
from voxtally.questionnaire import COMPANY, RESPONSE_ID, ROW_NO, TIMESTAMPS
from voxtally.session import background_actions
from voxtally.sources.stores import SnapshotTable, resolve_output_dir, publish
from voxtally.sources.tables import LOOKUP, read_table


def merge_load(batch: DataFrame, output_dir: str, load_name: str) -> DataFrame:
    """Upsert a batch into ``current_responses`` and return that table. The merge is idempotent.

    Rows with a null ID are quarantined in ``responses_without_id``, partitioned by load name.
    """
    target = CurrentResponses(batch.sparkSession, f"{output_dir}/current_responses")
    with background_actions(batch.sparkSession) as submit:
        submit(
            publish,
            batch.filter(F.isnull(RESPONSE_ID)),
            output_dir,
            f"responses_without_id/load={load_name}",
        )
        target.merge(batch)
    return target.read()


def merge_responses(
    spark: SparkSession, data_dir: str, output_dir: str, load_name: str
) -> DataFrame:
    """Upsert the responses in ``data_dir`` as one batch, keeping the latest version of each response."""
    return merge_load(
        read_raw_responses(spark, data_dir, [ROW_NO, RESPONSE_ID, *TIMESTAMPS]),
        output_dir,
        load_name,
    )


def company_registry_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge this run's companies into the registry, preserving existing IDs and assigning new ones sequentially."""
    registry = SnapshotTable(
        spark, f"{resolve_output_dir(spark, output_dir)}/company_registry"
    )
    responses = read_cleaned_responses(spark, data_dir).withColumnRenamed(
        COMPANY, "company_name"
    )
    return merge_into_registry(registry, responses, read_table(spark, data_dir, LOOKUP))


def rekeyed_subsector_lookup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the stale subsector lookup with one row per company, keyed by its current ID.

    Subsectors are matched by company name and are null where unassigned. The table is written as CSV
    so the missing values can be filled in manually.
    """
    names = (
        read_cleaned_responses(spark, data_dir)
        .select(F.col(COMPANY).alias("company_name"))
        .distinct()
    )
    lookup = attach_subsector_by_name(
        assign_company_ids(names, "company_name"), read_table(spark, data_dir, LOOKUP)
    )
    return publish(
        lookup.select("company_id", "company_name", "subsector"),
        output_dir,
        "rekeyed_lookup",
        as_csv=True,
    )
