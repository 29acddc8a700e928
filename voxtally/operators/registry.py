"""Registry of stable company IDs: existing IDs never change, and only new companies are assigned one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.operators.companies import ID_PREFIX, format_company_id, normalize_names
from voxtally.operators.ranking import with_dense_rank
from voxtally.sources.scratch import materialize
from voxtally.sources.stores import SnapshotTable
from voxtally.sources.tables import require_columns

_VALID_ID_PATTERN = rf"\A{ID_PREFIX}[0-9]{{1,15}}\z"


def _parse_company_ids(df: DataFrame) -> DataFrame:
    numeric_id = F.substr("company_id", F.lit(len(ID_PREFIX) + 1)).try_cast("bigint")
    return df.select("company_name", numeric_id.alias("number"))


def _resolve_id_conflicts(parsed_ids: DataFrame) -> DataFrame:
    """Keep the lexicographically first name for each ID, then the lowest ID for each name."""
    name_per_id = parsed_ids.groupBy("number").agg(
        F.min("company_name").alias("company_name")
    )
    return name_per_id.groupBy("company_name").agg(F.min("number").alias("number"))


def merge_into_registry(
    registry: SnapshotTable, responses: DataFrame, lookup_df: DataFrame
) -> DataFrame:
    """Upsert each ``company_name`` in ``responses`` into the registry and refresh all response counts.

    If the registry does not exist yet, it is seeded with the valid IDs in the manually maintained ``lookup_df``.
    New companies get IDs in name order, starting after the highest ID ever listed, so IDs are never reused.
    ``status`` is ``new`` for new companies, ``dormant`` for those without responses, and ``kept`` otherwise.
    """
    require_columns(lookup_df, ["company_id", "company_name"], "the subsector lookup")
    metadata = registry.facts()
    if metadata:
        existing_ids = parsed_ids = _parse_company_ids(registry.read())
    else:
        valid_lookup = lookup_df.filter(F.col("company_id").rlike(_VALID_ID_PATTERN))
        parsed_ids = _parse_company_ids(normalize_names(valid_lookup, "company_name"))
        existing_ids = _resolve_id_conflicts(parsed_ids)
    max_id = max(
        parsed_ids.agg(F.max("number")).first()[0] or 0,
        metadata.get("highest_listed", 0),
    )

    counts = responses.groupBy("company_name").agg(F.count("*").alias("response_count"))
    companies = materialize(
        existing_ids.join(counts, "company_name", "full").fillna({"response_count": 0})
    )
    ranked = with_dense_rank(
        companies.filter("number IS NULL"), ["company_name"], "number"
    )
    new_companies = ranked.withColumns(
        {"number": F.col("number") + max_id, "status": F.lit("new")}
    )
    status = F.when(F.col("response_count") == 0, "dormant").otherwise("kept")
    merged = (
        companies.filter("number IS NOT NULL")
        .withColumn("status", status)
        .unionByName(new_companies)
    )
    snapshot = merged.select(
        "company_name",
        format_company_id("number").alias("company_id"),
        "response_count",
        "status",
    )
    return registry.publish(snapshot, highest_listed=max_id)
