"""Jobs that analyze company names: mentions, co-occurrence and fuzzy matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators.companies import extract_company_mentions
from voxtally.operators.components import connected_components
from voxtally.operators.cooccurrence import frequent_pairs
from voxtally.operators.joins import lookup_join, with_group_totals
from voxtally.operators.near_matches import find_near_matches
from voxtally.plans.inputs import read_cleaned_responses, read_repartitioned_responses
from voxtally.questionnaire import COMPANY
from voxtally.sources.scratch import materialize, tidy_job
from voxtally.sources.tables import ALIASES, read_table

# Shorter names within an edit distance of 2 often belong to different companies.
MIN_COMPARED_LENGTH = 10


def _read_company_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_company_mentions(
        read_repartitioned_responses(spark, data_dir),
        read_table(spark, data_dir, ALIASES),
    )


def company_reach_and_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the respondents who use each company, and those for whom it is the main or only provider."""
    mentions = _read_company_mentions(spark, data_dir).select(
        "main",
        F.size("companies").alias("named"),
        F.explode_outer("companies").alias("company_name"),
    )
    counts = (
        mentions.filter("company_name IS NOT NULL")
        .groupBy("company_name")
        .agg(
            F.expr("count(*) AS user_count"),
            F.expr("count_if(company_name = main) AS main_count"),
            F.expr("count_if(named = 1) AS sole_count"),
        )
    )
    return counts.withColumn("loyalty", F.expr("main_count / user_count"))


@tidy_job
def competitor_overlap(
    spark: SparkSession, data_dir: str, min_shared: int = 3
) -> DataFrame:
    """Return company pairs that share customers, with the Jaccard similarity of their customer bases."""
    return frequent_pairs(
        _read_company_mentions(spark, data_dir), "companies", min_shared
    ).selectExpr(
        "item_a AS company_a",
        "item_b AS company_b",
        "shared_count",
        "count_a",
        "count_b",
        "shared_count / (count_a + count_b - shared_count) AS overlap",
    )


def _names_and_near_matches(
    spark: SparkSession, data_dir: str, min_length: int
) -> tuple[DataFrame, DataFrame]:
    by_name = read_cleaned_responses(spark, data_dir).groupBy(
        F.col(COMPANY).alias("company_name")
    )
    name_counts = materialize(by_name.agg(F.count("*").alias("response_count")))
    return name_counts, find_near_matches(
        name_counts.filter(F.length("company_name") >= min_length), "company_name"
    )


@tidy_job
def company_name_near_matches(
    spark: SparkSession, data_dir: str, min_length: int = MIN_COMPARED_LENGTH
) -> DataFrame:
    """Return all company name pairs with an edit distance of 1 or 2, as candidates for new aliases."""
    name_counts, pairs = _names_and_near_matches(spark, data_dir, min_length)
    pairs = materialize(pairs)
    for side in "ab":
        pairs = lookup_join(
            pairs, name_counts.toDF(f"name_{side}", f"responses_{side}"), f"name_{side}"
        )
    return pairs


@tidy_job
def company_name_clusters(
    spark: SparkSession, data_dir: str, min_length: int = MIN_COMPARED_LENGTH
) -> DataFrame:
    """Cluster near-matching names into connected components and propose each one's most frequent as canonical."""
    name_counts, pairs = _names_and_near_matches(spark, data_dir, min_length)
    components = connected_components(pairs, "name_a", "name_b").toDF(
        "company_name", "cluster"
    )
    members = name_counts.join(components, "company_name", "left").withColumn(
        "cluster", F.coalesce("cluster", "company_name")
    )
    return with_group_totals(
        members,
        ["cluster"],
        F.min_by(
            "company_name", F.struct(-F.col("response_count"), "company_name")
        ).alias("proposed_name"),
        F.count("*").alias("cluster_size"),
        F.sum("response_count").alias("cluster_responses"),
    ).select(
        "company_name",
        "proposed_name",
        "response_count",
        "cluster_size",
        "cluster_responses",
    )
