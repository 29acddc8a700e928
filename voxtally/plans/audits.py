"""Audits of data dropped or defaulted during cleaning, and of the manually maintained lookup tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.basics import prevent_filter_pushdown
from voxtally.functions.categories import (
    age_category,
    income_category,
    recommendation_basis,
    sector_name,
)
from voxtally.functions.numbers import (
    text_array,
    to_number,
    to_numbers,
    to_whole_number,
)
from voxtally.functions.text import has_text
from voxtally.operators.answers import add_nps_category, drop_null_keys
from voxtally.operators.companies import (
    normalize_names,
    assign_company_ids,
    deduplicate_aliases,
)
from voxtally.operators.joins import lookup_join
from voxtally.operators.ranking import first_per_key
from voxtally.operators.scores import CX_TOTALS, add_cx_terms, cx_score, sum_columns
from voxtally.operators.subsectors import deduplicate_listings
from voxtally.plans.inputs import (
    COMPANY_KEYS,
    CX_COLUMNS,
    read_cleaned_responses,
    read_keyed_responses,
    loaded_late,
    read_raw_responses,
)
from voxtally.questionnaire import (
    AGE,
    ANSWER_COLUMNS,
    ATTRIBUTE_PAIRS,
    COMPANY,
    IMPORTANCES,
    INCOME,
    OVERALL_SATISFACTION,
    RATING_MAX,
    RATINGS,
    RECOMMENDATION,
    RESPONSE_ID,
    ROW_NO,
    SCALE_MAX_BY_COLUMN,
    SECTOR_CODE,
    TIMESTAMPS,
    UNKNOWN,
)
from voxtally.sources.tables import ALIASES, LOOKUP, SECTOR_SUBSECTORS, read_table


def daily_cleaning_losses(
    spark: SparkSession, data_dir: str, late_hours: int = 24
) -> DataFrame:
    """Count, per load date, the responses that are excluded from scoring, filled with defaults, or loaded late."""
    responses = read_raw_responses(
        spark, data_dir, [COMPANY, SECTOR_CODE, RECOMMENDATION, *RATINGS, *TIMESTAMPS]
    )
    sector_status = F.when(
        to_whole_number(SECTOR_CODE).isNull(), "no_sector"
    ).otherwise("scored")
    flagged = responses.select(
        F.col("loaded_at").cast("date").alias("load_day"),
        F.when(has_text(COMPANY), sector_status).otherwise("no_company").alias("fate"),
        (recommendation_basis(RECOMMENDATION) == "default").alias("defaulted"),
        F.exists(to_numbers(RATINGS), F.isnull).alias("zero_filled"),
        loaded_late(late_hours).alias("late"),
    )
    return flagged.groupBy("load_day").agg(
        F.expr("count(*) AS loaded_rows"),
        F.expr("count_if(fate = 'no_company') AS no_company_rows"),
        F.expr("count_if(fate = 'no_sector') AS no_sector_rows"),
        F.expr("count_if(fate = 'scored') AS scored_rows"),
        F.expr("count_if(fate = 'scored' AND defaulted) AS defaulted_nps_rows"),
        F.expr("count_if(fate = 'scored' AND zero_filled) AS zero_filled_rows"),
        F.expr("count_if(late) AS late_rows"),
    )


def unmapped_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmapped age, income, sector and recommendation values, for use in extending the mapping rules."""
    unmapped_conditions = {
        AGE: age_category("raw_value").isNull(),
        INCOME: income_category("raw_value") == UNKNOWN,
        SECTOR_CODE: sector_name(to_whole_number("raw_value")).isNull(),
        RECOMMENDATION: recommendation_basis("raw_value") == "default",
    }
    responses = read_raw_responses(spark, data_dir, [ROW_NO, *unmapped_conditions])
    unpivoted = responses.unpivot(
        ROW_NO, list(unmapped_conditions), "column_name", "raw_value"
    ).filter("raw_value IS NOT NULL")
    value_counts = unpivoted.groupBy("column_name", "raw_value").agg(
        F.count("*").alias("row_count"), F.min(ROW_NO).alias("first_row_no")
    )
    is_unmapped = F.coalesce(
        *(
            F.when(F.col("column_name") == name, cond)
            for name, cond in unmapped_conditions.items()
        )
    )
    # Evaluate the rules once per distinct value; a plain filter would be pushed down to every unpivoted row.
    return (
        value_counts.withColumn("unmapped", prevent_filter_pushdown(is_unmapped))
        .filter("unmapped")
        .drop("unmapped")
    )


def repeated_response_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate response IDs. A ``version_count`` of 1 means identical answers; more means corrections."""
    responses = drop_null_keys(
        read_raw_responses(spark, data_dir, [ROW_NO, *ANSWER_COLUMNS]), RESPONSE_ID
    )
    # Shuffle a hash of the answers instead of the full answer columns.
    answers_hash = F.unhex(F.sha2(F.to_json(text_array(ANSWER_COLUMNS)), 256))
    id_counts = responses.groupBy(RESPONSE_ID).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(answers_hash).alias("version_count"),
        F.min(ROW_NO).alias("first_row_no"),
        F.max(ROW_NO).alias("last_row_no"),
    )
    return id_counts.filter("row_count > 1")


def careless_response_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and rate of potentially careless or fraudulent responses per company.

    ``flat_rows`` give all eight attributes the same valid rating (straight-lining). ``unranked_rows`` have eight
    numeric importances that are not a permutation of 1 to 8. ``contradictory_rows`` come from a promoter whose
    overall satisfaction is 1 or 2, or from a detractor whose overall satisfaction is the maximum.
    """
    cleaned = read_cleaned_responses(
        spark, data_dir, [RECOMMENDATION, *SCALE_MAX_BY_COLUMN]
    )
    responses = add_nps_category(cleaned).select(
        F.col(COMPANY).alias("company_name"),
        "nps_category",
        to_number(OVERALL_SATISFACTION).alias("overall"),
        F.array_compact(to_numbers(RATINGS)).alias("ratings"),
        F.array_compact(to_numbers(IMPORTANCES)).alias("ranks"),
    )
    suspect_conditions = {
        "flat_rows": f"size(ratings) = {len(RATINGS)} AND array_min(ratings) = array_max(ratings)"
        f" AND array_min(ratings) BETWEEN 1 AND {RATING_MAX}",
        "unranked_rows": f"size(ranks) = {len(IMPORTANCES)} AND sort_array(ranks) <> sequence(1, {len(IMPORTANCES)})",
        "contradictory_rows": "nps_category = 'promoter' AND overall BETWEEN 1 AND 2"
        f" OR nps_category = 'detractor' AND overall = {RATING_MAX}",
    }
    return responses.groupBy("company_name").agg(
        F.count("*").alias("response_count"),
        *(
            F.expr(f"count_if({cond}) AS {name}")
            for name, cond in suspect_conditions.items()
        ),
        F.expr(
            f"count_if({' OR '.join(suspect_conditions.values())}) / count(*) AS suspect_share"
        ),
    )


def company_sector_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return companies with conflicting sectors, flagging whether the first response has the most frequent one."""
    by_sector = read_keyed_responses(spark, data_dir, [ROW_NO]).groupBy(*COMPANY_KEYS)
    counts = by_sector.agg(
        F.count("*").alias("responses"), F.min(ROW_NO).alias("first_row")
    )
    most_frequent = F.min(
        F.when(
            F.isnotnull("sector"),
            F.struct((-F.col("responses")).alias("rarity"), "sector"),
        )
    )
    companies = counts.groupBy("company_name").agg(
        F.min_by("sector", "first_row").alias("first_sector"),
        most_frequent["sector"].alias("top_sector"),
        F.count("sector").alias("sector_count"),
        (-most_frequent["rarity"]).alias("top_count"),
        F.sum("responses").alias("response_count"),
    )
    conflicts = companies.filter(
        "sector_count > 1 OR (sector_count = 1 AND first_sector IS NULL)"
    )
    return conflicts.withColumn("first_is_top", F.expr("first_sector <=> top_sector"))


def alias_usage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the responses and spellings that each alias matches, and flag aliases that map to another alias."""
    aliases = deduplicate_aliases(read_table(spark, data_dir, ALIASES))
    spellings = (
        read_raw_responses(spark, data_dir, [COMPANY])
        .groupBy(F.col(COMPANY).alias("alias_name"))
        .count()
    )
    by_alias = (
        normalize_names(spellings, "alias_name")
        .join(aliases, "alias_name", "left_semi")
        .groupBy("alias_name")
    )
    counts = by_alias.agg(
        F.sum("count").alias("response_count"), F.count("*").alias("spelling_count")
    )
    targets = aliases.selectExpr(
        "alias_name AS canonical_name", "true AS points_at_alias"
    )
    alias_usage = aliases.join(counts, "alias_name", "left").join(
        targets, "canonical_name", "left"
    )
    defaults = {"response_count": 0, "spelling_count": 0, "points_at_alias": False}
    return alias_usage.fillna(defaults).select(
        "alias_name", "canonical_name", *defaults
    )


def lookup_id_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare current company IDs with the lookup's, and flag where joining by ID assigns the wrong subsector."""
    lookup = read_table(spark, data_dir, LOOKUP)
    by_name = deduplicate_listings(lookup).selectExpr(
        "company_name", "listed_id", "subsector AS subsector_by_name", "true AS listed"
    )
    by_id = lookup.groupBy("company_id").agg(
        F.min("subsector").alias("subsector_by_id")
    )
    names = (
        read_cleaned_responses(spark, data_dir)
        .select(F.col(COMPANY).alias("company_name"))
        .distinct()
    )
    companies = assign_company_ids(names, "company_name")
    status = (
        F.when(F.isnull("listed"), "unlisted")
        .when(F.expr("listed_id = company_id"), "same_id")
        .when(F.expr("subsector_by_id = subsector_by_name"), "same_subsector")
        .otherwise("misassigned")
    )
    return (
        companies.join(by_name, "company_name", "left")
        .join(by_id, "company_id", "left")
        .select(
            "company_name",
            "company_id",
            "listed_id",
            "subsector_by_id",
            "subsector_by_name",
            status.alias("status"),
        )
    )


def subsector_sector_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lookup entries whose subsector is unknown or does not belong to the company's sector."""
    responses = read_keyed_responses(spark, data_dir, [ROW_NO]).select(
        *COMPANY_KEYS, ROW_NO
    )
    first_responses = first_per_key(responses, "company_name", ROW_NO)
    companies = first_responses.select(
        "company_name", sector_name("sector").alias("sector_name")
    )
    lookup = normalize_names(
        read_table(spark, data_dir, LOOKUP, ["company_name", "subsector"]),
        "company_name",
    )
    company_subsectors = (
        drop_null_keys(lookup, "subsector")
        .select("company_name", "subsector")
        .distinct()
    )

    sector_subsectors = read_table(
        spark, data_dir, SECTOR_SUBSECTORS, ["sector", "subsector"]
    )
    known_subsectors = sector_subsectors.selectExpr(
        "subsector", "true AS known"
    ).distinct()
    valid_pairs = sector_subsectors.selectExpr(
        "sector AS sector_name", "subsector", "true AS belongs"
    ).distinct()
    entries = lookup_join(
        companies.join(company_subsectors, "company_name"),
        known_subsectors,
        "subsector",
    )
    mismatch_reason = (
        F.when(F.isnull("known"), "unknown_subsector")
        .when(F.isnull("sector_name"), "no_sector")
        .when(F.isnull("belongs"), "other_sector")
    )
    flagged = lookup_join(
        entries, valid_pairs, ["sector_name", "subsector"]
    ).withColumn("problem", mismatch_reason)
    return flagged.filter("problem IS NOT NULL").select(
        "company_name", "subsector", "sector_name", "problem"
    )


def cx_missing_rating_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's CX score with missing ratings counted as zero and with them excluded."""
    responses = add_cx_terms(
        drop_null_keys(read_keyed_responses(spark, data_dir, CX_COLUMNS), "sector")
    )
    pairs = ATTRIBUTE_PAIRS.items()
    unrated_count_sql = " + ".join(
        f"int({rating} IS NULL AND {weight} IS NOT NULL)" for rating, weight in pairs
    )
    answered_weight_sql = " + ".join(
        f"IF({rating} IS NULL, 0, coalesce({weight}, 0))" for rating, weight in pairs
    )
    totals = responses.groupBy(*COMPANY_KEYS).agg(
        *sum_columns(*CX_TOTALS),
        F.expr(f"sum({unrated_count_sql}) AS unrated_pairs"),
        F.expr(f"sum({answered_weight_sql}) AS answered_weight"),
    )
    return totals.select(
        *COMPANY_KEYS,
        "unrated_pairs",
        cx_score().alias("overall_cx_score"),
        cx_score(weight="answered_weight").alias("answered_cx_score"),
    )
