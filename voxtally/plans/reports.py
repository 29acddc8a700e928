"""Score reports by company, sector, region, channel, demographic group and time."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from voxtally.functions.categories import NEGATIVE, POSITIVE
from voxtally.functions.text import has_text, normalized_name, trimmed
from voxtally.operators.answers import (
    add_categories,
    add_nps_category,
    drop_null_keys,
    numeric_cast_sql,
)
from voxtally.operators.companies import normalize_names, assign_company_ids
from voxtally.operators.joins import lookup_join, with_group_totals
from voxtally.operators.ranking import top_per_group
from voxtally.operators.scores import (
    CX_TOTALS,
    NPS_TOTALS,
    add_cx_terms,
    cx_score,
    experience_scores,
    net_promoters,
    nps_score,
    nps_totals,
    score_totals,
    sector_scores,
    sum_columns,
    with_scores,
)
from voxtally.operators.sentiment import attach_labels, distinct_texts, label_texts
from voxtally.operators.subsectors import attach_subsector_by_name
from voxtally.plans.inputs import (
    COMPANY_KEYS,
    CX_COLUMNS,
    SCORING_COLUMNS,
    read_cleaned_responses,
    read_keyed_responses,
    loaded_before,
    read_responses_with_company,
    read_responses_with_sector,
    load_sentiment_model,
)
from voxtally.questionnaire import (
    AGE,
    ATTRIBUTE_PAIRS,
    CHANNELS,
    CLOSED_QUESTIONS,
    COMMENT,
    COMPANY,
    GENDER,
    INCOME,
    RATING_MAX,
    RECOMMENDATION,
    REGION,
    SENTIMENT,
    UNKNOWN,
)
from voxtally.session import background_actions
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import LOOKUP, read_table


def cx_index_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the CX index (mean company score) overall, by sector, by subsector and by both.

    The lookup is joined on company name, so changes to company IDs do not affect the result.
    """
    scores = experience_scores(
        read_keyed_responses(spark, data_dir, CX_COLUMNS), COMPANY_KEYS
    )
    enriched = attach_subsector_by_name(
        drop_null_keys(scores, "overall_cx_score"), read_table(spark, data_dir, LOOKUP)
    )
    groups = (
        enriched.fillna({"subsector": "UNASSIGNED"})
        .cube("sector", "subsector")
        .agg(
            F.count("*").alias("score_rows"),
            F.count_distinct("company_name").alias("company_count"),
            F.avg("overall_cx_score").alias("cx_score"),
        )
    )
    grain = (
        F.when(F.isnull("sector") & F.isnull("subsector"), "overall")
        .when(F.isnull("subsector"), "sector")
        .when(F.isnull("sector"), "subsector")
        .otherwise("sector_subsector")
    )
    return groups.select(grain.alias("grain"), "*")


def company_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per company and sector with NPS, CX score, sector benchmark and comment sentiment counts."""
    responses = add_cx_terms(
        add_nps_category(
            read_keyed_responses(spark, data_dir, [COMMENT, *SCORING_COLUMNS])
        )
    )
    labels = label_texts(
        distinct_texts(read_responses_with_company(spark, data_dir)),
        load_sentiment_model(spark, data_dir),
    )
    labelled = attach_labels(
        responses.withColumn("commented", has_text(COMMENT)), labels
    )
    totals = labelled.groupBy(*COMPANY_KEYS).agg(
        *nps_totals(),
        *sum_columns(*CX_TOTALS),
        F.count_if("commented").alias("comment_count"),
        F.count_if(F.col(SENTIMENT) == POSITIVE).alias("positive_count"),
        F.count_if(F.col(SENTIMENT) == NEGATIVE).alias("negative_count"),
    )
    scores = with_scores(
        drop_null_keys(assign_company_ids(totals, "company_name"), "sector")
    )
    benchmarked = lookup_join(scores, sector_scores(scores), "sector")
    return attach_subsector_by_name(
        benchmarked, read_table(spark, data_dir, LOOKUP)
    ).select(
        *COMPANY_KEYS,
        "company_id",
        "subsector",
        "count_of_responses",
        "nps_score",
        "overall_cx_score",
        "sector_score",
        "comment_count",
        "positive_count",
        "negative_count",
    )


def sector_league_table(
    spark: SparkSession, data_dir: str, top: int = 10, min_responses: int = 10
) -> DataFrame:
    """Return the ``top`` companies per sector by CX score, among those with at least ``min_responses`` responses."""
    responses = drop_null_keys(
        read_keyed_responses(spark, data_dir, SCORING_COLUMNS), "sector"
    )
    scores = with_scores(score_totals(responses, *COMPANY_KEYS))
    qualifying = scores.filter(
        (F.col("count_of_responses") >= min_responses) & F.isnotnull("overall_cx_score")
    )
    # Round so that floating-point error does not break ties between equal scores.
    sort_keys = [
        F.round("overall_cx_score", 6).desc(),
        F.desc("count_of_responses"),
        "company_name",
    ]
    return top_per_group(qualifying, ["sector"], sort_keys, top).select(
        "sector",
        "place",
        "company_name",
        "count_of_responses",
        "overall_cx_score",
        "nps_score",
    )


def attribute_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's service attributes by CX score points lost, to prioritize improvements."""
    responses = drop_null_keys(
        read_keyed_responses(spark, data_dir, CX_COLUMNS), "sector"
    )
    value_sql = {
        name: f"coalesce({cast_sql}, 0)"
        for name, cast_sql in numeric_cast_sql(responses, CX_COLUMNS).items()
    }
    # The shortfall is negated so that one ascending sort puts the largest first and breaks ties by name.
    structs_sql = ", ".join(
        f"(sum(({value_sql[rating]} - {RATING_MAX}) * {value_sql[importance]}) AS balance,"
        f" '{rating}' AS attribute, sum({value_sql[importance]}) AS weight)"
        for rating, importance in ATTRIBUTE_PAIRS.items()
    )
    ranked = responses.groupBy(*COMPANY_KEYS).agg(
        F.expr(f"sort_array(array({structs_sql})) AS attributes")
    )
    with_total = ranked.withColumn(
        "total", F.aggregate("attributes.weight", F.lit(0.0), lambda acc, x: acc + x)
    )
    exploded = with_total.filter("total > 0").select(
        "*", F.posexplode("attributes").alias("position", "entry")
    )
    return exploded.selectExpr(
        *COMPANY_KEYS,
        "entry.attribute",
        "entry.weight / total AS weight_share",
        f"(0 - entry.balance) * 100 / ({RATING_MAX} * total) AS points_lost",
        "position + 1 AS priority",
    )


def nps_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NPS over a cube of age category, income category and gender. Subtotals are labelled ``ALL``."""
    dimensions = ["age_category", "income_category", "gender"]
    responses = add_categories(
        read_responses_with_company(
            spark, data_dir, [AGE, INCOME, GENDER, RECOMMENDATION]
        )
    )
    gender = F.when(has_text(GENDER), F.lower(trimmed(GENDER))).otherwise("unknown")
    grouped = (
        responses.fillna({"age_category": UNKNOWN})
        .withColumn("gender", gender)
        .groupBy(*dimensions)
    )
    # Pre-aggregate before the cube to avoid expanding every response into eight rows.
    totals = grouped.agg(*nps_totals()).cube(*dimensions).agg(*sum_columns(*NPS_TOTALS))
    return totals.fillna("ALL", dimensions).select(
        *dimensions, "count_of_responses", nps_score().alias("nps_score")
    )


def channel_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of respondents, NPS and CX score for each service channel within a sector."""
    responses = read_responses_with_sector(
        spark, data_dir, [CHANNELS, *SCORING_COLUMNS]
    )
    # The answers have low cardinality, so aggregate before splitting them into channels.
    answer_totals = score_totals(responses, "sector", CHANNELS)
    raw_channels = F.filter(F.split(F.coalesce(CHANNELS, F.lit("")), ","), has_text)
    # Append a null channel to every answer to compute the sector total.
    channels = F.array_append(
        F.array_distinct(F.transform(raw_channels, normalized_name)), None
    )
    by_channel = answer_totals.withColumn("channel", F.explode(channels)).groupBy(
        "sector", "channel"
    )
    totals = by_channel.agg(*sum_columns(*NPS_TOTALS, *CX_TOTALS))
    with_sector_total = with_group_totals(
        totals, ["sector"], F.max("count_of_responses").alias("sector_responses")
    )
    return drop_null_keys(with_sector_total, "channel").select(
        "sector",
        "channel",
        "count_of_responses",
        F.expr("count_of_responses / sector_responses AS reach"),
        nps_score().alias("nps_score"),
        cx_score().alias("cx_score"),
    )


def region_sector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute NPS and the CX index per region and sector, normalizing case and whitespace in region names."""
    responses = drop_null_keys(
        read_keyed_responses(spark, data_dir, [REGION, *SCORING_COLUMNS]), "sector"
    )
    normalized = normalize_names(responses, REGION).withColumnRenamed(
        REGION, "region_name"
    )
    company_totals = score_totals(normalized, "region_name", *COMPANY_KEYS)
    totals = company_totals.groupBy("region_name", "sector").agg(
        *sum_columns(*NPS_TOTALS),
        F.count("*").alias("company_count"),
        F.avg(cx_score()).alias("cx_score"),
    )
    return totals.select(
        "region_name",
        "sector",
        "count_of_responses",
        "company_count",
        nps_score().alias("nps_score"),
        "cx_score",
    )


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each answer per sector and closed question."""
    responses = read_responses_with_sector(spark, data_dir, CLOSED_QUESTIONS)
    unpivoted = responses.unpivot("sector", list(CLOSED_QUESTIONS), "question", "typed")
    raw_counts = unpivoted.groupBy("sector", "question", "typed").count()
    answer = (
        F.when(has_text("typed"), normalized_name("typed"))
        .otherwise("no answer")
        .alias("answer")
    )
    counts = raw_counts.groupBy("sector", "question", answer).agg(
        F.sum("count").alias("response_count")
    )
    with_total = with_group_totals(
        counts, ["sector", "question"], F.sum("response_count").alias("total")
    )
    return with_total.withColumn("share", F.expr("response_count / total")).drop(
        "total"
    )


def company_rolling_nps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day NPS and cumulative NPS per company and survey day."""
    responses = read_cleaned_responses(
        spark, data_dir, [RECOMMENDATION, "submitted_at"]
    )
    dated = add_nps_category(drop_null_keys(responses, "submitted_at"))
    by_day = dated.groupBy(
        F.col(COMPANY).alias("company_name"),
        F.col("submitted_at").cast("date").alias("survey_day"),
    )
    # The windows run over one row per company and day, regardless of response volume.
    cumulative_window = Window.partitionBy("company_name").orderBy("day_no")
    rolling_window = cumulative_window.rangeBetween(-6, Window.currentRow)

    def compute_window_nps(window: WindowSpec) -> Column:
        return (
            100.0
            * F.sum(net_promoters()).over(window)
            / F.sum("count_of_responses").over(window)
        )

    return (
        by_day.agg(*nps_totals())
        .withColumn("day_no", F.unix_date("survey_day"))
        .select(
            "company_name",
            "survey_day",
            F.col("count_of_responses").alias("day_responses"),
            F.sum("count_of_responses").over(rolling_window).alias("week_responses"),
            compute_window_nps(rolling_window).alias("week_nps"),
            compute_window_nps(cumulative_window).alias("running_nps"),
        )
    )


def score_changes_between_runs(
    spark: SparkSession, data_dir: str, earlier_run: str
) -> DataFrame:
    """Compare current company scores with an earlier run, marking each added, updated, renumbered or unchanged.

    ``earlier_run`` is a cutoff date or timestamp: the earlier run covers the responses loaded before it.
    """
    responses = read_keyed_responses(spark, data_dir, ["loaded_at", *SCORING_COLUMNS])
    totals = materialize(
        score_totals(
            responses, *COMPANY_KEYS, loaded_before(earlier_run).alias("seen_earlier")
        )
    )

    def compute_run_scores(run_totals: DataFrame, prefix: str) -> DataFrame:
        company_totals = run_totals.groupBy(*COMPANY_KEYS).agg(
            *sum_columns(*NPS_TOTALS, *CX_TOTALS)
        )
        scores = with_scores(
            drop_null_keys(assign_company_ids(company_totals, "company_name"), "sector")
        )
        aliases = {
            "company_id": "id",
            "count_of_responses": "responses",
            "nps_score": "nps",
            "overall_cx_score": "cx",
        }
        return scores.selectExpr(
            *COMPANY_KEYS,
            *(f"{name} AS {prefix}_{alias}" for name, alias in aliases.items()),
        )

    with background_actions(spark) as submit:
        old_scores_future = submit(
            compute_run_scores, totals.filter("seen_earlier"), "old"
        )
        new_scores = compute_run_scores(totals, "new")
    change_kind = (
        F.when(F.isnull("old_id"), "added")
        .when(F.expr("old_responses <> new_responses"), "updated")
        .when(F.expr("old_id <> new_id"), "renumbered")
        .otherwise("unchanged")
    )
    return new_scores.join(
        old_scores_future.result(), list(COMPANY_KEYS), "left"
    ).select(
        *COMPANY_KEYS,
        change_kind.alias("change_kind"),
        "old_id",
        "new_id",
        "old_responses",
        "new_responses",
        "old_nps",
        "new_nps",
        "old_cx",
        "new_cx",
    )
