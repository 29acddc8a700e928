"""Jobs that estimate score uncertainty and population-weighted scores."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voxtally.functions.text import normalized_name
from voxtally.operators.answers import (
    add_age_category,
    add_nps_category,
    coerce_integer,
    filter_complete_answers,
    drop_null_keys,
)
from voxtally.operators.bootstrap import with_ratio_interval
from voxtally.operators.joins import lookup_join, with_group_totals
from voxtally.operators.raking import fit_cell_weights
from voxtally.operators.scores import (
    CX_TOTALS,
    add_cx_terms,
    cx_score,
    net_promoter_scores,
    net_promoters,
    score_totals,
    sum_columns,
)
from voxtally.operators.sketches import (
    merged_quartiles,
    quantile_sketch_sql,
    with_merge_group,
)
from voxtally.plans.inputs import (
    COMPANY_KEYS,
    CX_COLUMNS,
    SCORING_COLUMNS,
    read_keyed_responses,
    read_responses_with_company,
    read_responses_with_sector,
)
from voxtally.questionnaire import (
    AGE,
    RATING_MAX,
    RATINGS,
    RECOMMENDATION,
    REGION,
    ROW_NO,
    SECTOR_CODE,
)
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import MARGINS, read_table

# Critical z-value for a two-sided 95% confidence interval.
Z_95 = 1.96
# Maps each weighting column to its margin name in the population margins table.
WEIGHTING_MARGINS = {"age_category": "age", "region_name": "region"}


def nps_margins_of_error(
    spark: SparkSession, data_dir: str, min_responses: int = 30
) -> DataFrame:
    """Compute each company's NPS and 95% margin of error, and flag significant differences from the sector NPS."""
    responses = add_nps_category(
        read_keyed_responses(spark, data_dir, [RECOMMENDATION])
    )
    sector_nps = (100.0 * F.sum(net_promoters()) / F.sum("count_of_responses")).alias(
        "sector_nps"
    )
    scores = with_group_totals(
        net_promoter_scores(responses, COMPANY_KEYS), ["sector"], sector_nps
    )
    # Cast to double to avoid integer overflow when cubing a large response count.
    n = F.col("count_of_responses").cast("double")
    net = net_promoters().cast("double")
    variance = (n * (n - F.col("count_of_passives")) - net * net) / n**3
    verdict = (
        F.when(n < min_responses, "too_few")
        .when(F.expr("nps_score - margin > sector_nps"), "above")
        .when(F.expr("nps_score + margin < sector_nps"), "below")
        .otherwise("level")
    )
    return scores.withColumn("margin", 100 * Z_95 * F.sqrt(variance)).select(
        *COMPANY_KEYS,
        "count_of_responses",
        "nps_score",
        "margin",
        "sector_nps",
        verdict.alias("verdict"),
    )


def cx_bootstrap_intervals(
    spark: SparkSession, data_dir: str, min_responses: int = 30
) -> DataFrame:
    """Compute 95% bootstrap confidence intervals for the CX scores of companies with enough responses."""
    responses = add_cx_terms(
        drop_null_keys(
            read_keyed_responses(spark, data_dir, [ROW_NO, *CX_COLUMNS]), "sector"
        )
    )
    totals = responses.groupBy(*COMPANY_KEYS).agg(
        *sum_columns(*CX_TOTALS),
        F.expr("count(*) AS count_of_responses"),
        F.expr("count_if(cx_weight > 0) AS weighted"),
    )
    eligible = totals.filter(
        (F.col("weighted") >= min_responses) & (F.col("cx_weight") > 0)
    )
    return with_ratio_interval(
        eligible, responses, COMPANY_KEYS, "count_of_responses", ROW_NO, CX_TOTALS
    ).select(
        *COMPANY_KEYS,
        "count_of_responses",
        cx_score().alias("overall_cx_score"),
        (F.get("interval", 0) / RATING_MAX * 100).alias("lower_bound"),
        (F.get("interval", 1) / RATING_MAX * 100).alias("upper_bound"),
    )


def credible_company_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink each company's CX score towards its sector mean using credibility weighting.

    Most companies have small samples, so their raw scores dominate both extremes of any ranking. The
    ``credibility`` of a company's own score is derived from the within- and between-company variance in
    its sector (Buehlmann and Straub, 1970). Only responses with a positive weight are included.
    """
    responses = add_cx_terms(
        drop_null_keys(read_keyed_responses(spark, data_dir, CX_COLUMNS), "sector")
    )
    weighted = responses.withColumns(
        {"score": cx_score(), "weight": F.greatest("cx_weight", F.lit(0))}
    )
    company_stats = weighted.groupBy(*COMPANY_KEYS).agg(
        F.expr("count(score) AS scored_responses"),
        F.expr("sum(weight) AS weight"),
        F.expr("try_divide(sum(weight * score), sum(weight)) AS own_score"),
        F.expr("sum(weight * score * score) AS squares"),
    )
    var_within = "try_divide(sum(squares - weight * pow(own_score, 2)), sum(scored_responses - 1))"
    ss_between = "sum(weight * pow(own_score, 2)) - pow(sum(weight * own_score), 2) / sum(weight)"
    var_between = f"try_divide({ss_between} - (count(*) - 1) * {var_within}, sum(weight) - sum(weight * weight) / sum(weight))"
    pooled = with_group_totals(
        company_stats.filter("scored_responses > 0"),
        ["sector"],
        F.expr("sum(weight * own_score) / sum(weight) AS pooled_score"),
        F.expr(f"greatest({var_within}, 0) AS variance_within"),
        F.expr(f"IF(count(*) > 1, {var_between}, NULL) AS variance_between"),
    )
    credibility = F.expr(
        "IF(variance_between > 1e-9, weight / (weight + variance_within / variance_between), 0)"
    )
    return pooled.withColumn("credibility", credibility).selectExpr(
        *COMPANY_KEYS,
        "scored_responses",
        "own_score",
        "pooled_score",
        "credibility",
        "credibility * own_score + (1 - credibility) * pooled_score AS credible_score",
    )


def rating_scale_reliability(
    spark: SparkSession, data_dir: str, min_responses: int = 30
) -> DataFrame:
    """Measure the internal consistency of the eight ratings per sector, which the composite score assumes.

    ``alpha`` is Cronbach's alpha over responses with complete ratings. An attribute fits poorly if its
    item-rest correlation (``rest_correlation``) is low or if dropping it raises alpha (``alpha_without``).
    """
    complete = filter_complete_answers(
        read_responses_with_sector(spark, data_dir, RATINGS),
        RATINGS,
        RATING_MAX,
        "ratings",
    )
    with_total = complete.withColumn(
        "total", F.aggregate("ratings", F.lit(0.0), lambda acc, x: acc + x)
    )
    items = with_total.select(
        "sector", "total", F.posexplode("ratings").alias("position", "rating")
    )
    variances = items.groupBy("sector", "position").agg(
        F.expr("count(*) AS row_count"),
        F.expr("var_samp(rating) AS own"),
        F.expr("var_samp(total - rating) AS rest"),
        F.expr("var_samp(total) AS whole"),
    )
    num_items = len(RATINGS)
    eligible = variances.filter(F.col("row_count") >= min_responses)
    return eligible.withColumn(
        "all_own", F.sum("own").over(Window.partitionBy("sector"))
    ).select(
        "sector",
        F.get(F.lit(list(RATINGS)), "position").alias("attribute"),
        "row_count",
        F.expr(
            "try_divide(whole - own - rest, 2 * sqrt(own * rest)) AS rest_correlation"
        ),
        F.expr(
            f"{num_items} / {num_items - 1} * (1 - try_divide(all_own, whole)) AS alpha"
        ),
        F.expr(
            f"{num_items - 1} / {num_items - 2} * (1 - try_divide(all_own - own, rest)) AS alpha_without"
        ),
    )


def approx_cx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the quartiles of response-level CX scores per sector using quantile sketches."""
    scores = add_cx_terms(
        read_responses_with_sector(spark, data_dir, CX_COLUMNS)
    ).withColumn("score", cx_score())
    sketches = (
        with_merge_group(scores)
        .groupBy("sector", "merge_group")
        .agg(
            F.count("score").alias("scores"),
            F.expr(quantile_sketch_sql("score")).alias("sketch"),
        )
    )
    quartiles = sketches.groupBy("sector").agg(
        F.sum("scores").alias("scored_responses"), *merged_quartiles("sketch")
    )
    return quartiles.filter("scored_responses > 0")


def _with_weighting_cell(responses: DataFrame) -> DataFrame:
    return add_age_category(responses).withColumn(
        "region_name", normalized_name(REGION)
    )


def raked_response_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a raking weight per response so the sample matches the population's age and region margins."""
    responses = _with_weighting_cell(
        read_responses_with_company(spark, data_dir, [ROW_NO, AGE, REGION])
    )
    weights = fit_cell_weights(
        responses, read_table(spark, data_dir, MARGINS), WEIGHTING_MARGINS
    )
    return lookup_join(
        responses.select(ROW_NO, *WEIGHTING_MARGINS),
        weights,
        list(WEIGHTING_MARGINS),
        "inner",
    )


def raked_sector_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's population-weighted NPS and CX score, and its effective sample size."""
    responses = read_responses_with_company(
        spark, data_dir, [AGE, REGION, SECTOR_CODE, *SCORING_COLUMNS]
    )
    keyed_responses = coerce_integer(
        _with_weighting_cell(responses), SECTOR_CODE, "sector"
    )
    cell_totals = materialize(
        score_totals(keyed_responses, "sector", *WEIGHTING_MARGINS)
    )
    margins = read_table(spark, data_dir, MARGINS)
    weights = fit_cell_weights(
        cell_totals, margins, WEIGHTING_MARGINS, size="count_of_responses"
    )
    weighted = lookup_join(
        drop_null_keys(cell_totals, "sector"), weights, list(WEIGHTING_MARGINS), "inner"
    )

    weight = F.col("weight")
    cell_size = F.col("count_of_responses")
    return weighted.groupBy("sector").agg(
        F.sum(cell_size).alias("count_of_responses"),
        (F.sum(weight * cell_size) ** 2 / F.sum(weight * weight * cell_size)).alias(
            "effective_responses"
        ),
        (100 * F.sum(weight * net_promoters()) / F.sum(weight * cell_size)).alias(
            "weighted_nps"
        ),
        cx_score(*(F.sum(weight * F.col(total_col)) for total_col in CX_TOTALS)).alias(
            "weighted_cx"
        ),
    )
