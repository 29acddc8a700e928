"""The two headline metrics: Net Promoter Score (NPS) and the customer experience (CX) score.

Both are ratios of sums. The sums are partially aggregated before the shuffle, so a dominant company does not
cause skew, and totals are additive across batches.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import ColumnOrName, as_column, quoted
from voxtally.functions.categories import DETRACTOR, PASSIVE, PROMOTER
from voxtally.operators.answers import (
    add_nps_category,
    coerce_numeric,
    drop_null_keys,
    numeric_cast_sql,
)
from voxtally.questionnaire import ATTRIBUTE_PAIRS, COMPANY, IMPORTANCES, RATING_MAX
from voxtally.sources.tables import require_columns

NPS_TOTALS = (
    "count_of_responses",
    "count_of_promoters",
    "count_of_detractors",
    "count_of_passives",
)
CX_TOTALS = ("cx_points", "cx_weight")


def nps_totals() -> list[Column]:
    """Return the ``NPS_TOTALS`` aggregate expressions: the total row count and a count per ``nps_category``."""
    counts = [
        F.count_if(F.col("nps_category") == category)
        for category in (PROMOTER, DETRACTOR, PASSIVE)
    ]
    return [
        count.alias(name) for count, name in zip([F.count("*"), *counts], NPS_TOTALS)
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in columns]


def net_promoters() -> Column:
    """Compute promoters minus detractors from the ``NPS_TOTALS`` columns."""
    return F.col("count_of_promoters") - F.col("count_of_detractors")


def nps_score() -> Column:
    """Compute the Net Promoter Score (-100 to 100) from the ``NPS_TOTALS`` columns."""
    return 100.0 * net_promoters() / F.col("count_of_responses")


def _cx_terms(exprs: Mapping[str, str], pairs: Mapping[str, str]) -> dict[str, str]:
    return {
        "cx_points": " + ".join(
            f"coalesce({exprs[rating]} * {exprs[importance]}, 0D)"
            for rating, importance in pairs.items()
        ),
        "cx_weight": " + ".join(
            f"coalesce({exprs[importance]}, 0D)" for importance in pairs.values()
        ),
    }


def cx_totals(
    df: DataFrame, pairs: Mapping[str, str] = ATTRIBUTE_PAIRS
) -> list[Column]:
    """Return the ``CX_TOTALS`` aggregate expressions for the given rating and importance column pairs.

    ``cx_points`` sums rating times importance, and ``cx_weight`` sums the importances. A missing rating
    contributes no points but its importance still counts, so it lowers the score.
    """
    terms = _cx_terms(numeric_cast_sql(df, [*pairs, *pairs.values()]), pairs)
    return [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]


def add_cx_terms(
    df: DataFrame, pairs: Mapping[str, str] = ATTRIBUTE_PAIRS
) -> DataFrame:
    """Cast the attribute columns to numeric and add each response's contribution to the ``CX_TOTALS``."""
    columns = {name: quoted(name) for name in (*pairs, *pairs.values())}
    terms = {name: F.expr(term) for name, term in _cx_terms(columns, pairs).items()}
    return coerce_numeric(df, columns).withColumns(terms)


def cx_score(
    points: ColumnOrName = "cx_points",
    weight: ColumnOrName = "cx_weight",
    rating_top: float = RATING_MAX,
) -> Column:
    """Compute the importance-weighted mean rating as a percentage; null unless the weight is positive."""
    points = as_column(points)
    weight = as_column(weight)
    return F.when(weight > 0, points / weight / rating_top * 100)


def score_totals(responses: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Aggregate ``NPS_TOTALS`` and ``CX_TOTALS`` per group of responses, including groups with null keys."""
    return (
        add_nps_category(responses)
        .groupBy(*keys)
        .agg(*nps_totals(), *cx_totals(responses))
    )


def with_scores(totals: DataFrame) -> DataFrame:
    """Add ``nps_score`` and ``overall_cx_score`` to the result of ``score_totals``."""
    return totals.withColumns(
        {"nps_score": nps_score(), "overall_cx_score": cx_score()}
    )


def net_promoter_scores(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute category counts and ``nps_score`` per non-null key. Unknown categories still count as responses."""
    require_columns(df, [*keys, "nps_category"])
    return (
        drop_null_keys(df, *keys)
        .groupBy(*keys)
        .agg(*nps_totals())
        .withColumn("nps_score", nps_score())
    )


def experience_scores(
    df: DataFrame,
    keys: Sequence[str],
    pairs: Mapping[str, str] = ATTRIBUTE_PAIRS,
    rating_top: float = RATING_MAX,
) -> DataFrame:
    """Compute ``overall_cx_score`` per non-null key. Pass ``rating_top=100`` if the ratings are percentages."""
    require_columns(df, [*keys, *pairs, *pairs.values()])
    totals = drop_null_keys(df, *keys).groupBy(*keys).agg(*cx_totals(df, pairs))
    return totals.select(
        *keys, cx_score(rating_top=rating_top).alias("overall_cx_score")
    )


def sector_scores(company_scores: DataFrame) -> DataFrame:
    """Compute the unweighted mean company score per sector, so companies count equally regardless of size."""
    require_columns(company_scores, ["sector", "overall_cx_score"])
    by_sector = drop_null_keys(company_scores, "sector").groupBy("sector")
    return by_sector.agg(F.avg("overall_cx_score").alias("sector_score"))


def mean_importances(
    df: DataFrame, key: str = COMPANY, columns: Sequence[str] = IMPORTANCES
) -> DataFrame:
    """Compute the ``Average_score`` per key and ``Attribute`` column; null if there are no numeric values."""
    require_columns(df, [key, *columns])
    avg_exprs = (
        F.expr(f"avg({cast_expr})").alias(name)
        for name, cast_expr in numeric_cast_sql(df, columns).items()
    )
    means = drop_null_keys(df, key).groupBy(key).agg(*avg_exprs)
    return means.unpivot(key, list(columns), "Attribute", "Average_score")


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``count`` of each non-null value, without normalizing the values."""
    return drop_null_keys(df, column).groupBy(column).count()
