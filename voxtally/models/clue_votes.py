"""Multiclass classification by weighted voting over features shared with labelled examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.operators.joins import lookup_join, with_group_totals
from voxtally.operators.ranking import top_per_group

# Votes are fixed-point integers (millionths), so totals and ties do not depend on summation order.
VOTE_SCALE = 1_000_000
# A label accounting for less than this fraction of a feature's occurrences is treated as label noise.
MIN_SHARE = 0.02


def predict_by_feature_votes(
    df: DataFrame, key: str, features_col: str, label_col: str, output_col: str
) -> DataFrame:
    """Add a predicted label to every row, training on the rows where ``label_col`` is not null.

    Each feature in ``features_col`` votes for labels in proportion to how often it co-occurs with them, so a
    feature spread evenly across labels cancels out. Rows with no known features get the most frequent label.
    """
    examples = df.filter(F.isnotnull(label_col))
    occurrences = examples.select(
        F.explode(features_col).alias("clue"), F.col(label_col).alias(output_col)
    )
    counts = with_group_totals(
        occurrences.groupBy("clue", output_col).count(),
        ["clue"],
        F.sum("count").alias("seen"),
    )
    filtered_counts = counts.filter(F.col("count") >= MIN_SHARE * F.col("seen"))
    # Smooth the denominator by 1 so that rare features carry less weight than frequent ones.
    feature_votes = filtered_counts.selectExpr(
        "clue", output_col, f"count * {VOTE_SCALE} DIV (seen + 1) AS vote"
    )

    item_votes = lookup_join(
        df.select(key, F.explode(features_col).alias("clue")),
        feature_votes,
        "clue",
        "inner",
    )
    vote_totals = item_votes.groupBy(key, output_col).agg(F.sum("vote").alias("votes"))
    predictions = top_per_group(
        vote_totals, [key], [F.desc("votes"), output_col], 1
    ).select(key, output_col)
    majority_label = (
        examples.groupBy(label_col)
        .count()
        .orderBy(F.desc("count"), label_col)
        .limit(1)
        .select(label_col)
    )
    return df.join(predictions, key, "left").withColumn(
        output_col, F.coalesce(output_col, majority_label.scalar())
    )
