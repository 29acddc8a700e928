"""Approximate quartiles and distinct counts using fixed-size sketches.

Sketches are merged in two stages. With a single-stage merge, one task would receive a sketch from every
input task, which adds up to many gigabytes for a very large table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# At this size the rank error is below 0.1%, and quantiles are exact for up to this many values.
QUANTILE_SKETCH_SIZE = 4000
# 2**14 registers give a standard error of 0.8% on distinct counts.
DISTINCT_SKETCH_BITS = 14
MERGE_GROUPS = 512


def with_merge_group(df: DataFrame) -> DataFrame:
    """Add ``merge_group``, the key that groups input partitions for the first merge stage."""
    return df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)


def quantile_sketch_sql(expr: str) -> str:
    """Return a SQL aggregate that builds a KLL quantile sketch of a double expression."""
    return f"kll_sketch_agg_double({expr}, {QUANTILE_SKETCH_SIZE})"


def distinct_sketch_sql(expr: str) -> str:
    """Return a SQL aggregate that builds an HLL sketch of the non-null values of an expression of any type.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return f"hll_sketch_agg(CASE WHEN {expr} IS NOT NULL THEN xxhash64({expr}) END, {DISTINCT_SKETCH_BITS})"


def merged_quartiles(sketch_column: str) -> list[Column]:
    """Return one aggregate per ``QUARTILES`` entry. Each yields an observed value, or null if there are none."""
    merged = F.kll_merge_agg_double(sketch_column, QUANTILE_SKETCH_SIZE)
    has_values = F.kll_sketch_get_n_double(merged) > 0
    return [
        F.when(
            has_values, F.kll_sketch_get_quantile_double(merged, F.lit(probability))
        ).alias(name)
        for name, probability in QUARTILES.items()
    ]


def merged_distinct_count(sketch_column: str) -> Column:
    """Return an aggregate that merges HLL sketches and estimates the distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
