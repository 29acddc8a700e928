"""Data profiling for any DataFrame. Each profile scans its input once, regardless of the number of columns."""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from voxtally.functions.basics import constant, quoted
from voxtally.functions.numbers import text_array, to_number
from voxtally.functions.text import MISSING_TOKENS
from voxtally.operators.answers import numeric_cast_sql
from voxtally.operators.joins import lookup_join
from voxtally.operators.ranking import with_running_count
from voxtally.operators.sketches import (
    QUARTILES,
    distinct_sketch_sql,
    merged_distinct_count,
    merged_quartiles,
    quantile_sketch_sql,
    with_merge_group,
)
from voxtally.session import literal_table
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import require_columns


def preview_rows(df: DataFrame, order_by: str, limit: int = 10) -> DataFrame:
    """Return the first ``limit`` rows, ordered by a unique column.

    Only that column is scanned to find the cutoff. The full rows are then read with a filter on it, so
    predicate pushdown can skip most of a table that is roughly sorted by that column.
    """
    first_keys = df.select(order_by).orderBy(order_by).take(limit)
    return (
        df.filter(F.col(order_by) <= first_keys[-1][0]).orderBy(order_by).limit(limit)
        if first_keys
        else df.limit(0)
    )


def row_count(df: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return df.agg(F.count("*").alias("row_count"))


def _column_name(columns: Sequence[str]) -> Column:
    return F.get(constant(list(columns), "array<string>"), "position").alias(
        "column_name"
    )


def _aggregate_per_column(
    df: DataFrame,
    columns: Sequence[str],
    build_aggs: Callable[[str], Mapping[str, str]],
    *keys: str,
) -> DataFrame:
    """Evaluate each column's named SQL aggregates in a single pass, and return one row per column and group."""
    require_columns(df, columns)
    fields = (
        ", ".join(f"{sql} AS {name}" for name, sql in build_aggs(column).items())
        for column in columns
    )
    structs = ", ".join(f"struct({column_fields})" for column_fields in fields)
    aggregated = df.groupBy(*keys).agg(F.expr(f"array({structs}) AS columns"))
    exploded = aggregated.select(
        F.posexplode("columns").alias("position", "statistics")
    )
    return exploded.select(_column_name(columns), "statistics.*")


def _numeric_columns(
    df: DataFrame, columns: Sequence[str], numeric: Collection[str] | None
) -> list[str]:
    if numeric is None:
        numeric = [
            field.name for field in df.schema if isinstance(field.dataType, NumericType)
        ]
    return [name for name in columns if name in numeric]


def count_missing_values(
    df: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Count each column's nulls and tokens such as ``N/A`` that a CSV reader would also treat as missing."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)

    def build_aggs(name: str) -> dict[str, str]:
        is_string = isinstance(df.schema[name].dataType, StringType)
        return {
            "row_count": "count(*)",
            "null_count": f"count(*) - count({quoted(name)})",
            "token_count": (
                f"count_if({quoted(name)} IN ({tokens}))" if is_string else "0L"
            ),
        }

    counts = _aggregate_per_column(df, columns or df.columns, build_aggs)
    return counts.withColumn(
        "missing_share", F.expr("try_divide(null_count + token_count, row_count)")
    )


def profile_numeric_conversion(
    df: DataFrame, max_ratings: Mapping[str, float]
) -> DataFrame:
    """Profile the numeric cast of each rating column, including values outside the range from 1 to its maximum."""
    cast_exprs = numeric_cast_sql(df, max_ratings)

    def build_aggs(name: str) -> dict[str, str]:
        cast_expr = cast_exprs[name]
        return {
            "null_count": f"count(*) - count({quoted(name)})",
            "number_count": f"count({cast_expr})",
            "rejected_count": f"count({quoted(name)}) - count({cast_expr})",
            "off_scale_count": f"count_if({cast_expr} < 1 OR {cast_expr} > {max_ratings[name]})",
            "mean_value": f"avg({cast_expr})",
        }

    return _aggregate_per_column(df, list(max_ratings), build_aggs)


def sketch_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    numeric: Collection[str] | None = None,
) -> DataFrame:
    """Compute approximate distinct counts and quartiles. Only fixed-size sketches are shuffled, not raw values."""
    columns = columns or df.columns
    require_columns(df, columns)
    cast_exprs = numeric_cast_sql(df, _numeric_columns(df, columns, numeric))

    def build_aggs(name: str) -> dict[str, str]:
        return {
            "cells": f"count({quoted(name)})",
            "variety": distinct_sketch_sql(quoted(name)),
            "distribution": (
                quantile_sketch_sql(cast_exprs[name])
                if name in cast_exprs
                else "binary(NULL)"
            ),
        }

    sketches = _aggregate_per_column(
        with_merge_group(df), columns, build_aggs, "merge_group"
    )
    all_columns_df = literal_table(df.sparkSession, zip(columns), column_name="string")
    merged = (
        sketches.unionByName(all_columns_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum("cells").alias("non_null_count"),
            merged_distinct_count("variety").alias("distinct_estimate"),
            *merged_quartiles("distribution"),
        )
    )
    return merged.fillna({"non_null_count": 0})


def describe_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    numeric: Collection[str] | None = None,
) -> DataFrame:
    """Compute exact column statistics: spread and quartiles for numbers, distinct count and mode for strings.

    ``numeric`` lists the columns to treat as numbers, and defaults to those with a numeric type. All statistics
    are derived from one distributed frequency table. ``percentile`` is avoided because it collects a column's
    distinct values in a single task, which does not scale to high-cardinality columns such as IDs.
    """
    columns = columns or df.columns
    require_columns(df, columns)
    numeric_positions = [
        columns.index(name) for name in _numeric_columns(df, columns, numeric)
    ]
    is_numeric = F.col("position").isin(numeric_positions)

    unpivoted = df.select(F.posexplode(text_array(columns)).alias("position", "value"))
    frequencies = materialize(
        unpivoted.groupBy("position", "value").agg(F.count("*").alias("times"))
    )
    placeholder_rows = ((position, None, 0) for position in range(len(columns)))
    all_columns_df = literal_table(
        df.sparkSession,
        placeholder_rows,
        position="int",
        value="string",
        times="bigint",
    )

    is_text_value = ~is_numeric & F.col("value").isNotNull()
    most_frequent = F.min(
        F.when(is_text_value, F.struct((-F.col("times")).alias("rarity"), "value"))
    )
    counts = (
        frequencies.unionByName(all_columns_df)
        .groupBy("position")
        .agg(
            F.sum("times").alias("row_count"),
            F.sum(F.when(is_text_value, F.col("times"))).alias("text_count"),
            F.when(~is_numeric, F.count("value")).alias("distinct_count"),
            most_frequent["value"].alias("top_value"),
            (-most_frequent["rarity"]).alias("top_count"),
        )
    )
    numeric_df = frequencies.filter(is_numeric).select(
        "position", to_number("value").alias("number"), "times"
    )
    # Both sides of the join have one row per column.
    summary = counts.join(
        _describe_numbers(numeric_df.filter("number IS NOT NULL")), "position", "left"
    )
    return summary.select(
        _column_name(columns),
        "row_count",
        F.coalesce("number_count", "text_count", F.lit(0)).alias("value_count"),
        "distinct_count",
        "top_value",
        "top_count",
        "mean",
        "std",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def _describe_numbers(frequencies: DataFrame) -> DataFrame:
    """Compute statistics per column ``position`` from each ``number`` and its frequency, ``times``."""
    ranked = with_running_count(frequencies, ["position", "number"], "times", "running")
    totals = ranked.groupBy("position").agg(
        F.expr("sum(times) AS number_count"),
        F.expr("sum(number * times) / sum(times) AS mean"),
        F.expr("max(running) - sum(times) AS in_earlier_columns"),
    )

    def interpolate_quantile(probability: float) -> Column:
        rank = (F.col("number_count") - 1) * probability
        lower, upper = (
            F.min(
                F.when(
                    F.col("running") - F.col("in_earlier_columns") > integer_rank,
                    F.col("number"),
                )
            )
            for integer_rank in (F.floor(rank), F.ceil(rank))
        )
        return lower + (upper - lower) * (rank - F.floor(rank))

    return (
        lookup_join(ranked, totals, "position")
        .groupBy("position", "number_count", "mean")
        .agg(
            F.expr(
                "sqrt(try_divide(sum(times * pow(number - mean, 2)), number_count - 1)) AS std"
            ),
            F.min("number").alias("min_value"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max("number").alias("max_value"),
        )
    )


def frequent_values(df: DataFrame, column: str, one_in: int = 1000) -> DataFrame:
    """Return the values that occur in at least ``1 / one_in`` of the rows, with their exact ``count``."""
    counts = materialize(df.groupBy(column).count())
    return counts.filter(F.col("count") * one_in >= counts.agg(F.sum("count")).scalar())


def column_totals(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's type (``empty`` if all null), non-null and null counts, and sum or total string length."""
    dtypes = dict(df.dtypes)

    def build_stats(name: str) -> Column:
        column = F.col(quoted(name))
        is_string = dtypes[name] == "string"
        return F.struct(
            F.lit(name).alias("column_name"),
            F.when(F.count(column) == 0, "empty")
            .otherwise(dtypes[name])
            .alias("inferred_type"),
            F.count(column).alias("value_count"),
            (F.count("*") - F.count(column)).alias("null_count"),
            F.sum((F.lit(None) if is_string else column).cast("double")).alias(
                "number_sum"
            ),
            F.sum(F.length(column) if is_string else F.lit(None).cast("long")).alias(
                "text_length"
            ),
        )

    stats_schema = (
        "array<struct<column_name: string, inferred_type: string, value_count: bigint, null_count: bigint, "
        "number_sum: double, text_length: bigint>>"
    )
    return df.agg(
        F.array(*map(build_stats, columns)).cast(stats_schema).alias("figures")
    ).select(F.inline("figures"))
