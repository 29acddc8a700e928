"""Join utilities for large lookup tables and skewed join keys."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import quoted
from voxtally.operators.partitions import (
    is_materialized,
    estimate_size_bytes,
    scan_partition_bytes,
    shuffle_partition_count,
)
from voxtally.session import background_actions, with_settings
from voxtally.sources.scratch import materialize, materialize_bucketed

# Each task holds the lookup values for a few blocks in memory and sorts their rows.
_LEAST_BLOCK_ROWS, _MOST_BLOCK_ROWS = 2**14, 2**17
# Cap the input per task, since a task keeps one file open for each block it writes.
_MAX_SCAN_BYTES = 32 * 2**20
_BLOCK_SETTINGS = {
    # Write buckets without sorting the rows first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Join on (block, row) without a shuffle, even though the tables are bucketed by block only.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
}


class Lookup(NamedTuple):
    """A lookup definition: ``attach(df, table)`` adds columns that depend only on the key ``column`` of ``df``."""

    column: str
    table: DataFrame
    attach: Callable[[DataFrame, DataFrame], DataFrame]


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= sql_conf.autoBroadcastJoinThreshold()


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` and append the lookup columns; ``how`` is ``left`` or ``inner``.

    The lookup table is broadcast if it is small enough. If its estimated size is too large, it is first
    materialized to get its actual size. If it is still too large, a salted shuffle join splits each hot key
    across tasks in proportion to its share of the rows. Detecting hot keys takes an extra pass over the join
    keys of ``df``, so materialize ``df`` first if it is expensive to compute.
    """
    keys = [on] if isinstance(on, str) else list(on)
    can_broadcast = fits_broadcast(lookup_df)
    if not (can_broadcast or is_materialized(lookup_df) or df.isStreaming):
        lookup_df = materialize(lookup_df)
        can_broadcast = fits_broadcast(lookup_df)
    if can_broadcast:
        joined = df.join(F.broadcast(lookup_df), keys, how)
    elif df.isStreaming:
        joined = df.join(lookup_df, keys, how)
    else:
        joined = _salted_join(df, lookup_df, keys, how)
    lookup_columns = [name for name in lookup_df.columns if name not in keys]
    return joined.selectExpr(*map(quoted, df.columns + lookup_columns))


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str
) -> DataFrame:
    key_hash = F.xxhash64(*keys)
    key_counts = materialize(
        df.groupBy(key_hash.alias("_key")).agg(F.count("*").alias("_rows"))
    )
    share = F.try_divide("_rows", key_counts.agg(F.sum("_rows")).scalar())
    salt_counts = key_counts.select(
        "_key",
        F.ceil(share * shuffle_partition_count(df.sparkSession))
        .cast("int")
        .alias("_salts"),
    )
    # A hot key exceeds one partition's share of the rows, so this broadcast has fewer rows than there are partitions.
    hot_keys = F.broadcast(salt_counts.filter("_salts > 1"))

    def with_salt_count(side_df: DataFrame) -> DataFrame:
        return (
            side_df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .fillna({"_salts": 1})
        )

    # Salting by input partition ID also spreads duplicate rows, and is deterministic across task retries.
    salted = with_salt_count(df).withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    )
    typed_lookup = lookup_df.withColumns(
        {key: F.col(key).try_cast(df.schema[key].dataType) for key in keys}
    )
    replicated = with_salt_count(typed_lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted.drop("_key", "_salts").join(
        replicated.drop("_key", "_salts"), [*keys, "_salt"], how
    )


def apply_lookups_without_shuffle(df: DataFrame, *lookups: Lookup) -> DataFrame:
    """Apply lookups to a wide DataFrame without shuffling it, regardless of lookup table size.

    Unless every lookup table can be broadcast, ``df`` is materialized in blocks of consecutive rows. Only each
    block's distinct keys are shuffled for the lookup. The results are bucketed by block and joined back.
    """
    if all(fits_broadcast(lookup.table) for lookup in lookups):
        for lookup in lookups:
            df = lookup.attach(df, lookup.table)
        return df
    blocks, num_buckets = _materialize_blocks(df)

    def resolve_lookup(lookup: Lookup) -> DataFrame:
        by_key = blocks.groupBy("_block", lookup.column)
        first_row = F.min("_row").alias("_first")
        values = lookup.attach(by_key.agg(first_row), lookup.table).drop(lookup.column)
        bucketed_values = materialize_bucketed(
            values.repartition(num_buckets, "_block"), "_block", num_buckets
        )
        # Each key's row IDs stay in their bucket, so a hot key adds no more shuffle data than a rare one.
        row_ids = by_key.agg(first_row, F.collect_list("_row").alias("_row")).drop(
            lookup.column
        )
        matched = row_ids.join(
            bucketed_values.hint("shuffle_hash"), ["_block", "_first"]
        ).drop("_first")
        return matched.withColumn("_row", F.explode("_row"))

    with background_actions(df.sparkSession) as submit:
        futures = [submit(resolve_lookup, lookup) for lookup in lookups]
    joined = blocks
    for future in futures:
        joined = joined.join(future.result().hint("shuffle_hash"), ["_block", "_row"])
    # Clustering rows by key improves compression in every table written downstream.
    return joined.drop("_block", "_row").sortWithinPartitions(lookups[0].column)


def _materialize_blocks(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` with a ``_block`` ID and per-block ``_row`` index, and return it with the bucket count."""
    spark, num_rows = df.sparkSession, df.count()
    block_size = min(
        max(num_rows // spark.sparkContext.defaultParallelism, _LEAST_BLOCK_ROWS),
        _MOST_BLOCK_ROWS,
    )
    # Blocks are hashed to buckets, so extra buckets reduce collisions.
    num_buckets = 2 * (num_rows // block_size + 1)
    scan_bytes = min(scan_partition_bytes(spark), _MAX_SCAN_BYTES)
    configured = with_settings(
        df, {**_BLOCK_SETTINGS, "spark.sql.files.maxPartitionBytes": str(scan_bytes)}
    )
    indexed = configured.withColumn("_row", F.monotonically_increasing_id())
    blocks = indexed.withColumns(
        {
            "_block": F.expr(f"_row DIV {block_size}"),
            "_row": F.expr(f"int(_row % {block_size})"),
        }
    )
    return (
        materialize_bucketed(blocks, "_block", num_buckets, compact=True),
        num_buckets,
    )


def add_columns_without_shuffle(
    df: DataFrame, id_col: str, compute: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Add derived columns to a wide DataFrame without shuffling it for the join.

    ``compute`` receives the materialized rows with a unique ``id_col`` and returns at most one row per ID. Rows
    it omits get nulls. The ID determines the row's block, so only the computed results are shuffled.
    """
    spark = df.sparkSession
    indexed = df.withColumn(id_col, F.monotonically_increasing_id())
    if fits_broadcast(df):
        materialized = materialize(indexed, compact=True)
        return lookup_join(materialized, compute(materialized), id_col).drop(id_col)
    block_id = F.expr(f"{quoted(id_col)} DIV {_LEAST_BLOCK_ROWS}")
    # Blocks are hashed to buckets, so use several buckets per core to balance the load.
    num_buckets = max(
        shuffle_partition_count(spark), 4 * spark.sparkContext.defaultParallelism
    )
    with_block_id = with_settings(indexed, _BLOCK_SETTINGS).withColumn(
        "_block", block_id
    )
    blocks = materialize_bucketed(with_block_id, "_block", num_buckets, compact=True)
    computed = (
        compute(blocks.drop("_block"))
        .withColumn("_block", block_id)
        .repartition(num_buckets, "_block")
    )
    return blocks.join(computed, ["_block", id_col], "left").drop("_block", id_col)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping keys must not be null.

    Equivalent to a window aggregate, but avoids sending an entire group to a single task.
    """
    materialized = materialize(df)
    return lookup_join(materialized, materialized.groupBy(*keys).agg(*agg_exprs), keys)


def require_match(joined: DataFrame, value_col: str, key: str) -> DataFrame:
    """Make any action on the result fail if the lookup column ``value_col`` contains a null.

    The assertion is applied as a filter so that column pruning cannot remove it.
    """
    message = F.format_string(f"No {value_col} found for {key} '%s'", key)
    return joined.filter(F.assert_true(F.col(value_col).isNotNull(), message).isNull())


def with_unmatched_reason(
    df: DataFrame, lookup_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Add a ``reason`` column explaining why a lookup would return a null ``value_col``; null otherwise.

    The reason is ``absent`` if the key is missing from ``lookup_df``, and ``null_<value_col>`` if any lookup
    row for the key has a null value. Duplicate lookup keys do not cause join fan-out.
    """
    null_flags = lookup_df.groupBy(key).agg(
        F.bool_or(F.col(value_col).isNull()).alias("_has_null")
    )
    reason = F.when(F.col("_has_null").isNull(), "absent").when(
        F.col("_has_null"), f"null_{value_col}"
    )
    return (
        lookup_join(df, null_flags, key).withColumn("reason", reason).drop("_has_null")
    )


def find_unmatched_rows(
    df: DataFrame, lookup_df: DataFrame, key: str, value_col: str
) -> DataFrame:
    """Return the rows that would fail a strict lookup, with a ``reason`` column."""
    return with_unmatched_reason(df, lookup_df, key, value_col).filter(
        "reason IS NOT NULL"
    )
