"""Ranking, running totals and top-N selection without moving a whole table or group to a single partition."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.basics import ColumnOrName, constant, quoted
from voxtally.sources.scratch import materialize

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_ROW_BITS = 33


def with_dense_rank(df: DataFrame, order_by: Sequence[str], output: str) -> DataFrame:
    """Add a global, 1-based dense rank in ascending order of ``order_by``.

    Uses a single range-partitioning shuffle. Tied rows are collected into one array, so ties must be few.
    """
    input_columns = [quoted(name) for name in df.columns if name != output]
    grouped = (
        df.repartitionByRange(*order_by)
        .groupBy(*order_by)
        .agg(F.collect_list(F.struct(*input_columns)).alias("_tied"))
    )
    local_rank = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1) + 1
    ranked = grouped.sortWithinPartitions(*order_by).select(
        "_tied", local_rank.alias(output)
    )
    output_columns = map(quoted, dict.fromkeys([*df.columns, output]))
    return _add_partition_offsets(
        ranked.select(F.inline("_tied"), output).select(*output_columns), output
    )


def with_running_count(
    df: DataFrame, order_by: Sequence[str], count: str, output: str
) -> DataFrame:
    """Add the cumulative sum of ``count``, including the current row, in ascending order of a unique key."""

    def add_cumulative_sum(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            running_totals = pc.cumulative_sum(
                batch[count].cast(pa.int64()), start=total
            )
            total = running_totals[-1]
            yield batch.append_column(output, running_totals)

    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    schema = df.withColumn(output, F.lit(None).cast("long")).schema
    return _add_partition_offsets(
        partitioned.mapInArrow(add_cumulative_sum, schema), output
    )


def _add_partition_offsets(df: DataFrame, output: str) -> DataFrame:
    """Make a per-partition running count global by adding the totals of the preceding range partitions.

    Range boundaries are sampled and can differ between evaluations, so ``df`` is materialized before the
    totals are read. One value per partition is collected to the driver.
    """
    materialized = materialize(df.withColumn("_range", F.spark_partition_id()))
    if len(materialized.inputFiles()) == 1:
        return materialized.drop("_range")
    totals = dict(materialized.groupBy("_range").agg(F.max(output)).collect())
    offsets = list(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    partition_offset = F.get(constant(offsets, "array<bigint>"), "_range")
    return materialized.withColumn(output, F.col(output) + partition_offset).drop(
        "_range"
    )


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    output: str = "place",
) -> DataFrame:
    """Return the top ``limit`` rows per group, with their 1-based row number in ``output``.

    For limits up to 1,000, Spark applies the limit within each input partition before the shuffle, so a large
    group does not end up in a single task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output, row_number).filter(F.col(output) <= limit)


def first_per_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the smallest ``order_by``, which must be unique.

    Rows with a null key are dropped. Null values in the selected row are preserved.
    """
    first_values = [
        F.min_by(name, order_by).alias(name) for name in df.columns if name != key
    ]
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*first_values)
        .select(*df.columns)
    )
