"""Size estimation and repartitioning utilities."""

from pyspark.sql import DataFrame, SparkSession

from voxtally.functions.basics import ColumnOrName

_MIN_BYTES_PER_TASK = 2**18
_TARGET_BYTES_PER_TASK = 32 * 2**20
_BYTES_PER_ROW_GROUP = 128 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a materialized table it is based on file sizes."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_materialized(df: DataFrame) -> bool:
    """Return whether ``df`` is a plain table scan, in which case materializing it again is redundant."""
    return df._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of partitions to use for a large shuffle."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def scan_partition_bytes(spark: SparkSession) -> int:
    """Return the session's maximum bytes per partition when reading files."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def file_open_cost_bytes(spark: SparkSession) -> int:
    """Return the per-file overhead, in bytes, that Spark adds when packing files into partitions."""
    return spark._jsparkSession.sessionState().conf().filesOpenCostInBytes()


def has_file_per_core(df: DataFrame) -> bool:
    """Return whether a materialized table has enough files to use every core without a shuffle."""
    return len(df.inputFiles()) >= df.sparkSession.sparkContext.defaultParallelism


def repartition_for_compute(df: DataFrame, *partition_cols: ColumnOrName) -> DataFrame:
    """Repartition before a stage that is compute-intensive relative to its input size.

    Adaptive query execution sizes partitions by bytes and would coalesce such a stage into too few tasks.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // _TARGET_BYTES_PER_TASK,
    )
    return df.repartition(
        min(target_partitions, shuffle_partition_count(spark)), *partition_cols
    )


def ensure_parallelism(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a materialized table with too few input splits to use the cores. Large tables are unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    # The shuffle is only worthwhile if it increases parallelism by at least 4x.
    if num_partitions < 4 * (
        size_bytes // _BYTES_PER_ROW_GROUP + 1
    ) or num_partitions < 4 * len(df.inputFiles()):
        return df
    return df.repartition(num_partitions, unique_key)
