"""Intermediate tables, kept in the shared folder named by ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage, and gives the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from voxtally.errors import VoxtallyError
from voxtally.sources.files import OwnedFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# For large text-heavy tables: about 40% smaller than with Parquet's defaults, and nearly as fast to write.
COMPACT_PARQUET = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 9,
    "parquet.dictionary.page.size": 8 * 2**20,
}
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise VoxtallyError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="voxtally-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique scratch path."""
    base_dir = _scope.get() or f"{get_checkpoint_dir(spark)}/voxtally"
    return f"{base_dir}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new directory that is deleted on exit.

    DataFrames built inside the block must be consumed inside it.
    """
    scope_dir = OwnedFolder(spark, scratch_path(spark, "scope"))
    token = _scope.set(scope_dir.path)
    try:
        yield
    finally:
        _scope.reset(token)
        scope_dir.remove()


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and read them back in ``reader``, which defaults to the same session."""
    path = scratch_path(rows.sparkSession, "table")
    writer = rows.write.options(**COMPACT_PARQUET) if compact else rows.write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        path
    )
    return (reader or rows.sparkSession).read.schema(rows.schema).parquet(path)


def materialize_bucketed(
    rows: DataFrame, key: str, num_buckets: int, compact: bool = False
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so tables with equal bucket counts group and join without a shuffle."""
    spark = rows.sparkSession
    table_name = f"voxtally_{uuid.uuid4().hex}"
    writer = rows.write.format("parquet").options(
        path=scratch_path(spark, "buckets"), compression="zstd"
    )
    writer = writer.options(**COMPACT_PARQUET) if compact else writer
    writer.bucketBy(num_buckets, key).saveAsTable(table_name)
    bucketed = spark.table(table_name)
    # Bucketing requires a catalog table. Dropping it is safe: the scan retains the bucket spec,
    # and an external table's files are not deleted.
    spark.sql(f"DROP TABLE {table_name}")
    return bucketed


def materialize_result(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the DataFrame returned by ``build`` and delete the intermediate tables it created."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark), prompt_shuffle_cleanup(spark):
        result = build()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)


def tidy_job(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and clean up its intermediate tables."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_result(spark, lambda: job(spark, *args, **kwargs))

    return wrapper


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as each action finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)
