"""SparkSession creation and related utilities."""

import contextvars
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.functions.basics import constant

# Performance tuning only; every job returns the same rows with Spark's default configuration.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
CONCURRENT_ACTIONS = 12


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session with the recommended settings. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("voxtally").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a clone of the session with ``settings`` applied, leaving the original unchanged."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


def with_settings(df: DataFrame, settings: Mapping[str, str]) -> DataFrame:
    """Return the DataFrame bound to a cloned session with ``settings`` applied."""
    spark = df.sparkSession
    view_name = f"voxtally_{uuid.uuid4().hex}"
    df.createTempView(view_name)
    try:
        return clone_session(spark, settings).table(view_name)
    finally:
        spark.catalog.dropTempView(view_name)


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], /, **column_types: str
) -> DataFrame:
    """Build a small single-partition DataFrame. Unlike ``createDataFrame``, this starts no Python workers."""
    fields = ",".join(f"{name}:{data_type}" for name, data_type in column_types.items())
    records = constant(
        [dict(zip(column_types, row)) for row in rows], f"array<struct<{fields}>>"
    )
    return spark.range(1, numPartitions=1).select(F.inline(records))


@contextmanager
def background_actions(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(action, *args)``, which runs Spark actions concurrently to make use of idle cores.

    On exit, wait for all actions and then raise the first failure. Actions inherit the
    caller's job group and scratch scope.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor(CONCURRENT_ACTIONS) as pool:

        def submit(action: Callable, *args) -> Future:
            thread_target = inheritable_thread_target(spark)(action)
            futures.append(
                pool.submit(contextvars.copy_context().run, thread_target, *args)
            )
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
