"""Streaming query runner and idempotent table writes that are safe when a micro-batch is replayed."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from voxtally.operators.scores import sum_columns
from voxtally.sources.scratch import materialize, scratch_scope
from voxtally.sources.stores import BatchTable, SnapshotTable, resolve_output_dir
from voxtally.sources.tables import stream_table


@dataclass(frozen=True)
class Pace:
    """Trigger settings. Without an ``interval`` (e.g. ``"1 hour"``), the query processes available data and stops."""

    files_per_batch: int | None = None
    interval: str | None = None


class StreamJob:
    """A streaming job whose checkpoint and output tables share one directory so that they stay consistent."""

    def __init__(
        self, spark: SparkSession, name: str, output_dir: str | None, pace: Pace | None
    ):
        self.spark = spark
        self.folder = f"{resolve_output_dir(spark, output_dir)}/{name}"
        self.pace = pace or Pace()

    def read(self, data_dir: str, table_name: str) -> DataFrame:
        """Read an input table as a stream."""
        return stream_table(self.spark, data_dir, table_name, self.pace.files_per_batch)

    def snapshot_table(self, table_name: str) -> SnapshotTable:
        """Return an output table that each micro-batch overwrites."""
        return SnapshotTable(self.spark, f"{self.folder}/{table_name}")

    def batch_table(self, table_name: str) -> BatchTable:
        """Return an output table that each micro-batch appends to."""
        return BatchTable(self.spark, f"{self.folder}/{table_name}")

    def run(
        self,
        stream_df: DataFrame,
        output_mode: str,
        batch_handler: Callable[[DataFrame, int], object],
    ) -> None:
        """Call ``batch_handler`` with each micro-batch and its ID. Scratch tables are scoped to that batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope(self.spark):
                # Evaluating an aggregation commits its state, so materialize it exactly once per batch,
                # whether the handler reads the result twice or, on a replay, not at all. Load the result in
                # the job's session, because adaptive query execution is disabled in the stream's session.
                batch_handler(
                    (
                        batch_df
                        if output_mode == "append"
                        else materialize(batch_df, self.spark)
                    ),
                    batch_id,
                )

        trigger = (
            {"processingTime": self.pace.interval}
            if self.pace.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.outputMode(output_mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        writer.start(checkpointLocation=f"{self.folder}/checkpoint").awaitTermination()


def upsert(table: SnapshotTable, updates_df: DataFrame, keys: Sequence[str]) -> None:
    """Upsert ``updates_df`` into the table, matching on ``keys`` with null-safe equality."""
    if table.facts():
        target_df = table.read()
        unchanged_df = target_df.join(
            updates_df,
            [target_df[k].eqNullSafe(updates_df[k]) for k in keys],
            "left_anti",
        )
        updates_df = unchanged_df.unionByName(updates_df)
    table.publish(updates_df)


def add_to_totals(
    table: SnapshotTable,
    delta_df: DataFrame,
    keys: Sequence[str],
    batch_id: int,
    finalize_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Add a batch's deltas to the stored running totals, unless that batch has already been applied.

    ``finalize_fn`` transforms the updated totals before they are published, and must preserve the total columns.
    """
    metadata = table.facts()
    if metadata.get("batch_no", -1) >= batch_id:
        return
    if metadata:
        delta_df = table.read().select(*delta_df.columns).union(delta_df)
    totals_df = delta_df.groupBy(*keys).agg(
        *sum_columns(*(name for name in delta_df.columns if name not in keys))
    )
    table.publish(finalize_fn(totals_df), batch_no=batch_id)
