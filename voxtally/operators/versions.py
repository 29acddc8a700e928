"""Maintain the latest version of each response, even when corrections arrive out of order."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.operators.answers import drop_null_keys
from voxtally.operators.ranking import top_per_group
from voxtally.questionnaire import RESPONSE_ID, ROW_NO
from voxtally.sources.stores import CompactedLog
from voxtally.sources.tables import require_columns

# The latest version sorts last by these columns. A null submission time sorts first.
VERSION_ORDER = ("submitted_at", ROW_NO)
_ID_RANGES = 64


def _get_active_records(changes: DataFrame) -> DataFrame:
    tombstones = changes.filter("change = -1").select(RESPONSE_ID, ROW_NO)
    return (
        changes.filter("change = 1")
        .join(tombstones, [RESPONSE_ID, ROW_NO], "left_anti")
        .select(*changes.columns)
    )


def _id_range_filter(updates: DataFrame) -> Column:
    """Build a predicate of a few ranges covering all IDs in ``updates``, so scans can skip unrelated history."""
    min_id, max_id = updates.agg(F.min(RESPONSE_ID), F.max(RESPONSE_ID)).first()
    bucket = F.width_bucket(RESPONSE_ID, F.lit(min_id), F.lit(max_id), _ID_RANGES)
    ranges = (
        updates.groupBy(bucket).agg(F.min(RESPONSE_ID), F.max(RESPONSE_ID)).collect()
    )
    return reduce(
        or_,
        (F.col(RESPONSE_ID).between(low, high) for _, low, high in ranges),
        F.lit(False),
    )


class CurrentResponses:
    """A persistent table with one row per response ID.

    A merge writes only its changes: inserted rows (``change`` 1) and a tombstone for each row that they
    replace (``change`` -1). Every few merges, the change log is compacted into a base table sorted by ID. An
    interrupted merge leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._changes = CompactedLog(spark, path, RESPONSE_ID, _get_active_records)

    def read(self) -> DataFrame:
        """Return the current version of every response."""
        return _get_active_records(self._changes.read()).drop("change")

    def merge(
        self,
        updates: DataFrame,
        batch_id: int | None = None,
        recall: Sequence[str] = (),
    ) -> DataFrame:
        """Upsert new and newer responses by ID and return the changes. Null IDs are skipped.

        Streaming callers pass ``batch_id`` so that a replayed batch returns the same changes. ``recall``
        lists the columns to copy from replaced rows into their tombstones, besides the ID and version columns.
        """
        require_columns(updates, [RESPONSE_ID, *VERSION_ORDER, *recall])
        valid_updates = drop_null_keys(updates, RESPONSE_ID)
        tracked_columns = [*VERSION_ORDER, *recall]
        newest_first = [F.desc_nulls_last(name) for name in VERSION_ORDER]
        latest_updates = top_per_group(
            valid_updates, [RESPONSE_ID], newest_first, 1
        ).drop("place")

        def compute_changes(history: DataFrame | None) -> DataFrame:
            if history is None:
                return latest_updates.withColumn("change", F.lit(1))
            pruned_history = history.filter("change = 1").filter(
                _id_range_filter(valid_updates)
            )
            matched = pruned_history.join(
                valid_updates.select(RESPONSE_ID).distinct(), RESPONSE_ID, "left_semi"
            )
            current_versions = matched.groupBy(RESPONSE_ID).agg(
                F.max(F.struct(*tracked_columns)).alias("held")
            )
            is_new = F.isnull("held")
            is_newer = F.struct(*VERSION_ORDER) > F.struct(
                *(f"held.{name}" for name in VERSION_ORDER)
            )
            upserts = latest_updates.join(current_versions, RESPONSE_ID, "left").filter(
                is_new | is_newer
            )
            changes = upserts.withColumn(
                "change",
                F.explode(F.when(is_new, F.lit([1])).otherwise(F.lit([1, -1]))),
            )
            tombstone = {RESPONSE_ID: RESPONSE_ID} | {
                name: f"held.{name}" for name in tracked_columns
            }
            exprs = (
                f"IF(change = 1, {name}, {tombstone.get(name, 'NULL')}) AS {name}"
                for name in updates.columns
            )
            return changes.selectExpr(*exprs, "change")

        return self._changes.append(compute_changes, batch_id)
