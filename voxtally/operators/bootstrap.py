"""Poisson bootstrap confidence intervals for a ratio of sums (Chamandy et al., 2012).

Each row gets a Poisson(1) weight in each resample. The weight is derived from a hash of the row and the
resample, so a group can be aggregated across multiple tasks and the bounds are deterministic.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import repartition_for_compute
from voxtally.sources.scratch import materialize
from voxtally.sources.shipping import ship_package

RESAMPLES = 1000
ROWS_PER_PARTITION = 20_000

_ROWS_PER_CHUNK = 2048
# Inverse CDF lookup table that maps each 16-bit value to a Poisson(1) count.
_POISSON_LOOKUP = np.searchsorted(
    list(accumulate(math.exp(-1) / math.factorial(count) for count in range(12))),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def with_ratio_interval(
    groups: DataFrame,
    observations: DataFrame,
    keys: Sequence[str],
    count_col: str,
    id_col: str,
    ratio_cols: Sequence[str],
    confidence_level: float = 0.95,
) -> DataFrame:
    """Append ``interval``, each group's lower and upper confidence bounds for the ratio of the ``ratio_cols`` sums.

    ``count_col`` is the row count column in ``groups``, and ``id_col`` uniquely identifies each observation.
    """
    ship_package(observations.sparkSession)
    indexed_groups = materialize(
        groups.withColumn("_group", F.monotonically_increasing_id())
    )
    salt_counts = indexed_groups.select(
        *keys, "_group", F.ceil(F.col(count_col) / ROWS_PER_PARTITION).alias("_parts")
    )
    seeded = lookup_join(observations, salt_counts, keys, "inner").withColumn(
        "_seed", F.xxhash64(id_col)
    )
    salted = repartition_for_compute(
        seeded.select("_group", "_parts", "_seed", *ratio_cols),
        "_group",
        F.pmod("_seed", "_parts"),
    )
    sorted_df = salted.drop("_parts").sortWithinPartitions("_group")
    partial_sums = sorted_df.mapInArrow(
        _resampled_sums, "_group long, above array<double>, below array<double>"
    )

    pairs = partial_sums.select(
        "_group", F.posexplode(F.arrays_zip("above", "below")).alias("resample", "pair")
    )
    ratio = F.expr(
        "IF(sum(pair.below) > 0, sum(pair.above) / sum(pair.below), NULL) AS value"
    )
    bounds = F.percentile(
        "value", [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
    ).alias("interval")
    intervals = (
        pairs.groupBy("_group", "resample").agg(ratio).groupBy("_group").agg(bounds)
    )
    return indexed_groups.join(intervals, "_group", "left").drop("_group")


def _resampled_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-resample weighted numerator and denominator sums for each contiguous run of a group's rows."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_CHUNK):
            group_ids, seeds, *values = (
                column.to_numpy()
                for column in batch.slice(start, _ROWS_PER_CHUNK).columns
            )
            hashes = pd.util.hash_array(
                (seeds[:, None] + np.arange(RESAMPLES // 4)).ravel()
            )
            weights = _POISSON_LOOKUP[hashes.view(np.uint16)].reshape(
                len(seeds), RESAMPLES
            )
            run_starts = np.flatnonzero(
                np.append(True, group_ids[1:] != group_ids[:-1])
            )
            offsets = np.arange(len(run_starts) + 1) * RESAMPLES
            sums = (
                np.add.reduceat(weights * value[:, None], run_starts).ravel()
                for value in values
            )
            columns = [
                pa.array(group_ids[run_starts]),
                *(pa.ListArray.from_arrays(offsets, array) for array in sums),
            ]
            yield pa.record_batch(columns, ["_group", "above", "below"])
