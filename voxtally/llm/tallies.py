"""Corpus-wide sum and min aggregations over keys that are as numerous as the words in the corpus.

The naive approach explodes one row per word, aggregates by key and joins the totals back. That shuffles many
times the corpus size and causes skew on hot keys. Instead, documents are materialized once in *blocks* and
never shuffled. In each *round*:

1. each block pre-aggregates its keys and sends them, packed, to *shards* partitioned by key;
2. each shard aggregates its requests and responds with only the totals, in request order;
3. the responses are bucketed like the blocks, so they join back to their block without another shuffle.

A shard receives each key at most once per block, however frequent it is. The shard count scales with the block
count, so task size does not grow with the corpus. Each round is materialized, so losing an executor only reruns
tasks from the current round.
"""

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from voxtally.llm.packing import pack_keys, pack_varints, unpack_keys, unpack_varints
from voxtally.llm.words import run_starts
from voxtally.operators.partitions import (
    estimate_size_bytes,
    scan_partition_bytes,
    shuffle_partition_count,
)
from voxtally.sources.scratch import materialize_bucketed, prompt_shuffle_cleanup
from voxtally.sources.shipping import ship_package

# Every block writes to every shard, so very small blocks would produce many tiny rows.
_MIN_BLOCK_BYTES = 2**20
_BLOCKS_PER_TASK = 4
_MAX_BUCKETS = 100_000


class AggregationRequest(NamedTuple):
    """A block's input to one round: uniformly hashed 64-bit ``keys``, which may repeat, and a value for each.

    ``values`` may also be a callable that returns several value columns; it is evaluated only in its own round.
    Fractional values are rounded after pre-aggregation within the block.
    """

    keys: np.ndarray
    values: np.ndarray | Callable[[], Sequence[np.ndarray]]


class AggregationRound(NamedTuple):
    """A round's aggregate function and the number of low key bytes it sends; the high bytes select the shard.

    ``answer`` reduces a key's aggregated columns to the single integer returned to the block.
    """

    combine: np.ufunc
    key_bytes: int = 7
    answer: Callable[..., np.ndarray] = np.asarray


SUM = AggregationRound(np.add)
MINIMUM = AggregationRound(np.minimum)
# Halves the shuffle size. A few keys in ten thousand collide and share a sum, so counts can only be overestimated.
SUM_UPPER_BOUND = AggregationRound(np.add, key_bytes=4)

BlockProgram = Callable[[pa.Table], Generator[AggregationRequest, np.ndarray, dict]]


def map_blocks(
    df: DataFrame,
    program: BlockProgram,
    rounds: Sequence[AggregationRound],
    schema: StructType | str,
) -> DataFrame:
    """Run the generator ``program`` on each block of ``df``, whose ``text`` column must not be null.

    The generator yields one ``AggregationRequest`` per round, receives the corpus-wide total for each key, and
    finally returns the columns of ``schema``. It must be deterministic: every round restarts it and replays the
    stored totals, which is cheaper than persisting its state.
    """
    spark = df.sparkSession
    ship_package(spark)
    n_buckets = min(shuffle_partition_count(spark), _MAX_BUCKETS)
    blocks = materialize_bucketed(_assign_blocks(df), "block", n_buckets)
    n_shards = max(
        blocks.select("block").distinct().count(), spark.sparkContext.defaultParallelism
    )
    totals = None
    with prompt_shuffle_cleanup(spark):
        for round_index, agg_round in enumerate(rounds):
            responses = _run_aggregation_round(
                blocks, totals, program, agg_round, n_shards
            ).repartition(n_buckets, "block")
            ordered_values = F.sort_array(F.collect_list(F.struct("shard", "values")))[
                "values"
            ]
            block_totals = responses.groupBy("block").agg(
                ordered_values.alias(f"round_{round_index}")
            )
            round_totals = materialize_bucketed(block_totals, "block", n_buckets)
            totals = (
                round_totals
                if totals is None
                else totals.join(round_totals.hint("merge"), "block")
            )
    output_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    ).toNullable()
    arrow_schema = to_arrow_schema(output_schema)
    return _replay_program(
        blocks,
        totals,
        program,
        lambda _, columns: pa.table(columns, arrow_schema),
        output_schema,
    )


def _assign_blocks(df: DataFrame) -> DataFrame:
    """Assign consecutive rows to blocks of a quarter of a scan partition's bytes, or less for a small table."""
    spark = df.sparkSession
    bytes_per_core = estimate_size_bytes(df) // spark.sparkContext.defaultParallelism
    block_bytes = max(
        min(scan_partition_bytes(spark) // _BLOCKS_PER_TASK, bytes_per_core),
        _MIN_BLOCK_BYTES,
    )

    def add_block_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block_id = TaskContext.get().partitionId() << 32
        byte_offset = 0
        for batch in batches:
            row_bytes = pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + 16
            yield batch.append_column(
                "block",
                pa.array(
                    first_block_id + (byte_offset + np.cumsum(row_bytes)) // block_bytes
                ),
            )
            byte_offset += row_bytes.sum()

    return df.mapInArrow(
        add_block_ids, StructType([*df.schema, StructField("block", LongType())])
    )


def _replay_program(
    blocks: DataFrame,
    totals: DataFrame | None,
    program: BlockProgram,
    emit: Callable,
    schema: StructType | str,
) -> DataFrame:
    """Replay each block's program through the completed rounds and pass its next request or result to ``emit``."""

    def replay_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        generator = program(block)
        output = next(generator)
        try:
            for packed_totals in responses.columns[1:]:
                values = unpack_varints(pc.list_flatten(packed_totals))
                output = generator.send(values[_KeyGroups(output.keys).numbers()])
        except StopIteration as stop:
            output = stop.value
        return emit(block["block"][0], output)

    if totals is None:
        return blocks.groupBy("block").applyInArrow(
            lambda block: replay_block(block, pa.table({})), schema
        )
    return (
        blocks.groupBy("block")
        .cogroup(totals.groupBy("block"))
        .applyInArrow(replay_block, schema)
    )


def _run_aggregation_round(
    blocks: DataFrame,
    totals: DataFrame | None,
    program: BlockProgram,
    agg_round: AggregationRound,
    n_shards: int,
) -> DataFrame:
    """Run one round and return the packed totals for each ``block`` and ``shard`` pair."""
    # The top byte of sorted keys repeats in long runs, which compress well when sent apart from the random low bytes.
    low_bytes = agg_round.key_bytes - 1

    def build_shard_requests(
        block_id: pa.Scalar, request: AggregationRequest
    ) -> pa.Table:
        groups = _KeyGroups(request.keys)
        value_columns = (
            request.values() if callable(request.values) else [request.values]
        )
        values = np.column_stack(
            [
                groups.combine(agg_round.combine, column).round().astype(np.int64)
                for column in value_columns
            ]
        )
        shard_ids = ((groups.keys >> 32) * np.uint64(n_shards) >> 32).astype(np.int32)
        # A block with no keys sends an empty request, so every block gets a response in every round.
        shard_ids = shard_ids if len(shard_ids) else np.zeros(1, np.int32)
        shard_starts = np.flatnonzero(run_starts(shard_ids))
        columns = {
            "block": pa.repeat(block_id, len(shard_starts)),
            "shard": shard_ids[shard_starts],
            "keys": pack_keys(groups.keys, shard_starts, low_bytes),
            "tops": pack_keys(groups.keys >> 8 * low_bytes, shard_starts, 1),
            "values": pack_varints(values.ravel(), shard_starts * len(value_columns)),
        }
        return pa.table(columns)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        keys = unpack_keys(shard_requests["tops"], 1) << 8 * low_bytes | unpack_keys(
            shard_requests["keys"], low_bytes
        )
        values = unpack_varints(shard_requests["values"])
        groups = _KeyGroups(keys)
        if len(keys):
            values = agg_round.answer(
                *(
                    groups.combine(agg_round.combine, column)
                    for column in values.reshape(len(keys), -1).T
                )
            )
        key_counts = pc.binary_length(shard_requests["tops"]).to_numpy()
        responses = pack_varints(
            values[groups.numbers()], np.cumsum(key_counts) - key_counts
        )
        return shard_requests.select(["block", "shard"]).append_column(
            "values", responses
        )

    requests = _replay_program(
        blocks,
        totals,
        program,
        build_shard_requests,
        "block long, shard int, keys binary, tops binary, values binary",
    )
    # Assign shards round-robin to balance the tasks, regardless of the session's shuffle partition count.
    n_tasks = max(
        n_shards // _BLOCKS_PER_TASK,
        blocks.sparkSession.sparkContext.defaultParallelism,
    )
    by_shard = requests.repartitionById(n_tasks, "shard").groupBy("shard")
    return by_shard.applyInArrow(
        aggregate_shard, "block long, shard int, values binary"
    )


class _KeyGroups:
    """Array indices grouped by value; ``keys`` holds the distinct values in ascending order."""

    def __init__(self, keys: np.ndarray):
        # Sorting each key's high bits with its index packed into the low bits is several times faster than ``argsort``.
        position_bits = len(keys).bit_length()
        dropped_bits = max(
            int(keys.max(initial=0)).bit_length() + position_bits - 64, 0
        )
        packed_keys = np.sort(
            keys >> dropped_bits << position_bits
            | np.arange(len(keys), dtype=np.uint64)
        )
        self._order = (packed_keys & 2**position_bits - 1).view(np.int64)
        sorted_keys = keys[self._order]
        if (sorted_keys[1:] < sorted_keys[:-1]).any():
            full_key_order = np.argsort(sorted_keys, kind="stable")
            self._order = self._order[full_key_order]
            sorted_keys = sorted_keys[full_key_order]
        self._starts = run_starts(sorted_keys)
        self.keys = sorted_keys[self._starts]

    def combine(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        return operation.reduceat(values[self._order], np.flatnonzero(self._starts))

    def numbers(self) -> np.ndarray:
        group_ids = np.empty_like(self._order)
        group_ids[self._order] = np.cumsum(self._starts) - 1
        return group_ids
