"""Fuzzy matching of names within edit distance 2, using blocking to avoid a cross join.

Split the shorter name of a matching pair into five segments. Two edits affect at most two segments, so the other
three also appear in the longer name, shifted by at most two characters. Each name therefore gets a few dozen
blocking keys, one per choice of two gaps (masked segments) and their length differences, and is compared only
with names in the same blocks.

Names that share most of their text can still produce an oversized block. Its members are identical outside the
gaps, so the text inside the gaps is split recursively until the blocks are small. No pair is missed, and the
number of blocks per name does not depend on its length.
"""

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import constant, prevent_filter_pushdown
from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import repartition_for_compute
from voxtally.sources.scratch import materialize

MAX_DISTANCE = 2
NUM_SEGMENTS = 5
MAX_BLOCK_SIZE = 400


def _gap_layouts() -> Column:
    """Return every pair of gap segments with their possible length differences from the shorter name.

    For names of equal length, the one with the earlier insertion is treated as the longer. Adjacent segments
    form a single gap, so only their total length difference matters.
    """
    adjacent_deltas = [(0, 0), (1, 0), (1, 1)]
    non_adjacent_deltas = [*adjacent_deltas, (0, 1), (1, -1)]
    layouts = [
        {
            "piece_1": first,
            "piece_2": second,
            "stretch_1": delta_1,
            "stretch_2": delta_2,
        }
        for first, second in combinations(range(NUM_SEGMENTS), 2)
        for delta_1, delta_2 in (
            adjacent_deltas if second == first + 1 else non_adjacent_deltas
        )
    ]
    return constant(
        layouts, "array<struct<piece_1:int,piece_2:int,stretch_1:int,stretch_2:int>>"
    )


def _split_blocks(members: DataFrame) -> DataFrame:
    """Assign each member to sub-blocks of its ``block`` by segmenting its unmatched text, ``rest``.

    ``surplus`` is how much longer the member is than its candidate matches. An ``anchor`` has had zero length
    differences in every split, and so represents the shorter name of a pair.
    """
    with_layouts = members.select("*", F.inline(_gap_layouts())).filter(
        "surplus IS NULL OR surplus = stretch_1 + stretch_2"
    )
    gaps = with_layouts.selectExpr(
        "*", "length(rest) - stretch_1 - stretch_2 AS base"
    ).selectExpr(
        "*",
        f"int(base * piece_1 DIV {NUM_SEGMENTS}) AS from_1",
        f"int(base * (piece_1 + 1) DIV {NUM_SEGMENTS}) + stretch_1 AS to_1",
        f"int(base * piece_2 DIV {NUM_SEGMENTS}) + stretch_1 AS from_2",
        f"int(base * (piece_2 + 1) DIV {NUM_SEGMENTS}) + stretch_1 + stretch_2 AS to_2",
    )
    outside_gaps_sql = "left(rest, from_1), substring(rest, to_1 + 1, from_2 - to_1), substring(rest, to_2 + 1)"
    inside_gaps_sql = "substring(rest, from_1 + 1, to_1 - from_1) || substring(rest, from_2 + 1, to_2 - from_2)"
    return gaps.filter("base >= 0 AND to_2 >= from_2").selectExpr(
        "name",
        f"xxhash64(block, base, piece_1, piece_2, {outside_gaps_sql}) AS block",
        f"{inside_gaps_sql} AS rest",
        "stretch_1 + stretch_2 AS surplus",
        "anchor AND stretch_1 = 0 AND stretch_2 = 0 AS anchor",
    )


def _find_oversized_blocks(members: DataFrame, max_block_size: int) -> DataFrame:
    """Return oversized blocks, flagging those whose anchors have enough unmatched text to split again.

    ``divisible`` is null for a block without anchors, which cannot produce a match.
    """
    block_sizes = members.groupBy("block").agg(
        F.count("*").alias("size"),
        F.expr(f"max(IF(anchor, length(rest), NULL)) > {MAX_DISTANCE} AS divisible"),
    )
    return block_sizes.filter(F.col("size") > max_block_size)


def _matches_within_blocks(members: DataFrame, max_block_size: int) -> DataFrame:
    """Find matching pairs of names within each block.

    Members of a block differ only in ``rest``, so candidates are filtered on it and full names are compared
    once per pair. In blocks that are still oversized, anchors are salted and members are replicated per salt.
    """
    num_salts = F.coalesce(F.ceil(F.col("size") / max_block_size), F.lit(1))
    salted = members.filter("anchor").withColumn(
        "part", F.pmod(F.xxhash64("name"), num_salts)
    )
    anchors = salted.selectExpr(
        "block", "part", "name AS shorter", "rest AS shorter_rest"
    )
    replicated = members.withColumn(
        "part", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    keys = ["block", "part"]
    # Force a sort-merge join: the planner misses the row explosion from blocking and might choose a broadcast.
    candidates = (
        repartition_for_compute(anchors, *keys)
        .hint("merge")
        .join(repartition_for_compute(replicated, *keys), keys)
    )
    matches = candidates.filter(
        f"IF(anchor, shorter < name, shorter <> name) AND levenshtein(shorter_rest, rest, {MAX_DISTANCE}) >= 0"
    )
    pairs = matches.selectExpr(
        "least(shorter, name) AS name_a", "greatest(shorter, name) AS name_b"
    ).distinct()
    distance = prevent_filter_pushdown(F.levenshtein("name_a", "name_b", MAX_DISTANCE))
    return pairs.withColumn("distance", distance).filter("distance > 0")


def find_near_matches(
    names: DataFrame, column: str, max_block_size: int = MAX_BLOCK_SIZE
) -> DataFrame:
    """Return all pairs of the distinct names with an edit ``distance`` of 1 or 2, where ``name_a < name_b``.

    ``max_block_size`` only controls when a block is split further; it does not change the result.
    """
    pending = repartition_for_compute(
        names.select(F.col(column).alias("name")), "name"
    ).selectExpr(
        "name", "0L AS block", "name AS rest", "int(NULL) AS surplus", "true AS anchor"
    )
    final_blocks = []
    while True:
        members = _split_blocks(pending)
        oversized = materialize(_find_oversized_blocks(members, max_block_size))
        flagged = lookup_join(members, oversized, "block")
        final_blocks.append(
            flagged.filter("size IS NULL OR NOT divisible").select(
                *members.columns, "size"
            )
        )
        if oversized.filter("divisible").isEmpty():
            return _matches_within_blocks(
                reduce(DataFrame.union, final_blocks), max_block_size
            )
        pending = materialize(flagged.filter("divisible").select(*members.columns))
