"""Exact co-occurrence counts for item pairs in lists of any length.

Items below the minimum support are pruned first.

Short lists are expanded into pairs directly. Expanding a long list would produce a quadratic number of
mostly infrequent pairs, so it is expanded only over recurring items: those that reach the minimum support
in long lists alone. Any other frequent pair must also occur in a short list, so it is already a candidate,
and its occurrences in long lists are looked up.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voxtally.operators.joins import lookup_join
from voxtally.operators.partitions import repartition_for_compute
from voxtally.sources.scratch import materialize

MAX_SHORT_LIST_SIZE = 32


def _pairs_in_short_lists(lists: DataFrame) -> DataFrame:
    exploded = lists.select(
        "items", "times", F.posexplode("items").alias("position", "item_a")
    )
    remaining_items = F.slice("items", F.col("position") + 2, F.size("items"))
    pairs = exploded.select(
        "item_a", F.explode(remaining_items).alias("item_b"), "times"
    )
    return pairs.groupBy("item_a", "item_b").agg(F.sum("times").alias("times"))


def _pairs_of_recurring_items(list_items: DataFrame, tile_size: int) -> DataFrame:
    """Pair each long list's recurring items with a tiled self-join. Each tile pair is joined once, on its own key."""
    recurring = list_items.filter("recurring")
    tile_counts = recurring.groupBy("list_id").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiled = lookup_join(recurring, tile_counts, "list_id").withColumn(
        "tile", F.expr("pmod(xxhash64(item), tiles)")
    )
    tiles = tiled.groupBy("list_id", "times", "tiles", "tile").agg(
        F.collect_list("item").alias("items")
    )
    join_keys = ["list_id", "low", "high"]
    left_tiles = tiles.selectExpr(
        "list_id",
        "tile AS low",
        "explode(sequence(tile, tiles - 1)) AS high",
        "items AS xs",
        "times",
    )
    right_tiles = tiles.selectExpr(
        "list_id", "explode(sequence(0L, tile)) AS low", "tile AS high", "items AS ys"
    )
    tile_pairs = repartition_for_compute(left_tiles, *join_keys).join(
        right_tiles, join_keys
    )
    pairs = (
        tile_pairs.withColumn("x", F.explode("xs"))
        .withColumn("y", F.explode("ys"))
        .filter("low < high OR x < y")
    )
    return pairs.selectExpr(
        "least(x, y) AS item_a", "greatest(x, y) AS item_b", "times"
    )


def _match_candidates_in_long_lists(
    candidates: DataFrame, list_items: DataFrame
) -> DataFrame:
    """Find long-list occurrences of candidate pairs that contain a rare item. Joining on that item limits fan-out."""
    both_directions = "inline(array((item_a AS item, item_b AS partner), (item_b AS item, item_a AS partner)))"
    rare_items = list_items.filter("NOT recurring").select("item", "list_id", "times")
    item_matches = lookup_join(
        candidates.selectExpr("item_a", "item_b", both_directions),
        rare_items,
        "item",
        "inner",
    )
    pair_matches = item_matches.join(
        list_items.selectExpr("list_id", "item AS partner"),
        ["list_id", "partner"],
        "left_semi",
    )
    return (
        pair_matches.select("item_a", "item_b", "times", "list_id")
        .distinct()
        .drop("list_id")
    )


def frequent_pairs(
    df: DataFrame,
    column: str,
    min_support: int,
    max_short_size: int = MAX_SHORT_LIST_SIZE,
) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` rows.

    ``column`` must be a sorted array of distinct strings. Returns ``item_a`` < ``item_b``, their ``shared_count``,
    and each item's row count as ``count_a`` and ``count_b``. ``max_short_size`` only selects the counting
    strategy; it does not affect the result.
    """
    distinct_lists = df.groupBy(F.col(column).alias("items")).agg(
        F.count("*").alias("times")
    )
    indexed_lists = materialize(
        distinct_lists.withColumn("list_id", F.monotonically_increasing_id())
    )
    occurrences = indexed_lists.select(
        "list_id", "times", F.explode("items").alias("item")
    )
    item_counts = materialize(
        occurrences.groupBy("item")
        .agg(F.sum("times").alias("total"))
        .filter(f"total >= {min_support}")
    )
    frequent = lookup_join(occurrences, item_counts, "item", "inner").groupBy(
        "list_id", "times"
    )
    lists = materialize(
        frequent.agg(
            F.sort_array(F.collect_list("item")).alias("items"),
            F.count("*").alias("length"),
        )
    )
    pairs = _pairs_in_short_lists(
        lists.filter(F.col("length").between(2, max_short_size))
    )

    long_lists = lists.filter(F.col("length") > max_short_size)
    if not long_lists.isEmpty():
        list_items = long_lists.select(
            "list_id", "times", F.explode("items").alias("item")
        )
        recurring_flags = list_items.groupBy("item").agg(
            (F.sum("times") >= min_support).alias("recurring")
        )
        list_items = materialize(lookup_join(list_items, recurring_flags, "item"))
        pairs = materialize(pairs)
        long_list_matches = _match_candidates_in_long_lists(pairs, list_items)
        pairs = pairs.union(long_list_matches).union(
            _pairs_of_recurring_items(list_items, max_short_size)
        )

    pair_counts = pairs.groupBy("item_a", "item_b").agg(
        F.sum("times").alias("shared_count")
    )
    result = materialize(pair_counts.filter(F.col("shared_count") >= min_support))
    for side in "ab":
        result = lookup_join(
            result, item_counts.toDF(f"item_{side}", f"count_{side}"), f"item_{side}"
        )
    return result
