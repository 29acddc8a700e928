"""Exact Jaccard similarity self-join over documents' word shingles, using prefix filtering and tries.

1. Shingles are ordered globally, rarest first. Two similar sets must share one of their first few shingles, the
   *prefix*, so a document with no shared prefix shingle is pruned immediately.
2. Sets of equal size that differ only in globally unique shingles are deduplicated into one set with a copy count.
   This covers exact duplicates and templated text, such as a form letter sent to a million names.
3. A prefix shingle's *leader* is the smallest ID among documents with it in their prefix, and serves as the blocking
   key. A set is replicated once per distinct leader, not once per shingle, and similar sets always share a leader.
4. Each leader's sets are joined using a trie, with large groups split into tiles of bounded size. A pair is counted
   only under the leader of its first common shingle. Tasks emit link counts and a spanning forest, never the pairs.

When link counts are not needed, a skewed leader's sets are first compared with its *hub*, the most representative set.
Sets that link to the hub are known to be in the same component, so step 4 skips comparisons between them. A cluster
of near-duplicates therefore takes linear time, and the groups remain exact.
"""

from collections.abc import Generator, Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from voxtally.llm.corpus import doc_id_nulls_last, text_or_empty
from voxtally.llm.set_trie import OrderedSet, SetTrie
from voxtally.llm.tallies import (
    MINIMUM,
    SUM_UPPER_BOUND,
    AggregationRequest,
    map_blocks,
)
from voxtally.llm.words import (
    Words,
    combine_hashes,
    mix64,
    run_starts,
    sum_segments,
    window_hashes,
)
from voxtally.operators.components import connected_components
from voxtally.operators.joins import lookup_join, with_group_totals
from voxtally.operators.partitions import shuffle_partition_count
from voxtally.sources.scratch import materialize, materialize_result
from voxtally.sources.tables import require_columns

# A shingle stores its hash in the low bits and its log frequency in the high bits, so rare shingles sort first.
_HASH_BITS = 58
_TILE_PAIR_KEYS = ["leader", "low_tile", "high_tile"]
# Minimum weight of a set, in shingles, which bounds the number of sets per tile.
_MIN_SET_WEIGHT = 128
_MIN_SETS_PER_TILE = 64
_SET_COLUMNS = ["set_no", "copies", "n_shingles", "shingles"]


def similarity_groups(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    tile_shingles: int = 2**18,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``percent``.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in its connected
    component) and ``n_links`` (the number of other rows it links to). ``tile_shingles`` affects only task size.
    If ``count_links`` is false, ``n_links`` is omitted and large near-duplicate clusters are much cheaper.

    Only ASCII letters are lowercased, and texts are never truncated. A text with fewer than ``width`` words is a
    single shingle; a null or blank text has no shingles and no links. Duplicate rows are treated like any other
    duplicate. A null ``doc_id`` links as usual but is never chosen as the component ID. The similarity threshold
    is inclusive. Other columns are ignored, and empty input returns no rows.
    """
    require_columns(docs, ["doc_id", "text"])
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    input_df = docs.select(
        F.col("doc_id").cast("long"),
        doc_id_nulls_last().alias("rank"),
        text_or_empty().alias("text"),
    )

    def build_groups() -> DataFrame:
        schema = "doc_id long, n_shingles long, digest binary, shingles binary, leaders array<long>, commonness float"
        block_fn = partial(_order_block, width=width, percent=percent)
        ordered_sets = materialize(
            map_blocks(input_df, block_fn, [SUM_UPPER_BOUND, MINIMUM], schema)
        )
        sets = materialize(_deduplicate_sets(ordered_sets))
        forest = _build_spanning_forest(sets, percent, tile_shingles, count_links)
        singletons = ordered_sets.filter("digest IS NULL").selectExpr(
            "doc_id", "n_shingles", "doc_id", "0L"
        )
        candidates = ordered_sets.filter("digest IS NOT NULL").select(
            "doc_id", "n_shingles", "digest"
        )
        assigned = lookup_join(
            candidates, _assign_components(sets, forest, percent), "digest"
        )
        component_expr = "IF(n_links > 0, component_id, doc_id) AS component_id"
        groups = assigned.selectExpr(
            "doc_id", "n_shingles", component_expr, "n_links"
        ).union(singletons)
        return groups if count_links else groups.drop("n_links")

    return materialize_result(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the document with the smallest ID in each of the ``similarity_groups``, preserving all input columns.

    Documents without words and rows with a null ``doc_id`` are kept. Rows that share an ID are kept if it is the
    smallest in any of their groups, but rows with the same ID and text are deduplicated.
    """
    groups = similarity_groups(docs, width, percent, count_links=False)
    canonical_flags = groups.groupBy("doc_id").agg(
        F.bool_or(F.col("doc_id") == F.col("component_id")).alias("leads")
    )
    keyed_df = docs.select(
        F.struct("*").alias("row"), "doc_id", F.sha2("text", 256).alias("digest")
    )
    # Partition null-ID rows by text digest to avoid skew. The join and the window share one shuffle.
    keyed_df = keyed_df.withColumn(
        "key", F.coalesce(F.col("doc_id").cast("string"), "digest")
    )
    row_number = F.row_number().over(
        Window.partitionBy("key", "digest").orderBy("doc_id")
    )
    duplicate_keys = canonical_flags.filter("NOT leads").select(
        F.col("doc_id").cast("string").alias("key")
    )
    return (
        keyed_df.join(duplicate_keys, "key", "left_anti")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .select("row.*")
    )


def _build_shingle_sets(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles in one flat array, and the offsets that delimit the texts."""
    hashes, counts = words.hashes(), words.counts()
    shingles = window_hashes(hashes, width)[words.window_starts(width)]
    sizes = np.maximum(counts - width + 1, 0)
    short_docs = np.flatnonzero((counts > 0) & (counts < width))
    padded = (
        hashes.take(words.bounds[short_docs] + i, mode="clip")
        * (i < counts[short_docs])
        for i in range(width)
    )
    shingles = np.insert(
        shingles, np.cumsum(sizes)[short_docs], combine_hashes(*padded)
    ) >> (64 - _HASH_BITS)
    sizes[short_docs] = 1
    bounds = np.append(0, np.cumsum(sizes))
    _sort_segments(shingles, bounds)
    distinct_mask = run_starts(shingles)
    distinct_mask[bounds[:-1][sizes > 0]] = True
    return shingles[distinct_mask], np.append(
        0, np.cumsum(sum_segments(distinct_mask, bounds))
    )


def _sort_segments(values: np.ndarray, bounds: np.ndarray) -> None:
    for start, end in pairwise(bounds.tolist()):
        values[start:end].sort()


def _order_block(
    block: pa.Table, width: int, percent: int
) -> Generator[AggregationRequest, np.ndarray, dict]:
    """Compute each set's size and, unless it is pruned, its digest, shared shingles and prefix leaders.

    ``commonness`` is the mean log frequency of a set's shingles, which is highest for the original in a cluster.
    """
    shingles, bounds = _build_shingle_sets(
        Words.of(pc.ascii_lower(block["text"])), width
    )
    doc_freqs = yield AggregationRequest(
        mix64(shingles), np.ones(len(shingles), np.int64)
    )
    shingles |= np.log2(doc_freqs).astype(np.uint64) << _HASH_BITS
    _sort_segments(shingles, bounds)

    sizes = np.diff(bounds)
    is_shared = shingles >= 2**_HASH_BITS
    min_overlap = (percent * sizes + 99) // 100
    in_prefix = is_shared & (
        np.arange(len(shingles)) <= np.repeat(bounds[1:] - min_overlap, sizes)
    )
    prefix_sizes = sum_segments(in_prefix, bounds)
    leaders = yield AggregationRequest(
        mix64(shingles[in_prefix]), np.repeat(block["rank"].to_numpy(), prefix_sizes)
    )

    digests = [None] * len(block)
    shared_shingles = [None] * len(block)
    mean_log_freqs = np.zeros(len(block), np.float32)
    for doc_idx in np.flatnonzero(prefix_sizes):
        span = slice(bounds[doc_idx], bounds[doc_idx + 1])
        shared_shingles[doc_idx] = shingles[span][is_shared[span]].tobytes()
        digests[doc_idx] = blake2b(
            shared_shingles[doc_idx], digest_size=16, salt=sizes[doc_idx].tobytes()
        ).digest()
        mean_log_freqs[doc_idx] = (shingles[span] >> _HASH_BITS).mean()
    return {
        "doc_id": block["doc_id"],
        "n_shingles": sizes,
        "digest": digests,
        "shingles": shared_shingles,
        "leaders": pa.ListArray.from_arrays(
            np.append(0, np.cumsum(prefix_sizes)), leaders
        ),
        "commonness": mean_log_freqs,
    }


def _deduplicate_sets(ordered_sets: DataFrame) -> DataFrame:
    agg_exprs = (
        F.any_value(name).alias(name)
        for name in ("n_shingles", "shingles", "leaders", "commonness")
    )
    by_digest = ordered_sets.filter("digest IS NOT NULL").groupBy("digest")
    sets = by_digest.agg(
        F.min("doc_id").alias("first_doc"), F.count("*").alias("copies"), *agg_exprs
    )
    return sets.withColumn("set_no", F.monotonically_increasing_id())


def _build_spanning_forest(
    sets: DataFrame, percent: int, tile_shingles: int, count_links: bool
) -> DataFrame:
    """Build a forest spanning every group. The ``links`` counts are complete only if ``count_links`` is true."""
    weighted_sets = sets.withColumn(
        "weight", F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT))
    )
    members = weighted_sets.withColumn("leader", F.explode(F.array_distinct("leaders")))
    if count_links:
        return materialize(
            _join_tiles(
                _build_tile_pairs(
                    members.withColumn("known", F.lit(False)), tile_shingles
                ),
                percent,
            )
        )
    hub_edges = materialize(
        _join_tiles(_build_hub_pairs(members, tile_shingles), percent)
    )
    hub_matches = hub_edges.selectExpr("leader", "set_no", "true AS known").distinct()
    flagged_members = lookup_join(members, hub_matches, ["leader", "set_no"]).fillna(
        {"known": False}
    )
    return hub_edges.union(
        materialize(
            _join_tiles(_build_tile_pairs(flagged_members, tile_shingles), percent)
        )
    )


def _build_hub_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Pair each skewed leader's hub, the only set in tile 0, with every tile of that leader's other sets."""
    n_tiles = F.ceil(
        F.greatest(F.sum("weight") / tile_shingles, F.count("*") / _MIN_SETS_PER_TILE)
    )
    leader_stats = members.groupBy("leader").agg(
        n_tiles.alias("tiles"), F.max_by("set_no", "commonness").alias("hub")
    )
    skewed_members = lookup_join(
        members, materialize(leader_stats.filter("tiles > 1")), "leader", "inner"
    ).selectExpr(
        "leader",
        "0L AS low_tile",
        "IF(set_no = hub, 0, 1 + pmod(xxhash64(digest), tiles)) AS tile",
        *_SET_COLUMNS,
        "repeat('1', size(leaders)) AS led",
    )
    non_hubs = skewed_members.filter("tile > 0").withColumn("high_tile", F.col("tile"))
    hubs = lookup_join(
        non_hubs.select("leader", "high_tile").distinct(),
        skewed_members.filter("tile = 0"),
        "leader",
    )
    return non_hubs.unionByName(hubs)


def _build_tile_pairs(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return one row per set, leader and tile pair that the set belongs to.

    Sets ``known`` to share a component fill the last tiles, which are paired only with the *open* tiles holding the
    other sets. Tiles are shrunk below the size limit if a pair would exceed half a task's share of all comparisons.
    """
    open_share = F.expr("sum(IF(known, 0, weight)) / sum(weight) AS open_share")
    leader_stats = members.groupBy("leader").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("n_sets"), open_share
    )
    leader_stats = materialize(
        leader_stats.filter("n_sets > 1").withColumn(
            "work", F.expr("open_share * weight * n_sets")
        )
    )
    task_shares = F.try_divide(
        "work", leader_stats.agg(F.sum("work")).scalar()
    ) * shuffle_partition_count(members.sparkSession)
    n_balanced_tiles = F.least(
        2 * F.sqrt(task_shares), F.col("n_sets") / _MIN_SETS_PER_TILE
    )
    n_tiles = F.ceil(F.greatest(F.col("weight") / tile_shingles, n_balanced_tiles))
    skewed_leaders = (
        leader_stats.withColumn("tiles", n_tiles)
        .filter(f"tiles > 1 OR n_sets > {_MIN_SETS_PER_TILE}")
        .selectExpr(
            "leader",
            "ceil(tiles * open_share) AS open_tiles",
            "ceil(tiles * (1 - open_share)) AS known_tiles",
        )
    )
    tiled = (
        lookup_join(members, skewed_leaders, "leader")
        .fillna({"open_tiles": 1, "known_tiles": 0})
        .filter("open_tiles > 0")
    )
    paired = tiled.selectExpr(
        "*",
        "IF(known, open_tiles + pmod(xxhash64(digest), known_tiles), pmod(xxhash64(digest), open_tiles)) AS tile",
        "explode(sequence(0, open_tiles + IF(known, 0, known_tiles) - 1)) AS other_tile",
    )
    return paired.selectExpr(
        "leader",
        "least(tile, other_tile) AS low_tile",
        "greatest(tile, other_tile) AS high_tile",
        "tile",
        *_SET_COLUMNS,
        "array_join(transform(leaders, each -> IF(each = leader, '1', '0')), '') AS led",
    )


def _join_tiles(tile_pairs: DataFrame, percent: int) -> DataFrame:
    """Join each tile pair, returning every linked set's ``links`` count and spanning tree ``root`` for that pair."""

    def join_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        pairs = (
            list(members) for _, members in groupby(rows, itemgetter(*_TILE_PAIR_KEYS))
        )
        linked_rows = (
            row
            for members in pairs
            if len(members) > 1
            for row in _link_similar_sets(members, percent)
        )
        while chunk := list(islice(linked_rows, 10_000)):
            yield pa.RecordBatch.from_pylist(chunk)

    partitioned_df = tile_pairs.repartition(
        shuffle_partition_count(tile_pairs.sparkSession), *_TILE_PAIR_KEYS
    )
    sorted_df = partitioned_df.sortWithinPartitions(*_TILE_PAIR_KEYS, "tile")
    return sorted_df.mapInArrow(
        join_partition, "leader long, set_no long, root long, links long"
    )


def _link_similar_sets(members: list[dict], percent: int) -> Iterator[dict]:
    """Build a trie from the lower tile's sets and probe it with the higher tile's sets."""
    shingle_arrays = [
        np.frombuffer(member["shingles"], np.uint64) for member in members
    ]
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_arrays), return_inverse=True
    )
    ids_per_set = np.split(
        shingle_ids, np.cumsum([len(shingles) for shingles in shingle_arrays])[:-1]
    )
    sets = [
        OrderedSet(ids, member["n_shingles"])
        for ids, member in zip(ids_per_set, members)
    ]
    leader_mask = np.zeros(len(vocabulary), bool)
    for ids, member in zip(ids_per_set, members):
        leader_mask[ids[: len(member["led"])]] = np.frombuffer(
            member["led"].encode(), np.uint8
        ) == ord("1")

    n_indexed = sum(member["tile"] == member["low_tile"] for member in members)
    probe_start = sum(member["tile"] < member["high_tile"] for member in members)
    copy_counts, roots = (
        np.array([member[name] for member in members]) for name in ("copies", "set_no")
    )
    link_counts = np.zeros(len(members), np.int64)
    for set_idx, probe_indices in SetTrie(sets[:n_indexed]).search(
        sets[probe_start:], percent, leader_mask
    ):
        neighbors = probe_start + probe_indices[probe_start + probe_indices > set_idx]
        link_counts[set_idx] += copy_counts[neighbors].sum()
        link_counts[neighbors] += copy_counts[set_idx]
        linked_roots = np.append(roots[neighbors], roots[set_idx])
        if len(roots_to_merge := linked_roots[linked_roots > linked_roots.min()]):
            roots[np.isin(roots, roots_to_merge)] = linked_roots.min()
    for member, root, count in zip(members, roots.tolist(), link_counts.tolist()):
        if count:
            yield {
                "leader": member["leader"],
                "set_no": member["set_no"],
                "root": root,
                "links": count,
            }


def _assign_components(sets: DataFrame, forest: DataFrame, percent: int) -> DataFrame:
    """Return the ``component_id`` and per-document ``n_links`` for each distinct set."""
    components = connected_components(
        forest.filter("set_no <> root"), "set_no", "root"
    ).toDF("set_no", "component")
    link_counts = forest.groupBy("set_no").agg(F.sum("links").alias("links"))
    copies_are_similar = (
        f"length(shingles) DIV 8 * (100 + {percent}) >= {percent} * 2 * n_shingles"
    )
    set_stats = sets.selectExpr(
        "set_no",
        "digest",
        "first_doc",
        f"IF({copies_are_similar}, copies - 1, 0) AS among_copies",
    )
    assigned = (
        set_stats.join(components, "set_no", "left")
        .join(link_counts, "set_no", "left")
        .selectExpr(
            "digest",
            "first_doc",
            "coalesce(component, set_no) AS component",
            "coalesce(links, 0) + among_copies AS n_links",
        )
    )
    labeled = with_group_totals(
        assigned, ["component"], F.min("first_doc").alias("component_id")
    )
    return labeled.select("digest", "component_id", "n_links")
