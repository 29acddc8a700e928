"""Weighted source mixing using deterministic hash-based sampling.

If a source's target is 2.4 times its size, every document is sampled twice, and documents whose hash is below a
threshold are sampled a third time. The threshold comes from a histogram of word counts per hash bucket. Only the
bucket that exhausts the budget is refined, so documents are never sorted and large sources add no extra overhead.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from voxtally.functions.basics import constant
from voxtally.llm.corpus import left_join_as_struct, null_safe_key, split_into_words
from voxtally.operators.joins import lookup_join
from voxtally.operators.ranking import with_dense_rank
from voxtally.sources.scratch import materialize
from voxtally.sources.tables import require_columns

HASH_BITS = 60
_BUCKET_BITS = 12

Weights = Mapping[str, float] | Sequence[float]


class SourceMix:
    """A sampling plan in which each source contributes words in proportion to its weight.

    ``weights`` is either a mapping from source name to weight (unlisted sources get 0), or a sequence assigned
    round-robin to the sources sorted by name, nulls last. The output has ``scale`` times the input word count.
    Each source is capped at ``max_repeats`` times its word count, and any shortfall is redistributed to the other
    sources by weight. Documents are sampled whole, so a source misses its target by at most half a document.

    Sampling is deterministic, and a smaller ``scale`` yields a subset of a larger one. Null and empty texts have
    size 0, and long texts are not truncated. Rows in a source with the same ``doc_id`` (including null) are all
    counted and get the same number of copies. Other columns do not affect sampling. Empty input produces
    empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights,
        scale: float = 1.0,
        max_repeats: int = 3,
        seed: int = 0,
    ):
        require_columns(docs, ["doc_id", "text", "source"])
        self._docs, self._seed = docs, seed
        word_count = F.size(split_into_words()).cast("long").alias("size")
        doc_hash = self._draw("doc_id").alias("draw")
        self._sized = materialize(
            docs.select(
                "doc_id",
                "source",
                null_safe_key("source").alias("key"),
                word_count,
                doc_hash,
            )
        )
        sources = self._sized.groupBy("key", "source").agg(
            F.sum("size").alias("source_size")
        )
        targets = _compute_targets(
            _assign_weights(materialize(sources), weights), scale, max_repeats
        )
        full_passes = F.coalesce(
            F.floor(F.try_divide("target", "source_size")), F.lit(0)
        )
        budgets = targets.withColumn("passes", full_passes).withColumn(
            "budget", F.expr("target - passes * source_size")
        )
        self._plan = compute_hash_thresholds(
            self._sized,
            budgets.select("key", "source_size", "target", "passes", "budget"),
        )

    def report(self) -> DataFrame:
        """Return each row's ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies`` and ``source``."""
        with_copies = lookup_join(self._sized, self._plan, "key").withColumn(
            "copies", _num_copies(F.col("draw"))
        )
        sampled_words = F.expr("size * copies AS taken")
        return with_copies.select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return one row per sampled copy, with a 1-based ``copy_no`` that overwrites any column of that name."""
        joined = left_join_as_struct(self._docs, null_safe_key("source"), self._plan)
        sampled = joined.withColumn(
            "copies", _num_copies(self._draw(F.col("row.doc_id")))
        ).filter("copies > 0")
        exploded = sampled.select(
            "row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy_no")
        )
        return exploded.select(
            F.col("row").withField("copy_no", F.col("copy_no")).alias("row")
        ).select("row.*")

    def _draw(self, doc_id: Column | str) -> Column:
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self._seed), doc_id), 64 - HASH_BITS
        )


def _num_copies(doc_hash: Column) -> Column:
    return F.col("passes") + (doc_hash < F.col("threshold")).cast("long")


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        source_weight = F.try_element_at(
            constant(dict(weights), "map<string,double>"),
            F.col("source").cast("string"),
        )
        return sources.withColumn("weight", F.coalesce(source_weight, F.lit(0.0)))
    ranked = with_dense_rank(
        sources.withColumn("unnamed", F.isnull("source")),
        ["unnamed", "source"],
        "place",
    )
    return ranked.withColumn(
        "weight",
        constant(list(weights), "array<double>")[(F.col("place") - 1) % len(weights)],
    )


def _compute_targets(sources: DataFrame, scale: float, max_repeats: int) -> DataFrame:
    """Compute targets by water-filling: increase the words per unit weight until no more sources hit their cap."""
    size = F.col("source_size")
    weight = F.col("weight")
    cap, words_per_weight = size * max_repeats, 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_budget = F.sum(size) * scale - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_words_per_weight = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn("target", F.least(cap, weight * words_per_weight))
        words_per_weight = next_words_per_weight


def compute_hash_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Add a hash ``threshold`` to each budget, so that the total size of its key's rows below it is closest to budget.

    ``doc_sizes`` has ``key``, ``size`` and ``draw``, a hash of ``HASH_BITS`` bits. ``budgets`` has ``key`` and a
    ``budget`` less than that key's total size. Multiple budgets for a key share histograms and yield nested samples.
    """
    resolved = budgets.filter("budget <= 0").withColumn(
        "threshold", F.lit(0).cast("long")
    )
    pending = budgets.filter("budget > 0").withColumns(
        {"prefix": F.lit(0).cast("long"), "left": F.col("budget")}
    )
    for shift in range(HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        boundaries = materialize(_find_boundary_buckets(doc_sizes, pending, shift))
        # A bucket with a single hash value cannot be split. Include it if that brings the total closer to the budget.
        threshold = F.expr("lowest + IF(2 * left >= words, 1, 0) AS threshold")
        resolved = resolved.union(
            boundaries.filter("lowest = highest").select(*budgets.columns, threshold)
        )
        pending = boundaries.filter("lowest < highest").select(
            *budgets.columns, F.expr("bucket AS prefix"), "left"
        )
        if pending.isEmpty():
            break
    return materialize(resolved)


def _find_boundary_buckets(
    doc_sizes: DataFrame, pending: DataFrame, shift: int
) -> DataFrame:
    """Split each pending hash ``prefix`` into buckets and find the one that exhausts the remaining budget, ``left``."""
    prefixed = doc_sizes.filter("size > 0").withColumn(
        "prefix", F.shiftright("draw", shift + _BUCKET_BITS)
    )
    matched = lookup_join(
        prefixed, pending.select("key", "prefix").distinct(), ["key", "prefix"], "inner"
    )
    histogram = matched.groupBy(
        "key", "prefix", F.shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("lowest"),
        F.max("draw").alias("highest"),
    )
    running_total = F.sum("words").over(
        Window.partitionBy("key", "prefix").orderBy("bucket")
    )
    buckets = histogram.withColumn("before", running_total - F.col("words")).join(
        pending, ["key", "prefix"]
    )
    return buckets.filter("before < left AND left <= before + words").withColumn(
        "left", F.expr("left - before")
    )
