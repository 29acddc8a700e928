"""Detect benchmark passages in training documents with spaced seeds, using only DataFrame operations.

A document *overlaps* a benchmark item if the two can be aligned so that ``WINDOW_SIZE`` consecutive word
positions contain at most ``MAX_SUBSTITUTIONS`` mismatches. Words are lowercased runs of letters and digits, so
matching ignores case and punctuation.

A seed is the hash of the words at the ``#`` positions of a mask. Wherever the substitutions fall in a window, at
least one mask avoids them, so there are no false negatives. Every seed hit is then verified word by word.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.functions.basics import prevent_filter_pushdown
from voxtally.llm.corpus import left_join_as_struct, null_safe_key, text_or_empty
from voxtally.operators.joins import lookup_join
from voxtally.sources.scratch import materialize, materialize_result
from voxtally.sources.tables import require_columns

WINDOW_SIZE = 13
MAX_SUBSTITUTIONS = 2
SEED_MASKS = ("######", "##--#-#--##")
# Shorter items match unrelated texts by chance.
MIN_ITEM_WORDS = 8

# Maximum number of words by which a window can start before a seed that it contains.
_CONTEXT_WORDS = WINDOW_SIZE - min(map(len, SEED_MASKS))
# The Bloom filter of benchmark seeds has at most 2 ** _SLOT_BITS rows of two longs, regardless of benchmark size.
_SLOT_BITS = 21


def find_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``start`` (0-based word offset) and the smallest matching ``item_id`` per overlapping window.

    A position outside either text counts as a substitution, so ``start`` can be slightly negative. An item too
    short to match this way must match in full, and items under ``MIN_ITEM_WORDS`` words are ignored. Null and empty
    texts never match, and texts are never truncated. Duplicate items do not affect the result. Windows are merged
    across rows with the same ``doc_id``, including null. Other columns are ignored. If either input is empty,
    the result is empty.
    """
    require_columns(docs, ["doc_id", "text"])
    require_columns(benchmark, ["item_id", "text"], "the benchmark")
    benchmark_seeds = materialize(_build_benchmark_seeds(benchmark))
    bloom_filter = benchmark_seeds.groupBy(_bloom_slot()).agg(
        F.bit_or(_bloom_mask()).alias("bits")
    )
    doc_seeds = (
        _generate_seeds(docs, "doc_id")
        .withColumn("slot", _bloom_slot())
        .join(F.broadcast(bloom_filter), "slot")
    )
    candidates = doc_seeds.filter(
        F.col("bits").bitwiseAND(_bloom_mask()) == _bloom_mask()
    )
    hits = materialize(
        candidates.select("doc_id", "seed", "place", _seed_context().alias("around"))
    )
    verified = _verify_windows(lookup_join(hits, benchmark_seeds, "seed", "inner"))
    return verified.groupBy("doc_id", "start").agg(F.min("item_id").alias("item_id"))


def flag_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Summarize ``find_overlaps`` per input row: ``doc_id``, ``contaminated``, ``n_windows``, smallest ``item_id``."""
    flagged = _join_overlap_stats(docs.select("doc_id"), docs, benchmark)
    return flagged.selectExpr(
        "row.doc_id",
        "n_windows IS NOT NULL AS contaminated",
        "coalesce(n_windows, 0) AS n_windows",
        "item_id",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop documents matched by ``find_overlaps``, preserving all input columns."""
    return (
        _join_overlap_stats(docs, docs, benchmark)
        .filter("n_windows IS NULL")
        .select("row.*")
    )


def _join_overlap_stats(
    df: DataFrame, docs: DataFrame, benchmark: DataFrame
) -> DataFrame:
    def compute_overlap_stats() -> DataFrame:
        by_document = find_overlaps(docs, benchmark).groupBy(
            null_safe_key("doc_id").alias("key")
        )
        return by_document.agg(
            F.count("*").alias("n_windows"), F.min("item_id").alias("item_id")
        )

    return left_join_as_struct(
        df,
        null_safe_key("doc_id"),
        materialize_result(docs.sparkSession, compute_overlap_stats),
    )


def _generate_seeds(df: DataFrame, id_column: str) -> DataFrame:
    """Generate one ``seed`` per word position and mask.

    ``place`` is the 0-based word offset, and ``words`` is left-padded with ``_CONTEXT_WORDS`` nulls.
    """
    words = F.regexp_extract_all(F.lower(text_or_empty()), F.lit(r"[\p{L}\p{N}]+"), 0)
    padded = F.concat(
        F.array_repeat(F.lit(None).cast("long"), _CONTEXT_WORDS),
        F.transform(words, lambda w: F.xxhash64(w)),
    )
    hashed = df.select(id_column, prevent_filter_pushdown(padded).alias("words"))
    last_position = F.size("words") - WINDOW_SIZE
    positions = hashed.filter(last_position >= 0).withColumn(
        "place", F.explode(F.sequence(F.lit(0), last_position))
    )

    def hash_seed(mask: str) -> Column:
        offsets = (
            _CONTEXT_WORDS + offset for offset, char in enumerate(mask) if char == "#"
        )
        return F.xxhash64(
            F.lit(SEED_MASKS.index(mask)),
            *(F.get("words", F.col("place") + i) for i in offsets),
        )

    return positions.withColumn("seed", F.explode(F.array(*map(hash_seed, SEED_MASKS))))


def _seed_context() -> Column:
    """Return the slice of words spanning every window that can contain the seed."""
    return F.slice("words", F.col("place") + 1, _CONTEXT_WORDS + WINDOW_SIZE)


def _build_benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    """Return distinct seeds with their context, so that a phrase shared by many items is verified only once."""
    n_words = F.size("words") - _CONTEXT_WORDS
    seeds = _generate_seeds(benchmark, "item_id").filter(n_words >= MIN_ITEM_WORDS)
    min_matches = F.least(n_words, F.lit(WINDOW_SIZE - MAX_SUBSTITUTIONS)).alias(
        "needed"
    )
    return seeds.groupBy("seed", _seed_context().alias("expected"), min_matches).agg(
        F.min("item_id").alias("item_id")
    )


def _bloom_slot() -> Column:
    return F.shiftrightunsigned("seed", 64 - _SLOT_BITS).alias("slot")


def _bloom_mask() -> Column:
    """Return the mask of three bits that a seed sets in its slot. Shifts use only the low six bits of the distance."""
    return F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(seed, {bit_offset}) & 63))"
            for bit_offset in (0, 6, 12)
        )
    )


def _verify_windows(hits: DataFrame) -> DataFrame:
    match_flags = F.zip_with(
        "around",
        "expected",
        lambda actual, expected: F.when(actual == expected, 1).otherwise(0),
    )
    compared = hits.withColumn("same", prevent_filter_pushdown(match_flags))
    windows = compared.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.lit(_CONTEXT_WORDS)))
    )
    n_matches = reduce(
        add,
        (F.zeroifnull(F.get("same", F.col("shift") + i)) for i in range(WINDOW_SIZE)),
    )
    return windows.filter(n_matches >= F.col("needed")).withColumn(
        "start", F.expr(f"place + shift - {_CONTEXT_WORDS}")
    )
