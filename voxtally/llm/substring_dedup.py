"""Substring deduplication: use recompression to find and remove passages that occur in an earlier document."""

from collections.abc import Generator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from voxtally.functions.basics import quoted
from voxtally.llm.corpus import doc_id_nulls_last, text_or_empty
from voxtally.llm.recompression import find_window_anchors
from voxtally.llm.tallies import (
    MINIMUM,
    SUM_UPPER_BOUND,
    AggregationRequest,
    map_blocks,
)
from voxtally.llm.words import (
    Words,
    span_coverage_mask,
    mix64,
    run_starts,
    sum_segments,
    texts_from_bytes,
    window_hashes,
)
from voxtally.sources.tables import require_columns


def remove_duplicate_spans(
    docs: DataFrame, window: int = 13, rounds: int = 2
) -> DataFrame:
    """Remove every span of ``window`` consecutive words that also occurs in a document with a smaller ID.

    Recompression assigns each window a high-level symbol as its anchor. Only windows whose anchor occurs more
    than once in the corpus are duplicate candidates, and only those are verified with a 128-bit fingerprint.
    The number of recompression ``rounds`` affects performance only; longer windows can use more.

    Returns one row per input row: ``row`` (the input row with deduplicated text), ``n_words`` and ``n_removed``.
    Windows are matched against the original input. Words are removed with their trailing whitespace, and all other
    text is preserved. Null, empty and short texts are unchanged, and long texts are not truncated. Rows with the
    same ``doc_id`` are not deduplicated against each other, and a null ``doc_id`` sorts last. Other columns
    pass through regardless of name. Empty input produces empty output.
    """
    require_columns(docs, ["doc_id", "text"])
    # The text is passed as a separate column, so its struct field only stores a null flag.
    fields = [
        F.col(quoted(name)) if name != "text" else F.isnull(name).alias(name)
        for name in docs.columns
    ]
    input_df = docs.select(
        F.struct(*fields).alias("row"),
        doc_id_nulls_last().alias("rank"),
        text_or_empty().alias("text"),
    )
    schema = StructType(
        [
            input_df.schema["row"],
            *StructType.fromDDL("text string, n_words long, n_removed long"),
        ]
    )
    deduplicated = map_blocks(
        input_df,
        partial(_deduplicate_block, window=window, rounds=rounds),
        [SUM_UPPER_BOUND, MINIMUM],
        schema,
    )
    row = F.col("row").withField("text", F.when(~F.col("row.text"), F.col("text")))
    return deduplicated.select(row.alias("row"), "n_words", "n_removed")


def deduplicate_substrings(docs: DataFrame, window: int = 13) -> DataFrame:
    """Apply ``remove_duplicate_spans``, drop fully duplicated documents, and update ``n_chars`` if present."""
    deduplicated = remove_duplicate_spans(docs, window).filter(
        "n_removed = 0 OR n_removed < n_words"
    )
    if "n_chars" in docs.columns:
        length = F.length("row.text").cast(docs.schema["n_chars"].dataType)
        n_chars = F.when(F.col("n_removed") > 0, length).otherwise(F.col("row.n_chars"))
        deduplicated = deduplicated.withColumn(
            "row", F.col("row").withField("n_chars", n_chars)
        )
    return deduplicated.select("row.*")


def _deduplicate_block(
    block: pa.Table, window: int, rounds: int
) -> Generator[AggregationRequest, np.ndarray, dict]:
    words = Words.of(block["text"])
    hashes, starts = words.hashes(), words.window_starts(window)
    doc_indices = words.owners()[starts]

    anchors = find_window_anchors(hashes, starts, window, rounds)
    is_new_anchor = run_starts(anchors) | run_starts(doc_indices)
    anchor_counts = yield AggregationRequest(
        anchors[is_new_anchor], np.ones(is_new_anchor.sum(), np.int64)
    )
    is_candidate = (anchor_counts > 1)[np.cumsum(is_new_anchor) - 1]
    starts, ranks = (
        starts[is_candidate],
        block["rank"].to_numpy()[doc_indices[is_candidate]],
    )

    fingerprint_halves = [
        window_hashes(values, window)[starts] for values in (hashes, mix64(hashes))
    ]
    min_ranks = yield AggregationRequest(
        np.concatenate(fingerprint_halves), np.tile(ranks, 2)
    )
    duplicate_starts = starts[min_ranks.reshape(2, -1).max(axis=0) < ranks]

    is_removed = span_coverage_mask(
        duplicate_starts, duplicate_starts + window, len(hashes)
    )
    return {
        "row": block["row"],
        "text": _remove_words(words, is_removed),
        "n_words": words.counts(),
        "n_removed": sum_segments(is_removed, words.bounds),
    }


def _remove_words(words: Words, is_removed: np.ndarray) -> pa.Array:
    """Return the texts without the flagged words and their trailing whitespace."""
    next_word_starts = np.append(words.starts, len(words.data))[1:]
    ends = np.minimum(next_word_starts, np.repeat(words.offsets[1:], words.counts()))
    is_removed_byte = span_coverage_mask(
        words.starts[is_removed], ends[is_removed], len(words.data)
    )
    removed_byte_counts = sum_segments((ends - words.starts) * is_removed, words.bounds)
    return texts_from_bytes(
        words.data[~is_removed_byte],
        words.offsets - np.append(0, np.cumsum(removed_byte_counts)),
    )
