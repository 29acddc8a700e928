"""Tests for recompression anchors, and for substring deduplication against a brute-force reference."""

import random

import numpy as np
import pytest

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words,
)
from voxtally.llm.corpus import MAX_DOC_ID
from voxtally.llm.recompression import find_window_anchors
from voxtally.llm.substring_dedup import remove_duplicate_spans, deduplicate_substrings
from voxtally.llm.words import mix64, run_starts


@pytest.mark.parametrize(
    "vocabulary, width, rounds",
    [(1, 13, 2), (2, 13, 2), (3, 9, 3), (6, 5, 1), (9, 1, 2)],
)
def test_equal_windows_have_equal_anchors_regardless_of_context(
    vocabulary, width, rounds
):
    hashes = mix64(
        np.random.default_rng(0).integers(1, vocabulary + 1, 30_000, np.uint64)
    )
    starts = np.arange(len(hashes) - width + 1)
    anchor_by_window = {}
    for start, anchor in zip(
        starts, find_window_anchors(hashes, starts, width, rounds)
    ):
        assert (
            anchor_by_window.setdefault(hashes[start : start + width].tobytes(), anchor)
            == anchor
        )
    assert len(anchor_by_window) < 0.6 * len(starts)


def test_anchors_are_sparse_and_rarely_collide():
    hashes = mix64(np.random.default_rng(0).integers(1, 200, 30_000, np.uint64))
    anchors = find_window_anchors(hashes, np.arange(len(hashes) - 12), 13, 2)
    run_anchors = anchors[run_starts(anchors)]
    assert len(run_anchors) < 0.4 * len(hashes) and len(set(run_anchors)) > 0.97 * len(
        run_anchors
    )


def brute_force_deduplicate(rows, window):
    ranked_docs = [
        (MAX_DOC_ID if doc_id is None else doc_id, words(text)) for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for rank, tokens in sorted(ranked_docs):
        for i in range(len(tokens) - window + 1):
            min_rank_by_window.setdefault(tuple(tokens[i : i + window]), rank)
    for (doc_id, _), (rank, tokens) in zip(rows, ranked_docs):
        starts = [
            i
            for i in range(len(tokens) - window + 1)
            if min_rank_by_window[tuple(tokens[i : i + window])] < rank
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        yield doc_id, len(tokens), len(removed), [
            word for i, word in enumerate(tokens) if i not in removed
        ]


@pytest.mark.parametrize("window", [13, 4])
def test_removed_words_match_brute_force(large_spark, window):
    rng = random.Random(window)
    passages = [generate_words(rng, length) for length in (12, 13, 14, 25, 60)] + [
        ["a"] * 13,
        ["a"] * 40,
        ["a", "b"] * 9,
    ]
    texts = [
        rng.choice([" ", "\n", " \t"]).join(
            word
            for _ in range(3)
            for word in [
                *generate_words(rng, rng.randrange(20), 2),
                *rng.choice(passages),
            ]
        )
        for _ in range(200)
    ]
    long_doc_words = generate_words(rng, 100_000)
    texts += [
        *EDGE_CASE_TEXTS,
        " ".join(long_doc_words),
        " ".join(long_doc_words[-13:]),
        " ".join(passages[4]).upper(),
    ]
    doc_ids = rng.sample(range(-500, 500), len(texts))
    rows = [*zip(doc_ids, texts), (None, texts[0]), (-900, texts[1]), (-900, texts[1])]
    deduped_df = remove_duplicate_spans(documents(large_spark, rows), window).select(
        "row.doc_id", "n_words", "n_removed", "row.text"
    )
    assert_same_rows(
        [(*row[:3], words(row[3])) for row in collect_rows(deduped_df)],
        brute_force_deduplicate(rows, window),
    )


def test_preserves_whitespace_and_other_columns_and_drops_emptied_documents(spark):
    rows = [
        (1, "a b c"),
        (2, " x\ta b\nc y\n\nz "),
        (3, "a  b c"),
        (4, None),
        (5, " "),
        (6, "q r s q r s"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    deduped_df = deduplicate_substrings(docs_df, window=3)
    assert deduped_df.dtypes == docs_df.dtypes
    expected = [
        (1, "a b c", 5),
        (2, " x\ty\n\nz ", 8),
        (4, None, 0),
        (5, " ", 1),
        (6, "q r s q r s", 11),
    ]
    assert_same_rows(
        deduped_df,
        [
            (doc_id, text, "en", "web", length, *CONFLICTING_COLUMNS)
            for doc_id, text, length in expected
        ],
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_input_without_words_is_unchanged(spark, rows):
    assert_same_rows(
        deduplicate_substrings(documents(spark, rows)).select("doc_id", "text"), rows
    )
