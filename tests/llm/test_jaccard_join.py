"""Tests for the set trie and the Jaccard similarity join, checked against brute force."""

import random
from itertools import combinations, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    generate_words,
    with_conflicting_columns,
    words,
)
from voxtally.llm import jaccard_join
from voxtally.llm.jaccard_join import drop_near_duplicates, similarity_groups
from voxtally.llm.set_trie import OrderedSet, SetTrie

SETS_STRATEGY = st.lists(
    st.frozensets(st.integers(0, 7), min_size=1), min_size=1, max_size=12
)


@settings(deadline=None)
@given(
    SETS_STRATEGY,
    SETS_STRATEGY,
    st.integers(1, 100),
    st.lists(st.booleans(), min_size=8, max_size=8),
)
def test_trie_returns_similar_pairs_whose_first_shared_token_is_owned(
    indexed, probes, percent, owned_mask
):
    left, right = (
        [OrderedSet(np.array(sorted(tokens)), len(tokens)) for tokens in sets]
        for sets in (indexed, probes)
    )
    pairs = [
        (a, b)
        for a, matches in SetTrie(left).search(right, percent, np.array(owned_mask))
        for b in matches
    ]
    assert sorted(pairs) == [
        (a, b)
        for a, x in enumerate(indexed)
        for b, y in enumerate(probes)
        if 100 * len(x & y) >= percent * len(x | y) and owned_mask[min(x & y)]
    ]


def brute_force_groups(rows, width, percent):
    tokenized = [words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    groups = [{index} for index in range(len(rows))]
    link_counts = [0] * len(rows)
    for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2):
        overlap = len(x & y)
        if overlap and 100 * overlap >= percent * (len(x) + len(y) - overlap):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    group_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingles), group_id, count)
        for row, shingles, group_id, count in zip(
            rows, shingle_sets, group_ids, link_counts
        )
    ]


@pytest.mark.parametrize(
    "session, width, percent, tile",
    [("spark", 5, 75, 2**18), ("large_spark", 3, 60, 3000)],
)
def test_groups_and_link_counts_match_brute_force(
    request, session, width, percent, tile
):
    rng = random.Random(percent)
    base_text, sliding_text, footer, long_text = (
        generate_words(rng, length) for length in (70, 300, 30, 30_000)
    )
    texts = [apply_random_edits(rng, base_text, rng.randrange(6)) for _ in range(150)]
    texts += [sliding_text[start : start + 60] for start in range(0, 240, 6)]
    texts += [generate_words(rng, rng.randrange(12)) + footer for _ in range(60)]
    # Templated texts with one unique word match each other directly. With more unique words, they are connected
    # only through the bare template, if at all.
    for n_unique_words, include_template in product((1, 8, 16), (False, True)):
        template = generate_words(rng, 40)
        texts += [template + generate_words(rng, n_unique_words) for _ in range(3)] + [
            template
        ] * include_template
    texts += [generate_words(rng, rng.randrange(1, 12), 2) for _ in range(80)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 100),
        long_text[:15_000],
        list("abcdefg"),
        list("ABCDEFGH"),
    ]
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS[:3], "É", "é"]
    rows = [*zip(rng.sample(range(-500, 500), len(texts)), texts)]
    rows += [(None, texts[0]), (None, "alone"), (900, "twice"), (900, "twice")]
    docs = documents(request.getfixturevalue(session), rows)
    expected = brute_force_groups(rows, width, percent)
    assert_same_rows(similarity_groups(docs, width, percent, tile), expected)
    assert_same_rows(
        similarity_groups(docs, width, percent, tile, count_links=False),
        [row[:3] for row in expected],
    )


def test_disabling_link_counts_skips_only_intra_cluster_comparisons(spark, monkeypatch):
    rng = random.Random(0)
    high_fanout_counts = []
    join_tiles = jaccard_join._join_tiles
    original = generate_words(rng, 200)
    cluster = [
        original[:pos] + original[pos + gap :]
        for pos in range(190)
        for gap in (1, 2, 3, 4)
    ]
    # The text with the full suffix is below the similarity threshold for the original. It joins the group only
    # transitively, through the text with half the suffix.
    suffix = generate_words(rng, 90)
    texts = [
        *cluster,
        original,
        original + suffix[:45],
        original + suffix,
        original[:100] + generate_words(rng, 10),
    ]

    def join_tiles_spy(tile_pairs, percent):
        high_fanout_counts.append(
            tile_pairs.groupBy("leader", "set_no")
            .count()
            .filter(f"count > {len(cluster) // 100}")
            .count()
        )
        return join_tiles(tile_pairs, percent)

    monkeypatch.setattr(jaccard_join, "_join_tiles", join_tiles_spy)
    docs = documents(spark, enumerate(map(" ".join, texts)))
    groups = similarity_groups(docs, tile_shingles=4000, count_links=False).select(
        "doc_id", "component_id"
    )
    assert_same_rows(
        groups,
        [(doc_id, 0) for doc_id in range(len(texts) - 1)] + [(len(texts) - 1,) * 2],
    )
    # The cluster spans about 40 tiles. Only hubs and sets outside the cluster may be replicated to many of them.
    assert sum(high_fanout_counts) < len(cluster) // 10


def test_keeps_one_document_per_group_and_preserves_columns(spark):
    text = " ".join(generate_words(random.Random(0), 50))
    expected = [(1, text), (3, None), (4, ""), (5, ""), (6, "other"), (None, "no ID")]
    docs = with_conflicting_columns(
        documents(spark, [(7, text), (2, text + " more"), (6, "other"), *expected])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert_same_rows(
        deduped_df.drop("lang", "source", "n_chars"),
        [(*row, *CONFLICTING_COLUMNS) for row in expected],
    )


def test_empty_table(spark):
    assert similarity_groups(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
