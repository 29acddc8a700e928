"""Tests for source mixing, using hand-computed targets and a sort-based reference for the hash thresholds."""

import random
from collections import Counter
from itertools import accumulate

import pytest

from tests.comparison import assert_same_rows, collect_rows, table
from tests.llm.corpora import CONFLICTING_COLUMNS, documents, with_conflicting_columns
from voxtally.llm.mixing import HASH_BITS, SourceMix, compute_hash_thresholds


def make_corpus(spark, **counts):
    sources = [
        None if name == "unnamed" else name
        for name, count in counts.items()
        for _ in range(count)
    ]
    return documents(
        spark,
        [(doc_id, "word " * 10, "en", source) for doc_id, source in enumerate(sources)],
    )


def test_caps_targets_at_three_times_source_size_and_redistributes_excess(large_spark):
    # 10,000 words are split by weights 5, 2, 1, 5. Source "Z" hits its cap immediately; source "a" hits its cap
    # only after receiving its share of Z's excess.
    report = collect_rows(
        SourceMix(
            make_corpus(large_spark, Z=10, a=70, b=620, unnamed=300), (5, 2, 1)
        ).report()
    )
    targets = {"Z": 300, "a": 2100, "b": 7600 / 6, None: 7600 * 5 / 6}
    assert {row[-1]: row[3] for row in report} == pytest.approx(targets)
    for source, target in targets.items():
        source_rows = [row for row in report if row[-1] == source]
        assert abs(sum(row[4] for row in source_rows) - target) <= 5
        assert max(row[5] for row in source_rows) <= min(
            3, min(row[5] for row in source_rows) + 1
        )


def test_hash_thresholds_match_sort_based_selection(spark):
    rng = random.Random(0)
    # The second key's hashes differ only in their low-order bits, so every level has to be refined.
    hashes = {
        "wide": rng.sample(range(2**HASH_BITS), 9000),
        "narrow": rng.sample(range(500), 300),
    }
    rows = [
        (key, rng.choice([0, 1, 7, 900]), hash_value)
        for key in hashes
        for hash_value in sorted(hashes[key])
    ]
    budgets = [
        (key, budget) for key in hashes for budget in (0.0, 0.2, 5000.3, 40_000.7)
    ]
    thresholds_df = compute_hash_thresholds(
        table(spark, "key string, size bigint, draw bigint", rows),
        table(spark, "key string, budget double", budgets),
    )
    assert_same_rows(thresholds_df.select("key", "budget"), budgets)
    for key, budget, threshold in collect_rows(thresholds_df):
        key_rows = [
            (size, hash_value) for row_key, size, hash_value in rows if row_key == key
        ]
        closest_total = min(
            accumulate((size for size, _ in key_rows), initial=0),
            key=lambda total: abs(total - budget),
        )
        assert (
            sum(size for size, hash_value in key_rows if hash_value < threshold)
            == closest_total
        )


def test_smaller_mix_is_subset_of_larger_and_unweighted_sources_are_dropped(spark):
    docs = make_corpus(spark, a=100, b=100, c=100)
    small, large = (
        set(
            collect_rows(
                SourceMix(docs, {"a": 3, "b": 1}, scale)
                .documents()
                .select("source", "doc_id", "copy_no")
            )
        )
        for scale in (0.2, 1.0)
    )
    assert small < large
    assert Counter(source for source, *_ in large) == {"a": 225, "b": 75}


def test_sampled_edge_case_rows_match_report(spark):
    long_doc = (3, "w " * 100_000, None, "a")
    rows = [
        (1, None, None, "void"),
        (2, "", None, "a"),
        (None, "x y", None, None),
        long_doc,
        long_doc,
    ]
    mix = SourceMix(with_conflicting_columns(documents(spark, rows)), (1,))
    report = collect_rows(
        mix.report().select("doc_id", "size", "source_size", "copies")
    )
    expected_sizes = [
        (1, 0, 0),
        (2, 0, 200_000),
        (None, 2, 2),
        *[(3, 100_000, 200_000)] * 2,
    ]
    assert_same_rows([row[:3] for row in report], expected_sizes)
    sampled = collect_rows(mix.documents())
    assert Counter(row[0] for row in sampled) == Counter(
        row[0] for row in report for _ in range(row[3])
    )
    assert {row[5:] for row in sampled if row[0] is None} == {
        (*CONFLICTING_COLUMNS, copy_no) for copy_no in (1, 2, 3)
    }


def test_empty_table(spark):
    mix = SourceMix(documents(spark, []), (5, 2, 1))
    assert mix.report().count() == mix.documents().count() == 0
