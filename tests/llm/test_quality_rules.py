"""Tests for the quality metrics, against a pure-Python reference, and for the cutoffs' false-rejection guarantee."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows, table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    words,
)
from voxtally.llm.quality_rules import (
    allowed_rejections,
    apply_cutoffs,
    calibrate_cutoffs,
    compute_quality_metrics,
)

LABELS_SCHEMA = "doc_id bigint, quality int"
SIGNALS_SCHEMA = "doc_id bigint, stratum string, signal double, base_failed boolean"
ONE_RULE = {"noise": "signal"}


def compute_expected_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(tokens) < 10 or 100 * n_repeated > 20 * len(tokens)
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_metrics_match_reference_without_python_udfs_or_shuffles(spark, capsys):
    rng = random.Random(0)
    fragments = ["a ", "a ", "a ", "b ", "b\n", "\n", " ", "\r\n", "#é😀<", "\xa0"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a " * 5,
        "a " * 6,
        " ".join(generate_words(rng, 100_000, 20)),
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "x")]
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(documents(spark, rows))
    ).drop("stratum", "n_capitals", "n_lines")
    assert_same_rows(
        metrics_df, [(doc_id, *compute_expected_metrics(text)) for doc_id, text in rows]
    )
    metrics_df.explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_allowed_rejections_match_exact_binomial_tail(spark):
    def compute_exact_limit(trials):
        rate = Fraction(1, 20)
        terms = (
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(trials // 10 + 1)
        )
        return sum(total <= Fraction(1, 100) for total in accumulate(terms)) - 1

    trials = [0, 1, 89, 90, 130, 500, 3000]
    result_df = table(spark, "n bigint", zip(trials)).select(
        "n", allowed_rejections(F.col("n"), 0.05, 0.01)
    )
    assert_same_rows(result_df, [(n, compute_exact_limit(n)) for n in trials])


def test_false_rejection_rate_is_within_budget_in_every_stratum(large_spark):
    # Signals of good documents are uniform up to the stratum's upper bound, so a cutoff's true false-rejection rate
    # is known. Bad documents overlap them so much that the minimum-error cutoff would reject 20% of the good ones.
    rng = random.Random(1)
    upper_bounds = {None: 0.3} | {f"s{i}": 0.2 + i / 40 for i in range(15)}
    samples = [
        (
            stratum,
            rng.uniform(0, upper) if is_good else rng.uniform(0.8 * upper, upper),
            is_good,
        )
        for stratum, upper in upper_bounds.items()
        for is_good in [1, 0] * 400
    ]
    metrics_df = table(
        large_spark,
        SIGNALS_SCHEMA,
        [(doc_id, *row[:2], False) for doc_id, row in enumerate(samples)],
    )
    labels_df = table(
        large_spark,
        LABELS_SCHEMA,
        [(doc_id, row[2]) for doc_id, row in enumerate(samples)],
    )
    cutoffs_df = calibrate_cutoffs(
        metrics_df, labels_df, ONE_RULE, max_false_rejection=0.1
    )
    cutoffs = dict(collect_rows(cutoffs_df.select("stratum", "cutoff")))
    assert all(
        0.01 < 1 - cutoffs[stratum] / upper <= 0.1
        for stratum, upper in upper_bounds.items()
    )
    results = collect_rows(
        apply_cutoffs(metrics_df, cutoffs_df, ONE_RULE).select(
            "stratum", "signal", "kept"
        )
    )
    assert all(
        is_kept == (signal <= cutoffs[stratum]) for stratum, signal, is_kept in results
    )


def test_only_base_rule_applies_with_insufficient_labels(spark):
    rows = [
        (doc_id, "few", float(doc_id < 10), doc_id == 39) for doc_id in range(40)
    ] + [(50, "none", 1.0, False)]
    labels = [(doc_id, int(doc_id >= 10)) for doc_id in range(30)] * 5 + [
        (None, 1),
        (31, None),
    ]
    metrics_df = table(spark, SIGNALS_SCHEMA, rows)
    result_df = apply_cutoffs(
        metrics_df,
        calibrate_cutoffs(metrics_df, table(spark, LABELS_SCHEMA, labels), ONE_RULE),
        ONE_RULE,
    )
    assert collect_rows(result_df.filter("NOT kept").select("doc_id")) == [(39,)]


def test_empty_tables(spark):
    metrics_df = compute_quality_metrics(documents(spark, []))
    assert (
        apply_cutoffs(
            metrics_df, calibrate_cutoffs(metrics_df, table(spark, LABELS_SCHEMA, []))
        ).count()
        == 0
    )
