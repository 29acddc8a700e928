"""Tests for the distributed suffix tree against an in-memory reference implementation."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    with_conflicting_columns,
    words,
)
from voxtally.llm.suffix_tree import TEST_MIXTURE, SuffixTree
from voxtally.llm.words import Words

BOUNDARY_TOKEN = None


class ReferenceSuffixTree:
    def __init__(self, texts, settings):
        self.settings = settings
        self.following = defaultdict(Counter)
        for text in texts:
            for history, token in self.steps(text):
                for depth in range(len(history) + 1):
                    self.following[history[len(history) - depth :]][token] += 1
        self.root = self.following[()]
        frequent = (
            context
            for context, counts in self.following.items()
            if counts.total() >= settings.min_count
        )
        self.retained = {
            context
            for context in frequent
            if context and self.gain(context) >= settings.min_gain
        }

    def steps(self, text):
        tokens = [BOUNDARY_TOKEN, *words(ascii_lower(text)), BOUNDARY_TOKEN]
        return [
            (tuple(tokens[max(i - self.settings.max_depth, 0) : i]), tokens[i])
            for i in range(1, len(tokens))
        ]

    def gain(self, context):
        counts = self.following[context]
        suffix_counts = self.following[context[1:]]
        scale = (suffix_counts.total() - 1) / (counts.total() - 1)
        ratios = {
            token: (counts[token] - 1) / (suffix_counts[token] - 1) * scale
            for token in counts
            if suffix_counts[token] > 1
        }
        return sum(
            counts[token] * math.log(1 - TEST_MIXTURE + TEST_MIXTURE * ratio)
            for token, ratio in ratios.items()
        )

    def probability(self, history, token):
        if not history:
            return (self.root[token] + 0.1) / (
                self.root.total() + 0.1 * (len(self.root) + 1)
            )
        backoff_prob = self.probability(history[1:], token)
        if history not in self.retained:
            return backoff_prob
        counts = self.following[history]
        discount = self.settings.discount
        return (
            max(counts[token] - discount, 0) + discount * len(counts) * backoff_prob
        ) / counts.total()

    def scores(self, text):
        steps = self.steps(text)
        unigram_log_prob = sum(
            math.log10(self.probability((), token)) for _, token in steps
        )
        log_prob = sum(math.log10(self.probability(*step)) for step in steps)
        return (
            len(steps),
            sum(token in self.root for _, token in steps),
            self.root.total(),
            unigram_log_prob,
            log_prob,
        )


def generate_sentence(rng, length):
    """Generate random words, where "a b" is always followed by "X" and "c b" by "y"."""
    tokens = []
    while len(tokens) < length:
        tokens.append(
            {("a", "b"): "X", ("c", "b"): "y"}.get(tuple(tokens[-2:]))
            or rng.choice("abcdxy")
        )
    return " ".join(tokens)


def test_scores_match_reference_tree(large_spark):
    rng = random.Random(0)
    model = SuffixTree(min_count=5)
    texts = [generate_sentence(rng, rng.randrange(60)) for _ in range(150)] + [
        generate_sentence(rng, 20_000),
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, "never seen")]
    train_mask = [doc_id is not None and doc_id % 4 != 0 for doc_id, _ in rows]
    reference = ReferenceSuffixTree(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], model
    )

    assert {("b",), ("a", "b"), ("c", "b")} <= reference.retained and (
        "d",
        "a",
        "b",
    ) not in reference.retained
    for context in reference.retained:
        assert sum(
            reference.probability(context, token)
            for token in [*reference.root, "unknown"]
        ) == pytest.approx(1)
    scored_df = model.score(
        with_conflicting_columns(documents(large_spark, rows)), F.col("doc_id") % 4 != 0
    )
    expected = [
        (doc_id, is_train, *reference.scores(text))
        for (doc_id, text), is_train in zip(rows, train_mask)
    ]
    assert_same_rows(scored_df.drop("mean_depth"), expected)


def test_contexts_are_selected_only_by_divergence_by_default(spark):
    rng = random.Random(0)
    phrases = [
        f"cue{count} reply{count}"
        for count in (1, 2, 3, 4, 20, 99)
        for _ in range(count)
    ]
    texts = [
        f"{generate_sentence(rng, 10)} {phrase} {generate_sentence(rng, 10)}"
        for phrase in phrases
    ]
    reference = ReferenceSuffixTree(texts, SuffixTree(min_count=2))

    assert {("cue2",), ("cue99",)} <= reference.retained and (
        "d",
        "a",
        "b",
    ) not in reference.retained
    rows = list(enumerate(["cue2 reply2 cue1 reply1", *texts]))
    scored_df = SuffixTree().score(documents(spark, rows), F.col("doc_id") > 0)
    assert_same_rows(
        scored_df.drop("mean_depth"),
        [(doc_id, doc_id > 0, *reference.scores(text)) for doc_id, text in rows],
    )


def test_partial_hash_collision_does_not_merge_contexts(spark):
    word_a, word_b = "w1468791", "w1163436"
    hash_a, hash_b = Words.of(pa.array([word_a, word_b])).hashes().tolist()
    # The high bits route both hashes to the same shard, and their low four bytes also collide.
    assert (
        hash_a != hash_b
        and hash_a >> 48 == hash_b >> 48
        and hash_a % 2**32 == hash_b % 2**32
    )

    texts = [f"{word_a} a", f"{word_b} b"] * 10
    model = SuffixTree(min_count=5)
    reference = ReferenceSuffixTree(texts, model)
    scored_df = model.score(documents(spark, enumerate(texts)), F.lit(True))
    expected = [
        (doc_id, True, *reference.scores(text)) for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(scored_df.drop("mean_depth"), expected)


@pytest.mark.parametrize("min_gain", [3.0, -3.0])
def test_only_contexts_that_cannot_reach_min_gain_are_pruned_before_shuffle(min_gain):
    block = pa.table(
        {
            "doc_id": [1, 2],
            "trained": [True, True],
            "text": ["torn a sure c", "torn b sure c"],
        }
    )
    scorer = SuffixTree(min_gain=min_gain)._score_block(block)
    agg_request = next(scorer)
    while not callable(agg_request.values):
        _, group_ids = np.unique(agg_request.keys, return_inverse=True)
        agg_request = scorer.send(
            np.bincount(group_ids, agg_request.values).astype(np.int64)[group_ids]
        )
    ambiguous_key, predictive_key = Words.of(pa.array(["torn sure"])).hashes()
    assert predictive_key in agg_request.keys
    assert (ambiguous_key in agg_request.keys) == (min_gain < 0)


def test_empty_input_and_empty_training_set(spark):
    model = SuffixTree(max_depth=1)
    assert model.score(documents(spark, []), F.lit(True)).count() == 0
    assert collect_rows(model.score(documents(spark, [(1, "a b")]), F.lit(False))) == [
        (1, False, 3, 0, 0, 0.0, 0.0, 0.0)
    ]
