"""Score texts with a probabilistic suffix tree (Ron, Singer and Tishby, 1996) trained on the corpus.

Each node is a *context*: the last few tokens before the token to predict. The tree is built level by level,
and a context is retained only if its next-token distribution diverges from that of its suffix. The tree grows
with the corpus and is never collected on one machine: its counts are sharded by ``tallies``, and each block
of documents fetches only the counts for its own tokens.
"""

from collections.abc import Generator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voxtally.llm.corpus import text_or_empty
from voxtally.llm.tallies import SUM, AggregationRound, AggregationRequest, map_blocks
from voxtally.llm.words import Words, combine_hashes
from voxtally.sources.tables import require_columns

PSEUDO_COUNT = 0.1
# Weight of a context's own estimate in the mixture that the divergence test compares with its suffix.
TEST_MIXTURE = 0.5

_END, _ROOT = np.uint64(1), np.uint64(2)
# Fractions are aggregated in fixed point at this scale. Integer-valued sums are exact after rounding.
_FIXED_POINT_SCALE = 2**16
_SCORES_SCHEMA = (
    "doc_id long, trained boolean, n_tokens long, n_known long, train_tokens long, "
    "base_score double, score double, mean_depth double"
)


class _Level(NamedTuple):
    """Token positions (``at``) that follow a candidate context of one depth, with context and n-gram training counts."""

    at: np.ndarray
    context: np.ndarray
    context_count: np.ndarray
    count: np.ndarray


@dataclass(frozen=True)
class SuffixTree:
    """Hyperparameters of the suffix tree model.

    A context of up to ``max_depth`` tokens is a candidate if it occurs at least ``min_count`` times in training.
    It is retained if its count times its divergence from its suffix reaches ``min_gain`` nats. The divergence is
    a leave-one-out estimate, because in-sample estimates over a large vocabulary always appear to diverge.
    A context seen once therefore has no evidence, so the default ``min_count`` excludes none that could pass.
    A retained context subtracts ``discount`` from each next-token count and backs off to its suffix with that
    mass. The root adds ``PSEUDO_COUNT`` to every token count and to a single bucket for all unknown tokens.
    """

    max_depth: int = 3
    min_count: int = 2
    min_gain: float = 3.0
    discount: float = 0.9

    def __post_init__(self):
        if self.max_depth < 1 or self.min_count < 2 or not 0 < self.discount <= 1:
            raise ValueError(
                "Expected max_depth >= 1, min_count >= 2 and 0 < discount <= 1"
            )

    def score(self, docs: DataFrame, train: Column) -> DataFrame:
        """Train on the documents where ``train`` is true, then score all documents.

        Tokens are the ASCII-lowercased words followed by an end token; the start of a text is also a context.
        Returns one row per input row: ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (seen in training),
        ``train_tokens``, the log10 probabilities ``base_score`` (root only) and ``score`` (each token in its
        longest retained context), and the ``mean_depth`` of those contexts.

        A null or empty text has only the end token, and texts are never truncated. Rows are not deduplicated.
        A null ``train`` is treated as false; with no training rows, every token is unknown and scores 0.
        ``doc_id`` is passed through, other columns are ignored, and empty input returns no rows.
        """
        require_columns(docs, ["doc_id", "text"])
        trained = F.coalesce(train, F.lit(False)).alias("trained")
        input_df = docs.select(
            F.col("doc_id").cast("long"), trained, text_or_empty().alias("text")
        )
        rounds = [SUM] * self.max_depth + [AggregationRound(np.add, answer=self._test)]
        return map_blocks(input_df, self._score_block, rounds, _SCORES_SCHEMA)

    def _score_block(
        self, block: pa.Table
    ) -> Generator[AggregationRequest, np.ndarray, dict]:
        words = Words.of(pc.ascii_lower(block["text"]))
        tokens = np.insert(words.hashes(), words.bounds[1:], _END)
        doc_lengths = words.counts() + 1
        train_mask = np.repeat(block["trained"].to_numpy(), doc_lengths)

        levels = yield from self._grow(tokens, train_mask)
        contexts = np.concatenate([level.context for level in levels])
        n_successors = yield AggregationRequest(
            contexts, lambda: self._evidence(levels, train_mask)
        )
        base_probs, probs, depths = self._predict(levels, n_successors)

        doc_starts = np.cumsum(doc_lengths) - doc_lengths
        return {
            "doc_id": block["doc_id"],
            "trained": block["trained"],
            "n_tokens": doc_lengths,
            "n_known": np.add.reduceat(levels[0].count > 0, doc_starts),
            "train_tokens": levels[0].context_count[doc_starts],
            "base_score": np.add.reduceat(np.log10(base_probs), doc_starts),
            "score": np.add.reduceat(np.log10(probs), doc_starts),
            "mean_depth": np.add.reduceat(depths, doc_starts) / doc_lengths,
        }

    def _grow(
        self, tokens: np.ndarray, train_mask: np.ndarray
    ) -> Generator[AggregationRequest, np.ndarray, list[_Level]]:
        """Count n-grams level by level; each frequent n-gram becomes a context at the next level."""
        # In a large corpus nearly every token is a candidate, so count bigrams with the unigrams to save a round.
        keys = np.concatenate(
            [tokens, combine_hashes(np.roll(tokens, 1), tokens), [_ROOT]]
        )
        counts = yield AggregationRequest(
            keys, np.concatenate([train_mask, train_mask, [train_mask.sum()]])
        )
        (unigram_counts, bigram_counts), total = counts[:-1].reshape(
            2, -1
        ), np.broadcast_to(counts[-1], len(tokens))
        levels = [
            _Level(
                np.arange(len(tokens)),
                np.broadcast_to(_ROOT, len(tokens)),
                total,
                unigram_counts,
            )
        ]
        ngrams = tokens
        for depth in range(self.max_depth):
            level = levels[-1]
            is_frequent = level.count >= self.min_count
            # A lone end token represents the start of the next text; longer contexts never cross that boundary.
            if depth:
                is_frequent &= tokens[level.at] != _END
            positions = (level.at[is_frequent] + 1) % len(tokens)
            contexts = ngrams[is_frequent]
            ngrams = combine_hashes(contexts, tokens[positions])
            counts = (
                (yield AggregationRequest(ngrams, train_mask[positions]))
                if depth
                else bigram_counts[positions]
            )
            context_counts = level.count[is_frequent]
            # A context seen twice with two different next tokens has no leave-one-out gain. This is detectable
            # locally at both occurrences, so prune it here to avoid shuffling its statistics.
            candidates = np.flatnonzero(
                (context_counts != 2) | (counts != 1) | (self.min_gain <= 0)
            )
            levels.append(
                _Level(
                    positions[candidates],
                    contexts[candidates],
                    context_counts[candidates],
                    counts[candidates],
                )
            )
            ngrams = ngrams[candidates]
        return levels

    def _evidence(
        self, levels: list[_Level], train_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's contribution to the distinct next-token count and the gain of its contexts."""
        successor_shares = []
        gains = []
        loo_by_position = np.zeros(len(train_mask))
        for depth, level in enumerate(levels):
            weight = train_mask[level.at] * _FIXED_POINT_SCALE
            count = np.maximum(level.count, 1)
            suffix_probs = loo_by_position[level.at]
            loo_by_position[level.at] = loo_probs = (count - 1) / np.maximum(
                level.context_count - 1, 1
            )
            ratio = np.divide(
                loo_probs,
                suffix_probs,
                out=np.ones(len(suffix_probs)),
                where=suffix_probs > 0,
            )
            successor_shares.append(weight / count)
            # The root has no suffix to diverge from, so it is always retained.
            gains.append(
                weight
                * (
                    np.log(1 + TEST_MIXTURE * (ratio - 1))
                    if depth
                    else abs(self.min_gain) + 1
                )
            )
        return np.concatenate(successor_shares), np.concatenate(gains)

    def _test(self, n_successors: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """Return each context's distinct next-token count, or 0 if the context is pruned."""
        return np.where(
            gain >= self.min_gain * _FIXED_POINT_SCALE,
            (n_successors + _FIXED_POINT_SCALE // 2) // _FIXED_POINT_SCALE,
            0,
        )

    def _predict(
        self, levels: list[_Level], n_successors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's probability at the root and in its longest retained context, and that context's depth."""
        root, vocab_size = levels[0], n_successors[0]
        base_probs = (root.count + PSEUDO_COUNT) / (
            root.context_count[0] + PSEUDO_COUNT * (vocab_size + 1)
        )
        probs = base_probs.copy()
        depths = np.zeros(len(base_probs), np.int16)
        successors_by_level = np.split(
            n_successors, np.cumsum([len(level.at) for level in levels])
        )
        for depth in range(1, len(levels)):
            level, retained = levels[depth], np.flatnonzero(successors_by_level[depth])
            positions = level.at[retained]
            discounted_counts = np.maximum(level.count[retained] - self.discount, 0)
            backoff_mass = (
                self.discount * successors_by_level[depth][retained] * probs[positions]
            )
            probs[positions], depths[positions] = (
                discounted_counts + backoff_mass
            ) / level.context_count[retained], depth
        return base_probs, probs, depths
