"""Toxicity classification by multiple-instance learning: sentences are scored, but only documents are labelled.

The probability that a sentence is toxic is a logistic function of its features (``cues``): hashed words and word
stems. A document is toxic if any sentence is, so its score is the noisy-or: one minus the product of the
sentences' probabilities of being clean. Fitting this to document labels identifies the toxic sentences. Weights
are non-negative, so no amount of clean text can mask toxic content.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from voxtally.llm.corpus import text_or_empty
from voxtally.llm.words import (
    Words,
    run_starts,
    split_batches,
    texts_to_bytes,
    texts_from_bytes,
)
from voxtally.session import literal_table
from voxtally.sources.files import require_path
from voxtally.sources.scratch import materialize, scratch_scope
from voxtally.sources.shipping import ship_package
from voxtally.sources.tables import require_columns

# Stem lengths in bytes. Stems let inflected forms share weights.
STEM_BYTES = (5, 7)
# A feature must occur in at least MIN_SUPPORT toxic documents, and MIN_LIFT times as often as in clean ones.
MIN_SUPPORT = 2
MIN_LIFT = 4
L1_PENALTY = 0.1
# Toxic documents usually contain several toxic sentences. Dropping a fraction of the sentences at each step gives
# every predictive feature a weight, rather than just the smallest set that explains the training labels.
DROPOUT = 0.7
# Probability that a training document is labelled toxic for a reason the model's features do not capture.
LEAK_PROBABILITY = 0.02
MIN_BIAS = -11.0
INITIAL_WEIGHT = 4.0
TRAINING_STEPS = 600

_IS_ALPHANUMERIC = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
_BATCH_BYTES = 2**21
_TOXIC_SENTENCE_TYPE = pa.struct(
    [("sentence_no", pa.int64()), ("score", pa.float64()), ("text", pa.string())]
)


class _Sentences(NamedTuple):
    """A batch of texts split into sentences after each newline and each space that follows ``.``, ``!`` or ``?``."""

    texts: pa.Array
    owners: np.ndarray
    words: Words

    @classmethod
    def of(cls, texts: pa.Array) -> "_Sentences":
        data, offsets = texts_to_bytes(texts)
        is_start = np.zeros(len(data) + 1, bool)
        is_start[2:] = np.isin(data[:-1], list(b".!?")) & (data[1:] == ord(" "))
        is_start[1:] |= data == ord("\n")
        is_start[offsets] = True
        boundaries = np.flatnonzero(is_start)
        sentences = texts_from_bytes(data, boundaries)
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(sentences), r"[^\x00-\x7F\pL\pN\pM]", " "
        )
        return cls(
            sentences,
            np.searchsorted(offsets, boundaries[:-1], "right") - 1,
            Words.of(normalized, _IS_ALPHANUMERIC),
        )

    def features(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sentence index and hash of every word and stem."""
        word_to_sentence = self.words.owners()
        lengths = self.words.ends - self.words.starts
        sentence_indices = [word_to_sentence]
        hashes = [self.words.hashes()]
        for stem_length in STEM_BYTES:
            sentence_indices.append(word_to_sentence[lengths > stem_length])
            hashes.append(~self.words.hashes(stem_length)[lengths > stem_length])
        return np.concatenate(sentence_indices), np.concatenate(hashes).view(np.int64)

    def find(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (sentence index, feature index) pairs for all occurrences of ``features``."""
        sentence_indices, hashes = self.features()
        feature_indices = (
            pc.index_in(pa.array(hashes), pa.array(features)).fill_null(-1).to_numpy()
        )
        is_match = feature_indices >= 0
        return np.divmod(
            np.unique(
                sentence_indices[is_match] * len(features) + feature_indices[is_match]
            ),
            max(len(features), 1),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Feature hashes (``cues``), their weights, and the log odds that a sentence with no features is toxic."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_per_class: int = 5000,
        max_features: int = 20_000,
    ) -> Self:
        """Train on up to ``max_per_class`` documents from each class, sampled by a hash of their ID.

        ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). Other values are ignored, a document with both labels
        counts as toxic, and identical texts are deduplicated. Executors reduce the sample to the ``max_features``
        most discriminative features and their positions, which are used to fit the weights. With no toxic
        examples, the model flags nothing.
        """
        require_columns(docs, ["doc_id", "text"])
        require_columns(labels, ["doc_id", "toxic"], "the labels")
        ship_package(docs.sparkSession)
        with scratch_scope(docs.sparkSession):
            sample = materialize(_sample_training_data(docs, labels, max_per_class))
            features = _select_features(sample, max_features)
            bags = sample.mapInArrow(
                lambda batches: (
                    _build_feature_bags(batch, features)
                    for batch in split_batches(batches, _BATCH_BYTES)
                ),
                "digest string, toxic boolean, n_sentences long, sentences array<int>, cues array<int>",
            ).toArrow()
        return cls(features, *_fit_noisy_or(bags.sort_by("digest"), len(features)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory as a one-row Parquet table, so later crawls are scored consistently."""
        row = self.cues.tolist(), self.weights.tolist(), self.bias
        literal_table(
            spark, [row], cues="array<bigint>", weights="array<double>", bias="double"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        require_path(spark, path)
        row = spark.read.parquet(path).first()
        return cls(
            np.array(row.cues, np.int64), np.array(row.weights, np.float64), row.bias
        )

    def score(self, docs: DataFrame, locate_from: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``score`` and ``offences`` (sentences scoring at least ``locate_from``) per input row.

        Each entry in ``offences`` has a zero-based ``sentence_no``, a ``score`` and a ``text``. Texts are never
        truncated, and a text that is null or has no words scores 0. Scores depend only on the text, so duplicate
        rows score the same and other columns are ignored. Empty input returns no rows.
        """
        require_columns(docs, ["doc_id", "text"])
        ship_package(docs.sparkSession)
        return docs.select(
            F.col("doc_id").cast("long"),
            F.make_valid_utf8(text_or_empty()).alias("text"),
        ).mapInArrow(
            lambda batches: (
                self._score(batch, locate_from)
                for batch in split_batches(batches, _BATCH_BYTES)
            ),
            "doc_id long, score double, offences array<struct<sentence_no: long, score: double, text: string>>",
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below ``threshold``, keeping all columns. Does not shuffle."""
        require_columns(docs, ["text"])
        ship_package(docs.sparkSession)

        @F.arrow_udf("double")
        def score_texts(texts: pa.Array) -> pa.Array:
            batches = split_batches([pa.record_batch({"text": texts})], _BATCH_BYTES)
            return pa.concat_arrays(
                [self._score(batch, np.inf)["score"] for batch in batches]
            )

        return docs.filter(score_texts(F.make_valid_utf8(text_or_empty())) < threshold)

    def _score(self, batch: pa.RecordBatch, locate_from: float) -> pa.RecordBatch:
        sentences = _Sentences.of(batch["text"])
        sentence_indices, feature_indices = sentences.find(self.cues)
        logits = self.bias + np.bincount(
            sentence_indices, self.weights[feature_indices], len(sentences.owners)
        )
        hazards = np.logaddexp(0, logits) * (sentences.words.counts() > 0)
        probs = -np.expm1(-hazards)
        toxic_indices = np.flatnonzero(probs >= locate_from)
        doc_indices = sentences.owners[toxic_indices]
        sentence_numbers = toxic_indices - np.searchsorted(
            sentences.owners, doc_indices
        )
        texts = pc.utf8_trim_whitespace(sentences.texts.take(toxic_indices)).cast(
            pa.string()
        )
        toxic_sentences = pa.StructArray.from_arrays(
            [sentence_numbers, probs[toxic_indices], texts], type=_TOXIC_SENTENCE_TYPE
        )
        scores = 1 - np.exp(-np.bincount(sentences.owners, hazards, len(batch)))
        toxic_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(doc_indices, np.arange(len(batch) + 1)), toxic_sentences
        )
        return (
            batch.append_column("score", pa.array(scores))
            .append_column("offences", toxic_by_doc)
            .drop_columns("text")
        )


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    doc_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    matched_labels = doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    toxic_labels, clean_labels = (
        matched_labels.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_class)
        for label in (True, False)
    )
    texts = docs.select("doc_id", F.make_valid_utf8(text_or_empty()).alias("text"))
    sample = texts.join(
        F.broadcast(toxic_labels.union(clean_labels)), "doc_id"
    ).withColumn("digest", F.sha2("text", 256))
    return sample.groupBy("digest").agg(
        F.max("toxic").alias("toxic"), F.any_value("text").alias("text")
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the features most significantly overrepresented in toxic documents relative to clean ones."""

    def count_doc_frequencies(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sentences = _Sentences.of(batch["text"])
            sentence_indices, hashes = sentences.features()
            features, feature_indices = np.unique(hashes, return_inverse=True)
            pairs = np.sort(
                feature_indices * len(batch) + sentences.owners[sentence_indices]
            )
            feature_indices, doc_indices = np.divmod(
                pairs[run_starts(pairs)], len(batch)
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[doc_indices]
            counts = (
                np.bincount(feature_indices[mask], minlength=len(features))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch([features, *counts], ["cue", "toxic", "clean"])

    n_toxic, n_clean = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    counts = sample.mapInArrow(
        count_doc_frequencies, "cue long, toxic long, clean long"
    ).groupBy("cue")
    expected = (F.sum("clean") + 0.5) * (n_toxic / (n_clean + 1))
    feature_stats = counts.agg(F.sum("toxic").alias("seen"), expected.alias("expected"))
    candidates = feature_stats.filter(
        f"seen >= {MIN_SUPPORT} AND seen >= {MIN_LIFT} * expected"
    )
    ranked = candidates.orderBy(F.expr("seen * ln(seen / expected)").desc(), "cue")
    return ranked.limit(max_features).select("cue").toArrow()["cue"].to_numpy()


def _build_feature_bags(batch: pa.RecordBatch, features: np.ndarray) -> pa.RecordBatch:
    """Return each document's sentence count, with the sentence and feature index of every matched feature."""
    sentences = _Sentences.of(batch["text"])
    sentence_indices, feature_indices = sentences.find(features)
    doc_offsets = np.searchsorted(
        sentences.owners[sentence_indices], np.arange(len(batch) + 1)
    )
    return pa.record_batch(
        {
            "digest": batch["digest"],
            "toxic": batch["toxic"],
            "n_sentences": np.bincount(
                sentences.owners[sentences.words.counts() > 0], minlength=len(batch)
            ),
            "sentences": pa.ListArray.from_arrays(
                doc_offsets, sentence_indices.astype(np.int32)
            ),
            "cues": pa.ListArray.from_arrays(
                doc_offsets, feature_indices.astype(np.int32)
            ),
        }
    )


def _fit_noisy_or(bags: pa.Table, n_features: int) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by maximizing the likelihood of the labels."""
    is_toxic = bags["toxic"].to_numpy()
    feature_indices = pc.list_flatten(bags["cues"]).to_numpy()
    doc_indices = np.repeat(
        np.arange(len(bags)), pc.list_value_length(bags["cues"]).to_numpy()
    )
    is_sentence_start = run_starts(doc_indices) | run_starts(
        pc.list_flatten(bags["sentences"]).to_numpy()
    )
    sentence_indices = np.cumsum(is_sentence_start) - 1
    sentence_to_doc = doc_indices[is_sentence_start]
    n_featureless = bags["n_sentences"].to_numpy() - np.bincount(
        sentence_to_doc, minlength=len(bags)
    )

    rng = np.random.default_rng(0)

    def compute_gradient(
        params: np.ndarray, dropout: float, penalty: float
    ) -> np.ndarray:
        weights = params[:-1]
        bias = params[-1]
        keep_mask = rng.random(len(sentence_to_doc)) >= dropout
        hazards = (
            np.logaddexp(
                0,
                bias
                + np.bincount(
                    sentence_indices, weights[feature_indices], len(sentence_to_doc)
                ),
            )
            * keep_mask
        )
        base_hazard = np.logaddexp(0, bias)
        doc_hazards = (
            np.bincount(sentence_to_doc, hazards, len(bags))
            + n_featureless * base_hazard
            + LEAK_PROBABILITY
        )
        doc_grad = np.where(is_toxic, -1 / np.expm1(np.minimum(doc_hazards, 50)), 1.0)
        sentence_grad = doc_grad[sentence_to_doc] * -np.expm1(-hazards)
        bias_grad = sentence_grad.sum() + (doc_grad * n_featureless).sum() * -np.expm1(
            -base_hazard
        )
        return np.append(
            np.bincount(feature_indices, sentence_grad[sentence_indices], n_features)
            + penalty,
            bias_grad,
        )

    lower, initial_params, upper = (
        np.append(np.full(n_features, weight), MIN_BIAS)
        for weight in (0, INITIAL_WEIGHT, np.inf)
    )
    dropout_params = _minimize_with_adam(
        lambda params: compute_gradient(params, DROPOUT, L1_PENALTY),
        initial_params,
        lower,
        upper,
    )
    # Dropout overweights ambiguous features. Refit on full documents, only letting weights decrease and the bias increase.
    fitted_params = _minimize_with_adam(
        lambda params: compute_gradient(params, 0, 0),
        dropout_params,
        lower,
        np.append(dropout_params[:-1], 0),
    )
    return fitted_params[:-1], float(fitted_params[-1])


def _minimize_with_adam(
    gradient_fn: Callable,
    params: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray | float,
) -> np.ndarray:
    """Minimize within the bounds ``lower`` and ``upper``, using Adam with a linearly decaying learning rate."""
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(TRAINING_STEPS):
        grad = gradient_fn(params)
        first_moment += 0.2 * (grad - first_moment)
        second_moment += 0.1 * (grad**2 - second_moment)
        params = np.clip(
            params
            - 0.3
            * (1 - step / TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-8),
            lower,
            upper,
        )
    return params
