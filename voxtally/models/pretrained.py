"""Batch inference with a pretrained text classifier on Spark executors."""

import hashlib
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from voxtally.errors import MissingInputError
from voxtally.sources.files import read_bytes
from voxtally.sources.shipping import ship_package

Classifier = Callable[[list[str]], Sequence[str]]

BATCH_SIZE = 256
# Token budget per inference call, including padding. Limits the memory used by attention tensors.
BATCH_TOKENS = 8192
ONNX_FILES = ("model.onnx", "tokenizer.json", "config.json")

# The most recently loaded classifier in this Python worker, keyed by model identity.
_classifier_cache: dict[str, Classifier] = {}


@dataclass(frozen=True)
class BatchedModel:
    """Sentiment model that wraps any Python function mapping a list of texts to class labels.

    ``load`` builds that function. It is called lazily, once per Python worker that receives texts to classify.
    ``identity`` must change whenever the predicted labels could change.
    """

    identity: str
    load: Callable[[], Classifier]
    batch_size: int = BATCH_SIZE

    def predict(self, texts_df: DataFrame) -> DataFrame:
        """See ``voxtally.operators.sentiment.SentimentModel``."""
        ship_package(texts_df.sparkSession)
        return texts_df.mapInPandas(
            lambda pdfs: self._label(pdfs), "text_key string, label string"
        )

    def _label(self, pdfs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            # Batch texts of similar length together to minimise padding.
            sorted_pdf = pdf.sort_values("text", key=lambda text: text.str.len())
            for start in range(0, len(sorted_pdf), self.batch_size):
                if self.identity not in _classifier_cache:
                    _classifier_cache.clear()
                    _classifier_cache[self.identity] = self.load()
                batch = sorted_pdf.iloc[start : start + self.batch_size]
                yield batch[["text_key"]].assign(
                    label=list(
                        map(
                            str,
                            _classifier_cache[self.identity](batch["text"].tolist()),
                        )
                    )
                )


def load_onnx_model(spark: SparkSession, model_dir: str) -> BatchedModel:
    """Load a model from a directory using ``build_onnx_model``. Executors do not need access to the directory."""
    return build_onnx_model(
        spark,
        {name: read_bytes(spark, f"{model_dir}/{name}") for name in ONNX_FILES},
        model_dir,
    )


def build_onnx_model(
    spark: SparkSession, files: Mapping[str, bytes | None], source: str
) -> BatchedModel:
    """Build an ONNX sequence classifier from the contents of its ``ONNX_FILES``, which are broadcast."""
    if missing := [name for name in ONNX_FILES if files.get(name) is None]:
        raise MissingInputError(
            f"The sentiment model at {source} lacks {', '.join(missing)}"
        )
    contents = [bytes(files[name]) for name in ONNX_FILES]
    digest = hashlib.sha256(
        b"".join(hashlib.sha256(content).digest() for content in contents)
    )
    broadcast_files = spark.sparkContext.broadcast(contents)
    return BatchedModel(
        f"onnx-{digest.hexdigest()[:32]}",
        lambda: OnnxClassifier(*broadcast_files.value),
    )


def batch_by_token_budget(
    lengths: Sequence[int], max_tokens: int
) -> Iterator[list[int]]:
    """Yield batches of indices that fit in ``max_tokens`` after padding. An oversized sequence gets its own batch."""
    batch: list[int] = []
    for index in np.argsort(lengths, kind="stable").tolist():
        if batch and (len(batch) + 1) * lengths[index] > max_tokens:
            yield batch
            batch = []
        batch.append(index)
    if batch:
        yield batch


class OnnxClassifier:
    """Predicts the highest-scoring label for each text, using the config's ``id2label`` mapping.

    If the config sets ``max_position_embeddings``, longer texts are split into windows and their scores are
    averaged, weighted by window length. Otherwise each text is passed to the model as a single sequence.
    """

    def __init__(self, model_bytes: bytes, tokenizer_bytes: bytes, config_bytes: bytes):
        import onnxruntime
        from tokenizers import Tokenizer

        self._config = json.loads(config_bytes)
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bytes)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        self._network = onnxruntime.InferenceSession(model_bytes, options)

    def __call__(self, texts: list[str]) -> list[str]:
        return [
            self._config["id2label"][str(class_id)]
            for class_id in self.scores(texts).argmax(axis=1)
        ]

    def scores(self, texts: list[str]) -> np.ndarray:
        """Return the class scores for each text."""
        text_indices, windows = zip(
            *((i, ids) for i, text in enumerate(texts) for ids in self._windows(text))
        )
        text_indices = np.array(text_indices)
        lengths = np.array([max(len(window), 1) for window in windows])
        weighted_sums = np.zeros((len(texts), len(self._config["id2label"])))
        for batch in batch_by_token_budget(lengths, BATCH_TOKENS):
            np.add.at(
                weighted_sums,
                text_indices[batch],
                self._run([windows[i] for i in batch]) * lengths[batch, None],
            )
        return weighted_sums / np.bincount(text_indices, lengths)[:, None]

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        if max_positions := self._config.get("max_position_embeddings"):
            # Some models reserve their first two position embeddings.
            encoding.truncate(
                max_positions - 2 - self._tokenizer.num_special_tokens_to_add(False)
            )
        return [
            self._tokenizer.post_process(window).ids
            for window in (encoding, *encoding.overflowing)
        ]

    def _run(self, windows: list[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])[:, None]
        mask = np.arange(max(lengths.max(), 1)) < lengths
        ids = np.full(mask.shape, self._config.get("pad_token_id") or 0, dtype=np.int64)
        ids[mask] = [token for window in windows for token in window]
        inputs = {
            "input_ids": ids,
            "attention_mask": mask.astype(np.int64),
            "token_type_ids": ids * 0,
        }
        return self._network.run(
            None, {spec.name: inputs[spec.name] for spec in self._network.get_inputs()}
        )[0]
