"""Reference inference with the data directory's pretrained model, without batching or padding."""

import json
from collections.abc import Iterable

import numpy as np
import onnxruntime
from tokenizers import Tokenizer

from tests.comparison import run_sql


def load_model_files(data_dir: str) -> dict[str, bytes]:
    return dict(
        run_sql("SELECT file_name, content FROM sentiment_network", data_dir).fetchall()
    )


def predict_scores_unbatched(
    data_dir: str, texts: Iterable[str]
) -> dict[str, np.ndarray]:
    model_files = load_model_files(data_dir)
    session = onnxruntime.InferenceSession(model_files["model.onnx"])
    tokenizer = Tokenizer.from_buffer(model_files["tokenizer.json"])
    encoded = {text: np.array([tokenizer.encode(text).ids]) for text in texts}
    return {
        text: session.run(
            None, {"input_ids": input_ids, "attention_mask": np.ones_like(input_ids)}
        )[0][0]
        for text, input_ids in encoded.items()
    }


def predict_labels_unbatched(data_dir: str, texts: Iterable[str]) -> dict[str, str]:
    id2label = json.loads(load_model_files(data_dir)["config.json"])["id2label"]
    return {
        text: id2label[str(scores.argmax())].upper()
        for text, scores in predict_scores_unbatched(data_dir, texts).items()
    }
