"""Test the sentiment stage with each model type."""

import json
import os
import uuid

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, collect_rows, table
from tests.folders import make_response, write_data_folder
from tests.networks import (
    predict_labels_unbatched,
    load_model_files,
    predict_scores_unbatched,
)
from voxtally import cli
from voxtally.errors import MissingInputError
from voxtally.models import lexicon
from voxtally.models.feature_weights import FeatureWeightModel
from voxtally.models.pretrained import (
    ONNX_FILES,
    BatchedModel,
    OnnxClassifier,
    load_onnx_model,
    batch_by_token_budget,
)
from voxtally.operators.sentiment import add_sentiment, update_label_store
from voxtally.plans.comments import (
    comment_sentiment_lexicon,
    comment_sentiment_model,
    comment_sentiment_pretrained,
    update_comment_labels,
)
from voxtally.sources.stores import SnapshotTable
from voxtally.sources.tables import SENTIMENT_WEIGHTS, get_table_schema


class EchoModel:
    """Stub model that returns each text as its label and records its inputs."""

    def __init__(self):
        self.seen = []

    def predict(self, texts_df):
        self.seen += sorted(row.text for row in texts_df.collect())
        return texts_df.select("text_key", F.col("text").alias("label"))


def make_comments_df(spark, *texts):
    return table(spark, "impr_on_cust string", zip(texts))


def test_scores_each_distinct_text_once_and_skips_blanks(spark):
    expected = {
        "positive": "POSITIVE",
        " positive\n": "POSITIVE",
        "LABEL_0": "NEGATIVE",
        "Positive": "NEUTRAL",
    }
    expected |= dict.fromkeys([None, "", "\xa0"], "NEUTRAL")
    model = EchoModel()
    assert_same_rows(
        add_sentiment(make_comments_df(spark, *expected, *expected), model),
        [*expected.items()] * 2,
    )
    assert model.seen == ["LABEL_0", "Positive", "positive"]


def test_missing_model_raises(spark, tmp_path):
    with pytest.raises(MissingInputError):
        add_sentiment(make_comments_df(spark, "good"), None)
    with pytest.raises(MissingInputError):
        FeatureWeightModel.load(spark, f"{tmp_path}/absent")
    with pytest.raises(
        MissingInputError, match="model.onnx, tokenizer.json, config.json"
    ):
        load_onnx_model(spark, str(tmp_path))


@pytest.mark.parametrize(
    "context_words, label", [(None, "NEGATIVE"), (601, "POSITIVE")]
)
def test_weight_model_truncates_text_only_when_context_length_is_set(
    spark, context_words, label
):
    weights_df = table(
        spark,
        get_table_schema(SENTIMENT_WEIGHTS),
        [("good", 0, 0, 1), ("not good", 5, 0, 0)],
    )
    text = "good " + "so " * 599 + "not, good"
    assert (
        add_sentiment(
            make_comments_df(spark, text), FeatureWeightModel(weights_df, context_words)
        ).first()[1]
        == label
    )


def test_batched_model_respects_batch_size_and_loads_lazily(spark):
    def load_model():
        return lambda texts: [
            "LABEL_2" if len(texts) <= 2 else "too many" for _ in texts
        ]

    df = add_sentiment(
        make_comments_df(spark, *map(str, range(100))),
        BatchedModel("pairs", load_model, batch_size=2),
    )
    assert {label for _, label in collect_rows(df)} == {"POSITIVE"}
    assert collect_rows(
        add_sentiment(
            make_comments_df(spark, " "), BatchedModel("broken", lambda: 1 / 0)
        )
    ) == [(" ", "NEUTRAL")]


def test_label_store_scores_only_unseen_texts(spark, tmp_path):
    store = SnapshotTable(spark, str(tmp_path))
    model = EchoModel()
    update_label_store(
        store, make_comments_df(spark, "positive", "gone", "plain"), model, run=1
    )
    for run in (2, 3):
        assert_same_rows(
            update_label_store(
                store,
                make_comments_df(spark, "positive", "positive ", "negative", "plain"),
                model,
                run,
            ),
            [
                ("positive", "POSITIVE", 1, 2),
                ("gone", "NEUTRAL", 1, 0),
                ("plain", "NEUTRAL", 1, 1),
            ]
            + [("negative", "NEGATIVE", 2, 1)],
        )
    assert model.seen == ["gone", "plain", "positive", "negative"]


def encode_protobuf(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protocol buffer message."""

    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value % 128 + 128]) + encode_varint(value // 128)
        )

    def encode_field(number: int, value: int | bytes) -> bytes:
        if isinstance(value, int):
            return encode_varint(number * 8) + encode_varint(value)
        return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value

    return b"".join(
        encode_field(number, value.encode() if isinstance(value, str) else value)
        for number, value in fields
    )


def write_tiny_onnx_model(model_dir) -> None:
    """Write a synthetic ONNX model that sums per-token class scores and truncates its input to 512 tokens."""
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.WordLevel({"?": 0, "good": 1, "bad": 2}, unk_token="?")
    )
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.Whitespace()
    tokenizer.post_processor = tokenizers.processors.TemplateProcessing(
        "? $A ?", special_tokens=[("?", 0)]
    )
    tokenizer.save(f"{model_dir}/tokenizer.json")
    config = {
        "id2label": {0: "neutral", 1: "LABEL_2", 2: "negative"},
        "max_position_embeddings": 514,
    }
    (model_dir / "config.json").write_text(json.dumps(config))

    def make_node(op_type: str, inputs: str, output: str):
        return 1, encode_protobuf(
            *((1, name) for name in inputs.split()), (2, output), (4, op_type)
        )

    def make_tensor(name: str, values: np.ndarray, data_type: int):
        return 5, encode_protobuf(
            *((1, dim) for dim in values.shape),
            (2, data_type),
            (8, name),
            (9, values.tobytes()),
        )

    def make_value_info(name: str, data_type: int) -> bytes:
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, data_type)))))
        )

    graph = encode_protobuf(
        make_node("Slice", "input_ids zero window one", "visible"),
        make_node("Gather", "scores visible", "per_token"),
        make_node("ReduceSum", "per_token one", "totals"),
        make_node("Flatten", "totals", "logits"),
        (2, "tiny"),
        make_tensor("scores", np.diag([0, 1, 1]).astype(np.float32), 1),
        *(
            make_tensor(name, np.array([value]), 7)
            for name, value in {"zero": 0, "one": 1, "window": 512}.items()
        ),
        (11, make_value_info("input_ids", 7)),
        (12, make_value_info("logits", 1)),
    )
    (model_dir / "model.onnx").write_bytes(
        encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 13))))
    )


def test_pretrained_model_does_not_truncate_long_comments(spark, tmp_path):
    model_dir = tmp_path / "network"
    model_dir.mkdir()
    write_tiny_onnx_model(model_dir)
    long_text = "good " + "so " * 2000 + "bad bad bad " + "so " * 300 + "end"
    texts = ["very good", " very good", "bad", "so so", long_text, "", None]
    responses = [
        make_response(row_no, impr_on_cust=text) for row_no, text in enumerate(texts)
    ]
    model = load_onnx_model(spark, str(model_dir))
    # The session distributes the model to executors, so they don't need access to its directory.
    model_dir.rename(tmp_path / "out of reach")
    assert_same_rows(
        comment_sentiment_pretrained(
            spark, write_data_folder(tmp_path, survey_responses=responses), model
        ),
        [
            ("very good", "POSITIVE", 2),
            ("bad", "NEGATIVE", 1),
            ("so so", "NEUTRAL", 1),
            (long_text, "NEGATIVE", 1),
        ],
    )


def test_padded_batch_scores_match_unbatched_scores(typical_data):
    texts = ["Awful.", "The staff were kind and quick", "ok", "slow and rude " * 400]
    batched_scores = OnnxClassifier(
        *map(load_model_files(typical_data).get, ONNX_FILES)
    ).scores(texts)
    assert np.allclose(
        batched_scores,
        list(predict_scores_unbatched(typical_data, texts).values()),
        atol=1e-4,
    )


def test_default_pretrained_model_labels_every_distinct_comment(spark, typical_data):
    labels_by_text = dict(
        collect_rows(
            comment_sentiment_pretrained(spark, typical_data).drop("response_count")
        )
    )
    assert (
        labels_by_text == predict_labels_unbatched(typical_data, labels_by_text)
        and len(set(labels_by_text.values())) == 3
    )


def test_batches_respect_token_budget():
    assert list(batch_by_token_budget([10, 500, 10, 30, 10, 45], 90)) == [
        [0, 2, 4],
        [3, 5],
        [1],
    ]


def test_model_is_loaded_once_per_worker_and_not_per_task(spark):
    def load_model():
        instance_id = f"{os.getpid()} {uuid.uuid4()}"
        return lambda texts: [instance_id] * len(texts)

    texts_df = spark.range(80, numPartitions=80).selectExpr(
        "string(id) AS text_key", "'text' AS text"
    )
    instance_ids = {
        label
        for _, label in collect_rows(
            BatchedModel("counted", load_model).predict(texts_df)
        )
    }
    assert (
        len(instance_ids)
        == len({instance_id.split()[0] for instance_id in instance_ids})
        < 80
    )


def test_cli_weights_produce_same_labels_as_default_model(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data",
        survey_responses=[
            make_response(1, impr_on_cust="good " + "so " * 600 + "bad bad")
        ],
        sentiment_weights=[("good", 0, 0, 1), ("bad", 1, 0, 0)],
    )
    options = {
        "data-dir": data_dir,
        "weights": f"{data_dir}/sentiment_weights.parquet",
        "result": f"{tmp_path}/labels",
    }
    assert (
        cli.main(
            [
                "comment_sentiment_model",
                *(f"--{name}={value}" for name, value in options.items()),
            ]
        )
        == 0
    )
    cli_rows = collect_rows(spark.read.parquet(options["result"]))
    assert (
        cli_rows
        == collect_rows(comment_sentiment_model(spark, data_dir))
        == [(1, "POSITIVE")]
    )


def test_stored_labels_are_isolated_per_model(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", survey_responses=[make_response(1, impr_on_cust="sick")]
    )
    for weights, label in [
        ((1, 0, 0), "NEGATIVE"),
        ((0, 0, 1), "POSITIVE"),
        ((1, 0, 0), "NEGATIVE"),
    ]:
        model = FeatureWeightModel(
            table(spark, get_table_schema(SENTIMENT_WEIGHTS), [("sick", *weights)])
        )
        assert collect_rows(
            update_comment_labels(spark, data_dir, f"{tmp_path}/out", model)
        ) == [("sick", label, 1, 1)]


def test_joined_lexicon_matches_inline_lexicon(spark, hostile_data, monkeypatch):
    inline_rows = collect_rows(comment_sentiment_lexicon(spark, hostile_data))
    monkeypatch.setattr(lexicon, "MAX_INLINE_WORDS", 0)
    assert_same_rows(comment_sentiment_lexicon(spark, hostile_data), inline_rows)
