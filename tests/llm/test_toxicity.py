"""Tests for learning sentence-level toxicity from document labels. The insults are made-up nonsense words."""

import random

import pytest

from tests.comparison import assert_same_rows, collect_rows, table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from voxtally.llm.toxicity import ToxicityModel

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grob", "Snárk", "ZILCHER", "blorpington", "blorpinger"]


def generate_labelled_texts(seed, count):
    """Yield random texts, each paired with the index of its toxic sentence, or None if it has none."""
    rng = random.Random(seed)
    for _ in range(count):
        sentences = [
            generate_words(rng, rng.randrange(3, 12), 400)
            for _ in range(rng.randrange(1, 25))
        ]
        toxic_index = rng.randrange(len(sentences)) if rng.random() < 0.2 else None
        if toxic_index is not None:
            sentences[toxic_index].insert(rng.randrange(3), rng.choice(INSULTS))
        yield "".join(
            " ".join(sentence) + rng.choice([". ", "! ", "\n"])
            for sentence in sentences
        ), toxic_index


@pytest.fixture(scope="module")
def model(spark):
    texts, toxic_indices = zip(*generate_labelled_texts(0, 600))
    labels = [
        (doc_id, int(index is not None)) for doc_id, index in enumerate(toxic_indices)
    ]
    docs_df = with_conflicting_columns(
        documents(
            spark, [*enumerate(texts), (0, texts[0]), (700, None), (None, "grob")]
        )
    )
    return ToxicityModel.fit(
        docs_df,
        table(
            spark, LABELS_SCHEMA, [*labels, *labels[:9], (700, 1), (None, 0), (1, None)]
        ),
    )


def test_classifies_unseen_documents_and_locates_toxic_sentences(spark, model):
    texts, toxic_indices = zip(*generate_labelled_texts(1, 300))
    scored_rows = sorted(collect_rows(model.score(documents(spark, enumerate(texts)))))
    assert [score >= 0.5 for _, score, _ in scored_rows] == [
        index is not None for index in toxic_indices
    ]
    predicted_indices = [
        [sentence["sentence_no"] for sentence in sentences]
        for *_, sentences in scored_rows
    ]
    assert predicted_indices == [
        [] if index is None else [index] for index in toxic_indices
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    [(_, score, sentences)] = collect_rows(
        model.score(documents(spark, [(1, "w1 w2. “GROB” w3?  w4")]), locate_from=0)
    )
    assert [sentence["text"] for sentence in sentences] == [
        "w1 w2.",
        "“GROB” w3?",
        "w4",
    ]
    p_clean_1, p_clean_2, p_clean_3 = (1 - sentence["score"] for sentence in sentences)
    assert p_clean_2 < 0.5 and score == pytest.approx(
        1 - p_clean_1 * p_clean_2 * p_clean_3
    )


def test_document_length_causes_no_false_negatives_or_false_positives(spark, model):
    rng = random.Random(2)
    long_text = ". ".join(" ".join(generate_words(rng, 10, 400)) for _ in range(2000))
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (20, long_text), (21, "w1"), (21, "w1")]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (30, long_text + ". grob"), (None, "grob")])
    )
    assert_same_rows(
        model.drop_toxic(docs_df).drop("lang", "source", "n_chars"),
        [(*row, *CONFLICTING_COLUMNS) for row in clean_rows],
    )


def test_saved_model_round_trips_and_is_never_overwritten(spark, model, tmp_path):
    docs_df = documents(
        spark, enumerate(text for text, _ in generate_labelled_texts(3, 50))
    )
    path = f"{tmp_path}/model"
    model.save(spark, path)
    assert sorted(
        collect_rows(ToxicityModel.load(spark, path).score(docs_df))
    ) == sorted(collect_rows(model.score(docs_df)))
    with pytest.raises(Exception, match="already exists"):
        model.save(spark, path)


def test_empty_texts_score_zero_and_model_fit_on_empty_input_drops_nothing(
    spark, model
):
    assert_same_rows(
        model.score(documents(spark, [(1, None), (2, "")])),
        [(1, 0.0, []), (2, 0.0, [])],
    )
    assert model.score(documents(spark, [])).count() == 0
    empty_model = ToxicityModel.fit(
        documents(spark, []), table(spark, LABELS_SCHEMA, [])
    )
    assert empty_model.drop_toxic(documents(spark, [(1, "grob")])).count() == 1
