"""Tests that chunked token counts match the counts from tokenizing whole texts."""

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.comparison import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from voxtally.errors import MissingInputError
from voxtally.llm.token_counts import count_tokens

TEXT_FRAGMENTS = [
    *"the unbelievable ΟΔΟΣ İstanbul é 好的 😀 2025 it's we'll ' !!! <|endoftext|> <|end </s>".split(),
    *[" "] * 9,
    *["\n", "\t\t", "   ", "\xa0", "́", "\x1c"],
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def count_tokens_unchunked(name, texts):
    if name.endswith(".model"):
        return map(
            len,
            SentencePieceProcessor(model_file=tokenizer_path(name)).encode(
                texts, num_threads=1
            ),
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return (len(tokenizer.encode(text, add_special_tokens=False)) for text in texts)


@pytest.mark.parametrize(
    "name, by_word",
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_chunked_counts_match_unchunked_counts(spark, name, by_word):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([5, 30, 80, 400])))
        for _ in range(200)
    ]
    # These repeated sequences contain no point where chunks can be spliced, which forces a wider overlap.
    texts += [
        f"a few words {pattern * 900} and more words " * 2
        for pattern in ("ab", " ", "!", "́", "'s")
    ]
    rows = [
        *enumerate([*texts, *EDGE_CASE_TEXTS, "plain words here " * 5000]),
        (0, texts[0]),
        *[(None, texts[-1])] * 2,
    ]
    full_texts = [text or "" for _, text in rows]
    counts = count_tokens_unchunked(name, full_texts)
    expected = [
        (row[0], len(text.encode()), count)
        for row, text, count in zip(rows, full_texts, counts)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        count_tokens(
            docs_df, tokenizer_path(name), chunk=150, overlap=70, by_word=by_word
        ),
        expected,
    )


def test_empty_input_and_missing_or_incompatible_tokenizer(spark, tmp_path):
    docs_df = documents(spark, [])
    assert count_tokens(docs_df, tokenizer_path("word_bpe_49k.json")).count() == 0
    with pytest.raises(MissingInputError):
        count_tokens(docs_df, f"{tmp_path}/absent.json")
    with pytest.raises(ValueError, match="drops white space"):
        count_tokens(docs_df, tokenizer_path("byte_bpe_50k.json"), by_word=True)
