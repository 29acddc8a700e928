"""Tests for word hashing and corpus-wide aggregation over blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, words
from voxtally.llm.packing import pack_varints, unpack_varints
from voxtally.llm.tallies import (
    MINIMUM,
    SUM,
    AggregationRequest,
    _KeyGroups,
    map_blocks,
)
from voxtally.llm.words import Words

FRAGMENT_STRATEGY = st.sampled_from(
    ["a", "b", "é", "\x00", "\xa0", " ", "\n", "\v", "abcdefgh", "q" * 31]
)


@given(
    st.lists(
        st.lists(FRAGMENT_STRATEGY, max_size=12).map("".join), min_size=1, max_size=6
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokens = Words.of(pa.array(["sliced off", *texts])[1:])
    expected = [word for text in texts for word in words(text)]
    assert tokens.counts().tolist() == [len(words(text)) for text in texts]
    assert [
        tokens.data[start:end].tobytes().decode()
        for start, end in zip(tokens.starts, tokens.ends)
    ] == expected
    assert (
        len(set(zip(expected, tokens.hashes())))
        == len(set(expected))
        == len(set(tokens.hashes()))
    )


@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1), max_size=5), min_size=1, max_size=4
    )
)
def test_varint_packing_round_trips_each_run(runs):
    offsets = np.cumsum([0, *map(len, runs)])[:-1]
    packed = pa.chunked_array(
        [pack_varints(np.array(sum(runs, []), np.int64), offsets)]
    )
    assert [
        unpack_varints(packed[i : i + 1]).tolist() for i in range(len(runs))
    ] == runs


@given(
    st.lists(
        st.integers(0, 5)
        | st.integers(2**64 - 6, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_keys_are_grouped_by_all_64_bits(keys):
    groups = _KeyGroups(np.array(keys, np.uint64))
    assert groups.keys.tolist() == sorted(set(keys))
    assert groups.keys[groups.numbers()].tolist() == keys


def test_blocks_receive_corpus_wide_aggregates_without_being_shuffled(spark, capsys):
    def compute_word_stats(block):
        tokens = Words.of(block["text"])
        keys = tokens.hashes()
        doc_ids = block["doc_id"].to_numpy()[tokens.owners()]
        counts = yield AggregationRequest(keys, np.ones(len(keys), np.int64))
        min_doc_ids = yield AggregationRequest(keys, doc_ids)
        return {"count": counts, "first": min_doc_ids}

    rows = [(i - 5, f"hot w{i % 7} hot u{i}" if i < 40 else "") for i in range(90)]
    pairs = [(word, doc_id) for doc_id, text in rows for word in words(text)]
    counts = Counter(word for word, _ in pairs)
    min_doc_ids = dict(reversed(pairs))
    result_df = map_blocks(
        documents(spark, rows),
        compute_word_stats,
        [SUM, MINIMUM],
        "count long, first long",
    )
    assert_same_rows(
        result_df, [(counts[word], min_doc_ids[word]) for word, _ in pairs]
    )
    result_df.explain()
    assert "Exchange" not in capsys.readouterr().out
