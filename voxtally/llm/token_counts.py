"""Exact token counts, with very long documents encoded in parallel as overlapping chunks.

A tokenizer first splits a text into *pre-tokens*, scanning from left to right, and never merges across them.
A chunk's encoding can be wrong only near its two ends. If two adjacent chunks encode two consecutive pre-tokens
identically, far enough from both ends, the two scans are synchronized from that point on. The boundary between
those pre-tokens is therefore also a boundary in the full text, and the counts are merged there. If an overlap
has no such boundary, the document is split again with a wider overlap, eventually falling back to a single chunk.
"""

import os
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import blake2b
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from voxtally.llm.corpus import text_or_empty
from voxtally.llm.words import run_starts, split_batches, sum_segments
from voxtally.operators.partitions import repartition_for_compute
from voxtally.sources.files import read_bytes, require_path
from voxtally.sources.scratch import materialize, materialize_result
from voxtally.sources.shipping import ship_package
from voxtally.sources.tables import require_columns

WIDENING_FACTOR = 8

# Maximum tokenizer lookahead in characters, unless a special token is longer.
_MARGIN = 16
_BATCH_BYTES = 2**24
_TEXTS_PER_CALL = 256
_CHUNK_SCHEMA = "row_no long, doc_id long, n_bytes long, start long, is_last boolean"


class _Encoding(NamedTuple):
    """Token IDs, their character spans, and whether each token starts a pre-token."""

    ids: Sequence[int]
    spans: Sequence[tuple[int, int]]
    opens: np.ndarray


class _JsonTokenizer:
    def __init__(self, content: bytes):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.margin = max([_MARGIN, *(len(token.content) for token in added_tokens)])

    def count(self, texts: list[str]) -> Iterable[int]:
        return map(
            len, self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        )

    def encode(self, text: str) -> _Encoding:
        encoded = self._tokenizer.encode(text, add_special_tokens=False)
        return _Encoding(
            encoded.ids, encoded.offsets, run_starts(np.array(encoded.word_ids))
        )


class _SentencePieceTokenizer:
    """A SentencePiece BPE model whose pieces never cross the start of a word."""

    margin = _MARGIN

    def __init__(self, content: bytes):
        self._processor = SentencePieceProcessor(model_proto=content)

    def count(self, texts: list[str]) -> Iterable[int]:
        return map(len, self._processor.encode(texts, num_threads=1))

    def encode(self, text: str) -> _Encoding:
        encoded = self._processor.encode(text, out_type="offset_mapping")
        pieces = encoded["pieces"]
        is_word_start = [
            piece[0] == "▁" and previous[-1] != "▁"
            for previous, piece in zip([" ", *pieces], pieces)
        ]
        return _Encoding(
            encoded["ids"], encoded["offsets"], np.array(is_word_start, bool)
        )


@lru_cache(maxsize=2)
def _load_tokenizer(content: bytes) -> _JsonTokenizer | _SentencePieceTokenizer:
    return (
        _JsonTokenizer(content)
        if content.lstrip()[:1] == b"{"
        else _SentencePieceTokenizer(content)
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk: int = 2**15,
    overlap: int = 256,
    by_word: bool = False,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` per input row, without adding special tokens or truncating.

    The tokenizer is a ``tokenizers`` JSON file or a SentencePiece model. Texts longer than ``chunk`` characters
    are encoded in chunks that share ``overlap`` characters; neither setting affects the counts. ``by_word``
    requires a tokenizer that drops whitespace: for texts that fit in one chunk, it encodes each distinct word
    once per batch.

    Null and empty texts have no tokens. Duplicate rows are kept, ``doc_id`` is passed through, and other columns
    are ignored. Empty input returns no rows.
    """
    require_columns(docs, ["doc_id", "text"])
    if chunk < 1 or overlap < 1:
        raise ValueError("chunk and overlap must be positive")
    spark = docs.sparkSession
    require_path(spark, tokenizer_path)
    content = read_bytes(spark, tokenizer_path)
    if by_word and any(_load_tokenizer(content).count([" ", "\t\n\v\f\r"])):
        raise ValueError("by_word needs a tokenizer that drops white space")
    ship_package(spark)
    model = spark.sparkContext.broadcast(content)

    def count_short_text_tokens(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            counts = (_count_tokens_by_word if by_word else _count_batch_tokens)(
                model.value, batch["text"]
            )
            yield batch.drop_columns("text").append_column("n_tokens", pa.array(counts))

    n_bytes = F.octet_length(text_or_empty()).cast("long").alias("n_bytes")
    texts = docs.select(
        F.col("doc_id").cast("long"), n_bytes, text_or_empty().alias("text")
    )
    is_long = (F.col("n_bytes") > chunk) & (F.length("text") > chunk)
    short_texts, long_texts = (
        texts.filter(condition).withColumn("text", F.make_valid_utf8("text"))
        for condition in (~is_long, is_long)
    )
    long_text_counts = materialize_result(
        spark, lambda: _count_tokens_chunked(long_texts, model, chunk, overlap)
    )
    return short_texts.mapInArrow(
        count_short_text_tokens, "doc_id long, n_bytes long, n_tokens long"
    ).union(long_text_counts)


def _count_batch_tokens(model: bytes, texts: pa.Array) -> np.ndarray:
    counts = np.zeros(len(texts), np.int64)
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch_slice = slice(start, start + _TEXTS_PER_CALL)
        counts[batch_slice] = list(
            _load_tokenizer(model).count(
                texts[batch_slice].to_numpy(zero_copy_only=False).tolist()
            )
        )
    return counts


def _count_tokens_by_word(model: bytes, texts: pa.Array) -> np.ndarray:
    words = pc.ascii_split_whitespace(texts)
    dict_encoded = words.values.dictionary_encode()
    return sum_segments(
        _count_batch_tokens(model, dict_encoded.dictionary)[
            dict_encoded.indices.to_numpy()
        ],
        words.offsets.to_numpy(),
    )


def _count_tokens_chunked(
    texts: DataFrame, model: Broadcast, chunk: int, overlap: int
) -> DataFrame:
    pending_docs = materialize(
        texts.withColumn("row_no", F.monotonically_increasing_id())
    )
    token_counts = pending_docs.limit(0).selectExpr(
        "doc_id", "n_bytes", "0L AS n_tokens"
    )
    while not pending_docs.isEmpty():
        chunks = repartition_for_compute(
            _split_into_chunks(pending_docs, max(chunk, overlap), overlap),
            "row_no",
            "start",
        )
        merged_counts = materialize(
            _merge_chunk_counts(_encode_chunks(chunks, model, overlap))
        )
        token_counts = token_counts.union(
            merged_counts.filter("aligned").select(*token_counts.columns)
        )
        pending_docs = materialize(
            pending_docs.join(
                merged_counts.filter("NOT aligned"), "row_no", "left_semi"
            )
        )
        overlap *= WIDENING_FACTOR
    return token_counts


def _split_into_chunks(texts: DataFrame, stride: int, overlap: int) -> DataFrame:
    def split_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES // 4):
            row_indices, starts, is_last, chunk_texts = zip(
                *(
                    (
                        row_index,
                        start,
                        start + stride + overlap >= len(text),
                        text[start : start + stride + overlap],
                    )
                    for row_index, text in enumerate(batch["text"].to_pylist())
                    for start in range(0, max(len(text) - overlap, 1), stride)
                )
            )
            doc_metadata = batch.select(["row_no", "doc_id", "n_bytes"]).take(
                list(row_indices)
            )
            columns = [
                *doc_metadata.columns,
                *map(pa.array, (starts, is_last, chunk_texts)),
            ]
            yield pa.record_batch(
                columns, [*doc_metadata.column_names, "start", "is_last", "text"]
            )

    return texts.mapInArrow(split_texts, f"{_CHUNK_SCHEMA}, text string")


def _encode_chunks(chunks: DataFrame, model: Broadcast, overlap: int) -> DataFrame:
    """Return each chunk's ``n_tokens`` and the pre-token boundaries in its ``head`` and ``tail`` overlaps."""

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load_tokenizer(model.value)
        for batch in batches:
            counts, heads, tails = [], [], []
            for start, chunk_text in zip(batch["start"].to_pylist(), batch["text"]):
                text = chunk_text.as_py()
                encoding = tokenizer.encode(text)
                counts.append(len(encoding.ids))
                for boundaries, offset in ((heads, 0), (tails, len(text) - overlap)):
                    boundaries.append(
                        _find_boundaries(
                            encoding,
                            start,
                            offset + tokenizer.margin,
                            offset + overlap - tokenizer.margin,
                        )
                    )
            encoded = batch.drop_columns("text").append_column(
                "n_tokens", pa.array(counts, pa.int64())
            )
            for name, boundaries in (("head", heads), ("tail", tails)):
                encoded = encoded.append_column(
                    name, pa.array(boundaries, pa.map_(pa.string(), pa.int64()))
                )
            yield encoded

    return chunks.mapInArrow(
        encode_batches,
        f"{_CHUNK_SCHEMA}, n_tokens long, head map<string, long>, tail map<string, long>",
    )


def _find_boundaries(
    encoding: _Encoding, chunk_start: int, low: int, high: int
) -> list[tuple[str, int]]:
    """Return a hash and the boundary's token index for each pair of adjacent whole pre-tokens in a character range."""
    ids, spans, is_pretoken_start = encoding
    first_token, end_token = (
        bisect_left(spans, offset, key=itemgetter(0)) for offset in (low, high)
    )
    pretoken_starts = (
        first_token + np.flatnonzero(is_pretoken_start[first_token:end_token])
    ).tolist()
    boundaries = []
    for pair_start, boundary, pair_end in zip(
        pretoken_starts, pretoken_starts[1:], pretoken_starts[2:]
    ):
        pair_tokens = [
            (ids[i], chunk_start + spans[i][0], chunk_start + spans[i][1], i < boundary)
            for i in range(pair_start, pair_end)
        ]
        boundaries.append(
            (blake2b(repr(pair_tokens).encode(), digest_size=12).hexdigest(), boundary)
        )
    return boundaries


def _merge_chunk_counts(encoded_chunks: DataFrame) -> DataFrame:
    """Sum each document's tokens between shared boundaries. It is ``aligned`` if every overlap contains one."""
    next_head = F.lead("head").over(Window.partitionBy("row_no").orderBy("start"))
    with_boundaries = encoded_chunks.withColumn("following", next_head).withColumn(
        "cut", F.expr("array_min(array_intersect(map_keys(tail), map_keys(following)))")
    )
    partial_count = F.expr("IF(is_last, n_tokens, tail[cut] - following[cut])")
    by_document = with_boundaries.groupBy("row_no", "doc_id", "n_bytes")
    return by_document.agg(
        F.sum(partial_count).alias("n_tokens"),
        F.every(partial_count.isNotNull()).alias("aligned"),
    )
