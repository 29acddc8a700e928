"""Vectorized tokenization and hashing of text batches within a task, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NOT_WHITE_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# Constants from the SplitMix64 generator.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on argument order."""
    combined = first + _HASH_MULTIPLIER
    for values in others:
        combined *= _HASH_MULTIPLIER
        combined += values
    return mix64(combined)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    return combine_hashes(
        *(hashes[shift : shift + num_windows] for shift in range(width))
    )


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element in each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def span_coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Mark which of ``length`` positions are covered by a half-open span. Starts and ends must each be unique."""
    deltas = np.zeros(length + 1, np.int32)
    deltas[starts] += 1
    deltas[ends] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def sum_segments(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values between each pair of consecutive bounds."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])


def texts_to_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets delimiting each text."""
    texts = texts.cast(pa.large_string())
    array = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow string array from bytes and offsets; the inverse of ``texts_to_bytes``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``text`` to limit the size of derived arrays."""
    for batch in batches:
        chunk_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // target_bytes
        )
        for start, end in pairwise(
            [*np.flatnonzero(run_starts(chunk_ids)), len(batch)]
        ):
            yield batch.slice(start, end - start)


class Words(NamedTuple):
    """The words of a batch as byte spans. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array | pa.ChunkedArray,
        word_byte_mask: np.ndarray = NOT_WHITE_SPACE,
    ) -> "Words":
        """Tokenize non-null texts into maximal runs of the bytes selected by ``word_byte_mask``."""
        data, offsets = texts_to_bytes(texts)
        in_word = word_byte_mask[data]
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(data, offsets, starts, ends, np.searchsorted(starts, offsets))

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def window_starts(self, width: int) -> np.ndarray:
        """Return the starting word index of each ``width``-word window that fits within a single text."""
        return np.flatnonzero(
            np.arange(len(self.starts)) + width
            <= np.repeat(self.bounds[1:], self.counts())
        )

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_bytes`` bytes, that is stable across tasks."""
        lengths = (self.ends - self.starts).clip(0, prefix_bytes)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        hashes = mix64(
            lengths.astype(np.uint64) * _HASH_MULTIPLIER
            ^ uint64_view[self.starts] & _LOW_BYTE_MASKS[lengths.clip(0, 8)]
        )
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            chunk = (
                uint64_view[self.starts[pending_indices] + offset]
                & _LOW_BYTE_MASKS[remaining_bytes.clip(0, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices] ^ chunk)
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            digest = blake2b(
                self.data[self.starts[index] : self.starts[index] + lengths[index]],
                digest_size=8,
            )
            hashes[index] = int.from_bytes(digest.digest())
        return hashes
