"""Compact binary encoding of key and integer array segments, to reduce shuffle size.

``segment_starts`` holds the start index of each segment. Each segment is packed into one binary value.
"""

import numpy as np
import pyarrow as pa

_VARINT_LIMITS = np.array(
    [2 ** (7 * num_bytes) for num_bytes in range(1, 10)], np.uint64
)


def pack_keys(keys: np.ndarray, segment_starts: np.ndarray, width: int) -> pa.Array:
    """Pack the low ``width`` bytes of each 64-bit key."""
    return _to_binary_array(
        keys.view(np.uint8).reshape(-1, 8)[:, :width].ravel(), segment_starts * width
    )


def unpack_keys(packed: pa.ChunkedArray, width: int) -> np.ndarray:
    """Unpack all segments into one array of 64-bit keys, zero-filling the high bytes."""
    low_bytes = _concat_bytes(packed).reshape(-1, width)
    return np.pad(low_bytes, ((0, 0), (0, 8 - width))).ravel().view(np.uint64)


def pack_varints(values: np.ndarray, segment_starts: np.ndarray) -> pa.Array:
    """Encode signed 64-bit integers as zigzag varints, so that small magnitudes take one byte."""
    remaining = ((values << 1) ^ (values >> 63)).view(np.uint64)
    offsets = np.append(
        0, np.cumsum(np.searchsorted(_VARINT_LIMITS, remaining, "right") + 1)
    )
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        remaining = remaining[has_more] >> 7
        positions = positions[has_more] + 1
    return _to_binary_array(data, offsets[segment_starts])


def unpack_varints(packed: pa.ChunkedArray) -> np.ndarray:
    """Decode the zigzag varints of all segments into one array of signed 64-bit integers."""
    data = _concat_bytes(packed)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.uint64)
    pending = np.arange(len(positions))
    while len(pending):
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
        values[pending] = values[pending] << 7 | data[positions] & 127
    return (values >> 1).view(np.int64) ^ -(values & 1).view(np.int64)


def _to_binary_array(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers).cast(
        pa.binary()
    )


def _concat_bytes(packed: pa.ChunkedArray) -> np.ndarray:
    combined = pa.concat_arrays(packed.chunks)
    return np.frombuffer(combined.buffers()[2], np.uint8, combined.total_values_length)
