"""Pack many rows of small integers into one binary value to reduce per-row shuffle overhead.

Integers are encoded as zigzag varints, seven bits per byte. Packed values can be concatenated, so
any number of them can be encoded or decoded in a few vectorized operations, with no extra cost
for small ones.
"""

import numpy as np
import pyarrow as pa

_CONTINUATION_BIT = 0x80


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split `data` into binary values at `starts`, given as element indices, not byte offsets."""
    offsets = (np.append(starts, len(data)) * data.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def join_bytes(blobs: pa.Array, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(blobs.to_numpy(zero_copy_only=False)), dtype)


def pack_rows(rows: np.ndarray, group_starts: np.ndarray) -> pa.Array:
    """Encode a 2D int64 array as one binary value per group of rows, split at `group_starts`."""
    values = rows.ravel()
    zigzag = ((values << 1) ^ (values >> 63)).view(np.uint64)
    byte_lengths = np.ones(len(zigzag), np.uint8)
    for bits in range(7, int(zigzag.max(initial=0)).bit_length(), 7):
        byte_lengths += zigzag >= 2**bits
    offsets = np.append(0, np.cumsum(byte_lengths, dtype=np.int64))
    encoded = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(zigzag):
        has_more = zigzag >= _CONTINUATION_BIT
        encoded[positions] = zigzag.astype(np.uint8) | has_more * np.uint8(
            _CONTINUATION_BIT
        )
        remaining = np.flatnonzero(has_more)
        positions = positions[remaining] + 1
        zigzag = zigzag[remaining] >> 7
    return split_bytes(encoded, offsets[group_starts * rows.shape[1]])


def unpack_rows(blobs: pa.Array, num_columns: int) -> np.ndarray:
    """Decode `blobs` into a single 2D array, preserving row order."""
    encoded = join_bytes(blobs, np.uint8)
    positions = np.flatnonzero(encoded < _CONTINUATION_BIT)
    zigzag = encoded[positions].astype(np.uint64)
    active_indices = np.arange(len(positions))
    while len(active_indices):
        # Index -1 wraps around to the last byte, which never has the continuation bit set.
        remaining = np.flatnonzero(encoded[positions - 1] >= _CONTINUATION_BIT)
        active_indices = active_indices[remaining]
        positions = positions[remaining] - 1
        zigzag[active_indices] = (
            zigzag[active_indices] << 7 | encoded[positions] - _CONTINUATION_BIT
        )
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(np.int64).reshape(-1, num_columns)
