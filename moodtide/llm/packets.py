"""Pack small integer records into one binary value per destination to reduce shuffle size."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from moodtide.llm.batches import (
    to_binary_array,
    to_bytes_and_offsets,
    iter_chunk_slices,
    sizes_to_offsets,
    run_start_mask,
)

_MORE, _DIGIT = 0x80, 0x7F
_VARINT_PAYLOAD_BITS = 7


def pack(records: np.ndarray, destinations: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """Return distinct destinations and their columns of ``records`` as LEB128 varints. Destinations must be sorted."""
    values = records.T.ravel()
    lengths = np.ones(len(values), np.uint8)
    active_indices = np.flatnonzero(values >= _MORE)
    continuation_bytes = []
    remaining = values[active_indices]
    while len(active_indices):
        remaining = remaining >> _VARINT_PAYLOAD_BITS
        lengths[active_indices] += 1
        continuation_bytes.append((active_indices, remaining.astype(np.uint8)))
        unfinished = np.flatnonzero(remaining >= _MORE)
        active_indices = active_indices[unfinished]
        remaining = remaining[unfinished]
    offsets = sizes_to_offsets(lengths)
    data = np.empty(offsets[-1], np.uint8)
    data[offsets[:-1]] = values.astype(np.uint8)
    for byte_offset, (indices, byte_values) in enumerate(continuation_bytes, 1):
        data[offsets[indices] + byte_offset] = byte_values
    data |= _MORE
    data[offsets[1:] - 1] ^= _MORE
    run_starts = np.flatnonzero(run_start_mask(destinations))
    return destinations[run_starts], to_binary_array(
        data, offsets[np.append(run_starts * len(records), len(values))]
    )


def unpack(packets: pa.Array, n_fields: int) -> np.ndarray:
    """Decode the packets into a single matrix with one column per record."""
    data, _ = to_bytes_and_offsets(packets)
    positions = np.append(0, np.flatnonzero(data < _MORE) + 1)[:-1]
    byte_values = data[positions]
    values = (byte_values & _DIGIT).astype(np.int64)
    active_indices = np.flatnonzero(byte_values >= _MORE)
    shift = 0
    positions = positions[active_indices]
    while len(active_indices):
        positions = positions + 1
        shift = shift + _VARINT_PAYLOAD_BITS
        byte_values = data[positions]
        values[active_indices] |= (byte_values & _DIGIT).astype(np.int64) << shift
        unfinished = np.flatnonzero(byte_values >= _MORE)
        active_indices = active_indices[unfinished]
        positions = positions[unfinished]
    return np.ascontiguousarray(values.reshape(-1, n_fields).T)


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches with about ``max_bytes`` of packet data in ``column``."""
    buffered, n_bytes = [], 0
    for batch in batches:
        for chunk in iter_chunk_slices(batch[column], max_bytes // 4, len(batch)):
            buffered.append(batch[chunk])
            n_bytes += pc.sum(pc.binary_length(buffered[-1][column])).as_py()
            if n_bytes >= max_bytes:
                yield pa.concat_batches(buffered)
                buffered, n_bytes = [], 0
    if buffered:
        yield pa.concat_batches(buffered)
