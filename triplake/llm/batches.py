"""Executor-side helpers for splitting Arrow batches into size-limited chunks and flattening text into numpy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for vectorized operations on a chunk to stay in the CPU cache.
CHUNK_BYTES = 1 << 18
# Fibonacci hashing multiplier (2^64 / golden ratio, odd) that spreads any input across the high bits.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def as_bytes(texts: pa.Array) -> pa.BinaryArray:
    """Cast texts to UTF-8 bytes, replacing nulls with empty values."""
    return pc.fill_null(texts.cast(pa.binary()), b"")


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit each text."""
    texts = as_bytes(texts)
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a binary array by splitting `data` at the element offsets in `bounds`."""
    byte_offsets = (bounds * data.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def flatten_lists(lists: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened elements and the offsets that delimit each list. Null lists are treated as empty."""
    return lists.flatten(), lengths_to_offsets(
        pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def struct_array(**fields: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_words(texts: pa.Array) -> tuple[pa.StringArray, np.ndarray]:
    """Split texts on ASCII whitespace and return the words with the index of each word's source text."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    words, offsets = flatten_lists(word_lists)
    non_empty = pc.binary_length(words).to_numpy() > 0
    return words.filter(non_empty), offsets_to_parent_indices(offsets)[non_empty]


def lookup_indices(distinct_values: pa.Array, lookup_values: pa.Array) -> np.ndarray:
    """Return each distinct value's index in `lookup_values`, or -1. The hash table holds only `distinct_values`."""
    matches = pc.fill_null(pc.index_in(lookup_values, distinct_values), -1).to_numpy()
    indices = np.full(len(distinct_values), -1)
    indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
    return indices


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment containing each element, given the segment offsets."""
    return np.repeat(np.arange(len(bounds) - 1, dtype=np.int32), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def split_segments(bounds: np.ndarray, max_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Split segments into chunks of at most `max_size`. Return chunk offsets and segment offsets into the chunks."""
    chunk_counts = -(-np.diff(bounds) // max_size)
    starts = np.repeat(bounds[:-1], chunk_counts) + max_size * concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    return np.append(starts, bounds[-1]), lengths_to_offsets(chunk_counts)


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    change_indices = np.flatnonzero(values[1:] != values[:-1]) + 1
    return (
        np.concatenate([[0], change_indices, [len(values)]])
        if len(values)
        else np.zeros(1, np.int64)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position as a little-endian uint64, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply one round of xorshift-multiply mixing to 64-bit hashes."""
    return (hashes ^ (hashes >> 32)) * GOLDEN_RATIO_64


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `max_size`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def value_sizes(values: pa.Array) -> np.ndarray:
    """Return each text's byte length or each list's element count, plus one so empty values have nonzero size."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return pc.fill_null(length_fn(values), 0).to_numpy() + 1


def chunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, max_size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most roughly `max_size` bytes of `column`."""
    for batch in batches:
        for row_slice in slice_by_size(value_sizes(batch[column]), max_size):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no key spans multiple batches. The input must be sorted by the numeric `key_col`."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = (
            find_run_offsets(batch[key_col].to_numpy())[-2] if len(batch) else 0
        )
        if last_group_start:
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if any(len(batch) for batch in pending):
        yield pa.concat_batches(pending)
