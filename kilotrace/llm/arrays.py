"""Ragged arrays and hashes for the steps that run inside tasks.

A ragged array is a flat array of values with ``offsets``: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """The row that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + length - 1`` of every range, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_unchecked(
    values: np.ndarray, places: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """``values[places]`` for places that are known to be in range, without the cost of checking each."""
    return values.take(places, 0, out, "clip")


def take_ranges(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The values at the positions of :func:`ranges`, copied a range at a time."""
    return (
        pa.LargeListViewArray.from_arrays(starts, lengths, values).flatten().to_numpy()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the maximal runs of true values start, and where they stop (exclusive)."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of number lists, in which null counts as empty."""
    lengths = pc.list_value_length(lists).fill_null(0)
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False), lengths_to_offsets(
        lengths.to_numpy()
    )


def interleave(
    chosen: np.ndarray, if_chosen: pa.Array, otherwise: pa.Array
) -> pa.Array:
    """Put rows that were parted by the mask ``chosen`` back in their order."""
    places = (
        np.where(chosen, np.cumsum(chosen), len(if_chosen) + np.cumsum(~chosen)) - 1
    )
    return pa.concat_arrays([if_chosen, otherwise]).take(places)


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def from_binary(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a column of text or binary values without nulls."""
    texts = texts.cast(pa.large_binary())
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def pack_ids(lists: pa.ListArray) -> pa.BinaryArray:
    """Each list of token ids as little-endian unsigned 32-bit integers, the form that trainers map into memory."""
    ids, offsets = from_lists(lists)
    return to_binary(ids.astype("<u4").view(np.uint8), 4 * offsets)


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``limit`` bytes or list items in a column, or else a single row."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        offsets = lengths_to_offsets(length(batch[column]).fill_null(0).to_numpy())
        start = 0
        while start < len(batch):
            stop = max(
                start + 1, np.searchsorted(offsets, offsets[start] + limit, "right") - 1
            )
            yield batch.slice(start, stop - start)
            start = stop


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values in which every input bit reaches both halves."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string. Every distinct string is hashed once."""
    encoded = strings.cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return hashes[encoded.indices.to_numpy()]
