"""A fixed-capacity hash table that maps short text segments to their token ids, with vectorized lookups."""

import numpy as np
import pyarrow as pa

from kilotrace.llm.arrays import from_binary, from_lists, take_unchecked, mix_hash64

# A key is 16 bytes: the zero-padded segment followed by its length, so equal keys imply equal segments.
_KEY_BYTES = 16
MAX_SEGMENT_BYTES = _KEY_BYTES - 1
_MASKS = (255 * np.tri(_KEY_BYTES + 1, _KEY_BYTES, -1, np.uint8)).view(np.uint64)
_MAX_PROBES = 8
_IDS_PER_ENTRY = 6
# Small enough to keep intermediate arrays in the CPU cache.
_SEGMENT_BATCH_SIZE = 1 << 14


class SegmentHashTable:
    """Cache of up to ``capacity`` segments, at about 55 bytes each. Entry indices start at 1; 0 means not found."""

    def __init__(self, capacity: int):
        self._slot_bits = (2 * capacity).bit_length()
        self._slots = np.zeros((1 << self._slot_bits) + _MAX_PROBES, np.int32)
        self._keys = np.zeros((capacity + 1, 2), np.uint64)
        self._offsets = np.zeros(capacity + 2, np.int32)
        self._ids = np.zeros(capacity * _IDS_PER_ENTRY, np.int32)
        self._next = 1

    def find(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the entry index of each segment in a ragged byte array, or 0 for a cache miss."""
        entries = np.empty(len(offsets) - 1, np.int32)
        for start in range(0, len(entries), _SEGMENT_BATCH_SIZE):
            stop = start + _SEGMENT_BATCH_SIZE
            entries[start:stop] = self._find_keys(
                _pack_segment_keys(data, offsets[start : stop + 1])
            )
        return entries

    def ids(
        self, entries: np.ndarray, fallback: pa.ListArray, fallback_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the entries' token ids as a ragged array. The n-th cache miss uses ``fallback[fallback_rows[n]]``."""
        fallback_ids, fallback_offsets = from_lists(fallback)
        n_used = self._offsets[self._next]
        values = _append_to_buffer(self._ids, n_used, fallback_ids)
        bounds = _append_to_buffer(self._offsets, self._next, n_used + fallback_offsets)
        rows = entries.copy()
        rows[entries == 0] = self._next + fallback_rows

        ids = [values[:0]]
        offsets = np.zeros(len(rows) + 1, np.int64)
        for batch_start in range(0, len(rows), _SEGMENT_BATCH_SIZE):
            batch = rows[batch_start : batch_start + _SEGMENT_BATCH_SIZE].astype(
                np.intp
            )
            starts = take_unchecked(bounds, batch).astype(np.intp)
            stops = take_unchecked(bounds[1:], batch).astype(np.intp)
            ends = np.cumsum(stops - starts)
            # Gather indices increase by one within a segment and jump at segment boundaries.
            deltas = np.ones(ends[-1] + 1, np.intp)
            deltas[0] = starts[0]
            np.add.at(deltas, ends[:-1], starts[1:] - stops[:-1])
            ids.append(take_unchecked(values, np.cumsum(deltas[:-1])))
            np.add(
                ends,
                offsets[batch_start],
                out=offsets[batch_start + 1 : batch_start + 1 + len(batch)],
            )
        return np.concatenate(ids), offsets

    def add(self, segments: pa.Array, ids: pa.ListArray) -> None:
        """Insert as many segments as fit, clearing the table first if they would overflow it.

        Segments must be distinct and at most ``MAX_SEGMENT_BYTES`` long.
        """
        values, offsets = from_lists(ids)
        if self._next + len(ids) > len(self._keys) or self._offsets[
            self._next
        ] + offsets[-1] > len(self._ids):
            self._slots.fill(0)
            self._next = 1
        count = (
            min(np.searchsorted(offsets, len(self._ids), "right"), len(self._keys)) - 1
        )
        first_entry = self._next
        n_used = self._offsets[self._next]
        keys = _pack_segment_keys(*from_binary(segments[:count]))
        self._next += count
        self._keys[first_entry : self._next] = keys
        self._offsets[first_entry : self._next + 1] = n_used + offsets[: count + 1]
        self._ids[n_used : n_used + offsets[count]] = values[: offsets[count]]

        entries = np.arange(first_entry, self._next)
        slots = self._first_slots(keys)
        for _ in range(_MAX_PROBES):
            is_free = self._slots[slots] == 0
            self._slots[slots[is_free]] = entries[is_free]
            has_collision = self._slots[slots] != entries
            entries = entries[has_collision]
            slots = slots[has_collision] + 1

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            mix_hash64(mix_hash64(keys[:, 0]) + keys[:, 1]) >> 64 - self._slot_bits
        ).view(np.int64)

    def _find_keys(self, keys: np.ndarray) -> np.ndarray:
        slots = self._first_slots(keys)
        entries = take_unchecked(self._slots, slots)
        unmatched = self._mismatches(entries, keys)
        for probe in range(1, _MAX_PROBES):
            unmatched = unmatched[entries[unmatched] != 0]
            if not len(unmatched):
                break
            entries[unmatched] = take_unchecked(self._slots, slots[unmatched] + probe)
            unmatched = unmatched[
                self._mismatches(entries[unmatched], take_unchecked(keys, unmatched))
            ]
        entries[unmatched] = 0
        return entries

    def _mismatches(self, entries: np.ndarray, keys: np.ndarray) -> np.ndarray:
        halves_differ = take_unchecked(self._keys, entries) != keys
        return np.flatnonzero(halves_differ.view(np.uint16) != 0)


def _append_to_buffer(
    buffer: np.ndarray, n_used: int, values: np.ndarray
) -> np.ndarray:
    """Return ``buffer[:n_used]`` followed by ``values``, writing in place if the buffer has enough spare capacity."""
    if n_used + len(values) > len(buffer):
        return np.concatenate([buffer[:n_used], values])
    buffer[n_used : n_used + len(values)] = values
    return buffer[: n_used + len(values)]


def _pack_segment_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Pack each segment into two 64-bit integers. Oversized segments get a sentinel length that matches no entry."""
    padded = np.append(data[offsets[0] : offsets[-1]], np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(
        len(padded) - _KEY_BYTES + 1, f"V{_KEY_BYTES}", padded, strides=(1,)
    )
    lengths = np.minimum(np.diff(offsets), _KEY_BYTES)
    keys = windows[offsets[:-1] - offsets[0]].view(np.uint64).reshape(-1, 2)
    keys &= take_unchecked(_MASKS, lengths)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
