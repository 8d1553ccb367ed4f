"""Pre-tokenization for byte-level BPE: split text into words so that each distinct word is encoded only once."""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kilotrace.llm.arrays import (
    from_binary,
    from_lists,
    interleave,
    to_binary,
    to_lists,
)
from kilotrace.llm.stretch_table import MAX_SEGMENT_BYTES, SegmentHashTable

# The split pattern of the public 50k byte-level vocabularies. BPE merges never cross match boundaries.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MULTIBYTE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_REMEMBERED_BYTES = 48 * 1024**2
_PAGE_BYTES = 4 * 1024**2
_MAX_INDEXED_SEGMENTS = 1_500_000
_SCAN_BYTES = 64 * 1024


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` env variable)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def mark_safe_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark bytes at which ``SPLIT_PATTERN`` always starts a match, regardless of context.

    These are a space followed by non-whitespace, and a period, comma or newline after a lowercase letter.
    Matching the segments between these boundaries is equivalent to matching the whole text.
    """
    is_boundary = np.zeros(len(data), bool)
    next_is_non_space = data[1:] > ord(" ")
    for lead_byte in _MULTIBYTE_SPACE_LEAD_BYTES:
        next_is_non_space &= data[1:] != lead_byte
    is_boundary[:-1] = (data[:-1] == ord(" ")) & next_is_non_space
    ends_word = (
        (data[1:] == ord(".")) | (data[1:] == ord(",")) | (data[1:] == ord("\n"))
    )
    is_boundary[1:] |= ends_word & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    return is_boundary


def mark_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Mark additional safe boundaries between Latin-1 letters and adjacent ASCII digits, punctuation and newlines.

    No boundary follows an apostrophe, which may start a contraction, or whitespace other than a single newline.
    """
    is_letter = (data | 0x20) - ord("a") < 26
    is_ascii = data < 0x80
    # U+00C0 to U+00FF share a UTF-8 lead byte, and all except U+00D7 and U+00F7 are letters.
    is_accented = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[:-1] |= is_accented
    is_letter[1:] |= is_accented
    is_ascii_non_space = is_ascii & (data > ord(" "))
    is_separator = is_ascii_non_space & ~is_letter & (data != ord("'"))
    is_separator[1:] |= is_ascii_non_space[:-1] & (data[1:] == ord("\n"))
    is_boundary = np.zeros(len(data), bool)
    is_boundary[1:] = (is_letter[:-1] & is_ascii[1:] & ~is_letter[1:]) | (
        is_separator[:-1] & is_letter[1:]
    )
    return is_boundary


class SegmentEncoder:
    """Encodes texts segment by segment, with a bounded cache of segments and their token ids.

    ``encode`` maps an array of strings to one list of 32-bit token ids per string. The cache is stored in
    pages, so inserts and lookups need extra memory for one page rather than a copy of the entire cache.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray]):
        self._encode = encode
        self._pages: list[pa.RecordBatch] = []

    def __call__(self, texts: pa.Array, skip_split: np.ndarray) -> pa.ListArray:
        """Return the token ids of each text. Texts flagged in ``skip_split`` are encoded as a single segment."""
        data, offsets = from_binary(texts)
        is_boundary = np.append(
            self._cuts(data) & np.repeat(~skip_split, np.diff(offsets)), False
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = self._ids_between(data, boundaries)
        return to_lists(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        return mark_safe_boundaries(data)

    def _ids_between(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        segments = to_binary(data, boundaries).dictionary_encode()
        return from_lists(self._look_up(segments.dictionary).take(segments.indices))

    def _look_up(self, distinct_segments: pa.Array) -> pa.ListArray:
        if sum(page.nbytes for page in self._pages) > _REMEMBERED_BYTES:
            self._pages.clear()
        hit_indices = [np.zeros(0, np.int32)]
        ids = [pa.array([], pa.list_(pa.int32()))]
        for page in self._pages:
            segment_indices = pc.index_in(page["stretch"], distinct_segments)
            matched_rows = pc.indices_nonzero(segment_indices.is_valid())
            hit_indices.append(segment_indices.take(matched_rows).to_numpy())
            ids.append(page["ids"].take(matched_rows))
        miss_indices = np.delete(
            np.arange(len(distinct_segments)), np.concatenate(hit_indices)
        )
        if len(miss_indices):
            new_segments = distinct_segments.take(miss_indices)
            ids.append(self._encode(new_segments.cast(pa.string())))
            self._remember(pa.record_batch({"stretch": new_segments, "ids": ids[-1]}))
        return pa.concat_arrays(ids).take(
            np.argsort(np.concatenate([*hit_indices, miss_indices]))
        )

    def _remember(self, page: pa.RecordBatch) -> None:
        if self._pages and self._pages[-1].nbytes < _PAGE_BYTES:
            page = pa.concat_batches([self._pages.pop(), page])
        self._pages.append(page)


class IndexedSegmentEncoder(SegmentEncoder):
    """Trades memory for speed by caching short segments in a hash table of about 80 MB, and only long ones in pages.

    Pages are fully scanned for every batch, whereas hash table lookups take constant time.
    Texts are also split more finely, which yields more short segments and fewer cache misses.
    """

    def __init__(
        self,
        encode: Callable[[pa.Array], pa.ListArray],
        capacity: int = _MAX_INDEXED_SEGMENTS,
    ):
        super().__init__(encode)
        self._table = SegmentHashTable(capacity)

    def _cuts(self, data: np.ndarray) -> np.ndarray:
        # Each chunk fits in the CPU cache. Missing a boundary between two chunks only makes a segment longer.
        chunks = np.split(data, range(_SCAN_BYTES, len(data), _SCAN_BYTES))
        return np.concatenate(
            [
                mark_safe_boundaries(chunk) | mark_word_boundaries(chunk)
                for chunk in chunks
            ]
        )

    def _ids_between(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        entries = self._table.find(data, boundaries)
        miss_indices = np.flatnonzero(entries == 0)
        misses = to_binary(data, boundaries).take(miss_indices).dictionary_encode()
        is_short = pc.binary_length(misses.dictionary).to_numpy() <= MAX_SEGMENT_BYTES
        new_segments = misses.dictionary.filter(is_short)
        new_ids = self._encode(new_segments.cast(pa.string()))
        long_ids = self._look_up(misses.dictionary.filter(~is_short))
        ids, offsets = self._table.ids(
            entries, interleave(is_short, new_ids, long_ids), misses.indices.to_numpy()
        )
        self._table.add(new_segments, new_ids)
        return ids, offsets
