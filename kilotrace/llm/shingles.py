"""Word shingles and MinHash signatures for a batch of texts.

Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle width
produces a single shingle containing all its words; a text without words produces none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from kilotrace.llm.arrays import (
    hash_strings,
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
    run_start_mask,
    mix_hash64,
    to_binary,
    to_lists,
)


def _build_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return one row of word ids per shingle (padded with -1), the per-text offsets, and the word dictionary."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    words = tokens.flatten().filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[tokens.offsets.to_numpy()]
    lengths = np.diff(offsets)
    padded = np.insert(words.indices.to_numpy(), np.repeat(offsets[1:], width), -1)
    counts = np.maximum(lengths - width + 1, np.minimum(lengths, 1))
    starts = expand_ranges(offsets[:-1] + width * np.arange(len(texts)), counts)
    return (
        sliding_window_view(padded, width)[starts],
        lengths_to_offsets(counts),
        words.dictionary,
    )


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle ids as a ragged array. Ids are collision-free within the batch."""
    shingles, offsets, _ = _build_shingles(texts, width)
    shingle_bytes = to_binary(
        shingles.ravel().view(np.uint8),
        np.arange(len(shingles) + 1) * width * shingles.itemsize,
    )
    keys = np.sort(
        offsets_to_row_indices(offsets) << 32
        | shingle_bytes.dictionary_encode().indices.to_numpy()
    )
    keys = keys[run_start_mask(keys)]
    return keys & 0xFFFFFFFF, np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def sketch(texts: pa.Array, width: int, n_permutations: int) -> dict[str, pa.Array]:
    """Return each text's ``n_shingles``, a 128-bit ``digest`` of its shingle set, and its MinHash ``signature``.

    The signature is empty for texts without shingles.
    """
    shingles, offsets, words = _build_shingles(texts, width)
    word_hashes = np.append(hash_strings(words), np.uint64(1))
    hashes = np.zeros(len(shingles), np.uint64)
    for word_ids in shingles.T:
        hashes = mix_hash64(hashes + word_hashes[word_ids])

    sizes, digests = [], []
    for start, stop in pairwise(offsets):
        shingle_hashes = np.sort(hashes[start:stop])
        shingle_hashes = shingle_hashes[run_start_mask(shingle_hashes)]
        sizes.append(len(shingle_hashes))
        digests.append(xxh3_128_digest(shingle_hashes))

    has_shingles = np.diff(offsets) > 0
    signatures = np.empty((has_shingles.sum(), n_permutations), np.uint64)
    for permutation in range(n_permutations):
        permuted = hashes * np.uint64(xxh3_64_intdigest(b"", seed=permutation) | 1)
        signatures[:, permutation] = np.minimum.reduceat(
            permuted, offsets[:-1][has_shingles]
        )
    return {
        "n_shingles": pa.array(sizes, pa.int64()),
        "digest": pa.array(digests, pa.binary()),
        "signature": to_lists(
            signatures.ravel().view(np.int64),
            lengths_to_offsets(has_shingles * n_permutations),
        ),
    }
