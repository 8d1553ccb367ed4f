"""Suffix array construction for one shard using SA-IS (Nong, Zhang and Chan, 2009), and its permuted LCP array."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

_UNFILLED = -1
_COMPARE_BATCH_SIZE = 16


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The input must end with a unique 0 sentinel."""
    if len(symbols) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)

    partially_sorted = _induced_sort(symbols, is_s_type, lms_positions)
    lms_index = np.cumsum(is_lms, dtype=np.int32) - 1
    order = lms_index[partially_sorted[is_lms[partially_sorted]]]
    order = _break_ties(_rank_lms_substrings(symbols, lms_positions, order), order)
    return _induced_sort(symbols, is_s_type, lms_positions[order])


def _break_ties(ranks: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Recursively refine the order of leftmost S-type (LMS) substrings into the order of LMS suffixes.

    A unique rank decides any comparison, so the reduced string only needs duplicate ranks and the rank after each.
    """
    is_duplicate = (np.bincount(ranks) > 1)[ranks]
    if not is_duplicate.any():
        return order
    in_reduced = is_duplicate | np.roll(is_duplicate, 1)
    in_reduced[-1] = True
    dense_ranks = np.cumsum(np.bincount(ranks[in_reduced]) > 0) - 1
    reduced = dense_ranks.astype(np.min_scalar_type(dense_ranks[-1]))[ranks[in_reduced]]
    order[in_reduced[order]] = np.flatnonzero(in_reduced)[suffix_array(reduced)]
    return order


def _classify_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes (smaller than the next). A run of equal symbols takes its last one's type."""
    run_ends = np.flatnonzero(symbols[:-1] != symbols[1:])
    run_is_s_type = symbols[run_ends] < symbols[run_ends + 1]
    return np.append(np.repeat(run_is_s_type, np.diff(run_ends, prepend=-1)), True)


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Assign dense ranks to the LMS substrings, given their sorted order. Equal substrings share a rank."""
    starts = lms_positions[order]
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]
    differs = np.ones(len(order), np.int32)
    pending = np.flatnonzero(lengths[1:] == lengths[:-1]) + 1
    offset = 0
    while len(pending):
        pending = pending[
            symbols[starts[pending] + offset] == symbols[starts[pending - 1] + offset]
        ]
        at_end = lengths[pending] == offset
        differs[pending[at_end]] = 0
        pending, offset = pending[~at_end], offset + 1
    sorted_ranks = np.cumsum(differs) - 1
    ranks = np.empty(len(order), np.min_scalar_type(sorted_ranks[-1]))
    ranks[order] = sorted_ranks
    return ranks


def _induced_sort(
    symbols: np.ndarray, is_s_type: np.ndarray, lms_suffixes: np.ndarray
) -> np.ndarray:
    """Induce L-type suffixes from the LMS suffixes in a forward scan, then S-type suffixes in a backward scan."""
    sizes = np.bincount(symbols)
    n_s_type = np.bincount(symbols[is_s_type], minlength=len(sizes))
    ends = np.cumsum(sizes)
    is_s_slot = np.repeat(
        np.tile([False, True], len(sizes)),
        np.stack([sizes - n_s_type, n_s_type], 1).ravel(),
    )

    # Suffix 0 has no predecessor to induce, so it is a safe placeholder for slots that the first scan skips.
    slots = np.where(is_s_slot, np.int32(0), np.int32(_UNFILLED))
    _append_to_buckets(slots, ends - n_s_type, symbols, lms_suffixes)
    _scan(slots, ends - sizes, symbols, np.concatenate([[False], ~is_s_type[:-1]]))
    slots[1:][is_s_slot[1:]] = _UNFILLED
    _scan(
        slots[::-1],
        len(slots) - ends,
        symbols,
        np.concatenate([[False], is_s_type[:-1]]),
    )
    return slots


def _scan(
    slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray, should_induce: np.ndarray
) -> None:
    """Scan the slots in order, appending the predecessor of each ``should_induce`` suffix to its bucket.

    All slots before the next unfilled one are final, so they are processed as one vectorized chunk.
    """
    position, chunk_size = 0, 1024
    while position < len(slots):
        chunk = slots[position : position + chunk_size]
        gap = chunk.argmin()
        if chunk[gap] == _UNFILLED:
            chunk = chunk[:gap]
        position = position + len(chunk)
        chunk_size = min(2 * len(chunk) + 1024, 1 << 16)
        _append_to_buckets(slots, heads, symbols, chunk[should_induce[chunk]] - 1)


def _append_to_buckets(
    slots: np.ndarray, heads: np.ndarray, symbols: np.ndarray, suffixes: np.ndarray
) -> None:
    if not len(suffixes):
        return
    buckets = symbols[suffixes]
    order = buckets.argsort(kind="stable")
    buckets = buckets[order]
    offsets = np.concatenate(
        [[0], (buckets[1:] != buckets[:-1]).nonzero()[0] + 1, [len(buckets)]]
    )
    bucket_ids = buckets[offsets[:-1]]
    counts = offsets[1:] - offsets[:-1]
    slots[
        (heads[bucket_ids] - offsets[:-1]).repeat(counts) + np.arange(len(buckets))
    ] = suffixes[order]
    heads[bucket_ids] += counts


def permuted_lcp(symbols: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its suffix array predecessor, in text order.

    If both suffixes are preceded by the same symbol, the LCP is the previous value minus 1, so only the
    remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    prev_suffix = np.empty_like(suffixes)
    prev_suffix[suffixes] = np.roll(suffixes, 1)
    prev_symbol = np.roll(symbols, 1)
    pending = np.flatnonzero(prev_symbol != prev_symbol[prev_suffix])
    windows = sliding_window_view(
        np.pad(symbols, (0, _COMPARE_BATCH_SIZE)), _COMPARE_BATCH_SIZE
    )

    match_ends = np.zeros(len(symbols), np.int32)
    offset = 0
    match_ends[-1] = len(symbols) - 1
    while len(pending):
        mismatch = windows[pending + offset] != windows[prev_suffix[pending] + offset]
        first_mismatch = mismatch.argmax(axis=1)
        match_ends[pending] = pending + offset + first_mismatch
        pending = pending[(first_mismatch == 0) & ~mismatch[:, 0]]
        offset = offset + _COMPARE_BATCH_SIZE
    return np.maximum.accumulate(match_ends) - np.arange(len(symbols), dtype=np.int32)
