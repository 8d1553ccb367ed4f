"""Corpus-wide exact substring deduplication using sharded suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. Its *anchor* (minimizer) is the minimum hash of its shorter
fixed-length substrings, so equal windows have equal anchors. A *fragment* is a run of consecutive windows with
the same anchor. Fragments are sharded by anchor, which puts all occurrences of a window in one suffix array.
Hashes are only used to partition fragments and filter out unique windows; equality is checked on the bytes.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from kilotrace.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    split_batches,
    expand_ranges,
    offsets_to_row_indices,
    run_start_mask,
    mix_hash64,
    take_ranges,
    to_binary,
    to_lists,
    find_true_runs,
)
from kilotrace.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    get_reducer_id,
    build_reply_packets,
    save_blocks,
    to_packets,
    unpack,
)
from kilotrace.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    materialize,
)
from kilotrace.llm.suffix_array import permuted_lcp, suffix_array
from kilotrace.operators.joins import lookup_join

_CHUNK_BYTES = 2 * 1024**2
# Windows per batch, sized so that their hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 32 * 1024
_WINDOWS_PER_PIECE = 256
_WORD = 8
_SEPARATOR = 1
_HASH_BASE = 0xD6E8FEB86659FD93
_LOCATION_SCHEMA = "doc_id long, text_hash int, start int"
_FRAGMENT_SCHEMA = f"{_LOCATION_SCHEMA}, stop int, text binary, anchor long"


class _Fragments(NamedTuple):
    """Window ranges in concatenated texts. A fragment can have internal duplicates only if its anchor ``recurs`` in it."""

    rows: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


def remove_repeated_passages(
    documents: DataFrame,
    min_bytes: int = 100,
    shard_bytes: int = 1 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that also occurs earlier.

    Earlier means in a document with a smaller ``doc_id``, or at a smaller offset in the same document. Matches
    may overlap, never cross documents, and are computed on the original input. Returns one row per input row:
    ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed ranges as ``start`` and exclusive ``stop``) and
    ``kept``, the remaining bytes, which may begin or end inside a multi-byte character.

    Null text is treated as empty, and null ids sort first. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered by their hash.

    Each shard holds about ``shard_bytes``, and its task needs roughly 60 times that in memory. Full texts are
    never shuffled: they stay in blocks of ``block_bytes``, and the detected ranges are joined back to them.
    """
    if min_bytes < _WORD:
        raise ValueError(f"min_bytes must be at least {_WORD}")
    blocks, n_blocks = save_blocks(
        select_keyed_documents(documents, monotonically_increasing_id().alias("row")),
        block_bytes,
    )
    anchor_lengths = sorted(
        {max(_WORD, min_bytes * percent // 100) for percent in (32, 64, 88, 100)}
    )

    skew_threshold = block_bytes // (8 * min_bytes)
    candidates = materialize(
        _find_candidate_ranges(
            blocks.drop("row"), n_blocks, min_bytes, anchor_lengths[0], skew_threshold
        )
    )
    shards = _assign_shards(
        candidates.filter("text IS NOT NULL"), min_bytes, anchor_lengths, shard_bytes
    )

    def find_first_in_shard(shard: pa.Table) -> pa.Table:
        return _find_first_occurrences(shard, min_bytes)

    def deduplicate_block(block: pa.Table, block_ranges: pa.Table) -> pa.Table:
        row_ranges = block_ranges.take(pc.index_in(block["row"], block_ranges["row"]))
        annotated = block.append_column("suspect", row_ranges["suspect"]).append_column(
            "first", row_ranges["first"]
        )
        return pa.Table.from_batches(
            _remove_duplicate_ranges(annotated.to_batches(), min_bytes)
        )

    # Shards are small but slow to sort, so Spark must not coalesce their partitions by size.
    shards = shards.repartition(
        max(n_blocks, documents.sparkSession.sparkContext.defaultParallelism), "shard"
    )
    first_occurrences = shards.groupBy("shard").applyInArrow(
        find_first_in_shard, f"{_LOCATION_SCHEMA}, stop int"
    )
    ranges = lookup_join(
        _merge_ranges_by_document(candidates, "suspect"),
        _merge_ranges_by_document(first_occurrences, "first"),
        DOCUMENT_KEY_COLUMNS,
        "left",
    )
    ranges = materialize(
        lookup_join(blocks.drop("text"), ranges, DOCUMENT_KEY_COLUMNS).drop(
            *DOCUMENT_KEY_COLUMNS
        )
    )
    schema = "doc_id long, n_bytes long, spans array<struct<start: long, stop: long>>, kept binary"
    return (
        blocks.groupBy("block")
        .cogroup(ranges.groupBy("block"))
        .applyInArrow(deduplicate_block, schema)
    )


def _find_candidate_ranges(
    blocks: DataFrame,
    n_reducers: int,
    min_bytes: int,
    anchor_bytes: int,
    skew_threshold: int,
) -> DataFrame:
    """Return the window ranges that may be duplicated. ``text`` is null for exact copies of an earlier fragment.

    Only fragments whose anchor occurs more than once are shuffled. They are partitioned by anchor, except for
    skewed anchors (over ``skew_threshold`` occurrences), whose fragments are spread across all reducers.
    """

    def count_anchors(block: pa.Table) -> pa.Table:
        fragments = _pieces(*from_binary(block["text"]), min_bytes, anchor_bytes)
        anchors, counts = np.unique(
            np.append(fragments.anchors, fragments.anchors[fragments.recurs]),
            return_counts=True,
        )
        return to_packets(block, n_reducers, anchors, counts.astype(np.int32))

    def find_repeated_anchors(packets: pa.Table) -> pa.Table:
        _, indices = np.unique(unpack(packets["keys"]), return_inverse=True)
        counts = np.bincount(indices, unpack(packets["numbers"], np.int32))[indices]
        return build_reply_packets(packets, counts > skew_threshold, counts > 1)

    def route_fragments(block: pa.Table, packets: pa.Table) -> pa.Table:
        data, offsets = from_binary(block["text"])
        fragments = _pieces(data, offsets, min_bytes, anchor_bytes)
        indices = (
            pc.index_in(fragments.anchors, pa.array(unpack(packets["keys"])))
            .fill_null(-1)
            .to_numpy()
        )
        fragments = _Fragments(*(values[indices >= 0] for values in fragments))
        full_texts = block.append_column(
            "start", pa.array(np.zeros(len(block), np.int32))
        )
        passages = _extract_passages(
            full_texts,
            data,
            offsets,
            fragments.rows,
            fragments.starts,
            fragments.stops,
            min_bytes,
        )
        is_skewed = unpack(packets["numbers"], bool)[indices[indices >= 0]]
        reducer_ids = get_reducer_id(
            np.where(
                is_skewed,
                passages["text_hash"].to_numpy() + passages["start"],
                fragments.anchors,
            ),
            n_reducers,
        )
        return pa.table(
            passages
            | {
                "anchor": fragments.anchors,
                "recurs": fragments.recurs,
                "crowded": is_skewed,
                "desk": reducer_ids,
            }
        )

    def prefilter(fragments: pa.Table) -> pa.Table:
        return _prefilter_fragments(fragments, min_bytes)

    anchor_counts = (
        blocks.select("block", "text")
        .groupBy("block")
        .applyInArrow(count_anchors, PACKET_SCHEMA)
    )
    repeated_anchors = materialize(
        anchor_counts.groupBy("desk").applyInArrow(find_repeated_anchors, PACKET_SCHEMA)
    )
    schema = f"{_FRAGMENT_SCHEMA}, recurs boolean, crowded boolean, desk long"
    routed = (
        blocks.groupBy("block")
        .cogroup(repeated_anchors.groupBy("block"))
        .applyInArrow(route_fragments, schema)
    )
    by_reducer = routed.repartition(max(n_reducers, 1), "desk").groupBy("desk")
    return by_reducer.applyInArrow(
        prefilter, f"{_LOCATION_SCHEMA}, stop int, text binary"
    )


def _prefilter_fragments(fragments: pa.Table, min_bytes: int) -> pa.Table:
    """Return one reducer's duplicate fragments, without text, and the candidate ranges in its other fragments."""
    fragments = _sort_in_corpus_order(fragments)
    # Rows with the same id and text are one document, so their fragments must not count as duplicates of each other.
    location_keys = [
        fragments["doc_id"].is_null(),
        fragments["doc_id"].fill_null(0),
        fragments["text_hash"],
        fragments["start"],
    ]
    is_new_location = reduce(
        np.logical_or, (run_start_mask(column.to_numpy()) for column in location_keys)
    )
    text_ids = fragments["text"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_earliest = np.zeros(len(fragments), bool)
    is_earliest[np.unique(text_ids, return_index=True)[1]] = True

    columns = [*DOCUMENT_KEY_COLUMNS, "start", "stop"]
    is_skewed = fragments["crowded"].to_numpy()
    _, indices, anchor_counts = np.unique(
        fragments["anchor"].to_numpy()[is_earliest],
        return_inverse=True,
        return_counts=True,
    )
    is_candidate = is_earliest & ~is_skewed
    is_candidate[is_earliest] &= (anchor_counts[indices] > 1) | fragments[
        "recurs"
    ].to_numpy()[is_earliest]
    results = [fragments.select([*columns, "text"]).filter(is_earliest & is_skewed)]
    if is_candidate.any():
        candidates = fragments.filter(is_candidate)
        data, offsets = from_binary(candidates["text"])
        starts, stops = find_true_runs(
            _mark_candidate_windows(data, offsets, min_bytes)
        )
        rows = np.searchsorted(offsets, starts, "right") - 1
        results.append(
            pa.table(
                _extract_passages(
                    candidates, data, offsets, rows, starts, stops, min_bytes
                )
            )
        )
    return pa.concat_tables(
        [*results, fragments.select(columns).filter(is_new_location & ~is_earliest)],
        promote_options="default",
    )


def _sort_in_corpus_order(fragments: pa.Table) -> pa.Table:
    keys = [(name, "ascending") for name in (*DOCUMENT_KEY_COLUMNS, "start")]
    return fragments.take(pc.sort_indices(fragments, keys, null_placement="at_start"))


def _mark_candidate_windows(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> np.ndarray:
    """Return a per-byte mask marking the start of each window that shares its hash with another window."""
    windows = expand_ranges(offsets[:-1], np.diff(offsets) - min_bytes + 1)
    position_mask = np.uint64((1 << len(data).bit_length()) - 1)
    # Pack each position into the low bits of its hash, so a plain sort is enough to group equal hashes.
    packed = windows.astype(np.uint64)
    for chunk_start, chunk in _iter_overlapping_chunks(data, min_bytes):
        low, high = np.searchsorted(
            windows, [chunk_start, chunk_start + _HASH_BATCH_SIZE]
        )
        packed[low:high] |= (
            _substring_hashes(chunk, min_bytes)[windows[low:high] - chunk_start]
            & ~position_mask
        )
    packed.sort()
    matches = np.flatnonzero((packed[1:] ^ packed[:-1]) <= position_mask)
    is_candidate = np.zeros(len(data), bool)
    for indices in (matches, matches + 1):
        is_candidate[(packed[indices] & position_mask).view(np.int64)] = True
    return is_candidate


def _merge_ranges_by_document(ranges: DataFrame, output_column: str) -> DataFrame:
    """Collect each document's disjoint ranges as sorted boundaries (start, stop, ...), merging adjacent ranges."""
    boundaries = ranges.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set("start").alias("a"), collect_set("stop").alias("b")
    )
    return boundaries.selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        f"sort_array(concat(array_except(a, b), array_except(b, a))) AS {output_column}",
    )


def _assign_shards(
    passages: DataFrame, min_bytes: int, anchor_lengths: list[int], shard_bytes: int
) -> DataFrame:
    """Return the earliest occurrence of each distinct fragment, with its ``shard``.

    Duplicates are combined map-side before the shuffle. Fragments of skewed anchors, which would overload a shard,
    are split again using longer anchors. The longest anchor is the whole window, so every anchor eventually fits.
    """
    shardable_dfs, total_bytes = [], 0
    for anchor_bytes in anchor_lengths:
        split_fn = partial(
            _split_passages, min_bytes=min_bytes, anchor_bytes=anchor_bytes
        )
        grouped = passages.mapInArrow(split_fn, _FRAGMENT_SCHEMA).groupBy(
            "anchor", "text"
        )
        earliest = grouped.agg(
            F.min(struct(*DOCUMENT_KEY_COLUMNS, "start")).alias("place")
        )
        fragments = materialize(earliest.select("place.*", "anchor", "text"))

        anchor_sizes = fragments.groupBy("anchor").agg(
            F.sum(F.length("text")).alias("bytes")
        )
        skewed_anchors = materialize(
            anchor_sizes.filter(
                f"bytes > {shard_bytes // 4} AND {anchor_bytes < min_bytes}"
            ).drop("bytes")
        )
        total_bytes += fragments.selectExpr("coalesce(sum(length(text)), 0)").first()[0]
        if skewed_anchors.isEmpty():
            shardable_dfs.append(fragments)
            break
        shardable_dfs.append(
            lookup_join(fragments, skewed_anchors, ["anchor"], "left_anti")
        )
        passages = lookup_join(fragments, skewed_anchors, ["anchor"], "left_semi")
    shard = pmod(xxhash64("anchor"), lit(total_bytes // shard_bytes + 1))
    return reduce(DataFrame.union, shardable_dfs).select(
        shard.alias("shard"), *DOCUMENT_KEY_COLUMNS, "start", "text"
    )


def _split_passages(
    batches: Iterator[pa.RecordBatch], min_bytes: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split passages into fragments, each with its text and anchor."""
    for batch in split_batches(batches, _CHUNK_BYTES):
        data, offsets = from_binary(batch["text"])
        rows, starts, stops, anchors, _ = _pieces(
            data, offsets, min_bytes, anchor_bytes
        )
        yield pa.record_batch(
            _extract_passages(batch, data, offsets, rows, starts, stops, min_bytes)
            | {"anchor": anchors}
        )


def _pieces(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, anchor_bytes: int
) -> _Fragments:
    n_windows = np.maximum(np.diff(offsets) - min_bytes + 1, 0)
    width = min_bytes - anchor_bytes + 1
    text_starts = offsets[:-1][n_windows > 0]
    previous_anchor = None
    results = [(np.zeros(0, np.int64),) * 3]
    for chunk_start, chunk in _iter_overlapping_chunks(data, min_bytes):
        hashes = _substring_hashes(chunk, anchor_bytes).view(np.int64)
        min_hashes = _sliding_minimum(hashes, width)
        is_start = run_start_mask(min_hashes)
        is_start[0], previous_anchor = min_hashes[0] != previous_anchor, min_hashes[-1]
        low, high = np.searchsorted(
            text_starts, [chunk_start, chunk_start + len(min_hashes)]
        )
        is_start[text_starts[low:high] - chunk_start] = True
        starts = np.flatnonzero(is_start)
        results.append(
            (
                chunk_start + starts,
                min_hashes[starts],
                chunk_start
                + np.flatnonzero((hashes[width - 1 :] == min_hashes) & ~is_start),
            )
        )
    starts, anchors, recurrences = map(np.concatenate, zip(*results))
    rows = np.searchsorted(offsets, starts, "right") - 1
    stops = np.minimum(
        np.append(starts, len(data))[1:], (offsets[:-1] + n_windows)[rows]
    )

    # Runs that start after a text's last window yield no fragments; long runs in periodic text yield several.
    n_fragments = np.maximum(-((starts - stops) // _WINDOWS_PER_PIECE), 0)
    runs = offsets_to_row_indices(lengths_to_offsets(n_fragments))
    starts = (
        starts[runs]
        + expand_ranges(np.zeros_like(n_fragments), n_fragments) * _WINDOWS_PER_PIECE
    )
    stops = np.minimum(stops[runs], starts + _WINDOWS_PER_PIECE)
    recurs = np.searchsorted(recurrences, stops) > np.searchsorted(recurrences, starts)
    return _Fragments(rows[runs], starts, stops, anchors[runs], recurs)


def _iter_overlapping_chunks(
    data: np.ndarray, min_bytes: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(offset, chunk)`` pairs. Chunks overlap so that each window is fully contained in exactly one."""
    for start in range(0, len(data) - min_bytes + 1, _HASH_BATCH_SIZE):
        yield start, data[start : start + _HASH_BATCH_SIZE + min_bytes - 1]


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes, combining the hashes of shorter substrings by prefix doubling."""
    hashes = mix_hash64(
        np.ndarray(len(data) - _WORD + 1, "<u8", data, strides=(1,)).copy()
    )
    hashed_length = _WORD
    while hashed_length < length:
        step = min(hashed_length, length - hashed_length)
        combined = hashes[:-step] * np.uint64(
            pow(_HASH_BASE, hashed_length + 1, 1 << 64)
        )
        combined += hashes[step:]
        hashes = combined
        hashed_length = hashed_length + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _to_document_ranges(
    texts: pa.RecordBatch | pa.Table,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
) -> dict:
    """Convert ranges in the concatenated ``texts`` to ranges in their source documents."""
    shift = (texts["start"].to_numpy() - offsets[:-1])[rows]
    boundaries = {
        "start": (starts + shift).astype(np.int32),
        "stop": (stops + shift).astype(np.int32),
    }
    return {name: texts[name].take(rows) for name in DOCUMENT_KEY_COLUMNS} | boundaries


def _extract_passages(
    texts: pa.RecordBatch | pa.Table,
    data: np.ndarray,
    offsets: np.ndarray,
    rows: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    min_bytes: int,
) -> dict:
    """Convert window ranges with :func:`_to_document_ranges` and add the ``text`` that each range covers."""
    lengths = stops - starts + min_bytes - 1
    text = to_binary(take_ranges(data, starts, lengths), lengths_to_offsets(lengths))
    return _to_document_ranges(texts, offsets, rows, starts, stops) | {"text": text}


def _to_batch_boundaries(boundaries: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Convert per-document range boundaries to positions in the batch's concatenated texts."""
    values, boundary_offsets = from_lists(boundaries)
    return values + offsets[offsets_to_row_indices(boundary_offsets)]


def _find_first_occurrences(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the shard's first-occurrence window ranges. Fragments without a hash match skip the suffix sort."""
    data, offsets = from_binary(shard["text"])
    is_candidate = np.logical_or.reduceat(
        _mark_candidate_windows(data, offsets, min_bytes), offsets[:-1]
    )
    results = [shard.select([*DOCUMENT_KEY_COLUMNS, "start"]).filter(~is_candidate)]
    stops = (
        results[0]["start"].to_numpy() + np.diff(offsets)[~is_candidate] - min_bytes + 1
    )
    results[0] = results[0].append_column("stop", pa.array(stops, pa.int32()))
    if is_candidate.any():
        results.append(
            _find_first_by_suffix_array(
                _sort_in_corpus_order(shard.filter(is_candidate)), min_bytes
            )
        )
    return pa.concat_tables(results, promote_options="default")


def _find_first_by_suffix_array(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the first-occurrence window ranges. The fragments must be sorted in corpus order.

    Equal windows are adjacent in the suffix array, and the minimum position in each group is the first occurrence.
    """
    data, offsets = from_binary(shard["text"])
    symbols = np.insert(
        data.astype(np.uint16) + _SEPARATOR + 1, offsets[1:], _SEPARATOR
    )
    symbols[-1] = 0
    offsets += np.arange(len(offsets))

    suffixes = suffix_array(symbols)
    is_group_start = permuted_lcp(symbols, suffixes)[suffixes] < min_bytes
    is_first = np.zeros(len(symbols), bool)
    is_first[np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))] = True
    is_first[expand_ranges(offsets[1:] - min_bytes, np.full(len(shard), min_bytes))] = (
        False
    )
    starts, stops = find_true_runs(is_first)
    return pa.table(
        _to_document_ranges(
            shard, offsets, np.searchsorted(offsets, starts, "right") - 1, starts, stops
        )
    )


def _remove_duplicate_ranges(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Remove the bytes covered by candidate windows that are not first occurrences."""
    for batch in split_batches(batches, _CHUNK_BYTES):
        data, offsets = from_binary(batch["text"])
        # First occurrences lie within candidate ranges, so the XOR of both boundary sets gives the duplicate ranges.
        boundaries = np.setxor1d(
            *(
                _to_batch_boundaries(batch[name], offsets)
                for name in ("suspect", "first")
            ),
            True,
        )
        starts, stops = boundaries[::2], boundaries[1::2]
        stops = stops + min_bytes - 1
        rows = np.searchsorted(offsets, starts, "right") - 1
        is_span_start = run_start_mask(rows) | (starts > np.roll(stops, 1))
        starts = starts[is_span_start]
        stops = stops[np.roll(is_span_start, -1)]
        rows = rows[is_span_start]

        spans = pa.StructArray.from_arrays(
            [starts - offsets[rows], stops - offsets[rows]], ["start", "stop"]
        )
        span_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
        retained_offsets = offsets - lengths_to_offsets(stops - starts)[span_offsets]
        retained_starts = np.append(0, stops)
        retained_data = take_ranges(
            data, retained_starts, np.append(starts, len(data)) - retained_starts
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_lists(spans, span_offsets),
                "kept": to_binary(retained_data, retained_offsets),
            }
        )
