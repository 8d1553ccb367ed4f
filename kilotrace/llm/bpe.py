"""Byte-level BPE implemented in SQL: each task encodes and decodes its rows in an embedded DuckDB database."""

import base64
from collections.abc import Iterator
from itertools import islice, pairwise
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from kilotrace.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    pack_ids,
    split_batches,
    offsets_to_row_indices,
    to_binary,
    to_lists,
)
from kilotrace.llm.documents import (
    select_keyed_documents,
    cache_per_worker,
    repartition_small_input,
)
from kilotrace.llm.memory import releasing
from kilotrace.llm.pretokens import SPLIT_PATTERN, SegmentEncoder

# Each row is a token spanning the bytes [start, stop). Each iteration merges the lowest-ranked pair in every
# word, taking the leftmost on ties. A word with no mergeable pair is marked done and exits the recursion.
MERGE_UNTIL_FIXPOINT = """
WITH RECURSIVE tokens(word, start, stop, id, done) AS (
    SELECT word, position, position + 1, id, false
    FROM word_bytes JOIN byte_tokens USING (byte)
    UNION ALL
    SELECT
        token.word,
        token.start,
        CASE WHEN token.start = best.start THEN best.stop ELSE token.stop END,
        CASE WHEN token.start = best.start THEN best.id ELSE token.id END,
        best.word IS NULL
    FROM tokens AS token
    LEFT JOIN (
        SELECT word, (min(priority) >> 32)::INT AS id, (min(priority) & 4294967295)::INT AS start,
            arg_min(stop, priority) AS stop
        FROM (
            SELECT head.word, tail.stop, merges.id::BIGINT * 4294967296 + head.start AS priority
            FROM tokens AS head
            JOIN tokens AS tail ON tail.word = head.word AND tail.start = head.stop
            JOIN merges ON merges.pair = head.id::BIGINT * 4294967296 + tail.id
            WHERE NOT head.done AND NOT tail.done
        )
        GROUP BY word
    ) AS best ON best.word = token.word
    WHERE NOT token.done AND (best.word IS NULL OR token.start = best.start OR token.stop <> best.stop)
)
SELECT start, id FROM tokens WHERE done ORDER BY start
"""
CONCATENATE_PIECES = """
SELECT run, list(piece ORDER BY position) AS pieces
FROM token_ids JOIN vocabulary USING (id)
GROUP BY run
"""

_CHUNK_BYTES = 2 * 1024**2
_MERGE_ROWS = 256 * 1024
_DECODE_ROWS = 64 * 1024
_WINDOW_BYTES = 128
# By default, DuckDB retains freed memory unless 512 MB is deallocated at once.
_DATABASE_SETTINGS = {
    "threads": 1,
    "temp_directory": "",
    "allocator_bulk_deallocation_flush_threshold": "1MB",
}


def encode(
    documents: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each document and return its ``doc_id`` and ``ids``, matching tiktoken without special tokens.

    ``ranks_path`` is a file with one base64-encoded token and its rank per line. Each match of ``pattern`` is
    encoded independently. Null or empty text produces an empty list of ids.
    """
    get_codec = cache_per_worker(
        documents.sparkSession, Codec, read_ranks(ranks_path), pattern
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": get_codec().encode(batch["text"])}
            )

    return repartition_small_input(
        select_keyed_documents(documents).drop("text_hash")
    ).mapInArrow(encode_batches, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Decode each row's token ids and return ``doc_id``, ``ids`` and the ``decoded`` bytes.

    A null list decodes to empty bytes. An out-of-vocabulary id fails the job.
    """
    get_codec = cache_per_worker(encoded.sparkSession, Codec, read_ranks(ranks_path))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _DECODE_ROWS, "ids"):
            yield batch.append_column("decoded", get_codec().decode(batch["ids"]))

    id_lists = encoded.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return id_lists.mapInArrow(
        decode_batches, "doc_id long, ids array<int>, decoded binary"
    )


def round_trip(
    documents: DataFrame,
    ranks_path: str,
    pattern: str = SPLIT_PATTERN,
    packed: bool = False,
) -> DataFrame:
    """Run :func:`encode` and :func:`decode` in one pass. If ``packed``, ``ids`` is binary with 32 bits per id."""
    get_codec = cache_per_worker(
        documents.sparkSession, Codec, read_ranks(ranks_path), pattern
    )

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            ids = get_codec().encode(batch["text"])
            columns = [
                batch["doc_id"],
                pack_ids(ids) if packed else ids,
                get_codec().decode(ids),
            ]
            yield pa.record_batch(columns, ["doc_id", "ids", "decoded"])

    texts = repartition_small_input(select_keyed_documents(documents).drop("text_hash"))
    return texts.mapInArrow(
        round_trip_batches,
        f"doc_id long, ids {'binary' if packed else 'array<int>'}, decoded binary",
    )


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file into a token-to-rank mapping. A rank is both the merge priority and the token id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class Codec:
    """Per-worker BPE encoder and decoder, backed by DuckDB tables of the vocabulary and all mergeable pairs."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self._split = regex.compile(pattern)
        self._usual_pattern = pattern == SPLIT_PATTERN
        self._by_stretches = SegmentEncoder(self._encode_stretches)
        self._pieces = pa.array(ranks.keys(), pa.binary())
        self._ids = np.array(list(ranks.values()), np.int32)
        merges = {
            ranks[piece[:split_at]] << 32 | ranks[piece[split_at:]]: rank
            for piece, rank in ranks.items()
            for split_at in range(1, len(piece))
            if piece[:split_at] in ranks and piece[split_at:] in ranks
        }
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        tables = {
            "vocabulary": {"id": self._ids, "piece": self._pieces},
            "merges": {
                "pair": list(merges),
                "id": np.array(list(merges.values()), np.int32),
            },
            "byte_tokens": {"byte": np.arange(256, dtype=np.uint8), "id": byte_ids},
        }
        self._database = duckdb.connect(config=_DATABASE_SETTINGS)
        for name, columns in tables.items():
            self._database.from_arrow(pa.table(columns)).create(name)

    @releasing
    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._by_stretches(texts, np.full(len(texts), not self._usual_pattern))

    @releasing
    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode token ids to bytes, aggregating by run: a whole row or a bounded chunk of a very long row."""
        ids, offsets = from_lists(id_lists)
        run_offsets = np.union1d(offsets, np.arange(0, len(ids), _DECODE_ROWS))
        run_indices = offsets_to_row_indices(run_offsets).astype(np.int32)
        data = [np.zeros(0, np.uint8)]
        lengths = [np.zeros(0, np.int64)]
        for start in range(0, len(ids), _DECODE_ROWS):
            chunk = slice(start, start + _DECODE_ROWS)
            columns = {
                "run": run_indices[chunk],
                "position": np.arange(len(ids[chunk]), dtype=np.int32),
                "id": ids[chunk],
            }
            pieces = self._query(CONCATENATE_PIECES, "token_ids", columns).sort_by(
                "run"
            )["pieces"]
            piece_bytes, piece_offsets = from_binary(pc.list_flatten(pieces))
            if len(piece_offsets) - 1 != len(ids[chunk]):
                raise ValueError("Some token ids are not in the vocabulary")
            data.append(piece_bytes)
            lengths.append(np.diff(piece_offsets))
        return to_binary(
            np.concatenate(data), lengths_to_offsets(np.concatenate(lengths))[offsets]
        )

    def _query(self, sql: str, table_name: str, columns: dict) -> pa.Table:
        self._database.register(table_name, pa.table(columns))
        result = self._database.sql(sql).to_arrow_table()
        self._database.unregister(table_name)
        return result

    def _encode_stretches(self, segments: pa.Array) -> pa.ListArray:
        words, offsets = [], [0]
        for segment in segments.to_numpy(zero_copy_only=False):
            words += [match[0] for match in self._split.finditer(segment)]
            offsets.append(len(words))
        words = pa.array(words, pa.string()).cast(pa.binary()).dictionary_encode()
        ids, id_offsets = from_lists(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return to_lists(ids, id_offsets[offsets])

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words by direct vocabulary lookup, falling back to byte-pair merging."""
        vocab_indices = pc.index_in(words, self._pieces).fill_null(-1).to_numpy()
        is_long = pc.binary_length(words).to_numpy() > _WINDOW_BYTES
        known_rows, short_rows, long_rows = map(
            np.flatnonzero,
            (
                vocab_indices >= 0,
                (vocab_indices < 0) & ~is_long,
                (vocab_indices < 0) & is_long,
            ),
        )
        encoded = [
            to_lists(
                self._ids[vocab_indices[known_rows]], np.arange(len(known_rows) + 1)
            )
        ]
        for _, ids, offsets in self._merge(words.take(short_rows)):
            encoded.append(to_lists(ids, offsets))
        encoded.append(
            pa.array(
                self._merge_by_windows(words.take(long_rows).to_pylist()),
                pa.list_(pa.int32()),
            )
        )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate([known_rows, short_rows, long_rows]))
        )

    def _merge(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Apply BPE merges in bounded batches, yielding word-relative token starts, token ids and word offsets."""
        for batch in split_batches([pa.record_batch({"text": words})], _MERGE_ROWS):
            data, offsets = from_binary(batch["text"])
            word_indices = offsets_to_row_indices(offsets).astype(np.int32)
            columns = {
                "word": word_indices,
                "position": np.arange(len(data), dtype=np.int32),
                "byte": data,
            }
            tokens = self._query(MERGE_UNTIL_FIXPOINT, "word_bytes", columns)
            starts = tokens["start"].to_numpy()
            yield starts - offsets[word_indices[starts]], tokens[
                "id"
            ].to_numpy(), np.searchsorted(starts, offsets)

    def _merge_by_windows(
        self, words: list[bytes], width: int = _WINDOW_BYTES
    ) -> list[list[int]]:
        """Encode very long words as a batch of overlapping windows to avoid one SQL iteration per byte.

        Words whose windows cannot be merged are retried with double the window width.
        """
        if not words:
            return []
        window_offsets = [
            range(0, max(len(word) - width // 2, 1), width // 2) for word in words
        ]
        window_bytes = pa.array(
            [
                word[offset : offset + width]
                for word, offset_range in zip(words, window_offsets)
                for offset in offset_range
            ]
        )
        windows = (
            (starts[a:b], ids[a:b])
            for starts, ids, offsets in self._merge(window_bytes)
            for a, b in pairwise(offsets)
        )
        merged_ids = [
            _merge_overlapping_windows(
                offset_range, list(islice(windows, len(offset_range)))
            )
            for offset_range in window_offsets
        ]
        retried_ids = iter(
            self._merge_by_windows(
                [word for word, ids in zip(words, merged_ids) if ids is None], 2 * width
            )
        )
        return [ids or next(retried_ids) for ids in merged_ids]


def _merge_overlapping_windows(
    window_offsets: range, windows: list[tuple[np.ndarray, np.ndarray]]
) -> list[int] | None:
    """Merge overlapping windows into one id list at shared tokens, or return None if adjacent windows share none.

    The result is exact: a token sequence is the BPE encoding of its bytes if and only if each adjacent pair is.
    """
    ids_by_start: dict[int, int] = {}
    for offset, (starts, ids) in zip(window_offsets, windows):
        window_tokens = list(zip((offset + starts).tolist(), ids.tolist()))
        shared_start = (
            next(
                (
                    start
                    for start, token_id in window_tokens
                    if ids_by_start.get(start) == token_id
                ),
                None,
            )
            if offset
            else 0
        )
        if shared_start is None:
            return None
        while ids_by_start and next(reversed(ids_by_start)) >= shared_start:
            ids_by_start.popitem()
        ids_by_start.update(pair for pair in window_tokens if pair[0] >= shared_start)
    return list(ids_by_start.values())
