"""Read and write token ids as compressed, checksummed blocks in document order.

A dataset is a directory of Parquet files, one per shard of consecutive documents. Parquet is only used as a
container, so that Spark's commit protocol handles executor loss on any file system. Each row holds a block's
``shard``, its token ``offset`` within the shard, its ``n_tokens`` and its self-contained ``frame``:

    header     magic bytes "KTB1", then vocabulary size, document count, token count and table bytes (uint32)
    table      three zlib-compressed int64 arrays: doc_id null flags, delta-encoded doc_ids and token counts
    payload    the documents' token ids, encoded by :mod:`kilotrace.llm.range_coder`
    checksums  the CRC-32 of the ids as 32-bit integers, then the CRC-32 of all preceding bytes

Integers are little-endian.
"""

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit
from tokenizers import Tokenizer
from tokenizers.models import BPE

from kilotrace.llm.arrays import (
    from_binary,
    from_lists,
    interleave,
    lengths_to_offsets,
    pack_ids,
    take_unchecked,
    split_batches,
    to_lists,
)
from kilotrace.llm.documents import select_keyed_documents, measured, cache_per_worker
from kilotrace.llm.memory import limited_batches
from kilotrace.llm.pretokens import IndexedSegmentEncoder
from kilotrace.llm.range_coder import compress, decompress

_FRAME_MAGIC = b"KTB1"
_HEADER_FORMAT = "<4sIIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_CHECKSUM_BYTES = 4
_BLOCK_SCHEMA = "shard int, offset long, n_tokens long, frame binary"
# Frames are large and incompressible, so keep row groups small and check their size after every row.
_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 * 1024**2,
    "parquet.page.size.row.check.min": 1,
}
_CHUNK_BYTES = 4 * 1024**2
_SEGMENTS_PER_CALL = 256
_WORDS_PER_TEXT = 128
# Matches exactly one pre-token: digits, or Latin, Greek or Cyrillic characters that are letters in any Unicode version.
_SINGLE_WORD_PATTERN = "^ ?([0-9]+|[A-Za-zÀ-ÖØ-öø-ʯΑ-ΡΣ-ώЀ-ҁ]+)$"
# The NUL byte and its token in byte-level vocabularies.
_SEPARATOR, _SEPARATOR_TOKEN = "\0", "Ā"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    block_tokens: int = 1 << 21,
    special_as_text: bool = False,
) -> None:
    """Tokenize each document, append ``eos_id``, and write the ids to a new directory in ascending ``doc_id`` order.

    ``tokenizer_path`` is a Hugging Face tokenizers JSON file. No other special tokens are added. A block holds
    whole documents and is flushed once it reaches ``block_tokens`` tokens. Null text is treated as empty, null
    ids sort first, rows with the same id are ordered by text hash, and duplicate rows are kept.

    By default, a special token's string inside a text is encoded as that token's id. With ``special_as_text``
    it is encoded as ordinary text, so that a document cannot inject a document boundary.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    get_encoder = cache_per_worker(
        documents.sparkSession,
        _DocumentEncoder,
        tokenizer_json,
        eos_id,
        special_as_text,
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.array([TaskContext.get().partitionId()], pa.int32())
        offset = 0
        for block in _group_into_blocks(
            map(get_encoder(), split_batches(batches, _CHUNK_BYTES)), block_tokens
        ):
            n_tokens = pc.sum(pc.list_value_length(block["ids"])).as_py()
            frame = pack_frame(block, get_encoder().vocabulary)
            yield pa.record_batch(
                {
                    "shard": shard,
                    "offset": [offset],
                    "n_tokens": [n_tokens],
                    "frame": [frame],
                }
            )
            offset += n_tokens

    sorted_docs = select_keyed_documents(documents).orderBy("doc_id", "text_hash")
    with limited_batches(documents.sparkSession):
        sorted_docs.mapInArrow(encode_partition, _BLOCK_SCHEMA).write.options(
            **_PARQUET_OPTIONS
        ).parquet(path)


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, token ``ids`` and global token offset ``start``.

    Blocks are decoded independently, and a corrupt block fails the job. With ``packed``, ``ids`` is a binary
    column with 32 bits per token.
    """
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(path)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    shard_offsets = shards.select(
        "shard",
        coalesce(F.sum("n_tokens").over(preceding_shards), lit(0)).alias("base"),
    )
    frames = blocks.join(measured(shard_offsets), "shard").selectExpr(
        "base + offset AS start", "frame"
    )
    schema = f"doc_id long, ids {'binary' if packed else 'array<int>'}, start long"
    return frames.mapInArrow(partial(_decode_blocks, packed=packed), schema)


def _decode_blocks(
    batches: Iterator[pa.RecordBatch], packed: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, frame in zip(batch["start"], batch["frame"]):
            doc_ids, ids = unpack_frame(frame.as_py()).columns
            starts = start.as_py() + from_lists(ids)[1][:-1]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "ids": pack_ids(ids) if packed else ids,
                    "start": starts,
                }
            )


class _DocumentEncoder:
    """Tokenizes a batch of documents into ``doc_id`` and ``ids``, appending the EOS id to each document."""

    def __init__(self, tokenizer_json: str, eos_id: int, special_as_text: bool):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._end_id = eos_id
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_as_text
        self._by_words = (
            _WordEncoder(self._tokenizer)
            if _preserves_word_boundaries(self._tokenizer)
            else None
        )
        self._by_stretches = IndexedSegmentEncoder(self._encode)
        self.vocabulary = max(self._tokenizer.get_vocab_size(), eos_id + 1)

    def __call__(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        skip_split = self._has_added_token(batch["text"]) | (
            not _splits_by_pattern(self._tokenizer)
        )
        ids, offsets = from_lists(self._by_stretches(batch["text"], skip_split))
        ids_with_eos = to_lists(
            np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(len(offsets))
        )
        return pa.record_batch({"doc_id": batch["doc_id"], "ids": ids_with_eos})

    def _has_added_token(self, texts: pa.Array) -> np.ndarray:
        has_token = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            has_token |= pc.match_substring_regex(
                texts, rf"\Q{token.content}\E"
            ).to_numpy(zero_copy_only=False)
        return has_token

    def _encode(self, segments: pa.Array) -> pa.ListArray:
        if self._by_words is None:
            return _encode_texts(
                self._tokenizer, segments.to_pylist(), _SEGMENTS_PER_CALL
            )
        is_word = pc.match_substring_regex(segments, _SINGLE_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & ~self._has_added_token(segments)
        non_word_ids = _encode_texts(
            self._tokenizer, segments.filter(~is_word).to_pylist(), _SEGMENTS_PER_CALL
        )
        return interleave(
            is_word, self._by_words(segments.filter(is_word)), non_word_ids
        )


class _WordEncoder:
    """Encodes many words as one text, because per-text setup and pre-tokenization cost more than a word's BPE merges.

    Each word is followed by a separator that never merges and whose id marks the end of the word's tokens.
    Bytes are mapped to their vocabulary characters up front, which avoids the library's offset tracking.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = Tokenizer(tokenizer.model)
        self._characters = _bytes_to_unicode()
        self._separator_id = tokenizer.model.token_to_id(_SEPARATOR_TOKEN)

    def __call__(self, words: pa.Array) -> pa.ListArray:
        data, offsets = from_binary(pc.binary_join_element_wise(words, "", _SEPARATOR))
        mapped_text = (
            take_unchecked(self._characters, data).tobytes().decode("utf-16-le")
        )
        texts = (
            mapped_text[start:stop]
            for start, stop in pairwise([*offsets[:-1:_WORDS_PER_TEXT], len(data)])
        )
        ids, _ = from_lists(
            _encode_texts(self._tokenizer, texts, _SEGMENTS_PER_CALL // _WORDS_PER_TEXT)
        )
        ends = np.flatnonzero(ids == self._separator_id)
        return to_lists(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))


def _bytes_to_unicode() -> np.ndarray:
    """Map bytes to byte-level BPE characters: visible Latin-1 is unchanged, and the rest are numbered from 256."""
    characters = np.arange(256, dtype="<u2")
    non_printable = np.r_[0x00:0x21, 0x7F:0xA1, 0xAD]
    characters[non_printable] = 256 + np.arange(len(non_printable))
    return characters


def _encode_texts(
    tokenizer: Tokenizer, texts: Iterable[str], batch_size: int
) -> pa.ListArray:
    ids, offsets = [], [0]
    for batch in batched(texts, batch_size):
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            ids += encoding.ids
            offsets.append(len(ids))
    return to_lists(np.fromiter(ids, np.int32, len(ids)), np.array(offsets))


def _preserves_word_boundaries(tokenizer: Tokenizer) -> bool:
    """Return whether a word encodes to the same ids between separators as it does on its own."""
    model = tokenizer.model
    if not _splits_by_pattern(tokenizer) or not isinstance(model, BPE):
        return False
    if (
        model.continuing_subword_prefix
        or model.end_of_word_suffix
        or model.ignore_merges
    ):
        return False
    tokens = tokenizer.get_vocab(with_added_tokens=False)
    return [token for token in tokens if _SEPARATOR_TOKEN in token] == [
        _SEPARATOR_TOKEN
    ] and not model.unk_token


def _splits_by_pattern(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer splits on the standard ByteLevel regex, with no normalizer or prefix space."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    return (
        config["type"] == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
    )


def _group_into_blocks(
    batches: Iterable[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    buffer, remaining_tokens = [], block_tokens
    for batch in batches:
        while len(batch):
            cumulative_tokens = np.cumsum(pc.list_value_length(batch["ids"]).to_numpy())
            n_rows = min(
                np.searchsorted(cumulative_tokens, remaining_tokens) + 1, len(batch)
            )
            buffer.append(batch.slice(0, n_rows))
            batch = batch.slice(n_rows)
            remaining_tokens = remaining_tokens - cumulative_tokens[n_rows - 1]
            if remaining_tokens <= 0:
                yield pa.Table.from_batches(buffer)
                buffer, remaining_tokens = [], block_tokens
    if buffer:
        yield pa.Table.from_batches(buffer)


def pack_frame(block: pa.Table, vocab_size: int) -> bytes:
    """Serialize a table of ``doc_id`` and ``ids`` into a frame."""
    ids, offsets = from_lists(block["ids"])
    deltas = np.diff(block["doc_id"].fill_null(0).to_numpy(), prepend=0)
    columns = np.stack([block["doc_id"].is_null().to_numpy(), deltas, np.diff(offsets)])
    table = zlib.compress(columns.astype("<i8").tobytes())
    header = struct.pack(
        _HEADER_FORMAT, _FRAME_MAGIC, vocab_size, len(block), len(ids), len(table)
    )
    body = header + table + compress(ids, vocab_size) + _checksum(ids.astype("<u4"))
    return body + _checksum(body)


def unpack_frame(frame: bytes) -> pa.RecordBatch:
    """Deserialize a frame into ``doc_id`` and ``ids``. Raises ``ValueError`` if the frame is corrupt."""
    body = frame[:-_CHECKSUM_BYTES]
    checksum = frame[-_CHECKSUM_BYTES:]
    if not body.startswith(_FRAME_MAGIC) or _checksum(body) != checksum:
        raise ValueError(
            "A block of token ids is damaged: its bytes do not match its checksum"
        )
    _, vocab_size, n_documents, n_tokens, table_bytes = struct.unpack_from(
        _HEADER_FORMAT, body
    )
    table_end = _HEADER_BYTES + table_bytes
    table = zlib.decompress(body[_HEADER_BYTES:table_end])
    is_null, deltas, lengths = np.frombuffer(table, "<i8").reshape(3, n_documents)
    ids = decompress(body[table_end:-_CHECKSUM_BYTES], n_tokens, vocab_size)
    if not body.endswith(_checksum(ids.astype("<u4"))):
        raise ValueError(
            "A block of token ids does not decode to the ids that were written"
        )
    doc_ids = pa.array(np.cumsum(deltas), mask=is_null.astype(bool))
    return pa.record_batch(
        {"doc_id": doc_ids, "ids": to_lists(ids, lengths_to_offsets(lengths))}
    )


def _checksum(content: bytes | np.ndarray) -> bytes:
    return zlib.crc32(content).to_bytes(_CHECKSUM_BYTES, "little")
