"""Exchange keys across the corpus without shuffling the texts themselves.

Texts are written once, in bucketed *blocks*. Each block sends its distinct keys to *reducers* (the ``desk`` column)
and gets numeric values back. A reducer sees all occurrences of its keys. The data exchanged between one block
and one reducer is a *packet*: a single row of packed arrays, which avoids Spark's per-row overhead for each key.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame

from kilotrace.llm.arrays import (
    from_binary,
    lengths_to_offsets,
    split_batches,
    to_binary,
)
from kilotrace.llm.documents import repartition_small_input
from kilotrace.sources.scratch import materialize_bucketed_table

BLOCK_BYTES = 16 * 1024**2
PACKET_SCHEMA = "block long, desk long, keys binary, numbers binary"

_CHUNK_BYTES = 2 * 1024**2
_BUCKETS_PER_PARTITION = 4
# Taking a key modulo this prime makes all its bytes affect the reducer ID, regardless of the reducer count.
_PRIME = 1_000_003


def save_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """Return rows bucketed by ``block`` (about ``block_bytes`` each) for shuffle-free grouping, and the block count."""
    blocks_df = repartition_small_input(df).mapInArrow(
        partial(_assign_block_ids, size=block_bytes), f"{df.schema.toDDL()}, block long"
    )
    bucketed_df = materialize_bucketed_table(
        blocks_df, "block", _BUCKETS_PER_PARTITION * df.rdd.getNumPartitions()
    )
    return bucketed_df, bucketed_df.select("block").distinct().count()


def _assign_block_ids(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    base_id = TaskContext.get().partitionId() << 32
    byte_offset = 0
    for batch in split_batches(batches, min(size, _CHUNK_BYTES)):
        yield batch.append_column(
            "block", pa.array(np.full(len(batch), base_id + byte_offset // size))
        )
        byte_offset += batch.nbytes


def get_reducer_id[T: (np.ndarray, Column)](keys: T, num_reducers: int) -> T:
    """Return the reducer ID of each key. NumPy arrays and Spark columns give the same IDs for non-negative keys."""
    return keys % _PRIME % max(num_reducers, 1)


def to_packets(
    block: pa.Table,
    num_reducers: int,
    keys: np.ndarray,
    values: np.ndarray | None = None,
) -> pa.Table:
    """Partition a block's 64-bit keys and optional per-key values into packets by reducer."""
    reducer_ids = get_reducer_id(keys, num_reducers).astype(
        np.min_scalar_type(num_reducers)
    )
    order = reducer_ids.argsort(kind="stable")
    key_counts = np.bincount(reducer_ids)
    target_reducers = np.flatnonzero(key_counts)
    offsets = lengths_to_offsets(key_counts[target_reducers])
    return pa.table(
        {
            "block": np.full(len(target_reducers), block["block"][0].as_py()),
            "desk": target_reducers,
            "keys": _pack(keys[order], offsets),
            "numbers": (
                pa.nulls(len(target_reducers), pa.binary())
                if values is None
                else _pack(values[order], offsets)
            ),
        }
    )


def build_reply_packets(
    packets: pa.Table, values: np.ndarray, mask: np.ndarray | None = None
) -> pa.Table:
    """Replace the packets' ``numbers`` with ``values`` (one per key, in order), optionally filtering by ``mask``."""
    keys = unpack(packets["keys"])
    offsets = from_binary(packets["keys"])[1] // 8
    if mask is not None:
        keys = keys[mask]
        values = values[mask]
        offsets = lengths_to_offsets(mask)[offsets]
    headers = packets.select(["block", "desk"])
    return headers.append_column("keys", _pack(keys, offsets)).append_column(
        "numbers", _pack(values, offsets)
    )


def unpack(packed: pa.ChunkedArray, dtype: type = np.int64) -> np.ndarray:
    """Decode a packed ``keys`` or ``numbers`` column into a flat array, in packet order."""
    return from_binary(packed)[0].view(dtype) if len(packed) else np.zeros(0, dtype)


def _pack(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    return to_binary(values.view(np.uint8), offsets * values.itemsize)
