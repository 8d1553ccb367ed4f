"""An interpolated modified Kneser-Ney model (Chen and Goodman, 1998) with counts stored in Spark DataFrames.

The model operates on UTF-8 bytes, so it needs no tokenizer or vocabulary, handles all scripts uniformly, and
captures markup and symbol noise. Each n-gram is packed losslessly into one integer: a leading 1 bit, then its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    least,
    lit,
    shiftright,
    when,
)

from kilotrace.llm.arrays import from_binary, split_batches, run_start_mask
from kilotrace.llm.blocks import (
    BLOCK_BYTES,
    PACKET_SCHEMA,
    get_reducer_id,
    build_reply_packets,
    save_blocks,
    to_packets,
    unpack,
)
from kilotrace.llm.documents import materialize, repartition_small_input
from kilotrace.operators.joins import lookup_join

MAX_ORDER = 7

_ALPHABET_SIZE = 256
# Mark the start of a text with a byte that never occurs in UTF-8.
_START_SYMBOL = 0xFF
_CHUNK_BYTES = 2 * 1024**2
# The n-grams for this many bytes of text fit in the CPU cache.
_CACHED_BYTES = 128 * 1024
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class KneserNey:
    """P(byte | context) = ``share`` of that n-gram + ``backoff`` of the context * P(byte | shorter context)."""

    order: int
    shares: DataFrame
    backoffs: DataFrame

    def probabilities(self, grams: DataFrame) -> DataFrame:
        """Compute the ``probability`` of the last byte of each distinct ``gram`` by joining on all its suffixes."""
        suffixes = grams.select(
            col("gram").alias("whole"), _explode_suffixes(range(1, self.order + 1))
        )
        joined = lookup_join(suffixes, self.shares, ["gram"], "left").withColumn(
            "context", shiftright("gram", 8)
        )
        joined = lookup_join(joined, self.backoffs, ["context"], "left")
        probability = lit(1 / _ALPHABET_SIZE)
        for n in range(1, self.order + 1):
            discounted_prob, backoff = (
                F.max(when(col("n") == n, col(name))) for name in ("share", "backoff")
            )
            probability = (
                coalesce(discounted_prob, lit(0.0))
                + coalesce(backoff, lit(1.0)) * probability
            )
        return joined.groupBy(col("whole").alias("gram")).agg(
            probability.alias("probability")
        )


def train(corpus: DataFrame, order: int = 5) -> KneserNey:
    """Train a model on all n-grams in the ``text`` column. An empty corpus gives a uniform byte distribution."""
    if not 2 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 2 and {MAX_ORDER}")
    texts = repartition_small_input(corpus.select("text").dropna())
    partial_counts = texts.mapInArrow(
        partial(_count_ngrams, order=order), "gram long, count long"
    )
    highest_order = materialize(
        partial_counts.groupBy("gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("n", lit(order))
    )
    # Lower orders use continuation counts: the number of distinct bytes that precede the n-gram.
    suffixes = highest_order.select(_explode_suffixes(range(2, order + 1))).distinct()
    lower_orders = (
        suffixes.selectExpr(f"{_suffix_sql('n - 1')} AS gram", "n - 1 AS n")
        .groupBy("gram", "n")
        .count()
    )
    counts = highest_order.unionByName(materialize(lower_orders)).withColumn(
        "context", shiftright("gram", 8)
    )

    discounts = lit(_estimate_discounts(counts, order))[col("n") - 1][
        least("count", lit(3)).cast("int") - 1
    ]
    counts = counts.withColumn("discount", discounts)
    context_aggs = [
        F.sum("count").alias("total"),
        (F.sum("discount") / F.sum("count")).alias("backoff"),
    ]
    contexts = materialize(counts.groupBy("context").agg(*context_aggs))
    discounted_probs = lookup_join(counts, contexts, ["context"]).selectExpr(
        "gram", "(count - discount) / total AS share"
    )
    return KneserNey(order, materialize(discounted_probs), contexts.drop("total"))


def _suffix_sql(length: int | str) -> str:
    sentinel_bit = f"shiftleft(1L, 8 * ({length}))"
    return f"(gram & ({sentinel_bit} - 1)) | {sentinel_bit}"


def _explode_suffixes(lengths: range) -> Column:
    return inline(
        array(*(expr(f"struct({_suffix_sql(n)} AS gram, {n} AS n)") for n in lengths))
    )


def _estimate_discounts(counts: DataFrame, order: int) -> list[list[float]]:
    """Estimate each order's discounts for counts k = 1, 2 and 3+, falling back to k / 2 if the data is too sparse."""
    count_freqs = {
        (n, count): freq
        for n, count, freq in counts.filter("count <= 4")
        .groupBy("n", "count")
        .count()
        .collect()
    }
    discounts = []
    for n in range(1, order + 1):
        freqs, estimates = [count_freqs.get((n, count), 0) for count in range(5)], {}
        if all(freqs[1:]):
            ratio = freqs[1] / (freqs[1] + 2 * freqs[2])
            estimates = {
                k: k - (k + 1) * ratio * freqs[k + 1] / freqs[k] for k in (1, 2, 3)
            }
        discounts.append(
            [estimates[k] if estimates.get(k, 0) > 0 else k / 2 for k in (1, 2, 3)]
        )
    return discounts


def compute_perplexity(
    texts: DataFrame, model: KneserNey, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Replace the ``text`` column, which must not be null, with ``n_bytes`` and per-byte ``perplexity``.

    Empty text has a null perplexity. No task loads the full model and no text is shuffled: texts are saved in
    bucketed blocks, and each block requests and receives log probabilities for its own distinct n-grams only.
    """
    order = model.order
    passthrough_schema = texts.drop("text").schema
    blocks, n_reducers = save_blocks(texts, block_bytes)

    def build_requests(block: pa.Table) -> pa.Table:
        return to_packets(block, n_reducers, _distinct_ngrams(block, order))

    def deduplicate_keys(packets: pa.Table) -> pa.Table:
        return pa.table({"gram": _sorted_unique(unpack(packets["keys"]))})

    def build_replies(packets: pa.Table, log_probs: pa.Table) -> pa.Table:
        return build_reply_packets(
            packets,
            log_probs["log"]
            .take(pc.index_in(unpack(packets["keys"]), log_probs["gram"]))
            .to_numpy(),
        )

    def score_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        log_prob_table = _NgramHashTable(
            unpack(replies["keys"]), unpack(replies["numbers"], np.float32)
        )
        chunks = split_batches(block.drop_columns("block").to_batches(), _CACHED_BYTES)
        return pa.Table.from_batches(
            [_score_batch(chunk, log_prob_table, order) for chunk in chunks]
        ).combine_chunks()

    requests = materialize(
        blocks.select("block", "text")
        .groupBy("block")
        .applyInArrow(build_requests, PACKET_SCHEMA)
    ).groupBy("desk")
    ngram_scores = model.probabilities(
        materialize(requests.applyInArrow(deduplicate_keys, "gram long"))
    )
    ngram_scores = materialize(
        ngram_scores.selectExpr("gram", "float(ln(probability)) AS log")
    )
    ngram_scores = ngram_scores.withColumn(
        "desk", get_reducer_id(col("gram"), n_reducers)
    ).groupBy("desk")
    replies = requests.cogroup(ngram_scores).applyInArrow(build_replies, PACKET_SCHEMA)
    schema = f"{passthrough_schema.toDDL()}, n_bytes long, perplexity double"
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


class _NgramHashTable:
    """A hash table keyed by n-gram. Collisions go to a smaller overflow table. Every key looked up must be present."""

    def __init__(self, grams: np.ndarray, values: np.ndarray, level: int = 1):
        bits = len(grams).bit_length() + 1
        self._slots = partial(_slots, bits=bits, level=level)
        self._grams = np.zeros(1 << bits, np.int64)
        self._values = np.zeros(1 << bits, values.dtype)
        slots = self._slots(grams)
        self._grams[slots] = grams
        inserted = self._grams[slots] == grams
        self._values[slots[inserted]] = values[inserted]
        self._rest = (
            None
            if inserted.all()
            else _NgramHashTable(grams[~inserted], values[~inserted], level + 1)
        )

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        slots = self._slots(grams)
        values = self._values.take(slots)
        collisions = np.flatnonzero(self._grams.take(slots) != grams)
        if len(collisions):
            values[collisions] = self._rest[grams[collisions]]
        return values


def _slots(grams: np.ndarray, bits: int, level: int = 1) -> np.ndarray:
    slots = grams.view(np.uint64) * np.uint64(pow(_HASH_MULTIPLIER, level, 1 << 64))
    slots >>= np.uint64(64 - bits)
    return slots.view(np.int64)


def _distinct_ngrams(block: pa.Table, order: int) -> np.ndarray:
    """Return the block's distinct n-grams. A cache of recent n-grams removes most duplicates before sorting."""
    bits = min(block["text"].nbytes.bit_length(), 20)
    cache, misses = np.zeros(1 << bits, np.int64), []
    for chunk in split_batches(block.to_batches(), _CACHED_BYTES):
        grams = _grams(chunk["text"], order).to_numpy()
        misses.append(grams[cache.take(_slots(grams, bits)) != grams])
        cache[_slots(misses[-1], bits)] = misses[-1]
    return _sorted_unique(np.concatenate(misses))


def _sorted_unique(grams: np.ndarray) -> np.ndarray:
    sorted_grams = np.sort(grams)
    return sorted_grams[run_start_mask(sorted_grams)]


def _grams(texts: pa.Array, order: int) -> pa.Array:
    """Return the packed n-gram ending at each byte of the texts."""
    data, offsets = from_binary(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    sentinel_bit = 1 << 8 * order
    grams = np.ndarray(len(data), ">i8", padded, offset=1, strides=(1,)) & (
        sentinel_bit - 1
    )
    for prefix_length in range(1, order):
        prefix_ends = (
            offsets[:-1][np.diff(offsets) >= prefix_length] + prefix_length - 1
        )
        grams[prefix_ends] |= int.from_bytes(
            [_START_SYMBOL] * (order - prefix_length) + [0] * prefix_length
        )
    grams |= sentinel_bit
    return pa.array(grams)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, BLOCK_BYTES):
        counts = [
            pc.value_counts(_grams(chunk["text"], order))
            for chunk in split_batches([batch], _CHUNK_BYTES)
        ]
        by_gram = pa.table(
            pa.chunked_array(counts).flatten(), ["gram", "count"]
        ).group_by("gram", use_threads=False)
        yield from by_gram.aggregate([("count", "sum")]).rename_columns(
            {"count_sum": "count"}
        ).to_batches()


def _score_batch(
    batch: pa.RecordBatch, log_prob_table: _NgramHashTable, order: int
) -> pa.RecordBatch:
    log_probs = log_prob_table[_grams(batch["text"], order).to_numpy()]
    offsets = from_binary(batch["text"])[1]
    lengths = np.diff(offsets)
    mean_log_probs = np.zeros(len(batch))
    non_empty = lengths > 0
    mean_log_probs[non_empty] = (
        np.add.reduceat(log_probs, offsets[:-1][non_empty], dtype=np.float64)
        / lengths[non_empty]
    )
    scored = batch.drop_columns("text").append_column("n_bytes", pa.array(lengths))
    return scored.append_column(
        "perplexity", pa.array(np.exp(-mean_log_probs), mask=~non_empty)
    )
