"""Toxicity scoring with a factorization machine over hashed terms.

Pairwise feature interactions capture patterns that a linear model cannot, such as a word that is harmless
when describing an object but insulting when it co-occurs with a mention of a group.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import first, xxhash64

from kilotrace.llm.arrays import (
    from_lists,
    hash_strings,
    lengths_to_offsets,
    split_batches,
    offsets_to_row_indices,
    run_start_mask,
    to_lists,
)
from kilotrace.llm.documents import (
    select_keyed_documents,
    materialize,
    measured,
    repartition_small_input,
)
from kilotrace.llm.factorization import FactorizationMachine
from kilotrace.operators.joins import lookup_join

_CHUNK_BYTES = 2 * 1024**2
_STEM_LENGTHS = (4, 6)
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"
_CONFIDENCE_Z = 3.0
_PRIOR_WEIGHT = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine and each hashed term's ``salience``: its association with toxic texts, from 0 to 1."""

    machine: FactorizationMachine
    salience: np.ndarray

    def values(self, terms: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return length-normalized feature values plus salience, so that long texts do not dilute salient terms."""
        lengths = np.diff(offsets)
        return self.salience[terms] + np.repeat(
            1 / np.sqrt(np.maximum(lengths, 1), dtype=np.float32), lengths
        )

    def scores(self, texts: pa.Array) -> np.ndarray:
        terms, offsets = hashed_terms(texts, len(self.salience))
        return self.machine.probabilities(terms, self.values(terms, offsets), offsets)


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    buckets: int = 1 << 20,
    rank: int = 4,
    epochs: int = 4,
    sample_terms: int = 3_000_000,
) -> ToxicityModel:
    """Train a toxicity model on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Salience is computed over all labelled texts. The factorization machine is fitted on a deterministic sample of
    about ``sample_terms`` terms, so neither the sample nor the model grows with the corpus. Null labels and ids are
    ignored. Texts are deduplicated and count as toxic if any label says so. Without labels, every score is 0.5.
    """
    valid_labels = (
        labels.selectExpr("bigint(doc_id) AS doc_id", "int(toxic) AS toxic")
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    labelled = lookup_join(
        select_keyed_documents(documents), measured(valid_labels), ["doc_id"]
    )
    keyed = repartition_small_input(
        labelled.select(xxhash64("text").alias("key"), "toxic", "text")
    )
    examples = keyed.mapInArrow(
        partial(_with_terms, buckets=buckets), "key long, toxic int, terms array<int>"
    )
    examples = materialize(
        examples.groupBy("key").agg(
            F.max("toxic").alias("toxic"), first("terms").alias("terms")
        )
    )

    totals = examples.selectExpr("count(*)", "sum(toxic)", "sum(size(terms))").first()
    n_texts, n_toxic, n_terms = (total or 0 for total in totals)
    partial_counts = examples.mapInArrow(
        partial(_count_terms, buckets=buckets), "term long, texts long, toxic long"
    )
    counts = (
        partial_counts.groupBy("term").agg(F.sum("texts"), F.sum("toxic")).toArrow()
    )
    terms, doc_freq, toxic_freq = (column.to_numpy() for column in counts.columns)
    base_rate = (n_toxic + 1) / (n_texts + 2)
    salience = np.zeros(buckets, np.float32)
    salience[terms] = _compute_salience(toxic_freq, doc_freq, base_rate)

    fraction = sample_terms / max(n_terms + n_texts, sample_terms)
    sample = (
        examples.filter(f"pmod(key, {1 << 40}) < {fraction * (1 << 40)}")
        .toArrow()
        .sort_by("key")
    )
    return _fit(sample, salience, base_rate, rank, epochs)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score each full text independently, returning ``doc_id`` and a ``score`` in [0, 1]. Null text scores as empty."""
    broadcast_model = documents.sparkSession.sparkContext.broadcast(
        (vars(model.machine), model.salience)
    )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parameters, salience = broadcast_model.value
        local_model = ToxicityModel(FactorizationMachine(**parameters), salience)
        for batch in split_batches(batches, _CHUNK_BYTES):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": local_model.scores(batch["text"])}
            )

    return repartition_small_input(
        select_keyed_documents(documents).drop("text_hash")
    ).mapInArrow(score_partition, "doc_id long, score double")


def hashed_terms(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct hashed terms as a ragged array: lowercase words, plus stems to match inflections."""
    chunked = pc.ascii_split_whitespace(texts)
    chunks = chunked.flatten().dictionary_encode()
    split = pc.ascii_split_whitespace(
        pc.replace_substring_regex(
            pc.utf8_lower(chunks.dictionary), _NON_WORD_PATTERN, " "
        )
    )
    is_word = pc.binary_length(split.flatten()).to_numpy() > 0
    words = split.flatten().filter(is_word)
    forms = [
        words,
        *(pc.utf8_slice_codeunits(words, 0, length) for length in _STEM_LENGTHS),
    ]
    hashes = (
        np.stack([hash_strings(form) for form in forms], axis=1).ravel()
        % np.uint64(buckets)
    ).astype(np.int32)

    hashes_by_chunk = to_lists(
        hashes, lengths_to_offsets(is_word)[split.offsets.to_numpy()] * len(forms)
    )
    terms, chunk_offsets = from_lists(hashes_by_chunk.take(chunks.indices))
    keys = np.sort(
        offsets_to_row_indices(chunk_offsets[chunked.offsets.to_numpy()]) << 32 | terms
    )
    keys = keys[run_start_mask(keys)]
    return keys.astype(np.int32), np.searchsorted(keys, np.arange(len(texts) + 1) << 32)


def _with_terms(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _CHUNK_BYTES):
        yield batch.drop_columns("text").append_column(
            "terms", to_lists(*hashed_terms(batch["text"], buckets))
        )


def _count_terms(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 * buckets, np.int64)
    for batch in split_batches(batches, _CHUNK_BYTES, "terms"):
        terms, offsets = from_lists(batch["terms"])
        np.add.at(
            counts,
            2 * terms + np.repeat(batch["toxic"].to_numpy(), np.diff(offsets)),
            1,
        )
    doc_freq = counts[::2] + counts[1::2]
    seen_terms = np.flatnonzero(doc_freq)
    yield pa.record_batch(
        {
            "term": seen_terms,
            "texts": doc_freq[seen_terms],
            "toxic": counts[1::2][seen_terms],
        }
    )


def _compute_salience(
    toxic_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return how far the Wilson lower bound on each term's toxic rate exceeds the base rate, scaled to [0, 1]."""
    z = _CONFIDENCE_Z
    lower_bound = (
        toxic_freq
        + z**2 / 2
        - z * np.sqrt(toxic_freq * (1 - toxic_freq / doc_freq) + z**2 / 4)
    ) / (doc_freq + z**2)
    return np.maximum(lower_bound - base_rate, 0) / (1 - base_rate)


def _fit(
    sample: pa.Table, salience: np.ndarray, base_rate: float, rank: int, epochs: int
) -> ToxicityModel:
    """Fit the model, initializing weights from salience so that toxic terms missing from the sample still count."""
    terms, offsets = from_lists(sample["terms"])
    factors = 0.02 * np.random.default_rng(0).standard_normal(
        (rank, len(salience)), np.float32
    )
    factors[:, np.bincount(terms, minlength=len(salience)) == 0] = 0
    machine = FactorizationMachine(
        np.log(base_rate / (1 - base_rate)), _PRIOR_WEIGHT * salience, factors
    )
    model = ToxicityModel(machine, salience)
    machine.fit(
        terms, model.values(terms, offsets), offsets, sample["toxic"].to_numpy(), epochs
    )
    return model
