"""Near-duplicate detection using an inverted-index join on MinHash signature coordinates.

Each distinct shingle set is indexed under every (coordinate, value) of its signature. Two sets form a
candidate pair if they collide in at least ``needed`` posting lists. With each set's lists sorted by length,
such a pair must share a list in their *prefixes*, which omit the ``needed - 1`` longest lists. Prefix lists are
merged, the rest are only probed (Li, Lu and Lu, 2008), and candidates are verified on their full shingle sets.

Posting lists are never expanded into pairs. Lists with the same *pivot*, the member with the largest total
posting list length, form a *cell*, which is split into blocks of bounded size. The first pass compares each
block together with the pivot, which resolves even a very large near-duplicate cluster in linear time. The
second pass compares across blocks, only for members that are still in different components.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
)

from kilotrace.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    split_batches,
    expand_ranges,
    offsets_to_row_indices,
    run_start_mask,
)
from kilotrace.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    materialize,
    only,
    repartition_small_input,
    exclude_documents,
)
from kilotrace.llm.shingles import shingle_sets, sketch
from kilotrace.operators.components import connected_components, relabel_nodes
from kilotrace.operators.joins import lookup_join

_CHUNK_BYTES = 1024**2
_TILE_KEY_COLUMNS = ("cell", "low_block", "high_block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    For a pair with Jaccard similarity exactly ``threshold``, the false negative rate is below ``miss_rate``.
    A block holds about ``block_documents`` short texts or ``block_shingles`` shingles, whichever is reached first.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    coordinates: int = 64
    miss_rate: float = 1e-7
    block_documents: int = 1000
    block_shingles: int = 500_000

    @property
    def needed(self) -> int:
        """The required collision count: the largest that keeps the binomial tail within ``miss_rate``."""
        n, p = self.coordinates, self.threshold
        tail = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(mass <= self.miss_rate for mass in tail))

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Check whether ``intersection / union`` meets the threshold, using integer arithmetic to avoid rounding."""
        fraction = Fraction(self.threshold).limit_denominator(10**6)
        return intersection * fraction.denominator >= union * fraction.numerator


def find_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents that are connected, directly or transitively, by similar word shingle sets.

    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` (the cluster's
    smallest id) and ``kept`` (whether this is that document). Null texts and texts without words have an
    empty shingle set and match nothing. Null ids sort last. Duplicate rows get the same result; if
    different texts share a cluster's smallest id, only one is kept.
    """

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _CHUNK_BYTES):
            sketch_columns = sketch(
                batch["text"], similarity.shingle_words, similarity.coordinates
            )
            yield pa.record_batch(
                {name: batch[name] for name in DOCUMENT_KEY_COLUMNS} | sketch_columns
            )

    schema = "doc_id long, text_hash int, n_shingles long, digest binary, signature array<long>"
    texts = select_keyed_documents(documents)
    sketches = materialize(
        repartition_small_input(texts).mapInArrow(sketch_batches, schema)
    )
    first_doc_sql = "min(struct(doc_id IS NULL, doc_id, text_hash{})) AS first"
    deduplicated = (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(expr(first_doc_sql.format(", n_shingles, signature")))
    )
    fields = [
        f"first.{name}" for name in (*DOCUMENT_KEY_COLUMNS, "n_shingles", "signature")
    ]
    distinct_sets = materialize(
        deduplicated.select(
            monotonically_increasing_id().alias("node"), "digest", *fields
        )
    )

    labelled = distinct_sets.select(
        "digest", *DOCUMENT_KEY_COLUMNS, col("node").alias("label")
    )
    for labels in _cluster_shingle_sets(distinct_sets, texts, similarity):
        labelled = relabel_nodes(labelled, "label", labels)
    clusters = lookup_join(
        labelled,
        labelled.groupBy("label").agg(expr(first_doc_sql.format(""))),
        ["label"],
    )
    return lookup_join(
        sketches, clusters.select("digest", "first"), ["digest"], "left"
    ).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        "n_shingles",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "first IS NULL OR (first.doc_id <=> doc_id AND first.text_hash = text_hash) AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one full row per cluster, even if that row has exact duplicates. All rows without words are kept."""
    clustered = find_near_duplicates(documents, similarity).filter("n_shingles > 0")
    duplicates = materialize(
        clustered.groupBy(*DOCUMENT_KEY_COLUMNS, "kept")
        .count()
        .filter("NOT kept OR count > 1")
    )
    unique_docs = exclude_documents(documents, duplicates)
    duplicated_representatives = duplicates.filter("kept")
    if duplicated_representatives.isEmpty():
        return unique_docs
    return unique_docs.union(
        only(documents, duplicated_representatives).dropDuplicates(["doc_id", "text"])
    )


def _cluster_shingle_sets(
    distinct_sets: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[DataFrame]:
    """Yield the first pass's component labels, then, if needed, second-pass labels that merge those components."""
    probes = materialize(_with_prefix(distinct_sets, similarity.needed))
    weight_sql = f"greatest(1 / {similarity.block_documents}, n_shingles / {similarity.block_shingles})"
    members = materialize(
        _cell_members(probes.withColumn("weight", expr(f"least({weight_sql}, 0.5)")))
    )
    members = members.withColumn("label", col("node"))

    labels = connected_components(
        _links(_build_pivot_tiles(members), probes, texts, similarity)
    )
    yield labels
    cross_block_tiles = materialize(
        _build_cross_block_tiles(relabel_nodes(members, "label", labels))
    )
    if not cross_block_tiles.isEmpty():
        yield connected_components(_links(cross_block_tiles, probes, texts, similarity))


def _with_prefix(distinct_sets: DataFrame, min_collisions: int) -> DataFrame:
    """Keep sets that appear in at least ``min_collisions`` shared posting lists.

    Adds ``prefix`` (the prefix coordinates) and ``typical`` (the total length of the set's shared lists).
    Singleton lists would sort first by length but cannot produce a candidate pair, so they are excluded.
    """
    postings = distinct_sets.select(
        "node", posexplode("signature").alias("coordinate", "value")
    )
    list_lengths = materialize(
        postings.groupBy("coordinate", "value").count().filter("count > 1")
    )
    postings_by_node = lookup_join(
        postings, list_lengths.hint("shuffle_hash"), ["coordinate", "value"]
    ).groupBy("node")
    sorted_lists = postings_by_node.agg(
        sort_array(collect_list(struct("count", "coordinate")))["coordinate"].alias(
            "by_length"
        ),
        F.sum("count").alias("typical"),
    )
    prefix = F.slice("by_length", 1, size("by_length") - min_collisions + 1).alias(
        "prefix"
    )
    return (
        sorted_lists.filter(size("by_length") >= min_collisions)
        .select("node", "typical", prefix)
        .join(distinct_sets, "node")
    )


def _cell_members(probes: DataFrame) -> DataFrame:
    postings = probes.withColumn("coordinate", explode("prefix"))
    postings = postings.selectExpr(
        "coordinate", "signature[coordinate] AS value", "node", "typical", "weight"
    )
    pivot = F.max(struct("typical", "node"))["node"].alias("cell")
    pivots = (
        postings.groupBy("coordinate", "value")
        .agg(pivot, count("*").alias("length"))
        .filter("length > 1")
    )
    return (
        lookup_join(postings, pivots, ["coordinate", "value"])
        .select("cell", "node", "weight")
        .distinct()
    )


def _build_pivot_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the cell's pivot into each."""
    block_counts = members.groupBy("cell").agg(ceil(F.sum("weight")).alias("blocks"))
    block_sql = "explode(if(node = cell, sequence(0, blocks - 1), array(pmod(xxhash64(node), blocks)))) AS block"
    assignments = lookup_join(members, block_counts, ["cell"]).selectExpr(
        "cell", "node", "label", block_sql
    )
    return assignments.withColumns(
        {"low_block": col("block"), "high_block": col("block")}
    )


def _build_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all member pairs of each multi-block cell, except pairs within its largest component."""
    components = members.groupBy("cell", "label").agg(F.sum("weight").alias("weight"))
    cells = components.groupBy("cell").agg(
        F.max(struct("weight", "label")).alias("main"),
        F.sum("weight").alias("total"),
        count("*").alias("labels"),
    )
    cells = cells.filter("total > 0.999 AND labels > 1").selectExpr(
        "cell",
        "main.label AS main",
        "ceil(main.weight) AS main_blocks",
        "ceil(total - main.weight) AS stray_blocks",
    )
    block_sql = "if(label = main, stray_blocks + pmod(xxhash64(node), main_blocks), pmod(xxhash64(node), stray_blocks))"
    other_block_sql = "explode(sequence(0, stray_blocks - 1 + if(label = main, 0, main_blocks))) AS other"
    assignments = lookup_join(members, cells, ["cell"]).selectExpr(
        "cell", "node", "label", f"{block_sql} AS block", other_block_sql
    )
    return assignments.withColumns(
        {"low_block": least("block", "other"), "high_block": greatest("block", "other")}
    )


def _links(
    tiles: DataFrame, probes: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges between labels that span each tile's components. Only texts in a candidate pair are fetched."""

    def find_candidates(tile: pa.Table) -> pa.Table:
        return _count_collisions(tile, similarity)

    def verify_candidates(tile: pa.Table) -> pa.Table:
        return _verify_candidate_pairs(tile, similarity)

    with_signatures = tiles.join(probes, "node")
    passthrough_ddl = with_signatures.select(
        *_TILE_KEY_COLUMNS, *DOCUMENT_KEY_COLUMNS, "label"
    ).schema.toDDL()
    candidates = materialize(
        with_signatures.groupBy(*_TILE_KEY_COLUMNS).applyInArrow(
            find_candidates, f"{passthrough_ddl}, slot long, partners binary"
        )
    )
    candidate_texts = only(texts, candidates).dropDuplicates(list(DOCUMENT_KEY_COLUMNS))
    return (
        lookup_join(candidates, candidate_texts, DOCUMENT_KEY_COLUMNS)
        .groupBy(*_TILE_KEY_COLUMNS)
        .applyInArrow(verify_candidates, "source long, target long")
    )


def _count_collisions(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return the rows in candidate pairs, each with its ``slot`` and a bitmap of its ``partners`` in later slots."""
    tile = tile.sort_by([("typical", "descending"), ("node", "descending")])
    n_rows = len(tile)
    min_collisions = similarity.needed
    signatures = from_lists(tile["signature"])[0].reshape(n_rows, -1)
    labels, blocks, sizes = (
        tile[name].to_numpy() for name in ("label", "block", "n_shingles")
    )
    is_single_block = tile["low_block"][0] == tile["high_block"][0]

    coordinates, offsets = from_lists(tile["prefix"])
    row_indices = offsets_to_row_indices(offsets)
    in_prefix = np.zeros(signatures.shape, bool)
    in_prefix[row_indices, coordinates] = True
    values = signatures[row_indices, coordinates]
    order = np.lexsort((values, coordinates))
    list_ids = np.cumsum(
        run_start_mask(values[order]) | run_start_mask(coordinates[order])
    )
    postings = row_indices[order]
    list_ends = np.searchsorted(list_ids, list_ids, "right")
    sorted_positions = np.argsort(order)

    is_candidate = np.zeros((n_rows, n_rows), bool)
    for slot in range(n_rows - 1):
        positions = sorted_positions[offsets[slot] : offsets[slot + 1]]
        prefix_collisions = np.bincount(
            postings[
                expand_ranges(positions + 1, list_ends[positions] - positions - 1)
            ],
            minlength=n_rows,
        )
        passes_size_filter = similarity.reached(
            np.minimum(sizes, sizes[slot]), np.maximum(sizes, sizes[slot])
        )
        needs_comparison = (labels != labels[slot]) & (
            is_single_block | (blocks != blocks[slot])
        )
        probe_rows = np.flatnonzero(
            (prefix_collisions > 0) & passes_size_filter & needs_comparison
        )
        suffix_matches = (signatures[probe_rows] == signatures[slot]) & ~(
            in_prefix[probe_rows] & in_prefix[slot]
        )
        is_candidate[slot, probe_rows] = (
            prefix_collisions[probe_rows] + suffix_matches.sum(axis=1) >= min_collisions
        )

    slots = np.flatnonzero(is_candidate.any(axis=0) | is_candidate.any(axis=1))
    partner_bitmaps = pa.array(
        [bits.tobytes() for bits in np.packbits(is_candidate[slots], axis=1)],
        pa.binary(),
    )
    candidates = tile.select([*_TILE_KEY_COLUMNS, *DOCUMENT_KEY_COLUMNS, "label"]).take(
        slots
    )
    return candidates.append_column("slot", pa.array(slots)).append_column(
        "partners", partner_bitmaps
    )


def _verify_candidate_pairs(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Verify candidate pairs by exact Jaccard similarity, skipping pairs already connected by verified edges."""
    tile = tile.sort_by("slot")
    slots = tile["slot"].to_numpy()
    labels = tile["label"].to_numpy()
    shingles, offsets = shingle_sets(
        tile["text"].combine_chunks(), similarity.shingle_words
    )
    sizes = np.diff(offsets)
    components = labels.copy()
    in_current_set = np.zeros(shingles.max() + 1, bool)
    for row, bitmap in enumerate(tile["partners"].to_pylist()):
        candidates = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8))[slots]
            & (components != components[row])
        )
        if not len(candidates):
            continue
        current_shingles = shingles[offsets[row] : offsets[row + 1]]
        in_current_set[current_shingles] = True
        is_shared = in_current_set[
            shingles[expand_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_set[current_shingles] = False
        intersection = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            similarity.reached(
                intersection, sizes[candidates] + sizes[row] - intersection
            )
        ]
        components[np.isin(components, components[matches])] = components[row]
    return pa.table({"source": components, "target": labels}).filter(
        components != labels
    )
