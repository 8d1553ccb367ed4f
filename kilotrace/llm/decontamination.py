"""Detect benchmark contamination with a prefix-filtered set similarity join, using only built-in expressions.

A *window* of a benchmark item is a set of positional word shingles. A document that meets the containment
threshold must contain some of the window's rarest shingles, its *prefix*, so only those are joined. Each match
implies a start position for the window. Candidates that pass the length and positional filters are verified
word by word.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    concat,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    row_number,
    size,
    struct,
    translate,
)

from kilotrace.functions.columns import with_column_once
from kilotrace.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    select_keyed_documents,
    materialize,
    measured,
    only,
    repartition_small_input,
    exclude_documents,
)
from kilotrace.operators.joins import lookup_join

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    containment: float = 1.0,
    shingle_words: int = 3,
) -> DataFrame:
    """Measure each document's overlap with the ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if shorter. It matches where at
    least a ``containment`` fraction of its shingles (all by default) align by position, ignoring ASCII case.
    Returns one row per input row: ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words covered by any match),
    ``item_ids`` (sorted as strings) and ``contaminated`` (at least ``min_hit_percent`` of the words are covered).

    Null text has no words and is never contaminated. Items without words match nothing. Items with a null id
    count toward ``n_hit`` but are omitted from ``item_ids``, which is deduplicated.
    """
    keyed_docs = repartition_small_input(select_keyed_documents(documents))
    windows = materialize(_windows(benchmark, window_words, shingle_words, containment))
    candidates = materialize(_candidates(keyed_docs, windows))

    shingle_match_sql = (
        "forall(sequence(k, k + c.width - 1), j -> c.words[j] = words[start + j])"
    )
    window_match_sql = f"size(filter(sequence(0, size(c.words) - c.width), k -> {shingle_match_sql})) >= c.needed"
    verified_match_sql = f"struct(filter(c.starts, start -> {window_match_sql}) AS starts, size(c.words) AS length, c.item_ids)"
    hit_positions_sql = (
        "flatten(transform(h.starts, start -> sequence(start, start + h.length - 1)))"
    )
    candidate_docs = only(keyed_docs, candidates).dropDuplicates(
        list(DOCUMENT_KEY_COLUMNS)
    )
    tokenized_docs = with_column_once(
        lookup_join(candidate_docs, candidates, DOCUMENT_KEY_COLUMNS),
        "words",
        _extract_words(),
    )
    hits = expr(
        f"filter(transform(candidates, c -> {verified_match_sql}), h -> size(h.starts) > 0)"
    )
    hit_stats = with_column_once(tokenized_docs, "hits", hits).selectExpr(
        *DOCUMENT_KEY_COLUMNS,
        f"size(array_distinct(flatten(transform(hits, h -> {hit_positions_sql})))) AS n_hit",
        "sort_array(array_distinct(flatten(hits.item_ids))) AS item_ids",
    )
    word_counts = keyed_docs.select(
        *DOCUMENT_KEY_COLUMNS,
        regexp_count("text", lit(_WORD_PATTERN)).cast("long").alias("n_words"),
    )
    return (
        lookup_join(word_counts, materialize(hit_stats), DOCUMENT_KEY_COLUMNS, "left")
        .selectExpr(
            *DOCUMENT_KEY_COLUMNS,
            "n_words",
            "coalesce(n_hit, 0L) AS n_hit",
            "coalesce(item_ids, array()) AS item_ids",
        )
        .withColumn(
            "contaminated",
            expr(f"n_hit > 0 AND 100 * n_hit >= {min_hit_percent} * n_words"),
        )
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, preserving all input columns."""
    return exclude_documents(
        documents,
        materialize(
            find_contamination(documents, benchmark, **options).filter("contaminated")
        ),
    )


def _extract_words() -> Column:
    return regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(_WORD_PATTERN), 0
    )


def _windows(
    benchmark: DataFrame, window_words: int, shingle_words: int, containment: float
) -> DataFrame:
    """Return each distinct ``window`` with its ``words``, ``item_ids``, and total and required shingle counts."""
    items = benchmark.select(
        col("item_id").cast("string").alias("item_id"), _extract_words().alias("item")
    )
    sliding_windows_sql = f"transform(sequence(1, greatest(size(item) - {window_words - 1}, 1)), i -> slice(item, i, {window_words}))"
    return (
        items.filter("size(item) > 0")
        .selectExpr("item_id", f"explode({sliding_windows_sql}) AS words")
        .groupBy("words")
        .agg(collect_set("item_id").alias("item_ids"))
        .withColumns({"window": monotonically_increasing_id(), "length": size("words")})
        .withColumn("width", least("length", lit(shingle_words)))
        .withColumn("n_shingles", expr("length - width + 1"))
        .withColumn(
            "needed", expr(f"greatest(int(ceil(n_shingles * {containment}BD)), 1)")
        )
    )


def _hash_shingles(widths: list[int]) -> Column:
    """Hash the shingle starting at each position in ``words``, concatenating the results for all ``widths``."""
    hash_args = [
        ", ".join(f"get(words, i + {offset})" for offset in range(width))
        for width in widths
    ]
    return concat(
        *(
            expr(f"transform(words, (word, i) -> xxhash64({width}, {args}))")
            for width, args in zip(widths, hash_args)
        )
    )


def _candidates(keyed_docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Return each document's ``candidates``: windows with the ``starts`` that pass the filters."""
    widths = sorted(
        width for (width,) in windows.select("width").distinct().collect()
    ) or [1]
    shingle_hashes_sql = "transform(sequence(1, n_shingles), i -> xxhash64(width, slice(words, i, width)))"
    size_columns = ("length", "n_shingles", "needed")
    window_shingles = windows.selectExpr(
        "window",
        *size_columns,
        f"posexplode({shingle_hashes_sql}) AS (offset, shingle)",
    )

    tokenized_docs = with_column_once(keyed_docs, "words", _extract_words())
    doc_shingles = tokenized_docs.withColumn("n_words", size("words")).select(
        *DOCUMENT_KEY_COLUMNS,
        "n_words",
        posexplode(_hash_shingles(widths)).alias("place", "shingle"),
    )
    matched_shingles = lookup_join(
        doc_shingles,
        measured(window_shingles.select("shingle").distinct()),
        ["shingle"],
        "left_semi",
    )
    matched_shingles = materialize(
        matched_shingles.selectExpr(
            *DOCUMENT_KEY_COLUMNS, "n_words", "place % n_words AS position", "shingle"
        )
    )

    # Include one extra shingle in the prefix so the positional filter below can reject spurious matches.
    rarity_rank = row_number().over(
        Window.partitionBy("window").orderBy(asc_nulls_first("count"), "offset")
    )
    prefixes = materialize(
        lookup_join(
            window_shingles,
            matched_shingles.groupBy("shingle").count(),
            ["shingle"],
            "left",
        )
        .withColumns(
            {
                "rarity": rarity_rank,
                "prefix_size": expr("least(n_shingles - needed + 2, n_shingles)"),
            }
        )
        .filter("rarity <= prefix_size AND count IS NOT NULL")
        .selectExpr(
            "shingle",
            "window",
            "offset",
            "length",
            "needed - (n_shingles - prefix_size) AS needed_in_prefix",
        )
    )
    candidate_starts = (
        lookup_join(matched_shingles, measured(prefixes), ["shingle"])
        .withColumn("start", expr("position - offset"))
        .filter("length <= n_words AND start BETWEEN 0 AND n_words - length")
        .groupBy(*DOCUMENT_KEY_COLUMNS, "window", "start", "needed_in_prefix")
        .agg(size(collect_set("offset")).alias("aligned"))
        .filter("aligned >= needed_in_prefix")
        .groupBy(*DOCUMENT_KEY_COLUMNS, "window")
        .agg(collect_list("start").alias("starts"))
    )
    candidates = collect_list(
        struct("words", "width", "needed", "item_ids", "starts")
    ).alias("candidates")
    return (
        lookup_join(candidate_starts, windows, ["window"])
        .groupBy(*DOCUMENT_KEY_COLUMNS)
        .agg(candidates)
    )
