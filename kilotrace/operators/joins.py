"""Equi-joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

BROADCAST_LIMIT_BYTES = 64 * 1024**2
_FIELD_BYTES = 16
_FILTER_WORDS = 1 << 20


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe join on ``keys``, keeping the columns of ``rows`` first.

    Adaptive query execution splits a skewed join partition only if both inputs come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain equi-join next to an
    aggregate or window on the same key meets neither condition. A null-safe join is partitioned on
    derived expressions that no adjacent operator shares, so a hot key can always be split.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return rows.join(lookup.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs in ``lookup``. Duplicate lookup keys have no effect."""
    return lookup_join(rows, lookup.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not occur in ``lookup``."""
    return lookup_join(rows, lookup.select(*keys).distinct(), keys, "left_anti")


def adaptive_semi_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Like :func:`semi_join`, but size ``lookup`` first and broadcast it if small, to avoid shuffling ``rows``.

    For a large lookup, only the rows that pass a Bloom filter are shuffled.
    """
    distinct_keys = lookup.select(*keys).distinct()
    if _measure(distinct_keys) <= BROADCAST_LIMIT_BYTES:
        return lookup_join(rows, distinct_keys.hint("broadcast"), keys, "left_semi")
    candidates, _ = split_by_bloom_filter(rows, lookup, keys)
    return lookup_join(candidates, distinct_keys.hint("merge"), keys, "left_semi")


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of ``lookup``, without shuffling either.

    The Bloom filter has a bounded size, so its false positive rate grows with the number of lookup keys.
    """
    if rows.select(*keys).dtypes != lookup.select(*keys).dtypes:
        # Equal values of different types have different hashes.
        return rows, rows.limit(0)
    key_hash = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"pmod({key_hash}, {_FILTER_WORDS})")
    bitmask = f"shiftleft(1L, int(({key_hash} >> 40) & 63)) | shiftleft(1L, int(({key_hash} >> 46) & 63))"
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask}) AS _set")
    )
    probed = rows.join(
        bloom_filter.hint("broadcast"), word_index == col("_word"), "left"
    )
    might_match = expr(f"(({bitmask}) & ~coalesce(_set, 0L)) = 0")
    return probed.filter(might_match).drop("_word", "_set"), probed.filter(
        ~might_match
    ).drop("_word", "_set")


def broadcast_if_small(
    frame: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Estimate a join input's size with one Spark job; hint a broadcast join if it fits, else a sort-merge join.

    Intended for exploded DataFrames, whose size Spark underestimates.
    """
    return frame.hint("broadcast" if _measure(frame) <= limit_bytes else "merge")


def _measure(frame: DataFrame) -> int:
    size_exprs = [f"{_FIELD_BYTES * len(frame.columns)}L"]
    for name, dtype in frame.dtypes:
        if dtype.startswith(("string", "array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(string(`{name}`)), 0)")
    return frame.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]
