"""Detect and redact credentials in documents, in a single pass without a shuffle.

Matches of the three plaintext patterns are always reported. Other encoded-looking strings are candidates,
reported only if they decode to a private key or a signed token, possibly through nested encodings.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from kilotrace.llm.documents import select_keyed_documents
from kilotrace.llm.key_formats import decode_base64, is_signed_token, private_key_kind

PLAINTEXT_KINDS = ("assign", "access", "hex")

_ASSIGNMENT = re.compile(
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

_PEM_BLOCK = re.compile(
    r"-----BEGIN ([A-Z0-9 ]{1,64})-----([A-Za-z0-9+/=\s\\]+)-----END \1-----", re.A
)
_LINE_BREAKS = re.compile(r"\s|\\[nr]|\\")
_JWT = re.compile(r"(?<![\w-])([\w-]{16,}+)\.[\w-]*+\.([\w-]{43,})", re.A)
_BASE64 = re.compile(r"[\w+/-]{40,}={0,2}", re.A)
_ANY_HEX = re.compile(r"[0-9A-Fa-f]{64,}")
_MAX_DECODE_DEPTH = 2
# Every secret pattern above requires one of these, so a linear-time regex engine can prefilter whole batches.
_PREFILTER_PATTERN = (
    r"(?i:password|passwd|secret|token|api_?key)|AKIA|-----BEGIN|[\w+/-]{32}"
)

_SPAN_TYPE = pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})


def find_secrets(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and secret ``spans``: ``kind``, ``start`` and exclusive ``end``, in code points.

    The plaintext kinds are ``assign`` (a keyword with a value of eight or more characters), ``access`` (a cloud
    access key) and ``hex`` (32 or more hex digits). The validated kinds are ``signed_token`` and those returned by
    :func:`~kilotrace.llm.key_formats.private_key_kind`. A span covers the full match, and kinds may overlap.
    Spans are ordered by start, then by kind as listed here. Null and empty texts have no spans.
    """
    return select_keyed_documents(documents).select(
        "doc_id", secret_spans(col("text")).alias("spans")
    )


def redact_secrets(documents: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace each group of overlapping secrets in ``text`` with ``mask``, preserving all rows, columns and nulls."""

    def mask_batch(texts: pa.Array) -> pa.Array:
        # Return null for unchanged texts to avoid serializing them back to the JVM.
        masked = [None] * len(texts)
        for row, content, spans in _scan(texts):
            masked[row] = mask.join(_split_around_spans(content, spans))
        return pa.array(masked, pa.string())

    text = col("text").cast("string")
    return documents.withColumn(
        "text", coalesce(arrow_udf(mask_batch, "string")(text), text)
    )


def secret_spans(text: Column) -> Column:
    """Return the secret spans for any text column, as described in :func:`find_secrets`."""

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans_by_row = {row: spans for row, _, spans in _scan(texts)}
        return pa.array(
            [spans_by_row.get(row, []) for row in range(len(texts))],
            pa.list_(_SPAN_TYPE),
        )

    return arrow_udf(scan_batch, "array<struct<kind: string, start: int, end: int>>")(
        text
    )


def _scan(texts: pa.Array) -> Iterator[tuple[int, str, list[tuple[str, int, int]]]]:
    """Yield the row index, text and sorted spans for each text that contains a secret."""
    is_candidate = pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
    for row in np.flatnonzero(is_candidate.to_numpy(zero_copy_only=False)).tolist():
        content = texts[row].as_py()
        if spans := sorted(
            [
                *_find_plaintext_secrets(content),
                *_find_validated_secrets(content, _MAX_DECODE_DEPTH),
            ],
            key=lambda span: span[1],
        ):
            yield row, content, spans


def _split_around_spans(text: str, spans: list[tuple[str, int, int]]) -> Iterator[str]:
    """Yield the text before, between and after the groups of overlapping spans."""
    position = 0
    for _, start, end in spans:
        if start >= position:
            yield text[position:start]
        position = max(position, end)
    yield text[position:]


def _find_plaintext_secrets(text: str) -> Iterator[tuple[str, int, int]]:
    for kind, pattern in zip(PLAINTEXT_KINDS, (_ASSIGNMENT, _ACCESS_KEY, _HEX)):
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[2]) >= _MIN_ASSIGNED_CHARS:
                yield kind, *match.span()


def _find_validated_secrets(
    text: str, remaining_depth: int
) -> Iterator[tuple[str, int, int]]:
    position = 0
    while match := _JWT.search(text, position):
        is_signed = is_signed_token(match[1], match[2])
        if is_signed:
            yield "signed_token", *match.span()
        position = match.end(0 if is_signed else 1)

    for match, data in _decode_candidates(text):
        kind = private_key_kind(data)
        if not kind and remaining_depth and data.isascii():
            kind, *_ = next(
                _find_validated_secrets(data.decode(), remaining_depth - 1), [None]
            )
        if kind:
            yield kind, *match.span()


def _decode_candidates(text: str) -> Iterator[tuple[re.Match, bytes]]:
    position = 0
    for pem_match in [*_PEM_BLOCK.finditer(text), None]:
        for match in _BASE64.finditer(
            text, position, pem_match.start() if pem_match else len(text)
        ):
            yield match, decode_base64(match[0])
            for hex_match in _ANY_HEX.finditer(text, *match.span()):
                if len(hex_match[0]) % 2 == 0:
                    yield hex_match, bytes.fromhex(hex_match[0])
        if pem_match:
            yield pem_match, decode_base64(_LINE_BREAKS.sub("", pem_match[2]))
            position = pem_match.end()
