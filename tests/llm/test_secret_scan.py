"""Every credential here is made up for the tests; the keys have the right structure but are random bytes."""

import base64
import json
import random
import re
from hashlib import sha256

import pyarrow.parquet as pq

from kilotrace.llm import queries
from kilotrace.llm.secret_scan import PLAINTEXT_KINDS, find_secrets, redact_secrets
from tests.llm.support import EDGE_CASE_TEXTS, sort_null_safe, table

noise = random.Random(1).randbytes


def reference_secret_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 8
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 16
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 32
    ]
    return sorted(spans, key=lambda span: span[1])


def encode_der(tag: int, *parts: bytes) -> bytes:
    body = b"".join(parts)
    return (
        bytes([tag])
        + (bytes([len(body)]) if len(body) < 128 else b"\x82" + len(body).to_bytes(2))
        + body
    )


def encode_pem(label: str, data: bytes) -> str:
    return f"-----BEGIN {label}-----\n{base64.encodebytes(data).decode()}-----END {label}-----"


def make_jwt(header: object, signature_bytes: int) -> str:
    parts = (json.dumps(header).encode(), b'{"sub": "nobody"}', noise(signature_bytes))
    return ".".join(
        base64.urlsafe_b64encode(part).decode().rstrip("=") for part in parts
    )


def test_plaintext_spans_match_reference_regexes(spark):
    rng = random.Random(2)
    parts = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        "'",
        " ",
        "AKIA",
        "ABCDEF",
        "0123456789abcdef",
        "x",
        "🙂",
        "\n",
    ]
    texts = ["".join(rng.choices(parts, k=25)) for _ in range(2000)] + EDGE_CASE_TEXTS
    texts += [
        "token=token: 12345678",
        "a" * 300_000,
        "password" + " " * 300_000,
        "word " * 100_000 + "secret=12345678",
    ]
    rows = [*enumerate(texts), (None, "passwd=12345678"), (0, texts[0])]

    actual = [
        (doc_id, list(map(tuple, spans)))
        for doc_id, spans in find_secrets(table(spark, rows)).collect()
    ]

    assert sort_null_safe(actual) == sort_null_safe(
        (doc_id, reference_secret_spans(text or "")) for doc_id, text in rows
    )


def test_reports_only_structurally_valid_candidates(spark):
    rsa = encode_der(
        0x30, encode_der(2, b"\0"), *(encode_der(2, noise(64)) for _ in range(8))
    )
    curve = encode_der(0x30, encode_der(6, bytes.fromhex("2b6570")))
    pkcs8 = encode_der(
        0x30, encode_der(2, b"\0"), curve, encode_der(4, encode_der(4, noise(32)))
    )
    encrypted = encode_der(
        0x30,
        encode_der(0x30, encode_der(6, bytes.fromhex("2a864886f70d01050d"))),
        encode_der(4, noise(80)),
    )
    fields = [
        len(field).to_bytes(4) + field
        for field in (b"none", b"none", b"", noise(51), noise(136))
    ]
    openssh = b"openssh-key-v1\0" + b"".join(
        [*fields[:3], (1).to_bytes(4), *fields[3:]]
    )
    cases = {
        encode_pem("RSA PRIVATE KEY", rsa): "rsa_key",
        encode_pem("RSA PRIVATE KEY", rsa).replace("\n", "\\n"): "rsa_key",
        base64.b64encode(
            encode_pem("RSA PRIVATE KEY", rsa).encode()
        ).decode(): "rsa_key",
        base64.b64encode(pkcs8).decode(): "pkcs8_key",
        pkcs8.hex().upper(): "pkcs8_key",
        encode_der(
            0x30, encode_der(2, b"\1"), encode_der(4, noise(32))
        ).hex(): "ec_key",
        encode_pem("ENCRYPTED PRIVATE KEY", encrypted): "encrypted_key",
        encode_pem("OPENSSH PRIVATE KEY", openssh): "openssh_key",
        make_jwt({"alg": "HS256", "typ": "JWT"}, 32): "signed_token",
        make_jwt({"alg": "RS256"}, 256): "signed_token",
        encode_pem("RSA PRIVATE KEY", rsa[:-1]): None,
        encode_pem("RSA PRIVATE KEY", rsa[:8] + b"\x41" + rsa[9:]): None,
        encode_pem("OPENSSH PRIVATE KEY", openssh[:-3]): None,
        encode_pem(
            "PUBLIC KEY", encode_der(0x30, curve, encode_der(3, noise(33)))
        ): None,
        encode_pem("PRIVATE KEY", b"your key goes here"): None,
        base64.b64encode(noise(300)).decode(): None,
        make_jwt({"alg": "HS256"}, 40): None,
        make_jwt({"alg": ["HS256"]}, 32): None,
        make_jwt("not a header at all", 32): None,
    }

    result_df = find_secrets(
        table(spark, [(n, f"é🙂 {text} end") for n, text in enumerate(cases)])
    ).orderBy("doc_id")

    validated_spans = [
        [span for span in row.spans if span.kind not in PLAINTEXT_KINDS]
        for row in result_df.collect()
    ]
    assert validated_spans == [
        [(kind, 3, 3 + len(text))] if kind else [] for text, kind in cases.items()
    ]


def test_redaction_preserves_rows_and_surrounding_text(spark):
    key = "AKIA" + "X" * 16
    rows = [
        (1, f"é token={'ab' * 20} and {key}."),
        (2, key),
        (3, None),
        (4, ""),
        (None, "nothing"),
    ]
    documents_df = table(spark, rows)

    redacted_df = redact_secrets(documents_df, "#")

    assert redacted_df.columns == documents_df.columns
    assert redacted_df.select("doc_id", "text").collect() == [
        (1, "é # and #."),
        (2, "#"),
        *rows[2:],
    ]


def test_empty_input(spark):
    assert find_secrets(table(spark, [])).collect() == []


def test_query_on_sample_data(spark, sample_dir):
    expected = []
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = reference_secret_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in PLAINTEXT_KINDS]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert sorted(queries.secret_findings(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_redacts_many_secrets_in_one_pass(spark):
    # The digests are synthetic.
    num_lines = 100_000
    listing = "".join(f"{n:032x} été.txt\n" for n in range(num_lines))

    (redacted,) = (
        redact_secrets(table(spark, [(1, listing)]), mask="*").select("text").first()
    )

    assert redacted == "* été.txt\n" * num_lines
