"""Detect private keys and signed tokens by validating the structure of their decoded bytes."""

import base64
import binascii
import json

# DER tags (ITU-T X.690).
_INTEGER = 0x02
_OCTETS = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
# OID prefixes of the PKCS #5 and PKCS #12 password-based encryption schemes.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_MAX_DEPTH = 16
_OPENSSH_MAGIC = b"openssh-key-v1\0"
# Valid signature lengths in bytes for each algorithm in RFC 7518 and RFC 8037.
_SIGNATURE_BYTES = {
    **{f"HS{bits}": (bits // 8,) for bits in (256, 384, 512)},
    **{
        f"{scheme}{bits}": range(64, 2049)
        for scheme in ("RS", "PS")
        for bits in (256, 384, 512)
    },
    **{
        "ES256": (64,),
        "ES256K": (64,),
        "ES384": (96,),
        "ES512": (132,),
        "EdDSA": (64, 114),
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, with or without padding. Return empty bytes for invalid input."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def is_signed_token(header: str, signature: str) -> bool:
    """Check that a JWT header declares a known signing algorithm and the signature length is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    return isinstance(algorithm, str) and len(
        decode_base64(signature)
    ) in _SIGNATURE_BYTES.get(algorithm, ())


def private_key_kind(data: bytes) -> str | None:
    """Return the private key type of ``data``, or None. Public keys and certificates are not treated as secrets."""
    if data.startswith(_OPENSSH_MAGIC):
        return "openssh_key" if _is_openssh_container(data) else None
    match _parse_der_elements(memoryview(data)):
        case [(tag, fields)] if tag == _SEQUENCE:
            return _der_key_kind(
                [tag for tag, _ in fields], [value for _, value in fields]
            )
    return None


def _der_key_kind(tags: list[int], values: list) -> str | None:
    if tags == [_SEQUENCE, _OCTETS] and _get_algorithm_oid(values[0]).startswith(
        _PBE_OID_PREFIXES
    ):
        return "encrypted_key"
    if tags[:1] != [_INTEGER] or values[0] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [_INTEGER] * 9:
        return "rsa_key"
    if tags == [_INTEGER] * 6:
        return "dsa_key"
    if (
        tags[1:3] == [_SEQUENCE, _OCTETS]
        and _get_algorithm_oid(values[1])
        and _parse_der_elements(values[2])
    ):
        return "pkcs8_key"
    if tags[1:2] == [_OCTETS] and values[0] == b"\1" and len(values[1]) >= 20:
        return "ec_key"
    return None


def _get_algorithm_oid(fields: list) -> bytes:
    return bytes(fields[0][1]) if fields and fields[0][0] == _OBJECT_ID else b""


def _parse_der_elements(
    data: memoryview, depth: int = 0
) -> list[tuple[int, memoryview | list]] | None:
    """Parse DER into (tag, value) pairs, or return None if the lengths are inconsistent at any nesting level."""
    elements = []
    while data:
        if len(data) < 2 or data[1] == 0x80 or depth > _MAX_DEPTH:
            return None
        start = 2 + max(data[1] - 0x80, 0)
        stop = start + (data[1] if start == 2 else int.from_bytes(data[2:start]))
        if stop > len(data):
            return None
        value = (
            _parse_der_elements(data[start:stop], depth + 1)
            if data[0] & _CONSTRUCTED
            else data[start:stop]
        )
        if value is None:
            return None
        elements.append((data[0], value))
        data = data[stop:]
    return elements


def _is_openssh_container(data: bytes) -> bool:
    """Validate the OpenSSH layout: cipher, KDF name, KDF options, a key count of 1, public key and private key."""
    offset = len(_OPENSSH_MAGIC)
    for is_key_count in (False, False, False, True, False, False):
        length_or_count = int.from_bytes(data[offset : offset + 4])
        if is_key_count and length_or_count != 1:
            return False
        offset += 4 if is_key_count else 4 + length_or_count
    # Authenticated ciphers append a 16-byte tag.
    return len(data) - offset in (0, 16)
