"""Keyed pseudonymization that keeps values distinguishable without revealing them."""

import hashlib

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, sha2, unhex

# The block size of SHA-256, and the inner and outer pads of HMAC (RFC 2104).
_BLOCK_BYTES, _PADS = 64, (0x36, 0x5C)


def pseudonymize(value: Column, namespace: str, secret: str) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``namespace:value``, or null for null input.

    Tokens cannot be computed from guessed values without the secret. The key is embedded in the
    query plan, so Spark's event log must be protected like the secret itself.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    key = secret.encode()
    key = hashlib.sha256(key).digest() if len(key) > _BLOCK_BYTES else key
    inner, outer = (
        bytes(byte ^ pad for byte in key.ljust(_BLOCK_BYTES, b"\0")) for pad in _PADS
    )
    digest = sha2(
        concat(lit(inner + f"{namespace}:".encode()), value.cast("binary")), 256
    )
    return sha2(concat(lit(outer), unhex(digest)), 256)
