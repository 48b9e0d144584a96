"""Fernet tokens as Spark column expressions (no Python in the data path).

Token layout (the public Fernet format), URL-safe base64 with padding of:

    0x80 | 8-byte big-endian Unix seconds | 16-byte IV | AES-128-CBC(PKCS7) ciphertext | HMAC-SHA256

A key is 32 bytes in URL-safe base64: the first 16 bytes sign, the last 16 encrypt.
``aes_encrypt`` in CBC mode returns IV | ciphertext with a fresh random IV per row, and the
HMAC is built from two ``sha2`` calls over the padded key (RFC 2104). The key is always a
column (joined in from a key table), never a literal, so key bytes do not appear in plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VERSION = bytearray(b"\x80")
BLOCK = 64  # SHA-256 block size in bytes
IPAD = 0x36
OPAD = 0x5C
# Bytes of a token around the ciphertext: version 1 + time 8 + IV 16 + HMAC 32.
OVERHEAD = 57


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_bytes(key: str | Column) -> Column:
    """The 32 raw bytes of a URL-safe base64 Fernet key."""
    return F.try_to_binary(F.translate(_col(key), "-_", "+/"), F.lit("base64"))


def signing_key(key: str | Column) -> Column:
    return F.substring(key_bytes(key), 1, 16)


def encryption_key(key: str | Column) -> Column:
    return F.substring(key_bytes(key), 17, 16)


def _xor_pad(key16: Column, pad: int) -> Column:
    """key16 XOR pad byte, followed by (64 - 16) pad bytes: the HMAC inner or outer key."""
    hexed = F.hex(key16)
    parts = []
    for i in range(16):
        byte = F.conv(F.substring(hexed, 2 * i + 1, 2), 16, 10).cast("int")
        parts.append(F.lpad(F.hex(byte.bitwiseXOR(F.lit(pad))), 2, "0"))
    return F.concat(F.unhex(F.concat(*parts)), F.lit(bytearray([pad] * (BLOCK - 16))))


def hmac_sha256(key16: Column, message: Column) -> Column:
    inner = F.unhex(F.sha2(F.concat(_xor_pad(key16, IPAD), message), 256))
    return F.unhex(F.sha2(F.concat(_xor_pad(key16, OPAD), inner), 256))


def _b64url(b: Column) -> Column:
    return F.translate(F.regexp_replace(F.base64(b), "[\\r\\n]", ""), "+/", "-_")


def _time_bytes(seconds: Column) -> Column:
    return F.unhex(F.lpad(F.hex(seconds.cast("bigint")), 16, "0"))


def with_fernet_token(df, plain: str, key: str, out: str = "token", at: Column | None = None, iv: Column | None = None):
    """Add column ``out``: the Fernet token of binary column ``plain`` under key column ``key``.

    ``at`` (Unix seconds) defaults to the query's current time; ``iv`` is for reproducible
    tests only. The ciphertext is computed in its own projection so that the random IV is
    drawn once and the HMAC covers exactly the bytes in the token.
    """
    seconds = F.unix_timestamp(F.current_timestamp()) if at is None else at
    enc = encryption_key(key)
    if iv is None:
        ivct = F.aes_encrypt(_col(plain), enc, F.lit("CBC"), F.lit("PKCS"))
    else:
        ivct = F.aes_encrypt(_col(plain), enc, F.lit("CBC"), F.lit("PKCS"), iv)
    tmp_body = f"__{out}_body"
    df = df.withColumn(tmp_body, F.concat(F.lit(VERSION), _time_bytes(seconds), ivct))
    df = df.withColumn(out, F.when(F.col(plain).isNotNull(), _b64url(F.concat(F.col(tmp_body), hmac_sha256(signing_key(key), F.col(tmp_body))))))
    return df.drop(tmp_body)


def fernet_parts(token: str | Column) -> Column:
    """Decoded token bytes, or null when the text is not base64."""
    return F.try_to_binary(F.translate(_col(token), "-_", "+/"), F.lit("base64"))


def with_fernet_plaintext(df, token: str, key: str, out: str = "content", valid: str = "valid"):
    """Add ``valid`` and ``out``: verify the token's version and HMAC under ``key``, then decrypt.

    The HMAC is checked before decryption; padding errors make the token invalid. Token age is
    not checked. ``out`` is null for an invalid token.
    """
    raw_name = f"__{out}_raw"
    df = df.withColumn(raw_name, fernet_parts(token))
    raw = F.col(raw_name)
    n = F.length(raw)
    shape_ok = (
        raw.isNotNull()
        & (n >= F.lit(OVERHEAD + 16))
        & ((n - F.lit(OVERHEAD)) % 16 == 0)
        & (F.hex(F.substring(raw, 1, 1)) == F.lit("80"))
    )
    signed = F.substring(raw, F.lit(1), n - 32)
    mac = F.substring(raw, n - 31, F.lit(32))
    mac_ok = shape_ok & (hmac_sha256(signing_key(key), signed) == mac)
    plain = F.when(
        mac_ok,
        F.try_aes_decrypt(F.substring(raw, F.lit(10), n - 41), encryption_key(key), F.lit("CBC"), F.lit("PKCS")),
    )
    df = df.withColumn(out, plain)
    df = df.withColumn(valid, F.coalesce(mac_ok & F.col(out).isNotNull(), F.lit(False)))
    return df.drop(raw_name)


def token_length(n_bytes: int) -> int:
    """Characters of a token for ``n_bytes`` of plaintext."""
    return 4 * -(-(73 + 16 * (n_bytes // 16)) // 3)
