"""Key and token column expressions (AES-256-GCM through Spark's built-in ``aes_encrypt``).

Keys are random on every evaluation, so a key column must be written to a
table and read back before any value is encrypted under it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _uuid() -> Column:
    # java.util.UUID.randomUUID draws from java.security.SecureRandom.
    return F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))


def random_key() -> Column:
    """32 bytes derived from three secure random UUIDs (366 random bits) through SHA-256."""
    return F.unhex(F.sha2(F.concat(_uuid(), _uuid(), _uuid()), 256))


def random_key_id() -> Column:
    """An opaque identifier, unique per row with overwhelming probability."""
    return _uuid()


def encrypt_text(value: Column, key: Column, field: str) -> Column:
    """Base64 text (no line breaks) of AES-256-GCM encryption of the value's text.

    The layout is 12-byte random nonce, ciphertext, 16-byte tag; the field name
    is the associated data, so a token cannot be moved to another field. Null
    stays null.
    """
    sealed = F.aes_encrypt(value.cast("string"), key, F.lit("GCM"), F.lit("DEFAULT"),
                           F.lit(""), F.lit(field))
    return F.regexp_replace(F.base64(sealed), r"[\r\n]", "")


def verification_token(value: Column, key: Column, field: str) -> Column:
    """A verify-only token: the field name sealed under the key with the value as associated data.

    The value cannot be read back from it; a key holder checks a candidate
    value by opening the token with that candidate as associated data.
    """
    sealed = F.aes_encrypt(F.lit(field), key, F.lit("GCM"), F.lit("DEFAULT"), F.lit(""),
                           value.cast("string"))
    return F.when(value.isNotNull(), F.regexp_replace(F.base64(sealed), r"[\r\n]", ""))


def verifies(token: Column, candidate: Column, key: Column, field: str) -> Column:
    """True when ``candidate`` is the value a verify-only token was made from."""
    opened = F.try_aes_decrypt(F.unbase64(token), key, F.lit("GCM"), F.lit("DEFAULT"), candidate.cast("string"))
    return F.coalesce(opened.cast("string") == F.lit(field), F.lit(False))


def decrypt_text(token: Column, key: Column, field: str) -> Column:
    """Inverse of ``encrypt_text``; a wrong key or field raises instead of returning a value."""
    return F.aes_decrypt(F.unbase64(token), key, F.lit("GCM"), F.lit("DEFAULT"), F.lit(field)).cast("string")
