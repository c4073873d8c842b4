"""Data protection operators: per-row key issue, tokenization and authorized reversal.

Keys come from a secure random source and differ on every evaluation, so the
caller stores the keyed rows (a table write) and encrypts only from what was
read back. Tokens are AES-256-GCM ciphertexts: randomized, so equal values
give different tokens.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dataloom.functions.crypto import (decrypt_text, encrypt_text, random_key, random_key_id,
                                       verification_token)


def issue_keys(df: DataFrame, key_col: str = "keyset", id_col: str = "key_id") -> DataFrame:
    """Add a fresh 32-byte key and an opaque key id to every row (store before use)."""
    return df.withColumn(key_col, random_key()).withColumn(id_col, random_key_id())


def rows_without_keys(rows: DataFrame, stored: DataFrame, match_cols: Sequence[str]) -> DataFrame:
    """The rows of ``rows`` that hold no key in ``stored`` yet, matching on ``match_cols`` (null-safe).

    Rows are matched occurrence by occurrence: if a value tuple appears n times
    in ``rows`` and m times in ``stored``, the first m keep their keys and only
    n - m are new. The numbering is over tiny groups (rows that differ only in
    columns the key table does not keep).
    """
    w = Window.partitionBy(*match_cols).orderBy(*match_cols)
    numbered = rows.withColumn("__occurrence", F.row_number().over(w))
    have = (stored.select(*match_cols).withColumn("__occurrence", F.row_number().over(w)))
    cond = F.lit(True)
    for c in match_cols:
        cond = cond & numbered[c].eqNullSafe(have[c])
    cond = cond & (numbered["__occurrence"] == have["__occurrence"])
    return numbered.join(have, cond, "left_anti").drop("__occurrence")


def tokenize(df: DataFrame, fields: Mapping[str, Column | str], key_col: str = "keyset",
             reversible: bool = True) -> dict[str, Column]:
    """Token columns for ``fields`` (field name -> value), sealed under ``key_col``.

    Reversible tokens encrypt the value (key holders can read it back);
    ``reversible=False`` gives verify-only tokens that can only confirm a
    candidate value.
    """
    key = F.col(key_col)
    seal = encrypt_text if reversible else verification_token
    return {name: seal(F.col(v) if isinstance(v, str) else v, key, name) for name, v in fields.items()}


def detokenize(tokens: Mapping[str, Column | str], key_col: str = "keyset") -> dict[str, Column]:
    """Plain-text columns for token columns (associated-data name -> token column).

    A missing key raises; a wrong key raises inside AES-GCM's tag check.
    """
    key = F.when(F.col(key_col).isNull(), F.raise_error(F.lit("no stored key for this row"))) \
        .otherwise(F.col(key_col))
    return {name: decrypt_text(F.col(v) if isinstance(v, str) else v, key, name)
            for name, v in tokens.items()}
