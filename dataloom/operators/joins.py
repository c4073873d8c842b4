"""Join operators: lookup decoding, duplicate and orphan row finders.

All of them are plain joins. Spark measures both sides in bytes, broadcasts one
that is small enough and splits a key that many rows share while the join runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class CodeLookup:
    """One code family: the fact's code column, its lookup table and the lookup's columns.

    ``key`` is the lookup's code column and ``out_key`` the name the decoded
    code takes in the output; the lookup's code (not the fact's) is emitted,
    so an unknown code becomes null.
    """
    fact_column: str
    table: DataFrame
    key: str
    label: str
    out_key: str


def decode_codes(df: DataFrame, lookups: Sequence[CodeLookup]) -> DataFrame:
    """Left-join each code family, replacing the fact's code column by the lookup's code.

    Adds ``out_key`` and ``label`` per family. A null code never matches and an
    unknown code becomes null; a code listed k times yields k rows.
    """
    out = df
    renames = {}
    for i, lk in enumerate(lookups):
        key, label = f"__code{i}", f"__label{i}"
        table = lk.table.select(F.col(lk.key).alias(key), F.col(lk.label).alias(label))
        out = out.join(table, F.col(lk.fact_column) == F.col(key), "left")
        out = out.drop(lk.fact_column)
        renames[key] = lk.out_key
        renames[label] = lk.label
    return out.withColumnsRenamed(renames)


def _as_one(cols: Sequence[str | Column]) -> Column:
    """Join columns as one value.

    An aggregated side is already partitioned by its plain columns, so a join on
    those reads it without a shuffle, and Spark then cannot split a hot key. On
    this value both sides are shuffled, the aggregated one after it has shrunk.
    """
    return F.struct(*cols)


def duplicate_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key groups (non-null in every key column) that occur more than once, with their row count."""
    keyed = df.where(_all_not_null(cols))
    return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def _all_not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def duplicate_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Every row whose non-null key group recurs (n rows for a key seen n > 1 times).

    The repeated keys are found with a map-side-combined count, then the rows
    are selected with a semi join, so a hot key is never gathered in one group.
    """
    renamed = [f"__repeated{i}" for i in range(len(cols))]
    repeated = duplicate_keys(df, cols).select(*[F.col(c).alias(r) for c, r in zip(cols, renamed, strict=True)])
    named = [F.col(c).alias(r) for c, r in zip(cols, renamed, strict=True)]
    return df.join(repeated, _as_one(named) == _as_one(renamed), "left_semi")


def orphan_rows(df: DataFrame, col: str, reference: DataFrame, ref_col: str) -> DataFrame:
    """Rows whose non-null ``col`` equals no non-null ``ref_col`` value of ``reference``.

    The reference may repeat keys: without an aggregation in between, Spark can split a hot one.
    """
    keys = reference.where(F.col(ref_col).isNotNull()).select(F.col(ref_col).alias("__ref"))
    return (df.where(F.col(col).isNotNull())
            .join(keys, F.col(col) == F.col("__ref"), "left_anti"))


def mark_membership(df: DataFrame, col: str, reference: DataFrame, ref_col: str, flag: str) -> DataFrame:
    """Add ``flag``: true when ``col`` equals some ``ref_col`` value, false when not, null for null input.

    A left join to the distinct reference keys with a marker column keeps SQL's
    three-valued ``IN`` semantics that a plain semi join would lose.
    """
    keys = (reference.where(F.col(ref_col).isNotNull())
            .select(F.col(ref_col).alias("__member_key")).distinct()
            .withColumn("__member", F.lit(True)))
    same = F.col(col) == F.col("__member_key")
    if df.select(F.col(col)).schema[0].dataType == keys.schema[0].dataType:  # other types are cast, which also shuffles
        same = _as_one([F.col(col).alias("__member_key")]) == _as_one(["__member_key"])
    joined = df.join(keys, same, "left")
    return (joined.withColumn(flag, F.when(F.col(col).isNull(), F.lit(None).cast("boolean"))
                              .otherwise(F.coalesce(F.col("__member"), F.lit(False))))
            .drop("__member_key", "__member"))
