"""Deduplication operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows over ``cols`` (null equals null)."""
    return df.select(*cols).distinct()


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key group: the one with the smallest ``order`` values, nulls last.

    The remaining columns must all be ``order`` columns (every other column is
    a key), so the survivor is fully described by its key and the minimum of
    the ``order`` values. That makes this an aggregation rather than a window:
    Spark combines map-side, so a group of many copies never lands whole in
    one task. Null keys group together.
    """
    parts = []
    for c in order:
        parts += [F.col(c).isNull().alias(f"__null_{c}"), F.col(c).alias(c)]
    best = df.groupBy(*keys).agg(F.min(F.struct(*parts)).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in order])
