"""Projection and shaping operators: partition selection, conforming, defaults, nesting."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataloom.functions.dates import parse_iso_date


def add_ingest_date(df: DataFrame, source: str = "dt", target: str = "ingest_date") -> DataFrame:
    """Keep every column and add the partition's date (null when the text is not a yyyy-MM-dd date)."""
    return df.withColumn(target, parse_iso_date(source))


def select_partition(df: DataFrame, date: str | None, source: str = "dt",
                     target: str = "ingest_date") -> DataFrame:
    """Rows of one arrival day (``date``), or of every day that is a valid date (``None``).

    The equality on the raw partition column is what Spark pushes into the scan
    (a partition filter when the feed is stored by day), so only that day is read.
    """
    if date is not None:
        return df.where(F.col(source) == F.lit(date)).withColumn(target, F.lit(date).cast("date"))
    return add_ingest_date(df, source, target).where(F.col(target).isNotNull())


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types, and add nulls for missing ones.

    Nested structs are cast by position, as the product tables declare them.
    """
    present = {c.lower(): c for c in df.columns}
    cols = []
    for field in schema.fields:
        name = present.get(field.name.lower())
        source = F.col(name) if name is not None else F.lit(None)
        cols.append(source.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls (only nulls; empty strings stay) with a default per column."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def struct_of(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """A struct from (field name, column or column name) pairs."""
    return F.struct(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields])


def history_of(fields: Sequence[tuple[str, Column | str]]) -> Column:
    """A one-element history array holding the current value's struct."""
    return F.array(struct_of(fields))


