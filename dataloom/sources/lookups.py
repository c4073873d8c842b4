"""Loading reference (lookup) tables by append, with schema evolution.

A later load may add columns (earlier rows read them as null) or relax a
field to nullable; a load that changes an existing column's type is rejected
before anything is written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dataloom.sources.tables import Warehouse


def stored_schema(spark: SparkSession, path: str):
    """The merged schema of a stored table, or None if it does not exist yet."""
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def check_types(df: DataFrame, existing) -> None:
    """Raise if a column of ``df`` has another type in the schema of the stored table."""
    known = {f.name.lower(): f for f in existing.fields} if existing is not None else {}
    for f in df.schema.fields:
        old = known.get(f.name.lower())
        if old is not None and old.dataType.simpleString() != f.dataType.simpleString():
            raise TypeError(f"column {f.name} changes type from {old.dataType.simpleString()} "
                            f"to {f.dataType.simpleString()}; nothing was written")


def append_evolving(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``, allowing added and relaxed fields."""
    check_types(df, stored_schema(df.sparkSession, path))
    df.write.mode("append").parquet(path)


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """A table written by ``append_evolving``, with every load's columns merged."""
    return spark.read.option("mergeSchema", "true").parquet(path)


def read_lookup_csv(spark: SparkSession, source: str, stored=None, sep: str = ",") -> DataFrame:
    """A lookup's CSV files, with a header line, in the types that all of their values have.

    Whole numbers are longs, whatever their size. With the ``stored`` schema of
    earlier loads, a column keeps its stored type where the new values fit it:
    whole numbers in a column of doubles, anything in a column of text, and a
    column without values in any. Other differences stay, for the load to reject.
    """
    options = {"header": True, "sep": sep, "quote": '"', "escape": '"', "multiLine": True, "mode": "FAILFAST"}
    detected = spark.read.options(**options, inferSchema=True).csv(source)
    known = {f.name.lower(): f.dataType.simpleString() for f in stored.fields} if stored is not None else {}
    # Read again as text, so that a text column keeps its values as written (leading zeros, for one).
    rows = spark.read.options(**options).csv(source)
    empty = rows.agg(*[F.count(F.col(f"`{c}`")).alias(c) for c in rows.columns]).head().asDict()
    columns = []
    for field in detected.schema.fields:
        found = {"int": "bigint"}.get(field.dataType.simpleString(), field.dataType.simpleString())
        old = known.get(field.name.lower(), found)
        if old == "string" or (found, old) == ("bigint", "double") or empty[field.name] == 0:
            found = old
        value = F.col(f"`{field.name}`")
        columns.append((value if found == "string" else value.cast(found)).alias(field.name))
    return rows.select(*columns)


def load_lookup_files(warehouse: Warehouse, files: Mapping[str, str]) -> DataFrame:
    """Append CSV files to the lookup tables of the given names.

    All files are read and their types compared with the stored tables before
    anything is written, so that one bad file leaves every table as it was.
    Returns ``lookup, column_name, column_type, rows, non_null_count``, one row per column of these tables.
    """
    spark = warehouse.spark
    loads = {name: read_lookup_csv(spark, source, stored_schema(spark, warehouse.path(name))) for name, source in files.items()}
    for name, rows in loads.items():
        check_types(rows, stored_schema(spark, warehouse.path(name)))
    parts = []
    for name, rows in loads.items():
        append_evolving(rows, warehouse.path(name))
        table = read_evolving(spark, warehouse.path(name))
        counts = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("column_type"),
                                    F.count(F.lit(1)).alias("rows"), F.count(F.col(f"`{f.name}`")).alias("non_null_count"))
                           for f in table.schema.fields])
        parts.append(table.agg(counts.alias("counts")).select(F.lit(name).alias("lookup"), F.inline("counts")))
    return reduce(DataFrame.unionByName, parts)
