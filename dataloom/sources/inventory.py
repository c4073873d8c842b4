"""Inventory of a landing zone: entities, partitions, formats, files, lines and bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def landing_inventory(lines: DataFrame, partition_key: str = "dt") -> DataFrame:
    """Per entity and partition value of landing lines (path, line): formats, files, lines and bytes.

    Paths read ``<entity>/<key>=<value>/<file>.<ext>``; bytes count each line's
    UTF-8 length plus one for its line end.
    """
    parts = lines.select(
        F.regexp_extract("path", r"^([^/]+)/", 1).alias("entity"),
        F.regexp_extract("path", rf"/{partition_key}=([^/]*)/", 1).alias(partition_key),
        F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("format"),
        "path", (F.octet_length("line") + 1).alias("bytes"),
    )
    return parts.groupBy("entity", partition_key).agg(
        F.array_join(F.sort_array(F.collect_set("format")), ",").alias("format"),
        F.count_distinct("path").alias("files"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("bytes").cast("bigint").alias("bytes"),
    )


def file_inventory(files: DataFrame, partition_key: str = "dt") -> DataFrame:
    """The same inventory from a file listing (``spark.read.format("binaryFile")`` with path and length)."""
    parts = files.select(
        F.regexp_extract("path", rf"/([^/]+)/{partition_key}=[^/]*/[^/]*$", 1).alias("entity"),
        F.regexp_extract("path", rf"/{partition_key}=([^/]*)/", 1).alias(partition_key),
        F.lower(F.regexp_extract("path", r"\.([^./]+)$", 1)).alias("format"), "path", "length")
    return parts.groupBy("entity", partition_key).agg(
        F.array_join(F.sort_array(F.collect_set("format")), ",").alias("format"),
        F.count_distinct("path").alias("files"), F.sum("length").cast("bigint").alias("bytes"))
