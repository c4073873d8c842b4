"""Format conversion of a table into a date-partitioned Parquet or Avro folder.

Codecs are named as the conversion configs name them; BZIP2 exists for Avro
only and is rejected for Parquet before anything is written. When destination
partitions already exist, ``if_exists`` decides per partition: SKIP writes only
the missing ones, FAIL writes nothing, OVERWRITE replaces the ones written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"
FORMATS = {"PARQUET": "parquet", "AVRO": AVRO_SOURCE}
# (format, codec) -> Spark compression option.
CODECS = {
    ("PARQUET", "UNCOMPRESSED"): "uncompressed", ("PARQUET", "SNAPPY"): "snappy", ("PARQUET", "GZIP"): "gzip",
    ("AVRO", "UNCOMPRESSED"): "uncompressed", ("AVRO", "SNAPPY"): "snappy", ("AVRO", "GZIP"): "deflate",
    ("AVRO", "BZIP2"): "bzip2",
}
IF_EXISTS = ("SKIP", "FAIL", "OVERWRITE")


def writer_options(fmt: str, codec: str) -> tuple[str, str]:
    """(Spark source, compression) for a format and codec; raises for unsupported pairs."""
    fmt, codec = fmt.upper(), codec.upper()
    if fmt not in FORMATS:
        raise ValueError(f"format must be one of {sorted(FORMATS)}")
    if (fmt, codec) not in CODECS:
        raise ValueError(f"codec {codec} is not available for {fmt}")
    return FORMATS[fmt], CODECS[(fmt, codec)]


def existing_partitions(spark: SparkSession, dest: str, key: str = "dt") -> DataFrame:
    """Partition values that hold at least one file in ``dest`` (empty if ``dest`` is absent).

    Only the file listing is read (the binary-file source with no content column).
    """
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(dest).select("path")
        files.limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], f"{key} string")
        raise
    value = F.regexp_extract("path", rf"/{key}=([^/]*)/[^/]*$", 1)
    return files.select(value.alias(key)).where(F.col(key) != "").distinct()


def convert_format(df: DataFrame, dest: str, fmt: str = "PARQUET", codec: str = "SNAPPY",
                   partition_by: Sequence[str] = ("dt",), if_exists: str = "OVERWRITE") -> DataFrame:
    """Write ``df`` to ``dest`` partitioned by ``partition_by``; returns the partitions written."""
    source, compression = writer_options(fmt, codec)
    if_exists = if_exists.upper()
    if if_exists not in IF_EXISTS:
        raise ValueError(f"if_exists must be one of {IF_EXISTS}")
    spark = df.sparkSession
    key = partition_by[0]
    # One value per existing partition folder: bounded by the partition count.
    existing = [r[0] for r in existing_partitions(spark, dest, key).collect()]
    if if_exists == "FAIL" and existing:
        raise FileExistsError(f"destination {dest} already holds partitions")
    rows = df
    if if_exists == "SKIP" and existing:
        rows = df.where(~F.col(key).isin(existing) | F.col(key).isNull())
    # Gathered by partition, a date has a few files of good size; Spark splits large dates over several tasks.
    writer = rows.hint("rebalance", *partition_by).write.format(source).option("compression", compression).partitionBy(*partition_by)
    if if_exists == "OVERWRITE":
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.save(dest)
    return rows.select(*partition_by).distinct()


def read_converted(spark: SparkSession, dest: str, schema: StructType | str, fmt: str = "PARQUET") -> DataFrame:
    """Read a converted folder back with the declared schema (partition values stay text)."""
    return spark.read.format(FORMATS[fmt.upper()]).schema(schema).load(dest)
