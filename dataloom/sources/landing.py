"""Read delimited landing files by their header, also where files order their columns differently or add some."""

from __future__ import annotations

import csv
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_FORMAT = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "mode": "FAILFAST", "enforceSchema": False,
              "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def landing_files(spark: SparkSession, folder: str, key: str = "dt") -> DataFrame:
    """``path`` and partition value of every file under ``<folder>/<key>=<value>/``; file contents are not read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return files.select("path", F.url_decode(F.regexp_replace(F.regexp_extract("path", rf"/{key}=([^/]*)/", 1), r"\+", "%2B")).alias(key))


def header_of(spark: SparkSession, path: str, sep: str) -> tuple[str, ...]:
    """The column names in the first line of a file."""
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path(path)
    stream = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(place)
    try:
        line = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
    finally:
        stream.close()
    return tuple(next(csv.reader([line or ""], delimiter=sep), ()))


def read_landing_files(spark: SparkSession, folder: str, paths: list[str], schema: StructType, key: str = "dt",
                       sep: str = "|") -> DataFrame:
    """Rows of the given files with the columns of ``schema`` and the partition value ``key`` as text.

    Files with the same header are read in one scan; fields belong to columns by
    name. Columns that the schema lacks are left out, those that a file lacks are
    null, and so is empty text. Quoted fields may hold separators, quotes and line
    breaks. A line that does not fit its header or a number that does not
    parse fails the read, so that nothing is lost unseen.
    """
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda path: header_of(spark, path, sep), paths))
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for header in sorted(set(headers)):
        declared = StructType()
        for name in header:
            declared.add(name, types.get(name, StringType()))
        same = [p for p, h in zip(paths, headers, strict=True) if h == header]
        rows = spark.read.options(**CSV_FORMAT, sep=sep, basePath=folder).schema(declared.add(key, "string")).csv(same)
        parts.append(rows.select(*[F.col(f"`{n}`") for n in header if n in types], key))
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    missing = [n for n in types if n not in rows.columns]
    rows = rows.withColumns({n: F.lit(None).cast(types[n]) for n in missing}) if missing else rows
    return rows.select(*[F.nullif(F.col(n), F.lit("")).alias(n) if isinstance(t, StringType) else F.col(n) for n, t in types.items()], key)
