"""Reading pipe-delimited landing files leniently against a declared schema.

Landing lines arrive as rows (path, line_no, line): line 1 of each file is its
header. Data lines are split on the separator and their fields matched to
columns by header name, so files that add columns (or order them differently)
still load. Lines that do not fit (wrong field count, numbers that do not
parse) are flagged, and the loader sends them to a quarantine table instead of
the refined table.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dataloom.functions.dates import parse_iso_date

# Casting text also reads "NaN", "1.5d" or "0x1p3", which are no decimal numbers.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint")


def split_landing_lines(lines: DataFrame, sep: str = "|") -> DataFrame:
    """Data lines with their file's header fields and their own fields.

    One trailing carriage return is removed and empty data lines are skipped.
    The header of each file is joined back by path.
    """
    clean = lines.withColumn("__text", F.regexp_replace("line", "\r\\z", ""))
    pattern = re.escape(sep)
    headers = (clean.where(F.col("line_no") == 1)
               .select(F.col("path").alias("__hpath"), F.split("__text", pattern, -1).alias("__header")))
    data = (clean.where((F.col("line_no") > 1) & (F.col("__text") != ""))
            .select("path", "line_no", "line", F.split("__text", pattern, -1).alias("__fields")))
    return data.join(headers, F.col("path") == F.col("__hpath"), "left").drop("__hpath")


def assign_fields(split: DataFrame, schema: StructType, optional: Sequence[str] = ()) -> DataFrame:
    """Typed columns from fields matched to header names; adds ``__bad_count`` and ``__bad_number``.

    An empty field is null; text columns keep their text exactly; numeric
    columns take the parsed value, null when the text does not parse.
    """
    header, fields = F.col("__header"), F.col("__fields")
    cols, parse_failures = [], []
    for field in schema.fields:
        position = F.array_position(header, F.lit(field.name))
        raw = F.when((position > 0) & (position <= F.size(fields)), F.element_at(fields, position.cast("int")))
        raw = F.when(raw != "", raw)
        type_name = field.dataType.simpleString()
        if type_name in NUMERIC_TYPES:
            value = F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast(field.dataType))
            parse_failures.append(raw.isNotNull() & value.isNull())
        else:
            value = raw.cast(field.dataType)
        cols.append(value.alias(field.name))
    for name in optional:
        position = F.array_position(header, F.lit(name))
        raw = F.when((position > 0) & (position <= F.size(fields)), F.element_at(fields, position.cast("int")))
        cols.append(F.when(raw != "", raw).alias(name))
    bad_number = F.lit(False)
    for failure in parse_failures:
        bad_number = bad_number | failure
    return split.select("path", "line_no", "line", *cols,
                        (F.size(fields) != F.size(header)).alias("__bad_count"),
                        bad_number.alias("__bad_number"))


def read_pipe_delimited(lines: DataFrame, schema: StructType, optional: Sequence[str] = (),
                        sep: str = "|") -> DataFrame:
    """Every non-empty data line as a typed row with its source path and line, flagged ``malformed``."""
    typed = assign_fields(split_landing_lines(lines, sep), schema, optional)
    return typed.select(F.col("path").alias("source_path"), F.col("line_no").alias("source_line"),
                        *schema.fieldNames(), *optional,
                        (F.col("__bad_count") | F.col("__bad_number")).alias("malformed"))


def partition_value(path_col: str, key: str) -> F.Column:
    """The text after ``<key>=`` in a path, up to the next '/'."""
    return F.regexp_extract(F.col(path_col), rf"{re.escape(key)}=([^/]*)", 1)


def parse_landing_files(lines: DataFrame, schema: StructType, partition_key: str = "dt",
                        sep: str = "|") -> tuple[DataFrame, DataFrame]:
    """(refined rows, quarantined lines) of a landing batch.

    Refined rows are the well-formed data lines with ``dt`` from the path and
    ``ingest_date`` from ``dt``; quarantine holds the malformed lines with path,
    line number, the line and a reason.
    """
    typed = assign_fields(split_landing_lines(lines, sep), schema)
    good = typed.where(~F.col("__bad_count") & ~F.col("__bad_number"))
    refined = good.select(*schema.fieldNames(), partition_value("path", partition_key).alias("dt")) \
        .withColumn("ingest_date", parse_iso_date("dt"))
    reason = (F.when(F.col("__bad_count"), F.lit("field count differs from header"))
              .otherwise(F.lit("numeric field does not parse")))
    quarantine = typed.where(F.col("__bad_count") | F.col("__bad_number")).select(
        "path", "line_no", "line", reason.alias("reason"), partition_value("path", partition_key).alias("dt"))
    return refined, quarantine


def read_delimited_files(spark: SparkSession, path: str, schema: StructType, sep: str = "|") -> DataFrame:
    """Pipe-delimited files with one header row, read by Spark's CSV source against ``schema``.

    Partition folders (``dt=...``) become columns; rows that do not fit the
    schema keep their raw text in ``_corrupt_record``.
    """
    with_corrupt = StructType([*schema.fields]).add("_corrupt_record", "string")
    return (spark.read.option("header", True).option("sep", sep).option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", "_corrupt_record").schema(with_corrupt).csv(path))
