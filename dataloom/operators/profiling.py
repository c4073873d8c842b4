"""Sensitive-data profiling: count values of each column that look like a sensitive info type.

Every value of a table, also those inside structs, arrays and maps, becomes one
(column path, text) row; a single aggregation counts each path's values and
its matches per info type.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dataloom.functions.text import value_text

# Whole-value detectors for sensitive info types (values are trimmed of spaces first).
SSN_TEXT = r"^([0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{9})\z"
CARD_NUMBER_TEXT = r"^[0-9]{13,19}\z"
EMAIL_TEXT = r"(?i)^[a-z0-9._%+-]+@([a-z0-9-]+\.)+[a-z]{2,}\z"
PHONE_TEXT = r"^([0-9]{3}-[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|\+1 [0-9]{3} [0-9]{3} [0-9]{4})\z"
OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
IP_TEXT = rf"^{OCTET}\.{OCTET}\.{OCTET}\.{OCTET}\z"


def _guarded(guard, pattern: str):
    """A regex test behind a cheap length or character check, so most values skip the regex."""
    return lambda v: guard(v) & v.rlike(pattern)


# Info type -> predicate on the trimmed text.
DETECTORS = {
    "US_SOCIAL_SECURITY_NUMBER": _guarded(lambda v: F.length(v).isin(9, 11), SSN_TEXT),
    "CREDIT_CARD_NUMBER": lambda v: (F.length(v).between(13, 19) & v.rlike(CARD_NUMBER_TEXT)
                                     & F.call_function("luhn_check", v)),
    "EMAIL_ADDRESS": _guarded(lambda v: F.instr(v, "@") > 1, EMAIL_TEXT),
    "PHONE_NUMBER": _guarded(lambda v: F.length(v).isin(12, 14, 15), PHONE_TEXT),
    "IP_ADDRESS": _guarded(lambda v: F.length(v).between(7, 15) & (F.instr(v, ".") > 0), IP_TEXT),
}
# Of these, the ones that never accept text made only of digits (the text of an integer).
NEVER_ONLY_DIGITS = ("EMAIL_ADDRESS", "PHONE_NUMBER", "IP_ADDRESS")
# The level each info type implies.
LEVELS = {
    "US_SOCIAL_SECURITY_NUMBER": "HIGH",
    "CREDIT_CARD_NUMBER": "HIGH",
    "EMAIL_ADDRESS": "MODERATE",
    "PHONE_NUMBER": "MODERATE",
    "IP_ADDRESS": "MODERATE",
}
ROWS_TYPE = "array<struct<column_path: string, is_integer: boolean, text: string>>"
# Their text always holds a '.', an exponent, a ':' or letters in places that none of these detectors accepts.
NEVER_MATCHING_TYPES = (T.DoubleType, T.FloatType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def leaf_columns(path: str, column: Column, data_type: T.DataType,
                 repeated: bool = False) -> Iterator[tuple[str, Column, T.DataType, bool]]:
    """The simple values below a column: path, column, type, and whether it is an array of such values."""
    if isinstance(data_type, T.StructType):
        for field in data_type:
            yield from leaf_columns(f"{path}.{field.name}", column.getField(field.name), field.dataType, repeated)
    elif isinstance(data_type, T.ArrayType):
        inner = F.flatten(F.filter(column, lambda x: x.isNotNull())) if repeated else column
        yield from leaf_columns(path, inner, data_type.elementType, True)
    elif isinstance(data_type, T.MapType):
        entries = F.transform(column, F.map_entries) if repeated else F.map_entries(column)
        entry = T.StructType().add("key", data_type.keyType).add("value", data_type.valueType)
        yield from leaf_columns(path, entries, T.ArrayType(entry), repeated)
    elif not isinstance(data_type, (T.BinaryType, T.NullType)):
        yield path, column, data_type, repeated


def text_row(path: str, value: Column, kind: T.DataType) -> Column:
    """One value as a row of its path, whether it is an integer, and its trimmed text."""
    return F.struct(F.lit(path).alias("column_path"), F.lit(isinstance(kind, T.IntegralType)).alias("is_integer"),
                    F.trim(value_text(value, kind.simpleString())).alias("text"))


def profile_columns(df: DataFrame, entity: str,
                    detectors: Mapping[str, object] = DETECTORS) -> DataFrame:
    """Per column and info type with at least one match: non-null and matching value counts.

    Each value is read as text (integers in decimal) and trimmed of spaces. A
    nested value counts under its path, such as ``email.address``; all elements
    of an array share one path, and map entries have ``key`` and ``value``.
    Binary columns hold no text and are left out. The built-in detectors skip
    types that they cannot match; a detector of the caller's own sees every type.
    """
    built_in = [name for name, detect in detectors.items() if DETECTORS.get(name) is detect]
    skipped = NEVER_MATCHING_TYPES if len(built_in) == len(detectors) else ()
    single, several = [], []
    for field in df.schema:
        for path, column, kind, repeated in leaf_columns(field.name, F.col(f"`{field.name}`"), field.dataType):
            if isinstance(kind, skipped):
                continue
            if repeated:
                several.append(F.coalesce(F.transform(column, lambda value: text_row(path, value, kind)), F.array().cast(ROWS_TYPE)))
            else:
                single.append(text_row(path, column, kind))
    if not single and not several:
        return df.sparkSession.createDataFrame(
            [], "entity string, column_path string, info_type string, non_null_count bigint, match_count bigint")
    rows = [*([F.array(*single)] if single else []), *several]
    values = df.select(F.inline(F.concat(*rows) if len(rows) > 1 else rows[0]))
    text, is_integer = F.col("text"), F.col("is_integer")
    aggs = [F.count(text).alias("non_null_count")]
    for j, (name, detect) in enumerate(detectors.items()):
        applies = ~is_integer if name in built_in and name in NEVER_ONLY_DIGITS else F.lit(True)
        aggs.append(F.count(F.when(applies & detect(text), 1)).alias(f"m{j}"))
    counted = values.groupBy("column_path").agg(*aggs)
    rows = [F.struct(F.lit(name).alias("info_type"), F.col(f"m{j}").cast("bigint").alias("match_count"))
            for j, name in enumerate(detectors)]
    return (counted.select("column_path", "non_null_count", F.inline(F.array(*rows)))
            .where(F.col("match_count") > 0)
            .select(F.lit(entity).alias("entity"), "column_path", "info_type",
                    F.col("non_null_count").cast("bigint").alias("non_null_count"), "match_count"))
