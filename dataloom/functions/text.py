"""Text column expressions shared by the products and the quality rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as blank: space, tab, CR, LF, form feed, vertical tab.
BLANK_CLASS = r"[ \t\r\n\f\x0B]"
# A value with at least one character outside the blank class.
NON_BLANK_PATTERN = r"[^ \t\r\n\f\x0B]"
# Whole-value rule patterns. ``\z`` anchors at the very end, so a trailing
# newline never slips through as Java's ``$`` would let it.
SSN_PATTERN = r"^[0-9]{3}-?[0-9]{2}-?[0-9]{4}\z"
EMAIL_SHAPE_PATTERN = r"^[^@]+@[^@]+\z"
# A plain decimal number: optional leading minus, digits, optional fraction.
DECIMAL_TEXT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for a non-null value made only of blank characters (the empty string included)."""
    c = _col(c)
    return c.isNotNull() & ~c.rlike(NON_BLANK_PATTERN)


def has_text(c: str | Column) -> Column:
    """True when the value holds a character other than the blank class; null stays null."""
    return _col(c).rlike(NON_BLANK_PATTERN)


def shortest_decimal(c: str | Column) -> Column:
    """A double as the shortest decimal text that reads back to it, without exponent.

    Spark prints doubles like Java (``1.0E-5``, ``1.710380000123E9``); this keeps
    the same digits and moves the decimal point instead, so ``1.0E-5`` becomes
    ``0.00001``. Values Java prints without an exponent are unchanged.
    """
    s = _col(c).cast("string")
    negative = s.startswith("-")
    body = F.when(negative, s.substr(F.lit(2), F.length(s))).otherwise(s)
    mantissa = F.substring_index(body, "E", 1)
    exponent = F.substring_index(body, "E", -1).cast("int")
    point = F.instr(mantissa, ".") - 1 + exponent
    digits = F.regexp_replace(F.regexp_replace(mantissa, r"\.", ""), "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    n = F.length(digits)
    expanded = (
        F.when(point <= 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits))
        .when(point >= n, F.concat(F.rpad(digits, point, "0"), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), point), F.lit("."), digits.substr(point + 1, n)))
    )
    signed = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), expanded)
    return F.when(F.instr(s, "E") > 0, signed).otherwise(s)


def value_text(c: str | Column, data_type: str) -> Column:
    """A value of any simple type as text: integers in decimal, doubles as shortest decimal."""
    if data_type in ("double", "float"):
        return shortest_decimal(c)
    return _col(c).cast("string")
