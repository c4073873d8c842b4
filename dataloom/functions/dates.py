"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A calendar date written as yyyy-MM-dd, nothing else.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: str | Column) -> Column:
    """Text ``yyyy-MM-dd`` as a date; anything else (or an impossible date) is null."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def epoch_to_timestamp(c: str | Column) -> Column:
    """Epoch seconds rounded to the nearest second (halves away from zero), as a UTC timestamp."""
    return F.timestamp_seconds(F.round(_col(c)).try_cast("long"))

