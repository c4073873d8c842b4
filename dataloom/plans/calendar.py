"""Business calendar of the bank's deployment: the working date, the quality run date
and the business days the daily jobs cover. Jobs take these as parameters."""

from __future__ import annotations

import datetime as _dt

WORKING_DATE = "2024-03-14"
AS_OF = "2024-03-15"
FIRST_BUSINESS_DAY = "2024-03-01"
LAST_BUSINESS_DAY = WORKING_DATE


def business_days(first: str = FIRST_BUSINESS_DAY, last: str = LAST_BUSINESS_DAY) -> list[str]:
    """Every date from ``first`` to ``last`` inclusive, as yyyy-MM-dd text."""
    start, end = _dt.date.fromisoformat(first), _dt.date.fromisoformat(last)
    return [(start + _dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def next_day(date: str) -> str:
    return (_dt.date.fromisoformat(date) + _dt.timedelta(days=1)).isoformat()
