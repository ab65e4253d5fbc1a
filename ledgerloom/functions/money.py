"""Money and status helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SUM_TYPE = "decimal(28,2)"

# Customer segments as the bank spells them; anything else reports as Unknown.
SEGMENTS = ["Retail", "Premier", "Private", "SmallBusiness"]


def total(c: Column) -> Column:
    """Sum of non-NULL amounts, 0 when there are none, as decimal(28,2)."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(SUM_TYPE)


def is_active(status: Column) -> Column:
    """Status equals 'active' after trimming, ignoring case."""
    return F.lower(F.trim(status)) == "active"


def segment_of(raw: Column) -> Column:
    """Customer segment in the bank's spelling, matched trimmed and case-insensitively."""
    key = F.lower(F.trim(raw))
    out = F.lit("Unknown")
    for s in reversed(SEGMENTS):
        out = F.when(key == s.lower(), F.lit(s)).otherwise(out)
    return out
