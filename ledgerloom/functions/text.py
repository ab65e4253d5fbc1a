"""Text patterns and line-level expressions shared by both feed dialects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separator and the markers that structure an export.
SEP = "|"
SEP_RE = r"\|"
HDR_PREFIX = "HDR|"
FTR_PREFIX = "FTR|"
# A section name the dynamic dialect accepts: letters, digits and underscores only.
HDR_DYNAMIC_RE = r"^HDR\|([a-zA-Z0-9_]+)$"
FTR_COUNT_RE = r"^FTR\|RECORDCOUNT\|(.*)$"
# White space as Python's str.strip removes it: Unicode spaces plus the
# separator controls 0x1c-0x1f.
SPACES = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
          "\u2028\u2029\u202f\u205f\u3000")
BOM = "﻿"


def strip(c: Column) -> Column:
    """Remove white space at both ends of a string, as Python's ``str.strip`` does."""
    return F.btrim(c, F.lit(SPACES))


def drop_trailing_cr(c: Column) -> Column:
    return F.regexp_replace(c, r"\r$", "")


def drop_bom(c: Column) -> Column:
    return F.regexp_replace(c, "^" + BOM, "")


def is_blank(c: Column) -> Column:
    """True for an empty string or one made only of white space."""
    return strip(c) == ""


def split_fields(c: Column) -> Column:
    """Split on every pipe, keeping empty and trailing fields."""
    return F.split(c, SEP_RE, -1)
