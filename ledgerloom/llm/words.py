"""Column expressions on words that several text jobs share."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space between words: blank and the control characters from tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
SPACE_CHARS = " \t\n\x0b\x0c\r"


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text, in order; none for a NULL or blank text."""
    return F.filter(F.split(text_or_empty(text), SPACE), lambda w: w != "")


def word_hashes(text: Column) -> Column:
    """A 64-bit hash per word, in order."""
    return F.transform(words(text), lambda w: F.xxhash64(w))


def text_key(text: Column) -> Column:
    """Tells apart texts that stand under one id; equal texts have equal keys."""
    return F.hash(text_or_empty(text))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, even where the body uses it inside lambdas."""
    return F.transform(F.array(value), body)[0]


def window_hashes(hashes: Column, width: int) -> Column:
    """A hash per run of ``width`` consecutive words; a shorter text is one run of all its words."""
    return let(hashes, lambda a: F.transform(
        F.slice(F.concat(a, F.array(F.lit(0).cast("bigint"))), 1, F.greatest(F.size(a) - width + 1, F.lit(1))),
        lambda _, i: F.xxhash64(*[F.get(a, i + k) for k in range(width)])))


def total(values: Column) -> Column:
    """The sum of an array of whole numbers."""
    return F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
