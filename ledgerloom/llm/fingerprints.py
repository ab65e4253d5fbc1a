"""Compact document fingerprints whose likeness estimates how much two texts share.

One-permutation MinHash: every run of five words is hashed once and falls into
one of ``bins`` bins, and each bin keeps its least hash.  An empty bin borrows
from an occupied one, chosen by hashing the pair of bins, so that two texts
borrow alike (optimal densification).  Only the low ``bits`` bits of each bin
are stored, packed into 64-bit numbers; ``likeness`` takes out the share of
bins that agree by chance.

A NULL text counts as empty.  Empty texts share one fingerprint; a text of
fewer than five words counts as one run.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.llm.words import let, total, window_hashes, word_hashes

BINS = 256
BITS = 4
RUN_WORDS = 5
#: Bins tried one after another before all occupied bins are compared.
TRIES = 4


def fingerprint(text: Column, bins: int = BINS, bits: int = BITS, run_words: int = RUN_WORDS) -> Column:
    """The fingerprint of a text as an array of 64-bit numbers.

    ``bins`` is a power of two; ``bits`` is 1, 2, 4 or 8.
    """
    low = 63 - (bins.bit_length() - 1)  # bits of a hash below its bin number
    rest = (1 << low) - 1
    hashes = F.transform(window_hashes(word_hashes(text), run_words), lambda h: h.bitwiseAND(F.lit(2**63 - 1)))
    # The greatest hash of every bin stands for "empty", so each bin is present after sorting.
    marks = F.transform(F.sequence(F.lit(0), F.lit(bins - 1)),
                        lambda i: F.shiftleft(i.cast("bigint"), low).bitwiseOR(F.lit(rest)))
    least = let(F.sort_array(F.concat(hashes, marks)), lambda a: F.filter(
        a, lambda x, i: (i == 0) | (F.shiftright(x, low) != F.shiftright(F.get(a, i - 1), low))))
    kept = F.transform(least, lambda x: F.when(x.bitwiseAND(F.lit(rest)) != rest, x))
    return let(_filled(kept, bins, low), lambda v: _packed(v, bins, bits))


def _filled(kept: Column, bins: int, low: int) -> Column:
    """Bins with the empty ones (NULL) filled from occupied ones.

    A borrowed hash is hashed again with its bin, or short texts could agree in all stored bits by chance.
    """
    def borrowed(v: Column, occupied: Column, i: Column) -> Column:
        nearest = F.array_min(F.transform(occupied, lambda x: F.struct(
            F.xxhash64(i, F.shiftright(x, low)).alias("order"), x.alias("hash"))))["hash"]
        return F.coalesce(*[F.get(v, F.xxhash64(i, F.lit(-t)).bitwiseAND(F.lit(bins - 1)).cast("int"))
                            for t in range(1, TRIES + 1)], nearest)

    return let(kept, lambda v: let(F.array_compact(v), lambda occupied: F.transform(
        v, lambda x, i: F.coalesce(x, F.xxhash64(borrowed(v, occupied, i), i)))))


def _packed(values: Column, bins: int, bits: int) -> Column:
    per = 64 // bits
    return F.transform(F.sequence(F.lit(0), F.lit(bins // per - 1)), lambda j: F.aggregate(
        F.slice(values, j * per + 1, per), F.lit(0).cast("bigint"),
        lambda acc, x: F.shiftleft(acc, bits).bitwiseOR(x.bitwiseAND(F.lit((1 << bits) - 1)))))


def likeness(a: Column, b: Column, bins: int = BINS, bits: int = BITS) -> Column:
    """Estimated share of word runs that two fingerprinted texts have in common, from 0 to 1."""
    lowest = sum(1 << k for k in range(0, 64, bits))  # the lowest bit of every stored bin
    lowest = lowest - (1 << 64) if lowest >= 1 << 63 else lowest

    def differing(x: Column) -> Column:
        step = 1
        while step < bits:
            x = x.bitwiseOR(F.shiftrightunsigned(x, step))
            step *= 2
        return F.bit_count(x.bitwiseAND(F.lit(lowest)))

    # Each fold uses its argument twice, so it is bound by a lambda of its own.
    diff = total(F.transform(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)), differing))
    chance = 2.0**-bits
    return F.greatest(F.lit(0.0), (1 - diff / bins - chance) / (1 - chance))


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as lowercase hex digits."""
    return F.lower(F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 16, "0")), ""))
