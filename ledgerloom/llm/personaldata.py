"""Find personal data by fixed forms, and more of it by the contexts these stand in.

E-mail addresses, IP addresses, card numbers and phone numbers are found by
their form.  They are the seeds for bootstrapping: each stands after some words,
and such a lexical pattern links all identifiers that follow it, also those whose form says nothing.
Patterns and identifiers form a graph.  A pattern is as reliable as its known identifiers, an identifier as its
patterns, and both are scored in turn.  Identifiers that only reliable patterns of one kind
introduce are reported as that kind.

NULL and empty texts hold nothing.  Repeated rows each keep their findings and
count once as seeds.  An empty table gives an empty result.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.llm.words import text_or_empty
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
#: Seeds of one kind that a pattern needs, and the share of its known identifiers that must be of that kind.
LEAST_SEEDS = 10
LEAST_SHARE = 0.8

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Candidates are pieces between white space that hold a digit or an at sign.
_PIECE = re.compile(r"\S+")
_MARKED = re.compile(r"[0-9@]")
#: A group of digits that can be part of a longer number, what may stand between two groups, and the most digits in all.
_GROUP = re.compile(r"[(+]*[0-9][0-9()/-]*")
_BETWEEN = re.compile(r"[ \u00a0](?:[/-][ \u00a0])?")
MOST_DIGITS = 19
#: Dates, times and amounts stand after the same words as numbers of people, but name nobody.
_PLAIN = re.compile(r"[0-9]{4}([-/.])[0-9]{1,2}\1[0-9]{1,2}(?:T[0-9:.,+Z-]*)?|[0-9]{1,2}([-/.])[0-9]{1,2}\2(?:19|20)[0-9]{2}|"
                    r"[0-9]{1,3}(?:,[0-9]{3})+(?:\.[0-9]+)?|[0-9]+[.,][0-9]{2}")
_EDGES = ".,;:!?\"'()[]<>"
SPAN = "array<struct<kind:string,start:int,end:int,pattern:string,value:bigint>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from the left; each at sign is looked at once, so that long texts take linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all identifiers that their form gives away, by start and then kind."""
    found = [("email", a, b) for a, b in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text)
              if 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)


def _pattern(text: str, start: int) -> str | None:
    """The word before a position, in lower case and with its punctuation; at a line's start there is none."""
    before = text[max(0, start - 40):start].rsplit("\n", 1)[-1].split()
    return before[-1].lower() if before else None


def _numbers_joined(text: str, pieces: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The pieces, with neighbouring groups of digits as one; rows of more digits than a number has stay apart."""
    run: list[tuple[int, int]] = []
    for piece in [*pieces, None]:
        if piece and run and _BETWEEN.fullmatch(text, run[-1][1], piece[0]) and _GROUP.fullmatch(text, *run[-1]) and (
                _GROUP.fullmatch(text[slice(*piece)].rstrip(_EDGES))):
            run.append(piece)
            continue
        if len(run) > 1 and len(_digits(text[run[0][0]:run[-1][1]])) <= MOST_DIGITS:
            yield run[0][0], run[-1][1]
        else:
            yield from run
        run = [piece] if piece else []


def identifiers(text: str) -> list[dict]:
    """All fixed forms, and other pieces that look like identifiers (without a kind), with what introduces them."""
    found = fixed_forms(text)
    starts = [a for _, a, _ in found]
    ends = list(accumulate((b for _, _, b in found), max))
    for a, b in _numbers_joined(text, [m.span() for m in _PIECE.finditer(text) if _MARKED.search(m[0])]):
        inner = text[a:b].strip(_EDGES)
        if sum(c.isdigit() for c in inner) < 5 and "@" not in inner[1:-1] or _PLAIN.fullmatch(inner):
            continue
        a += text[a:b].index(inner)
        b = a + len(inner)
        before = bisect_left(starts, b)  # the fixed forms that begin before this piece ends
        if not before or ends[before - 1] <= a:
            found.append((None, a, b))
    return [{"kind": k, "start": a, "end": b, "pattern": _pattern(text, a), "value": _hash(text[a:b])} for k, a, b in found]


def _distinct_pairs(found: DataFrame) -> DataFrame:
    return found.where("pattern IS NOT NULL").select("pattern", "value", "kind").distinct()


def discovered(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(value, kind) of identifiers without a fixed form that reliable patterns introduce.

    ``found`` has a row per identifier: ``pattern``, ``value`` and ``kind`` (NULL if its form says nothing).
    """
    edges = stored(_distinct_pairs(found))
    seeds = edges.where("kind IS NOT NULL").select("value", "kind").distinct().withColumn("sure", F.lit(1.0))
    unknown = edges.where("kind IS NULL").select("pattern", "value")
    scores = seeds
    for _ in range(rounds):
        reliable = edges.select("pattern", "value").distinct().join(scores, "value").groupBy("pattern", "kind").agg(
            F.sum("sure").alias("weight")).withColumn("size", F.sum("weight").over(W.partitionBy("pattern"))).where(
            (F.col("weight") >= LEAST_SEEDS) & (F.col("weight") >= LEAST_SHARE * F.col("size"))).select(
            "pattern", "kind", (F.col("weight") / F.col("size")).alias("share"))
        # Every pattern counts that introduces an identifier: an unreliable one speaks against it.
        learned = unknown.join(reliable, "pattern", "left").groupBy("value").agg(
            F.max("kind").alias("kind"), F.min("kind").alias("other"), F.avg(F.coalesce("share", F.lit(0.0))).alias("sure"))
        learned = stored(learned.where((F.col("kind") == F.col("other")) & (F.col("sure") >= LEAST_SHARE)).drop("other"))
        scores = seeds.unionByName(learned)
    return learned.select("value", "kind")


def find_personal_data(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(doc_id, base, learned): spans by form and spans by context, each an array of (kind, start, end)."""
    @F.pandas_udf(SPAN)
    def find(texts: pd.Series) -> pd.Series:
        return texts.map(identifiers)

    rows = docs.select("doc_id", find(text_or_empty(F.col("text"))).alias("found")).withColumn(
        "row", F.monotonically_increasing_id())
    spans = stored(rows)
    each = spans.select("row", F.explode("found").alias("f")).select("row", "f.*")
    more = each.where("kind IS NULL").drop("kind").join(discovered(each, rounds), "value").groupBy("row").agg(
        F.collect_list(F.struct("kind", "start", "end")).alias("learned"))
    base = F.transform(F.filter("found", lambda x: x["kind"].isNotNull()),
                       lambda x: F.struct(x["kind"], x["start"], x["end"]))
    return spans.withColumn("base", base).join(more, "row", "left").select(
        "doc_id", "base", F.coalesce("learned", F.array().cast("array<struct<kind:string,start:int,end:int>>")).alias("learned"))


def _joined(spans):
    """Spans as text, by start and then kind."""
    order = F.array(*[F.lit(k) for k in KINDS])
    ranked = F.sort_array(F.transform(spans, lambda x: F.struct(
        x["start"], F.array_position(order, x["kind"]).alias("rank"), x["end"], x["kind"])))
    return F.array_join(F.transform(ranked, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a hash of the fixed forms and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    counts = [F.size(F.filter("base", _is(k))).cast("bigint").alias(f"n_{k}") for k in KINDS]
    return found.select("doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
                        _joined(F.concat("base", "learned")).alias("spans"))


def _is(kind: str):
    return lambda x: x["kind"] == kind
