"""Pack documents into training sequences of a fixed number of tokens with little padding.

Long documents fill whole sequences of their own; what remains of each document
is shorter than a sequence.  Only the number of remainders of each length
matters for packing, and that table has at most one row per length.  For the
longest remainder left, a bit set of reachable sums (subset-sum dynamic
programming) finds the lengths that come closest to filling the sequence, and
backtracking gives their counts.  The pattern is used as often as the
counts allow, so a few thousand patterns pack any number of documents.  Spark
then deals the documents of each length to the places the patterns have for it.

A NULL text counts as empty; every document ends with ``END``, so none is
without tokens.  Repeated rows are packed as documents of their own.  An empty
table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.llm.words import text_or_empty
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table

LENGTH = 4096
END = 2
#: Parts into which the documents of one length are split for numbering.
SLICES = 64
PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"
#: Characters tokenized at once, which bounds the memory of a batch.
CHARS_AT_ONCE = 4_000_000
#: A special token of the tokenizer, put between words that are encoded together.
MARK_NAME = "startoftext"
MARK = f"<|{MARK_NAME}|>"
JOINED = 50


class WordTokenizer:
    """Token ids of texts by a tokenizer that drops white space and never joins words.

    Each distinct word is tokenized once and its ids are looked up for every
    place it stands at, which gives the same ids as tokenizing the texts.
    """

    def __init__(self, definition: str, remembered: int = 1_000_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.remembered = remembered
        self.known: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False):
            yield np.array(e.ids, np.uint32)

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of new words, encoded ``JOINED`` at a time, which takes less time than one by one."""
        apart = [w for w in words if MARK_NAME in w.lower()]  # these spell the mark themselves
        self.known.update(zip(apart, (ids.tobytes() for ids in self._encode(apart))))
        plain = [w for w in words if w not in self.known] if apart else words
        mark = self.tokenizer.token_to_id(MARK)
        parts = (MARK.join(plain[i:i + JOINED]) + MARK for i in range(0, len(plain), JOINED))
        ids = np.concatenate([np.empty(0, np.uint32), *self._encode(list(parts))])
        ends, flat, begin = (np.flatnonzero(ids == mark) * 4).tolist(), ids.tobytes(), 0
        for w, end in zip(plain, ends, strict=True):
            self.known[w] = flat[begin:end]
            begin = end + 4

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        parts = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        words = parts.flatten().dictionary_encode()
        spelled = words.dictionary.to_numpy(zero_copy_only=False).tolist()  # much faster than to_pylist
        new = [w for w in spelled if w not in self.known]
        if len(self.known) + len(new) > self.remembered:
            self.known, new = {}, spelled
        self._learn(new)
        each = [self.known[w] for w in spelled]
        sizes = np.fromiter(map(len, each), np.int64, len(each)) // 4
        flat = np.frombuffer(b"".join(each), np.uint32)
        starts = np.cumsum(sizes) - sizes
        at = words.indices.to_numpy()
        ends = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        for a, b in zip(ends[:-1], ends[1:]):
            n = sizes[at[a:b]]
            before = np.cumsum(n) - n
            yield flat[np.repeat(starts[at[a:b]] - before, n) + np.arange(n.sum())]


@lru_cache(maxsize=1)
def _word_tokenizer(definition: str) -> WordTokenizer:
    """One per Python worker, so that a word is tokenized once for all its tasks."""
    return WordTokenizer(definition)


def _bounded(texts: pa.Array, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows with at most ``most`` characters together, or a single longer row."""
    begin, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        if size and size + n > most:
            yield begin, i
            begin, size = i, 0
        size += n
    if begin < len(texts):
        yield begin, len(texts)


def document_pieces(docs: DataFrame, definition: str, length: int = LENGTH, end: int = END) -> DataFrame:
    """The pieces of every document: whole sequences from its start, then the remainder."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _word_tokenizer(definition)
        for batch in batches:
            rows = []
            doc_ids = batch["doc_id"].to_pylist()
            for a, b in _bounded(batch["text"], CHARS_AT_ONCE):
                for doc_id, found in zip(doc_ids[a:b], tokenizer.ids(batch["text"].slice(a, b - a))):
                    ids = np.append(found, np.uint32(end)).astype("<u4")
                    for start in range(0, len(ids), length):
                        piece = ids[start:start + length]
                        rows.append((doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids)))
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)] if rows else
                                             [pa.array([], pa.int64())] * 5,
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty(F.col("text")).alias("text")).mapInArrow(
        cut, PIECES)


def _reachable(counts: dict[int, int], room: int) -> tuple[int, list[tuple[int, int, int]]]:
    """The sums up to ``room`` that the lengths can make, as a bit set, and the bits before each step.

    Each length is offered in parts of 1, 2, 4... of its count.  Stops when ``room`` is reached.
    """
    full, bits, steps = (1 << room + 1) - 1, 1, []
    for size in sorted((s for s in counts if s <= room), reverse=True):
        left, part = min(counts[size], room // size), 1
        while left:
            used = min(part, left)
            steps.append((size, used, bits))
            bits |= bits << size * used & full
            if bits >> room & 1:
                return bits, steps
            left, part = left - used, part * 2
    return bits, steps


def fill_patterns(counts: dict[int, int], length: int = LENGTH) -> list[tuple[list[int], int]]:
    """Patterns (lengths in one sequence, how many sequences) that use up all ``counts``.

    Each takes the longest length left and the others that leave the least slack.  A sum
    that is a power of two needs no padding and is as good as a full sequence.
    """
    counts, patterns = dict(counts), []
    while counts:
        longest = max(counts)
        others = {s: n - (s == longest) for s, n in counts.items() if n > (s == longest)}
        bits, steps = _reachable(others, length - longest)
        best = bits.bit_length() - 1
        if longest + best < length:
            exact = [p - longest for p in (1 << k for k in range(length.bit_length() - 1, -1, -1))
                     if p >= longest and bits >> p - longest & 1]
            best = exact[0] if exact else best
        chosen = [longest]
        for size, used, before in reversed(steps):
            if not before >> best & 1:
                chosen += [size] * used
                best -= size * used
        need = {s: chosen.count(s) for s in set(chosen)}
        times = min(counts[s] // n for s, n in need.items())
        patterns.append((chosen, times))
        for s, n in need.items():
            counts[s] -= n * times
            if not counts[s]:
                del counts[s]
    return patterns


class Places:
    """Where the k-th remainder of each length goes."""

    def __init__(self, patterns: list[tuple[list[int], int]]):
        dealt: dict[int, int] = {}
        found: dict[int, list[tuple[int, int, int, int]]] = {}
        sequence = 0
        for chosen, times in patterns:
            offset = 0
            for size in chosen:
                first = dealt.get(size, 0)
                found.setdefault(size, []).append((first, sequence, offset))
                dealt[size] = first + times
                offset += size
            sequence += times
        self.sequences = sequence
        self.by_length = {s: np.array(rows, np.int64) for s, rows in found.items()}

    def of(self, length: int, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the remainders of ``length`` with these ranks."""
        rows = self.by_length[length]
        at = np.searchsorted(rows[:, 0], rank, "right") - 1
        return rows[at, 1] + rank - rows[at, 0], rows[at, 2]


def _ranked(pieces: DataFrame) -> DataFrame:
    """Adds ``rank`` from 0 within each length; a frequent length is numbered in slices."""
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "start"), F.lit(SLICES)).cast("int"))
    order = W.partitionBy("length").orderBy("slice")
    before = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "before", F.sum("n").over(order) - F.col("n")).drop("n")
    within = F.row_number().over(W.partitionBy("length", "slice").orderBy("doc_id", "start"))
    return sliced.withColumn("within", within).join(before, ["length", "slice"]).withColumn(
        "rank", F.col("before") + F.col("within") - 1).drop("slice", "within", "before")


def pack(pieces: DataFrame, length: int = LENGTH) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``."""
    # One row per length, so at most ``length`` rows reach the driver.
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    places = Places(fill_patterns(counts, length))

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        out = np.empty((len(size), 2), np.int64)
        ranks = rank.to_numpy()
        for n, rows in size.groupby(size).indices.items():
            out[rows, 0], out[rows, 1] = places.of(n, ranks[rows])
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    return _ranked(pieces).withColumn("_place", place("length", "rank")).select(
        *pieces.columns, "_place.sequence_id", "_place.offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = LENGTH) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    # The driver reads the definition, so executors need no copy of the file.
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    return pack(stored(document_pieces(docs, definition, length)), length)


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          os.path.join(folder, "word_bpe_49k.json"))
