"""Remove long passages that an earlier document already holds.

A window is a run of 50 consecutive words.  A word goes if any window over it
also starts in a document with a smaller ``doc_id``; windows are judged on the
texts as given.

* Every window has an anchor, the least hash among its runs of 25 words, so equal windows
  have equal anchors.  Only anchors that at least two documents hold matter: they are marked in
  a bit map whose size follows their number up to a limit.  Beyond it more windows are
  compared than needed, and the result stays the same.
* Windows with a marked anchor are compared by 96-bit hashes.  They are shuffled once, to where the first
  document of each is found and the later ones are marked.
* Windows that very many documents hold never meet in one task: their first documents come from partial sums,
  and go to the windows by a join.

NULL texts have no words.  Rows without ``doc_id`` are left out.  Rows with equal ids never remove each
other's words, and different texts under one id are treated each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import Spans, hash_arrays, sliding_least
from ledgerloom.llm.words import text_key, word_hashes, words
from ledgerloom.operators.lineage import stored
from ledgerloom.operators.sizing import broadcast_if_small, materialize_small
from ledgerloom.plans.common import read_table

WINDOW = 50
#: Bits in the maps of anchors for each that is shared, and the most bits of a map (64 MB), sent to every executor.
BITS_EACH = 16
MOST_BITS = 1 << 29
#: Documents from which on an anchor is a frequent one.
FREQUENT = 1_000
WINDOW_ROW = "hash bigint, check int, doc_id bigint, text_key int, start int, frequent boolean"


def _anchors(spans: Spans, window: int) -> np.ndarray:
    """The anchor of each window, by its start."""
    run = window // 2
    return sliding_least(spans.of(run), window - run + 1)


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_key(F.col("text")).alias("text_key"),
        word_hashes(F.col("text")).alias("words"))


def anchor_maps(docs: DataFrame, window: int = WINDOW) -> np.ndarray:
    """A bit per anchor hash that more than one document holds, and one per frequent anchor, in rows of 64-bit pieces."""
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_anchors(Spans(w), window)) if len(w) >= window else w[:0] for w in hash_arrays(batch["words"])]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(ids)],
                                             names=["anchor", "doc_id"])

    held = stored(_hashed(docs).mapInArrow(anchors, "anchor bigint, doc_id bigint").groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count(F.lit(1)).alias("n")).where("low < high").select(
        "anchor", (F.col("n") >= FREQUENT).alias("frequent")))
    bits = min(MOST_BITS, max(64, 1 << (BITS_EACH * held.count()).bit_length()))
    bit = F.expr("shiftleft(1L, cast(anchor & 63 as int))")
    pieces = held.groupBy(F.shiftright(F.col("anchor").bitwiseAND(F.lit(bits - 1)), 6).alias("piece")).agg(
        F.bit_or(bit).alias("shared"), F.bit_or(F.when(F.col("frequent"), bit).otherwise(F.lit(0))).alias("frequent")).toArrow()
    maps = np.zeros((2, bits // 64), np.int64)
    maps[:, pieces["piece"].to_numpy()] = pieces["shared"].to_numpy(), pieces["frequent"].to_numpy()
    return maps.view(np.uint64)


def _marked(bit_map: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bits = anchors & np.uint64(len(bit_map) * 64 - 1)
    return (bit_map[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1)).astype(bool)


def shared_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each window whose anchor several documents hold, with its hashes and its place."""
    maps = docs.sparkSession.sparkContext.broadcast(anchor_maps(docs, window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, frequent = maps.value
        for batch in batches:
            for doc_id, key, w in zip(batch["doc_id"].to_pylist(), batch["text_key"].to_pylist(), hash_arrays(batch["words"])):
                if len(w) < window:
                    continue
                spans = Spans(w)
                anchors = _anchors(spans, window)
                at = np.flatnonzero(_marked(shared, anchors))
                if len(at):
                    found = spans.of(window)[at]
                    # The second hash joins the halves of the window another way.
                    half = spans.of(window // 2)
                    check = (half[at] ^ (half[at + window - window // 2] * np.uint64(3))) >> np.uint64(32)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(found.view(np.int64)), pa.array(check.astype(np.uint32).view(np.int32)),
                        pa.array(np.full(len(at), doc_id, np.int64)), pa.array(np.full(len(at), key, np.int32)),
                        pa.array(at.astype(np.int32)), pa.array(_marked(frequent, anchors[at]))],
                        names=["hash", "check", "doc_id", "text_key", "start", "frequent"])

    return stored(_hashed(docs).mapInArrow(candidates, WINDOW_ROW))


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_key, starts): where each text has windows that an earlier document holds."""
    windows = shared_windows(docs, window)
    found = ["doc_id", "text_key", "start"]
    rare = windows.where("NOT frequent").withColumn("low", F.min("doc_id").over(W.partitionBy("hash", "check")))
    often = windows.where("frequent")
    first = often.groupBy("hash", "check").agg(F.min("doc_id").alias("low"))
    later = often.join(broadcast_if_small(*materialize_small(first)), ["hash", "check"])
    return rare.where("doc_id > low").select(found).unionByName(later.where("doc_id > low").select(found)).groupBy(
        "doc_id", "text_key").agg(F.sort_array(F.collect_set("start")).alias("starts"))


def _kept_words(all_words: Column, starts: Column, window: int) -> Column:
    """The words outside the windows at ``starts``, by the stretches between merged windows."""
    begins = F.filter(starts, lambda s, k: (k == 0) | (s - F.get(starts, k - 1) > window))
    ends = F.transform(F.filter(starts, lambda s, k: F.coalesce(F.get(starts, k + 1) - s > window, F.lit(True))),
                       lambda s: s + window)
    stretches = F.zip_with(F.concat(F.array(F.lit(0)), ends), F.concat(begins, F.array(F.size(all_words))),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.flatten(F.transform(stretches, lambda x: F.slice(all_words, x["a"] + 1, x["b"] - x["a"])))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, kept_words): the words of each document without its repeated passages."""
    found = repeated_windows(docs, window)
    joined = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_key(F.col("text")).alias("text_key"), "text").join(
        found, ["doc_id", "text_key"], "left")
    split = joined.select("doc_id", words(F.col("text")).alias("_words"), "starts")
    return split.select("doc_id", F.size("_words").cast("bigint").alias("n_words"), F.when(
        F.col("starts").isNull(), F.col("_words")).otherwise(
        _kept_words(F.col("_words"), F.col("starts"), window)).alias("kept_words"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words every document loses to earlier documents, and the hash of what stays."""
    kept = drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", (F.col("n_words") - F.size("kept_words")).alias("n_removed"),
                       F.sha2(F.array_join("kept_words", " "), 256).alias("kept_sha256"))
