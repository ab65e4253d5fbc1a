"""Remove lines that many documents share, keeping them in one document.

Lines are compared by key: white space stripped at both ends, A-Z in lower
case.  Keys are held as sorted runs of 128-bit line hashes with the number of
documents and the last document of each key.  Every batch of documents adds a
run; when a level holds ``FANOUT`` runs they are merged into one of the next level, so
a key is rewritten a logarithmic number of times.  Documents are then
merge-anti-joined against the runs: a line stays unless its key is frequent and
a later document holds it.

A NULL text is one empty line.  Rows without ``doc_id`` are returned unchanged
and count for nothing.  Every row counts as a document of its own, also where
rows are repeated or have one ``doc_id`` and different texts; all rows with the
last ``doc_id`` keep the line.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import SPACE_CHARS, ascii_lower, let, text_key, text_or_empty
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
FANOUT = 4
BATCHES = 4
KEY = ["key_a", "key_b"]


def lines_of(text: Column) -> Column:
    return F.split(text_or_empty(text), "\n")


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(key_a, key_b, at, doc_id, text_key, first): each line with a long key, and whether it is the document's first with it."""
    # Lines too short before stripping are left out first; stripping can only shorten them.
    long = F.filter(F.transform(lines_of(F.col("text")), lambda x, i: F.struct(x.alias("line"), i.alias("at"))),
                    lambda x: F.length(x["line"]) >= min_chars)
    keyed = F.filter(F.transform(long, lambda x: F.struct(
        ascii_lower(F.btrim(x["line"], F.lit(SPACE_CHARS))).alias("key"), x["at"].alias("at"))),
        lambda x: F.length(x["key"]) >= min_chars)
    hashed = F.sort_array(F.transform(keyed, lambda x: F.struct(
        F.xxhash64(x["key"]).alias("key_a"), F.xxhash64(F.lit("line"), x["key"]).alias("key_b"), x["at"].alias("at"))))
    marked = let(hashed, lambda a: F.transform(a, lambda x, i: F.struct(x.alias("l"), (
        (i == 0) | (F.get(a, i - 1)["key_a"] != x["key_a"]) | (F.get(a, i - 1)["key_b"] != x["key_b"])).alias("first"))))
    return docs.where("doc_id IS NOT NULL").select(
        "doc_id", text_key(F.col("text")).alias("text_key"), F.explode(marked).alias("m")).select(
        "m.l.*", "doc_id", "text_key", "m.first")


class LineRuns:
    """Levelled sorted runs of line hashes: (key_a, key_b, n_docs, last_doc)."""

    def __init__(self, fanout: int = FANOUT):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, keys: DataFrame) -> None:
        """Add the keys of a batch of documents: one row per line, as ``line_keys`` gives them."""
        # A line repeated inside a document counts once.
        self._put(keys.where("first").groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions(*KEY)))
        if len(self.levels[level]) == self.fanout:
            merged = merge_runs(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    def merged(self) -> DataFrame | None:
        """All runs as one, a row per key; None before the first batch."""
        runs = [run for level in self.levels for run in level]
        return merge_runs(runs) if len(runs) > 1 else runs[0] if runs else None


def merge_runs(runs: list[DataFrame]) -> DataFrame:
    everything = runs[0]
    for run in runs[1:]:
        everything = everything.unionByName(run)
    return everything.groupBy(*KEY).agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))


def drop_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS,
                      batches: int = BATCHES) -> DataFrame:
    """``docs`` with shared lines cut from ``text``; adds ``n_lines`` (before) and ``n_dropped``."""
    keys = stored(line_keys(docs, min_chars))
    runs = LineRuns()
    for batch in range(batches):
        runs.add(keys.where(F.pmod(F.xxhash64("doc_id"), F.lit(batches)) == batch))
    frequent = runs.merged().where(F.col("n_docs") >= min_documents)
    dropped = keys.join(frequent, KEY).where(F.col("doc_id") < F.col("last_doc")).groupBy(
        "doc_id", F.col("text_key").alias("_text")).agg(F.collect_set("at").alias("_at"))
    lines = lines_of(F.col("text"))
    cut = let(lines, lambda a: F.struct(F.size(a).alias("n"), F.array_join(F.transform(F.array_except(
        F.sequence(F.lit(0), F.size(a) - 1), F.col("_at")), lambda i: F.get(a, i)), "\n").alias("text")))
    whole = F.struct(F.size(lines).alias("n"), text_or_empty(F.col("text")).alias("text"))
    joined = docs.drop("n_lines", "n_dropped").withColumn("_text", text_key(F.col("text"))).join(
        dropped, ["doc_id", "_text"], "left").withColumn(
        "_kept", F.when(F.col("_at").isNull(), whole).otherwise(cut))
    return joined.withColumns({
        "text": F.col("_kept.text"), "n_lines": F.col("_kept.n").cast("bigint"),
        "n_dropped": F.coalesce(F.size("_at"), F.lit(0)).cast("bigint")}).drop("_kept", "_at", "_text").select(
        *[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")


def shared_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document loses, and the hash of what stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
