"""Groups of near-duplicate documents.

Two documents are linked when their sets of word runs overlap by at least the
threshold (Jaccard).  Texts are lower-cased (A-Z) and cut into words; the set
holds every run of ``run_words`` consecutive words, or the whole sequence where the text is
shorter.

* Tensored banding finds candidates.  Each document gets 12 small collections of two minhashes; a
  table key combines two collections, so 24 minhashes serve 66 tables of four minhashes each.
  A pair at the threshold of 0.8 shares no table with a chance of 1 in 10,000.
* Documents with equal sets are one candidate, so copies are never paired.
* Documents that share a key meet one centre per key, never all pairs, and links are confirmed on the
  full sets.  The centre is the document with the commonest minhashes, the likeliest to be the origin of a group.  What still shares a key without being in one group is then compared directly, so that links
  between documents other than the centres are found too.

NULL, empty and blank texts have no set and are linked with nothing.  Repeated rows
are copies of each other and share a group.  An empty table gives an empty result.  Rows without ``doc_id``
are left out of the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.hashing import hash_arrays, mixed
from ledgerloom.llm.words import ascii_lower, total, word_hashes
from ledgerloom.operators.lineage import stored
from ledgerloom.plans.common import read_table
from ledgerloom.plans.hierarchy import connected_groups

COLLECTIONS = 12
PER_COLLECTION = 2
#: A sketch of one byte for each of 256 ranges of hashes; its standard error at the threshold is 0.035.
SKETCH_BINS = 256
SKETCH_MARGIN = 0.14
#: Keys with more open classes compare full sets block by block, which gives links only, not candidates.
CROWDED = 200
#: Word runs in a block of such a key.
BLOCK_RUNS = 400_000
SIGNED = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, collections array<bigint>, sketch array<bigint>"


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Distinct hashes of the runs of ``width`` words, in ascending order; of the whole text if it is shorter."""
    if not len(words):
        return words
    n = max(len(words) - width + 1, 1)
    h = np.full(n, min(len(words), width), np.uint64)
    for k in range(min(width, len(words))):
        h = mixed(h + words[k:k + n] * np.uint64(0x9E3779B97F4A7C15))
    return np.unique(h)


def _sketch(runs: np.ndarray) -> np.ndarray:
    """The least hash of each of 256 ranges, reduced to a byte; 0 marks an empty range."""
    bins, first = np.unique(runs >> np.uint64(56), return_index=True)
    out = np.zeros(SKETCH_BINS, np.uint8)
    out[bins.astype(np.int64)] = runs[first] % np.uint64(255) + np.uint64(1)
    return out.view(np.int64)


def signatures(docs: DataFrame, run_words: int) -> DataFrame:
    """Per document: the size of its set, a 128-bit hash of the set, its hash collections and its sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = mixed(np.arange(1, COLLECTIONS * PER_COLLECTION + 1, dtype=np.uint64)) | np.uint64(1)
        for batch in batches:
            rows = []
            for words in hash_arrays(batch["words"]):
                runs = run_hashes(words, run_words)
                if not len(runs):
                    rows.append((0, None, None, None, None))
                    continue
                least = np.array([mixed(runs * f).min() for f in factors])
                collections = mixed(mixed(least[::2]) + least[1::2]).view(np.int64)
                rows.append((len(runs), int(runs.sum().view(np.int64)), int(mixed(runs).sum().view(np.int64)),
                             collections, _sketch(runs)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            columns = [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=[
                "doc_id", "n_shingles", "set_a", "set_b", "collections", "sketch"])

    return _hashed(docs).mapInArrow(sign, SIGNED)


def _hashed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                       word_hashes(ascii_lower(F.col("text"))).alias("words"))


def run_sets(docs: DataFrame, run_words: int) -> DataFrame:
    """(doc_id, runs): the full set of each document."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [run_hashes(words, run_words).view(np.int64) for words in hash_arrays(batch["words"])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(runs, pa.list_(pa.int64()))], names=["doc_id", "runs"])

    return _hashed(docs).mapInArrow(collect, "doc_id bigint, runs array<bigint>")


def table_keys(classes: DataFrame) -> DataFrame:
    """(key, i, j, class_id, common): the table keys that at least two classes share, and how common a class's minhashes are.

    ``i`` and ``j`` are the two collections that the table combines.
    A table key needs two equal collections, so collections that nobody shares are left out before they are combined.
    """
    each = classes.select("class_id", F.posexplode("collections").alias("i", "value"))
    common = each.groupBy("i", "value").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    own = each.join(common, ["i", "value"]).groupBy("class_id").agg(
        F.sort_array(F.collect_list(F.struct("i", "value"))).alias("c"), F.sum("n").alias("common"))
    pairs = F.flatten(F.transform("c", lambda x, k: F.transform(
        F.slice("c", k + 2, F.size("c")), lambda y: F.struct(
            F.xxhash64(x["i"], y["i"], x["value"], y["value"]).alias("key"), x["i"].alias("i"), y["i"].alias("j")))))
    keys = stored(own.select("class_id", "common", F.inline(pairs)))
    met = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return keys.join(met, "key").select("key", "i", "j", "class_id", "common")


def _centre_pairs(keys: DataFrame) -> DataFrame:
    """(a, b): each class with the centre of every key it shares."""
    centres = keys.groupBy("key").agg(F.max(F.struct("common", "class_id")).alias("c"))
    return keys.join(centres, "key").where("class_id != c.class_id").select(
        F.col("c.class_id").alias("a"), F.col("class_id").alias("b")).distinct()


def _remaining_links(keys: DataFrame, classes: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(a, b): links between classes that share a key but no group yet."""
    open_keys = keys.groupBy("key").agg(F.min("group_id").alias("low"), F.max("group_id").alias("high"),
                                        F.count(F.lit(1)).alias("size")).where("low < high").select("key", "size")
    rows = stored(keys.join(open_keys, "key").join(classes.select("class_id", "collections", "sketch"), "class_id"))
    pairs = stored(_alike(rows.where(F.col("size") <= CROWDED), _sketched("sketch_a", "sketch_b") >= threshold - SKETCH_MARGIN))
    crowded = rows.where(F.col("size") > CROWDED).drop("sketch")
    members = sets.withColumnRenamed("doc_id", "class_id").join(crowded.select("class_id").distinct(), "class_id", "left_semi")
    return _confirmed(pairs, sets, threshold).unionByName(
        _links_in_crowds(crowded, stored(_with_shared(members, threshold)), threshold))


def _with_shared(members: DataFrame, threshold: float) -> DataFrame:
    """(class_id, runs, n_runs, shared): the sets that can have a link, with the number of runs that any other set holds too.

    Two sets have no more in common than the smaller of these numbers, which rules out most near misses
    among edited copies: each copy's own edits are in no other set.
    """
    alone = members.select("class_id", F.explode("runs").alias("run")).groupBy("run").agg(
        F.count(F.lit(1)).alias("n"), F.min("class_id").alias("class_id")).where("n = 1").groupBy("class_id").agg(
        F.count(F.lit(1)).alias("alone"))
    size = F.size("runs").cast("bigint")
    return members.join(alone, "class_id", "left").select(
        "class_id", "runs", size.alias("n_runs"), (size - F.coalesce("alone", F.lit(0))).alias("shared")).where(
        F.col("shared") * 100 >= size * round(threshold * 100))


def _links_in_crowds(rows: DataFrame, members: DataFrame, threshold: float) -> DataFrame:
    """(a, b): links between classes of one crowded key but two groups; each once.

    The members of a key are dealt to blocks of bounded size, and every two blocks meet in a group of their own.
    """
    blocks = rows.join(members.select("class_id", "n_runs"), "class_id").groupBy("key").agg(
        F.ceil(F.sum("n_runs") / BLOCK_RUNS).alias("blocks"))
    own, other = F.col("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    dealt = rows.join(blocks, "key").withColumn("own", F.pmod(F.xxhash64("class_id"), "blocks")).withColumn(
        "other", other).withColumns({"low": F.least(own, "other"), "high": F.greatest(own, "other")})
    percent = round(threshold * 100)

    def link(met: pa.Table) -> pa.Table:
        column = {c: met[c].to_numpy() for c in ("class_id", "group_id", "own", "n_runs", "shared")}
        runs = met["runs"].combine_chunks()
        _, flat = np.unique(runs.flatten().to_numpy(), return_inverse=True)
        starts = np.concatenate([[0], np.cumsum(column["n_runs"])[:-1]])
        tables = np.stack(met["collections"].to_numpy())
        i, j, two_blocks = met["i"][0].as_py(), met["j"][0].as_py(), met["low"][0] != met["high"][0]
        held, found = np.zeros(len(flat), np.int32), []
        for a, (start, size) in enumerate(zip(starts, column["n_runs"])):
            needed = (size + column["n_runs"]) * percent
            able = (column["group_id"] > column["group_id"][a]) & (
                np.minimum(column["shared"], column["shared"][a]) * (100 + percent) >= needed)
            if two_blocks:
                able &= column["own"] != column["own"][a]
            if not able.any():
                continue
            held[flat[start:start + size]] = 1
            near = np.flatnonzero(able & (np.add.reduceat(held[flat], starts) * (100 + percent) >= needed))
            held[flat[start:start + size]] = 0
            # Two classes may share many tables; the one of their first two equal collections stands for all.
            equal = np.cumsum(tables[near] == tables[a], axis=1)
            near = near[(equal[:, i] == 1) & (equal[:, j - 1] == 1)]
            found.append(np.stack([np.full(len(near), column["class_id"][a]), column["class_id"][near]]))
        a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.table({"a": a, "b": b})

    return dealt.join(members, "class_id").select(
        "key", "low", "high", "own", "i", "j", "class_id", "group_id", "collections", "runs", "n_runs", "shared").groupBy(
        "key", "low", "high").applyInArrow(link, "a bigint, b bigint")


def _alike(rows: DataFrame, test: Column) -> DataFrame:
    """(a, b): classes of one key but two groups that pass a test of their columns; each pair once."""
    a, b = (rows.select("key", *[F.col(c).alias(f"{c}_{side}") for c in rows.columns if c != "key"]) for side in "ab")
    # Two classes may share many tables; the one of their first two equal collections stands for all.
    same = reduce(Column.bitwiseOR, [F.when(F.get("collections_a", F.lit(k)) == F.get("collections_b", F.lit(k)), 1 << k)
                                     .otherwise(0) for k in range(COLLECTIONS)])
    first_table = same.bitwiseAND(_bit("j_a") * 2 - 1) == _bit("i_a") + _bit("j_a")
    alike = (F.col("group_id_a") < F.col("group_id_b")) & first_table & test
    return a.join(b, "key").where(alike).select(F.col("class_id_a").alias("a"), F.col("class_id_b").alias("b"))


def _bit(at: str) -> Column:
    return F.call_function("shiftleft", F.lit(1), F.col(at))


def _overlap(threshold: float) -> Column:
    """Whether the sets ``runs_a`` and ``runs_b`` overlap by the threshold, in whole numbers."""
    percent = round(threshold * 100)
    a, b = F.size("runs_a").cast("bigint"), F.size("runs_b").cast("bigint")
    common = F.size(F.array_intersect("runs_a", "runs_b"))
    # The smaller set holds at most all that is common, so sets of too different sizes need no comparison.
    return (F.least(a, b) * 100 >= F.greatest(a, b) * percent) & (common * (100 + percent) >= (a + b) * percent)


def _fold(step: int):
    return lambda x: x.bitwiseOR(F.shiftrightunsigned(x, step))


def _sketched(a: str, b: str):
    """Likeness by two sketches: equal bytes among those that either document fills."""
    def filled(combined):
        for step in (4, 2, 1):  # gathers the bits of each byte in its lowest bit
            combined = F.transform(combined, _fold(step))
        return total(F.transform(combined, lambda x: F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101))).cast("bigint")))

    either = filled(F.zip_with(a, b, lambda x, y: x.bitwiseOR(y)))
    differ = filled(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)))
    return 1 - differ / either


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets overlap by the threshold."""
    sets_a, sets_b = (sets.select(F.col("doc_id").alias(side), F.col("runs").alias(f"runs_{side}")) for side in "ab")
    return pairs.join(sets_b, "b").join(sets_a, "a").where(_overlap(threshold)).select("a", "b")


def _groups(links: DataFrame) -> DataFrame:
    """(class_id, group_id): the least class each linked class can reach."""
    ends = links.select(F.explode(F.array("a", "b")).alias("class_id"), F.col("a").alias("key"))
    return connected_groups(ends, "class_id", "key").select("class_id", F.col("label").alias("group_id"))


def near_duplicate_groups(docs: DataFrame, run_words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): the group of every document, named by its least ``doc_id``."""
    docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    signed = stored(signatures(docs, run_words))
    classes = stored(signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(
        F.min_by(F.struct("doc_id", "collections", "sketch"), "doc_id").alias("r")).select(
        "set_a", "set_b", F.col("r.doc_id").alias("class_id"), "r.collections", "r.sketch"))
    keys = stored(table_keys(classes))
    sets = stored(run_sets(docs.join(keys.select(F.col("class_id").alias("doc_id")).distinct(), "doc_id", "left_semi"),
                           run_words).dropDuplicates(["doc_id"]))
    links = stored(_confirmed(_centre_pairs(keys), sets, threshold))
    near_centres = _groups(links)
    grouped = keys.join(near_centres, "class_id", "left").withColumn("group_id", F.coalesce("group_id", "class_id"))
    rest = stored(_remaining_links(stored(grouped), classes, sets, threshold))
    groups = _groups(near_centres.select(F.col("group_id").alias("a"), F.col("class_id").alias("b")).unionByName(rest))
    named = classes.select("set_a", "set_b", "class_id").join(groups, "class_id", "left").select(
        "set_a", "set_b", F.coalesce("group_id", "class_id").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "set_a", "set_b").join(named, ["set_a", "set_b"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, by runs of four words."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), run_words=4)
