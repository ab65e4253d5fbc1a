"""Mine hard negatives: vectors of another label that are almost as close to an anchor as its positives.

Scores are inner products of whole numbers, ``floor(SCALE * x)`` for each component x.  Every vector is stored with
its angles to a few reference directions.  By the triangle inequality the angles of an anchor and of a
block of vectors to the same direction bound the angle between them; its cosine times the norms bounds the
score.  The bounds are widened by more than rounding can cost.  Only blocks whose bounds overlap
a window of wanted scores are scored, all others are passed over.

The anchors are a stated set of queries and meet all vectors, some thousand anchors at a time, so that what is
broadcast has a fixed size.  First each anchor's positives are found, then the negatives in the window of each.
The reference directions are fitted on a bounded sample; they decide how much is passed over and never the result.

Rows with a NULL id, label or vector, or with a component that is NULL or not finite, take no part.
Shorter vectors are filled up with zeros.  A repeated row counts once.  An empty table gives an empty result.
Scores are exact, and held at the limits of a 64-bit number where they would pass them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ledgerloom.operators.lineage import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
#: A negative scores at least the first and at most the second share (percent) of the positive's score.
WINDOW = (50, 95)
#: Vectors that the reference directions are fitted on, and their number.
SAMPLE, DIRECTIONS = 2_000, 8
#: Anchors that are broadcast at once, anchors and vectors that are scored at once.
ANCHORS, ANCHORS_AT_ONCE, BLOCK = 16_384, 2_048, 512
#: More than rounding can change an angle, and a score as a share of the norms.
ANGLE_SLACK, SCORE_SLACK = 1e-5, 1e-9
#: Up to this size whole numbers are exact in floating point.
EXACT = 2.0 ** 53
LOWEST, HIGHEST = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def usable(vectors: DataFrame) -> DataFrame:
    """The rows that take part: (vec_id, label, embedding)."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(~broken).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))


def whole_numbers(column: pa.Array, width: int | None = None) -> np.ndarray:
    """The scaled vectors of a list column as rows of ``width`` numbers (by default the longest)."""
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(column), width))
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE)
    at = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = at < width
    out[np.repeat(np.arange(len(column)), sizes)[fits], at[fits]] = flat[fits]
    return out


def angles_to(directions: np.ndarray, vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def fit_directions(sample: np.ndarray, number: int = DIRECTIONS, rounds: int = 5) -> np.ndarray:
    """Unit vectors amid the sampled vectors, by a few rounds of spherical k-means."""
    norms = np.linalg.norm(sample, axis=1)
    units = sample[norms > 0] / norms[norms > 0][:, None]
    if not len(units):
        return np.eye(1, max(1, sample.shape[1]))
    centres = units[:number]
    for _ in range(rounds):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.stack([units[nearest == k].sum(axis=0) for k in range(len(centres))])
        lengths = np.linalg.norm(sums, axis=1)
        centres = np.where(lengths[:, None] > 0, sums / np.maximum(lengths, 1e-300)[:, None], centres)
    return centres


def with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    """Vectors with their angles to the reference directions, similar ones side by side in each partition."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = whole_numbers(batch["embedding"], directions.shape[1])
            norms = np.linalg.norm(whole_numbers(batch["embedding"]), axis=1)
            angles = angles_to(directions, numbers, norms)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms), pa.array(np.argmin(angles, axis=1).astype(np.int32)),
                 pa.FixedSizeListArray.from_arrays(angles.ravel(), len(directions)).cast(pa.list_(pa.float64()))],
                names=[*batch.schema.names, "norm", "nearest", "angles"])

    fields = ", ".join(f"{name} {kind}" for name, kind in vectors.dtypes)
    measured = vectors.mapInArrow(measure, f"{fields}, norm double, nearest int, angles array<double>")
    return measured.sortWithinPartitions("label", "nearest", F.get("angles", F.col("nearest")))


@dataclass
class Windows:
    """Wanted scores: for each row of ``anchor`` (a place in the anchors) the best ``most`` scores from low to high."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    most: int
    same_label: bool


def score_bounds(anchors: dict, norms: np.ndarray, angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with any vector of a block."""
    low, high = angles.min(axis=0) - ANGLE_SLACK, angles.max(axis=0) + ANGLE_SLACK
    own = anchors["angles"]
    closest = np.maximum(0, np.maximum(own - high, low - own)).max(axis=1, initial=0)
    farthest = np.minimum(np.pi, np.minimum(own + high, 2 * np.pi - own - low)).min(axis=1, initial=np.pi)
    great, small = np.cos(closest), np.cos(farthest)
    slack = anchors["norm"] * norms.max() * SCORE_SLACK + 1
    return (anchors["norm"] * small * np.where(small < 0, norms.max(), norms.min()) - slack,
            anchors["norm"] * great * np.where(great < 0, norms.min(), norms.max()) + slack)


def exact_scores(vectors: np.ndarray, anchors: np.ndarray, largest: float) -> np.ndarray:
    """Inner products of whole numbers; ``largest`` bounds their size."""
    if largest < EXACT:
        return vectors @ anchors.T
    products = np.array([[int(x) for x in row] for row in vectors], object) @ np.array(
        [[int(x) for x in row] for row in anchors], object).T
    return np.clip(products, LOWEST, HIGHEST).astype(np.int64)


def best_of(windows: np.ndarray, scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The places of the ``most`` best different hits of every window: higher scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, windows))
    w, s, i = windows[order], scores[order], ids[order]
    fresh = np.r_[True, (w[1:] != w[:-1]) | (s[1:] != s[:-1]) | (i[1:] != i[:-1])][:len(order)]
    order, w = order[fresh], w[fresh]
    starts = np.flatnonzero(np.r_[True, w[1:] != w[:-1]][:len(w)])
    return order[np.arange(len(w)) - np.repeat(starts, np.diff(np.r_[starts, len(w)])) < most]


def search(batches: Iterator[pa.RecordBatch], anchors: dict, wanted: Windows) -> Iterator[pa.RecordBatch]:
    """(win, score, vec_id): the best hits of every window among the vectors of a partition."""
    low = wanted.low.copy()
    hits = [np.empty(0, np.int64)] * 3

    def keep_best() -> None:
        nonlocal hits
        chosen = best_of(*hits, wanted.most)
        hits = [h[chosen] for h in hits]
        # A window that is full only takes scores as good as its last.
        full = np.flatnonzero(np.bincount(hits[0], minlength=len(low)) == wanted.most)
        last = np.searchsorted(hits[0], full, "right") - 1
        low[full] = np.maximum(low[full], hits[1][last])

    of_anchor = [np.flatnonzero(np.isin(wanted.anchor, np.arange(a, a + ANCHORS_AT_ONCE)))
                 for a in range(0, len(anchors["vec_id"]), ANCHORS_AT_ONCE)]
    for batch in batches:
        labels, ids = batch["label"].to_numpy(), batch["vec_id"].to_numpy()
        norms = batch["norm"].to_numpy()
        angles = batch["angles"].flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)
        numbers = whole_numbers(batch["embedding"], anchors["numbers"].shape[1])
        cuts = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]]) if len(ids) else []
        for begin, end in zip(cuts, [*cuts[1:], len(ids)]):
            for a in range(begin, end, BLOCK):
                b = min(a + BLOCK, end)
                least, greatest = score_bounds(anchors, norms[a:b], angles[a:b])
                fits = (anchors["label"] == labels[a]) == wanted.same_label
                for group in of_anchor:
                    at = wanted.anchor[group]
                    # Only windows that overlap the bounds of the block are scored.
                    open_ = group[fits[at] & (greatest[at] >= low[group]) & (least[at] <= wanted.high[group])]
                    if not len(open_):
                        continue
                    scored, column = np.unique(wanted.anchor[open_], return_inverse=True)
                    scores = exact_scores(numbers[a:b], anchors["numbers"][scored],
                                          anchors["norm"][scored].max() * norms[a:b].max())[:, column]
                    row, col = np.nonzero((scores >= low[open_]) & (scores <= wanted.high[open_]))
                    other = ids[a:b][row] != anchors["vec_id"][wanted.anchor[open_[col]]]
                    row, col = row[other], col[other]
                    if len(row):
                        found = open_[col], scores[row, col].astype(np.int64), ids[a:b][row]
                        hits = [np.concatenate(x) for x in zip(hits, found)]
                        keep_best()
    yield pa.RecordBatch.from_arrays([pa.array(h) for h in hits], names=["win", "score", "vec_id"])


def best_hits(vectors: DataFrame, anchors: dict, wanted: Windows) -> DataFrame:
    """(win, score, vec_id, place): the best hits of every window among all vectors."""
    shared = vectors.sparkSession.sparkContext.broadcast((anchors, wanted))
    found = vectors.mapInArrow(lambda batches: search(batches, *shared.value), "win bigint, score bigint, vec_id bigint")
    order = W.partitionBy("win").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("place", F.row_number().over(order)).where(F.col("place") <= wanted.most)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        window: tuple[int, int] = WINDOW) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows that are anchors.

    An anchor's positives are the ``positives`` best other rows of its label.  For each the ``negatives`` best rows of
    other labels are returned whose score lies in ``window``, in percent of the positive's score.
    """
    spark = vectors.sparkSession
    rows = usable(vectors)
    sample = rows.select("embedding").orderBy(F.xxhash64("vec_id")).limit(SAMPLE).toArrow()
    directions = fit_directions(whole_numbers(sample["embedding"].combine_chunks()))
    table = stored(with_angles(rows, directions))
    chosen = table.where(is_anchor)
    # Hashing deals the anchors a little unevenly, so that a part is planned smaller than what may be broadcast.
    parts = max(1, -(-chosen.count() * 5 // (ANCHORS * 4)))
    out = None
    for part in range(parts):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).dropDuplicates(["vec_id"]).toArrow().combine_chunks()
        numbers = whole_numbers(block["embedding"].combine_chunks())
        anchors = {"vec_id": block["vec_id"].to_numpy(), "label": block["label"].to_numpy(), "norm": block["norm"].to_numpy(),
                   "numbers": numbers, "angles": np.array(block["angles"].to_pylist()).reshape(len(block), len(directions))}
        n = len(block)
        everything = Windows(np.arange(n), np.full(n, LOWEST), np.full(n, HIGHEST), positives, True)
        # At most ``positives`` rows for each anchor of the block.
        best = best_hits(table, anchors, everything).toArrow()
        anchor, score = best["win"].to_numpy(), best["score"].to_numpy()
        low, high = [[s * share for s in score.tolist()] for share in window]
        limits = Windows(anchor, np.array([-(-x // 100) for x in low], np.int64), np.array([x // 100 for x in high], np.int64),
                         negatives, False)
        pairs = spark.createDataFrame(pa.table({
            "win": np.arange(len(anchor)), "anchor_id": anchors["vec_id"][anchor], "positive_id": best["vec_id"].to_numpy(),
            "positive_score": score}))
        found = stored(best_hits(table, anchors, limits).join(pairs, "win").select(
            "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")))
        out = found if out is None else out.unionByName(found)
    return out
