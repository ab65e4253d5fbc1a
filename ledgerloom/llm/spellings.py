"""Group spelling variants: words that differ by one letter, each led to the form that is written most.

Words are compared by how often they hold each letter.  One letter inserted, deleted or replaced
moves a word by at most one letter up and one down, so an L1 distance of at most two.  Words of
each length are split by a k-d tree over these letter counts.  A word is sent to the cells that may hold
words one letter away, in the tree of its own length and of the length below.  Longer words come
to it in the same way, and of two cells of one length only the later sends to the earlier, so that a pair meets
once.  Inside a cell a second tree finds the words with close letter counts, and the order of their letters decides.

The upper trees are fitted on a bounded sample of the words, which settles how even the cells are and
nothing else: every word is placed, and no pair is left out.

Texts that are NULL have no words.  Repeated rows count each.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.words import ascii_lower, text_or_empty
from ledgerloom.operators.lineage import stored

#: The letters that words are made of.
LETTERS = r"A-Za-zÀ-ÿ"
#: Shorter and rarer words are not compared.
MIN_LETTERS = 7
MIN_COUNT = 2
#: A form is written at least this many times as often as its variant.
RATIO = 10
#: Words that the upper trees are fitted on, words a cell should hold, and words of a leaf inside a cell.
SAMPLE, CELL, LEAF = 50_000, 16_384, 64
#: Letter pairs that are compared at once.
LETTERS_AT_ONCE = 4_000_000

#: A node of a k-d tree is (plane, words below it, words above it) and a leaf is what stands for its words.
Node = tuple


def words_of_letters(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, word): every run of letters that is long enough, with A-Z in lower case."""
    runs = F.regexp_extract_all(text_or_empty(F.col("text")), F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word")).select("doc_id", ascii_lower(F.col("word")).alias("word"))


def count_words(found: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): how often each word is written, without short and rare ones."""
    counts = found.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= min_count)


def letter_codes(words: list[str]) -> np.ndarray:
    """The code points of words of one length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def letter_planes(codes: np.ndarray) -> np.ndarray:
    """Letter counts as 64 planes: whether a word holds a letter (32 bits) and holds it twice (32 bits).

    Letters are taken modulo 32, which can only bring words closer.  The planes that two words lie on
    different sides of are never more than the L1 distance of their letter counts.
    """
    n = len(codes)
    cells = np.arange(n)[:, None] * 32 + codes % 32
    counts = np.bincount(cells.ravel(), minlength=n * 32).reshape(n, 32)
    weights = np.uint64(1) << np.arange(32, dtype=np.uint64)
    return (counts > 0) @ weights | ((counts > 1) @ weights) << np.uint64(32)


def _above(planes: np.ndarray, plane: int) -> np.ndarray:
    return (planes >> np.uint64(plane) & np.uint64(1)).astype(bool)


def split_evenly(planes: np.ndarray, rows: np.ndarray, size: int) -> Node | np.ndarray:
    """A k-d tree of ``rows`` with leaves of at most ``size`` rows, or more where no plane parts them."""
    if len(rows) <= size:
        return rows
    share = [np.count_nonzero(planes[rows] & np.uint64(1 << b)) for b in range(64)]
    plane = min(range(64), key=lambda b: abs(2 * share[b] - len(rows)))
    if share[plane] in (0, len(rows)):
        return rows
    above = _above(planes[rows], plane)
    return plane, split_evenly(planes, rows[~above], size), split_evenly(planes, rows[above], size)


def within_reach(node: Node, planes: np.ndarray, rows: np.ndarray, up: np.ndarray, down: np.ndarray) -> Iterator[tuple]:
    """(leaf, rows) for the leaves whose box the rows reach with ``up`` letters more and ``down`` letters fewer."""
    if not len(rows):
        return
    if not isinstance(node, tuple):
        yield node, rows
        return
    plane, below, beyond = node
    above = _above(planes[rows], plane)
    for child, inside, up_step, down_step in ((below, ~above, 0, 1), (beyond, above, 1, 0)):
        stays = inside | ((up >= up_step) & (down >= down_step))
        moved = ~inside[stays]
        yield from within_reach(child, planes, rows[stays], up[stays] - up_step * moved, down[stays] - down_step * moved)


def reach(node: Node, planes: np.ndarray, up: int, down: int) -> Iterator[tuple]:
    n = len(planes)
    return within_reach(node, planes, np.arange(n), np.full(n, up, np.int8), np.full(n, down, np.int8))


def by_length(words: list[str]) -> Iterator[tuple[int, np.ndarray]]:
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths).tolist():
        yield length, np.flatnonzero(lengths == length)


def fit_cells(counts: DataFrame, sample: int = SAMPLE, cell: int = CELL) -> dict[int, Node | int]:
    """A k-d tree per word length whose leaves are numbered cells."""
    total = counts.count()
    words = [r.word for r in counts.select("word").orderBy(F.xxhash64("word")).limit(sample).collect()]
    size = max(1, cell * len(words) // max(total, 1))
    numbers = iter(range(1, len(words) + 1))

    def number(node: Node | np.ndarray) -> Node | int:
        return (node[0], number(node[1]), number(node[2])) if isinstance(node, tuple) else next(numbers)

    return {length: number(split_evenly(letter_planes(letter_codes([words[i] for i in rows])), np.arange(len(rows)), size))
            for length, rows in by_length(words)}


def deal_to_cells(counts: DataFrame, trees: dict[int, Node | int]) -> DataFrame:
    """(length, cell, word, n, home): each word in its own cell, and as a guest where words one letter away may lie.

    Lengths without a tree are one cell, numbered 0.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch["word"].to_pylist()
            for length, rows in by_length(words):
                planes = letter_planes(letter_codes([words[i] for i in rows]))
                own = trees.get(length, 0)
                homes = np.zeros(len(rows), np.int64)
                for cell, inside in reach(own, planes, 0, 0):
                    homes[inside] = cell
                visits = [(length, *v) for v in reach(own, planes, 1, 1)]
                visits += [(length - 1, *v) for v in reach(trees.get(length - 1, 0), planes, 0, 1)]
                for tree, cell, inside in visits:
                    if tree == length:
                        inside = inside[homes[inside] >= cell]
                    taken = batch.take(pa.array(rows[inside]))
                    size = len(inside)
                    home = homes[inside] == cell if tree == length else np.zeros(size, bool)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(size, tree)), pa.array(np.full(size, cell)), taken["word"], taken["n"], pa.array(home)],
                        names=["length", "cell", "word", "n", "home"])

    return counts.select("word", "n").mapInArrow(deal, "length bigint, cell bigint, word string, n bigint, home boolean")


def one_letter_apart(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Whether the words of each row differ by exactly one letter; the first may be one letter longer."""
    width = shorter.shape[1]
    if longer.shape[1] == width:
        return np.count_nonzero(longer != shorter, axis=1) == 1
    begins = np.logical_and.accumulate(longer[:, :width] == shorter, axis=1).sum(axis=1)
    ends = np.logical_and.accumulate((longer[:, 1:] == shorter)[:, ::-1], axis=1).sum(axis=1)
    return begins + ends >= width


def near_in_cell(cell: pa.Table) -> pa.Table:
    """(word, near, near_n): both ways of every pair of words one letter apart that meets in the cell."""
    words = cell["word"].to_pylist()
    home = cell["home"].to_numpy()
    points = np.flatnonzero(home)
    pairs = [np.empty((2, 0), np.int64)]
    if len(points):
        codes = letter_codes([words[i] for i in points])
        planes = letter_planes(codes)
        tree = split_evenly(planes, np.arange(len(points)), LEAF)
        for length, rows in by_length(words):
            longer = length - codes.shape[1]
            asked_codes = letter_codes([words[i] for i in rows])
            asked = letter_planes(asked_codes)
            step = max(1, LETTERS_AT_ONCE // length)
            for leaf, inside in reach(tree, asked, 0 if longer else 1, 1):
                apart = np.bitwise_count(asked[inside][:, None] ^ planes[leaf][None, :])
                q, p = np.nonzero(apart <= (1 if longer else 2))
                q, p = inside[q], leaf[p]
                for a in range(0, len(q), step):
                    right = one_letter_apart(asked_codes[q[a:a + step]], codes[p[a:a + step]])
                    found = np.stack([rows[q[a:a + step][right]], points[p[a:a + step][right]]])
                    # Two words at home find each other; a guest is only found from its own side.
                    pairs += [found, found[::-1, ~home[found[0]]]]
    asking, near = np.concatenate(pairs, axis=1)
    return pa.table({"word": cell["word"].take(pa.array(asking)), "near": cell["word"].take(pa.array(near)),
                     "near_n": cell["n"].take(pa.array(near))})


def near_words(counts: DataFrame) -> DataFrame:
    """(word, near, near_n): every word with every other that is one letter away."""
    dealt = deal_to_cells(counts, fit_cells(counts))
    return dealt.groupBy("length", "cell").applyInArrow(near_in_cell, "word string, near string, near_n bigint")


def follow_forms(forms: DataFrame, most: int) -> DataFrame:
    """(word, root): the last form that each word of ``forms`` (word, form) leads to.

    A form is written ``RATIO`` times as often as its variant, so a way is no longer than the digits of
    the greatest count ``most``.  Each round doubles the steps taken.
    """
    steps = stored(forms.select("word", F.col("form").alias("root")))
    for _ in range((len(str(most)) - 1).bit_length()):
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        steps = stored(steps.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root")))
    return steps


def spelling_variants(counts: DataFrame, ratio: int = RATIO) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for a table of different words and their counts (word, n).

    ``form`` is the word written most among those one letter away, the first in code-point order where several are, if it
    is written at least ``ratio`` times as often; ``root`` is where the forms lead to in the end.
    """
    counts = stored(counts.select("word", "n"))
    best = near_words(counts).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("_best"))
    led = -F.col("_best.less") >= ratio * F.col("n")
    variants = stored(counts.join(best, "word", "left").select(
        "word", F.when(led, F.col("_best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(led, -F.col("_best.less")).alias("form_n")))
    most = variants.agg(F.max("n")).first()[0] or 1
    roots = follow_forms(variants.where("form IS NOT NULL"), most)
    return variants.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
