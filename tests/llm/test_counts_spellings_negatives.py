"""Token counts, spelling variants and hard negatives against plain versions of them, odd rows included."""

import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import hardnegatives, spellings, tokencounts


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


# Pieces that texts made up for the test are put together from.
PIECES = ["a", "b", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "'", "’", "1", "²", "é", "漢字", "　", " ", "\x1c", "\x85", "́",
          "\U0001f600", "ж", "!", "_", "<|endoftext|>", "<|endof", "zqxjkvw"]


def test_token_counts_equal_the_tokenizer(definition, monkeypatch):
    library = Tokenizer.from_str(definition)
    counter = tokencounts.TokenCounter(definition)
    draw = random.Random(5)
    monkeypatch.setattr(tokencounts, "REMEMBERED", len(counter.counts.whole) + 20)
    for _ in range(20_000):
        text = "".join(draw.choices(PIECES, k=draw.randint(0, 12)))
        assert counter.count(text) == len(library.encode(text, add_special_tokens=False)), repr(text)


def test_long_texts_are_cut_where_no_token_is(definition):
    library = Tokenizer.from_str(definition)
    draw = random.Random(6)
    plain = [p for p in PIECES if "<|endoftext|>" not in p]
    for _ in range(3_000):
        text = "".join(draw.choices(plain, k=12))
        parts = list(tokencounts.portions(text, 3))
        assert "".join(parts) == text
        assert sum(len(library.encode(p, add_special_tokens=False)) for p in parts) == len(
            library.encode(text, add_special_tokens=False)), repr(text)


def test_token_counts_of_odd_rows(spark, definition):
    rows = [(1, None, "x"), (2, "", "x"), (None, "Hello world", "x"), (3, "Hello world", "x"), (3, "Hello world", "x"),
            (4, "word " * 300_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n_tokens string")
    got = sorted((r.doc_id or 0, r.n_tokens) for r in tokencounts.count_tokens(docs, definition).collect())
    assert got == [(0, 2), (1, 0), (2, 0), (3, 2), (3, 2), (4, 300_001)]
    assert tokencounts.count_tokens(docs.limit(0), definition).count() == 0


def one_edit(word):
    letters = "abcdé"
    for i in range(len(word) + 1):
        yield from (word[:i] + x + word[i:] for x in letters)
        if i < len(word):
            yield word[:i] + word[i + 1:]
            yield from (word[:i] + x + word[i + 1:] for x in letters)


def variants_by_all_edits(counts):
    near = {w: {x for x in one_edit(w) if x in counts and x != w} for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        if best and counts[best] >= 10 * counts[w]:
            form[w] = best

    def root(w):
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize("cell, leaf", [(16_384, 64), (25, 3)])
def test_spelling_variants_equal_all_edits(spark, monkeypatch, cell, leaf):
    """Made-up words of few letters lie close together; small cells spread them over many tasks."""
    monkeypatch.setattr(spellings, "LEAF", leaf)
    monkeypatch.setattr(spellings.fit_cells, "__defaults__", (200, cell))
    draw = random.Random(7)
    counts = {"".join(draw.choices("abcdé", k=draw.choice([7, 7, 8, 9, 12]))): draw.choice([2, 3, 30, 400, 5_000])
              for _ in range(600)}
    for w in list(counts)[:150]:
        counts.update((x, draw.choice([2, 50, 900])) for x in draw.sample(list(one_edit(w)), 2) if len(x) >= 7)
    got = spellings.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"))
    want = variants_by_all_edits(counts)
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got.collect()} == want
    assert any(form and root != form for form, root, *_ in want.values())


def test_words_of_odd_texts(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "Ärztinnen ÄRZTINNEN, short; crème-caramels", "x"), (None, "ärztinnen ärztinnen", "x"),
            (4, "a" * 50_000 + " " + "a" * 50_000, "x"), (5, "漢字漢字漢字漢字", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, word string")
    found = spellings.words_of_letters(docs)
    assert Counter(r.word for r in found.collect()) == {"Ärztinnen": 2, "caramels": 1, "ärztinnen": 2, "a" * 50_000: 2}
    got = spellings.spelling_variants(spellings.count_words(found)).collect()
    assert {(len(r.word), r.n, r.n_near, r.form) for r in got} == {(9, 2, 1, None), (50_000, 2, 0, None)}
    assert spellings.spelling_variants(spellings.count_words(found.limit(0))).count() == 0


def negatives_by_all_scores(rows):
    kept = sorted({(i, label, tuple(int(np.floor(256 * x)) for x in v)) for i, v, label in rows
                   if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)})
    out = set()
    for anchor, own, a in kept:
        if anchor % 5:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v)), i, label) for i, label, v in kept if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == own][:5]:
            fits = [s for s in scored if s[2] != own and 50 * -p <= 100 * -s[0] <= 95 * -p][:3]
            out |= {(anchor, positive, k + 1, i, -p, -s) for k, (s, i, _) in enumerate(fits)}
    return out


@pytest.mark.parametrize("at_once, block", [(2_048, 512), (3, 7)])
def test_hard_negatives_equal_all_scores(spark, monkeypatch, at_once, block):
    monkeypatch.setattr(hardnegatives, "ANCHORS_AT_ONCE", at_once)
    monkeypatch.setattr(hardnegatives, "BLOCK", block)
    monkeypatch.setattr(hardnegatives, "ANCHORS", 16_384 if block > 7 else 20)
    draw = np.random.default_rng(8)
    centres = draw.normal(size=(4, 8))
    rows = [(i, (centres[i % 4] + draw.normal(size=8) * 0.4).astype("float32").tolist(), int(draw.integers(3))) for i in range(300)]
    # Made-up odd rows: copies, ties, short, empty and zero vectors, missing and infinite values, very large components.
    rows += [(400 + i, rows[3][1], i % 3) for i in range(40)] + [rows[0], rows[0]]
    rows += [(500, [0.0] * 8, 1), (505, [], 1), (510, [1.0, 1.0], 2), (515, None, 1), (520, [None] + [1.0] * 7, 1),
             (525, [float("inf")] * 8, 1), (530, [float("nan")] * 8, 1), (None, [1.0] * 8, 1), (535, [1.0] * 8, None)]
    rows += [(540, [40_000.0, -30_000.0] * 4, 0), (541, [39_999.0, -30_000.0] * 4, 0), (542, [30_000.0, -29_000.0] * 4, 1)]
    vectors = spark.createDataFrame([(*r, "x", "x") for r in rows],
                                    "vec_id bigint, embedding array<float>, label int, norm string, win string")
    got = hardnegatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == negatives_by_all_scores(rows)


def test_hard_negatives_of_no_vectors(spark):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    assert hardnegatives.mine_hard_negatives(vectors, F.col("vec_id") % 5 == 0).count() == 0


def test_blocks_out_of_reach_are_not_scored(monkeypatch):
    """Two far groups: once the first has filled an anchor's window, the second can't enter it."""
    import pyarrow as pa
    near, far = np.tile([1.0, 0.01], (20, 1)), np.tile([-1.0, 0.02], (20, 1))
    numbers = np.floor(256 * np.concatenate([near, far]))
    norms = np.linalg.norm(numbers, axis=1)
    directions = np.array([[1.0, 0.0]])
    batch = pa.record_batch({
        "vec_id": np.arange(1, 41), "label": np.zeros(40, np.int64), "embedding": pa.array(np.concatenate([near, far]).tolist()),
        "norm": norms, "angles": pa.array(hardnegatives.angles_to(directions, numbers, norms).tolist())})
    anchors = {"vec_id": np.array([0]), "label": np.array([0]), "norm": norms[:1], "numbers": numbers[:1],
               "angles": hardnegatives.angles_to(directions, numbers[:1], norms[:1])}
    scored = defaultdict(int)
    exact = hardnegatives.exact_scores
    monkeypatch.setattr(hardnegatives, "BLOCK", 20)
    monkeypatch.setattr(hardnegatives, "exact_scores", lambda v, a, n: scored.update(rows=scored["rows"] + len(v)) or exact(v, a, n))
    whole = np.array([hardnegatives.LOWEST]), np.array([hardnegatives.HIGHEST])
    found = list(hardnegatives.search(iter([batch]), anchors, hardnegatives.Windows(np.array([0]), *whole, 5, True)))
    assert found[0]["vec_id"].to_pylist() == [1, 2, 3, 4, 5] and scored["rows"] == 20
