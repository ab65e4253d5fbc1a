"""Each text job against a plain version of it on small made-up rows, odd ones included."""

import hashlib
import re
import time
import zlib
from collections import Counter, defaultdict

import pytest

from pyspark.sql import functions as F

import corpus_pipeline
from ledgerloom.llm import (fingerprints, linededup, maintext, mixing, neardup, packing, passages, personaldata, quality,
                            toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, tokens string, start string"


def prose(seed, n):
    """Made-up words that differ from text to text."""
    return " ".join(hashlib.md5(f"{seed}-{i}".encode()).hexdigest()[:4 + i % 5] for i in range(n))


def made_up_texts():
    base, passage = prose("base", 120), prose("passage", 60)
    line = "This line stands in many documents and is quite long."
    near = base.split()
    near[60] = "changed"
    texts = [base, base, " ".join(near), None, "", "  \n\t ", "one", "one two three", "a b c d e " * 30,
             prose("x", 40) + " " + passage, passage + " " + prose("y", 300), "É ß 漢字 " + prose("z", 5000)]
    texts += [f"{prose(i, 30)}\n  {line.upper() if i % 2 else line}\n{prose(-i, 12)}" for i in range(1, 8)]
    return dict(enumerate(texts))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 2}", None, "x", "x", "x")
            for i, t in made_up_texts().items()]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in made_up_texts().items()}


def runs(text, n):
    w = WORD.findall(text)
    return {tuple(w[i:i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()


def test_fingerprints_estimate_the_share_of_common_runs(spark, docs, texts):
    marked = docs.select("doc_id", fingerprints.fingerprint(docs.text).alias("f"))
    other = marked.toDF("other_id", "g")
    pairs = marked.join(other, marked.doc_id <= other.other_id).select(
        "doc_id", "other_id", fingerprints.likeness("f", "g").alias("near")).collect()
    for a, b, near in pairs:
        x, y = runs(texts[a], 5), runs(texts[b], 5)
        assert abs(near - (len(x & y) / len(x | y) if x | y else 1.0)) < 0.15
        assert near == 1.0 or texts[a] != texts[b]


def groups_by_all_pairs(texts):
    """Per text its set of word runs and the least text it is linked with, directly or through others."""
    lower = {i: runs(t.lower() if t.isascii() else t, 4) for i, t in texts.items()}
    group = {i: i for i in texts}
    for a in texts:
        for b in range(a):
            both = len(lower[a] & lower[b])
            if both and 100 * both >= 80 * (len(lower[a] | lower[b])):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return lower, group


def test_near_duplicates_equal_all_pairs(spark, docs, texts):
    got = {r.doc_id: r for r in neardup.near_duplicate_groups(docs, run_words=4).collect()}
    lower, group = groups_by_all_pairs(texts)
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(lower[i]), g, g == i) for i, g in group.items()}
    assert group[2] == 0


@pytest.mark.parametrize("crowded, block_runs", [(200, 400_000), (0, 400_000), (0, 300)])
def test_chains_of_edits_are_one_group_however_crowded(spark, monkeypatch, crowded, block_runs):
    """Each made-up text is linked with its neighbours only; the two chains lie too far apart for a link."""
    monkeypatch.setattr(neardup, "CROWDED", crowded)
    monkeypatch.setattr(neardup, "BLOCK_RUNS", block_runs)
    old, new = prose("old", 120).split(), prose("new", 120).split()
    texts = dict(enumerate(" ".join(new[:k] + old[k:]) for k in [*range(0, 45, 4), *range(70, 120, 4)]))
    got = neardup.near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string"), 4)
    group = groups_by_all_pairs(texts)[1]
    assert {r.doc_id: r.component_id for r in got.collect()} == group
    assert len(set(group.values())) == 2


def test_shared_lines_stay_in_the_last_document_only(spark, docs, texts):
    key = lambda x: x.strip(" \t\n\x0b\x0c\r").translate({c: c + 32 for c in range(65, 91)})
    holders = defaultdict(set)
    for i, t in texts.items():
        for x in t.split("\n"):
            if len(key(x)) >= 40:
                holders[key(x)].add(i)
    want = {}
    for i, t in texts.items():
        kept = [x for x in t.split("\n") if len(holders.get(key(x), ())) < 5 or i == max(holders[key(x)])]
        want[i] = ("\n".join(kept), len(t.split("\n")), len(t.split("\n")) - len(kept))
    got = {r.doc_id: (r.text, r.n_lines, r.n_dropped) for r in linededup.drop_shared_lines(docs).collect()}
    assert got == want and sum(x[2] for x in want.values()) == 6


def test_repeated_passages_go_from_later_documents(spark, docs, texts):
    first, want = {}, {}
    for i, t in sorted(texts.items()):
        w = WORD.findall(t)
        gone = set()
        for k in range(len(w) - 49):
            if first.setdefault(tuple(w[k:k + 50]), i) != i:
                gone.update(range(k, k + 50))
        want[i] = [x for k, x in enumerate(w) if k not in gone]
    got = {r.doc_id: r.kept_words for r in passages.drop_repeated_passages(docs).collect()}
    assert got == want and want[1] == [] and len(want[10]) == 300


def test_rows_that_share_an_id_keep_their_own_text(spark, monkeypatch):
    """Repeated rows and different texts under one id lose only what the rules take from each."""
    line, passage = "A made-up line that stands in several of the documents.", prose("shared", 70)
    rows = [(i, f"{line}\n{prose(i, 8)}") for i in range(6)]
    rows += [(2, f"{prose('own', 9)}\nmore of it\n{line}"), rows[3], (9, f"{prose('a', 60)} {passage}"), (10, passage),
             (10, f"{prose('b', 65)} {passage} end"), (10, "short"), (10, passage), (None, line)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_dropped) for r in linededup.drop_shared_lines(frame).collect())
    assert got == sorted((-1 if i is None else i, t.replace(line, "").strip("\n") if i is not None and i < 5 else t, int(
        i is not None and i < 5)) for i, t in rows)
    want = sorted((i, t.replace(passage, " ").split()) for i, t in rows if i is not None and i > 9)
    for frequent in (1_000, 2):
        monkeypatch.setattr(passages, "FREQUENT", frequent)
        kept = [(r.doc_id, r.kept_words) for r in passages.drop_repeated_passages(frame).collect()]
        assert sorted(x for x in kept if x[0] > 9) == want
        assert sorted(x for x in kept if x[0] <= 9) == sorted((i, t.split()) for i, t in rows if i is not None and i <= 9)


def test_personal_data_takes_linear_time():
    """Made-up texts: one without spaces, and one with very many addresses."""
    begin = time.monotonic()
    assert personaldata.identifiers("字" * 1_000_000) == []
    assert len(personaldata.identifiers("a@b.cc x12345 " * 50_000)) == 100_000
    assert time.monotonic() - begin < 30


def test_main_text_loses_only_the_unclosed_part_itself():
    assert maintext.main_text("<article><p>A<p class=ad>Buy<p>B<p>C</article>") == "A\n\nB\n\nC"
    assert maintext.main_text("<article><ul><li>A<li class=share>Send<li>B</ul>C</article>") == "A\n\nB\n\nC"
    assert maintext.main_text("<article><table><tr><td>A<td class=ad>Buy<td>B<tr><td>C</table>D</article>") == "A\n\nB\n\nC\n\nD"
    assert maintext.main_text("<article><div><p class=ad>Buy</div>A</article>") == "A"


@pytest.mark.parametrize("name", ["user-comments", "article-comments", "comment-thread", "reader-comments", "google-ads",
                                  "ad-300x250", "gdpr-banner", "related-content", "share-this", "entry-footer"])
def test_main_text_leaves_out_what_is_named_as_furniture(name):
    assert maintext.main_text(f"<article><p>A<div class='{name}'><p>Not this</div><p>B</article>") == "A\n\nB"


def test_patterns_use_every_length_and_fit():
    counts = {4096: 2, 4000: 3, 96: 2, 50: 5, 46: 1, 1: 7, 2048: 3}
    used = Counter()
    for chosen, times in packing.fill_patterns(counts):
        assert sum(chosen) <= 4096
        used.update({s: n * times for s, n in Counter(chosen).items()})
    assert used == counts


def test_packing_keeps_every_token_once(spark, docs, texts):
    import os

    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(file)
    rows = packing.pack_documents(docs, file).collect()
    pieces = defaultdict(dict)
    for r in rows:
        pieces[r.doc_id][r.start] = r
    for i, t in texts.items():
        ids = whole.encode(t, add_special_tokens=False).ids + [2]
        assert sum(r.length for r in pieces[i].values()) == len(ids)
        for start, r in pieces[i].items():
            part = b"".join(x.to_bytes(4, "little") for x in ids[start:start + r.length])
            assert r.ids_crc32 == zlib.crc32(part) and r.doc_tokens == len(ids)
    at = Counter()
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == at[r.sequence_id]
        at[r.sequence_id] += r.length
    assert max(at.values()) <= 4096


def test_personal_data_forms_and_contexts(spark):
    # All numbers and addresses are made up.
    text = "a@b.co@c.de x 1.2.3.4.5 999.1.1.1 or 4111 1111 1111 1111 or +1 (555) 010-9999 or " + "9" * 9000
    found = [(k, text[a:b]) for k, a, b in personaldata.fixed_forms(text)]
    assert found == [("email", "a@b.co"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999")]
    rows = [(i, f"reach me, tel: +1 (555) 010-{1000 + i} thanks") for i in range(40)] + [(99, "tel: 555-0199"), (100, None)]
    got = {r.doc_id: [tuple(x) for x in r.learned] for r in personaldata.find_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got[99] == [("phone", 5, 13)] and sum(map(len, got.values())) == 1


def test_contexts_find_unknown_numbers_however_many(spark):
    # All numbers are made up.
    local = [f"030 {100 + i} {456 + i}" for i in range(60)]
    rows = [(i, f"reach me, tel: +1 (555) 010-{1000 + i} thanks") for i in range(40)]
    rows += [(100 + i, f"or tel: {n}, any day") for i, n in enumerate(local)]
    got = {r.doc_id: [tuple(x) for x in r.learned] for r in personaldata.find_personal_data(
        spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {i: [("phone", 8, 19)] if i >= 100 else [] for i, _ in rows}
    assert personaldata.identifiers("tel: 2024-01-15 or 15.01.2024 or 12,345.50") == []
    row = " ".join(["12345"] * 9)
    assert [x["end"] - x["start"] for x in personaldata.identifiers(row)] == [5] * 9


def test_main_text_leaves_the_rest_of_the_page():
    body = "Words of the article, with commas, that go on for quite a while. " * 3
    page = (f"<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=/>Home</a></nav>"
            f"<div class='cookie-notice'>{body}</div><div id=main><h1>Title &amp; more</h1><p>{body}<br>next<p>Two\n words"
            f"</div><div class=comments><p>{body}</p></div><footer>{body}</footer></body></html><p cla")
    assert maintext.main_text(page) == f"Title & more\n\n{body}next\n\nTwo words"
    assert [maintext.main_text(x) for x in ("", "<", "<p>", "plain")] == ["", "<", "", "plain"]
    assert maintext.main_text("<div>" * 5000 + "deep") == "deep"


@pytest.mark.parametrize("around", ["article", "div"])
def test_main_text_keeps_parts_named_after_what_they_say(around):
    body = "Words of the article, with commas, that go on for quite a while. " * 3
    page = (f'<{around}><p>{body}</p><h2 id="related-work">Related work</h2><section id="social-history"><p>{body}</p></section>'
            f'<p>It rose to <span class="share-price">12 pounds</span>.</p><div class="related-posts">{body}</div>'
            f'<h2 id="search">Search</h2><div class="post ad">{body}</div><div id="comments">{body}</div></{around}>')
    text = body.strip()
    assert maintext.main_text(page) == f"{text}\n\nRelated work\n\n{text}\n\nIt rose to 12 pounds.\n\nSearch"


@pytest.mark.parametrize("section", ["<div>{}</div>", "<div><div>{}</div></div>"])
def test_main_text_keeps_all_sections_of_a_page_without_article(section):
    body = "Words of the article, with commas, that, go, on for quite a while. " * 4
    first, second = section.format(f"<p>{body}</p>" * 6), section.format(f"<p>{body}</p>")
    page = (f"<body><ul><li><a href=/>Home</a><li><a href=/b>More</a></ul><div><h1><a href=/c>Title</a></h1>{first}<h3>Next</h3>"
            f"<ul><li>One<li>Two</ul>{second}</div></body>")
    assert maintext.main_text(page).split("\n\n") == ["Title", *[body.strip()] * 6, "Next", "One", "Two", body.strip()]


def test_common_speech_is_read_by_the_grammar():
    scorer = toxicity.Scorer({"idiot$": 6.0, "imbécile$": 6.0}, -4.0)
    said = {x: scorer.score(x) for x in (
        "An idiot.", "You're an idiot", "You’re an idiot", "C'est l'imbécile du village", "You don't look like an idiot",
        "You do not look like an idiot", "You didn’t act like an idiot", "Nothing here")}
    plain, addressed, curled, elided, *negated, nothing = said.values()
    assert plain == elided > 0.8 and addressed == curled > plain
    assert all(x < 0.5 for x in negated) and nothing < 0.05


def test_a_draw_reaches_the_shares_it_is_given(spark):
    rows = [(i, ("web", "code", "mail")[i % 3], ("en", "de")[i % 2], 10 + i % 7) for i in range(12_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, tokens bigint")
    drawn = mixing.mix_documents(docs, {"source": {"web": 0.6, "code": 0.4}, "lang": {"en": 0.75, "de": 0.25}}, budget=0.3).where("selected")
    tokens = {(r.source, r.lang): r.n for r in drawn.groupBy("source", "lang").agg(F.sum("tokens").alias("n")).collect()}
    total = sum(tokens.values())
    share = lambda name: sum(n for cell, n in tokens.items() if name in cell) / total
    assert abs(share("web") - 0.6) < 0.03 and abs(share("en") - 0.75) < 0.03 and share("mail") == 0
    assert abs(total / sum(r[3] for r in rows) - 0.3) < 0.02


def test_toxic_clauses_weigh_less_when_negated_or_reported(spark):
    scorer = toxicity.Scorer({"idiot$": 6.0, "moro": 6.0}, -2.0)
    plain, negated, reported, other = (scorer.score(x) for x in (
        "You idiot.", "You are not an idiot.", "He said you idiot.", "Idiotic tomorrow."))
    assert plain > 0.9 and negated < 0.5 and reported < plain and other == scorer.score("")
    texts = [(i, f"{prose(i, 20)} {'grumbol' + 'abc'[i % 3] if i % 4 == 0 else ''} {prose(-i, 9)}", int(i % 4 == 0)) for i in range(200)]
    frame = spark.createDataFrame(texts, "doc_id bigint, text string, toxic int")
    terms, prior = toxicity.learn_terms(frame.drop("toxic"), frame.where("doc_id < 150").select("doc_id", "toxic"))
    wrong = toxicity.score_toxicity(frame, terms, prior).where("doc_id >= 150 AND predicted != toxic").count()
    assert any(t.startswith("grum") for t in terms) and wrong == 0


def test_quality_counts_and_outliers(spark, docs, texts):
    got = {r.doc_id: r for r in quality.judge_quality(docs).collect()}
    assert set(got) == set(texts)
    for i, t in texts.items():
        w = WORD.findall(t)
        seen = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        repeated = {j for k in range(len(w) - 4) if seen[tuple(w[k:k + 5])] > 1 for j in range(k, k + 5)}
        assert (got[i].n_words, got[i].n_repeat_words, got[i].word_chars) == (len(w), len(repeated), sum(map(len, w)))
        assert got[i].base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    rows = [(i, prose(i, 80) + " ok" * (i == -1), "en", "s") for i in range(60)]
    rows.append((60, " ".join(x + "###$$$" for x in prose(60, 80).split()), "en", "s"))
    kept = {r.doc_id: r.kept for r in quality.judge_quality(spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string")).collect()}
    assert not kept[60] and sum(kept.values()) == 60


def test_raked_margins_reach_their_targets(spark):
    cells = spark.createDataFrame([("a", "x", 70, 0.5, 0.4), ("a", "y", 10, 0.5, 0.6), ("b", "x", 10, 0.5, 0.4), (
        "b", "y", 10, 0.5, 0.6)], "s string, l string, n bigint, ts double, tl double")
    rows = mixing.rake(cells, "n", {"s": "ts", "l": "tl"}).collect()
    for margin, share in (("s", "ts"), ("l", "tl")):
        for value in {r[margin] for r in rows}:
            part = [r for r in rows if r[margin] == value]
            assert abs(sum(r.raked for r in part) - part[0][share]) < 0.002


def test_a_stray_document_hardly_changes_the_share_kept(spark):
    cells = [("a", "x", 60), ("a", "y", 15), ("b", "x", 15), ("b", "y", 10)]
    rows = [(100 * k + i, s, l, "prose", 500) for k, (s, l, n) in enumerate(cells) for i in range(n)]
    schema = "doc_id bigint, source string, lang string, topic string, tokens bigint"
    parts = {}
    for name, more in (("plain", []), ("stray", [(-1, "new", "x", "prose", 2)])):
        got = mixing.mix_documents(spark.createDataFrame(rows + more, schema)).collect()
        parts[name] = sum(r.tokens * r.probability for r in got) / sum(r.tokens for r in got)
        assert all(r.selected and r.probability == 1 for r in got if r.source == "new")
        assert max(r.probability for r in got) <= 1 and min(r.probability for r in got) > 0.3
    assert all(abs(x - mixing.BUDGET) < 0.01 for x in parts.values())


def test_contradictory_targets_empty_no_cell(spark):
    """Source a stands in language x only and wants more than all of x may have."""
    rows = [("a", "x", 3000), ("b", "x", 500)] + [("b", f"l{i}", 65) for i in range(100)]
    docs = spark.createDataFrame([(i, *r, "prose") for i, r in enumerate(rows)],
                                 "doc_id bigint, source string, lang string, tokens bigint, topic string")
    assert mixing.mix_documents(docs).agg({"probability": "min"}).first()[0] >= 0.99 * mixing.LEAST * mixing.BUDGET


def test_empty_tables_give_empty_results(spark, docs):
    import os
    none = docs.limit(0)
    assert neardup.near_duplicate_groups(none).count() == linededup.drop_shared_lines(none).count() == 0
    assert passages.drop_repeated_passages(none).count() == quality.judge_quality(none).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).count() == 0
    assert mixing.mix_documents(mixing.weighed(none)).count() == personaldata.find_personal_data(none).count() == 0


def test_pipeline_stages_keep_the_columns(spark, docs, scratch_dir):
    labels = spark.createDataFrame([(0, 0), (1, None), (None, 1)], "doc_id bigint, toxic int")
    labels.write.parquet(f"{scratch_dir}/labels.parquet")
    rows = docs.select(*corpus_pipeline.COLUMNS)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, rows, scratch_dir)
        assert rows.columns == corpus_pipeline.COLUMNS, name
    assert rows.count() > 5


def test_pipeline_keeps_repeated_rows_once_and_rows_without_id(spark):
    rows = [(7, prose(7, 30), "en", "s", 1)] * 3 + [(None, prose(i, 30), "en", "s", 1) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.count() == 201 and kept.where("doc_id = 7").count() == 1
    assert 100 < corpus_pipeline.mix_sources(spark, docs, "").where("doc_id IS NULL").count() < 180
