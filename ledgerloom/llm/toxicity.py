"""Score texts for toxicity by clauses, with a small grammar of weighted finite-state transducers.

Terms of abuse come from labelled texts: word beginnings and whole words that toxic
texts hold far more often than others, weighted by their log odds.  A short list of common
insults and threats fills in where there are few labels.  Four transducers read a clause and
pass on its symbols with weights: one for terms, one for a person addressed,
one for negation and one for reported speech.  Composed into one machine, they
score each clause that holds a term, so that "she never called you an idiot" weighs
less than "you idiot".  A text's score is the logistic of the prior and its best
clause per term.

NULL and empty texts hold no term and score the prior.  Repeated rows score
alike; labels without a text, or NULL labels, teach nothing.  An empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from itertools import product

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.words import text_or_empty
from ledgerloom.plans.common import read_table

#: At most about this many labelled texts are learned from; more are sampled by a hash of their id.
MOST_LABELLED = 200_000
#: Terms kept for learning the lexicon, the strongest first.
MOST_TERMS = 2_000
LEAST_WEIGHT, MOST_WEIGHT = 3.0, 7.0
#: Natural logarithm of how unlikely a term's share of toxic texts must be by chance.
LEAST_EVIDENCE = 20.0
STEMS = range(4, 9)
#: Toxic texts that only this term explains, at least, for it to be taken in.
LEAST_EXPLAINED = 2

INSULTS = ("idiot", "moron", "scum", "stupid", "loser", "worthless", "pathetic",  # English
           "idiotin", "dummkopf", "arschloch", "abschaum",  # German
           "imbécile", "connard", "salaud", "crétin",  # French
           "idiota", "imbécil", "estúpido", "gilipollas")  # Spanish
THREATS = ("kill you", "hurt you", "bring dich um", "vais te tuer", "voy a matarte")
TARGET = "you your u du dich dir dein ihr euch tu toi te vous votre tú te ti usted vosotros"
NEGATION = ("not never cannot isn't aren't wasn't weren't don't doesn't didn't won't wouldn't can't couldn't "
            "nicht kein keine keinen nie niemals jamais pas nunca jamás")
REPORTED = "said says wrote called quoted sagte schrieb nannte écrit appelé dijo escribió llamó"

TERM, PERSON, NOT, SAID, OTHER = "term person not said other".split()
_CUES = {w: k for k, cues in ((PERSON, TARGET), (NOT, NEGATION), (SAID, REPORTED)) for w in cues.split()}
_CLAUSE_END = re.compile(r"[.!?;:\n]")
#: Only "n't" belongs to its word; other apostrophes part words, as in "you're" and "l'imbécile".
_WORD = re.compile(r"[^\W\d_]+(?:(?<=n)'t(?!\w))?")

#: A transducer maps (state, symbol) to (next state, weight); what it does not list keeps the state at weight 1.
Transducer = dict[tuple[int, str], tuple[int, float]]
TERMS: Transducer = {(0, s): (0, 0.0) for s in (PERSON, NOT, SAID, OTHER)}
ADDRESSED: Transducer = {(0, PERSON): (1, 1.0), (1, TERM): (1, 1.3)}
#: A negation reaches over this many words.
REACH = 4
NEGATED: Transducer = {**{(k, NOT): (REACH + 1, 1.0) for k in range(REACH + 2)}, **{(k, s): (k - 1, 1.0)
                       for k in range(1, REACH + 2) for s in (PERSON, SAID, OTHER)},
                       **{(k, TERM): (0, 0.25) for k in range(1, REACH + 2)}}
QUOTED: Transducer = {(0, SAID): (1, 1.0), (1, TERM): (1, 0.4)}


def compose(a: Transducer, b: Transducer) -> Transducer:
    """One transducer that reads each symbol with both and multiplies their weights."""
    def size(t: Transducer) -> int:
        return 1 + max(max(s, n) for (s, _), (n, _) in t.items())

    both, width = {}, size(b)
    for i, j, symbol in product(range(size(a)), range(width), (TERM, PERSON, NOT, SAID, OTHER)):
        (x, v), (y, w) = a.get((i, symbol), (i, 1.0)), b.get((j, symbol), (j, 1.0))
        both[i * width + j, symbol] = (x * width + y, v * w)
    return both


GRAMMAR = compose(compose(compose(TERMS, ADDRESSED), NEGATED), QUOTED)


class Scorer:
    """Toxicity of single texts by a lexicon of terms and their weights; a term ending in ``$`` is a whole word."""

    def __init__(self, terms: dict[str, float], prior: float):
        import ahocorasick

        self.terms, self.prior = terms, prior
        self.finder = ahocorasick.Automaton()
        for term in terms:
            self.finder.add_word(term.rstrip("$"), term)
        self.finder.make_automaton()

    def _hits(self, text: str) -> dict[int, str]:
        """Terms by where they start, at word starts only."""
        hits: dict[int, str] = {}
        for last, term in self.finder.iter(text):
            begin = last + 2 - len(term) if term[-1] == "$" else last + 1 - len(term)
            if begin and text[begin - 1].isalpha() or term[-1] == "$" and text[last + 1:last + 2].isalpha():
                continue
            hits[begin] = term
        return hits

    def score(self, text: str) -> float:
        text = text.lower().replace("’", "'")
        best: dict[str, float] = {}
        end = 0
        hits = self._hits(text) if len(self.terms) else {}
        for begin in sorted(hits):
            if begin < end:
                continue  # its clause is read already
            start = max(text.rfind(c, end, begin) for c in ".!?;:\n") + 1
            found = _CLAUSE_END.search(text, begin)
            end = found.start() if found else len(text)
            state = 0
            for word in _WORD.finditer(text, start, end):
                term = hits.get(word.start())
                state, weight = GRAMMAR[state, TERM if term else _CUES.get(word[0], OTHER)]
                if term:
                    best[term] = max(best.get(term, 0.0), weight * self.terms[term])
        return 1 / (1 + math.exp(-max(-500.0, self.prior + sum(best.values()))))


def _word_counts(labelled: DataFrame) -> DataFrame:
    """(word, toxic, clean): in how many labelled texts each word stands."""
    return labelled.select("toxic", F.explode(_distinct_words()).alias("word")).groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))


def _distinct_words():
    return F.array_distinct(F.split(F.lower(text_or_empty(F.col("text"))), r"[^\p{L}]+"))


def _forms(word):
    """The beginnings of a word and the whole word, marked by ``$``."""
    sizes = F.filter(F.array(*[F.lit(k) for k in STEMS]), lambda k: k <= F.length(word))
    return F.concat(F.transform(sizes, lambda k: F.substring(word, F.lit(1), k)), F.array(F.concat(word, F.lit("$"))))


def explaining(texts: list[set[str]], weights: dict[str, float]) -> list[str]:
    """The terms that explain the toxic texts, each by those that no better term explains.

    Copies of one toxic text share many harmless words; these explain nothing once its terms of abuse are known.
    """
    chosen, left = [], texts
    while left:
        counts = Counter(term for terms in left for term in terms)
        if not counts:
            break
        best = max(counts, key=lambda t: (counts[t] * weights[t], len(t), t))
        if counts[best] < LEAST_EXPLAINED:
            break
        chosen.append(best)
        left = [terms for terms in left if best not in terms]
    return chosen


def learn_terms(docs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> tuple[dict[str, float], float]:
    """Terms with their weights, and the prior log odds, from labels with ``doc_id`` and ``toxic`` (0 or 1)."""
    usable = labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    share = min(1.0, most / max(n_toxic + n_clean, 1))
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    n_toxic, n_clean = n_toxic * share, n_clean * share
    seeds = {**{f"{w}$": 5.0 for w in INSULTS}, **{w: 6.0 for w in THREATS}}
    prior = math.log((n_toxic + 1) / (n_clean + 9))
    if not n_toxic or not n_clean:
        return seeds, prior
    # The sample is bounded by ``most`` rows of two numbers, so it can be sent to every executor.
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    expected = F.lit(n_toxic / (n_toxic + n_clean))
    seen = F.col("toxic") + F.col("clean")
    rate = F.col("toxic") / seen
    evidence = F.col("toxic") * F.log(rate / expected) + F.when(F.col("clean") > 0, F.col("clean") * F.log(
        (1 - rate) / (1 - expected))).otherwise(0.0)
    weight = F.log((F.col("toxic") + 0.5) / (n_toxic + 1)) - F.log((F.col("clean") + 0.5) / (n_clean + 1))
    stems = _word_counts(labelled).where(F.length("word") >= min(STEMS)).select(F.explode(_forms(F.col("word"))).alias("term"), "toxic", "clean").groupBy(
        "term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("toxic > 0")
    strong = stems.withColumns({"weight": weight, "evidence": evidence}).where(
        (F.col("weight") >= LEAST_WEIGHT) & (F.col("evidence") >= LEAST_EVIDENCE)).orderBy(
        F.desc("evidence"), F.desc(F.length("term")), "term").limit(MOST_TERMS).collect()
    weights = {r["term"]: min(r["weight"], MOST_WEIGHT) for r in strong}
    known = F.array_intersect(F.flatten(F.transform(_distinct_words(), _forms)), F.array(*[F.lit(t) for t in weights]))
    texts = [set(r["terms"]) for r in labelled.where("toxic = 1").select(known.alias("terms")).collect()] if weights else []
    terms = {t: weights[t] for t in explaining(texts, weights)}
    return {**{t: w for t, w in seeds.items() if not any(t.startswith(k.rstrip("$")) for k in terms)}, **terms}, prior


def score_toxicity(docs: DataFrame, terms: dict[str, float], prior: float) -> DataFrame:
    """``docs`` with ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5)."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        scorer = Scorer(terms, prior)
        return texts.map(scorer.score)

    return docs.withColumn("score", score(text_or_empty(F.col("text")))).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: str = "doc_id"):
    """One document in five, by a checksum of its id, is never learned from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(5)) == 0


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    terms, prior = learn_terms(docs, read_table(spark, data_dir, "labels").where(~held_out()))
    return score_toxicity(docs, terms, prior).select("doc_id", held_out().alias("held_out"), "score", "predicted")
