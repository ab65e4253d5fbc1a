"""Count the tokens of documents without merging the words that are a token of their own.

A byte-level BPE cuts a text into pre-tokens and merges the bytes of each.  Most pre-tokens are
entries of the vocabulary, but an entry need not come out of its own merges.  ``whole_tokens`` proves
before any document is read which entries are cut nowhere and encode alone as one token.  These are
counted by looking them up; only the others go through the tokenizer.

The pattern that cuts a text is applied here to characters for which it was proven equal to
the tokenizer's.  Stretches with any other character are encoded by the tokenizer as they are.

Strings of special tokens inside a text count as these tokens, which is how the tokenizer reads
them.  A NULL or empty text has no tokens.  Repeated rows are counted each.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm.words import text_or_empty
from ledgerloom.plans.common import read_table

#: Tokens that a document may have before it is over the limit.
TOKEN_LIMIT = 1024
#: The published pattern of pre-tokens of the byte-level BPE, with the classes that ``re`` has for letters and numbers.
PRE_TOKENS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
#: Characters that are checked for the shortcut: Latin, Greek, Cyrillic and general punctuation.
CHECKED = [*range(0x530), *range(0x2000, 0x2070)]
#: White space with the characters after it.  No pre-token reaches from one stretch into the next.
STRETCH = re.compile(r"\s*\S+|\s+")
BETWEEN = re.compile(r"(?<=\S)(?=\s)")
#: Characters of a long text that are cut into pre-tokens at once.
PORTION = 1_000_000
#: Pre-tokens whose counts a worker remembers, in number and in characters.
REMEMBERED, REMEMBERED_CHARS = 1_000_000, 20_000_000


def same_characters(tokenizer: Tokenizer) -> str:
    """The checked characters that ``PRE_TOKENS`` puts in the same class as the tokenizer."""
    def same(text: str) -> bool:
        return PRE_TOKENS.findall(text) == [text[a:b] for _, (a, b) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    return "".join(c for c in map(chr, CHECKED) if all(same(x + c + x) for x in "a1!"))


def whole_tokens(tokenizer: Tokenizer) -> frozenset[str]:
    """The strings of the vocabulary that are one pre-token and encode alone as one token."""
    ids = sorted(tokenizer.get_vocab(with_added_tokens=False).values())
    texts = tokenizer.decode_batch([[i] for i in ids], skip_special_tokens=False)
    encoded = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return frozenset(t for i, t, e in zip(ids, texts, encoded) if e.ids == [i] and PRE_TOKENS.fullmatch(t))


def portions(text: str, size: int = PORTION) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut between stretches only."""
    begin = 0
    while len(text) - begin > size:
        cut = BETWEEN.search(text, begin + size)
        if cut is None:
            break
        yield text[begin:cut.start()]
        begin = cut.start()
    yield text[begin:]


def byte_ranks(definition: str) -> dict[bytes, int]:
    """The bytes of each vocabulary entry with its place in the order of merges."""
    model = json.loads(definition)["model"]
    # Bytes without a printable character of their own are written with the characters from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    return {bytes(map(byte.__getitem__, entry)): i for entry, i in model["vocab"].items()}


class TokenCounts(dict):
    """Numbers of tokens by pre-token: 1 for whole tokens, and merged once for any other that is asked for."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.unproven = re.compile(f"[^{re.escape(same_characters(self.tokenizer))}]")
        self.whole = dict.fromkeys(whole_tokens(self.tokenizer), 1)
        # Merges one pre-token in a fraction of the time that a call of the tokenizer takes.
        self.merger = tiktoken.Encoding("merges", pat_str=r"(?s:.+)", mergeable_ranks=byte_ranks(definition), special_tokens={})
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.update(self.whole)
        self.chars = 0

    def __missing__(self, piece: str) -> int:
        if self.unproven.search(piece):
            n = len(self.tokenizer.encode(piece, add_special_tokens=False))
        else:
            n = len(self.merger.encode_ordinary(piece))
        self[piece] = n
        self.chars += len(piece)
        return n


class TokenCounter:
    """Counts the tokens of texts with the tables that are proven for a tokenizer definition."""

    def __init__(self, definition: str):
        self.counts = TokenCounts(definition)
        added = self.counts.tokenizer.get_added_tokens_decoder().values()
        special = sorted((t.content for t in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def _pre_tokens(self, text: str) -> list[str]:
        """The pre-tokens of ``text``; stretches with unproven characters stay in one piece."""
        unproven = self.counts.unproven
        if not unproven.search(text):
            return PRE_TOKENS.findall(text)
        found = []
        for stretch in STRETCH.findall(text):
            found += [stretch] if unproven.search(stretch) else PRE_TOKENS.findall(stretch)
        return found

    def count(self, text: str) -> int:
        parts = self.special.split(text)
        n = len(parts) - 1
        for part in parts:
            for portion in portions(part):
                n += sum(map(self.counts.__getitem__, self._pre_tokens(portion)))
                if len(self.counts) > REMEMBERED or self.counts.chars > REMEMBERED_CHARS:
                    self.counts.forget()
        return n


@lru_cache(maxsize=1)
def _token_counter(definition: str) -> TokenCounter:
    """One per Python worker, so that the tables are proven once for all its tasks."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str) -> DataFrame:
    """``docs`` with ``n_tokens``, by the tokenizer whose JSON definition is given."""
    @F.pandas_udf("bigint")
    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(_token_counter(definition).count).astype("int64")

    return docs.withColumn("n_tokens", tokens(text_or_empty(F.col("text"))))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The size of every document in bytes and tokens, and whether it has too many tokens for one sequence."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        definition = file.read()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return count_tokens(docs, definition).select(
        "doc_id", F.octet_length(text_or_empty(F.col("text"))).cast("bigint").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
