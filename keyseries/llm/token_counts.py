"""Exact token counts at every prefix of a text, by dynamic programming over the merges of a BPE vocabulary.

The vocabulary is a ``tokenizers`` file with lower-casing, Unicode normalisation, a split pattern, byte-level symbols
and an end-of-word mark. In such a vocabulary the encoding of a word is the only way to cut it so that every two
neighbouring tokens are compatible: merging the symbols of both together gives the same two tokens again. So the
last token of each prefix follows from the last tokens of shorter prefixes, and the count from theirs plus one.
One pass over a word gives the counts of all its prefixes, which answers budget questions (where to cut a text to n
tokens, how many tokens a cut text has) without encoding anything again.

A null or empty text has no tokens. Strings of special tokens inside a text count as one token each, as the library
reads them by default. Texts are counted whole; the word cache is bounded.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from functools import lru_cache

import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import map_rows, read_corpus

MODEL_TOKENS = 2048
CACHED_WORDS, CACHED_PAIRS = 400_000, 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes follow from U+0100 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class Agreement(dict):
    """Whether two tokens can stand side by side: merging the symbols of both together gives them again.

    Keys are pairs of tokens; answers are remembered. Tokens may be text or bytes, as in ``ranks``.
    """

    def __init__(self, ranks: dict[tuple, int]):
        super().__init__()
        self.ranks = ranks
        self.made = {a + b: (a, b) for a, b in ranks}

    def undone(self, a: str | bytes, b: str | bytes, limit: int) -> bool:
        """The same with merges below ``limit`` only.

        Works backwards from the finished tokens: undoing the later of their last merges each time, no merge across
        the border may have had its turn before the merges that built the tokens.
        """
        while self.ranks.get((a, b), limit) >= limit:
            up, down = self.made.get(a), self.made.get(b)
            if up is None and down is None:
                return True
            rank_a = self.ranks[up] if up else -1
            rank_b = self.ranks[down] if down else -1
            if rank_a > rank_b:
                limit, a = rank_a, up[1]
            else:
                limit, b = rank_b + (rank_a != rank_b), down[0]
        return False

    def __missing__(self, pair: tuple) -> bool:
        if len(self) > CACHED_PAIRS:
            self.clear()
        self[pair] = result = self.undone(*pair, len(self.ranks))
        return result


class PrefixCounter:
    """Token counts of words and texts at every prefix."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.vocabulary = model["vocab"]
        self.tails = {token[i:] for token in self.vocabulary for i in range(1, len(token))}
        self.split = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"))
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")
        self.symbols = {i: c for i, c in enumerate(byte_symbols())}
        self.agree = Agreement({tuple(m): i for i, m in enumerate(model["merges"])})
        self.words: dict[str, int] = {}

    def _last(self, word: str, stop: int, end: str, inner: list[int], last: list[str | None]) -> tuple[str | None, int]:
        """Last token of the prefix that ends at ``stop``, and its count; the one that agrees with what precedes it."""
        for start in range(stop - 1, -1, -1):
            token = word[start:stop] + end
            if token in self.vocabulary and last[start] is not None and (not start or self.agree[last[start], token]):
                return token, inner[start] + 1
            if token not in self.tails:
                break
        return None, 0

    def prefix_counts(self, word: str, first: int = 1) -> list[int]:
        """Token count of each prefix of a word of byte symbols from length ``first`` on, each taken as a whole word.

        Tokens inside a word carry no end mark; the last one of a prefix does, and must agree with the one before.
        """
        inner, last, counts = [0], [""], []
        for stop in range(1, len(word) + 1):
            if stop >= first:
                counts.append(self._last(word, stop, self.end, inner, last)[1])
            token, count = self._last(word, stop, "", inner, last)
            last.append(token)
            inner.append(count)
        return counts

    def count_word(self, word: str) -> int:
        found = self.words.get(word)
        if found is None:
            symbols = "".join(map(self.symbols.__getitem__, word.encode()))
            found = 1 if symbols + self.end in self.vocabulary else self.prefix_counts(symbols, len(symbols))[-1]
            if len(self.words) > CACHED_WORDS:
                self.words.clear()
            self.words[word] = found
        return found

    def normalised(self, text: str) -> str:
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        pieces = self.special.split(text)
        return len(pieces) - 1 + sum(sum(map(self.count_word, self.split.findall(self.normalised(p)))) for p in pieces)

    def table(self, text: str) -> tuple[list[int], list[int]]:
        """For a normalised text without special tokens: the end of each word and the count up to there."""
        ends, totals, total = [], [], 0
        for m in self.split.finditer(text):
            total += self.count_word(m.group())
            ends.append(m.end())
            totals.append(total)
        return ends, totals

    def cut(self, text: str, budget: int) -> str:
        """The longest prefix of a normalised text that ends with a whole word and has at most ``budget`` tokens."""
        ends, totals = self.table(text)
        fits = bisect_right(totals, budget)
        return text[:ends[fits - 1]] if fits else ""


@lru_cache(maxsize=1)
def load_counter(definition: str) -> PrefixCounter:
    """The counter of a vocabulary, kept with its word cache for the next task of the same Python worker."""
    return PrefixCounter(definition)


def token_counts(documents: DataFrame, definition: str, limit: int = MODEL_TOKENS) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit of every row; ``definition`` is the text of a vocabulary file."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)

    def counter() -> Callable[[dict[str, list]], dict[str, list]]:
        count = load_counter(shared.value).count
        return lambda rows: {**rows, "n_tokens": [count(t) if t else 0 for t in rows["text"]],
                             "n_bytes": [len(t.encode()) if t else 0 for t in rows["text"]]}

    counted = map_rows(documents.select("doc_id", "text"), counter, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def read_definition(name: str, folder: str | None = None) -> str:
    """Text of a vocabulary file in ``folder``, by default the folder that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document under the lower-casing word vocabulary."""
    return token_counts(read_corpus(spark, folder), read_definition("word_bpe_49k.json"))
