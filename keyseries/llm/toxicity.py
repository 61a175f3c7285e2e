"""Toxic texts: a learned lexicon, matched with one typing error, and scores of the words around each match.

Lexicon: words and word stems that occur in toxic documents and, measured by their different neighbours, far too often
to be there by chance. Different neighbours count rather than documents, so a text that was copied many times adds
nothing. The terms form a trie. A word matches if the Levenshtein automaton of the word, for one edit, and the trie
accept a common term; the search walks both together and turns back as soon as every edit distance is above one. Terms
that harmless words of the sample come as close to are matched exactly only.

Context: a match inside quotation marks, or near words of reported speech, counts a third, since it speaks about abuse.
Matches close to each other or to an address ("you") add up. The strongest window and the sum of all
matches are the evidence from which a small logistic model gives the score.

Training sees only the texts of a bounded sample of labelled documents. Null and empty texts have no evidence and the
lowest score; without labelled rows every score is 0. Whole texts are scored.
"""

from __future__ import annotations

import math
import re
from bisect import bisect
from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import id_remainder, read_corpus, training_sample
from keyseries.session import make_importable

WORD = re.compile(r"[^\W_]+")
#: Labelled documents of each class to learn from.
SAMPLE_PER_CLASS = 2500
#: Shortest stem, shortest term that is matched with an error, words on each side of a match that form its context.
STEM, FUZZY, REACH = 4, 5, 6
QUOTED, MISSPELLED, ADDRESSED = 1 / 3, 0.7, 1.3
REPORTING = frozenset("said says called calls wrote quote quoted reported dijo llamó sagte nannte schrieb zitat dit appelé écrit".split())
ADDRESS = frozenset("you your du dich dein euch tu toi vous tes eres usted ustedes".split())
QUOTES = re.compile(r"[\"“”„«»]")
CACHED_WORDS = 1_000_000
#: Score from which a text counts as toxic.
TOXIC = 0.5


class Lexicon(dict):
    """Strength of each word as a match, 0 for none; remembers what it has looked up."""

    def __init__(self, terms: set[str], stems: set[str], exact: set[str] = frozenset()):
        """``exact`` are the terms that no misspelling stands for, since harmless words are as close to them."""
        super().__init__()
        self.terms, self.stems, self.exact, self.trie = terms, stems, exact, {}
        long = [t for t in terms if len(t) >= FUZZY and t not in exact]
        for term in long:
            node = self.trie
            for c in term:
                node = node.setdefault(c, {})
            node[""] = term
        # With one error, the first or the last half of a term is still intact.
        self.heads, self.tails = {t[:2] for t in long}, {t[-2:] for t in long}

    def __reduce__(self):
        return Lexicon, (self.terms, self.stems, self.exact)

    def misspelled(self, word: str) -> set[str]:
        """The terms that are one insertion, deletion or replacement away."""
        found: set[str] = set()
        if len(word) < FUZZY - 1 or word[:2] not in self.heads and word[-2:] not in self.tails:
            return found
        stack = [(self.trie, list(range(len(word) + 1)))]
        while stack:
            node, row = stack.pop()
            for c, child in node.items():
                if not c:
                    found |= {child} if row[-1] <= 1 else set()
                    continue
                new = [row[0] + 1]
                for i, w in enumerate(word):
                    new.append(min(new[i] + 1, row[i + 1] + 1, row[i] + (w != c)))
                if min(new) <= 1:
                    stack.append((child, new))
        return found

    def __missing__(self, word: str) -> float:
        if word in self.terms or any(word[:n] in self.stems for n in range(STEM, len(word))):
            value = 1.0
        elif self.misspelled(word):
            value = MISSPELLED
        else:
            value = 0.0
        if len(self) > CACHED_WORDS:
            self.clear()
        self[word] = value
        return value


def learn_lexicon(sample: list[tuple[str, int]]) -> Lexicon:
    """Words and stems that mark toxic texts.

    If marks were dealt by chance, a word with n neighbours would have them all in toxic texts with probability share^n.
    A term needs so many that not even one of all words would be expected to pass.
    """
    near: tuple[dict[str, set], dict[str, set]] = (defaultdict(set), defaultdict(set))
    volume = [1, 1]
    for text, label in sample:
        words = WORD.findall(text.lower())
        volume[label] += len(words)
        for before, word in zip(["", *words], words):
            near[label][word].add(before)
    share = volume[1] / sum(volume)
    least = max(3, math.ceil(math.log(20 * (len(near[1]) + 1)) / -math.log(share)))

    def marks(toxic: int, clean: int) -> bool:
        return toxic >= least and toxic * (1 - share) >= 50 * clean * share

    terms = {w for w, seen in near[1].items() if len(seen) >= least and len(w) > 2 and marks(len(seen), len(near[0].get(w, ())))}
    counts: dict[str, list] = defaultdict(lambda: [0, 0, 0])
    for label in (0, 1):
        for word, seen in near[label].items():
            for n in range(STEM, len(word)):
                entry = counts[word[:n]]
                entry[label] += len(seen)
                entry[2] += label
    good = {s for s, (clean, toxic, words) in counts.items() if words >= 3 and marks(toxic, clean)}
    # Of stems that reach the same words, the longest says most; of nested ones that differ, the shortest reaches most.
    widest = {s for s in good if s[:-1] not in good}
    stems = set()
    for stem in widest:
        while (longer := [s for s in good if len(s) == len(stem) + 1 and s.startswith(stem) and counts[s][1] == counts[stem][1]]):
            stem = longer[0]
        stems.add(stem)
    lexicon = Lexicon(terms, stems)
    return Lexicon(terms, stems, {t for word in near[0] if word not in terms for t in lexicon.misspelled(word)})


def evidence(text: str | None, lexicon: Lexicon) -> tuple[float, float, float, float]:
    """What the logistic model sees: 1, the strongest window, all matches together, and the length of the text.

    Sums and the length are logarithms, so the model weighs matches against what a text of that length has by chance.
    """
    lower = (text or "").lower()
    words = WORD.findall(lower)
    length = math.log1p(len(words) / 100)
    if not any(map(lexicon.__getitem__, set(words))):
        return 1.0, 0.0, 0.0, length
    spans = list(WORD.finditer(lower))
    quotes = [m.start() for m in QUOTES.finditer(lower)]
    found = [(i, s) for i, w in enumerate(words) if (s := lexicon[w])]
    strengths = []
    for i, kind in found:
        around = set(words[max(0, i - REACH):i + REACH + 1])
        start = spans[i].start()
        mark = bisect(quotes, start)
        inside = mark % 2 == 1 and mark < len(quotes) and "\n" not in lower[quotes[mark - 1]:quotes[mark]]
        strengths.append(kind * (QUOTED if inside or around & REPORTING else 1.0) * (ADDRESSED if around & ADDRESS else 1.0))
    at = np.array([i for i, _ in found])
    total = np.concatenate([[0.0], np.cumsum(strengths)])
    windows = total[np.searchsorted(at, at + REACH, "right")] - total[np.searchsorted(at, at - REACH)]
    return 1.0, math.log1p(float(windows.max())), math.log1p(float(total[-1])), length


class ToxicityModel:
    def __init__(self, lexicon: Lexicon, weights: np.ndarray):
        self.lexicon, self.weights = lexicon, weights

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights @ evidence(text, self.lexicon), -30, 30))))


def fit_toxicity(sample: list[tuple[str, int]]) -> ToxicityModel | None:
    """The lexicon, and a logistic model over the evidence; None unless both classes were seen.

    The sample must be in random order. Evidence is measured on one half of it, with a lexicon learned from the other
    half. The lexicon in use comes from the whole sample.
    """
    if {label for _, label in sample} != {0, 1}:
        return None
    lexicon, measured = learn_lexicon(sample[::2]), sample[1::2]
    x, y = np.array([evidence(text, lexicon) for text, _ in measured]), np.array([label for _, label in measured])
    weights, ridge = np.zeros(x.shape[1]), 0.05 * np.eye(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + ridge
        weights += np.linalg.solve(curve, x.T @ (y - chance) - ridge @ weights)
        weights[1:3] = np.maximum(weights[1:3], 0)
    return ToxicityModel(learn_lexicon(sample), weights)


def toxicity_score(spark: SparkSession, model: ToxicityModel | None) -> Callable[[Column | str], Column]:
    """A column function from text to score, between 0 and 1; further columns of a row stay where they are."""
    make_importable(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        known = shared.value
        return pd.Series([known.score(t if isinstance(t, str) else None) if known else 0.0 for t in texts], dtype="float64")

    return score


def learn_toxicity(documents: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """A model from the labelled documents that are not held out, a fifth of them by a hash of their ids."""
    known = labels.filter(id_remainder(5) != 0).select("doc_id", F.col("toxic").alias("label"))
    return fit_toxicity(training_sample(documents, known, SAMPLE_PER_CLASS))


def predict_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    documents = read_corpus(spark, folder)
    score = toxicity_score(spark, learn_toxicity(documents, read_corpus(spark, folder, "labels")))
    return documents.select("doc_id", (id_remainder(5) == 0).alias("held_out"), score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC).cast("int"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below ``TOXIC``, unchanged."""
    score = toxicity_score(documents.sparkSession, learn_toxicity(documents, labels))
    return documents.filter(score("text") < TOXIC)
