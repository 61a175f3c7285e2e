"""Language of each word and text by a linear-chain conditional random field.

Every word scores each language by its affixes, its character n-grams and its entry in a learned lexicon. Learned
transitions say how likely a text goes on in a language or switches to another. Forward-backward turns both into a
probability per word and language, so a foreign passage inside a text is labelled as what it is. A text's language is
the one with the largest mean probability over its words, and that mean is its score.

Training takes sequences from a bounded sample of documents with a known language, some of them joined from two
documents to show switches. Prediction reads the text alone, and reads all of it: chains of 64 words, in constant
memory. Texts that are null or have no letter are ``und`` with score 0, and so is every text if nothing was learned.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import id_remainder, map_rows, read_corpus, training_sample

WORD = re.compile(r"[^\W\d_]+")
CHAIN = 64
#: Documents of each language to learn from, training chains of each, and words of a training chain.
SAMPLE_PER_LANGUAGE, CHAINS_PER_LANGUAGE, TRAINING_CHAIN = 400, 300, 24
STEPS, CACHED_WORDS = 30, 400_000
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """Runs of letters of a text, lower-cased."""
    words = WORD.findall((text or "").lower())
    if words and not "".join(words).isalpha():
        # Numbers such as ½ and Ⅷ count as part of a word in regular expressions, but are no letters.
        words = [part for w in words for part in "".join(c if c.isalpha() else " " for c in w).split()]
    return words


def features(word: str) -> list[str]:
    """Lexicon entry, affixes of up to three characters, and character n-grams of a lower-case word."""
    marked = f"<{word}>"
    return [f"={word}", *(f"^{word[:n]}" for n in (1, 2, 3)), *(f"${word[-n:]}" for n in (1, 2, 3)),
            *(marked[i:i + 2] for i in range(len(marked) - 1)), *(marked[i:i + 3] for i in range(len(marked) - 2))]


def forward_backward(scores: np.ndarray, switches: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities per chain, word and language, and the expected number of each transition.

    ``scores`` is (chains, words, languages), ``switches`` the transition scores; ``real`` marks words, not padding.
    """
    emit, move = np.exp(scores - scores.max(axis=2, keepdims=True)), np.exp(switches)
    ahead, back = np.empty_like(emit), np.ones_like(emit)
    ahead[:, 0] = emit[:, 0] / emit[:, 0].sum(axis=1, keepdims=True)
    for t in range(1, emit.shape[1]):
        step = (ahead[:, t - 1] @ move) * emit[:, t]
        ahead[:, t] = step / step.sum(axis=1, keepdims=True)
    expected = np.zeros_like(move)
    for t in range(emit.shape[1] - 2, -1, -1):
        later = emit[:, t + 1] * back[:, t + 1]
        step = later @ move.T
        scale = (ahead[:, t] * step).sum(axis=1, keepdims=True)
        expected += (ahead[:, t] / scale * real[:, t + 1, None]).T @ later * move
        back[:, t] = np.where(real[:, t + 1, None], step / step.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    return both / both.sum(axis=2, keepdims=True), expected


class LanguageModel:
    """Weights of features and transitions, with a bounded cache of word scores."""

    def __init__(self, languages: list[str], places: dict[str, int], weights: np.ndarray, switches: np.ndarray):
        self.languages, self.places, self.weights, self.switches = languages, places, weights, switches
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.scores = np.zeros((1024, len(self.languages)))

    def row(self, word: str) -> int:
        """Row of a word in ``scores``, worked out when the word is new."""
        at = self.rows.get(word)
        if at is None:
            at = self.rows[word] = len(self.rows)
            if at == len(self.scores):
                self.scores = np.vstack([self.scores, np.zeros_like(self.scores)])
            known = [p for f in features(word) if (p := self.places.get(f)) is not None]
            self.scores[at] = self.weights[known].sum(axis=0)
        return at

    def words(self, texts: list[str | None]) -> list[np.ndarray]:
        """Per text, the probability of each language for each of its words."""
        if len(self.rows) > CACHED_WORDS:
            self.forget()
        found = [np.fromiter(map(self.row, words_of(t)), np.int64) for t in texts]
        starts = np.concatenate([[0], np.cumsum([-(-len(w) // CHAIN) * CHAIN for w in found])]).astype(int)
        rows, real = np.zeros(starts[-1], np.int64), np.zeros(starts[-1], bool)
        for at, w in zip(starts, found):
            rows[at:at + len(w)], real[at:at + len(w)] = w, True
        if not len(rows):
            return [np.empty((0, len(self.languages))) for _ in texts]
        chances, _ = forward_backward(self.scores[rows].reshape(-1, CHAIN, len(self.languages)), self.switches, real.reshape(-1, CHAIN))
        chances = chances.reshape(-1, len(self.languages))
        return [chances[at:at + len(w)] for at, w in zip(starts, found)]


def fit_languages(sample: list[tuple[str, str]]) -> LanguageModel | None:
    """Learn feature and transition weights by gradient steps on the likelihood; None without a word to learn from."""
    languages = sorted({lang for _, lang in sample})
    random, half = np.random.default_rng(3), TRAINING_CHAIN // 2
    pieces: list[tuple[list[str], int]] = []
    for k, lang in enumerate(languages):
        texts = [words_of(t) for t, l in sample if l == lang]
        own = [words[i:i + half] for words in texts for i in range(0, len(words), half)]
        pieces += [(own[i], k) for i in random.permutation(len(own))[:2 * CHAINS_PER_LANGUAGE]]
    if not pieces:
        return None
    # Pieces of one language stay together, then a quarter trades places, which makes chains that switch.
    order = np.arange(len(pieces) // 2 * 2) if len(pieces) > 1 else np.zeros(2, int)
    moved = random.permutation(len(order))[:len(order) // 4]
    order[np.sort(moved)] = order[moved]
    vocabulary = {w: i for i, w in enumerate(sorted({w for p, _ in pieces for w in p}))}
    # A chain is two pieces in a row. Short texts make short chains, filled up at the end.
    chains = [[(vocabulary[w], k) for i in pair for w, k in zip(pieces[i][0], [pieces[i][1]] * half)] for pair in order.reshape(-1, 2)]
    rows, truth, real = (np.zeros((len(chains), TRAINING_CHAIN), kind) for kind in (int, int, bool))
    for at, chain in enumerate(chains):
        rows[at, :len(chain)], truth[at, :len(chain)] = zip(*chain)
        real[at, :len(chain)] = True

    lists = [features(w) for w in vocabulary]
    counts = Counter(f for fs in lists for f in fs)
    places = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n > 1 or f[0] == "="))}
    columns = np.array([places[f] for fs in lists for f in fs if f in places])
    owners = np.repeat(np.arange(len(lists)), [sum(f in places for f in fs) for fs in lists])
    n, wanted = len(languages), np.eye(len(languages))[truth] * real[:, :, None]
    seen = np.einsum("stk,stl->kl", wanted[:, :-1], wanted[:, 1:])
    weights, switches = np.zeros((len(places), n)), np.zeros((n, n))
    moments = [np.full_like(weights, 1e-8), np.full_like(switches, 1e-8)]
    for _ in range(STEPS):
        scores = np.column_stack([np.bincount(owners, weights[columns, k], len(lists)) for k in range(n)])
        chances, expected = forward_backward(scores[rows], switches, real)
        slope = (wanted - chances * real[:, :, None]).reshape(-1, n)
        by_word = np.column_stack([np.bincount(rows.ravel(), slope[:, k], len(lists)) for k in range(n)])
        by_feature = np.column_stack([np.bincount(columns, by_word[owners, k], len(places)) for k in range(n)])
        for value, gradient, moment in ((weights, by_feature - 0.1 * weights, moments[0]), (switches, seen - expected, moments[1])):
            moment += gradient ** 2
            value += 0.3 * gradient / np.sqrt(moment)
    return LanguageModel(languages, places, weights, switches)


def label_languages(documents: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Per row: doc_id, lang_pred, score, n_words, and n_foreign: words more likely in another language."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def labeller() -> Callable[[dict[str, list]], dict[str, list]]:
        known = shared.value

        def label(chances: np.ndarray) -> tuple[str, float, int, int]:
            if not len(chances):
                return UNKNOWN, 0.0, 0, 0
            mean = chances.mean(axis=0)
            best = int(mean.argmax())
            return known.languages[best], min(1.0, float(mean[best])), len(chances), int((chances.argmax(axis=1) != best).sum())

        def step(rows: dict[str, list]) -> dict[str, list]:
            labels = map(label, known.words(rows["text"])) if known else ((UNKNOWN, 0.0, 0, 0) for _ in rows["text"])
            return {"doc_id": rows["doc_id"], **dict(zip(("lang_pred", "score", "n_words", "n_foreign"), map(list, zip(*labels))))}

        return step

    return map_rows(documents.select("doc_id", "text"), labeller, "doc_id long, lang_pred string, score double, n_words long, n_foreign long")


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a third of the documents, by a hash of their ids, is never learned from."""
    documents, held_out = read_corpus(spark, folder), id_remainder(3) == 1
    model = fit_languages(training_sample(documents, documents.filter(~held_out).select("doc_id", F.col("lang").alias("label")), SAMPLE_PER_LANGUAGE))
    return label_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "n_words", "n_foreign")
