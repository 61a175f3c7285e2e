"""Group the spelling variants of words: each rare spelling points to its most frequent near word.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Such words differ by at most
two in squared distance between their letter counts, which a matrix product gives for a whole block of words at once.
Blocks hold words with equal counts of four groups of letters, and so of equal length. An edit changes these counts by
one letter in, one out, or both, so each block only meets itself and the few blocks next to it, of its own length or
one shorter. Pairs that pass are then compared letter by letter.

Words are counted before anything is shuffled. Large blocks are split into tiles, and each tile meets all words next to
it, so no task holds more than one tile's words times a block.

Null and empty texts have no words. Repeated documents count each time. Texts of any length are read whole. Columns
other than text are not looked at.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyseries.llm.corpus import stage
from keyseries.session import make_importable

MIN_LETTERS, MIN_COUNT, LEAD = 5, 3, 2

#: Runs of these letters, as Latin-1, are words. Other characters become a question mark there, which ends a word.
LETTERS = bytes([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])
WORD = re.compile(b"[" + LETTERS + b"]+")

GROUPS = 4
COUNTS = [f"group_{g}" for g in range(GROUPS)]
#: Changes of the group counts by one edit, each taken in one direction: none, a letter more, a letter for another.
EDITS = [[0] * GROUPS] + [[int(g == b) for g in range(GROUPS)] for b in range(GROUPS)] + [
    [int(g == b) - int(g == a) for g in range(GROUPS)] for b in range(GROUPS) for a in range(b)]

#: Words of one tile, distinct words counted before a task hands them on, columns of a product, pairs compared at once.
TILE, HELD, COLUMNS, PAIRS = 4096, 500_000, 4096, 100_000


def count_words(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of at least so many letters and occurrences with their counts. Only A-Z are lower-cased."""
    def table(counts: Counter) -> pa.RecordBatch:
        words = [w.decode("latin-1") for w in counts]
        return pa.RecordBatch.from_pydict({"word": pa.array(words, pa.string()), "n": pa.array(counts.values(), pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found = WORD.findall((text.as_py() or "").encode("latin-1", "replace").lower())
                counts.update(w for w in found if len(w) >= min_letters)
                if len(counts) >= HELD:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    make_importable(documents.sparkSession)
    parts = documents.select("text").mapInArrow(count, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count)


def _codes(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of each word as a row padded with zeros, word lengths, and counts of 32 kinds of letters.

    Letters that share a kind can only bring words closer, so no near pair is lost.
    """
    size = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    row = np.repeat(np.arange(len(words)), size)
    letters = np.zeros((len(words), size.max(initial=0) + 1), np.uint8)
    letters[row, np.arange(len(flat)) - np.repeat(np.cumsum(size) - size, size)] = flat
    kinds = np.bincount(row * 32 + flat % 32, minlength=len(words) * 32).reshape(-1, 32)
    return letters, size, kinds.astype(np.float32)


def one_edit(short: np.ndarray, long: np.ndarray, size: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one edit; ``long`` has one letter more where ``longer`` is set."""
    width = short.shape[1]
    inside = np.arange(width) < size[:, None]
    same = short == long[:, :width]
    replaced = (~same & inside).sum(1) == 1
    head = np.where(inside & ~same, np.arange(width), size[:, None]).min(1, initial=width)
    shifted = np.zeros_like(same)
    shifted[:, :-1] = short[:, :-1] == long[:, 1:width]
    tail = np.where(inside & ~shifted, np.arange(width) + 1, 0).max(1, initial=0)
    return np.where(longer, tail <= head, replaced)


def near_pairs(home: list[str], guests: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of the near words in ``home`` and ``guests``. A guest has as many letters as its near word or one fewer."""
    (home_letters, home_size, a), (guest_letters, guest_size, b) = _codes(home), _codes(guests)
    width = max(home_letters.shape[1], guest_letters.shape[1])
    home_letters, guest_letters = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (home_letters, guest_letters))
    # With half the squared lengths as two more columns, a product is minus half the squared distance.
    half = lambda m: (m * m).sum(1, keepdims=True) / -2
    a, b = np.hstack([a, half(a), np.ones((len(a), 1), np.float32)]), np.hstack([b, np.ones((len(b), 1), np.float32), half(b)])
    for top in range(0, len(a), TILE):
        for left in range(0, len(b), COLUMNS):
            close = np.flatnonzero((a[top:top + TILE] @ b[left:left + COLUMNS].T).ravel() >= -1)
            rows, columns = np.divmod(close, min(COLUMNS, len(b) - left))
            for k in range(0, len(close), PAIRS):
                i, j = rows[k:k + PAIRS] + top, columns[k:k + PAIRS] + left
                near = one_edit(guest_letters[j], home_letters[i], guest_size[j], home_size[i] > guest_size[j])
                yield i[near], j[near]


def near_words(words: DataFrame) -> DataFrame:
    """Every near pair of ``words(word, n)``, once from each side: word, near and near_n, the count of near."""
    blocks = words.select("word", "n", *(
        (F.length("word") - F.length(F.translate("word", bytes(c for c in LETTERS if c % GROUPS == g).decode("latin-1"), "")))
        .alias(name) for g, name in enumerate(COUNTS)))
    tiles = blocks.groupBy(*COUNTS).agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    edits = F.array(*(F.struct(*(F.lit(d).alias(f"d{g}") for g, d in enumerate(e)), F.lit(k == 0).alias("own"))
                      for k, e in enumerate(EDITS)))
    guests = (blocks.withColumn("edit", F.explode(edits))
              .select("word", "n", "edit.own", *((F.col(name) + F.col(f"edit.d{g}")).alias(name) for g, name in enumerate(COUNTS)))
              .join(tiles, COUNTS).withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))))
    # A word is at home in one tile of its own block and a guest in all of them.
    rows = guests.withColumn("home", F.col("own") & (F.col("tile") == F.pmod(F.hash("word"), F.col("tiles"))))

    def compare(block: pa.Table) -> pa.Table:
        word, n, own, home = (block.column(c).to_numpy() for c in ("word", "n", "own", "home"))
        at_home = np.flatnonzero(home)
        out = [[], [], []]
        for guests, both in ((np.flatnonzero(own), False), (np.flatnonzero(~own), True)):
            for i, j in near_pairs(word[at_home].tolist(), word[guests].tolist()):
                i, j = at_home[i], guests[j]
                for a, b in ((i, j), (j, i))[:1 + both]:
                    for column, part in zip(out, (word[a], word[b], n[b])):
                        column.append(part)
        made = [np.concatenate(c) if c else [] for c in out]
        return pa.table({"word": pa.array(made[0], pa.string()), "near": pa.array(made[1], pa.string()),
                         "near_n": pa.array(made[2], pa.int64())})

    make_importable(words.sparkSession)
    return rows.select("word", "n", "own", "home", "tile", *COUNTS).groupBy(*COUNTS, "tile").applyInArrow(
        compare, "word string, near string, near_n long")


def follow(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms(word, form)`` leads to, as word and root.

    Every pass doubles the steps taken. A form is at least twice as frequent as its word, so chains are short.
    """
    reached = stage(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        ahead = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stage(reached.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                 F.col("next").isNotNull().alias("moved")), "spelling-roots")
        reached = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            return reached


def spelling_variants(documents: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, lead: int = LEAD) -> DataFrame:
    """Per word: the near word that it is a variant of (``form``), and the last word that forms lead to (``root``).

    A word's form is its most frequent near word (ties: the first in code-point order), if that is at least ``lead``
    times as frequent. Words without a form are their own root. ``n_near`` counts all near words.
    """
    words = stage(count_words(documents, min_letters, min_count), "spelling-words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best"))
    enough = -F.col("best.order") >= lead * F.col("n")
    found = stage(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.near")).alias("form"), F.when(enough, -F.col("best.order")).alias("form_n")), "spelling-forms")
    roots = follow(found.filter("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
