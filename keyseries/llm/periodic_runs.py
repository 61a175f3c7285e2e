"""Find stretches of text that repeat with a period, such as a phrase said over and over, and collapse them.

A run is a stretch of consecutive words whose smallest period is q (words q apart are equal), long enough to count
and not extendable on either side. Runs are found through a suffix array of the document's words. Suffixes are united
in order of falling common prefix (Kruskal's algorithm over neighbours in the array), each class holding its positions
in text order. When a union makes two positions neighbours whose distance is within their common prefix, the stretch
between them repeats, and that seeds a run.

Documents are independent of each other, so there is no shuffle. A document without two equal windows of words holds
no run; only the others get a suffix array. Memory grows with the longest text, by about a hundred bytes a word.

Null and empty texts have no words: no runs and an empty collapsed text. Repeated documents each give their own row.
Texts of any length are read whole. Columns other than doc_id and text are not looked at.
"""

from __future__ import annotations

from bisect import bisect_left
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyseries.llm.corpus import map_rows

MIN_LENGTH, MIN_REPEATS = 24, 3

RUN = "struct<start: bigint, length: bigint, period: bigint>"


def suffix_array(words: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Positions in the order of their suffixes, and each position's rank by its first 1, 2, 4, ... words."""
    rank = np.unique(words, return_inverse=True)[1].astype(np.int64)
    ranks, reach = [rank.astype(np.int32)], 1
    while True:
        follow = np.full(len(words), -1)
        follow[:-reach] = rank[reach:]
        key = rank * (len(words) + 1) + follow + 1
        order = np.argsort(key, kind="stable")
        new = np.empty(len(words), np.int64)
        new[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        if reach * 2 >= len(words) or new[order[-1]] == len(words) - 1:
            return order, ranks
        rank, reach = new, reach * 2
        ranks.append(rank.astype(np.int32))


def common_prefixes(order: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Words that each suffix shares with the next one in the array, found by halving steps over the ranks."""
    left, right, size = order[:-1].copy(), order[1:].copy(), len(order)
    shared = np.zeros(len(left), np.int64)
    for level in range(len(ranks) - 1, -1, -1):
        step, rank = 1 << level, ranks[level]
        for _ in range(2 if level == len(ranks) - 1 else 1):
            fits = np.flatnonzero(np.maximum(left, right) + step <= size)
            same = fits[rank[left[fits]] == rank[right[fits]]]
            left[same] += step
            right[same] += step
            shared[same] += step
    return shared


def least_overlap(min_length: int, min_repeats: int) -> int:
    """Words that two positions one period apart share in every run, whatever its period."""
    return min(max(min_length - q, (min_repeats - 1) * q) for q in range(1, min_length + 1))


def find_runs(words: np.ndarray, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run of at least ``min_length`` words and ``min_repeats`` periods."""
    if len(words) < 2:
        return []
    order, ranks = suffix_array(words)
    shared = common_prefixes(order, ranks)
    steps = np.flatnonzero(shared >= least_overlap(min_length, min_repeats))
    steps = steps[np.argsort(-shared[steps], kind="stable")]
    classes: dict[int, list[int]] = {}
    runs, neighbours, level = [], [], 0

    def seed() -> None:
        """Runs between positions that are neighbours once all unions of one prefix length are made."""
        for a, b in neighbours:
            own, period = classes[a], b - a
            if own[bisect_left(own, a) + 1] == b and level + period >= max(min_length, min_repeats * period) \
                    and (a == 0 or words[a - 1] != words[b - 1]):
                runs.append((a, level + period, period))
        neighbours.clear()

    for a, b, length in zip(order[steps].tolist(), order[steps + 1].tolist(), shared[steps].tolist()):
        if length != level:
            seed()
            level = length
        large, small = classes.setdefault(a, [a]), classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for x in small:
            large.insert(bisect_left(large, x), x)
        for x in small:
            at = bisect_left(large, x)
            for pair in ([large[at - 1:at + 1]] if at else []) + [large[at:at + 2]]:
                if len(pair) == 2 and (pair[1] - pair[0]) * (min_repeats - 1) <= level \
                        and (classes[pair[0]] is small) != (classes[pair[1]] is small):
                    neighbours.append(pair)
        for x in small:
            classes[x] = large
    seed()
    return sorted(set(runs), key=lambda r: (r[0], r[2]))


def may_repeat(texts: list[np.ndarray], window: int) -> np.ndarray:
    """Whether each text has two equal windows of ``window`` words (a power of two), judged by hashes.

    Unequal windows can look equal, never the other way round.
    """
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), [len(t) for t in texts])
    found = np.zeros(len(texts), bool)
    if len(owner) <= window:
        return found
    value = (np.concatenate(texts).astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    value ^= value >> np.uint64(29)
    reach = 1
    while reach < window:
        value = value[:-reach] * np.uint64(0xBF58476D1CE4E5B9) + value[reach:]
        value ^= value >> np.uint64(31)
        reach *= 2
    inside = owner[:len(value)] == owner[window - 1:]
    value, owner = value[inside], owner[:len(value)][inside]
    # A text's number joins the hash, so equal windows of different texts stay apart.
    value = value + owner * np.uint64(0x94D049BB133111EB)
    by_value = np.argsort(value)
    same = np.flatnonzero(value[by_value][1:] == value[by_value][:-1])
    found[owner[by_value[same]].astype(np.int64)] = True
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words without those that lie in a run after its first period."""
    if not runs:
        return words
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return [words[i] for i in np.flatnonzero(keep)]


def periodic_runs(documents: DataFrame, min_length: int = MIN_LENGTH, min_repeats: int = MIN_REPEATS) -> DataFrame:
    """Per document: its runs by start, the strongest one, and its text with each run cut to one period.

    Words are what lies between ASCII white space. ``strongest`` has the most periods (ties: the earliest, then the
    shortest period). ``collapsed`` joins the words that stay by one blank.
    """
    window = 1 << least_overlap(min_length, min_repeats).bit_length() - 1

    def make():
        def step(rows: dict[str, list]) -> dict[str, list]:
            number: dict[bytes, int] = {}
            split = [(text or "").encode("utf-8", "surrogatepass").split() for text in rows["text"]]
            ids = [np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words)) for words in split]
            out = {"doc_id": rows["doc_id"], "runs": [], "strongest": [], "collapsed": []}
            for words, numbered, check in zip(split, ids, may_repeat(ids, window)):
                runs = find_runs(numbered, min_length, min_repeats) if check else []
                best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
                out["runs"].append([dict(zip(("start", "length", "period"), r)) for r in runs])
                out["strongest"].append(best and dict(zip(("start", "length", "period"), best)))
                out["collapsed"].append(b" ".join(collapse(words, runs)).decode("utf-8", "surrogatepass"))
            return out

        return step

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_rows(documents.select("doc_id", "text"), make,
                    f"doc_id {kind}, runs array<{RUN}>, strongest {RUN}, collapsed string")


def run_summary(documents: DataFrame) -> DataFrame:
    """Per document: number of runs, the strongest run, and SHA-256 digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return periodic_runs(documents).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "strongest.start", "strongest.length", "strongest.period",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
