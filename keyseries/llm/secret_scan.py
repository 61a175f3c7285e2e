r"""Secrets in texts: three exact patterns, and high-entropy strings found by a sliding window.

Patterns, each matched leftmost and without overlap over the whole text:

* ``assign``: a key word such as ``password`` or ``api_key``, then ``:`` or ``=``, then a value of 8 or more characters
* ``access``: ``AKIA`` and further capitals or digits, 16 or more characters in all
* ``hex``: 32 or more digits or letters a-f

``entropy`` spans are runs of 20 or more key characters in which some window of 20 characters has a Shannon entropy
at or over the bound of its character class. The bound is what 99 % of random windows over the same alphabet reach.
The window moves one character at a time and adjusts two counts. Where a pattern covers part of a run, each part
outside it is a run of its own, so a key joined to an id is found too. Runs that the allow-list matches (plain words,
UUIDs, documented example keys) are not reported; the allow-list never removes a pattern's match.

Positions are code points, end exclusive. A null text counts as empty and has no spans. Repeated rows and repeated
ids are scanned row by row. Everything is a column expression: one pass over the texts, no shuffle.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import read_corpus

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: kind, pattern, group whose length counts, least length
PATTERNS = (
    ("assign", ASSIGN, 2, 8),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]{32,}", 0, 32),
)
KINDS = (*(p[0] for p in PATTERNS), "entropy")

WINDOW = 20
KEY_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
#: Groups of key characters that tell the alphabets of keys apart.
UPPER, LOWER, DIGITS, SIGNS = ("ABCDEF", "GHIJKLMNOPQRSTUVWXYZ"), ("abcdef", "ghijklmnopqrstuvwxyz"), ("234567", "0189"), ("+/_=-",)
GROUPS = (*UPPER, *LOWER, *DIGITS, *SIGNS)
#: Share of random windows that may stay under the bound of their alphabet.
MISSED = 0.01
#: Least entropy in bits of a window that looks like joined words: without digits, or with signs and one case only.
WORD_BITS = 3.8
#: Runs that are no secrets: words and paths of words, UUIDs, keys that documentation uses as examples.
ALLOWED = (
    r"^[A-Za-z/_=+-]+$",
    r"^[0-9a-fA-F]{8}-([0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}$",
    r"EXAMPLE",
)
SPAN = "struct<start:int,rank:int,end:int>"
SPANS = f"array<{SPAN}>"


def _matches(text: Column, rank: int, pattern: str, group: int, least: int) -> Column:
    """Spans of the matches whose ``group`` has ``least`` characters: lengths of matches and gaps, summed up."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    pieces = F.arrays_zip(whole.alias("whole"), part.alias("part"), F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("gap"))

    def add(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.length(piece["whole"])
        span = F.array(F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
        kept = F.when(F.length(piece["part"]) >= least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.alias("spans"))

    none = F.array().cast(SPANS)
    found = F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), add, lambda s: s["spans"])
    return F.when(text.rlike(pattern), found).otherwise(none)


def _partitions(total: int, most: int) -> Iterator[list[int]]:
    """All ways to write ``total`` as a sum of falling numbers up to ``most``."""
    if not total:
        yield []
    for first in range(min(total, most), 0, -1):
        for rest in _partitions(total - first, first):
            yield [first, *rest]


def random_bits(letters: int) -> float:
    """Entropy that all but ``MISSED`` of the random windows over an alphabet of so many letters reach.

    Exact: each way to split a window into counts of equal letters has a known entropy and probability.
    """
    chances = []
    for counts in _partitions(WINDOW, WINDOW):
        same = math.prod(map(math.factorial, [*counts, *Counter(counts).values()]))
        chance = math.factorial(WINDOW) * math.perm(letters, len(counts)) / same / letters**WINDOW
        chances.append((math.log2(WINDOW) - sum(c * math.log2(c) for c in counts) / WINDOW, chance))
    below = 0.0
    for bits, chance in sorted(chances):
        below += chance
        if below > MISSED:
            break
    return bits - 1e-9  # sums that were adjusted step by step differ in the last digits


def _least_bits(tally: Column) -> Column:
    """The bound of a window: that of the smallest alphabet of keys that has all its characters.

    ``tally`` holds the number of characters of each group in 5 bits each.
    """
    def has(*groups: str) -> Column:
        return tally.bitwiseAND(F.lit(sum(31 << 5 * GROUPS.index(g) for g in groups)).cast("long")) != 0

    return (F.when(~has(*UPPER, *LOWER, *SIGNS), random_bits(10))
            .when(~has(UPPER[1], LOWER[1], *SIGNS), random_bits(16))
            .when(~has(*DIGITS), WORD_BITS)
            .when(~has(*LOWER, DIGITS[1], *SIGNS), random_bits(32))
            .when(~has(*LOWER, *SIGNS) | ~has(*UPPER, *SIGNS), random_bits(36))
            .when(has(*LOWER) & has(*UPPER), F.when(has(*SIGNS), random_bits(64)).otherwise(random_bits(62)))
            .otherwise(WORD_BITS))


def has_random_window(run: Column) -> Column:
    """Whether any ``WINDOW`` characters in a row of ``run`` (made of key characters only) reach their bound.

    With counts c of the characters in a window of w, the entropy is log2(w) - sum(c * log2(c)) / w. Moving the
    window by one raises one count and lowers another, so the sum changes by four terms of a small table.
    """
    terms = F.array(*(F.lit(c * math.log2(c) if c else 0.0) for c in range(WINDOW + 2)))
    units = F.array(*(F.lit(u).cast("long") for u in (0, *(1 << 5 * next(i for i, g in enumerate(GROUPS) if c in g) for c in KEY_CHARACTERS))))
    codes = F.transform(F.split(run, ""), lambda c: F.instr(F.lit(KEY_CHARACTERS), c))
    padded = F.concat(F.array_repeat(F.lit(0), WINDOW), codes)

    def term(count: Column) -> Column:
        return F.get(terms, count)

    def move(state: Column, step: Column) -> Column:
        new, old = step["new"], step["old"]
        more, fewer = F.get(state["counts"], new), F.get(state["counts"], old)
        counts = F.transform(state["counts"], lambda n, k: n + (k == new).cast("int") - (k == old).cast("int"))
        change = term(more + 1) - term(more) + F.when(old > 0, term(fewer - 1) - term(fewer)).otherwise(0.0)
        total = state["total"] + F.when(new == old, 0.0).otherwise(change)
        tally = state["tally"] + F.get(units, new) - F.get(units, old)
        seen = state["seen"] + 1
        # Each window is judged one step later, from the state, so that its sums are not worked out twice.
        return F.struct(counts.alias("counts"), total.alias("total"), tally.alias("tally"), seen.alias("seen"),
                        (state["found"] | reached(state)).alias("found"))

    def reached(state: Column) -> Column:
        return F.when(state["seen"] >= WINDOW, math.log2(WINDOW) - state["total"] / WINDOW >= _least_bits(state["tally"])).otherwise(False)

    start = F.struct(F.array_repeat(F.lit(0), len(KEY_CHARACTERS) + 1).alias("counts"), F.lit(0.0).alias("total"),
                     F.lit(0).cast("long").alias("tally"), F.lit(0).alias("seen"), F.lit(False).alias("found"))
    steps = F.arrays_zip(codes.alias("new"), F.slice(padded, 1, F.size(codes)).alias("old"))
    return F.aggregate(steps, start, move, lambda s: s["found"] | reached(s))


def _outside(x: Column, known: Column) -> Column:
    """The parts of a run that no known span covers, as (span, run) like the run itself; ``known`` is sorted by start."""
    whole = x["span"]

    def part(start: Column, end: Column) -> Column:
        span = F.struct(start.alias("start"), whole["rank"].alias("rank"), end.alias("end"))
        return F.struct(span.alias("span"), F.substring(x["run"], start - whole["start"] + 1, end - start).alias("run"))

    def skip(state: Column, k: Column) -> Column:
        parts = F.concat(state["parts"], F.array(part(state["at"], k["start"])))
        return F.struct(F.greatest(state["at"], k["end"]).alias("at"), parts.alias("parts"))

    touching = F.filter(known, lambda k: (k["start"] < whole["end"]) & (whole["start"] < k["end"]))
    start = F.struct(whole["start"].alias("at"), F.array().cast(f"array<struct<span:{SPAN},run:string>>").alias("parts"))
    return F.aggregate(touching, start, skip, lambda s: F.concat(s["parts"], F.array(part(s["at"], whole["end"]))))


def _high_entropy(text: Column, known: Column) -> Column:
    """Spans of runs, or of their parts outside known spans, with a window of high entropy that are not allowed."""
    pattern = f"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{WINDOW},}}"
    runs = F.arrays_zip(_matches(text, len(PATTERNS), pattern, 0, WINDOW).alias("span"),
                        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("run"))

    def secret(x: Column) -> Column:
        allowed = reduce(lambda a, b: a | b, (x["run"].rlike(p) for p in ALLOWED))
        return F.when(allowed | (F.length(x["run"]) < WINDOW), False).otherwise(has_random_window(x["run"]))

    parts = F.flatten(F.transform(runs, lambda x: _outside(x, known)))
    found = F.transform(F.filter(parts, secret), lambda x: x["span"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(SPANS))


def _listed(spans: Column) -> Column:
    kinds = F.array(*(F.lit(k) for k in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")


def _count(spans: Column, rank: int) -> Column:
    # The function must take one parameter: Spark passes the position of the span as a second one.
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def find_secrets(documents: DataFrame, keep: list[Column] | None = None) -> DataFrame:
    """The columns of ``keep`` (doc_id by default) and, per row, ``base`` and ``spans``: arrays of (start, rank, end).

    ``rank`` is the position of the kind in ``KINDS``; both arrays are sorted by start, then rank.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    known = F.array_sort(F.concat(*(_matches(text, i, *p[1:]) for i, p in enumerate(PATTERNS))))
    rows = documents.select(*(keep or [F.col("doc_id")]), text.alias("_text"), known.alias("_base"))
    spans = F.array_sort(F.concat("_base", _high_entropy(F.col("_text"), F.col("_base"))))
    return rows.withColumn("_spans", spans)


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts per pattern, a digest of the patterns' spans, and all spans as text."""
    found = find_secrets(read_corpus(spark, folder))
    counts = [_count(F.col("_base"), i).alias(f"n_{p[0]}") for i, p in enumerate(PATTERNS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("_base")), 256).alias("base_sha256"), _listed(F.col("_spans")).alias("spans"))


def redact_secrets(documents: DataFrame) -> DataFrame:
    """The documents with every span replaced by its kind in brackets, for example ``[hex]``; n_chars follows.

    Overlapping spans become one mark. Rows without secrets stay as they are, null texts included.
    """
    kinds = F.array(*(F.lit(f"[{k}]") for k in KINDS))

    def cut(state: Column, span: Column) -> Column:
        piece = F.concat(F.substring(F.col("_text"), state["at"] + 1, span["start"] - state["at"]), F.get(kinds, span["rank"]))
        parts = F.when(span["start"] >= state["at"], F.concat(state["parts"], F.array(piece))).otherwise(state["parts"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("_spans", start, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("_text"), s["at"] + 1, F.length("_text") - s["at"])))
    rows = find_secrets(documents, [F.struct(*documents.columns).alias("_row")])
    found = F.size("_spans") > 0
    rows = rows.withColumn("_clean", F.when(found, clean))
    new = {"text": F.when(found, F.col("_clean")).otherwise(F.col("_row.text")),
           "n_chars": F.when(found, F.length("_clean").cast("long")).otherwise(F.col("_row.n_chars")) if "n_chars" in documents.columns else None}
    return rows.select(*(new.get(c, F.col("_row")[c]).alias(c) for c in documents.columns))
