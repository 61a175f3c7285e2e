"""Periodic runs and spelling variants against brute-force versions, and page texts written by hand.

All texts and pages are made up for the tests; the repetitions and misspellings in them are deliberate.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from keyseries.llm import page_text, spelling
from keyseries.llm.periodic_runs import find_runs, periodic_runs, run_summary


def every_run(words: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    """Runs by trying every period and every start."""
    runs = []
    for q in range(1, len(words) // min_repeats + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            stretch = words[start:start + length]
            if i > start and length >= max(min_length, min_repeats * q) and not any(
                    stretch[d:] == stretch[:-d] for d in range(1, q)):
                runs.append((start, length, q))
            i += i == start
    return sorted(runs, key=lambda r: (r[0], r[2]))


def test_runs_equal_those_of_every_period_tried():
    rng, found = random.Random(5), 0
    for _ in range(600):
        words = []
        while len(words) < rng.choice([5, 40, 120]):
            phrase = [rng.randrange(rng.choice([1, 2, 4])) for _ in range(rng.randint(1, 12))] * rng.randint(1, 9)
            words += phrase[:rng.randint(1, len(phrase))]
        limits = rng.choice([(24, 3), (6, 2), (9, 3)])
        expected = every_run(words, *limits)
        found += len(expected)
        assert find_runs(np.array(words), *limits) == expected
    assert found > 500


def test_run_summary_of_odd_and_very_long_texts(spark, corpus):
    chant = "a b c " * 9 + "end"
    long = "x " * 40_000 + " ".join(str(i) for i in range(40_000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, chant), (4, chant), (5, long), (6, "é a " * 24), (7, "a b c " * 7)]
    got = sorted(run_summary(corpus(*rows)).collect())
    assert [r.doc_id for r in got] == [1, 2, 3, 4, 4, 5, 6, 7]
    expected = []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 40_000, 1)] if doc_id == 5 else every_run(words, 24, 3)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None,) * 3)
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        digests = ("".join(f"{s},{n},{q}\n" for s, n, q in runs), " ".join(w for i, w in enumerate(words) if i not in gone))
        expected.append((doc_id, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
                         *(hashlib.sha256(t.encode()).hexdigest() for t in digests)))
    assert [tuple(r) for r in got] == expected


def test_collapsed_text_keeps_one_period(spark, corpus):
    row = periodic_runs(corpus((1, "say " + "no more " * 15 + "now"))).first()
    assert row.collapsed == "say no more now" and [tuple(r) for r in row.runs] == [(1, 30, 2)]


def is_near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("tile", [4096, 7])
def test_spelling_variants_equal_a_comparison_of_all_words(spark, corpus, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    monkeypatch.setattr(spelling, "PAIRS", 50)
    rng = random.Random(3)
    words = ["".join(rng.choice("abéÉ") for _ in range(rng.randint(4, 7))) for _ in range(250)]
    texts = [" ".join(rng.choices(words, [1 / (k + 1) for k in range(250)], k=900)) for _ in range(8)]
    texts += [None, "", "Colour colour, COLOUR; color color color color color color.", "naïve×naïve" * 3, "漢字 " * 5, "e" * 300_000]
    texts.append(texts[0])
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(lower)))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: f if f and counts[f] >= 2 * counts[w] else None for w, f in form.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    expected = {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    assert {tuple(r) for r in spelling.spelling_variants(corpus(*enumerate(texts))).collect()} == expected
    assert sum(f is not None for f in form.values()) > 20 and form["colour"] == "color"


def test_no_words_no_variants(spark, corpus):
    assert spelling.spelling_variants(corpus((1, None))).collect() == []


MENU = "Home news sport weather about us contact and more"
PAGES = {
    "repeated runs go, unique ones stay": (
        [("//a.com/1", f"<div>{MENU}</div><div>One <i>unique</i>&nbsp;story &amp; more."),
         ("//a.com/2", f"<div>{MENU} today</div><div>Another tale<br>told here</div>")],
        ["One unique story & more.", "today\nAnother tale told here"]),
    "other hosts do not count": ([("//a.com/1", f"<p>{MENU}"), ("//b.com/1", f"<p>{MENU}<p>x")], [MENU, f"{MENU}\nx"]),
    "copies of a page are one page": ([("//a.com/1", f"<p>{MENU}"), ("//a.com/2", f"<p>{MENU}")], [MENU, MENU]),
    "a run spans short items": (
        [("//a.com/1", "<ul>" + "".join(f"<li>{w}" for w in MENU.split()) + "</ul><p>x"),
         ("//a.com/2", "<ul>" + "".join(f"<li>{w}" for w in MENU.split()) + "</ul><p>y")], ["x", "y"]),
    "articles may repeat": (
        [("//a.com/1", f"<nav>in</nav><article><h1>T</h1>{MENU}</article><footer>f</footer>"),
         ("//a.com/2", f"<article><p>{MENU}<p>b</article>")], [f"T\n{MENU}", f"{MENU}\nb"]),
    "named elements go": (
        [("//a.com/1", "<article><p>a <span class='ad'>buy</span>b<div id=readerComments><article>c</article></div>"
                       "<script>'</article>'</script><form>q</form>d</article>"), (None, "<main>m<aside>n</aside></main>")],
        ["a b\nd", "m"]),
    "nothing to read": ([("//a.com/1", None), ("//a.com/2", ""), ("x", "<p class=ad>y<p>&lt;z"), ("y", "<nav>z")], ["", "", "<z", ""]),
}


@pytest.mark.parametrize("pages,texts", PAGES.values(), ids=PAGES)
def test_main_text(spark, pages, texts):
    rows = [(k, url, html, "x", True) for k, (url, html) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string, beside boolean")
    assert [r.text for r in page_text.main_text(table).orderBy("page_id").collect()] == texts


def test_repeated_rows_and_long_pages(spark):
    long = "<article>" + "<p>word é" * 50_000
    table = spark.createDataFrame([(1, "//a.com", "<p>x"), (1, "//a.com", "<p>x"), (2, "//a.com", long)], "page_id long, url string, html string")
    assert sorted(len(r.text) for r in page_text.main_text(table).collect()) == [1, 1, 50_000 * 7 - 1]
    assert page_text.main_text(table.limit(0)).collect() == []
