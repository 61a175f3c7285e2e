r"""Quality rules as a ledger: every rule is evaluated once and leaves one bit, policies only read the bits.

``measure`` computes the figures of each text, ``ledger`` turns them into a mask of failed rules. A policy is a
version and the mask of the rules it applies, so another policy, or the effect of dropping one rule, is a bitwise
operation on stored masks and never another pass over the texts.

Words are runs of characters other than blanks and control white space (``[^\x20\x09-\x0D]+``). A null text has no words and no
lines. Repeated rows and ids are measured row by row. All expressions are column functions without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import read_corpus

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 8

#: name and failing condition, over the columns of ``measure``; the position is the rule's bit.
RULES = (
    ("few_words", "n_words < 20"),
    ("repeated_windows", "100 * n_repeat_words > 30 * n_words"),
    ("symbols", "100 * n_symbols > 15 * n_words"),
    ("capitals", "100 * n_capitals > 50 * word_chars"),
    ("word_length", "word_chars > 20 * n_words"),
)
BASE_RULES = ("few_words", "repeated_windows")


def rule_mask(*names: str) -> int:
    """The mask with the bits of the named rules."""
    return sum(1 << i for i, (name, _) in enumerate(RULES) if name in names)


#: Version of a policy and the rules that it applies.
POLICIES = {
    "base": rule_mask(*BASE_RULES),
    "web-1": rule_mask(*(name for name, _ in RULES)),
}


def _count(text: Column, characters: str) -> Column:
    """Number of characters of ``text`` that are in ``characters``."""
    return F.length(text) - F.length(F.translate(text, characters, ""))


def measure(documents: DataFrame) -> DataFrame:
    """doc_id and the figures of each text: words, their characters, symbols, capitals, repeated lines and words.

    Repeated words are those inside windows of eight that occur twice or more; overlapping windows count each word
    once. Windows are compared by a 64-bit hash. Only texts in which a hash repeats go on to the next steps, which
    sort the windows by hash, keep those with an equal neighbour, and add up what each one covers before the next.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words, hashes, ranked, at = F.col("words"), F.col("hashes"), F.col("ranked"), F.col("at")
    rows = documents.select("doc_id", text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"))
    starts = F.when(F.size(words) > WINDOW_WORDS, F.sequence(F.lit(1), F.size(words) - WINDOW_WORDS + 1))
    rows = rows.select(
        "doc_id", "text", F.size(words).cast("long").alias("n_words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(WORD)).alias("lines"),
        F.transform(starts, lambda i: F.xxhash64(F.slice(words, i, WINDOW_WORDS))).alias("hashes"))
    # Each step is a column of its own: inside a lambda, an expression would be worked out again for every element.
    rows = rows.withColumn("ranked", F.when(
        F.size(F.array_distinct(hashes)) < F.size(hashes),
        F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))))
    rows = rows.withColumn("at", F.array_sort(F.transform(
        F.filter(ranked, lambda x, i: F.coalesce(x["h"] == F.get(ranked, i - 1)["h"], F.lit(False))
                 | F.coalesce(x["h"] == F.get(ranked, i + 1)["h"], F.lit(False))), lambda x: x["at"])))
    covered = F.aggregate(
        F.transform(at, lambda x, i: F.least(F.lit(WINDOW_WORDS), F.get(at, i + 1) - x)), F.lit(0), lambda a, b: a + b)
    return rows.select(
        "doc_id", "n_words",
        (F.length("text") - _count(F.col("text"), " \t\n\x0b\f\r")).cast("long").alias("word_chars"),
        _count(F.col("text"), SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        _count(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long").alias("n_capitals"))


def ledger(documents: DataFrame) -> DataFrame:
    """``measure`` and the column failed: the mask of the rules that each document breaks."""
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0) for i, (_, condition) in enumerate(RULES)]
    return measure(documents).withColumn("failed", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a ledger row breaks none of the rules of a policy."""
    return F.col("failed").bitwiseAND(F.lit(POLICIES[policy])) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does, from stored masks: rule, documents it fails, documents that only it fails."""
    left = F.col("failed").bitwiseAND(F.lit(POLICIES[policy])).alias("failed")
    counts = rows.groupBy(left).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), F.lit(1 << i).cast("long").alias("bit"))
                                for i, (name, _) in enumerate(RULES) if POLICIES[policy] >> i & 1)))
    marked = counts.select("failed", "n", rules.alias("r"))
    return marked.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("fails"),
        F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("fails_alone"))


def apply_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Figures, mask of failed rules and verdict of every document."""
    return ledger(read_corpus(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), (passes("base") & passes("web-1")).alias("kept"), "failed")
