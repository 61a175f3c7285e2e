"""Mix the sources of a corpus to target weights when a document belongs to a source only with some probability.

1. A labelled table (doc_id, domain) teaches a word classifier which words each domain uses more or less often than the
   others do. Every text gets a posterior for each domain. A document's own label, where it has one, is strong but not certain
   evidence: crawls file some documents under the wrong source.
2. Rates r >= 0 per document are fitted by projected-gradient least squares so that the expected tokens of each
   domain, the sum of r * tokens * posterior, match the targets. Each step is one aggregate of as many sums as
   there are domains; the rates themselves never leave the executors.

Tokens are words between blanks. Rows that repeat an id are one document with the tokens of all of them. A null or empty
text has no tokens, and its posterior follows from its label and the domains' shares of labelled documents. Texts are read
whole, a word at a time. Without labelled rows there are no domains and every rate is 1. All work on documents uses
column expressions only; there should be few domains (up to some hundreds), since each is a column.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyseries.llm.corpus import read_corpus, sample_ids, stage

#: Labelled documents of each domain that teach the classifier, and the number of frequent words that it knows.
SAMPLE_PER_DOMAIN, KNOWN_WORDS = 500, 4096
#: Counts are read as if each word had been seen so often more, as expected, in every domain.
PSEUDO_COUNT = 5.0
#: A text tells as much about its domain as this many independent words: words of one text are alike, so more would be too sure.
WORDS_OF_EVIDENCE = 20
#: Share of labels that are right.
LABEL_TRUST = 0.999
#: The fit ends when no domain is off its target by more than this share, or after so many steps.
TOLERANCE, STEPS = 1e-4, 40
#: Where every document must stay, targets leave this much room above the present size of the domain that grows least.
HEADROOM = 1.05


def text_words() -> Column:
    """The lower-cased words of ``text``; some may be empty."""
    return F.split(F.lower("text"), r"[\x20\x09-\x0D]+")


def word_weights(documents: DataFrame, labelled: DataFrame, domains: list[str]) -> DataFrame:
    """word and, for each domain, the log of how much more often than expected it uses the word (w0, w1, ...)."""
    ids = sample_ids(labelled.withColumnRenamed("domain", "label"), SAMPLE_PER_DOMAIN)
    words = documents.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("label", F.explode(text_words()).alias("word"))
    seen = [F.count_if(F.col("label") == d).alias(f"n{k}") for k, d in enumerate(domains)]
    counts = words.filter("word <> ''").groupBy("word").agg(F.count("*").alias("n"), *seen).orderBy(F.desc("n"), "word").limit(KNOWN_WORDS)
    counts = stage(counts, "word-counts")
    total, *totals = (s or 1 for s in counts.agg(F.sum("n"), *(F.sum(f"n{k}") for k in range(len(domains)))).first())
    return counts.select("word", *(F.log((F.col(f"n{k}") + PSEUDO_COUNT) / (F.col("n") * (t / total) + PSEUDO_COUNT)).alias(f"w{k}")
                                   for k, t in enumerate(totals)))


def domain_posteriors(documents: DataFrame, labelled: DataFrame) -> tuple[list[str], DataFrame]:
    """The domains, and per document: doc_id, tokens and one probability for each domain (p0, p1, ...)."""
    labels = labelled.select("doc_id", "domain").dropna().groupBy("doc_id").agg(F.min("domain").alias("domain"))
    sizes = {r.domain: r["count"] for r in labels.groupBy("domain").count().collect()}
    domains = sorted(sizes)
    words = documents.select("doc_id", F.explode_outer(text_words()).alias("word"))
    tokens = F.count_if(F.col("word") != "").alias("tokens")
    if not domains:
        return domains, words.groupBy("doc_id").agg(tokens)
    # Words of a document lie in one partition, so each document is one row before the shuffle.
    weights = F.broadcast(word_weights(documents, labels, domains))
    sums = words.join(weights, "word", "left").groupBy("doc_id").agg(
        tokens, *(F.coalesce(F.sum(f"w{k}"), F.lit(0.0)).alias(f"s{k}") for k in range(len(domains))))
    wrong = (1 - LABEL_TRUST) / max(1, len(domains) - 1)
    scores = [F.col(f"s{k}") * WORDS_OF_EVIDENCE / F.greatest("tokens", F.lit(1)) + math.log(sizes[d] / sum(sizes.values()))
              + F.when(F.col("domain") == d, math.log(LABEL_TRUST)).when(F.col("domain").isNotNull(), math.log(wrong or 1)).otherwise(0.0)
              for k, d in enumerate(domains)]
    rows = sums.join(labels, "doc_id", "left").select("doc_id", "tokens", F.array(*scores).alias("scores"))
    rows = rows.select("doc_id", "tokens", "scores", F.array_max("scores").alias("top"))
    raised = rows.select("doc_id", "tokens", *(F.exp(F.col("scores")[k] - F.col("top")).alias(f"e{k}") for k in range(len(domains))))
    total = sum((F.col(f"e{k}") for k in range(1, len(domains))), F.col("e0"))
    return domains, raised.select("doc_id", "tokens", *((F.col(f"e{k}") / total).alias(f"p{k}") for k in range(len(domains))))


def fit_rates(rows: DataFrame, totals: list[float], targets: list[float], least: float = 0.0) -> Column:
    """The rate of each document, at least ``least``, as an expression over p0, p1, ... of ``rows`` (read once in every step).

    Minimises the sum over domains of (expected - target)^2 / total. Steps are taken in the norm that weights each
    document by its tokens, where a step length of 1 converges, since posteriors add up to 1. The steps are added up for
    each domain and their sum is projected, so the rate stays one short expression. Domains without tokens have no effect.
    """
    def rate() -> Column:
        return F.greatest(F.lit(least), sum((F.col(f"p{k}") * m for k, m in enumerate(moved)), F.lit(1.0)))

    moved = [t / n - 1 if n else 0.0 for t, n in zip(targets, totals)]
    for _ in range(STEPS):
        weighted = rows.withColumn("weighted", rate() * F.col("tokens"))
        sums = weighted.agg(*(F.sum(F.col("weighted") * F.col(f"p{k}")) for k in range(len(totals)))).first()
        errors = [((s or 0.0) - t) / n if n else 0.0 for s, t, n in zip(sums, targets, totals)]
        if max(map(abs, errors)) <= TOLERANCE:
            break
        moved = [m - e for m, e in zip(moved, errors)]
    return rate()


def mix_to_targets(documents: DataFrame, labelled: DataFrame, weights: dict[str, float], least: float = 0.0) -> DataFrame:
    """doc_id, tokens, posterior (map of domain to probability) and rate of every document.

    ``weights`` are the domains' wanted shares of tokens, in any unit. Rates say how often to repeat a document. The total
    is set so that no domain shrinks; with ``least`` = 1 no document has to go either.
    """
    domains, rows = domain_posteriors(documents, labelled)
    if not domains:
        return rows.select("doc_id", "tokens", F.lit(None).cast("map<string,double>").alias("posterior"), F.lit(1.0).alias("rate"))
    rows = stage(rows, "posteriors")
    totals = [s or 0.0 for s in rows.agg(*(F.sum(F.col("tokens") * F.col(f"p{k}")) for k in range(len(domains)))).first()]
    wanted = [weights.get(d, 0.0) for d in domains]
    scale = max((n / w for n, w in zip(totals, wanted) if w), default=0.0) * (HEADROOM if least else 1.0)
    rate = fit_rates(rows, totals, [w * scale for w in wanted], least)
    posterior = F.map_from_arrays(F.array(*map(F.lit, domains)), F.array(*(F.col(f"p{k}") for k in range(len(domains)))))
    return rows.select("doc_id", "tokens", posterior.alias("posterior"), rate.alias("rate"))


def filed_sources(documents: DataFrame) -> DataFrame:
    """The labelled table of the source mix: documents with the source that they are filed under."""
    return documents.select("doc_id", F.col("source").alias("domain")).dropna()


def tempered_weights(documents: DataFrame, power: float = 0.7) -> dict[str, float]:
    """Target weight of each source: its share of all text, raised to ``power``, which lifts small sources."""
    sizes = documents.groupBy("source").agg(F.sum(F.length("text")).alias("size")).filter("source is not null and size > 0").collect()
    total = sum(r["size"] for r in sizes)
    return {r.source: (r["size"] / total) ** power for r in sizes}


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Rates that bring the sources to their tempered weights, with posteriors and tokens, for every document."""
    documents = read_corpus(spark, folder)
    return mix_to_targets(documents, filed_sources(documents), tempered_weights(documents), least=1.0)


def repeat_to_targets(documents: DataFrame, labelled: DataFrame, weights: dict[str, float]) -> DataFrame:
    """The documents, each as often as its rate says; every document stays.

    The fraction of a rate is settled by a hash of the id: a rate of 1.3 repeats three documents in ten.
    """
    rates = mix_to_targets(documents, labelled, weights, least=1.0).select("doc_id", F.col("rate").alias("_rate"))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("repeat")), F.lit(1_000_000)) / 1_000_000
    copies = F.floor(F.coalesce("_rate", F.lit(1.0)) + chance).cast("int")
    return documents.join(rates, "doc_id", "left").withColumn("_copy", F.explode(F.sequence(F.lit(1), copies))).select(documents.columns)
