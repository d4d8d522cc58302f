"""Repeats or thins documents so that domains reach target shares of all words.

1. Word counts of labelled documents give a naive Bayes model of the domains, over
   the ``VOCABULARY`` most frequent words of each.
2. Every document gets a posterior over the domains, so one of mixed content counts
   for several.
3. Projected gradient steps fit a rate for each document: 1 less the sum of all steps
   over its posterior, but ``least_rate`` or more. A step is the least-squares gradient,
   scaled by how the domains' words answer to changes (the products of posteriors,
   summed over the documents that are free to change), so that few steps are needed
   even if documents hardly differ. Only a few numbers per domain reach the driver, and
   rates are recomputed from them, so there is no state to lose.

All steps are DataFrame expressions.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporium.llm.staging import Staging, small_side
from emporium.operators.quality import union_all

VOCABULARY = 4000
#: Labelled documents that the model learns from at most, an equal part of each domain: those with the smallest hash of their id.
MAX_TRAINING_ROWS = 20_000
#: How far a domain's word frequencies are drawn towards those of all domains.
USUAL_PART = 0.1
#: Matched words that weigh as much as one independent observation.
WORDS_PER_VOTE = 10.0
#: The fit ends when no domain is further from its target than this share of it, or steps change nothing.
TOLERANCE = 1e-3
#: Steps without a better fit after which the targets count as out of reach.
PATIENCE = 4


def _words() -> Column:
    return F.filter(F.split(F.lower("text"), "[ \\t\\n\\x0B\\f\\r]+"), lambda w: w != "")


def _domain_model(docs: DataFrame, labels: DataFrame, domains: list[str], stage: Staging) -> DataFrame:
    """``(word, w0, w1, ...)``: log-likelihood of each frequent word per domain, less its mean over them."""
    labelled = labels.where(F.col("doc_id").isNotNull() & F.col("domain").isin(domains)).groupBy("doc_id").agg(F.min("domain").alias("domain"))
    each = -(-MAX_TRAINING_ROWS // len(domains))
    chosen = stage.table(
        union_all([labelled.where(F.col("domain") == d).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each) for d in domains]), "domain-examples"
    )
    words = docs.join(F.broadcast(chosen), "doc_id").select("domain", F.explode(_words()).alias("word"))
    counts = words.groupBy("word").agg(
        *[F.count(F.when(F.col("domain") == d, 1)).alias(f"n{i}") for i, d in enumerate(domains)]
    )
    counts = stage.table(counts, "domain-counts")
    # A rare domain has as many words in the model as a frequent one.
    top = stage.table(union_all([counts.orderBy(F.desc(f"n{i}"), "word").limit(VOCABULARY) for i in range(len(domains))]).distinct(), "domain-words")
    totals = top.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(domains))]).first()
    shares = [F.col(f"n{i}") / max(n, 1) for i, n in enumerate(totals)]
    usual = sum(shares[1:], shares[0]) / len(shares)
    # Mixed with all domains' shares, a word that a small domain lacks counts against it as against a large one.
    logs = [F.log((1 - USUAL_PART) * s + USUAL_PART * usual) for s in shares]
    mean = sum(logs[1:], logs[0]) / len(logs)
    return top.select("word", *[(x - mean).alias(f"w{i}") for i, x in enumerate(logs)])


def domain_posteriors(docs: DataFrame, labels: DataFrame, domains: list[str], stage: Staging) -> DataFrame:
    """``(doc_id, n_words, posterior)``; a document without known words belongs to all domains alike."""
    model = _domain_model(docs, labels, domains, stage)
    scored = (
        docs.select("doc_id", F.explode_outer(_words()).alias("word"))
        .join(F.broadcast(model), "word", "left")
        .groupBy("doc_id")
        .agg(F.count("word").alias("n_words"), *[F.coalesce(F.sum(f"w{i}"), F.lit(0.0)).alias(f"w{i}") for i in range(len(domains))])
    )
    votes = [F.col(f"w{i}") / WORDS_PER_VOTE for i in range(len(domains))]
    best = F.greatest(*votes) if len(votes) > 1 else votes[0]
    raised = scored.select("doc_id", "n_words", F.array(*[F.exp(v - best) for v in votes]).alias("raised"))
    total = F.aggregate("raised", F.lit(0.0), lambda a, x: a + x)
    return raised.withColumn("total", total).select(
        "doc_id", "n_words", F.transform("raised", lambda x: x / F.col("total")).alias("posterior")
    )


def document_rates(
    docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], least_rate: float = 0.0, total_words: float | None = None
) -> DataFrame:
    """``(doc_id, n_words, posterior, rate, copies)``: how often each document should appear.

    ``docs`` needs ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``domain`` for some
    documents. ``targets`` maps each domain to its positive weight. ``posterior`` follows the
    sorted domain names. ``copies`` is ``rate`` rounded up or down by the id's hash, so that
    expected totals stay. The mix has ``total_words`` words, or as many as it takes to use
    every domain's words at least once. NULL and empty texts have no words and the mean rate
    of all domains; documents of an unlisted domain count by their words. Rows that share a
    ``doc_id`` count as one document; rows without an id are left out.
    """
    stage = Staging(docs.sparkSession)
    domains = sorted(targets)
    weight = [targets[d] / sum(targets.values()) for d in domains]
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("doc_id IS NOT NULL")
    known = stage.table(domain_posteriors(texts, labels, domains, stage), "posteriors")

    k = range(len(domains))
    part = [F.col("posterior")[i] for i in k]

    def measured(rate: Column) -> tuple[np.ndarray, np.ndarray]:
        """Words per domain at these rates, and the products of posteriors over documents that are free to change."""
        free = F.when(rate >= least_rate, F.col("n_words")).otherwise(0)
        rate = F.greatest(F.lit(float(least_rate)), rate)
        sums = [F.sum(rate * F.col("n_words") * p) for p in part]
        pairs = [(i, j) for i in k for j in k if i <= j]
        sums += [F.sum(free * part[i] * part[j]) for i, j in pairs]
        found = [x or 0.0 for x in known.agg(*[s.alias(f"s{i}") for i, s in enumerate(sums)]).first()]
        answer = np.zeros((len(k), len(k)))
        for (i, j), x in zip(pairs, found[len(k):]):
            answer[i, j] = answer[j, i] = x
        return np.array(found[: len(k)]), answer

    achieved, answer = measured(F.lit(1.0))
    reachable = achieved >= 1
    total = total_words or max(*(achieved / weight), 1.0)
    wanted = np.array(weight) * total

    def rate(steps: np.ndarray) -> Column:
        return F.lit(1.0) - sum((F.lit(float(x)) * p for x, p in zip(steps, part)), F.lit(0.0))

    steps = fitted = np.zeros(len(k))
    best, since = float("inf"), 0
    while since < PATIENCE:
        error = (np.abs(achieved - wanted) / wanted)[reachable].max(initial=0.0)
        since += 1
        if error < best:
            best, fitted, since = error, steps, 0
        if error <= TOLERANCE:
            break
        steps = steps + np.linalg.pinv(answer, rcond=1e-9, hermitian=True) @ np.where(reachable, achieved - wanted, 0)
        achieved, answer = measured(rate(steps))
    if best > TOLERANCE:
        logging.getLogger(__name__).warning("targets are out of reach: a domain is %.1f%% off", 100 * best)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return known.withColumn("rate", F.greatest(F.lit(float(least_rate)), rate(fitted))).withColumn(
        "copies", (F.floor("rate") + (chance < F.col("rate") - F.floor("rate")).cast("long")).cast("int")
    )


def mix_documents(
    docs: DataFrame, labels: DataFrame, targets: Mapping[str, float], least_rate: float = 0.0, total_words: float | None = None
) -> DataFrame:
    """The rows of ``docs``, each as often as ``document_rates`` says; rows without an id stay once."""
    stage = Staging(docs.sparkSession)
    rates = document_rates(docs, labels, targets, least_rate, total_words).select("doc_id", F.col("copies").alias("_copies"))
    rates = stage.table(rates, "copies")
    return (
        docs.join(small_side(rates), "doc_id", "left")
        .where("_copies IS NULL OR _copies > 0")
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.coalesce("_copies", F.lit(1)))))
        .select(docs.columns)
    )
