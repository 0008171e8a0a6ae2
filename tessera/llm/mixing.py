"""Mix documents to target domain weights when membership is uncertain.

A classifier trained on a labelled table gives every document a probability for
each domain. A distributed projected-gradient fit then finds a nonnegative rate
per document (how often it should be seen) such that the expected tokens of each
domain match the targets, changing the rates as little as needed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.words import hashed_words
from tessera.session import ship_package, work_dir

BUCKETS = 1 << 18  # word features
MOST_LABELLED = 8192  # labelled documents that the classifier is fitted on, taken by hash of doc_id
TELLING = 5.0  # standard errors by which a word's share in some domain must stand out to become a feature
SURE = 0.9  # probability from which a document counts as surely of the first domain, which is never thinned out
TARGETS = {"clean": 0.97, "low_quality": 0.02, "toxic": 0.01}


def _buckets(words: np.ndarray) -> np.ndarray:
    return np.unique(words >> np.uint64(64 - 18)).astype(np.int32)


def _features(texts: DataFrame) -> DataFrame:
    """``domain`` and the distinct word buckets of ``text``."""
    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hashed_words(batch.column(1))
            found = [_buckets(words[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["domain", "buckets"])

    return texts.select("domain", "text").mapInArrow(kernel, "domain string, buckets array<int>")


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def fit_domains(docs: DataFrame, labelled: DataFrame, domains: list[str], steps: int = 300) -> np.ndarray:
    """Logistic-regression weights, one row per word bucket and a last one for the intercept, one column per domain.

    ``labelled`` has ``doc_id`` and ``domain``; rows with another or no domain
    are ignored. At most ``MOST_LABELLED`` of them are used. Without labelled
    documents all domains stay equally likely.
    """
    chosen = (labelled.where(F.col("domain").isin(domains)).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_LABELLED).select("doc_id", "domain"))
    rows = _features(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).collect()
    weights = np.zeros((BUCKETS + 1, len(domains)))
    if not rows:
        return weights
    feature = np.concatenate([np.array([*r.buckets, BUCKETS], np.int64) for r in rows])
    row = np.repeat(np.arange(len(rows)), [len(r.buckets) + 1 for r in rows])
    truth = np.eye(len(domains))[[domains.index(r.domain) for r in rows]]
    seen = np.stack([np.bincount(feature, truth[row, k], BUCKETS + 1) for k in range(len(domains))], axis=1)
    share, texts = truth.mean(axis=0), seen.sum(axis=1, keepdims=True)
    telling = (np.abs(seen - texts * share) > TELLING * np.sqrt(texts * share * (1 - share) + 1)).any(axis=1)
    telling[BUCKETS] = True
    row, feature = row[telling[feature]], feature[telling[feature]]
    begins = np.flatnonzero(np.diff(row, prepend=-1))
    used, feature = np.unique(feature, return_inverse=True)
    fitted, squares = np.zeros((len(used), len(domains))), np.full((len(used), len(domains)), 1e-6)
    for _ in range(steps):  # gradient steps with a rate per weight, so that rare telling words count
        wrong = _softmax(np.add.reduceat(fitted[feature], begins)) - truth
        slope = np.stack([np.bincount(feature, wrong[row, k], len(used)) for k in range(len(domains))], axis=1) + fitted
        squares += slope * slope
        fitted -= 0.3 * slope / np.sqrt(squares)
    weights[used] = fitted
    return weights


def domain_posteriors(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words and ``posterior``, the probability of each domain."""
    shared = docs.sparkSession.sparkContext.broadcast(weights.astype(np.float32))

    def kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, first = hashed_words(batch.column(1))
            scores = np.stack([shared.value[_buckets(words[a:b])].sum(axis=0) for a, b in zip(first[:-1], first[1:], strict=True)]
                              or [shared.value[-1]]) + shared.value[-1]
            posterior = _softmax(scores.astype(np.float64))[:len(batch)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(first)), pa.array(list(posterior), pa.list_(pa.float64()))],
                                             ["doc_id", "n_words", "posterior"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(kernel, "doc_id long, n_words long, posterior array<double>")


def _rate(steps: list[np.ndarray], least: Column) -> Column:
    """The rate after all gradient steps: each lowers it by the step's price of the document's domains, never below ``least``."""
    taken = F.array(*[F.array(*[F.lit(float(x)) for x in step]) for step in steps])
    price = lambda step: sum((F.col("posterior")[k] * step[k] for k in range(1, len(steps[0]))), F.col("posterior")[0] * step[0])
    return F.aggregate(taken, F.lit(1.0), lambda rate, step: F.greatest(rate - price(step), least))


def fit_rates(scored: DataFrame, targets: list[float], total: float | None = None, most_steps: int = 30) -> DataFrame:
    """Add ``rate`` to a table with ``n_words`` and ``posterior``.

    Minimises the distance between expected domain totals and ``targets``
    (shares of ``total`` words), measured in the metric in which the totals react
    alike to every price; a full projected-gradient step is then safe and few
    are needed. By default ``total`` is what the first domain's expected words
    allow without repeating them, and documents that surely belong to that domain
    get a rate of at least 1. All rates stay 1 if there are no words.
    """
    size = len(targets)
    p, words = [F.col("posterior")[k] for k in range(size)], F.col("n_words")
    first = scored.agg(F.sum("n_words").alias("all"), *[F.sum(words * p[k]).alias(f"t{k}") for k in range(size)],
                       *[F.sum(words * p[i] * p[j]).alias(f"h{i}_{j}") for i in range(size) for j in range(size)]).first()
    if not first["all"]:
        return scored.withColumn("rate", F.lit(1.0))
    now = np.array([first[f"t{k}"] for k in range(size)])
    react = np.array([[first[f"h{i}_{j}"] for j in range(size)] for i in range(size)])
    wanted = np.array(targets) / sum(targets) * (total or now[0] / targets[0] * sum(targets))
    inverse = np.linalg.pinv(react, rcond=1e-6, hermitian=True)
    least = F.lit(0.0) if total else F.when(p[0] >= SURE, 1.0).otherwise(0.0)
    steps: list[np.ndarray] = []
    for _ in range(most_steps):
        if np.abs(now - wanted).sum() <= 1e-4 * wanted.sum():
            break
        steps.append(inverse @ (now - wanted))
        now = np.array(scored.agg(*[F.sum(words * _rate(steps, least) * p[k]) for k in range(size)]).first())
    return scored.withColumn("rate", _rate(steps, least) if steps else F.lit(1.0))


def label_domains(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``domain`` from the columns ``quality`` and ``toxic``: toxic, else low_quality, else clean."""
    return labels.where("doc_id is not null and quality is not null and toxic is not null").select("doc_id", F.expr(
        "CASE WHEN toxic = 1 THEN 'toxic' WHEN quality = 0 THEN 'low_quality' ELSE 'clean' END").alias("domain"))


def document_rates(docs: DataFrame, labelled: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, posterior (by the order of ``targets``), rate and copies.

    Copies are the rate rounded up or down, up as often as its fraction says, so
    that the copies of many documents add up to their rates. A hash of doc_id
    decides, and the same document always gets the same number.

    Takes ``doc_id`` and ``text``. Null and empty texts hold no words, so they
    get a rate from the intercept alone and weigh nothing; repeated rows count
    each; no rows give no rows.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    weights = fit_domains(docs, labelled, list(targets))
    scored = domain_posteriors(docs, weights).checkpoint()
    drawn = F.pmod(F.xxhash64(F.lit("copies"), "doc_id"), F.lit(1 << 32)) / float(1 << 32)  # uniform from 0 to 1
    return fit_rates(scored, list(targets.values())).withColumn("copies", F.floor(F.col("rate") + drawn))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate at which each document enters a mix of ``TARGETS``."""
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    rates = document_rates(docs, label_domains(labels), TARGETS)
    return rates.select("doc_id", "n_words", *[F.col("posterior")[k].alias(f"p_{d}") for k, d in enumerate(TARGETS)], "rate", "copies")


def mix_documents(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """The rows of ``docs`` as often as their rate says; rows without a doc_id appear once."""
    copies = document_rates(docs, label_domains(labels), targets).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("copies").cast("int").alias("copies"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id")).join(copies, "doc_id", "left")
    return rows.select("row", F.explode(F.array_repeat(F.lit(1), F.coalesce("copies", F.lit(1))))).select("row.*")
