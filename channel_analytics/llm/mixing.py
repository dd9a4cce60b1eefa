"""Mixing to target weights: rates at which documents are taken, so that each domain gets its share of tokens.

Domains are soft: a classifier learnt from labelled documents gives every document a probability for each
domain, and a document's tokens count for all domains in these proportions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import slices, text_bytes, word_hashes
from .workspace import boxed, broadcast_if_small, sampled, stored

#: Labelled documents that fit the classifier, picked by a hash of their number.
TRAINING_DOCUMENTS = 4_000
BUCKETS = 512
#: Steps of the rate fit; it ends earlier once all shares are met.
STEPS = 30
TOLERANCE = 1e-6

#: Share of tokens for each value of the quality label.
QUALITY_TARGETS = {"1": 0.9, "0": 0.1}


@dataclass(frozen=True)
class Classifier:
    """Softmax regression on word buckets and on the shape of a text."""

    domains: list[str]
    centre: np.ndarray
    width: np.ndarray
    weights: np.ndarray

    def posteriors(self, features: np.ndarray) -> np.ndarray:
        scores = ((features - self.centre) / self.width) @ self.weights[1:] + self.weights[0]
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text: shares of its words in each hash bucket with figures of its shape, and its number of words."""
    words, _, lengths, starts = word_hashes(texts)
    data, offsets = text_bytes(texts)
    rows, n = len(texts), np.diff(starts)
    owner = np.repeat(np.arange(rows), n)
    counts = np.bincount(owner * BUCKETS + (words % np.uint64(BUCKETS)).astype(np.int64), minlength=rows * BUCKETS)
    share = np.sqrt(counts.reshape(rows, BUCKETS) / np.maximum(n, 1)[:, None])

    def portion(mask: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(mask)])
        return np.diff(upto[offsets]) / np.maximum(np.diff(offsets), 1)

    upper = (data >= ord("A")) & (data <= ord("Z"))
    lower = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    digit = (data >= ord("0")) & (data <= ord("9"))
    distinct = [len(np.unique(words[a:b])) for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)]
    shape = [
        portion(upper),
        portion(digit),
        portion(data == 0x0A),
        portion(~(upper | lower | digit) & (data > 0x20)),
        np.bincount(owner, lengths, rows) / np.maximum(n, 1),
        np.array(distinct) / np.maximum(n, 1),
        share.max(1),
        np.log1p(n),
    ]
    return np.column_stack([share, *shape]), n


def fit_classifier(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Fit on about TRAINING_DOCUMENTS rows of `labels` (doc_id, domain as text) with a document in `docs`."""
    known = labels.filter("domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
    known = broadcast_if_small(stored(known, "labels"))
    # The rows are chosen by their labels alone; only the texts of those are read.
    known = sampled(known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi"), "doc_id", TRAINING_DOCUMENTS)
    sample = docs.select("doc_id", "text").join(broadcast_if_small(stored(known, "sample")), "doc_id")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = text_features(part.column("text"))[0].astype(np.float32)
                packed = pa.array([row.tobytes() for row in rows], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("domain"), packed], ["domain", "features"])

    rows = sample.select("domain", "text").mapInArrow(measure, "domain string, features binary")
    rows = rows.collect()
    domains = sorted({row["domain"] for row in rows}) or ["all"]
    x = np.array([np.frombuffer(row["features"], np.float32) for row in rows]).reshape(len(rows), BUCKETS + 8)
    y = np.array([[row["domain"] == d for d in domains] for row in rows], float).reshape(len(rows), len(domains))
    centre = x.mean(0) if len(rows) else np.zeros(BUCKETS + 8)
    width = x.std(0) + 1e-3 if len(rows) else np.ones(BUCKETS + 8)
    weights = np.zeros((1 + BUCKETS + 8, len(domains)))
    model = Classifier(domains, centre, width, weights)
    scaled = np.column_stack([np.ones(len(rows)), (x - centre) / width])
    moment = np.zeros_like(weights)
    for _ in range(200 if len(domains) > 1 else 0):
        error = scaled.T @ (y - model.posteriors(x)) / len(rows) - 0.01 * weights
        moment = 0.9 * moment + error
        weights += 0.02 * moment
    return model


def membership(docs: DataFrame, model: Classifier) -> DataFrame:
    """Tokens (words) of every document and its probabilities p0, p1, ... for the classifier's domains."""
    names = [f"p{i}" for i in range(len(model.domains))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features, tokens = text_features(part.column("text"))
                p = model.posteriors(features)
                columns = [part.column("doc_id"), part.column("text_key"), pa.array(tokens, pa.int64())]
                yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, p.T)], ["doc_id", "text_key", "tokens", *names])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    schema = "doc_id long, text_key long, tokens long, " + ", ".join(f"{name} double" for name in names)
    return rows.mapInArrow(measure, schema)


def _rate(step: np.ndarray) -> Column:
    """Every step moves a document's rate along its own probabilities, and a rate never falls below 0."""
    moved = F.lit(1.0)
    for i, value in enumerate(step.tolist()):
        moved = moved + F.col(f"p{i}") * F.lit(value)
    return F.greatest(moved, F.lit(0.0))


def fit_rates(members: DataFrame, shares: np.ndarray) -> np.ndarray:
    """Least-squares fit of nonnegative rates to the domains' token targets, by projected gradient steps.

    The gradient of a document's rate depends only on its probabilities, so the state of the fit is one number
    for each domain. A step is one aggregation over all documents; it is scaled by the curvature, which the
    same aggregation gives. The total is the largest that needs no domain more often than it is there.
    """
    k = len(shares)
    tokens, p = F.col("tokens"), [F.col(f"p{i}") for i in range(k)]
    there = np.array([x or 0.0 for x in members.agg(*[F.sum(tokens * p[i]) for i in range(k)]).first()])
    shares = np.where(there > 0, shares, 0.0)
    if not shares.sum():
        return np.zeros(k)
    shares = shares / shares.sum()
    target = shares * np.min(there[shares > 0] / shares[shares > 0])
    step = np.zeros(k)
    for _ in range(STEPS):
        rate = _rate(step)
        moving = F.when(rate > 0, tokens).otherwise(0)
        sums = [F.sum(tokens * p[i] * rate) for i in range(k)]
        curve = [F.sum(moving * p[i] * p[j]) for i in range(k) for j in range(k)]
        row = np.array(members.agg(*sums, *curve).first(), float)
        missing = target - row[:k]
        if np.abs(missing).max() <= TOLERANCE * target.sum():
            break
        step = step + np.linalg.lstsq(row[k:].reshape(k, k), missing, rcond=1e-9)[0]
    return step


def mixing_rates(docs: DataFrame, labels: DataFrame, targets: dict[str, float], known: DataFrame | None = None) -> DataFrame:
    """The rate at which each document should be taken for the domains to reach their target shares of tokens.

    `docs` has doc_id and text; `labels` has doc_id and domain (text) for some documents of `known` (by default
    of `docs`). `targets` gives each domain's share; domains without tokens are left out. Returns doc_id,
    text_key, tokens, p0, p1, ... (probabilities of the domains in text order) and rate.

    Null and empty texts have no tokens and get the rate of their probabilities like any other. Repeated rows
    are rated each. Without labels all documents form one domain and keep the rate 1.
    """
    model = fit_classifier(docs if known is None else known, labels)
    members = stored(membership(docs, model), "members")
    shares = np.array([targets.get(domain, 0.0) for domain in model.domains])
    return members.withColumn("rate", _rate(fit_rates(members, shares)))


def quality_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates of all documents for the quality targets, with the probability of good quality."""
    labels = labels.select("doc_id", F.col("quality").cast("string").alias("domain"))
    return mixing_rates(docs, labels, QUALITY_TARGETS).drop("text_key")


def mixed(docs: DataFrame, labels: DataFrame, known: DataFrame) -> DataFrame:
    """`docs` taken at their rates: whole parts as copies, fractions by a hash that is the same in every run.

    Null and empty texts are taken like any other, and so is each of several repeated rows.
    """
    labels = labels.select("doc_id", F.col("quality").cast("string").alias("domain"))
    rated = mixing_rates(docs, labels, QUALITY_TARGETS, known)
    chance = F.pmod(F.xxhash64("doc_id", "text_key", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    taken = rated.select(
        F.col("doc_id").alias("rated_id"),
        F.col("text_key").alias("rated_key"),
        F.floor(F.col("rate") + chance).cast("int").alias("copies"),
    ).distinct()
    same = F.col("id").eqNullSafe(F.col("rated_id")) & (F.col("key") == F.col("rated_key"))
    rows = boxed(docs, id=F.col("doc_id").cast("long"), key=F.xxhash64("text"))
    joined = rows.join(broadcast_if_small(stored(taken.filter("copies > 0"), "taken")), same)
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
