"""Toxicity: a linear-chain conditional random field marks toxic words; their marginals score documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tokens import shingle_sets, slices, word_hashes
from .workspace import boxed, broadcast_if_small, sampled, stored

#: A word is a sign if its odds, relative to the average document, surely exceed this: by so many standard errors.
LEAST_ODDS, ERRORS = 8.0, 1.5
#: Labelled documents that fit the chain. Word counts use all labelled documents.
CHAIN_DOCUMENTS = 500
#: Greatest weight of keeping the state, and the number of words after which a chain with that weight has
#: forgotten a word to within double precision. Texts are scored in stretches that end that far from any sign.
MOST_STAY, REACH = 2.0, 150


@dataclass(frozen=True)
class Chain:
    """Words with their weights, and the parameters of the two-state chain (state 1 is toxic)."""

    words: np.ndarray
    weights: np.ndarray
    bias: float
    scale: float
    stay: float

    def evidence(self, hashes: np.ndarray) -> np.ndarray:
        """Weight of each word; 0 for words that say nothing."""
        if not len(self.words):
            return np.zeros(len(hashes))
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, self.weights[at], 0.0)


def is_held_out(doc_id: Column) -> Column:
    """One document in five, by its number: its label is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def marginals(score: np.ndarray, stay: float) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of state 1 at each place, and of equal states at each pair of neighbours.

    Both come from the forward-backward algorithm.

    `score` is the log-odds of state 1 at each place, and `stay` the log-weight of keeping the state.
    Messages are odds, so no product can underflow.
    """
    keep, local = float(np.exp(stay)), np.exp(np.clip(score, -30, 30)).tolist()
    n = len(local)
    forward, backward = [0.0] * n, [1.0] * n
    odds = 1.0
    for i in range(n):
        forward[i] = odds = odds * local[i]
        odds = (odds * keep + 1.0) / (odds + keep)
    odds = 1.0
    for i in range(n - 2, -1, -1):
        odds = odds * local[i + 1]
        backward[i] = odds = (odds * keep + 1.0) / (odds + keep)
    forward, backward = np.array(forward), np.array(backward)
    joint, following = forward * backward, np.array(local[1:]) * backward[1:]
    same = keep * (1 + forward[:-1] * following)
    return joint / (1 + joint), same / (same + forward[:-1] + following)


def _fit_chain(sequences: list[tuple[np.ndarray, np.ndarray]], neutral: int) -> tuple[float, float, float]:
    """Bias, scale of the evidence and transition weight that maximise the likelihood of tagged words.

    `sequences` holds the evidence and tags of all stretches with signs; `neutral` further words lie out of
    their reach, and each adds what a word amid neutral ones adds. The gradient is the tagged minus the expected
    value of each feature.
    """
    theta, step = np.array([-4.0, 1.0, 0.5]), 0.5
    places = max(sum(len(tags) for _, tags in sequences) + neutral, 1)
    for _ in range(25):
        gradient = -0.001 * places * (theta - np.array([-4.0, 1.0, 0.5]))
        p, same = marginals(np.full(2 * REACH, theta[0]), theta[2])
        gradient += neutral * np.array([-p[REACH], 0.0, 1 - same[REACH]])
        for evidence, tags in sequences:
            p, same = marginals(theta[0] + theta[1] * evidence, theta[2])
            gradient[0] += (tags - p).sum()
            gradient[1] += ((tags - p) * evidence).sum()
            gradient[2] += ((tags[1:] == tags[:-1]) - same).sum()
        theta += step * gradient / places * np.array([10.0, 1.0, 1.0])
        theta[2] = np.clip(theta[2], 0.0, MOST_STAY)
    return float(theta[0]), float(max(theta[1], 0.1)), float(theta[2])


def learn_chain(docs: DataFrame, labels: DataFrame) -> Chain:
    """Learn from documents (doc_id, text) whose row in `labels` (doc_id, toxic) is not held out.

    Words are tagged from the labels: a word tags as toxic inside a toxic document if documents with it are
    labelled toxic far more often than the average. Near copies count once, by their smallest shingle.
    """
    known = labels.filter(~is_held_out(F.col("doc_id")) & F.col("toxic").isNotNull())
    known = stored(known.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels")

    def bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, _, _, starts = word_hashes(part.column("text"), letters_only=True)
                anchors = [int(s[:1].view(np.int64)[0]) if len(s) else 0 for s in shingle_sets(part.column("text"), 5)]
                pairs = zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True)
                rows = [np.unique(words[a:b]).view(np.int64) for a, b in pairs]
                yield pa.RecordBatch.from_pydict(
                    {
                        "toxic": part.column("toxic"),
                        "anchor": pa.array(anchors, pa.int64()),
                        "words": pa.array(rows, pa.list_(pa.int64())),
                    }
                )

    labelled = docs.select("doc_id", "text").join(broadcast_if_small(known), "doc_id")
    rows = labelled.select("text", F.col("toxic").cast("int")).mapInArrow(bags, "toxic int, anchor long, words array<long>")
    one = F.min(F.struct(F.size("words").alias("n"), F.xxhash64("words").alias("key"), "toxic", "words")).alias("one")
    rows = stored(rows.groupBy("anchor").agg(one).select("one.toxic", "one.words"), "bags")
    toxic, total = rows.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    usual = (toxic + 1.0) / (total - toxic + 1.0)
    counts = (
        rows.select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    odds = F.log((F.col("toxic") + 0.5) / (F.col("clean") + 0.5) / usual)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    signs = counts.filter(odds - ERRORS * error >= float(np.log(LEAST_ODDS))).select("word", odds)
    found = sorted((np.int64(word).view(np.uint64), weight) for word, weight in signs.collect())
    words = np.array([w for w, _ in found], np.uint64)
    chain = Chain(words, np.array([x for _, x in found]), -4.0, 1.0, 0.5)
    if not len(words):
        return chain

    sample = broadcast_if_small(stored(sampled(known, "doc_id", CHAIN_DOCUMENTS), "sample"))
    texts = docs.select("doc_id", "text").join(sample, "doc_id").select(F.col("toxic").cast("int"), "text")
    tagged = texts.mapInArrow(_tagger(chain), "stretches array<array<double>>, words long, toxic int").collect()
    sequences = [(np.array(e), (np.array(e) > 0) * float(toxic)) for row, _, toxic in tagged for e in row]
    neutral = sum(n for _, n, _ in tagged) - sum(len(e) for e, _ in sequences)
    bias, scale, stay = _fit_chain(sequences, neutral)
    return Chain(chain.words, chain.weights, bias, scale, stay)


def _stretches(evidence: np.ndarray) -> list[slice]:
    """The parts of a text within reach of a weighted word; what lies outside can't change their marginals."""
    at = np.flatnonzero(evidence)
    if not len(at):
        return []
    cuts = np.flatnonzero(np.diff(at) > 2 * REACH)
    first, last = at[np.append(0, cuts + 1)], at[np.append(cuts, len(at) - 1)]
    return [slice(max(a - REACH, 0), b + REACH + 1) for a, b in zip(first.tolist(), last.tolist(), strict=True)]


def _tagger(chain: Chain):
    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, _, _, starts = word_hashes(part.column("text"), letters_only=True)
                rows = []
                for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
                    evidence = chain.evidence(words[a:b])
                    rows.append([evidence[stretch].tolist() for stretch in _stretches(evidence)])
                yield pa.RecordBatch.from_pydict(
                    {
                        "stretches": pa.array(rows, pa.list_(pa.list_(pa.float64()))),
                        "words": pa.array(np.diff(starts)),
                        "toxic": part.column("toxic"),
                    }
                )

    return tag


def score_documents(docs: DataFrame, chain: Chain) -> DataFrame:
    """Score every document with a learnt chain.

    `docs` has doc_id and text; other columns are ignored. The score is the probability that at least one
    weighted word is toxic, from the marginals of the chain over the whole text; words without a weight never raise it. Returns doc_id, text_key, score and
    `spans`: byte offsets (start, end) of the runs of words that are more likely toxic than not.

    Null and empty texts, and texts without a weighted word, score 0. Repeated rows are scored each.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, begins, lengths, starts = word_hashes(part.column("text"), letters_only=True)
                evidence = chain.evidence(words)
                scores, spans = np.zeros(len(part)), [[] for _ in range(len(part))]
                marked = np.unique(np.searchsorted(starts, np.flatnonzero(evidence), "right") - 1)
                for row in marked.tolist():
                    a, b = int(starts[row]), int(starts[row + 1])
                    p = np.zeros(b - a)
                    for stretch in _stretches(evidence[a:b]):
                        p[stretch] = marginals(chain.bias + chain.scale * evidence[a:b][stretch], chain.stay)[0]
                    signs = np.minimum(p[evidence[a:b] != 0], 1 - 1e-12)
                    scores[row] = -np.expm1(np.log1p(-signs).sum())
                    for i in (np.flatnonzero(p >= 0.5) + a).tolist():
                        span, last = (int(begins[i]), int(begins[i] + lengths[i])), spans[row][-1:]
                        if last and i - last[0][2] == 1:
                            spans[row][-1] = (last[0][0], span[1], i)
                        else:
                            spans[row].append((*span, i))
                found = [[{"start": s, "end": e} for s, e, _ in row] for row in spans]
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "text_key": part.column("text_key"),
                        "score": pa.array(scores),
                        "spans": pa.array(found, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(
        scan, "doc_id long, text_key long, score double, spans array<struct<start:long,end:long>>"
    )


def toxicity_report(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score of every document, with a chain learnt from the labels that are not held out."""
    scored = score_documents(docs, learn_chain(docs, labels))
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans",
    )


def without_toxic(docs: DataFrame, labels: DataFrame, all_docs: DataFrame) -> DataFrame:
    """`docs` without those that score 0.5 or more; the chain is learnt from `all_docs`. All columns stay.

    Null and empty texts stay. Rows with equal texts share their fate.
    """
    scored = score_documents(docs, learn_chain(all_docs, labels))
    toxic = stored(scored.filter("score >= 0.5").select(F.col("text_key").alias("toxic_key")).distinct(), "toxic")
    kept = boxed(docs, key=F.xxhash64("text")).join(broadcast_if_small(toxic), F.col("key") == F.col("toxic_key"), "left_anti")
    return kept.select("row.*")
