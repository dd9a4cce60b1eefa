"""Hard negatives: for each anchor and positive, the closest rows of other labels within a band of scores.

Anchors are clustered by direction. Every anchor of a cluster walks one shared list of candidates, sorted by
the highest score that a candidate can reach with any unit vector of the cluster: its length times the cosine
of the angle left after the cluster's own width. An anchor stops as soon as nothing further down the list can
change its result, so that the result is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .vectors import cluster, matrix, squared_distances
from .workspace import sampled, stored

#: Anchors that fit the clusters, and anchors for each cluster.
TRAINING_ANCHORS, ANCHORS_PER_CLUSTER, MOST_CLUSTERS = 10_000, 250, 256
#: Anchors, and components of candidates, that meet in one task; larger clusters and tables are cut into blocks.
ANCHOR_BLOCK, CANDIDATE_CELLS = 1_000, 500_000
#: Candidates of a list that are scored at once.
STEP = 1_000
#: Beyond this, sums of products of whole numbers are not exact in doubles.
EXACT = 2.0**53
#: A score limit that no score reaches.
ANY = 2**62


def _directions(x: np.ndarray) -> np.ndarray:
    """Rows of whole numbers at unit length; a zero row stays zero."""
    return x / np.maximum(np.linalg.norm(x, axis=1), 1)[:, None]


def _scores(a: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact as long as they fit 64 bits."""
    if not a.size or not x.size:
        return np.zeros((len(a), len(x)), np.int64)
    reach = np.linalg.norm(a, axis=1).max() * np.linalg.norm(x, axis=1).max()
    return (a @ x.T).astype(np.int64) if reach < EXACT else a.astype(np.int64) @ x.astype(np.int64).T


class _Best:
    """The first `k` candidates by score, then number, among those with a score from `low` to `high`."""

    def __init__(self, k: int, low: int, high: int):
        self.k, self.low, self.high = k, low, high
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = max(self.low, int(self.scores[-1])) if len(self.scores) == self.k else self.low
        fits = (scores >= least) & (scores <= self.high)
        if fits.any():
            scores, ids = np.append(self.scores, scores[fits]), np.append(self.ids, ids[fits])
            first = np.lexsort((ids, -scores))[: self.k]
            self.scores, self.ids = scores[first], ids[first]

    def settled(self, bound: float) -> bool:
        """Whether no score up to `bound` can change the result. Equal scores may, by a smaller number."""
        return bound < self.low or (len(self.scores) == self.k and bound < self.scores[-1])


def _walk(k: int, same_label: bool):
    """The best `k` candidates of one block for each anchor and band, with the anchor's label or another."""

    def walk(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        found = {name: [] for name in ("anchor_id", "band", "id", "score")}
        if len(anchors) and len(candidates):
            a, x = matrix(anchors["vector"].combine_chunks()), matrix(candidates["vector"].combine_chunks())
            a_length, x_length = np.linalg.norm(a, axis=1), np.linalg.norm(x, axis=1)
            # The list: candidates by the best score that any anchor of this cluster could have per unit of length.
            a_unit, x_unit = _directions(a), _directions(x)
            centre = a_unit.sum(0)
            centre /= max(np.linalg.norm(centre), 1e-12)
            width = np.arccos(np.clip(a_unit @ centre, -1, 1)).max(initial=0)
            away = np.maximum(np.arccos(np.clip(x_unit @ centre, -1, 1)) - width, 0)
            bound = x_length * np.cos(away) * (1 + 1e-9) + 1e-6
            order = np.argsort(-bound)
            x, bound = x[order], bound[order]
            ids, labels = candidates["id"].to_numpy()[order], candidates["label"].to_numpy()[order]
            a_ids, a_labels = anchors["id"].to_numpy(), anchors["label"].to_numpy()
            bands = [[_Best(k, band["low"], band["high"]) for band in row] for row in anchors["bands"].to_pylist()]
            walking = np.arange(len(a))
            for start in range(0, len(x), STEP):
                here = slice(start, start + STEP)
                scores = _scores(a[walking], x[here])
                for i, row in zip(walking.tolist(), scores, strict=True):
                    fits = ((labels[here] == a_labels[i]) == same_label) & (ids[here] != a_ids[i])
                    for best in bands[i]:
                        best.add(row[fits], ids[here][fits])
                if start + STEP < len(x):
                    reach = a_length * bound[start + STEP] + 1e-6
                    walking = np.array([i for i in walking.tolist() if not all(b.settled(reach[i]) for b in bands[i])], np.int64)
                if not len(walking):
                    break
            for i, row in enumerate(anchors["bands"].to_pylist()):
                for band, best in zip(row, bands[i], strict=True):
                    found["anchor_id"] += [int(a_ids[i])] * len(best.ids)
                    found["band"] += [band["band"]] * len(best.ids)
                    found["id"] += best.ids.tolist()
                    found["score"] += best.scores.tolist()
        types = {"anchor_id": pa.int64(), "band": pa.int32(), "id": pa.int64(), "score": pa.int64()}
        return pa.table({name: pa.array(values, types[name]) for name, values in found.items()})

    return walk


def _in_clusters(anchors: DataFrame) -> DataFrame:
    """Anchors with the number of their cluster of directions, fitted on a sample of them."""
    sample = sampled(anchors, "id", TRAINING_ANCHORS).select("vector").toArrow()["vector"].combine_chunks()
    lengths, centres = sample.value_lengths().to_numpy(), {}
    for dims in np.unique(lengths[lengths > 0]).tolist():
        x = _directions(matrix(sample.filter(pa.array(lengths == dims))))
        centres[dims] = cluster(x, int(np.clip(len(x) // ANCHORS_PER_CLUSTER, 1, MOST_CLUSTERS)))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home = np.zeros(len(batch), np.int32)
            lengths = batch.column("vector").value_lengths().to_numpy()
            for dims in np.unique(lengths).tolist():
                if dims in centres:
                    x = _directions(matrix(batch.column("vector").filter(pa.array(lengths == dims))))
                    home[lengths == dims] = squared_distances(x, centres[dims]).argmin(1)
            yield batch.append_column("cluster", pa.array(home))

    schema = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in anchors.schema.fields)
    return anchors.mapInArrow(assign, f"{schema}, cluster int")


def _best_rows(anchors: DataFrame, candidates: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The best `k` of all candidates for each anchor and band: anchor_id, band, id, score and rank.

    The anchors of a cluster are one group, or several if there are many. Every group meets every block of
    candidates of its vector length, and the bests of the blocks, few for each anchor, are ranked together.
    """
    keys = ["dims", "cluster"]
    sizes = anchors.groupBy(*keys).agg(F.ceil(F.count("*") / ANCHOR_BLOCK).cast("int").alias("parts"))
    # Aliases tell these columns from those of the anchors when the two sides are grouped together.
    groups = sizes.select(*[F.col(c).alias(c) for c in keys], F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    cells = candidates.agg(F.coalesce(F.sum("dims"), F.lit(0))).first()[0]
    blocks = int(cells // CANDIDATE_CELLS + 1)
    spot = F.xxhash64("id")
    walkers = anchors.join(F.broadcast(sizes), keys).select(
        *keys, F.pmod(spot, "parts").cast("int").alias("part"), "id", "label", "vector", "bands",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
    )
    lists = candidates.join(F.broadcast(groups), "dims").select(
        *keys, "part", "id", "label", "vector", F.pmod(spot, F.lit(blocks)).cast("int").alias("block")
    )
    places = [*keys, "part", "block"]
    found = walkers.groupBy(*places).cogroup(lists.groupBy(*places)).applyInArrow(
        _walk(k, same_label), "anchor_id long, band int, id long, score long"
    )
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90,
    scale: int = 256,
) -> DataFrame:
    """Find the hardest negatives of every anchor for each of its positives.

    `vectors` has vec_id, label and embedding; other columns only serve `is_anchor`. Components become
    floor(scale * x), and a score is the inner product of two rows, which must fit 64 bits. An anchor's
    positives are its first `positives` other rows of the same label by score, ties by vec_id. The negatives
    of a positive are the first `negatives` rows of other labels that score `least` to `most` percent of it.
    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    Rows without vec_id or label, with a null vector or with null, infinite or undefined components take no
    part. Vectors of different lengths are never compared. A repeated vec_id counts once, by its smallest
    label and vector. Anchors without a positive or without a negative have no rows.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(numbers, lambda v: F.floor(v * scale).cast("long"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), "label", whole.alias("vector"), is_anchor.alias("is_anchor"))
    rows = rows.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*")
    rows = stored(rows.withColumn("dims", F.size("vector")), "rows")
    anchors = stored(_in_clusters(rows.filter("is_anchor").drop("is_anchor")), "anchors")

    def band(number: Column | int, low: Column | int, high: Column | int) -> Column:
        named = {"band": number, "low": low, "high": high}
        return F.struct(*[(v if isinstance(v, Column) else F.lit(v)).cast("long").alias(k) for k, v in named.items()])

    everything = F.array(band(0, -ANY, ANY))
    close = stored(_best_rows(anchors.withColumn("bands", everything), rows, positives, same_label=True), "positives")
    score = F.col("score").cast("decimal(38,0)")
    limits = band(F.col("rank"), F.ceil(score * least / 100), F.floor(score * most / 100)).alias("limits")
    bands = close.select(F.col("anchor_id").alias("id"), limits).filter("limits.low <= limits.high")
    banded = anchors.join(bands.groupBy("id").agg(F.collect_list("limits").alias("bands")), "id")
    hard = _best_rows(banded, rows, negatives, same_label=False)
    chosen = close.select("anchor_id", F.col("rank").alias("band"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return hard.join(chosen, ["anchor_id", "band"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
