"""Near duplicates among embeddings: inverted lists, residual product codes and an exact cosine at the end.

The lists and codes are fitted on a bounded sample, and every vector is indexed. A vector visits the other lists
whose border is near enough to hold a neighbour. How near that is, is measured: some vectors are compared with all
others, and the distance is taken at which nearly all of them keep every neighbour. Within a list, the angle to a
vector's code and the angle of its coding error bound the true angle, so that no pair is lost before the cosine is
computed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected_components
from .vectors import cluster, matrix, squared_distances, unit
from .workspace import broadcast_if_small, sampled, stored

LEAST_COSINE = 0.9
#: Vectors that fit the lists and codes, picked by a hash of their number.
TRAINING_VECTORS = 10_000
#: The number of lists grows with the table, up to a bound. Up to twice LIST_VECTORS there is one list: all pairs.
LIST_VECTORS, MOST_LISTS, CODES, PARTS = 2_000, 1_000, 64, 8
#: Vectors compared with all others to measure how far neighbours lie behind borders, and the share of them
#: that has to keep every neighbour.
MEASURED_VECTORS, KEPT_SHARE = 1_000, 0.998
#: With fewer measured vectors that have a neighbour, made-up neighbours at the least cosine are measured instead.
LEAST_MEASURED = 50
#: Numbers in the vectors of a list that meet in one task. Larger lists are cut into blocks.
BLOCK_NUMBERS = 2_000_000


@dataclass(frozen=True)
class Index:
    centres: np.ndarray
    codebooks: list[np.ndarray]

    def homes(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """List of each vector, and how far behind the border of its list every other list begins."""
        far = squared_distances(x, self.centres)
        home = far.argmin(1)
        apart = np.sqrt(squared_distances(self.centres, self.centres))
        border = (far - far[np.arange(len(x)), home, None]) / np.maximum(2 * apart[home], 1e-12)
        return home, border

    def decoded(self, x: np.ndarray, centre: np.ndarray) -> np.ndarray:
        """What the codes keep of the vectors of one list."""
        edges = np.linspace(0, x.shape[1], len(self.codebooks) + 1).astype(int)
        rest = [x[:, a:b] - centre[a:b] for a, b in zip(edges[:-1], edges[1:], strict=True)]
        parts = [book[squared_distances(r, book).argmin(1)] for r, book in zip(rest, self.codebooks, strict=True)]
        return centre + np.hstack(parts)


def fit_index(x: np.ndarray, lists: int) -> Index:
    """Lists on the vectors, codes on what is left after subtracting a vector's list centre."""
    centres = cluster(x, lists)
    rest = x - centres[squared_distances(x, centres).argmin(1)]
    edges = np.linspace(0, x.shape[1], min(PARTS, x.shape[1]) + 1).astype(int)
    return Index(centres, [cluster(rest[:, a:b], CODES) for a, b in zip(edges[:-1], edges[1:], strict=True)])


def _index_of(indexes: dict[int, Index], dims: int) -> Index:
    """The index for vectors of a length; one list around zero for a length that the sample lacks."""
    return indexes.get(dims) or fit_index(np.zeros((1, dims)), 1)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with vectors of one length."""
    for batch in batches:
        lengths = batch.column("embedding").value_lengths().to_numpy()
        for dims in np.unique(lengths).tolist():
            rows = batch.filter(pa.array(lengths == dims))
            yield from (rows.slice(start, 2_000) for start in range(0, len(rows), 2_000))


def _behind(homes: tuple[np.ndarray, np.ndarray], others: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """How far each vector has to look behind borders to meet its partner. The one of the lower list looks."""
    (home, border), (other_home, other_border), row = homes, others, np.arange(len(homes[0]))
    there, back = border[row, other_home], other_border[row, home]
    return np.where(home == other_home, 0.0, np.where(home < other_home, there, back))


def _measure(index: Index, ids: np.ndarray, x: np.ndarray):
    """For the vectors `x`, how far behind borders their neighbours in the table lie at most."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        home, border = index.homes(x)
        for part in _alike(batches):
            y = unit(matrix(part.column("embedding")))
            if y.shape[1] != x.shape[1]:
                continue
            a, b = np.nonzero(x @ y.T >= LEAST_COSINE)
            other = ids[a] != part.column("id").to_numpy()[b]
            a, b = a[other], b[other]
            far = np.full(len(x), -1.0)
            other_home, other_border = index.homes(y)
            for s in range(0, len(a), 10_000):
                i, j = a[s : s + 10_000], b[s : s + 10_000]
                np.maximum.at(far, i, _behind((home[i], border[i]), (other_home[j], other_border[j])))
            met = np.flatnonzero(far >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(ids[met]), pa.array(far[met])], ["id", "far"])

    return measure


def _reach(classes: DataFrame, index: Index, ids: np.ndarray, x: np.ndarray) -> float:
    """How far behind the border of its list a vector has to look for neighbours."""
    if len(index.centres) == 1:
        return 0.0
    some = slice(0, MEASURED_VECTORS)
    found = classes.select("id", "embedding").mapInArrow(_measure(index, ids[some], x[some]), "id long, far double")
    far = np.array([r.far for r in found.groupBy("id").agg(F.max("far").alias("far")).collect()])
    if len(far) < LEAST_MEASURED:
        # Neighbours that differ from a vector in the way in which the vectors differ from each other.
        away = np.roll(x, 1, axis=0)
        away = away - (away * x).sum(1, keepdims=True) * x
        away /= np.maximum(np.sqrt((away * away).sum(1, keepdims=True)), 1e-12)
        near = LEAST_COSINE * x + np.sqrt(1 - LEAST_COSINE**2) * away
        far = _behind(index.homes(x), index.homes(near))
    return float(np.quantile(far, KEPT_SHARE)) + 1e-6


def _assigner(indexes: dict[int, Index], reaches: dict[int, float]):
    """Rows of each vector for its own list (home) and for every higher list that can hold a neighbour."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _alike(batches):
            x = unit(matrix(part.column("embedding")))
            home, border = _index_of(indexes, x.shape[1]).homes(x)
            near = (border <= reaches.get(x.shape[1], 0.0)) & (np.arange(border.shape[1]) > home[:, None])
            near[np.arange(len(x)), home] = True
            row, lists = np.nonzero(near)
            taken = part.take(pa.array(row))
            arrays = [pa.array(lists.astype(np.int32)), pa.array(lists == home[row])]
            yield pa.RecordBatch.from_arrays(
                [*arrays, taken.column("id"), taken.column("copies"), taken.column("embedding")],
                ["list", "home", "id", "copies", "embedding"],
            )

    return assign


def _compare(indexes: dict[int, Index]):
    """Where two blocks of a list meet: links of every vector, and one link to join each group.

    The members of the first block are compared with all other vectors, and with each other where the block
    meets itself. Vectors of other lists meet each block once.
    """

    def compare(table: pa.Table) -> pa.Table:
        low, high = table.column("low")[0].as_py(), table.column("high")[0].as_py()
        ids, copies = table.column("id").to_numpy(), table.column("copies").to_numpy()
        x = unit(matrix(table.column("embedding").combine_chunks()))
        index = _index_of(indexes, x.shape[1])
        first = table.column("block").to_numpy() == low
        members, seekers = np.flatnonzero(first), np.arange(len(x)) if low == high else np.flatnonzero(~first)
        links, edges = np.zeros(len(ids), np.int64), [np.zeros((0, 2), int)]
        if len(members):
            y = x[members]
            code = index.decoded(y, index.centres[table.column("list")[0].as_py()])
            code /= np.maximum(np.sqrt((code * code).sum(1, keepdims=True)), 1e-12)
            error = np.arccos(np.clip((code * y).sum(1), -1, 1))
            least = np.cos(np.minimum(np.arccos(LEAST_COSINE) + error, np.pi)) - 1e-6
            for a in range(0, len(seekers), 500):
                rows = seekers[a : a + 500]
                for b in range(0, len(members), 4_000):
                    q, m = np.nonzero(x[rows] @ code[b : b + 4_000].T >= least[b : b + 4_000])
                    q, m = rows[q], members[m + b]
                    cosine = np.concatenate(
                        [np.einsum("ij,ij->i", x[q[c : c + 50_000]], x[m[c : c + 50_000]]) for c in range(0, len(q), 50_000)]
                        or [np.zeros(0)]
                    )
                    keep = (cosine >= LEAST_COSINE) & (q != m)
                    q, m = q[keep], m[keep]
                    np.add.at(links, q, copies[m])
                    guest = ~first[q]
                    np.add.at(links, m[guest], copies[q[guest]])
                    edges.append(_forest(np.column_stack([q, m]), len(ids)))
        pairs = _forest(np.concatenate(edges), len(ids))
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "id": pa.array(np.concatenate([ids[linked], ids[pairs[:, 0]]])),
                "links": pa.array(np.concatenate([links[linked], np.zeros(len(pairs), np.int64)])),
                "other": pa.array(np.concatenate([ids[linked], ids[pairs[:, 1]]])),
            }
        )

    return compare


def _forest(edges: np.ndarray, n: int) -> np.ndarray:
    """One link from each linked node to the lowest node of its group: the same groups with fewer links."""
    low = np.arange(n)
    while len(edges):
        before = low.copy()
        least = np.minimum(low[edges[:, 0]], low[edges[:, 1]])
        np.minimum.at(low, edges[:, 0], least)
        np.minimum.at(low, edges[:, 1], least)
        low = low[low]
        if (low == before).all():
            break
    node = np.flatnonzero(low != np.arange(n))
    return np.column_stack([node, low[node]])


def link_embeddings(vectors: DataFrame) -> DataFrame:
    """Link all vectors with a cosine of at least 0.9.

    `vectors` has vec_id and embedding; other columns are ignored. Returns vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reached by links, itself included) and kept (vec_id is that
    smallest one). Vectors that are equal count as one while links are sought.

    In large tables a few links can be missed, as vectors look only into lists near them.

    Null, empty and zero vectors, and those with null, infinite or undefined components, link with nothing.
    Vectors of different lengths are never compared. Repeated rows link.
    """
    numbers = F.col("embedding").cast("array<double>")
    sound = F.coalesce(
        F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        & F.exists(numbers, lambda v: v != 0),
        F.lit(False),
    )
    # Short numbers stay short where vectors are stored and sent.
    short = vectors.schema["embedding"].dataType == T.ArrayType(T.FloatType(), True)
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        (F.col("embedding") if short else numbers).alias("embedding"),
        F.when(sound, F.xxhash64(numbers)).alias("same"),
    )
    keys = stored(rows.select("vec_id", "same"), "keys")
    sets = keys.filter("same is not null").groupBy("same").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"))
    sets = stored(sets.filter("id is not null"), "sets")
    # Only vectors that occur more than once need a choice among their rows.
    several = broadcast_if_small(stored(sets.filter("copies > 1"), "several"))
    once = rows.filter("same is not null and vec_id is not null").join(several.select("same"), "same", "left_anti")
    chosen = rows.join(several, "same").filter("vec_id = id").dropDuplicates(["same"])
    classes = once.select(F.col("vec_id").alias("id"), F.lit(1).cast("long").alias("copies"), "embedding")
    classes = stored(classes.union(chosen.select("id", "copies", "embedding")), "classes")

    sample = sampled(classes, "id", TRAINING_VECTORS).select("id", "embedding").toArrow().combine_chunks()
    lengths = sample["embedding"].combine_chunks().value_lengths().to_numpy()
    total, indexes, reaches = classes.count(), {}, {}
    for dims in np.unique(lengths).tolist():
        part = sample.filter(pa.array(lengths == dims)).combine_chunks()
        x = unit(matrix(part["embedding"].combine_chunks()))
        expected = total * len(x) / len(lengths)
        indexes[dims] = fit_index(x, int(np.clip(expected // LIST_VECTORS, 1, MOST_LISTS)))
        reaches[dims] = _reach(classes, indexes[dims], part["id"].to_numpy(), x)
    kind = classes.schema["embedding"].dataType.simpleString()
    probes = classes.mapInArrow(
        _assigner(indexes, reaches), f"list int, home boolean, id long, copies long, embedding {kind}"
    ).withColumn("dims", F.size("embedding"))
    sizes = probes.filter("home").groupBy("dims", "list").agg(
        F.ceil(F.count("*") * F.col("dims") / BLOCK_NUMBERS).cast("int").alias("blocks")
    )
    # Blocks of a list meet in pairs, each also itself. Vectors of other lists join where a block meets itself.
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    block = F.when(F.col("home"), F.pmod(F.xxhash64("id"), "blocks").cast("int")).otherwise(-1)
    placed = probes.join(F.broadcast(stored(sizes, "sizes")), ["dims", "list"]).withColumn("block", block)
    placed = placed.select("dims", "list", "id", "copies", "embedding", "block", F.explode(every).alias("with")).select(
        "*",
        F.when(F.col("block") < 0, F.col("with")).otherwise(F.least("block", "with")).alias("low"),
        F.greatest("block", "with").alias("high"),
    ).drop("with")
    met = placed.groupBy("dims", "list", "low", "high").applyInArrow(_compare(indexes), "id long, links long, other long")
    found = stored(met, "links")
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    known = sets.join(links, "id", "left").join(groups.withColumnRenamed("node", "id"), "id", "left")
    return keys.join(known, "same", "left").select(
        "vec_id",
        F.coalesce(F.col("links") + F.col("copies") - 1, F.col("copies") - 1, F.lit(0)).alias("n_links"),
        F.coalesce("component", "id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component", "id", "vec_id"), F.lit(True)).alias("kept"),
    )
