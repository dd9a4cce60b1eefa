"""Exact Jaccard join of documents on word shingles, by grouped prefixes.

Two sets that overlap enough must share an element among the first few of each, in any fixed order of
elements. The order here puts shingles that very many documents share last, so common lines and passages
seldom bring unrelated documents together. Sets with the same prefix and size form one group; groups that
share a prefix element are filtered by size and by the most they can still share, then expanded to their
members, whose texts are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import connected_components
from .tokens import mix, shingle_sets, slices
from .workspace import boxed, broadcast_if_small, stored

WORDS = 5
#: Similarity in percent from which two documents link.
PERCENT = 75
#: Documents that must hold a shingle before it counts as common, and most common shingles that are kept.
COMMON_DOCUMENTS, MOST_COMMON = 16, 8_000_000
#: Part of all hashes among which common shingles are sought: enough to fill the prefix of a set in which up to
#: four in nine shingles are common.
SOUGHT = 0.45
#: Bytes of text whose shingles are counted in one task, and shingles that a task holds before it hands them on.
COUNTED_BYTES, HELD = 50_000_000, 4_000_000
#: Each set has a sketch of this many 64-bit words: one bit for each remainder of its hashes, set if an odd number
#: of them leave it. Two sketches differ in no more bits than their sets in elements.
SKETCH_WORDS = 8
#: Smallest hashes of each set that group likely copies before the complete search.
ANCHORS = 6
#: Elements before each one of a prefix that tell whether two prefixes have met already.
BEFORE = 4


def common_shingles(docs: DataFrame, words: int) -> np.ndarray:
    """Sorted hashes of the shingles that COMMON_DOCUMENTS or more documents hold.

    Hashes travel in blocks to the task that counts their range. If more than MOST_COMMON shingles are
    common, those in more documents are kept. The result orders shingles and never decides what is compared.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    ranges, end = int(size // COUNTED_BYTES + 1), np.uint64(int(SOUGHT * 2**64))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def blocks() -> pa.RecordBatch:
            hashes, n = np.unique(np.concatenate([*held, np.zeros(0, np.uint64)]), return_counts=True)
            n = np.minimum(n, 65535).astype(np.uint16)
            edges = np.searchsorted(hashes, np.linspace(0, float(end), ranges + 1)[1:-1].astype(np.uint64))
            parts = list(zip(np.split(hashes, edges), np.split(n, edges), strict=True))
            held.clear()
            return pa.RecordBatch.from_pydict(
                {
                    "range": pa.array(np.arange(ranges, dtype=np.int32)),
                    "hashes": pa.array([h.tobytes() for h, _ in parts], pa.binary()),
                    "counts": pa.array([c.tobytes() for _, c in parts], pa.binary()),
                }
            )

        for batch in batches:
            for part in slices(batch):
                held += [s[: np.searchsorted(s, end)] for s in shingle_sets(part.column("text"), words)]
                if sum(map(len, held)) > HELD:
                    yield blocks()
        yield blocks()

    def count(blocks: pa.Table) -> pa.Table:
        hashes = np.frombuffer(b"".join(blocks["hashes"].to_pylist()), np.uint64)
        order = np.argsort(hashes)
        hashes, n = hashes[order], np.frombuffer(b"".join(blocks["counts"].to_pylist()), np.uint16)[order].astype(np.int64)
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])) if len(hashes) else np.zeros(0, np.int64)
        sums = np.add.reduceat(n, starts) if len(hashes) else n
        common = sums >= COMMON_DOCUMENTS
        return pa.table({"shingle": pa.array(hashes[starts[common]].view(np.int64)), "n": pa.array(sums[common])})

    found = docs.select("text").mapInArrow(scan, "range int, hashes binary, counts binary")
    found = stored(found.groupBy("range").applyInArrow(count, "shingle long, n long"), "common")
    least = COMMON_DOCUMENTS
    while found.filter(F.col("n") >= least).count() > MOST_COMMON:
        least *= 2
    rows = found.filter(F.col("n") >= least).select("shingle").toArrow()["shingle"].to_numpy()
    return np.sort(rows.view(np.uint64))


def prefix_length(n: int) -> int:
    """Elements of a set of n that any sufficiently similar set must meet."""
    return n - -(-n * PERCENT // 100) + 1


def _sketch(hashes: np.ndarray) -> np.ndarray:
    bits = 64 * SKETCH_WORDS
    odd = np.bincount((hashes % np.uint64(bits)).astype(np.int64), minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _can_overlap(x: str, y: str) -> Column:
    """Whether two sets can reach the similarity by their sizes and sketches; true if a sketch is missing."""
    apart = sum(F.bit_count(F.col(f"sketch_{x}")[i].bitwiseXOR(F.col(f"sketch_{y}")[i])) for i in range(SKETCH_WORDS))
    total = F.col(f"n_{x}") + F.col(f"n_{y}")
    return F.coalesce((total - apart) * (100 + PERCENT) >= 2 * PERCENT * total, F.lit(True))


def _prefixes(docs: DataFrame, words: int, common: np.ndarray) -> DataFrame:
    """Per document: size and identity of its shingle set, its prefix, its smallest hashes and how many are rare.

    Rare shingles come first in the prefix, then common ones, each by hash.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), words)
                sizes = np.array([len(s) for s in sets], np.int64)
                identity, prefixes, anchors, rare, sketches = [], [], [], [], []
                for s in sets:
                    sketches.append(_sketch(s))
                    if not len(s):
                        identity.append(None)
                        prefixes.append(s.view(np.int64))
                        anchors.append(s.view(np.int64))
                        rare.append(0)
                        continue
                    identity.append(int(mix(mix(s).sum(keepdims=True) + np.uint64(len(s))).view(np.int64)[0]))
                    is_common = np.zeros(len(s), bool)
                    if len(last):
                        is_common = last[np.minimum(np.searchsorted(last, s), len(last) - 1)] == s
                    order = np.concatenate([s[~is_common], s[is_common]])
                    rare.append(int((~is_common).sum()))
                    # 48 bits are enough to meet on; the texts decide.
                    prefixes.append((order[: prefix_length(len(s))] >> np.uint64(16)).view(np.int64))
                    anchors.append(s[:ANCHORS].view(np.int64))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": part.column("doc_id"),
                        "text_key": part.column("text_key"),
                        "n": pa.array(sizes),
                        "set_id": pa.array(identity, pa.int64()),
                        "prefix": _lists(prefixes),
                        "anchors": _lists(anchors),
                        "rare": pa.array(rare, pa.int64()),
                        "sketch": _lists(sketches),
                    }
                )

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(
        scan,
        "doc_id long, text_key long, n long, set_id long, prefix array<long>, anchors array<long>, rare long, "
        "sketch array<long>",
    )


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*arrays, np.zeros(0, np.int64)])))


def _verified(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """Pairs of set identities (a, b) whose texts reach the similarity."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            row = 0
            for part in slices(batch, "text_a"):
                left, right = shingle_sets(part.column("text_a"), words), shingle_sets(part.column("text_b"), words)
                for x, y in zip(left, right, strict=True):
                    common = len(x) + len(y) - len(np.union1d(x, y))
                    keep[row] = 100 * common >= PERCENT * (len(x) + len(y) - common)
                    row += 1
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    a = texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b").mapInArrow(similar, "a long, b long")


def _meetings(elements: DataFrame) -> DataFrame:
    """Groups that share a prefix element and can be similar: group_x and group_y, rarely more than once.

    `elements` has a row for each element that several groups have: element, its place `at` in the prefix, and
    group, n, low, high (components) and sketch. Groups that share many elements need to meet at the first only.
    So they do not meet where both had another one in common just before.
    """
    earlier = Window.partitionBy("group").orderBy("at")
    elements = elements.withColumn("before", F.array(*[F.lag("element", i).over(earlier) for i in range(1, BEFORE + 1)]))
    columns = ("group", "n", "at", "low", "high", "sketch", "before")
    x, y = (elements.select("element", *[F.col(c).alias(f"{c}_{side}") for c in columns]) for side in "xy")
    apart = (F.col("low_x") != F.col("high_y")) | (F.col("high_x") != F.col("low_y"))
    close = F.least("n_x", "n_y") * 100 >= F.greatest("n_x", "n_y") * PERCENT
    # The first element that similar sets share leaves enough elements behind it in both.
    needed = F.ceil((F.col("n_x") + F.col("n_y")) * PERCENT / (100 + PERCENT))
    enough = F.least(F.col("n_x") - F.col("at_x"), F.col("n_y") - F.col("at_y")) >= needed
    first = ~F.coalesce(F.arrays_overlap("before_x", "before_y"), F.lit(False))
    met = x.join(y, "element").filter(
        (F.col("group_x") < F.col("group_y")) & close & enough & apart & first & _can_overlap("x", "y")
    )
    return met.select("group_x", "group_y")


def link_documents(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Link documents whose sets of `words`-word shingles have a Jaccard similarity of at least 0.75.

    `docs` has doc_id and text; other columns are ignored. Words are runs of non-blank bytes with A-Z in
    lower case; a text with fewer words is one shingle. Returns doc_id, n_shingles, component_id (the
    smallest doc_id that links lead to, itself included) and text_key, the hash of the text.

    Null and blank texts have no shingles and link with nothing. Repeated rows and equal texts are one set,
    so copies are never paired with each other. Rows without doc_id count as texts, but name no component.
    """
    sets = stored(_prefixes(docs, words, common_shingles(docs, words)), "sets")
    # One row for each distinct set; equal prefix and size make a group.
    distinct = sets.filter("n > 0").groupBy("set_id").agg(
        F.min("text_key").alias("text_key"), F.first("n").alias("n"), F.first(F.xxhash64("prefix", "n")).alias("group"),
        F.first("sketch").alias("sketch"),
    )
    distinct = stored(distinct, "distinct")

    # Likely copies first: sets with a smallest hash in common, each with the one that is rid of own wording most.
    # In a family of edited copies that is the original or close to it.
    anchors = sets.filter("n > 0").select("set_id", "rare", F.explode("anchors").alias("element")).distinct()
    centres = anchors.groupBy("element").agg(F.min(F.struct("rare", "set_id")).alias("centre"), F.count("*").alias("sets"))
    likely = (
        stored(anchors.join(centres.filter("sets > 1").select("element", F.col("centre.set_id").alias("a")), "element"), "likely")
        .filter("a <> set_id")
        .groupBy("a", F.col("set_id").alias("b"))
        .count()
        .filter("count > 1")
        .select("a", "b")
    )

    # The complete search: groups that share a prefix element. Most elements occur in one group and go first.
    elements = sets.filter("n > 0").select(
        F.xxhash64("prefix", "n").alias("group"), F.col("n"), F.posexplode("prefix").alias("at", "element")
    )
    repeated = elements.groupBy("element").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    repeated = stored(repeated.filter("low <> high").select("element"), "repeated")
    elements = stored(elements.join(broadcast_if_small(repeated), "element").distinct(), "elements")

    likely_sets = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    involved = elements.select("group").distinct().join(distinct, "group").select("set_id", "text_key")
    involved = involved.union(likely_sets.join(distinct, "set_id").select("set_id", "text_key"))
    # Sets of one group are candidates of each other, also if no other group meets theirs.
    crowded = distinct.groupBy("group").count().filter("count > 1").select("group")
    involved = involved.union(crowded.join(distinct, "group").select("set_id", "text_key")).distinct()
    involved = broadcast_if_small(stored(involved, "involved"))
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(involved, "text_key")
    texts = stored(texts.dropDuplicates(["set_id"]).select("set_id", "text"), "texts")

    first = stored(_verified(likely, texts, words), "links")
    near = stored(connected_components(first), "near")

    # Only groups that are not yet known to belong together are paired.
    members = distinct.select("set_id", "group", "n", "sketch").join(
        near.select(F.col("node").alias("set_id"), "component"), "set_id", "left"
    )
    component = F.coalesce("component", "set_id").alias("component")
    members = stored(members.select("set_id", "group", "n", "sketch", component), "members")
    whole = members.groupBy("group").agg(
        F.min("component").alias("low"), F.max("component").alias("high"),
        # A group of several sets has no sketch of its own; theirs decide later.
        F.when(F.count("*") == 1, F.first("sketch")).alias("sketch"),
    )
    groups = _meetings(elements.join(whole, "group")).distinct()

    def side(name: str, number: str) -> DataFrame:
        named = {"group": "group_" + name, "set_id": number, "component": "c" + name, "n": "n_" + name, "sketch": "sketch_" + name}
        return members.select(*[F.col(old).alias(new) for old, new in named.items()])

    apart = (F.col("cx") != F.col("cy")) & _can_overlap("x", "y")
    pairs = groups.join(side("x", "a"), "group_x").join(side("y", "b"), "group_y").filter(apart).select("a", "b")
    # Sets with one prefix and size are candidates of each other.
    same = side("x", "a").join(side("y", "b"), F.col("group_x") == F.col("group_y")).filter(apart & (F.col("a") < F.col("b")))
    pairs = pairs.union(same.select("a", "b"))
    second = _verified(stored(pairs, "pairs"), texts, words)

    labels = connected_components(first.union(second))
    labelled = sets.select("doc_id", "text_key", "n", "set_id").join(
        labels.withColumnRenamed("node", "set_id"), "set_id", "left"
    )
    labelled = labelled.withColumn("component", F.coalesce("component", "set_id"))
    smallest = labelled.filter("n > 0").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return labelled.join(smallest, "component", "left").select(
        "doc_id",
        F.col("n").alias("n_shingles"),
        F.coalesce("smallest", "doc_id").alias("component_id"),
        "text_key",
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Size of every document's shingle set, and the smallest doc_id of its component."""
    return link_documents(docs).drop("text_key")


def one_of_each(docs: DataFrame) -> DataFrame:
    """`docs` with one document of each component: the one with the smallest doc_id. All columns stay.

    Rows without doc_id stay, and so do documents without any word. Of rows that repeat a doc_id with the
    same text one stays.
    """
    linked = link_documents(docs).filter("n_shingles > 0 and doc_id <> component_id")
    extra = stored(linked.select(F.col("doc_id").alias("extra_id"), F.col("text_key").alias("extra_key")), "extra")
    copy_of = (F.col("id") == F.col("extra_id")) & (F.col("key") == F.col("extra_key"))
    rows = boxed(docs, id=F.col("doc_id"), key=F.xxhash64("text"))
    kept = rows.join(broadcast_if_small(extra), copy_of, "left_anti")
    if kept.groupBy("id").count().filter("count > 1 and id is not null").isEmpty():
        return kept.select("row.*")
    once = kept.filter("id is not null").dropDuplicates(["id", "key"])
    return once.union(kept.filter("id is null")).select("row.*")
