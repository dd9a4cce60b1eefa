"""K-d tree sharding: documents cut into shards of near equal bytes along their metadata.

The tree splits at weighted medians along the widest metadata dimension. A median is found by
refining histograms, so each step sends a few rows per tree node to the driver and never sorts a
node's documents in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .workspace import stored

ROW_OVERHEAD = 16
#: A group of equal texts stays whole up to this share of a shard; beyond it, it may be cut.
WHOLE_GROUP_SHARE = 0.1
#: Rows numbered in one window when slots are given out.
ROWS_PER_CHUNK = 100_000

#: A position is one long: the coordinate, then a hash of the text, then the piece of a cut group.
COORD_BITS, HASH_BITS, PIECE_BITS = 24, 24, 14
#: Histogram steps: each looks at 16 further bits, and the last at the remaining 14.
SHIFTS = (46, 30, 14, 0)

TEXT_KEY = ["text_hash", "size", "text_crc32"]


@dataclass
class Node:
    """A tree node that still has to hold `leaves` shards, from number `first`."""

    leaves: int
    first: int
    dim: int | None = None
    cut: int | None = None
    left: Node | None = None
    right: Node | None = None


def _walk(node: Node, leaf) -> Column:
    """The tree as one nested condition over the positions p0, p1, ..."""
    if node.cut is None:
        return leaf(node)
    return F.when(F.col(f"p{node.dim}") < F.lit(node.cut), _walk(node.left, leaf)).otherwise(_walk(node.right, leaf))


def _open_nodes(node: Node) -> list[Node]:
    if node.cut is not None:
        return _open_nodes(node.left) + _open_nodes(node.right)
    return [node] if node.leaves > 1 else []


def _split_level(units: DataFrame, root: Node, dims: int) -> None:
    """Give every open node its dimension and its cut."""
    nodes = {n.first: n for n in _open_nodes(root)}
    at = units.withColumn("node", _walk(root, lambda n: F.lit(n.first if n.leaves > 1 else None).cast("int")))
    at = at.filter("node is not null")
    spread = [
        (F.max(F.shiftrightunsigned(f"p{d}", 38)) - F.min(F.shiftrightunsigned(f"p{d}", 38))).alias(f"w{d}")
        for d in range(dims)
    ]
    target, before, prefix = {}, {}, {}
    for row in at.groupBy("node").agg(F.sum("bytes").alias("bytes"), *spread).collect():
        node = nodes[row["node"]]
        node.dim = max(range(dims), key=lambda d: row[f"w{d}"])
        target[node.first] = row["bytes"] * (node.leaves // 2) / node.leaves
        before[node.first], prefix[node.first] = 0, 0
    for first in set(nodes) - set(target):  # a node without any document
        nodes[first].dim, target[first], before[first], prefix[first] = 0, 0, 0, 0

    position = F.coalesce(*[F.when(F.col("node") == f, F.col(f"p{n.dim}")) for f, n in nodes.items()])
    at = at.select("node", "bytes", position.alias("position"))
    above = None
    over = Window.partitionBy("node").orderBy("bucket")
    last = {}
    for shift in SHIFTS:
        inside = at
        if above is not None:
            same = [
                (F.col("node") == f) & (F.shiftrightunsigned("position", above) == F.lit(p)) for f, p in prefix.items()
            ]
            condition = same[0]
            for other in same[1:]:
                condition = condition | other
            inside = at.filter(condition)
        buckets = inside.groupBy("node", F.shiftrightunsigned("position", shift).alias("bucket")).agg(
            F.sum("bytes").alias("bytes"), F.count("*").alias("units")
        )
        need = F.coalesce(*[F.when(F.col("node") == f, F.lit(float(target[f] - before[f]))) for f in target])
        reached = (
            buckets.withColumn("upto", F.sum("bytes").over(over))
            .filter(F.col("upto") >= need)
            .groupBy("node")
            .agg(F.min(F.struct("bucket", "upto", "bytes", "units")).alias("b"))
        )
        open_medians = False
        for row in reached.collect():
            first, b = row["node"], row["b"]
            before[first] += b["upto"] - b["bytes"]
            prefix[first] = b["bucket"]
            last[first] = (b["bucket"], shift, b["bytes"])
            if b["units"] > 1:
                open_medians = True
        above = shift
        if not open_medians:
            break
    for first, node in nodes.items():
        bucket, shift, size = last.get(first, (0, 0, 0))
        # The bucket that holds the median goes to the side that leaves the smaller error.
        to_left = target[first] - before[first] >= size / 2
        node.cut = (bucket + to_left) << shift
        half = node.leaves // 2
        node.left, node.right = Node(half, first), Node(node.leaves - half, first + half)


def _positions(units: DataFrame, coordinates: list[str]) -> DataFrame:
    """Scale every coordinate to the same range over all units, so that widths can be compared."""
    ends = units.agg(
        *[F.min(c).cast("double").alias(f"lo_{c}") for c in coordinates],
        *[F.max(c).cast("double").alias(f"hi_{c}") for c in coordinates],
    ).first()
    top = (1 << COORD_BITS) - 1
    tie = F.shiftleft(F.col("text_hash").bitwiseAND((1 << HASH_BITS) - 1), PIECE_BITS) + F.col("piece")
    out = []
    for d, c in enumerate(coordinates):
        lo, hi = ends[f"lo_{c}"] or 0.0, ends[f"hi_{c}"] or 0.0
        scaled = F.floor((F.col(c) - F.lit(lo)) * F.lit(top / (hi - lo) if hi > lo else 0.0)).cast("long")
        bounded = F.least(F.greatest(F.coalesce(scaled, F.lit(0)), F.lit(0)), F.lit(top)).cast("long")
        out.append((F.shiftleft(bounded, HASH_BITS + PIECE_BITS) + tie).alias(f"p{d}"))
    return units.select(*TEXT_KEY, "piece", "bytes", *out)


def shard_documents(docs: DataFrame, shards: int = 40) -> DataFrame:
    """Put every document into one of `shards` shards of near equal bytes.

    `docs` has doc_id, text, lang and source; other columns are ignored. A document counts the UTF-8 bytes
    of its text plus 16. Returns doc_id, size, text_crc32, shard and slot (0, 1, ... within each shard).

    The dimensions are document size, document number, source and language. Equal texts share one place in
    the tree and so one shard, unless the group is larger than a tenth of a shard: then a cut may pass
    through it. A null text counts as an empty one; null metadata sorts first; repeated rows are separate
    documents with a slot each; an empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.coalesce(F.crc32(F.col("source").cast("string").cast("binary")), F.lit(0)).alias("source_code"),
            F.coalesce(F.crc32(F.col("lang").cast("string").cast("binary")), F.lit(0)).alias("lang_code"),
        ),
        "documents",
    )
    total = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    whole = max(1.0, total / shards * WHOLE_GROUP_SHARE)

    # At most shards / WHOLE_GROUP_SHARE groups can be this large, so the table is safe to broadcast.
    large = (
        rows.groupBy(*TEXT_KEY)
        .agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        .filter((F.col("n") > 1) & (F.col("bytes") > whole))
        .select(*TEXT_KEY, F.ceil(F.col("bytes") * 4 / F.lit(whole)).alias("pieces"))
    )
    rows = rows.join(F.broadcast(large), TEXT_KEY, "left").withColumn(
        "piece", F.coalesce(F.pmod(F.xxhash64("doc_id", "source_code", "lang_code"), F.col("pieces")), F.lit(0))
    )
    units = rows.groupBy(*TEXT_KEY, "piece").agg(
        F.sum("size").alias("bytes"),
        F.log2(F.first("size")).alias("log_size"),
        F.min("doc_id").alias("number"),
        F.min("source_code").alias("source_code"),
        F.min("lang_code").alias("lang_code"),
    )
    coordinates = ["log_size", "number", "source_code", "lang_code"]
    units = stored(_positions(stored(units, "units"), coordinates), "positions")

    root = Node(shards, 0)
    while _open_nodes(root):
        _split_level(units, root, len(coordinates))
    homes = units.select(*TEXT_KEY, "piece", _walk(root, lambda n: F.lit(n.first)).alias("shard"))
    placed = rows.join(homes, [*TEXT_KEY, "piece"]).select("doc_id", "size", "text_crc32", "shard")
    return number_rows(stored(placed, "placed"), rows.count())


def number_rows(placed: DataFrame, n_rows: int) -> DataFrame:
    """Add `slot`, gapless from 0 within each shard, without sorting a whole shard in one task."""
    chunks = n_rows // ROWS_PER_CHUNK + 1
    placed = placed.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("shard", "chunk")
        .count()
        .select("shard", "chunk", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"))
    )
    within = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "chunk"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place")).cast("long").alias("slot"))
    )


def shard_report(docs: DataFrame, shards: int = 40) -> DataFrame:
    """The shard of every document, with the law that the shards keep: near equal bytes."""
    return shard_documents(docs, shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
