"""Repeated passages: remove every byte that lies in a 200-byte string which also starts elsewhere.

Equal strings choose the same anchor: the place of their smallest hash of a few bytes. So only strings around
equal anchors have to be compared. Neighbouring strings with one anchor form a stretch, and stretches that are
equal as a whole are repeated as a whole. Those that differ somewhere are compared in blocks of a few strings:
the bytes that all strings of a block share decide which blocks meet, and the few bytes around them which strings
are equal. Texts are read again where they are needed, and only the last step brings them together with their cuts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import mix, powers, slices, text_bytes
from .workspace import stored

LENGTH = 200
#: Bytes hashed at every place to choose anchors.
GRAM = 32
#: Places at which an anchor can lie in a string.
PLACES = LENGTH - GRAM + 1
#: Strings of a block; five blocks hold all places.
BLOCK = 34
#: Bytes of text hashed at once: the arrays then stay in a processor's cache.
HASHED_BYTES = 200_000
#: Bits that tell which stretches are compared in blocks. If two share a bit, one may be compared without need.
MARKS = 1 << 27
#: A cut is one number: its first byte times this, plus its length.
CUT = 1 << 10


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of `width` values."""
    n, span = len(values) - width + 1, 1
    while span * 2 <= width:
        values = np.minimum(values[: len(values) - span], values[span:])
        span *= 2
    return np.minimum(values[:n], values[width - span : width - span + n])


@dataclass
class Stretches:
    """Runs of neighbouring 200-byte strings with one anchor, in the texts of one slice.

    `row` is the text of each stretch; `first`, `end` (of the starts of its strings) and `anchor` are places in
    `data`, all texts in a row; `gram` is the anchor's hash, `shape` one of the whole stretch and its place.
    """

    data: np.ndarray
    upto: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    first: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    gram: np.ndarray
    shape: np.ndarray

    def hashes(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Hash of the bytes between places of `data`."""
        return mix((self.upto[stop] - self.upto[start]) * powers(len(self.upto))[1][start])


def find_stretches(texts: pa.Array) -> Stretches | None:
    """Stretches of all texts, or None if no text has 200 bytes."""
    data, offsets = text_bytes(texts)
    strings = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    if not strings.any():
        return None
    up, down = powers(len(data) + 1)
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=upto[1:])
    grams = mix((upto[GRAM:] - upto[:-GRAM]) * down[: len(data) - GRAM + 1])
    # Half of the hash decides and then the place, so that the first of equal grams is the anchor.
    half = np.uint64(0xFFFFFFFF)
    least = _smallest((grams & ~half) | np.arange(len(grams), dtype=np.uint64), PLACES)
    starts = np.arange(strings.sum()) + np.repeat(offsets[:-1] - np.cumsum(strings) + strings, strings)
    anchor = (least[starts] & half).astype(np.int64)
    begins = np.flatnonzero(np.append(True, (np.diff(anchor) != 0) | (np.diff(starts) != 1)))
    first, anchor = starts[begins], anchor[begins]
    end = first + np.diff(np.append(begins, len(starts)))
    row = np.searchsorted(offsets, first, "right") - 1
    found = Stretches(data, upto, offsets, row, first, end, anchor, grams[anchor], np.zeros(0, np.uint64))
    place = (anchor - first) * LENGTH + end - first
    found.shape = mix(found.hashes(first, end + LENGTH - 1) + place.astype(np.uint64))
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All stretches: the hash of their text, the cut if they are repeated, anchor, shape and known copies.

    Of stretches that are equal within a slice only the first stands for its anchor. The others are known to be
    repeated and get an anchor of their own, so that lines which fill whole texts do not gather in one place.
    """
    for batch in batches:
        for part in slices(batch, size=HASHED_BYTES):
            if (s := find_stretches(part.column("text"))) is not None:
                keys = part.column("text_key").to_numpy()[s.row]
                cuts = (s.first - s.offsets[s.row]) * CUT + s.end - s.first + LENGTH - 1
                _, one, which, n = np.unique(s.shape, return_index=True, return_inverse=True, return_counts=True)
                known = np.ones(len(keys), bool)
                known[one] = False
                own = mix(keys.view(np.uint64) ^ mix(cuts.view(np.uint64)))
                columns = {
                    "text_key": keys,
                    "cut": cuts,
                    "anchor": np.where(known, own, s.gram).view(np.int64),
                    "shape": np.where(known, own, s.shape).view(np.int64),
                    "n": n[which],
                }
                yield pa.RecordBatch.from_pydict({name: pa.array(c) for name, c in columns.items()})


def _blocks(texts: DataFrame, marks: np.ndarray) -> DataFrame:
    """The marked stretches in blocks of strings.

    `block` is a hash of the bytes that all strings of the block share, `edges` are the bytes before and behind
    them. `start` is where the block's first string starts in the text; strings `low` to `high` are in the stretch.
    """
    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = shared.value
        for batch in batches:
            for part in slices(batch, size=HASHED_BYTES):
                if (s := find_stretches(part.column("text"))) is None:
                    continue
                keys = part.column("text_key").to_numpy()[s.row]
                mark = (keys ^ s.shape.view(np.int64)) & (MARKS - 1)
                chosen = np.flatnonzero((marks[mark >> 6] >> (mark & 63)) & 1)
                origin = s.anchor[chosen] - PLACES + 1
                low, high = s.first[chosen] - origin, s.end[chosen] - origin
                n = (high - 1) // BLOCK - low // BLOCK + 1
                of = np.repeat(np.arange(len(chosen)), n)
                number = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + (low // BLOCK)[of]
                start = origin[of] + number * BLOCK
                core = s.hashes(start + BLOCK - 1, start + LENGTH)
                around = np.concatenate([np.arange(BLOCK - 1), np.arange(LENGTH, LENGTH + BLOCK - 1)])
                # Bytes outside the text belong to no string between `low` and `high`.
                edges = s.data[np.clip(start[:, None] + around, 0, len(s.data) - 1)]
                columns = {
                    "block": mix(core ^ mix(s.gram[chosen][of] + number.astype(np.uint64))).view(np.int64),
                    "text_key": keys[chosen][of],
                    "start": start - s.offsets[s.row[chosen][of]],
                    "low": np.maximum(low[of] - number * BLOCK, 0),
                    "high": np.minimum(high[of] - number * BLOCK, BLOCK),
                }
                arrays = {name: pa.array(c) for name, c in columns.items()}
                size = edges.shape[1]
                ends = pa.py_buffer(np.arange(len(of) + 1, dtype=np.int32) * np.int32(size))
                arrays["edges"] = pa.Array.from_buffers(pa.binary(), len(of), [None, ends, pa.py_buffer(edges.tobytes())])
                yield pa.RecordBatch.from_pydict(arrays)

    return texts.mapInArrow(scan, "block long, text_key long, start long, low long, high long, edges binary")


def _equal_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cuts for the strings that occur in several rows of one block; rows come sorted by block."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        blocks = batch.column("block").to_numpy()
        last = int(np.searchsorted(blocks, blocks[-1]))
        if last:
            yield _compared(pa.Table.from_batches([*held, batch.slice(0, last)]))
            held = []
        held.append(batch.slice(last))
    if held:
        yield _compared(pa.Table.from_batches(held))


def _compared(rows: pa.Table) -> pa.RecordBatch:
    block, keys, start, low, high = (rows[c].to_numpy() for c in ("block", "text_key", "start", "low", "high"))
    met = np.append(False, block[1:] == block[:-1])
    met[:-1] |= met[1:]
    met = np.flatnonzero(met)
    edges = np.frombuffer(b"".join(rows["edges"].take(pa.array(met)).to_pylist()), np.uint8)
    edges = edges.reshape(len(met), 2 * BLOCK - 2).astype(np.uint64) + np.uint64(1)
    up, down = powers(2 * BLOCK)
    upto = np.zeros((len(met), 2 * BLOCK - 1), np.uint64)
    np.cumsum(edges * up[: 2 * BLOCK - 2], axis=1, out=upto[:, 1:])
    repeated = np.zeros((len(met), BLOCK + 2), np.int8)
    for i in range(BLOCK):
        inside = np.flatnonzero((low[met] <= i) & (i < high[met]))
        own = mix((upto[inside, i + BLOCK - 1] - upto[inside, i]) * down[i])
        _, which, n = np.unique(mix(own ^ block[met[inside]].view(np.uint64)), return_inverse=True, return_counts=True)
        repeated[inside, i + 1] = n[which] > 1
    change = np.diff(repeated, axis=1)
    row, begin = np.nonzero(change == 1)
    end = np.nonzero(change == -1)[1]
    cuts = (start[met[row]] + begin) * CUT + end - begin + LENGTH - 1
    return pa.RecordBatch.from_pydict({"text_key": pa.array(keys[met[row]]), "cut": pa.array(cuts)})


def _marks(stretches: DataFrame) -> np.ndarray:
    """One bit for each marked stretch, in 64-bit words."""
    words = stretches.filter("mark is not null").groupBy(F.expr("mark div 64").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(mark % 64 as int)))").alias("bits")).toArrow()
    marks = np.zeros(MARKS // 64, np.int64)
    marks[found["word"].to_numpy()] = found["bits"].to_numpy()
    return marks


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every 200-byte string out of the documents that also starts anywhere else, same document included.

    `docs` has doc_id and text; other columns are ignored. Texts are UTF-8 bytes, strings are judged on the
    input, overlaps count, and matches never cross documents. Returns doc_id, n_bytes, n_removed, n_spans
    (runs of removed bytes) and `kept`, the remaining bytes in order.

    A null text is empty; texts under 200 bytes stay whole. Repeated rows are copies of each other, so both
    lose all their bytes from 200 on.
    """
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text")
    found = texts.mapInArrow(_scan, "text_key long, cut long, anchor long, shape long, n long").repartition("anchor")
    equal, around = Window.partitionBy("anchor", "shape"), Window.partitionBy("anchor")
    found = found.withColumn("copies", F.sum("n").over(equal)).withColumn("one", F.min("text_key").over(equal))
    # Where a stretch has no equal but others have its anchor, one of each shape is compared string by string.
    differ = (F.min("copies").over(around) == 1) & (F.min("shape").over(around) != F.max("shape").over(around))
    mark = F.col("text_key").bitwiseXOR(F.col("shape")).bitwiseAND(F.lit(MARKS - 1))
    found = found.withColumn("differ", differ).select(
        "text_key", "cut", (F.col("copies") > 1).alias("repeated"),
        F.when(F.col("differ") & (F.col("text_key") == F.col("one")), mark).alias("mark"),
    )
    found = stored(found.filter("repeated or mark is not null"), "stretches")

    blocks = _blocks(texts, _marks(found)).repartition("block").sortWithinPartitions("block")
    single = blocks.mapInArrow(_equal_strings, "text_key long, cut long")
    cuts = found.filter("repeated").select("text_key", "cut").union(single)
    # Copies of a text have the same cuts.
    cuts = stored(cuts.groupBy("text_key").agg(F.collect_set("cut").alias("cuts")), "cuts")
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return whole.join(cuts, "text_key", "left").select("doc_id", "text", "cuts").mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )


def _texts(part: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    data, offsets = text_bytes(part.column("text"))
    for row, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        yield row, data[a:b]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            cuts, rows = part.column("cuts"), []
            for row, data in _texts(part):
                edges = np.zeros(len(data) + 1, np.int64)
                if cuts[row].is_valid:
                    start, length = np.divmod(cuts[row].values.to_numpy(), CUT)
                    np.add.at(edges, start, 1)
                    np.add.at(edges, start + length, -1)
                gone = np.cumsum(edges[:-1]) > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            sizes, removed, spans, kept = zip(*rows, strict=True)
            arrays = [pa.array(x, pa.int64()) for x in (sizes, removed, spans)]
            ids = part.column("doc_id").cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, *arrays, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
            )


def repeat_report(docs: DataFrame) -> DataFrame:
    """What the removal of repeated passages leaves of every document, as counts and a digest."""
    return remove_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
