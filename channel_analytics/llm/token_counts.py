"""Token counts of whole texts under a byte-pair vocabulary, by merging ragged arrays in step.

The words of many texts are merged together: their symbols lie in one flat array, and each pass applies to
every word its own pair of lowest rank, wherever that pair stands in the word. What is left when no word
has a pair to merge are the tokens. Each distinct word is merged once per task.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from .tokens import pieces, slices

NEVER = np.iinfo(np.int64).max
#: Words with more symbols than this are merged one by one: passes over one word grow with its length.
LONG_WORD = 4_000
#: Bytes of distinct words whose counts a task remembers before it starts afresh.
MEMORY_BYTES = 32_000_000


@dataclass(frozen=True)
class Merges:
    """Pairs that merge, ordered by `keys` (left * size + right), with their ranks and the symbols they give."""

    size: int
    keys: np.ndarray
    ranks: np.ndarray
    results: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair, NEVER if it doesn't merge, and its place in the table."""
        pairs = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
        return np.where(self.keys[at] == pairs, self.ranks[at], NEVER), at


def _byte_symbols() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else the next free one from 256."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(free)) for b in range(256)]


class Vocabulary:
    """A byte-pair tokenizer file: its text rules, the symbols of bytes, its merges and its special strings.

    The file must split texts by one pattern, drop white space and end words by a suffix.
    """

    def __init__(self, definition: str):
        rules = json.loads(definition)
        model, ids = rules["model"], rules["model"]["vocab"]
        self.normalizer = Tokenizer.from_str(definition).normalizer
        pattern = rules["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        self.inner = np.array([ids[s] for s in _byte_symbols()], np.int64)
        self.final = np.array([ids[s + model["end_of_word_suffix"]] for s in _byte_symbols()], np.int64)
        size = max(ids.values()) + 1
        keys = np.array([ids[a] * size + ids[b] for a, b in model["merges"]], np.int64)
        results = np.array([ids[a + b] for a, b in model["merges"]], np.int64)
        order = np.argsort(keys)
        self.merges = Merges(size, keys[order], order.astype(np.int64), results[order])
        self.special = regex.compile("|".join(regex.escape(token["content"]) for token in rules["added_tokens"]))

    def count(self, chunks: list[str]) -> np.ndarray:
        """Tokens of each text; blanks around a text don't matter."""
        parts = [self.special.split(chunk) for chunk in chunks]
        flat = list(chain.from_iterable(parts))
        joined = "".join(flat)
        # All parts are normalised at once, kept apart by a character that none of them holds.
        apart = next(c for c in map(chr, range(0xE000, 0x110000)) if c not in joined)
        clean = self.normalizer.normalize_str(apart.join(flat)).split(apart)
        found = list(map(self.words.findall, clean))
        words = list(chain.from_iterable(found))
        distinct = dict.fromkeys(words)
        encoded = [word.encode() for word in distinct]
        lengths = np.fromiter(map(len, encoded), np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.final[data[ends]]
        left = dict(zip(distinct, surviving_symbols(symbols, lengths, self.merges).tolist(), strict=True))
        upto = np.append(0, np.cumsum(np.fromiter(map(left.__getitem__, words), np.int64)))
        n_parts = np.fromiter(map(len, parts), np.int64)
        n_words = np.append(0, np.cumsum(np.fromiter(map(len, found), np.int64)))
        edges = upto[n_words[np.append(0, np.cumsum(n_parts))]]
        return np.diff(edges) + n_parts - 1


def _merge_one(ids: np.ndarray, merges: Merges) -> int:
    """Symbols left of one very long word: a heap holds its pairs by rank, then place."""
    symbols = ids.tolist()
    following, before = list(range(1, len(ids))) + [-1], list(range(-1, len(ids) - 1))
    ranks, at = merges.find(ids[:-1], ids[1:])
    heap = [(int(ranks[i]), i, symbols[i], symbols[i + 1], int(at[i])) for i in np.flatnonzero(ranks != NEVER).tolist()]
    heapq.heapify(heap)
    now, left = list(symbols), len(symbols)
    while heap:
        _, i, a, b, place = heapq.heappop(heap)
        j = following[i]
        if now[i] != a or j < 0 or now[j] != b:
            continue
        now[i], now[j], left = int(merges.results[place]), -1, left - 1
        following[i] = following[j]
        if following[i] >= 0:
            before[following[i]] = i
        for x, y in ((before[i], i), (i, following[i])):
            if x >= 0 and y >= 0:
                rank, place = merges.find(np.array([now[x]]), np.array([now[y]]))
                if rank[0] != NEVER:
                    heapq.heappush(heap, (int(rank[0]), x, now[x], now[y], int(place[0])))
    return left


def surviving_symbols(symbols: np.ndarray, lengths: np.ndarray, merges: Merges) -> np.ndarray:
    """Number of symbols left of each word once no pair of it merges any more.

    `symbols` holds the words end to end, with their `lengths`. In each pass every word merges its pair of
    lowest rank at all its places, from the left where they overlap. Words that have nothing left to merge
    leave the array.
    """
    left = lengths.copy()
    owner = np.repeat(np.arange(len(lengths)), lengths)
    long = lengths > LONG_WORD
    if long.any():
        for i in np.flatnonzero(long).tolist():
            left[i] = _merge_one(symbols[owner == i], merges)
        symbols, owner = symbols[~long[owner]], owner[~long[owner]]
    while len(symbols):
        ranks, at = merges.find(symbols[:-1], symbols[1:])
        ranks[owner[:-1] != owner[1:]] = NEVER
        ranks, at = np.append(ranks, NEVER), np.append(at, 0)
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        sizes = np.diff(np.append(starts, len(symbols)))
        lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
        left[owner[starts]] = sizes
        hit = (ranks == lowest) & (lowest != NEVER)
        # Of places that overlap, as in a run of one symbol, every second one merges.
        places = np.arange(len(symbols))
        run = places - np.maximum.accumulate(np.where(hit, -1, places)) - 1
        hit &= run % 2 == 0
        merged = np.flatnonzero(hit)
        symbols[merged] = merges.results[at[merged]]
        keep = lowest != NEVER
        keep[merged + 1] = False
        symbols, owner = symbols[keep], owner[keep]
    return left


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """Count the tokens of every whole text.

    `docs` has doc_id and text; other columns are ignored. `definition` is the content of a tokenizer file
    with byte-pair merges that drops white space between words. Returns doc_id, n_bytes (in UTF-8), n_tokens
    and over_limit (more than `limit` tokens). No token is added at the ends; the vocabulary's special
    strings count as one token each where they stand in a text.

    Null, empty and blank texts have no tokens. Repeated rows are counted each.
    """
    # One vocabulary file, sent to every executor once.
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(shared.value)
        known: dict[bytes, int] = {}
        remembered = 0

        for batch in batches:
            for part in slices(batch):
                sizes, totals = [], []
                for text in part.column("text").cast(pa.large_binary()).fill_null(b"").to_pylist():
                    sizes.append(len(text))
                    totals.append([piece.split() for piece in pieces(text)])
                fresh = list({chunk for text in totals for piece in text for chunk in piece if chunk not in known})
                if fresh:
                    known.update(zip(fresh, vocabulary.count([chunk.decode() for chunk in fresh]).tolist(), strict=True))
                    remembered += sum(map(len, fresh))
                counts = [sum(sum(map(known.__getitem__, piece)) for piece in text) for text in totals]
                if remembered > MEMORY_BYTES:
                    known.clear()
                    remembered = 0
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": part.column("doc_id"), "n_bytes": pa.array(sizes, pa.int64()), "n_tokens": pa.array(counts, pa.int64())}
                )

    rows = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return rows.withColumn("over_limit", F.col("n_tokens") > limit)
