"""Word and shingle hashes of whole texts, computed for many documents at once with numpy."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in slices of about this many bytes; a longer text is a slice of its own.
SLICE_BYTES = 2_000_000

#: Words are runs of bytes other than space and the controls from tab to carriage return.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Where only letters count, everything else in ASCII separates words.
_NO_LETTER = np.arange(256) < 0x80
_NO_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = False
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = (_LOWER + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)

_BASE = 0x2545F4914F6CDD1D
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """At least n powers of the hash base, and of its inverse, modulo 2^64."""
    return _powers(max(SLICE_BYTES, 1 << n.bit_length()))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(n, _BASE, np.uint64)
    down = np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offset of each text with the end last. Null is an empty text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of a part have at most `size` bytes, or are a single text."""
    texts = batch.column(column).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(
    texts: pa.Array, letters_only: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with A-Z in lower case, their first bytes and lengths, and each text's first word."""
    data, offsets = text_bytes(texts)
    inside = ~(_NO_LETTER if letters_only else _SPACE)[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | first[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | first[1:-1]
    begin, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = powers(len(data) + 1)
    upto = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * up[: len(data)], out=upto[1:])
    hashes = mix((upto[end] - upto[begin]) * down[begin])
    within = begin - offsets[np.searchsorted(offsets, begin, "right") - 1]
    return hashes, within, end - begin, np.searchsorted(begin, offsets)


def shingle_sets(texts: pa.Array, k: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of k words; a shorter text is one run."""
    words, _, _, starts = word_hashes(texts)
    n = max(len(words) - k + 1, 0)
    runs = np.zeros(n, np.uint64)
    for i in range(k):
        runs = runs * _STEP + words[i : i + n]
    runs = mix(runs)
    out = []
    for begin, end in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        if end - begin >= k:
            out.append(np.unique(runs[begin : end - k + 1]))
        else:
            whole = np.full(min(end - begin, 1), end - begin, np.uint64)
            for i in range(begin, end):
                whole = whole * _STEP + words[i : i + 1]
            out.append(mix(whole))
    return out


_BLANK = re.compile(rb"[\x20\x09-\x0D]")


def pieces(text: bytes, size: int = SLICE_BYTES) -> Iterator[bytes]:
    """Cut a very long text behind blanks into pieces of about `size` bytes, so that no word is split."""
    start = 0
    while start < len(text):
        blank = _BLANK.search(text, start + size)
        end = blank.end() if blank else len(text)
        yield text[start:end]
        start = end
