"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than space, tab, newline, vertical tab, form
feed and carriage return.  Those bytes never occur inside a longer UTF-8
sequence, so splitting bytes and splitting characters give the same words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together; bounds the memory of a step.
SPAN = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: All of ASCII but letters and digits: words without the marks around them.
MARKS = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_EXACT = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_FOLDED = _EXACT.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _EXACT[ord("a") : ord("z") + 1]

_powers: dict[str, np.ndarray] = {}


def _powers_of(name: str, base: np.uint64, n: int) -> np.ndarray:
    known = _powers.get(name)
    if known is None or len(known) < n:
        steps = np.full(max(n, SPAN), base, np.uint64)
        steps[0] = 1
        known = _powers[name] = np.multiply.accumulate(steps)
    return known


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def buffer_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each text starts (with the last one's end)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def spans(raw: np.ndarray, at: np.ndarray, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and last-plus-one byte of every word, and the index of each text's first word.

    ``gaps`` tells which of the 256 bytes part words.
    """
    word = ~gaps[raw]
    cut = np.zeros(len(raw) + 1, bool)
    cut[at] = True
    before = np.concatenate(([False], word[:-1])) & ~cut[:-1]
    after = np.concatenate((word[1:], [False])) & ~cut[1:]
    starts = np.flatnonzero(word & ~before)
    ends = np.flatnonzero(word & ~after) + 1
    return starts, ends, np.searchsorted(starts, at)


def hashes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool) -> np.ndarray:
    """A 64-bit hash for the bytes of each span; ``fold`` ignores the case of A to Z."""
    values = _FOLDED if fold else _EXACT
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SPAN, "right")))
        low, high = int(starts[i]), int(ends[j - 1])
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(values[raw[low:high]] * _powers_of("up", _BASE, high - low)[: high - low], out=sums[1:])
        s, e = starts[i:j] - low, ends[i:j] - low
        out[i:j] = (sums[e] - sums[s]) * _powers_of("down", _BASE_INVERSE, high - low)[s]
        i = j
    return mix(out + (ends - starts).astype(np.uint64))


def word_hashes(texts: pa.Array, fold: bool = True, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the index of each text's first word (with the end)."""
    raw, at = buffer_of(texts)
    if not len(raw):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    starts, ends, first = spans(raw, at, gaps)
    return hashes(raw, starts, ends, fold), first


def windows(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` neighbouring words."""
    n = max(0, len(words) - size + 1)
    out = np.full(n, size, np.uint64)
    for k in range(size):
        out = (out * _BASE) ^ words[k : k + n]
        out = out ^ (out >> np.uint64(29))
    return mix(out)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 * SPAN):
    """Parts of a batch with about ``most`` bytes of text each; a longer text is alone."""
    _, at = buffer_of(batch.column(column))
    i = 0
    while i < batch.num_rows:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield batch.slice(i, j - i)
        i = j


def sums_between(values: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sums of ``values`` from each place in ``at`` to the next; an empty stretch sums to zero."""
    running = np.concatenate(([0], np.cumsum(values)))
    return running[at[1:]] - running[at[:-1]]
