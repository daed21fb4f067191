"""How a text looks: runs of byte classes, whatever its language and words."""

from __future__ import annotations

import numpy as np

from reelstats.llm.words import hashes, spans, sums_between

#: Classes of bytes: letters (with all of UTF-8 beyond ASCII), capitals, digits, space, line ends,
#: stops, calls, bars, symbols and the rest of ASCII.
CLASSES = 10
_CLASS = np.full(256, 9)
for _k, _bytes in enumerate(
    (
        [*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)],
        range(ord("A"), ord("Z") + 1),
        b"0123456789",
        b" \t",
        b"\n\r\v\f",
        b".,;:",
        b"!?",
        b"|",
        b"#*$%&<>",
    )
):
    _CLASS[list(_bytes)] = _k


def class_runs(raw: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """For each stretch between the places ``at``, its share of each run of ``length`` classes."""
    kinds, n = CLASSES**length, len(at) - 1
    classes, owner = _CLASS[raw], np.repeat(np.arange(n), np.diff(at))
    runs = np.zeros(max(0, len(raw) - length + 1), np.int64)
    for k in range(length):
        runs = runs * CLASSES + classes[k : k + len(runs)]
    inside = owner[: len(runs)] == owner[length - 1 :]
    counts = np.bincount((owner[: len(runs)] * kinds + runs)[inside], minlength=n * kinds).reshape(n, kinds)
    return (counts / np.maximum(counts.sum(1, keepdims=True), 1)).astype(np.float32)


def echoes(raw: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For each stretch, the share of its words that repeat the word before."""
    if not len(raw):
        return np.zeros(len(at) - 1)
    starts, ends, first = spans(raw, at)
    words = hashes(raw, starts, ends, fold=True)
    same = np.concatenate(([False], words[1:] == words[:-1])) if len(words) else np.zeros(0, bool)
    same[first[:-1][np.diff(first) > 0]] = False
    return sums_between(same, first) / np.maximum(np.diff(first), 1)
