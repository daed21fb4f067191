"""Quality rules with line labelling: a linear-chain random field marks content and boilerplate.

Two plain rules fail a text at once: fewer than 50 words, or more than half of
its words inside three-word windows that it repeats.  For the others, each line
is described by its byte-class pairs and repeated words, the random field scores
every labelling of the lines as a chain, and Viterbi decoding finds the best one.
A text is kept when at least ``CONTENT`` of its bytes lie in content lines.

The field is fitted to a bounded sample of labelled documents.  Lines of good
documents are content.  Lines of poor ones are boilerplate if a model of single
lines agrees; a poor document has ordinary lines as well.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.labelled import labelled_sample
from reelstats.llm.shapes import class_runs, echoes
from reelstats.llm.tables import documents, texts_of
from reelstats.llm.words import SPACE, buffer_of, hashes, mix, slices, spans, sums_between, windows

LEAST_WORDS, REPEATED_PERCENT, CONTENT = 50, 50, 0.6
WINDOW = 3
#: Documents learned from at most, and their largest size in characters.
MOST, LARGEST = 3000, 20_000
STEPS, RATE, SHRINK = 60, 0.3, 1e-5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def lines_of(raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where lines begin (with the end of the last), and the index of each text's first line.

    A line takes its line break along, so that lines cover the text.
    """
    breaks = np.flatnonzero(raw == 0x0A) + 1
    starts = np.unique(np.concatenate((at[:-1][np.diff(at) > 0], breaks[breaks < len(raw)]))).astype(np.int64)
    return np.append(starts, len(raw)), np.searchsorted(starts, at)


def line_features(raw: np.ndarray, lines: np.ndarray) -> np.ndarray:
    """A row for each line: a constant, and square roots of the shares of byte-class pairs and repeated words."""
    shares = np.column_stack([class_runs(raw, lines, 2), echoes(raw, lines)])
    return np.column_stack([np.ones(len(shares)), np.sqrt(shares)])


def word_counts(raw: np.ndarray, at: np.ndarray) -> dict[str, np.ndarray]:
    """The counts that the plain rules are made of, for each text."""
    starts, ends, first = spans(raw, at)
    owner = np.repeat(np.arange(len(at) - 1), np.diff(first))
    words = hashes(raw, starts, ends, fold=False)
    runs, before = windows(words, WINDOW), max(0, len(words) - WINDOW + 1)
    inside = np.flatnonzero(owner[:before] == owner[WINDOW - 1 :]) if before else np.zeros(0, np.int64)
    _, at_run, times = np.unique(
        mix(runs[inside] + mix(owner[inside].astype(np.uint64))), return_inverse=True, return_counts=True
    )
    again = inside[times[at_run] > 1]
    repeated = np.zeros(len(words), bool)
    for k in range(WINDOW):
        repeated[again + k] = True
    line_starts, first_line = lines_of(raw, at)
    line_ends = line_starts[1:] - (raw[line_starts[1:] - 1] == 0x0A)
    line_owner = np.repeat(np.arange(len(at) - 1), np.diff(first_line))
    spoken = sums_between(~SPACE[raw], line_starts) > 0
    line = mix(hashes(raw, line_starts[:-1], line_ends, fold=False) + mix(line_owner.astype(np.uint64)))[spoken]
    _, kept = np.unique(line, return_index=True)
    count = lambda owners: np.bincount(owners, minlength=len(at) - 1)
    return {
        "n_words": np.diff(first),
        "word_chars": sums_between(~SPACE[raw] & ((raw & 0xC0) != 0x80), at),
        "n_symbols": sums_between(_SYMBOL[raw], at),
        "n_dup_lines": count(line_owner[spoken]) - count(line_owner[spoken][kept]),
        "n_repeat_words": count(owner[repeated]),
    }


class Chain(NamedTuple):
    """A linear-chain random field of two labels: 0 content, 1 boilerplate.

    ``weights`` score boilerplate against content from a line's features,
    ``steps`` the change from one line's label to the next one's.
    """

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, scores: np.ndarray) -> np.ndarray:
        """The best labels of one text's lines by Viterbi's method; ``scores`` are the lines' own."""
        (cc, cb), (bc, bb) = self.steps.tolist()
        content, boiler, back = 0.0, 0.0, []
        for k, score in enumerate(scores.tolist()):
            if k:
                back.append((content + cc < boiler + bc, content + cb < boiler + bb))
                content, boiler = max(content + cc, boiler + bc), max(content + cb, boiler + bb)
            boiler += score
        label = boiler > content
        labels = [label]
        for pair in reversed(back):
            labels.append(label := pair[label])
        return np.array(labels[::-1], bool)


def single_lines(features: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Logistic regression of single lines, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(15):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        pull = features.T @ (poor - p) - SHRINK * len(poor) * weights
        bend = (features * (p * (1 - p))[:, None]).T @ features + SHRINK * len(poor) * np.eye(len(weights))
        weights = weights + np.linalg.solve(bend, pull)
    return weights


def expected_labels(
    scores: np.ndarray, text: np.ndarray, place: np.ndarray, steps: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The chance of every line to be boilerplate, and the expected number of each pair of neighbouring labels.

    A line is given by its score, its text and its place in it.  A forward and a
    backward pass run over all texts at once, so these should be of similar length.
    """
    n, longest = int(text.max()) + 1, int(place.max()) + 1
    there = np.zeros((longest, n), bool)
    there[place, text] = True
    own = np.zeros((longest, n, 2))
    own[place, text, 1] = scores
    ahead, behind = np.zeros((longest, n, 2)), np.zeros((longest, n, 2))
    ahead[0] = own[0]
    for t in range(1, longest):
        ahead[t] = np.logaddexp(*(ahead[t - 1, :, a, None] + steps[a] for a in (0, 1))) + own[t]
    for t in range(longest - 2, -1, -1):
        after = np.logaddexp(*((own[t + 1, :, b] + behind[t + 1, :, b])[:, None] + steps[:, b] for b in (0, 1)))
        behind[t] = np.where(there[t + 1, :, None], after, 0)
    total = np.logaddexp.reduce(ahead + behind, axis=2)
    pairs = np.exp(ahead[:-1, :, :, None] + steps + (own + behind)[1:, :, None, :] - total[:-1, :, None, None])
    return np.exp(ahead[..., 1] + behind[..., 1] - total)[place, text], pairs[there[1:]].sum(0)


def fit_chain(features: np.ndarray, lengths: np.ndarray, poor: np.ndarray) -> Chain:
    """Fit the field to texts given by their numbers of lines; ``poor`` marks lines of poor texts.

    Climbs the likelihood of the labels given the lines.  Texts are taken together
    with others of up to twice their length, so one very long text costs no more
    memory than its own lines.
    """
    steps = np.zeros((2, 2))
    if not len(features) or poor.all() or not poor.any():
        return Chain(np.zeros(features.shape[1]), steps)
    weights = single_lines(features, poor.astype(float))
    truth = (poor & (features @ weights > 0)).astype(int)
    text = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(text)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    next_to = place[1:] > 0
    seen = np.bincount(2 * truth[:-1][next_to] + truth[1:][next_to], minlength=4).reshape(2, 2)
    sizes = np.frexp(lengths)[1][text]
    alike = [np.flatnonzero(sizes == size) for size in np.unique(sizes)]
    groups = [(lines, np.unique(text[lines], return_inverse=True)[1]) for lines in alike]
    speed_w, speed_s = np.zeros_like(weights), np.zeros_like(steps)
    for _ in range(STEPS):
        scores, marginal, pairs = features @ weights, np.zeros(len(text)), np.zeros((2, 2))
        for lines, owner in groups:
            marginal[lines], more = expected_labels(scores[lines], owner, place[lines], steps)
            pairs += more
        speed_w = 0.9 * speed_w + features.T @ (truth - marginal) / len(text) - SHRINK * weights
        speed_s = 0.9 * speed_s + (seen - pairs) / len(text) - SHRINK * steps
        weights, steps = weights + RATE * speed_w, steps + RATE * speed_s
    return Chain(weights, steps)


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole):
            raw, at = buffer_of(batch.column("text"))
            lines, first = lines_of(raw, at)
            features = line_features(raw, lines).astype(np.float32)
            rows = [features[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], ["label", "lines"])


def learn_chain(sample: DataFrame) -> Chain:
    """Fit the field to a bounded labelled sample (``text``, ``label``: 1 for good documents)."""
    sample = sample.where(F.length("text").between(1, LARGEST)).select("label", "text")
    rows = sample.mapInArrow(_line_rows, "label int, lines binary").collect()
    width = line_features(np.zeros(0, np.uint8), np.zeros(1, np.int64)).shape[1]
    lines = [np.frombuffer(r.lines, np.float32).reshape(-1, width) for r in rows]
    lengths = np.array([len(x) for x in lines], np.int64)
    poor = np.repeat(np.array([r.label == 0 for r in rows], bool), lengths)
    return fit_chain(np.concatenate([*lines, np.zeros((0, width), np.float32)]).astype(float), lengths, poor)


_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_quality(docs: DataFrame, chain: Chain) -> DataFrame:
    """Judge the texts of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``word_chars``
    (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word
    that repeat an earlier line), ``n_repeat_words`` (words in repeated windows),
    ``base_failed``, ``kept`` and ``content_share``.  A null or empty text has no
    words and fails.  Further columns are ignored; an empty table gives an empty
    result.
    """

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                raw, at = buffer_of(batch.column("text"))
                counts = word_counts(raw, at)
                lines, first = lines_of(raw, at)
                scores, sizes = line_features(raw, lines) @ chain.weights, np.diff(lines)
                share = np.zeros(batch.num_rows)
                for k, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    if b > a:
                        share[k] = sizes[a:b][~chain.decode(scores[a:b])].sum() / sizes[a:b].sum()
                n = counts["n_words"]
                failed = (n < LEAST_WORDS) | (100 * counts["n_repeat_words"] > REPEATED_PERCENT * n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(counts[c], pa.int64()) for c in _COUNTS)]
                    + [pa.array(failed), pa.array(~failed & (share >= CONTENT)), pa.array(share)],
                    ["doc_id", *_COUNTS, "base_failed", "kept", "content_share"],
                )

    columns = ", ".join(f"{c} long" for c in ("doc_id", *_COUNTS))
    return texts_of(docs).mapInArrow(judge, f"{columns}, base_failed boolean, kept boolean, content_share double")


def document_line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's rule counts and whether its content lines make it worth keeping."""
    docs = documents(spark, root)
    return line_quality(docs, learn_chain(labelled_sample(spark, root, docs, "quality", MOST)))
