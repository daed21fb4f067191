"""Spelling variants: words one letter apart, found in a trie of letter counts.

A word is arranged by how often it holds each letter group, most frequent letters
first: level k of the trie is its count of group k.  One inserted, deleted or
replaced letter adds one to at most one count and takes one from at most one other.
So the search for a word's neighbours descends depth first and may once follow a
child with one letter less and once a child with one letter more (a deficit and a
surplus of one).  Words in the leaves it reaches are verified letter by letter.

Of two neighbours the one with the greater counts searches for the other, so the
deficit is always spent first and each pair is found once.

Spark holds the upper levels: words travel to the subtrees that their budget
reaches, and subtrees that are still too large for a task are descended further.
Subtrees that nobody lives in are dropped with all who would visit them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import buckets, documents, saved, texts_of

#: Letters and further Latin letters; only A to Z have their case ignored.
LETTERS = "A-Za-zÀ-ÿ"
#: Shortest word in letters, and fewest occurrences.
SHORTEST, FEWEST = 7, 2
#: A word is a misspelling of a neighbour that occurs this many times as often.
DOMINANCE = 10

#: Letters from frequent to rare.  A group holds the letters whose codes are equal modulo 32.
FREQUENT_FIRST = "etaoinsrhdlucmfywgpbvkxqjz"
GROUPS = 32
_LEVEL = np.full(GROUPS, -1)
_LEVEL[[ord(c) % GROUPS for c in FREQUENT_FIRST]] = range(len(FREQUENT_FIRST))
_LEVEL[_LEVEL < 0] = range(len(FREQUENT_FIRST), GROUPS)
LEVEL_OF = _LEVEL[np.arange(256) % GROUPS]

#: Levels descended in one step, and the most words of a subtree that a task searches.
STEP, SUBTREE = 2, 20_000
#: Visitors of a subtree that go to one task.
VISITORS = 100_000
#: Most words in a leaf, and most letters compared at once.
LEAF, AT_ONCE = 128, 1 << 22

#: A subtree's key is the sum of its counts times these numbers.
_KEYS = np.random.default_rng(17).integers(0, 1 << 63, GROUPS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class Words:
    """Words as rows of letter counts, with their letters in one buffer."""

    def __init__(self, words: pa.Array):
        letters = [w.encode("latin-1") for w in words.to_pylist()]
        self.length = np.array([len(w) for w in letters], np.int64)
        self.start = np.cumsum(self.length) - self.length
        self.buffer = np.frombuffer(b"".join(letters), np.uint8)
        cell = np.repeat(np.arange(len(letters)) * GROUPS, self.length) + LEVEL_OF[self.buffer]
        counts = np.bincount(cell, minlength=len(letters) * GROUPS).reshape(-1, GROUPS)
        self.counts = np.minimum(counts, 255).astype(np.uint8)

    def places(self, rank: np.ndarray) -> np.ndarray:
        """Numbers that order words by their counts and then by ``rank``, the same for the same word."""
        order = np.lexsort((rank, *self.counts.T[::-1]))
        place = np.empty(len(order), np.int64)
        place[order] = np.cumsum(np.diff(rank[order], prepend=-1) != 0)
        return place

    def ends(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """The first and last ``size`` letters of each word as one number."""
        head = tail = np.zeros(len(self.length), np.int64)
        for k in range(size):
            head = head * 256 + self.buffer[self.start + k]
            tail = tail * 256 + self.buffer[self.start + self.length - 1 - k]
        return head, tail

    def _agreeing(self, a: np.ndarray, b: np.ndarray, step: int, size: int) -> np.ndarray:
        """How many letters agree from the places ``a`` and ``b`` on, going by ``step``, ``size`` at most."""
        k = np.arange(size) * step
        last = len(self.buffer) - 1
        same = self.buffer[np.clip(a[:, None] + k, 0, last)] == self.buffer[np.clip(b[:, None] + k, 0, last)]
        return np.where(same.all(1), size, same.argmin(1))

    def one_apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether words ``a`` and ``b``, which differ, are one insertion, deletion or replacement apart."""
        shorter = np.minimum(self.length[a], self.length[b])
        found = np.zeros(len(a), bool)
        widths = np.frexp(shorter)[1]
        for width in np.unique(widths):
            size = 1 << int(width)
            alike = np.flatnonzero(widths == width)
            for i in range(0, len(alike), max(1, AT_ONCE // size)):
                part = alike[i : i + max(1, AT_ONCE // size)]
                x, y, most = a[part], b[part], shorter[part]
                same = np.minimum(self._agreeing(self.start[x], self.start[y], 1, size), most)
                ends = self.start[x] + self.length[x] - 1, self.start[y] + self.length[y] - 1
                same += np.minimum(self._agreeing(*ends, -1, size), most)
                found[part] = same >= np.maximum(self.length[x], self.length[y]) - 1
        return found


def neighbours(words: Words, place: np.ndarray, tree: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of row numbers of words one letter apart in the same ``tree``.

    The first is not at ``home`` and searches for the second, which is and has a
    lower ``place``.  A trie is the sorted counts of those at home: a node is a
    stretch of rows that agree in the levels above it.
    """
    seeking = np.flatnonzero(~home)
    seeking = seeking[np.argsort(tree[seeking], kind="stable")]
    home = np.flatnonzero(home)
    home = home[np.lexsort((place[home], tree[home]))]
    counts, dense = words.counts[home], words.counts.astype(np.float32)
    squares = (dense * dense).sum(1)
    head, tail = words.ends((SHORTEST - 1) // 2)
    finders, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    trees = np.unique(tree[home])
    lives = np.searchsorted(tree[home], [trees, trees + 1]).T
    comes = np.searchsorted(tree[seeking], [trees, trees + 1]).T
    stack = [(*at, 0, seeking[i:j], np.zeros(j - i, np.int8)) for at, (i, j) in zip(lives.tolist(), comes.tolist()) if j > i]
    while stack:
        low, high, level, who, spent = stack.pop()
        if high - low <= LEAF or level == GROUPS:
            for i in range(0, len(who), AT_ONCE // LEAF):
                for j in range(low, high, LEAF):
                    some, leaf = who[i : i + AT_ONCE // LEAF], home[j : min(high, j + LEAF)]
                    # One letter more and one less make a squared distance of two at most.
                    apart = squares[some][:, None] + squares[leaf] - 2 * (dense[some] @ dense[leaf].T)
                    a, b = np.nonzero(apart < 2.5)
                    a, b = some[a], leaf[b]
                    # One change leaves the beginning or the end of a word as it is.
                    near = (place[a] > place[b]) & ((head[a] == head[b]) | (tail[a] == tail[b]))
                    near &= np.abs(words.length[a] - words.length[b]) <= 1
                    a, b = a[near], b[near]
                    near = words.one_apart(a, b)
                    finders.append(a[near])
                    found.append(b[near])
            continue
        column = counts[low:high, level]
        cuts = [low, *(np.flatnonzero(column[1:] != column[:-1]) + 1 + low).tolist(), high]
        own = words.counts[who, level].astype(np.int16)
        for start, end in zip(cuts, cuts[1:]):
            more = own - int(counts[start, level])
            goes = (more == 0) | ((more == 1) & (spent == 0)) | ((more == -1) & (spent == 1))
            if goes.any():
                stack.append((start, end, level + 1, who[goes], spent[goes] + (more[goes] != 0)))
    return np.concatenate(finders), np.concatenate(found)


def _descend(first: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send words ``STEP`` levels down from level ``first``, to every subtree that their budget reaches."""

    def go(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Words(batch.column("word")).counts.astype(np.uint64)
            rows, keys = np.arange(batch.num_rows), batch.column("subtree").to_numpy().view(np.uint64)
            spent = batch.column("spent").to_numpy()
            for level in range(first, first + STEP):
                own, step = counts[rows, level], _KEYS[level]
                less, more = (spent == 0) & (own > 0), spent == 1
                keys = np.concatenate((keys + own * step, (keys + own * step - step)[less], (keys + own * step + step)[more]))
                rows = np.concatenate((rows, rows[less], rows[more]))
                spent = np.concatenate((spent, spent[less] + 1, spent[more] + 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(rows)) for c in ("word", "n")]
                + [pa.array(keys.view(np.int64)), pa.array(spent.astype(np.int32))],
                ["word", "n", "subtree", "spent"],
            )

    return go


def _in_subtrees(words: DataFrame) -> DataFrame:
    """Words dealt to subtrees: ``home`` for those that live there; ``share`` numbers the tasks of a subtree.

    A task gets a part of those at home and a part of the visitors, and every two
    of them meet once.
    """
    rows = words.select("word", "n", F.lit(0).cast("long").alias("subtree"), F.lit(0).alias("spent"))
    ready = []
    for level in range(0, GROUPS + 1, STEP):
        lives = F.col("spent") == 0
        sizes = rows.groupBy(F.col("subtree").alias("node")).agg(F.count_if(lives).alias("lives"), F.count("*").alias("comes"))
        sizes = saved(sizes.where("lives > 0"), "trie-sizes")
        fits = F.lit(level == GROUPS) | (F.col("lives") <= SUBTREE)
        # Those at home search too, so they come in both roles.
        homes, visits = F.ceil(F.col("lives") / SUBTREE), F.ceil(F.col("comes") / VISITORS)
        part, one = F.xxhash64("word"), F.lit(1).cast("long")
        home = F.transform(
            F.sequence(one, visits),
            lambda v: F.struct(F.lit(True).alias("home"), (F.pmod(part, homes) * visits + v).alias("share")),
        )
        visit = F.transform(
            F.sequence(one, homes),
            lambda h: F.struct(F.lit(False).alias("home"), ((h - 1) * visits + F.pmod(part, visits) + 1).alias("share")),
        )
        here = rows.join(sizes.where(fits), F.col("subtree") == F.col("node"))
        roles = F.when(lives, F.concat(home, visit)).otherwise(visit)
        ready.append(here.select("word", "n", "subtree", F.inline(roles)))
        larger = sizes.where(~fits)
        if larger.isEmpty():
            break
        rows = rows.join(larger, F.col("subtree") == F.col("node"), "left_semi")
        rows = saved(rows.mapInArrow(_descend(level), "word string, n long, subtree long, spent int"), "trie-level")
    together = ready[0]
    for more in ready[1:]:
        together = together.unionByName(more)
    return together


def _nearest(table: pa.Table) -> pa.Table:
    """For each word with neighbours in this task: how many, and the most frequent one."""
    text, n = table["word"].combine_chunks(), table["n"].to_numpy()
    subtree, share, home = (table[c].to_numpy() for c in ("subtree", "share", "home"))
    rank = pc.rank(text, tiebreaker="dense").to_numpy().astype(np.int64)
    tree = np.unique(subtree + share * np.int64(_KEYS[0] >> np.uint64(1)), return_inverse=True)[1]
    words = Words(text)
    seeking, found = neighbours(words, words.places(rank), tree, home)
    word, near = np.concatenate((seeking, found)), np.concatenate((found, seeking))
    order = np.lexsort((rank[near], -n[near], rank[word]))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(rank[word], prepend=-1))
    return pa.table(
        {
            "word": text.take(pa.array(word[first])),
            "near": text.take(pa.array(near[first])),
            "near_n": n[near[first]],
            "n_near": np.diff(first, append=len(word)),
        }
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and the last word that forms lead to.

    A form occurs ten times as often as its word, so no chain is longer than the
    number of digits of the greatest count, and each round halves what is left.
    """
    roots = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        above = roots.select(F.col("word").alias("root"), F.col("root").alias("above"))
        moved = saved(roots.join(above, "root", "left").select("word", F.coalesce("above", "root").alias("root"), F.col("above").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.drop("moved")
        roots = moved.drop("moved")


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``run``: every unbroken run of at least ``SHORTEST`` letters in the texts, A to Z in lower case."""
    upper = "".join(map(chr, range(65, 91)))
    runs = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{SHORTEST},}}"), 0)
    return texts_of(docs).select("doc_id", F.explode(runs).alias("run")).withColumn("run", F.translate("run", upper, upper.lower()))


def spelling_variants(runs: DataFrame) -> DataFrame:
    """Group the words in ``runs`` (column ``run``) with their misspellings.

    Words are the distinct runs of at least ``SHORTEST`` letters that occur
    ``FEWEST`` times.  Returns one row per word: ``word``, its occurrences ``n``,
    ``n_near`` words one letter apart, the most frequent of them as ``form`` with
    ``form_n`` if it occurs ``DOMINANCE`` times as often (ties: the first in
    code-point order; else both are null), and ``root``, where forms lead in the
    end, the word itself without a form.  Nulls and shorter runs are no words;
    further columns are ignored; an empty table gives an empty result.
    """
    words = runs.where(F.length("run") >= SHORTEST).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
    words = saved(words.where(F.col("n") >= FEWEST), "words")
    dealt = _in_subtrees(words)
    n = buckets(dealt, VISITORS)
    found = dealt.groupBy(F.pmod(F.xxhash64("subtree", "share"), F.lit(n))).applyInArrow(_nearest, "word string, near string, near_n long, n_near long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    near = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    dominant = -F.col("best.order") >= DOMINANCE * F.col("n")
    formed = saved(
        words.join(near, "word", "left").select(
            "word",
            F.when(dominant, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(dominant, -F.col("best.order")).alias("form_n"),
        ),
        "forms",
    )
    return formed.join(_roots(formed.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """The words of all documents with their misspellings grouped."""
    return spelling_variants(letter_runs(documents(spark, root)))
