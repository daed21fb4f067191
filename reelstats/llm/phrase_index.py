"""Benchmark passages in training documents, found with a positional inverted index.

The index holds every word of every document.  Documents are dealt into shards of
a few megabytes; a row of the index is one word of one shard with all its places
there, so no row grows with the corpus, however frequent its word.  Places count on
through a shard, with a gap between documents that no passage can cross.

A passage is searched for in each shard from its rarest word on: the places of
that word, moved back by its offset in the passage, are the possible beginnings,
and the lists of the further words, moved in the same way, leave those where the
whole passage stands.  Most passages end at their first, empty list.  On the way a
looser match is noted too: all words near the rarest one, in any order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.item_blocks import item_blocks
from reelstats.llm.tables import documents, saved, texts_of
from reelstats.llm.words import MARKS, slices, word_hashes
from reelstats.sources.tables import read_table

#: Words of a passage; an item with fewer is one passage.
PASSAGE = 10
#: Farthest that a word may stand from the passage's rarest one in a looser match.
NEARBY = 20

_INDEX = "shard long, word long, places binary, doc_id long, start long, n_words long"
_HITS = "shard long, start long, end long, item_id string, exact boolean"
_HITS_SCHEMA = pa.schema(
    [("shard", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("item_id", pa.string()), ("exact", pa.bool_())]
)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of words with their places, and rows of documents (without a word) with theirs."""
    shard = TaskContext.get().partitionId() << 32
    for whole in batches:
        for batch in slices(whole):
            words, first = word_hashes(batch.column("text"), gaps=MARKS)
            sizes = np.diff(first)
            start = first[:-1] + np.arange(len(sizes))
            places = np.arange(len(words)) + np.repeat(np.arange(len(sizes)), sizes)
            order = np.argsort(words, kind="stable")
            words, places = words[order], places[order].astype(np.uint32)
            at = np.flatnonzero(np.diff(words, prepend=~words[:1]))
            ends = np.append(at[1:], len(words)).astype(np.int32) * 4
            lists = pa.Array.from_buffers(
                pa.binary(), len(at), [None, pa.py_buffer(np.append(np.int32(0), ends)), pa.py_buffer(places)]
            )
            for part in (
                {"word": pa.array(words[at].view(np.int64)), "places": lists},
                {"doc_id": batch.column("doc_id"), "start": pa.array(start), "n_words": pa.array(sizes)},
            ):
                n = len(next(iter(part.values())))
                empty = {"word": pa.int64(), "places": pa.binary(), "doc_id": pa.int64(), "start": pa.int64(), "n_words": pa.int64()}
                yield pa.RecordBatch.from_pydict(
                    {"shard": pa.array(np.full(n, shard))} | {c: part.get(c, pa.nulls(n, t)) for c, t in empty.items()}
                )
            shard += 1


class Passages:
    """All passages of a block of items, as stretches of their words in a row."""

    def __init__(self, texts: dict[str, list[str]]):
        self.item_ids = [i for i, own in texts.items() for _ in own]
        words, first = word_hashes(pa.array([t for own in texts.values() for t in own], pa.string()), gaps=MARKS)
        self.words = words.view(np.int64)
        last = np.repeat(first[1:], np.diff(first))
        item = np.repeat(np.arange(len(first) - 1), np.diff(first))
        begin = np.arange(len(words))
        whole = (begin + PASSAGE <= last) | (begin == first[item])
        self.begin, self.item = begin[whole], item[whole]
        self.end = np.minimum(self.begin + PASSAGE, last[whole])
        self.occurrences = np.zeros(len(words), np.int64)

    def count(self, word: np.ndarray, occurrences: np.ndarray) -> None:
        """Take in how often each word occurs in the whole index; a word that is not named never does."""
        order = np.argsort(word)
        at = np.minimum(np.searchsorted(word[order], self.words), len(word) - 1)
        self.occurrences = np.where(word[order][at] == self.words, occurrences[order][at], 0)

    def within(self, table: pa.Table) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Item, length, beginnings and looser places of each passage that a shard holds."""
        word = table["word"].to_numpy()
        order = np.argsort(word)
        at = np.minimum(np.searchsorted(word[order], self.words), len(word) - 1)
        missing = np.concatenate(([0], np.cumsum(word[order][at] != self.words)))
        row, lists, known = order[at], table["places"].combine_chunks(), {}
        for k in np.flatnonzero(missing[self.end] == missing[self.begin]):
            begin, end = self.begin[k], self.end[k]
            rarest_first = np.lexsort((self.words[begin:end], self.occurrences[begin:end]))
            own = []
            for offset in rarest_first.tolist():
                r = row[begin + offset]
                if r not in known:
                    known[r] = np.frombuffer(lists[r].as_buffer(), np.uint32).astype(np.int64)
                own.append((offset, known[r]))
            exact, near = beginnings(own)
            if len(near):
                yield int(self.item[k]), int(end - begin), exact, near


def beginnings(lists: list[tuple[int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Where a passage begins, and where its words stand close together.

    ``lists`` holds each word's offset in the passage and its sorted places,
    rarest word first.  The second result gives places of that word.
    """
    (offset, near), *others = lists
    exact = near - offset
    for offset, places in others:
        at = np.searchsorted(places, near)
        before, after = places[np.maximum(at - 1, 0)], places[np.minimum(at, len(places) - 1)]
        near = near[np.minimum(np.abs(near - before), np.abs(after - near)) <= NEARBY]
        if not len(near):
            return near, near
        at = np.minimum(np.searchsorted(places, exact + offset), len(places) - 1)
        exact = exact[places[at] == exact + offset]
    return exact, near


def _joined(item: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of the same item that overlap or touch, as one."""
    order = np.lexsort((start, item))
    item, start, end = item[order], start[order], end[order]
    new = np.ones(len(item), bool)
    new[1:] = (item[1:] != item[:-1]) | (start[1:] > end[:-1])
    return item[new], start[new], end[np.append(np.flatnonzero(new)[1:], len(new)) - 1] if len(new) else end


def _search(sought: Passages) -> Callable[[pa.Table], pa.Table]:
    """Find the passages in one shard of the index."""

    def find(table: pa.Table) -> pa.Table:
        exact, near = [], []
        for item, length, begins, places in sought.within(table):
            exact.append((np.full(len(begins), item), begins, begins + length))
            near.append((np.full(len(places), item), places, places + 1))
        parts = []
        for kind, stretches in ((True, exact), (False, near)):
            if stretches:
                item, start, end = _joined(*map(np.concatenate, zip(*stretches)))
                ids = pa.array([sought.item_ids[i] for i in item], pa.string())
                parts.append(pa.table({"start": start, "end": end, "item_id": ids, "exact": np.full(len(item), kind)}))
        if not parts:
            return pa.table({"shard": [], "start": [], "end": [], "item_id": [], "exact": []}, _HITS_SCHEMA)
        hits = pa.concat_tables(parts)
        return hits.add_column(0, "shard", pa.array(np.full(hits.num_rows, table["shard"][0].as_py())))

    return find


def word_index(docs: DataFrame) -> DataFrame:
    """The saved index of all words of ``docs`` (``doc_id``, ``text``), for any number of searches."""
    return saved(texts_of(docs).mapInArrow(_index, _INDEX), "word-index")


def passage_matches(index: DataFrame, items: DataFrame) -> DataFrame:
    """Where passages of ``items`` (``item_id``, ``text``) stand in the documents of ``index``.

    Returns ``shard``, the places from ``start`` up to ``end``, ``item_id`` and
    ``exact``: whether the words stand there one by one, or only all near the
    passage's rarest word, whose place is given then.
    """
    spark = index.sparkSession
    found = spark.createDataFrame([], _HITS)
    for texts in item_blocks(items):
        sought = Passages(texts)
        if not len(sought.words):
            continue
        terms = spark.createDataFrame(pa.table({"word": np.unique(sought.words)}))
        lists = index.join(terms, "word", "left_semi")
        counts = lists.groupBy("word").agg((F.sum(F.length("places")) / 4).cast("long").alias("n")).toArrow()
        if not counts.num_rows:
            continue
        sought.count(counts["word"].to_numpy(), counts["n"].to_numpy())
        found = found.unionByName(lists.select("shard", "word", "places").groupBy("shard").applyInArrow(_search(sought), _HITS))
    return found


def _report(docs: pa.Table, hits: pa.Table) -> pa.Table:
    """One row for each document of a shard."""
    docs = docs.sort_by("start")
    first, sizes = docs["start"].to_numpy(), docs["n_words"].to_numpy()
    start, end = hits["start"].to_numpy(), hits["end"].to_numpy()
    exact = hits["exact"].to_numpy()
    inside = np.zeros(int((first + sizes).max(initial=0)) + 2, np.int64)
    np.add.at(inside, start[exact], 1)
    np.add.at(inside, end[exact], -1)
    hit = np.concatenate(([0], np.cumsum(np.cumsum(inside) > 0)))
    items = [set() for _ in first], [set() for _ in first]
    for doc, item, kind in zip((np.searchsorted(first, start, "right") - 1).tolist(), hits["item_id"].to_pylist(), exact.tolist()):
        items[kind][doc].add(item)
    n_hit = hit[first + sizes] - hit[first]
    return pa.table(
        {
            "doc_id": docs["doc_id"],
            "n_words": sizes,
            "n_hit": n_hit,
            "n_items": np.array([len(own) for own in items[True]], np.int64),
            "items_sha256": [hashlib.sha256(",".join(sorted(own)).encode()).hexdigest() for own in items[True]],
            "contaminated": n_hit > 0,
            "n_similar": np.array([len(near - own) for near, own in zip(*items)], np.int64),
        }
    )


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """How much of each of ``docs`` (``doc_id``, ``text``) repeats passages of ``items`` (``item_id``, ``text``).

    Words are runs of letters and digits, A to Z in lower case; a passage is ten
    words in a row of an item, or all words of a shorter one.  Returns one row per
    row of ``docs``: ``doc_id``, its ``n_words``, ``n_hit`` of them inside a passage,
    ``n_items`` whose passages occur, ``items_sha256`` of their ids (sorted as text,
    joined by commas), ``contaminated`` (``n_hit`` is above zero) and ``n_similar``,
    further items with a passage whose words only stand close together.  Null and
    empty texts have no words; items with the same id count as one, a missing id as
    empty text.  Further columns are ignored; an empty table gives an empty result.
    """
    index = word_index(docs)
    hits = passage_matches(index, items)
    shards = index.where("word IS NULL").select("shard", "doc_id", "start", "n_words")
    schema = (
        "doc_id long, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, n_similar long"
    )
    return shards.groupBy("shard").cogroup(hits.groupBy("shard")).applyInArrow(_report, schema)


def document_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Every document with what it repeats of the benchmark."""
    return contamination(documents(spark, root), read_table(spark, root, "benchmark"))
