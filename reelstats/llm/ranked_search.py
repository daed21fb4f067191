"""Documents that best match each of many queries, found in trees of shared terms.

Of a document only the terms that some query uses matter.  Each task puts these, from
the most frequent to the rarest, into a prefix tree, where documents that begin with
the same terms share a path.  Every node knows how often each term occurs in a
document below it at most, and the least length measure ``m`` there.  Together they
bound the score of all documents below.  For each query a depth-first search
follows the most promising child first and leaves out whatever cannot reach the
documents found so far, so whole languages and subjects are passed over at once.

What the tasks find is merged by score, which is exact: all statistics are of the
whole corpus and all sums are whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.item_blocks import item_blocks
from reelstats.llm.tables import documents, saved, texts_of
from reelstats.llm.words import MARKS, slices, word_hashes
from reelstats.operators.common import top_k
from reelstats.sources.tables import read_table

#: Documents returned for each query.
BEST = 10
#: Characters of query text searched for at once.
AT_ONCE = 100_000
#: Levels of a tree, and the most documents of a leaf above the last one.
LEVELS, LEAF = 24, 64
#: Stands for a missing id, which comes last among equal scores.
NO_ID = np.iinfo(np.int64).max


def _vectors(vocabulary: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """How often each document holds terms of a sorted ``vocabulary`` of hashes, and how many terms it has in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                words, first = word_hashes(batch.column("text"), gaps=MARKS)
                term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = vocabulary[term] == words
                doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
                cell, times = np.unique(doc[known] * len(vocabulary) + term[known], return_counts=True)
                at = np.searchsorted(cell, np.arange(batch.num_rows + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array(np.diff(first)),
                        pa.ListArray.from_arrays(at, (cell % len(vocabulary)).astype(np.int32)),
                        pa.ListArray.from_arrays(at, times.astype(np.int32)),
                    ],
                    ["doc_id", "n_terms", "terms", "times"],
                )

    return count


class Corpus(NamedTuple):
    """Statistics of all documents: how many have terms, their terms in all, and how many hold each term."""

    documents: int
    terms: int
    holders: np.ndarray

    def weights(self) -> np.ndarray:
        """A term's weight: the rarer, the higher."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * df + 1))) for df in self.holders.tolist()])

    def length_measure(self, n_terms: np.ndarray) -> np.ndarray:
        """``m``: 100 for a document of average length, and 10 plus 90 times its share of that length for others."""
        return np.array([100 - 90 + 90 * n * self.documents // self.terms for n in n_terms.tolist()], np.int64)


def gain(times: np.ndarray, measure: np.ndarray) -> np.ndarray:
    """What a term with weight one adds to a document's score; grows with ``times`` and falls with ``measure``."""
    return 1_000_000_000 * times // (1000 * times + 8 * measure)


class Tree:
    """Documents by their terms, which are numbered from the most frequent to the rarest."""

    def __init__(self, doc: np.ndarray, term: np.ndarray, times: np.ndarray, measure: np.ndarray, n_terms: int):
        """``doc``, ``term`` and ``times`` name each term of each document, ``measure`` holds every document's."""
        order = np.lexsort((term, doc))
        doc, term, times = doc[order], term[order], times[order]
        sizes = np.bincount(doc, minlength=len(measure))
        level = np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        path = np.full((len(measure), LEVELS), n_terms)
        path[doc[level < LEVELS], level[level < LEVELS]] = term[level < LEVELS]
        self.docs = np.lexsort(path.T[::-1])
        path, self.measure, sizes = path[self.docs], measure[self.docs], sizes[self.docs]
        place = np.empty(len(measure), np.int64)
        place[self.docs] = np.arange(len(measure))
        order = np.argsort(place[doc], kind="stable")
        self.term, self.times = term[order], times[order]
        self.first = np.concatenate(([0], np.cumsum(sizes)))
        self.gain = gain(self.times, np.repeat(self.measure, sizes))
        #: Per node: the stretch of documents below it, its children, the most of each term and the least measure.
        self.nodes: list[tuple[int, int]] = []
        self.children: list[list[int]] = []
        self._grow(path, 0, len(measure), 0)
        self.most = np.zeros((len(self.nodes), n_terms), np.int32)
        for node in range(len(self.nodes) - 1, -1, -1):
            low, high = self.nodes[node]
            if self.children[node]:
                self.most[node] = self.most[self.children[node]].max(0)
            else:
                np.maximum.at(self.most[node], *(x[self.first[low] : self.first[high]] for x in (self.term, self.times)))
        self.least = np.array([self.measure[low:high].min() for low, high in self.nodes])

    def _grow(self, path: np.ndarray, low: int, high: int, level: int) -> int:
        """Add the node of a stretch of documents that share their first ``level`` terms, and all below it."""
        node = len(self.nodes)
        self.nodes.append((low, high))
        self.children.append([])
        while level < LEVELS and high - low > LEAF:
            ends = [*(np.flatnonzero(np.diff(path[low:high, level])) + low + 1).tolist(), high]
            level += 1
            if len(ends) > 1:
                bounds = [low]
                for end, after in zip(ends, ends[1:]):
                    # Small neighbours share a leaf.
                    if after - bounds[-1] > LEAF:
                        bounds.append(end)
                bounds.append(high)
                self.children[node] = [self._grow(path, a, b, level) for a, b in zip(bounds, bounds[1:])]
                break
        return node

    def search(self, terms: np.ndarray, weights: np.ndarray, best: list[tuple[int, int]], ids: np.ndarray) -> None:
        """Bring ``best``, a heap of scores and negative ids, up to date with these documents for one query.

        ``weights`` holds the weight of the query's ``terms`` and zero for all others.
        """
        bounds = gain(self.most[:, terms].astype(np.int64), self.least[:, None]) @ weights[terms]
        stack = [0]
        while stack:
            node = stack.pop()
            reach = best[0][0] if len(best) == BEST else 1
            if bounds[node] < reach:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)
                continue
            low, high = self.nodes[node]
            start, end = self.first[low], self.first[high]
            sums = np.concatenate(([0], np.cumsum(weights[self.term[start:end]] * self.gain[start:end])))
            scores = np.diff(sums[self.first[low : high + 1] - start])
            for k in np.flatnonzero(scores >= reach).tolist():
                found = (int(scores[k]), -int(ids[self.docs[low + k]]))
                if len(best) < BEST:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def _search(queries: dict[str, np.ndarray], corpus: Corpus) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best documents of a partition for each of ``queries``, which hold places in the vocabulary."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(-corpus.holders, kind="stable")
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        weights, own = corpus.weights()[order], np.zeros(len(order), np.int64)
        best: dict[str, list[tuple[int, int]]] = {item_id: [] for item_id in queries}
        for batch in batches:
            terms, times = batch.column("terms"), batch.column("times")
            doc = np.repeat(np.arange(batch.num_rows), terms.value_lengths().to_numpy())
            measure = corpus.length_measure(batch.column("n_terms").to_numpy())
            tree = Tree(doc, number[terms.flatten().to_numpy()], times.flatten().to_numpy().astype(np.int64), measure, len(order))
            ids = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            for item_id, places in queries.items():
                asked = number[places]
                own[asked] = weights[asked]
                tree.search(asked, own, best[item_id], ids)
                own[asked] = 0
        rows = [(item_id, -doc, score) for item_id, found in best.items() for score, doc in found]
        item_ids, docs, scores = zip(*rows) if rows else ((), (), ())
        docs = pa.array([None if d == NO_ID else d for d in docs], pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(item_ids, pa.string()), docs, pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return search


def best_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``BEST`` of ``docs`` (``doc_id``, ``text``) for each of ``items`` (``item_id``, ``text``).

    Terms are runs of letters and digits, A to Z in lower case.  Returns ``item_id``,
    ``rank`` from 1, ``doc_id`` and ``score``; only documents that share a term with
    the item, equal scores by ascending id, a missing id last.  Rows with the same
    ``item_id`` are one query, and a missing id is one too.  Null and empty texts
    have no terms; further columns are ignored; empty tables give an empty result.
    """
    spark, texts = docs.sparkSession, texts_of(docs)
    found = spark.createDataFrame([], "item_id string, doc_id long, score long")
    for block in item_blocks(items, AT_ONCE):
        terms = {i: np.unique(word_hashes(pa.array(own, pa.string()), gaps=MARKS)[0]) for i, own in block.items()}
        vocabulary = np.unique(np.concatenate(list(terms.values())))
        if not len(vocabulary):
            continue
        vectors = texts.mapInArrow(_vectors(vocabulary), "doc_id long, n_terms long, terms array<int>, times array<int>")
        vectors = saved(vectors.where("n_terms > 0"), "term-vectors")
        total = vectors.agg(F.count("*").alias("n"), F.sum("n_terms").alias("terms")).first()
        if not total.n:
            break
        counted = vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holders = np.zeros(len(vocabulary), np.int64)
        holders[counted["term"].to_numpy()] = counted["count"].to_numpy()
        queries = {i: np.searchsorted(vocabulary, own) for i, own in terms.items()}
        search = _search(queries, Corpus(total.n, total.terms, holders))
        found = found.unionByName(vectors.mapInArrow(search, "item_id string, doc_id long, score long"))
    ranked = top_k(found, BEST, [F.desc("score"), F.asc_nulls_last("doc_id")], by=["item_id"])
    item_id = F.col("item_id").try_cast(items.schema["item_id"].dataType).alias("item_id")
    return ranked.select(item_id, "rank", "doc_id", "score")


def benchmark_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item."""
    return best_documents(documents(spark, root), read_table(spark, root, "benchmark"))
