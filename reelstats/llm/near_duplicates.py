"""Near-duplicate documents: tensored minhash tables, confirmed on full shingle sets.

A document's set holds its distinct runs of five words, with A to Z lower-cased;
with fewer words the whole sequence is its one member, and without words the set
is empty and linked with nothing.  Two documents are linked when the shared part
of their sets is at least three quarters of the union.

Plain banding for such links needs hundreds of tables and a minhash tuple for
each.  Here two small collections of ``TUPLES`` tuples are drawn instead, and
table (i, j) is keyed by tuple i of the first and tuple j of the second: 256
tables for 32 tuples.  Rows travel once for each tuple of the first collection;
the second one divides them inside the task.  A pair at exactly the threshold
misses every table with a probability of about 4 in a million.

1. Equal sets are folded into the document with the smallest id.
2. Pairs that share a table and agree in half of their minhashes are joined
   into rough clusters.
3. Inside a cluster every pair is decided on the full sets, so the links, and
   with them the groups, are exact.

A table key or cluster with very many documents is dealt out as pairs of
blocks: every two blocks meet in one task, so no pair is left out and no task
holds the whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from reelstats.llm.components import components
from reelstats.llm.tables import buckets, documents, saved, texts_of
from reelstats.llm.words import SPAN, mix, slices, windows, word_hashes

SHINGLE = 5
#: Linked: PERCENT * union <= 100 * intersection.
PERCENT = 75
TUPLES, PER_TUPLE = 16, 2
HASHES = 2 * TUPLES * PER_TUPLE
#: Minhashes that must agree before a pair is looked at in full.
AGREE = HASHES // 2
#: Most documents of one key or cluster in a block.
BLOCK = 1024

_rng = np.random.default_rng(11)
_SHIFT = _rng.integers(0, 1 << 64, HASHES, dtype=np.uint64)
_SCALE = _rng.integers(0, 1 << 63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

Neighbours = Callable[[int, np.ndarray], np.ndarray]


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    words, first = word_hashes(texts)
    runs = windows(words, SHINGLE)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= SHINGLE:
            sets.append(np.unique(runs[a : b - SHINGLE + 1]))
        else:
            sets.append(windows(words[a:b], int(b - a))[:1] if b > a else runs[:0])
    return sets


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, most=SPAN):
            sets = shingle_sets(batch.column("text"))
            sizes = np.array([len(s) for s in sets], np.int64)
            marks = np.zeros((len(sets), HASHES), np.uint64)
            full = np.flatnonzero(sizes)
            if len(full):
                members = np.concatenate(sets)
                at = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
                for k in range(HASHES):
                    marks[full, k] = np.minimum.reduceat((members ^ _SHIFT[k]) * _SCALE[k], at)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([m.tobytes() for m in marks], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_id", "marks"],
            )


def _table_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each tuple of the first collection, with a byte of every minhash."""
    for batch in batches:
        marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint64).reshape(-1, HASHES)
        bytes_ = (mix(marks) >> np.uint64(56)).astype(np.uint8)
        short = pa.array([m.tobytes() for m in bytes_], pa.binary())
        for i in range(TUPLES):
            key = np.full(len(marks), i + 1, np.uint64)
            for k in range(PER_TUPLE):
                key = mix(key ^ marks[:, PER_TUPLE * i + k])
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), batch.column("doc_id"), short], ["key", "doc_id", "marks"]
            )


def in_blocks(rows: DataFrame, key: str, block: int = BLOCK) -> DataFrame:
    """Copy each row to the block pairs of its key: ``pair`` is -1 for a key that fits in one block.

    Every two rows of a key meet in at least one (``key``, ``pair``).
    """
    large = rows.groupBy(key).count().where(F.col("count") > block)
    large = saved(large.select(F.col(key).alias("large_key"), F.ceil(F.col("count") / block).alias("n")), "large-keys")
    own = F.pmod(F.xxhash64("doc_id"), F.col("n"))
    pair = F.when(F.col("n").isNull(), F.array(F.lit(-1).cast("long"))).otherwise(
        F.transform(
            F.sequence(F.lit(0).cast("long"), F.col("n") - 1),
            lambda other: F.least(own, other) * F.col("n") + F.greatest(own, other),
        )
    )
    return rows.join(large, rows[key] == large.large_key, "left").select(*rows.columns, F.explode(pair).alias("pair"))


def by_block(blocked: DataFrame, key: str, n: int) -> GroupedData:
    """Group rows from ``in_blocks``: each block pair of a large key is a group, small keys share ``n`` buckets."""
    large = F.col("pair") >= 0
    return blocked.groupBy(
        F.when(large, F.col(key)).alias("large"),
        F.when(large, F.col("pair")).otherwise(F.pmod(F.xxhash64(key), F.lit(n))).alias("bucket"),
    )


def spanning_links(ids: np.ndarray, neighbours: Neighbours) -> list[tuple[int, int]]:
    """Enough links to connect what ``neighbours`` connects: one for each row that is not the first of its group.

    ``neighbours(i, rest)`` tells which of the rows ``rest`` are linked with row i.
    """
    rest, links = np.argsort(ids, kind="stable"), []
    while len(rest) > 1:
        root, rest = rest[0], rest[1:]
        wave = [root]
        while wave and len(rest):
            hit = neighbours(wave.pop(), rest)
            found, rest = rest[hit], rest[~hit]
            wave.extend(found)
            links.extend((int(ids[root]), int(ids[x])) for x in found)
    return links


def _links_table(links: list[tuple[int, int]]) -> pa.Table:
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _groups(*keys: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers of each group of two or more equal keys."""
    order = np.lexsort(keys)
    new = np.ones(len(order), bool)
    new[1:] = np.any([k[order][1:] != k[order][:-1] for k in keys], axis=0)
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(order))
    for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1]):
        yield order[a:b]


def _rough_links(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    marks = np.frombuffer(b"".join(table["marks"].to_pylist()), np.uint8).reshape(-1, HASHES)
    second = np.ascontiguousarray(marks[:, HASHES // 2 :]).view(f"u{PER_TUPLE}")
    links: list[tuple[int, int]] = []
    for rows in _groups(table["key"].to_numpy(), table["pair"].to_numpy()):
        own, tables = marks[rows], second[rows]

        def meet(i: int, rest: np.ndarray, own: np.ndarray = own, tables: np.ndarray = tables) -> np.ndarray:
            shared = (tables[rest] == tables[i]).any(1)
            return shared & ((own[rest] == own[i]).sum(1) >= AGREE)

        links.extend(spanning_links(ids[rows], meet))
    return _links_table(links)


def _exact_links(table: pa.Table) -> pa.Table:
    ids = table["doc_id"].to_numpy()
    texts = table["text"].combine_chunks()
    links: list[tuple[int, int]] = []
    for rows in _groups(table["cluster"].to_numpy(), table["pair"].to_numpy()):
        sets = shingle_sets(texts.take(pa.array(rows)))
        sizes = np.array([len(s) for s in sets])
        known, members = np.unique(np.concatenate(sets), return_inverse=True)
        at = np.concatenate(([0], np.cumsum(sizes)))

        def meet(i: int, rest: np.ndarray) -> np.ndarray:
            mark = np.zeros(len(known), np.int64)
            mark[members[at[i] : at[i + 1]]] = 1
            shared = np.add.reduceat(mark[members], at[:-1])[rest]
            return 100 * shared >= PERCENT * (sizes[rest] + sizes[i] - shared)

        links.extend(spanning_links(ids[rows], meet))
    return _links_table(links)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by near-equal text.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` that links lead to, its own included) and ``kept``
    (true for that document).  Null and empty texts form groups of their own;
    ids must be distinct.  Other columns of ``docs`` are ignored; an empty table
    gives an empty result.
    """
    texts = texts_of(docs)
    sketches = saved(
        texts.mapInArrow(_sketch, "doc_id long, n_shingles long, set_id binary, marks binary"), "sketches"
    )
    sets = saved(
        sketches.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")),
        "sets",
    )
    firsts = sketches.join(sets.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi")
    rows = saved(firsts.select("doc_id", "marks").mapInArrow(_table_rows, "key long, doc_id long, marks binary"), "tables")
    n = buckets(rows, 50_000)
    rough = by_block(in_blocks(rows, "key", 4 * BLOCK), "key", n).applyInArrow(_rough_links, "a long, b long")
    clusters = components(rough)
    members = clusters.select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    members = saved(texts.join(members, "doc_id"), "cluster-texts")
    n = buckets(members, 2_000)
    exact = by_block(in_blocks(members, "cluster"), "cluster", n).applyInArrow(_exact_links, "a long, b long")
    groups = components(exact)
    folded = saved(
        sets.join(groups, sets.first_id == groups.node, "left").select(
            "set_id", F.coalesce("component", "first_id").alias("component_id")
        ),
        "set-components",
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.select("doc_id", "n_shingles", "set_id").join(folded, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    return near_duplicates(documents(spark, root))
