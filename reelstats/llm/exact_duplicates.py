"""Exact duplicates by recipe: documents as ordered lists of content-defined chunks.

Texts are equal when they are identical after lower-casing A to Z.  Each text is
cut where its own bytes say so, so equal texts fall into equal chunks.  A chunk
is first known by a 64-bit hash; the chunk store then checks by SHA-256 whether
everything under one hash is the same content, and numbers the contents if not.
Hash and number together are the verified identifier.  Documents are equal when
their identifier lists are: those lists are what gets shuffled and compared,
never the texts, however long they are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import documents, saved, texts_of
from reelstats.llm.words import SPAN, buffer_of, hashes, slices

#: Bytes that decide about a cut, and the least, usual and most bytes of a chunk.
WINDOW, LEAST, USUAL, MOST = 32, 2048, 4096, 32768

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def _marks(raw: np.ndarray) -> np.ndarray:
    """Where a chunk may end: the hash of the ``WINDOW`` bytes before falls in one of ``USUAL`` classes."""
    found = [np.zeros(0, np.int64)]
    for low in range(0, len(raw) - WINDOW + 1, SPAN):
        starts = np.arange(low, min(low + SPAN, len(raw) - WINDOW + 1))
        window = hashes(raw, starts, starts + WINDOW, fold=False)
        found.append(starts[window % np.uint64(USUAL) == 0] + WINDOW)
    return np.concatenate(found)


def chunk_ends(marks: np.ndarray, start: int, end: int) -> list[int]:
    """Ends of the chunks of the text in bytes ``start`` to ``end``; an empty text is one empty chunk."""
    ends = []
    while end - start > LEAST:
        k = np.searchsorted(marks, start + LEAST)
        start = min(int(marks[k]) if k < len(marks) else end, start + MOST, end)
        ends.append(start)
    return ends if ends and start == end else [*ends, end]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, most=SPAN):
            raw, at = buffer_of(batch.column("text"))
            raw = _LOWER[raw]
            marks = _marks(raw)
            ends = [chunk_ends(marks, int(a), int(b)) for a, b in zip(at[:-1], at[1:])]
            counts = np.array([len(e) for e in ends])
            stops = np.concatenate(ends).astype(np.int64)
            first = np.cumsum(counts) - counts
            starts = np.concatenate(([0], stops[:-1]))
            starts[first] = at[:-1]
            data = memoryview(raw)
            whole_text = [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at[:-1], at[1:])]
            row = np.repeat(np.arange(len(counts)), counts)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row_id").take(pa.array(row)),
                    batch.column("doc_id").take(pa.array(row)),
                    pa.array(np.arange(len(row)) - first[row]),
                    pa.array(hashes(raw, starts, stops, fold=False).view(np.int64)),
                    pa.array([hashlib.sha256(data[a:b]).digest() for a, b in zip(starts, stops)], pa.binary()),
                    pa.array(whole_text, pa.string()).take(pa.array(row)),
                ],
                ["row_id", "doc_id", "position", "hash", "content", "text_sha256"],
            )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (``doc_id``, ``text``) by equal text.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the largest
    ``doc_id`` with its text), ``group_size``, ``kept`` (true for one row of each
    group, which has that id) and ``text_sha256`` of the lower-cased text.  Null
    counts as an empty text, and empty texts are equal to each other.  Rows with
    equal ids are rows of their own, so a repeated row is a duplicate of itself; a
    row without an id is kept only if no row of its group has one.  Other columns
    of ``docs`` are ignored; an empty table gives an empty result.
    """
    chunks = saved(
        texts_of(docs).withColumn("row_id", F.monotonically_increasing_id()).mapInArrow(
            _chunks, "row_id long, doc_id long, position long, hash long, content binary, text_sha256 string"
        ),
        "chunks",
    )
    store = saved(chunks.groupBy("hash").agg(F.sort_array(F.collect_set("content")).alias("contents")), "chunk-store")
    identifier = F.struct("hash", F.array_position("contents", F.col("content")).alias("version"))
    recipes = saved(
        chunks.join(store, "hash")
        .groupBy("row_id")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.sort_array(F.collect_list(F.struct("position", identifier.alias("chunk")))).getField("chunk").alias("recipe"),
            F.first("text_sha256").alias("text_sha256"),
        ),
        "recipes",
    )
    groups = saved(
        recipes.groupBy("recipe").agg(F.max(F.struct("doc_id", "row_id")).alias("keep"), F.count("*").alias("group_size")),
        "recipe-groups",
    )
    return recipes.join(groups, "recipe").select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_id") == F.col("keep.row_id")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of equal texts and the one that stays."""
    return exact_duplicates(documents(spark, root))
