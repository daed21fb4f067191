"""Hierarchical packing of documents into training sequences of several lengths.

Documents are turned into token ids and routed to the shortest context that holds
them (what is longer than the longest context is first cut into full ones).  The
tiers are packed from the longest to the shortest.  A document opens a sequence of
its tier, and the gap behind it is filled from the shorter tiers: with the largest
pieces that fit, and at last with the beginning of one that does not.  So every
sequence is exactly full.  What is left of a partition, less than the shortest
context, is packed together with what other partitions leave; only the last
sequence of such a group is padded.

Sequences of one tier are dealt into step groups of equal length in tokens,
largest attention cost first and back and forth, so that the groups of a batch
of documents take about the same time in training.
"""

from __future__ import annotations

import os
import re
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice
from typing import NamedTuple
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelstats.llm.remember import Remembered
from reelstats.llm.tables import documents, saved, texts_of
from reelstats.llm.words import SPAN, slices

VOCABULARY = "word_bpe_49k.json"
#: Context sizes in tokens, shortest first.
TIERS = (512, 1024, 2048, 4096)
#: Tokens of a step group.
STEP = 16 * TIERS[-1]
#: Ends every document.
END_ID = 2
#: Left-over pieces packed together.
TOGETHER = 5_000

#: Common marks that may follow a word, and what the vocabulary puts at the end of a word's last token.
MARKS, WORD_END = ".,!?;:|#*$%&", "</w>"
_WORDS = re.compile("[^\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]+").findall
_CONTROLS = re.compile("[\\x1c-\\x1f]").search

_ID = 4
_PIECE = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, context long, step_group long"
)


class Piece(NamedTuple):
    """Part of a document: little-endian 32-bit ids, and where it starts there."""

    doc_id: int
    start: int
    ids: memoryview
    doc_tokens: int

    @property
    def length(self) -> int:
        return len(self.ids) // _ID

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * _ID
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + length, ids=self.ids[at:])


def fill(pieces: list[Piece]) -> tuple[list[tuple[int, list[Piece]]], list[Piece]]:
    """Pack pieces into full sequences (context size and pieces); the rest is shorter than the shortest context."""
    sequences, short = [], []
    for piece in pieces:
        while piece.length > TIERS[-1]:
            whole, piece = piece.cut(TIERS[-1])
            sequences.append((TIERS[-1], [whole]))
        short.append(piece)
    short.sort(key=lambda p: p.length)
    lengths = [p.length for p in short]
    left = sum(lengths)
    while left >= TIERS[0]:
        context = TIERS[bisect_left(TIERS, lengths[-1])]
        while context > left:
            context //= 2
        sequence, gap = [], context
        while gap:
            k = bisect_right(lengths, gap) - 1
            if k < 0:
                # Nothing fits whole: the shortest piece gives its beginning.
                lengths.pop(0)
                piece, rest = short.pop(0).cut(gap)
                at = bisect_left(lengths, rest.length)
                lengths.insert(at, rest.length)
                short.insert(at, rest)
            else:
                lengths.pop(k)
                piece = short.pop(k)
            sequence.append(piece)
            gap -= piece.length
        sequences.append((context, sequence))
        left -= context
    return sequences, short


def step_groups(sequences: list[tuple[int, list[Piece]]]) -> list[int]:
    """A group number for each sequence: one context size and at most ``STEP`` tokens in a group, costs spread evenly."""
    groups, used = [0] * len(sequences), 0
    for context in TIERS:
        own = [i for i, (size, _) in enumerate(sequences) if size == context]
        own.sort(key=lambda i: -sum(p.length**2 for p in sequences[i][1]))
        n = -(-len(own) * context // STEP)
        for k, i in enumerate(own):
            lap, place = divmod(k, n)
            groups[i] = used + (place if lap % 2 == 0 else n - 1 - place)
        used += n
    return groups


def _rows(sequences: list[tuple[int, list[Piece]]], number: int) -> Iterator[tuple]:
    for k, ((context, sequence), group) in enumerate(zip(sequences, step_groups(sequences))):
        offset = 0
        for p in sequence:
            yield p.doc_id, p.start, p.length, zlib.crc32(p.ids), p.doc_tokens, number + k, offset, context, number + group
            offset += p.length


def _table(rows: list[tuple], names: list[str]) -> dict[str, list]:
    return {name: [r[k] for r in rows] for k, name in enumerate(names)}


class WordIds:
    """A tokenizer's ids as bytes, remembering words: white space always parts tokens in this vocabulary."""

    def __init__(self, vocabulary: str):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.ids_of = Remembered(self._encode_words)
        size = self.tokenizer.get_vocab_size()
        self.ends_word = np.array([(self.tokenizer.id_to_token(i) or "").endswith(WORD_END) for i in range(size)])

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Encode words; common marks behind a letter are tokens of their own, so both parts are remembered words too."""
        stems = [w.rstrip(MARKS) for w in words]
        stems = [s if s and s[-1].isalpha() and s[-1] < "\u0130" else w for s, w in zip(stems, words)]
        parts = iter(self.ids_of([p for s, w in zip(stems, words) if s != w for p in (s, w[len(s) :])]))
        whole = iter(self._encode_parts([w for s, w in zip(stems, words) if s == w]))
        return [next(whole) if s == w else next(parts) + next(parts) for s, w in zip(stems, words)]

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        """Encode words of letters all at once, as each has one last token, and others one by one."""
        plain = [p for p in parts if normalize("NFC", p.lower()).isalpha()]
        found = np.array(self.tokenizer.encode(" ".join(plain), add_special_tokens=False).ids, np.uint32)
        data, ids, start = found.tobytes(), {}, 0
        for part, end in zip(plain, ((np.flatnonzero(self.ends_word[found]) + 1) * _ID).tolist()):
            ids[part] = data[start:end]
            start = end
        for part in set(parts).difference(ids):
            ids[part] = np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, np.uint32).tobytes()
        return [ids[p] for p in parts]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit numbers."""
        # str.split() also parts at four control characters that are no white space to the tokenizer.
        # The tokenizer ignores case; only the lower case of a capital sigma depends on its place.
        texts = [t if "\u03a3" in t else t.lower() for t in texts]
        words = [_WORDS(t) if _CONTROLS(t) else t.split() for t in texts]
        ids = iter(self.ids_of([w for part in words for w in part]))
        return [b"".join(islice(ids, len(part))) for part in words]


@lru_cache(1)
def _word_ids(vocabulary: str) -> WordIds:
    return WordIds(vocabulary)


def packed_sequences(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences of at most 4096 tokens.

    ``vocabulary`` is the text of a tokenizer file.  Returns one row per piece:
    ``doc_id``, ``start`` and ``length`` in the document's ids, ``ids_crc32`` of the
    ids as little-endian 32-bit numbers, ``doc_tokens`` of the whole document with
    its end id, ``sequence_id``, ``offset`` in the sequence, ``context`` (the
    sequence's size) and ``step_group``.  Each id lies in exactly one piece.  A
    null or empty text is its end id alone.  Rows with equal ids are packed one
    by one.  Further columns are ignored; an empty table gives an empty result.
    """
    names = [c.split()[0] for c in _PIECE.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number, left = _word_ids(vocabulary), TaskContext.get().partitionId() << 32, []
        schema = pa.schema([(n, pa.int64()) for n in names] + [("ids", pa.binary())])
        end = END_ID.to_bytes(_ID, "little")
        for whole in batches:
            # The words of a slice take about ten times its bytes.
            for batch in slices(whole, most=SPAN):
                ids = [memoryview(x + end) for x in encoder.encode(batch.column("text").to_pylist())]
                new = [Piece(d, 0, x, len(x) // _ID) for d, x in zip(batch.column("doc_id").to_pylist(), ids)]
                sequences, left = fill(left + new)
                rows = list(_rows(sequences, number))
                number += len(sequences)
                yield pa.RecordBatch.from_pydict(_table(rows, names) | {"ids": [None] * len(rows)}, schema)
        # The worker may go on to other work.
        encoder.ids_of.forget()
        rows = [(p.doc_id, p.start, p.length, None, p.doc_tokens, None, None, None, None, bytes(p.ids)) for p in left]
        yield pa.RecordBatch.from_pydict(_table(rows, [*names, "ids"]), schema)

    def pack_rest(table: pa.Table) -> pa.Table:
        left = [
            Piece(r["doc_id"], r["start"], memoryview(r["ids"]), r["doc_tokens"])
            for r in table.select(["doc_id", "start", "ids", "doc_tokens"]).to_pylist()
        ]
        number = (1 << 62) + (table["bucket"][0].as_py() << 32)
        sequences, last = fill(left)
        if last:
            sequences.append((TIERS[-1], last))
        return pa.table(_table(list(_rows(sequences, number)), names), pa.schema([(n, pa.int64()) for n in names]))

    packed = saved(texts_of(docs).mapInArrow(pack, f"{_PIECE}, ids binary"), "packed")
    rest = packed.where("ids IS NOT NULL")
    bucket = F.pmod(F.xxhash64("doc_id", "start"), F.lit(-(-rest.count() // TOGETHER) or 1))
    rest = rest.select("*", bucket.alias("bucket")).groupBy("bucket").applyInArrow(pack_rest, _PIECE)
    return packed.where("ids IS NULL").drop("ids").unionByName(rest)


def vocabulary_text(tokenizers: str | None = None) -> str:
    """The tokenizer file of a folder, ``TOKENIZER_DIR`` if none is given."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packed_sequences(documents(spark, root), vocabulary_text(tokenizers))
