"""Scores of a word-pair language model smoothed by deleted interpolation.

The probability of a word after another is a mixture of three estimates: the
pair's relative frequency, the word's relative frequency, and an equal share for
every known word and one unknown.  The mixture weights depend on how often the
context was seen, in buckets that double in width.  They are learned by
expectation-maximisation on documents deleted from the counts: a seventh of the
training documents.  The final counts hold all training documents.

Counting works on blocks of documents.  A block sends each distinct word and
word pair once, with its number, to the hash range that owns it; the range adds
up the numbers of all blocks and answers each block in the block's own order.
So nothing that grows with the corpus is broadcast or held in one task, and a
word in every document costs one entry a block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import documents, saved
from reelstats.llm.words import SPAN, mix, slices, word_hashes

#: Bytes of text in a block.
BLOCK = 3 * SPAN
#: Stands for the end of a text, and for what comes before its first word.
END = np.uint64(0x5DEECE66D)
#: What a document is for: scored only, counted, or deleted from the counts to learn the weights.
SCORED, COUNTED, DELETED = 0, 1, 2
ROUNDS = 60
#: Probabilities are told apart by half powers of two when weights are learned, contexts by powers of two.
FINENESS, WIDEST = 2, 64

_BLOCK_COLUMNS = "block long, deleted boolean, counted long, kept long, doc_ids binary, named binary, roles binary, first binary, vocabulary binary, codes binary"


def _packed(x: np.ndarray) -> bytes:
    """Whole numbers, compressed with all lowest bytes first: the high ones are mostly zeros."""
    return zstandard.compress(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _packed_keys(x: np.ndarray) -> bytes:
    """Sorted hashes, as the steps between them."""
    return _packed(np.diff(x, prepend=np.uint64(0)))


def _unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for whole in batches:
        roles = whole.column("role").to_numpy(zero_copy_only=False)
        for deleted in (False, True):
            part = whole.filter(pa.array((roles == DELETED) == deleted))
            for batch in slices(part, most=BLOCK):
                words, first = word_hashes(batch.column("text"))
                tokens = np.insert(words, first[1:], END)
                first = first + np.arange(len(first))
                vocabulary, codes = np.unique(tokens, return_inverse=True)
                role = batch.column("role").to_numpy(zero_copy_only=False)
                lengths = np.diff(first)
                row = [
                    number, deleted, int(lengths[role != SCORED].sum()), int(lengths[role == COUNTED].sum()),
                    batch.column("doc_id").fill_null(0).to_numpy().tobytes(),
                    batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False).tobytes(), role.astype(np.uint8).tobytes(), _packed(first),
                    _packed_keys(vocabulary), _packed(codes.astype(np.uint32)),
                ]
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], [x.split()[0] for x in _BLOCK_COLUMNS.split(", ")])
                number += 1


class Block:
    """The tokens of a block and its distinct words and pairs, in the order in which their numbers travel."""

    def __init__(self, row: dict):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        self.named = np.frombuffer(row["named"], bool)
        self.roles = np.frombuffer(row["roles"], np.uint8)
        self.first = _unpacked(row["first"], np.int64)
        self.words = _unpacked(row["codes"], np.uint32).astype(np.int64)
        vocabulary = _unpacked_keys(row["vocabulary"])
        end = np.searchsorted(vocabulary, END)
        self.contexts = np.concatenate(([end], self.words[:-1]))
        self.contexts[self.first[:-1]] = end
        pairs, self.pairs = np.unique(self.contexts * len(vocabulary) + self.words, return_inverse=True)
        left, right = np.divmod(pairs, len(vocabulary))
        joined = mix(mix(vocabulary[left]) + vocabulary[right])
        # The lowest bit tells words from pairs.
        keys = np.concatenate((vocabulary & ~np.uint64(1), joined | np.uint64(1)))
        self.n_words = len(vocabulary)
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def numbers(self, role: int) -> np.ndarray:
        """How often each key occurs in the documents of a role."""
        of_role = np.repeat(self.roles == role, np.diff(self.first))
        words = np.bincount(self.words[of_role], minlength=self.n_words)
        pairs = np.bincount(self.pairs[of_role], minlength=len(self.order) - self.n_words)
        return np.concatenate((words, pairs))[self.order]

    def per_token(self, answers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each token, the answers for its pair, its word and its context."""
        own = np.empty(len(answers), np.int64)
        own[self.order] = answers
        return own[self.n_words :][self.pairs], own[: self.n_words][self.words], own[: self.n_words][self.contexts]


def _ask(ranges: int):
    """Send the keys of each block, with their numbers, to the hash ranges that own them."""
    bits = np.uint64(64 - (ranges.bit_length() - 1))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1).to_pylist()[0]
                block = Block(row)
                kept, deleted = block.numbers(COUNTED), block.numbers(DELETED)
                owner = (block.keys >> bits).astype(np.int64)
                cuts = np.flatnonzero(np.diff(owner, prepend=-1))
                parts = list(zip(cuts, [*cuts[1:], len(owner)]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["block"]] * len(parts)),
                        pa.array([row["deleted"]] * len(parts)),
                        pa.array(owner[cuts]),
                        pa.array([_packed_keys(block.keys[a:b]) for a, b in parts], pa.binary()),
                        pa.array([_packed(kept[a:b]) for a, b in parts], pa.binary()),
                        pa.array([_packed(deleted[a:b]) for a, b in parts], pa.binary()),
                    ],
                    ["block", "deleted", "owner", "keys", "kept", "left_out"],
                )

    return ask


def _answer(table: pa.Table) -> pa.Table:
    """Add up the numbers of a hash range and give every block the sums of its keys."""
    keys = [_unpacked_keys(x) for x in table["keys"].to_pylist()]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    known, at = np.unique(np.concatenate(keys), return_inverse=True)
    summed = [
        np.bincount(at, np.concatenate([_unpacked(x, np.int64) for x in table[c].to_pylist()]), len(known)).astype(np.int64)
        for c in ("kept", "left_out")
    ]
    kept, counted = summed[0], summed[0] + summed[1]
    word = known & np.uint64(1) == 0
    types = [[int((n[word] > 0).sum())] + [0] * (len(keys) - 1) for n in (kept, counted)]
    return pa.table(
        {
            "block": table["block"],
            "deleted": table["deleted"],
            "owner": table["owner"],
            "kept": pa.array([_packed(x) for x in np.split(kept[at], ends)], pa.binary()),
            "counted": pa.array([_packed(x) for x in np.split(counted[at], ends)], pa.binary()),
            "kept_types": pa.array(types[0]),
            "counted_types": pa.array(types[1]),
        }
    )


def _numbers_of(answers: pa.Table, column: str) -> np.ndarray:
    rows = sorted(zip(answers["owner"].to_pylist(), answers[column].to_pylist()))
    return np.concatenate([_unpacked(x, np.int64) for _, x in rows])


def _estimates(pair: np.ndarray, word: np.ndarray, context: np.ndarray, tokens: int, types: int) -> np.ndarray:
    """The three estimates of each token's probability, from the finest to the plainest."""
    return np.stack([pair / np.maximum(context, 1), word / max(tokens, 1), np.full(len(word), 1 / (types + 1))])


def _bucket(context: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(context + 1.0)).astype(np.int64)


def _tally(tokens: int, types: int):
    """Count the deleted documents' tokens by context bucket and rounded estimates."""

    def tally(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(block.to_pylist()[0])
        pair, word, context = own.per_token(_numbers_of(answers, "kept"))
        fine, plain, _ = _estimates(pair, word, context, tokens, types)
        level = [np.where(p > 0, np.round(-FINENESS * np.log2(np.where(p > 0, p, 1))), -1) for p in (fine, plain)]
        rows, n = np.unique(np.stack([_bucket(context), *level]).astype(np.int64), axis=1, return_counts=True)
        return pa.table({"bucket": rows[0], "fine": rows[1], "plain": rows[2], "n": n})

    return tally


def learn_weights(bucket: np.ndarray, estimates: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Mixture weights by context bucket (rows) that make the counted tokens likeliest.

    ``estimates`` has a row for each part of the mixture.  Every weight starts
    from, and keeps, the count of one token, so none is ever zero, except that a
    context never seen (bucket 0) has no pairs and gives the first part no weight.
    """
    weights = np.full((WIDEST + 1, len(estimates)), 1 / len(estimates))
    for _ in range(ROUNDS):
        share = weights[bucket].T * estimates
        share *= n / share.sum(0)
        gained = np.stack([np.bincount(bucket, s, WIDEST + 1) for s in share], 1) + 1
        gained[0, 0] = 0
        weights = gained / gained.sum(1, keepdims=True)
    return weights


def _score(tokens: int, types: int, weights: np.ndarray):
    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = Block(block.to_pylist()[0])
        pair, word, context = own.per_token(_numbers_of(answers, "counted"))
        mixed = (weights[_bucket(context)].T * _estimates(pair, word, context, tokens, types)).sum(0)
        sums = lambda x: np.add.reduceat(x, own.first[:-1])
        return pa.table(
            {
                "doc_id": pa.array(own.doc_ids, mask=~own.named),
                "held_out": own.roles == SCORED,
                "n_tokens": np.diff(own.first),
                "n_known": sums((word > 0).astype(np.int64)),
                "train_tokens": np.full(len(own.doc_ids), tokens),
                "base_score": sums(np.log10((word + 1) / (tokens + types + 1))),
                "score": sums(np.log10(mixed)),
            }
        )

    return score


def language_scores(docs: DataFrame) -> DataFrame:
    """Score the texts of ``docs`` with a model of those whose ``training`` is true.

    Returns one row per row of ``docs``: ``doc_id``, ``held_out`` (not in
    training), ``n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (add-one word frequencies) and
    ``score`` (the interpolated model); both scores are log10 probabilities of
    the whole text.  A null text is empty and has only its end; a null
    ``training`` is false.  Rows with equal ids or none are scored and counted one
    by one.  Without any training text all words are unknown.
    Further columns are ignored; an empty table gives an empty result.
    """
    role = (
        F.when(~F.coalesce("training", F.lit(False)), SCORED)
        .when(F.pmod(F.xxhash64(F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))), F.lit(7)) == 0, DELETED)
        .otherwise(COUNTED)
    )
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), role.alias("role")
    )
    blocks = saved(texts.mapInArrow(_blocks, _BLOCK_COLUMNS), "token-blocks")
    counted, kept = blocks.agg(F.coalesce(F.sum("counted"), F.lit(0)), F.coalesce(F.sum("kept"), F.lit(0))).first()
    least = max(4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), counted // 2_000_000, 2)
    asked = blocks.mapInArrow(
        _ask(1 << (least - 1).bit_length()), "block long, deleted boolean, owner long, keys binary, kept binary, left_out binary"
    )
    answers = saved(
        asked.groupBy("owner").applyInArrow(
            _answer,
            "block long, deleted boolean, owner long, kept binary, counted binary, kept_types long, counted_types long",
        ),
        "token-counts",
    )
    kept_types, types = answers.agg(
        F.coalesce(F.sum("kept_types"), F.lit(0)), F.coalesce(F.sum("counted_types"), F.lit(0))
    ).first()

    def with_answers(some: str):
        return blocks.where(some).groupBy("block").cogroup(answers.where(some).groupBy("block"))

    tally = (
        with_answers("deleted")
        .applyInArrow(_tally(kept, kept_types), "bucket long, fine long, plain long, n long")
        .groupBy("bucket", "fine", "plain")
        .agg(F.sum("n").alias("n"))
        .toPandas()
        .to_numpy(np.int64)
        .T
    )
    back = lambda level: np.where(level < 0, 0, 2.0 ** (-level / FINENESS))
    even = np.full(tally.shape[1], 1 / (kept_types + 1))
    weights = learn_weights(tally[0], np.stack([back(tally[1]), back(tally[2]), even]), tally[3])
    return with_answers("true").applyInArrow(
        _score(counted, types, weights),
        "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )


def document_language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every document, learning from those whose id's checksum does not leave 2 when divided by 7."""
    docs = documents(spark, root)
    return language_scores(docs.withColumn("training", F.crc32(F.col("doc_id").cast("string")) % 7 != 2))
