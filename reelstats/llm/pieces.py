"""SentencePiece encoding and decoding with a table of last pieces.

In merge-type (BPE) models, the encoding of a text begins with the encodings of
its beginnings: each prefix has exactly one last piece.  So the text is read
once, left to right.  An automaton names the pieces that end at a place, and one
of them is the last piece there: the one that stays apart from the last piece
of what lies before it.  Whether two pieces stay apart is a property of the pair,
worked out once by merging their joined letters.  The ids are then read
backwards from the end.  The time is linear in the text, also without any space.

Pieces never reach over the start of a word, so words are encoded apart and
remembered.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from reelstats.llm.remember import Remembered
from reelstats.llm.tables import documents, texts_of
from reelstats.llm.words import slices

MODEL = "piece_bpe_32k.model"
_SPACE = "▁"
_PROBE = "  Two  words,\n\n12 cafés ▁ \U0001f9ea\x00 end "


class PieceCodec:
    """Encodes and decodes like the model's own library, for merge-type models with byte pieces.

    The library only reads the model file here.
    """

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.text_of: list[str | int] = []
        self.scores: dict[str, tuple[float, int]] = {}
        self.byte_id: dict[int, int] = {}
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)
            if library.is_byte(i):
                self.byte_id[int(piece[1:-1], 16)] = i
                self.text_of.append(int(piece[1:-1], 16))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.text_of.append("")
            else:
                self.text_of.append(piece.replace(_SPACE, " "))
                self.scores[self.text_of[-1]] = (-library.get_score(i), i)
        self.automaton = ahocorasick.Automaton()
        for piece, (_, i) in self.scores.items():
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.apart: dict[int, bool] = {}
        self.bytes_of = {str(i): t.encode() if isinstance(t, str) else bytes([t]) for i, t in enumerate(self.text_of)}
        self.word_ids = Remembered(lambda words: [",".join(map(str, self._encode_word(w))) for w in words])
        # A line break without a piece of its own is merged with nothing, so a word may end before it.
        self.stop = "" if "\n" in self.scores else "\n"
        self.runs = re.compile(f" +[^ {self.stop}]*" + f"|{self.stop}[^ {self.stop}]*" * bool(self.stop)).findall
        if len(self.byte_id) < 256 or self.encode(_PROBE) != library.encode(_PROBE):
            raise ValueError("the model is not of the merge type with byte pieces and unchanged text")

    def merged(self, text: str) -> list[str]:
        """Merge neighbours, best score first and leftmost among equals, until none can be."""
        parts = list(text)
        while True:
            best = min(
                ((self.scores[a + b][0], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.scores),
                default=None,
            )
            if best is None:
                return parts
            parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]

    def _stay_apart(self, left: int, right: int) -> bool:
        a, b = self.text_of[left], self.text_of[right]
        return self.merged(a + b) == [a, b]

    def _encode_word(self, word: str) -> list[int]:
        """The ids of one of ``words``."""
        if not self.stop or not word.startswith(self.stop):
            word = " " + word
        last: list[tuple[int, int] | None] = [None] * len(word)
        apart = self.apart
        for end, piece in self.automaton.iter(word):
            if last[end] is None:
                start = end - piece[1]
                before = last[start] if start >= 0 else None
                if before is not None:
                    pair = before[0] << 32 | piece[0]
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(before[0], piece[0])
                    if not fits:
                        continue
                last[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece is None:
                ids.extend(self.byte_id[b] for b in reversed(word[end].encode()))
                end -= 1
            else:
                ids.append(piece[0])
                end -= piece[1]
        return ids[::-1]

    def words(self, text: str) -> list[str]:
        """Parts of a text that are encoded apart: what follows a space, or begins with a line break.

        More spaces in a row stay at the front of the word they lead to.
        """
        if not text:
            return []
        text = " " + text.replace(_SPACE, " ")
        if "  " in text:
            return [run.removeprefix(" ") for run in self.runs(text)]
        if self.stop:
            text = text.replace(self.stop, " " + self.stop)
        return text.split(" ")[1:]

    def encode_joined(self, texts: list[str]) -> list[str]:
        """The ids of each text as decimal numbers joined by commas."""
        words = [self.words(t) for t in texts]
        ids = iter(self.word_ids([w for part in words for w in part]))
        return [",".join(islice(ids, len(part))) for part in words]

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without begin and end ids."""
        return [int(i) for i in self.encode_joined([text])[0].split(",") if i]

    def decode_joined(self, ids: str) -> str:
        """The text of decimal ids joined by commas; the space that encoding puts in front is taken off again."""
        if not ids:
            return ""
        text = b"".join(map(self.bytes_of.__getitem__, ids.split(",")))
        return text.removeprefix(b" ").decode("utf-8", "replace")

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids."""
        return self.decode_joined(",".join(map(str, ids)))


@lru_cache(1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def piece_digests(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode the texts of ``docs`` (``doc_id``, ``text``) and decode them again.

    Returns one row per row of ``docs``: ``doc_id``, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by commas) and ``decoded_sha256`` (of the decoded
    text in UTF-8).  A null or empty text has no ids and decodes to an empty
    text.  Further columns are ignored; an empty table gives an empty result.
    """

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for whole in batches:
            for batch in slices(whole):
                ids = codec.encode_joined(batch.column("text").to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id"),
                        pa.array([i.count(",") + 1 if i else 0 for i in ids], pa.int64()),
                        pa.array([sha(i) for i in ids], pa.string()),
                        pa.array([sha(codec.decode_joined(i)) for i in ids], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
                )

    return texts_of(docs).mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_piece_digests(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's piece ids and decoded text; ``tokenizers`` is the folder of the model file."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL), "rb") as file:
        return piece_digests(documents(spark, root), file.read())
