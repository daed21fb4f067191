"""Secret scan: known forms, and strings that surprise a primed compressor.

Three patterns find secrets by form: values assigned to a telling name, access
key ids, and long hexadecimal runs.  Beyond them, every long string of letters
and digits near a telling word is a candidate, and so is one that directly follows
or precedes a candidate, as the lines of a key block and the parts of a bearer
token do.  A zstandard compressor primed with common identifiers and with the text
around the candidate then shows how many bytes the candidate adds.  An identifier
made of words that the code uses adds some; a random key adds nearly all of its
length, and is reported as ``novel``.  Of other copies of the candidate only plain
words prime the compressor, so a key that stands there twice is as novel as one that
stands alone.  A value with other marks in it, assigned to a telling name, is a
candidate from eight characters on, with or without digits.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.tables import documents, texts_of
from reelstats.llm.words import slices

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
LEAST_VALUE, LEAST_ACCESS = 8, 16
#: The rest of a value: up to its closing quote on the same line, or else to white space or a quote.
_QUOTED = {q: re.compile(rf"[^{q}\n]*(?={q}(?!\w))") for q in "\"'"}
_UNQUOTED = re.compile(r"""[^\s"']*""")
#: Where an assigned value begins that the form above leaves out, as other marks stand in it.
_MARKED = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*(["']?)(?=[!-~]{8})([A-Za-z0-9+/_.=-]{0,7}[^\sA-Za-z0-9+/_.=-])""",
    re.ASCII | re.IGNORECASE,
)
#: Values that stand for something kept elsewhere: templates anywhere; calls, variables, links and further fields outside quotes.
_TEMPLATE = re.compile(r"[$%#]?[{(<\[]|%[A-Za-z_]|\*+")
_REFERENCE = re.compile(r"""[\w.:>-]*[(\[{<,;|&]|\$\w+(?:->|::|\W*$)""", re.ASCII)
#: Words that an assigned secret's name contains, and further ones that make a place sensitive.
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
CONTEXTS = (*NAMES, "credential", "bearer", "authorization", "private_key", "private key", "signature", "pwd", "passphrase")
_CONTEXT = re.compile("|".join(CONTEXTS), re.ASCII | re.IGNORECASE)
#: Characters before and after a string, line breaks included, in which a telling word makes it a candidate.
REACH = 100
_STRING = re.compile(r"(?:(?<![A-Za-z0-9+/_-])|(?<=-----))(?!-)(?:[A-Za-z0-9+/_]|-(?!----)){20,}={0,2}")
#: What may stand between the lines of a key block or the parts of a token.
_JOINT = re.compile(r"""(?:[\s.:"'>#*,+]|\\[nr]?){1,12}|\.[A-Za-z0-9_-]{1,19}\.""")
#: A short part between two long ones, and the short last line of a key block.
_SHORT_PART = re.compile(r"\.([A-Za-z0-9_-]+)(?=\.[A-Za-z0-9_-]{20})|(?:\s|\\[nr])+([A-Za-z0-9+/]+={0,2})(?=(?:\s|\\[nr])*-----END)")
#: A part of an identifier that is made of words, as opposed to one of a key.
_WORDS = re.compile("(?:[A-Z]+|[a-z]*(?:[A-Z][a-z]+)*)[0-9]{0,4}")
#: Characters of text before and after a candidate that prime the compressor.
AROUND = 2000
#: Bytes that a novel string adds for each of its own, at least.
NOVELTY = 0.8
#: Characters compressed at a time: so few that the compressor finds repeats, but does not recode single characters.
PIECE = 48
IDENTIFIERS = (
    "access_token refresh_token client_secret client_id session_id user_id user_name password_hash secret_key "
    "private_key public_key authorization authentication credentials configuration environment application "
    "get_token set_token create_token validate_token token_type token_expires_at api_key_header signature_version "
    "function return import export default class const static string integer boolean undefined null true false "
    "https http localhost example com org api v1 v2 index main test value response request content-type json "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx "
)
MASK = "[secret]"


class Span(NamedTuple):
    """Where a secret stands, in characters; ``value`` and ``close`` are where the part to hide begins and ends."""

    start: int
    rank: int
    end: int
    value: int
    close: int

    def __str__(self) -> str:
        return f"{KINDS[self.rank]}:{self.start}:{self.end}"


def added_bytes(candidate: str, around: str) -> int:
    """Bytes that ``candidate`` costs a compressor that knows the identifiers and the text around."""
    primer = zstandard.ZstdCompressionDict(
        (IDENTIFIERS + around).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    compressor = zstandard.ZstdCompressor(level=6, dict_data=primer, write_content_size=False, write_dict_id=False)
    pieces = [candidate[k : k + PIECE].encode() for k in range(0, len(candidate), PIECE)]
    return sum(len(compressor.compress(piece)) for piece in pieces) - len(pieces) * len(compressor.compress(b""))


def _is_novel(text: str, start: int, end: int) -> bool:
    return added_bytes(text[start:end], _around(text, start, end)) >= NOVELTY * (end - start)


def _candidates(text: str) -> list[re.Match]:
    """Long strings near a telling word, and those joined to them."""
    strings = list(_STRING.finditer(text))
    near = [
        bool(_CONTEXT.search(text, max(0, m.start() - REACH), m.start()) or _CONTEXT.search(text, m.end(), m.end() + REACH))
        for m in strings
    ]
    joined = [bool(_JOINT.fullmatch(text, a.end(), b.start())) for a, b in zip(strings, strings[1:])]
    for k in range(1, len(strings)):
        near[k] |= near[k - 1] and joined[k - 1]
    for k in range(len(strings) - 1, 0, -1):
        near[k - 1] |= near[k] and joined[k - 1]
    return [m for m, is_near in zip(strings, near) if is_near]


def _around(text: str, start: int, end: int) -> str:
    """The text around a candidate; of its other copies only the words are left."""
    own, size = text[start:end], end - start
    words = re.sub("[A-Za-z0-9]+", lambda m: m[0] if _WORDS.fullmatch(m[0]) else " " * len(m[0]), own)
    before = text[max(0, start - AROUND - size) : start].replace(own, words)
    after = text[end : end + AROUND + size].replace(own, words)
    return before[-AROUND:] + after[:AROUND]


def _value_end(text: str, start: int, at: int) -> int:
    """Where the value that begins at ``start`` and reaches ``at`` at least really ends."""
    quoted = _QUOTED.get(text[start - 1 : start])
    return ((quoted and quoted.match(text, at)) or _UNQUOTED.match(text, at)).end()


def _marked_values(text: str) -> Iterator[tuple[int, int]]:
    """Values with other marks in them that are assigned to a telling name."""
    for m in _MARKED.finditer(text):
        start = m.start(2)
        end = _value_end(text, start, start)
        value = text[start:end]
        if not m[1]:
            value = value.rstrip(".,;:!?)")
        letters = re.search("[A-Za-z]", value)
        if len(value) < LEAST_VALUE or not letters or _TEMPLATE.match(value) or not m[1] and _REFERENCE.match(value):
            continue
        # Several words in quotes are a sentence rather than a secret.
        if " " not in value:
            yield start, start + len(value)


class _Known:
    """Spans of one kind, which never overlap, to be asked for by place."""

    def __init__(self, spans: list[Span]) -> None:
        self.starts, self.ends = [s.start for s in spans], [s.end for s in spans]

    def touches(self, start: int, end: int) -> bool:
        """Whether a span overlaps the stretch."""
        k = bisect_left(self.starts, end) - 1
        return k >= 0 and self.ends[k] > start

    def covers(self, start: int, end: int) -> bool:
        """Whether one span holds the whole stretch."""
        k = bisect_left(self.starts, start + 1) - 1
        return k >= 0 and self.ends[k] >= end


def find_secrets(text: str) -> list[Span]:
    """All secrets of a text, by start and then by kind."""
    lower = text.lower()
    assigned = []
    if any(name in lower for name in NAMES):
        assigned = [
            Span(m.start(), 0, m.end(), m.start(2), _value_end(text, m.start(2), m.end()))
            for m in _ASSIGN.finditer(text)
            if len(m[2]) >= LEAST_VALUE
        ]
    access = [Span(m.start(), 1, m.end(), *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= LEAST_ACCESS]
    hexes = [Span(m.start(), 2, m.end(), *m.span()) for m in _HEX.finditer(text)]
    found = assigned + access + hexes
    if any(word in lower for word in CONTEXTS):
        values, forms = _Known(assigned), [_Known(access), _Known(hexes)]
        marked = [Span(a, 3, b, a, b) for a, b in _marked_values(text) if _is_novel(text, a, b)]
        found += marked
        valued = _Known(marked)
        for m in _candidates(text):
            start, end = m.span()
            mixed = re.search("[0-9]", m[0]) and re.search("[A-Za-z]", m[0])
            # A string that an assignment overlaps is its name or value; other forms may cover only a part of it.
            if not mixed or values.touches(start, end) or any(k.covers(start, end) for k in (*forms, valued)):
                continue
            if _is_novel(text, start, end):
                found.append(Span(start, 3, end, start, end))
                if short := _SHORT_PART.match(text, end):
                    a, b = short.span(short.lastindex)
                    found.append(Span(a, 3, b, a, b))
    return sorted(found)


def masked(text: str | None) -> str | None:
    """The text with every secret value replaced by ``MASK``; a null stays null."""
    if text is None:
        return None
    parts, at = [], 0
    for start, end in sorted((s.value, s.close) for s in find_secrets(text)):
        if start >= at:
            parts += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def secret_spans(docs: DataFrame) -> DataFrame:
    """Scan the texts of ``docs`` (``doc_id``, ``text``).

    Returns one row per row of ``docs``: ``doc_id``, the numbers ``n_assign``,
    ``n_access`` and ``n_hex``, ``base_sha256`` of these spans as
    ``kind:start:end`` joined by commas, and ``spans``, all spans in that form with
    the novel ones.  A null or empty text has none.  Further columns are ignored;
    an empty table gives an empty result.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                found = [find_secrets(t) for t in batch.column("text").to_pylist()]
                base = [",".join(str(s) for s in spans if KINDS[s.rank] != "novel") for spans in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")]
                    + [pa.array([sum(s.rank == k for s in spans) for spans in found], pa.int64()) for k in range(3)]
                    + [pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string())]
                    + [pa.array([",".join(map(str, spans)) for spans in found], pa.string())],
                    ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
                )

    return texts_of(docs).mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    )


def without_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked and every row and other column kept."""
    place = docs.columns.index("text")

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                texts = [masked(t) for t in batch.column(place).to_pylist()]
                yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return docs.mapInArrow(mask, docs.schema)


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets by kind and place."""
    return secret_spans(documents(spark, root))
