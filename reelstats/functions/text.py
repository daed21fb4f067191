"""Text column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as Python's str.strip / str.split see it: the space
# separators (Zs, Zl, Zp), the ASCII controls \t \n \v \f \r, the
# information separators U+001C..U+001F and NEXT LINE U+0085.
WS_CLASS = r"[\p{Z}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}]"

# Code points that can be emoji: anything that is not a letter, mark,
# number, punctuation or white space.  U+FE0F (a mark) falls outside.
SYMBOL_CLASS = r"[^\p{L}\p{M}\p{N}\p{P}\p{Z}\s]"

# Tokens that mean "missing" in exported text columns.
NULL_TOKENS = ("NA", "N/A", "missing", "")


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: Column | str) -> Column:
    """Remove Unicode white space at both ends; ``trim`` only removes spaces."""
    return F.regexp_replace(_c(col), rf"^{WS_CLASS}+|{WS_CLASS}+$", "")


def standardize_id(col: Column | str) -> Column:
    """Id as text with outer white space removed; case kept, null stays null."""
    return strip_ws(_c(col).cast("string"))


def normalize_text(col: Column | str) -> Column:
    """Lower-cased text with outer white space removed and inner runs made one space."""
    return F.lower(F.regexp_replace(strip_ws(col), rf"{WS_CLASS}+", " "))


def truncate_text(col: Column | str, n: int, marker: str = "") -> Column:
    """First ``n`` code points; ``marker`` is appended only when text was cut."""
    c = _c(col)
    cut = F.substring(c, 1, n)
    if marker:
        cut = F.concat(cut, F.lit(marker))
    return F.when(F.length(c) > n, cut).otherwise(c)


def null_tokens_to_null(col: Column | str, tokens=NULL_TOKENS) -> Column:
    """Null when the text is one of the missing-value tokens."""
    c = _c(col)
    return F.when(~c.isin(*tokens), c)


def contains_literal(col: Column | str, term: str) -> Column:
    """Case-insensitive literal substring test; ``%`` and ``_`` are plain characters."""
    return F.contains(F.lower(_c(col)), F.lower(F.lit(term)))
