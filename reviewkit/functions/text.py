"""Review tokenisation.

A review is split the way the sentiment ranking has always split it: line
feeds become spaces, the text is split on the single space character (so
runs of spaces give empty pieces, and tabs or carriage returns stay inside a
piece), edge punctuation is stripped from both ends and the piece is
lower-cased.  Pieces of one character or less and stop words are dropped
later, by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of every piece: space, tab and . ! , @ ( ) # $ £ &
STRIP_CHARS = " \t.!,@()#$£&"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def token_pieces(text: str | Column) -> Column:
    """Array of raw pieces of a text: LF to space, split on single spaces."""
    return F.split(F.translate(_col(text), "\n", " "), " ", -1)


def normalize_piece(piece: Column) -> Column:
    """Strip edge punctuation from a piece and lower-case it."""
    return F.lower(F.btrim(piece, F.lit(STRIP_CHARS)))


def tokenize_text(text: str | Column) -> Column:
    """Array of normalised pieces, in order; a null text gives an empty array.

    Short pieces and stop words are still present; see
    ``reviewkit.operators.sentiment.review_tokens`` for the full rule.
    """
    pieces = token_pieces(F.coalesce(_col(text), F.lit("")))
    return F.transform(pieces, normalize_piece)
