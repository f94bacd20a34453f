"""Plain-Python versions of the decoding and scoring rules, for comparison.

They process rows one at a time on the test machine and are only used to
check the Spark operators on small tables.
"""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

STRIP = " \t.!,@()#$£&"
NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
EPOCH = dt.datetime(1970, 1, 1)


def decode_text(raw):
    if raw is None:
        return None
    s = raw
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        s = s[1:-1]
    if s == "" or len(s) % 4 or not re.fullmatch(r"[A-Za-z0-9+/]*={0,2}", s):
        return None
    try:
        data = base64.b64decode(s, validate=True)
    except (binascii.Error, ValueError):
        return None
    try:
        return data.decode("utf-8")
    except UnicodeDecodeError:
        return None


def decode_date(raw):
    if raw is None or not NUMBER.fullmatch(raw):
        return None
    try:
        seconds = Decimal(raw)
    except InvalidOperation:
        return None
    if abs(seconds) > Decimal(10) ** 13:
        return None
    micros = int((seconds * 1000000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    if not (-62135596800000000 <= micros <= 253402300799999999):
        return None
    return EPOCH + dt.timedelta(microseconds=micros)


def tokens(text, stopwords):
    if text is None:
        return []
    out = []
    for piece in text.replace("\n", " ").split(" "):
        t = piece.strip(STRIP).lower()
        if len(t) > 1 and t not in stopwords:
            out.append(t)
    return out


def lexicon_map(rows):
    """rows of (line_no, word, score): the later line wins."""
    best = {}
    for line_no, word, score in rows:
        if word not in best or line_no > best[word][0]:
            best[word] = (line_no, score)
    return {w: s for w, (_, s) in best.items()}


def stopword_set(words):
    return {w.strip(" \t\r\n") for w in words if w.strip(" \t\r\n")}


def polarity(text, stopwords, lexicon):
    return sum(lexicon.get(t, 0) for t in tokens(text, stopwords))
