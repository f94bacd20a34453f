"""Decoding of the raw review columns into text and instants.

Both decoders are plain Spark expressions, so they run inside whole-stage
code generation and never raise: anything undecodable becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Standard-alphabet base64 characters with at most two padding characters at
# the end; together with a length that is a multiple of four this is exactly
# padded base64.  A single character-class loop keeps the regex linear on
# long texts, and \z anchors at the very end so a trailing newline fails.
BASE64_PATTERN = r"^[A-Za-z0-9+/]*={0,2}\z"

# A decimal number of seconds: optional sign, digits with an optional
# fraction, optional exponent.  NaN, Infinity and hex forms are rejected.
EPOCH_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Microseconds since the epoch of 0001-01-01T00:00:00 and 9999-12-31T23:59:59.999999 UTC.
MIN_MICROS = -62135596800000000
MAX_MICROS = 253402300799999999


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unquote(c: str | Column) -> Column:
    """Drop one pair of enclosing double quotes, if both are present."""
    c = _col(c)
    quoted = c.startswith('"') & c.endswith('"') & (F.length(c) >= 2)
    return F.when(quoted, c.substr(F.lit(2), F.length(c) - 2)).otherwise(c)


def decode_base64_text(c: str | Column) -> Column:
    """Base64 text (optionally quoted) to a UTF-8 string; null if undecodable.

    Null, empty, malformed base64 and bytes that are not UTF-8 all give null.
    The decoded text is kept byte for byte.
    """
    payload = unquote(c)
    n = F.length(payload)
    well_formed = (n > 0) & (n % 4 == 0) & payload.rlike(BASE64_PATTERN)
    raw = F.when(well_formed, F.unbase64(payload))
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_epoch_seconds(c: str | Column) -> Column:
    """Unix seconds in text to a timestamp, kept to the microsecond.

    The number is read exactly as a decimal and rounded to whole
    microseconds; non-numbers and instants outside years 1-9999 give null.
    """
    c = _col(c)
    seconds = F.when(c.rlike(EPOCH_PATTERN), c.try_cast("decimal(38,6)"))
    micros = F.try_multiply(seconds, F.lit(1000000)).try_cast("bigint")
    in_range = micros.between(F.lit(MIN_MICROS), F.lit(MAX_MICROS))
    return F.when(in_range, F.timestamp_micros(micros))


def utf8_length(c: str | Column) -> Column:
    """Length of a string in UTF-8 bytes."""
    return F.octet_length(_col(c))


def row_digest(*columns: str) -> Column:
    """SHA-256 of the columns' values, which differs whenever any of them does, null and empty text included."""
    values = [F.col(c).cast("string") for c in columns]
    marked = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*marked).cast("binary"), 256))
