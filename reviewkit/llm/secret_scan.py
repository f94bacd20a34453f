"""Secrets in texts: known formats, and strings too random for language.

Known formats are found by their patterns: a value assigned to a name such as
``password``, an access key, and a long run of hex digits.  Besides, every long
string of letters, digits and the marks of encoded bytes is a candidate.  A window
slides over it, and the Shannon entropy of the characters in the window is kept
up to date from the counts of the one that enters and the one that leaves.  A
candidate whose highest entropy passes the limit of its character class is a
secret, unless the allow-list knows it.

All of it is expressions on single rows, so nothing is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds in the order in which spans at one place are listed: pattern, group that is measured, its least length.
FORMATS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "entropy"
WINDOW = 20
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{WINDOW},}}={{0,2}}"
# Character classes: the first whose pattern a candidate matches sets the bits per character it has to reach.
CLASSES = (
    (r"^[0-9]+$", 5.0),                                # numbers are no keys: 5 bits are out of reach
    (r"^([0-9a-f]+|[0-9A-F]+)$", 3.0),
    (r"^(?=[^0-9]*[0-9])(?=[^A-Za-z]*[A-Za-z])", 3.8),
    (r"^", 4.05),                                      # letters alone, of which long words reach 3.7
)
# Strings that are random to the eye but public: UUIDs, alphabets and placeholders.
ALLOWED = (
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)abcdefgh|12345678|example|placeholder",
)
BLOCK = 1024
_FIRST, _LAST = ord("+"), ord("z")  # range of the characters of candidates


def _offsets(lengths: Column) -> Column:
    """Sum of all elements before each element; in blocks, as a growing array is copied at each step."""
    def within(values: Column, first: Column) -> Column:
        zero = F.struct(first.cast("long").alias("total"), F.array().cast("array<bigint>").alias("out"))
        return F.aggregate(values, zero, lambda a, x: F.struct(
            (a["total"] + x).alias("total"), F.concat(a["out"], F.array(a["total"])).alias("out")), lambda a: a["out"])

    def over(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda a, x: a + x))
        return F.flatten(F.zip_with(blocks, within(totals, F.lit(0)), within))

    starts = F.sequence(F.lit(1), F.greatest(F.size(lengths), F.lit(1)), F.lit(BLOCK))
    # A one-element array binds the blocks once for both uses.
    return F.flatten(F.transform(F.array(F.transform(starts, lambda s: F.slice(lengths, s, BLOCK))), over))


def _matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """(start, end, value) of matches of a pattern, in code points; ``value`` is the text of ``group``, of ``least`` characters or more."""
    whole, value = (F.regexp_extract_all(text, F.lit(pattern), F.lit(g)) for g in (0, group))
    gaps = F.split(text, pattern, -1)
    lengths = F.flatten(F.zip_with(gaps, whole, lambda gap, match: F.array(F.length(gap), F.coalesce(F.length(match), F.lit(0)))))
    bounds = _offsets(F.transform(lengths, lambda n: n.cast("long")))

    def spans(at: Column) -> Column:
        return F.transform(value, lambda v, i: F.struct(
            F.get(at, 2 * i + 1).alias("start"), F.get(at, 2 * i + 2).alias("end"), v.alias("value")))

    none = F.array().cast("array<struct<start:bigint,end:bigint,value:string>>")
    return F.when(text.rlike(pattern), F.filter(
        F.flatten(F.transform(F.array(bounds), spans)), lambda m: F.length(m["value"]) >= least)).otherwise(none)


def highest_entropy(text: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of a candidate."""
    def weight(n: Column) -> Column:
        return F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def over(codes: Column) -> Column:
        def step(state: Column, i: Column) -> Column:
            counts, new, old = state["counts"], F.get(codes, i), F.coalesce(F.get(codes, i - window), F.lit(-1))
            more, less = F.get(counts, new), F.coalesce(F.get(counts, F.nullif(old, F.lit(-1))), F.lit(0))
            total = F.when(new == old, state["total"]).otherwise(
                state["total"] + weight(more + 1) - weight(more) + weight(less - 1) - weight(less))
            return F.struct(
                F.transform(counts, lambda n, c: n + (c == new).cast("int") - (c == old).cast("int")).alias("counts"),
                total.alias("total"),
                F.when(i >= window - 1, F.greatest(state["best"], math.log2(window) - total / window))
                .otherwise(state["best"]).alias("best"))

        zero = F.struct(F.array_repeat(F.lit(0), _LAST - _FIRST + 1).alias("counts"), F.lit(0.0).alias("total"),
                        F.lit(0.0).alias("best"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), zero, step, lambda state: state["best"])

    return F.transform(F.array(F.transform(F.split(text, ""), lambda c: F.ascii(c) - _FIRST)), over)[0]


def _is_random(text: Column, allowed: Sequence[str]) -> Column:
    limit = F.when(text.rlike(CLASSES[0][0]), CLASSES[0][1])
    for pattern, bits in CLASSES[1:]:
        limit = limit.when(text.rlike(pattern), bits)
    known = F.lit(False)
    for pattern in allowed:
        known = known | text.rlike(pattern)
    return ~known & (highest_entropy(text) >= limit)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 allowed: Sequence[str] = ALLOWED) -> DataFrame:
    """(id, spans) for every row of ``docs``.

    ``spans`` are the (start, order, kind, end) of the secrets of a text, sorted, in code
    points with the end exclusive.  Spans of one kind don't overlap; those of
    different kinds may.  ``allowed`` lists patterns of strings that aren't secrets
    for their entropy alone; known formats are always listed.  A null or empty text
    has none.  Rows with null or repeated ids are answered by their own texts;
    other columns are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))

    def named(found: Column, order: int, kind: str) -> Column:
        return F.transform(found, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    spans = [named(_matches(text, pattern, group, least), k, kind)
             for k, (kind, (pattern, group, least)) in enumerate(FORMATS.items())]
    random = F.filter(_matches(text, CANDIDATE), lambda m: _is_random(m["value"], allowed))
    return docs.select(F.col(id_col), F.array_sort(F.concat(*spans, named(random, len(FORMATS), RANDOM))).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
