"""Benchmark passages in documents, found by winnowed fingerprints.

A *window* is ``WINDOW`` consecutive words of a benchmark item; an item with
fewer words is one shorter window.  Of every window, the smallest hash of its
runs of ``GRAM`` words is the fingerprint.  The same words have the same
smallest hash in a document and in an item, so every shared window shares a
fingerprint, while only a fraction of all runs is compared.  Documents with a
common fingerprint are then searched for whole windows, and the words of the
windows found are marked.

All of it is DataFrame operations.  Documents with equal texts have one key,
so what is found for a text holds for all its copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.session import written


WINDOW = 10
GRAM = 5
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letters, in lower case."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def text_key(text: Column) -> Column:
    """A 128-bit key that equal texts share."""
    return F.unhex(F.md5(text))


def _runs(values: str, length: int) -> Column:
    """Hash of every run of ``length`` elements of an array column; empty for a shorter array."""
    value = F.col(values)
    steps = F.sequence(F.lit(0), F.size(value) - length)
    return F.when(F.size(value) >= length, F.transform(
        steps, lambda i: F.xxhash64(F.lit(length), *[value[i + k] if k else value[i] for k in range(length)])
    )).otherwise(F.array().cast("array<bigint>"))


def _smallest(values: str, length: int) -> Column:
    """Distinct smallest elements of all runs of ``length`` elements."""
    value = F.col(values)
    steps = F.sequence(F.lit(0), F.size(value) - length)
    return F.when(F.size(value) >= length, F.array_distinct(F.transform(
        steps, lambda i: F.least(*[value[i + k] if k else value[i] for k in range(length)])
    ))).otherwise(F.array().cast("array<bigint>"))


def word_hashes(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with ``words``, the hash of each word of a text; null texts have none."""
    found = F.regexp_extract_all(lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return df.withColumn("words", F.transform(found, lambda word: F.xxhash64(word)))


def fingerprints(df: DataFrame, short: list[int]) -> DataFrame:
    """``df`` (words, ...) with ``marks``: fingerprints, and all runs of the lengths in ``short``."""
    marks = _smallest("grams", WINDOW - GRAM + 1)
    for length in short:
        marks = F.concat(marks, F.array_distinct(_runs("words", length)))
    return df.withColumn("grams", _runs("words", GRAM)).withColumn("marks", marks).drop("grams")


def find_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items) for every row of ``docs``.

    Words are runs of digits, letters and non-ASCII characters with A-Z in
    lower case.  ``n_hit`` counts the words inside any window of an item, and
    ``items`` holds, as sorted strings, the ids of the items whose windows
    occur.  A null text has no words.  An item without words is never found; an
    item without an id marks words but isn't listed.  Rows with null or
    repeated ids are answered by their own texts; other columns are ignored.
    """
    items = written(word_hashes(benchmark.select(
        F.col(item_id_col).cast("string").alias("item"), F.col(item_text_col).cast("string").alias("text")))
        .where("size(words) > 0").select("item", "words"), "benchmark-words")
    # At most nine lengths: those of items that are shorter than a window.
    short = sorted(r[0] for r in items.where(F.size("words") < WINDOW).select(F.size("words")).distinct().collect())

    def item_runs(length: int) -> DataFrame:
        rows = items if length == WINDOW else items.where(F.size("words") == length)
        return rows.select("item", F.explode(F.array_distinct(_runs("words", length))).alias("run"))

    marks = fingerprints(items.where(F.size("words") >= WINDOW), []).select(F.explode("marks").alias("mark"))
    for length in short:
        marks = marks.union(item_runs(length).select("run"))
    marks = marks.distinct()

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    keyed = source.withColumn("key", text_key(F.col("text")))
    marked = written(fingerprints(word_hashes(keyed), short)
                     .select("id", "key", F.size("words").alias("n_words"), "marks"), "fingerprints")
    suspects = (marked.select("key", F.explode("marks").alias("mark"))
                .join(marks, "mark", "left_semi").select("key").distinct())
    suspects = written(suspects, "suspects")

    words = word_hashes(keyed.join(suspects, "key", "left_semi")).select("key", "words")
    found = None
    for length in [WINDOW, *short]:
        runs = words.select("key", F.posexplode(_runs("words", length)).alias("place", "run"))
        hits = runs.join(item_runs(length), "run").select("key", "place", F.lit(length).alias("length"), "item")
        found = hits if found is None else found.unionByName(hits)
    found = written(found.distinct(), "passages")
    hit = (found.select("key", "place", "length").distinct()
           .select("key", F.explode(F.sequence("place", F.col("place") + F.col("length") - 1)).alias("word"))
           .distinct().groupBy("key").agg(F.count("*").alias("n_hit")))
    listed = found.select("key", "item").distinct().groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("items"))
    results = written(hit.join(listed, "key"), "passage-counts")
    return (marked.select("id", "key", "n_words").join(results, "key", "left")
            .select(F.col("id").alias(id_col), F.col("n_words").cast("long").alias("n_words"),
                    F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items")))
