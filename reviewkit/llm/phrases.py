"""Phrases whose words occur together far more often than apart, counted by phrase indexes.

Documents are cut into shards of one language.  Each shard is a sequence of word
ids, indexed by its Burrows-Wheeler transform in both directions (an FM-index).
All occurrences of a phrase form one interval of the index, and one pass over the
intervals extends every phrase by all words before it, or after it, with counts.

The counts of a phrase are added up over the shards.  Most phrases are rare, so
shards first send only keys: those of words and pairs, then those of three words
whose pairs are frequent.  The keys that are frequent in all shards together go back
to the shards that have them, which then extend frequent phrases alone: a longer
phrase can't be more frequent than its parts.  The sums of the keys are the counts of
these phrases, so only one shard spells each of them out.  Phrases of four words are
spelled out by every shard that has them, and counted then.

Like words, phrases are told apart by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.llm import textarrays
from reviewkit.session import written

LEAST_COUNT = 30
SUBSUMED = 80             # percent of a phrase's occurrences inside a longer one that make it a part of that
TOP = 2000
SHARD_WORDS = 1 << 21     # words of all languages that a task holds before it writes a shard
STEP_ROWS = 1 << 18       # rows of an index, or of a table to send, that a task works on at once

# 1: bytes of words, 2: ends of pieces, which no phrase crosses, 0: white space.
_CLASSES = np.ones(256, np.uint8)
_CLASSES[[0x20, 0x09]] = 0
_CLASSES[[*b".,;:!?", 0x0A, 0x0B, 0x0C, 0x0D]] = 2

SHARD_SCHEMA = "shard bigint, lang string, n bigint, words array<string>, hashes binary, ids binary"


class _Shard:
    """Words of one language that wait to be written; hash 0 ends a piece."""

    def __init__(self) -> None:
        self.size = 0
        self.hashes: list[np.ndarray] = [np.zeros(1, np.uint64)]
        self.known: list[np.ndarray] = []
        self.words: list[bytes] = []

    def add(self, texts: pa.Array) -> None:
        for piece in textarrays.pieces(texts):
            found = textarrays.tokens(piece, _CLASSES)
            is_word = _CLASSES[piece.raw[found.starts]] == 1
            hashes = np.where(is_word, found.hashes | np.uint64(1), np.uint64(0))
            self.hashes.append(np.insert(hashes, found.bounds[1:], 0))
            self.size += len(self.hashes[-1])
            distinct, first = np.unique(hashes, return_index=True)
            data = piece.data.tobytes()
            begin = int(len(distinct) > 0 and distinct[0] == 0)
            self.known.append(distinct[begin:])
            self.words += [data[a:b] for a, b in zip(found.starts[first[begin:]].tolist(), found.ends[first[begin:]].tolist())]

    def row(self, number: int, lang: str) -> dict:
        hashes, ids = np.unique(np.concatenate(self.hashes), return_inverse=True)
        known, first = np.unique(np.concatenate(self.known), return_index=True)
        return {"shard": number, "lang": lang, "n": int(np.count_nonzero(ids)),
                "words": ["", *(self.words[i].decode("utf-8", "replace") for i in first)],
                "hashes": hashes.tobytes(), "ids": ids.astype(np.int32).tobytes()}


def _to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shards of the rows (lang, text) of a task."""
    waiting: dict[str, _Shard] = {}
    part, count = TaskContext.get().partitionId(), 0

    def write(lang: str) -> pa.RecordBatch:
        nonlocal count
        count += 1
        return pa.RecordBatch.from_pylist([waiting.pop(lang).row((part << 32) + count, lang)], schema=_SHARD_ARROW)

    for batch in batches:
        langs, texts = batch.column("lang"), batch.column("text")
        for lang in pc.unique(langs).to_pylist():
            own = texts.filter(pc.equal(langs, lang))
            for first in range(0, len(own), textarrays.PIECE_TEXTS):
                waiting.setdefault(lang, _Shard()).add(own.slice(first, textarrays.PIECE_TEXTS))
                if sum(s.size for s in waiting.values()) >= SHARD_WORDS:
                    yield write(max(waiting, key=lambda x: waiting[x].size))
    for lang in sorted(waiting):
        yield write(lang)


_SHARD_ARROW = pa.schema([("shard", pa.int64()), ("lang", pa.string()), ("n", pa.int64()), ("words", pa.list_(pa.string())),
                          ("hashes", pa.binary()), ("ids", pa.binary())])


@dataclass
class Phrases:
    """Phrases of one length: their ids, occurrences, and first rows in the index ahead and the one back."""

    ids: np.ndarray      # a row for each phrase
    counts: np.ndarray
    ahead: np.ndarray
    back: np.ndarray

    def where(self, kept: np.ndarray) -> Phrases:
        return Phrases(self.ids[kept], self.counts[kept], self.ahead[kept], self.back[kept])


class Transform:
    """Burrows-Wheeler transform of ids, sorted by three symbols, which serves phrases of up to four words."""

    def __init__(self, ids: np.ndarray) -> None:
        self.base = np.int64(ids.max()) + 1
        second, third = np.roll(ids, -1), np.roll(ids, -2)
        if int(self.base) ** 3 < 1 << 63:
            code = ids * self.base
            code += second
            code *= self.base
            code += third
            order = np.argsort(code)
            del code
        else:
            order = np.lexsort((third, second, ids))
        del second, third
        self.before = np.roll(ids, 1)[order]                    # the symbol before each row
        rows = np.argsort(self.before, kind="stable")
        self.moved = np.empty(len(ids), np.int64)               # the row that starts with that symbol
        self.moved[rows] = np.arange(len(ids))

    def extend(self, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Phrases with each symbol before them: (phrase, symbol, count, first row, occurrences with smaller symbols)."""
        cuts = np.flatnonzero(np.diff(np.cumsum(counts) // STEP_ROWS)) + 1
        parts = []
        for a, b in zip([0, *cuts], [*cuts, len(first)]):
            phrase, *others = self._extended(first[a:b], counts[a:b])
            parts.append((phrase + a, *others))
        return tuple(np.concatenate(column) for column in zip(*parts))

    def _extended(self, first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        phrase = np.repeat(np.arange(len(first)), counts)
        begin = np.cumsum(counts) - counts
        rows = np.arange(len(phrase)) + (first - begin)[phrase]
        code, at, found = np.unique(phrase * self.base + self.before[rows], return_index=True, return_counts=True)
        phrase, symbol = np.divmod(code, self.base)
        smaller = np.cumsum(found) - found - begin[phrase]
        real = symbol > 0
        return phrase[real], symbol[real], found[real], self.moved[rows[at[real]]], smaller[real]


class PhraseIndex:
    """Phrases of a sequence of word ids, extended in either direction; id 0 ends a piece and both ends are 0."""

    def __init__(self, ids: np.ndarray, both: bool = True) -> None:
        self.ids = ids
        self.ahead = Transform(ids)
        self.back = Transform(ids[::-1]) if both else None

    def words(self) -> Phrases:
        counts = np.bincount(self.ids)
        first = np.cumsum(counts) - counts
        known = np.flatnonzero(counts[1:]) + 1
        return Phrases(known[:, None], counts[known], first[known], first[known])

    def extend_left(self, phrases: Phrases) -> Phrases:
        of, symbol, counts, moved, smaller = self.ahead.extend(phrases.ahead, phrases.counts)
        return Phrases(np.column_stack([symbol, phrases.ids[of]]), counts, moved, phrases.back[of] + smaller)

    def extend_right(self, phrases: Phrases) -> Phrases:
        of, symbol, counts, moved, smaller = self.back.extend(phrases.back, phrases.counts)
        return Phrases(np.column_stack([phrases.ids[of], symbol]), counts, phrases.ahead[of] + smaller, moved)


def _keys(phrases: Phrases, hashes: np.ndarray, lang: str) -> np.ndarray:
    """64-bit keys of phrases, alike in all shards."""
    name = np.frombuffer(lang.encode(), np.uint8)
    key = np.zeros(1, np.uint64)
    # The language is mixed in like a word: else "en" before a word of "de" would equal "de" before it in "en".
    for part in (textarrays.range_hashes(name, np.zeros(1, np.int64), np.full(1, len(name))), *(hashes[x] for x in phrases.ids.T)):
        key = textarrays.mix((key ^ part) * np.uint64(0x9E3779B97F4A7C15))
    return key.view(np.int64)


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each shard with its ids and the hashes of its words."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            yield row, np.frombuffer(row["ids"].as_buffer(), np.int32), np.frombuffer(row["hashes"].as_buffer(), np.uint64)


def _sent(shard: pa.Scalar, keys: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for i in range(0, len(keys), STEP_ROWS):
        some = keys[i:i + STEP_ROWS]
        yield pa.RecordBatch.from_arrays(
            [pa.repeat(shard, len(some)), pa.array(some), pa.array(counts[i:i + STEP_ROWS])], ["shard", "key", "n"])


def _word_and_pair_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row, ids, hashes in _opened(batches):
        index = PhraseIndex(ids, both=False)
        words = index.words()
        for phrases in (words, index.extend_left(words)):
            yield from _sent(row["shard"], _keys(phrases, hashes, row["lang"].as_py()), phrases.counts)


class _Frequent:
    """The phrases of a shard whose keys are in its ``keys``, and those that it spells out, which are in ``named``."""

    def __init__(self, row: dict, hashes: np.ndarray) -> None:
        self.known, self.hashes, self.lang = np.sort(np.asarray(row["keys"].values)), hashes, row["lang"].as_py()
        names = row["named"].values
        keys, totals = np.asarray(names.field("key")), np.asarray(names.field("all"))
        order = np.argsort(keys)
        self.named, self.totals = keys[order], totals[order]

    def of(self, phrases: Phrases) -> Phrases:
        return phrases.where(self._found(phrases, self.known)[0])

    def spelled(self, phrases: Phrases) -> Phrases:
        """Those of ``phrases`` that this shard spells out, with their counts in all shards."""
        found, at = self._found(phrases, self.named)
        return replace(phrases.where(found), counts=self.totals[at[found]])

    def _found(self, phrases: Phrases, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        keys = _keys(phrases, self.hashes, self.lang)
        if not len(known):
            return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        return known[at] == keys, at


def _linked(phrases: Phrases, first: int, parts: Phrases, base: int) -> Phrases:
    """``phrases`` whose words from ``first`` on, as many as ``parts`` have, are one of ``parts``."""
    size = parts.ids.shape[1]
    rows = np.concatenate([parts.ids, phrases.ids[:, first:first + size]])
    code = rows[:, 0] * base + rows[:, 1]
    if size > 2:  # number the pairs, so that a third word fits beside them
        code = np.unique(code, return_inverse=True)[1] * base + rows[:, 2]
    return phrases.where(np.isin(code[len(parts.ids):], code[:len(parts.ids)]))


def _three_word_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of three words both of whose pairs are frequent."""
    for row, ids, hashes in _opened(batches):
        index, frequent = PhraseIndex(ids, both=False), _Frequent(row, hashes)
        pairs = frequent.of(index.extend_left(frequent.of(index.words())))
        threes = _linked(index.extend_left(pairs), 0, pairs, index.ahead.base)
        yield from _sent(row["shard"], _keys(threes, hashes, frequent.lang), threes.counts)


def _frequent_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Frequent phrases of one to three words, each from one shard with its whole count, and those of four whose parts are frequent."""
    for row, ids, hashes in _opened(batches):
        index, frequent = PhraseIndex(ids), _Frequent(row, hashes)
        words = frequent.of(index.words())
        pairs = frequent.of(index.extend_left(words))
        threes = frequent.of(index.extend_right(pairs))
        fours = _linked(index.extend_left(threes), 0, threes, index.ahead.base)
        texts = row["words"].values
        for phrases in (frequent.spelled(words), frequent.spelled(pairs), frequent.spelled(threes), fours):
            size = phrases.ids.shape[1]
            text = pc.binary_join_element_wise(*[texts.take(pa.array(column)) for column in phrases.ids.T], " ")
            n = len(phrases.counts)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(row["lang"], n), text, pa.repeat(pa.scalar(size, pa.int32()), n), pa.array(phrases.counts)],
                ["lang", "phrase", "size", "n"])


def _frequent_keys(keys: DataFrame, least: int) -> DataFrame:
    """(shard, keys, named): the keys of each shard that occur ``least`` times in all of them.

    ``named`` has a key, with its count in all shards, only in the last shard that has it.
    """
    # A key stands once for each shard that has it, so these windows stay small.
    same = Window.partitionBy("key")
    frequent = keys.select("shard", "key", F.sum("n").over(same).alias("all"), F.max("shard").over(same).alias("last")).where(F.col("all") >= least)
    name = F.when(F.col("shard") == F.col("last"), F.struct("key", "all"))
    return written(frequent.groupBy("shard").agg(F.collect_list("key").alias("keys"), F.collect_list(name).alias("named")), "phrase-keys")


@contextmanager
def _one_shard_at_a_time(spark: SparkSession) -> Iterator[None]:
    """Lets tasks read and pass on a row at a time: by the usual thousands, all shards of a task would be in memory."""
    names = ["spark.sql.execution.arrow.maxRecordsPerBatch", "spark.sql.parquet.columnarReaderBatchSize"]
    before = {name: spark.conf.get(name) for name in names}
    try:
        for name in names:
            spark.conf.set(name, "1")
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def _phrases_of(shards: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, size, n): frequent phrases of one to three words once each, and parts of the counts of those of four."""
    indexed, sent = shards.select("shard", "lang", "hashes", "ids"), "shard bigint, key bigint, n bigint"
    short = _frequent_keys(indexed.mapInArrow(_word_and_pair_keys, sent), least)
    long = _frequent_keys(indexed.join(short, "shard").mapInArrow(_three_word_keys, sent), least)
    more = long.select("shard", F.col("keys").alias("more_keys"), F.col("named").alias("more_named"))
    known = short.join(more, "shard", "left").select("shard", *(
        F.when(F.col(f"more_{name}").isNull(), F.col(name)).otherwise(F.concat(name, f"more_{name}")).alias(name)
        for name in ("keys", "named")))
    return shards.drop("n").join(known, "shard").mapInArrow(_frequent_phrases, "lang string, phrase string, size int, n bigint")


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of phrases of one to four words of ``docs`` (lang, text), and of all words.

    The first table has (lang, phrase, size, n) for every phrase that occurs
    ``least`` times or more, the second (lang, n).
    """
    shards = written(docs.mapInArrow(_to_shards, SHARD_SCHEMA), "phrase-shards")
    with _one_shard_at_a_time(docs.sparkSession):
        counts = written(_phrases_of(shards, least).groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n"))
                         .where(F.col("n") >= least), "phrases")
    return counts, shards.groupBy("lang").agg(F.sum("n").alias("n"))


def _part(first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, size), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, top: int = TOP, lang_col: str = "lang",
                 text_col: str = "text") -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two to four words of each language.

    Words are parted by spaces and tabs, A-Z in lower case, and phrases don't
    cross punctuation or line breaks.  ``a`` counts the phrase.  It is cut where
    its parts, which occur ``l`` and ``r`` times, score lowest; ``score`` is the
    share of the phrase in the mean of both, in millionths.  ``n`` counts all words of
    the language.  A phrase that mostly stands within a longer one is left out.
    A null language is ``und``; null and empty texts have no words, and repeated
    rows count each time.  Other columns are ignored.
    """
    counts, totals = count_phrases(docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                                               F.col(text_col).cast("string").alias("text")), least)
    found = counts.where("size > 1")
    whole = F.col("n").cast("decimal(20,0)")

    cuts = found.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", _part(1, F.col("k"))).withColumn("rest", _part(F.col("k") + 1, F.col("size")))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r"))
    scored = (cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
              .withColumn("score", F.expr("(2000000 * cast(a as decimal(20,0))) div (cast(l as decimal(20,0)) + r)"))
              .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = found.where("size > 2").select("lang", whole.alias("outer"), "phrase", F.col("size").alias("of"),
                                           F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("size"))
    inner = inner.select("lang", "outer", "phrase", "size", F.explode(F.sequence(F.lit(1), F.col("of") - F.col("size") + 1)).alias("at"))
    inner = inner.select("lang", _part(F.col("at"), F.col("size")).alias("phrase"), "outer").groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))

    kept = (scored.join(inner, ["lang", "phrase"], "left")
            .where(F.col("outer").isNull() | (F.col("outer") * 100 < F.col("a").cast("decimal(20,0)") * SUBSUMED)))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), F.asc("phrase"))
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
