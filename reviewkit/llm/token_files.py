"""Token ids of documents in Parquet files that can be read selectively.

Each row holds a document's id, its number of tokens and a list of token ids.
By default, rows lie in the order of document ids over files, row groups and
pages, so the column and page indexes that Parquet keeps lead a reader to the
documents it wants.  A corpus for training is written in the order of training
instead.  Counts can be read without the tokens.  Ids repeat, so they are
dictionary-encoded, at about two bytes a token.
"""

from __future__ import annotations

import os
import string
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache, partial
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.llm import textarrays
from reviewkit.llm.textarrays import range_hashes

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
CACHED_CHUNKS = 1_000_000
JOINED_BYTES = 2_000   # of new chunks encoded as one text; the library slows down on longer ones
TOKEN_SCHEMA = "doc_id long, n_tokens long, ids array<int>"

_ALPHANUMERIC = np.array([i < 128 and chr(i).isalnum() for i in range(256)])


class ChunkEncoder:
    """Encodes texts by their distinct chunks, and keeps the tokens of chunks seen before.

    A byte-level tokenizer never joins a word to white space after it, nor a
    letter or digit to a punctuation mark after it.  So the tokens of a text
    are those of the chunks between such places, each encoded for itself.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # Spark runs a task on every core already; the library's own threads would only wait.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        vocabulary = self.tokenizer.get_vocab()
        self.bytes_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():  # a byte-level token has one character for each byte
            self.bytes_of[number] = len(token)
        # Added tokens, such as an end mark spelled in a text, are found before words are: never cut them.
        whole = "".join(token.content for token in self.tokenizer.get_added_tokens_decoder().values())
        self.marks = np.array([chr(i) in string.punctuation and chr(i) not in whole for i in range(256)])
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.flat, self.ends = array("i"), array("q", [0])

    def _learn(self, keys: list[int], raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, as_one: bool) -> None:
        """Encode new chunks, many in one text or each for itself."""
        if not keys:
            return
        sizes = ends - starts
        stops = np.cumsum(sizes)
        data = raw[np.arange(stops[-1]) + np.repeat(starts - (stops - sizes), sizes)].tobytes()
        cuts = stops
        if as_one:
            cuts = np.append(stops[:-1][np.diff(stops // JOINED_BYTES) > 0], stops[-1])
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *cuts[:-1].tolist()], cuts.tolist())]
        found = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        if as_one:
            after = np.searchsorted(np.cumsum(self.bytes_of[ids]), stops) + 1
        else:
            after = np.cumsum([len(x) for x in found])
        self.known.update(zip(keys, range(len(self.ends) - 1, len(self.ends) - 1 + len(keys))))
        self.ends.frombytes((after + len(self.flat)).astype(np.int64).tobytes())
        self.flat.frombytes(ids.tobytes())

    def encode(self, piece: textarrays.Piece) -> tuple[np.ndarray, np.ndarray]:
        """(token ids of all texts of a piece, first token of each text)."""
        raw, bounds = piece.raw, piece.bounds
        if not len(raw):
            return np.zeros(0, np.int32), np.zeros(len(bounds), np.int64)
        space = textarrays.WORDS[raw] == 0
        cut = space.copy()
        cut[1:] &= ~space[:-1]
        # After other than ASCII characters of two or three bytes, which may be white space, there is no cut.
        cut[2:] &= raw[:-2] != 0xC2
        cut[3:] &= (raw[:-3] < 0xE1) | (raw[:-3] > 0xE3)
        cut[1:] |= self.marks[raw[1:]] & _ALPHANUMERIC[raw[:-1]]
        cut[bounds[:-1][bounds[:-1] < len(raw)]] = True
        starts = np.flatnonzero(cut)
        ends = np.append(starts[1:], len(raw))
        distinct, first, which = np.unique(range_hashes(raw, starts, ends), return_index=True, return_inverse=True)
        if len(self.known) > CACHED_CHUNKS:
            self.forget()
        keys = distinct.tolist()
        at = np.fromiter(map(self.known.get, keys, repeat(-1)), np.int64, len(keys))
        new = np.flatnonzero(at < 0)
        if len(new):
            chosen = first[new]
            last = ends[chosen] - 1
            # Chunks that begin with white space and end without can follow each other in one text.
            joined = space[starts[chosen]] & ~space[last] & (raw[last] < 128)
            for part, as_one in ((joined, True), (~joined, False)):
                at[new[part]] = len(self.known) + np.arange(np.count_nonzero(part))
                self._learn(distinct[new[part]].tolist(), raw, starts[chosen[part]], ends[chosen[part]], as_one)
        at = at[which]
        stops = np.frombuffer(self.ends, np.int64)
        sizes = stops[at + 1] - stops[at]
        before = np.concatenate([[0], np.cumsum(sizes)])
        places = np.arange(before[-1]) - np.repeat(before[:-1] - stops[at], sizes)
        return np.frombuffer(self.flat, np.int32)[places], before[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> ChunkEncoder:
    """The encoder of a Python worker, loaded once for one task after another."""
    return ChunkEncoder(tokenizer_json)


def _encode(batches: Iterator[pa.RecordBatch], tokenizer_json: str, end_id: int | None) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer_json)
    for batch in batches:
        for piece in textarrays.pieces(batch.column(1)):
            ids, bounds = encoder.encode(piece)
            if end_id is not None:
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(piece.first, len(bounds) - 1), pa.array(np.diff(bounds)),
                 pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))],
                ["doc_id", "n_tokens", "ids"])
    encoder.forget()  # idle workers hold no chunks while other work needs the memory


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int | None = None,
                 id_col: str = "doc_id", text_col: str = "text", order: Sequence[str] = ()) -> None:
    """Encode every text of ``docs`` and write token files to the new folder ``path``.

    Rows are written in the order of the columns ``order``, and of their ids
    where those are equal or none are given.

    ``tokenizer_file`` is a byte-level tokenizer of the tokenizers library; the
    driver reads it and tasks get its contents.  ``end_id`` follows each
    document.  Null and empty texts have no other token.  Nulls come first in the
    order; rows that repeat an id are all written.  Other columns are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()
    places = [f"place_{i}" for i in range(len(order))]
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"),
                       *[F.col(name).alias(place) for name, place in zip(order, places)])
    (rows.repartitionByRange(*places, "doc_id").sortWithinPartitions(*places, "doc_id").select("doc_id", "text")
     .mapInArrow(partial(_encode, tokenizer_json=tokenizer_json, end_id=end_id), TOKEN_SCHEMA)
     .write.option("parquet.block.size", ROW_GROUP_BYTES).option("parquet.page.size", PAGE_BYTES)
     .option("parquet.enable.dictionary", "true").option("parquet.dictionary.page.size", 1 << 20)
     .parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Rows (doc_id, n_tokens, ids) of token files; filters on ``doc_id`` use their indexes."""
    return spark.read.schema(TOKEN_SCHEMA).parquet(path)


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (..., ids) with the ids replaced by their checksum."""
    for batch in batches:
        lists = batch.column(batch.num_columns - 1)
        flat, bounds = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())],
                                         [*batch.schema.names[:-1], "ids_crc32"])


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) for every document of token files.

    ``start`` counts the tokens of all documents before it, and ``ids_crc32``
    is the checksum of its ids as little-endian 32-bit integers.  The numbers in
    the names of files give their order; a table of one row per file holds where
    each begins.
    """
    rows = read_tokens(spark, path).select(
        "doc_id", "n_tokens", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"), "ids")
    files = rows.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    # Numbers have leading zeros up to five digits; names with longer ones come later.
    before = Window.orderBy(F.length("file"), "file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("offset"))
    earlier = Window.partitionBy("file").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    checked = rows.mapInArrow(_checksums, "doc_id long, n_tokens long, file string, row long, ids_crc32 long")
    return (checked.withColumn("within", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)))
            .join(offsets, "file")
            .select("doc_id", (F.col("offset") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"))
