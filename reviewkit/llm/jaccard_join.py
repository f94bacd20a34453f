"""Near-duplicate groups: documents linked by the Jaccard similarity of their shingle sets.

Documents with equal sets are one class and are compared once.  The classes
that can be similar meet through *size-banded keys*: a set of ``n`` shingles
at similarity ``t`` or more to a set no smaller differs from it in at most
``n (1 - t) / t`` shingles.  With more parts than that in a partition of the
hash range, at least one part of both sets is equal, so its digest, with the
size band, is a key that both have.  No link can be missed.

Every set has a hashed bitmap.  Bits that one set has alone bound the overlap
from above.  Where sets meet at a key, those that the bound can't tell apart
are joined to candidate groups.  The sets of a group share a *tile*, where the
bound is checked again and pairs that pass are intersected exactly on their
sorted arrays.  Both searches go outwards from one set at a time, and sets
already known to be connected aren't compared again.  The work of a task is
bounded: small groups are packed together, and a large one is cut into blocks,
each pair of which is a tile of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import floor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.llm import textarrays
from reviewkit.llm.links import components
from reviewkit.llm.textarrays import mix
from reviewkit.session import written

TILE_SHINGLES = 1 << 20   # about 8 MB of hashes
TILE_KEYS = 1 << 15       # sets that meet at the keys of a tile
TILE_BYTES = 32 << 20     # of their bitmaps, each of which a tile has once
BITMAP_WORDS = 32         # 2,048 bits for each set
BAND_GROWTH = 1.5
SPARE_PARTS = 1           # a set with no more empty parts than this leaves them out

_U = np.uint64


def shingle_sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first text, sorted distinct shingle hashes, bounds per text) for runs of texts.

    A word is ``[^\\x20\\x09-\\x0D]+`` with A-Z in lower case.  A text of fewer
    than ``words`` words has all of them as its one shingle.
    """
    for piece in textarrays.pieces(texts):
        found = textarrays.tokens(piece)
        h, b = found.hashes, found.bounds
        grams = h.copy()
        for k in range(1, min(words, len(h))):
            grams[:-k] = mix(grams[:-k] * _U(3)) + h[k:]
        sets = []
        for i in range(piece.last - piece.first):
            lo, hi = b[i], b[i + 1]
            if hi - lo >= words:
                one = np.sort(mix(grams[lo:hi - words + 1]))
                keep = np.empty(len(one), bool)
                keep[0] = True
                np.not_equal(one[1:], one[:-1], out=keep[1:])
                sets.append(one[keep])
            elif hi > lo:
                whole = _U(hi - lo)
                for x in h[lo:hi]:
                    whole = mix(np.array([whole]))[0] ^ x
                sets.append(mix(np.array([whole])))
            else:
                sets.append(h[:0])
        bounds = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        yield piece.first, np.concatenate(sets) if sets else h[:0], bounds


def _digests(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Digest of each non-empty run of ``values`` that begins at ``starts``."""
    return np.add.reduceat(mix(values * _U(0xD6E8FEB86659FD93)), starts) if len(starts) else values[:0]


def set_ids(sets: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A 128-bit id of each set; null for an empty one."""
    sizes = np.diff(bounds)
    full = np.flatnonzero(sizes)
    ids = np.zeros((len(sizes), 2), _U)
    if len(full):
        ids[full, 0] = np.add.reduceat(mix(sets ^ _U(0x5851F42D4C957F2D)), bounds[full]) + sizes[full].astype(_U)
        ids[full, 1] = _digests(sets, bounds[full])
    return pa.array([x if n else None for x, n in zip(map(bytes, ids), sizes)], pa.binary())


def size_bands(n: int, threshold: float) -> list[tuple[int, int]]:
    """(band, parts) in which a set of ``n`` shingles looks for partners.

    The band of a pair is that of its smaller set, so a set is in its own band
    and in those of all sizes down to ``threshold * n``.
    """
    out, band, upper = [], 0, 8.0
    smallest = floor(threshold * n * (1 - 1e-12))
    while True:
        following = floor(upper * BAND_GROWTH)
        if smallest < following:
            differ = floor((following - 1) * (1 - threshold) / threshold + 1e-9)
            out.append((band, differ + 1 + SPARE_PARTS if differ else 1))
        if n < following:
            return out
        upper, band = following, band + 1


def banded_keys(one: np.ndarray, threshold: float) -> np.ndarray:
    """Keys of a set, at least one of which any sufficiently similar set has as well."""
    n = len(one)
    if floor(n * (1 - threshold) / threshold + 1e-9) == 0 and floor(n * (1 - threshold) + 1e-9) == 0:
        return one[:0]  # only an equal set can be so similar
    keys = []
    for band, parts in size_bands(n, threshold):
        part = ((one >> _U(32)) * _U(parts)) >> _U(32)
        starts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]]))
        names = _U(band) * _U(1 << 40) + part[starts] * _U(2)
        keys.append(mix(_digests(one, starts) ^ mix(names)))
        if parts - len(starts) > SPARE_PARTS:
            empty = np.setdiff1d(np.arange(parts, dtype=_U), part[starts])
            keys.append(mix(mix(_U(band) * _U(1 << 40) + empty * _U(2) + _U(1))))
    return np.concatenate(keys)


def bitmap_bytes(n: int) -> int:
    return max(64, 1 << int(n).bit_length()) // 8


def small_bitmap(one: np.ndarray) -> bytes:
    """Bitmap of a set with one to two bits for each shingle; its halves, joined, are the next smaller one."""
    bits = bitmap_bytes(len(one)) * 8
    marks = np.zeros(bits, bool)
    marks[(one & _U(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks).tobytes()


def _describe(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(id, n_shingles, set_id, place, bitmap) of rows (id, text); ``place`` is a short form of ``set_id``."""
    for batch in batches:
        for first, sets, bounds in shingle_sets(batch.column(1), words):
            rows = len(bounds) - 1
            ids = set_ids(sets, bounds)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(first, rows), pa.array(np.diff(bounds)), ids, _places(ids),
                pa.array([small_bitmap(sets[bounds[i]:bounds[i + 1]]) for i in range(rows)], pa.binary()),
            ], ["id", "n_shingles", "set_id", "place", "bitmap"])


def _places(ids: pa.Array) -> pa.Array:
    return pa.array([None if x is None else int.from_bytes(x[:8], "little", signed=True) for x in ids.to_pylist()], pa.int64())


def _keys_of(batches: Iterator[pa.RecordBatch], words: int, threshold: float) -> Iterator[pa.RecordBatch]:
    """(key, place, bytes) for every key of every set; ``bytes`` is the size of the set's bitmap.

    A set that several texts of the task have sends its keys once.
    """
    sent: set[bytes | None] = {None}
    for batch in batches:
        for _, sets, bounds in shingle_sets(batch.column(0), words):
            ids, keys = set_ids(sets, bounds), []
            for one, a, b in zip(ids.to_pylist(), bounds[:-1], bounds[1:]):
                keys.append(sets[:0] if one in sent else banded_keys(sets[a:b], threshold))
                sent.add(one)
            places = _places(ids).fill_null(0).to_numpy()
            counts, sizes = [len(k) for k in keys], [bitmap_bytes(n) for n in np.diff(bounds)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.repeat(places, counts)),
                 pa.array(np.repeat(np.array(sizes, np.int64), counts))], ["key", "place", "bytes"])


def most_shared(n: int, bitmap: np.ndarray, sizes: np.ndarray, bitmaps: np.ndarray) -> np.ndarray:
    """Upper bound of the shingles that a set shares with others: none of the bits of one alone is shared."""
    return np.minimum(n - np.bitwise_count(bitmap & ~bitmaps).sum(axis=1, dtype=np.int64),
                      sizes - np.bitwise_count(bitmaps & ~bitmap).sum(axis=1, dtype=np.int64))


def _folded(bitmaps: list[bytes]) -> np.ndarray:
    """Bitmaps as rows of one width, that of the smallest."""
    width = min(map(len, bitmaps)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(b, _U).reshape(-1, width), axis=0) for b in bitmaps])


def _near_places(met: pa.Table, described: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) that connect all sets which meet at a key of the tile and may be similar.

    ``met`` has (key, place), and ``described`` (member, n_shingles, bitmap) once for each set.
    """
    places, row = np.unique(described.column("member").to_numpy(), return_index=True)
    sizes = described.column("n_shingles").to_numpy()[row]
    bitmaps = described.column("bitmap").combine_chunks().take(pa.array(row)).to_pylist()
    keys, own = met.column("key").to_numpy(), met.column("place").to_numpy()
    known = np.isin(own, places)   # sets of rows without an id are not described
    keys, member = keys[known], np.searchsorted(places, own[known])
    label = np.arange(len(places))   # of the links found so far
    links = []
    order = np.argsort(keys, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(keys[order])) + 1):
        group = member[rows]
        if not len(group) or (label[group] == label[group[0]]).all():
            continue
        group = np.unique(group)
        maps, size = _folded([bitmaps[i] for i in group]), sizes[group]
        rest = np.arange(len(group))
        while len(rest):
            same = label[group[rest]] == label[group[rest[0]]]
            waiting, rest = rest[same].tolist(), rest[~same]
            while waiting and len(rest):
                one = waiting.pop()
                shared = most_shared(size[one], maps[one], size[rest], maps[rest])
                near = rest[shared >= threshold * (size[one] + size[rest] - shared) - 1e-9]
                if len(near):
                    found, first = np.unique(label[group[near]], return_index=True)
                    links += [(places[group[one]], places[group[i]]) for i in near[first]]
                    moved = np.isin(label[group[rest]], found)
                    label[np.isin(label, found)] = label[group[one]]
                    waiting += rest[moved].tolist()
                    rest = rest[~moved]
    a, b = zip(*links) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _sets_of(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """(tiles, group, set_id, shingles) of rows (tiles, group, set_id, text) whose set is the expected one."""
    for batch in batches:
        for first, sets, bounds in shingle_sets(batch.column(3), words):
            rows = len(bounds) - 1
            part = batch.slice(first, rows)
            expected = part.column(2).to_pylist()
            same = pa.array([a == b for a, b in zip(expected, set_ids(sets, bounds).to_pylist())])
            shingles = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(sets.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), part.column(2), shingles],
                ["tiles", "group", "set_id", "shingles"]).filter(same)


def _bitmaps(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    bits = BITMAP_WORDS * 64
    marks = np.zeros((len(bounds) - 1, bits), bool)
    marks[np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), (sets & _U(bits - 1)).astype(np.int64)] = True
    return np.packbits(marks, axis=1).view(_U)


def linked_sets(sets: np.ndarray, bounds: np.ndarray, threshold: float) -> np.ndarray:
    """For each sorted set, the first set of its connected component of links."""
    sizes = np.diff(bounds)
    bitmaps = np.concatenate([_bitmaps(sets[bounds[i]:bounds[min(i + 4096, len(sizes))]],
                                       bounds[i:i + 4097] - bounds[i]) for i in range(0, len(sizes), 4096)])
    label = np.arange(len(sizes))
    rest = np.arange(len(sizes))
    while len(rest):
        seed, rest = rest[0], rest[1:]
        waiting = [seed]
        while waiting and len(rest):
            one = waiting.pop()
            n = sizes[one]
            near = rest[(sizes[rest] >= threshold * n - 1e-9) & (sizes[rest] * threshold <= n + 1e-9)]
            if not len(near):
                continue
            most = most_shared(n, bitmaps[one], sizes[near], bitmaps[near])
            near = near[most >= threshold * (n + sizes[near] - most) - 1e-9]
            own = sets[bounds[one]:bounds[one + 1]]
            linked = []
            for other in near:
                theirs = sets[bounds[other]:bounds[other + 1]]
                at = np.minimum(np.searchsorted(own, theirs), n - 1)
                shared = int(np.count_nonzero(own[at] == theirs))
                if shared >= threshold * (n + len(theirs) - shared) - 1e-9:
                    linked.append(other)
            if linked:
                label[linked] = seed
                waiting += linked
                rest = np.setdiff1d(rest, linked, assume_unique=True)
    return label


def _tile_links(table: pa.Table, threshold: float) -> pa.Table:
    """Links (a, b) that connect the sets of one tile as their similarities do."""
    a, b = [], []
    group = table.column("group").to_numpy()
    ids = table.column("set_id").to_pylist()
    lists = table.column("shingles").combine_chunks()
    starts = lists.offsets.to_numpy()
    flat = lists.values.to_numpy().view(_U)
    order = np.lexsort((starts[:-1], group))
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        first: dict[bytes, int] = {}
        for r in rows:
            first.setdefault(ids[r], r)
        rows = np.array(list(first.values()))
        if len(rows) < 2:
            continue
        bounds = np.concatenate([[0], np.cumsum(starts[rows + 1] - starts[rows])])
        sets = np.concatenate([flat[starts[r]:starts[r + 1]] for r in rows])
        for i, root in enumerate(linked_sets(sets, bounds, threshold)):
            if root != i:
                a.append(ids[rows[i]])
                b.append(ids[rows[root]])
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _tiles(group: str, blocks: str, member: str, packs: int) -> Column:
    """Names of the tiles of a member: one that small groups share, or one for each other block of a large group."""
    block = F.pmod(F.xxhash64(member, F.lit("block")), F.col(blocks)).cast("int")
    return F.when(F.col(blocks) <= 1, F.array(F.pmod(F.xxhash64(group), F.lit(packs)).cast("string"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0), F.col(blocks) - 1), lambda other: other != block),
        lambda other: F.concat_ws(" ", group, F.least(other, block), F.greatest(other, block))))


def key_tiles(met: DataFrame) -> DataFrame:
    """(key, place, tile) of rows (key, place, bytes, low), so that all pairs of a key share a tile.

    ``low`` is the smallest place at the key.  Near copies meet at many keys with
    the same one, and these keys are packed together, so that few tiles need a
    set's bitmap.  A key with too many sets for a tile is cut into blocks.
    """
    def tiles(rows: Column, size: Column) -> Column:
        return F.ceil(F.greatest(rows / TILE_KEYS, size / TILE_BYTES)).cast("int")

    keys = met.groupBy("key").agg(tiles(F.count("*"), F.sum("bytes")).alias("blocks")).where("blocks > 1")
    lows = written(met.groupBy("low", "place").agg(F.count("*").alias("rows"), F.max("bytes").alias("bytes"))
                   .groupBy("low").agg(F.sum("rows").alias("rows"), F.sum("bytes").alias("bytes")), "shared-keys")
    packs = lows.agg(tiles(F.sum("rows"), F.sum("bytes"))).first()[0] or 1
    parts = lows.select("low", tiles(F.col("rows"), F.col("bytes")).alias("parts")).where("parts > 1")
    placed = (met.join(written(keys, "large-keys"), "key", "left").join(written(parts, "large-packs"), "low", "left")
              .fillna(1, ["blocks", "parts"]))
    pack = F.when(F.col("parts") > 1, F.concat_ws("/", "low", F.pmod(F.xxhash64("key"), F.col("parts")))) \
        .otherwise(F.pmod(F.xxhash64("low"), F.lit(packs)).cast("string"))
    return placed.select("key", "place", F.explode(
        F.when(F.col("blocks") > 1, _tiles("key", "blocks", "place", 1)).otherwise(F.array(pack))).alias("tile"))


def candidate_groups(source: DataFrame, classes: DataFrame, words: int, threshold: float) -> DataFrame:
    """(place, group) of the sets in ``classes`` that may be similar to another; all that may be share a group."""
    at_key = Window.partitionBy("key")
    met = (source.select("text").mapInArrow(partial(_keys_of, words=words, threshold=threshold), "key long, place long, bytes long")
           .repartition("key")  # the rows move once, for both the next step and the window
           .distinct()
           .select("key", "place", "bytes", F.min("place").over(at_key).alias("low"), F.max("place").over(at_key).alias("high"))
           .where("low < high").select("key", "place", "bytes", "low"))
    met = written(met, "met-at-keys")
    placed = written(key_tiles(met), "key-tiles")
    described = (placed.select(F.col("tile").alias("of"), F.col("place").alias("member")).distinct()
                 .join(classes.select(F.col("place").alias("member"), "n_shingles", "bitmap"), "member"))
    links = (placed.groupBy("tile").cogroup(described.groupBy("of"))
             .applyInArrow(lambda rows, sets: _near_places(rows, sets, threshold), "a long, b long"))
    groups = components(links)
    return groups.select(F.col("node").alias("place"), F.col("component").alias("group")).unionByName(
        groups.select(F.col("component").alias("place"), F.col("component").alias("group")).distinct())


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    words: int = 5, threshold: float = 0.8) -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    Two documents are linked when their sets of distinct ``words``-word
    shingles have a Jaccard similarity of ``threshold`` or more.
    ``component_id`` is the smallest id that links reach, the row's own
    included.  Texts that are null or have no word have an empty set, are
    linked with nothing and keep their own id.  Rows without an id have a null
    component unless an equal text has an id.  Rows that repeat an id are
    compared by their own texts.  Ids are of any type that has an order, such as
    a struct that tells rows apart.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    described = written(source.mapInArrow(
        partial(_describe, words=words), f"id {id_type}, n_shingles long, set_id binary, place long, bitmap binary"), "shingle-sets")

    # One document stands for all that have the same set.
    classes = written(described.where("set_id is not null and id is not null")
                      .groupBy("set_id", "place", "n_shingles", "bitmap").agg(F.min("id").alias("id")), "set-classes")
    members = written(classes.drop("bitmap").join(candidate_groups(source, classes, words, threshold), "place"),
                      "candidate-groups")

    blocks = members.groupBy("group").agg(F.ceil(F.sum("n_shingles") / TILE_SHINGLES).cast("int").alias("blocks"))
    packs = max(1, (members.agg(F.sum("n_shingles")).first()[0] or 0) // TILE_SHINGLES)
    placed = members.join(written(blocks, "group-blocks"), "group").select(
        "id", "group", "set_id", _tiles("group", "blocks", "set_id", packs).alias("tiles"))
    links = (source.join(placed, "id").select("tiles", "group", "set_id", "text")
             .mapInArrow(partial(_sets_of, words=words),
                         "tiles array<string>, group long, set_id binary, shingles array<long>")
             .select(F.explode("tiles").alias("tile"), "group", "set_id", "shingles")
             .groupBy("tile").applyInArrow(lambda table: _tile_links(table, threshold), "a binary, b binary"))

    connected = components(links)
    ids = classes.select("set_id", "id")
    joined = ids.join(connected.withColumnRenamed("node", "set_id"), "set_id", "left") \
        .withColumn("component", F.coalesce("component", "set_id"))
    smallest = joined.groupBy("component").agg(F.min("id").alias("component_id"))
    named = written(joined.join(smallest, "component").select("set_id", "component_id"), "components")
    return (described.select("id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")))
