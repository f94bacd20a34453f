"""Near duplicates, passages, line templates, mixtures and token files against plain Python."""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from reviewkit.llm import curriculum, jaccard_join, line_templates, textarrays, token_files, winnowing
from reviewkit.llm.links import components
from reviewkit.session import scratch_path, written

SCHEMA = "doc_id long, text string, source string, size int, key string"
WORDS = [f"w{i}é" if i % 3 else f"W{i}" for i in range(400)]


def _rows() -> list[tuple]:
    """Texts made up for the tests: copies, near copies, shared passages, and odd rows."""
    rng = np.random.default_rng(4)
    texts: list[str | None] = [None, "", "  \n\t", "one", "one", "one two", "One  TWO", "x " * 5000]
    base = list(rng.choice(WORDS, 120))
    for i in range(30):
        other = list(base)
        other[int(rng.integers(120))] = f"new{i}"
        other.insert(int(rng.integers(120)), f"more{i}")
        texts.append(" ".join(other))
    texts += [" ".join(base)] * 5
    for n in (3, 9, 12, 40, 90) * 5:
        texts.append(" ".join(rng.choice(WORDS, n)) + "\nSame line for all of them.\n" + " ".join(base[:15]))
    return [(i, t, ["a", "b", None][i % 3], i, "clash") for i, t in enumerate(texts)] + [(None, "no id here", "a", 1, "clash")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(_rows(), SCHEMA).repartition(3)


def _words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize(("words", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_near_duplicates_match_all_pairs(docs, words, threshold):
    sets = {}
    for i, text, *_ in _rows():
        w = _words(text)
        sets[i] = {tuple(w[j:j + words]) for j in range(max(1, len(w) - words + 1))} if w else set()
    root = {i: i for i in sets if i is not None}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a, b in itertools.combinations(root, 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]) - 1e-9:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    found = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(docs, words=words, threshold=threshold).collect()}
    assert found == {i: (len(s), None if i is None else find(i)) for i, s in sets.items()}


def test_large_groups_are_cut_into_tiles(docs, monkeypatch):
    whole = sorted(jaccard_join.near_duplicates(docs).where("doc_id is not null").collect())
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 500)
    monkeypatch.setattr(jaccard_join, "TILE_KEYS", 8)
    assert sorted(jaccard_join.near_duplicates(docs).where("doc_id is not null").collect()) == whole


def test_tiles_are_bounded_by_bytes(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_BYTES", 1 << 17)
    # Pairs of long sets that meet at many keys, and one key at which many of them meet.
    met = [(100 * pair + key, 2 * pair + i, 1 << 14, 2 * pair) for pair in range(60) for key in range(50) for i in (0, 1)]
    met += [(-1, place, 1 << 14, 0) for place in range(120)]
    tiles, together = {}, {}
    for key, place, tile in jaccard_join.key_tiles(spark.createDataFrame(met, "key long, place long, bytes long, low long")).collect():
        tiles.setdefault(tile, set()).add(place)
        together.setdefault((key, tile), set()).add(place)
    assert max(map(len, tiles.values())) << 14 <= 4 << 17
    pairs = {(key, *p) for (key, _), places in together.items() for p in itertools.combinations(sorted(places), 2)}
    assert len(pairs) == 60 * 50 + 120 * 119 // 2


def test_copies_send_the_keys_of_their_set_once():
    texts = ["a b c d e f g h i j k l", "A b c d e f g h i j k l", None]
    batches = [pa.record_batch({"text": texts * 20})] * 3
    rows = [tuple(r.values()) for b in jaccard_join._keys_of(iter(batches), 3, 0.8) for r in b.to_pylist()]
    assert rows and len(rows) == len(set(rows))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 61)} | {i: 100 for i in range(101, 140)}


def test_passages_match_a_plain_search(spark, docs):
    text = {r[0]: r[1] for r in _rows()}
    items = [("long", text[40]), ("short", "one two"), ("one", "ONE"), ("none", " .,"), (None, None), ("same", text[40])]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    split = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def words(t):
        return split.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))

    windows = [(n, tuple(w[j:j + min(10, len(w))])) for n, t in items if (w := words(t)) for j in range(max(1, len(w) - 9))]
    expected = {}
    for i, t in text.items():
        w, hit, names = words(t), set(), set()
        for (name, window), j in itertools.product(windows, range(len(w)) if len(w) < 2000 else []):
            if tuple(w[j:j + len(window)]) == window:
                hit |= set(range(j, j + len(window)))
                names.add(name)
        expected[i] = (len(w), len(hit), sorted(names))
    found = {r[0]: tuple(r[1:]) for r in winnowing.find_passages(docs, benchmark).collect()}
    assert found == expected


def test_recurring_lines_go(spark):
    rows = [(i, f"Own line number {w} here\nPage {i} of 9 of the site\n\nok\nthe user {w} has logged in to the system again today", 1)
            for i, w in enumerate(["red", "green", "blue", "gold"])] + [(9, None, 1), (10, "", 1), (None, "just me and mine", 1)]
    found = {r[0]: tuple(r[1:]) for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(rows, "doc_id long, text string, n_lines int")).collect()}
    assert found[0] == ("Own line number red here\n\nok", 5, 2)
    assert found[9] == (None, 0, 0) and found[10] == ("", 1, 0) and found[None] == ("just me and mine", 1, 0)


def test_recurring_passages_stay_once(spark):
    shared = "This passage stands inside a longer line of two texts. Its second sentence is there too!"
    copies = [f"All near copies have this line\nand this one as well\nbut only one has {w}" for w in ("red", "green", "blue", "gold")]
    texts = [f"First text, which is its own. {shared} It ends here.\nLast line of one", f"Another beginning of a line. {shared} Other end of it.", *copies]
    found = [r["text"] for r in line_templates.drop_recurring_lines(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()]
    joined = "\n".join(found)
    for part in (*shared.split(". "), "All near copies have this line", "and this one as well", "First text, which is its own. ",
                 "It ends here.\nLast line of one", "Another beginning of a line. ", "Other end of it.", *(c.split("\n")[2] for c in copies)):
        assert joined.count(part) == 1, part
    assert sum(t == c for t, c in zip(found[2:], copies)) == 1


def test_short_and_varying_sentences_stay(spark):
    texts = [f"{w} went home. Prices rose by {n} percent in May. I do not know.\nI do not know.\nPrices rose by {n} percent in June."
             for w, n in (("Ann", 3), ("Bo", 9), ("Cy", 7), ("Di", 8))]
    found = line_templates.drop_recurring_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in found.collect()} == dict(enumerate(texts))


def test_mixture_meets_its_targets(spark, docs):
    weights = spark.createDataFrame([("a", 1.0, 3.0), ("b", 1.0, 1.0), (None, 40.0, 2.0)], "source string, begin double, end double")
    plan = curriculum.plan_mixture(docs, weights)
    rows = plan.select("id", "source", "size", "source_size", "target", "taken", "copies").collect()
    assert len(rows) == len(_rows()) and all(r["taken"] <= 3 * r["size"] for r in rows)
    assert sum(r["target"] for r in {r["source"]: r for r in rows}.values()) == pytest.approx(sum(r["size"] for r in rows))
    for source in ("a", "b", None):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 1
        assert own[0]["target"] <= 3 * own[0]["source_size"]
    assert all(0 <= c["position"] <= 1 for r in rows for c in r["copies"])
    mixed = curriculum.mixture(plan)
    assert mixed.columns == docs.columns
    assert sum(len(_words(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in rows)


def test_chunks_have_the_tokens_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = token_files.ChunkEncoder(file.read())
    # Made up for the test: end marks spelled in a text, contractions, and white space of several kinds.
    texts = ["a<|endoftext|>b, <|endoftext|>", " don't,it's 12,5.3 x--'s  \t\n .foo", None, "", "é. .a", "'s's' a1.b2!?",
             "\u3000 x\u00a0.  , ", "end   ", "a,b " * 3000]
    whole = encoder.tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    for _ in range(2):  # the second time from chunks already known
        for piece in textarrays.pieces(pa.array(texts)):
            ids, bounds = encoder.encode(piece)
            found = [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]
            assert found == [e.ids for e in whole[piece.first:piece.last]]


def test_token_files_round_trip(spark, docs):
    from tokenizers import Tokenizer

    file, path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), scratch_path(spark, "test-tokens")
    token_files.write_tokens(docs, path, file, end_id=2)
    tokenizer = Tokenizer.from_file(file)
    rows = sorted(_rows(), key=lambda r: (r[0] is not None, r[0]))
    expected, start = [], 0
    for i, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    found = [tuple(r) for r in token_files.token_index(spark, path).orderBy("start").collect()]
    assert found == expected
    assert token_files.read_tokens(spark, path).where("doc_id = 3").first()["ids"][-1] == 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([], "item_id string, text string")
    weights = spark.createDataFrame([], "source string, begin double, end double")
    path = scratch_path(spark, "no-tokens")
    token_files.write_tokens(none, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for result in (jaccard_join.near_duplicates(none), winnowing.find_passages(none, items),
                   line_templates.drop_recurring_lines(none), curriculum.plan_mixture(none, weights),
                   token_files.token_index(spark, path)):
        assert result.count() == 0
