"""Phrase mining compared with counts in plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from reviewkit.llm import phrases
from reviewkit.session import written

SCHEMA = "doc_id long, lang string, text string, rank int"


def collocations(rows: list[tuple], least: int, top: int = 2000) -> dict:
    """What the operator returns, counted phrase by phrase."""
    counts, totals = {}, Counter()
    for _, lang, text, _ in rows:
        lang, own = lang or "und", counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    out = {}
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if a >= least and len(p) > 1}
        outer = Counter()
        for p, a in found.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    outer[p[i:i + n]] = max(outer[p[i:i + n]], a)
        ranked = []
        for p, a in found.items():
            score, k = min((2_000_000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            if 100 * outer[p] < 80 * a:
                ranked.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out[lang, rank] = (p.decode(), -a, left, right, totals[lang], -score)
    return out


def mined(spark, rows: list[tuple], least: int, top: int = 2000) -> dict:
    found = phrases.collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), least, top)
    return {(r["lang"], r["rank"]): tuple(r)[2:] for r in found.collect()}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(4)
    words = ["New", "york", "not", "good", "é", "ß", "a", "b", "c", "d,", "e.", "f\n", "\t", "  "]
    texts = [" ".join(pick.choices(words, weights=range(len(words), 0, -1), k=pick.randrange(60))) for _ in range(120)]
    odd = [None, "", " \t ", ".,;", "new york", "x " * 3000, texts[0], texts[0]]
    return [(i % 50, pick.choice(["en", "de", None]), text, i) for i, text in enumerate(texts + odd)]


def test_phrases_match_plain_counts(spark, rows):
    assert mined(spark, rows, 5) == collocations(rows, 5) != {}


def test_shards_do_not_change_phrases(spark, rows, monkeypatch):
    whole = collocations(rows, 5, top=7)
    monkeypatch.setattr(phrases, "SHARD_WORDS", 50)
    assert mined(spark, rows, 5, top=7) == whole


def test_phrases_in_many_shards_are_spelled_out_once(spark):
    docs = spark.createDataFrame([("en", "new york city hall . old town . " * 3)] * 40, "lang string, text string").repartition(5)
    shards = written(docs.mapInArrow(phrases._to_shards, phrases.SHARD_SCHEMA), "shards")
    assert shards.count() == 5
    with phrases._one_shard_at_a_time(spark):
        found = [(r["phrase"], r["n"]) for r in phrases._phrases_of(shards, 30).collect() if r["size"] < 4]
    whole = ["new", "york", "city", "hall", "old", "town", "new york", "york city", "city hall", "old town", "new york city", "york city hall"]
    assert sorted(found) == sorted((phrase, 120) for phrase in whole)


def test_languages_named_like_words_are_counted_apart(spark):
    rows = [(i, *pair, i) for i, pair in enumerate([("en", "de la"), ("de", "en la")] * 4)]
    assert mined(spark, rows, 4) == collocations(rows, 4) != {}
    assert mined(spark, rows, 5) == {}


def test_no_documents_give_no_phrases(spark):
    assert mined(spark, [], 1) == {}


def test_index_extends_phrases_both_ways():
    ids = np.concatenate([[0], np.random.default_rng(1).integers(0, 5, 400), [0]]).astype(np.int32)
    text = ids.tolist()

    def counted(n: int) -> Counter:
        runs = (tuple(text[i:i + n]) for i in range(len(text) - n + 1))
        return Counter(run for run in runs if 0 not in run)

    index = phrases.PhraseIndex(ids)
    found = index.words()
    for n, extend in ((2, index.extend_right), (3, index.extend_left), (4, index.extend_right)):
        found = extend(found)
        assert dict(zip(map(tuple, found.ids.tolist()), found.counts.tolist())) == counted(n)


def test_tasks_hold_one_shard_at_a_time(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.record_batch({"n": [batch.num_rows]})

    table, name = written(spark.range(9).coalesce(1), "rows"), "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    with phrases._one_shard_at_a_time(spark):
        assert [r.n for r in table.mapInArrow(sizes, "n long").collect()] == [1] * 9
    assert spark.conf.get(name) == before
