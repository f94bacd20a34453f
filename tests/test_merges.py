"""Stored reviews and summaries that follow deliveries."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from reviewkit.operators import reviews as R
from reviewkit.plans import merges
from reviewkit.sources import tables as T
from tests import edge_tables as E
from tests.conftest import b64

DAY = 86_400
SCHEMA = T.REVIEW_LANDING_SCHEMA


def _path() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="reviewkit-test-"), "table")


def _delivery(review: str, business: str, text: str | None, year: int | None, hour: int) -> tuple:
    date = None if year is None else str((year - 1970) * 365.25 * DAY + 30 * DAY)
    return (review, "u", business, None if text is None else b64(text), date, dt.datetime(2020, 1, 1, hour))


DELIVERIES = [
    _delivery("r1", "b1", "good good", 2015, 1),
    _delivery("r2", "b1", "bad", 2015, 1),
    _delivery("r3", "b2", None, 2016, 1),
    _delivery("r4", "b3", "good", 2017, 1),
    _delivery("r1", "b1", "good", 2015, 2),      # edited text
    _delivery("r2", "b2", "bad", 2016, 2),       # another business and year
    _delivery("r4", "b3", "good", None, 2),      # no usable date any more
    _delivery("r5", "b9", "good", 2018, 2),
]
SUMMARY = [("b1", 2015, 1, 2), ("b2", 2016, 2, -3), ("b9", 2018, 1, 2)]
SUMMARY_WITH_MISSING = [*SUMMARY, (None, 2015, 1, 2)]


def _refresh(spark, path: str, rows: list[tuple], lexicon: list[tuple] = E.LEXICON) -> list[tuple]:
    merges.refresh_summary(spark.createDataFrame(rows, SCHEMA), E.stopwords(spark), T.load_lexicon(E.lexicon(spark, lexicon)),
                           path, buckets=3)
    return sorted((tuple(r) for r in merges.yearly_summary(spark, path).collect()), key=str)


def _files(path: str) -> set[str]:
    return {os.path.join(folder, name) for folder, _, names in os.walk(path) for name in names}


def test_summary_follows_edits_in_any_order(spark):
    early, late = DELIVERIES[:4], DELIVERIES[4:]
    path = _path()
    assert _refresh(spark, path, early) == [("b1", 2015, 2, 1), ("b2", 2016, 1, 0), ("b3", 2017, 1, 2)]
    assert _refresh(spark, path, late) == SUMMARY
    before = _files(path)
    assert _refresh(spark, path, early + late[:1]) == SUMMARY  # nothing new, so nothing is written
    assert _files(path) == before
    other = _path()
    _refresh(spark, other, late)
    assert _refresh(spark, other, early) == SUMMARY


def test_other_years_stay_untouched(spark):
    path = _path()
    _refresh(spark, path, DELIVERIES)
    store = merges.SnapshotStore(spark, path)
    before = store.parts(merges.SUMMARY)
    _refresh(spark, path, [_delivery("r6", "b1", "bad", 2016, 3)])
    after = store.parts(merges.SUMMARY)
    assert {year for year in after if after[year] != before.get(year)} == {"2016"}


def test_edit_takes_back_what_it_gave_under_older_word_lists(spark):
    path = _path()
    _refresh(spark, path, [_delivery("r1", "b1", "good", 2015, 1), _delivery("r2", "b1", "good", 2015, 1)])
    changed = [(1, "good", 5), (2, "bad", -1)]
    assert _refresh(spark, path, [_delivery("r1", "b1", "bad", 2015, 2)], changed) == [("b1", 2015, 2, 1)]


def test_each_merge_reads_the_log_twice_and_stores_texts_twice(spark, monkeypatch):
    path, logs, stored = _path(), [], []
    _refresh(spark, path, DELIVERIES[:4])
    log, written = merges.SnapshotStore._log, merges.written
    monkeypatch.setattr(merges.SnapshotStore, "_log", lambda self: logs.append(self.path) or log(self))
    monkeypatch.setattr(merges, "written", lambda df, name: stored.append(written(df, name)) or stored[-1])
    merges.refresh_summary(spark.createDataFrame(DELIVERIES[4:], SCHEMA), E.stopwords(spark), T.load_lexicon(E.lexicon(spark)), path)
    assert len(logs) == 2
    assert sum("review_text" in df.columns for df in stored) == 2
    assert sorted(tuple(r) for r in merges.yearly_summary(spark, path).collect()) == SUMMARY


def test_missing_ids_and_repeated_deliveries(spark):
    path = _path()
    odd = [(None, "u", "b1", b64("good"), None, dt.datetime(2020, 1, 1)), (None, *DELIVERIES[0][1:]),
           ("r6", None, None, b64("good"), DELIVERIES[0][4], dt.datetime(2020, 1, 1))]
    for _ in range(2):
        assert _refresh(spark, path, [*odd, *DELIVERIES, *DELIVERIES]) == SUMMARY_WITH_MISSING
    stored = merges.stored_deliveries(spark, path)
    assert sorted(r.review_id for r in stored.collect()) == ["r1", "r2", "r3", "r4", "r5", "r6"]


def test_commit_drops_partitions_without_rows(spark):
    store = merges.SnapshotStore(spark, _path())
    store.commit(t=(spark.createDataFrame([(1, "a"), (2, "b 2")], "x int, part string"), ["a", "b 2"]))
    store.commit(t=(spark.createDataFrame([(3, "b 2")], "x int, part string"), ["a", "b 2"]))
    assert set(store.parts("t")) == {"b 2"}
    assert [r.x for r in store.now().read("t", "x int").collect()] == [3]


def test_current_reviews_store_one_row_each(spark, odd_dir):
    deliveries = T.InputTables(spark, odd_dir).raw("reviews")
    first, second = deliveries.randomSplit([0.5, 0.5], seed=3)
    path = _path()
    for batch in (second, first, second):
        merges.merge_reviews(batch, path, buckets=4)
    stored = merges.stored_deliveries(spark, path)
    assert stored.count() == deliveries.select("review_id").distinct().count()
    assert sorted(merges.current_reviews(spark, path).collect()) == sorted(R.current_reviews(deliveries).collect())


def test_merging_nothing(spark):
    path = _path()
    merges.merge_reviews(spark.createDataFrame([], SCHEMA), path)
    assert merges.current_reviews(spark, path).count() == 0
