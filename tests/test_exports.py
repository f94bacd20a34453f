"""Delimited exports: learned headers, quoted values, and the figures of imported columns."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

from reviewkit.plans import jobs
from reviewkit.sources import delimited as D
from tests.conftest import b64

BUSINESSES = [
    ("7u", 'say "hi"', "1 Main St\nFloor 2", "Alder ", "ST", "01234", "1.5", "-2.25", "3.5", "4", "Food, Bars"),
    ("b\t2", '"', "", "ALDER", "", "A1A 1A1", "", "", "x", "", ""),
]
REVIEWS = [("r1", "u1", "b1", b64("é!"), "1423958400.5"), ("r2", "u1", "b1", f'"{b64("hi")}"', "x"), ("r2", "", "b1", "?", "")]
FRIENDS = [("a", "b"), ("a", "b"), ("src", "dst")]


def _export(folder: str, name: str, header: list[str], rows: list[tuple], sep: str) -> str:
    """A folder of two files, both with the header at the top and once more at the end."""
    path = os.path.join(folder, name)
    os.makedirs(path)
    for i in range(2):
        with open(os.path.join(path, f"part{i}.txt"), "w", encoding="utf-8", newline="") as out:
            csv.writer(out, delimiter=sep, lineterminator="\n").writerows([header, *rows[i::2], header])
    return path


def test_import_of_renamed_and_repeated_headers(spark):
    folder = tempfile.mkdtemp(prefix="reviewkit-test-")
    reviews = _export(folder, "r", ["Review", "By", "Of", "Text", "When"], REVIEWS, "\t")
    businesses = _export(folder, "b", [f"Column\n{i}" for i in range(11)], BUSINESSES, "\t")
    friendships = _export(folder, "f", ["user", "friend"], FRIENDS, ",")
    figures = jobs.import_exports(spark, reviews, businesses, friendships, os.path.join(folder, "out"))
    got = {(r[0], r[1]): tuple(r)[2:] for r in figures.collect()}
    assert len(got) == 18
    assert got["reviews", "user_id"] == (3, 2, 1, 4.0)
    assert got["reviews", "review_text"] == (3, 2, 2, 5.0)
    assert got["reviews", "review_date"] == (3, 1, 1, 1423958400.5)
    assert got["businesses", "longitude"] == (2, 1, 1, -2.25)
    assert got["businesses", "stars"] == (2, 1, 1, 3.5)
    assert got["friendships", "src"] == (3, 3, 2, 5.0)

    loaded = {r["business_id"]: r for r in spark.read.parquet(os.path.join(folder, "out", "businesses")).collect()}
    assert tuple(loaded["7u"]) == (*BUSINESSES[0][:6], 1.5, -2.25, 3.5, 4, "Food, Bars")
    assert tuple(loaded["b\t2"]) == ("b\t2", '"', None, "ALDER", None, "A1A 1A1", None, None, None, None, None)
    dates = {r["review_date"] for r in D.scan_reviews(spark, reviews).collect()}
    assert dates == {None, dt.datetime(2015, 2, 15, 0, 0, 0, 500000)}


def test_export_without_rows(spark):
    folder = tempfile.mkdtemp(prefix="reviewkit-test-")
    empty = _export(folder, "e", ["user", "friend"], [], ",")
    assert D.scan_friendships(spark, empty).count() == 0
    figures = jobs.import_exports(spark, empty, empty, empty, os.path.join(folder, "out")).collect()
    assert len(figures) == 18 and {tuple(r)[2:] for r in figures} == {(0, 0, 0, 0.0)}
