"""Dataset manifests and secret scans compared with plain Python."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reviewkit.llm import merkle, secret_scan

SCHEMA = "doc_id long, source string, text string, root string"
COLUMNS = ["doc_id", "text"]


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))


def root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0]


@pytest.mark.parametrize("sizes", [[1], [16], [17, 1], [300, 2, 16], [3] * 18])
def test_manifest_matches_plain_trees(spark, sizes):
    rows = [(i, None if g == 0 else f"s{g:02}", f"text é {i}", "other") for g, n in enumerate(sizes) for i in range(n)]
    rows[0] = (None, None, None, "other")
    subroots = [root([leaf(r) for r in rows if r[1] == source]) for source in sorted({r[1] for r in rows}, key=lambda s: s or "")]
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, keep=["source"])
    found = found.withColumn("folded", merkle.fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted((r["leaf"], r["source"] or "") for r in found) == sorted((leaf(r), r[1] or "") for r in rows)
    assert {r["subroot"] for r in found} == set(subroots)
    assert {r["root"] for r in found} == {r["folded"] for r in found} == {root(subroots)}


def test_changed_row_does_not_fit_its_proof(spark):
    rows = [(i % 40, "a", f"text {i % 40}", "") for i in range(60)]  # some rows are there twice
    found = merkle.manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS)
    fits = found.select((merkle.fold(F.col("leaf"), F.col("proof")) == F.col("root")).alias("same"),
                        (merkle.fold(F.sha2(F.lit("x").cast("binary"), 256), F.col("proof")) == F.col("root")).alias("changed"))
    assert {tuple(r) for r in fits.collect()} == {(True, False)} and fits.count() == 60


def test_manifest_of_nothing(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA), COLUMNS).collect() == []


# All credentials are made up for the test.
TEXTS = [
    None, "", "no secrets here",
    "🎉é token=abcdef x " + "AKIA" + "A1B2" * 5 + " é " + "0a" * 15,
    "token=abcde " * 3000 + "password: Zx9-kQ2_vB7+LmP4/tR8",
    "deadbeef" * 3 + "\n" + "1234567890" * 3,
    "secret=token:abcdefgh API_KEY = \"ſecret123\" toKen='abc.def' passwd:=x",
    "id 550e8400-e29b-41d4-a716-446655440000 k=q8Zr2Lk9Vx3Tn7Wp5Yb1 Donaudampfschifffahrtsgesellschaft",
]
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]+"), 0, 24),
}


def test_known_formats_match_plain_search(spark):
    rows = [(i % 5, "s", text, "") for i, text in enumerate(TEXTS)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA).withColumn("id", F.col("text")), id_col="id")
    for row in found.collect():
        plain = [(m.start(), order, kind, m.end()) for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items())
                 for m in pattern.finditer(row["id"] or "") if len(m[group]) >= least]
        assert [tuple(s) for s in row["spans"] if s["kind"] != secret_scan.RANDOM] == sorted(plain)


def test_random_strings_are_found_and_public_ones_are_not(spark):
    rows = [(i, "s", text, "") for i, text in enumerate(TEXTS)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    random = [rows[r["doc_id"]][2][s["start"]:s["end"]] for r in found for s in r["spans"] if s["kind"] == secret_scan.RANDOM]
    assert sorted(random) == ["Zx9-kQ2_vB7+LmP4/tR8", "q8Zr2Lk9Vx3Tn7Wp5Yb1"]


def test_sliding_entropy_matches_plain_windows(spark):
    texts = ["a" * 25, "abcdefghijklmnopqrstuvwxyz", "aaaabbbbccccddddeeee0123456789+/", "q8Zr2Lk9Vx3Tn7Wp5Yb1" * 30]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", secret_scan.highest_entropy(F.col("t")).alias("h"))
    for text, highest in rows.collect():
        windows = [Counter(text[i:i + 20]).values() for i in range(len(text) - 19)]
        assert highest == pytest.approx(max(-sum(n / 20 * math.log2(n / 20) for n in w) for w in windows))
