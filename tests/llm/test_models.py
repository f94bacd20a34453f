"""Classifiers by held-out accuracy, search graphs by recall, and pages by their known text."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reviewkit.llm import html_text, labelled, language_id, quality, queries, textarrays, toxicity, vector_graph
from reviewkit.llm.labelled import Sample

ODD = [(1, None), (2, ""), (3, "12 %% 34"), (None, "the the the"), (3, "x" * 300_000)]


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize(("query", "label", "least"), [
    (queries.document_quality, "quality", 0.95), (queries.document_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, data_root, query, label, least):
    folder = os.path.join(data_root, "sf0.1")  # smaller tables hold a handful of toxic documents
    rows = query(spark, folder).join(queries.table(spark, folder, "labels"), "doc_id").where("held_out").cache()
    assert rows.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least
    found, named, right = rows.agg(F.sum("predicted"), F.sum(label), F.sum(F.col("predicted") * F.col(label))).first()
    assert right / found >= 0.8 and right / named >= 0.8  # precision and recall of label 1


WORDS = ["bad", "words", "here", "the", "the the", "other", "ünd", "123", "!!", "a"]


def test_a_text_scores_the_same_alone_and_among_others():
    pick = np.random.default_rng(6)
    texts = [" ".join(pick.choice(WORDS, pick.integers(0, 5))) for _ in range(200)]
    labels = [int("bad" in t) for t in texts]
    sample = Sample(pa.array(texts, pa.string()), labels, np.ones(len(texts)))
    language = language_id.fit(Sample(sample.texts, [str(x) for x in labels], sample.weights))
    good, toxic = quality.fit(sample), toxicity.fit(sample)

    def features(rows: list[str]) -> list[np.ndarray]:
        array = pa.array(rows, pa.string())
        found = [np.concatenate([v for _, v in language_id.mean_embeddings(array, language.embeddings)]),
                 np.concatenate([v for _, v, _ in quality.document_vectors(array, good.words, good.vectors)])]
        words = [toxicity.word_inputs(piece, toxic.evidence) for piece in textarrays.pieces(array)]
        return found + [np.array([inputs[a:b].sum(axis=0) for inputs, bounds in words for a, b in zip(bounds[:-1], bounds[1:])])]

    together, after_copy = features(texts), features([t for t in texts for _ in range(2)])
    for i, text in enumerate(texts):
        for alone, all_rows, copies in zip(features([text]), together, after_copy):
            assert np.allclose(alone[0], all_rows[i]) and np.allclose(alone[0], copies[2 * i + 1])


def test_samples_are_bounded_where_ids_repeat(spark):
    docs = spark.range(3000).selectExpr("id % 30 as id", "concat('text ', id) as text")
    labels = spark.range(3000).selectExpr("id % 40 as id", "id % 2 as label")
    sample = labelled.labelled_sample(docs, labels, rows=10)
    assert len(sample.texts) <= 10 and set(sample.labels) == {0, 1}


def test_held_out_languages(spark, folder):
    rows = queries.document_languages(spark, folder).join(queries.table(spark, folder, "documents"), "doc_id").where("held_out")
    right, accepted = rows.agg(F.avg(F.expr("int(lang = lang_pred)")), F.avg(F.expr("int(accepted)"))).first()
    assert right >= 0.97 and accepted >= 0.97


@pytest.mark.parametrize("labels", [[], [1, 1], [0, 1, 0, 1]])
def test_odd_texts_and_small_samples_are_scored(spark, labels):
    sample = Sample(pa.array(["some words here", "other words, bad"] * (len(labels) // 2), pa.string()), labels, np.ones(len(labels)))
    docs = spark.createDataFrame(ODD, "doc_id long, text string").withColumn("score", F.lit("clash"))
    for rows in (quality.score_quality(docs, quality.fit(sample)), toxicity.score_toxicity(docs, toxicity.fit(sample))):
        assert [0 <= r["score"] <= 1 for r in rows.collect()] == [True] * len(ODD)
    model = language_id.fit(Sample(sample.texts, [str(x) for x in labels], sample.weights))
    found = language_id.identify_languages(docs, model, ["doc_id"]).collect()
    assert [r["lang_pred"] == "und" for r in found] == [True, True, True, not labels, not labels]


def test_nearest_neighbours_recall_and_ties(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 16)) * rng.uniform(0.5, 2, (3000, 1))
    # Equal vectors, longer than all others and so nearest to each other: ties go to the smaller id.
    x[100:160] = x[100] / np.linalg.norm(x[100]) * np.linalg.norm(x, axis=1).max() * 1.05
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [1.0] * 3), (None, x[0].tolist())]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd, "vec_id long, embedding array<double>")
    found = vector_graph.nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), k=10).collect()
    hits = 0
    for q in range(0, 3000, 50):
        score = x @ x[q]
        exact = [i for i in np.lexsort((np.arange(3000), -score.round(9))) if i != q][:10]
        got = sorted((r["rank"], r["vec_id"], r["score"]) for r in found if r["query_id"] == q)
        assert [r[0] for r in got] == list(range(1, 11))
        assert np.allclose([r[2] for r in got], score[[r[1] for r in got]])
        hits += len({r[1] for r in got} & set(exact))
    assert hits >= 0.95 * 600
    assert [r["vec_id"] for r in sorted(found, key=lambda r: r["rank"]) if r["query_id"] == 100][:3] == [101, 102, 103]
    assert vector_graph.nearest_neighbours(rows.limit(0), rows.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [0, 0.25, 0.5, 1])
def test_recall_for_vectors_of_any_length(spark, data_root, monkeypatch, spread):
    table = queries.table(spark, os.path.join(data_root, "sf0.1"), "embeddings").orderBy("vec_id").toPandas()
    x = np.stack(table["embedding"]) * np.exp(np.random.default_rng(5).normal(0, spread, (len(table), 1)))
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_graph, "QUERY_BLOCK", 30)
    found = vector_graph.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"), k=20).groupBy("query_id").agg(
        F.collect_set("vec_id").alias("ids")).collect()
    score = x[::20] @ x.T
    score[np.arange(len(score)), np.arange(0, len(x), 20)] = -np.inf
    exact = np.argsort(-score, axis=1)[:, :20]
    assert len(found) == len(exact)
    assert np.mean([len({*exact[r["query_id"] // 20]} & {*r["ids"]}) / 20 for r in found]) >= 0.95


def test_pages(spark):
    page = """<html><head><title>T</title></head><body><header>Site</header><div id="cookie-notice">We use cookies, ok?</div>
      <main><h1>Big  title</h1><p>One &lt;b&gt;, two.<br>three, and <b>more</b> text.<p>Second, with text &amp; more.
      <form><label>Name</label></form><div class="comments"><p>nice, post. really, nice.</p></div></main>
      <script>if(a<b){"</p>"}</script><footer>f &copy;</footer>"""
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (4, "<p", "x"), (None, "<div>" * 2000 + "deep", "x")]
    found = {r[0]: r[1] for r in html_text.extract_text(
        spark.createDataFrame(rows, "page_id long, html string, text string"), ["page_id"]).collect()}
    assert found == {1: "Big title\n\nOne <b>, two. three, and more text.\n\nSecond, with text & more.", 2: "", 3: "", 4: "",
                     None: "deep"}


@pytest.mark.parametrize("wrapper", [
    '<div class="content has-sidebar">{}</div>', "<form>{}</form>", '<div id="banner"><article>{}</article></div>',
    "<nav><a>Home</a><main>{}</main></nav>", '<p>Site</p><div class="widget"><div class="social">{}</div></div>'])
def test_names_of_wrappers_do_not_empty_a_page(wrapper):
    text = ["The first paragraph, which is long enough to be read.", "The second one, too, has some words and marks."]
    inner = "".join(f"<p>{t}</p>" for t in text) + '<div class="sidebar"><p>Other things, not of this page.</p></div>'
    found = html_text.main_text(f"<body>{wrapper.format(inner)}<footer>End</footer></body>")
    assert [t for t in found.split("\n\n") if t != "Site"] == text
    assert html_text.main_text(f'<div style="display:none"><article>{inner}</article></div>') == ""


@pytest.mark.parametrize("part", [
    "<h1>Title</h1><p>By Ann</p>", '<section id="social-history"><h2>Social history</h2><p>It began early, in a small town.</p></section>',
    "<ul><li>One</li><li>Two</li></ul>", "<blockquote>So it goes.</blockquote>"])
@pytest.mark.parametrize("wrapper", ["article", "main"])
def test_short_parts_of_an_article_stay(wrapper, part):
    long = "".join(f"<p>Paragraph {i} of the article, which goes on for a while, as paragraphs do, and then ends.</p>" for i in range(5))
    aside = ('<div class="related-posts"><p>Read this, too.</p></div><div class="ad">Buy now!</div><div id="comments"><p>Nice, really.</p></div>'
             "<nav><a>Home</a></nav>")
    for body in (part + long, long + part):
        found = html_text.main_text(f"<body><{wrapper}>{body}{aside}</{wrapper}><footer>End</footer></body>").split("\n\n")
        assert found == [t for t in re.split(r"<[^>]*>", body) if t]
