"""Sinks, reports, delimited scans, jobs with outputs and streaming jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd
import pytest
from pyspark.errors import AnalysisException

from reviewkit.operators import sentiment as S
from reviewkit.plans import jobs, merges, reports
from reviewkit.sources import delimited as D
from reviewkit.sources import sinks
from reviewkit.sources import tables as T
from reviewkit.streaming import jobs as J
from tests import edge_tables as E
from tests.conftest import b64


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="reviewkit-test-")


def test_ranking_file_is_ordered_and_never_overwritten(spark):
    reviews = T.decode_reviews(E.raw_reviews(spark))
    scores = S.business_sentiment(reviews, T.load_stopwords(E.stopwords(spark)),
                                  T.load_lexicon(E.lexicon(spark)))
    out = os.path.join(_scratch(), "ranking")
    sinks.write_ranking(S.sentiment_ranking(scores), out)
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read().splitlines() == ["('b1', 5)", "('b9', 0)", "('b2', -4)"]
    with pytest.raises(AnalysisException):
        sinks.write_ranking(S.sentiment_ranking(scores), out)


def test_report_append_keeps_earlier_rows(spark):
    edges = E.edges(spark)
    rows = reports.friendship_degree_report(edges)
    got = {(r.section, r.label, r.item): r.value for r in rows.collect()}
    assert got[("4b", "mean_out_degree", None)] == 2.0
    assert got[("4b", "median_in_degree", "c")] == 3.0
    assert got[("4b", "true_median_out_degree", None)] == 2.0
    path = os.path.join(_scratch(), "report")
    sinks.append_report(rows, path)
    sinks.append_report(rows, path)
    assert sinks.read_report(spark, path).count() == 2 * rows.count()


def test_review_report_rows(spark):
    reviews = T.decode_reviews(E.raw_reviews(spark))
    got = {(r.section, r.label, r.item): r.value for r in reports.review_statistics_report(reviews).collect()}
    assert got[("2a", "distinct_users", None)] == 3
    assert got[("2d", "reviews_per_year", "2017")] == 2
    assert got[("2e", "first_review", "r1")] == 1104537599
    assert got[("2e", "last_review", "r4")] == 1500000000


def test_delimited_scans_round_trip(spark):
    folder = _scratch()
    with open(os.path.join(folder, "b.tsv"), "w", encoding="utf-8") as fh:
        fh.write("business_id\tname\taddress\tcity\tstate\tpostal_code\tlatitude\tlongitude\tstars\treview_count\tcategories\n")
        fh.write('"7u"\t"say ""hi"""\t\tAlder\tST\t"01234"\t1.5\t2.5\t3.5\t4\tFood, Bars\n')
        fh.write("business_id\tname\taddress\tcity\tstate\tpostal_code\tlatitude\tlongitude\tstars\treview_count\tcategories\n")
    b = D.scan_businesses(spark, os.path.join(folder, "b.tsv")).collect()
    assert len(b) == 1
    assert (b[0].business_id, b[0].name, b[0].address, b[0].postal_code, b[0].stars) == (
        "7u", 'say "hi"', None, "01234", 3.5)
    with open(os.path.join(folder, "f.csv"), "w") as fh:
        fh.write("user,friend\na,b\nb,c\n")
    assert [(r.src, r.dst) for r in D.scan_friendships(spark, os.path.join(folder, "f.csv")).collect()] == [
        ("a", "b"), ("b", "c")]
    with open(os.path.join(folder, "lex.txt"), "w", encoding="utf-8") as fh:
        fh.write("good\t2\nnot good\t-5\ngood\t3\n")
    lex = T.load_lexicon(D.scan_lexicon(spark, os.path.join(folder, "lex.txt")))
    assert {r.word: r.score for r in lex.collect()} == {"good": 3, "not good": -5}
    with open(os.path.join(folder, "sw.txt"), "w") as fh:
        fh.write(" a\nthe \na\n\n")
    assert sorted(r.word for r in D.scan_stopwords(spark, os.path.join(folder, "sw.txt")).collect()) == ["a", "the"]
    lines = D.scan_lines(spark, os.path.join(folder, "f.csv"))
    assert lines.count() == 3 and D.drop_header(lines, "user,friend").count() == 2
    fields = D.split_fields(D.drop_header(lines, "user,friend"), ["x", "y", "z"], ",").collect()
    assert [(r.x, r.y, r.z) for r in fields] == [("a", "b", None), ("b", "c", None)]


def test_load_tables_job(spark, odd_dir):
    out = os.path.join(_scratch(), "typed")
    paths = jobs.load_tables(spark, odd_dir, out)
    raw = pd.read_parquet(f"{odd_dir}/reviews.parquet")
    assert spark.read.parquet(paths["reviews"]).count() == len(raw)


def _split_reviews(spark, odd_dir, n_parts=3):
    """Write the odd review table as several files, as separate deliveries."""
    src = os.path.join(_scratch(), "landing")
    df = spark.read.parquet(f"{odd_dir}/reviews.parquet")
    os.makedirs(src)
    for i, part in enumerate(df.randomSplit([1.0] * n_parts, seed=5)):
        part.coalesce(1).write.parquet(os.path.join(src, f"batch{i}"))
    return src, df


def test_streams_match_batch_and_survive_restart(spark, odd_dir):
    src, df = _split_reviews(spark, odd_dir)
    base = _scratch()
    out, ckpt = os.path.join(base, "out"), os.path.join(base, "ckpt")
    pattern = os.path.join(src, "batch*")
    # First run stops after one file; the restart must finish the rest.
    q = J.run_reviews_per_year(spark, pattern, out, ckpt)
    q.awaitTermination()
    q = J.run_reviews_per_year(spark, pattern, out, ckpt)
    q.awaitTermination()
    from reviewkit.operators.reviews import reviews_per_year
    want = [(r.year, r.n_reviews) for r in reviews_per_year(T.decode_reviews(df)).collect()]
    got = [(r.year, r.n_reviews) for r in J.read_reviews_per_year(spark, out).collect()]
    assert got == want


def test_stream_sentiment_and_copies(spark, odd_dir):
    src, df = _split_reviews(spark, odd_dir)
    pattern = os.path.join(src, "batch*")
    t = T.InputTables(spark, odd_dir)
    base = _scratch()
    J.run_business_sentiment(spark, pattern, t.stopwords(), t.lexicon(),
                             os.path.join(base, "s"), os.path.join(base, "sc")).awaitTermination()
    got = {r.business_id: r.score for r in J.read_business_sentiment(spark, os.path.join(base, "s")).collect()}
    want = {r.business_id: r.score for r in S.business_sentiment(t.reviews(), t.stopwords(), t.lexicon()).collect()}
    assert got == want
    J.run_drop_exact_copies(spark, pattern, os.path.join(base, "d"), os.path.join(base, "dc")).awaitTermination()
    assert spark.read.parquet(os.path.join(base, "d")).count() == df.distinct().count()


def test_hourly_stream_closes_hours_behind_the_watermark(spark):
    folder = _scratch()
    # Made-up deliveries: three reviews in hour 0, one in hour 1, then one
    # ten days later that moves the watermark past both hours.
    base = 1_500_000_000 - 1_500_000_000 % 3600
    rows = [("a", "u", "b", b64("x"), str(base + 10), dt.datetime(2020, 1, 1)),
            ("b", "u", "b", b64("x"), str(base + 20), dt.datetime(2020, 1, 1)),
            ("c", "u", "b", b64("x"), str(base + 3599), dt.datetime(2020, 1, 1)),
            ("d", "u", "b", b64("x"), str(base + 3600), dt.datetime(2020, 1, 1))]
    early = [("w", "u", "b", b64("x"), str(base + 40 * 365 * 86400), dt.datetime(2020, 1, 1))]  # dated after its delivery
    later = [("e", "u", "b", b64("x"), str(base + 10 * 86400), dt.datetime(2020, 1, 2))]
    spark.createDataFrame(early, T.REVIEW_LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/f0")
    out, ckpt = f"{folder}/out", f"{folder}/ckpt"
    J.run_hourly_counts(spark, f"{folder}/in/f*", out, ckpt).awaitTermination()
    spark.createDataFrame(rows, T.REVIEW_LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/f1")
    J.run_hourly_counts(spark, f"{folder}/in/f*", out, ckpt).awaitTermination()
    spark.createDataFrame(later, T.REVIEW_LANDING_SCHEMA).coalesce(1).write.parquet(f"{folder}/in/f2")
    J.run_hourly_counts(spark, f"{folder}/in/f*", out, ckpt).awaitTermination()
    J.run_hourly_counts(spark, f"{folder}/in/f*", out, ckpt).awaitTermination()
    got = sorted((r.hour_start, r.n_reviews) for r in spark.read.parquet(out).collect())
    start = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=base)
    assert got == [(start, 3), (start + dt.timedelta(hours=1), 1)]


def test_other_streams_match_batch(spark, odd_dir):
    from reviewkit.operators import graph as G
    from reviewkit.operators import reviews as R
    src, df = _split_reviews(spark, odd_dir)
    pattern = os.path.join(src, "batch*")
    base = _scratch()

    def run(start, name):
        out, ckpt = os.path.join(base, name), os.path.join(base, name + "-ckpt")
        start(spark, pattern, out, ckpt).awaitTermination()
        return out

    typed = T.decode_reviews(df)
    out = run(J.run_current_reviews, "current")
    assert sorted(merges.current_reviews(spark, out).collect()) == sorted(R.current_reviews(df).collect())
    out = run(J.run_user_review_stats, "users")
    got = {r.user_id: (r.n_reviews, r.avg_length) for r in J.read_user_review_stats(spark, out).collect()}
    want = {r.user_id: (r.n_reviews, r.avg_length) for r in R.user_review_stats(typed).collect()}
    assert got.keys() == want.keys()
    assert all(got[k][0] == want[k][0] and abs((got[k][1] or 0) - (want[k][1] or 0)) < 1e-9 for k in want)
    out = run(J.run_ingest_lateness, "late")
    pdf = typed.toPandas()
    pdf["day"] = pdf.ingested_at.dt.date
    lag = (pdf.ingested_at - pdf.review_date).dt.total_seconds()
    pdf["late"] = pdf.review_date.notna() & (lag > 7 * 86400)
    pdf["undated"] = pdf.review_date.isna()
    want = {d: (len(g), int(g.late.sum()), int(g.undated.sum())) for d, g in pdf.groupby("day")}
    got = {r.ingest_date: (r.n_rows, r.n_late, r.n_undated) for r in J.read_ingest_lateness(spark, out).collect()}
    assert got == want
    edges_src = os.path.join(_scratch(), "edges")
    spark.read.parquet(f"{odd_dir}/friendships.parquet").repartition(3).write.parquet(edges_src)
    out, ckpt = os.path.join(base, "deg"), os.path.join(base, "deg-ckpt")
    J.run_out_degrees(spark, edges_src, out, ckpt).awaitTermination()
    got = sorted(J.read_out_degrees(spark, out).collect())
    assert got == sorted(G.out_degrees(spark.read.parquet(f"{odd_dir}/friendships.parquet")).collect())


def test_reports_equal_their_queries(spark, odd_dir):
    from reviewkit.plans import queries as Q
    t = T.InputTables(spark, odd_dir)
    got = {(r.section, r.label, r.item): r.value for r in reports.friendship_degree_report(t.friendships()).collect()}
    for r in Q.top_out_degree(spark, odd_dir).collect():
        assert got[("4a", "top_out_degree", r.node)] == r.degree
    for r in Q.top_in_degree(spark, odd_dir).collect():
        assert got[("4a", "top_in_degree", r.node)] == r.degree
    for r in Q.mean_degrees(spark, odd_dir).collect():
        assert abs(got[("4b", f"mean_{r.direction}_degree", None)] - r.mean_degree) < 1e-12
    for r in Q.median_degrees(spark, odd_dir).collect():
        assert got[("4b", f"median_{r.direction}_degree", r.node)] == r.half_rank_degree
        assert got[("4b", f"true_median_{r.direction}_degree", None)] == r.median_degree
    assert len(got) == 26
    biz = reports.business_statistics_report(t.businesses()).collect()
    cities = {r.city: r.avg_stars for r in Q.avg_stars_by_city(spark, odd_dir).collect()}
    assert {r.item: r.value for r in biz if r.label == "avg_stars"} == cities
    assert sum(1 for r in biz if r.section == "3c") == 2 * Q.postal_code_centroids(spark, odd_dir).count()


def test_stream_stopped_midway_resumes_without_loss(spark, odd_dir):
    import time
    from reviewkit.operators.sentiment import business_sentiment
    src, df = _split_reviews(spark, odd_dir, n_parts=4)
    pattern = os.path.join(src, "batch*")
    t = T.InputTables(spark, odd_dir)
    base = _scratch()
    out, ckpt = os.path.join(base, "s"), os.path.join(base, "c")
    q = J.run_business_sentiment(spark, pattern, t.stopwords(), t.lexicon(), out, ckpt, available_now=False)
    deadline = time.time() + 120
    while q.lastProgress is None and time.time() < deadline:
        time.sleep(0.5)
    q.stop()
    J.run_business_sentiment(spark, pattern, t.stopwords(), t.lexicon(), out, ckpt).awaitTermination()
    J.run_business_sentiment(spark, pattern, t.stopwords(), t.lexicon(), out, ckpt).awaitTermination()
    got = {r.business_id: r.score for r in J.read_business_sentiment(spark, out).collect()}
    want = {r.business_id: r.score for r in business_sentiment(t.reviews(), t.stopwords(), t.lexicon()).collect()}
    assert got == want


def test_ranking_and_report_jobs(spark, odd_dir):
    from reviewkit.plans import queries as Q
    base = _scratch()
    top = jobs.sentiment_ranking(spark, odd_dir, os.path.join(base, "ranking"))
    ranking = Q.sentiment_ranking_job(spark, odd_dir).orderBy("rank").collect()
    assert [(r.business_id, r.score) for r in top.collect()] == [(r.business_id, r.score) for r in ranking[:10]]
    lines = spark.read.text(os.path.join(base, "ranking")).collect()
    assert [r.value for r in lines] == [f"('{r.business_id}', {r.score})" for r in ranking]
    rows = jobs.append_reports(spark, odd_dir, os.path.join(base, "report"))
    counts = {r.item: r.value for r in rows.collect() if r.section == "1"}
    raw = pd.read_parquet(f"{odd_dir}/reviews.parquet")
    assert counts["reviews"] == len(raw)
    assert sinks.read_report(spark, os.path.join(base, "report")).count() == rows.count()


def test_review_report_equals_its_queries(spark, odd_dir):
    from reviewkit.plans import queries as Q
    t = T.InputTables(spark, odd_dir)
    got = {(r.section, r.label, r.item): r.value for r in reports.review_statistics_report(t.reviews()).collect()}
    assert got[("2a", "distinct_users", None)] == Q.distinct_reviewers(spark, odd_dir).first().n_users
    assert abs(got[("2b", "avg_review_length", None)] - Q.mean_review_length(spark, odd_dir).first().avg_bytes) < 1e-9
    for r in Q.reviews_per_year(spark, odd_dir).collect():
        assert got[("2d", "reviews_per_year", str(r.year))] == r.n_reviews
    for r in Q.top_businesses_by_reviews(spark, odd_dir).collect():
        assert got[("2c", "top_business", r.business_id)] == r.n_reviews
    first = Q.first_review(spark, odd_dir).first()
    assert ("2e", "first_review", first.review_id) in got
    want_r = Q.activity_length_correlation(spark, odd_dir).first().pearson_r
    have_r = got[("2f", "pearson_r", None)]
    assert (want_r is None and have_r is None) or abs(want_r - have_r) < 1e-9


def test_compacted_stream_results_keep_the_current_table(spark, odd_dir):
    from reviewkit.streaming.results import compact_keyed
    src, _ = _split_reviews(spark, odd_dir)
    base = _scratch()
    out, ckpt = os.path.join(base, "y"), os.path.join(base, "c")
    J.run_reviews_per_year(spark, os.path.join(src, "batch*"), out, ckpt).awaitTermination()
    compact = os.path.join(base, "compact")
    compact_keyed(spark, out, ["year"], ["n_reviews"], compact)
    assert (sorted(J.read_reviews_per_year(spark, compact).collect())
            == sorted(J.read_reviews_per_year(spark, out).collect()))
    assert spark.read.parquet(os.path.join(compact, "log")).count() == J.read_reviews_per_year(spark, out).count()
