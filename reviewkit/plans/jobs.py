"""Batch jobs with outputs: typed tables, the quarantine, reports and the
ranking file.

Each job reads a data folder, writes under an output folder given by the
caller and returns the DataFrame it reports, so a scheduler can run it
and a caller can inspect the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.operators import sentiment as S
from reviewkit.operators.reconcile import column_figures
from reviewkit.plans import queries as Q
from reviewkit.plans import reports
from reviewkit.sources.delimited import scan_businesses, scan_friendships, scan_reviews
from reviewkit.sources.sinks import append_report, write_ranking, write_table
from reviewkit.sources.tables import InputTables, review_quarantine


def load_tables(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, str]:
    """Write the five typed tables and the review quarantine under ``out_dir``.

    Returns the path written for each output.
    """
    t = InputTables(spark, data_dir)
    outputs = {
        "reviews": t.reviews(),
        "review_quarantine": review_quarantine(t.raw("reviews")),
        "businesses": t.businesses(),
        "friendships": t.friendships(),
        "lexicon": t.lexicon(),
        "stopwords": t.stopwords(),
    }
    paths = {}
    for name, df in outputs.items():
        paths[name] = f"{out_dir.rstrip('/')}/{name}"
        write_table(df, paths[name])
    return paths


def import_exports(spark: SparkSession, reviews: str, businesses: str, friendships: str, out_dir: str) -> DataFrame:
    """Write the typed tables of three delimited exports under ``out_dir``; return the figures of their columns.

    The figures (see ``column_figures``) are those of the written tables, so
    they show what a later job will read.
    """
    loaded = {"reviews": scan_reviews(spark, reviews), "businesses": scan_businesses(spark, businesses),
              "friendships": scan_friendships(spark, friendships)}
    figures = []
    for name, table in loaded.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_table(table, path)
        figures.append(column_figures(spark.read.schema(table.schema).parquet(path), name))
    return reduce(DataFrame.unionByName, figures)


def row_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Input row counts as report rows in section '1'."""
    counts = Q.input_row_counts(spark, data_dir)
    return counts.select(F.lit("1").alias("section"), F.lit("row_count").alias("label"),
                         F.col("table_name").alias("item"), F.col("n_rows").cast("double").alias("value"))


def append_reports(spark: SparkSession, data_dir: str, report_path: str) -> DataFrame:
    """Append the row-count, review, business and graph reports to ``report_path``."""
    t = InputTables(spark, data_dir)
    rows = (row_count_report(spark, data_dir)
            .unionByName(reports.review_statistics_report(t.reviews()))
            .unionByName(reports.business_statistics_report(t.businesses()))
            .unionByName(reports.friendship_degree_report(t.friendships())))
    append_report(rows, report_path)
    return rows


def sentiment_ranking(spark: SparkSession, data_dir: str, out_path: str, k: int = 10) -> DataFrame:
    """Write the whole business ranking as one text file; return the top ``k``.

    Fails without writing if ``out_path`` exists.
    """
    t = InputTables(spark, data_dir)
    scores = S.business_sentiment(t.reviews(), t.stopwords(), t.lexicon())
    write_ranking(S.sentiment_ranking(scores), out_path)
    return S.top_sentiment_businesses(scores, k)
