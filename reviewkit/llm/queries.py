"""The corpus operators applied to whole tables of a data folder.

Each function takes (spark, data_dir) and returns a DataFrame.  The folder
holds ``documents``, ``labels``, ``pages``, ``embeddings`` and ``benchmark`` as
Parquet files or folders of them.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewkit.llm import (curriculum, html_text, jaccard_join, language_id, line_templates, phrases,
                           quality, secret_scan, token_files, toxicity, vector_graph, winnowing)
from reviewkit.llm.labelled import Sample, fold, labelled_sample
from reviewkit.operators.common import global_rank
from reviewkit.session import scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _sample(docs: DataFrame, labels: DataFrame, label: str, learned: Column, rows: int) -> Sample:
    return labelled_sample(docs.select(F.col("doc_id").alias("id"), "text"),
                           labels.where(learned).select(F.col("doc_id").alias("id"), F.col(label).alias("label")), rows)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is toxic, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    sample = _sample(docs, table(spark, data_dir, "labels"), "toxic", fold("doc_id", 5) != 0, toxicity.SAMPLE_ROWS)
    scores = toxicity.score_toxicity(docs, toxicity.fit(sample))
    return scores.select("doc_id", fold("doc_id", 5).eqNullSafe(0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page, and its length in characters."""
    pages = html_text.extract_text(table(spark, data_dir, "pages"), ["page_id", "url"])
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least 90% alike."""
    return jaccard_join.near_duplicates(table(spark, data_dir, "documents"), words=3, threshold=0.9)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_graph.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from four fifths of the labels."""
    docs = table(spark, data_dir, "documents")
    sample = _sample(docs, table(spark, data_dir, "labels"), "quality", fold("doc_id", 5) != 0, quality.SAMPLE_ROWS)
    scores = quality.score_quality(docs, quality.fit(sample))
    return scores.select("doc_id", fold("doc_id", 5).eqNullSafe(0).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines whose template recurs across documents."""
    return line_templates.drop_recurring_lines(table(spark, data_dir, "documents"))


def source_weights(docs: DataFrame) -> DataFrame:
    """(source, begin, end): weights 1, 2 and 3 in turn, by the order of source names, null last.

    Light sources fade and heavy ones grow during training; the means stay 1, 2 and 3.
    """
    ranked = global_rank(docs.select("source").distinct(), [F.asc_nulls_last("source")])
    weight = (F.col("rank") - 1) % 3 + 1
    slope = (weight - 2) * 0.5
    return ranked.select("source", (weight * (1 - slope)).alias("begin"), (weight * (1 + slope)).alias("end"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mixture of all sources takes from each document."""
    docs = table(spark, data_dir, "documents")
    plan = curriculum.plan_mixture(docs, source_weights(docs))
    return plan.select(F.col("id").alias("doc_id"), "size", "source_size", "target", "taken",
                       F.col("copies.position").alias("positions"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where the tokens of each document lie in the token files written from all documents."""
    return write_and_index(table(spark, data_dir, "documents"), tokenizer_dir)


def write_and_index(docs: DataFrame, tokenizer_dir: str | None = None, order: Sequence[str] = ()) -> DataFrame:
    """Write token files of ``docs`` under the checkpoint folder and read their index back.

    Rows are written in the order of the columns ``order``, then of their ids.
    ``tokenizer_dir`` is the folder of tokenizer files, by default that which
    the environment variable ``TOKENIZER_DIR`` names.
    """
    path = scratch_path(docs.sparkSession, "tokens")
    token_files.write_tokens(docs, path, os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), END_OF_DOCUMENT,
                             order=order)
    return token_files.token_index(docs.sparkSession, path)


def language_model(docs: DataFrame, learned: Column) -> language_id.LanguageModel:
    """A language model fitted to a sample of the rows of ``docs`` for which ``learned`` holds."""
    return language_id.fit(_sample(docs, docs, "lang", learned, language_id.SAMPLE_ROWS))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of each document, learned from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    found = language_id.identify_languages(docs, language_model(docs, fold("doc_id", 3) != 1), ["doc_id"])
    return found.select("doc_id", fold("doc_id", 3).eqNullSafe(1).alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that stand in passages of benchmark items, and those items."""
    found = winnowing.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: how many of each known format, and where they and random strings stand."""
    found = secret_scan.find_secrets(table(spark, data_dir, "documents"))
    kinds = F.transform("spans", lambda s: s["kind"])
    known = F.filter("spans", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *[(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}")
                                    for kind in secret_scan.FORMATS],
                        F.sha2(secret_scan.listed(known).cast("binary"), 256).alias("base_sha256"),
                        secret_scan.listed(F.col("spans")).alias("spans"))


def common_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(table(spark, data_dir, "documents"))
