"""Named streaming queries: each runs its stream over a data folder and
returns the resulting table.

The stream reads the folder's table as Parquet files, processes all that
is available and stops; the checkpoint and result folders are new folders
under the session's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewkit.plans.merges import current_reviews
from reviewkit.session import scratch_path
from reviewkit.sources.tables import InputTables
from reviewkit.streaming import jobs as J


def _run(spark: SparkSession, name: str, start) -> str:
    base = scratch_path(spark, name)
    out_dir, checkpoint = f"{base}/out", f"{base}/checkpoint"
    query = start(out_dir, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {name} failed: {query.exception()}")
    return out_dir


def stream_reviews_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts per UTC year, maintained as deliveries stream in."""
    src = InputTables(spark, data_dir).stream_path("reviews")
    out = _run(spark, "reviews_per_year", lambda o, c: J.run_reviews_per_year(spark, src, o, c))
    return J.read_reviews_per_year(spark, out)


def stream_business_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed review polarity per business, maintained as deliveries stream in."""
    t = InputTables(spark, data_dir)
    out = _run(spark, "business_sentiment", lambda o, c: J.run_business_sentiment(
        spark, t.stream_path("reviews"), t.stopwords(), t.lexicon(), o, c))
    return J.read_business_sentiment(spark, out)


def stream_current_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-reviews table, merged micro-batch by micro-batch."""
    src = InputTables(spark, data_dir).stream_path("reviews")
    out = _run(spark, "current_reviews", lambda o, c: J.run_current_reviews(spark, src, o, c))
    return current_reviews(spark, out)


def stream_ingest_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ingestion day: deliveries, late deliveries (over 7 days) and undated ones."""
    src = InputTables(spark, data_dir).stream_path("reviews")
    out = _run(spark, "ingest_lateness", lambda o, c: J.run_ingest_lateness(spark, src, o, c))
    return J.read_ingest_lateness(spark, out)


def stream_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-degree of every user, maintained as friendship edges stream in."""
    src = InputTables(spark, data_dir).stream_path("friendships")
    out = _run(spark, "out_degrees", lambda o, c: J.run_out_degrees(spark, src, o, c))
    return J.read_out_degrees(spark, out)


def stream_user_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: review rows and mean decoded length, maintained as deliveries stream in."""
    src = InputTables(spark, data_dir).stream_path("reviews")
    out = _run(spark, "user_review_stats", lambda o, c: J.run_user_review_stats(spark, src, o, c))
    return J.read_user_review_stats(spark, out)


def stream_drop_exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct raw delivery once, decoded, appended as deliveries stream in."""
    src = InputTables(spark, data_dir).stream_path("reviews")
    out = _run(spark, "drop_exact_copies", lambda o, c: J.run_drop_exact_copies(spark, src, o, c))
    return spark.read.parquet(out)


def stream_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per hour of review instant, each hour written once the watermark closes it."""
    src = InputTables(spark, data_dir).stream_path("reviews")
    out = _run(spark, "hourly_counts", lambda o, c: J.run_hourly_counts(spark, src, o, c))
    return spark.read.parquet(out).orderBy("hour_start")
