"""Streaming versions of the review and graph jobs.

Each job reads its input folder as a stream of Parquet files with the
declared schema, keeps running state in Structured Streaming's state store
and writes to a result folder; the checkpoint folder records progress, so
a restarted job resumes where it stopped.  ``run_*`` functions start the
query; ``trigger_available_now`` processes everything present and stops,
which is how scheduled (rather than continuous) runs use them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewkit.functions.decode import row_digest, utf8_length
from reviewkit.operators.sentiment import scored_review_rows
from reviewkit.plans.merges import merge_reviews
from reviewkit.sources.tables import (
    FRIENDSHIP_SCHEMA, REVIEW_LANDING_SCHEMA, decode_reviews,
)
from reviewkit.streaming.results import append_batch, read_keyed

# Seconds after which a delivery counts as late relative to its review instant.
LATE_AFTER_SECONDS = 7 * 24 * 3600

# Input files of one micro-batch, so that a folder of many small files takes few batches.
BATCH_BYTES = 64 << 30


def review_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Raw review deliveries as a stream of Parquet files under ``path``."""
    return (spark.readStream.schema(REVIEW_LANDING_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes).parquet(path))


def edge_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Friendship edges as a stream of Parquet files under ``path``."""
    return (spark.readStream.schema(FRIENDSHIP_SCHEMA)
            .option("maxBytesPerTrigger", batch_bytes).parquet(path))


def _start_keyed(agg: DataFrame, out_dir: str, checkpoint: str, name: str,
                 available_now: bool) -> StreamingQuery:
    writer = (agg.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: append_batch(df, batch_id, out_dir))
              .queryName(name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_reviews_per_year(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Counts per UTC year of the review instant; late rows count in their own year."""
    reviews = decode_reviews(review_stream(spark, source))
    agg = (reviews.where(F.col("review_date").isNotNull())
           .groupBy(F.year("review_date").alias("year"))
           .agg(F.count("*").alias("n_reviews")))
    return _start_keyed(agg, out_dir, checkpoint, "reviews_per_year", available_now)


def read_reviews_per_year(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, out_dir, ["year"], ["n_reviews"]).orderBy("year")


def run_business_sentiment(spark: SparkSession, source: str, stopwords: DataFrame,
                           lexicon: DataFrame, out_dir: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Summed review polarity per business; the word lists are static tables."""
    reviews = decode_reviews(review_stream(spark, source))
    scored = scored_review_rows(reviews, stopwords, lexicon, "business_id")
    agg = scored.groupBy("business_id").agg(F.sum("score").alias("score"))
    return _start_keyed(agg, out_dir, checkpoint, "business_sentiment", available_now)


def read_business_sentiment(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, out_dir, ["business_id"], ["score"])


def run_ingest_lateness(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Per ingestion day: deliveries, late deliveries and undated deliveries."""
    reviews = decode_reviews(review_stream(spark, source))
    lag = F.unix_micros("ingested_at") - F.unix_micros("review_date")
    late = F.col("review_date").isNotNull() & (lag > F.lit(LATE_AFTER_SECONDS * 1_000_000))
    agg = (reviews.groupBy(F.to_date("ingested_at").alias("ingest_date"))
           .agg(F.count("*").alias("n_rows"),
                F.count(F.when(late, 1)).alias("n_late"),
                F.count(F.when(F.col("review_date").isNull(), 1)).alias("n_undated")))
    return _start_keyed(agg, out_dir, checkpoint, "ingest_lateness", available_now)


def read_ingest_lateness(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, out_dir, ["ingest_date"], ["n_rows", "n_late", "n_undated"])


def run_out_degrees(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                    available_now: bool = True) -> StreamingQuery:
    """Out-degree of every source user, edges counted as they arrive."""
    edges = edge_stream(spark, source)
    agg = edges.groupBy(F.col("src").alias("node")).agg(F.count("*").alias("degree"))
    return _start_keyed(agg, out_dir, checkpoint, "out_degrees", available_now)


def read_out_degrees(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_keyed(spark, out_dir, ["node"], ["degree"])


def run_user_review_stats(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Per user: rows, and the byte total and count of decoded texts."""
    reviews = decode_reviews(review_stream(spark, source))
    n_bytes = utf8_length("review_text")
    agg = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id")
           .agg(F.count("*").alias("n_reviews"),
                F.sum(n_bytes).alias("text_bytes"),
                F.count(n_bytes).alias("n_texts")))
    return _start_keyed(agg, out_dir, checkpoint, "user_review_stats", available_now)


def read_user_review_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    t = read_keyed(spark, out_dir, ["user_id"], ["n_reviews", "text_bytes", "n_texts"])
    return t.select("user_id", "n_reviews",
                    F.try_divide(F.col("text_bytes").cast("double"),
                                 F.col("n_texts").cast("double")).alias("avg_length"))


def run_current_reviews(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of deliveries into the current-reviews table at ``out_dir``.

    A delivery older than the stored one never replaces it, and a micro-batch
    that runs again changes nothing (see ``reviewkit.plans.merges``).
    """
    writer = (review_stream(spark, source).writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, batch_id: merge_reviews(df, out_dir))
              .queryName("current_reviews"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_drop_exact_copies(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                          watermark: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Append each distinct raw delivery once, decoded, to a Parquet table.

    By default the SHA-256 digest of every distinct row seen is remembered in
    the state store, 32 bytes whatever the length of its text, which is right
    in whatever order files arrive (use the RocksDB state store provider for
    large state).  When deliveries are known to land in
    ``ingested_at`` order, a ``watermark`` delay on ``ingested_at`` bounds
    the state; exact copies share their ``ingested_at``, but a row older
    than the watermark is then dropped.  The file sink's own commit log
    makes the output exactly-once across restarts.
    """
    raw = review_stream(spark, source).withColumn("digest", row_digest(*REVIEW_LANDING_SCHEMA.fieldNames()))
    keys = ["digest"]
    if watermark:
        raw, keys = raw.withWatermark("ingested_at", watermark), ["digest", "ingested_at"]
    distinct = raw.dropDuplicates(keys).drop("digest")
    writer = (decode_reviews(distinct).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir)
              .queryName("drop_exact_copies"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_hourly_counts(spark: SparkSession, source: str, out_dir: str, checkpoint: str,
                      watermark: str = "7 days",
                      available_now: bool = True) -> StreamingQuery:
    """Reviews per hour of review instant, each hour emitted once it closes.

    The watermark trails the largest review instant seen by ``watermark``;
    an hour is written when the watermark passes its end, and deliveries
    for an already closed hour are left out of the counts.  So are reviews dated
    after their own delivery: one wrong date would otherwise close all hours before it.
    """
    reviews = decode_reviews(review_stream(spark, source)).where("review_date <= ingested_at")
    agg = (reviews.withWatermark("review_date", watermark)
           .groupBy(F.window("review_date", "1 hour").alias("w"))
           .agg(F.count("*").alias("n_reviews"))
           .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"), "n_reviews"))
    writer = (agg.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", out_dir)
              .queryName("hourly_counts"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
