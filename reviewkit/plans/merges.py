"""Stored tables that follow the deliveries of reviews.

``merge_reviews`` keeps one row for each review, its latest delivery.  A review
belongs to a bucket by the hash of its id, and a merge rewrites only buckets in which
a review changed.  ``refresh_summary`` does the same and, in the same commit, takes
from a summary per business and year what changed reviews gave before and adds what
they give now.  Which delivery is the latest depends on the deliveries alone, so
batches may come in any order, and one that comes again changes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reviewkit.functions.decode import parse_epoch_seconds
from reviewkit.operators.reviews import delivery_order, latest_deliveries
from reviewkit.operators.sentiment import _TOKENS_SQL, scored_review_rows
from reviewkit.session import written
from reviewkit.sources.snapshots import Snapshot, SnapshotStore
from reviewkit.sources.tables import REVIEW_LANDING_SCHEMA, decode_reviews

# Buckets of a new table: about one for each GB of reviews that it will hold.
BUCKETS = 16

REVIEWS, SUMMARY = "reviews", "summary"
SCORED_SCHEMA = StructType([*REVIEW_LANDING_SCHEMA, StructField("polarity", LongType())])
SUMMARY_SCHEMA = "business_id string, year int, n_reviews bigint, total_polarity bigint"


def _parts(rows: DataFrame) -> list[str]:
    return [r["part"] for r in rows.select(F.col("part").cast("string")).distinct().collect()]


def _bucket(buckets: int) -> Column:
    """The partition of a review, named by the number of its bucket and that of all buckets."""
    return F.concat_ws("-", F.pmod(F.xxhash64("review_id"), F.lit(buckets)), F.lit(buckets))


def _buckets(parts: Iterable[str]) -> int:
    """How many buckets a table has, from the name of any."""
    return int(next(iter(parts)).split("-")[1])


def _changes(state: Snapshot, deliveries: DataFrame, schema: StructType, buckets: int) -> DataFrame:
    """Deliveries that replace the stored row of their review or are its first: raw columns, ``part`` and the row ``old``."""
    known = state.parts(REVIEWS)
    if known:
        buckets = _buckets(known)
    latest = latest_deliveries(deliveries.select(REVIEW_LANDING_SCHEMA.names)).withColumn("part", _bucket(buckets))
    if not known:
        return latest.withColumn("old", F.lit(None).cast(schema))
    latest = written(latest, "deliveries")
    old = state.read(REVIEWS, schema, _parts(latest)).select(F.struct("*").alias("old"))
    return (latest.join(old, F.col("review_id").eqNullSafe(F.col("old.review_id")), "left")
            .where(F.col("old").isNull() | (delivery_order() > delivery_order("old."))))


def merge_reviews(deliveries: DataFrame, table_path: str, buckets: int = BUCKETS) -> None:
    """Merge raw review deliveries into the current-reviews table at ``table_path``."""
    store = SnapshotStore(deliveries.sparkSession, table_path)
    state = store.now()
    changed = written(_changes(state, deliveries, REVIEW_LANDING_SCHEMA, buckets).drop("old"), "changed-reviews")
    parts = _parts(changed)
    if parts:
        kept = state.read(REVIEWS, REVIEW_LANDING_SCHEMA, parts).join(changed.select("review_id"), "review_id", "left_anti")
        rows = kept.withColumn("part", _bucket(_buckets(parts))).unionByName(changed)
        store.commit(**{REVIEWS: (rows.repartition("part"), parts)})


def stored_deliveries(spark: SparkSession, table_path: str) -> DataFrame:
    """The raw rows of a current-reviews table: one for each review."""
    return SnapshotStore(spark, table_path).now().read(REVIEWS, REVIEW_LANDING_SCHEMA)


def current_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    """The current-reviews table: one decoded row per review id."""
    return decode_reviews(stored_deliveries(spark, table_path))


def refresh_summary(deliveries: DataFrame, stopwords: DataFrame, lexicon: DataFrame, table_path: str,
                    buckets: int = BUCKETS) -> None:
    """Merge raw deliveries into the reviews at ``table_path`` and bring their yearly summary up to date.

    A review is scored once, when it is delivered, and its polarity is stored with
    it.  So what an edited review takes back is what it gave, even if the word
    lists have changed since.  Deliveries without a review id are left out.
    """
    store = SnapshotStore(deliveries.sparkSession, table_path)
    state = store.now()
    given = F.when(F.col("old").isNotNull(), F.struct("old.business_id", "old.review_date", "old.polarity"))
    changed = written(_changes(state, deliveries, SCORED_SCHEMA, buckets).where("review_id is not null")
                      .withColumn("old", given), "changed-reviews")
    parts = _parts(changed)
    if not parts:
        return
    scores = written(scored_review_rows(decode_reviews(changed), stopwords, lexicon, "review_id", "business_id", "review_date")
                     .groupBy("review_id", "business_id", "review_date").agg(F.sum("score").alias("polarity")), "scores")

    # One join adds the scores of new rows and finds the stored rows that they replace.
    rows = (state.read(REVIEWS, SCORED_SCHEMA, parts).withColumn("new", F.lit(False))
            .unionByName(changed.drop("part", "old").withColumn("new", F.lit(True)), allowMissingColumns=True))
    reviews = (rows.join(scores.select("review_id", F.col("polarity").alias("score")), "review_id", "left")
               .where(F.col("new") == F.col("score").isNotNull())
               .select(*REVIEW_LANDING_SCHEMA.names, F.coalesce("score", "polarity").alias("polarity"),
                       _bucket(_buckets(parts)).alias("part")).repartition("part"))

    def counted(rows: DataFrame, date: Column, sign: int) -> DataFrame:
        return rows.select("business_id", F.year(date).alias("year"), F.lit(sign).alias("n_reviews"),
                           (F.col("polarity") * sign).alias("total_polarity")).where("year is not null")

    sums = [F.sum(c).alias(c) for c in ("n_reviews", "total_polarity")]
    old = changed.where("old.polarity is not null").select("old.*")
    difference = (counted(scores, F.col("review_date"), 1).unionByName(counted(old, parse_epoch_seconds("review_date"), -1))
                  .groupBy("business_id", "year").agg(*sums))
    difference = written(difference.where("n_reviews <> 0 or total_polarity <> 0"), "summary-changes")
    years = _parts(difference.withColumn("part", F.col("year")))
    summary = (state.read(SUMMARY, SUMMARY_SCHEMA, years).unionByName(difference)
               .groupBy("business_id", "year").agg(*sums).where("n_reviews > 0"))
    store.commit(**{REVIEWS: (reviews, parts), SUMMARY: (summary.withColumn("part", F.col("year")).repartition("part"), years)})


def yearly_summary(spark: SparkSession, table_path: str) -> DataFrame:
    """(business_id, year, n_reviews, total_polarity) of the reviews that hold now."""
    return SnapshotStore(spark, table_path).now().read(SUMMARY, SUMMARY_SCHEMA)


# DuckDB SQL stating the summary over the raw tables.
YEARLY_SUMMARY_SQL = f"""
WITH latest AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY ingested_at DESC,
    review_text DESC NULLS LAST, review_date DESC NULLS LAST, user_id DESC, business_id DESC) = 1),
p AS (WITH reviews AS (FROM latest), {_TOKENS_SQL} SELECT * FROM pol)
SELECT business_id, CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews,
       CAST(sum(polarity) AS BIGINT) AS total_polarity
FROM p WHERE review_date IS NOT NULL GROUP BY ALL
"""
