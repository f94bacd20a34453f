"""The five input tables: declared schemas, readers and typed loaders.

Landing tables are bound to their declared schema by position, so renamed
columns load as well, and a missing column or a wrong type fails loudly.  The loaders turn raw deliveries into the typed
tables every other operator uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType, IntegerType, LongType, NumericType, StringType, StructField, StructType, TimestampNTZType,
    TimestampType,
)

from reviewkit.functions.decode import decode_base64_text, parse_epoch_seconds

REVIEW_LANDING_SCHEMA = StructType([
    StructField("review_id", StringType()),
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
    StructField("review_text", StringType()),
    StructField("review_date", StringType()),
    StructField("ingested_at", TimestampType()),
])

REVIEW_SCHEMA = StructType([
    StructField("review_id", StringType()),
    StructField("user_id", StringType()),
    StructField("business_id", StringType()),
    StructField("review_text", StringType()),
    StructField("review_date", TimestampType()),
    StructField("ingested_at", TimestampType()),
])

BUSINESS_SCHEMA = StructType([
    StructField("business_id", StringType()),
    StructField("name", StringType()),
    StructField("address", StringType()),
    StructField("city", StringType()),
    StructField("state", StringType()),
    StructField("postal_code", StringType()),
    StructField("latitude", DoubleType()),
    StructField("longitude", DoubleType()),
    StructField("stars", DoubleType()),
    StructField("review_count", IntegerType()),
    StructField("categories", StringType()),
])

FRIENDSHIP_SCHEMA = StructType([
    StructField("src", StringType()),
    StructField("dst", StringType()),
])

LEXICON_SCHEMA = StructType([
    StructField("line_no", LongType()),
    StructField("word", StringType()),
    StructField("score", IntegerType()),
])

STOPWORD_SCHEMA = StructType([StructField("word", StringType())])

TABLE_SCHEMAS = {
    "reviews": REVIEW_LANDING_SCHEMA,
    "businesses": BUSINESS_SCHEMA,
    "friendships": FRIENDSHIP_SCHEMA,
    "lexicon": LEXICON_SCHEMA,
    "stopwords": STOPWORD_SCHEMA,
}

# Whitespace removed around stop words: space, tab, CR and LF.
STOPWORD_TRIM = " \t\r\n"


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, binding its columns to ``schema`` by position.

    Columns may have other names than declared.  A table with fewer columns,
    or with a column that is text where a number or an instant is declared or
    the other way round, raises a ``ValueError`` that names the column.
    Columns beyond the declared ones are ignored.
    """
    found = spark.read.parquet(path)
    if len(found.columns) < len(schema):
        raise ValueError(f"{path} has {len(found.columns)} columns; {len(schema)} are declared: {', '.join(schema.names)}")
    bound = []
    for declared, actual in zip(schema, found.schema):
        kinds = [NumericType, StringType, (TimestampType, TimestampNTZType)]
        if not any(isinstance(declared.dataType, kind) and isinstance(actual.dataType, kind) for kind in kinds):
            raise ValueError(f"{path}: column {actual.name} is {actual.dataType.simpleString()}, "
                             f"but {declared.name} is declared as {declared.dataType.simpleString()}")
        bound.append(found[f"`{actual.name}`"].cast(declared.dataType).alias(declared.name))
    return found.select(*bound)


class InputTables:
    """The input tables of one data folder, read lazily by name.

    ``InputTables(spark, "/data/reviews")`` reads ``<folder>/<name>.parquet``
    for reviews, businesses, friendships, lexicon and stopwords.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        # Years, dates and hours of review instants are UTC calendar fields.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """Path pattern of a table for a file-stream source.

        A stream source lists a folder or a glob pattern; the one-character
        class in the final letter makes the table's own path a pattern that
        matches exactly that file or folder.
        """
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), TABLE_SCHEMAS[name])

    def reviews(self) -> DataFrame:
        """Typed reviews: decoded text and instants (see ``decode_reviews``)."""
        return decode_reviews(self.raw("reviews"))

    def businesses(self) -> DataFrame:
        return load_businesses(self.raw("businesses"))

    def friendships(self) -> DataFrame:
        return load_friendships(self.raw("friendships"))

    def lexicon(self) -> DataFrame:
        return load_lexicon(self.raw("lexicon"))

    def stopwords(self) -> DataFrame:
        return load_stopwords(self.raw("stopwords"))


def decode_reviews(raw: DataFrame) -> DataFrame:
    """Typed reviews from raw deliveries, one row per delivery, repeats kept.

    ``review_text`` is unquoted, base64-decoded and read as UTF-8;
    ``review_date`` is Unix seconds in text turned into a UTC timestamp.
    Anything undecodable becomes null (see ``review_quarantine``).  Exports have
    no ``ingested_at``; the result then lacks it too.
    """
    return raw.select(
        "review_id", "user_id", "business_id",
        decode_base64_text("review_text").alias("review_text"),
        parse_epoch_seconds("review_date").alias("review_date"),
        *[c for c in raw.columns if c == "ingested_at"],
    )


def review_quarantine(raw: DataFrame) -> DataFrame:
    """Rows whose text or date is present but undecodable, one per failing column.

    Columns: review_id, ingested_at, column ('review_text' or 'review_date'),
    raw_value (the raw value of that column, unchanged).
    """
    text_bad = (F.col("review_text").isNotNull() & (F.col("review_text") != "")
                & decode_base64_text("review_text").isNull())
    date_bad = (F.col("review_date").isNotNull() & (F.col("review_date") != "")
                & parse_epoch_seconds("review_date").isNull())
    failures = F.array_compact(F.array(
        F.when(text_bad, F.struct(F.lit("review_text").alias("column"),
                                  F.col("review_text").alias("raw_value"))),
        F.when(date_bad, F.struct(F.lit("review_date").alias("column"),
                                  F.col("review_date").alias("raw_value"))),
    ))
    return (raw.where(text_bad | date_bad)
            .select("review_id", "ingested_at", F.explode(failures).alias("f"))
            .select("review_id", "ingested_at", "f.column", "f.raw_value"))


def load_businesses(raw: DataFrame) -> DataFrame:
    """Typed businesses: the eleven declared columns, empty text read as null."""
    out = []
    for field in BUSINESS_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            c = F.when(c != "", c)
        out.append(c.cast(field.dataType).alias(field.name))
    return raw.select(*out)


def load_friendships(raw: DataFrame) -> DataFrame:
    """Typed edge list (src, dst); repeats and self-loops kept."""
    return raw.select(F.col("src").cast("string"), F.col("dst").cast("string"))


def load_lexicon(raw: DataFrame) -> DataFrame:
    """One score per word, the line with the largest line_no winning.

    Words are compared exactly; phrases and upper-case entries are kept.
    """
    return (raw.groupBy("word")
            .agg(F.max_by("score", "line_no").alias("score"))
            .select("word", F.col("score").cast("int")))


def load_stopwords(raw: DataFrame) -> DataFrame:
    """Distinct stop words, trimmed of surrounding white space, empties dropped."""
    trimmed = F.btrim(F.col("word"), F.lit(STOPWORD_TRIM))
    return raw.select(trimmed.alias("word")).where(F.length("word") > 0).distinct()


# DuckDB SQL stating the same decoding over the raw ``reviews`` table, used
# to check the Spark loaders and every query built on decoded reviews.
DECODED_REVIEWS_SQL = r"""
SELECT review_id, user_id, business_id,
       CASE WHEN length(p) > 0 AND length(p) % 4 = 0 AND regexp_full_match(p, '[A-Za-z0-9+/]*={0,2}')
            THEN try(decode(from_base64(p))) END AS review_text,
       CASE WHEN s BETWEEN -62135596800 AND 253402300799.999999
            THEN make_timestamp(CAST(s * 1000000 AS BIGINT)) END AS review_date,
       timezone('UTC', ingested_at) AS ingested_at,
       review_text AS raw_text, review_date AS raw_date
FROM (
  SELECT *,
         CASE WHEN length(review_text) >= 2 AND starts_with(review_text, '"') AND ends_with(review_text, '"')
              THEN substr(review_text, 2, length(review_text) - 2) ELSE review_text END AS p,
         CASE WHEN regexp_full_match(review_date, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(review_date AS DECIMAL(38, 6)) END AS s
  FROM reviews)
"""

LOAD_REVIEWS_SQL = f"""
SELECT review_id, user_id, business_id, review_text, review_date, ingested_at
FROM ({DECODED_REVIEWS_SQL})
"""

LOAD_BUSINESSES_SQL = """
SELECT business_id, nullif(name, '') AS name, nullif(address, '') AS address,
       nullif(city, '') AS city, nullif(state, '') AS state, nullif(postal_code, '') AS postal_code,
       latitude, longitude, stars, review_count, nullif(categories, '') AS categories
FROM businesses
"""

LOAD_FRIENDSHIPS_SQL = "SELECT src, dst FROM friendships"

LOAD_LEXICON_SQL = "SELECT word, CAST(arg_max(score, line_no) AS INTEGER) AS score FROM lexicon GROUP BY word"

LOAD_STOPWORDS_SQL = """
SELECT DISTINCT trim(word, ' ' || chr(9) || chr(13) || chr(10)) AS word FROM stopwords
WHERE length(trim(word, ' ' || chr(9) || chr(13) || chr(10))) > 0
"""

INVALID_REVIEW_ROWS_SQL = f"""
WITH r AS ({DECODED_REVIEWS_SQL})
SELECT review_id, ingested_at, 'review_text' AS "column", raw_text AS raw_value FROM r
WHERE raw_text IS NOT NULL AND raw_text <> '' AND review_text IS NULL
UNION ALL
SELECT review_id, ingested_at, 'review_date' AS "column", raw_date AS raw_value FROM r
WHERE raw_date IS NOT NULL AND raw_date <> '' AND review_date IS NULL
"""
