"""Text analytics over review words: distinctive words, phrases and near copies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.functions.text import tokenize_text
from reviewkit.operators.sentiment import exploded_tokens, review_tokens
from reviewkit.session import written
from reviewkit.sources.tables import DECODED_REVIEWS_SQL

# MinHash banding: 20 bands of 5 hashes.  A pair with Jaccard similarity
# 0.8 shares a band with probability 1 - (1 - 0.8**5)**20 > 0.999; one at
# 0.3 with probability under 0.05.
BANDS = 20
ROWS_PER_BAND = 5
# Universal hashing (a*x + b) mod p over 31-bit word hashes.
PRIME = 2147483647

LEAST_PAIRS = 5            # occurrences of a phrase
LEAST_ASSOCIATION = 10.83  # chi-squared with one degree of freedom: by chance once in 1,000 cases


def tfidf_business_keywords(reviews: DataFrame, stopwords: DataFrame, k: int = 5) -> DataFrame:
    """(business_id, rank, word, tfidf): each business's k most distinctive words.

    A business's document is every kept token of its reviews.  Term counts
    per (business, word) are partially aggregated; document frequencies
    are a second aggregate over those counts.  The top k per business use
    a ranking window whose limit Spark applies before the shuffle.
    """
    toks = exploded_tokens(reviews, stopwords, "business_id")
    tf = written(toks.groupBy("business_id", "word").agg(F.count("*").alias("tf")), "term-counts")
    n_docs = tf.agg(F.count_distinct("business_id")).scalar()
    df = written(tf.groupBy("word").agg(F.count("*").alias("df")), "document-counts")
    scored = (tf.join(df, "word")
              .select("business_id", "word",
                      (F.col("tf") * F.log(n_docs / F.col("df"))).alias("tfidf"))
              .where(F.col("tfidf") > 0))
    w = Window.partitionBy("business_id").orderBy(F.desc("tfidf"), F.asc("word"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("business_id", F.col("rank").cast("int"), "word", "tfidf"))


def _coefficients(n: int, seed: int) -> list[tuple[int, int]]:
    import random
    rnd = random.Random(seed)
    return [(rnd.randrange(1, PRIME), rnd.randrange(0, PRIME)) for _ in range(n)]


def near_duplicate_reviews(reviews: DataFrame, stopwords: DataFrame, threshold: float = 0.8,
                           seed: int = 7) -> DataFrame:
    """(review_id_a, review_id_b, similarity) for different reviews with nearly
    the same word set.

    Identical word sets are collapsed first, so copies of one text are
    hashed and banded once.  Each distinct set gets a MinHash signature;
    sets sharing any band are candidates, and each candidate's exact
    Jaccard similarity is computed from the two sets.  Reviews holding the
    same set pair at similarity 1.  A pair's similarity is its best over
    the reviews' versions; pairs at or above ``threshold`` are returned.
    """
    sets = (review_tokens(reviews, stopwords)
            .select("review_id", F.array_sort(F.array_distinct("tokens")).alias("ws"))
            .where(F.size("ws") > 0)
            .withColumn("doc", F.xxhash64("ws")))
    sets = written(sets, "word-sets")
    members = written(sets.select("doc", "review_id").distinct(), "reviews-of-word-sets")
    distinct_sets = written(sets.groupBy("doc").agg(F.first("ws").alias("ws")), "distinct-word-sets")
    words = distinct_sets.select("doc", F.explode("ws").alias("w")).select(
        "doc", F.xxhash64("w").bitwiseAND(F.lit(0x7FFFFFFF).cast("bigint")).alias("h"))
    coeffs = _coefficients(BANDS * ROWS_PER_BAND, seed)
    mins = [F.min(F.pmod(F.lit(a).cast("bigint") * F.col("h") + F.lit(b).cast("bigint"),
                         F.lit(PRIME).cast("bigint"))).alias(f"m{i}")
            for i, (a, b) in enumerate(coeffs)]
    sig = words.groupBy("doc").agg(*mins)
    bands = F.array(*[
        F.struct(F.lit(j).alias("band"),
                 F.xxhash64(*[F.col(f"m{j * ROWS_PER_BAND + t}") for t in range(ROWS_PER_BAND)]).alias("key"))
        for j in range(BANDS)])
    keyed = written(sig.select("doc", F.explode(bands).alias("b")).select("doc", "b.band", "b.key"), "bands")
    left = keyed.select(F.col("doc").alias("doc_a"), "band", "key")
    right = keyed.select(F.col("doc").alias("doc_b"), "band", "key")
    cand = (left.join(right, ["band", "key"]).where(F.col("doc_a") < F.col("doc_b"))
            .select("doc_a", "doc_b").distinct())
    wa = distinct_sets.select(F.col("doc").alias("doc_a"), F.col("ws").alias("wa"))
    wb = distinct_sets.select(F.col("doc").alias("doc_b"), F.col("ws").alias("wb"))
    sim = (F.size(F.array_intersect("wa", "wb")) / F.size(F.array_union("wa", "wb"))).cast("double")
    close = (cand.join(wa, "doc_a").join(wb, "doc_b").select("doc_a", "doc_b", sim.alias("s"))
             .where(F.col("s") >= threshold))
    ma = members.select(F.col("doc").alias("doc_a"), F.col("review_id").alias("ra"))
    mb = members.select(F.col("doc").alias("doc_b"), F.col("review_id").alias("rb"))
    across = close.join(ma, "doc_a").join(mb, "doc_b").select("ra", "rb", "s")
    same = (members.select("doc", F.col("review_id").alias("ra"))
            .join(members.select("doc", F.col("review_id").alias("rb")), "doc")
            .where(F.col("ra") < F.col("rb")).select("ra", "rb", F.lit(1.0).alias("s")))
    pairs = across.union(same).select(
        F.least("ra", "rb").alias("review_id_a"), F.greatest("ra", "rb").alias("review_id_b"), "s")
    return (pairs.where(F.col("review_id_a") != F.col("review_id_b"))
            .groupBy("review_id_a", "review_id_b").agg(F.max("s").alias("similarity")))


def review_phrases(reviews: DataFrame, least: int = LEAST_PAIRS, least_association: float = LEAST_ASSOCIATION) -> DataFrame:
    """(first_word, second_word, n, association) of neighbouring words that go together more often than chance.

    Stop words and words of one character count, so that "not good" is found.
    ``association`` is the log-likelihood ratio of the two words standing side by
    side, against their being independent of each other.
    """
    words = F.filter(tokenize_text("review_text"), lambda w: w != "")
    steps = F.greatest(F.size("words") - 1, F.lit(0))
    pairs = F.zip_with(F.slice("words", 1, steps), F.slice("words", 2, steps),
                       lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))
    counts = written(reviews.select(words.alias("words")).select(F.inline(pairs))
                     .groupBy("first_word", "second_word").agg(F.count("*").alias("n")), "word-pairs")
    first = written(counts.groupBy("first_word").agg(F.sum("n").alias("f")), "first-words")
    second = written(counts.groupBy("second_word").agg(F.sum("n").alias("s")), "second-words")
    total = counts.agg(F.sum("n").cast("double")).scalar()
    n, f, s, whole = (F.col(c).cast("double") for c in ("n", "f", "s", "whole"))

    def cell(seen: Column, row: Column, column: Column) -> Column:
        return F.when(seen > 0, seen * F.log(seen * whole / (row * column))).otherwise(0.0)

    ratio = 2 * (cell(n, f, s) + cell(f - n, f, whole - s) + cell(s - n, whole - f, s)
                 + cell(whole - f - s + n, whole - f, whole - s))
    return (counts.where(F.col("n") >= least).join(first, "first_word").join(second, "second_word").withColumn("whole", total)
            .where(n * whole > f * s).select("first_word", "second_word", "n", ratio.alias("association"))
            .where(F.col("association") >= least_association))


# DuckDB SQL stating the same result over the raw table.
REVIEW_PHRASES_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rn, review_text FROM ({DECODED_REVIEWS_SQL})),
w AS (SELECT rn, list_filter(list_transform(string_split(replace(review_text, chr(10), ' '), ' '),
        lambda x: lower(trim(x, ' ' || chr(9) || '.!,@()#$£&'))), lambda x: x <> '') AS ws FROM r WHERE review_text IS NOT NULL),
i AS (SELECT ws, unnest(range(1, len(ws))) AS i FROM w),
p AS (SELECT ws[i] AS a, ws[i + 1] AS b, count(*)::DOUBLE AS n FROM i GROUP BY 1, 2),
c AS (SELECT a, b, n, sum(n) OVER (PARTITION BY a) AS f, sum(n) OVER (PARTITION BY b) AS s, sum(n) OVER () AS t FROM p),
g AS (SELECT *, 2 * (n * ln(n * t / (f * s))
        + CASE WHEN f > n THEN (f - n) * ln((f - n) * t / (f * (t - s))) ELSE 0 END
        + CASE WHEN s > n THEN (s - n) * ln((s - n) * t / ((t - f) * s)) ELSE 0 END
        + CASE WHEN t - f - s + n > 0 THEN (t - f - s + n) * ln((t - f - s + n) * t / ((t - f) * (t - s))) ELSE 0 END) AS g
      FROM c WHERE n >= {LEAST_PAIRS} AND n * t > f * s)
SELECT a AS first_word, b AS second_word, CAST(n AS BIGINT) AS n, g AS association FROM g WHERE g >= {LEAST_ASSOCIATION}
"""
