"""Lexicon sentiment of reviews and businesses.

A review's polarity is the sum of the lexicon scores of its kept tokens
(see ``review_tokens``); unknown words score zero and there is no
negation or phrase handling.  A business's score is the sum over all of
its review rows, so volume counts.

Scoring never materialises token arrays per review.  Tokens are exploded
inside one code-generated stage and probed against a broadcast copy of the
*scoring lexicon*: the lexicon minus stop words and one-character entries,
which can never match a kept token.  Only matching tokens, plus one zero
row per review, reach the aggregation, and partial aggregation sums them
map-side before the only shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewkit.functions.text import normalize_piece, token_pieces, tokenize_text
from reviewkit.operators.common import global_rank, top_k
from reviewkit.session import written
from reviewkit.sources.tables import DECODED_REVIEWS_SQL, LOAD_LEXICON_SQL, LOAD_STOPWORDS_SQL


# Stop words enter token filters as one value, dealt to this many lists by hash,
# so that a token is compared with few of them however many there are.
STOPWORD_LISTS = 1024


def stopword_lists(stopwords: DataFrame) -> Column:
    """The stop words as a scalar subquery: an array of ``STOPWORD_LISTS`` lists of words."""
    lists = stopwords.groupBy(_list_number(F.col("word")).alias("id")).agg(F.collect_set("word").alias("words"))
    every = stopwords.sparkSession.range(STOPWORD_LISTS).join(lists, "id", "left")
    return every.agg(F.transform(F.array_sort(F.collect_list(F.struct("id", "words"))), lambda x: x["words"])).scalar()


def _list_number(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(STOPWORD_LISTS)).cast("int")


def _kept(tokens: Column) -> Column:
    """``tokens`` longer than one character that are not in the lists of the column ``_stops``."""
    return F.filter(tokens, lambda t: (F.char_length(t) > 1)
                    & ~F.coalesce(F.array_contains(F.get("_stops", _list_number(t)), t), F.lit(False)))


def review_tokens(reviews: DataFrame, stopwords: DataFrame, *carry: str) -> DataFrame:
    """(review_id, ingested_at, the carried columns, tokens) for every review row, repeats kept.

    Tokens are the normalised pieces longer than one character that are not
    stop words, in order, repeats kept.
    """
    pieces = F.transform(token_pieces(F.coalesce(F.col("review_text"), F.lit(""))), normalize_piece)
    return (reviews.select("review_id", "ingested_at", *carry, "review_text")
            .withColumn("_stops", stopword_lists(stopwords))
            .select("review_id", "ingested_at", *carry, _kept(pieces).alias("tokens")))


def tokenize(reviews: DataFrame) -> DataFrame:
    """(review_id, tokens): normalised pieces of each review, before any filtering."""
    return reviews.select("review_id", tokenize_text("review_text").alias("tokens"))


def remove_stopwords(tokens: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Keep tokens longer than one character that are not stop words, in order."""
    cols = [c for c in tokens.columns if c != "tokens"]
    return tokens.withColumn("_stops", stopword_lists(stopwords)).select(*cols, _kept(F.col("tokens")).alias("tokens"))


def exploded_tokens(reviews: DataFrame, stopwords: DataFrame, *carry: str) -> DataFrame:
    """One row per kept token: the carried columns, raw_pos and word.

    Stop words are removed by a left-anti join.  ``raw_pos`` is the 0-based
    place of the token among all pieces of its text.
    """
    pieces = token_pieces(F.coalesce(F.col("review_text"), F.lit("")))
    exploded = (reviews.select(*carry, F.posexplode(pieces).alias("raw_pos", "piece"))
                .select(*carry, "raw_pos", normalize_piece(F.col("piece")).alias("word"))
                .where(F.char_length("word") > 1))
    stops = stopwords.select("word")
    return exploded.join(stops, "word", "left_anti")


def scoring_lexicon(lexicon: DataFrame, stopwords: DataFrame) -> DataFrame:
    """Lexicon entries a kept token can match: no stop words, no single characters."""
    return (lexicon.where(F.char_length("word") > 1)
            .join(stopwords.select("word"), "word", "left_anti"))


def token_polarity(reviews: DataFrame, stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(review_id, ingested_at, pos, word, score) for every kept token.

    ``pos`` is the token's 0-based index in its review's token list; unknown
    words score 0.  The token lists are exploded in place, so this needs no
    shuffle beyond broadcasting the lexicon.
    """
    lex = scoring_lexicon(lexicon, stopwords)
    toks = review_tokens(reviews, stopwords).select(
        "review_id", "ingested_at", F.posexplode("tokens").alias("pos", "word"))
    return (toks.join(lex, "word", "left")
            .select("review_id", "ingested_at", F.col("pos").cast("int"), "word",
                    F.coalesce("score", F.lit(0)).cast("int").alias("score")))


def review_polarity(reviews: DataFrame, stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(review_id, business_id, ingested_at, polarity) per review row, repeats kept."""
    rid = "_row"
    rows = reviews.withColumn(rid, F.monotonically_increasing_id())
    scored = scored_review_rows(rows, stopwords, lexicon, rid, "review_id", "business_id", "ingested_at")
    return (scored.groupBy(rid)
            .agg(F.first("review_id").alias("review_id"),
                 F.first("business_id").alias("business_id"),
                 F.first("ingested_at").alias("ingested_at"),
                 F.sum("score").alias("polarity"))
            .drop(rid))


def attach_scores(reviews: DataFrame, scores: DataFrame) -> DataFrame:
    """(review_id, business_id, polarity): per-review scores stored apart from
    the reviews, joined back to the reviewed business on review_id.

    Use ``business_sentiment`` when scoring and summing in one pass; this join
    is for scores kept in their own table (one row per review id).
    """
    return (reviews.select("review_id", "business_id")
            .join(scores.select("review_id", "polarity"), "review_id"))


def business_sentiment(reviews: DataFrame, stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(business_id, score): summed polarity of each reviewed business's rows.

    Every business named by a review row appears, known to the directory or
    not.  Each review row counts once; there is no self-join.
    """
    scored = scored_review_rows(reviews, stopwords, lexicon, "business_id")
    return scored.groupBy("business_id").agg(F.sum("score").cast("bigint").alias("score"))


def sentiment_ranking(scores: DataFrame) -> DataFrame:
    """(business_id, score, rank): all businesses by score desc, then id.

    Ranks are distinct and consecutive, numbered over a range-partitioned
    sort (see ``global_rank``), so no single task holds the whole ranking.
    """
    ranked = global_rank(scores, [F.desc("score"), F.asc("business_id")], "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_sentiment_businesses(scores: DataFrame, k: int = 10) -> DataFrame:
    """(business_id, score) of the k highest-scoring businesses, in order."""
    return top_k(scores, k, F.desc("score"), F.asc("business_id"))


def most_positive_reviews(polarity: DataFrame, k: int = 10) -> DataFrame:
    """The k review rows with the highest polarity."""
    return top_k(polarity, k, F.desc("polarity"), F.asc("review_id"), F.asc("ingested_at"))


def most_negative_reviews(polarity: DataFrame, k: int = 10) -> DataFrame:
    """The k review rows with the lowest polarity."""
    return top_k(polarity, k, F.asc("polarity"), F.asc("review_id"), F.asc("ingested_at"))


def top_words(reviews: DataFrame, stopwords: DataFrame, k: int = 100) -> DataFrame:
    """(word, n) of the k most frequent kept tokens."""
    toks = exploded_tokens(reviews, stopwords)
    counts = toks.groupBy("word").agg(F.count("*").alias("n"))
    return top_k(counts, k, F.desc("n"), F.asc("word"))


def lexicon_hits(reviews: DataFrame, stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(word, score, n) for lexicon words that occur among kept tokens."""
    lex = scoring_lexicon(lexicon, stopwords)
    pieces = token_pieces(F.coalesce(F.col("review_text"), F.lit("")))
    toks = (reviews.select(F.explode(pieces).alias("piece"))
            .select(normalize_piece(F.col("piece")).alias("word")))
    return (toks.join(lex, "word", "inner")
            .groupBy("word").agg(F.first("score").alias("score"), F.count("*").alias("n")))


def lexicon_candidates(reviews: DataFrame, businesses: DataFrame, stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(word, n_reviews, n_businesses, mean_stars) of kept tokens that the lexicon lacks.

    ``n_reviews`` counts the review rows with the word that name a business with
    stars, and ``mean_stars`` is the mean of the business's stars over them.
    Words are counted for each business before they meet its stars, so that no
    text is shuffled.
    """
    words = (review_tokens(reviews.select("review_id", "ingested_at", "review_text", "business_id"), stopwords, "business_id")
             .select("business_id", F.explode(F.array_distinct("tokens")).alias("word"))
             .groupBy("business_id", "word").agg(F.count("*").alias("n")))
    stars = businesses.where("stars is not null").groupBy("business_id").agg(F.max("stars").alias("stars"))
    return (written(words, "words-of-businesses").join(lexicon, "word", "left_anti").join(stars, "business_id")
            .groupBy("word").agg(F.sum("n").alias("n_reviews"), F.count("*").alias("n_businesses"),
                                 (F.sum(F.col("n") * F.col("stars")) / F.sum("n")).alias("mean_stars")))


def yearly_sentiment(reviews: DataFrame, stopwords: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(year, n_reviews, mean_polarity) per UTC year of the review instant.

    Rows are counted through a per-row marker (1 on the zero row each review
    contributes) so no per-review grouping is needed.
    """
    dated = reviews.where(F.col("review_date").isNotNull()).withColumn(
        "year", F.year("review_date"))
    scored = scored_review_rows(dated, stopwords, lexicon, "year")
    return (scored.groupBy("year")
            .agg(F.sum("one").alias("n_reviews"), F.sum("score").alias("total"))
            .select("year", F.col("n_reviews").cast("bigint").alias("n_reviews"),
                    (F.col("total") / F.col("n_reviews")).alias("mean_polarity"))
            .orderBy("year"))


def scored_review_rows(reviews: DataFrame, stopwords: DataFrame, lexicon: DataFrame,
                       *carry: str) -> DataFrame:
    """Carried columns, ``score`` and ``one`` for scoring a review table in one pass.

    Every review row yields its first piece (``one`` = 1, scored 0 unless it
    matches) so rows without any match still count; the other pieces
    survive only if they match the scoring lexicon.  Stop words need no
    separate pass, as the scoring lexicon holds none.  Summing ``score`` per
    key gives polarity and summing ``one`` gives the number of review rows.
    """
    lex = scoring_lexicon(lexicon, stopwords)
    pieces = token_pieces(F.coalesce(F.col("review_text"), F.lit("")))
    toks = (reviews.select(*carry, F.posexplode(pieces).alias("pos", "piece"))
            .select(*carry, "pos", normalize_piece(F.col("piece")).alias("word")))
    joined = toks.join(lex, "word", "left")
    first = F.col("pos") == 0
    return (joined.where(F.col("score").isNotNull() | first)
            .select(*carry, F.coalesce("score", F.lit(0)).cast("bigint").alias("score"),
                    first.cast("bigint").alias("one")))


def business_review_summary(reviews: DataFrame, stopwords: DataFrame,
                            lexicon: DataFrame) -> DataFrame:
    """(business_id, n_reviews, total_polarity) per business named by reviews."""
    scored = scored_review_rows(reviews, stopwords, lexicon, "business_id")
    return (scored.groupBy("business_id")
            .agg(F.sum("one").cast("bigint").alias("n_reviews"),
                 F.sum("score").cast("bigint").alias("total_polarity")))


# DuckDB SQL stating the same results over the raw tables.  ``_TOKENS_SQL``
# defines the CTEs r (decoded rows, numbered), k (kept tokens with their
# position) and lx (the lexicon); the query constants below build on it.
_STRIP_SQL = "' ' || chr(9) || '.!,@()#$£&'"

_TOKENS_SQL = f"""
r AS (SELECT row_number() OVER () AS rn, * FROM ({DECODED_REVIEWS_SQL})),
sw AS ({LOAD_STOPWORDS_SQL}),
lx AS ({LOAD_LEXICON_SQL}),
p AS (SELECT rn, unnest(arr) AS w, generate_subscripts(arr, 1) AS i FROM (
        SELECT rn, list_transform(string_split(replace(coalesce(review_text, ''), chr(10), ' '), ' '),
                                  lambda x: lower(trim(x, {_STRIP_SQL}))) AS arr FROM r)),
k AS (SELECT rn, w, row_number() OVER (PARTITION BY rn ORDER BY i) - 1 AS pos FROM p
      WHERE length(w) > 1 AND w NOT IN (SELECT word FROM sw)),
pol AS (SELECT r.rn, r.review_id, r.business_id, r.user_id, r.ingested_at, r.review_date, r.review_text,
               CAST(coalesce(sum(lx.score), 0) AS BIGINT) AS polarity
        FROM r LEFT JOIN k ON k.rn = r.rn LEFT JOIN lx ON lx.word = k.w
        GROUP BY ALL)
"""

REVIEW_TOKENS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT r.review_id, r.ingested_at,
       coalesce(list(k.w ORDER BY k.pos) FILTER (WHERE k.w IS NOT NULL), []) AS tokens
FROM r LEFT JOIN k ON k.rn = r.rn GROUP BY r.rn, r.review_id, r.ingested_at
"""

TOKEN_POLARITY_SQL = f"""
WITH {_TOKENS_SQL}
SELECT r.review_id, r.ingested_at, CAST(k.pos AS INTEGER) AS pos, k.w AS word,
       CAST(coalesce(lx.score, 0) AS INTEGER) AS score
FROM k JOIN r ON r.rn = k.rn LEFT JOIN lx ON lx.word = k.w
"""

REVIEW_POLARITY_SQL = f"WITH {_TOKENS_SQL} SELECT review_id, business_id, ingested_at, polarity FROM pol"

BUSINESS_SENTIMENT_SQL = f"""
WITH {_TOKENS_SQL}
SELECT business_id, CAST(sum(polarity) AS BIGINT) AS score FROM pol GROUP BY business_id
"""

SENTIMENT_RANKING_SQL = f"""
SELECT business_id, score,
       CAST(row_number() OVER (ORDER BY score DESC, business_id) AS INTEGER) AS rank
FROM ({BUSINESS_SENTIMENT_SQL})
"""

TOP_SENTIMENT_BUSINESSES_SQL = f"""
SELECT business_id, score FROM ({BUSINESS_SENTIMENT_SQL}) ORDER BY score DESC, business_id LIMIT 10
"""

MOST_POSITIVE_REVIEWS_SQL = f"""
SELECT * FROM ({REVIEW_POLARITY_SQL}) ORDER BY polarity DESC, review_id, ingested_at LIMIT 10
"""

MOST_NEGATIVE_REVIEWS_SQL = f"""
SELECT * FROM ({REVIEW_POLARITY_SQL}) ORDER BY polarity, review_id, ingested_at LIMIT 10
"""

TOP_WORDS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT w AS word, count(*) AS n FROM k GROUP BY w ORDER BY n DESC, word LIMIT 100
"""

LEXICON_HITS_SQL = f"""
WITH {_TOKENS_SQL}
SELECT lx.word, lx.score, count(*) AS n FROM k JOIN lx ON lx.word = k.w GROUP BY lx.word, lx.score
"""

LEXICON_CANDIDATES_SQL = f"""
WITH {_TOKENS_SQL},
b AS (SELECT DISTINCT business_id, stars FROM businesses WHERE stars IS NOT NULL),
d AS (SELECT DISTINCT rn, w FROM k WHERE w NOT IN (SELECT word FROM lx))
SELECT d.w AS word, count(*) AS n_reviews, count(DISTINCT b.business_id) AS n_businesses, avg(b.stars) AS mean_stars
FROM d JOIN r ON r.rn = d.rn JOIN b ON b.business_id = r.business_id GROUP BY 1
"""

YEARLY_SENTIMENT_SQL = f"""
WITH {_TOKENS_SQL}
SELECT CAST(year(review_date) AS INTEGER) AS year, count(*) AS n_reviews, avg(polarity) AS mean_polarity
FROM pol WHERE review_date IS NOT NULL GROUP BY 1 ORDER BY 1
"""
