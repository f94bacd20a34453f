"""Users and businesses that meet in the same reviews.

Some users review very many businesses, so neither operator pairs all that one
user has reviewed in one task, or at all where the result doesn't ask for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewkit.operators.blocks import among, spread, steps
from reviewkit.operators.common import global_rank
from reviewkit.session import written
from reviewkit.sources.tables import DECODED_REVIEWS_SQL

LEAST_SHARED = 2
MEETING_DAYS = 7
BLOCK = 1_000  # businesses of one reviewer that are paired with as many others at once
BLOCK_VISITS = 250_000  # visits that a task holds of each of its two blocks of users
PAIRS = 1_000_000  # pairs that a task makes, or compares at once


def reviewer_overlap(reviews: DataFrame, least_shared: int = LEAST_SHARED, block: int = BLOCK) -> DataFrame:
    """(business_id_a, business_id_b, n_shared, similarity) of businesses with ``least_shared`` or more common reviewers.

    ``similarity`` is that of the sets of reviewers (Jaccard).  Reviews count
    once for each user and business.

    Reviewers are ordered by how many businesses they reviewed.  Of two common
    reviewers, the lesser one is not the most prolific of either business, so it
    is enough to pair businesses by all reviewers but their most prolific one,
    which is looked up afterwards.  Businesses of one reviewer are paired in
    blocks, each a group of its own.  There are far more pairs than reviews, so
    they are spread by their number, and hold numbers instead of ids until the end.
    """
    if least_shared < 2:
        raise ValueError("least_shared must be 2 or more")
    members = written(reviews.where("user_id is not null and business_id is not null")
                      .select("user_id", "business_id").distinct(), "reviewers")
    users = written(members.groupBy("user_id").agg(F.count("*").alias("n"))
                    .select("user_id", F.struct("n", F.monotonically_increasing_id().alias("user")).alias("by")), "activity")
    ranked = members.join(users, "user_id").select("business_id", "by")
    businesses = written(ranked.groupBy("business_id").agg(F.max("by").alias("top"), F.count("*").alias("size"))
                         .withColumn("business", F.monotonically_increasing_id()), "top-reviewers")
    visits = written(ranked.join(businesses, "business_id").select("by.*", "business", "top", "size"), "numbered-reviewers")

    # As many blocks as the reviewer's businesses need; block i meets each block j from i on.
    blocks = F.ceil(F.col("n") / block)
    placed = (visits.where("user <> top.user")
              .select("user", "n", F.struct("top", "business").alias("at"), "size", blocks.alias("blocks"),
                      F.pmod(F.xxhash64("business"), blocks).alias("block")))
    tasks = 1 + (placed.agg(F.sum("n")).first()[0] or 0) // PAIRS
    left = placed.select("user", F.col("at").alias("a"), F.col("size").alias("size_a"), F.col("block").alias("i"),
                         F.explode(F.sequence("block", F.col("blocks") - 1)).alias("j"))
    right = placed.select("user", F.col("at").alias("b"), F.col("size").alias("size_b"), F.col("block").alias("j"),
                          F.explode(F.sequence(F.lit(0).cast("long"), "block")).alias("i"))
    # The greater of two top reviewers can't have reviewed the other business; the lesser may have.
    own, other = F.least("a", "b"), F.greatest("a", "b")
    left, right = (side.repartition(tasks, "user", "i", "j") for side in (left, right))
    pairs = (left.join(right, ["user", "i", "j"]).where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
             .groupBy(own.getField("top").getField("user").alias("lesser"), own.getField("business").alias("own"),
                      other.getField("business").alias("other"), (F.col("size_a") + F.col("size_b")).alias("sizes"))
             .agg(F.count("*").alias("n")))
    seen = visits.select(F.col("user").alias("lesser"), F.col("business").alias("other"), F.lit(1).alias("seen"))
    shared = F.col("n") + F.coalesce("seen", F.lit(0))
    found = (pairs.join(seen, ["lesser", "other"], "left").where(shared >= least_shared)
             .select("own", "other", shared.alias("n_shared"), (shared / (F.col("sizes") - shared)).alias("similarity")))
    for end in ("own", "other"):
        names = businesses.select(F.col("business").alias(end), F.col("business_id").alias(f"{end}_id"))
        found = found.join(names, end).drop(end)
    return found.select(F.least("own_id", "other_id").alias("business_id_a"), F.greatest("own_id", "other_id").alias("business_id_b"),
                        "n_shared", "similarity")


def friend_influence(friendships: DataFrame, reviews: DataFrame) -> DataFrame:
    """(user_id, n_follows, n_followers): users whose friends review the same businesses after them.

    ``src`` follows ``dst``, whom it lists as a friend, to a business if its first
    dated review there is later.  ``n_follows`` counts pairs of follower and
    business.  Repeated edges and reviews count once.

    Of the two users of an edge, the one with fewer businesses is expanded, and
    each business is looked up at the other.
    """
    visits = written(reviews.where("review_date is not null and user_id is not null and business_id is not null")
                     .groupBy("user_id", "business_id").agg(F.min("review_date").alias("at")), "first-visits")
    activity = written(visits.groupBy("user_id").agg(F.count("*").alias("n")), "activity")
    edges = friendships.where("src <> dst").select("src", "dst").distinct()
    for end in ("src", "dst"):
        edges = edges.join(activity.select(F.col("user_id").alias(end), F.col("n").alias(f"n_{end}")), end)
    edges = written(edges, "active-friends")

    def followed(rows: DataFrame, few: str, many: str) -> DataFrame:
        own, others = (visits.select(F.col("user_id").alias(end), "business_id", F.col("at").alias(f"at_{end}"))
                       for end in (few, many))
        return (rows.join(own, few).join(others, [many, "business_id"]).where("at_dst < at_src")
                .groupBy("dst", "src").agg(F.count("*").alias("n")))

    pairs = (followed(edges.where("n_src <= n_dst"), "src", "dst")
             .unionByName(followed(edges.where("n_src > n_dst"), "dst", "src")))
    return (pairs.groupBy(F.col("dst").alias("user_id"))
            .agg(F.sum("n").alias("n_follows"), F.count("*").alias("n_followers")))


def _visits(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Users, businesses and instants, in order of users."""
    columns = [rows[name].to_numpy() for name in ("user", "business", "at")]
    order = np.argsort(columns[0], kind="stable")
    return tuple(column[order] for column in columns)


def _coordinated(cell: pa.Table, span: int, least_met: int, most: int = PAIRS) -> pa.Table:
    """(a, b, n_met, n_common) of users of two blocks who meet at ``least_met`` businesses or more."""
    (a, at_a, when_a), (b, at_b, when_b) = (_visits(cell.filter(side)) for side in (cell["first"], pc.invert(cell["first"])))
    # Users and businesses are numbered anew, so that numbers of both sides and a business fit into one.
    places, at = np.unique(np.concatenate([at_a, at_b]), return_inverse=True)
    (users_a, a), (users_b, b), n = np.unique(a, return_inverse=True), np.unique(b, return_inverse=True), len(places)
    at_a, at_b = at[:len(a)], at[len(a):]
    businesses_a, businesses_b = np.unique(a * n + at_a), np.unique(b * n + at_b)

    # Visits of the second block by business and instant: those near a visit of the first one are neighbours.
    instants, base = np.sort(when_b), len(when_b) + 1
    code = at_b * base + np.searchsorted(instants, when_b)
    order = np.argsort(code)
    code, b, at_b = code[order], b[order], at_b[order]
    begin = np.searchsorted(code, at_a * base + np.searchsorted(instants, when_a - span))
    near = np.searchsorted(code, at_a * base + np.searchsorted(instants, when_a + span, "right")) - begin

    starts, found = np.searchsorted(a, np.arange(len(users_a) + 1)), []
    for i, j in steps(np.add.reduceat(near, starts[:-1]) if len(a) else near, most):
        rows = slice(starts[i], starts[j])
        of, place = spread(begin[rows], near[rows])
        met = np.unique((a[rows][of] * len(users_b) + b[place]) * n + at_b[place])
        pairs, n_met = np.unique(met // n, return_counts=True)
        one, other = np.divmod(pairs, max(len(users_b), 1))
        kept = (n_met >= least_met) & ((users_a[one] < users_b[other]) | (cell["i"][0].as_py() != cell["j"][0].as_py()))
        one, other, n_met = one[kept], other[kept], n_met[kept]
        found.append((users_a[one], users_b[other], n_met, _common(one, other, businesses_a, businesses_b, n, most)))
    return pa.table(dict(zip(("a", "b", "n_met", "n_common"), map(np.concatenate, zip(*found)))))


def _common(one: np.ndarray, other: np.ndarray, businesses_a: np.ndarray, businesses_b: np.ndarray, n: int, most: int) -> np.ndarray:
    """How many businesses each pair has in common; those of the less active user are looked up at the other one."""
    (begin_a, size_a), (begin_b, size_b) = (
        (begin := np.searchsorted(known, user * n), np.searchsorted(known, (user + 1) * n) - begin)
        for user, known in ((one, businesses_a), (other, businesses_b)))
    common = np.zeros(len(one), np.int64)
    for chosen, begin, size, own, user, others in (
            (size_a <= size_b, begin_a, size_a, businesses_a, other, businesses_b),
            (size_a > size_b, begin_b, size_b, businesses_b, one, businesses_a)):
        pairs = np.flatnonzero(chosen)
        for i, j in steps(size[pairs], most):
            some = pairs[i:j]
            of, place = spread(begin[some], size[some])
            shared = among(user[some][of] * n + own[place] % n, others)
            common[some] = np.bincount(of[shared], minlength=len(some))
    return common


def coordinated_reviewers(reviews: DataFrame, days: int = MEETING_DAYS, least_met: int = LEAST_SHARED,
                          block: int = BLOCK_VISITS) -> DataFrame:
    """(user_a, user_b, n_met, n_common) of users who keep reviewing the same businesses at nearly the same time.

    Two users meet at a business if reviews of theirs there lie ``days`` days or
    less apart.  ``n_met`` counts the businesses where they meet, ``least_met`` at
    the least, and ``n_common`` those that both reviewed at any time.  Repeated rows
    change nothing, and reviews without an instant don't count.

    Most pairs of users meet once, at a very popular business, and such pairs are far
    more than reviews.  So users are dealt into blocks of about ``block`` visits, a
    task compares the users of two blocks, and only pairs of the result leave it.
    """
    if least_met < 2:
        raise ValueError("least_met must be 2 or more")
    visits = written(reviews.where("review_date is not null and user_id is not null and business_id is not null")
                     .select("user_id", "business_id", F.unix_micros("review_date").alias("at")).distinct(), "visits")
    numbers = {}
    for name in ("user", "business"):
        numbers[name] = written(global_rank(visits.select(f"{name}_id").distinct(), [F.col(f"{name}_id")], name), f"numbered-{name}")
        visits = visits.join(numbers[name], f"{name}_id").drop(f"{name}_id")
    visits = written(visits, "numbered-visits")
    blocks = max(1, -(-visits.count() // block))

    own = (F.col("user") % blocks).cast("int")
    cells = (visits.select(own.alias("i"), F.explode(F.sequence(own, F.lit(blocks - 1))).alias("j"), F.lit(True).alias("first"), "*")
             .unionByName(visits.select(F.explode(F.sequence(F.lit(0), own)).alias("i"), own.alias("j"), F.lit(False).alias("first"), "*")))
    span = days * 86_400_000_000
    found = cells.groupBy("i", "j").applyInArrow(lambda cell: _coordinated(cell, span, least_met),
                                                 "a long, b long, n_met long, n_common long")
    for end in ("a", "b"):
        found = found.join(numbers["user"].select(F.col("user").alias(end), F.col("user_id").alias(f"user_{end}")), end)
    return found.select(F.least("user_a", "user_b").alias("user_a"), F.greatest("user_a", "user_b").alias("user_b"), "n_met", "n_common")


# DuckDB SQL stating the same results over the raw tables.

COORDINATED_REVIEWERS_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, business_id, epoch_us(review_date) AS t FROM ({DECODED_REVIEWS_SQL}) WHERE review_date IS NOT NULL),
p AS (SELECT x.user_id AS user_a, y.user_id AS user_b, x.business_id, min(abs(x.t - y.t)) AS gap
      FROM v x JOIN v y ON x.business_id = y.business_id AND x.user_id < y.user_id GROUP BY 1, 2, 3)
SELECT user_a, user_b, count(*) FILTER (WHERE gap <= {MEETING_DAYS} * 86400000000) AS n_met, count(*) AS n_common
FROM p GROUP BY 1, 2 HAVING n_met >= {LEAST_SHARED}
"""

REVIEWER_OVERLAP_SQL = f"""
WITH m AS (SELECT DISTINCT user_id, business_id FROM reviews),
s AS (SELECT business_id, count(*) AS size FROM m GROUP BY 1),
p AS (SELECT x.business_id AS a, y.business_id AS b, count(*) AS n
      FROM m x JOIN m y ON x.user_id = y.user_id AND x.business_id < y.business_id GROUP BY 1, 2)
SELECT a AS business_id_a, b AS business_id_b, n AS n_shared, n / (sa.size + sb.size - n) AS similarity
FROM p JOIN s sa ON sa.business_id = a JOIN s sb ON sb.business_id = b WHERE n >= {LEAST_SHARED}
"""

FRIEND_INFLUENCE_SQL = f"""
WITH v AS (SELECT user_id, business_id, min(review_date) AS t FROM ({DECODED_REVIEWS_SQL})
           WHERE review_date IS NOT NULL GROUP BY 1, 2),
e AS (SELECT DISTINCT src, dst FROM friendships WHERE src <> dst)
SELECT dst AS user_id, count(*) AS n_follows, count(DISTINCT src) AS n_followers
FROM e JOIN v f ON f.user_id = src JOIN v l ON l.user_id = dst AND l.business_id = f.business_id AND l.t < f.t
GROUP BY 1
"""
