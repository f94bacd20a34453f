"""Mixing of sources to target weights that change over training.

A source's weight moves in a straight line from its value at the start of
training to that at the end.  The mean weight sets how many words the source
gives; a source too small for its share repeats, up to a limit, and what it
cannot give goes to the others by weight.  The documents of a source follow
each other in the order of a hash.  The words that a source has given by a
moment of training are the integral of its weight, so the inverse of that
integral turns the place of a document in its source into a training position.

Running totals are taken within buckets of a source, and over the buckets, so
that a source of any size is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reviewkit.session import written


SPACE = r"\x20\x09-\x0D"
MOST_PASSES = 3


def word_count(text: Column) -> Column:
    """Number of words, which white space parts; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: DataFrame, passes: int = MOST_PASSES) -> DataFrame:
    """(source, source_size, target, begin, end, n_docs): how many words each source gives.

    ``sizes`` has (source, source_size, n_docs) and ``weights`` (source, begin,
    end).  The targets add up to all sizes.  None is above ``passes`` times its
    source; the excess is shared by weight among the others.
    """
    rows = written(sizes.join(weights, sizes["source"].eqNullSafe(weights["source"]))
                   .select(sizes["source"], "source_size", "n_docs", "begin", "end",
                           ((F.col("begin") + F.col("end")) / 2).alias("weight")), "source-weights")
    most = F.col("source_size") * passes
    total, weight = rows.agg(F.sum("source_size"), F.sum("weight")).first()
    rate = (total or 0) / weight if weight else 0.0
    while True:  # the rate only rises, and a source once full stays so
        full = most <= F.col("weight") * rate
        given, open_weight = rows.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        following = ((total or 0) - (given or 0)) / open_weight if open_weight else rate
        if following <= rate * (1 + 1e-12):
            break
        rate = following
    return rows.select("source", "source_size", "n_docs", "begin", "end",
                       F.least(most.cast("double"), F.col("weight") * rate).alias("target"))


def training_position(share: Column, begin: Column, end: Column) -> Column:
    """The moment of training, from 0 to 1, by which a source has given ``share`` of its words."""
    slope, total = end - begin, (begin + end) / 2
    moved = (F.sqrt(begin * begin + 2 * slope * total * share) - begin) / slope
    return F.when(F.abs(slope) < total * 1e-9, share).otherwise(moved)


def plan_mixture(docs: DataFrame, weights: DataFrame, passes: int = MOST_PASSES, id_col: str = "doc_id",
                 text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(doc, id, source, size, source_size, target, taken, copies) for every row of ``docs``.

    ``doc`` is the whole row, ``taken`` the words that the mix takes from it,
    repeats counted, and ``copies`` its (position, words) in training order.
    ``weights`` has (source, begin, end), with a null source as one of its own;
    rows of a source without weights are left out.  Where the target of a source
    ends within a document, the last copy is cut there, so the words taken are
    the target rounded.  Null and empty texts have size 0 and are taken as
    often as the pass they fall in, with no words.
    """
    rows = docs.select(F.struct("*").alias("doc"), F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                       word_count(F.col(text_col)).alias("size"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    targets = source_targets(sizes, weights, passes)
    targets = written(targets.withColumn("buckets", F.ceil(F.sqrt("n_docs"))).withColumnRenamed("source", "of"), "source-targets")

    placed = rows.select("id", "source", "size").join(targets.select("of", "buckets"), F.col("source").eqNullSafe(F.col("of")))
    order = F.xxhash64("id", F.lit("mix"))
    bucket = F.pmod(order, F.col("buckets"))
    buckets = placed.groupBy("source", bucket.alias("bucket")).agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = written(buckets.select(F.col("source").alias("in"), F.col("bucket").alias("at"),
                                     F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset")), "source-buckets")

    earlier = Window.partitionBy("source", "bucket").orderBy("order", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = (rows.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumn("order", order)
            .withColumn("bucket", bucket)
            .withColumn("within", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
            .join(buckets, F.col("source").eqNullSafe(F.col("in")) & (F.col("bucket") == F.col("at")))
            .withColumn("place", F.col("offset") + F.col("within")))
    wanted = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0).cast("long")
    rest = F.greatest(F.lit(0), F.least(F.col("size"), wanted - whole * F.col("source_size") - F.col("place")))
    in_last = (rest > 0) | ((F.col("size") == 0) & (F.col("place") < wanted - whole * F.col("source_size")))
    copies = F.transform(
        F.when(whole + in_last.cast("long") > 0, F.sequence(F.lit(0).cast("long"), whole + in_last.cast("long") - 1))
        .otherwise(F.array().cast("array<bigint>")),
        lambda turn: F.struct(
            training_position((turn * F.col("source_size") + F.col("place")
                               + F.when(turn < whole, F.col("size")).otherwise(rest) / 2)
                              / F.greatest(wanted, F.lit(1)), F.col("begin"), F.col("end")).alias("position"),
            F.when(turn < whole, F.col("size")).otherwise(rest).alias("words")))
    return rows.select("doc", "id", "source", "size", "source_size", "target",
                       (whole * F.col("size") + rest).alias("taken"), copies.alias("copies"))


def mixture(plan: DataFrame, text_col: str = "text", position_col: str | None = None) -> DataFrame:
    """The rows of a planned mixture in training order, with the columns of the documents.

    A column named ``position_col``, if given, holds the training position of each row.

    A document taken more than once is repeated; the text of a cut copy ends
    with its last word taken.  The rows are range-sorted by position, so the
    files written from them follow each other as training does.
    """
    names = [f.name for f in plan.schema["doc"].dataType.fields]
    rows = (plan.select("doc", "id", "size", F.explode("copies").alias("copy"))
            .repartitionByRange("copy.position", "id").sortWithinPartitions("copy.position", "id"))
    text = F.col("doc").getField(text_col)
    words = F.slice(F.regexp_extract_all(text, F.lit(f"[{SPACE}]*[^{SPACE}]+"), F.lit(0)), 1, F.col("copy.words").cast("int"))
    cut = F.when(F.col("copy.words") < F.col("size"), F.array_join(words, "")).otherwise(text)
    position = [F.col("copy.position").alias(position_col)] if position_col else []
    return rows.select(*[(cut if name == text_col else F.col("doc").getField(name)).alias(name) for name in names], *position)
